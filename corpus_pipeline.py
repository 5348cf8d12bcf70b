"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last one returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm import decontamination, language, near_duplicates, packing, pii
from paygrid.llm.queries import is_contaminated, tokenizer_file
from paygrid.sources.staging import stage as written
from paygrid.session import scratch_dir


def _small_batches(spark: SparkSession) -> None:
    """Texts go to Python workers a thousand at a time, not ten thousand: both
    sides keep the memory of the largest batch they have had, and a pipeline's
    stages share their executors."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language (null or without letters)
    and fills in the language where it is missing."""
    _small_batches(spark)
    model = language.fit_language_model(docs)
    found = language.predict_language(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own, ``row``, written once: a doc_id
    can be missing or repeated."""
    return written(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def _by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), "text")


def _chosen(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The ``rows`` whose number (row) is in ``numbers``.

    Numbers travel as bitmaps, 4 kB for 32,768 rows, so texts stay where they lie."""
    number = F.col("row") + 1
    maps = numbers.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("map"))
    bit = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("map", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(maps), (F.bitmap_bucket_number(number) == F.col("part")) & is_set, "left_semi")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the
    smallest doc_id, or any if none has one.  Different texts that share a
    doc_id all stay."""
    _small_batches(spark)
    rows = _numbered(docs)
    classes = near_duplicates.near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    first = rows.select("row", "doc_id").join(classes, "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return _chosen(rows, first.select("first.row")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more are benchmark passages."""
    _small_batches(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    found = decontamination.benchmark_overlap(docs.select("doc_id", "text", others), benchmark, ("text", "others"))
    return found.where(~is_contaminated()).select("text", "others.*").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and words that give it away, by its kind."""
    text = pii.redacted(F.col("text"), F.col("spans"))
    clean = pii.mark_personal_data(docs).withColumn("text", text)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, one row for each piece of a document."""
    _small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every result is written
    and read again before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = scratch_dir(spark, f"corpus-{name.replace(' ', '-')}")
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
