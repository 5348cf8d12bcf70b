"""Corpus preparation over the tables of a folder.

Each function takes the session and the folder with ``documents``, ``labels``
and ``benchmark`` (``<table>.parquet``), covers all rows and returns its whole
result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.llm import (decontamination, fill_in_middle, language, mixing, near_duplicates, packing, phrases, pii,
                         quality_ranking, quality_rules, token_counts, toxicity)
from paygrid.llm.samples import not_fold
from paygrid.sources.staging import stage


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each document among texts that share 80 % of their 4-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=4, similarity=0.8)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a fifth of the labels is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(not_fold(5, 0)))
    return language.predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (~not_fold(5, 0)).alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the junk rules keep it."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, whether they exceed 1024, and where to cut if
    so, all read from the table of its prefixes."""
    table = token_counts.prefix_token_counts(
        _table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), budget=1024, with_table=True)
    n_tokens = F.coalesce(F.try_element_at("counts", F.lit(-1)), F.lit(0)).cast("long")
    return table.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > 1024).alias("over_limit"),
                        token_counts.chars_within(1024).cast("long").alias("fits_chars"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.where(not_fold(5, 0)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (~not_fold(5, 0)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans."""
    marked = pii.mark_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*[F.lit(kind) for kind in pii.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long")

    by_pattern = F.filter("spans", lambda s: s["kind"] < len(pii.PATTERNS))
    return marked.select(
        F.col("doc_id").cast("long"), *[of_kind(kind).alias(f"n_{kind}") for kind in pii.PATTERNS],
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and whether they
    make up a twentieth of it."""
    found = decontamination.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", words_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def words_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated() -> Column:
    return (words_hit() > 0) & (20 * words_hit() >= F.col("n_words"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each piece of a document in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "task", "nth"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a quarter of the labels is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality_ranking.fit_quality_model(docs, labels.where(not_fold(4, 2)))
    return quality_ranking.rank_quality(docs, model).select(
        "doc_id", (~not_fold(4, 2)).alias("held_out"), "score",
        (F.col("score") >= quality_ranking.CUT).cast("int").alias("predicted"))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for gap filling, with digests of the
    result and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"), seed=7)

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    output = F.col("output")
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(output).alias("output_sha256"),
                      digest(fill_in_middle.restored(output, F.col("form"))).alias("restored_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2, 1 takes."""
    streams = stage(mixing.document_streams(_table(spark, data_dir, "documents")), "document-streams")
    taken = mixing.mix(streams).groupBy("stream", "start").agg(F.sum("words").alias("taken"))
    worded = streams.where("size > 0").join(taken, ["stream", "start"], "left")
    columns = ["doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")]
    empty = streams.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return worded.select(*columns).unionByName(empty.select(*columns))
