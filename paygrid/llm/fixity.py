"""Fixity audit of archive replicas with hash trees.

Each record of an archive file is hashed.  Records are grouped by ranges of
their byte offsets, and ranges by ranges sixteen times as long, up to the whole
file; the hash of a range covers the hashes below it in order.  Two replicas
with equal roots are equal.  Where roots differ, only the children of ranges
that differ are compared, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.sources.staging import stage

#: Bytes of the ranges, smallest first; above the last one is the whole file.
RANGES = (1 << 18, 1 << 22, 1 << 26, 1 << 30)


def warc_record(url: Column, payload: Column) -> Column:
    """A WARC resource record, as bytes."""
    body = F.coalesce(payload, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(body.cast("binary"), 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, body, F.lit("\r\n\r\n")).cast("binary")


def archive(pages: DataFrame, per_file: int = 1000) -> DataFrame:
    """(file, offset, record): ``pages`` (page_id, url, html) as WARC files of
    the pages with ids from a multiple of ``per_file`` to the next.  Pages
    without an id go to one more file each, named by their content."""
    record = warc_record(F.col("url"), F.col("html"))
    name = F.coalesce(F.format_string("pages-%010d.warc", F.floor(F.col("page_id") / per_file)),
                      F.concat(F.lit("page-"), F.sha2(record, 256), F.lit(".warc")))
    rows = pages.select(name.alias("file"), "page_id", record.alias("record"))
    before = Window.partitionBy("file").orderBy("page_id", F.sha2("record", 256)).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record")


def _leaves(records: DataFrame) -> DataFrame:
    """Hash of what lies at each offset; records that share one (which only
    damage can cause) are hashed together."""
    one = records.where("file IS NOT NULL AND offset IS NOT NULL").select(
        "file", F.col("offset").cast("long"), F.coalesce(F.sha2("record", 256), F.lit("")).alias("hash"))
    return one.groupBy("file", "offset").agg(F.sha2(F.array_join(F.array_sort(F.collect_list("hash")), "").cast("binary"), 256).alias("hash"))


def _parents(nodes: DataFrame, size: int | None) -> DataFrame:
    """Hash of each range of ``size`` bytes (None: of each file) over the
    offsets and hashes of what it holds, in order."""
    start = F.lit(0).cast("long") if size is None else F.col("offset") - F.col("offset") % size
    line = F.struct("offset", "hash")
    ordered = F.transform(F.array_sort(F.collect_list(line)), lambda n: F.concat_ws(":", n["offset"].cast("string"), n["hash"]))
    return nodes.withColumn("at", start).groupBy("file", "at").agg(
        F.sha2(F.array_join(ordered, ",").cast("binary"), 256).alias("hash")).withColumnRenamed("at", "offset")


def _different(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    both = ours.withColumnRenamed("hash", "ours").join(theirs.withColumnRenamed("hash", "theirs"), ["file", "offset"], "full")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Compare two replicas (file, offset, record).

    Returns a row (file, offset, fault) for each offset at which they differ:
    ``altered``, ``missing`` (in theirs) or ``extra``.  Equal replicas, two
    empty ones included, give no rows.  A null record differs from an empty
    one.  Rows without file or offset cannot be placed and are ignored, as are
    other columns.
    """
    trees = []
    for name, records in (("ours", ours), ("theirs", theirs)):
        levels = [stage(_leaves(records), f"{name}-records")]
        for size in (*RANGES, None):
            levels.append(stage(_parents(levels[-1], size), f"{name}-ranges"))
        trees.append(levels)
    wrong = _different(trees[0][-1], trees[1][-1])
    for size, mine, other in reversed(list(zip((*RANGES, None), trees[0], trees[1]))):
        start = F.lit(0).cast("long") if size is None else F.col("offset") - F.col("offset") % size
        inside = wrong.select("file", F.col("offset").alias("parent"))
        mine, other = (x.withColumn("parent", start).join(inside, ["file", "parent"], "left_semi").drop("parent")
                       for x in (mine, other))
        wrong = stage(_different(mine, other), "differences")
    fault = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("altered")
    return wrong.select("file", "offset", fault.alias("fault"))
