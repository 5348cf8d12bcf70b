"""Distributed dense numbering inside very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.session import checkpoint_root


def position_in_group(df: DataFrame, group: str, order: str, out: str, partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its ``group`` by ascending
    ``order`` (ties broken arbitrarily; equals ``rank`` for unique keys).

    A plain window would put a whole group in one task, and one group here
    can hold every employee.  Instead the rows are range-partitioned on
    (group, order) so each task holds one contiguous slice, numbered
    locally; the slice sizes per (group, task) form a small table whose
    running sum gives each slice its offset.  Both read the same checkpoint
    of the slices: computed twice, their bounds could differ."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.repartitionByRange(n, F.col(group), F.col(order))
              .withColumn("_slice", F.spark_partition_id())).checkpoint()
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(order)))
    sizes = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select(group, "_slice", "_offset")), [group, "_slice"])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_slice", "_local", "_offset"))


def next_in_key(df: DataFrame, key, order: list, bucket: F.Column, fields: list[str],
                previous: bool = False) -> DataFrame:
    """For every row, ``fields`` of the next row of the same ``key`` in
    ``order`` (null for the last), as columns ``next_<field>``; with
    ``previous`` the row before instead, as ``prev_<field>``.  ``key`` is a
    column name or a list of them; ``order`` holds column names whose
    ascending order is the row order.

    ``bucket`` must be non-decreasing along ``order`` within a key (e.g. the
    hour of a timestamp).  The lead is taken inside (key, bucket) windows; a
    bucket's last row takes the first row of the key's next non-empty bucket
    from a per-(key, bucket) summary - one row per active bucket - so no
    window ever spans a whole key."""
    keys = [key] if isinstance(key, str) else list(key)
    b = df.withColumn("_bk", bucket)
    inner = Window.partitionBy(*keys, "_bk").orderBy(*order)
    packed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in fields]).alias("_f"))
    step = F.lag if previous else F.lead
    edge = F.max if previous else F.min
    out = b.withColumn("_nb", step(packed).over(inner))
    edges = (b.groupBy(*keys, "_bk").agg(edge(packed).alias("_edge"))
             .withColumn("_other", step("_edge").over(Window.partitionBy(*keys).orderBy("_bk")))
             .select(*keys, "_bk", "_other"))
    out = out.join(edges, [*keys, "_bk"]).withColumn("_nb", F.coalesce("_nb", "_other"))
    prefix = "prev" if previous else "next"
    return out.select(*df.columns, *[F.col(f"_nb._f.{f}").alias(f"{prefix}_{f}") for f in fields])
