"""Operation-feed validation: file acceptance, valid rows, rejected days.

A daily operations file is refused whole when one of its rows lacks a
required attribute.  Within accepted files an employee-day (op_date,
document) is rejected whole when it names an unknown job (hire) or an
unknown shift (Thursday shift op for the next week); all ops of a rejected
pair are dropped while every other pair proceeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.dates import is_thursday
from paygrid.functions.text import name_key
from paygrid.sources.tables import OP_TABLES, REQUIRED_ATTRIBUTES

UNKNOWN_JOB = 51001
UNKNOWN_SHIFT = 51002


def distinct_ops(df: DataFrame) -> DataFrame:
    """Exact repeats once (a hash aggregation on all columns, partial
    map-side, so a file delivered many times shrinks before the shuffle)."""
    return df.distinct()


def _missing(name: str) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_ATTRIBUTES[name]])


def op_union(ops: dict[str, DataFrame]) -> DataFrame:
    """All op rows of the five tables in one frame with a ``kind`` column
    naming the table; columns a kind lacks are null.  Exact copies are kept
    here: every consumer either aggregates with first-wins rules that
    ignore copies or removes them itself where rows are counted."""
    parts = [ops[name].withColumn("kind", F.lit(name)) for name in OP_TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def refused_files(ops: dict[str, DataFrame]) -> DataFrame:
    """Files having a row that lacks a required attribute (the null tests
    are pushed into the Parquet scans, so only offending rows are read)."""
    parts = [ops[name].where(_missing(name)).select("feed_file") for name in OP_TABLES]
    return reduce(DataFrame.unionByName, parts).distinct()


def file_validation(ops: dict[str, DataFrame]) -> DataFrame:
    """One row per feed_file of the five op tables: counts and verdict."""
    parts = [distinct_ops(ops[name]).select("feed_file", "op_date", _missing(name).alias("missing"))
             for name in OP_TABLES]
    rows = reduce(DataFrame.unionByName, parts)
    return (rows.groupBy("feed_file")
            .agg(F.min("op_date").alias("op_date"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_if("missing").alias("n_missing"))
            .withColumn("accepted", F.col("n_missing") == 0))


def accepted_union(ops: dict[str, DataFrame], refused: DataFrame) -> DataFrame:
    """Rows of accepted files with documents without trailing blanks.
    ``refused`` is the (small, materialised) refused-file set, so the
    anti-join is planned as a broadcast and the op rows are never shuffled."""
    return (op_union(ops).join(refused, "feed_file", "left_anti")
            .withColumn("document", F.rtrim("document")))


def week_start_of_shift_op() -> F.Column:
    """Week a shift op assigns: its week_start attribute, else the next day."""
    return F.coalesce(F.col("week_start"), F.date_add("op_date", 1))


def failing_days(hires: DataFrame, shifts: DataFrame, jobs: DataFrame, shift_types: DataFrame,
                 keys: list[str]) -> DataFrame:
    """Employee-days that fail, with the first failing code; ``keys`` may tell
    files apart."""
    bad_hire = (hires.withColumn("job_key", name_key("job_name"))
                .join(jobs.select("job_key"), "job_key", "left_anti")
                .select(*keys, F.lit(UNKNOWN_JOB).alias("code")))
    bad_shift = (shifts.where(is_thursday("op_date")
                              & (week_start_of_shift_op() == F.date_add("op_date", 1)))
                 .withColumn("shift_key", name_key("shift_name"))
                 .join(shift_types.select("shift_key"), "shift_key", "left_anti")
                 .select(*keys, F.lit(UNKNOWN_SHIFT).alias("code")))
    return bad_hire.unionByName(bad_shift).groupBy(*keys).agg(F.min("code").alias("code"))


def rejected_days(hires: DataFrame, shifts: DataFrame, jobs: DataFrame,
                  shift_types: DataFrame, errors: DataFrame) -> DataFrame:
    """Employee-days rolled back whole, with code and message."""
    pairs = failing_days(hires, shifts, jobs, shift_types, ["op_date", "document"])
    return (pairs.join(F.broadcast(errors), "code", "left")
            .select("op_date", "document", F.col("code").cast("int").alias("code"), "message"))


def without_rejected(df: DataFrame, rejects: DataFrame) -> DataFrame:
    return df.join(rejects.select("op_date", "document"), ["op_date", "document"], "left_anti")


def name_resolution(hire_op: DataFrame, shift_op: DataFrame, deduction_op: DataFrame,
                    jobs: DataFrame, shift_types: DataFrame, deduction_types: DataFrame) -> DataFrame:
    """Catalog resolution of every name written in ops, refused files included."""
    def resolve(df, source, col, cat, entry_key, name_col):
        return (distinct_ops(df).select("feed_file", "seq", F.col(col).alias("raw_name"))
                .withColumn("_k", name_key("raw_name"))
                .join(F.broadcast(cat.select(name_key(name_col).alias("_k"), F.col(name_col).alias("resolved_name"),
                                             F.col(entry_key).alias("resolved_key"))), "_k", "left")
                .select(F.lit(source).alias("source"), "feed_file", "seq", "raw_name", "resolved_name", "resolved_key"))
    return (resolve(hire_op, "hire_op", "job_name", jobs, "job_key", "job_name")
            .unionByName(resolve(shift_op, "shift_op", "shift_name", shift_types, "shift_id", "shift_name"))
            .unionByName(resolve(deduction_op, "deduction_op", "deduction_name", deduction_types,
                                 "deduction_id", "deduction_name")))


def duplicate_report(ops: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats and key conflicts per op table, refused files included."""
    out = []
    keys = {
        "hire_op": [F.col("document")],
        "terminate_op": [F.col("document")],
        "shift_op": [F.col("document"), F.date_add("op_date", 1)],
        "clock_mark": [F.col("document"), F.to_date("entry_ts")],
        "deduction_op": [F.col("document"), F.col("op_date"), name_key("deduction_name"), F.col("action")],
    }
    for name in OP_TABLES:
        df = ops[name].withColumn("document", F.rtrim("document"))
        repeats = (df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*df.columns))).alias("count"))
                   .select(F.lit(name).alias("table_name"), F.lit("exact_repeat").alias("check"), "count"))
        conflicts = (df.select(*[k.alias(f"k{i}") for i, k in enumerate(keys[name])], F.struct(*df.columns).alias("p"))
                     .groupBy(*[f"k{i}" for i in range(len(keys[name]))])
                     .agg(F.count_distinct("p").alias("n"))
                     .agg(F.count_if(F.col("n") > 1).alias("count"))
                     .select(F.lit(name).alias("table_name"), F.lit("key_conflict").alias("check"), "count"))
        out += [repeats, conflicts]
    return reduce(DataFrame.unionByName, out)
