"""Deduction validity intervals: mandatory grants, attach/detach islands,
direct detach requests and the temporal (valid-at) join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.dates import first_friday_after
from paygrid.functions.text import name_key
from paygrid.operators.ranking import next_in_key

NOT_ACTIVE = 50001


def _zero_amount() -> F.Column:
    return F.lit(0).cast("decimal(12,2)")

UNKNOWN_DEDUCTION = 50008

_VALIDITY_COLUMNS = ["document", "deduction_name", "start_date", "end_date", "fixed_amount"]


def valid_on(day, start="start_date", end="end_date") -> F.Column:
    """Half-open validity: start <= day < end, open when end is null."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.col(start) <= d) & (F.col(end).isNull() | (F.col(end) > d))


def mandatory_grants(roster: DataFrame, deduction_types: DataFrame) -> DataFrame:
    """Every employee gets each mandatory deduction kind from its hire date.

    The mandatory kinds form a tiny catalog list; it is attached to each
    employee as an array from a scalar subquery and exploded, so the plan
    has no join at all."""
    kinds = (deduction_types.where("is_mandatory")
             .agg(F.array_sort(F.collect_set("deduction_name")).alias("k")))
    return (roster.select("document", "hire_date")
            .withColumn("deduction_name", F.explode(kinds.scalar()))
            .select("document", "deduction_name", F.col("hire_date").alias("start_date"),
                    F.lit(None).cast("date").alias("end_date"), _zero_amount().alias("fixed_amount")))


def _resolved_ops(ops: DataFrame, roster: DataFrame, deduction_types: DataFrame) -> DataFrame:
    """Deduction ops of hired employees for known non-mandatory kinds."""
    kinds = F.broadcast(deduction_types.where(~F.col("is_mandatory"))
                        .select("deduction_key", F.col("deduction_name").alias("kind")))
    return (ops.withColumn("deduction_key", name_key("deduction_name"))
            .join(kinds, "deduction_key")
            .join(roster.select("document", "hire_op_date"), "document")
            .where(F.col("hire_op_date") <= F.col("op_date"))
            .withColumn("act", F.lower(F.trim("action")))
            .where(F.col("act").isin("attach", "detach")))


def op_intervals(ops: DataFrame, roster: DataFrame, deduction_types: DataFrame) -> DataFrame:
    """Validity intervals from attach/detach ops (gaps and islands).

    After an attach the kind is open and after a detach it is closed,
    whatever the previous state, so an op changes the state exactly when its
    action differs from the previous op's action.  Those state changes
    alternate attach/detach; each effective attach opens [F, next F) where F
    is the first Friday after the op date.  Previous and next ops are found
    month by month (``next_in_key``), so no window spans all ops of one
    (employee, kind)."""
    r = (_resolved_ops(ops, roster, deduction_types)
         .withColumn("act_rank", F.when(F.col("act") == "attach", 0).otherwise(1)))
    order = ["op_date", "act_rank", "feed_file", "seq"]
    month = F.trunc("op_date", "MM")
    changes = (next_in_key(r, ["document", "kind"], order, month, ["act"], previous=True)
               .where(F.col("act") != F.coalesce("prev_act", F.lit("detach")))
               .withColumn("eff", first_friday_after("op_date")))
    return (next_in_key(changes, ["document", "kind"], order, month, ["eff"])
            .where(F.col("act") == "attach")
            .select("document", F.col("kind").alias("deduction_name"), F.col("eff").alias("start_date"),
                    F.col("next_eff").alias("end_date"),
                    F.coalesce(F.col("fixed_amount"), _zero_amount()).cast("decimal(12,2)").alias("fixed_amount")))


def deduction_validity(grants: DataFrame, intervals: DataFrame) -> DataFrame:
    return grants.select(*_VALIDITY_COLUMNS).unionByName(intervals.select(*_VALIDITY_COLUMNS))


def valid_op_events(ops: DataFrame, roster: DataFrame, deduction_types: DataFrame) -> DataFrame:
    """Attach/detach ops that are logged as audit events (even when they
    change nothing)."""
    return _resolved_ops(ops, roster, deduction_types).select(
        "op_date", "document", "act", F.col("kind").alias("deduction_name"))


def in_force_at_week(spine: DataFrame, validity: DataFrame) -> DataFrame:
    """Temporal join: intervals of each employee in force on the week's Friday.

    An equi-join on document with the half-open range as residual predicate:
    Spark plans it as a hash or sort-merge join, never a nested loop."""
    v = validity.select("document", "deduction_name", "start_date", "end_date", "fixed_amount")
    return (spine.select("document", "week_start").join(v, "document")
            .where(valid_on("week_start"))
            .select("document", "week_start", "deduction_name", "start_date", "end_date", "fixed_amount"))


def detach_direct(requests: DataFrame, roster: DataFrame, attach_ops: DataFrame,
                  grants: DataFrame, deduction_types: DataFrame) -> DataFrame:
    """Direct detach requests with end date = op date, mandatory kinds too.

    Intervals come from the attaches and the mandatory grants; without
    detaches each (employee, kind) has at most one open interval, so the
    first successful request for a pair closes it and later ones close
    nothing."""
    opened = (op_intervals(attach_ops, roster, deduction_types)
              .unionByName(grants.select(*_VALIDITY_COLUMNS))
              .where(F.col("end_date").isNull())
              .groupBy("document", F.col("deduction_name").alias("kind"))
              .agg(F.count(F.lit(1)).cast("int").alias("n_open")))
    kinds = F.broadcast(deduction_types.select("deduction_key", F.col("deduction_name").alias("kind")))
    emp = roster.select("document", "hire_op_date", "terminate_date")
    r = (requests.withColumn("deduction_key", name_key("deduction_name"))
         .join(kinds, "deduction_key", "left")
         .join(emp, "document", "left"))
    active = (F.col("hire_op_date").isNotNull() & (F.col("hire_op_date") <= F.col("op_date"))
              & (F.col("terminate_date").isNull() | (F.col("terminate_date") > F.col("op_date"))))
    code = (F.when(~active, F.lit(NOT_ACTIVE)).when(F.col("kind").isNull(), F.lit(UNKNOWN_DEDUCTION))
            .otherwise(F.lit(0)))
    r = r.withColumn("code", code.cast("int")).withColumn("ord", F.struct("op_date", "feed_file", "seq"))
    first_ok = (r.where(F.col("code") == 0).groupBy("document", "kind")
                .agg(F.min("ord").alias("first_ord")))
    return (r.join(first_ok, ["document", "kind"], "left").join(opened, ["document", "kind"], "left")
            .select("feed_file", "seq", "document", "deduction_name", "code",
                    F.when((F.col("code") == 0) & (F.col("ord") == F.col("first_ord")),
                           F.coalesce("n_open", F.lit(0)))
                    .otherwise(F.lit(0)).cast("int").alias("n_closed")))
