"""Weekly and monthly payroll: worklist, header rows, gross, deductions, net."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.functions.dates import friday_on_or_before, is_thursday
from paygrid.operators.deductions import valid_on
from paygrid.operators.ranking import position_in_group


def _days(n: int) -> F.Column:
    return F.expr(f"INTERVAL {n} DAYS")


def thursday_rollover(roster: DataFrame, dates: DataFrame) -> DataFrame:
    """(op_date, document) for every Thursday op date on which an employee is
    on the books (hired on or before, not terminated before).

    Each employee's Thursdays are generated from its own hire/termination
    span with ``sequence`` and matched against the processed dates by an
    equi-join, so there is no employee x date cross product."""
    last_day = dates.agg(F.max("op_date")).scalar()
    thursdays = dates.where(is_thursday("op_date")).select("op_date")
    first_thu = F.next_day(F.date_sub("hire_op_date", 1), "THU")
    last = F.least(F.coalesce("terminate_date", last_day), last_day)
    span = F.when(first_thu <= last, F.sequence(first_thu, last, _days(7))).otherwise(F.array().cast("array<date>"))
    return (roster.select("document", F.explode(span).alias("op_date"))
            .join(thursdays, "op_date", "left_semi"))


def handled_pairs(op_rows: DataFrame, roster: DataFrame, dates: DataFrame) -> DataFrame:
    """(op_date, document) pairs the daily run handles: any op that day, plus
    the Thursday roll-over of employees on the books (not deduplicated)."""
    touched = op_rows.select("op_date", "document")
    return touched.unionByName(thursday_rollover(roster, dates))


def close_worklist(pairs: DataFrame) -> DataFrame:
    """Employees handled per op date with their processing order (rank of
    the document among that date's documents).  A Thursday holds every
    employee on the books, so the numbering is distributed rather than one
    window per date."""
    ranked = position_in_group(pairs.distinct(), "op_date", "document", "order_no")
    return ranked.select("op_date", "document", "order_no", is_thursday("op_date").alias("thursday"))


def _days_of_week(pairs: DataFrame, name: str) -> DataFrame:
    """(document, week_start) with the op dates of that week as seven bits,
    Friday's the lowest."""
    week = friday_on_or_before("op_date")
    day = F.call_function("shiftleft", F.lit(1), F.datediff("op_date", week))
    return pairs.groupBy("document", week.alias("week_start")).agg(F.bit_or(day).alias(name))


def payroll_spine(pairs: DataFrame, rejects: DataFrame, roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekly payroll header rows and whether each week is closed.

    A handled, non-rejected (op_date, document) pair of a hired employee
    opens the week containing the date; on a Thursday it also opens next
    week unless the employee is gone by then.  A week is closed when the
    employee is handled on its Thursday.  The days of a week travel as bits of
    one number, so pairs shrink to employee-weeks before anything is joined."""
    handled = _days_of_week(pairs, "handled").join(_days_of_week(rejects, "rejected"), ["document", "week_start"], "left")
    days = F.col("handled").bitwiseAND(F.bitwise_not(F.coalesce("rejected", F.lit(0))))
    before_hire = F.greatest(F.datediff("hire_op_date", "week_start"), F.lit(0))
    thursday = F.date_add("week_start", 6)
    hired = (handled.select("document", "week_start", days.alias("days"))
             .join(roster.select("document", "hire_op_date", "terminate_date"), "document")
             .where((F.col("hire_op_date") <= thursday) & (F.call_function("shiftright", "days", before_hire) != 0))
             .withColumn("closes", F.col("days") >= 1 << 6))
    cur = F.struct("week_start", "closes")
    nxt = F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(False).alias("closes"))
    stays = F.col("closes") & (F.col("terminate_date").isNull() | (F.col("terminate_date") > thursday))
    opened = hired.select("document", F.explode(F.when(stays, F.array(cur, nxt)).otherwise(F.array(cur))).alias("w"))
    cal = calendar.select("week_start", "week_end", "month_start")
    return (opened.select("document", "w.*").groupBy("document", "week_start").agg(F.bool_or("closes").alias("closed"))
            .join(cal, "week_start")
            .select("document", "week_start", "week_end", "month_start", "closed"))


def weekly_gross(priced: DataFrame) -> DataFrame:
    return (priced.groupBy("document", F.col("pay_week").alias("week_start"))
            .agg(F.sum("ordinary_hours").cast("long").alias("ordinary_hours"),
                 F.sum("normal_hours").cast("long").alias("normal_hours"),
                 F.sum("double_hours").cast("long").alias("double_hours"),
                 F.sum("gross").cast("decimal(16,2)").alias("gross")))


def charged_amount() -> F.Column:
    """What a deduction takes from a week with columns gross, is_pct, rate,
    fixed_amount and month_thursdays."""
    pct = F.round(F.coalesce("gross", F.lit(0).cast("decimal(16,2)")) * F.col("rate"), 2)
    fixed = F.round(F.col("fixed_amount") / F.nullif(F.col("month_thursdays"), F.lit(0)), 2)
    return F.when(F.coalesce("is_pct", F.lit(False)), pct).otherwise(fixed).cast("decimal(14,2)")


def deduction_charges(spine: DataFrame, validity: DataFrame, last_marks: DataFrame,
                      gross: DataFrame, deduction_types: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deductions charged at each closed week, attached to its last mark.

    Percentage kinds charge the week's gross times the rate; fixed kinds
    spread the fixed amount over the Thursdays of the week's month."""
    closed = spine.where("closed").select("document", "week_start")
    v = validity.select("document", "deduction_name", "start_date", "end_date", "fixed_amount")
    kinds = F.broadcast(deduction_types.select("deduction_name", "is_pct", "rate"))
    cal = F.broadcast(calendar.select("week_start", "month_start", "month_thursdays"))
    lm = last_marks.select("document", "week_start", F.col("entry_date").alias("mark_entry_date"))
    g = gross.select("document", "week_start", "gross")
    c = (closed.join(lm, ["document", "week_start"]).join(g, ["document", "week_start"], "left")
         .join(v, "document").where(valid_on("week_start"))
         .join(kinds, "deduction_name", "left")
         .join(cal, "week_start"))
    return c.select("document", "week_start", "deduction_name", F.coalesce("is_pct", F.lit(False)).alias("is_pct"),
                    "rate", charged_amount().alias("amount"),
                    "mark_entry_date", "month_start")


def weekly_payroll(spine: DataFrame, gross: DataFrame, charges: DataFrame) -> DataFrame:
    ded = charges.groupBy("document", "week_start").agg(F.sum("amount").alias("deductions"))
    zero = F.lit(0)
    j = (spine.join(gross, ["document", "week_start"], "left")
         .join(ded, ["document", "week_start"], "left"))
    g = F.coalesce("gross", zero).cast("decimal(16,2)")
    d = F.coalesce("deductions", zero).cast("decimal(16,2)")
    return j.select("document", "week_start", "week_end",
                    F.coalesce("ordinary_hours", zero).cast("long").alias("ordinary_hours"),
                    F.coalesce("normal_hours", zero).cast("long").alias("normal_hours"),
                    F.coalesce("double_hours", zero).cast("long").alias("double_hours"),
                    g.alias("gross"), d.alias("deductions"), (g - d).cast("decimal(16,2)").alias("net"),
                    "closed", "month_start")


def monthly_payroll(weekly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Closed weeks rolled into commercial months (a pure aggregation, so a
    re-run gives the same rows)."""
    months = F.broadcast(calendar.select("month_start", "month_end").distinct())
    return (weekly.where("closed")
            .groupBy("document", "month_start")
            .agg(F.sum("gross").cast("decimal(18,2)").alias("gross"),
                 F.sum("deductions").cast("decimal(18,2)").alias("deductions"),
                 F.sum("net").cast("decimal(18,2)").alias("net"),
                 F.count(F.lit(1)).cast("int").alias("n_weeks"))
            .join(months, "month_start")
            .select("document", "month_start", "month_end", "gross", "deductions", "net", "n_weeks"))


def deduction_by_month(spine: DataFrame, validity: DataFrame, charges: DataFrame) -> DataFrame:
    """Deduction totals per (employee, month, kind), with zero rows for kinds
    in force when a week closes."""
    closed = spine.where("closed").select("document", "week_end", "month_start")
    v = validity.select("document", "deduction_name", "start_date", "end_date")
    in_force = (closed.join(v, "document")
                .where(valid_on(F.date_add("week_end", 1)))
                .select("document", "week_end", "month_start", "deduction_name"))
    nxt = spine.select("document", F.date_sub("week_start", 1).alias("week_end"),
                       F.col("month_start").alias("next_month"))
    created = (in_force.select("document", "month_start", "deduction_name")
               .unionByName(in_force.join(nxt, ["document", "week_end"])
                            .select("document", F.col("next_month").alias("month_start"), "deduction_name"))
               .distinct())
    sums = charges.groupBy("document", "month_start", "deduction_name").agg(F.sum("amount").alias("s"))
    return (created.join(sums, ["document", "month_start", "deduction_name"], "left")
            .select("document", "month_start", "deduction_name",
                    F.coalesce("s", F.lit(0)).cast("decimal(16,2)").alias("amount")))


def running_balance(movement_fact: DataFrame, charges: DataFrame) -> DataFrame:
    """Per (employee, pay week) ledger: earnings then charges, with a running
    balance that ends at the week's net."""
    earn = movement_fact.select("document", F.col("pay_week").alias("week_start"),
                                F.lit(0).alias("sec"), "entry_date", "movement_type_id",
                                F.lit(None).cast("string").alias("dname"),
                                F.col("movement_name").alias("kind"), F.col("amount").cast("decimal(14,2)"))
    ded = charges.select("document", "week_start", F.lit(1).alias("sec"),
                         F.lit(None).cast("date").alias("entry_date"),
                         F.lit(None).cast("int").alias("movement_type_id"),
                         F.col("deduction_name").alias("dname"), F.col("deduction_name").alias("kind"),
                         (-F.col("amount")).cast("decimal(14,2)").alias("amount"))
    w = Window.partitionBy("document", "week_start").orderBy("sec", "entry_date", "movement_type_id", "dname")
    return (earn.unionByName(ded)
            .withColumn("line_no", F.row_number().over(w).cast("int"))
            .withColumn("balance", F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0))
                        .cast("decimal(16,2)"))
            .select("document", "week_start", "line_no", "kind", "amount", "balance"))
