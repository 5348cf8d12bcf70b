"""Shift assignment, counted clock marks and their pricing into hours and money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.dates import (at_time_of_day, boundary_minutes, epoch_micros, friday_on_or_before,
                                     is_sunday, is_thursday, plus_hours,
                                     whole_hours_between)
from paygrid.functions.text import name_key

# Pay rules: ordinary hours per mark are capped, overtime hours are paid at
# a premium, and overtime starting on a Sunday or holiday at double rate.
ORDINARY_CAP_HOURS = 8
OVERTIME_FACTOR = "1.5"
DOUBLE_FACTOR = "2"



def shift_assignment(shift_ops: DataFrame, roster: DataFrame, shift_types: DataFrame) -> DataFrame:
    """One shift per (document, pay week) from Thursday ops for the next week.

    Lowest (feed_file, seq) wins: a ``min`` over an ordering struct, which
    aggregates partially before the shuffle, so even a flood of ops for one
    employee-week collapses map-side.  The shift's start and end are carried
    also as seconds after midnight."""
    emp = roster.select("document", "hire_op_date", "terminate_date")
    ops = (shift_ops.where(is_thursday("op_date")
                           & (F.coalesce("week_start", F.date_add("op_date", 1)) == F.date_add("op_date", 1)))
           .join(emp, "document")
           .where((F.col("hire_op_date") <= F.col("op_date"))
                  & (F.col("terminate_date").isNull() | (F.col("terminate_date") > F.col("op_date"))))
           .withColumn("shift_key", name_key("shift_name"))
           .join(F.broadcast(shift_types.select("shift_key", F.col("shift_name").alias("cat_name"),
                                                "start_time", "end_time", "start_s", "end_s")), "shift_key")
           .withColumn("week_start", F.date_add("op_date", 1)))
    return (ops.groupBy("document", "week_start")
            .agg(F.min(F.struct("feed_file", "seq", "cat_name", "start_time", "end_time", "start_s", "end_s"))
                 .alias("w"))
            .select("document", "week_start", F.date_add("week_start", 6).alias("week_end"),
                    F.col("w.cat_name").alias("shift_name"), "w.start_time", "w.end_time", "w.start_s", "w.end_s"))


def attendance(marks: DataFrame, roster: DataFrame, assignment: DataFrame, calendar: DataFrame,
               rejects: DataFrame) -> DataFrame:
    """Counted marks: one per (document, entry date) among qualifying marks.

    Qualifying: not of a rejected employee-day, hired on an earlier op date, a
    shift for the week of the entry date, and an op date inside a pay week.  The
    winner has the earliest op date, then latest entry, then lowest (feed_file, seq).

    What marks are tested against is gathered into one row per employee first,
    with a shift for each week and the rejected days.  So marks, the largest
    table by far, are shuffled once, by document, before they get any further
    columns, and the winners are picked where the marks then lie.  ``explode``
    takes the one shift out before that, or all of them would be sorted along."""
    shift = F.struct("shift_name", "start_time", "end_time", "start_s", "end_s")
    shifts = assignment.groupBy("document").agg(
        F.map_from_entries(F.collect_list(F.struct("week_start", shift))).alias("shifts"))
    rejected = rejects.groupBy("document").agg(F.collect_list("op_date").alias("rejected"))
    emp = (roster.select("document", "hire_op_date", "hourly_wage").join(shifts, "document")
           .join(rejected, "document", "left"))
    weeks = calendar.select(F.col("week_start").alias("pay_week"))
    q = (marks.join(emp, "document")
         .where((F.col("hire_op_date") < F.col("op_date"))
                & ~F.coalesce(F.array_contains("rejected", F.col("op_date")), F.lit(False)))
         .withColumn("entry_date", F.to_date("entry_ts"))
         .select("document", "op_date", "feed_file", "seq", "entry_ts", "exit_ts", "entry_date", "hourly_wage",
                 F.explode(F.array(F.try_element_at("shifts", friday_on_or_before("entry_date")))).alias("shift"))
         .where(F.col("shift").isNotNull())
         .join(F.broadcast(weeks), friday_on_or_before("op_date") == F.col("pay_week"), "left_semi"))
    later_first = -epoch_micros("entry_ts")
    order = F.struct("op_date", later_first.alias("later_first"), "feed_file", "seq", "entry_ts", "exit_ts",
                     "shift", "hourly_wage")
    return (q.groupBy("document", "entry_date").agg(F.min(order).alias("m"))
            .select("document", "entry_date", "m.entry_ts", "m.exit_ts", "m.op_date",
                    friday_on_or_before("entry_date").alias("sched_week"),
                    friday_on_or_before("m.op_date").alias("pay_week"), "m.shift.shift_name", "m.feed_file", "m.seq",
                    "m.shift.start_time", "m.shift.end_time", "m.shift.start_s", "m.shift.end_s", "m.hourly_wage"))


ATTENDANCE_COLUMNS = ["document", "entry_date", "entry_ts", "exit_ts", "op_date", "sched_week",
                      "pay_week", "shift_name"]
# The counted-mark table also carries what pricing needs (shift times and
# current wage), so pricing is a projection of it with no further join.


def _shift_end(att: DataFrame) -> DataFrame:
    """Adds shift end E: entry date + end time, plus a day when the shift
    crosses midnight (end not after start)."""
    s = F.col("start_s")
    e = F.col("end_s")
    base = F.when(e <= s, F.date_add("entry_date", 1)).otherwise(F.col("entry_date"))
    return att.withColumn("shift_end", at_time_of_day(base, e)).withColumn("shift_start_s", s)


def with_shift_times(att: DataFrame) -> DataFrame:
    return _shift_end(att)


def holiday_days(holidays: DataFrame) -> F.Column:
    """Current holiday days as one array value (tiny catalog set), via a
    scalar subquery so the per-hour test needs no join."""
    return holidays.agg(F.coalesce(F.array_sort(F.collect_set("day")),
                                   F.array().cast("array<date>"))).scalar()


def _is_double_day(d, hol) -> F.Column:
    return is_sunday(d) | F.array_contains(hol, d)


_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def double_hour_count(shift_end: F.Column, n: F.Column, hol: F.Column) -> F.Column:
    """How many of the ``n`` overtime hours starting at shift_end + i hours
    start on a Sunday or holiday.

    When the hour starts span at most two dates (every realistic mark) the
    count is closed-form: ``c0`` hours start on the first date, the rest on
    the next.  Longer spans fall back to testing each hour in a
    higher-order ``filter``; CASE evaluates only the branch it takes."""
    first = F.to_date(shift_end)
    last = F.to_date(plus_hours(shift_end, n - 1))
    offset = epoch_micros(shift_end) - epoch_micros(first.cast("timestamp_ntz"))
    c0 = F.least(n, F.ceil((F.lit(_DAY_US) - offset) / F.lit(_HOUR_US))).cast("int")
    d0 = F.when(_is_double_day(first, hol), 1).otherwise(0)
    d1 = F.when(_is_double_day(F.date_add(first, 1), hol), 1).otherwise(0)
    each = F.size(F.filter(F.sequence(F.lit(0), n - 1),
                           lambda i: _is_double_day(F.to_date(plus_hours(shift_end, i)), hol)))
    return (F.when(n <= 0, F.lit(0))
            .when(F.datediff(last, first) <= 1, c0 * d0 + (n - c0) * d1)
            .otherwise(each))


def price_marks(att: DataFrame, holidays: DataFrame) -> DataFrame:
    """Hours and money per counted mark.

    ordinary = min(8, boundary minutes from entry to min(exit, shift end) div 60);
    overtime hour i runs [E+i h, E+(i+1) h) and counts when it ends by the
    exit; it is double when it starts on a Sunday or holiday.  The overtime
    hours are classified with a higher-order ``filter`` over
    ``sequence(0, n-1)`` inside the row, so no rows are exploded."""
    hol = holiday_days(holidays)
    wage = F.round(F.col("hourly_wage"), 2).cast("decimal(14,2)")
    t = with_shift_times(att).withColumn("_hol", hol)
    hol = F.col("_hol")
    ord_end = F.least(F.col("exit_ts"), F.col("shift_end"))
    ordinary = F.least(F.lit(ORDINARY_CAP_HOURS),
                       F.floor(F.greatest(F.lit(0), boundary_minutes("entry_ts", ord_end)) / 60)).cast("int")
    n_over = whole_hours_between("shift_end", "exit_ts")
    t = t.withColumn("n_over", n_over)
    n_double = double_hour_count(F.col("shift_end"), F.col("n_over"), hol)
    t = (t.withColumn("ordinary_hours", ordinary)
         .withColumn("double_hours", n_double.cast("int"))
         .withColumn("normal_hours", (F.col("n_over") - F.col("double_hours")).cast("int"))
         .withColumn("wage", wage))
    amt = lambda x: F.round(x, 2).cast("decimal(14,2)")
    t = (t.withColumn("ordinary_amount", amt(F.col("ordinary_hours") * F.col("wage")))
         .withColumn("normal_amount", amt(F.col("normal_hours") * F.col("wage")
                                          * F.lit(OVERTIME_FACTOR).cast("decimal(2,1)")))
         .withColumn("double_amount", amt(F.col("double_hours") * F.col("wage")
                                          * F.lit(DOUBLE_FACTOR).cast("decimal(1,0)"))))
    return t.withColumn("gross", (F.col("ordinary_amount") + F.col("normal_amount")
                                  + F.col("double_amount")).cast("decimal(14,2)")).drop("_hol", "wage")


PRICING_COLUMNS = ["document", "entry_date", "ordinary_hours", "normal_hours", "double_hours",
                   "ordinary_amount", "normal_amount", "double_amount", "gross", "sched_week", "pay_week"]


def overtime_hours(att: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per whole overtime hour of each counted mark."""
    hol = holiday_days(holidays)
    t = with_shift_times(att)
    n_over = whole_hours_between("shift_end", "exit_ts")
    return (t.where(n_over > 0)
            .select("document", "entry_date",
                    F.posexplode(F.sequence(F.lit(0), n_over - 1)).alias("hour_index", "_h"),
                    "shift_end")
            .withColumn("hour_start", plus_hours(F.col("shift_end"), F.col("hour_index")))
            .select("document", "entry_date", F.col("hour_index").cast("int"), "hour_start",
                    _is_double_day(F.to_date("hour_start"), hol).alias("is_double")))


def movements(priced: DataFrame, movement_types: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot priced marks into up to three earning movements (hours > 0),
    each with the mark's columns named in ``carried``."""
    names = F.broadcast(movement_types.select("movement_type_id", "movement_name"))
    long = priced.select(
        "document", "entry_date", "sched_week", "pay_week", *carried,
        F.explode(F.array(
            F.struct(F.lit(1).alias("movement_type_id"), F.col("ordinary_hours").alias("h"),
                     F.col("ordinary_amount").alias("a")),
            F.struct(F.lit(2).alias("movement_type_id"), F.col("normal_hours").alias("h"),
                     F.col("normal_amount").alias("a")),
            F.struct(F.lit(3).alias("movement_type_id"), F.col("double_hours").alias("h"),
                     F.col("double_amount").alias("a")))).alias("m"))
    return (long.where(F.col("m.h") > 0)
            .select("document", "entry_date", "m.movement_type_id", "sched_week", "pay_week", *carried,
                    F.col("m.h").cast("decimal(8,2)").alias("hours"), F.col("m.a").alias("amount"))
            .join(names, "movement_type_id", "left")
            .select("document", "entry_date", "movement_type_id", "movement_name", "hours", "amount",
                    "sched_week", "pay_week", *carried))


def last_mark_per_week(att: DataFrame) -> DataFrame:
    """Latest counted mark (by op date, then entry time) per scheduled week."""
    return (att.groupBy("document", F.col("sched_week").alias("week_start"))
            .agg(F.max_by(F.struct("entry_date", "entry_ts", "op_date"),
                          F.struct("op_date", "entry_ts")).alias("m"))
            .select("document", "week_start", "m.entry_date", "m.entry_ts", "m.op_date"))
