"""Workforce and payroll analytics over the payroll facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.dates import at_time_of_day, boundary_minutes, friday_on_or_before
from paygrid.operators.deductions import valid_on


def labor_cost_by_job_week(gross: DataFrame, roster: DataFrame) -> DataFrame:
    return (gross.join(roster.select("document", "job_name"), "document")
            .groupBy("job_name", "week_start")
            .agg(F.count_distinct("document").alias("employees"),
                 F.sum("ordinary_hours").cast("long").alias("ordinary_hours"),
                 F.sum("normal_hours").cast("long").alias("normal_hours"),
                 F.sum("double_hours").cast("long").alias("double_hours"),
                 F.sum("gross").cast("decimal(18,2)").alias("gross")))


def overtime_by_shift_month(priced: DataFrame, calendar: DataFrame) -> DataFrame:
    months = F.broadcast(calendar.select(F.col("week_start").alias("sched_week"), "month_start"))
    return (priced.join(months, "sched_week")
            .groupBy("shift_name", "month_start")
            .agg(F.count(F.lit(1)).alias("marks"),
                 F.count_if((F.col("normal_hours") + F.col("double_hours")) > 0).alias("marks_with_overtime"),
                 F.sum("normal_hours").cast("long").alias("normal_hours"),
                 F.sum("double_hours").cast("long").alias("double_hours"),
                 F.sum("normal_amount").cast("decimal(18,2)").alias("normal_amount"),
                 F.sum("double_amount").cast("decimal(18,2)").alias("double_amount")))


def holiday_premium_by_day(hours: DataFrame, roster: DataFrame, holidays: DataFrame) -> DataFrame:
    wage2 = (F.round(F.col("hourly_wage"), 2) * F.lit(2)).cast("decimal(16,2)")
    hol = F.broadcast(holidays.select(F.col("day"), F.lit(True).alias("is_holiday")))
    return (hours.where("is_double").withColumn("day", F.to_date("hour_start"))
            .join(roster.select("document", "hourly_wage"), "document", "left")
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("hours"), F.count_distinct("document").alias("employees"),
                 F.sum(wage2).cast("decimal(18,2)").alias("amount"))
            .join(hol, "day", "left")
            .select("day", F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"), "hours",
                    "employees", "amount"))


def deduction_register_month(charges: DataFrame) -> DataFrame:
    return (charges.groupBy("month_start", "deduction_name")
            .agg(F.count_distinct("document").alias("employees"), F.count(F.lit(1)).alias("charges"),
                 F.sum("amount").cast("decimal(18,2)").alias("amount")))


def headcount_by_week(roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """Active headcount, hires and terminations per pay week and job.

    Each employee is expanded over the Friday-aligned weeks its employment
    touches (``sequence`` over its own span) and equi-joined to the
    calendar, so there is no employee x week cross product."""
    weeks = calendar.select("week_start", "week_end")
    last = weeks.agg(F.max("week_start")).scalar()
    first_week = friday_on_or_before("hire_op_date")
    end = F.least(F.coalesce(friday_on_or_before("terminate_date"), last), last)
    span = F.when(first_week <= end, F.sequence(first_week, end, F.expr("INTERVAL 7 DAYS"))) \
        .otherwise(F.array().cast("array<date>"))
    e = (roster.select("document", "job_name", "hire_op_date", "terminate_date",
                       F.explode(span).alias("week_start"))
         .join(F.broadcast(weeks), "week_start"))
    inw = lambda c: F.col(c).between(F.col("week_start"), F.col("week_end"))
    active = (F.col("hire_op_date") <= F.col("week_end")) & (
        F.col("terminate_date").isNull() | (F.col("terminate_date") >= F.col("week_start")))
    return (e.groupBy("week_start", "job_name")
            .agg(F.count_if(active).alias("active"), F.count_if(inw("hire_op_date")).alias("hires"),
                 F.count_if(F.coalesce(inw("terminate_date"), F.lit(False))).alias("terminations"))
            .where((F.col("active") > 0) | (F.col("hires") > 0) | (F.col("terminations") > 0)))


def late_mark_report(marks: DataFrame) -> DataFrame:
    lag = F.datediff("op_date", F.to_date("entry_ts"))
    return (marks.where(F.col("entry_ts").isNotNull())
            .withColumn("lag", lag)
            .groupBy(friday_on_or_before("op_date").alias("pay_week"))
            .agg(F.count(F.lit(1)).alias("marks"), F.count_if(F.col("lag") == 0).alias("same_day"),
                 F.count_if(F.col("lag") == 1).alias("next_day"), F.count_if(F.col("lag") >= 2).alias("late"),
                 F.count_if(F.col("lag") < 0).alias("early"), F.max("lag").cast("int").alias("max_lag")))


def schedule_adherence(attendance: DataFrame) -> DataFrame:
    s = at_time_of_day(F.col("entry_date"), F.col("start_s"))
    late = F.greatest(F.lit(0), boundary_minutes(s, F.col("entry_ts")))
    return (attendance.withColumn("late", late)
            .groupBy("document", "sched_week")
            .agg(F.count(F.lit(1)).alias("marks"), F.count_if(F.col("late") > 0).alias("late_marks"),
                 F.sum("late").cast("long").alias("total_late_minutes"),
                 F.max("late").cast("long").alias("max_late_minutes")))


def weekly_hours_quantiles(gross: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of weekly hours per week.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation), so no week's values are ever gathered in one place; an
    accuracy of 10000 bounds the rank error by 0.01 % of n."""
    total = (F.col("ordinary_hours") + F.col("normal_hours") + F.col("double_hours")).cast("long")
    q = F.percentile_approx(total, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (gross.groupBy("week_start").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("week_start", "n", F.col("q")[0].cast("long").alias("q25"),
                    F.col("q")[1].cast("long").alias("q50"), F.col("q")[2].cast("long").alias("q75"),
                    F.col("q")[3].cast("long").alias("q90")))


def audit_sample(priced: DataFrame, roster: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible ~1 % sample of counted marks per (job, pay week).

    Each row is kept when a hash of its key and the seed falls below the
    fraction: independent per row, identical on every rerun and cluster
    layout (unlike ``sample``, which depends on partitioning)."""
    u = (F.xxhash64(F.col("document"), F.col("entry_date"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    return (priced.join(roster.select("document", "job_name"), "document")
            .where(u < F.lit(fraction))
            .select("document", "entry_date", "job_name", "pay_week", "gross"))


def reconciliation(gross: DataFrame, movement_fact: DataFrame) -> DataFrame:
    shown = (movement_fact.groupBy("document", F.col("sched_week").alias("week_start"))
             .agg(F.sum("amount").alias("movements_shown")))
    paid = gross.select("document", "week_start", F.col("gross").alias("gross_paid"))
    z = F.lit(0)
    j = paid.join(shown, ["document", "week_start"], "full_outer")
    gp = F.coalesce("gross_paid", z).cast("decimal(16,2)")
    ms = F.coalesce("movements_shown", z).cast("decimal(16,2)")
    return (j.select("document", "week_start", gp.alias("gross_paid"), ms.alias("movements_shown"),
                     (gp - ms).cast("decimal(16,2)").alias("difference"))
            .where(F.col("difference") != 0))


def quality_checks(weekly: DataFrame, priced: DataFrame, movement_fact: DataFrame, validity: DataFrame,
                   calendar: DataFrame, deduction_types: DataFrame, assignment: DataFrame) -> DataFrame:
    """Invariant checks of the payroll, one row per rule."""
    r1 = weekly.where(F.col("net") != F.col("gross") - F.col("deductions")).agg(F.count(F.lit(1)).alias("v"))
    msum = movement_fact.groupBy("document", "entry_date").agg(F.sum("amount").alias("s"))
    r2 = (priced.join(msum, ["document", "entry_date"], "left")
          .where(F.coalesce("s", F.lit(0)) != F.col("gross")).agg(F.count(F.lit(1)).alias("v")))
    # Pairs of non-empty intervals of one (document, kind) that overlap, without
    # listing them: the starts before an interval's end are those of the
    # intervals up to it, in order of start, and of the later ones it overlaps.
    from pyspark.sql import Window
    ne = validity.where(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    never = F.lit("9999-12-31").cast("date")
    ends = ne.select("document", "deduction_name", F.explode(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("start")),
        F.struct(F.coalesce("end_date", never).alias("day"), F.lit(0).alias("start")))).alias("e"))
    w = Window.partitionBy("document", "deduction_name").orderBy("e.day", "e.start").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("e.start")
    r3 = (ends.withColumn("started", F.sum("e.start").over(w)).groupBy("document", "deduction_name")
          .agg((F.sum(F.when(F.col("e.start") == 0, F.col("started"))) - n * (n + 1) / 2).alias("pairs"))
          .agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("v")))
    r4 = calendar.where(F.col("month_thursdays") < 1).agg(F.count(F.lit(1)).alias("v"))
    r5 = (deduction_types.groupBy(F.lower(F.rtrim("movement_name"))).agg(F.count(F.lit(1)).alias("n"))
          .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("v")))
    r6 = (assignment.groupBy("document", "week_start").agg(F.count(F.lit(1)).alias("n"))
          .where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("v")))
    rules = [("net_is_gross_minus_deductions", r1), ("movements_sum_to_gross", r2),
             ("validity_no_overlap", r3), ("month_has_thursday", r4),
             ("one_deduction_per_movement_kind", r5), ("one_shift_per_week", r6)]
    out = None
    for name, df in rules:
        d = df.select(F.lit(name).alias("rule"), F.col("v").cast("long").alias("violations"))
        out = d if out is None else out.unionByName(d)
    return out.withColumn("passed", F.col("violations") == 0)


def unpriced_marks(raw_marks: DataFrame, files: DataFrame, rejects: DataFrame, roster: DataFrame,
                   assignment: DataFrame, calendar: DataFrame, attendance: DataFrame) -> DataFrame:
    """Why each clock mark that is not the counted one for its employee-day
    is not paid (first applicable reason)."""
    m = raw_marks.dropDuplicates(["feed_file", "seq"]).withColumn("doc", F.rtrim("document"))
    counted = attendance.select("feed_file", "seq", F.lit(True).alias("counted"))
    acc = files.select("feed_file", F.col("accepted"))
    rj = rejects.select("op_date", F.col("document").alias("doc"), F.lit(True).alias("rejected"))
    emp = roster.select(F.col("document").alias("doc"), "hire_op_date")
    sched = assignment.select(F.col("document").alias("doc"), F.col("week_start").alias("sw"),
                              F.lit(True).alias("has_shift"))
    weeks = F.broadcast(calendar.select(F.col("week_start").alias("pw"), F.lit(True).alias("has_week")))
    j = (m.join(counted, ["feed_file", "seq"], "left")
         .where(F.col("counted").isNull())
         .join(acc, "feed_file", "left")
         .join(rj, ["op_date", "doc"], "left")
         .join(emp, "doc", "left")
         .withColumn("sw", friday_on_or_before(F.to_date("entry_ts")))
         .join(sched, ["doc", "sw"], "left")
         .withColumn("pw", friday_on_or_before("op_date"))
         .join(weeks, "pw", "left"))
    reason = (F.when(~F.coalesce("accepted", F.lit(False)), "refused_file")
              .when(F.col("rejected").isNotNull(), "rejected_day")
              .when(F.col("hire_op_date").isNull(), "unknown_employee")
              .when(F.col("hire_op_date") >= F.col("op_date"), "not_yet_hired")
              .when(F.col("has_shift").isNull(), "no_shift")
              .when(F.col("has_week").isNull(), "no_pay_week")
              .otherwise("duplicate"))
    return j.select("feed_file", "seq", "document", "op_date", reason.alias("reason"))


def overtime_outliers(gross: DataFrame, roster: DataFrame, quantile: float = 0.9,
                      accuracy: int = 10000) -> DataFrame:
    """Employee-weeks whose overtime hours (normal + double) exceed the
    ``quantile`` of overtime among all employees of the same job in that
    pay week - a supervision list.  The per-(job, week) threshold comes from
    ``percentile_approx`` (a mergeable sketch; no group is gathered in one
    place) and is joined back on (job, week)."""
    g = (gross.join(roster.select("document", "job_name"), "document")
         .withColumn("overtime_hours", (F.col("normal_hours") + F.col("double_hours")).cast("long")))
    limits = (g.groupBy("job_name", "week_start")
              .agg(F.percentile_approx("overtime_hours", quantile, accuracy).cast("long").alias("threshold"),
                   F.count(F.lit(1)).alias("employees")))
    return (g.join(limits, ["job_name", "week_start"])
            .where(F.col("overtime_hours") > F.col("threshold"))
            .select("document", "job_name", "week_start", "overtime_hours", "threshold", "employees", "gross"))
