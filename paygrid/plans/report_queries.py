"""Report and analytics entry points: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import analytics as an
from paygrid.operators import reports as rep
from paygrid.plans.model import PayrollModel


def _m(spark: SparkSession, data_dir: str, upto: str | None = "charges") -> PayrollModel:
    """The folder's model with its payroll tables staged up to ``upto``
    (independent tables written concurrently)."""
    m = PayrollModel.for_dir(spark, data_dir)
    return m.prepare(upto) if upto else m


def report_employee_list(spark: SparkSession, data_dir: str, name_filter: str | None = None) -> DataFrame:
    """Employees with document, name and job, optionally name-filtered."""
    return rep.employee_list(_m(spark, data_dir, None).roster, name_filter)


def report_weekly_payrolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly payroll with ISO dates, gross and hour buckets."""
    m = _m(spark, data_dir)
    return rep.weekly_listing(m.weekly, m.roster)


def report_weekly_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest weekly payrolls of every employee."""
    return rep.weekly_top(_m(spark, data_dir).weekly)


def report_monthly_top12(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve latest commercial months of every employee, from weekly rows."""
    return rep.monthly_top(_m(spark, data_dir).weekly)


def report_week_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week detail: earning movements of each mark by entry-date week."""
    m = _m(spark, data_dir, 'attendance')
    return rep.week_movements(m.timed_movements, m.deduction_types)


def report_week_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week detail: deductions charged by kind."""
    return rep.week_deductions(_m(spark, data_dir).charges)


def report_month_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month detail: deductions by kind, placed by their mark's date."""
    m = _m(spark, data_dir)
    placed = m.month_of(m.charges.withColumnRenamed("month_start", "charged_month"), "mark_entry_date")
    placed = placed.withColumnRenamed("month_start", "mark_month").withColumnRenamed("charged_month", "month_start")
    return rep.month_deductions(placed)


def payroll_export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly deduction details as display text."""
    return rep.export_text(report_week_deductions(spark, data_dir))


def error_text_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of every code the jobs produce."""
    from paygrid.plans import access_queries as aq
    from paygrid.plans import payroll_queries as pq
    m = _m(spark, data_dir)
    codes = (m.rejects.select("code")
             .unionByName(pq.hire_result_codes(spark, data_dir).select("code"))
             .unionByName(pq.deduction_detach_direct(spark, data_dir).select("code"))
             .unionByName(aq.login_replay(spark, data_dir).select("code")))
    return rep.error_texts(codes, m.error_texts)


def labor_cost_by_job_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and gross by job and pay week."""
    m = _m(spark, data_dir, 'attendance')
    return an.labor_cost_by_job_week(m.weekly_gross, m.roster)


def overtime_by_shift_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overtime hours and cost by shift type and commercial month."""
    m = _m(spark, data_dir, 'attendance')
    return an.overtime_by_shift_month(m.priced, m.calendar)


def holiday_premium_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-paid overtime hours and cost per calendar day."""
    m = _m(spark, data_dir, 'attendance')
    return an.holiday_premium_by_day(m.overtime_hours, m.roster, m.holidays)


def deduction_register_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deductions withheld per commercial month and kind."""
    return an.deduction_register_month(_m(spark, data_dir).charges)


def headcount_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active headcount, hires and terminations per week and job."""
    m = _m(spark, data_dir, 'roster')
    return an.headcount_by_week(m.roster, m.calendar)


def late_mark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late clock marks are reported, per pay week of the op date."""
    return an.late_mark_report(_m(spark, data_dir, None).accepted["clock_mark"].distinct())


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals against the assigned shift start."""
    m = _m(spark, data_dir, 'attendance')
    return an.schedule_adherence(m.attendance)


def approx_weekly_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of weekly hours."""
    return an.weekly_hours_quantiles(_m(spark, data_dir, 'attendance').weekly_gross)


def payroll_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible ~1 % stratified sample of counted marks."""
    m = _m(spark, data_dir, 'attendance')
    return an.audit_sample(m.mark_pricing, m.roster)


def payroll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-weeks where paid gross differs from shown movements."""
    m = _m(spark, data_dir, 'attendance')
    return an.reconciliation(m.weekly_gross, m.movement_fact)


def payroll_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll invariant checks, one row per rule."""
    m = _m(spark, data_dir)
    return an.quality_checks(m.weekly, m.mark_pricing, m.movement_fact, m.validity, m.calendar,
                             m.deduction_types, m.assignment)


def unpriced_marks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason each clock mark is not paid."""
    m = _m(spark, data_dir, 'attendance')
    return an.unpriced_marks(m.tables["clock_mark"], m.file_validation, m.rejects, m.roster,
                             m.assignment, m.calendar, m.attendance)


def overtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-weeks with overtime above the 90th percentile of their job
    that week."""
    m = _m(spark, data_dir, "attendance")
    return an.overtime_outliers(m.weekly_gross, m.roster)
