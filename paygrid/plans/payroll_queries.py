"""Payroll query entry points: each takes (spark, data_dir) and returns a
DataFrame over the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import attendance as att
from paygrid.operators import catalog as cat
from paygrid.operators import deductions as ded
from paygrid.operators import roster as ros
from paygrid.operators import validation as val
from paygrid.plans.model import PayrollModel


def _m(spark: SparkSession, data_dir: str, upto: str | None = None) -> PayrollModel:
    m = PayrollModel.for_dir(spark, data_dir)
    return m.prepare(upto) if upto else m


# ---- catalog -------------------------------------------------------------

def catalog_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules broken by each catalog load and whether the load is accepted."""
    return _m(spark, data_dir).catalog_validation


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and apply the catalog loads in order, publish each set as
    its own table (refused loads logged), and return the current catalog."""
    from paygrid.plans.jobs import publish_catalog
    from paygrid.session import scratch_dir
    return publish_catalog(_m(spark, data_dir), scratch_dir(spark, "catalog"))


def dim_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-keyed catalog sets after update-then-insert across accepted loads."""
    return cat.upsert_by_id(_m(spark, data_dir).catalog_accepted)


def dim_upsert_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs, accounts (by name) and error texts (by code) after the loads."""
    return cat.upsert_by_name(_m(spark, data_dir).catalog_accepted)


def seed_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event kinds and accounts with the seed rows inserted when missing."""
    return cat.seed_insert_only(_m(spark, data_dir).catalog)


# ---- op validation -------------------------------------------------------

def op_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or refuse each daily operations file."""
    return _m(spark, data_dir).file_validation.select("feed_file", "op_date", "n_rows", "n_missing", "accepted")


def op_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-days rolled back whole, with code and catalog message,
    written to the reject table and read back."""
    from paygrid.plans.jobs import write_rejects
    from paygrid.session import scratch_dir
    return write_rejects(_m(spark, data_dir), scratch_dir(spark, "rejects"))


def op_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog resolution of job, shift and deduction names written in ops."""
    m = _m(spark, data_dir)
    return val.name_resolution(m.tables["hire_op"], m.tables["shift_op"], m.tables["deduction_op"],
                               m.jobs, m.shift_types, m.deduction_types)


def duplicate_op_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and key conflicts per op table."""
    return val.duplicate_report(_m(spark, data_dir).raw_ops)


# ---- calendar and dimensions ---------------------------------------------

def pay_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay weeks opened by Thursday op dates, with their commercial months."""
    return _m(spark, data_dir).calendar


def employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees from hire and termination ops (first hire wins)."""
    return _m(spark, data_dir).roster


def account_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login accounts after provisioning employee accounts."""
    return _m(spark, data_dir).account_links.select("username", "role", "n_employees", "active", "created_by")


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and linked employees of every login account."""
    m = _m(spark, data_dir)
    return ros.account_profile(m.account_links, m.roster)


def hire_result_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result code of the direct hire action for each hire request."""
    m = _m(spark, data_dir)
    return ros.hire_result_codes(m.tables["hire_op"], m.jobs)


def terminate_direct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each direct termination request (employee and account made
    inactive, one audit event per applied request) and return its code."""
    from paygrid.plans.jobs import apply_terminations
    from paygrid.session import scratch_dir
    m = _m(spark, data_dir)
    codes = ros.terminate_direct(m.accepted["terminate_op"].distinct(), m.roster)
    return apply_terminations(m, codes, scratch_dir(spark, "terminations"))


def shift_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shift per employee and pay week."""
    return _m(spark, data_dir).assignment


def mandatory_deduction_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mandatory deductions granted from each employee's hire date."""
    return _m(spark, data_dir).grants


def deduction_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-open validity intervals of every employee's deductions."""
    return _m(spark, data_dir).validity


def deduction_detach_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct detach requests applied with an explicit end date."""
    m = _m(spark, data_dir)
    ops = m.valid["deduction_op"].distinct()
    act = F.lower(F.trim("action"))
    return ded.detach_direct(ops.where(act == "detach"), m.roster, ops.where(act == "attach"),
                             m.grants, m.deduction_types)


def deduction_valid_at_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduction intervals in force on the Friday of each payroll week."""
    m = _m(spark, data_dir, "spine")
    return ded.in_force_at_week(m.spine, m.validity)


# ---- facts -----------------------------------------------------------------

def attendance_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted clock marks, one per employee and entry date."""
    return _m(spark, data_dir).attendance.select(*att.ATTENDANCE_COLUMNS)


def mark_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary, overtime and double-overtime hours and money per mark."""
    return _m(spark, data_dir).mark_pricing


def overtime_hour_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole overtime hour with its start and double flag."""
    return _m(spark, data_dir).overtime_hours


def movement_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earning movements: up to three per priced mark."""
    return _m(spark, data_dir).movement_fact


def mark_week_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay week and commercial month of every valid mark, by entry and op date."""
    from paygrid.operators.calendar import place_in_week
    m = _m(spark, data_dir)
    marks = (m.valid["clock_mark"].distinct().where(F.col("entry_ts").isNotNull())
             .withColumn("entry_date", F.to_date("entry_ts")))
    cal = F.broadcast(m.calendar)
    out = place_in_week(marks, "entry_date", cal, "sched")
    out = place_in_week(out, "op_date", cal, "pay")
    return out.select("feed_file", "seq", "document", "entry_date", "sched_week", "sched_month",
                      "op_date", "pay_week", "pay_month")


def last_mark_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's latest counted mark of each scheduled week."""
    return _m(spark, data_dir).last_marks


def close_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees handled per op date, in processing order."""
    return _m(spark, data_dir).worklist


def payroll_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly payroll header rows and their closed flag."""
    return _m(spark, data_dir).spine


def weekly_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly hours by class and gross per employee and pay week of the op date."""
    return _m(spark, data_dir).weekly_gross


def deduction_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deductions charged at each closed week."""
    return _m(spark, data_dir, "charges").charges


def weekly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly payroll with zero rows and unclosed weeks."""
    return _m(spark, data_dir, "charges").weekly.drop("month_start")


def monthly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed weeks rolled up into commercial months."""
    return _m(spark, data_dir, "charges").monthly


def deduction_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deductions per employee, commercial month and kind."""
    return _m(spark, data_dir, "charges").deduction_by_month


def running_gross_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ledger of earnings and charges with a running balance."""
    from paygrid.operators.payroll import running_balance
    m = _m(spark, data_dir, "charges")
    return running_balance(m.movement_fact, m.charges)
