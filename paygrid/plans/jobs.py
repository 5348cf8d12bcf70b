"""Whole jobs that write tables: the payroll run, the report refresh, the
partitioned mark archive, pay slips and the audit log."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.functions.dates import friday_on_or_before
from paygrid.operators import access as acc
from paygrid.operators import deductions as ded
from paygrid.operators import reports as rep
from paygrid.operators.payroll import running_balance
from paygrid.operators.settlement import slip_tables
from paygrid.plans.model import PayrollModel


_SCHEMAS: dict[str, T.StructType] = {}


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite only the partitions ``df`` touches (whole table when
    unpartitioned); the table's schema is remembered for reading it back,
    so an empty table reads back as empty rather than failing.

    Rows are gathered by partition first, small ones together and large ones
    split, so the number of files follows the data, not the number of tasks."""
    w = df.hint("rebalance", *(partition_by or [])).write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(path)
    rest = [f for f in df.schema.fields if f.name not in (partition_by or [])]
    _SCHEMAS[path] = T.StructType(rest + [df.schema[c] for c in partition_by or []])


def read_back(spark: SparkSession, path: str) -> DataFrame:
    schema = _SCHEMAS.get(path)
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def _summary(spark: SparkSession, out_dir: str, tables: list[str]) -> DataFrame:
    parts = [read_back(spark, f"{out_dir}/{t}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in tables]
    return reduce(DataFrame.unionByName, parts)


# ---- mark archive ----------------------------------------------------------------

def write_marks_by_pay_week(marks: DataFrame, path: str) -> None:
    """Write clock marks (copies included) partitioned by the pay week of
    their op date; a rewrite replaces only the weeks it touches."""
    _write(marks.withColumn("pay_week", friday_on_or_before("op_date")), path, ["pay_week"])


def read_marks_by_pay_week(spark: SparkSession, path: str) -> DataFrame:
    schema = ("feed_file string, seq int, op_date date, document string, entry_ts timestamp_ntz, "
              "exit_ts timestamp_ntz, pay_week date")
    return spark.read.schema(schema).parquet(path)


# ---- payroll run -------------------------------------------------------------------

PAYROLL_TABLES = ["attendance", "movements", "weekly_payroll", "monthly_payroll", "deduction_by_month",
                  "deduction_charges", "rejects", "audit_log"]


FACT_PARTITIONS = {"attendance": "pay_week", "movements": "pay_week", "weekly_payroll": "week_start",
                   "monthly_payroll": "month_start", "deduction_by_month": "month_start", "deduction_charges": "week_start"}


def payroll_facts(m: PayrollModel) -> dict[str, DataFrame]:
    """The fact tables of a payroll run; each has the employee's document."""
    return {"attendance": m.attendance, "movements": m.movement_fact, "weekly_payroll": m.weekly.drop("month_start"),
            "monthly_payroll": m.monthly, "deduction_by_month": m.deduction_by_month, "deduction_charges": m.charges,
            "rejects": m.rejects}


def run_payroll(model: PayrollModel, out_dir: str) -> list[str]:
    """Compute and write every payroll fact of ``model`` under ``out_dir``.

    Facts are pure functions of the op tables and the catalog, so a re-run
    overwrites the same partitions with the same rows (nothing is added
    twice)."""
    for table, df in payroll_facts(model).items():
        _write(df, f"{out_dir}/{table}", [FACT_PARTITIONS[table]] if table in FACT_PARTITIONS else None)
    write_audit_log(model, out_dir)
    return PAYROLL_TABLES


def payroll_run_summary(spark: SparkSession, model: PayrollModel, out_dir: str) -> DataFrame:
    return _summary(spark, out_dir, run_payroll(model, out_dir))


# ---- report refresh ------------------------------------------------------------------

def refresh_reports(model: PayrollModel, out_dir: str) -> list[str]:
    """Rewrite every report table for all employees at once."""
    m = model
    charges = m.charges
    placed = m.month_of(charges.withColumnRenamed("month_start", "charged_month"), "mark_entry_date")
    placed = placed.withColumnRenamed("month_start", "mark_month").withColumnRenamed("charged_month", "month_start")
    week_ded = rep.week_deductions(charges)
    reports = {
        "employee_list": rep.employee_list(m.roster),
        "weekly_payrolls": rep.weekly_listing(m.weekly, m.roster),
        "weekly_top10": rep.weekly_top(m.weekly),
        "monthly_top12": rep.monthly_top(m.weekly),
        "week_movements": rep.week_movements(m.timed_movements, m.deduction_types),
        "week_deductions": week_ded,
        "month_deductions": rep.month_deductions(placed),
        "export_text": rep.export_text(week_ded),
    }
    for name, df in reports.items():
        _write(df, f"{out_dir}/{name}")
    return list(reports)


# ---- catalog publication -------------------------------------------------------------

def publish_catalog(model: PayrollModel, out_dir: str) -> DataFrame:
    """Validate every load, record each refused load once with the rules it
    breaks, and write each current catalog set as its own table
    (``catalog/set_name=<set>``).  Returns the published catalog read back."""
    spark = model.spark
    v = model.catalog_validation
    refused = (v.where(~F.col("accepted"))
               .groupBy("load_id").agg(F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("rule"))))
                                       .alias("failed_rules")))
    _write(refused, f"{out_dir}/catalog_load_rejects")
    _write(model.catalog, f"{out_dir}/catalog", ["set_name"])
    cols = ["set_name", "entry_key", "name", "hourly_wage", "start_time", "end_time", "day", "sign",
            "is_mandatory", "is_pct", "rate", "movement_name", "password_hash", "role", "message"]
    return read_back(spark, f"{out_dir}/catalog").select(*cols)


# ---- rejected employee-days ------------------------------------------------------------

def write_rejects(model: PayrollModel, out_dir: str) -> DataFrame:
    """Write the rejected employee-days with code and message; return them."""
    _write(model.rejects, f"{out_dir}/rejects")
    return read_back(model.spark, f"{out_dir}/rejects")


# ---- pay slips ---------------------------------------------------------------------------

def write_payslips(model: PayrollModel, out_dir: str) -> list[DataFrame]:
    """Write slips, their marks and their ledger lines as three tables by pay
    week; a re-run replaces the weeks it covers.  Returns them read back."""
    m = model
    tables = slip_tables(m.weekly, m.roster, m.priced, running_balance(m.movement_fact, m.charges))
    for name, df in tables.items():
        _write(df, f"{out_dir}/{name}", ["week_start"])
    return [read_back(m.spark, f"{out_dir}/{name}") for name in tables]


# ---- audit log ------------------------------------------------------------------------------

def write_audit_log(model: PayrollModel, out_dir: str) -> DataFrame:
    """Write the combined audit log into its table partitioned by event
    date (each run replaces the dates it covers, so re-runs add nothing);
    returns the table read back."""
    m = model
    login_events = acc.login_audit_events(m.login_replay, m.tables["access_log"], m.account_links)
    events = ded.valid_op_events(m.valid["deduction_op"].distinct(), m.roster, m.deduction_types)
    ops_events = acc.op_audit_events(events, m.attendance, m.assignment, m.roster)
    _write(acc.audit_log(login_events, ops_events), f"{out_dir}/audit_log", ["event_date"])
    return read_back(m.spark, f"{out_dir}/audit_log").select("source", "subject", "event_date", "kind", "ip")


# ---- direct terminations -------------------------------------------------------------------

def apply_terminations(model: PayrollModel, codes: DataFrame, out_dir: str) -> DataFrame:
    """Apply direct termination requests: every request with code 0 makes
    the employee and its linked account inactive (employee and account
    tables rewritten) and appends one audit event; returns the codes."""
    m = model
    applied = codes.where(F.col("code") == 0)
    first = applied.groupBy("document").agg(F.min("op_date").alias("req_date"))
    employees = (m.roster.join(first, "document", "left")
                 .withColumn("active", F.col("active") & F.col("req_date").isNull()).drop("req_date"))
    _write(employees, f"{out_dir}/employee")
    from paygrid.functions.text import name_key
    gone = (employees.where(~F.col("active")).select(name_key("username").alias("account_key"))
            .distinct().withColumn("gone", F.lit(True)))
    accounts = (m.account_links.join(gone, "account_key", "left")
                .withColumn("active", F.col("active") & F.col("gone").isNull())
                .select("username", "role", "n_employees", "active", "created_by"))
    _write(accounts, f"{out_dir}/account")
    events = applied.select(F.col("op_date").alias("event_date"), F.lit("ops").alias("source"),
                            F.col("document").alias("subject"), F.lit("terminate").alias("kind"),
                            F.lit(acc.OPS_IP).alias("ip"), "feed_file", "seq")
    (events.write.mode("append").partitionBy("event_date").parquet(f"{out_dir}/audit_terminations"))
    return codes.drop("op_date")
