"""Entry points for what follows a payroll: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import catalog as cat
from paygrid.operators import settlement as st
from paygrid.operators.identity import identity_groups
from paygrid.plans.jobs import write_payslips
from paygrid.plans.model import PayrollModel
from paygrid.plans.upload_queries import combined_model
from paygrid.session import scratch_dir
from paygrid.sources.staging import stage
from paygrid.sources.tables import InputTables

#: Catalog sets that the amounts of a payroll depend on.
PRICING_SETS = ("job", "shift_type", "holiday", "deduction_type")


def _m(spark: SparkSession, data_dir: str) -> PayrollModel:
    return PayrollModel.for_dir(spark, data_dir).prepare("charges")


def _last_day(m: PayrollModel) -> Column:
    return m.ops.agg(F.max("op_date")).scalar()


def bank_transfer_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bank transfers, one per account."""
    m = _m(spark, data_dir)
    return st.bank_transfers(m.weekly, m.roster, _last_day(m))


def deduction_balance_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance of fixed-amount deductions per employee and kind."""
    m = _m(spark, data_dir)
    return st.deduction_balances(m.charges, m.calendar)


def missed_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deductions that were in force but never withheld."""
    m = _m(spark, data_dir)
    return st.missed_deductions(m.spine, m.validity, m.charges, m.weekly_gross, m.deduction_types,
                                m.calendar, _last_day(m))


def overlapping_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid marks that overlap an earlier one of the same employee."""
    return st.overlapping_marks(_m(spark, data_dir).priced)


def payslip_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay slips of all closed weeks, written as three linked tables and
    returned whole."""
    m = _m(spark, data_dir)
    return st.whole_slips(*write_payslips(m, scratch_dir(spark, "payslips")))


def transfer_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What transfers made from the daily tables owe or overpaid once all
    uploaded files are counted."""
    m, combined = _m(spark, data_dir), combined_model(InputTables(spark, data_dir)).prepare("charges")
    return st.transfer_corrections((m.weekly, m.roster), (combined.weekly, combined.roster), _last_day(m))


def catalog_versions(m: PayrollModel) -> list[tuple[int, DataFrame]]:
    """(load_id, weekly payroll) under the catalog as each accepted load left
    it, over the operations of ``m``.  Each is a whole payroll, so loads that
    change nothing an amount depends on are left out."""
    loads = sorted(r["load_id"] for r in m.catalog_accepted.select("load_id").distinct().collect())
    versions, known = [], None
    for load_id in loads:
        catalog = stage(cat.current_catalog(m.catalog_accepted.where(F.col("load_id") <= load_id)), "catalog")
        prices = catalog.where(F.col("set_name").isin(*PRICING_SETS)).drop("password_hash", "role", "message")
        prices = set(prices.collect())  # a few rows by the catalog's own rules
        if prices == known:
            continue
        known = prices
        then = PayrollModel(m.tables, accepted_ops=m.ops, calendar_of=m, catalog=catalog).prepare("charges")
        versions.append((load_id, then.weekly))
    return versions


def catalog_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every catalog load gains or costs each employee-week, to settle
    back pay."""
    versions = catalog_versions(PayrollModel.for_dir(spark, data_dir).prepare("calendar"))
    if len(versions) < 2:  # nothing to compare: an empty result
        versions = 2 * (versions or [(0, _m(spark, data_dir).weekly)])
    return st.payroll_changes(versions)


def shared_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees who may be one person on the payroll several times."""
    m = _m(spark, data_dir)
    return identity_groups(m.roster, m.weekly)
