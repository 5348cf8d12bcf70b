"""Transfers, balances, missed deductions, overlaps and pay slips."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from paygrid.operators import settlement as st
from paygrid.plans import payroll_queries as pq
from paygrid.plans import report_queries as rq
from paygrid.plans import settlement_queries as tq


def test_transfers_sum_to_the_positive_nets_of_ended_weeks(spark, small_dir):
    last = max(r["op_date"] for r in pq.op_file_validation(spark, small_dir).where("accepted").collect())
    account = {r["document"]: r["bank_account"].rstrip(" ").upper() for r in pq.employee_roster(spark, small_dir).collect()}
    due = defaultdict(lambda: [Decimal(0), 0])
    for r in pq.weekly_payroll(spark, small_dir).collect():
        if r["net"] > 0 and r["week_end"] <= last:
            entry = due[r["week_start"], account[r["document"]]]
            entry[0] += r["net"]
            entry[1] += 1
    got = {(r[0], r[1]): [r[2], r[3]] for r in tq.bank_transfer_batch(spark, small_dir).collect()}
    assert got == due and got


def test_balances_agree_with_the_monthly_register(spark, small_dir):
    got = defaultdict(Decimal)
    for r in tq.deduction_balance_by_kind(spark, small_dir).collect():
        got[r["deduction_name"], r["month_start"]] += r["balance"]
    register = rq.deduction_register_month(spark, small_dir).collect()
    for (kind, month), balance in got.items():
        assert balance == sum(r["amount"] for r in register if r["deduction_name"] == kind and r["month_start"] <= month)
    assert got


def test_missed_deductions_were_in_force_and_not_charged(spark, small_dir):
    keys = ["document", "week_start", "deduction_name"]
    missed = tq.missed_deductions(spark, small_dir)
    assert missed.count() == missed.select(*keys).distinct().count() > 0
    assert missed.join(pq.deduction_charges(spark, small_dir), keys, "left_semi").isEmpty()
    assert missed.join(pq.deduction_valid_at_week(spark, small_dir), keys, "left_anti").isEmpty()
    assert missed.where("amount IS NULL OR amount = 0").isEmpty()


def test_a_long_mark_overlaps_several_later_ones(spark):
    def at(day, hour, second=0):
        return dt.datetime(2026, 3, day, hour, 0, second)

    marks = [("a", at(2, 6), at(4, 8)), ("a", at(3, 6), at(3, 14)), ("a", at(4, 7, 30), at(4, 15)),
             ("a", at(5, 15), at(5, 20)), ("a", at(6, 1), at(6, 0)), ("b", at(2, 6), at(3, 6)), ("b", at(3, 6), at(3, 9))]
    df = spark.createDataFrame(marks, "document string, entry_ts timestamp_ntz, exit_ts timestamp_ntz")
    df = df.withColumn("entry_date", F.to_date("entry_ts")).withColumn("gross", F.lit(10))
    got = {(r["document"], r["entry_date"].day): (r["covered_until"], r["overlap_minutes"])
           for r in st.overlapping_marks(df).collect()}
    assert got == {("a", 3): (at(4, 8), 480), ("a", 4): (at(4, 8), 59)}


def test_slips_add_up(spark, small_dir):
    slips = tq.payslip_issue(spark, small_dir).collect()
    closed = pq.weekly_payroll(spark, small_dir).where("closed")
    assert len(slips) == closed.count()
    for s in slips:
        assert sum(m["gross"] for m in s["marks"]) == s["gross"]
        assert [m["entry_ts"] for m in s["marks"]] == sorted(m["entry_ts"] for m in s["marks"])
        assert (s["lines"][-1]["balance"] if s["lines"] else 0) == s["net"]
