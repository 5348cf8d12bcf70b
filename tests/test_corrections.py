"""Back pay after uploaded files and catalog changes (all values made up for
the tests)."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from builders import Feed, catalog_rows
from paygrid.operators import settlement as st
from paygrid.plans import payroll_queries as pq
from paygrid.plans import settlement_queries as tq
from paygrid.plans import upload_queries as uq

WEEK = dt.date(2026, 3, 6)


def test_corrections_bring_transfers_to_the_later_payroll(spark, small_dir):
    last = max(r["op_date"] for r in pq.op_file_validation(spark, small_dir).where("accepted").collect())
    due, moved = defaultdict(Decimal), defaultdict(Decimal)
    for r in uq.upload_payroll(spark, small_dir).where("net > 0").collect():
        if r["week_end"] <= last:
            due[r["week_start"]] += r["net"]
    for r in tq.bank_transfer_batch(spark, small_dir).collect():
        moved[r["week_start"]] += r["amount"]
    rows = tq.transfer_corrections(spark, small_dir).collect()
    for r in rows:
        assert r["difference"] == r["due"] - r["paid"] != 0 and r["bank_account"]
        moved[r["week_start"]] += r["difference"]
    assert rows and {k: v for k, v in moved.items() if v} == due


def test_corrections_use_the_later_account_and_pay_no_negative_nets(spark):
    def payroll(rows, accounts):
        weekly = [(d, WEEK, WEEK + dt.timedelta(6), Decimal(net)) for d, net in rows]
        return (spark.createDataFrame(weekly, "document string, week_start date, week_end date, net decimal(16,2)"),
                spark.createDataFrame(accounts, "document string, bank_account string"))

    paid = payroll([("1", "10"), ("2", "-5"), ("3", "7"), ("4", "3")], [("1", "a"), ("2", "b"), ("3", "gone "), ("4", "d")])
    due = payroll([("1", "4"), ("2", "-9"), ("4", "3"), ("5", "8")], [("1", "new "), ("2", "b"), ("4", "d"), ("5", "e")])
    day = spark.range(1).selectExpr("date'2026-03-12' AS day").scalar()
    got = {(r["document"], r["bank_account"], int(r["paid"]), int(r["due"]), int(r["difference"]))
           for r in st.transfer_corrections(paid, due, day).collect()}
    assert got == {("1", "NEW", 10, 4, -6), ("3", "GONE", 7, 0, -7), ("5", "E", 0, 8, 8)}


def test_a_raised_wage_is_owed_for_all_weeks(spark):
    f = Feed()
    f.hire(dt.date(2026, 3, 5), "1", "Ana")
    f.shift(dt.date(2026, 3, 5), "1", "Morning")
    f.mark(WEEK, "1", dt.datetime(2026, 3, 6, 6), dt.datetime(2026, 3, 6, 14))
    refused = catalog_rows(3, wage="9999")[1:]
    loads = catalog_rows(1, wage="1000") + catalog_rows(2, wage="1000") + refused + catalog_rows(4, wage="1500")
    versions = tq.catalog_versions(f.model(spark, loads))
    assert [load_id for load_id, _ in versions] == [1, 4]
    rows = st.payroll_changes(versions).collect()
    assert [(r["load_id"], r["document"], r["week_start"], r["gross_before"], r["gross_after"]) for r in rows] == [
        (4, "1", WEEK, 8000, 12000)]


def test_changes_add_up_to_the_payroll(spark, small_dir):
    from paygrid.plans.model import PayrollModel
    first = tq.catalog_versions(PayrollModel.for_dir(spark, small_dir).prepare("calendar"))[0][1]
    total = defaultdict(Decimal)
    for r in first.collect():
        total[r["document"], r["week_start"]] += r["net"]
    changes = tq.catalog_change_impact(spark, small_dir).collect()
    for r in changes:
        total[r["document"], r["week_start"]] += r["net_after"] - r["net_before"]
    now = {(r["document"], r["week_start"]): r["net"] for r in pq.weekly_payroll(spark, small_dir).where("net <> 0").collect()}
    assert changes and {k: v for k, v in total.items() if v} == now
