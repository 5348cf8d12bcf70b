"""Small hand-built input tables for tests (all names and values are made
up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from paygrid.plans.model import PayrollModel
from paygrid.sources.tables import InputTables

D = dt.date
T = dt.datetime

CATALOG_SCHEMA = (
    "load_id long, loaded_at timestamp_ntz, set_name string, seq int, entry_id int, name string, "
    "hourly_wage decimal(19,4), start_time string, end_time string, day date, action string, "
    "is_mandatory boolean, is_pct boolean, rate decimal(10,4), movement_name string, password_hash string, "
    "role_code string, message string")

HOLIDAYS = [D(2026, 4, 2), D(2026, 4, 3), D(2026, 4, 11), D(2026, 1, 1), D(2026, 5, 1), D(2026, 7, 25),
            D(2026, 8, 2), D(2026, 9, 15), D(2026, 12, 25)]


def catalog_rows(load_id=1, wage="1200", jobs=None, shifts=None, deductions=None, accounts=None):
    """One full catalog load (every set with its expected row count)."""
    at = T(2026, 3, 1, 8, 0)
    rows = []

    def add(set_name, seq, **kw):
        base = dict(load_id=load_id, loaded_at=at, set_name=set_name, seq=seq, entry_id=None, name=None,
                    hourly_wage=None, start_time=None, end_time=None, day=None, action=None, is_mandatory=None,
                    is_pct=None, rate=None, movement_name=None, password_hash=None, role_code=None, message=None)
        base.update(kw)
        rows.append(base)

    for i, (name, w) in enumerate(jobs or [(f"Job {i}", wage) for i in range(1, 11)], 1):
        add("job", i, name=name, hourly_wage=Decimal(w))
    for i, (name, s, e) in enumerate(shifts or [("Morning", "06:00:00", "14:00:00"),
                                               ("Evening", "14:00:00", "22:00:00"),
                                               ("Night", "22:00:00", "06:00:00")], 1):
        add("shift_type", i, entry_id=i, name=name, start_time=s, end_time=e)
    for i, day in enumerate(HOLIDAYS, 1):
        add("holiday", i, entry_id=i, name=f"Holiday {i}", day=day)
    for i in range(1, 24):
        add("event_type", i, entry_id=i, name=f"Event {i}")
    movement_names = ["Ordinary", "Overtime", "Double overtime", "Levy", "Fund", "Savings", "Dues", "Credit"]
    for i, n in enumerate(movement_names, 1):
        add("movement_type", i, entry_id=i, name=n, action="D" if 4 <= i <= 7 else "C")
    for i, (n, mand, pct, rate, mov) in enumerate(deductions or [
            ("Levy", True, True, "0.0950", "Levy"), ("Fund", False, True, "0.0500", "Fund"),
            ("Savings", False, False, "0", "Savings"), ("Dues", False, False, "0", "Dues")], 1):
        add("deduction_type", i, entry_id=i, name=n, is_mandatory=mand, is_pct=pct, rate=Decimal(rate),
            movement_name=mov)
    for i, (n, role) in enumerate(accounts or [("root", "1"), ("clerk", "1"), ("desk", "2")], 1):
        add("account", i, entry_id=i, name=n, password_hash="x" * 8, role_code=role)
    for i, code in enumerate([50001, 50002, 50003, 50004, 50005, 50006, 50007, 50008, 50009, 50010, 50011,
                              51001, 51002], 1):
        add("error_code", i, entry_id=code, message=f"Message {code}")
    return rows


OP_SCHEMAS = {
    "hire_op": "feed_file string, seq int, op_date date, document string, name string, job_name string, "
               "bank_account string, hire_date date, username string, password string",
    "terminate_op": "feed_file string, seq int, op_date date, document string",
    "deduction_op": "feed_file string, seq int, op_date date, document string, action string, "
                    "deduction_name string, fixed_amount decimal(12,2)",
    "shift_op": "feed_file string, seq int, op_date date, document string, shift_name string, week_start date",
    "clock_mark": "feed_file string, seq int, op_date date, document string, entry_ts timestamp_ntz, "
                  "exit_ts timestamp_ntz",
    "access_log": "event_id long, ts timestamp_ntz, username string, action string, password_ok boolean, "
                  "ip string, user_agent string",
}


class Feed:
    """Collects op rows; ``seq`` is assigned per (table, file) in order."""

    def __init__(self):
        self.rows = {k: [] for k in OP_SCHEMAS}
        self._seq = {}

    def _add(self, table, op_date, **kw):
        f = kw.pop("feed_file", f"site001/ops_{op_date:%Y%m%d}.xml")
        n = self._seq.get((table, f), 0) + 1
        self._seq[(table, f)] = n
        self.rows[table].append(dict(feed_file=f, seq=n, op_date=op_date, **kw))

    def hire(self, op_date, document, name, job="Job 1", **kw):
        d = dict(bank_account=None, hire_date=None, username=None, password=None)
        d.update(kw)
        self._add("hire_op", op_date, document=document, name=name, job_name=job, **d)

    def terminate(self, op_date, document):
        self._add("terminate_op", op_date, document=document)

    def deduction(self, op_date, document, action, name, amount=None):
        self._add("deduction_op", op_date, document=document, action=action, deduction_name=name,
                  fixed_amount=None if amount is None else Decimal(amount))

    def shift(self, op_date, document, shift, week_start=None, **kw):
        self._add("shift_op", op_date, document=document, shift_name=shift, week_start=week_start, **kw)

    def mark(self, op_date, document, entry, exit, **kw):
        self._add("clock_mark", op_date, document=document, entry_ts=entry, exit_ts=exit, **kw)

    def frames(self, spark: SparkSession, catalog=None) -> dict[str, DataFrame]:
        out = {t: spark.createDataFrame(rows, OP_SCHEMAS[t]) for t, rows in self.rows.items()}
        out["catalog_load"] = spark.createDataFrame(catalog or catalog_rows(), CATALOG_SCHEMA)
        return out

    def model(self, spark: SparkSession, catalog=None) -> PayrollModel:
        return PayrollModel(InputTables.from_frames(spark, self.frames(spark, catalog)))
