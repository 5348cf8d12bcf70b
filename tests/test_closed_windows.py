"""Login alerts and weekly hours are final only once the watermark has passed
them (attempts and marks made up for the tests)."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from paygrid.streaming import jobs

DAY = dt.datetime(2026, 3, 2)


def _arrive(folder, name, rows):
    table = os.path.join(folder, f"{name}.parquet")
    os.makedirs(table, exist_ok=True)
    part = os.path.join(table, f"part-{len(os.listdir(table))}.parquet")
    pq.write_table(pa.Table.from_pandas(pd.DataFrame(rows), preserve_index=False), part, coerce_timestamps="us")


def test_an_alert_is_written_once_with_its_late_failures(spark):
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()

    def after(attempts):
        _arrive(source, "access_log", [
            {"event_id": i, "ts": DAY + dt.timedelta(minutes=m), "username": "root ", "action": "login",
             "password_ok": False, "ip": "10.0.0.1", "user_agent": "test"} for i, m in attempts])
        alerts = jobs.failed_login_alerts(spark, source, out)
        written = spark.read.schema(alerts.schema).parquet(f"{out}/closed")
        return [sorted((r.event_id, r.failures_20m) for r in df.collect()) for df in (alerts, written)]

    # Minutes 18 to 22: the last attempts see wrong passwords of the 20 minutes before.
    assert after([(1, 18), (2, 19), (3, 20), (4, 21), (5, 22)]) == [[(5, 5)], []]
    assert after([(6, 17), (6, 17)]) == [[(4, 5), (5, 6)], []]
    three_days = 3 * 24 * 60
    assert after([(7, three_days)]) == [[(4, 5), (5, 6)]] * 2
    assert after([(8, three_days + 1)]) == [[(4, 5), (5, 6)]] * 2
    assert not os.path.exists(f"{out}/checkpoint/state")  # no call for each username and 20 minutes


def test_a_week_is_written_when_the_watermark_has_passed_it(spark):
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()

    def after(*days):
        _arrive(source, "clock_mark", [
            {"feed_file": f"site/{d}", "seq": np.int32(1), "op_date": (DAY + dt.timedelta(d)).date(),
             "document": "1", "entry_ts": DAY + dt.timedelta(d), "exit_ts": DAY + dt.timedelta(d, 3600)} for d in days])
        weeks = jobs.weekly_hours(spark, source, out)
        written = spark.read.schema(weeks.schema).parquet(f"{out}/closed")
        return [sorted((f"{r.window_start:%d %b}", r.marks, r.worked_minutes) for r in df.collect()) for df in (weeks, written)]

    first, last = ("27 Feb", 3, 180), ("27 Mar", 1, 60)
    assert after(0, 1) == [[("27 Feb", 2, 120)], []]
    assert after(2, 2) == [[first], []]
    assert after(30) == [[first, last], [first]]


def test_a_login_code_is_written_once_when_no_late_attempt_can_change_it(spark):
    links = spark.createDataFrame([("root", "Root", None, None)],
                                  "account_key string, username string, known_from date, inactive_from date")
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()

    def after(*attempts):
        _arrive(source, "access_log", [
            {"event_id": i, "ts": DAY + dt.timedelta(minutes=m), "username": "root ", "action": "login",
             "password_ok": ok, "ip": "10.0.0.1", "user_agent": "test"} for i, m, ok in attempts])
        codes = jobs.login_replay_stream(spark, source, links, out)
        written = spark.read.schema(codes.schema).parquet(f"{out}/closed")
        return [sorted((r.event_id, r.code, r.failures_in_window) for r in df.collect()) for df in (codes, written)]

    wrong = [(1, 50002, 0), (2, 50002, 1), (3, 50002, 2), (4, 50002, 3)]
    assert after(*[(i, i, False) for i in range(1, 5)], (6, 6, True)) == [[*wrong, (6, 0, 4)], []]
    settled = [*wrong, (5, 50002, 4), (6, 50003, 5)]
    assert after((5, 5, False), (5, 5, False)) == [settled, []]
    # Two days later to the minute of the sixth attempt: the first five are settled.
    two_days = 2 * 24 * 60
    assert after((7, two_days + 6, True)) == [[*settled, (7, 0, 0)], settled[:5]]
    # A late attempt still sees the settled wrong passwords.
    assert after((8, 7, True)) == [[*settled, (7, 0, 0), (8, 50003, 5)], settled[:5]]


def test_the_first_mark_of_a_day_is_kept_without_state_for_each_key(spark):
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()

    def after(*marks):
        _arrive(source, "clock_mark", [
            {"feed_file": file, "seq": np.int32(seq), "op_date": DAY.date(), "document": document,
             "entry_ts": DAY + dt.timedelta(hours=hour), "exit_ts": DAY + dt.timedelta(hours=hour + 1)}
            for file, seq, document, hour in marks])
        return sorted((r.document, r.feed_file, r.seq, r.entry_ts.hour) for r in jobs.mark_dedupe(spark, source, out).collect())

    assert after(("b", 1, "1", 8), ("a", 2, "1 ", 9), ("a", 2, "1 ", 9)) == [("1", "a", 2, 9)]
    assert after(("a", 1, "1", 7), ("a", 3, "2", 30), ("a", 4, "2", 6)) == [("1", "a", 2, 9), ("2", "a", 3, 6), ("2", "a", 4, 6)]
    assert not os.path.exists(f"{out}/checkpoint/state")
