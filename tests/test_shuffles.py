"""How often large tables are shuffled, read from the physical plan."""

import datetime as dt

import pytest
from builders import Feed

from paygrid.operators import attendance as att
from paygrid.operators import access, presence
from paygrid.streaming import jobs

D, T = dt.date, dt.datetime


@pytest.fixture
def sorted_joins(spark):
    """Only the smallest tables (a few refused files) are broadcast, as at size."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")
    yield
    spark.conf.set(key, before)


def _above(df, scan_of):
    """Nodes between the plan's root and the scans that read column ``scan_of``."""
    found, path = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [(d, node) for d, node in path if d < depth] + [(depth, line.lstrip(" :+-"))]
        if "Scan" in path[-1][1].split("[")[0] and scan_of in line:
            found.append([node for _, node in path])
    return found


def _feed():
    f = Feed()
    f.hire(D(2026, 3, 4), "1", "Made Up")
    f.shift(D(2026, 3, 5), "1", "Morning")
    f.mark(D(2026, 3, 6), "1", T(2026, 3, 6, 6), T(2026, 3, 6, 14))
    f.terminate(D(2026, 3, 12), "1")
    f.deduction(D(2026, 3, 6), "1", "attach", "Fund")
    return f


def test_marks_are_shuffled_once(spark, sorted_joins):
    m = _feed().model(spark)
    counted = att.attendance(m.accepted["clock_mark"], m.roster_full, m.assignment, m.calendar, m.rejects)
    paths = _above(counted, "exit_ts")
    assert [sum(node.startswith("Exchange") for node in path) for path in paths] == [1]
    assert counted.count() == 1


def test_staffing_does_not_list_the_hours_of_each_mark(spark):
    marks = spark.createDataFrame([("1", T(2026, 3, 6, 6, 30), T(2026, 3, 8, 6, 30))],
                                  "document string, entry_ts timestamp_ntz, exit_ts timestamp_ntz")
    staffing = presence.staffing_by_hour(marks)
    assert not any("Generate explode(sequence" in node for path in _above(staffing, "exit_ts") for node in path
                   if "document" in node)
    assert staffing.where("present = 1 AND peak = 1").count() == staffing.count() == 49


def test_login_attempts_travel_without_what_can_be_derived(spark):
    f = _feed()
    log = spark.createDataFrame([(1, T(2026, 3, 6, 6), "1", "login", False, "10.0.0.1", None)],
                                "event_id long, ts timestamp_ntz, username string, action string, "
                                "password_ok boolean, ip string, user_agent string")
    replay = access.login_replay(log, f.model(spark).account_links)
    attempts = [path[-1] for path in _above(replay, "login-attempts")]
    assert attempts and not any("account_key" in scan for scan in attempts)
    assert [r["code"] for r in replay.collect()] == [access.WRONG_PASSWORD]


def test_log_archive_is_written_by_several_tasks(spark, tmp_path):
    """One input file, whose rows would else be sorted by day in a single task."""
    rows = [(i, T(2026, 3, 1 + i % 9, i % 24), "made up", "login", True, "10.0.0.1", "none") for i in range(90)]
    log = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, username string, action string, "
                                      "password_ok boolean, ip string, user_agent string")
    log.coalesce(1).write.parquet(f"{tmp_path}/in/access_log.parquet")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        found = jobs.access_log_archive(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    finally:
        spark.conf.set(key, before)
    tasks = {file.rsplit("/", 1)[1].split("-")[1] for file in found.inputFiles()}
    assert len(tasks) > 1 and found.count() == 90
