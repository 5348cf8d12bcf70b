"""Staffing, presence at lockouts and logins of leavers against brute force.
All people and times are made up."""

import datetime as dt
import random

from builders import Feed
from paygrid.operators import access, presence

START = dt.datetime(2026, 3, 5, 6)
MARKS = "document string, entry_ts timestamp_ntz, exit_ts timestamp_ntz"


def marks(n=60):
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        entry = START + dt.timedelta(minutes=30 * rnd.randrange(90), microseconds=rnd.choice([0, 0, 1]))
        rows.append((str(rnd.randrange(12)), entry, entry + dt.timedelta(minutes=30 * rnd.choice([-1, 0, 1, 3, 16, 60]))))
    return rows + [("9", START, None), ("twice", START, START + dt.timedelta(hours=2)), ("twice", START, START + dt.timedelta(hours=2))]


def there(rows, at):
    return {d for d, entry, exit in rows if exit and entry <= at < exit}


def test_staffing_matches_brute_force(spark):
    rows = marks()
    found = {r["hour_start"]: (r["present"], r["peak"]) for r in presence.staffing_by_hour(spark.createDataFrame(rows, MARKS)).collect()}
    real = [(d, a, b) for d, a, b in rows if b and b > a]
    hour, expected = min(a for _, a, _ in real).replace(minute=0, microsecond=0), {}
    while hour <= max(b for *_, b in real):
        end = hour + dt.timedelta(hours=1)
        moments = [hour] + [t for _, a, b in real for t in (a, b) if hour <= t < end]
        expected[hour] = (len({d for d, a, b in real if a < end and b > hour}), max(len(there(real, t)) for t in moments))
        hour = end
    assert found == expected
    assert presence.staffing_by_hour(spark.createDataFrame([], MARKS)).count() == 0


def test_presence_at_lockouts_matches_brute_force(spark):
    rows, rnd = marks(), random.Random(5)
    employees = [(str(i), f"User{i % 9} ") for i in range(12)]
    logins = [(i, rnd.choice(["user1", "user2", "USER3", "root"]), START + dt.timedelta(minutes=15 * rnd.randrange(200)),
               50003 if i % 3 else 0) for i in range(90)]
    found = presence.lockout_presence(
        spark.createDataFrame(logins, "event_id long, account string, ts timestamp_ntz, code int"),
        spark.createDataFrame(rows, MARKS), spark.createDataFrame(employees, "document string, username string")).collect()
    expected = set()
    for event, account, ts, code in logins:
        own = {d for d, name in employees if name.strip().lower() == account.lower()}
        if code == 50003:
            expected.add((event, account, ts, len(there(rows, ts)), bool(own & there(rows, ts)) if own else None))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_points_meet_each_interval_once(spark):
    rnd = random.Random(6)
    spans = [(i % 3, a := rnd.randrange(-50, 200), a + rnd.choice([-5, 0, 1, 7, 90])) for i in range(80)]
    points = [(i % 4, rnd.randrange(-60, 260)) for i in range(80)]
    pairs = presence.points_in_intervals(
        spark.createDataFrame(points, "k int, at long"), spark.createDataFrame(spans, "k int, start long, end long"), ["k"], width=10)
    assert "NestedLoop" not in pairs._jdf.queryExecution().toString()
    found = sorted((r["k"], r["at"], r["start"], r["end"]) for r in pairs.collect())
    assert found == sorted((k, at, a, b) for k, at in points for j, a, b in spans if j == k and a <= at < b)


def test_logins_after_leaving(spark):
    day = dt.date(2026, 3, 5)
    feed = Feed()
    for document in "12":
        feed.hire(day, document, f"Worker {document}", username=f"worker{document}")
    feed.terminate(day + dt.timedelta(3), "1")
    left = dt.datetime(2026, 3, 8)
    tries = [(left, "WORKER1 ", True, "10.0.0.1"), (left + dt.timedelta(1), "worker1", None, None), (left + dt.timedelta(2), "worker1", False, "10.0.0.1"),
             (left - dt.timedelta(microseconds=1), "worker1", True, "10.0.0.2"), (left, "worker2", True, "10.0.0.3"), (left, "root", True, None)]
    log = spark.createDataFrame([(i, *row, "login" if i else "Login ") for i, row in enumerate(tries)],
                                "event_id long, ts timestamp_ntz, username string, password_ok boolean, ip string, action string")
    found = access.leaver_logins(log, feed.model(spark).account_links).collect()
    assert [tuple(r) for r in found] == [("worker1", left.date(), 3, 1, 1, left, left + dt.timedelta(2))]
