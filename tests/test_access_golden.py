"""Login lockout replay, trailing failure counts and their streaming twins."""

import datetime as dt
import os

import pytest

from builders import D, T, Feed
from compare import diff
from paygrid.operators import access as acc


def _log(spark, rows):
    # Made-up accounts and addresses for the test.
    return spark.createDataFrame(
        [dict(event_id=i, ts=ts, username=u, action=a, password_ok=ok, ip="10.0.0.1", user_agent="t")
         for i, (ts, u, a, ok) in enumerate(rows, 1)],
        "event_id long, ts timestamp_ntz, username string, action string, password_ok boolean, ip string, "
        "user_agent string")


def _links(spark):
    f = Feed()
    f.hire(D(2026, 3, 26), "E9", "Person", username="worker9")
    f.terminate(D(2026, 4, 1), "E9")
    return f.model(spark).account_links


def test_lockout_sequence(spark):
    t = T(2026, 4, 6, 10)
    m = dt.timedelta(minutes=1)
    rows = [(t + i * m, "root", "login", False) for i in range(5)]
    rows += [(t + 5 * m, "ROOT ", "login", True),                          # locked, spelling varies
             (t + dt.timedelta(minutes=20, seconds=1), "root", "login", True),
             (t + dt.timedelta(minutes=20), "root", "login", True),           # failure at t exactly 20 min old
             (t, "ghost", "login", False)]
    out = {r.event_id: r for r in acc.login_replay(_log(spark, rows), _links(spark)).collect()}
    assert [out[i].code for i in range(1, 6)] == [50002] * 5
    assert [out[i].failures_in_window for i in range(1, 6)] == [0, 1, 2, 3, 4]
    assert out[6].code == 50003 and out[6].account == "root"
    assert out[7].code == 0 and out[7].failures_in_window == 4
    assert out[8].code == 50003 and out[8].failures_in_window == 5
    assert out[9].code == 50001 and out[9].account is None and out[9].failures_in_window is None


def test_employee_account_known_only_while_employed(spark):
    rows = [(T(2026, 3, 25, 9), "worker9", "login", True),     # before the hire op date
            (T(2026, 3, 27, 9), "worker9", "login", True),
            (T(2026, 4, 1, 0), "worker9", "login", True)]      # from 00:00 of the termination
    out = {r.event_id: r.code for r in acc.login_replay(_log(spark, rows), _links(spark)).collect()}
    assert out == {1: 50001, 2: 0, 3: 50001}


def test_failed_window_brute_force(spark):
    import random
    rnd = random.Random(3)
    base = T(2026, 4, 6)
    rows = []
    for _ in range(300):
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 3600))
        rows.append((ts, rnd.choice(["a", "A ", "b"]), "login", rnd.random() < 0.6))
    rows.append((rows[0][0], rows[0][1], "login", False))       # equal timestamps
    log = _log(spark, rows)
    got = {r.event_id: r.failures_20m for r in acc.failed_login_window(log).collect()}
    for i, (ts, u, _, _) in enumerate(rows, 1):
        key = u.rstrip().lower()
        want = sum(1 for (t2, u2, _, ok2) in rows if u2.rstrip().lower() == key and not ok2
                   and ts - dt.timedelta(minutes=20) <= t2 <= ts)
        assert got[i] == want


def replay_reference(rows, known):
    """The lockout rule written as a plain sequential loop."""
    out, fails = {}, {}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], i + 1))
    for i in order:
        ts, user, _, ok = rows[i]
        key = user.rstrip().lower()
        if key not in known:
            out[i + 1] = (50001, None)
            continue
        window = [t for t in fails.get(key, []) if t >= ts - dt.timedelta(minutes=20)]
        fails[key] = window
        n = len(window)
        if n >= 5:
            out[i + 1] = (50003, n)
        elif ok is False:
            out[i + 1] = (50002, n)
            window.append(ts)
        else:
            out[i + 1] = (0, n)
    return out


def test_replay_brute_force_with_gaps(spark):
    import random
    rnd = random.Random(21)
    rows = []
    t = T(2026, 4, 6)
    for _ in range(600):
        # Bursts with pauses longer and shorter than the window.
        t += dt.timedelta(seconds=rnd.choice([5, 30, 90, 400, 1199, 1200, 1201, 3000]))
        rows.append((t, rnd.choice(["root", "Root ", "clerk", "nobody"]), "login", rnd.random() < 0.3))
    got = {r.event_id: (r.code, r.failures_in_window)
           for r in acc.login_replay(_log(spark, rows), _links(spark), partitions=5).collect()}
    assert got == replay_reference(rows, {"root", "clerk", "desk"})


def test_replay_of_an_account_attacked_without_pause(spark):
    import random
    rnd = random.Random(5)
    t, rows = T(2026, 4, 6), []
    for _ in range(900):
        t += dt.timedelta(seconds=rnd.choice([0, 0, 10, 60, 200]))     # many attempts at the same time
        rows.append((t, "root", "login", rnd.choice([False, False, True, None])))
    got = {r.event_id: (r.code, r.failures_in_window)
           for r in acc.login_replay(_log(spark, rows), _links(spark)).collect()}
    assert got == replay_reference(rows, {"root"})


def test_session_pairing_brute_force(spark):
    import random
    rnd = random.Random(8)
    rows, t = [], T(2026, 4, 6)
    for _ in range(400):
        t += dt.timedelta(minutes=rnd.choice([1, 7, 50, 61, 130, 600]))
        user = rnd.choice(["root", "clerk"])
        rows.append((t, user, rnd.choice(["login", "login", "logout"]), rnd.random() < 0.8))
    log = _log(spark, rows)
    links = _links(spark)
    replay = acc.login_replay(log, links)
    events = acc.login_audit_events(replay, log, links)
    got = {r.login_event_id: (r.logout_event_id, r.minutes) for r in acc.session_lengths(replay, events).collect()}
    codes = {r.event_id: r.code for r in replay.collect()}
    seq = sorted([(ts, i + 1, u.rstrip().lower(), a) for i, (ts, u, a, _) in enumerate(rows)
                  if (a == "login" and codes.get(i + 1) == 0) or a == "logout"])
    want = {}
    for j, (ts, eid, acct, a) in enumerate(seq):
        if a != "login":
            continue
        nxt = next((x for x in seq[j + 1:] if x[2] == acct), None)
        if nxt is not None and nxt[3] == "logout":
            want[eid] = (nxt[1], int((nxt[0] - ts).total_seconds() // 60))
        else:
            want[eid] = (None, None)
    assert got == want
