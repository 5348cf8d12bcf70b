"""Hand-computed pay cases: ordinary hours from the actual entry capped at
8, whole overtime hours counted from the shift end, double pay for
overtime hours starting on a Sunday or holiday, minute-boundary counting."""

from decimal import Decimal

import pytest

from builders import D, T, Feed

W = Decimal("1200")


@pytest.fixture(scope="module")
def model(spark):
    f = Feed()
    thu1, thu2 = D(2026, 3, 26), D(2026, 4, 2)
    staff = {"E1": "Morning", "E2": "Night", "E3": "Evening", "E4": "Morning", "E5": "Morning"}
    for doc, shift in staff.items():
        f.hire(thu1, doc, f"Person {doc}")
        f.shift(thu1, doc, shift)
        f.shift(thu2, doc, shift)
    m = f.mark
    m(D(2026, 4, 6), "E1", T(2026, 4, 6, 6), T(2026, 4, 6, 14))                  # G1
    m(D(2026, 4, 7), "E1", T(2026, 4, 7, 6), T(2026, 4, 7, 17, 30))              # G2
    m(D(2026, 4, 5), "E2", T(2026, 4, 4, 22), T(2026, 4, 5, 9))                  # G3
    m(D(2026, 4, 5), "E3", T(2026, 4, 4, 14), T(2026, 4, 5, 2, 30))              # G4
    m(D(2026, 4, 2), "E1", T(2026, 4, 2, 6), T(2026, 4, 2, 16))                  # G5 holiday
    m(D(2026, 4, 8), "E1", T(2026, 4, 8, 6, 0, 59), T(2026, 4, 8, 7))            # G6
    m(D(2026, 4, 9), "E1", T(2026, 4, 9, 6), T(2026, 4, 9, 6, 59))               # G7
    m(D(2026, 4, 6), "E4", T(2026, 4, 6, 5), T(2026, 4, 6, 14))                  # G8
    m(D(2026, 4, 7), "E2", T(2026, 4, 7, 0, 30), T(2026, 4, 7, 6))               # G9
    m(D(2026, 4, 7), "E4", T(2026, 4, 7, 10), T(2026, 4, 7, 14))                 # G10
    m(D(2026, 4, 6), "E5", T(2026, 4, 6, 15), T(2026, 4, 6, 18))                 # G11
    return f.model(spark)


CASES = [
    # document, entry date, ordinary, normal, double, gross
    ("E1", D(2026, 4, 6), 8, 0, 0, "9600.00"),
    ("E1", D(2026, 4, 7), 8, 3, 0, "15000.00"),
    ("E2", D(2026, 4, 4), 8, 0, 3, "16800.00"),
    ("E3", D(2026, 4, 4), 8, 2, 2, "18000.00"),
    ("E1", D(2026, 4, 2), 8, 0, 2, "14400.00"),
    ("E1", D(2026, 4, 8), 1, 0, 0, "1200.00"),
    ("E1", D(2026, 4, 9), 0, 0, 0, "0.00"),
    ("E4", D(2026, 4, 6), 8, 0, 0, "9600.00"),
    ("E2", D(2026, 4, 7), 5, 0, 0, "6000.00"),
    ("E4", D(2026, 4, 7), 4, 0, 0, "4800.00"),
    ("E5", D(2026, 4, 6), 0, 4, 0, "7200.00"),
]


def test_golden_pricing(model):
    got = {(r.document, r.entry_date): r for r in model.mark_pricing.collect()}
    assert len(got) == len(CASES)
    for doc, day, o, n, d2, gross in CASES:
        r = got[(doc, day)]
        assert (r.ordinary_hours, r.normal_hours, r.double_hours) == (o, n, d2), (doc, day)
        assert r.gross == Decimal(gross), (doc, day, r.gross)
        assert r.ordinary_amount == W * o
        assert r.normal_amount == W * n * Decimal("1.5")


def test_zero_hour_mark_has_no_movement(model):
    moves = {(r.document, r.entry_date) for r in model.movement_fact.collect()}
    assert ("E1", D(2026, 4, 9)) not in moves
    assert ("E1", D(2026, 4, 6)) in moves


def test_overtime_hours_listed_one_by_one(model):
    rows = [r for r in model.overtime_hours.collect() if (r.document, r.entry_date) == ("E3", D(2026, 4, 4))]
    assert [(r.hour_index, r.hour_start, r.is_double) for r in sorted(rows)] == [
        (0, T(2026, 4, 4, 22), False), (1, T(2026, 4, 4, 23), False),
        (2, T(2026, 4, 5, 0), True), (3, T(2026, 4, 5, 1), True)]


def test_calendar_weeks_and_months(model):
    cal = {r.week_start: r for r in model.calendar.collect()}
    a, b = cal[D(2026, 3, 27)], cal[D(2026, 4, 3)]
    assert (a.week_end, a.month_start, a.month_end, a.month_thursdays) == (
        D(2026, 4, 2), D(2026, 3, 27), D(2026, 4, 2), 1)
    assert (b.week_end, b.month_start, b.month_end, b.month_thursdays) == (
        D(2026, 4, 9), D(2026, 4, 3), D(2026, 4, 30), 4)


def test_thursday_night_mark_is_paid_next_week(spark):
    f = Feed()
    f.hire(D(2026, 3, 26), "N1", "Night Person")
    f.shift(D(2026, 3, 26), "N1", "Night")
    f.shift(D(2026, 4, 2), "N1", "Night")
    f.shift(D(2026, 4, 9), "N1", "Night")
    f.mark(D(2026, 4, 10), "N1", T(2026, 4, 9, 22), T(2026, 4, 10, 6))
    m = f.model(spark)
    r = m.mark_pricing.collect()[0]
    assert (r.sched_week, r.pay_week) == (D(2026, 4, 3), D(2026, 4, 10))
