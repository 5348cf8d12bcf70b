"""Deduction intervals and week-close charges on hand-built rows."""

from decimal import Decimal

from builders import D, T, Feed


def _scenario(spark):
    f = Feed()
    thu = [D(2026, 3, 26), D(2026, 4, 2), D(2026, 4, 9), D(2026, 4, 16), D(2026, 4, 23), D(2026, 4, 30)]
    f.hire(thu[0], "A", "Alpha", hire_date=D(2026, 3, 20))
    f.hire(thu[0], "B", "Beta")
    f.hire(thu[0], "C", "Gamma")
    for t in thu:
        for doc in ("A", "B", "C"):
            f.shift(t, doc, "Morning")
    f.deduction(D(2026, 4, 2), "A", "attach", "savings", "10000")   # Thursday: effective 04-03
    f.deduction(D(2026, 4, 3), "A", "attach", "Fund")               # Friday: effective 04-10
    f.deduction(D(2026, 4, 6), "B", "attach", "Dues", "500")        # attach and detach on one day
    f.deduction(D(2026, 4, 6), "B", "detach", "Dues")
    f.deduction(D(2026, 4, 7), "B", "detach", "Fund")               # detach with nothing open
    f.deduction(D(2026, 4, 7), "A", "attach", "Savings ", "999")    # ignored: one is open
    # A works 8 ordinary hours every weekday of the weeks of 04-03 and 04-10.
    for day in [D(2026, 4, 6), D(2026, 4, 7), D(2026, 4, 8), D(2026, 4, 13), D(2026, 4, 14)]:
        f.mark(day, "A", T(day.year, day.month, day.day, 6), T(day.year, day.month, day.day, 14))
    f.mark(D(2026, 4, 6), "B", T(2026, 4, 6, 6), T(2026, 4, 6, 14))
    return f.model(spark)


def test_intervals(spark):
    m = _scenario(spark)
    got = sorted((r.document, r.deduction_name, r.start_date, r.end_date, r.fixed_amount)
                 for r in m.validity.collect())
    assert got == sorted([
        ("A", "Levy", D(2026, 3, 20), None, Decimal("0.00")),
        ("B", "Levy", D(2026, 3, 26), None, Decimal("0.00")),
        ("C", "Levy", D(2026, 3, 26), None, Decimal("0.00")),
        ("A", "Savings", D(2026, 4, 3), None, Decimal("10000.00")),
        ("A", "Fund", D(2026, 4, 10), None, Decimal("0.00")),
        ("B", "Dues", D(2026, 4, 10), D(2026, 4, 10), Decimal("500.00")),
    ])


def test_charges_at_week_close(spark):
    m = _scenario(spark)
    ch = {(r.document, r.week_start, r.deduction_name): r.amount for r in m.charges.collect()}
    # Week of 04-03: A earned 3 x 9600 = 28800; levy 9.5 %, savings 10000 over the 4 Thursdays of April.
    assert ch[("A", D(2026, 4, 3), "Levy")] == Decimal("2736.00")
    assert ch[("A", D(2026, 4, 3), "Savings")] == Decimal("2500.00")
    assert ("A", D(2026, 4, 3), "Fund") not in ch
    # Week of 04-10: 2 x 9600 = 19200 -> fund 5 % = 960.
    assert ch[("A", D(2026, 4, 10), "Fund")] == Decimal("960.00")
    # The empty interval [04-10, 04-10) is never charged; C has no mark, so no charge.
    assert not any(k[0] == "B" and k[2] == "Dues" for k in ch)
    assert not any(k[0] == "C" for k in ch)
    wk = {(r.document, r.week_start): r for r in m.weekly.collect()}
    a = wk[("A", D(2026, 4, 3))]
    assert (a.gross, a.deductions, a.net, a.closed) == (
        Decimal("28800.00"), Decimal("5236.00"), Decimal("23564.00"), True)
    c = wk[("C", D(2026, 4, 3))]
    assert (c.gross, c.deductions, c.net) == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))


def test_fixed_amount_over_three_thursdays(spark):
    f = Feed()
    # April 2026 weeks start 04-03 but the first Thursday op is 04-09, so the
    # commercial month starting 04-10 has the Thursdays 04-16, 04-23, 04-30.
    f.hire(D(2026, 4, 9), "Z", "Zeta")
    for t in [D(2026, 4, 9), D(2026, 4, 16), D(2026, 4, 23), D(2026, 4, 30)]:
        f.shift(t, "Z", "Morning")
    f.deduction(D(2026, 4, 9), "Z", "attach", "Dues", "10000")
    f.mark(D(2026, 4, 13), "Z", T(2026, 4, 13, 6), T(2026, 4, 13, 14))
    m = f.model(spark)
    cal = {r.week_start: r.month_thursdays for r in m.calendar.collect()}
    assert cal[D(2026, 4, 10)] == 3
    ch = {(r.document, r.week_start, r.deduction_name): r.amount for r in m.charges.collect()}
    assert ch[("Z", D(2026, 4, 10), "Dues")] == Decimal("3333.33")


def test_termination_off_thursday_leaves_week_open(spark):
    f = Feed()
    f.hire(D(2026, 3, 26), "T", "Tau")
    f.shift(D(2026, 3, 26), "T", "Morning")
    f.shift(D(2026, 4, 2), "T", "Morning")
    f.mark(D(2026, 4, 6), "T", T(2026, 4, 6, 6), T(2026, 4, 6, 14))
    f.terminate(D(2026, 4, 7), "T")
    f.shift(D(2026, 4, 9), "Other", "Morning")    # keeps 04-09 as an op date
    m = f.model(spark)
    wk = {r.week_start: r for r in m.weekly.collect() if r.document == "T"}
    w = wk[D(2026, 4, 3)]
    assert w.closed is False and w.deductions == Decimal("0.00") and w.net == w.gross
    assert D(2026, 4, 10) not in wk
