"""Groups of employees who share a bank account, username or name (all made up
for the tests)."""

from decimal import Decimal

from paygrid.operators.identity import identity_groups
from paygrid.plans import payroll_queries as pq
from paygrid.plans import settlement_queries as tq

ROSTER = "document string, bank_account string, username string, name string"


def test_links_reach_through_others_and_blanks_link_nobody(spark):
    people = [("3", "CR1", "a", "Ana"), ("2", "cr1 ", "b", "Luis"), ("10", "CR2", "c", "LUIS  "),
              ("4", None, "", "Pía"), ("5", None, "", "Pia"), ("6", " ", "d", None), ("7", "", "e", None),
              ("8", "CR8", "x", "Eva"), ("9", "CR9", "X", "eva")]
    weekly = spark.createDataFrame([("2", Decimal("10.50")), ("2", Decimal("-1.00")), ("4", Decimal("9.00"))],
                                   "document string, net decimal(16,2)")
    got = {tuple(r) for r in identity_groups(spark.createDataFrame(people, ROSTER), weekly).collect()}
    zero = Decimal("0.00")
    assert got == {("3", "10", 3, True, False, False, zero), ("2", "10", 3, True, False, True, Decimal("9.50")),
                   ("10", "10", 3, False, False, True, zero),
                   ("8", "8", 2, False, True, True, zero), ("9", "8", 2, False, True, True, zero)}


def test_a_long_chain_is_one_group(spark):
    people = [(f"{i:03}", f"account {i // 2}", f"user {i}", f"name {(i + 1) // 2}") for i in range(60)]
    nobody = spark.createDataFrame([], "document string, net decimal(16,2)")
    got = identity_groups(spark.createDataFrame(people, ROSTER), nobody).collect()
    assert len(got) == 60 and {(r["group_document"], r["members"]) for r in got} == {("000", 60)}


def test_groups_of_the_payroll_equal_a_plain_search(spark, small_dir):
    people = pq.employee_roster(spark, small_dir).collect()
    holders = {}
    for r in people:
        for column in ("bank_account", "username", "name"):
            value = (r[column] or "").rstrip(" ").lower()
            if value:
                holders.setdefault((column, value), set()).add(r["document"])
    expected = {}
    for r in people:
        group, todo = set(), {r["document"]}
        while todo:
            group |= todo
            todo = set().union(*[h for h in holders.values() if h & todo]) - group
        if len(group) > 1:
            expected[r["document"]] = (min(group), len(group))
    got = {r["document"]: (r["group_document"], r["members"]) for r in tq.shared_identity_groups(spark, small_dir).collect()}
    assert got == expected
