"""What follows a payroll: transfers, pay slips, and checks of what was
withheld and paid."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.functions.dates import epoch_micros
from paygrid.operators.deductions import valid_on
from paygrid.operators.payroll import charged_amount

MARK = ("struct<entry_ts:timestamp_ntz,exit_ts:timestamp_ntz,ordinary_hours:int,normal_hours:int,"
        "double_hours:int,gross:decimal(14,2)>")
LINE = "struct<kind:string,amount:decimal(14,2),balance:decimal(16,2)>"


def _account() -> F.Column:
    return F.upper(F.rtrim("bank_account")).alias("bank_account")


def bank_transfers(weekly: DataFrame, roster: DataFrame, last_day: F.Column) -> DataFrame:
    """One transfer per ended pay week and bank account: the positive nets of
    everyone paid to that account.  Weeks that never closed are paid too."""
    return (weekly.where((F.col("net") > 0) & (F.col("week_end") <= last_day))
            .join(roster.select("document", _account()), "document")
            .groupBy("week_start", "bank_account")
            .agg(F.sum("net").cast("decimal(18,2)").alias("amount"), F.count(F.lit(1)).alias("employees")))


def transfer_corrections(paid: tuple[DataFrame, DataFrame], due: tuple[DataFrame, DataFrame],
                         last_day: F.Column) -> DataFrame:
    """What employees are still owed (or were overpaid, if negative) for the
    weeks ended by ``last_day``, once a payroll is replaced by a later one.

    ``paid`` and ``due`` are each the weekly payroll and the roster, as they were
    when transfers were made and as they are now.  A week pays its net, or
    nothing if that is negative or the week is missing.  The money goes to the
    account of the later roster, if the employee is still in it.
    """
    keys, zero = ["document", "week_start"], F.lit(0).cast("decimal(16,2)")

    def side(weekly: DataFrame, is_due: bool) -> DataFrame:
        net = F.greatest("net", zero)
        return weekly.where(F.col("week_end") <= last_day).select(
            *keys, (zero if is_due else net).alias("paid"), (net if is_due else zero).alias("due"))

    both = side(paid[0], False).unionByName(side(due[0], True)).groupBy(*keys).agg(
        *[F.sum(c).cast("decimal(16,2)").alias(c) for c in ("paid", "due")]).where("paid <> due")
    now = due[1].select("document", _account())
    accounts = now.unionByName(paid[1].select("document", _account()).join(now, "document", "left_anti"))
    return both.join(accounts, "document", "left").select(
        *keys, "bank_account", "paid", "due", (F.col("due") - F.col("paid")).cast("decimal(16,2)").alias("difference"))


def payroll_changes(versions: list[tuple[int, DataFrame]]) -> DataFrame:
    """What each version of the weekly payroll changes against the one before
    it.  ``versions`` are (load_id, payroll) in order; the first only serves for
    comparison.  Employee-weeks missing from a version count as 0.00 there."""
    keys, amounts = ["load_id", "document", "week_start"], ["gross", "deductions", "net"]
    zero = F.lit(0).cast("decimal(16,2)")

    def side(load_id: int, weekly: DataFrame, after: bool) -> DataFrame:
        return weekly.select(F.lit(load_id).cast("long").alias("load_id"), "document", "week_start", *[
            (F.col(c) if after == (when == "after") else zero).alias(f"{c}_{when}") for c in amounts for when in ("before", "after")])

    sides = [side(load_id, payroll, after) for (_, old), (load_id, new) in pairwise(versions)
             for payroll, after in ((old, False), (new, True))]
    sums = [F.sum(f"{c}_{when}").cast("decimal(16,2)").alias(f"{c}_{when}") for c in amounts for when in ("before", "after")]
    return (reduce(DataFrame.unionByName, sides).groupBy(*keys).agg(*sums)
            .where("gross_before <> gross_after OR deductions_before <> deductions_after")
            .select(*keys, "gross_before", "gross_after", "net_before", "net_after"))


def deduction_balances(charges: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fixed-amount deductions per employee, kind and commercial month, with
    their running balance from the first charge to the calendar's last month."""
    keys = ["document", "deduction_name"]
    sums = (charges.where(~F.col("is_pct")).groupBy(*keys, "month_start")
            .agg(F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("withheld")))
    months = calendar.agg(F.array_sort(F.collect_set("month_start"))).scalar()
    first = sums.groupBy(*keys).agg(F.min("month_start").alias("first"))
    every = first.withColumn("months", months).select(
        *keys, F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("month_start"))
    so_far = Window.partitionBy(*keys).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    withheld = F.coalesce("withheld", F.lit(0)).cast("decimal(16,2)")
    return (every.join(sums, [*keys, "month_start"], "left")
            .select(*keys, "month_start", F.coalesce("charges", F.lit(0)).cast("long").alias("charges"),
                    withheld.alias("withheld"))
            .withColumn("balance", F.sum("withheld").over(so_far).cast("decimal(18,2)")))


def missed_deductions(spine: DataFrame, validity: DataFrame, charges: DataFrame, gross: DataFrame,
                      deduction_types: DataFrame, calendar: DataFrame, last_day: F.Column) -> DataFrame:
    """Deductions in force on the Friday of an ended week that were not
    charged, with the amount they would have taken."""
    keys = ["document", "week_start"]
    kinds = deduction_types.select("deduction_name", "is_pct", "rate")
    due = (spine.where(F.col("week_end") <= last_day).select(*keys, "closed")
           .join(validity, "document").where(valid_on("week_start"))
           .join(charges.select(*keys, "deduction_name"), [*keys, "deduction_name"], "left_anti")
           .join(F.broadcast(kinds), "deduction_name", "left")
           .join(gross.select(*keys, "gross"), keys, "left")
           .join(F.broadcast(calendar.select("week_start", "month_thursdays")), "week_start"))
    return due.select(*keys, "deduction_name", F.coalesce("is_pct", F.lit(False)).alias("is_pct"),
                      charged_amount().alias("amount"),
                      F.when(F.col("closed"), "no_mark").otherwise("not_closed").alias("reason")).where("amount <> 0")


def overlapping_marks(priced: DataFrame) -> DataFrame:
    """Paid marks that begin before an earlier mark of the employee ended.

    At most one mark a day counts, so an employee's window stays small."""
    earlier = (Window.partitionBy("document").orderBy(epoch_micros("entry_ts"))
               .rangeBetween(Window.unboundedPreceding, -1))
    both = F.least("covered_until", "exit_ts")
    return (priced.where("exit_ts > entry_ts")
            .withColumn("covered_until", F.max("exit_ts").over(earlier))
            .where("covered_until > entry_ts")
            .select("document", "entry_date", "entry_ts", "exit_ts", "covered_until",
                    F.timestamp_diff("MINUTE", F.col("entry_ts"), both).alias("overlap_minutes"),
                    F.col("gross").cast("decimal(14,2)").alias("gross")))


def slip_tables(weekly: DataFrame, roster: DataFrame, priced: DataFrame, ledger: DataFrame) -> dict[str, DataFrame]:
    """Pay slips of the closed weeks, their marks and their ledger lines, as
    tables linked by (document, week_start)."""
    keys = ["document", "week_start"]
    slips = (weekly.where("closed").join(roster.select("document", "name", "job_name"), "document")
             .select("document", "name", "job_name", "week_start", "week_end", "gross", "deductions", "net"))
    closed = weekly.where("closed").select(*keys)
    marks = priced.select("document", F.col("pay_week").alias("week_start"), "entry_ts", "exit_ts",
                          "ordinary_hours", "normal_hours", "double_hours", "gross")
    return {"slips": slips, "slip_marks": marks.join(closed, keys, "left_semi"),
            "slip_lines": ledger.join(closed, keys, "left_semi")}


def whole_slips(slips: DataFrame, marks: DataFrame, lines: DataFrame) -> DataFrame:
    """Each slip with its marks by entry time and its lines in order; a slip
    holds one week of one employee, so both lists are short."""
    keys = ["document", "week_start"]
    of_marks = marks.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        "entry_ts", "exit_ts", "ordinary_hours", "normal_hours", "double_hours", "gross"))).alias("marks"))
    of_lines = lines.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        "line_no", "kind", "amount", "balance"))).alias("lines"))
    plain = F.transform("lines", lambda x: F.struct(x["kind"].alias("kind"), x["amount"].alias("amount"),
                                                    x["balance"].alias("balance")))
    return (slips.join(of_marks, keys, "left").join(of_lines, keys, "left")
            .select("document", "name", "job_name", "week_start", "week_end",
                    F.coalesce("marks", F.array()).cast(f"array<{MARK}>").alias("marks"),
                    F.coalesce(plain, F.array()).cast(f"array<{LINE}>").alias("lines"),
                    "gross", "deductions", "net"))
