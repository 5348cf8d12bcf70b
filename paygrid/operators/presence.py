"""Who was clocked in when: staffing by the hour and at single moments.

An employee is clocked in from a mark's entry up to, but not including, its exit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.functions.dates import epoch_micros
from paygrid.functions.text import name_key
from paygrid.operators.access import LOCKED

MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000  # microseconds


def points_in_intervals(points: DataFrame, intervals: DataFrame, keys: list[str], at: str = "at", start: str = "start",
                        end: str = "end", width: int = DAY) -> DataFrame:
    """Every pair of a point and an interval with equal ``keys`` where
    start <= at < end (whole numbers).

    Both sides are cut into bins of ``width``: an interval stands in each bin it
    touches, a point in one, so they meet in an equi-join, at most once, and the
    exact test follows.  Choose ``width`` near the usual interval's length."""
    bins = F.explode(F.sequence(F.floor(F.col(start) / width), F.floor((F.col(end) - 1) / width)))
    binned = intervals.where(F.col(start) < F.col(end)).withColumn("_bin", bins)
    return (points.withColumn("_bin", F.floor(F.col(at) / width)).join(binned, [*keys, "_bin"])
            .where((F.col(start) <= F.col(at)) & (F.col(at) < F.col(end))).drop("_bin"))


def clocked_in_spells(attendance: DataFrame) -> DataFrame:
    """(document, start, end) in microseconds: each employee's marks, those that
    overlap or touch joined into one."""
    return joined_spells(attendance.select(
        "document", epoch_micros("entry_ts").alias("start"), epoch_micros("exit_ts").alias("end")))


def joined_spells(marks: DataFrame) -> DataFrame:
    """Each document's intervals (start, end), those that overlap or touch joined into one."""
    in_order = Window.partitionBy("document").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (reached < F.col("start")), 1).otherwise(0)
    return (marks.where(F.col("end") > F.col("start")).withColumn("_opens", opens)
            .withColumn("_spell", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("document", "_spell").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_spell"))


def headcounts(spells: DataFrame, moments: DataFrame, width: int = MINUTE) -> DataFrame:
    """(at, present): employees clocked in at each of ``moments`` (at) and at
    every moment when the number changes.

    Arrivals and departures are added up by moment, then within buckets of
    ``width``, on top of what earlier buckets leave.  The table of buckets grows
    with the time covered, not with the marks, so one task can run through it."""
    moves = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")),
                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"))))
    changes = spells.select(moves.alias("m")).select("m.at", "m.n").unionByName(moments.select("at", F.lit(0).alias("n")))
    changes = changes.groupBy("at").agg(F.sum("n").alias("n")).withColumn("bucket", F.floor(F.col("at") / width))
    earlier = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    buckets = changes.groupBy("bucket").agg(F.sum("n").alias("n")).select("bucket", F.coalesce(earlier, F.lit(0)).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("bucket").orderBy("at"))
    return changes.withColumn("inside", inside).join(buckets, "bucket").select(
        "at", (F.col("before") + F.col("inside")).cast("long").alias("present"))


def staffing_by_hour(attendance: DataFrame) -> DataFrame:
    """For every clock hour from the first entry to the last exit: employees
    clocked in at any time of it, and the most at one moment.

    Spells are widened to whole hours for the first number, and joined again, as
    two may meet in one hour.  Then each still is one arrival and one departure,
    however many hours it lasts."""
    spells = clocked_in_spells(attendance)
    ends = spells.agg(F.floor(F.min("start") / HOUR).alias("first"), F.floor(F.max("end") / HOUR).alias("last"))
    hours = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("hour"))
    counts = headcounts(spells, hours.select((F.col("hour") * HOUR).alias("at")), HOUR)
    peaks = counts.groupBy(F.floor(F.col("at") / HOUR).alias("hour")).agg(F.max("present").alias("peak"))
    whole = joined_spells(spells.select("document", F.floor(F.col("start") / HOUR).alias("start"),
                                        (F.floor((F.col("end") - 1) / HOUR) + 1).alias("end")))
    present = headcounts(whole, hours.select(F.col("hour").alias("at")), DAY // HOUR)
    start = F.timestamp_add("HOUR", F.col("hour"), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    return hours.join(peaks, "hour").join(present.withColumnRenamed("at", "hour"), "hour").select(
        start.alias("hour_start"), "present", "peak")


def lockout_presence(replay: DataFrame, attendance: DataFrame, roster: DataFrame) -> DataFrame:
    """For every lockout, the employees clocked in at that moment, and whether
    one linked to the account was (null: none is linked)."""
    lockouts = replay.where(F.col("code") == LOCKED).select("event_id", "account", "ts", epoch_micros("ts").alias("at"))
    spells = clocked_in_spells(attendance)
    counts = headcounts(spells, lockouts.select("at").distinct())
    owners = roster.select(name_key("username").alias("account_key"), "document")
    accounts = lockouts.select("account", name_key("account").alias("account_key")).distinct().join(owners, "account_key")
    own = lockouts.select("event_id", "account", "at").join(accounts.select("account", "document"), "account")
    there = points_in_intervals(own, spells, ["document"]).select("event_id").distinct().withColumn("there", F.lit(True))
    linked = accounts.select("account").distinct().withColumn("linked", F.lit(True))
    return (lockouts.join(counts, "at").join(linked, "account", "left").join(there, "event_id", "left")
            .select("event_id", "account", "ts", "present",
                    F.when(F.col("linked"), F.coalesce("there", F.lit(False))).alias("own_present")))
