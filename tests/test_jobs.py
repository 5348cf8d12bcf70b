"""Whole jobs: incremental resume equals one full run; the mark archive is
an exact, idempotent round trip; ingest of uploaded files is exactly once."""

import os
import tempfile

import pytest
from compare import diff
from paygrid.plans import jobs
from paygrid.plans import payroll_queries as pq
from paygrid.sources.tables import read_table


def test_mark_archive_round_trip(spark, small_dir):
    src = read_table(spark, small_dir, "clock_mark")
    path = os.path.join(tempfile.mkdtemp(), "marks")
    jobs.write_marks_by_pay_week(src, path)
    jobs.write_marks_by_pay_week(src, path)          # rewrite replaces, never adds
    weeks = [name for name in os.listdir(path) if name.startswith("pay_week=")]
    files = sum(name.endswith(".parquet") for week in weeks for name in os.listdir(os.path.join(path, week)))
    assert files == len(weeks)                       # not one for each task
    back = jobs.read_marks_by_pay_week(spark, path).toPandas()
    expected = src.toPandas()
    assert diff(back.drop(columns=["pay_week"]), expected) is None
    assert len(back) == len(expected)


def test_position_in_group_matches_rank(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from paygrid.operators.ranking import position_in_group
    rnd = random.Random(5)
    # One huge group next to small ones, keys unique within a group.
    rows = [("g0", f"{i:06d}") for i in range(3000)] + [(f"g{rnd.randrange(1, 9)}", f"{i:06d}x")
                                                       for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k string").distinct()
    got = position_in_group(df, "g", "k", "pos", partitions=7)
    want = df.withColumn("pos", F.rank().over(Window.partitionBy("g").orderBy("k")).cast("int"))
    assert diff(got.toPandas(), want.toPandas()) is None


def test_overtime_outliers_against_exact_threshold(spark, data_root):
    import numpy as np

    from paygrid.plans import payroll_queries as pq
    from paygrid.plans import report_queries as rq
    path = os.path.join(data_root, "sf0.01")
    out = rq.overtime_outliers(spark, path).toPandas()
    g = pq.weekly_gross(spark, path).toPandas().merge(
        pq.employee_roster(spark, path).toPandas()[["document", "job_name"]], on="document")
    g["ot"] = g.normal_hours + g.double_hours
    for (job, week), grp in g.groupby(["job_name", "week_start"]):
        vals = np.sort(grp.ot.to_numpy())
        flagged = out[(out.job_name == job) & (out.week_start == week)]
        if len(flagged):
            t = flagged.threshold.iloc[0]
            assert t in vals                      # the threshold is one of the week's values
            assert set(flagged.document) == set(grp[grp.ot > t].document)
        assert len(flagged) <= max(1, int(np.ceil(0.1 * len(vals))) + 1)


def test_resolved_keys_are_catalog_ids(spark):
    import datetime as dt

    from builders import Feed
    from paygrid.operators.validation import name_resolution
    feed, day = Feed(), dt.date(2026, 3, 5)
    feed.hire(day, "1", "Ana", job="JOB 1 ")
    feed.shift(day, "1", "evening")
    feed.deduction(day, "1", "attach", "Dues")
    feed.deduction(day, "1", "attach", "Unheard of")
    m = feed.model(spark)
    found = name_resolution(*[m.tables[t] for t in ("hire_op", "shift_op", "deduction_op")], m.jobs, m.shift_types, m.deduction_types)
    assert {(r["source"], r["resolved_name"], r["resolved_key"]) for r in found.collect()} == {
        ("hire_op", "Job 1", "job 1"), ("shift_op", "Evening", "2"), ("deduction_op", "Dues", "4"), ("deduction_op", None, None)}


def test_overlapping_intervals_are_counted_as_pairs(spark):
    import datetime as dt

    from builders import Feed
    from paygrid.operators.analytics import quality_checks
    feed = Feed()
    feed.hire(dt.date(2026, 3, 5), "1", "Ana")
    m = feed.model(spark)
    # The first overlaps three others; the fourth is empty; the third and the last only touch.
    spans = [(1, None), (2, 4), (5, 7), (6, 6), (7, 9)]
    validity = spark.createDataFrame(
        [("1", "Dues", dt.date(2026, 1, a), b and dt.date(2026, 1, b)) for a, b in spans],
        "document string, deduction_name string, start_date date, end_date date")
    checks = quality_checks(m.weekly, m.mark_pricing, m.movement_fact, validity, m.calendar, m.deduction_types, m.assignment)
    assert {r["rule"]: r["violations"] for r in checks.collect()}["validity_no_overlap"] == 3
