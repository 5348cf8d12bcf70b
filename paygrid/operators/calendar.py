"""Commercial calendar: pay weeks and commercial months.

Every Thursday op date T opens the pay week T+1 (Friday) .. T+7 (Thursday).
Weeks whose Friday falls in the same calendar month form a commercial month
that ends the day before the first Friday of the next calendar month.  Both
are closed forms over the distinct op dates, so the calendar depends only on
which dates were processed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.dates import friday_on_or_before, is_thursday, month_end_for, thursdays_between


def op_dates(frames: list[DataFrame]) -> DataFrame:
    """Distinct op dates over accepted op rows of every kind."""
    return reduce(DataFrame.unionByName, [f.select("op_date") for f in frames]).distinct()


def pay_calendar(dates: DataFrame) -> DataFrame:
    """One row per pay week with its commercial month."""
    weeks = (dates.where(is_thursday("op_date"))
             .select(F.date_add("op_date", 1).alias("week_start")).distinct()
             .withColumn("month_key", F.trunc("week_start", "MM")))
    months = (weeks.groupBy("month_key").agg(F.min("week_start").alias("month_start"))
              .withColumn("month_end", month_end_for("month_start"))
              .withColumn("month_thursdays", thursdays_between("month_start", "month_end")))
    return (weeks.join(months, "month_key")
            .select("week_start", F.date_add("week_start", 6).alias("week_end"),
                    "month_start", "month_end", "month_thursdays"))


def place_in_week(df: DataFrame, date_col: str, calendar: DataFrame, prefix: str) -> DataFrame:
    """Attach the pay week (and its month) containing ``date_col``.

    Pay weeks are fixed Friday-to-Thursday spans, so the range lookup is an
    equi-join on the Friday on or before the date - no interval join.
    Dates in no pay week get nulls."""
    cal = calendar.select(F.col("week_start").alias(f"{prefix}_week"),
                          F.col("month_start").alias(f"{prefix}_month"))
    return (df.withColumn(f"_{prefix}_friday", friday_on_or_before(date_col))
            .join(cal, F.col(f"_{prefix}_friday") == F.col(f"{prefix}_week"), "left")
            .drop(f"_{prefix}_friday"))
