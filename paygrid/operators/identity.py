"""Employees who may be one person on the payroll several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.text import blank_to_null, name_key
from paygrid.operators.components import connected_components

SHARED = {"same_bank_account": "bank_account", "same_username": "username", "same_name": "name"}


def identity_groups(roster: DataFrame, weekly: DataFrame) -> DataFrame:
    """Groups of employees linked, directly or through others, by bank account,
    username or name (case and trailing blanks ignored, blank values link
    nobody), with what each member was paid.

    Everyone who shares a value is linked to the first employee who has it, not
    to each other, so a value that very many share costs one link for each.
    """
    values = F.array(*[F.struct(F.lit(flag).alias("flag"), name_key(blank_to_null(column)).alias("value"))
                       for flag, column in SHARED.items()])
    held = roster.select("document", F.inline(values)).where("value IS NOT NULL")
    shared = held.groupBy("flag", "value").agg(F.min("document").alias("first"), F.max("document").alias("last"))
    links = held.join(shared.where("first <> last"), ["flag", "value"]).select("document", "flag", "first")
    groups = connected_components(links.select(F.col("document").alias("a"), F.col("first").alias("b")))
    flags = links.groupBy("document").agg(*[F.bool_or(F.col("flag") == flag).alias(flag) for flag in SHARED])
    members = groups.groupBy("component").agg(F.count("*").alias("members"))
    paid = weekly.groupBy("document").agg(F.sum("net").alias("net"))
    return (groups.join(members, "component").withColumnRenamed("node", "document").join(flags, "document")
            .join(paid, "document", "left")
            .select("document", F.col("component").alias("group_document"), "members", *SHARED,
                    F.coalesce("net", F.lit(0)).cast("decimal(18,2)").alias("net")))
