"""Employees and login accounts derived from hire and termination ops."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.text import blank_to_null, name_key
from paygrid.operators.components import connected_components
from paygrid.sources.staging import stage

NOT_FOUND = 50001
DUPLICATE_DOCUMENT = 50004
DUPLICATE_NAME = 50005
UNKNOWN_JOB_DIRECT = 50008

_HIRE_FIELDS = ["op_date", "feed_file", "seq", "name", "job_name", "bank_account",
                "hire_date", "username", "password"]


def employee_roster(hires: DataFrame, terminations: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per hired document: the earliest hire op defines the employee.

    ``min`` over a struct whose leading fields are (op_date, feed_file, seq)
    picks the first hire with a partial (map-side) aggregation, so repeated
    hires of one document never meet in a single sort.
    Extra columns ``password``, ``hire_feed_file`` and ``hire_seq`` carry the
    defining op for account provisioning.
    """
    first = (hires.groupBy("document").agg(F.min(F.struct(*_HIRE_FIELDS)).alias("h"))
             .select("document", "h.*"))
    resolved = first.withColumn("job_key", name_key("job_name")).join(
        F.broadcast(jobs.select("job_key", F.col("job_name").alias("catalog_job"), "hourly_wage")),
        "job_key", "left")
    terms = (terminations.select("document", F.col("op_date").alias("t_date"))
             .join(first.select("document", F.col("op_date").alias("h_date")), "document")
             .where(F.col("t_date") >= F.col("h_date"))
             .groupBy("document").agg(F.min("t_date").alias("terminate_date")))
    return (resolved.join(terms, "document", "left")
            .select("document", "name",
                    F.coalesce("catalog_job", "job_name").alias("job_name"), "hourly_wage",
                    F.coalesce("hire_date", "op_date").alias("hire_date"),
                    F.col("op_date").alias("hire_op_date"),
                    F.coalesce(blank_to_null("bank_account"), F.col("document")).alias("bank_account"),
                    F.coalesce(blank_to_null("username"), F.col("document")).alias("username"),
                    F.col("terminate_date").isNull().alias("active"),
                    "terminate_date",
                    F.coalesce(blank_to_null("password"), F.col("document")).alias("password"),
                    F.col("feed_file").alias("hire_feed_file"), F.col("seq").alias("hire_seq")))


ROSTER_COLUMNS = ["document", "name", "job_name", "hourly_wage", "hire_date", "hire_op_date",
                  "bank_account", "username", "active", "terminate_date"]


def account_links(roster: DataFrame, catalog_accounts: DataFrame) -> DataFrame:
    """Accounts after provisioning, with their validity for logins.

    An employee links to the account named by its username (case and
    trailing blanks ignored); when no catalog account and no earlier
    employee holds that name, the employee creates it.  Columns: account_key,
    username, role, n_employees, active, created_by, known_from (null =
    always), inactive_from (null = never), is_catalog.
    """
    emp = roster.select(name_key("username").alias("account_key"), "document", "username",
                        "hire_op_date", "terminate_date",
                        F.struct("hire_op_date", "hire_feed_file", "hire_seq").alias("order"))
    per_key = (emp.groupBy("account_key")
               .agg(F.min_by(F.struct("document", "username", "hire_op_date"), "order").alias("creator"),
                    F.count(F.lit(1)).cast("int").alias("n_employees"),
                    F.min("terminate_date").alias("first_terminate")))
    cat = F.broadcast(catalog_accounts.select("account_key", F.col("username").alias("cat_username"),
                                              F.col("role").alias("cat_role")))
    joined = per_key.join(cat, "account_key", "full_outer")
    is_catalog = F.col("cat_username").isNotNull()
    return joined.select(
        "account_key",
        F.when(is_catalog, F.col("cat_username")).otherwise(F.col("creator.username")).alias("username"),
        F.when(is_catalog, F.col("cat_role")).otherwise(F.lit("empleado")).alias("role"),
        F.coalesce("n_employees", F.lit(0)).alias("n_employees"),
        F.col("first_terminate").isNull().alias("active"),
        F.when(is_catalog, F.lit(None).cast("string")).otherwise(F.col("creator.document")).alias("created_by"),
        F.when(is_catalog, F.lit(None).cast("date")).otherwise(F.col("creator.hire_op_date")).alias("known_from"),
        F.when(is_catalog, F.lit(None).cast("date")).otherwise(F.col("first_terminate")).alias("inactive_from"),
        is_catalog.alias("is_catalog"))


def account_profile(links: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per account and linked employee (null employee when none)."""
    emp = roster.select(name_key("username").alias("account_key"), "document", "name")
    return (links.join(emp, "account_key", "left")
            .select("username", "role", "active", "document", "name"))


def terminate_direct(requests: DataFrame, roster: DataFrame) -> DataFrame:
    """Result code of each direct termination request."""
    emp = roster.select("document", "hire_op_date", "terminate_date")
    j = requests.join(emp, "document", "left")
    known = F.col("hire_op_date").isNotNull() & (F.col("hire_op_date") <= F.col("op_date"))
    return j.select(
        "feed_file", "seq", "document",
        F.when(known, F.lit(0)).otherwise(F.lit(NOT_FOUND)).cast("int").alias("code"),
        F.when(known, F.coalesce(F.col("terminate_date") < F.col("op_date"), F.lit(False))).alias("already_inactive"),
        "op_date")


def _first_of_both(pending: DataFrame) -> DataFrame:
    """Requests that are the first pending one of their document and of their name."""
    firsts = pending
    for key in ("doc_key", "name_key"):
        first = pending.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("ord").alias(f"first_{key}"))
        firsts = firsts.join(first, key, "left")
    return firsts.where((F.col("doc_key").isNull() | (F.col("ord") == F.col("first_doc_key")))
                        & (F.col("name_key").isNull() | (F.col("ord") == F.col("first_name_key")))).select(
        "ord", "doc_key", "name_key")


def _without_beaten(pending: DataFrame, winners: DataFrame) -> DataFrame:
    """Requests neither among the winners nor later than one with the same document or name."""
    for key in ("doc_key", "name_key"):
        won = winners.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("ord").alias(f"won_{key}"))
        pending = pending.join(won, key, "left").where(
            F.col(f"won_{key}").isNull() | (F.col("ord") < F.col(f"won_{key}")))
    return pending.join(winners.select("ord"), "ord", "left_anti").select("ord", "doc_key", "name_key")


def _settled_in_order(pending: DataFrame) -> DataFrame:
    """Successful requests among ``pending``, by one pass in order over each
    group of requests that documents and names link.  A task reads its requests
    in batches and remembers only the documents and names taken in one group."""
    document, name = F.concat(F.lit("document "), "doc_key"), F.concat(F.lit("name "), "name_key")
    linked = pending.select(document.alias("a"), name.alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    groups = connected_components(linked)
    key = F.coalesce(document, name)
    grouped = pending.withColumn("node", key).join(groups, "node", "left").select(
        F.coalesce("component", "node").alias("group"), "ord.*", "doc_key", "name_key")

    def winners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, taken = None, set()
        for batch in batches:
            wins = np.zeros(len(batch), dtype=bool)
            for i, (group, *keys) in enumerate(zip(batch["group"], batch["doc_key"], batch["name_key"])):
                if group != current:
                    current, taken = group, set()
                keys = {(kind, key) for kind, key in enumerate(keys) if not pd.isna(key)}
                wins[i] = taken.isdisjoint(keys)
                if wins[i]:
                    taken |= keys
            yield batch[wins].drop(columns="group")

    order = ["op_date", "feed_file", "seq"]
    won = grouped.repartition("group").sortWithinPartitions("group", *order).mapInPandas(
        winners, grouped.drop("group").schema)
    return won.select(F.struct(*order).alias("ord"), "doc_key", "name_key")


def hire_result_codes(hire_op: DataFrame, jobs: DataFrame, rounds: int = 2) -> DataFrame:
    """Result code of the direct hire action for every hire request.

    Requests are taken in (op_date, feed_file, seq) order; a request succeeds
    when its job is known and no earlier *successful* request used its
    document or its name.  Successes depend on each other only through those
    two keys.  First come ``rounds`` rounds over all requests at once: the first
    pending one of both its document and its name succeeds, and later ones that
    share a key with it fail.  That settles documents and names with very many
    requests.  What is left are chains of competing requests, which are settled
    group by group in one pass, however long they are.
    """
    base = (hire_op.dropDuplicates(["feed_file", "seq"])
            .select("feed_file", "seq", "op_date", "document",
                    F.rtrim("document").alias("doc_key"), name_key("name").alias("name_key"),
                    name_key("job_name").alias("job_key"))
            .withColumn("ord", F.struct("op_date", "feed_file", "seq")))
    known = F.broadcast(jobs.select("job_key").distinct().withColumn("job_known", F.lit(True)))
    base = base.join(known, "job_key", "left").withColumn("job_known", F.coalesce("job_known", F.lit(False)))

    pending = stage(base.where("job_known").select("ord", "doc_key", "name_key"), "hire-requests")
    won = []
    for _ in range(rounds):
        won.append(stage(_first_of_both(pending), "hires"))
        pending = stage(_without_beaten(pending, won[-1]), "hire-requests")
    if not pending.isEmpty():
        won.append(stage(_settled_in_order(pending), "hires"))
    wins = reduce(DataFrame.unionByName, won)

    first_doc_win = (wins.where(F.col("doc_key").isNotNull()).groupBy("doc_key")
                     .agg(F.min("ord").alias("wd")))
    first_name_win = (wins.where(F.col("name_key").isNotNull()).groupBy("name_key")
                      .agg(F.min("ord").alias("wn")))
    r = base.join(first_doc_win, "doc_key", "left").join(first_name_win, "name_key", "left")
    dup_doc = F.coalesce(F.col("wd") < F.col("ord"), F.lit(False))
    dup_name = F.coalesce(F.col("wn") < F.col("ord"), F.lit(False))
    code = (F.when(dup_doc, F.lit(DUPLICATE_DOCUMENT)).when(dup_name, F.lit(DUPLICATE_NAME))
            .when(~F.col("job_known"), F.lit(UNKNOWN_JOB_DIRECT)).otherwise(F.lit(0)))
    return r.select("feed_file", "seq", "document", code.cast("int").alias("code"))
