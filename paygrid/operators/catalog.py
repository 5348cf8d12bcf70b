"""Catalog feed: per-load validation, upserts across loads, current catalog.

The catalog arrives as loads of eight sets (jobs, shift types, holidays,
event kinds, movement kinds, deduction kinds, accounts, error texts).
Loads apply in ``load_id`` order and a load failing any rule is refused
whole.  Because every upsert is "last accepted load wins per key" (and
"first spelling wins" for names), the sequential fold over loads is
expressed as one grouped ``max_by``/``min_by`` aggregation - no loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.functions.dates import time_to_seconds
from paygrid.functions.text import name_key

# Rows each catalog set must have in a load (the catalog feed rules).
EXPECTED_COUNTS = {
    "job": 10,
    "shift_type": 3,
    "holiday": 9,
    "event_type": 23,
    "movement_type": 8,
    "deduction_type": 4,
    "account": 3,
    "error_code": 13,
}

# Sets kept by numeric id; the others are keyed by name (job, account) or
# by error code.
ID_KEYED_SETS = ("shift_type", "holiday", "event_type", "movement_type", "deduction_type")
NAME_KEYED_SETS = ("job", "account")

# Account role codes and their names.
ROLE_NAMES = {"1": "administrador", "2": "empleado"}

# Seed rows that must exist: the four login event kinds and the admin account.
SEED_EVENT_KINDS = [(1, "Login exitoso"), (2, "Login fallido"), (3, "Login deshabilitado"), (4, "Logout")]
SEED_ACCOUNT = ("admin", "administrador")


def catalog_rows(catalog_load: DataFrame) -> DataFrame:
    """Catalog rows; the feed never holds a row twice, and the fold below is
    insensitive to copies anyway (per-key max/min by (load_id, seq))."""
    return catalog_load


def _role_name(code) -> F.Column:
    expr = F.lit(None).cast("string")
    for k, v in ROLE_NAMES.items():
        expr = F.when(F.trim(code) == k, F.lit(v)).otherwise(expr)
    return expr


def load_validation(rows: DataFrame) -> DataFrame:
    """One row per (load_id, rule) with the observed value and the verdict.

    A single aggregation per load computes every rule: the set counts, the
    bad role codes, and (from the load's movement and deduction name lists,
    small by the catalog feed rules) the deductions whose movement kind is
    missing from the same load."""
    is_set = lambda s: F.col("set_name") == s
    aggs = [F.count_if(is_set(s)).alias(f"n_{s}") for s in EXPECTED_COUNTS]
    aggs += [
        F.count_if(is_set("account") & ~F.coalesce(F.trim("role_code").isin(*ROLE_NAMES), F.lit(False)))
        .alias("bad_role"),
        F.collect_set(F.when(is_set("movement_type"), name_key("name"))).alias("mov"),
        F.collect_list(F.when(is_set("deduction_type"), F.coalesce(name_key("movement_name"), F.lit(""))))
        .alias("ded"),
    ]
    per_load = rows.groupBy("load_id").agg(*aggs)
    orphans = F.size(F.filter("ded", lambda k: ~F.array_contains(F.col("mov"), k)))
    rules = [F.struct(F.lit(f"count_{s}").alias("rule"), F.col(f"n_{s}").cast("long").alias("observed"),
                      (F.col(f"n_{s}") == n).alias("passed")) for s, n in EXPECTED_COUNTS.items()]
    rules.append(F.struct(F.lit("role_code").alias("rule"), F.col("bad_role").cast("long").alias("observed"),
                          (F.col("bad_role") == 0).alias("passed")))
    rules.append(F.struct(F.lit("deduction_movement").alias("rule"), orphans.cast("long").alias("observed"),
                          (orphans == 0).alias("passed")))
    arr = F.array(*rules)
    return (per_load.select("load_id", arr.alias("r"),
                            F.forall(arr, lambda x: x["passed"]).alias("accepted"))
            .select("load_id", F.explode("r").alias("r"), "accepted")
            .select("load_id", "r.rule", "r.observed", "r.passed", "accepted"))


def accepted_rows(rows: DataFrame, validation: DataFrame) -> DataFrame:
    ok = validation.where("accepted").select("load_id").distinct()
    return rows.join(F.broadcast(ok), "load_id", "left_semi")


def _entry_key() -> F.Column:
    return (F.when(F.col("set_name").isin(*NAME_KEYED_SETS), name_key("name"))
            .otherwise(F.col("entry_id").cast("string")))


def _sign() -> F.Column:
    return (F.when(F.col("set_name") != "movement_type", F.lit(None).cast("string"))
            .when(F.upper(F.trim("action")) == "D", F.lit("-")).otherwise(F.lit("+")))


_ATTRS = ["entry_id", "name", "hourly_wage", "start_time", "end_time", "day", "action",
          "is_mandatory", "is_pct", "rate", "movement_name", "password_hash", "role_code", "message"]


def _fold_loads(accepted: DataFrame) -> DataFrame:
    """Final state per (set_name, entry_key) after applying accepted loads in
    order: attributes of the latest load, name spelling of the first load."""
    order = F.struct("load_id", "seq")
    latest = F.max_by(F.struct(*_ATTRS), order)
    return (accepted.where(F.col("set_name").isin(*EXPECTED_COUNTS))
            .withColumn("entry_key", _entry_key())
            .where(F.col("entry_key").isNotNull())
            .groupBy("set_name", "entry_key")
            .agg(latest.alias("l"), F.min_by("name", order).alias("first_name"))
            .select("set_name", "entry_key", "first_name", "l.*"))


def current_catalog(accepted: DataFrame) -> DataFrame:
    """The published catalog: one row per current entry of every set."""
    s = _fold_loads(accepted)
    name = F.when(F.col("set_name").isin(*NAME_KEYED_SETS), F.col("first_name")).otherwise(F.col("name"))
    return s.select(
        "set_name", "entry_key",
        F.when(F.col("set_name") == "error_code", F.lit(None).cast("string")).otherwise(name).alias("name"),
        "hourly_wage", "start_time", "end_time", "day",
        _sign().alias("sign"), "is_mandatory", "is_pct", "rate", "movement_name", "password_hash",
        F.when(F.col("set_name") == "account", _role_name(F.col("role_code"))).alias("role"),
        "message")


def upsert_by_id(accepted: DataFrame) -> DataFrame:
    """Id-keyed sets after update-then-insert of every accepted load."""
    s = _fold_loads(accepted.where(F.col("set_name").isin(*ID_KEYED_SETS)))
    return s.select("set_name", F.col("entry_id").cast("int").alias("entry_id"), "name",
                    "start_time", "end_time", "day", _sign().alias("sign"),
                    "is_mandatory", "is_pct", "rate", "movement_name")


def upsert_by_name(accepted: DataFrame) -> DataFrame:
    """Jobs and accounts keyed by name, error texts keyed by code; only the
    columns each set owns are overwritten, names keep their first spelling."""
    s = _fold_loads(accepted.where(F.col("set_name").isin("job", "account", "error_code")))
    return s.select(
        "set_name", "entry_key",
        F.when(F.col("set_name") == "error_code", F.lit(None).cast("string"))
        .otherwise(F.col("first_name")).alias("name"),
        F.when(F.col("set_name") == "job", F.col("hourly_wage")).alias("hourly_wage"),
        F.when(F.col("set_name") == "account", F.col("password_hash")).alias("password_hash"),
        F.when(F.col("set_name") == "account", _role_name(F.col("role_code"))).alias("role"),
        F.when(F.col("set_name") == "error_code", F.col("message")).alias("message"))


def seed_insert_only(current: DataFrame) -> DataFrame:
    """Event kinds and accounts after inserting the missing seed rows.

    Insert-only: an existing id (event kind) or name key (account) keeps all
    its values, so running it again changes nothing."""
    spark = current.sparkSession
    existing = (current.where(F.col("set_name").isin("event_type", "account"))
                .select("set_name", "entry_key", "name", "role", "password_hash"))
    seeds = spark.createDataFrame(
        [("event_type", str(i), n, None, None) for i, n in SEED_EVENT_KINDS]
        + [("account", SEED_ACCOUNT[0].lower(), SEED_ACCOUNT[0], SEED_ACCOUNT[1], None)],
        "set_name string, entry_key string, name string, role string, password_hash string")
    missing = seeds.join(existing, ["set_name", "entry_key"], "left_anti")
    return existing.unionByName(missing)


# Typed views of the current catalog used by the payroll operators.  All are
# bounded by the catalog feed rules (a handful of rows per set).

def jobs(current: DataFrame) -> DataFrame:
    return current.where(F.col("set_name") == "job").select(
        F.col("entry_key").alias("job_key"), F.col("name").alias("job_name"), "hourly_wage")


def shift_types(current: DataFrame) -> DataFrame:
    """Shift types with start and end also as seconds after midnight
    (parsed once here, on the catalog, instead of once per clock mark)."""
    return current.where(F.col("set_name") == "shift_type").select(
        name_key("name").alias("shift_key"), F.col("name").alias("shift_name"),
        "start_time", "end_time", F.col("entry_key").alias("shift_id"),
        time_to_seconds("start_time").alias("start_s"), time_to_seconds("end_time").alias("end_s"))


def holidays(current: DataFrame) -> DataFrame:
    return current.where((F.col("set_name") == "holiday") & F.col("day").isNotNull()).select("day").distinct()


def deduction_types(current: DataFrame) -> DataFrame:
    return current.where(F.col("set_name") == "deduction_type").select(
        name_key("name").alias("deduction_key"), F.col("name").alias("deduction_name"),
        F.coalesce("is_mandatory", F.lit(False)).alias("is_mandatory"),
        F.coalesce("is_pct", F.lit(False)).alias("is_pct"), "rate", "movement_name",
        F.col("entry_key").alias("deduction_id"))


def movement_types(current: DataFrame) -> DataFrame:
    return current.where(F.col("set_name") == "movement_type").select(
        F.col("entry_key").cast("int").alias("movement_type_id"),
        F.col("name").alias("movement_name"), "sign")


def error_texts(current: DataFrame) -> DataFrame:
    return current.where(F.col("set_name") == "error_code").select(
        F.col("entry_key").cast("int").alias("code"), "message")


def accounts(current: DataFrame) -> DataFrame:
    return current.where(F.col("set_name") == "account").select(
        F.col("entry_key").alias("account_key"), F.col("name").alias("username"),
        "role", "password_hash")
