"""Access-log analytics: login replay with lockout, trailing failure
windows, audit events, sessions and per-address monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygrid.functions.dates import epoch_micros, iso_date
from paygrid.functions.text import name_key
from paygrid.operators.ranking import next_in_key
from paygrid.session import ship_by_value
from paygrid.sources.staging import stage

# Login rule: an account locks while it has this many wrong passwords
# within the trailing window (bounds included).
LOCKOUT_FAILURES = 5
LOCKOUT_WINDOW_MINUTES = 20

OK = 0
UNKNOWN_ACCOUNT = 50001
WRONG_PASSWORD = 50002
LOCKED = 50003

EVENT_LOGIN_OK = 1
EVENT_LOGIN_FAILED = 2
EVENT_LOGIN_LOCKED = 3
EVENT_LOGOUT = 4

OPS_IP = "127.0.0.1"

ship_by_value(__name__)

REPLAY_COLUMNS = ["event_id", "ts", "account", "code", "failures_in_window"]


def _is(action: str) -> F.Column:
    return F.lower(F.trim("action")) == action


def with_account(log: DataFrame, links: DataFrame) -> DataFrame:
    """Attach the account a row's username names, when that account is known
    and active at the row's time (catalog accounts always are; employee
    accounts from their creator's hire op date until the first termination
    of a linked employee, both at 00:00)."""
    acc = links.select("account_key", F.col("username").alias("account"), "known_from", "inactive_from")
    j = log.withColumn("account_key", name_key("username")).join(acc, "account_key", "left")
    active = (F.col("account").isNotNull()
              & (F.col("known_from").isNull() | (F.col("ts") >= F.col("known_from").cast("timestamp_ntz")))
              & (F.col("inactive_from").isNull() | (F.col("ts") < F.col("inactive_from").cast("timestamp_ntz"))))
    return (j.withColumn("known", active)
            .withColumn("account", F.when(F.col("known"), F.col("account")))
            .withColumn("account_key", F.when(F.col("known"), F.col("account_key"))))


def failures_that_count(rows, threshold: int = LOCKOUT_FAILURES, window_minutes: int = LOCKOUT_WINDOW_MINUTES):
    """The wrong passwords that were given while the account was not locked.

    ``rows`` are batches of wrong passwords sorted by (account_key, segment,
    us, event_id).  They stream through; the only state is the times of the
    current account's last failures (at most ``threshold`` of them), so memory
    stays bounded however many rows an account has."""
    import collections

    import numpy as np

    window = int(window_minutes) * 60 * 1_000_000
    current = None
    fails: collections.deque = collections.deque()
    for pdf in rows:
        keep = np.zeros(len(pdf), dtype=bool)
        for i, (account, segment, t) in enumerate(zip(pdf["account_key"], pdf["segment"], pdf["us"])):
            if (account, segment) != current:
                current = account, segment
                fails.clear()
            while fails and fails[0] < t - window:
                fails.popleft()
            if len(fails) < threshold:
                keep[i] = True
                fails.append(t)
        yield pdf.loc[keep, ["account_key", "us", "event_id"]]


def quiet_gap_segments(rows: DataFrame, key: str, window_minutes: int = LOCKOUT_WINDOW_MINUTES) -> DataFrame:
    """Adds ``segment``: rows of one ``key`` whose predecessor in time (``us``,
    microseconds) is more than the window earlier start a new segment, and
    the replay state is empty there, so segments replay independently.

    Found without ordering a key's rows: time is cut into buckets as long as
    the window, so a row's possible predecessors lie in its own or the
    previous bucket; per-(key, bucket) first row and last time (partial
    aggregates) decide whether the bucket's first row starts a segment, and
    a running max over the per-key bucket table (one row per active bucket,
    bounded by time, not by rows) labels every bucket with its segment."""
    width = window_minutes * 60 * 1_000_000
    r = rows.withColumn("_b", F.floor(F.col("us") / width))
    buckets = r.groupBy(key, "_b").agg(F.min("us").alias("_first"), F.max("us").alias("_last"))
    prev = buckets.select(key, (F.col("_b") + 1).alias("_b"), F.col("_last").alias("_prev_last"))
    starts = (buckets.join(prev, [key, "_b"], "left")
              .withColumn("_starts", F.col("_prev_last").isNull()
                          | (F.col("_prev_last") < F.col("_first") - width)))
    w = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    labels = starts.select(key, "_b", F.max(F.when(F.col("_starts"), F.col("_b"))).over(w).alias("segment"))
    return r.join(labels, [key, "_b"]).drop("_b")


def login_replay(access_log: DataFrame, links: DataFrame, partitions: int | None = None) -> DataFrame:
    """Outcome code of every login attempt in event-time order, with its ip.

    The log is read and matched with the accounts once.  Attempts naming no
    active account get 50001 by a plain projection.  For the others:

    * Only wrong passwords can lock an account, and one given while it is
      locked does not count.  That rule is sequential, so the wrong passwords
      alone, cut into independent segments at quiet gaps (see
      ``quiet_gap_segments``), are sorted and passed through a streaming
      function that returns those that count.
    * Of these, an account has at most five in any 20 minutes.  They are
      gathered by account and bucket of 20 minutes, and every attempt is
      joined to the few that it can see, whatever its account's share of all
      rows.  Attempts travel without what their account and time already tell."""
    width = LOCKOUT_WINDOW_MINUTES * 60 * 1_000_000
    us, key = epoch_micros("ts"), name_key("account")
    attempts = stage(with_account(
        access_log.where(_is("login")).select("event_id", "ts", "username", "password_ok", "ip"), links).select(
        "event_id", "ts", "ip", "account", F.coalesce(~F.col("password_ok"), F.lit(False)).alias("failed")), "login-attempts")
    known = attempts.where(F.col("account").isNotNull())

    n = partitions or int(access_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wrong = known.where("failed").select(key.alias("account_key"), "event_id", us.alias("us"))
    counted = (quiet_gap_segments(wrong, "account_key")
               .repartition(n, "account_key", "segment")
               .sortWithinPartitions("account_key", "segment", "us", "event_id")
               .mapInPandas(failures_that_count, "account_key string, us long, event_id long"))
    bucket = F.floor(F.col("us") / width)
    in_sight = (counted.select("account_key", F.explode(F.array(bucket, bucket + 1)).alias("bucket"),
                               F.struct("us", "event_id").alias("failure"))
                .groupBy("account_key", "bucket").agg(F.collect_list("failure").alias("failures")))

    earlier = F.filter("failures", lambda f: (f["us"] >= us - width) & (
        (f["us"] < us) | ((f["us"] == us) & (f["event_id"] < F.col("event_id")))))
    code = (F.when(F.col("failures_in_window") >= LOCKOUT_FAILURES, LOCKED)
            .when(F.col("failed"), WRONG_PASSWORD).otherwise(OK))
    seen = (key == F.col("account_key")) & (F.floor(us / width) == F.col("bucket"))
    replayed = (known.join(in_sight, seen, "left")
                .withColumn("failures_in_window", F.when(F.col("failures").isNull(), 0).otherwise(F.size(earlier)))
                .withColumn("code", code))
    unknown = (attempts.where(F.col("account").isNull())
               .withColumn("failures_in_window", F.lit(None).cast("int")).withColumn("code", F.lit(UNKNOWN_ACCOUNT)))
    columns = [*REPLAY_COLUMNS, "ip"]
    return replayed.select(*columns).unionByName(unknown.select(*columns))


def failed_login_window(access_log: DataFrame, window_minutes: int = LOCKOUT_WINDOW_MINUTES,
                        threshold: int = LOCKOUT_FAILURES) -> DataFrame:
    """Wrong passwords per username in the trailing window, for every login.

    Instead of one window partition per username (a single attacked account
    would land in one task), time is cut into buckets as long as the window.
    Every wrong password is also copied into the next bucket, so a window
    partition (username, bucket) holds everything its rows can see: the
    range frame then counts exactly, and the largest partition is bounded by
    two buckets of one username."""
    width = window_minutes * 60 * 1_000_000
    logins = (access_log.where(_is("login"))
              .select("event_id", "ts", name_key("username").alias("username_key"),
                      (F.col("password_ok") == F.lit(False)).alias("failed"))
              .withColumn("us", epoch_micros("ts"))
              .withColumn("bucket", F.floor(F.col("us") / width)))
    probes = logins.select("event_id", "ts", "username_key", "us", "bucket",
                           F.when(F.col("failed"), 1).otherwise(0).alias("fail_w"), F.lit(True).alias("probe"))
    carried = (logins.where("failed")
               .select(F.lit(None).cast("long").alias("event_id"), "ts", "username_key", "us",
                       (F.col("bucket") + 1).alias("bucket"), F.lit(1).alias("fail_w"), F.lit(False).alias("probe")))
    w = (Window.partitionBy("username_key", "bucket").orderBy("us").rangeBetween(-width, 0))
    return (probes.unionByName(carried)
            .withColumn("failures_20m", F.sum("fail_w").over(w).cast("long"))
            .where("probe")
            .select("event_id", "username_key", "ts", "failures_20m",
                    (F.col("failures_20m") >= threshold).alias("over_threshold")))


def login_audit_events(replay: DataFrame, access_log: DataFrame, links: DataFrame) -> DataFrame:
    ev = F.when(F.col("code") == OK, EVENT_LOGIN_OK).when(F.col("code") == WRONG_PASSWORD, EVENT_LOGIN_FAILED) \
        .when(F.col("code") == LOCKED, EVENT_LOGIN_LOCKED)
    logins = (replay.where(F.col("code") != UNKNOWN_ACCOUNT)
              .select("event_id", ev.alias("event_type_id"), "account", "ts", "ip"))
    logouts = (with_account(access_log.where(_is("logout")).select("event_id", "ts", "username", "ip"), links)
               .where("known")
               .select("event_id", F.lit(EVENT_LOGOUT).alias("event_type_id"), "account", "ts", "ip"))
    return (logins.unionByName(logouts)
            .select("event_id", F.col("event_type_id").cast("int"), "account", "ts", "ip"))


def op_audit_events(deduction_events: DataFrame, attendance: DataFrame, assignment: DataFrame,
                    roster: DataFrame) -> DataFrame:
    ip = F.lit(OPS_IP)
    d = deduction_events.select("op_date", "document", F.col("act").alias("event_kind"),
                                F.col("deduction_name").alias("detail"), ip.alias("ip"))
    m = attendance.select("op_date", "document", F.lit("mark").alias("event_kind"),
                          iso_date("entry_date").alias("detail"), ip.alias("ip"))
    s = assignment.select(F.date_sub("week_start", 1).alias("op_date"), "document",
                          F.lit("shift").alias("event_kind"), iso_date("week_start").alias("detail"), ip.alias("ip"))
    t = (roster.where(F.col("terminate_date").isNotNull())
         .select(F.col("terminate_date").alias("op_date"), "document", F.lit("terminate").alias("event_kind"),
                 F.lit(None).cast("string").alias("detail"), ip.alias("ip")))
    return d.unionByName(m).unionByName(s).unionByName(t)


def audit_log(login_events: DataFrame, op_events: DataFrame) -> DataFrame:
    kind = (F.when(F.col("event_type_id") == EVENT_LOGIN_OK, "login_ok")
            .when(F.col("event_type_id") == EVENT_LOGIN_FAILED, "login_failed")
            .when(F.col("event_type_id") == EVENT_LOGIN_LOCKED, "login_locked")
            .when(F.col("event_type_id") == EVENT_LOGOUT, "logout"))
    a = login_events.select(F.lit("access").alias("source"), F.col("account").alias("subject"),
                            F.to_date("ts").alias("event_date"), kind.alias("kind"), "ip")
    o = op_events.select(F.lit("ops").alias("source"), F.col("document").alias("subject"),
                         F.col("op_date").alias("event_date"), F.col("event_kind").alias("kind"), "ip")
    return a.unionByName(o)


def lockout_summary(replay: DataFrame) -> DataFrame:
    return (replay.where(F.col("account").isNotNull())
            .groupBy("account", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("code") == OK).alias("ok"),
                 F.count_if(F.col("code") == WRONG_PASSWORD).alias("failed"),
                 F.count_if(F.col("code") == LOCKED).alias("locked"),
                 F.min(F.when(F.col("code") == LOCKED, F.col("ts"))).alias("first_locked_ts")))


def suspicious_ips(access_log: DataFrame) -> DataFrame:
    failed = F.col("password_ok") == F.lit(False)
    return (access_log.where(_is("login") & F.col("ip").isNotNull())
            .groupBy("ip", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failed"),
                 F.count_distinct(F.when(failed, name_key("username"))).alias("users"))
            .where(F.col("failed") >= 1))


def approx_distinct_ips(access_log: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """HLL sketch per (username, day): mergeable partial aggregates, relative
    standard error about 1.6 % at lgConfigK 12, and exact coupon lists for
    small groups."""
    sk = F.hll_sketch_agg(F.col("ip"), lg_config_k)
    return (access_log.groupBy(name_key("username").alias("username_key"), F.to_date("ts").alias("day"))
            .agg(sk.alias("sk"), F.count(F.lit(1)).alias("rows"), F.count("ip").alias("n_ip"))
            .select("username_key", "day",
                    F.when(F.col("n_ip") == 0, F.lit(0)).otherwise(F.hll_sketch_estimate("sk"))
                    .cast("long").alias("distinct_ips"), "rows"))


def session_lengths(replay: DataFrame, login_events: DataFrame) -> DataFrame:
    """Pair each successful login with the account's next logout (when no
    other successful login comes first).

    The next event of an account is found hour bucket by hour bucket (see
    ``next_in_key``), so a very busy account is never one window."""
    ok = replay.where(F.col("code") == OK).select("account", "event_id", "ts", F.lit(0).alias("is_out"))
    out = (login_events.where(F.col("event_type_id") == EVENT_LOGOUT)
           .select("account", "event_id", "ts", F.lit(1).alias("is_out")))
    hour = F.floor(epoch_micros("ts") / F.lit(3_600_000_000))
    seq = next_in_key(ok.unionByName(out), "account", ["ts", "event_id"], hour, ["ts", "event_id", "is_out"])
    closed = F.col("next_is_out") == 1
    return (seq.where(F.col("is_out") == 0)
            .select("account", F.col("event_id").alias("login_event_id"), F.col("ts").alias("login_ts"),
                    F.when(closed, F.col("next_event_id")).alias("logout_event_id"),
                    F.when(closed, F.timestamp_diff("MINUTE", F.col("ts"), F.col("next_ts")))
                    .cast("long").alias("minutes")))


def leaver_logins(access_log: DataFrame, links: DataFrame) -> DataFrame:
    """Login attempts on accounts that were inactive because an employee had
    left, per account."""
    left = links.where(F.col("inactive_from").isNotNull()).select(
        "account_key", F.col("username").alias("account"), "inactive_from")
    late = (access_log.where(_is("login")).select(name_key("username").alias("account_key"), "ts", "password_ok", "ip")
            .join(left, "account_key").where(F.col("ts") >= F.col("inactive_from").cast("timestamp_ntz")))
    return late.groupBy("account", "inactive_from").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("password_ok").alias("right_password"),
        F.count_distinct("ip").alias("addresses"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
