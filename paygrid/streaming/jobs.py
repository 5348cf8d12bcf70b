"""Structured Streaming jobs over the feed, clock-mark and access-log tables.

Every job keeps its progress and state in a checkpoint folder, so a stop
and restart neither loses nor repeats input.  Sinks are restart-safe:
either Spark's file sink (exactly-once through its metadata log) or
``foreachBatch`` writes that overwrite only their own batch partition, so a
replayed micro-batch replaces what it wrote before.

Results are written once, when no row can arrive any more that would change
them, and never change afterwards.  Those still open are added as they stand,
so both together cover all input so far.  Weekly windows stay in the stream's
state, where ``open_windows`` reads them.  Login attempts and clock marks are
judged by the batch operators, a whole micro-batch at once; what later batches
need of them is a table beside the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.functions.dates import epoch_micros
from paygrid.operators import access as acc
from paygrid.plans.ingest import committed_ops, ingest_batch
from paygrid.sources.tables import COLUMNS

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``data_dir``
    (``name.parquet`` itself, or the files inside a ``name.parquet`` folder)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    r = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(file.endswith(f"/{name}.parquet") for file in spark.read.schema(schema).parquet(path).inputFiles()):
        return r.option("pathGlobFilter", f"{name}.parquet").load(data_dir)
    return r.load(path)


def _schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*COLUMNS[name]).schema


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch; a repeated batch replaces its own."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``_write_batch`` has written, with ``batch_id``.  The schema is
    given, as an input without rows leaves no files."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)


def event_time(ts: str) -> F.Column:
    """Event-time column for watermarks: the wall-clock timestamp_ntz read
    as an instant at UTC (watermarks need a TIMESTAMP column)."""
    return F.timestamp_micros(epoch_micros(ts))


def _from_us(c) -> F.Column:
    """timestamp_ntz from microseconds since 1970-01-01 00:00."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", c, F.expr(_EPOCH_NTZ))


def write_closed(result: DataFrame, out_dir: str) -> DataFrame:
    """Process what is available and return the windows that have closed so
    far (``closed``); the stream's progress and open windows are in ``checkpoint``."""
    path = f"{out_dir}/closed"
    run_available(result.writeStream.format("parquet").option("path", path).outputMode("append"), f"{out_dir}/checkpoint")
    return result.sparkSession.read.schema(result.schema).parquet(path)


def open_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """State (``key``, ``value``) of the windows that the watermark has not passed."""
    return spark.read.format("statestore").load(f"{out_dir}/checkpoint")


# ---- access log archive ----------------------------------------------------

def access_log_archive(spark: SparkSession, data_dir: str, out_dir: str, **opts) -> DataFrame:
    """Archive the access log into a day-partitioned table exactly once.

    A task sorts its rows by day to write them.  They are dealt out by quarters
    of days first, so that this takes memory for a share of the log, not for
    whatever one input file holds."""
    src = table_stream(spark, data_dir, "access_log", _schema(spark, data_dir, "access_log"), **opts)
    dealt = src.withColumn("day", F.to_date("ts")).repartition("day", F.floor(F.hour("ts") / 6))
    w = (dealt.writeStream.format("parquet")
         .option("path", f"{out_dir}/table").partitionBy("day").outputMode("append"))
    run_available(w, f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/table").select(*COLUMNS["access_log"], "day")


# ---- weekly worked time ------------------------------------------------------

def weekly_hours(spark: SparkSession, data_dir: str, out_dir: str, lateness: str = "14 days", **opts) -> DataFrame:
    """Worked time per document in Friday-to-Thursday event-time windows.

    Copies of a mark are dropped within the watermark.  A window becomes final,
    and leaves the state, once the watermark passes it; windows still open are
    returned with what they hold so far."""
    src = table_stream(spark, data_dir, "clock_mark", _schema(spark, data_dir, "clock_mark"), **opts)
    valid = (src.where(F.col("document").isNotNull() & F.col("exit_ts").isNotNull()
                       & (F.col("exit_ts") > F.col("entry_ts")))
             .withColumn("et", event_time("entry_ts"))
             .withWatermark("et", lateness)
             .dropDuplicatesWithinWatermark(["feed_file", "seq"]))
    minutes = F.timestamp_diff("MINUTE", F.date_trunc("MINUTE", "entry_ts"), F.date_trunc("MINUTE", "exit_ts"))

    def row(document: str, start: str, marks: str, worked: str) -> list[Column]:
        return [F.col(document).alias("document"), _from_us(F.unix_micros(start)).alias("window_start"),
                F.col(marks).alias("marks"), F.col(worked).alias("worked_minutes")]

    # Windows are aligned to 1970-01-01 (a Thursday); one day of offset
    # makes every window start on a Friday at 00:00.
    weeks = (valid.groupBy("document", F.window("et", "7 days", "7 days", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("marks"), F.sum(minutes).alias("worked_minutes"))
             .select(*row("document", "w.start", "marks", "worked_minutes")))
    closed = write_closed(weeks, out_dir)
    return closed.unionByName(open_windows(spark, out_dir).select(
        *row("key.document", "key.window.start", "value.count", "value.sum")))


# ---- first mark per employee-day ---------------------------------------------

MARK_SCHEMA = T.StructType([
    T.StructField("document", T.StringType()), T.StructField("entry_date", T.DateType()),
    T.StructField("feed_file", T.StringType()), T.StructField("seq", T.IntegerType()),
    T.StructField("op_date", T.DateType()),
    T.StructField("entry_ts", T.TimestampNTZType()), T.StructField("exit_ts", T.TimestampNTZType()),
])


def mark_dedupe(spark: SparkSession, data_dir: str, out_dir: str, **opts) -> DataFrame:
    """First clock mark per (document, entry date); later copies and late
    duplicates are dropped, across micro-batches and restarts.

    The marks written by earlier micro-batches are the keys seen so far."""
    src = table_stream(spark, data_dir, "clock_mark", _schema(spark, data_dir, "clock_mark"), **opts)
    log, key = f"{out_dir}/log", ["document", "entry_date"]
    marks = (src.where(F.col("document").isNotNull() & F.col("entry_ts").isNotNull())
             .withColumn("document", F.rtrim("document")).withColumn("entry_date", F.to_date("entry_ts")))
    place = [F.struct(F.col(c).isNull(), F.col(c)) for c in ("op_date", "feed_file", "seq")]
    row = F.struct("feed_file", "seq", "op_date", "entry_ts", "exit_ts")

    def each(df: DataFrame, batch_id: int) -> None:
        first = df.groupBy(*key).agg(F.min(F.struct(*place, row.alias("row"))).alias("m")).select(*key, "m.row.*")
        if batch_id > 0:
            seen = _read_batches(df.sparkSession, log, MARK_SCHEMA).where(F.col("batch_id") < batch_id)
            first = first.join(seen.select(*key), key, "left_anti")
        _write_batch(first, log, batch_id)

    run_available(marks.writeStream.foreachBatch(each), f"{out_dir}/checkpoint")
    return _read_batches(spark, log, MARK_SCHEMA).select(*MARK_SCHEMA.names)


# ---- login attempts in event-time order ----------------------------------------

def _settle_logins(spark: SparkSession, data_dir: str, out_dir: str, lateness: str, result: T.StructType,
                   judge: Callable[[DataFrame], DataFrame], in_sight: Callable[[DataFrame, DataFrame], DataFrame],
                   **opts) -> DataFrame:
    """Judge login attempts in event-time order, though they arrive up to
    ``lateness`` late.

    An attempt is settled once the latest one is ``lateness`` ahead of it.  Each
    micro-batch judges its attempts together with those not settled before,
    writes the results of those that now are to ``closed``, and keeps the
    others in ``open``.  Wrong passwords of the 20 minutes before them, which
    ``in_sight`` picks from the newly settled attempts and their results, are kept
    as well.  Repeated rows of an attempt count once.  Returns the settled results
    and those of open attempts as they stand."""
    schema = _schema(spark, data_dir, "access_log")
    src = table_stream(spark, data_dir, "access_log", schema, **opts).where(F.lower(F.trim("action")) == "login")
    closed, still_open = f"{out_dir}/closed", f"{out_dir}/open"

    def settled_before(attempts: DataFrame) -> Column:
        latest = attempts.agg(F.max("ts").cast("string")).first()[0]
        return F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness}")

    def each(df: DataFrame, batch_id: int) -> None:
        attempts = df
        unsettled = F.lit(True)
        if batch_id > 0:
            kept = _read_batches(df.sparkSession, still_open, schema).where(F.col("batch_id") == batch_id - 1)
            start = settled_before(kept)
            unsettled = F.coalesce(F.col("ts") >= start, F.lit(True))
            attempts = kept.drop("batch_id").unionByName(df.where(unsettled))
        end = settled_before(attempts)
        _write_batch(judge(attempts.dropDuplicates(["event_id"])).where(unsettled & F.coalesce(F.col("ts") < end, F.lit(True))), closed, batch_id)
        recent = (F.col("ts") < end) & (F.col("ts") >= end - F.expr(f"INTERVAL {acc.LOCKOUT_WINDOW_MINUTES} MINUTES"))
        written = _read_batches(df.sparkSession, closed, result).where(F.col("batch_id") == batch_id)
        _write_batch(attempts.where((F.col("ts") >= end) | (recent & ~unsettled)).unionByName(
            in_sight(attempts.where(recent & unsettled), written.where(recent)).select(*schema.names)), still_open, batch_id)

    run_available(src.writeStream.foreachBatch(each), f"{out_dir}/checkpoint")
    kept = _read_batches(spark, still_open, schema)
    kept = kept.where(F.col("batch_id") == kept.agg(F.max("batch_id")).first()[0]).drop("batch_id")
    return _read_batches(spark, closed, result).select(*result.names).unionByName(
        judge(kept.dropDuplicates(["event_id"])).where(F.col("ts") >= settled_before(kept)))


REPLAY_OUT = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("account", T.StringType()), T.StructField("code", T.IntegerType()),
    T.StructField("failures_in_window", T.IntegerType()),
])


def login_replay_stream(spark: SparkSession, data_dir: str, links: DataFrame, out_dir: str,
                        lateness: str = "2 days", **opts) -> DataFrame:
    """The lockout replay over the access-log stream.

    Of earlier attempts, only each account's wrong passwords that counted
    towards a lockout matter to later ones."""
    def in_sight(attempts: DataFrame, replayed: DataFrame) -> DataFrame:
        return replayed.where(F.col("code") == acc.WRONG_PASSWORD).select(
            "event_id", "ts", F.col("account").alias("username"), F.lit("login").alias("action"),
            F.lit(False).alias("password_ok"), *[F.lit(None).cast("string").alias(c) for c in ("ip", "user_agent")])

    return _settle_logins(spark, data_dir, out_dir, lateness, REPLAY_OUT,
                          lambda attempts: acc.login_replay(attempts, links).select(*REPLAY_OUT.names), in_sight, **opts)


ALERTS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("username_key", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("failures_20m", T.LongType()),
])


def failed_login_alerts(spark: SparkSession, data_dir: str, out_dir: str, lateness: str = "2 days",
                        **opts) -> DataFrame:
    """One alert per login attempt reaching five wrong passwords in 20 minutes."""
    return _settle_logins(spark, data_dir, out_dir, lateness, ALERTS,
                          lambda attempts: acc.failed_login_window(attempts).where("over_threshold").select(*ALERTS.names),
                          lambda attempts, alerts: attempts.where(~F.col("password_ok")), **opts)


# ---- uploaded operations files -------------------------------------------------

def ops_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str, **opts) -> DataFrame:
    """Ingest uploaded operations files as they arrive, with the batch
    ingest's tables and commit protocol (micro-batch id = ingest batch id)."""
    src = table_stream(spark, data_dir, "feed_doc", _schema(spark, data_dir, "feed_doc"), **opts)
    return _ingest_stream(src, out_dir)


def _ingest_stream(docs: DataFrame, out_dir: str) -> DataFrame:
    target = f"{out_dir}/ingest"

    def each(df: DataFrame, batch_id: int) -> None:
        ingest_batch(df, target, f"s{batch_id:010d}")

    run_available(docs.writeStream.foreachBatch(each), f"{out_dir}/checkpoint")
    return committed_ops(docs.sparkSession, target)


def folder_stream_ingest(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int = 10_000) -> DataFrame:
    """Ingest operations files that are dropped into ``folder`` as they are.

    Each file is one document with its path as name; a file is read once,
    however often the job is stopped and started.  Returns all rows ingested."""
    files = (spark.readStream.format("binaryFile")
             .schema("path string, modificationTime timestamp, length long, content binary")
             .option("pathGlobFilter", "*.xml").option("maxFilesPerTrigger", max_files_per_trigger).load(folder))
    docs = files.select(F.xxhash64("path").alias("doc_id"), F.col("path").alias("file_name"),
                        F.col("modificationTime").alias("received_at"), F.col("content").cast("string").alias("body"))
    return _ingest_stream(docs, out_dir)
