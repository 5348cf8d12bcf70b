"""Streaming entry points: each runs its stream over the table's files with
an available-now trigger into a fresh folder under the shared checkpoint
directory, then returns the sink's final content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paygrid.plans.model import PayrollModel
from paygrid.session import scratch_dir
from paygrid.streaming import jobs


def access_log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-partitioned archive of the access log, exactly once."""
    return jobs.access_log_archive(spark, data_dir, scratch_dir(spark, "access-archive"))


def weekly_hours_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly worked minutes per document from the clock-mark stream."""
    return jobs.weekly_hours(spark, data_dir, scratch_dir(spark, "weekly-hours"))


def mark_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First clock mark per employee and entry date from the mark stream."""
    return jobs.mark_dedupe(spark, data_dir, scratch_dir(spark, "mark-dedupe"))


def login_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lockout replay over the access-log stream."""
    links = PayrollModel.for_dir(spark, data_dir).account_links
    return jobs.login_replay_stream(spark, data_dir, links, scratch_dir(spark, "login-replay"))


def failed_login_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for login attempts reaching five wrong passwords in 20 minutes."""
    return jobs.failed_login_alerts(spark, data_dir, scratch_dir(spark, "login-alerts"))


def ops_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous ingest of uploaded operations files."""
    return jobs.ops_stream_ingest(spark, data_dir, scratch_dir(spark, "ops-stream"))
