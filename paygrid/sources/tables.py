"""Readers for the payroll input tables.

Each table is read from ``<data_dir>/<name>.parquet`` with an explicit
column list, so Parquet column pruning applies from the first operator and
a schema drift in the files fails fast instead of silently widening a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OP_TABLES = ("hire_op", "terminate_op", "deduction_op", "shift_op", "clock_mark")

COLUMNS = {
    "catalog_load": ["load_id", "loaded_at", "set_name", "seq", "entry_id", "name",
                     "hourly_wage", "start_time", "end_time", "day", "action",
                     "is_mandatory", "is_pct", "rate", "movement_name",
                     "password_hash", "role_code", "message"],
    "hire_op": ["feed_file", "seq", "op_date", "document", "name", "job_name",
                "bank_account", "hire_date", "username", "password"],
    "terminate_op": ["feed_file", "seq", "op_date", "document"],
    "deduction_op": ["feed_file", "seq", "op_date", "document", "action",
                     "deduction_name", "fixed_amount"],
    "shift_op": ["feed_file", "seq", "op_date", "document", "shift_name", "week_start"],
    "clock_mark": ["feed_file", "seq", "op_date", "document", "entry_ts", "exit_ts"],
    "access_log": ["event_id", "ts", "username", "action", "password_ok", "ip", "user_agent"],
    "feed_doc": ["doc_id", "file_name", "received_at", "body"],
}

# Attributes an operation must carry; a file with any row lacking one of
# them is refused whole.
REQUIRED_ATTRIBUTES = {
    "hire_op": ["document", "name", "job_name"],
    "terminate_op": ["document"],
    "deduction_op": ["document", "action", "deduction_name"],
    "shift_op": ["document", "shift_name"],
    "clock_mark": ["document", "entry_ts", "exit_ts"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


class InputTables:
    """Lazily opened input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "InputTables":
        """Tables given as DataFrames (tests, or upstream jobs)."""
        obj = cls(spark, "")
        obj._cache.update(frames)
        return obj
