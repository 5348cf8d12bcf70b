"""Payroll and result codes over daily tables and uploaded files together:
(spark, data_dir) -> DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import catalog as cat
from paygrid.operators import reports as rep
from paygrid.operators import validation as val
from paygrid.plans.jobs import write_rejects
from paygrid.plans.model import PayrollModel
from paygrid.sources import xml_feed as xf
from paygrid.sources.tables import OP_TABLES, InputTables
from paygrid.sources.uploads import as_daily_ops, with_uploaded_loads

REFUSED = 50008


def _is_catalog() -> Column:
    return F.coalesce(F.col("p.root") == xf.CATALOG_ROOT, F.lit(False))


def combined_model(tables: InputTables) -> PayrollModel:
    """A payroll model in which every accepted upload is one more daily file or
    catalog load.  Refused operations files go to its quarantine table."""
    docs = tables["feed_doc"]
    out = PayrollModel(tables)
    parsed = out.stage("parsed_uploads", xf.parsed_ops(docs))
    verdicts = xf.file_verdicts(parsed.where(~_is_catalog()))
    out.stage("quarantine", verdicts.where(~F.col("accepted")).select("doc_id", "file_name", "reason"))
    files = verdicts.where("accepted").select("doc_id", F.concat("file_name", F.lit("#"), "doc_id").alias("feed_file"))
    uploaded = as_daily_ops(out.stage("uploaded_ops", xf.op_rows(parsed).join(files, "doc_id")))
    frames = {t: tables[t].unionByName(uploaded[t]) for t in OP_TABLES}
    catalogs = xf.catalog_rows(docs).join(docs.select("doc_id", "received_at"), "doc_id")
    frames["catalog_load"] = out.stage("catalog_loads", with_uploaded_loads(tables["catalog_load"], catalogs))
    return PayrollModel(InputTables.from_frames(docs.sparkSession, frames), work_dir=out.work_dir)


def upload_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly payroll over the daily tables and all uploaded files."""
    m = combined_model(InputTables(spark, data_dir)).prepare("charges")
    write_rejects(m, f"{m.work_dir}/reported")
    return m.weekly.drop("month_start")


def file_result_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result code of every received file: 0, refused whole, or that of its
    first failing employee-day."""
    m = PayrollModel.for_dir(spark, data_dir).prepare("refused_files")
    docs = m.tables["feed_doc"]
    parsed = PayrollModel(m.tables).stage("parsed_uploads", xf.parsed_ops(docs))
    verdicts = xf.file_verdicts(parsed.where(~_is_catalog()))
    passed = cat.load_validation(xf.catalog_rows(docs).withColumnRenamed("doc_id", "load_id")).where("accepted")
    catalogs = parsed.where(_is_catalog()).select("doc_id").join(
        passed.select(F.col("load_id").alias("doc_id"), "accepted").distinct(), "doc_id", "left")

    def files(df: DataFrame, channel: str, key: str) -> DataFrame:
        return df.select(F.lit(channel).alias("channel"), F.col(key).cast("string").alias("file_id"),
                         F.coalesce("accepted", F.lit(False)).alias("accepted"))

    received = reduce(DataFrame.unionByName, [
        files(m.file_validation, "daily", "feed_file"),
        files(m.catalog_validation.select("load_id", "accepted").distinct(), "catalog", "load_id"),
        files(verdicts, "upload", "doc_id"), files(catalogs, "upload", "doc_id")])

    accepted = verdicts.where("accepted").select("doc_id", F.col("doc_id").cast("string").alias("feed_file"))
    uploaded = as_daily_ops(xf.op_rows(parsed).join(accepted, "doc_id"))

    def failing(ops: dict[str, DataFrame], channel: str) -> DataFrame:
        trimmed = {t: ops[t].withColumn("document", F.rtrim("document")) for t in ("hire_op", "shift_op")}
        return val.failing_days(trimmed["hire_op"], trimmed["shift_op"], m.jobs, m.shift_types,
                                ["feed_file", "op_date", "document"]).withColumn("channel", F.lit(channel))

    first = F.min(F.struct("op_date", "document", "code"))
    failed = (failing(m.accepted, "daily").unionByName(failing(uploaded, "upload"))
              .groupBy("channel", F.col("feed_file").alias("file_id"))
              .agg(F.count(F.lit(1)).alias("failed_days"), first.alias("first")))
    coded = received.join(failed, ["channel", "file_id"], "left").withColumn(
        "code", F.when(~F.col("accepted"), REFUSED).otherwise(F.coalesce("first.code", F.lit(0))).cast("int"))
    texts = rep.error_texts(coded.select("code").distinct(), m.error_texts).select("code", F.col("text").alias("message"))
    return coded.join(F.broadcast(texts), "code", "left").select(
        "channel", "file_id", "code", F.when(F.col("code") != 0, F.col("message")).alias("message"),
        F.coalesce("failed_days", F.lit(0)).cast("long").alias("failed_days"),
        F.col("first.op_date").alias("first_op_date"), F.col("first.document").alias("first_document"))
