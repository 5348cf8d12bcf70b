"""Uploaded files in the shape of the daily operation tables and catalog loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.sources.tables import COLUMNS

ATTACH = "AsociaEmpleadoConDeduccion"
# Operation elements that each daily table holds.
ELEMENTS = {
    "hire_op": ["InsertarEmpleado"],
    "terminate_op": ["EliminarEmpleado"],
    "deduction_op": [ATTACH, "DesasociaEmpleadoConDeduccion"],
    "shift_op": ["AsignarJornada"],
    "clock_mark": ["MarcaAsistencia"],
}


def as_daily_ops(rows: DataFrame) -> dict[str, DataFrame]:
    """Parsed operation rows, with a ``feed_file``, as the five daily tables."""
    action = F.when(F.col("kind") == ATTACH, "attach").otherwise("detach")
    rows = rows.withColumn("seq", F.col("position")).withColumn("action", action)
    return {table: rows.where(F.col("kind").isin(kinds)).select(*COLUMNS[table]) for table, kinds in ELEMENTS.items()}


def with_uploaded_loads(catalog_load: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Catalog loads and uploaded catalog rows (with received_at) in one order.

    An upload comes before the first load that was loaded after it was
    received, else last.  ``load_id`` becomes a structure that sorts so; there
    is one entry for each load in the list that the uploads are placed by."""
    loads = catalog_load.groupBy("load_id").agg(F.min("loaded_at").alias("loaded_at"))
    known = loads.agg(F.collect_list(F.struct("load_id", "loaded_at"))).scalar()
    later = F.filter("known", lambda x: x["loaded_at"] > F.col("received_at"))
    following = F.array_min(F.transform(later, lambda x: x["load_id"].cast("long")))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def place(load, own, at, doc):
        return F.struct(load.cast("long").alias("load"), F.lit(own).alias("own"), at.alias("at"), doc.cast("long").alias("doc"))

    columns = COLUMNS["catalog_load"]
    placed = uploaded.withColumn("known", known).withColumn("loaded_at", F.col("received_at")).withColumn(
        "load_id", place(F.coalesce(following, F.lit((1 << 63) - 1)), 0, F.col("received_at").cast("timestamp_ntz"), F.col("doc_id")))
    return catalog_load.withColumn("load_id", place(F.col("load_id"), 1, start, F.lit(0))).select(*columns).unionByName(
        placed.select(*columns))
