"""Payroll and result codes with uploaded files (all made up for the tests)."""

import datetime as dt

from builders import CATALOG_SCHEMA, Feed, catalog_rows

from paygrid.plans import payroll_queries as pq
from paygrid.plans import upload_queries as uq
from paygrid.sources.tables import InputTables
from paygrid.sources.uploads import with_uploaded_loads

DOCS = "doc_id long, file_name string, received_at timestamp_ntz, body string"
MARK = '<MarcaAsistencia ValorDocumentoIdentidad="1" HoraEntrada="2026-03-{0}T06:00:00" HoraSalida="2026-03-{0}T14:00:00"/>'


def _day(day, *ops):
    return f'<Operaciones><FechaOperacion Fecha="2026-03-{day}">{"".join(ops)}</FechaOperacion></Operaciones>'


def test_uploaded_marks_are_paid_once_with_the_daily_ones(spark):
    feed = Feed()
    feed.hire(dt.date(2026, 3, 5), "1", "Ana")
    feed.shift(dt.date(2026, 3, 5), "1", "Morning")
    feed.mark(dt.date(2026, 3, 6), "1", dt.datetime(2026, 3, 6, 6), dt.datetime(2026, 3, 6, 14))
    at = dt.datetime(2026, 3, 12)
    docs = [(1, "a.xml", at, _day("06", MARK.format("06"))), (2, "b.xml", at, _day("09", MARK.format("09"))),
            (3, "c.xml", at, _day("10", '<MarcaAsistencia ValorDocumentoIdentidad="1"/>')), (4, "d.xml", at, "no markup")]
    frames = feed.frames(spark) | {"feed_doc": spark.createDataFrame(docs, DOCS)}
    weeks = uq.combined_model(InputTables.from_frames(spark, frames)).weekly.where("gross > 0").collect()
    assert [(r["document"], r["week_start"], r["ordinary_hours"]) for r in weeks] == [("1", dt.date(2026, 3, 6), 16)]


def test_uploaded_catalogs_come_before_the_next_load(spark):
    rows = [dict(r, load_id=i, loaded_at=dt.datetime(2026, 3, i)) for i in (1, 5) for r in catalog_rows()[:1]]
    loads = spark.createDataFrame(rows, CATALOG_SCHEMA)
    uploads = [loads.limit(1).drop("load_id", "loaded_at").selectExpr(
        "*", f"{doc}L AS doc_id", f"timestamp_ntz'2026-03-{day} 00:00:00' AS received_at") for doc, day in [(7, "09"), (8, "03"), (9, "02")]]
    both = with_uploaded_loads(loads, uploads[0].union(uploads[1]).union(uploads[2]))
    assert [(r["load_id"]["load"], r["load_id"]["doc"]) for r in both.orderBy("load_id").collect()] == [
        (1, 0), (5, 9), (5, 8), (5, 0), ((1 << 63) - 1, 7)]


def test_every_file_has_one_code(spark, small_dir):
    codes = uq.file_result_codes(spark, small_dir).collect()
    assert len({(r["channel"], r["file_id"]) for r in codes}) == len(codes)
    of = {k: [r for r in codes if r["channel"] == k] for k in ("daily", "catalog", "upload")}
    assert len(of["upload"]) == InputTables(spark, small_dir)["feed_doc"].count()
    refused = {r["feed_file"] for r in pq.op_file_validation(spark, small_dir).where("NOT accepted").collect()}
    assert {r["file_id"] for r in of["daily"] if r["code"] == uq.REFUSED} == refused
    rejects = {(r["op_date"], r["document"]) for r in pq.op_rejects(spark, small_dir).collect()}
    assert {(r["first_op_date"], r["first_document"]) for r in of["daily"] if r["failed_days"]} <= rejects
    assert all((r["message"] is None) == (r["code"] == 0) for r in codes)
