"""Streams end with the same rows as a direct computation, also when the
input arrives in parts and the stream is stopped and restarted."""

import os
import tempfile

import duckdb
import pandas as pd

from compare import diff
from paygrid.streaming import jobs


def _split_table(spark, src_dir, name, order, parts, dest):
    """Copy table ``name`` into ``dest/name.parquet/`` as ``parts`` files in
    ``order`` (so a file stream sees it arrive in pieces)."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet").toPandas().sort_values(order, kind="stable")
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = (len(df) + parts - 1) // parts
    chunks = [df.iloc[i * size:(i + 1) * size] for i in range(parts)]
    return folder, chunks


def _write_chunk(folder, i, chunk):
    import pyarrow as pa
    import pyarrow.parquet as pq
    pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False), os.path.join(folder, f"part-{i:03d}.parquet"),
                   coerce_timestamps="us")


def test_mark_dedupe_first_in_stream_order(spark, small_dir):
    got = jobs.mark_dedupe(spark, small_dir, tempfile.mkdtemp()).toPandas()
    cm = pd.read_parquet(f"{small_dir}/clock_mark.parquet")
    cm = cm[cm.document.notna() & cm.entry_ts.notna()].copy()
    cm["document"] = cm.document.str.rstrip(" ")
    cm["entry_date"] = cm.entry_ts.dt.date
    first = cm.sort_values(["op_date", "feed_file", "seq"], kind="stable").drop_duplicates(["document", "entry_date"])
    want = first[["document", "entry_date", "feed_file", "seq", "op_date", "entry_ts", "exit_ts"]]
    assert diff(got, want) is None, diff(got, want)


def test_weekly_hours_windows(spark, small_dir):
    got = jobs.weekly_hours(spark, small_dir, tempfile.mkdtemp()).toPandas()
    want = duckdb.sql(f"""
        SELECT document, window_start, count(*) AS marks,
               CAST(sum(date_diff('minute', entry_ts, exit_ts)) AS BIGINT) AS worked_minutes
        FROM (SELECT DISTINCT *, CAST(CAST(entry_ts AS DATE) - CAST((isodow(CAST(entry_ts AS DATE)) + 2) % 7 AS INTEGER)
                                      AS TIMESTAMP) AS window_start
              FROM read_parquet('{small_dir}/clock_mark.parquet')
              WHERE document IS NOT NULL AND exit_ts IS NOT NULL AND exit_ts > entry_ts)
        GROUP BY document, window_start""").df()
    assert diff(got, want) is None, diff(got, want)


def test_access_archive_restart_exactly_once(spark, small_dir):
    src = tempfile.mkdtemp()
    folder, chunks = _split_table(spark, small_dir, "access_log", ["event_id"], 3, src)
    out = tempfile.mkdtemp()
    _write_chunk(folder, 0, chunks[0])
    jobs.access_log_archive(spark, src, out)
    for i in (1, 2):
        _write_chunk(folder, i, chunks[i])
    jobs.access_log_archive(spark, src, out)
    got = jobs.access_log_archive(spark, src, out).toPandas()          # nothing new: no repeats
    want = pd.read_parquet(f"{small_dir}/access_log.parquet")
    want["day"] = want.ts.dt.date
    assert diff(got, want) is None, diff(got, want)


def test_files_dropped_into_a_folder_are_ingested_once(spark):
    """Made-up files; the second one arrives between two runs, a third is refused."""
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()

    def drop(name, day, *documents):
        marks = "".join(f'<EliminarEmpleado ValorDocumentoIdentidad="{d}"/>' for d in documents)
        with open(os.path.join(source, name), "wb") as f:
            f.write(f'\ufeff<?xml version="1.0"?><Operaciones><FechaOperacion Fecha="{day}">{marks}'
                    "</FechaOperacion></Operaciones>".encode())

    def ingested():
        return sorted((str(r.op_date), r.position, r.document) for r in jobs.folder_stream_ingest(spark, source, out).collect())

    drop("a.xml", "2026-03-02", "1", "2")
    first = [("2026-03-02", 1, "1"), ("2026-03-02", 2, "2")]
    assert ingested() == first
    drop("b.xml", "2026-03-03", "1")
    with open(os.path.join(source, "c.xml"), "w") as f:
        f.write("<Operaciones>")
    assert ingested() == ingested() == [*first, ("2026-03-03", 1, "1")]
