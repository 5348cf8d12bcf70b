"""paygrid: hourly-wage payroll analytics on Spark.

The library turns daily operation feeds (hires, terminations, deduction
attach/detach, weekly shift assignments, clock marks), a versioned catalog
feed and an access log into payroll facts and reports.  Every step is a
DataFrame transformation, so Catalyst plans the joins, shuffles and
aggregations and the same code runs on a laptop or a large cluster.

Layout:
    functions/  Column-level helpers (calendar arithmetic, text keys, money).
    sources/    Readers for the op tables, raw uploaded files and XML parsing.
    operators/  DataFrame -> DataFrame building blocks (catalog, roster,
                attendance, payroll, reports, access log analytics).
    plans/      Query entry points taking (spark, data_dir) and whole jobs
                that write tables.
    streaming/  Structured Streaming versions of the ingest and access jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
