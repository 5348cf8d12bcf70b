"""The payroll model: every derived DataFrame of one data folder, built once.

``PayrollModel`` wires the operators together as a staged pipeline.  The
results that many later steps read (refused files, rejected days,
calendar, roster, shift assignment, counted marks, prices, validity, spine,
charges, weekly payroll) are written once as Parquet tables in a run folder
under the cluster's shared checkpoint directory and read back.  That keeps
every physical plan small (no re-derivation of the same upstream inside one
plan), cuts lineage so a lost executor only re-runs the current stage, and
gives downstream scans column pruning, filter pushdown and real file
statistics for join planning.  Cheap, single-use steps stay lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.operators import access as acc
from paygrid.operators import attendance as att
from paygrid.operators import calendar as cal
from paygrid.operators import catalog as cat
from paygrid.operators import deductions as ded
from paygrid.operators import payroll as pay
from paygrid.operators import roster as ros
from paygrid.operators import validation as val
from paygrid.session import scratch_dir
from paygrid.sources.tables import COLUMNS, OP_TABLES, InputTables

_MODELS: dict[tuple[int, str], "PayrollModel"] = {}


class PayrollModel:
    def __init__(self, tables: InputTables, work_dir: str | None = None, materialize: bool = True,
                 accepted_ops: DataFrame | None = None, calendar_of: "PayrollModel | None" = None,
                 catalog: DataFrame | None = None):
        """``accepted_ops`` is an existing table of accepted op rows (the
        columns of ``ops``) to use instead of the input tables, as kept by the
        incremental job.  If they are the rows of some employees only, dates,
        calendar and catalog are those of ``calendar_of``.  ``catalog`` replaces
        the current catalog by another state of it."""
        self.tables = tables
        self.spark: SparkSession = tables.spark
        self._work_dir = work_dir
        self.materialize = materialize
        if accepted_ops is not None:
            self.__dict__["ops"] = accepted_ops
        if calendar_of is not None:
            self.__dict__.update({name: getattr(calendar_of, name) for name in ("op_dates", "calendar", "catalog")})
        if catalog is not None:
            self.__dict__["catalog"] = catalog

    @property
    def work_dir(self) -> str:
        if self._work_dir is None:
            self._work_dir = scratch_dir(self.spark, "payroll-run")
        return self._work_dir

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return its scan."""
        if not self.materialize:
            return df
        self._prepare_before(name)
        path = f"{self.work_dir}/{name}"
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        # The schema is known, so reading back needs no footer inference job.
        schema = df.schema
        if partition_by:
            rest = [f for f in schema.fields if f.name not in partition_by]
            schema = type(schema)(rest + [schema[c] for c in partition_by])
        return self.spark.read.schema(schema).parquet(path)

    @classmethod
    def for_dir(cls, spark: SparkSession, data_dir: str) -> "PayrollModel":
        """The session's model of ``data_dir`` (stages are computed once per
        session and folder)."""
        key = (id(spark), data_dir)
        if key not in _MODELS:
            _MODELS[key] = cls(InputTables(spark, data_dir))
        return _MODELS[key]

    # Staged tables in dependency waves: every table of a wave depends only on
    # tables of earlier waves, so a wave's tables can be written concurrently.
    # (property, table name) per wave.
    STAGE_WAVES = [[("refused_files", "refused_files"), ("catalog", "catalog")],
                   [("rejects", "rejects"), ("calendar", "calendar")], [("roster_full", "roster")],
                   [("priced", "attendance"), ("spine", "spine")], [("charges", "charges")]]

    def _run_wave(self, wave: list[tuple[str, str]]) -> None:
        from concurrent.futures import ThreadPoolExecutor
        todo = [p for p, _ in wave if p not in self.__dict__
                and not (p == "refused_files" and "ops" in self.__dict__)]
        if len(todo) == 1:
            getattr(self, todo[0])
        elif todo:
            with ThreadPoolExecutor(len(todo)) as pool:
                list(pool.map(lambda p: getattr(self, p), todo))

    def _prepare_before(self, table: str) -> None:
        if not any(table == t for wave in self.STAGE_WAVES for _, t in wave):
            return
        for wave in self.STAGE_WAVES:
            if table in [t for _, t in wave]:
                return
            self._run_wave(wave)

    def prepare(self, upto: str = "charges") -> "PayrollModel":
        """Materialise the staged tables up to the wave holding table
        ``upto``, running the independent tables of each wave as concurrent
        Spark jobs (the cluster schedules their tasks side by side)."""
        if self.materialize:
            for wave in self.STAGE_WAVES:
                self._run_wave(wave)
                if upto in [t for _, t in wave]:
                    break
        return self

    @staticmethod
    def forget(spark: SparkSession | None = None) -> None:
        """Drop memoised models so the next query recomputes its stages."""
        for k in list(_MODELS):
            if spark is None or k[0] == id(spark):
                del _MODELS[k]

    # ---- catalog -------------------------------------------------------
    @cached_property
    def catalog_rows(self) -> DataFrame:
        return cat.catalog_rows(self.tables["catalog_load"])

    @cached_property
    def catalog_validation(self) -> DataFrame:
        return cat.load_validation(self.catalog_rows)

    @cached_property
    def catalog_accepted(self) -> DataFrame:
        return cat.accepted_rows(self.catalog_rows, self.catalog_validation)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.stage("catalog", cat.current_catalog(self.catalog_accepted))

    @cached_property
    def jobs(self) -> DataFrame:
        return cat.jobs(self.catalog)

    @cached_property
    def shift_types(self) -> DataFrame:
        return cat.shift_types(self.catalog)

    @cached_property
    def holidays(self) -> DataFrame:
        return cat.holidays(self.catalog)

    @cached_property
    def deduction_types(self) -> DataFrame:
        return cat.deduction_types(self.catalog)

    @cached_property
    def movement_types(self) -> DataFrame:
        return cat.movement_types(self.catalog)

    @cached_property
    def error_texts(self) -> DataFrame:
        return cat.error_texts(self.catalog)

    @cached_property
    def catalog_accounts(self) -> DataFrame:
        return cat.accounts(self.catalog)

    # ---- op validation --------------------------------------------------
    @property
    def raw_ops(self) -> dict[str, DataFrame]:
        return {t: self.tables[t] for t in OP_TABLES}

    @cached_property
    def file_validation(self) -> DataFrame:
        return val.file_validation(self.raw_ops)

    @cached_property
    def refused_files(self) -> DataFrame:
        return self.stage("refused_files", val.refused_files(self.raw_ops))

    @cached_property
    def ops(self) -> DataFrame:
        """Rows of accepted files of every kind (documents without trailing
        blanks).  They are read from the input tables each time: a copy would
        be as large as these, and leaves out only the few refused files."""
        return val.accepted_union(self.raw_ops, self.refused_files)

    def _kind(self, kind: str) -> DataFrame:
        return self.ops.where(F.col("kind") == kind)

    @cached_property
    def accepted(self) -> dict[str, DataFrame]:
        """Per kind: rows of accepted files, rejected employee-days included."""
        return {t: self._kind(t).select(*COLUMNS[t]) for t in OP_TABLES}

    @cached_property
    def rejects(self) -> DataFrame:
        return self.stage("rejects", val.rejected_days(self.accepted["hire_op"], self.accepted["shift_op"],
                                                       self.jobs, self.shift_types, self.error_texts))

    @cached_property
    def valid(self) -> dict[str, DataFrame]:
        """Per kind: accepted rows minus every op of a rejected employee-day."""
        return {t: val.without_rejected(df, self.rejects) for t, df in self.accepted.items()}

    @cached_property
    def op_dates(self) -> DataFrame:
        return self.ops.select("op_date").distinct()

    @cached_property
    def calendar(self) -> DataFrame:
        return self.stage("calendar", cal.pay_calendar(self.op_dates))

    # ---- dimensions -----------------------------------------------------
    @cached_property
    def roster_full(self) -> DataFrame:
        return self.stage("roster", ros.employee_roster(self.valid["hire_op"], self.valid["terminate_op"],
                                                        self.jobs))

    @cached_property
    def roster(self) -> DataFrame:
        return self.roster_full.select(*ros.ROSTER_COLUMNS)

    @cached_property
    def account_links(self) -> DataFrame:
        return ros.account_links(self.roster_full, self.catalog_accounts)

    @cached_property
    def login_replay(self) -> DataFrame:
        return self.stage("login_replay", acc.login_replay(self.tables["access_log"], self.account_links))

    @cached_property
    def assignment(self) -> DataFrame:
        return att.shift_assignment(self.valid["shift_op"], self.roster, self.shift_types)

    @cached_property
    def grants(self) -> DataFrame:
        return ded.mandatory_grants(self.roster, self.deduction_types)

    @cached_property
    def op_intervals(self) -> DataFrame:
        return ded.op_intervals(self.valid["deduction_op"], self.roster, self.deduction_types)

    @cached_property
    def validity(self) -> DataFrame:
        return ded.deduction_validity(self.grants, self.op_intervals)

    # ---- facts ----------------------------------------------------------
    @cached_property
    def priced(self) -> DataFrame:
        """Counted marks with shift times, wage, hours and money: priced once
        when the stage is written."""
        counted = att.attendance(self.accepted["clock_mark"], self.roster_full, self.assignment, self.calendar,
                                 self.rejects)
        return self.stage("attendance", att.price_marks(counted, self.holidays))

    @cached_property
    def attendance(self) -> DataFrame:
        return self.priced

    @cached_property
    def mark_pricing(self) -> DataFrame:
        return self.priced.select(*att.PRICING_COLUMNS)

    @cached_property
    def overtime_hours(self) -> DataFrame:
        return att.overtime_hours(self.attendance, self.holidays)

    @cached_property
    def movement_fact(self) -> DataFrame:
        return att.movements(self.mark_pricing, self.movement_types)

    @cached_property
    def timed_movements(self) -> DataFrame:
        return att.movements(self.priced, self.movement_types, ("entry_ts", "exit_ts"))

    @cached_property
    def last_marks(self) -> DataFrame:
        return att.last_mark_per_week(self.attendance)

    @cached_property
    def weekly_gross(self) -> DataFrame:
        return pay.weekly_gross(self.mark_pricing)

    @cached_property
    def handled_pairs(self) -> DataFrame:
        return pay.handled_pairs(self.ops, self.roster, self.op_dates)

    @cached_property
    def worklist(self) -> DataFrame:
        return pay.close_worklist(self.handled_pairs)

    @cached_property
    def spine(self) -> DataFrame:
        return self.stage("spine", pay.payroll_spine(self.handled_pairs, self.rejects, self.roster,
                                                     self.calendar))

    @cached_property
    def charges(self) -> DataFrame:
        return self.stage("charges", pay.deduction_charges(
            self.spine, self.validity, self.last_marks, self.weekly_gross, self.deduction_types,
            self.calendar))

    @cached_property
    def weekly(self) -> DataFrame:
        return pay.weekly_payroll(self.spine, self.weekly_gross, self.charges)

    @cached_property
    def monthly(self) -> DataFrame:
        return pay.monthly_payroll(self.weekly, self.calendar)

    @cached_property
    def deduction_by_month(self) -> DataFrame:
        return pay.deduction_by_month(self.spine, self.validity, self.charges)

    def month_of(self, df: DataFrame, date_col: str) -> DataFrame:
        """Adds ``month_start`` of the commercial month whose range contains
        ``date_col`` (null when none)."""
        months = (self.calendar.select("month_start", "month_end").distinct()
                  .withColumn("_mk", F.trunc("month_start", "MM")))
        key = F.trunc(F.date_sub(F.next_day(F.col(date_col), "FRI"), 7), "MM")
        return (df.withColumn("_mk", key).join(F.broadcast(months), "_mk", "left")
                .withColumn("month_start", F.when(F.col("month_start") <= F.col(date_col), F.col("month_start")))
                .drop("_mk", "month_end"))
