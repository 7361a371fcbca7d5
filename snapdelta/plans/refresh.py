"""Refreshing the baseline from the published snapshots.

One refresh step compares the current snapshot of date ``S`` with the
baseline's newest date ``B``, writes the key audit as the result table,
publishes ``S`` into the baseline and retires ``B``, in that order.  The new
date is published with a staged partition write, and the old date is dropped
only after the new one is published.

Steps are restartable.  A step is recorded as ``started`` in an append-only
journal before it changes anything and as ``retired`` once done.  Every
stage in between is idempotent (the audit is deterministic, publishing
overwrites the date, dropping an absent date does nothing), so a run that
finds a started step completes it before doing anything else: while ``B`` is
still in the baseline it redoes all stages, and once ``B`` is gone it only
records the step as done.

Rows that come late for the date the baseline already holds are a correction:
the date is published again, and what that changes is kept as a further audit,
with the date as both ``run_last`` and ``run_prev``.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from snapdelta.entities import MESH_AUDIT
from snapdelta.plans.mesh import classify_by_key_of
from snapdelta.sources.parquet import drop_partition, publish_partition, table_dates, write_parquet_table

log = logging.getLogger(__name__)

DATE = "data"
STAGES = ("started", "retired")
JOURNAL_SCHEMA = "run_last int, run_prev int, stage string, at timestamp, batch bigint"


@dataclass(frozen=True)
class Baseline:
    """Where a refresh keeps its state: the baseline catalog table
    (partitioned by ``data``), the folder of result tables and the journal."""

    table: str
    results_dir: str
    journal_dir: str

    def result_path(self, run_last: int) -> str:
        """The change log of one step."""
        return f"{self.results_dir.rstrip('/')}/steps/run_last={run_last}"

    def correction_path(self, date: int, batch: int) -> str:
        """What the late rows of one micro-batch changed."""
        return f"{self.results_dir.rstrip('/')}/corrections/date={date}/batch={batch}"

    def first_rows_path(self, date: int) -> str:
        """The rows that a date had before its first late rows arrived."""
        return f"{self.results_dir.rstrip('/')}/first-rows/{date}"

    @property
    def result_table(self) -> str:
        """The change log of the latest refresh, replaced by each."""
        return f"{self.results_dir.rstrip('/')}/CNPJ9"


def _journal(spark: SparkSession, target: Baseline) -> DataFrame | None:
    try:
        return spark.read.schema(JOURNAL_SCHEMA).parquet(target.journal_dir)
    except AnalysisException:
        return None


def _record(spark: SparkSession, target: Baseline, run_last: int, run_prev: int, stage: str, batch: int | None = None) -> None:
    row = [(int(run_last), int(run_prev), stage, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), batch)]
    spark.createDataFrame(row, JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(target.journal_dir)


def unfinished(spark: SparkSession, target: Baseline) -> list[tuple[int, int, str]]:
    """Steps whose last recorded stage is not ``retired``, oldest first."""
    journal = _journal(spark, target)
    if journal is None:
        return []
    rank = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    latest = journal.groupBy("run_last", "run_prev").agg(F.max(rank).alias("r"))
    rows = latest.where(F.col("r") < len(STAGES)).orderBy("run_last").collect()
    return [(r["run_last"], r["run_prev"], STAGES[r["r"] - 1]) for r in rows]


def _finish(spark: SparkSession, current: DataFrame, target: Baseline, s: int, b: int) -> None:
    if b in table_dates(spark, target.table, DATE):
        newer = current.where(F.col(DATE) == s)
        older = spark.table(target.table).where(F.col(DATE) == b)
        write_parquet_table(classify_by_key_of(newer, older), target.result_path(s))
        write_parquet_table(spark.read.parquet(target.result_path(s)), target.result_table)
        publish_partition(newer, target.table)
        drop_partition(spark, target.table, DATE, b)
    _record(spark, target, s, b, "retired")


def resume(spark: SparkSession, current: DataFrame, target: Baseline) -> list[tuple[int, int]]:
    """Complete every unfinished step; returns their ``(S, B)`` dates."""
    out = []
    for s, b, stage in unfinished(spark, target):
        log.warning("resuming refresh %s against %s after stage %s", s, b, stage)
        _finish(spark, current, target, s, b)
        out.append((s, b))
    return out


def refresh_step(spark: SparkSession, current: DataFrame, target: Baseline, run_last: int) -> tuple[int, int] | None:
    """One refresh of the baseline to ``run_last``; ``None`` when the
    baseline is already at or past it (nothing changes)."""
    dates = table_dates(spark, target.table, DATE)
    if not dates:
        raise ValueError(f"baseline {target.table} holds no date")
    b = dates[-1]
    if run_last <= b:
        return None
    _record(spark, target, run_last, b, "started")
    _finish(spark, current, target, run_last, b)
    return run_last, b


def correct_newest(spark: SparkSession, current: DataFrame, target: Baseline, batch: int) -> None:
    """Publish the baseline's newest date again, after micro-batch ``batch``
    brought late rows for it, and keep what changed as a correction.

    The correction is recorded before the date is published, so a repeated
    batch keeps the first one instead of finding nothing changed. A date that
    the baseline did not get from ``current`` keeps the rows it had, repeats
    included, and gains those that they lack. These first rows are kept aside
    before anything is published, so a repeated batch starts from them again.
    """
    date = table_dates(spark, target.table, DATE)[-1]
    newer = current.where(F.col(DATE) == date)
    older = spark.table(target.table).where(F.col(DATE) == date)
    journal = _journal(spark, target)
    past = [] if journal is None else journal.where(F.col("run_last") == date).select("run_prev", "batch").collect()
    if all(r["run_prev"] == date for r in past):
        if not past:
            write_parquet_table(older, target.first_rows_path(date))
        first = spark.read.schema(older.schema).parquet(target.first_rows_path(date))
        newer = first.unionByName(newer.select(first.columns).exceptAll(first))
    if (date, batch) not in {(r["run_prev"], r["batch"]) for r in past}:
        same = " AND ".join(f"{c}_last <=> {c}_prev" for c in MESH_AUDIT.tracked)
        changed = classify_by_key_of(newer, older).where(f"{MESH_AUDIT.key} IS NOT NULL AND (acao IS NOT NULL OR NOT ({same}))")
        write_parquet_table(changed, target.correction_path(date, batch))
        _record(spark, target, date, date, "retired", batch)
    publish_partition(newer, target.table)


def newest_date(current: DataFrame) -> int | None:
    return current.agg(F.max(DATE)).first()[0]


def refresh_cycle(spark: SparkSession, current: DataFrame, target: Baseline) -> DataFrame:
    """Refresh the baseline to the current table's newest date and return the
    step's key audit; no rows when the baseline is up to date."""
    steps = resume(spark, current, target)
    s = newest_date(current)
    step = refresh_step(spark, current, target, s) if s is not None else None
    if step is not None:
        steps.append(step)
    if not steps:
        return classify_by_key_of(current, current).where(F.lit(False))
    return spark.read.parquet(target.result_path(steps[-1][0]))


def refresh_catch_up(spark: SparkSession, current: DataFrame, target: Baseline) -> DataFrame:
    """Run one refresh per pending current date, oldest first, each against
    the baseline as the previous step left it.  Returns every step's audit
    tagged with ``run_last`` and ``run_prev``."""
    steps = resume(spark, current, target)
    base = table_dates(spark, target.table, DATE)
    if not base:
        raise ValueError(f"baseline {target.table} holds no date")
    pending = [
        r[0] for r in current.select(DATE).where(F.col(DATE) > F.lit(base[-1])).distinct().orderBy(DATE).collect()
    ]
    for d in pending:
        step = refresh_step(spark, current, target, d)
        if step is not None:
            steps.append(step)
    return step_logs(spark, target, steps)


AUDIT_COLUMNS = ["cnpj9", "acao", "razao_social_last", "razao_social_prev", "id_cliente_last", "id_cliente_prev"]


def _tagged_logs(spark: SparkSession, logs: list[tuple[int, int, int | None, str]]) -> DataFrame:
    tags = "run_last int, run_prev int, batch bigint, "
    out = spark.createDataFrame([], tags + ", ".join(f"{c} string" for c in AUDIT_COLUMNS))
    for s, b, batch, path in logs:
        tag = [F.lit(s).cast("int").alias("run_last"), F.lit(b).cast("int").alias("run_prev"), F.lit(batch).cast("bigint").alias("batch")]
        out = out.unionByName(spark.read.parquet(path).select(*tag, *AUDIT_COLUMNS))
    return out


def step_logs(spark: SparkSession, target: Baseline, steps: list[tuple[int, int]]) -> DataFrame:
    """The audits of some steps, tagged with the dates each compared."""
    return _tagged_logs(spark, [(s, b, None, target.result_path(s)) for s, b in steps]).drop("batch")


def audit_history(spark: SparkSession, target: Baseline) -> DataFrame:
    """Every finished step's audit and every correction.

    ``batch`` numbers the corrections of a date and is NULL for the step that
    published it. Applied by date, then by ``batch`` with NULL first, the rows
    lead from the first baseline's companies, names and ids to the present ones.
    """
    journal = _journal(spark, target)
    if journal is None:
        return _tagged_logs(spark, [])
    done = journal.where("stage = 'retired'").select("run_last", "run_prev", "batch").distinct().collect()
    return _tagged_logs(
        spark,
        [(s, b, n, target.result_path(s) if n is None else target.correction_path(s, n)) for s, b, n in done],
    )
