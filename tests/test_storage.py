"""Storage: exact text round trips, guarded overwrites, partition
maintenance, restartable refreshes, merges and exactly-once ingestion.
Rows built here are invented for the tests."""

import shutil
import unicodedata
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapdelta.entities import MESH_COLUMNS
from snapdelta.plans import mesh, refresh
from snapdelta.session import fresh_dir
from snapdelta.sources import tables
from snapdelta.sources.parquet import (
    create_database,
    drop_partition,
    publish_partition,
    save_partitioned_table,
    table_dates,
    write_parquet_table,
)
from snapdelta.streaming import ingest
from tests.helpers import data_dir, normalise

ODD_TEXT = [
    ("000000001", " leading and trailing  "),
    ("000000002", ""),
    ("000000003", None),
    ("000000004", 'quotes "inside", commas, & apostrophes\''),
    ("000000005", "line one\nline two\r\nline three"),
    ("000000006", unicodedata.normalize("NFD", "Ação Irmãos")),
    ("000000007", unicodedata.normalize("NFC", "Ação Irmãos")),
    ("0000000", "x" * 2500),
    (None, "no key"),
]


def test_repeated_column_names_are_refused(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string").select("x", F.col("y").alias("X"))
    with pytest.raises(ValueError):
        write_parquet_table(df, fresh_dir(spark, "parquet-test"))


def _baseline_table(spark, folder):
    db = f"t_{uuid.uuid4().hex[:8]}"
    create_database(spark, db, fresh_dir(spark, "warehouse"))
    table = f"{db}.mesh_baseline"
    save_partitioned_table(tables.baseline(spark, folder), table, "data")
    return table


def test_drop_partition_removes_files_and_keeps_other_dates(spark):
    folder = data_dir("sf0.01")
    table = _baseline_table(spark, folder)
    dates = table_dates(spark, table, "data")
    before = normalise(spark.table(table).where(F.col("data") == dates[0]).select(*MESH_COLUMNS).collect())
    drop_partition(spark, table, "data", dates[-1])
    drop_partition(spark, table, "data", 19990101)
    assert table_dates(spark, table, "data") == dates[:-1]
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    assert not list(Path(location.removeprefix("file:")).glob(f"data={dates[-1]}"))
    assert normalise(spark.table(table).select(*MESH_COLUMNS).collect()) == before


def test_publish_replaces_only_its_date(spark):
    folder = data_dir("sf0.01")
    table = _baseline_table(spark, folder)
    current = tables.mesh(spark, folder)
    newest = current.agg(F.max("data")).first()[0]
    publish_partition(current.where(F.col("data") == newest), table)
    publish_partition(current.where(F.col("data") == newest), table)
    counts = dict(spark.table(table).groupBy("data").count().collect())
    assert counts[newest] == current.where(F.col("data") == newest).count()
    assert len(counts) == 3


def _refresh_setup(spark, folder):
    mesh_path = fresh_dir(spark, "mesh")
    tables.mesh(spark, folder).write.partitionBy("data").parquet(mesh_path)
    target = refresh.Baseline(
        _baseline_table(spark, folder), fresh_dir(spark, "results"), fresh_dir(spark, "journal")
    )
    return spark.read.parquet(mesh_path), target


def _state(spark, target):
    return normalise(spark.table(target.table).select(*MESH_COLUMNS).collect())


def test_refresh_cycle_once_then_nothing(spark):
    folder = data_dir("sf0.01")
    current, target = _refresh_setup(spark, folder)
    before = table_dates(spark, target.table, "data")
    first = refresh.refresh_cycle(spark, current, target)
    expected = mesh.classify_by_key(spark, folder)
    assert normalise(first.collect()) == normalise(expected.collect())
    newest = current.agg(F.max("data")).first()[0]
    assert table_dates(spark, target.table, "data") == [*before[:-1], newest]
    state = _state(spark, target)
    assert refresh.refresh_cycle(spark, current, target).count() == 0
    assert _state(spark, target) == state


@pytest.mark.parametrize("stopped_after", ["started", "diffed", "published", "retired"])
def test_refresh_resumes_after_a_stop(spark, stopped_after):
    folder = data_dir("sf0.01")
    clean_current, clean = _refresh_setup(spark, folder)
    refresh.refresh_cycle(spark, clean_current, clean)
    current, target = _refresh_setup(spark, folder)
    s = current.agg(F.max("data")).first()[0]
    b = table_dates(spark, target.table, "data")[-1]
    # Replay the work a run stopped after ``stopped_after`` would have done.
    refresh._record(spark, target, s, b, "started")
    newer, older = current.where(F.col("data") == s), spark.table(target.table).where(F.col("data") == b)
    if stopped_after != "started":
        write_parquet_table(mesh.classify_by_key_of(newer, older), target.result_path(s))
    if stopped_after in ("published", "retired"):
        publish_partition(newer, target.table)
    if stopped_after == "retired":
        drop_partition(spark, target.table, "data", b)
    out = refresh.refresh_cycle(spark, current, target)
    assert _state(spark, target) == _state(spark, clean)
    assert normalise(out.collect()) == normalise(spark.read.parquet(clean.result_path(s)).collect())
    assert refresh.unfinished(spark, target) == []


def test_catch_up_steps_through_every_pending_date(spark):
    folder = data_dir("sf0.01")
    current, target = _refresh_setup(spark, folder)
    base = table_dates(spark, target.table, "data")
    pending = sorted(r[0] for r in current.select("data").distinct().collect())
    out = refresh.refresh_catch_up(spark, current, target)
    steps = sorted({(r[0], r[1]) for r in out.select("run_last", "run_prev").collect()})
    assert steps == list(zip(pending, [base[-1], *pending[:-1]]))
    assert table_dates(spark, target.table, "data") == [*base[:-1], pending[-1]]
    assert refresh.refresh_catch_up(spark, current, target).count() == 0
    original = tables.baseline(spark, folder)
    for run_last, run_prev in steps:
        older = (original if run_prev == base[-1] else current).where(F.col("data") == run_prev)
        audit = mesh.classify_by_key_of(current.where(F.col("data") == run_last), older).select(
            "cnpj9", "acao", "razao_social_last", "razao_social_prev", "id_cliente_last", "id_cliente_prev"
        )
        step = out.where((F.col("run_last") == run_last) & (F.col("run_prev") == run_prev)).drop("run_last", "run_prev")
        assert normalise(step.collect()) == normalise(audit.collect())


def test_ingest_is_exactly_once_across_a_restart(spark):
    folder = data_dir("sf0.001")
    rows = tables.mesh(spark, folder)
    landing = Path(fresh_dir(spark, "landing"))
    target, checkpoint = fresh_dir(spark, "landed"), fresh_dir(spark, "checkpoint")
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    landing.mkdir(parents=True)
    for i, part in enumerate(parts):
        staged = fresh_dir(spark, "staged")
        part.coalesce(1).write.parquet(staged)
        for j, f in enumerate(sorted(Path(staged).glob("*.parquet"))):
            shutil.copyfile(f, landing / f"file-{i}-{j}.parquet")
        ingest.start_ingest(spark, str(landing), target, checkpoint).awaitTermination()
    ingest.start_ingest(spark, str(landing), target, checkpoint).awaitTermination()
    assert normalise(ingest.read_landed(spark, target).collect()) == normalise(rows.collect())


def test_replayed_micro_batch_lands_once(spark):
    from snapdelta.streaming import refresh as continuous

    folder = data_dir("sf0.001")
    target = refresh.Baseline(_baseline_table(spark, folder), fresh_dir(spark, "results"), fresh_dir(spark, "journal"))
    current = target.table.replace("mesh_baseline", "landed")
    rows = tables.mesh(spark, folder)
    first = rows.agg(F.min("data")).first()[0]
    batch = rows.where(F.col("data") == first)
    continuous.refresh_batch(spark, batch, 0, current, target)
    continuous.refresh_batch(spark, batch, 0, current, target)
    landed = continuous.read_current(spark, current).select(*MESH_COLUMNS)
    assert normalise(landed.collect()) == normalise(batch.collect())


@pytest.mark.parametrize("close_after_days", [None, 1])
def test_continuous_refresh_closes_dates(spark, close_after_days):
    import datetime as dt

    from snapdelta.streaming import refresh as continuous

    folder = data_dir("sf0.001")
    target = refresh.Baseline(_baseline_table(spark, folder), fresh_dir(spark, "results"), fresh_dir(spark, "journal"))
    rows = tables.mesh(spark, folder)
    dates = sorted(r[0] for r in rows.select("data").distinct().collect())
    base = table_dates(spark, target.table, "data")
    close_after = dt.timedelta(days=close_after_days) if close_after_days else None
    continuous.refresh_batch(spark, rows, 0, target.table + "_landed", target, close_after)
    newest = dates[-1] if close_after else dates[-2]
    assert table_dates(spark, target.table, "data") == [*base[:-1], newest]
    assert normalise(spark.table(target.table).where(F.col("data") == newest).select(*MESH_COLUMNS).collect()) == normalise(
        rows.where(F.col("data") == newest).collect()
    )


def test_checked_rows_split_the_input_exactly(spark):
    from snapdelta.plans import registry

    snaps = tables.registry(spark, data_dir("odd"))
    out = fresh_dir(spark, "checked")
    clean, quarantine = registry.check_rows(snaps, out)
    n_clean, n_bad = spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count()
    assert n_clean + n_bad == snaps.count()
    assert n_bad > 0 and spark.read.parquet(quarantine).where("reason IS NULL").count() == 0
    assert spark.read.parquet(clean).where("reason IS NOT NULL").count() == 0
