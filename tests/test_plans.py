"""Physical plans: date filters reach the scan, a delta feed shuffles only
for its one aggregate and its enrichment join, and no Python runs in the
hot path."""

import pytest
from pyspark.sql import functions as F

from snapdelta.entities import ROOT
from snapdelta.plans import archive, feeds, mesh, registry
from snapdelta.sources import tables
from tests.helpers import data_dir, normalise


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_delta_feed_plan(spark, no_broadcast):
    folder = data_dir("sf0.01")
    snaps = tables.registry(spark, folder)
    df = feeds.delta_feed(snaps, tables.crosswalk(spark, folder, "CNPJ9"), ROOT, 20250426, 20250405)
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 2)
    pushed_text = pushed[0] + "]" + pushed[1]
    assert "In(anomesdia, [20250405,20250426])" in pushed_text and "EqualTo(filial,0001)" in pushed_text
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<anomesdia:string,num_cpfcnpj:string,filial:string,des_nome_cliente_razao_social:string,des_cpfcnpj_status:string>" in plan


def test_table_diff_shuffles_twice(spark, no_broadcast):
    assert _plan(mesh.diff_by_table(spark, data_dir("sf0.01"))).count("Exchange hashpartitioning") == 2


def test_archive_shuffles_counted_rows_once(spark, no_broadcast):
    plan = _plan(archive.archive_rows(tables.registry(spark, data_dir("sf0.01"))))
    assert plan.count("Exchange") == 1
    assert "partial_count(1)" in plan.split("Exchange")[1]


def test_full_feed_reads_one_date(spark, no_broadcast):
    folder = data_dir("sf0.01")
    snaps = tables.registry(spark, folder)
    plan = _plan(feeds.full_feed(snaps, tables.crosswalk(spark, folder, "CNPJ9"), ROOT, 20250426))
    assert "EqualTo(anomesdia,20250426)" in plan


def test_approx_distinct_within_two_percent(spark):
    folder = data_dir("sf0.1")
    approx = dict(registry.approx_distinct_roots_per_date(spark, folder).collect())
    snaps = tables.registry(spark, folder).where(F.col("anomesdia").rlike("^[0-9]{8}$"))
    exact = dict(
        snaps.groupBy(F.col("anomesdia").cast("int")).agg(F.count_distinct("num_cpfcnpj")).collect()
    )
    assert approx.keys() == exact.keys()
    for date, n in exact.items():
        assert abs(approx[date] - n) <= 0.02 * n, (date, approx[date], n)


def test_bucketed_crosswalk_is_joined_without_a_shuffle(spark, no_broadcast):
    import uuid

    from snapdelta.session import fresh_dir
    from snapdelta.sources.parquet import create_database, save_bucketed_table

    folder = data_dir("sf0.01")
    db = f"b_{uuid.uuid4().hex[:8]}"
    create_database(spark, db, fresh_dir(spark, "warehouse"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{db}.root_crosswalk"
    save_bucketed_table(tables.crosswalk(spark, folder, "CNPJ9"), table, "num_cpfcnpj", partitions)
    snaps = tables.registry(spark, folder)
    bucketed = feeds.delta_feed(snaps, spark.table(table), ROOT, 20250426, 20250405)
    plain = feeds.delta_feed(snaps, tables.crosswalk(spark, folder, "CNPJ9"), ROOT, 20250426, 20250405)
    assert _plan(bucketed).count("Exchange hashpartitioning") == 1
    assert _plan(plain).count("Exchange hashpartitioning") == 2
    assert normalise(bucketed.collect()) == normalise(plain.collect())
