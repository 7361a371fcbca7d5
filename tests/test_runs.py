"""Run requests: resolution errors of single runs, and the one-extraction
multi-request run against running each request on its own."""

import pytest
from pyspark.sql import functions as F
from snapdelta.entities import registry_entity
from snapdelta.operators.catalog import resolve_pair
from snapdelta.plans import feeds
from snapdelta.sources import tables
from tests.helpers import data_dir, normalise

DATES = [20240507, 20240510, 20240511]


def test_resolve_defaults_and_pins():
    assert resolve_pair(DATES) == (20240511, 20240510)
    assert resolve_pair(DATES, "delta", 0, 0) == (20240511, 20240510)
    assert resolve_pair(DATES, "delta", 20240510) == (20240510, 20240507)
    assert resolve_pair(DATES, "delta", 20240511, 20240507) == (20240511, 20240507)
    assert resolve_pair(DATES, "full", 20240507) == (20240507, None)


@pytest.mark.parametrize(
    "mode,last,previous",
    [("delta", 20240507, None), ("delta", 20240509, None), ("delta", 20240511, 20240508), ("merge", None, None)],
)
def test_resolve_errors(mode, last, previous):
    with pytest.raises(ValueError):
        resolve_pair(DATES, mode, last, previous)


def test_resolve_needs_a_date():
    with pytest.raises(ValueError):
        resolve_pair([], "full")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_multi_entity_run_equals_single_runs(spark, scale):
    folder = data_dir(scale)
    got = feeds.multi_entity_run(spark, folder)
    snaps = tables.registry(spark, folder)
    report = feeds.resolve_snapshot_pairs(spark, folder).where("outcome = 'ok'").collect()
    expected = []
    for r in report:
        entity = registry_entity(r["base"])
        xw = tables.crosswalk(spark, folder, entity.base)
        one = feeds.feed(snaps, xw, entity, r["type_process"], r["last_date"], r["prev_date"])
        expected += [
            (r["request_id"], entity.base, *row)
            for row in one.select(entity.key, "des_nome_cliente_razao_social", entity.carried[0], entity.id_column).collect()
        ]
    assert normalise(got.collect()) == normalise(expected)
    assert got.select("request_id").distinct().count() == len({r["request_id"] for r in report})


def test_no_task_aggregates_many_rows_of_all_requests(spark, monkeypatch):
    """One file with 4,000 rows, half of them of one company: they are dealt out before they are sorted, and the feed stays the same."""
    rows = spark.range(4000).coalesce(1).selectExpr(
        "if(id % 4 < 2, '20250301', '20250308') AS anomesdia", "if(id % 2 = 0, '000000000', cast(id div 4 AS string)) AS num_cpfcnpj",
        "'0001' AS filial", "concat('NAME ', id) AS des_nome_cliente_razao_social", "'x' AS des_cpfcnpj_status")
    request = [{"request_id": 1, "base": "CNPJ9", "type_process": "delta", "last_date": 20250308, "prev_date": 20250301}]
    dealt, feed = [], []
    pair = feeds.pair_tagged
    monkeypatch.setattr(feeds, "pair_tagged", lambda tagged, *a: dealt.append(tagged) or pair(tagged, *a))
    for limit in (100_000, 500):
        monkeypatch.setattr(feeds, "TASK_ROWS", limit)
        feed.append(normalise(feeds._requested_rows(rows, request, {"CNPJ9": registry_entity("CNPJ9")}, "anomesdia").collect()))
    largest = [tagged.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] for tagged in dealt]
    assert feed[0] == feed[1] and feed[0]
    assert largest[0] == 4000 and largest[1] < 700


def test_multi_entity_run_skips_rejected_requests(spark):
    folder = data_dir("sf0.01")
    report = {r["request_id"]: r["outcome"] for r in feeds.resolve_snapshot_pairs(spark, folder).collect()}
    ran = {r[0] for r in feeds.multi_entity_run(spark, folder).select("request_id").distinct().collect()}
    assert ran <= {rid for rid, outcome in report.items() if outcome == "ok"}
    assert {outcome for outcome in report.values()} >= {"ok", "skipped", "bad_mode", "bad_entity"}


def test_pinned_missing_date_is_an_error(spark):
    folder = data_dir("sf0.01")
    snaps = tables.registry(spark, folder)
    xw = tables.crosswalk(spark, folder, "CNPJ9")
    with pytest.raises(ValueError):
        feeds.feed(snaps, xw, registry_entity("CNPJ9"), "delta", 20250419, None)
