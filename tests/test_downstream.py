"""The archive and the downstream plans on rows written by hand."""

import datetime as dt

from snapdelta.entities import ROOT, Entity
from snapdelta.plans import archive, downstream, feeds
from snapdelta.session import fresh_dir
from snapdelta.sources import tables
from tests.helpers import data_dir, normalise


def test_archive_ends_a_run_when_copies_change(spark):
    days = {"20250301": "aab", "20250308": "aab", "20250315": "ab", "20250322": "b", "20250329": "ab", "2025-04-05": "a"}
    snaps = spark.createDataFrame([(day, x if x == "a" else None) for day, found in days.items() for x in found], "anomesdia string, x string")
    kept = archive.archive_rows(snaps)
    assert normalise(kept.collect()) == normalise([
        (20250301, 20250315, 2, "a"), (20250315, 20250322, 1, "a"), (20250329, None, 1, "a"), (20250301, None, 1, None),
    ])
    assert archive.archive_rows(snaps.where("false")).count() == 0


def test_archive_of_calendar_dates(spark):
    """Copies that return to an earlier number start another run; an empty text is not a missing one."""
    days = {dt.date(2025, 3, 1): ["", None], dt.date(2025, 3, 8): ["", "", None], dt.date(2025, 3, 15): ["", None, None], None: ["", None]}
    snaps = spark.createDataFrame([(day, x, 1) for day, found in days.items() for x in found], "day date, x string, y int")
    assert normalise(archive.archive_rows(snaps, "day").collect()) == normalise([
        (20250301, 20250308, 1, "", 1), (20250308, 20250315, 2, "", 1), (20250315, None, 1, "", 1),
        (20250301, 20250315, 1, None, 1), (20250315, None, 2, None, 1),
    ])


def test_every_snapshot_is_restored(spark):
    folder = data_dir("odd")
    snaps = tables.registry(spark, folder)
    kept = archive.snapshot_archive(spark, folder)
    assert kept.count() < snaps.count()
    for day in ("20250222", "20250322", "20250426"):
        own = snaps.where(f"anomesdia = '{day}'").drop("anomesdia")
        assert normalise(archive.restore_snapshot(kept, int(day)).select(*own.columns).collect()) == normalise(own.collect())


def test_commands(spark):
    """Each made-up company shows one rule."""
    rows = [
        ("1", "new", "0001", "A", "x"), ("1", "same", "0001", "A", "x"), ("0", "same", "0001", "A", "x"),
        ("1", "named", "0001", "B", "x"), ("0", "named", "0001", None, "x"), ("0", "gone", "0001", "A", "x"),
        ("0", "branch left", "0001", "A", "x"), ("1", "branch left", "0002", "A", "x"),
        ("1", "shared 1", "0001", "A", "x"), ("0", "shared 2", "0001", "A", "x"), ("1", None, "0001", "A", "x"), ("1", "no id", "0001", "A", None),
    ]
    day = {"0": "20250405", "1": "20250426"}
    columns = ["anomesdia", "num_cpfcnpj", "filial", "des_nome_cliente_razao_social", "des_cpfcnpj_status"]
    snaps = spark.createDataFrame([(day[r[0]], *r[1:]) for r in rows], ", ".join(f"{c} string" for c in columns))
    held = [(k, f"id {k}") for k in ("new", "same", "named", "gone", "branch left")] + [("named", "id 2"), ("named", "id 2"), ("no id", None)]
    held += [("shared 1", "s"), ("shared 2", "s")]
    ids = downstream.ids_by_holder(spark.createDataFrame(held, "num_cpfcnpj string, id_chave_dynamics string"), ROOT)
    found = downstream.sync_commands(snaps, ids, ROOT, 20250426, 20250405)
    assert normalise(found.collect()) == normalise([
        ("update", "new", "id new", "A", "x"), ("update", "named", "id named", "B", "x"), ("update", "named", "id 2", "B", "x"),
        ("close", "gone", "id gone", "A", "x"), ("create", "no id", None, "A", None),
    ])


def test_replies_are_recorded_once(spark):
    kinds = "num_cpfcnpj string, id_chave_dynamics string"
    crosswalk = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", None), ("b", None), ("c", None), (None, None), (None, "9")], kinds)
    replies = spark.createDataFrame([("b", "n2"), ("b", "n1"), ("b", "n1"), ("d", "n4"), ("a", "n0"), ("e", None), (None, "n")], kinds)
    once = downstream.with_new_ids(crosswalk, replies, ROOT)
    assert normalise(once.collect()) == normalise([("a", "1"), ("a", "1"), ("b", "n1"), ("c", None), (None, None), (None, "9"), ("d", "n4")])
    assert normalise(downstream.with_new_ids(once, replies, ROOT).collect()) == normalise(once.collect())


def test_all_tracked_columns_of_an_own_entity_count(spark):
    """An entity with a calendar date and two tracked columns, of which only the second changes."""
    old, new = dt.date(2025, 4, 5), dt.date(2025, 4, 26)
    snaps = spark.createDataFrame(
        [(old, 1, "A", 10, "open"), (new, 1, "A", 11, "shut"), (old, 2, "B", 5, "open"), (new, 2, "B", 5, "shut")],
        "day date, shop int, sign string, staff int, state string")
    requests = spark.createDataFrame(
        [(1, "SHOPS", "delta", None, None, True), (2, "SHOPS", "full", 20250405, None, True), (3, "SHOPS", "delta", 20250405, None, True), (4, "CNPJ9", "full", None, None, True)],
        "request_id bigint, base string, type_process string, last_partition_date int, previous_partition_date int, is_to_process boolean")
    shops = Entity("shop", "SHOPS", ("shop",), ("sign", "staff"), ("state",))
    found, report = feeds.run_entity_requests(snaps, requests, shops, "day", fresh_dir(spark, "runs"))
    assert normalise(found.collect()) == normalise([(1, 1, "A", 11, "shut"), (2, 1, "A", 10, "open"), (2, 2, "B", 5, "open")])
    assert {r["request_id"]: r["outcome"] for r in report.collect()} == {1: "ok", 2: "ok", 3: "no_previous"}
    ids = {"SHOPS": spark.createDataFrame([(1, "x1")], "shop int, id_chave_dynamics string")}
    both, _ = feeds.run_requests(spark, snaps, requests.where("request_id = 1"), ids, fresh_dir(spark, "feeds"), {"SHOPS": shops}, "day")
    assert [tuple(r) for r in both.collect()] == [(1, "SHOPS", "1", "A", "shut", "x1")]
