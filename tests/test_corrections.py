"""Expected rows written by hand, for cases that reference SQL over the test
tables does not single out. All names and ids are made up for the tests."""

import datetime as dt

import pytest

from snapdelta.entities import MESH_COLUMNS, REGISTRY_COLUMNS, Entity
from snapdelta.plans import feeds, mesh, refresh, registry
from snapdelta.session import fresh_dir
from snapdelta.sources.parquet import create_database, save_partitioned_table, write_parquet_table
from snapdelta.streaming import ingest

LOADED = dt.datetime(2025, 4, 26)


def published(date, root, order="0001", name="NOME", ident="C1", other="C1", status="ATIVA"):
    return (date, root, root, root[:8], order, "00", root[:8] + order + "00", name, ident, other, status, LOADED)


def registered(date, root, branch="0001", name="NOME", status="ATIVA"):
    return (date, root, root[:8] + branch + "00", branch, name, status, "ABERTA")


@pytest.fixture
def save(spark):
    """Write tables into a new folder and return it."""

    def write(**given):
        folder = fresh_dir(spark, "tables")
        kinds = {
            "mesh_snapshots": "data int, " + ", ".join(f"{c} string" for c in MESH_COLUMNS[1:-1]) + ", ts_carga timestamp",
            "registry_snapshots": ", ".join(f"{c} string" for c in REGISTRY_COLUMNS),
            "root_crosswalk": "num_cpfcnpj string, id_chave_dynamics string",
            "branch_crosswalk": "num_cpfcnpj14 string, id_chave_dynamics string",
            "run_requests": "request_id bigint, base string, type_process string, last_partition_date int, previous_partition_date int, is_to_process boolean",
        }
        kinds["mesh_baseline"] = kinds["mesh_snapshots"]
        for name, kind in kinds.items():
            spark.createDataFrame(given.get(name, []), kind).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["a b", "ação", "50%25 off", "plain"])
@pytest.mark.parametrize("write", [write_parquet_table])
def test_no_writer_overwrites_its_own_input(spark, name, write):
    path = f"{fresh_dir(spark, 'guard')}/{name}"
    spark.range(3).selectExpr("cast(id AS string) AS id").write.parquet(path)
    for target in (path, f"{path}/below", path.rsplit("/", 1)[0]):
        with pytest.raises(ValueError, match="refusing"):
            write(spark.read.parquet(path), target)
    assert spark.read.parquet(path).count() == 3
    write(spark.read.parquet(path), path + "-copy")


def test_trade_names_of_branches_are_no_disagreement(spark, save):
    folder = save(
        registry_snapshots=[registered("20250426", "111111111"), registered("20250426", "222222222")],
        mesh_snapshots=[
            published(20250426, "111111111"), published(20250426, "111111111", "0002", name="A TRADE NAME"),
            published(20250426, "222222222", name="OUTRO"),
        ],
    )
    assert rows(mesh.registry_mesh_reconciliation(spark, folder)) == [(20250426, "222222222", "NOME", "OUTRO", "ATIVA", "ATIVA")]


def test_a_missing_customer_id_is_no_change(spark, save):
    folder = save(mesh_snapshots=[
        published(20250405, "111111111"), published(20250426, "111111111"),
        published(20250426, "111111111", "0002", name="AAA", ident=None),
        published(20250405, "222222222", ident="C2"), published(20250426, "222222222", ident="C3"),
        published(20250405, "333333333", ident=None), published(20250426, "333333333"),
    ])
    assert rows(mesh.customer_id_changes(spark, folder)) == [(20250426, 20250405, "222222222", "C2", "C3")]


def test_published_rows_need_no_baseline(spark, save):
    folder = save(mesh_snapshots=[published(20250405, "111111111"), published(20250426, "111111111"), published(20250426, "111111111")])
    assert mesh.map_columns(spark, folder).count() == 2
    assert mesh.dedup_by_composite_key(spark, folder).count() == 1


def test_both_entities_are_counted_without_head_offices(spark, save):
    folder = save(registry_snapshots=[registered("20250405", "111111111", "0002"), registered("20250426", "111111111", "0002")])
    assert rows(feeds.change_counts(spark, folder)) == [("branch", 0, 0, 0, 1), ("root", 0, 0, 0, 0)]
    assert rows(registry.crosswalk_coverage(spark, folder)) == [("branch", 1, 1, 0, 0), ("root", 0, 0, 0, 0)]


def test_an_unchanged_pair_leaves_a_feed_with_a_header(spark, save):
    folder = save(
        registry_snapshots=[registered("20250405", "111111111"), registered("20250426", "111111111")],
        run_requests=[(7, "CNPJ9", "delta", None, None, True)],
    )
    out = fresh_dir(spark, "feeds")
    crosswalks = {b: feeds.tables.crosswalk(spark, folder, b) for b in ("CNPJ9", "CNPJ14")}
    found, _ = feeds.run_requests(spark, feeds.tables.registry(spark, folder), feeds.tables.run_requests(spark, folder), crosswalks, out)
    assert found.collect() == []
    assert [r[0] for r in spark.read.text(f"{out}/request_id=7").collect()] == [",".join(f'"{c}"' for c in feeds.FEED_COLUMNS[1:])] or \
        [r[0] for r in spark.read.text(f"{out}/request_id=7").collect()] == [",".join(feeds.FEED_COLUMNS[1:])]


def test_a_request_for_an_entity_of_the_caller(spark):
    columns = "anomesdia string, shop string, sign string, state string"
    snaps = spark.createDataFrame(
        [("20250405", "s1", "Old", "open"), ("20250405", "s2", "Same", "open"),
         ("20250426", "s1", "New", "open"), ("20250426", "s2", "Same", "shut"), ("20250426", "s3", None, "open")], columns)
    requests = spark.createDataFrame(
        [(1, "SHOPS", "delta", None, None, True), (2, "CNPJ9", "delta", None, None, True)],
        "request_id bigint, base string, type_process string, last_partition_date int, previous_partition_date int, is_to_process boolean")
    shops = Entity("shop", "SHOPS", ("shop",), ("sign",), ("state",), id_column="shop_id")
    ids = spark.createDataFrame([("s1", "x1")], "shop string, shop_id string")
    found, report = feeds.run_requests(spark, snaps, requests, {"SHOPS": ids}, fresh_dir(spark, "feeds"), {"SHOPS": shops})
    assert sorted(map(tuple, found.collect())) == [(1, "SHOPS", "s1", "New", "open", "x1"), (1, "SHOPS", "s3", None, "open", None)]
    assert {r["request_id"]: r["outcome"] for r in report.collect()} == {1: "ok", 2: "bad_entity"}


def test_reappearing_companies(spark, save):
    folder = save(registry_snapshots=[
        registered("20250301", "111111111"), registered("20250315", "111111111"), registered("20250308", "222222222"),
        registered("20250301", "222222222"), registered("20250315", "222222222"), registered("20250308", "111111111", "0002"),
    ])
    assert rows(registry.reappearing_companies(spark, folder)) == [("111111111", [20250308])]


def test_customer_id_disagreements(spark, save):
    folder = save(mesh_snapshots=[
        published(20250426, "111111111"), published(20250426, "222222222", other=None), published(20250426, "222222222", "0002", other=None),
        published(20250426, "333333333", ident=None, other=None),
    ])
    assert rows(mesh.customer_id_disagreements(spark, folder)) == [(20250426, "222222222", "C1", None, 2)]


OLD, NEW, MOVED = "111111111", "222222222", "333333333"
#: Three dates: one company is renamed and then gets another key, one arrives and loses its name.
HISTORY = [
    registered("20250301", OLD, name="X"), ("20250301", None, None, "0001", "N", "ATIVA", "ABERTA"),
    registered("20250308", OLD, name="Y"), registered("20250308", OLD, name="Y"), registered("20250308", OLD, "0002", name="SHOP"),
    registered("20250308", NEW, name="Z"), ("20250308", None, None, "0001", "N", "ATIVA", "ABERTA"),
    registered("20250315", NEW, name=None), registered("20250315", MOVED, name="Y"), registered("202503", OLD, name="W"),
]


def expect(df, *wanted):
    found = [tuple(r) for r in df.collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)


def test_change_and_name_history(spark, save):
    folder = save(registry_snapshots=HISTORY)
    expect(
        registry.change_history(spark, folder),
        (20250308, 20250301, OLD, "Y", "ATIVA", "A"), (20250308, 20250301, NEW, "Z", "ATIVA", "I"),
        (20250308, 20250301, None, "N", "ATIVA", "I"), (20250308, 20250301, None, "N", "ATIVA", "D"),
        (20250315, 20250308, OLD, "Y", "ATIVA", "D"), (20250315, 20250308, MOVED, "Y", "ATIVA", "I"),
        (20250315, 20250308, None, "N", "ATIVA", "D"),
    )
    expect(
        registry.name_history(spark, folder),
        (OLD, 20250301, 20250308, "X"), (OLD, 20250308, 20250315, "Y"), (NEW, 20250308, 20250315, "Z"),
        (NEW, 20250315, None, None), (MOVED, 20250315, None, "Y"),
    )
    expect(registry.rekeyed_companies(spark, folder), (20250315, 20250308, OLD, MOVED, "Y"))
    twice = save(registry_snapshots=[*HISTORY, registered("20250315", "444444444", name="Y")])
    expect(registry.rekeyed_companies(spark, twice))


def test_snapshot_profile(spark, save):
    expect(
        registry.snapshot_profile(spark, save(registry_snapshots=HISTORY)),
        ("20250301", 2, 1, 1, 1, 0, 0, 1), ("20250308", 5, 2, 3, 1, 0, 1, 2), ("20250315", 2, 2, 2, 0, 1, 0, 2), ("202503", 1, 1, 1, 0, 0, 0, 1),
    )


def test_catalog_and_requests(spark, save):
    requests = [
        (1, "CNPJ9", "delta", None, None, True), (2, "CNPJ9", "full", None, None, True), (3, "CNPJ9", "delta", None, None, None),
        (4, "CNPJ8", "delta", None, None, True), (5, "CNPJ9", "Delta", None, None, True), (6, "CNPJ14", "delta", 20250301, None, True),
        (7, "CNPJ9", "delta", 20240101, None, True), (8, "CNPJ9", "delta", 0, 20250301, True), (9, "CNPJ9", "full", 20250308, 20240101, True),
    ]
    folder = save(registry_snapshots=HISTORY, run_requests=requests)
    found = {r[0]: tuple(r)[3:] for r in feeds.resolve_snapshot_pairs(spark, folder).collect()}
    assert found == {
        1: (20250315, 20250308, "ok"), 2: (20250315, None, "ok"), 3: (None, None, "skipped"), 4: (None, None, "bad_entity"),
        5: (None, None, "bad_mode"), 6: (None, None, "no_previous"), 7: (None, None, "missing_date"),
        8: (20250315, 20250301, "ok"), 9: (20250308, None, "ok"),
    }
    expect(
        registry.snapshot_catalog(spark, folder),
        (20240101, "", 0, False), (20250301, "", 2, True), (20250308, "prev", 5, True), (20250315, "last", 2, True),
    )


def test_rows_that_fail_validation(spark, save):
    tail = ("NOME", "ATIVA", "ABERTA")
    bad = {
        "bad_date": ("20250230", "011111111", "11111111000100", "0001", *tail),
        "null_key": ("20250301", None, "11111111000100", "0001", *tail),
        "bad_root": ("20250301", "11111111", "11111111000100", "0001", *tail),
        "bad_branch": ("20250301", "011111111", "1111111100010", "0001", *tail),
        "bad_filial": ("20250301", "011111111", "11111111000100", "0002", *tail),
        "root_mismatch": ("20250301", "011111111", "22222222000100", "0001", *tail),
    }
    folder = save(registry_snapshots=[("20250301", "011111111", "11111111000100", "0001", *tail), *bad.values()])
    expect(registry.validate_snapshot_rows(spark, folder), *[(*row, reason) for reason, row in bad.items()])


def test_cosmetic_renames(spark, save):
    names = {
        "111111111": ("PADARIA \u00a0SÃO", "padaria são\n", (True, True, False)),
        "222222222": ("Jose\u0301", "José", (False, False, True)),
        "333333333": ("Nº 1", "No 1", None),
        "444444444": ("Sao", "São", None),
        "555555555": (None, "Novo", None),
    }
    dates = "20250405", "20250426"
    folder = save(registry_snapshots=[registered(d, k, name=n[i]) for k, n in names.items() for i, d in enumerate(dates)])
    wanted = [(k, k[:8] + "000100", *n) for k, n in names.items() if n[2]]
    expect(
        feeds.cosmetic_renames(spark, folder),
        *[("root", k, a, b, *flags) for k, _, a, b, flags in wanted], *[("branch", k, a, b, *flags) for _, k, a, b, flags in wanted],
    )


def test_a_corrected_date_keeps_repeated_rows(spark):
    """Late rows join a baseline date that has a repeated row; a repeated batch changes nothing."""
    def at(*names):
        return spark.createDataFrame([published(20250322, n, name=n) for n in names], ingest.MESH_SCHEMA)

    database = fresh_dir(spark, "repeats").rsplit("/", 1)[-1].replace("-", "_")
    create_database(spark, database, fresh_dir(spark, "warehouse"))
    target = refresh.Baseline(f"{database}.companies", fresh_dir(spark, "results"), fresh_dir(spark, "journal"))
    save_partitioned_table(at("1", "1", "2"), target.table, "data")

    def names():
        return sorted(r[0] for r in spark.table(target.table).select("cnpj9").collect())

    for _ in range(2):
        refresh.correct_newest(spark, at("2", "3", "3"), target, 0)
        assert names() == ["1", "1", "2", "3", "3"]
    refresh.correct_newest(spark, at("2", "3", "3", "4"), target, 1)
    assert names() == ["1", "1", "2", "3", "3", "4"]
