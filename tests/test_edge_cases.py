"""Edge cases of the feeds and the four change definitions on small tables
built by the tests.  All rows here are invented for the tests."""

import datetime as dt

import pytest

from snapdelta.entities import BRANCH, MESH_AUDIT, MESH_COLUMNS, MESH_ROOT, ROOT
from snapdelta.operators import changes
from snapdelta.operators.pairing import pair_sides
from snapdelta.plans import feeds
from tests.helpers import normalise

REGISTRY = "anomesdia string, num_cpfcnpj string, num_cpfcnpj14 string, filial string, des_nome_cliente_razao_social string, des_cpfcnpj_status string, des_cpfcnpj14_status string"

# Invented snapshot rows: one company per case (see the expected feeds).
ROWS = [
    ("20240507", "000000001", "00000001000100", "0001", "Alfa Antiga", "ATIVA", "ABERTA"),
    ("20240510", "000000001", "00000001000100", "0001", "Alfa", "ATIVA", "ABERTA"),
    ("20240511", "000000001", "00000001000100", "0001", "Alfa", "ATIVA", "ABERTA"),
    ("20240510", "000000002", "00000002000100", "0001", "Beta", "ATIVA", "ABERTA"),
    ("20240511", "000000002", "00000002000100", "0001", "Beta, Irmãos", "ATIVA", "ABERTA"),
    ("20240511", "000000003", "00000003000100", "0001", "Gama", "ATIVA", "ABERTA"),
    ("20240510", "000000004", "00000004000100", "0001", "Delta", "ATIVA", "ABERTA"),
    ("20240510", "000000005", "00000005000100", "0001", "Eco", "ATIVA", "ABERTA"),
    ("20240511", "000000005", "00000005000100", "0001", "Eco", "BAIXADA", "FECHADA"),
    ("20240510", "000000006", "00000006000100", "0001", None, "ATIVA", "ABERTA"),
    ("20240511", "000000006", "00000006000100", "0001", "Foz", "ATIVA", "ABERTA"),
    ("20240510", "000000007", "00000007000100", "0001", "Golfo", "ATIVA", "ABERTA"),
    ("20240511", "000000007", "00000007000100", "0001", None, "ATIVA", "ABERTA"),
    ("20240510", "000000008", "00000008000100", "0001", "Horta", "ATIVA", "ABERTA"),
    ("20240511", "000000008", "00000008000100", "0001", "Horta", "ATIVA", "ABERTA"),
    ("20240511", "000000008", "00000008000200", "0002", "Filial Horta", "ATIVA", "ABERTA"),
    ("20240511", "000000009", "00000009000200", "0002", "Ilha", "ATIVA", "ABERTA"),
    ("20240510", "000000010", "00000010000100", "0001", "Juno B", "ATIVA", "ABERTA"),
    ("20240511", "000000010", "00000010000100", "0001", "Juno B", "ATIVA", "ABERTA"),
    ("20240511", "000000010", "00000010000100", "0001", "Juno A", "ATIVA", "ABERTA"),
    ("20240510", "000000011", "00000011000100", "0001", "Kilo", "ATIVA", "ABERTA"),
    ("20240511", "000000011", "00000011000100", "0001", "KILO", "ATIVA", "ABERTA"),
    ("20240510", None, None, "0001", "Sem Chave", "ATIVA", "ABERTA"),
    ("20240511", None, None, "0001", "Sem Chave", "ATIVA", "ABERTA"),
    ("2024-05-12", "000000012", "00000012000100", "0001", "Data Ruim", "ATIVA", "ABERTA"),
]
ROOT_XW = [("000000001", "R1"), ("000000002", "R2"), ("000000004", "R4"), ("000000011", "R11a"), ("000000011", "R11b")]
BRANCH_XW = [("00000002000100", "B2"), ("00000008000100", "B8")]


@pytest.fixture(scope="module")
def inputs(spark):
    snaps = spark.createDataFrame(ROWS, REGISTRY)
    root_xw = spark.createDataFrame(ROOT_XW, "num_cpfcnpj string, id_chave_dynamics string")
    branch_xw = spark.createDataFrame(BRANCH_XW, "num_cpfcnpj14 string, id_chave_dynamics string")
    return snaps, root_xw, branch_xw


def test_root_delta_feed(inputs):
    snaps, root_xw, _ = inputs
    got = feeds.feed(snaps, root_xw, ROOT, "delta").collect()
    assert normalise(got) == normalise([
        ("000000002", "Beta, Irmãos", "ATIVA", "R2"),
        ("000000003", "Gama", "ATIVA", None),
        ("000000010", "Juno A", "ATIVA", None),
        ("000000011", "KILO", "ATIVA", "R11a"),
        ("000000011", "KILO", "ATIVA", "R11b"),
        (None, "Sem Chave", "ATIVA", None),
    ])


def test_branch_delta_feed(inputs):
    snaps, _, branch_xw = inputs
    got = feeds.feed(snaps, branch_xw, BRANCH, "delta").collect()
    assert normalise(got) == normalise([
        ("00000002000100", "Beta, Irmãos", "ABERTA", "B2"),
        ("00000003000100", "Gama", "ABERTA", None),
        ("00000008000200", "Filial Horta", "ABERTA", None),
        ("00000009000200", "Ilha", "ABERTA", None),
        ("00000010000100", "Juno A", "ABERTA", None),
        ("00000011000100", "KILO", "ABERTA", None),
        (None, "Sem Chave", "ABERTA", None),
    ])


def test_pinned_dates_ignore_dates_between(inputs):
    snaps, root_xw, _ = inputs
    got = feeds.feed(snaps, root_xw, ROOT, "delta", 20240511, 20240507).collect()
    keys = {r[0] for r in got}
    assert "000000001" in keys  # named differently at the two ends
    assert "000000002" in keys  # absent at the older date
    assert "000000004" not in keys  # present only between the two dates


def test_full_feed_of_oldest_date(inputs):
    snaps, root_xw, _ = inputs
    got = feeds.feed(snaps, root_xw, ROOT, "full", 20240507).collect()
    assert normalise(got) == normalise([("000000001", "Alfa Antiga", "ATIVA", "R1")])


def test_malformed_dates_are_ignored(inputs):
    snaps, root_xw, _ = inputs
    with pytest.raises(ValueError):
        feeds.feed(snaps, root_xw, ROOT, "delta", 20240512, None)


def test_null_safe_feed_reports_cleared_and_filled_names(inputs):
    snaps, root_xw, _ = inputs
    keys = {r[0] for r in feeds.feed(snaps, root_xw, ROOT, "delta", null_safe=True).collect()}
    assert {"000000006", "000000007"} <= keys
    assert "000000005" not in keys


MESH = "data int, cnpj_raiz string, cnpj9 string, cnpj_basico string, cnpj_ordem string, cnpj_dv string, cnpj string, razao_social string, id_chave_cliente string, id_cliente string, status_cnpj string, ts_carga timestamp"
T = dt.datetime(2025, 1, 1)


def mesh_row(date, key, name, client, status="ATIVA"):
    return (date, key, key, None, None, None, None, name, client, client, status, T)


# One company per cell of the change-definition table: (key, newer, older),
# each side (name, customer id, status) or None when the key is absent.
CELLS = {
    "only_last": ("100000001", ("N", "C", "ATIVA"), None),
    "only_prev": ("100000002", None, ("N", "C", "ATIVA")),
    "renamed": ("100000003", ("N2", "C", "ATIVA"), ("N1", "C", "ATIVA")),
    "client_changed": ("100000004", ("N", "C2", "ATIVA"), ("N", "C1", "ATIVA")),
    "status_only": ("100000005", ("N", "C", "BAIXADA"), ("N", "C", "ATIVA")),
    "unchanged": ("100000006", ("N", "C", "ATIVA"), ("N", "C", "ATIVA")),
    "name_filled": ("100000007", ("N", "C", "ATIVA"), (None, "C", "ATIVA")),
    "name_cleared": ("100000008", (None, "C", "ATIVA"), ("N", "C", "ATIVA")),
    "only_last_null_name": ("100000009", (None, "C", "ATIVA"), None),
    "only_prev_null_name": ("100000010", None, (None, "C", "ATIVA")),
    "null_key": (None, ("N", "C", "ATIVA"), ("N", "C", "ATIVA")),
}

# Expected actions per definition (a set: the NULL key may yield two rows;
# "-" means no row).
EXPECTED = {
    "only_last": ("row", {"I"}, {"I"}, {"I"}),
    "only_prev": ("-", {"D"}, {"D"}, {"E"}),
    "renamed": ("row", {"A"}, {"A"}, {"A"}),
    "client_changed": ("-", {"A"}, {"A"}, {"A"}),
    "status_only": ("-", set(), {None}, {None}),
    "unchanged": ("-", set(), {None}, {None}),
    "name_filled": ("-", set(), {"I"}, {None}),
    "name_cleared": ("-", set(), {"D"}, {None}),
    "only_last_null_name": ("row", {"I"}, {None}, {"I"}),
    "only_prev_null_name": ("-", {"D"}, {None}, {"E"}),
    "null_key": ("row", {"I", "D"}, {"I", "D"}, {None}),
}


@pytest.fixture(scope="module")
def sides(spark):
    newer, older = [], []
    for key, last, prev in CELLS.values():
        if last:
            newer.append(mesh_row(20250426, key, *last))
        if prev:
            older.append(mesh_row(20250322, key, *prev))
    return spark.createDataFrame(newer, MESH), spark.createDataFrame(older, MESH)


def _by_key(rows, key_index=0, action_index=None):
    out = {}
    for r in rows:
        out.setdefault(r[key_index], []).append(r[action_index] if action_index is not None else "row")
    return out


@pytest.mark.parametrize("cell", sorted(CELLS))
def test_change_definitions(sides, cell):
    newer, older = sides
    key = CELLS[cell][0]
    upsert_exp, log_exp, value_exp, audit_exp = EXPECTED[cell]
    e = MESH_ROOT
    paired = pair_sides(newer, older, e.keys, e.values)
    # Registry feed rule: the name alone is tracked.
    upserts = _by_key(changes.upserts(paired, e.keys, e.values, ("razao_social",)).collect())
    assert (key in upserts) == (upsert_exp == "row")
    log = _by_key(changes.tagged_changelog(paired, e.keys, e.values, e.tracked).collect(), 0, 4)
    assert set(log.get(key, [])) == log_exp
    value = _by_key(
        changes.classify_by_value(paired, e.keys, e.values, "razao_social", ("id_chave_cliente",)).collect(), 0, 4
    )
    assert set(value.get(key, [])) == value_exp
    audit = changes.classify_by_key(pair_sides(newer, older, MESH_AUDIT.keys, MESH_COLUMNS), "cnpj9", MESH_COLUMNS, MESH_AUDIT.tracked)
    got = _by_key(audit.collect(), 0, 1)
    assert set(got.get(key, [])) == audit_exp
    if key is None:
        assert len(got[None]) == 2


def test_changelog_laws(sides):
    newer, older = sides
    e = MESH_ROOT
    same = changes.tagged_changelog(pair_sides(newer, newer, e.keys, e.values), e.keys, e.values, e.tracked)
    assert same.where("cnpj_raiz IS NOT NULL").count() == 0
    log = changes.tagged_changelog(pair_sides(newer, older, e.keys, e.values), e.keys, e.values, e.tracked).collect()
    keyed = [(r[0], r[4]) for r in log if r[0] is not None]
    assert len({k for k, _ in keyed}) == len(keyed)


def test_unknown_names_are_errors(spark):
    from snapdelta.entities import registry_entity
    from snapdelta.plans import mesh as mesh_jobs

    df = spark.createDataFrame([mesh_row(20250426, "100000001", "N", "C")], MESH)
    with pytest.raises(ValueError):
        mesh_jobs.map_columns_of(df, "CONTA")
    with pytest.raises(ValueError):
        mesh_jobs.diff_by_table_of(df, df, "CNPJ15")
    with pytest.raises(ValueError):
        registry_entity("CARTEIRA")
    mapped = mesh_jobs.map_columns_of(df, "CNPJ14").first()
    assert mapped["anomesdia"] == "20250426" and mapped["num_cpfcnpj"] == "100000001"
    own = mesh_jobs.map_columns_of(df, [("cnpj9", "key"), ("razao_social", "name")])
    assert own.columns == ["key", "name"] and tuple(own.first()) == ("100000001", "N")


def test_diff_by_table_for_establishments_gives_new_pairs(spark):
    from snapdelta.plans import mesh as mesh_jobs

    newer = spark.createDataFrame(
        [(20250426, "1", "1", None, None, None, "11", "A", "c", "c", "ATIVA", T),
         (20250426, "1", "1", None, None, None, "12", "A", "c", "c", "ATIVA", T),
         (20250426, None, None, None, None, None, "13", "A", "c", "c", "ATIVA", T)],
        MESH,
    )
    older = spark.createDataFrame([(20250322, "1", "1", None, None, None, "11", "B", "c", "c", "ATIVA", T)], MESH)
    got = normalise(mesh_jobs.diff_by_table_of(newer, older, "CNPJ14").collect())
    assert got == normalise([("1", "12"), (None, "13")])


def test_crosswalk_id_reuse(spark):
    from snapdelta.plans.registry import crosswalk_id_reuse_of

    # Invented crosswalk rows: one id shared by two keys, one repeated pair.
    root = spark.createDataFrame(
        [("000000001", "G1"), ("000000002", "G1"), ("000000003", "G3"), ("000000003", "G3"), (None, "G3"), ("000000004", None)],
        "num_cpfcnpj string, id_chave_dynamics string",
    )
    branch = spark.createDataFrame([("00000001000100", "H1")], "num_cpfcnpj14 string, id_chave_dynamics string")
    got = crosswalk_id_reuse_of({"CNPJ9": root, "CNPJ14": branch}).collect()
    assert normalise(got) == normalise([("root", "G1", 2, "000000001", "000000002")])
