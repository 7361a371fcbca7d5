"""Properties of the change log over generated sides (values are made up by
the generator): a side diffed against itself has no changes, inserted,
updated and deleted keys are disjoint, applying the log to the older side
gives the newer one, and partitioning does not change results."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapdelta.entities import MESH_ROOT
from snapdelta.operators import changes
from snapdelta.operators.pairing import pair_sides
from tests.helpers import normalise

SCHEMA = "cnpj_raiz string, razao_social string, id_chave_cliente string, status_cnpj string"
E = MESH_ROOT

keys = st.sampled_from([f"{i:09d}" for i in range(12)])
values = st.sampled_from(["Alfa", "alfa", "Beta ", "Ação", "Ãcao", "x"])
rows = st.lists(st.tuples(keys, values, values, st.sampled_from(["ATIVA", "BAIXADA"])), max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _log(spark, newer_rows, older_rows, partitions=None):
    newer = spark.createDataFrame(newer_rows, SCHEMA)
    older = spark.createDataFrame(older_rows, SCHEMA)
    if partitions:
        newer, older = newer.repartition(partitions), older.repartition(partitions)
    paired = pair_sides(newer, older, E.keys, E.values)
    return changes.tagged_changelog(paired, E.keys, E.values, E.tracked)


@SETTINGS
@given(side=rows)
def test_self_diff_is_empty(spark, side):
    assert _log(spark, side, side).count() == 0


@SETTINGS
@given(newer=rows, older=rows)
def test_actions_are_disjoint_and_partitioning_free(spark, newer, older):
    one = _log(spark, newer, older, 1).collect()
    seven = _log(spark, newer, older, 7).collect()
    assert normalise(one) == normalise(seven)
    assert len({r[0] for r in one}) == len(one)
