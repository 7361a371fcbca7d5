"""Changes published while rows land, on made-up companies."""

from pyspark.sql import functions as F

from snapdelta.session import fresh_dir
from snapdelta.streaming.changes import changes_of_batch, read_changes, start_change_stream
from snapdelta.streaming.ingest import MESH_SCHEMA
from tests.helpers import normalise


def land(spark, folder, rows):
    """Write rows of date, company, name and customer id as one file of published rows."""
    given = spark.createDataFrame(rows, "data int, cnpj_raiz string, razao_social string, id_chave_cliente string").coalesce(1)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in MESH_SCHEMA if f.name not in given.columns}
    given.withColumns(missing).select(*MESH_SCHEMA.names).write.mode("append").parquet(folder)


def test_changes_are_published_early_and_corrected(spark):
    baseline, landing, out, checkpoint = (fresh_dir(spark, n) for n in ("start", "landing", "changes", "checkpoint"))
    land(spark, baseline, [(1, "old copy", "A", "1"), (2, "kept", "A", "1"), (2, "renamed", "A", None), (2, "back", "A", "1"), (2, None, "A", "1")])

    def run():
        start_change_stream(spark, baseline, landing, 2, out, checkpoint).awaitTermination()
        return normalise(read_changes(spark, out).collect())

    land(spark, landing, [
        (3, "kept", "B", "1"), (3, "renamed", "B", "1"), (3, "new", "A", "1"), (3, "new", "A", "1"), (4, "late", "A", "1"),
        (2, "kept", "0", "0"), (1, "old copy", "A", "1"), (3, None, "B", "1"), (4, "back", None, "1"),
    ])
    first = [(3, "renamed", "A", 2, "B", "1", None), (3, "new", "I", None, "A", "1", None)]
    assert run() == normalise([*first, (3, "kept", "A", 2, "B", "1", None), (4, "late", "I", None, "A", "1", None)])
    # A smaller image withdraws the change of "kept"; an earlier date makes the insert of "late" a change.
    land(spark, landing, [(3, "kept", "A", "1"), (3, "late", "A", "0"), (4, "back", "C", "1"), (4, "old copy", "A", "1")])
    second = [
        *first, (3, "late", "I", None, "A", "0", None), (4, "late", "A", 3, "A", "1", None),
        (4, "back", "A", 2, "C", "1", None), (4, "old copy", "I", None, "A", "1", None),
    ]
    assert run() == normalise(second)
    assert run() == normalise(second)


def test_a_batch_is_compared_without_python_per_company(spark):
    rows = [(1, "kept", "A", 0), (2, "kept", "B", 0), (2, "kept", "A", 1), (2, "other", "A", 0), (3, "new", "A", 1), (3, "new", "A", 2)]
    images = spark.createDataFrame(rows, "data int, cnpj_raiz string, razao_social string, batch bigint")
    images = images.withColumns({c: F.lit(None).cast("string") for c in ("id_chave_cliente", "status_cnpj")}).localCheckpoint()
    news = changes_of_batch(images, 1, 1)
    # The change of "kept" is withdrawn; batch 2 is not looked at yet.
    assert normalise(news.collect()) == normalise([(2, "kept", None, None, None, None, None), (3, "new", "I", None, "A", None, None)])
    assert "Python" not in news._jdf.queryExecution().toString() and "Pandas" not in news._jdf.queryExecution().toString()
