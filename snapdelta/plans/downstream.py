"""Keeping the downstream system and its ids in step with the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.entities import BRANCH, ROOT, Entity
from snapdelta.functions.compare import any_differs, nulls_last_struct
from snapdelta.functions.keys import restored_key
from snapdelta.operators.catalog import collect_dates, on_dates, resolve_pair
from snapdelta.plans.storage import switch_table
from snapdelta.session import fresh_dir
from snapdelta.sources import tables
from snapdelta.sources.parquet import write_parquet_table

DATE = "anomesdia"
# Digits of a complete key.
KEY_LENGTHS = {ROOT.name: 9, BRANCH.name: 14}


def ids_by_holder(crosswalk: DataFrame, entity: Entity) -> DataFrame:
    """Distinct pairs of key and downstream id, and whether other keys hold the id too (``shared``)."""
    pairs = crosswalk.select(entity.key, entity.id_column).dropna().distinct()
    shared = pairs.groupBy(entity.id_column).agg((F.count(F.lit(1)) > 1).alias("shared"))
    return pairs.join(shared, entity.id_column).select(entity.key, entity.id_column, "shared")


def sync_commands(snapshots: DataFrame, ids: DataFrame, entity: Entity, last: int, prev: int) -> DataFrame:
    """Return ``command``, key, downstream id and the entity's values.

    ``create`` is for a record of ``last`` without ids. ``update`` is for each id of
    a record that is new or of which any value differs, NULL being a value.
    ``close`` is for each id of a record of ``prev`` whose key has no row left at
    all, whatever the entity's row filter, and shows its old values. Ids shared by
    several keys get no command; their records are not created again. ``ids`` comes
    from ``ids_by_holder``.
    """
    rows = snapshots.where(on_dates(snapshots, [last, prev]) & F.col(entity.key).isNotNull())
    is_last, accepted = on_dates(snapshots, [last]), entity.filter_condition()
    accepted = F.lit(True) if accepted is None else accepted
    survivor = nulls_last_struct(entity.values)
    # One aggregate reduces both dates to one row per key, combined before the shuffle.
    sides = rows.groupBy(entity.key).agg(
        F.min(F.when(is_last & accepted, survivor)).alias("now"),
        F.min(F.when(on_dates(snapshots, [prev]) & accepted, survivor)).alias("before"),
        F.max(is_last).alias("present"),
    )
    now, before = F.col("now"), F.col("before")
    changed = before.isNull() | any_differs([(now[c], before[c]) for c in entity.values], null_safe=True)
    found = sides.join(ids, entity.key, "left")
    known = F.col(entity.id_column).isNotNull()
    command = (
        F.when(now.isNotNull() & ~known, "create")
        .when(F.col("shared"), None)
        .when(now.isNotNull() & changed, "update")
        .when(now.isNull() & before.isNotNull() & ~F.col("present") & known, "close")
    )
    values = [F.when(now.isNotNull(), now[c]).otherwise(before[c]).alias(c) for c in entity.values]
    return found.select(command.alias("command"), entity.key, entity.id_column, *values).where("command IS NOT NULL")


def downstream_sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands that bring the downstream companies up to the newest snapshot.
    Ids held by several companies are set aside in a table of their own, with their holders."""
    snaps = tables.registry(spark, tables_dir)
    chosen = resolve_pair(collect_dates(snaps, DATE))
    ids, out = ids_by_holder(tables.crosswalk(spark, tables_dir, ROOT.base), ROOT), fresh_dir(spark, "sync")
    write_parquet_table(ids.where("shared").select(ROOT.id_column, ROOT.key), f"{out}/shared_ids")
    write_parquet_table(sync_commands(snaps, ids, ROOT, chosen.last, chosen.prev), f"{out}/commands")
    return spark.read.parquet(f"{out}/commands")


def with_new_ids(crosswalk: DataFrame, replies: DataFrame, entity: Entity) -> DataFrame:
    """The crosswalk after the downstream system's ``replies`` (key and new id).

    A key without an id gets the one replied, the smallest if there are several,
    in place of its rows with a NULL id. All other rows stay, repeats included. A
    key that has an id keeps it, so recording the same replies again changes nothing.
    """
    key, id_column = entity.key, entity.id_column
    known = crosswalk.where(F.col(id_column).isNotNull()).select(key)
    new = replies.select(key, id_column).dropna().groupBy(key).agg(F.min(id_column).alias(id_column)).join(known, key, "left_anti")
    kept = crosswalk.where(F.col(id_column).isNotNull()).unionByName(
        crosswalk.where(F.col(id_column).isNull()).join(new.select(key), key, "left_anti")
    )
    return kept.unionByName(new, allowMissingColumns=True)


def record_ids(spark: SparkSession, table: str, replies: DataFrame, entity: Entity, versions_dir: str) -> str:
    """Record the downstream system's replies in the stored crosswalk ``table``.
    Readers see the old rows until the new version is complete."""
    return switch_table(spark, table, with_new_ids(spark.table(table), replies, entity), versions_dir)


def one_id_per_key(crosswalk: DataFrame, entity: Entity) -> DataFrame:
    """Each key with the smallest of its ids, which stays, and the surplus ids to
    merge into it. Keys get lost leading zeros back first; rows without a key or
    an id are left out. An id held by several keys stays with each."""
    key = restored_key(entity.key, KEY_LENGTHS[entity.name])
    pairs = crosswalk.select(key.alias("entity_key"), entity.id_column).dropna().distinct()
    ids = pairs.groupBy("entity_key").agg(F.sort_array(F.collect_list(entity.id_column)).alias("ids"))
    return ids.select(
        F.lit(entity.name).alias("entity"), "entity_key",
        F.get("ids", F.lit(0)).alias(entity.id_column), F.slice("ids", 2, F.size("ids")).alias("surplus_ids"),
    )


def consolidate_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both crosswalks with one id per key. Rows without a key or an id are set
    aside in a table of their own."""
    out = fresh_dir(spark, "consolidated")
    for entity in (ROOT, BRANCH):
        crosswalk = tables.crosswalk(spark, tables_dir, entity.base)
        unusable = crosswalk.where(F.col(entity.key).isNull() | F.col(entity.id_column).isNull())
        write_parquet_table(unusable, f"{out}/set_aside/{entity.name}")
        write_parquet_table(one_id_per_key(crosswalk, entity), f"{out}/ids/{entity.name}")
    return spark.read.parquet(f"{out}/ids/{ROOT.name}", f"{out}/ids/{BRANCH.name}")
