"""One current record per company from all sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.entities import ROOT
from snapdelta.functions.compare import nulls_last_struct
from snapdelta.functions.keys import restored_key
from snapdelta.operators.catalog import collect_dates, on_dates
from snapdelta.sources import tables

NAME, STATUS = ROOT.values


def _newest(snapshots: DataFrame, date_column: str) -> DataFrame:
    return snapshots.where(on_dates(snapshots, collect_dates(snapshots, date_column)[-1:], date_column))


def merge_companies(registry: DataFrame, published: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Merge one date's registry rows, one date's published rows and the crosswalk.

    Company keys get lost leading zeros back. In each source a head office comes
    before other establishments, then the row with the smallest values, NULLs
    last. The registry's name and status win where they are not NULL. A key that
    only the crosswalk has is no company.

    All sources meet in one aggregate, combined before the shuffle, so a key with
    very many rows is one partial row per task.
    """

    def side(rows: DataFrame, source: str, key: str, branch: str | None, *values: str) -> DataFrame:
        columns: list[Column] = [F.lit(source).alias("source"), restored_key(key, 9).alias(ROOT.key)]
        columns.append((F.lit(True) if branch is None else ~F.col(branch).eqNullSafe("0001")).alias("other"))
        names = (NAME, STATUS, "id_chave_cliente", "id_cliente", ROOT.id_column)
        given = dict(zip(names, values))
        return rows.where(F.col(key).isNotNull()).select(
            *columns, *[(F.col(given[n]) if given.get(n) else F.lit(None).cast("string")).alias(n) for n in names])

    rows = side(registry, "registry", ROOT.key, "filial", NAME, STATUS).unionByName(
        side(published, "published", "cnpj_raiz", "cnpj_ordem", "razao_social", "status_cnpj", "id_chave_cliente", "id_cliente")
    ).unionByName(side(crosswalk, "crosswalk", ROOT.key, None, "", "", "", "", ROOT.id_column))
    survivor = nulls_last_struct(["other", NAME, STATUS, "id_chave_cliente", "id_cliente"])
    merged = rows.groupBy(ROOT.key).agg(
        F.min(F.when(F.col("source") == "registry", survivor)).alias("r"),
        F.min(F.when(F.col("source") == "published", survivor)).alias("p"),
        F.sort_array(F.collect_set(ROOT.id_column)).alias("downstream_ids"),
    )
    r, p = F.col("r"), F.col("p")
    return merged.where(r.isNotNull() | p.isNotNull()).select(
        ROOT.key, F.coalesce(r[NAME], p[NAME]).alias(NAME), F.coalesce(r[STATUS], p[STATUS]).alias(STATUS),
        F.coalesce(p["id_chave_cliente"], p["id_cliente"]).alias("id_chave_cliente"), "downstream_ids",
        r.isNotNull().alias("in_registry"), p.isNotNull().alias("in_published"),
    )


def company_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company of the newest registry or published snapshot, merged with its downstream ids."""
    return merge_companies(
        _newest(tables.registry(spark, tables_dir), "anomesdia"), _newest(tables.mesh(spark, tables_dir), "data"),
        tables.crosswalk(spark, tables_dir, ROOT.base),
    )
