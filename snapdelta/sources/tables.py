"""Reading the registry, crosswalk, published-snapshot and run-request tables
from a folder of Parquet tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdelta.entities import registry_entity

REGISTRY = "registry_snapshots"
ROOT_CROSSWALK = "root_crosswalk"
BRANCH_CROSSWALK = "branch_crosswalk"
MESH = "mesh_snapshots"
BASELINE = "mesh_baseline"
RUN_REQUESTS = "run_requests"
ARRIVALS = "registry_arrivals"

CROSSWALKS = {"CNPJ9": ROOT_CROSSWALK, "CNPJ14": BRANCH_CROSSWALK}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTRY)


def crosswalk(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """The crosswalk of an entity named as in run requests (CNPJ9, CNPJ14)."""
    entity = registry_entity(base)
    return read_table(spark, tables_dir, CROSSWALKS[entity.base]).select(entity.key, entity.id_column)


def mesh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESH)


def baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BASELINE)


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RUN_REQUESTS)


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows with the time at which each was loaded."""
    return read_table(spark, tables_dir, ARRIVALS)
