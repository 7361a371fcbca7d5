"""Reading the text tables and storing intermediate tables on the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapdelta.session import fresh_dir
from snapdelta.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs a few tasks and not the steps before."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, schema: str, convert: Callable[[pa.RecordBatch], Iterator[list] | list]
) -> DataFrame:
    """Apply ``convert`` to each Arrow batch of ``df``; it yields lists of
    columns in the order of ``schema``."""
    names = [part.strip().split(" ")[0] for part in _split_schema(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in convert(batch):
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(run, schema)


def _split_schema(schema: str) -> list[str]:
    """Top-level fields of a DDL schema (commas inside <> do not split)."""
    parts, depth, current = [], 0, ""
    for c in schema:
        depth += (c == "<") - (c == ">")
        if c == "," and not depth:
            parts.append(current)
            current = ""
        else:
            current += c
    return [*parts, current]
