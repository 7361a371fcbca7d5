"""Landing published snapshot files continuously, exactly once.

The landing folder is read as a file stream with the table's declared schema
(never inferred).  The file sink writes Parquet partitioned by ``data`` and
keeps a commit log next to the data, and the checkpoint records which input
files each micro-batch took, so a stopped and restarted query neither loses
nor repeats rows.  Readers of the target see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

MESH_SCHEMA = StructType(
    [StructField("data", IntegerType())]
    + [
        StructField(c, StringType())
        for c in (
            "cnpj_raiz", "cnpj9", "cnpj_basico", "cnpj_ordem", "cnpj_dv", "cnpj",
            "razao_social", "id_chave_cliente", "id_cliente", "status_cnpj",
        )
    ]
    + [StructField("ts_carga", TimestampType())]
)


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType = MESH_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of rows, files taken in arrival order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start landing files into ``target_dir`` partitioned by ``data``.

    ``available_now`` processes what has landed and stops (a scheduled
    run); otherwise the query keeps running and picks up new files.
    """
    rows = landing_stream(spark, landing_dir, files_per_batch=files_per_batch)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("data")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target_dir)


def read_landed(spark: SparkSession, target_dir: str) -> DataFrame:
    """The landed table, committed files only, columns in table order."""
    return spark.read.parquet(target_dir).select(*[f.name for f in MESH_SCHEMA.fields])
