"""Turns a folder of document tables into token files for training.

Each stage takes the documents that the one before kept and returns the
documents to go on with; the last returns where each of them lies in the token
files. ``run`` stores the documents between stages, so a stage that fails can
be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm import jobs, tables
from snapdelta.llm.contamination import find_benchmark_passages
from snapdelta.llm.mixing import mix_documents
from snapdelta.llm.quality import grade_documents, train_grades
from snapdelta.llm.similar import group_similar


def _packed(docs: DataFrame, column: str) -> DataFrame:
    """One column of ``docs`` beside the whole row, so that no other column's name can clash."""
    return docs.select(column, F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely to be rated as toxic or poor."""
    model = train_grades(tables.documents(spark, sf_dir), jobs.document_grades(tables.labels(spark, sf_dir)))
    return grade_documents(_packed(docs, "text"), model).where("keep").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    others = group_similar(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = find_benchmark_passages(docs, tables.benchmark(spark, sf_dir))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def weigh_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of smaller languages. Targets only add weight, so every document stays."""
    mix = mix_documents(docs, jobs.domain_labels(docs, tables.labels(spark, sf_dir)))
    repeated = mix.where("copies > 1").select("doc_id", "copies")
    copies = F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))
    return _packed(docs, "doc_id").join(repeated, "doc_id", "left").select("row", copies).select("row.*")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    return jobs.token_places(docs)


STAGES = [
    ("quality", keep_good),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_contaminated),
    ("mixing", weigh_languages),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name)
    return docs
