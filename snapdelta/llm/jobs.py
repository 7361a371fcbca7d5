"""Text jobs as functions of ``(spark, tables_folder)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.llm import tables
from snapdelta.llm.contamination import find_benchmark_passages
from snapdelta.llm.filters import audit_filters, measure_texts
from snapdelta.llm.languages import identify_language, language_dictionaries
from snapdelta.llm.lines import drop_repeated_lines
from snapdelta.llm.mixing import mix_documents
from snapdelta.llm.private import find_private_data, span_list, spans_of
from snapdelta.llm.quality import grade_documents, train_grades
from snapdelta.llm.repeats import drop_repeated_passages
from snapdelta.llm.similar import group_similar
from snapdelta.llm.tokens import read_tokens, write_tokens
from snapdelta.session import fresh_dir


def document_grades(labels: DataFrame) -> DataFrame:
    """Ratings as grades: 0 toxic, 1 poor, 2 good. Rows lacking a rating they need have none."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    docs = tables.documents(spark, tables_dir).select("doc_id", "text")
    model = train_grades(docs, document_grades(tables.labels(spark, tables_dir)))
    return grade_documents(docs, model).drop("text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter of them is held out of training."""
    docs = tables.documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    dictionaries = language_dictionaries(docs.where(~held_out), F.col("text"), F.col("lang"))
    found = identify_language(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of similar documents."""
    return group_similar(tables.documents(spark, tables_dir))


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Domains to learn from: the known language of documents rated as good."""
    good = labels.where("quality = 1 AND toxic = 0").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def domain_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take every document so that smaller languages gain weight."""
    docs = tables.documents(spark, tables_dir)
    return mix_documents(docs, domain_labels(docs, tables.labels(spark, tables_dir)))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines removed from every document as repeats, with a digest of the text kept."""
    cut = drop_repeated_lines(tables.documents(spark, tables_dir))
    return cut.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


#: Id appended to every document in token files.
END_ID = 2


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level tokenizer's definition; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def token_places(docs: DataFrame) -> DataFrame:
    """Write documents as token files and read each one's place and digest back."""
    path = fresh_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_definition(), END_ID)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files."""
    return token_places(tables.documents(spark, tables_dir))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text every document holds, with a digest of the items found."""
    found = find_benchmark_passages(tables.documents(spark, tables_dir), tables.benchmark(spark, tables_dir))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), "contaminated",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document as repeats, with a digest of the text kept."""
    cut = drop_repeated_passages(tables.documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    docs = tables.documents(spark, tables_dir).select("doc_id", "text", "lang")
    failures = {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_chars"),
        "D": F.col("n_signs") > 0,
        "E": F.col("copied"),
    }
    rated = tables.labels(spark, tables_dir).groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    measured = measure_texts(docs, keep=["lang"]).join(rated, "doc_id", "left")
    return audit_filters(measured, failures, F.col("lang"), {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})


#: Kinds of personal data that are found by their form alone.
BASE_KINDS = ("email", "ip", "card", "phone")


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = find_private_data(tables.documents(spark, tables_dir))
    counts = [F.size(spans_of(F.col("spans"), kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    base, every = span_list(spans_of(F.col("spans"), *BASE_KINDS)), span_list(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), every.alias("spans"))
