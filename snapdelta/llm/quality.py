"""Quality classifier: cumulative-link regression on graded ratings.

Grades are ordered, from 0 up. One weight per hashed text feature gives a text
its score, and an ascending threshold between each two neighbouring grades
turns the score into the probability of reaching the higher grade. From these
follow the expected grade and the probability of the top grade.

Features are taken from words: the word itself, its first four bytes, its last
two bytes, and whether it repeats the word before. The square root of the
number of words evens out long and short texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.tables import map_batches
from snapdelta.llm.words import SPACED_FOLDED, Words, mix, scan_words, text_slices

FEATURES = 1 << 18
#: Rated rows used for training, about; more are left out by a hash of their id.
TRAINING_ROWS = 8192
#: Each grade keeps about so many rows at least, or all if it has fewer.
GRADE_ROWS = 256
STEPS = 150
LEARNING_RATE = 0.1
DECAY = 1e-4
#: A document is kept when it reaches the top grade with at least this probability.
KEEP = 0.6


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Four hashed features per word, one row each."""
    data = np.concatenate([words.data, np.zeros(4, dtype=np.uint8)])
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    length, head = words.end - words.start, np.zeros(len(words.keys), dtype=np.uint64)
    for i in range(4):
        head = head << np.uint64(8) | np.where(length > i, data[words.start + i], 0).astype(np.uint64)
    last = words.end - 1
    tail = data[last] << np.uint64(8) | data[np.maximum(last - 1, words.start)]
    again = np.zeros(len(words.keys), dtype=np.uint64)
    again[1:] = words.keys[1:] == words.keys[:-1]
    kinds = [words.keys, mix(head + np.uint64(1 << 40)), mix(tail + np.uint64(2 << 40)), mix(again + np.uint64(3 << 40))]
    return (np.stack(kinds) & np.uint64(FEATURES - 1)).astype(np.int32)


def _rated_features(batch: pa.RecordBatch):
    """Distinct features and their strength for each rated text."""
    for a, b, data, bounds in text_slices(batch.column(0)):
        words = scan_words(data, bounds, SPACED_FOLDED)
        features, ids, strength = _features(words), [], []
        for low, high in zip(words.first[:-1], words.first[1:]):
            found, count = np.unique(features[:, low:high], return_counts=True)
            ids.append(found)
            strength.append((count / np.sqrt(max(high - low, 1))).astype(np.float32))
        yield [batch.column(1).slice(a, b - a), pa.array(ids, pa.list_(pa.int32())), pa.array(strength, pa.list_(pa.float32()))]


def _fit(grade: np.ndarray, first: np.ndarray, ids: np.ndarray, strength: np.ndarray, top: int) -> GradeModel:
    """Full-batch Adam on the log-likelihood. The gaps between thresholds stay positive."""
    rows = np.repeat(np.arange(len(grade)), np.diff(first))
    share = np.array([np.mean(grade >= k) for k in range(1, top + 1)]).clip(0.01, 0.99)
    start = np.maximum.accumulate(-np.log(share / (1 - share)) + 1e-3 * np.arange(top))
    values = np.concatenate([np.zeros(FEATURES), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, gaps = values[:FEATURES], np.exp(values[FEATURES + 1 :])
        thresholds = values[FEATURES] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[ids] * strength, minlength=len(grade))
        reach = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -30, 30)))
        reach = np.hstack([np.ones((len(grade), 1)), reach, np.zeros((len(grade), 1))])
        at = np.arange(len(grade))
        here, above = reach[at, grade], reach[at, grade + 1]
        likely = np.maximum(here - above, 1e-9)
        slope_here, slope_above = here * (1 - here) / likely, above * (1 - above) / likely
        by_score = slope_here - slope_above
        slope = np.bincount(ids, by_score[rows] * strength, minlength=FEATURES) / len(grade) - DECAY * weights
        by_threshold = np.array([(slope_above[grade == k - 1].sum() - slope_here[grade == k].sum()) / len(grade) for k in range(1, top + 1)])
        after = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([slope, after[:1], after[1:] * gaps])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        values = values + LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(values[FEATURES + 1 :])
    return GradeModel(values[:FEATURES].astype(np.float32), values[FEATURES] + np.concatenate([[0], np.cumsum(gaps)]))


def train_grades(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Fit the model to ``ratings``: an id and an integer grade from 0 up per row.

    About ``TRAINING_ROWS`` ratings are used, and more only where rare grades need
    them, so every grade is learned. Ratings without an id or a grade,
    or of no document, are left out. Without ratings the model has no thresholds
    and every document has the top grade, 0.
    """
    rated = ratings.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).where("id IS NOT NULL AND grade >= 0")
    sizes = {r[0]: r[1] for r in rated.groupBy("grade").count().collect()}
    if not sizes:
        return GradeModel(np.zeros(FEATURES, dtype=np.float32), np.empty(0))
    wanted = {g: max(GRADE_ROWS / n, TRAINING_ROWS / sum(sizes.values())) for g, n in sizes.items()}
    share = F.create_map(*[F.lit(x) for g, part in wanted.items() for x in (g, min(part, 1.0))])
    rated = rated.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share[F.col("grade")] * (1 << 30))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(rated), "id")
    table = map_batches(texts.select("text", "grade"), "grade int, ids array<int>, strength array<float>", _rated_features).toArrow()
    grade = table.column("grade").to_numpy().astype(np.int64)
    if not len(grade) or not grade.max():
        return GradeModel(np.zeros(FEATURES, dtype=np.float32), np.empty(0))
    lists = table.column("ids").combine_chunks(), table.column("strength").combine_chunks()
    first = np.concatenate([[0], np.cumsum(lists[0].value_lengths().to_numpy())])
    return _fit(grade, first, lists[0].flatten().to_numpy(), lists[1].flatten().to_numpy(), int(grade.max()))


def grade_documents(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """Return the rows of ``docs`` with three more columns: ``expected_grade``,
    ``p_top`` (probability of the top grade) and ``keep``.

    A NULL or empty text has no features: its grades are as likely as a neutral
    text's. Columns that already have one of these names are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def reach(texts: pa.Array) -> pa.Array:
        weights, thresholds = shipped.value
        out = [np.empty((0, len(thresholds)))]
        for _, _, data, bounds in text_slices(texts):
            words = scan_words(data, bounds, SPACED_FOLDED)
            total = np.concatenate([[0], np.cumsum(weights[_features(words)].sum(axis=0, dtype=np.float64))])
            score = np.diff(total[words.first]) / np.sqrt(np.maximum(np.diff(words.first), 1))
            out.append(1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -30, 30))))
        return pa.array(list(np.concatenate(out)), pa.list_(pa.float64()))

    top = len(model.thresholds)
    graded = docs.withColumn("p_top", reach(F.col(text_col)))
    expected = F.aggregate("p_top", F.lit(0.0), lambda total, p: total + p)
    last = F.element_at("p_top", -1) if top else F.lit(1.0)
    return graded.withColumns({"expected_grade": expected, "keep": last >= KEEP, "p_top": last})
