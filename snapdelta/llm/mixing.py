"""Mixing documents to target weights with soft domain membership.

A word classifier, trained on labelled rows, gives each document a probability
for every domain. A document then counts towards each domain with that share of
its tokens. Projected gradient descent finds how often to take each document,
never less than zero, so that the expected tokens per domain meet the targets.

Each step sums the tokens per domain over all documents and moves only that
short list to the driver. Everything else is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.tables import stored

#: Labelled rows of each domain used for training, about; more are left out by a hash of their id.
TRAINING_ROWS = 10_000
#: Words the classifier knows: those with the largest share in any domain, and
#: more of them if there are many domains, so that each has its own.
VOCABULARY = 4_000
DOMAIN_WORDS = 1_000
#: Steps end when every domain is this close to its target, or when a step closes less than this share of the gap.
TOLERANCE = 0.001
#: Rates are stored after so many steps, since each step adds to their expression.
STORED_STEPS = 16


def _words(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), " ")


def train_domains(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], DataFrame]:
    """Return the domains and a table of word weights, one column per domain.

    ``labelled`` has an id and a ``domain`` per row; rows lacking either, or
    without a document, are left out. Every other domain is learned, however few
    rows it has. Texts are read from ``docs``. A word's weight is the logarithm of
    its share in the domain, less the mean over domains, so unknown words count as
    zero. Half a word of the largest domain is added to each share: a word that two
    domains lack then speaks for neither, whatever their sizes.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col("domain").cast("string").alias("domain")).dropna()
    rows = rows.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi").distinct()
    sizes = rows.groupBy("domain").agg(F.count(F.lit(1)).alias("size"))
    order = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    rows = rows.join(F.broadcast(sizes), "domain").where(order * F.col("size") < F.lit(TRAINING_ROWS << 30)).select("id", "domain")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(rows), "id")
    counts = stored(texts.select("domain", F.explode(_words(F.col("text"))).alias("word")).groupBy("word", "domain").agg(F.count(F.lit(1)).alias("n")), "domain-words")
    totals = {r[0]: r[1] for r in counts.groupBy("domain").agg(F.sum("n")).collect()}
    domains = sorted(totals)
    if not domains:
        return domains, counts.select("word")
    least = 0.5 / max(totals.values())
    each = [F.log(F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("n"))), F.lit(0)) / totals[d] + least) for d in domains]
    table = counts.groupBy("word").agg(*[e.alias(f"w{i}") for i, e in enumerate(each)])
    largest = F.array_max(F.array(*[F.col(f"w{i}") for i in range(len(domains))]))
    table = table.orderBy(F.desc(largest), "word").limit(max(VOCABULARY, DOMAIN_WORDS * len(domains)))
    mean = sum((F.col(f"w{i}") for i in range(len(domains))), F.lit(0.0)) / len(domains)
    return domains, stored(table.select("word", *[(F.col(f"w{i}") - mean).alias(f"w{i}") for i in range(len(domains))]), "domain-weights")


def predict_domains(docs: DataFrame, domains: list[str], weights: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id``, ``tokens`` (words between single spaces) and one
    probability per domain, ``p0``, ``p1`` and so on.

    Evidence grows with the square root of the words, since words of one text
    are not independent. A text without known words belongs to all domains alike.
    Rows sharing an id are one document.
    """
    words = docs.select(F.col(id_col).alias("id"), F.explode(_words(F.col(text_col))).alias("word"))
    scores = [F.coalesce(F.sum(f"w{i}"), F.lit(0.0)) / F.sqrt(F.count(F.lit(1))) for i in range(len(domains))]
    # The weights are one row per known word, a few thousand.
    found = words.join(F.broadcast(weights), "word", "left").groupBy("id").agg(
        F.count(F.lit(1)).alias("tokens"), *[s.alias(f"s{i}") for i, s in enumerate(scores)]
    )
    top = F.greatest(*[F.col(f"s{i}") for i in range(len(domains))]) if len(domains) > 1 else F.lit(0.0)
    powers = [F.exp(F.col(f"s{i}") - top) for i in range(len(domains))]
    total = sum(powers[1:], powers[0])
    return found.select("id", "tokens", *[(p / total).alias(f"p{i}") for i, p in enumerate(powers)])


def tempered_targets(natural: list[float], power: float = 0.7) -> list[float]:
    """Token targets proportional to a power of the natural totals, scaled so that no domain shrinks."""
    weights = [n**power for n in natural]
    scale = max((n / w for n, w in zip(natural, weights) if w), default=0.0)
    return [w * scale for w in weights]


def fit_rates(members: DataFrame, domains: list[str], targets: Callable[[list[float]], list[float]]) -> tuple[DataFrame, list[float]]:
    """Add ``rate`` to the documents of ``predict_domains``: how often to take each.
    Also return the share of each domain's target that the rates reach.

    ``targets`` turns the natural tokens per domain into the wanted ones. All
    rates start at one. A step moves each rate along the gradient of the squared
    gaps and cuts it off at zero. The gradient is scaled by how much the domains
    overlap in the documents that still count, so documents that share domains
    don't slow it down. Where cutting off spoils that step, the plain gradient is
    taken; divided by the natural totals, it never overshoots. A target that no
    rates can meet is approached as closely as they allow.
    """
    n = range(len(domains))
    tokens, shares = F.col("tokens"), [F.col(f"p{i}") for i in n]

    def sums(columns: list[Column]) -> np.ndarray:
        return np.array([x or 0.0 for x in members.agg(*[F.sum(c) for c in columns]).first()])

    def gap(now: np.ndarray) -> float:
        return float(np.max(np.abs(now - wanted) / np.maximum(wanted, 1.0)))

    rate, steps = F.lit(1.0), 0
    natural = now = sums([tokens * p for p in shares])
    wanted = np.array(targets(natural.tolist()), dtype=float)
    while gap(now) > TOLERANCE:
        pairs = [(i, j) for i in n for j in n if i <= j]
        counts = F.when(rate > 0, tokens).otherwise(0)
        overlap = np.zeros((len(domains), len(domains)))
        for (i, j), total in zip(pairs, sums([counts * shares[i] * shares[j] for i, j in pairs])):
            overlap[i, j] = overlap[j, i] = total
        missing = wanted - now
        moves = [np.linalg.pinv(overlap) @ missing, missing / np.maximum(natural, 1.0)]
        rates = [F.greatest(F.lit(0.0), rate + sum((F.lit(float(m)) * p for m, p in zip(move, shares)), F.lit(0.0))) for move in moves]
        totals = sums([tokens * p * r for r in rates for p in shares]).reshape(2, -1)
        left = [float(np.sum((t - wanted) ** 2)) for t in totals]
        best = int(left[1] < left[0])
        if left[best] > (1 - TOLERANCE) * float(np.sum(missing**2)):
            break
        rate, now, steps = rates[best], totals[best], steps + 1
        if steps % STORED_STEPS == 0:
            members = stored(members.withColumn("rate", rate), "rates")
            rate = F.col("rate")
    return members.withColumn("rate", rate), (now / np.maximum(wanted, 1.0)).tolist()


def mix_documents(
    docs: DataFrame, labelled: DataFrame, targets: Callable[[list[float]], list[float]] = tempered_targets,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Return per document: its id, ``tokens``, ``domain`` (the likeliest),
    ``p_domain``, ``rate``, ``copies`` and ``reached``, the share of its domain's
    target that all rates together reach (1 unless no rates can meet it).

    ``copies`` rounds the rate up or down by a hash of the id, so that copies
    add up to the rates. Without labelled rows every document is taken once.
    Rows without an id are one document.
    """
    domains, weights = train_domains(docs, labelled, id_col, text_col)
    if not domains:
        words = F.size(_words(F.col(text_col))).cast("bigint")
        return docs.groupBy(id_col).agg(F.sum(words).alias("tokens")).withColumns(
            {"domain": F.lit(None).cast("string"), "p_domain": F.lit(None).cast("double"), "rate": F.lit(1.0), "copies": F.lit(1), "reached": F.lit(None).cast("double")}
        )
    members = stored(predict_domains(docs, domains, weights, id_col, text_col), "domain-members")
    fitted, reached = fit_rates(members, domains, targets)
    each = enumerate(zip(domains, reached))
    best = F.array_max(F.array(*[F.struct(F.col(f"p{i}").alias("p"), F.lit(d).alias("domain"), F.lit(r).alias("reached")) for i, (d, r) in each]))
    part = F.pmod(F.xxhash64(F.lit("copies"), "id"), F.lit(1 << 20)) / (1 << 20)
    return fitted.select(
        F.col("id").alias(id_col), "tokens", best["domain"].alias("domain"), best["p"].alias("p_domain"),
        "rate", F.floor(F.col("rate") + part).cast("int").alias("copies"), best["reached"].alias("reached"),
    )
