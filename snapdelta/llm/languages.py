"""Language identification by compression.

For each language, labelled text becomes a raw-content dictionary for
zstandard. A text is compressed with every dictionary, and the language whose
dictionary leaves the fewest bytes wins. Where the two best are close, the
answer is marked as unreliable.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.tables import map_batches

#: Labelled text kept per language.
DICTIONARY_BYTES = 1 << 17
#: Labelled texts are cut into pieces of so many characters, from which the dictionaries are chosen.
PIECE_CHARS = 2000
LEVEL = 3
#: Bytes of difference that make one language e times as likely as another.
BYTES_PER_STEP = 4.0
#: Below this score an answer is unreliable.
RELIABLE = 0.6
UNKNOWN = "und"


def language_dictionaries(labelled: DataFrame, text: Column, lang: Column) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled``, of at most ``DICTIONARY_BYTES``.

    The sample is made of pieces from anywhere in the texts. It is chosen by a hash
    of each piece, so it doesn't depend on how rows are stored. Equal pieces count
    once. Rows without text or language are left out."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    rows = labelled.where(lang.isNotNull()).select(F.explode(pieces).alias("text"), lang.alias("lang"))
    # Copies don't count, or a piece repeated often would leave little room for the others.
    different = rows.select("lang", F.xxhash64("text").alias("key"), F.octet_length("text").alias("size")).distinct()
    sizes = {r[0]: r[1] for r in different.groupBy("lang").agg(F.sum("size")).collect()}
    if not sizes:
        return {}
    # Twice the wanted share, so that the hash rarely leaves a language short.
    share = F.create_map(*[F.lit(x) for lang_, size in sizes.items() for x in (lang_, min(1.0, 2 * DICTIONARY_BYTES / size))])
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    chosen = rows.where(order < share[F.col("lang")] * (1 << 30)).distinct()
    texts: dict[str, list[str]] = {name: [] for name in sorted(sizes, key=lambda name: (-sizes[name], name))}
    for text_, name in chosen.orderBy(order, "text").toLocalIterator():
        texts[name].append(text_)
    return {name: "\n".join(found).encode()[:DICTIONARY_BYTES] for name, found in texts.items()}


def _compressors(dictionaries: dict[str, bytes]) -> list:
    import zstandard

    out = []
    for content in dictionaries.values():
        shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False))
    return out


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return per row of ``docs``: its id, ``lang_pred``, ``score`` (0 to 1) and ``reliable``.

    A NULL text, a text without any letter, and every text if there are no
    dictionaries, is ``und`` with score 0. Ties go to the language with more
    different labelled text. Other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(dictionaries)
    names = list(dictionaries)

    def convert(batch: pa.RecordBatch):
        compressors = _compressors(shipped.value)
        found, scores = [], []
        for value in batch.column(1):
            text = value.as_py()
            if not names or text is None or not any(map(str.isalpha, text)):
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            data = text.encode()
            sizes = [len(c.compress(data)) for c in compressors]
            best = min(sizes)
            found.append(names[sizes.index(best)])
            scores.append(1 / sum(math.exp((best - size) / BYTES_PER_STEP) for size in sizes))
        yield [batch.column(0), pa.array(found), pa.array(scores)]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = map_batches(rows, f"id {kind}, lang_pred string, score double", convert)
    return out.select(F.col("id").alias(id_col), "lang_pred", "score", (F.col("score") >= RELIABLE).alias("reliable"))
