"""Evening out how a name is written."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def single_spaced(name: Column) -> Column:
    """Each run of Unicode white space as one space, with none at the ends."""
    return F.trim(F.regexp_replace(name, r"(?U)\s+", " "))


def composed(name: Column) -> Column:
    """The canonical composition (NFC) of a name."""

    @F.arrow_udf(StringType())
    def nfc(names: pa.Array) -> pa.Array:
        # Arrow's own function leaves names decomposed when asked for NFC.
        return pa.array([None if n is None else normalize("NFC", n) for n in names.to_pylist()], pa.string())

    return nfc(name)


def name_words(name: Column) -> Column:
    """The distinct runs of letters and numbers of a name, sorted; case and normal form don't matter."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(composed(F.lower(name)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))
