"""Order MinHash: fingerprints that follow the edit distance between texts.

Every run of 16 characters is numbered by its occurrence in the text. A
signature takes the two numbered runs that come first in a random order, puts
them back in text order and hashes the pair. Two texts share a signature when
they share both runs in the same order, so moving passages around lowers the
likeness, which plain MinHash does not see. The random orders of the signatures
are rotations of one hash order, which needs a single sort per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType

from snapdelta.llm.words import mix

SIGNATURES = 128
RUN = 16
_STEP = 0xD6E8FEB86659FD93
_PAIR = np.uint64(0xA0761D6478BD642F)
_STARTS = (np.arange(SIGNATURES, dtype=np.uint64) << np.uint64(57)).astype(np.uint64)


def signatures(text: str | None) -> np.ndarray:
    """The 16-bit signatures of one text; a NULL or empty text has only zeros,
    and a text shorter than a run is one run."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(codes):
        return np.zeros(SIGNATURES, dtype=">u2")
    runs, width = codes.astype(np.uint64) + np.uint64(1), 1
    if len(codes) < RUN:
        runs = np.pad(runs, (0, RUN - len(runs)))
    while width < RUN:
        runs = runs[:-width] * np.uint64(pow(_STEP, width, 2**64)) + runs[width:]
        width *= 2
    runs = mix(runs)
    n = len(runs)
    low, place = np.uint64(n.bit_length()), np.arange(n, dtype=np.uint64)
    mask = (np.uint64(1) << low) - np.uint64(1)
    ordered = np.sort((runs & ~mask) | place)
    first = np.flatnonzero(np.concatenate([[True], (ordered[1:] >> low) != (ordered[:-1] >> low)]))
    if len(first) < n:
        nth = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
        repeated = np.flatnonzero(nth)
        runs[(ordered[repeated] & mask).astype(np.int64)] += nth[repeated].astype(np.uint64) * _PAIR
    runs = mix(runs)
    ordered = np.sort((runs & ~mask) | place)
    at = np.searchsorted(ordered, _STARTS)
    a, b = ((ordered[(at + i) % n] & mask).astype(np.int64) for i in (0, 1))
    pair = mix(runs[np.minimum(a, b)] * _PAIR + runs[np.maximum(a, b)])
    return (pair >> np.uint64(48)).astype(">u2")


@arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text: its signatures, two bytes each. Equal texts have equal fingerprints."""
    return pa.array([signatures(t.as_py()).tobytes() for t in texts], pa.binary())


@arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal signatures of two fingerprints, 0 to 1; NULL if either is NULL."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        both = x is not None and y is not None
        out.append(float(np.mean(np.frombuffer(x, ">u2") == np.frombuffer(y, ">u2"))) if both else None)
    return pa.array(out, pa.float64())
