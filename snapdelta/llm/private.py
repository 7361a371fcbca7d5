"""Finding and masking personal data in texts.

Regular expressions propose spans. Those that carry a checksum or a range must
pass it: Luhn for card numbers, modulo 97 for bank accounts, 0 to 255 for the
parts of an address. Words close by then raise or lower the score. Email and IP
addresses, cards and international phone numbers are found in any surroundings;
kinds that look like ordinary numbers need the words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.llm.tables import map_batches

#: Characters before a span that are searched for words that speak for or against it.
CONTEXT_CHARS = 48
#: What such words add to or take from a score.
CONTEXT_WEIGHT = 0.3
#: Lowest score of a span that is returned.
LEAST_SCORE = 0.5

#: Length of a bank account number (IBAN) by country.
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18
    FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21
    LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SD18 SE24 SI19 SK24
    SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
""".split()}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
Span = tuple[int, int]


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def luhn(text: str) -> bool:
    """Whether the digits of ``text`` end in the right Luhn check digit."""
    digits = _digits(text)[::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def mod97(text: str) -> bool:
    """Whether an account number without spaces has the right check digits."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _parts_in_range(address: str) -> bool:
    parts = [part.lstrip("0") for part in address.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _emails(text: str) -> Iterator[Span]:
    """An address is looked for at each ``@``, so long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def _matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[Span]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if valid(m[0]))


_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,28}")


def _accounts(text: str) -> Iterator[Span]:
    """Account numbers, with or without spaces; words after the number are cut off by its country's length."""
    for found in _IBAN.finditer(text):
        places = [i for i in range(*found.span()) if text[i] != " "][: IBAN_LENGTHS.get(found[0][:2], 0)]
        if places and len(places) == IBAN_LENGTHS[found[0][:2]] and mod97("".join(text[i] for i in places)):
            if not text[places[-1] + 1 : places[-1] + 2].isalnum():
                yield places[0], places[-1] + 1


class Kind(NamedTuple):
    """A kind of personal data: how to find it, its score without context, and the
    words before it that raise or lower the score. A ``certain`` kind is returned at any score."""

    name: str
    find: Callable[[str], Iterator[Span]]
    score: float
    certain: bool
    words_for: str
    words_against: str = "$^"


KINDS = (
    Kind("email", _emails, 0.9, True, r"mail|contact|correo|courriel|escri|schreib"),
    # No digit stands before a run that is tried, so a long number is read only once.
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _parts_in_range),
         0.6, True, r"\bip\b|address|host|server|client", r"version|release|section|§"),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9])++", lambda s: 13 <= len(_digits(s)) <= 19 and luhn(s)),
         0.7, True, r"card|visa|mastercard|amex|credit|tarjeta|carte|karte", r"\bid\b|order|invoice|isbn|serial"),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15), 0.7, True, r"phone|tel|call|fax|mobil|whatsapp|móvil"),
    Kind("iban", _accounts, 0.8, False, r"iban|account|bank|konto|compte|cuenta"),
    Kind("local_phone", _matches(r"(?<![0-9+().-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,5}[ .-][0-9]{3,4}(?![0-9.-])", lambda s: 9 <= len(_digits(s)) <= 11),
         0.3, False, r"phone|\btel|\bcall\b|\bfax\b|mobil|whatsapp|móvil"),
)


def private_spans(text: str, kinds: tuple[Kind, ...] = KINDS) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score) of one text in code points, by kind, then start.

    A span of a kind that is not certain is left out where it overlaps an earlier one."""
    out: list[tuple[str, int, int, float]] = []
    taken = bytearray(len(text))
    for kind in kinds:
        for start, end in kind.find(text):
            near = text[max(0, start - CONTEXT_CHARS) : start].lower()
            score = kind.score + CONTEXT_WEIGHT * (bool(re.search(kind.words_for, near)) - bool(re.search(kind.words_against, near)))
            if kind.certain or (score >= LEAST_SCORE and 1 not in taken[start:end]):
                out.append((kind.name, start, end, round(min(max(score, 0.0), 1.0), 2)))
                taken[start:end] = b"\1" * (end - start)
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return per row of ``docs``: its id, its text and ``spans`` of personal data
    (kind, start, end, score) in code points, the end exclusive, by kind, then start.

    A NULL or empty text has no spans. Rows sharing an id stay separate. Other
    columns are ignored.
    """
    def convert(batch: pa.RecordBatch):
        found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in private_spans(t.as_py() or "")] for t in batch.column(1)]
        yield [batch.column(0), batch.column(1), pa.array(found, _SPANS)]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = map_batches(rows, f"id {kind}, text string, spans array<struct<kind:string,start:int,end:int,score:double>>", convert)
    return found.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "spans")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets. Where spans overlap, the first one stands for all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        after = F.struct(F.concat(state["done"], between, F.lit("<"), span["kind"], F.lit(">")).alias("done"), span["end"].alias("at"))
        inside = F.struct(state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= state["at"], after).otherwise(inside)

    return F.aggregate(ordered, start, replace, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))


def spans_of(spans: Column, *kinds: str) -> Column:
    """The spans of some kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
