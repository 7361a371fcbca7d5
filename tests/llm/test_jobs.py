"""What the text jobs return, digests included, against plain versions on the small tables."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import pytest

from snapdelta.llm import jobs
from tests.helpers import data_dir
from tests.llm.test_private import plain_spans

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLDER = data_dir("sf0.001")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(table, columns, folder=FOLDER):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet') ORDER BY ALL").fetchall()


@pytest.fixture(scope="module")
def texts():
    return {i: text or "" for i, text in rows("documents", "doc_id, text")}


def found(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_private_data(spark, texts):
    result = found(jobs.private_data(spark, FOLDER))
    assert result.keys() == texts.keys()
    for i, text in texts.items():
        spans = plain_spans(text)
        kinds = Counter(kind for kind, _, _ in spans)
        *counts, base, every = result[i]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert (counts, base) == ([kinds[k] for k in jobs.BASE_KINDS], sha(listed)) and every.startswith(listed)


def test_filter_audit(spark):
    langs = {i: lang or "" for i, lang in rows("documents", "doc_id, lang")}
    ratings = {i: (q == 1, t == 1) for i, q, t in rows("labels", "doc_id, quality, toxic")}
    fails, first = defaultdict(list), {}
    for i, text in rows("documents", "doc_id, text"):
        text = text or ""
        words = SPACED.findall(text)
        checks = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  bool(re.search("[#$%&*|]", text)), first.setdefault(text, i) < i)
        fails[langs[i]].append(({f for f, failed in zip("ABCDE", checks) if failed}, *ratings.get(i, (False, False))))
    expected = {}
    for part, docs in fails.items():
        shares = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shares[f] += len(gone)
                redundant, alone = sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs)
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, alone, sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(shares[order[step - 1]])
    result = {tuple(r)[:3]: list(r)[3:] for r in jobs.filter_audit(spark, FOLDER).collect()}
    assert result == expected


def test_repeated_passages(spark, texts):
    seen, expected = {}, {}
    for i, text in sorted(texts.items()):
        words, gone = SPACED.findall(text), set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert found(jobs.repeated_passages(spark, FOLDER)) == expected


def test_benchmark_contamination(spark, texts):
    def words_of(text):
        return ALNUM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item, text in rows("benchmark", "item_id, text"):
        words = words_of(text)
        for k in range(max(len(words) - 12, min(len(words), 1))):
            windows[tuple(words[k : k + 13])].add(str(item))
    lengths, expected = {len(w) for w in windows}, {}
    for i, text in texts.items():
        words, hit, items = words_of(text), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if (window := tuple(words[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    items |= windows[window]
        expected[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words))
    assert any(row[-1] for row in expected.values())
    assert found(jobs.benchmark_contamination(spark, FOLDER)) == expected
