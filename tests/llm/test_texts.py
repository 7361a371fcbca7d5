"""Text operators against brute-force versions, on small made-up documents with
NULLs, empty and long texts, copies and clashing column names."""

import random
import re
import zlib
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapdelta.llm import jobs, similar, tokens
from snapdelta.llm.components import connected_components
from snapdelta.llm.contamination import find_benchmark_passages
from snapdelta.llm.fingerprints import fingerprint, likeness, signatures
from snapdelta.llm.languages import identify_language, language_dictionaries
from snapdelta.llm.lines import drop_repeated_lines
from snapdelta.llm.quality import grade_documents, train_grades
from snapdelta.llm.repeats import drop_repeated_passages
from snapdelta.llm.similar import _candidate_links, _candidates, _describe, group_similar, small_boundary
from snapdelta.session import fresh_dir, shared_dir

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
NO_COMMON = SimpleNamespace(value=(np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)))
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéü1", k=rng.randint(1, 7))) for _ in range(400)]

    def say(n):
        return [rng.choice(words) for _ in range(n)]

    base, shared, out = say(180), say(70), [None, "", " \t\n", "one", "One", "a b c d", "A  b\nc\td", "!!! ???"]
    out += [" ".join(base)] * 3 + [" ".join(base).upper()]
    for _ in range(60):  # near copies, some too far from each other to link
        copy = list(base)
        for _ in range(rng.randint(1, 8)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out.append(" ".join(copy))
    for n in range(1, 16):  # small sets that differ by a word at the end
        short = say(n + 4)
        out += [" ".join(short), " ".join(short + say(1)), " ".join(short[:-1])]
    out += [" ".join(say(90) + shared + say(rng.randint(0, 90))) for _ in range(6)]
    out += ["\n".join([*map(" ".join, (say(4) for _ in range(9)))]), " ".join(shared[:20] * 12), " ".join(say(30000))]
    return list(enumerate(out))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with further columns named like those the operators use inside."""
    rows = spark.createDataFrame(TEXTS, "doc_id bigint, text string").repartition(5)
    return rows.withColumns({"id": F.lit("x"), "key": F.lit(1), "keys": F.lit(None).cast("int"), "n": F.lit(2)})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    found = {r[0]: tuple(r)[1:] for r in df.collect()}
    assert set(found) == {i for i, _ in TEXTS}
    return found


@pytest.mark.parametrize("block_sets, block_shingles", [(similar.BLOCK_SETS, similar.BLOCK_SHINGLES), (similar.BLOCK_SETS, 3000), (3, similar.BLOCK_SHINGLES)])
def test_similar_groups_match_all_pairs(docs, empty, monkeypatch, block_sets, block_shingles):
    monkeypatch.setattr(similar, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", block_shingles)
    sets = {}
    for i, text in TEXTS:
        words = SPACED.findall(fold(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert by_id(group_similar(docs)) == {i: (len(s), group[i]) for i, s in sets.items()}
    assert group_similar(empty).count() == 0


def test_chain_of_similar_texts_is_one_group_in_blocks_of_any_size(spark, monkeypatch):
    words = [f"w{i}" for i in range(900)]
    texts = [" ".join(words[10 * k : 10 * k + 150]) for k in range(70)]  # only close neighbours are similar
    docs = spark.createDataFrame(list(enumerate(texts)) + [(100 + k, t + f" end{k}") for k, t in enumerate(texts[:1] * 30)], "doc_id bigint, text string")
    for size in (2, 7, 1024):
        monkeypatch.setattr(similar, "BLOCK_SETS", size)
        assert {r["component_id"] for r in group_similar(docs).collect()} == {0}


def test_a_common_passage_does_not_tie_unlike_texts(spark):
    """Made-up texts of words of their own around one passage; 60 near copies of the first are still found."""
    passage = " ".join(f"common{k}" for k in range(8))
    texts = [" ".join([*(f"a{i}x{k}" for k in range(150)), passage, *(f"b{i}x{k}" for k in range(150))]) for i in range(60)]
    texts += [f"{texts[0]} end{i}" for i in range(60)]
    rows = [(i, *(c[0].as_py() for c in next(_describe(NO_COMMON, 0)(pa.record_batch([pa.array([i]), pa.array([t])], names=["id", "text"])))[1:])) for i, t in enumerate(texts)]
    leaders = spark.createDataFrame(rows, "id bigint, n bigint, name bigint, subsets array<bigint>, rare array<bigint>")
    tied = {r["node"] for r in connected_components(_candidate_links(leaders)).collect()}
    assert tied == {0, *range(60, 120)}


@pytest.mark.parametrize("id_bits", [similar.ID_BITS, 2])
def test_grouping_keeps_no_shingles_on_disk(spark, monkeypatch, id_bits):
    """Made-up texts with a copy and a near copy; ids that share a bit change nothing."""
    monkeypatch.setattr(similar, "ID_BITS", id_bits)
    texts = [" ".join(f"t{i}x{k}" for k in range(1000)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7], texts[9] + " end"])), "doc_id bigint, text string")
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    group = {r["doc_id"]: r["component_id"] for r in group_similar(docs).collect()}
    assert group == {i: i for i in range(200)} | {200: 7, 201: 9}
    stored = sum(p.stat().st_size for p in set(folder.rglob("*.parquet")) - before if p.is_file())
    assert stored < 200_000  # the texts have as many shingles


def test_boundary_follows_the_cost():
    assert small_boundary({}) == 0
    assert 3 <= small_boundary({n: 10 for n in range(1, 33)}) <= 8


@pytest.mark.parametrize("sizes", [(60, 10), (60, 1, 1), (60, 47, 60, 5), (60, 10, 0)])
def test_long_list_may_end_in_a_short_batch(sizes):
    """One list of sets, cut into batches of these sizes, becomes one chain."""
    ids = np.split(np.arange(sum(sizes)), np.cumsum(sizes)[:-1])
    batches = [pa.RecordBatch.from_arrays([pa.array(x * 0 + 7), pa.array(x * 0 + 100), pa.array(x)], names=["key", "n", "id"]) for x in ids]
    links = {(r["a"], r["b"], r["na"], r["nb"]) for found in _candidates(batches) for r in found.to_pylist()}
    assert links == {(i, i + 1, 0, 0) for i in range(sum(sizes) - 1)}


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 9), (5, 5), (7, 8), (8, 7), (None, 1)], "a int, b int")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7), (9, 1)]


def test_repeated_passages_match_all_windows(docs, empty):
    seen, expected = {}, {}
    for i, text in TEXTS:
        words, gone = SPACED.findall(text or ""), set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert sum(n for _, n, _ in expected.values())
    assert by_id(drop_repeated_passages(docs)) == expected
    assert drop_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("block_chars", [16_000_000, 400])
def test_benchmark_passages_match_all_windows(spark, docs, empty, block_chars):
    texts = dict(TEXTS)
    cut = [" ".join(texts[8].split()[k : k + 20]) for k in (0, 30, 35)] + ["ONE", None, "", "nowhere to be found"]
    items = list(enumerate(cut)) + [(0, cut[0]), (None, cut[1])]
    windows = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall(fold(text))
        for k in range(max(len(words) - 12, min(len(words), 1))):
            windows[tuple(words[k : k + 13])].add(item)
    expected = {}
    for i, text in TEXTS:
        words, hit, found = ALNUM.findall(fold(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (window := tuple(words[k : k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[window]
        expected[i] = (len(words), len(hit), sorted(found - {None}), bool(hit) and 20 * len(hit) >= len(words))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = by_id(find_benchmark_passages(docs, bench, block_chars=block_chars))
    assert {i: (a, b, sorted(c), d) for i, (a, b, c, d) in found.items()} == expected
    assert find_benchmark_passages(empty, bench).count() == 0
    assert find_benchmark_passages(docs, bench.where("false")).where("n_hit > 0").count() == 0


def test_repeated_lines_match_all_runs(spark):
    rng = random.Random(3)
    texts = [None, "", "\n\n", "a\nb\nc\nd\n", "x\na\nb\n\nc\nd\ny", "a\nb\nc", "z\n" * 9]
    texts += ["\n".join(rng.choices("abcd", k=rng.randint(0, 30))) for _ in range(30)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        places = [k for k, line in enumerate((text or "").split("\n")) if line]
        lines, gone = (text or "").split("\n"), set()
        for k in range(len(places) - 3):
            run = tuple(lines[p] for p in places[k : k + 4])
            gone |= set(places[k : k + 4]) if run in seen else set()
            seen.add(run)
        expected[i] = (len(places), len(gone), "\n".join(line for k, line in enumerate(lines) if k not in gone))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r[0]: tuple(r)[1:] for r in drop_repeated_lines(docs).collect()} == expected
    assert drop_repeated_lines(docs.where("false")).count() == 0


def test_few_long_lines_are_repeats_too(spark):
    rng = random.Random(4)
    lines = [" ".join(f"{k}w{i}" for i in range(n)) for k, n in enumerate([50, 49, 60, 25, 25, 20, 20, 10, 1, 1])]
    texts = ["\n".join(lines[:1]), lines[0], lines[1], lines[1], "\n".join(lines[3:5]), "\n\n".join(lines[3:5]), "\n".join(lines[5:8]), "x\n" + "\n".join(lines[5:8])]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(80)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own, gone = [line for line in text.split("\n") if line], set()
        for k in range(len(own)):
            for n in range(1, min(4, len(own) - k) + 1):
                run = tuple(own[k : k + n])
                if n == 4 or len(" ".join(run).split()) >= 50:
                    gone |= set(range(k, k + n)) if run in seen else set()
                    seen.add(run)
        expected[i] = (len(own), len(gone))
    assert [expected[i][1] for i in range(8)] == [0, 1, 0, 0, 0, 2, 0, 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r[0]: tuple(r)[1:3] for r in drop_repeated_lines(docs).collect()} == expected


def test_fingerprints_follow_edits(spark):
    text = TEXTS[8][1]
    half = len(text) // 2
    cases = [(text, text), (text, text[:half] + "X" + text[half:]), (text, text[half:] + text[:half]), (text, TEXTS[-1][1]), (None, ""), ("a", "b")]
    rows = spark.createDataFrame(cases, "a string, b string").select(likeness(fingerprint("a"), fingerprint("b")))
    same, edited, moved, other, nothing, short = [r[0] for r in rows.collect()]
    assert same == nothing == 1 and short < 0.1
    assert 1 > edited > moved > other
    assert (signatures(text) == signatures(str(text))).all()


def test_token_ids_are_addressable():
    rng = np.random.default_rng(1)
    ids = rng.choice(np.array([0, 7, 255, 256, 70_000, 2**32 - 1], dtype=np.uint32), 3000)
    codes = tokens.encode_ids(ids)
    assert (tokens.decode_ids(codes) == ids).all()
    assert [tokens.id_at(codes, i) for i in range(0, 3000, 11)] == ids[::11].tolist()
    assert len(tokens.decode_ids(tokens.encode_ids(ids[:0]))) == 0


def test_token_files_round_trip(spark, docs, empty):
    encoder = tokens.TextEncoder(jobs.tokenizer_definition())
    odd = ["a  b", "a\n b", " a", "a ", "it's. <|endoftext|> b", "x,\ny! z", "a\n\nb c", "é. ü d", "a\r\nb c"]
    assert encoder.encode(pa.array(odd)) == [encoder.whole(t) for t in odd]
    path, at = fresh_dir(spark, "tokens"), 0
    tokens.write_tokens(docs, path, jobs.tokenizer_definition(), 2)
    found = {r[0]: tuple(r)[1:] for r in tokens.read_tokens(spark, path).collect()}
    for i, text in TEXTS:
        ids = encoder.whole(text or "") + b"\x02\0\0\0"
        start, n, stored = found[i]
        assert (start, n, zlib.crc32(stored)) == (at, len(ids) // 4, zlib.crc32(ids))
        at += n
    tokens.write_tokens(empty, path + "-empty", jobs.tokenizer_definition(), 2)
    assert tokens.read_tokens(spark, path + "-empty").count() == 0


def test_grades_and_languages_on_held_out_texts(spark):
    """Two made-up languages, and made-up rude words that lower the grade."""
    rng = random.Random(2)
    words = {"one": ["tha", "ing", "her", "wor", "sti", "ond"], "two": ["quez", "ado", "ión", "llar", "osé", "cari"]}
    rows = []
    for i in range(600):
        lang, grade = rng.choice(["one", "two"]), rng.choice([0, 1, 2, 2])
        said = ["".join(rng.choices(words[lang], k=2)) for _ in range(rng.randint(30, 90))]
        said = [w + "%%%" for w in said] if grade == 1 else said
        said[3:3] = ["blargh", "zonk"] if grade == 0 else []
        rows.append((i, " ".join(said), lang, grade))
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string, grade int")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "123 ..."), (903, "½ ² ① Ⅷ")], "doc_id int, text string")
    train, rest = table.where("doc_id < 400"), table.where("doc_id >= 400")
    model = train_grades(table, train.select("doc_id", "grade"))
    graded = grade_documents(rest, model)
    assert graded.where("keep = (grade = 2)").count() >= 190
    assert grade_documents(odd, model).where("expected_grade BETWEEN 0 AND 2").count() == 4
    assert grade_documents(odd, train_grades(table, train.where("false"))).where("keep").count() == 4
    dictionaries = language_dictionaries(train, F.col("text"), F.col("lang"))
    found = identify_language(rest, dictionaries).join(rest, "doc_id")
    assert found.where("lang = lang_pred AND reliable").count() >= 198
    assert {tuple(r)[1:] for r in identify_language(odd, dictionaries).collect()} == {("und", 0.0, False)}
    assert identify_language(rest, {}).where("lang_pred = 'und'").count() == 200


def test_copies_leave_room_for_other_texts(spark):
    """Twenty made-up texts, one of them repeated 5,000 times, all reach the dictionary."""
    texts = [f"text {i} " * 200 for i in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    copies = rows.select(F.explode(F.sequence(F.lit(1), F.when(F.col("i") == 0, 5000).otherwise(1))), "text")
    found = language_dictionaries(copies, F.col("text"), F.lit("one"))["one"].decode()
    assert all(text in found for text in texts)


def test_a_rare_top_grade_is_learned(spark):
    """Three made-up texts of the top grade among 60,000 ratings keep their grade."""
    rows = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 3, "superb").otherwise(F.concat(F.lit("word"), F.col("id") % 9)).alias("text"),
        F.when(F.col("id") < 3, 2).otherwise(F.col("id") % 2).alias("grade"),
    )
    model = train_grades(rows, rows.select("doc_id", "grade"))
    assert len(model.thresholds) == 2
    assert grade_documents(rows.where("doc_id > 2"), model).where("keep").count() == 0


def test_dictionaries_use_whole_texts(spark):
    """One made-up text that changes halfway: both halves reach the dictionary."""
    text = " ".join(f"start{i}" for i in range(800)) + " ".join(f"end{i}" for i in range(800))
    docs = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    found = language_dictionaries(docs, F.col("text"), F.lit("one"))["one"].decode()
    assert "start5 " in found and "end700 " in found
