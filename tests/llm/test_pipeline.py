"""Each stage of the corpus pipeline on made-up documents with NULLs, copies and an empty table."""

import random

import pytest

import corpus_pipeline
from snapdelta.llm import jobs

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ordinary texts of two made-up languages, rude and shouted ones, near copies and benchmark text."""
    rng, out = random.Random(3), str(tmp_path_factory.mktemp("tables"))
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(900)] for lang, letters in (("en", "abcdefgh"), ("fr", "mnopqrst"))}

    def say(lang, n=120):
        return rng.choices(words[lang], k=n)

    item = say("en", 40)
    rows, labels = [], []
    for i in range(400):
        lang = "fr" if i % 5 == 0 else "en"
        text, quality, toxic = say(lang), 1, 0
        if i % 8 == 1:
            text[::4], toxic = ["blargh"] * 30, 1
        elif i % 8 == 2:
            text, quality = [w + "%%%" for w in text], 0
        rows.append((i, " ".join(text), lang))
        labels.append((i, quality, toxic))
    near = rows[3][1].split()
    near[60] = "changed"
    rows += [(400, " ".join(near), "en"), (401, rows[3][1], None), (402, " ".join(item + say("en", 60)), "en"), (403, None, None), (404, "", "fr")]
    table = [(i, text, lang, None, None if text is None else len(text)) for i, text, lang in rows]
    spark.createDataFrame(table, COLUMNS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([("x", " ".join(item)), (None, None)], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def ids(df):
    return {r[0] for r in df.select("doc_id").collect()}


def test_stages(spark, folder):
    docs = jobs.tables.documents(spark, folder)
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.columns == docs.columns
    clean = {i for i in range(400) if i % 8 not in (1, 2)}
    assert len(clean - ids(good)) <= 3 and len(ids(good) & (set(range(400)) - clean)) <= 3

    single = corpus_pipeline.keep_one_of_similar(spark, docs, folder)
    assert ids(docs) - ids(single) == {400, 401} and single.columns == docs.columns
    assert ids(docs) - ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == {402}

    mixed = corpus_pipeline.weigh_languages(spark, docs, folder)
    assert ids(mixed) == ids(docs) and mixed.columns == docs.columns
    copies = {r[0]: r[1] for r in mixed.where("doc_id < 400").groupBy("lang").count().collect()}
    assert 320 <= copies["en"] < 335 and copies["fr"] > 90

    places = corpus_pipeline.write_token_files(spark, mixed, folder).orderBy("start").collect()
    assert len(places) == mixed.count() and [p.start for p in places[1:]] == [p.start + p.n_tokens for p in places[:-1]]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, folder, name, stage):
    assert stage(spark, jobs.tables.documents(spark, folder).where("false"), folder).count() == 0
