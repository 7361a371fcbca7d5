"""Companies over time, late corrections and change estimates, on made-up rows."""

import datetime as dt
import random
import unicodedata

from snapdelta.operators.components import smallest_linked
from snapdelta.plans import corrections, identity, summaries
from tests.helpers import normalise

COLUMNS = "anomesdia string, num_cpfcnpj string, filial string, des_nome_cliente_razao_social string, des_cpfcnpj_status string"


def copies(spark, days):
    """Head-office rows from ``{date: {key: name}}``."""
    return spark.createDataFrame([(d, k, "0001", name, "x") for d, held in days.items() for k, name in held.items()], COLUMNS)


def test_linked_keys(spark):
    """Chains, circles, repeats and loops against a plain search."""
    rng = random.Random(3)
    links = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(40)] + [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("r1", "r2"), ("self", "self"), (None, "n")]
    links += [(f"x{rng.randrange(60)}", f"x{rng.randrange(60)}") for _ in range(45)]
    rng.shuffle(links)
    smallest = {k: k for pair in links if None not in pair and pair[0] != pair[1] for k in pair}
    for _ in smallest:
        for a, b in links:
            if a in smallest and b in smallest:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = smallest_linked(spark.createDataFrame(links, "a string, b string"))
    assert normalise(found.collect()) == normalise(smallest.items())
    assert smallest_linked(spark.createDataFrame([], "a string, b string")).count() == 0


def test_lineage_follows_a_returning_key_past_a_partial_copy(spark):
    stay = {f"s{i}": f"STAYS {i}" for i in range(9)}
    snaps = copies(spark, {
        "20250301": {**stay, "b": "MOVER"}, "20250308": {"s1": "STAYS 1", "only here": "SEEN ONCE"},
        "20250315": {**stay, "a": "MOVER"}, "20250322": {**stay, "b": "MOVER"}, "20250329": {**stay, "c": "MOVER", "new": "OTHER"},
    })
    sizes = {s.snapshot_date: (s.partial, s.compare_with) for s in identity.copy_sizes(snaps)}
    assert sizes == {20250301: (False, None), 20250308: (True, None), 20250315: (False, 20250301), 20250322: (False, 20250315), 20250329: (False, 20250322)}
    found = {r[0]: tuple(r[1:]) for r in identity.company_lineage_of(snaps).collect()}
    assert found["a"] == ("b", 20250315, 20250315) and found["b"] == ("b", 20250301, 20250322) and found["c"] == ("b", 20250329, 20250329)
    assert found["new"] == ("new", 20250329, 20250329) and found["only here"] == ("only here", 20250308, 20250308)
    assert identity.copy_sizes(snaps.where("false")) == [] and identity.company_lineage_of(snaps.where("false")).count() == 0


def test_renamed_and_rekeyed(spark):
    """Each pair of names shows one rule; long names share many words."""
    long = [f"WORD{i}" for i in range(40)]
    old = {
        "1": "Padaria São João Ltda", "2": "ALFA BETA GAMA", "3": "TWIN ONE TWO SIX", "4": " ".join(long), "5": "SAME NAME", "6": None, "7": "--",
        "8": "UNO DUE TRE", "9": "COPY OF MANY SHOPS", "10": "COPY OF MANY SHOPS",
        "11": unicodedata.normalize("NFD", "JURA COMÉRCIO E SERVIÇOS S/A"), "12": unicodedata.normalize("NFD", "Café Água"),
    }
    new = {
        "a": "LTDA, JOÃO SÃO PADARIA", "b": "ALFA BETA DELTA", "c": "TWIN ONE TWO", "d": "TWIN TWO SIX", "e": " ".join(long[5:][::-1]), "f": "SAME NAME",
        "g": None, "h": "--", "i": "uno due tre quattro", "j": "COPY OF MANY SHOPS LTDA",
        "k": "BENANHAÁ COMÉRCIO E SERVIÇOS S/A", "l": "CAFÉ ÁGUA",
    }
    found = identity.renamed_and_rekeyed_of(
        identity.change_history_of(copies(spark, {"20250301": old, "20250308": new}), identity.ROOT))
    assert {(r.old_key, r.new_key): round(r.likeness, 3) for r in found.collect()} == {("1", "a"): 1.0, ("4", "e"): 0.875, ("8", "i"): 0.75, ("12", "l"): 1.0}


def test_renamed_pairs_equal_a_plain_search(spark):
    rng = random.Random(5)
    sides = [{f"{side}{i}": " ".join(rng.sample("abcdefghij", rng.randint(1, 9))) for i in range(60)} for side in "on"]
    words = [{k: set(name.split()) for k, name in side.items()} for side in sides]
    alike = [(o, n) for o, a in words[0].items() for n, b in words[1].items() if 4 * len(a & b) >= 3 * len(a | b)]
    lone = {(o, n) for o, n in alike if sum(o == x for x, _ in alike) == 1 == sum(n == y for _, y in alike) and sides[0][o] != sides[1][n]}
    assert lone
    changed = identity.change_history_of(copies(spark, {"20250301": sides[0], "20250308": sides[1]}), identity.ROOT)
    assert {(r.old_key, r.new_key) for r in identity.renamed_and_rekeyed_of(changed).collect()} == lone


def test_many_alike_names_are_not_listed_in_pairs(spark):
    """300 names on each side that all match: each is listed by its few sets of words, not with 300 others."""
    common = "one two three four five six"
    rows = [([*common.split(), f"{side}{i}"], int(side == "x"), int(side == "y"), (f"{side}{i}", f"{common} {side}{i}")) for side in "xy" for i in range(300)]
    company = "struct<key: string, name: string>"
    classes = spark.createDataFrame(
        [(2, 1, sorted(words), old, new, who if old else None, who if new else None) for words, old, new, who in rows],
        f"snapshot_date int, previous_date int, words array<string>, n_old bigint, n_new bigint, old {company}, new {company}")
    found = identity._short_matches(classes).collect()
    assert len(found) == 600 and {r.n for r in found} == {300}


def test_estimated_changes_stay_within_their_error(spark):
    """Far more keys than a sketch has entries: 300,000, then 20,000 fewer and 50,000 others; the last date only loses keys."""
    keys = spark.range(350_000).selectExpr("cast(id as string) AS num_cpfcnpj", "id")
    snaps = None
    for day, rule in (("20250301", "id < 300000"), ("20250308", "id >= 20000"), ("20250315", "id >= 40000")):
        part = keys.where(rule).selectExpr(f"'{day}' AS anomesdia", "num_cpfcnpj")
        snaps = part if snaps is None else snaps.unionByName(part).unionByName(part.limit(50))
    stored = summaries.company_summaries(snaps)
    assert stored.selectExpr("max(length(companies))").first()[0] < 2_000_000
    found = {(r[0], r[1]): (r[2], r[3]) for r in summaries.estimated_changes(stored).collect()}
    true = {(20250301, 20250308): (50_000, 20_000), (20250301, 20250315): (50_000, 40_000), (20250308, 20250315): (0, 20_000)}
    assert found.keys() == true.keys()
    for pair, counts in true.items():
        for estimate, n in zip(found[pair], counts):
            assert abs(estimate - n) <= (1 + (n * 350_000) ** 0.5 / 50 if n else 0)


def test_late_rows_correct_sent_feeds(spark):
    """Two dates; each company's late row, loaded after 08:00 on the next day, shows one rule."""
    first, second = "20250301", "20250308"
    early = {first: dt.datetime(2025, 3, 2, 8, tzinfo=dt.timezone.utc), second: dt.datetime(2025, 3, 9, 8, tzinfo=dt.timezone.utc)}
    late = dt.datetime(2025, 3, 9, 8, 0, 1, tzinfo=dt.timezone.utc)
    rows = [
        (first, "same", "A", early[first]), (second, "same", "A", early[second]), (second, "added", "A", late), (second, "no time", "A", None),
        (first, "withdrawn", "A", late), (second, "withdrawn", "A", early[second]), (second, "changed", "B", early[second]), (second, "changed", "A", late),
        (first, "in time", "A", early[second]), (second, "in time", "A", early[second]), ("20250230", "no date", "A", late),
    ]
    arrivals = spark.createDataFrame([(d, k, "0001", name, "x", t) for d, k, name, t in rows], COLUMNS + ", ts_carga timestamp")
    assert normalise(corrections.corrections_of(arrivals).collect()) == normalise([
        (20250308, "added", "add", "A", "x"), (20250308, "no time", "add", "A", "x"),
        (20250308, "withdrawn", "withdraw", "A", "x"), (20250308, "changed", "change", "A", "x"),
    ])
    assert normalise(corrections.late_counts(arrivals).collect()) == normalise([(20250301, 3, 2), (20250308, 7, 3)])
    assert corrections.corrections_of(arrivals.where("false")).count() == 0
