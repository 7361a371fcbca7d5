"""Jobs over the registry snapshots: slices of one date, the snapshot
catalog, data-quality profiles, crosswalk checks and change history.

Dates are resolved by one small date query (see ``catalog``) and then used
as literals, so each job's scan reads only the dates it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdelta.entities import BRANCH, REGISTRY_COLUMNS, ROOT, Entity, registry_entity
from snapdelta.functions.compare import differs_null_safe
from snapdelta.functions.dates import is_calendar_date, snapshot_date, snapshot_date_text
from snapdelta.operators import changes
from snapdelta.operators.catalog import collect_dates, date_row_counts, latest_date, previous_date
from snapdelta.operators.dedup import dedup_by_key
from snapdelta.operators.membership import possibly_repeated
from snapdelta.operators.pairing import IS_LAST, pair_tagged
from snapdelta.plans.feeds import entity_rows_of, for_each_entity
from snapdelta.session import fresh_dir
from snapdelta.sources import tables
from snapdelta.sources.parquet import refuse_input_target

DATE = "anomesdia"


def _latest(snaps: DataFrame) -> int:
    """The newest valid date: one global max, combined map-side."""
    newest = latest_date(snaps, DATE).first()[0]
    if newest is None:
        raise ValueError("the snapshot table has no valid snapshot date")
    return newest


def rows_at(snaps: DataFrame, date: int) -> DataFrame:
    """All rows of exactly one date; not an as-of lookup."""
    return snaps.where(F.col(DATE) == snapshot_date_text(date))


def snapshot_at(spark: SparkSession, tables_dir: str, date: int = 20250405) -> DataFrame:
    """Every registry row of one snapshot date, unchanged, repeats included."""
    return rows_at(tables.registry(spark, tables_dir), date)


def head_office_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head-office rows of the newest snapshot, before deduplication."""
    snaps = tables.registry(spark, tables_dir)
    return rows_at(snaps, _latest(snaps)).where(ROOT.filter_condition())


def entity_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The establishment entity's columns of the newest snapshot, every row."""
    snaps = tables.registry(spark, tables_dir)
    return rows_at(snaps, _latest(snaps)).select(*BRANCH.columns)


def latest_snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid snapshot date (eight ASCII digits) as an integer."""
    return latest_date(tables.registry(spark, tables_dir), DATE)


def previous_snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid snapshot date just below the newest one."""
    return previous_date(tables.registry(spark, tables_dir), DATE)


def dedup_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One repeatable row per establishment key of the newest snapshot: the
    row smallest by the remaining columns in table order, NULLs last."""
    snaps = tables.registry(spark, tables_dir)
    return dedup_by_key(rows_at(snaps, _latest(snaps)), BRANCH.keys)


def snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates a run needs, tagged ``last``/``prev``/``''``, with row counts.

    Wanted dates are every non-zero pin of the run requests plus the two
    newest valid dates.  One aggregate counts rows per date; everything after
    it works on a table of dates.
    """
    counts = date_row_counts(tables.registry(spark, tables_dir), DATE)
    top = counts.select("snapshot_date").orderBy(F.desc("snapshot_date")).limit(2)
    newest = counts.agg(F.max("snapshot_date")).scalar()
    roles = top.select(
        "snapshot_date",
        F.when(F.col("snapshot_date") == newest, F.lit("last")).otherwise(F.lit("prev")).alias("role"),
    )
    requests = tables.run_requests(spark, tables_dir)
    pins = (
        requests.select(F.explode(F.array("last_partition_date", "previous_partition_date")).alias("snapshot_date"))
        .where(F.col("snapshot_date").isNotNull() & (F.col("snapshot_date") != 0))
        .select(F.col("snapshot_date").cast("int"), F.lit("").alias("role"))
    )
    wanted = roles.unionByName(pins).groupBy("snapshot_date").agg(F.max("role").alias("role"))
    joined = wanted.join(counts, "snapshot_date", "left")
    row_count = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    return joined.select("snapshot_date", "role", row_count.alias("row_count"), (row_count > 0).alias("found"))


def branch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments and open establishments per company at the newest date.

    Two aggregation levels, both combined map-side: per (company,
    establishment) first, then per company, so a company holding a large
    share of the rows never travels as raw rows.
    """
    snaps = tables.registry(spark, tables_dir)
    rows = rows_at(snaps, _latest(snaps))
    per_branch = rows.groupBy("num_cpfcnpj", "num_cpfcnpj14").agg(
        F.bool_or(F.coalesce(F.col("des_cpfcnpj14_status") == "ABERTA", F.lit(False))).alias("is_open")
    )
    return per_branch.groupBy("num_cpfcnpj").agg(
        F.count("num_cpfcnpj14").alias("branches"),
        F.count_if(F.col("num_cpfcnpj14").isNotNull() & F.col("is_open")).alias("open_branches"),
    )


def roots_without_head_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies at the newest date with no ``0001`` row (absent from company
    feeds), with their number of establishments."""
    snaps = tables.registry(spark, tables_dir)
    rows = rows_at(snaps, _latest(snaps)).where(F.col("num_cpfcnpj").isNotNull())
    per_branch = rows.groupBy("num_cpfcnpj", "num_cpfcnpj14").agg(
        F.bool_or(F.coalesce(F.col("filial") == "0001", F.lit(False))).alias("head_office")
    )
    per_root = per_branch.groupBy("num_cpfcnpj").agg(
        F.bool_or("head_office").alias("has_head_office"), F.count("num_cpfcnpj14").alias("branches")
    )
    return per_root.where(~F.col("has_head_office")).select("num_cpfcnpj", "branches")


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment keys repeated on one date with different contents.  Rows
    whose key occurs once on their date are set aside before any shuffle."""
    snaps = tables.registry(spark, tables_dir)
    rows = snaps.where(F.col(DATE).isNotNull() & F.col("num_cpfcnpj14").isNotNull())
    variants = possibly_repeated(rows, [DATE, "num_cpfcnpj14"]).groupBy(*REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy(DATE, "num_cpfcnpj14").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("variants") >= 2)


def crosswalk_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company keys the crosswalk maps to two or more distinct ids."""
    xw = tables.crosswalk(spark, tables_dir, ROOT.base)
    pairs = xw.where(F.col("num_cpfcnpj").isNotNull() & F.col("id_chave_dynamics").isNotNull()).distinct()
    per_key = pairs.groupBy("num_cpfcnpj").agg(F.sort_array(F.collect_list("id_chave_dynamics")).alias("ids"))
    return per_key.where(F.size("ids") >= 2).select("num_cpfcnpj", "ids", F.size("ids").alias("id_count"))


def crosswalk_id_reuse_of(crosswalks: dict[str, DataFrame]) -> DataFrame:
    """Downstream ids that a crosswalk assigns to two or more distinct keys,
    per entity, with the number of keys and the smallest and largest key.
    Bounded per id however many keys share it; pairs are made distinct
    first, so repeats combine map-side."""
    parts = None
    for base, xw in sorted(crosswalks.items()):
        e = registry_entity(base)
        part = xw.select(
            F.lit(e.name).alias("entity"), F.col(e.id_column).alias("id_chave_dynamics"), F.col(e.key).alias("key")
        ).where(F.col("key").isNotNull() & F.col("id_chave_dynamics").isNotNull())
        parts = part if parts is None else parts.unionByName(part)
    pairs = parts.distinct()
    per_id = pairs.groupBy("entity", "id_chave_dynamics").agg(
        F.count(F.lit(1)).alias("keys"), F.min("key").alias("first_key"), F.max("key").alias("last_key")
    )
    return per_id.where(F.col("keys") >= 2)


def crosswalk_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downstream ids shared by several company or establishment keys, which
    would merge distinct records downstream."""
    return crosswalk_id_reuse_of({b: tables.crosswalk(spark, tables_dir, b) for b in ("CNPJ9", "CNPJ14")})


def crosswalk_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk company keys matching no company of the newest snapshot."""
    snaps = tables.registry(spark, tables_dir)
    companies = rows_at(snaps, _latest(snaps)).where(ROOT.filter_condition()).select("num_cpfcnpj").distinct()
    xw = tables.crosswalk(spark, tables_dir, ROOT.base).where(F.col("num_cpfcnpj").isNotNull())
    per_key = xw.groupBy("num_cpfcnpj").agg(F.count(F.lit(1)).alias("crosswalk_rows"))
    return per_key.join(companies, "num_cpfcnpj", "left_anti")


def crosswalk_key_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk company keys that match no company of the newest snapshot as
    stored, but match one once the leading zeros they lost are restored
    (digits only, padded to nine).  ``crosswalk_rows`` counts the crosswalk
    rows of the stored key, repeats included."""
    snaps = tables.registry(spark, tables_dir)
    companies = (
        rows_at(snaps, _latest(snaps)).where(ROOT.filter_condition() & F.col("num_cpfcnpj").isNotNull())
        .select("num_cpfcnpj").distinct()
    )
    xw = tables.crosswalk(spark, tables_dir, ROOT.base).where(F.col("num_cpfcnpj").rlike(r"\A[0-9]{1,8}\z"))
    per_key = xw.groupBy("num_cpfcnpj").agg(F.count(F.lit(1)).alias("crosswalk_rows"))
    orphans = per_key.join(companies, "num_cpfcnpj", "left_anti")
    repaired = orphans.withColumn("repaired_key", F.lpad("num_cpfcnpj", 9, "0"))
    matched = repaired.join(companies.withColumnRenamed("num_cpfcnpj", "repaired_key"), "repaired_key", "left_semi")
    return matched.select("num_cpfcnpj", "repaired_key", "crosswalk_rows")


def crosswalk_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the newest snapshot with none, one or several downstream ids,
    per entity: one scan of the newest date fanned out to both entities, one
    join to the per-key id counts of both crosswalks."""
    snaps = tables.registry(spark, tables_dir)
    keys = entity_rows_of(rows_at(snaps, _latest(snaps)), [ROOT, BRANCH]).select("entity", "key").distinct()
    counts = None
    for e in (ROOT, BRANCH):
        xw = tables.crosswalk(spark, tables_dir, e.base).where(F.col(e.id_column).isNotNull())
        part = xw.groupBy(F.lit(e.name).alias("entity"), F.col(e.key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    n = F.coalesce(F.col("n"), F.lit(0))
    found = keys.join(counts, ["entity", "key"], "left").groupBy("entity").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(n == 0).alias("without_id"),
        F.count_if(n == 1).alias("one_id"),
        F.count_if(n >= 2).alias("several_ids"),
    )
    return for_each_entity(found)


def snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: rows, distinct companies and establishments and dirt
    counts.  Only rows whose establishment key occurs again on their date can
    repeat another row, so no others are compared as a whole (NULL equal to NULL)."""
    snaps = tables.registry(spark, tables_dir).where(F.col(DATE).isNotNull())
    company, branch, n = "num_cpfcnpj", "num_cpfcnpj14", F.col("n")
    per_company = snaps.groupBy(DATE, company).agg(
        F.bool_or(F.coalesce(F.col("filial") == "0001", F.lit(False))).alias("head_office"),
        F.count_if(F.col("des_nome_cliente_razao_social").isNull()).alias("unnamed"),
    )
    companies = per_company.groupBy(DATE).agg(
        F.count(company).alias("companies"),
        F.sum("unnamed").alias("null_name_rows"),
        F.count_if(F.col(company).isNotNull() & F.col("head_office")).alias("head_offices"),
    )
    # These counts are shuffled once and serve twice.
    per_branch = snaps.groupBy(DATE, branch).agg(F.count(F.lit(1)).alias("n"))
    branches = per_branch.groupBy(DATE).agg(
        F.sum(n).alias("rows"),
        F.count(branch).alias("establishments"),
        F.coalesce(F.sum(F.when(F.col(branch).isNull(), n)), F.lit(0)).alias("null_key_rows"),
    )
    variants = possibly_repeated(snaps, [DATE, branch], per_branch).groupBy(*REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    repeats = variants.groupBy(DATE).agg(F.sum(n - 1).alias("repeated_rows"))
    return branches.join(companies, DATE).join(repeats, DATE, "left").select(
        DATE, "rows", "companies", "establishments", "null_key_rows", "null_name_rows",
        F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"), "head_offices",
    )


def approx_distinct_roots_per_date(spark: SparkSession, tables_dir: str, log2_registers: int = 15) -> DataFrame:
    """Estimated distinct companies per valid date (HyperLogLog).

    The default of 2^15 registers has a standard error of about 0.6%, so an
    estimate misses 2% about once in a thousand dates.  Each task ships one fixed-size sketch per date, however
    many rows it read.
    """
    snaps = tables.registry(spark, tables_dir)
    d = snapshot_date(DATE)
    return (
        snaps.where(d.isNotNull())
        .groupBy(d.alias("snapshot_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("num_cpfcnpj", log2_registers)).cast("double").alias("approx_companies"))
    )


def reappearing_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that vanish from the company feeds and return later, with the
    snapshot dates at which they were missing. The list of dates is short, so
    each company's dates fit in one row."""
    snaps = tables.registry(spark, tables_dir)
    dates = F.array(*[F.lit(d) for d in sorted(collect_dates(snaps, DATE))]).cast("array<int>")
    day = snapshot_date(DATE)
    rows = snaps.where(day.isNotNull() & ROOT.filter_condition() & F.col(ROOT.key).isNotNull())
    seen = rows.groupBy(ROOT.key).agg(F.collect_set(day).alias("seen"))
    between = F.filter(dates, lambda d: (d > F.array_min("seen")) & (d < F.array_max("seen")))
    missing = seen.select(ROOT.key, F.sort_array(F.array_except(between, F.col("seen"))).alias("missing_dates"))
    return missing.where(F.size("missing_dates") > 0)


def _date_map(pairs: list[tuple[int, int]]):
    flat = []
    for k, v in pairs:
        flat += [F.lit(int(k)), F.lit(int(v))]
    return F.create_map(*flat) if flat else F.create_map().cast("map<int,int>")


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company inserts (``I``), renames (``A``) and removals (``D``) for every
    pair of consecutive valid dates."""
    return change_history_of(tables.registry(spark, tables_dir), ROOT)


def branch_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment inserts, renames and removals for every pair of
    consecutive valid dates."""
    return change_history_of(tables.registry(spark, tables_dir), BRANCH)


def rekeyed_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that vanish under one key while their name appears under a new
    one, for every pair of consecutive valid dates.

    The feeds report them as new companies. A name that several vanished or
    several new keys have is left out, since pairing those would be a guess."""
    return rekeyed_of(change_history_of(tables.registry(spark, tables_dir), ROOT))


def rekeyed_of(changed: DataFrame) -> DataFrame:
    """Names that left exactly one company key and appeared under exactly one
    other, from the companies' ``change_history_of``."""
    key, name = F.col(ROOT.key), ROOT.tracked[0]
    lone = changed.where(key.isNotNull() & F.col(name).isNotNull() & F.col("acao").isin("I", "D"))
    gone, new = F.when(F.col("acao") == "D", key), F.when(F.col("acao") == "I", key)
    named = lone.groupBy("snapshot_date", "previous_date", name).agg(
        F.count(gone).alias("n_old"), F.count(new).alias("n_new"), F.min(gone).alias("old_key"), F.min(new).alias("new_key")
    )
    return named.where("n_old = 1 AND n_new = 1").select("snapshot_date", "previous_date", "old_key", "new_key", name)


def change_history_of(snaps: DataFrame, entity: Entity) -> DataFrame:
    """Changes of ``entity`` for every pair of consecutive valid dates, in
    one pass.

    Each row is tagged as the newer side of its own date's pair and as the
    older side of the next date's pair; one aggregate on ``(pair, key)`` then
    deduplicates and pairs every comparison at once.
    """
    dates = collect_dates(snaps, DATE)
    next_of = _date_map(list(zip(dates, dates[1:])))
    prev_of = _date_map(list(zip(dates[1:], dates)))
    first = dates[0] if dates else None
    d = snapshot_date(DATE)
    cond = d.isNotNull()
    if entity.row_filter:
        cond = cond & entity.filter_condition()
    # Each row is the newer side of its own date's pair (except on the first
    # date) and the older side of the next date's pair (except on the last).
    tags = F.filter(
        F.array(
            F.struct(F.when(d != F.lit(first), d).alias("pair"), F.lit(True).alias("is_last")),
            F.struct(F.try_element_at(next_of, d).alias("pair"), F.lit(False).alias("is_last")),
        ),
        lambda t: t["pair"].isNotNull(),
    )
    fanned = snaps.where(cond).select(*entity.columns, F.explode(tags).alias("_t"))
    tagged = fanned.select(
        F.col("_t.pair").alias("snapshot_date"), *entity.columns, F.col("_t.is_last").alias(IS_LAST)
    )
    keys = ["snapshot_date", *entity.keys]
    paired = pair_tagged(tagged, keys, entity.values)
    log = changes.tagged_changelog(paired, keys, entity.values, entity.tracked)
    return log.select(
        "snapshot_date",
        F.try_element_at(prev_of, F.col("snapshot_date")).alias("previous_date"),
        *entity.columns,
        "acao",
    )


def name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each company's name across all valid dates.

    A version is a maximal run of consecutive valid dates with the key
    present under the same name (NULL equal to NULL); ``valid_to`` is the
    valid date after its last date, NULL while current.  The window runs per
    company over at most one deduplicated row per date.
    """
    snaps = tables.registry(spark, tables_dir)
    dates = collect_dates(snaps, DATE)
    index_of = _date_map([(dt, i) for i, dt in enumerate(dates)])
    date_at = F.array(*[F.lit(int(x)) for x in dates]) if dates else F.array().cast("array<int>")
    d = snapshot_date(DATE)
    rows = snaps.where(d.isNotNull() & ROOT.filter_condition() & F.col("num_cpfcnpj").isNotNull()).select(
        d.alias("d"), *ROOT.columns
    )
    daily = dedup_by_key(rows, ["d", "num_cpfcnpj"], ROOT.values).withColumn(
        "i", F.try_element_at(index_of, F.col("d"))
    )
    w = Window.partitionBy("num_cpfcnpj").orderBy("i")
    name = "des_nome_cliente_razao_social"
    starts = (F.lag("i").over(w).isNull()) | (F.lag("i").over(w) != F.col("i") - 1) | differs_null_safe(
        F.lag(name).over(w), F.col(name)
    )
    versions = daily.withColumn("_start", starts.cast("int")).withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    grouped = versions.groupBy("num_cpfcnpj", "_version").agg(
        F.min("d").alias("valid_from"), F.max("i").alias("_last_i"), F.min(name).alias(name)
    )
    last_index = len(dates) - 1
    valid_to = F.when(F.col("_last_i") < last_index, F.element_at(date_at, F.col("_last_i") + 2))
    return grouped.select("num_cpfcnpj", "valid_from", valid_to.cast("int").alias("valid_to"), name)


def validation_reason(c=F.col):
    """The first failed check of a registry row, NULL when it passes."""
    root, branch, filial = c("num_cpfcnpj"), c("num_cpfcnpj14"), c("filial")
    return (
        F.when(~is_calendar_date(DATE), F.lit("bad_date"))
        .when(root.isNull() | branch.isNull(), F.lit("null_key"))
        .when(~root.rlike(r"\A[0-9]{9}\z"), F.lit("bad_root"))
        .when(~branch.rlike(r"\A[0-9]{14}\z"), F.lit("bad_branch"))
        .when(filial.isNull() | (filial != F.substring(branch, 9, 4)), F.lit("bad_filial"))
        .when(F.substring(branch, 1, 8) != F.substring(root, 2, 8), F.lit("root_mismatch"))
    )


def check_rows(snapshots: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write passing rows to ``<out_dir>/quality=clean`` and failing rows,
    with their reason, to ``<out_dir>/quality=quarantine`` in one pass.
    Every input row lands in exactly one of the two tables."""
    checked = snapshots.select(*REGISTRY_COLUMNS, validation_reason().alias("reason")).withColumn(
        "quality", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    refuse_input_target(checked, out_dir)
    checked.write.mode("overwrite").partitionBy("quality").parquet(out_dir)
    return f"{out_dir}/quality=clean", f"{out_dir}/quality=quarantine"


def validate_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine registry rows without a usable date or well-formed keys;
    returns the quarantined rows with their reason."""
    out = fresh_dir(spark, "checked")
    check_rows(tables.registry(spark, tables_dir), out)
    return spark.read.parquet(out).where(F.col("quality") == "quarantine").select(*REGISTRY_COLUMNS, "reason")
