"""Jobs comparing the published ("mesh") snapshot with the last processed
copy (the baseline).

The current side is the mesh table's newest date ``S``, the baseline side
the baseline's newest date ``B``.  Both dates come from one aggregate over
the two date columns; the sides are then read with literal date filters,
which prune partitions of date-partitioned tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.entities import MESH_AUDIT, MESH_COLUMNS, MESH_ESTABLISHMENT_KEYS, MESH_ROOT, ROOT, Entity
from snapdelta.operators import changes
from snapdelta.operators.dedup import dedup_by_key
from snapdelta.operators.enrich import rows_with_keys
from snapdelta.functions.compare import differs_null_safe
from snapdelta.operators.pairing import IS_LAST, in_last, in_prev, last, pair_sides, pair_tagged, prev
from snapdelta.sources import tables
from snapdelta.session import fresh_dir, shared_dir
from snapdelta.sources.parquet import read_snapshot_pair, write_parquet_table

DATE = "data"


def latest_dates(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """One row: ``mesh_latest``, ``baseline_latest`` and ``refresh_due``,
    from a single aggregate over both date columns (no join)."""
    both = current.select(F.col(DATE), F.lit(True).alias("_mesh")).unionByName(
        baseline.select(F.col(DATE), F.lit(False).alias("_mesh"))
    )
    marks = both.agg(
        F.max(F.when(F.col("_mesh"), F.col(DATE))).alias("mesh_latest"),
        F.max(F.when(~F.col("_mesh"), F.col(DATE))).alias("baseline_latest"),
    )
    due = F.coalesce(F.col("mesh_latest") > F.col("baseline_latest"), F.lit(False))
    return marks.select("mesh_latest", "baseline_latest", due.alias("refresh_due"))


def side_dates(current: DataFrame, baseline: DataFrame) -> tuple[int, int]:
    """The date query of a mesh diff: ``(S, B)``."""
    row = latest_dates(current, baseline).first()
    if row["mesh_latest"] is None or row["baseline_latest"] is None:
        raise ValueError("the current table or the baseline holds no snapshot")
    return row["mesh_latest"], row["baseline_latest"]


def newest_rows(current: DataFrame) -> DataFrame:
    """Rows of the table's newest date; none if it has no date."""
    return current.where(F.col(DATE) == F.lit(current.agg(F.max(DATE)).first()[0]))


def sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``S`` in the mesh table and of ``B`` in the baseline."""
    current, base = tables.mesh(spark, tables_dir), tables.baseline(spark, tables_dir)
    s, b = side_dates(current, base)
    return current.where(F.col(DATE) == s), base.where(F.col(DATE) == b)


def paired(newer: DataFrame, older: DataFrame, entity: Entity) -> DataFrame:
    return pair_sides(newer, older, entity.keys, entity.values)


def _stamp(run_date: str | None):
    return (F.current_date() if run_date is None else F.lit(run_date).cast("date")).alias("data_processamento")


# Diffs ------------------------------------------------------------------


def updated_rows_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies on both sides whose name or customer id changed."""
    e = MESH_ROOT
    return changes.updated(paired(*sides(spark, tables_dir), e), e.keys, e.values, e.tracked)


def deleted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline companies missing from the current snapshot, old values."""
    e = MESH_ROOT
    return changes.deleted(paired(*sides(spark, tables_dir), e), e.keys, e.values)


def new_composite_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(company, establishment) pairs of the current snapshot the baseline
    lacks."""
    newer, older = sides(spark, tables_dir)
    return changes.new_keys(newer, older, ("cnpj_raiz", "cnpj"))


def classify_by_value_of(newer: DataFrame, older: DataFrame, run_date: str | None) -> DataFrame:
    e = MESH_ROOT
    labelled = changes.classify_by_value(paired(newer, older, e), e.keys, e.values, "razao_social", ("id_chave_cliente",))
    return labelled.select("*", _stamp(run_date))


def classify_by_value(spark: SparkSession, tables_dir: str, run_date: str | None = "2025-04-27") -> DataFrame:
    """Every company of either side labelled by name presence and changes,
    unchanged ones included, stamped with the run date."""
    return classify_by_value_of(*sides(spark, tables_dir), run_date)


def classify_by_key_of(newer: DataFrame, older: DataFrame) -> DataFrame:
    e = MESH_AUDIT
    return changes.classify_by_key(pair_sides(newer, older, e.keys, MESH_COLUMNS), e.key, MESH_COLUMNS, e.tracked)


def classify_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit diff by company key with both full row images side by side."""
    return classify_by_key_of(*sides(spark, tables_dir))


def tagged_changelog_of(newer: DataFrame, older: DataFrame, run_date: str | None) -> DataFrame:
    e = MESH_ROOT
    log = changes.tagged_changelog(paired(newer, older, e), e.keys, e.values, e.tracked)
    return log.select("*", _stamp(run_date))


def tagged_changelog(spark: SparkSession, tables_dir: str, run_date: str | None = "2025-04-27") -> DataFrame:
    """Changed companies only, tagged I, A or D and stamped with the run
    date."""
    return tagged_changelog_of(*sides(spark, tables_dir), run_date)


def sink_parquet(spark: SparkSession, tables_dir: str, run_date: str | None = "2025-04-27") -> DataFrame:
    """The tagged change log written as a Parquet table folder named for the
    table (replacing it), read back."""
    path = f"{fresh_dir(spark, 'results')}/CNPJ9"
    write_parquet_table(tagged_changelog(spark, tables_dir, run_date), path)
    return spark.read.parquet(path)


def coalesce_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged image per company, new values falling back to old ones."""
    e = MESH_ROOT
    return changes.coalesce_images(paired(*sides(spark, tables_dir), e), e.keys, e.values)


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest date of the mesh table and of the baseline, and whether a
    refresh is due."""
    return latest_dates(tables.mesh(spark, tables_dir), tables.baseline(spark, tables_dir))


def dedup_by_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per establishment composite key of the current snapshot."""
    return dedup_by_key(newest_rows(tables.mesh(spark, tables_dir)), MESH_ESTABLISHMENT_KEYS)


def scan_snapshot_pair_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current snapshot and the baseline, each at its own date, tagged
    ``side``."""
    current, base = tables.mesh(spark, tables_dir), tables.baseline(spark, tables_dir)
    s, b = side_dates(current, base)
    return read_snapshot_pair(current, base, s, b, DATE)


def diff_by_table_of(newer: DataFrame, older: DataFrame, table: str) -> DataFrame:
    """Deduplicate both sides, then apply the named table's diff: the key
    audit for ``CNPJ9`` (after one aggregate has reduced both sides to one row
    per establishment), new key pairs for ``CNPJ14``."""
    if table == "CNPJ9":
        sides = newer.withColumn(IS_LAST, F.lit(True)).unionByName(older.withColumn(IS_LAST, F.lit(False)))
        e, rows = MESH_AUDIT, dedup_by_key(sides, [IS_LAST, *MESH_ESTABLISHMENT_KEYS])
        return changes.classify_by_key(pair_tagged(rows, e.keys, MESH_COLUMNS), e.key, MESH_COLUMNS, e.tracked)
    if table == "CNPJ14":
        return changes.new_keys(newer, older, ("cnpj_raiz", "cnpj"))
    raise ValueError(f"unknown table {table!r}; expected CNPJ9 or CNPJ14")


def diff_by_table(spark: SparkSession, tables_dir: str, table: str = "CNPJ9") -> DataFrame:
    """The named table's diff of the current snapshot against the baseline."""
    return diff_by_table_of(*sides(spark, tables_dir), table)


def lookup_cached_rows_of(baseline: DataFrame, delta: DataFrame) -> DataFrame:
    """Baseline rows, of any date, of every company in ``delta``; a semi
    join, so keys never pass through the driver and repeats in the delta do
    not multiply rows."""
    return rows_with_keys(baseline, delta, ["cnpj_raiz"])


def _stored_keys(delta: DataFrame) -> DataFrame:
    """The distinct companies of ``delta``, written to the shared folder and read
    back. Read from files, they are shuffled for the join, which lets adaptive
    execution split a company with many cached rows."""
    spark = delta.sparkSession
    path = fresh_dir(spark, "delta-keys")
    delta.select("cnpj_raiz").where(F.col("cnpj_raiz").isNotNull()).distinct().write.parquet(path)
    return spark.read.parquet(path)


def lookup_cached_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached baseline rows of the companies in the value-based delta."""
    delta = classify_by_value_of(*sides(spark, tables_dir), None)
    keys = _stored_keys(delta)
    return lookup_cached_rows_of(tables.baseline(spark, tables_dir), keys)


def delta_with_cached_rows(spark: SparkSession, tables_dir: str, run_date: str | None = "2025-04-27") -> DataFrame:
    """The value-based delta followed by the cached rows of its companies,
    combined by column name.  The delta is materialised once in the shared
    checkpoint folder and read for both parts."""
    shared_dir(spark)
    delta = classify_by_value_of(*sides(spark, tables_dir), run_date).checkpoint()
    keys = _stored_keys(delta)
    cached = lookup_cached_rows_of(tables.baseline(spark, tables_dir), keys)
    return delta.unionByName(cached, allowMissingColumns=True)


def late_rows_report_of(current: DataFrame) -> DataFrame:
    """Per published date: rows, first and last load time, the next date's
    first load time, and ``late_rows``, the rows loaded after the next date
    began loading (NULL for the newest date, which has no next date).

    The first load time of each date comes from one small aggregate (one row
    per date); it enters the counting aggregate as a literal map.
    """
    firsts = sorted(
        (r[0], r[1]) for r in current.groupBy(DATE).agg(F.min("ts_carga")).where(F.col(DATE).isNotNull()).collect()
    )
    pairs = [x for (d, _), (_, t) in zip(firsts, firsts[1:]) for x in (F.lit(d), F.lit(t))]
    next_first = (
        F.try_element_at(F.create_map(*pairs), F.col(DATE)) if pairs else F.lit(None).cast("timestamp")
    )
    report = current.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts_carga").alias("first_load"),
        F.max("ts_carga").alias("last_load"),
        F.first(next_first).alias("next_first_load"),
        F.count_if(F.col("ts_carga") > next_first).alias("_late"),
    )
    late = F.when(F.col("next_first_load").isNotNull(), F.col("_late"))
    return report.select(DATE, "rows", "first_load", "last_load", "next_first_load", late.alias("late_rows"))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows loaded after the next date's rows began loading, per
    date: the rows a refresh taken at that moment would miss."""
    return late_rows_report_of(tables.mesh(spark, tables_dir))


def customer_id_changes_of(current: DataFrame) -> DataFrame:
    """Companies whose customer id changed between consecutive published
    dates: keys that have an id at both dates, where the smallest
    ``id_chave_cliente`` differs. Rows without an id are gaps, not changes.
    One scan: each row is the newer side of its own date's pair and
    the older side of the next date's pair, paired in one aggregate."""
    dates = sorted(r[0] for r in current.select(DATE).where(F.col(DATE).isNotNull()).distinct().collect())
    pairs = [x for d, n in zip(dates, dates[1:]) for x in (F.lit(d), F.lit(n))]
    prevs = [x for d, n in zip(dates, dates[1:]) for x in (F.lit(n), F.lit(d))]
    next_of = F.create_map(*pairs) if pairs else F.create_map().cast("map<int,int>")
    prev_of = F.create_map(*prevs) if prevs else F.create_map().cast("map<int,int>")
    d = F.col(DATE)
    first = dates[0] if dates else None
    tags = F.filter(
        F.array(
            F.struct(F.when(d != F.lit(first), d).alias("pair"), F.lit(True).alias("is_last")),
            F.struct(F.try_element_at(next_of, d).alias("pair"), F.lit(False).alias("is_last")),
        ),
        lambda t: t["pair"].isNotNull(),
    )
    e = MESH_ROOT
    ident = "id_chave_cliente"
    known = current.where(d.isNotNull() & F.col(ident).isNotNull())
    fanned = known.select(*e.keys, ident, F.explode(tags).alias("_t"))
    tagged = fanned.select(F.col("_t.pair").alias("snapshot_date"), *e.keys, ident, F.col("_t.is_last").alias(IS_LAST))
    paired = pair_tagged(tagged, ["snapshot_date", *e.keys], [ident])
    changed = (
        F.col(e.key).isNotNull() & in_last() & in_prev() & differs_null_safe(last(ident), prev(ident))
    )
    return paired.where(changed).select(
        "snapshot_date",
        F.try_element_at(prev_of, F.col("snapshot_date")).alias("previous_date"),
        e.key,
        prev(ident).alias("id_prev"),
        last(ident).alias("id_last"),
    )


def customer_id_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose bank customer id changed between consecutive
    published dates, with both ids."""
    return customer_id_changes_of(tables.mesh(spark, tables_dir))


def registry_mesh_reconciliation_of(registry: DataFrame, current: DataFrame) -> DataFrame:
    """Companies whose published name or status differs (NULL as a value)
    from the registry's head-office row of the same date.

    Each source is reduced to one row per (date, company) by its own rule:
    the registry's head-office survivor and the published snapshot's
    head-office survivor as in the mesh diffs, since branches may carry a
    trade name.  Both aggregates hash-partition on
    ``(date, company)``, so the inner join that compares them adds no
    shuffle.  The registry scan reads only the published dates.
    """
    dates = sorted(r[0] for r in current.select(DATE).where(F.col(DATE).isNotNull()).distinct().collect())
    reg_rows = registry.where(F.col("anomesdia").isin(*[f"{d:08d}" for d in dates]) & ROOT.filter_condition()).select(
        F.col("anomesdia").cast("int").alias("snapshot_date"),
        F.col("num_cpfcnpj"),
        F.col("des_nome_cliente_razao_social").alias("registry_name"),
        F.col("des_cpfcnpj_status").alias("registry_status"),
    )
    reg = dedup_by_key(reg_rows, ["snapshot_date", "num_cpfcnpj"], ["registry_name", "registry_status"])
    pub_rows = current.where(F.col(DATE).isNotNull() & (F.col("cnpj_ordem") == "0001")).select(
        F.col(DATE).alias("snapshot_date"),
        F.col("cnpj_raiz").alias("num_cpfcnpj"),
        F.col("razao_social").alias("mesh_name"),
        F.col("id_chave_cliente"),
        F.col("status_cnpj").alias("mesh_status"),
    )
    pub = dedup_by_key(pub_rows, ["snapshot_date", "num_cpfcnpj"], ["mesh_name", "id_chave_cliente", "mesh_status"])
    both = reg.join(pub, ["snapshot_date", "num_cpfcnpj"], "inner")
    differs = differs_null_safe("registry_name", "mesh_name") | differs_null_safe("registry_status", "mesh_status")
    return both.where(differs).select(
        "snapshot_date", "num_cpfcnpj", "registry_name", "mesh_name", "registry_status", "mesh_status"
    )


def registry_mesh_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose published name or status disagrees with the registry
    on the same date."""
    return registry_mesh_reconciliation_of(tables.registry(spark, tables_dir), tables.mesh(spark, tables_dir))


def customer_id_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows whose two customer id columns disagree, NULL counting as
    a value, with the number of rows behind each pair of ids."""
    ids = ["id_chave_cliente", "id_cliente"]
    rows = tables.mesh(spark, tables_dir).where(differs_null_safe(*ids))
    return rows.groupBy(DATE, "cnpj_raiz", *ids).agg(F.count(F.lit(1)).alias("rows"))


# Column maps ------------------------------------------------------------

# Named maps from the published snapshot's columns to the registry's.
COLUMN_MAPS: dict[str, tuple[tuple[str, str], ...]] = {
    "CNPJ9": (
        ("data", "anomesdia"),
        ("cnpj9", "num_cpfcnpj"),
        ("razao_social", "des_nome_cliente_razao_social"),
        ("status_cnpj", "des_cpfcnpj_status"),
    ),
    "CNPJ14": (
        ("data", "anomesdia"),
        ("cnpj_raiz", "num_cpfcnpj"),
        ("cnpj", "num_cpfcnpj14"),
        ("cnpj_ordem", "filial"),
        ("razao_social", "des_nome_cliente_razao_social"),
        ("status_cnpj", "des_cpfcnpj_status"),
    ),
}


def map_columns_of(df: DataFrame, column_map: str | Sequence[tuple[str, str]]) -> DataFrame:
    """Conform ``df`` to a column map: the name of one in ``COLUMN_MAPS`` or
    the caller's own ``(source, target)`` pairs.  Unmapped columns are
    dropped and an integer date mapped to ``anomesdia`` becomes its
    eight-digit text.  An unknown map name is a ``ValueError``."""
    if isinstance(column_map, str):
        if column_map not in COLUMN_MAPS:
            raise ValueError(f"unknown column map {column_map!r}; expected one of {sorted(COLUMN_MAPS)}")
        pairs = COLUMN_MAPS[column_map]
    else:
        pairs = tuple(column_map)
    types = dict(df.dtypes)
    cols = []
    for source, target in pairs:
        c = F.col(source)
        if target == "anomesdia" and types[source] != "string":
            c = F.format_string("%08d", c)
        cols.append(c.alias(target))
    return df.select(*cols)


def map_columns(spark: SparkSession, tables_dir: str, name: str = "CNPJ14") -> DataFrame:
    """The current mesh snapshot under the registry's column names."""
    return map_columns_of(newest_rows(tables.mesh(spark, tables_dir)), name)
