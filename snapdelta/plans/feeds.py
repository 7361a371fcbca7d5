"""Entity snapshots and the downstream feeds built from them.

A delta feed compares the entity snapshot of the newer date ``L`` with that
of the older date ``P`` and keeps new keys and keys whose tracked columns
changed, then attaches the downstream id of each key.  A full feed is the
entity snapshot of ``L`` with its ids.  Plan per delta feed: one scan of the
two dates, one aggregate (deduplication and pairing together), one left join
to the crosswalk.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.entities import BRANCH, REGISTRY_ENTITIES, ROOT, Entity, registry_entity
from snapdelta.functions.dates import snapshot_date_text
from snapdelta.functions.names import composed, single_spaced
from snapdelta.operators import changes
from snapdelta.operators.catalog import collect_dates, date_value, on_dates, resolve_pair, resolve_requests
from snapdelta.operators.dedup import dedup_by_key
from snapdelta.operators.enrich import attach_external_id
from snapdelta.operators.pairing import IS_LAST, in_last, in_prev, last, pair_dates, pair_tagged, prev
from snapdelta.session import fresh_dir
from snapdelta.sources import tables
from snapdelta.sources.parquet import write_parquet_table
from snapdelta.sources.text import READ_OPTIONS, read_text_table, write_text_table

log = logging.getLogger(__name__)

DATE = "anomesdia"


def entity_rows(snapshots: DataFrame, entity: Entity, date: int) -> DataFrame:
    """The entity's rows of one date, filtered and projected, repeats kept."""
    rows = snapshots.where(F.col(DATE) == snapshot_date_text(date))
    cond = entity.filter_condition()
    if cond is not None:
        rows = rows.where(cond)
    return rows.select(*entity.columns)


def entity_snapshot(snapshots: DataFrame, entity: Entity, date: int) -> DataFrame:
    """One row per key at ``date``: the row smallest by tracked then carried
    columns, NULLs last; all NULL keys form one group.  The row filter applies
    before the choice."""
    return dedup_by_key(entity_rows(snapshots, entity, date), entity.keys, entity.values)


def paired_snapshots(snapshots: DataFrame, entity: Entity, last: int, prev: int) -> DataFrame:
    """Both dates' entity snapshots paired by key (see ``pairing``)."""
    return pair_dates(
        snapshots,
        entity.keys,
        entity.values,
        DATE,
        f"{last:08d}",
        f"{prev:08d}",
        entity.filter_condition(),
    )


def upsert_delta(
    snapshots: DataFrame, entity: Entity, last: int, prev: int, null_safe: bool = False, operation: str | None = None
) -> DataFrame:
    """New keys of ``last`` plus keys whose tracked columns differ from
    ``prev`` (NULL never differs unless ``null_safe``); values of ``last``."""
    paired = paired_snapshots(snapshots, entity, last, prev)
    return changes.upserts(paired, entity.keys, entity.values, entity.tracked, null_safe, operation)


def delta_feed(
    snapshots: DataFrame, crosswalk: DataFrame, entity: Entity, last: int, prev: int, null_safe: bool = False
) -> DataFrame:
    """The upsert delta with the downstream id of each key."""
    return attach_external_id(upsert_delta(snapshots, entity, last, prev, null_safe), crosswalk, entity)


def full_feed(snapshots: DataFrame, crosswalk: DataFrame, entity: Entity, last: int) -> DataFrame:
    """The entity snapshot of ``last`` with the downstream id of each key."""
    return attach_external_id(entity_snapshot(snapshots, entity, last), crosswalk, entity)


def feed(
    snapshots: DataFrame,
    crosswalk: DataFrame,
    entity: Entity,
    mode: str = "delta",
    last: int | None = None,
    previous: int | None = None,
    dates: list[int] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Resolve the dates of one run (one date query unless ``dates`` is
    given) and build its feed.  Pins of ``None`` or ``0`` are unset."""
    if dates is None:
        dates = collect_dates(snapshots, DATE)
    chosen = resolve_pair(dates, mode, last, previous)
    if mode == "full":
        return full_feed(snapshots, crosswalk, entity, chosen.last)
    return delta_feed(snapshots, crosswalk, entity, chosen.last, chosen.prev, null_safe)


def publish_feed(spark: SparkSession, result: DataFrame, out_dir: str) -> DataFrame:
    """Replace ``out_dir`` with the feed as exact delimited text and return
    what reading it back gives."""
    write_text_table(result, out_dir)
    return read_text_table(spark, out_dir, result.columns)


# Jobs over a folder of input tables -------------------------------------


def branch_delta_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments new or renamed at the newest snapshot, with their ids,
    written as delimited text to a fresh branch output folder."""
    snaps = tables.registry(spark, tables_dir)
    result = feed(snaps, tables.crosswalk(spark, tables_dir, BRANCH.base), BRANCH, "delta")
    return publish_feed(spark, result, fresh_dir(spark, "feeds/CNPJ14"))


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company delta feed written as delimited text with a header into a
    fresh root output folder (replacing it), read back as strings."""
    snaps = tables.registry(spark, tables_dir)
    result = feed(snaps, tables.crosswalk(spark, tables_dir, ROOT.base), ROOT, "delta")
    return publish_feed(spark, result, fresh_dir(spark, "feeds/CNPJ9"))


def root_full_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company of the newest snapshot (head-office row) with its ids,
    written as delimited text to a fresh root output folder."""
    snaps = tables.registry(spark, tables_dir)
    result = feed(snaps, tables.crosswalk(spark, tables_dir, ROOT.base), ROOT, "full")
    return publish_feed(spark, result, fresh_dir(spark, "feeds/CNPJ9"))


def branch_full_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every establishment of the newest snapshot with its ids, written as
    delimited text to a fresh branch output folder."""
    snaps = tables.registry(spark, tables_dir)
    result = feed(snaps, tables.crosswalk(spark, tables_dir, BRANCH.base), BRANCH, "full")
    return publish_feed(spark, result, fresh_dir(spark, "feeds/CNPJ14"))


def pinned_delta_feed(
    spark: SparkSession, tables_dir: str, last: int = 20250426, previous: int = 20250308
) -> DataFrame:
    """Net company changes between two chosen dates; dates between them have
    no effect.  A pinned date without a snapshot is a ``ValueError``."""
    snaps = tables.registry(spark, tables_dir)
    return feed(snaps, tables.crosswalk(spark, tables_dir, ROOT.base), ROOT, "delta", last, previous)


def null_safe_delta_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company delta feed that also reports names cleared to NULL or filled
    in from NULL."""
    snaps = tables.registry(spark, tables_dir)
    return feed(snaps, tables.crosswalk(spark, tables_dir, ROOT.base), ROOT, "delta", null_safe=True)


def stamp_processing_date(spark: SparkSession, tables_dir: str, run_date: str | None = "2025-04-27") -> DataFrame:
    """The company delta feed stamped with the run's processing date
    (``None`` stamps the current date; every row carries the same date)."""
    snaps = tables.registry(spark, tables_dir)
    result = feed(snaps, tables.crosswalk(spark, tables_dir, ROOT.base), ROOT, "delta")
    stamp = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    return result.withColumn("data_processamento", stamp)


def _newest_pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int, int]:
    snaps = tables.registry(spark, tables_dir)
    chosen = resolve_pair(collect_dates(snaps, DATE), "delta")
    return snaps, chosen.last, chosen.prev


def upsert_delta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted plus renamed companies between the two newest snapshots."""
    snaps, last, prev = _newest_pair(spark, tables_dir)
    return upsert_delta(snaps, ROOT, last, prev)


def label_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company upsert delta labelled ``INSERT`` or ``UPDATE``."""
    snaps, last, prev = _newest_pair(spark, tables_dir)
    return upsert_delta(snaps, ROOT, last, prev, operation="operation")


def inserted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies of the newest snapshot whose key the one before lacks."""
    snaps, last, prev = _newest_pair(spark, tables_dir)
    return changes.inserted(paired_snapshots(snaps, ROOT, last, prev), ROOT.keys, ROOT.values)


def updated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies in both newest snapshots whose legal name changed."""
    snaps, last, prev = _newest_pair(spark, tables_dir)
    return changes.updated(paired_snapshots(snaps, ROOT, last, prev), ROOT.keys, ROOT.values, ROOT.tracked)


def status_only_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose status changed while the name did not."""
    snaps, last, prev = _newest_pair(spark, tables_dir)
    paired = paired_snapshots(snaps, ROOT, last, prev)
    return changes.status_only_changes(paired, ROOT.key, ROOT.tracked[0], ROOT.carried[0])


def entity_rows_of(rows: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Rows fanned out to every single-key registry entity that accepts them,
    as ``(entity, key, <tracked>, status)`` plus the date column when
    present; an entity's row filter decides.  One scan serves all
    entities."""
    names = F.array(*[F.lit(e.name) for e in entities])

    def accepts(n):
        ok = F.lit(False)
        for e in entities:
            cond = e.filter_condition()
            ok = ok | ((n == e.name) & (F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True)))
        return ok

    def per_entity(pick) -> Column:
        out = None
        for e in entities:
            value = F.col(pick(e))
            out = F.when(F.col("entity") == e.name, value) if out is None else out.when(F.col("entity") == e.name, value)
        return out

    fanned = rows.select("*", F.explode(F.filter(names, accepts)).alias("entity"))
    tracked = list(entities[0].tracked)
    dates = [DATE] if DATE in rows.columns else []
    return fanned.select(
        "entity", per_entity(lambda e: e.key).alias("key"), *tracked, per_entity(lambda e: e.carried[0]).alias("status"), *dates
    )


def for_each_entity(counts: DataFrame) -> DataFrame:
    """Counts per entity with a row for both entities, zeros where nothing was counted."""
    names = counts.sparkSession.createDataFrame([(ROOT.name,), (BRANCH.name,)], "entity string")
    return names.join(counts, "entity", "left").fillna(0)


def _paired_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two newest snapshots paired by entity and key, from one scan and one
    aggregate for both entities."""
    snaps, last_date, prev_date = _newest_pair(spark, tables_dir)
    rows = snaps.where(F.col(DATE).isin(f"{last_date:08d}", f"{prev_date:08d}"))
    fanned = entity_rows_of(rows, [ROOT, BRANCH]).withColumn(IS_LAST, F.col(DATE) == f"{last_date:08d}")
    return pair_tagged(fanned, ["entity", "key"], [*ROOT.tracked, "status"])


def change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, renamed, removed and unchanged keys per entity."""
    counts = changes.change_counts(_paired_entities(spark, tables_dir), "key", ROOT.tracked, by=["entity"])
    return for_each_entity(counts.select("entity", "inserted", "updated", "deleted", "unchanged"))


def cosmetic_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renames in which only case, spacing or the Unicode normal form changed,
    with a flag for each of the three.

    A flag tells whether the names still differ once the other two are evened
    out. Only renamed keys reach the normal form, which Spark has no built-in
    function for."""
    renamed = _paired_entities(spark, tables_dir).where(in_last() & in_prev() & changes.tracked_differs(ROOT.tracked))
    name = ROOT.tracked[0]

    def differ(*even: Callable[[Column], Column]) -> Column:
        old, new = prev(name), last(name)
        for step in even:
            old, new = step(old), step(new)
        return old != new

    return renamed.where(~differ(F.lower, single_spaced, composed)).select(
        "entity", F.col("key").alias("entity_key"), prev(name).alias("name_prev"), last(name).alias("name_last"),
        differ(single_spaced, composed).alias("case_differs"),
        differ(F.lower, composed).alias("spacing_differs"),
        differ(F.lower, single_spaced).alias("form_differs"),
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per (older status, newer status) pair."""
    snaps, last, prev = _newest_pair(spark, tables_dir)
    return changes.status_transitions(paired_snapshots(snaps, ROOT, last, prev), ROOT.key, ROOT.carried[0])


def branch_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments per (older status, newer status) pair, for example
    open establishments that closed."""
    snaps, last, prev = _newest_pair(spark, tables_dir)
    paired = paired_snapshots(snaps, BRANCH, last, prev)
    return changes.status_transitions(paired, BRANCH.key, BRANCH.carried[0]).withColumnRenamed(
        "companies", "establishments"
    )


def feed_replay_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where replaying the delta feed onto the previous company snapshot
    does not give the newest one.

    The replay keeps every key of the previous snapshot and takes the newer
    name for keys the delta feed reports.  Disagreements with the newest
    snapshot are keys the feed cannot remove (``not_removed``) and names
    cleared to or filled in from NULL (``name_not_updated``).  Only non-NULL
    keys are compared; the whole check is one pairing aggregate.
    """
    snaps, last_date, prev_date = _newest_pair(spark, tables_dir)
    paired = paired_snapshots(snaps, ROOT, last_date, prev_date)
    name = ROOT.tracked[0]
    reported = in_last() & (~in_prev() | changes.tracked_differs(ROOT.tracked))
    replayed = F.when(reported, last(name)).otherwise(F.col("_p")[name])
    in_replay = in_prev() | reported
    reason = (
        F.when(in_replay & ~in_last(), F.lit("not_removed"))
        .when(in_replay & in_last() & ~replayed.eqNullSafe(last(name)), F.lit("name_not_updated"))
    )
    checked = paired.where(F.col(ROOT.key).isNotNull()).select(
        ROOT.key, replayed.alias("replayed_name"), last(name).alias("last_name"), reason.alias("reason")
    )
    return checked.where(F.col("reason").isNotNull())


def entity_snapshot_job(
    spark: SparkSession, tables_dir: str, entity: str = "CNPJ9", date: int = 20250405
) -> DataFrame:
    """One entity at one date, one row per key."""
    return entity_snapshot(tables.registry(spark, tables_dir), registry_entity(entity), date)


# Run requests -----------------------------------------------------------


def resolve_snapshot_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run request: the dates to compare, or why it cannot run."""
    snaps = tables.registry(spark, tables_dir)
    resolved = resolve_requests(tables.run_requests(spark, tables_dir), collect_dates(snaps, DATE))
    return resolved.select("request_id", "base", "type_process", "last_date", "prev_date", "outcome")


#: About so many rows of all requests are sorted by one task.
TASK_ROWS = 300_000
FEED_COLUMNS = ["request_id", "base", "entity_key", "des_nome_cliente_razao_social", "status", "id_chave_dynamics"]


def _requested_rows(snapshots: DataFrame, resolved: list, known: Mapping[str, Entity], date_column: str) -> DataFrame:
    """The rows of every resolved request, of any entity in ``known``, from one
    scan of the snapshots: ``request_id``, ``base``, ``entity_key``, the tracked
    columns as ``t0``, ``t1`` and so on, and the carried ones as ``c0``, ``c1``.

    Requests asking for the same rows (entity, mode and dates) share one
    job.  Each row of a needed date is tagged with every (job, side) that
    uses its date and whose entity accepts the row (company jobs take
    head-office rows only), and fanned out.  One aggregate on
    ``(job, base, entity_key)`` then deduplicates and pairs all jobs at
    once: full jobs keep every key of their date, delta jobs the new keys and
    those of which a tracked column differs.  Each job's rows then fan out to
    its request ids.  Tags enter the plan as literal maps sized by the number
    of requests.

    Tasks sort rows to aggregate them, and a file may hand one task many
    millions.  So tagged rows are counted and first dealt out in parts of about
    ``TASK_ROWS``, by key and tracked values, since one key may hold a tenth of them.
    """
    entities = {r["base"]: known[r["base"]] for r in resolved}
    # Requests asking for the same feed are paired once and fanned out after.
    shapes: dict[tuple, list[int]] = {}
    for r in resolved:
        shape = (r["base"], r["type_process"] == "full", r["last_date"], r["prev_date"])
        shapes.setdefault(shape, []).append(int(r["request_id"]))
    tags: dict[int, list] = {}
    full: dict[int, bool] = {}
    requests_of: dict[int, list[int]] = {}
    for job, ((base, is_full, last_date, prev_date), rids) in enumerate(sorted(shapes.items(), key=lambda kv: kv[1])):
        full[job] = is_full
        requests_of[job] = rids
        tags.setdefault(last_date, []).append((job, True, base))
        if not is_full:
            tags.setdefault(prev_date, []).append((job, False, base))
    tag_type = "array<struct<job:int,is_last:boolean,base:string>>"
    tag_map = F.create_map(
        *[
            x
            for date, ts in sorted(tags.items())
            for x in (
                F.lit(date),
                F.array(
                    *[
                        F.struct(F.lit(job).alias("job"), F.lit(side).alias("is_last"), F.lit(base).alias("base"))
                        for job, side, base in ts
                    ]
                ).cast(tag_type),
            )
        ]
    )

    def accepts(t):
        ok = F.lit(False)
        for base, entity in entities.items():
            cond = entity.filter_condition()
            ok = ok | ((t["base"] == base) & (F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True)))
        return ok

    def per_base(pick: Callable[[Entity], Sequence[str]], i: int) -> Column:
        """The ``i``-th of some columns of the row's entity, NULL if it has fewer."""
        found = [(base, pick(entity)[i]) for base, entity in entities.items() if i < len(pick(entity))]
        out = F.when(F.col("_t.base") == found[0][0], F.col(found[0][1]))
        for base, column in found[1:]:
            out = out.when(F.col("_t.base") == base, F.col(column))
        return out

    tracked = [f"t{i}" for i in range(max(len(e.tracked) for e in entities.values()))]
    carried = [f"c{i}" for i in range(max(len(e.carried) for e in entities.values()))]
    rows = snapshots.where(on_dates(snapshots, sorted(tags), date_column))
    own_tags = F.filter(F.try_element_at(tag_map, date_value(snapshots, date_column)), accepts)
    tagged = rows.select("*", F.explode(own_tags).alias("_t")).select(
        F.col("_t.job").alias("job"),
        F.col("_t.base").alias("base"),
        per_base(lambda e: [e.key], 0).alias("entity_key"),
        *[per_base(lambda e: e.tracked, i).alias(c) for i, c in enumerate(tracked)],
        *[per_base(lambda e: e.carried, i).alias(c) for i, c in enumerate(carried)],
        F.col("_t.is_last").alias(IS_LAST),
    )
    parts = -(-tagged.count() // TASK_ROWS)
    if parts > 1:
        tagged = tagged.repartition(parts, "job", "entity_key", *tracked)
    paired = pair_tagged(tagged, ["job", "base", "entity_key"], [*tracked, *carried])
    full_map = F.create_map(*[x for job, f in sorted(full.items()) for x in (F.lit(job), F.lit(f))])
    is_full = F.coalesce(F.try_element_at(full_map, F.col("job")), F.lit(False))
    keep = in_last() & (is_full | ~in_prev() | changes.tracked_differs(tracked))
    rid_map = F.create_map(
        *[x for job, rids in sorted(requests_of.items()) for x in (F.lit(job), F.array(*[F.lit(r).cast("bigint") for r in rids]))]
    )
    request_ids = F.try_element_at(rid_map, F.col("job")).alias("request_ids")
    return paired.where(keep).select(request_ids, "base", "entity_key", *[last(c).alias(c) for c in [*tracked, *carried]])


def request_feeds(
    snapshots: DataFrame,
    resolved: list,
    crosswalks: dict[str, DataFrame],
    known: Mapping[str, Entity] = REGISTRY_ENTITIES,
    date_column: str = DATE,
) -> DataFrame:
    """The feeds of every resolved request, of any entity in ``known``, from
    one scan of the snapshots and one join to the union of the crosswalks.

    All tracked columns are compared.  The feed shows an entity's first tracked
    column as its name and its first carried column as its status."""
    rows = _requested_rows(snapshots, resolved, known, date_column)
    status = F.col("c0") if "c0" in rows.columns else F.lit(None).cast("string")
    out = rows.select("request_ids", "base", "entity_key", F.col("t0").alias(ROOT.tracked[0]), status.alias("status"))
    ids = None
    for base in sorted({r["base"] for r in resolved}):
        part = crosswalks[base].select(
            F.lit(base).alias("base"), F.col(known[base].key).alias("entity_key"), F.col(known[base].id_column).alias("id_chave_dynamics")
        )
        ids = part if ids is None else ids.unionByName(part)
    enriched = out.join(ids, ["base", "entity_key"], "left")
    return enriched.select(F.explode("request_ids").alias("request_id"), *FEED_COLUMNS[1:])


def runnable(report: DataFrame) -> list:
    """The requests of a resolution report that can run; the others are logged with their reason."""
    ok = []
    for r in report.collect():
        if r["outcome"] == "ok":
            ok.append(r)
        else:
            log.warning("request %s (%s, %s) not run: %s", r["request_id"], r["base"], r["type_process"], r["outcome"])
    return ok


REPORT_COLUMNS = ("request_id", "base", "type_process", "last_date", "prev_date", "outcome")


def run_entity_requests(
    snapshots: DataFrame, requests: DataFrame, entity: Entity, date_column: str, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Run the requests of one entity that the caller describes, over its own
    snapshot table.

    Requests of other entities are left alone.  The rows keep the entity's own
    columns: key, tracked and carried.  They are written below ``out_dir`` as
    Parquet, one folder per request, next to the report that gives the reason
    for every request that did not run.  Returns both, read back.
    """
    spark = snapshots.sparkSession
    own = requests.where(F.col("base") == entity.base)
    report = resolve_requests(own, collect_dates(snapshots, date_column), [entity.base]).select(*REPORT_COLUMNS)
    write_parquet_table(report, f"{out_dir}/report")
    report = spark.read.schema(report.schema).parquet(f"{out_dir}/report")
    ok = runnable(report)
    kinds = {f.name: f.dataType.simpleString() for f in snapshots.schema}
    schema = ", ".join(["request_id bigint", *[f"`{c}` {kinds[c]}" for c in entity.columns]])
    if not ok:
        return spark.createDataFrame([], schema), report
    rows = _requested_rows(snapshots, ok, {entity.base: entity}, date_column)
    values = [F.col(f"t{i}").alias(c) for i, c in enumerate(entity.tracked)] + [F.col(f"c{i}").alias(c) for i, c in enumerate(entity.carried)]
    feed = rows.select(F.explode("request_ids").alias("request_id"), F.col("entity_key").alias(entity.key), *values)
    write_parquet_table(feed, f"{out_dir}/rows", partition_by=("request_id",))
    return spark.read.schema(schema).parquet(f"{out_dir}/rows").select("request_id", *entity.columns), report


#: Bank accounts as the published snapshots show them, one per customer id.
ACCOUNT = Entity(
    name="account", base="CONTA", keys=("id_chave_cliente",), tracked=("razao_social", "cnpj_raiz"), carried=("status_cnpj",)
)


def custom_entity_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The submitted requests for bank accounts, an entity with its own
    snapshot table, key and compared columns and without downstream ids."""
    out = fresh_dir(spark, "runs")
    return run_entity_requests(tables.mesh(spark, tables_dir), tables.run_requests(spark, tables_dir), ACCOUNT, "data", out)[0]


def run_requests(
    spark: SparkSession,
    snapshots: DataFrame,
    requests: DataFrame,
    crosswalks: dict[str, DataFrame],
    out_dir: str,
    entities: Mapping[str, Entity] = REGISTRY_ENTITIES,
    date_column: str = DATE,
) -> tuple[DataFrame, DataFrame]:
    """Run every submitted request from one extraction.

    ``entities`` maps the names that requests use to what they compare; the
    caller may describe its own, with a crosswalk under the same name (see
    ``run_entity_requests`` for one with its own snapshot table).

    One date query resolves all requests; the resolved request list (a run
    configuration, one row per request) is read on the driver to build the
    tags.  The feeds of all requests come from one scan and one aggregate
    (see ``request_feeds``) and are written in one job as delimited text
    partitioned by request, so each request's feed lands in its own folder.
    Returns the feed rows read back and the resolution report, whose
    rejected and skipped requests are also logged.
    """
    report = resolve_requests(requests, collect_dates(snapshots, date_column), list(entities)).select(*REPORT_COLUMNS)
    ok = runnable(report)
    if not ok:
        empty = ", ".join(f"{c} {'bigint' if c == 'request_id' else 'string'}" for c in FEED_COLUMNS)
        return spark.createDataFrame([], empty), report
    write_text_table(request_feeds(snapshots, ok, crosswalks, entities, date_column), out_dir, partition_by=("request_id",))
    columns = ", ".join(f"{c} string" for c in FEED_COLUMNS[1:])
    reader = spark.read.options(**READ_OPTIONS).schema(f"{columns}, request_id bigint")
    filled = {int(part[len("request_id=") :]) for name in reader.csv(out_dir).inputFiles() for part in name.split("/") if part.startswith("request_id=")}
    for r in ok:
        if r["request_id"] not in filled:
            # An empty feed still gets its folder, with a header.
            nothing = spark.createDataFrame([], columns).coalesce(1)
            write_text_table(nothing, f"{out_dir}/request_id={r['request_id']}")
    return reader.csv(out_dir).select(*FEED_COLUMNS), report


def multi_entity_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry point: every submitted request's feed, each written to its own
    folder below a fresh run folder, returned as one tagged table."""
    snaps = tables.registry(spark, tables_dir)
    xws = {base: tables.crosswalk(spark, tables_dir, base) for base in ("CNPJ9", "CNPJ14")}
    out = fresh_dir(spark, "runs")
    result, report = run_requests(spark, snaps, tables.run_requests(spark, tables_dir), xws, f"{out}/feeds")
    report.write.mode("overwrite").parquet(f"{out}/report")
    return result
