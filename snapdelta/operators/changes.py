"""Change classification over paired sides (see ``pairing``).

Four definitions of a change coexist and must stay distinct:

* the upsert delta (``upserts``): new keys plus keys whose tracked values
  differ, NULL never differing; removals are not reported;
* the tagged change log (``tagged_changelog``): ``I``/``A``/``D`` by key
  presence, changed keys only;
* the value classification (``classify_by_value``): presence judged by
  whether the name is NULL, unchanged keys kept with a NULL action;
* the key audit (``classify_by_key``): presence judged by the key, both row
  images side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdelta.functions.compare import any_differs, differs, differs_null_safe
from snapdelta.operators.pairing import in_last, in_prev, last, prev


def tracked_differs(tracked: Sequence[str], null_safe: bool = False) -> Column:
    """Any tracked column differs between the two sides."""
    return any_differs([(last(c), prev(c)) for c in tracked], null_safe=null_safe)


def _key_cols(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def inserted(paired: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows of the newer side whose key the older side lacks."""
    return paired.where(in_last() & ~in_prev()).select(*_key_cols(keys), *[last(v).alias(v) for v in values])


def updated(
    paired: DataFrame, keys: Sequence[str], values: Sequence[str], tracked: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Keys on both sides whose tracked columns differ; newer values."""
    cond = in_last() & in_prev() & tracked_differs(tracked, null_safe)
    return paired.where(cond).select(*_key_cols(keys), *[last(v).alias(v) for v in values])


def deleted(paired: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows of the older side whose key the newer side lacks; older values."""
    return paired.where(in_prev() & ~in_last()).select(*_key_cols(keys), *[prev(v).alias(v) for v in values])


def upserts(
    paired: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    tracked: Sequence[str],
    null_safe: bool = False,
    operation: str | None = None,
) -> DataFrame:
    """Inserted plus updated rows with newer values, in one filter.

    ``operation`` names an optional column labelling each row ``INSERT`` or
    ``UPDATE``.
    """
    cond = in_last() & (~in_prev() | tracked_differs(tracked, null_safe))
    cols = [*_key_cols(keys), *[last(v).alias(v) for v in values]]
    if operation:
        cols.append(F.when(in_prev(), F.lit("UPDATE")).otherwise(F.lit("INSERT")).alias(operation))
    return paired.where(cond).select(*cols)


def tagged_changelog(
    paired: DataFrame, keys: Sequence[str], values: Sequence[str], tracked: Sequence[str], action: str = "acao"
) -> DataFrame:
    """Changed keys only: ``I`` (newer values), ``D`` (older values), ``A``
    (newer values) when a tracked column differs, NULL never differing."""
    acao = (
        F.when(~in_prev(), F.lit("I"))
        .when(~in_last(), F.lit("D"))
        .when(tracked_differs(tracked), F.lit("A"))
    )
    tagged = paired.select("*", acao.alias(action)).where(F.col(action).isNotNull())
    return tagged.select(
        *_key_cols(keys),
        *[F.when(F.col(action) == "D", prev(v)).otherwise(last(v)).alias(v) for v in values],
        F.col(action),
    )


def classify_by_value(
    paired: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    name: str,
    other_tracked: Sequence[str],
    action: str = "acao",
) -> DataFrame:
    """Every key labelled by whether its *name* is present on each side:
    ``I`` new name where the old is NULL or absent, ``D`` the reverse, ``A``
    when names or other tracked columns differ (NULL never differs), else
    NULL.  Values take the newer side, falling back to the older."""
    new_name, old_name = last(name), prev(name)
    acao = (
        F.when(new_name.isNotNull() & old_name.isNull(), F.lit("I"))
        .when(new_name.isNull() & old_name.isNotNull(), F.lit("D"))
        .when(differs(new_name, old_name) | tracked_differs(other_tracked), F.lit("A"))
    )
    return paired.select(
        *_key_cols(keys),
        *[F.coalesce(last(v), prev(v)).alias(v) for v in values],
        acao.alias(action),
    )


def classify_by_key(
    paired: DataFrame, key: str, columns: Sequence[str], tracked: Sequence[str], action: str = "acao"
) -> DataFrame:
    """Key audit: ``I`` when only the newer side has the (non-NULL) key, ``E``
    when only the older side has it, ``A`` when both do and a tracked column
    differs (NULL never differs), else NULL.  NULL-key rows stand alone with a
    NULL action.  Each column ``c`` appears as ``c_last`` and ``c_prev``."""
    k = F.col(key)
    acao = (
        F.when(k.isNull(), F.lit(None).cast("string"))
        .when(in_last() & ~in_prev(), F.lit("I"))
        .when(in_prev() & ~in_last(), F.lit("E"))
        .when(tracked_differs(tracked), F.lit("A"))
    )
    return paired.select(
        k.alias(key),
        acao.alias(action),
        *[last(c).alias(f"{c}_last") for c in columns],
        *[prev(c).alias(f"{c}_prev") for c in columns],
    )


def new_keys(newer: DataFrame, older: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples of ``newer`` that ``older`` lacks, in one
    aggregate.  A tuple with a NULL part never matches and is output once."""
    keys = list(keys)
    tagged = newer.select(*keys, F.lit(True).alias("_new")).unionByName(older.select(*keys, F.lit(False).alias("_new")))
    seen = tagged.groupBy(*keys).agg(F.bool_or("_new").alias("_in_new"), F.bool_or(~F.col("_new")).alias("_in_old"))
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return seen.where(F.col("_in_new") & (~F.col("_in_old") | null_part)).select(*keys)


def coalesce_images(paired: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One merged image per key: newer values, falling back to older ones."""
    return paired.select(*_key_cols(keys), *[F.coalesce(last(v), prev(v)).alias(v) for v in values])


def status_only_changes(paired: DataFrame, key: str, name: str, status: str) -> DataFrame:
    """Keys on both sides whose name is unchanged (NULL equal to NULL) while
    the status differs, NULL being a status of its own."""
    cond = (
        F.col(key).isNotNull() & in_last() & in_prev()
        & last(name).eqNullSafe(prev(name))
        & differs_null_safe(last(status), prev(status))
    )
    return paired.where(cond).select(
        F.col(key), last(name).alias(name), prev(status).alias("status_prev"), last(status).alias("status_last")
    )


def change_counts(paired: DataFrame, key: str, tracked: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Inserted, updated, deleted and unchanged key counts in one aggregate,
    per value of the ``by`` columns."""
    both = in_last() & in_prev()
    changed = tracked_differs(tracked)
    return paired.groupBy(*by).agg(
        F.count_if(in_last() & ~in_prev()).alias("inserted"),
        F.count_if(both & changed).alias("updated"),
        F.count_if(in_prev() & ~in_last()).alias("deleted"),
        F.count_if(both & ~changed & F.col(key).isNotNull()).alias("unchanged"),
    )


def status_transitions(paired: DataFrame, key: str, status: str) -> DataFrame:
    """Companies per (older status, newer status) over keys on both sides."""
    both = paired.where(F.col(key).isNotNull() & in_last() & in_prev())
    return both.groupBy(prev(status).alias("status_prev"), last(status).alias("status_last")).agg(
        F.count(F.lit(1)).alias("companies")
    )
