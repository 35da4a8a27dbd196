"""Keyed table maintenance as pure functions from old state to new state.

Plain Parquet tables have no MERGE, UPDATE or DELETE, and Spark enforces no
keys, so these operators do: each takes the stored table and the incoming rows
and returns the new table (or the rows to append). Callers write the result to
a new location rather than over the table being read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the smallest by ``order``, then by the other columns.

    Implemented as ``min`` over a struct so the choice is made by partial
    (map-side) aggregation: a key holding a third of all rows is reduced on
    every partition before the shuffle instead of being sorted in one task.
    Descending order is expressed by negating a numeric column.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in others],
    )
    picked = df.groupBy(*keys).agg(F.min(packed).alias("__first"))
    return picked.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in others]).select(*df.columns)


def insert_if_absent(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Rows to add: the first incoming row per key, for keys not in ``target``."""
    return first_per_key(incoming, keys, order).join(target.select(*keys), list(keys), "left_anti")


def not_preceded(incoming: DataFrame, stored: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` for which ``stored`` holds no version that comes before by ``order``.

    When versions arrive out of order, storing these rows is enough for
    :func:`first_per_key` to find the first version of all.
    """
    earlier = stored.select(F.col(key).alias("__key"), F.struct(*order).alias("__version"))
    precedes = (F.col("__key") == F.col(key)) & (F.col("__version") < F.struct(*order))
    return incoming.join(earlier, precedes, "left_anti")


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_values: Mapping[str, Column] | None = None,
    matched_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Insert new keys and overwrite ``update_cols`` of matched keys, even with NULL.

    Unmatched target rows are kept unchanged. New keys take ``update_cols``
    from ``incoming`` and other columns from ``insert_values`` (NULL when not
    given). ``matched_values`` sets further columns on matched and inserted
    rows alike (such as a refresh time). Presence is tracked with flags rather
    than ``coalesce`` so that an incoming NULL overwrites a stored value.
    """
    insert_values = dict(insert_values or {})
    matched_values = dict(matched_values or {})
    t = target.withColumn("__in_t", F.lit(True))
    i = incoming.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in update_cols]).withColumn(
        "__in_i", F.lit(True)
    )
    joined = t.join(i, list(keys), "full_outer")
    in_t = F.coalesce(F.col("__in_t"), F.lit(False))
    in_i = F.coalesce(F.col("__in_i"), F.lit(False))
    out = []
    for field in target.schema.fields:
        c = field.name
        if c in keys:
            out.append(F.col(c))
        elif c in matched_values:
            out.append(F.when(in_i, matched_values[c]).otherwise(F.col(c)).cast(field.dataType).alias(c))
        elif c in update_cols:
            out.append(F.when(in_i, F.col(f"__new_{c}")).otherwise(F.col(c)).cast(field.dataType).alias(c))
        else:
            fresh = insert_values.get(c, F.lit(None))
            out.append(F.when(in_t, F.col(c)).otherwise(fresh).cast(field.dataType).alias(c))
    return joined.select(*out)


def change_counts(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``(inserted, updated)``: incoming keys absent from and present in ``target``.

    A matched key counts as updated even when no value changes.
    """
    hits = target.select(*keys).distinct().withColumn("__hit", F.lit(True))
    flagged = incoming.select(*keys).join(hits, list(keys), "left")
    return flagged.agg(
        F.count_if(F.col("__hit").isNull()).alias("inserted"),
        F.count_if(F.col("__hit")).alias("updated"),
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Update target rows that match ``source`` on ``keys`` and pass ``where``.

    ``assignments`` may refer to target columns and to source columns, which
    are visible with a ``src_`` prefix. Returns ``(new_table, updated_rows)``;
    ``source`` must hold at most one row per key.
    """
    src_cols = [c for c in source.columns if c not in keys]
    src = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in src_cols]).withColumn(
        "__matched", F.lit(True)
    )
    joined = target.join(src, list(keys), "left")
    cond = F.coalesce(F.col("__matched"), F.lit(False))
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    joined = joined.withColumn("__upd", cond)
    out = []
    for field in target.schema.fields:
        c = field.name
        if c in assignments:
            out.append(F.when(F.col("__upd"), assignments[c]).otherwise(F.col(c)).cast(field.dataType).alias(c))
        else:
            out.append(F.col(c))
    result = joined.select(*out, "__upd")
    return result.drop("__upd"), result.where(F.col("__upd")).drop("__upd")


def delete_where(target: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into ``(kept, deleted)``; a NULL condition keeps the row."""
    flag = F.coalesce(condition, F.lit(False))
    return target.where(~flag), target.where(flag)


def beside(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row.

    The one-row frame is evaluated once as a scalar subquery and its values
    are read as constants, so there is no join at all.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("__v")).scalar()
    return left.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


def dedupe_keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of a stored table whose repeated keys are exact copies."""
    return df.dropDuplicates(list(keys))
