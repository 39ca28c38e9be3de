"""Materialization strategies on plain Parquet: append, upsert and schema evolution.

Parquet has no row-level updates, so an upsert is computed as a DataFrame
(stored rows whose key is not in the batch, plus the batch) and published to a
new location; nothing overwrites a path that the same plan reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` of two frames with NULL equal to NULL."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def new_members(batch: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose ``keys`` are not in ``existing`` (NULL-safe anti join)."""
    if existing is None:
        return batch
    probe = existing.select(*keys).distinct()
    return batch.join(probe, null_safe_condition(batch, probe, keys), "left_anti")


def incremental_append(target: DataFrame | None, new: DataFrame) -> DataFrame:
    """Insert rows without deduplicating; the target's columns and order win."""
    if target is None:
        return new
    return target.unionByName(new.select(*target.columns))


def merge_upsert(target: DataFrame | None, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``new`` and insert the rest."""
    if target is None:
        return new
    kept = target.join(new.select(*keys), null_safe_condition(target, new.select(*keys), keys), "left_anti")
    return kept.unionByName(new.select(*target.columns))


def schema_ignore(target: DataFrame, new: DataFrame) -> DataFrame:
    """Fit a drifted batch to the target: the target's columns in its order.

    Extra batch columns are dropped; target columns the batch lacks become
    NULL of the target's type.
    """
    present = set(new.columns)
    cols = [new[f.name].cast(f.dataType).alias(f.name) if f.name in present
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in target.schema.fields]
    return new.select(*cols)


def schema_sync(target: DataFrame, new: DataFrame) -> DataFrame:
    """Rewrite the target with the batch's schema: add new columns, drop removed ones.

    Old rows keep their values in shared columns (cast to the batch's type)
    and get NULL in columns that only the batch has.
    """
    present = set(target.columns)
    old = target.select(*[target[f.name].cast(f.dataType).alias(f.name) if f.name in present
                          else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in new.schema.fields])
    return old.unionByName(new)


def merge_changed(stored: DataFrame, run: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A stored table after a run whose columns differ: the run's columns win, rows are replaced or inserted by key.

    Stored rows that stay keep their values, with NULL in the run's new columns;
    columns that the run lacks are dropped.
    """
    return merge_upsert(schema_ignore(run, stored), run, keys)


def append_with_schema_ignore(target: DataFrame, new: DataFrame) -> DataFrame:
    """The target's rows plus the batch fitted to the target's schema."""
    return target.unionByName(schema_ignore(target, new))


def after_high_water(new: DataFrame, target: DataFrame | None, column: str,
                     target_column: str | None = None) -> DataFrame:
    """Rows of ``new`` strictly after the target's largest ``column``.

    A missing or empty target admits every row.  The mark is one scalar,
    computed by an ungrouped aggregate and attached as a literal.
    """
    if target is None:
        return new
    mark = target.agg(F.max(target_column or column)).first()[0]
    if mark is None:
        return new
    return new.where(F.col(column) > F.lit(mark))
