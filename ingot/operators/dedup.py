"""Keep one row per key: the first copy by a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending, NULLs last).

    Written as an aggregation (the smallest row, ``order`` first), so each map task
    first keeps one row per key and only those cross the shuffle: a key with
    millions of copies (a chunk retried many times) costs one row per task,
    never a single task holding all its copies.  Rows that are equal in ``order``
    are told apart by their other columns, which must be sortable.  All columns
    of ``df`` cross the shuffle, so select those that are needed.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    ranking = [x for c in order for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*ranking, *others)).alias("_first"))
    return picked.select(*keys, "_first.*").select(*df.columns)


def first_loaded(feed: DataFrame, key: str = "record_id") -> DataFrame:
    """The first loaded copy of each order: earliest ``loaded_at``, then smallest ``run_key_ref``.

    Exact repeats of a retried chunk and copies re-landed by a restarted run
    with other values both collapse this way; NULLs in other columns are kept.
    """
    return first_per_key(feed, [key], ["loaded_at", "run_key_ref"])
