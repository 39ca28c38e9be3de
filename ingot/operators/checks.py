"""Row-level data-quality checks.

Each check returns the violating rows, so an empty result passes.  Checks
over several columns scan the table once: each row carries an array of the
names of the rules it breaks, which is exploded, so k rules cost one pass,
not k.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingot.functions.time import ts_lit, whole_seconds_between


def _broken(df: DataFrame, rules: Mapping[str, Column], name_col: str) -> DataFrame:
    """One row per input row and broken rule; ``rules`` map a name to a violation test."""
    names = F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()])
    return (df.withColumn("_broken", F.filter(names, lambda x: x.isNotNull()))
            .where(F.size("_broken") > 0)
            .withColumn(name_col, F.explode("_broken"))
            .drop("_broken"))


def broken_rule_names(rules: Mapping[str, Column]) -> Column:
    """Sorted array of the names of the rules a row breaks (violation tests)."""
    names = F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def check_not_null(df: DataFrame, columns: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``: ``column_name`` plus ``ids``."""
    rules = {c: F.col(c).isNull() for c in columns}
    return _broken(df, rules, "column_name").select("column_name", *ids)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tuples of ``columns`` occurring more than once, with their row counts."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values`` (exact comparison)."""
    allowed = [v for v in values if v is not None]
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
            .select(F.col(column).cast("string").alias("bad_value")).distinct())


def check_accepted_range(df: DataFrame, columns: Sequence[str], ids: Sequence[str],
                         minimum=None, maximum=None) -> DataFrame:
    """Values outside inclusive bounds; NULL passes.  Rows: column_name, ids, value."""
    rules = {}
    for c in columns:
        test = F.lit(False)
        if minimum is not None:
            test = test | (F.col(c) < F.lit(minimum))
        if maximum is not None:
            test = test | (F.col(c) > F.lit(maximum))
        rules[c] = F.coalesce(test, F.lit(False))
    broken = _broken(df, rules, "column_name")
    value = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c)) for c in columns]) \
        if len(columns) > 1 else F.col(columns[0])
    return broken.select("column_name", *ids, value.alias("value"))


def check_positive(df: DataFrame, columns: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Values at or below zero; NULL passes."""
    rules = {c: F.coalesce(F.col(c) <= 0, F.lit(False)) for c in columns}
    return _broken(df, rules, "column_name").select("column_name", *ids)


def check_expressions(df: DataFrame, rules: Mapping[str, Column], ids: Sequence[str]) -> DataFrame:
    """Rows where a rule that must hold is false; a rule evaluating to NULL passes."""
    tests = {name: F.coalesce(~cond, F.lit(False)) for name, cond in rules.items()}
    return _broken(df, tests, "rule_name").select("rule_name", *ids)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str,
                       ids: Sequence[str]) -> DataFrame:
    """Non-NULL foreign keys with no parent row: ``ids`` and ``key_value``."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    orphans = (child.where(F.col(column).isNotNull())
               .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))
    return orphans.select(*ids, F.col(column).alias("key_value"))


def check_relationships(child: DataFrame, links: Sequence[tuple[str, DataFrame, str]],
                        ids: Sequence[str]) -> DataFrame:
    """Several foreign keys at once: rows ``column_name, ids, key_value``."""
    out = None
    for column, parent, field in links:
        part = (check_relationship(child, column, parent, field, ids)
                .select(F.lit(column).alias("column_name"), *ids, F.col("key_value").cast("bigint")))
        out = part if out is None else out.unionByName(part)
    return out


def check_sequential(df: DataFrame, column: str, interval: int = 1,
                     bucket_size: int = 1 << 20) -> DataFrame:
    """Values that are not the previous value plus ``interval``, repeats included.

    Non-NULL values are counted, and each repeat is reported with itself as the
    previous value.  The distinct values are split into buckets of ``bucket_size`` by
    value, a ``lag`` runs inside each bucket, and the first value of a bucket
    is compared with the largest value of the previous non-empty bucket.  No
    step sorts the whole column in one task; only the bucket maxima (one row
    per non-empty bucket) are ordered globally.
    """
    values = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("_times"))
    size = int(bucket_size)
    # Exact floor division on integers: (v - pmod(v, size)) div size.
    bucket = f"(CAST(value AS BIGINT) - pmod(CAST(value AS BIGINT), {size})) div {size}"
    values = values.withColumn("_bucket", F.expr(bucket))
    within = Window.partitionBy("_bucket").orderBy("value")
    values = values.withColumn("previous_value", F.lag("value").over(within))
    maxima = values.groupBy("_bucket").agg(F.max("value").alias("_bucket_max"))
    maxima = maxima.withColumn("_carry", F.lag("_bucket_max").over(Window.orderBy("_bucket")))
    stitched = (values.join(maxima.select("_bucket", "_carry"), "_bucket")
                .withColumn("previous_value", F.coalesce("previous_value", "_carry")))
    gaps = stitched.where(F.col("previous_value").isNotNull()
                          & (F.col("value") != F.col("previous_value") + F.lit(interval)))
    repeats = (values.where("_times > 1").withColumn("_repeat", F.explode(F.sequence(F.lit(2), F.col("_times"))))
               .withColumn("previous_value", F.col("value")))
    columns = [F.col("value").cast("bigint"), F.col("previous_value").cast("bigint")]
    return gaps.select(*columns).unionByName(repeats.select(*columns))


def check_history_sequence(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Versions out of sequence: ending before they start, overlapping the next,
    or the last version closed / an earlier one left open."""
    w = Window.partitionBy(key).orderBy(start)
    nxt = F.lead(start).over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    df = df.withColumn("_next", nxt).withColumn("_last", is_last)
    bad = ((F.col(end).isNotNull() & (F.col(end) <= F.col(start)))
           | (~F.col("_last") & (F.col(end).isNull() | (F.col(end) > F.col("_next"))))
           | (F.col("_last") & F.col(end).isNotNull()))
    return df.where(bad).select(key, F.col(start).alias("valid_from"))


def source_freshness(df: DataFrame, column: str, as_of: dt.datetime,
                     warn_after_seconds: int = 12 * 3600,
                     error_after_seconds: int = 24 * 3600) -> DataFrame:
    """Age of the newest row at ``as_of``: pass, warn or error; an empty table is an error."""
    newest = df.agg(F.max(column).alias("newest_creation"))
    age = whole_seconds_between(F.col("newest_creation"), ts_lit(as_of))
    return (newest.withColumn("age_seconds", age)
            .withColumn("status", F.when(F.col("age_seconds").isNull(), "error")
                        .when(F.col("age_seconds") > error_after_seconds, "error")
                        .when(F.col("age_seconds") > warn_after_seconds, "warn")
                        .otherwise("pass")))
