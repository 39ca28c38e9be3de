"""The six dimensions, built from one recipe.

Every dimension maps a natural key to a gapless integer key and never changes
an existing member: distinct candidates from the staged orders, minus the
members already stored (NULL-safe anti join), numbered after the largest
stored key in natural-key order (NULLs first, by code point), then appended.

Each member's attributes come from one chosen row, "the row that sorts first"
by an attribute-specific order, computed with ``min_by`` in the same
aggregation that finds the members, so one shuffle builds a dimension.

Replaying many load runs at once uses the same recipe: a member belongs to
the first run that mentions it, its attributes come from that run's rows,
and keys follow (first run, natural key).  That is exactly the state reached
by applying the runs one at a time, computed in one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.functions.labels import side_label, status_label, trim_key, type_label
from ingot.operators.keys import max_key, number_rows, number_small
from ingot.operators.merge import new_members


@dataclass(frozen=True)
class Attribute:
    """A member attribute: ``value`` of the member's row that sorts first by ``order``."""

    name: str
    value: Callable[[], Column]
    order: Callable[[], list[Column]]


@dataclass(frozen=True)
class Dimension:
    """Specification of one dimension."""

    name: str
    key: str
    natural: tuple[tuple[str, Callable[[], Column]], ...]
    attributes: tuple[Attribute, ...]
    derived: tuple[tuple[str, Callable[[], Column]], ...]
    columns: tuple[str, ...]
    grows_with_data: bool = False

    @property
    def natural_names(self) -> list[str]:
        return [n for n, _ in self.natural]


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


CUSTOMER = Dimension(
    name="dim_customer", key="account_key",
    natural=(("user_identifier", _c("user_identifier")),),
    attributes=(Attribute("user_email", _c("user_email"),
                          lambda: [F.col("user_email").isNull(), F.col("created_at"),
                                   F.col("financial_event_id"), F.col("loaded_at"),
                                   F.col("run_key_ref")]),),
    derived=(),
    columns=("account_key", "user_identifier", "user_email"),
    grows_with_data=True,
)

STATUS = Dimension(
    name="dim_status", key="approval_key",
    natural=(("status_code", _c("status_code")),),
    attributes=(),
    derived=(("status_detail", lambda: status_label("status_code")),),
    columns=("approval_key", "status_code", "status_detail"),
)

SIDE = Dimension(
    name="dim_side", key="direction_key",
    natural=(("direction_code", _c("order_direction")),),
    attributes=(),
    derived=(("direction_description", lambda: side_label("direction_code")),),
    columns=("direction_key", "direction_code", "direction_description"),
)

ORDER_TYPE = Dimension(
    name="dim_order_type", key="operation_key",
    natural=(("operation_code", _c("order_type")),),
    attributes=(),
    derived=(("operation_description", lambda: type_label("operation_code")),),
    columns=("operation_key", "operation_code", "operation_description"),
)

CATEGORY = Dimension(
    name="dim_category", key="category_key",
    natural=(("product_type", lambda: trim_key("base_currency")),
             ("category_level_3", lambda: trim_key("trading_pair")),
             ("category_level_4", lambda: trim_key("time_validity"))),
    attributes=(Attribute("category_level_2", lambda: trim_key("quote_currency"),
                          lambda: [trim_key("quote_currency").isNull(), trim_key("quote_currency")]),),
    derived=(("category_level_1", _c("product_type")),),
    columns=("category_key", "product_type", "category_level_1", "category_level_2",
             "category_level_3", "category_level_4"),
)

PROVIDER = Dimension(
    name="dim_provider", key="provider_key",
    natural=(("provider_code", _c("liquidity_provider")),),
    attributes=(Attribute("insert_timestamp", _c("created_at"), lambda: [F.col("created_at")]),),
    derived=(("provider_name", _c("provider_code")),
             ("is_active", lambda: F.lit(True)),
             ("provider_status", lambda: F.lit("Active"))),
    columns=("provider_key", "provider_code", "provider_name", "is_active",
             "insert_timestamp", "provider_status"),
)

DIMENSIONS: tuple[Dimension, ...] = (CUSTOMER, STATUS, SIDE, ORDER_TYPE, CATEGORY, PROVIDER)


def candidates(spec: Dimension, staged: DataFrame, batch_order: str | None = None) -> DataFrame:
    """Distinct members of ``staged`` with their attributes, in one aggregation.

    With ``batch_order`` (a run sequence column), attributes come from the
    member's first run and ``_first_batch`` records that run.
    """
    prefix = [F.col(batch_order)] if batch_order else []
    aggs = [F.min_by(a.value(), F.struct(*prefix, *a.order())).alias(a.name) for a in spec.attributes]
    if batch_order:
        aggs.append(F.min(batch_order).alias("_first_batch"))
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_rows")]
    natural = set(spec.natural_names)
    keyed = staged.select(*[expr().alias(n) for n, expr in spec.natural],
                          *[F.col(c) for c in staged.columns if c not in natural])
    grouped = keyed.groupBy(*spec.natural_names).agg(*aggs)
    return grouped.drop("_rows") if "_rows" in grouped.columns else grouped


def _finish(spec: Dimension, numbered: DataFrame) -> DataFrame:
    for name, expr in spec.derived:
        numbered = numbered.withColumn(name, expr())
    return numbered.select(*spec.columns)


def assign_keys(spec: Dimension, members: DataFrame, start: int,
                batch_order: str | None = None) -> DataFrame:
    """Number new members after ``start`` in (first batch,) natural-key order."""
    order = (["_first_batch"] if batch_order else []) + spec.natural_names
    if spec.grows_with_data:
        numbered = number_rows(members, order, spec.key, start=start)
    else:
        numbered = number_small(members, order, spec.key, start=start)
    return _finish(spec, numbered)


def build_dimension(spec: Dimension, staged: DataFrame) -> DataFrame:
    """First load: every member of ``staged``, keyed 1..n."""
    return assign_keys(spec, candidates(spec, staged), start=0)


def update_dimension(spec: Dimension, existing: DataFrame | None, batch: DataFrame,
                     batch_order: str | None = None) -> DataFrame:
    """The batch's new members, keyed after the largest stored key.

    The result holds only new rows, to be appended to the stored dimension;
    existing members are never rewritten.  Applying the same batch twice
    yields no new rows the second time.  ``batch_order`` names the run sequence
    of a batch of several runs, whose members are keyed run by run.
    """
    fresh = new_members(candidates(spec, batch, batch_order), existing, spec.natural_names)
    return assign_keys(spec, fresh, start=max_key(existing, spec.key), batch_order=batch_order)


def replay_dimension(spec: Dimension, staged_with_batch: DataFrame, batch_order: str,
                     existing: DataFrame | None = None) -> DataFrame:
    """The dimension after applying every batch in ``batch_order``, in one pass.

    Returns the stored members (unchanged) plus the new ones.
    """
    fresh = new_members(candidates(spec, staged_with_batch, batch_order), existing,
                        spec.natural_names)
    added = assign_keys(spec, fresh, start=max_key(existing, spec.key), batch_order=batch_order)
    return added if existing is None else existing.select(*spec.columns).unionByName(added)


CODE_DIMENSIONS: tuple[Dimension, ...] = (STATUS, SIDE, ORDER_TYPE, CATEGORY, PROVIDER)


def code_combinations(staged: DataFrame, batch_order: str | None = None) -> DataFrame:
    """Distinct combinations of every code column, with the attributes the
    code dimensions need.

    The five code dimensions are derived from this one definition.  Catalyst
    removes the inner aggregation where a dimension needs only its own code,
    so each dimension reads just its own columns from the columnar feed and
    aggregates them partially before the shuffle; the result is bounded by
    the code domains (times the number of runs when replaying).
    """
    keys = [F.col("status_code"), F.col("order_direction"), F.col("order_type"),
            F.col("liquidity_provider"), trim_key("base_currency").alias("_product"),
            trim_key("trading_pair").alias("_pair"), trim_key("time_validity").alias("_validity")]
    if batch_order:
        keys.insert(0, F.col(batch_order))
    return (staged.groupBy(*keys)
            .agg(F.min("created_at").alias("_first_created"),
                 F.min(trim_key("quote_currency")).alias("_min_quote")))


def _code_members(spec: Dimension, combos: DataFrame, batch_order: str | None) -> DataFrame:
    """Candidates of one code dimension from the code combinations."""
    source = {"status_code": "status_code", "direction_code": "order_direction",
              "operation_code": "order_type", "provider_code": "liquidity_provider",
              "product_type": "_product", "category_level_3": "_pair", "category_level_4": "_validity"}
    natural = [F.col(source[n]).alias(n) for n in spec.natural_names]
    prefix = [F.col(batch_order)] if batch_order else []
    attrs = []
    for a in spec.attributes:
        value = {"insert_timestamp": "_first_created", "category_level_2": "_min_quote"}[a.name]
        order = [F.col(value).isNull(), F.col(value)]
        attrs.append(F.min_by(F.col(value), F.struct(*prefix, *order)).alias(a.name))
    if batch_order:
        attrs.append(F.min(batch_order).alias("_first_batch"))
    grouped = combos.groupBy(*natural).agg(*(attrs or [F.count(F.lit(1)).alias("_rows")]))
    return grouped.drop("_rows") if "_rows" in grouped.columns else grouped


def build_all(staged: DataFrame, customers: DataFrame | None = None) -> dict[str, DataFrame]:
    """All six dimensions of a first load, by name.

    Customers come from their own aggregation (they grow with the data);
    the five code tables come from the shared code combinations.  ``customers``
    is the customer dimension where it is already built.
    """
    combos = code_combinations(staged)
    out = {CUSTOMER.name: build_dimension(CUSTOMER, staged) if customers is None else customers}
    for spec in CODE_DIMENSIONS:
        out[spec.name] = assign_keys(spec, _code_members(spec, combos, None), start=0)
    return out


def replay_all(staged_with_batch: DataFrame, batch_order: str) -> dict[str, DataFrame]:
    """All six dimensions after applying every batch, in one pass."""
    combos = code_combinations(staged_with_batch, batch_order)
    out = {CUSTOMER.name: replay_dimension(CUSTOMER, staged_with_batch, batch_order)}
    for spec in CODE_DIMENSIONS:
        out[spec.name] = assign_keys(spec, _code_members(spec, combos, batch_order), start=0,
                                     batch_order=batch_order)
    return out


def enrich_providers(dim_provider: DataFrame, registry: DataFrame) -> DataFrame:
    """Provider dimension with names, flags and status from the registry.

    A member matches registry rows with exactly its code; of several, the one
    onboarded last wins.  Unmatched members keep their code as name and get
    NULL flag and status.  Registry rows matching no member are left out.
    The registry is a small reference table, reduced to one row per code
    before the join.
    """
    latest = (registry.where(F.col("provider_code").isNotNull())
              .groupBy("provider_code")
              .agg(F.max_by(F.struct("provider_name", "is_active", "provider_status"),
                            "onboarded_at").alias("_reg")))
    joined = dim_provider.join(latest, "provider_code", "left")
    matched = F.col("_reg").isNotNull()
    return joined.select(
        "provider_key", "provider_code",
        F.when(matched, F.col("_reg.provider_name")).otherwise(F.col("provider_code")).alias("provider_name"),
        F.when(matched, F.col("_reg.is_active")).otherwise(F.lit(None).cast("boolean")).alias("is_active"),
        "insert_timestamp",
        F.when(matched, F.col("_reg.provider_status")).otherwise(F.lit(None).cast("string")).alias("provider_status"),
    )
