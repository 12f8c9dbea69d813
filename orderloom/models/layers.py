"""Resolve tables in the raw, staging and mart layers by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.functions.dates import TimestampLike, timestamp_literal
from orderloom.functions.sql_text import quoted
from orderloom.models.marts import (
    CUSTOMER_COLUMNS,
    ORDER_FACT_COLUMNS,
    PRODUCT_COLUMNS,
    build_order_facts,
    build_seller_dimension,
)
from orderloom.models.staging import (
    CATEGORY,
    ENGLISH_CATEGORY,
    PRODUCTS,
    STAGING_MODELS,
    StagingModel,
    get_category_translations,
    with_english_category,
)
from orderloom.operators.joins import semi_join, materialise_keys, union_all
from orderloom.sources.registry import LOADED_AT, RAW_TABLES

STANDARD_MARTS = ("fct_orders", "dim_customers", "dim_products", "dim_sellers")
MARTS = (*STANDARD_MARTS, "dim_sellers_exact")
MART_SOURCES = {
    "fct_orders": (
        "raw_orders",
        "raw_order_items",
        "raw_order_payments",
        "raw_order_reviews",
    ),
    "dim_customers": ("raw_customers",),
    "dim_products": ("raw_products", "raw_category_translation"),
    "dim_sellers": ("raw_sellers", "raw_order_items", "raw_order_reviews"),
    "dim_sellers_exact": ("raw_sellers", "raw_order_items", "raw_order_reviews"),
}


@dataclass(frozen=True)
class ModelGraph:
    """Exposes every raw, staging and mart table as a lazy DataFrame.

    ``raw`` returns a raw table by name. Models are computed from the raw tables unless they are
    supplied in ``stored``. With ``strict``, unparsable values fail the job. If the raw tables are
    unfiltered warehouse tables, ``versions`` holds the commit version of each.
    """

    raw: Callable[[str], DataFrame]
    stored: Mapping[str, DataFrame] = field(default_factory=dict)
    strict: bool = False
    versions: Mapping[str, int] | None = None

    def table(self, name: str, *columns: str) -> DataFrame:
        """Return a table by name. Passing ``columns`` enables column pruning in staging."""
        if name in self.stored:
            df = self.stored[name]
        elif name in RAW_TABLES:
            df = self.raw(name)
        elif name in STAGING_MODELS:
            df = self._staged(STAGING_MODELS[name], columns)
        else:
            df = self._mart(name, columns)
        return df.selectExpr(*map(quoted, columns)) if columns else df

    def latest_load(self) -> DataFrame:
        """Return one row with ``data_as_of``, the latest load time across all raw tables."""
        load_times = union_all(self.raw(name).select(LOADED_AT) for name in RAW_TABLES)
        return load_times.agg(F.max(LOADED_AT).alias("data_as_of"))

    def loaded_before(self, cutoff: TimestampLike) -> ModelGraph:
        """Return a point-in-time graph of the rows loaded strictly before ``cutoff``."""
        return self._where(col(LOADED_AT) < timestamp_literal(cutoff))

    def loaded_by(self, cutoff: TimestampLike) -> ModelGraph:
        """Return a point-in-time graph of the rows loaded at or before ``cutoff``."""
        return self._where(col(LOADED_AT) <= timestamp_literal(cutoff))

    def with_raw(self, **tables: DataFrame) -> ModelGraph:
        """Return a graph that recomputes all models with the given raw tables overridden."""
        return ModelGraph(
            lambda name: tables[name] if name in tables else self.raw(name),
            {},
            self.strict,
        )

    def for_orders(self, order_keys: DataFrame) -> ModelGraph:
        """Return a graph filtered, before staging, to the raw rows that can affect the given orders.

        ``order_keys`` should come from ``materialise_keys``. A review can be reassigned to another
        order, so all versions of a review are kept if any of them references one of these orders.
        """

        @cache
        def read_filtered_raw(name: str) -> DataFrame:
            df = self.raw(name)
            if name == "raw_order_reviews":
                return semi_join(
                    df, materialise_keys(semi_join(df, order_keys).select("review_id"))
                )
            return (
                semi_join(df, order_keys)
                if "order_id" in RAW_TABLES[name].columns
                else df
            )

        return ModelGraph(read_filtered_raw, {}, self.strict)

    def _where(self, condition: Column) -> ModelGraph:
        return ModelGraph(
            lambda name: self.raw(name).filter(condition), {}, self.strict
        )

    def _staged(self, model: StagingModel, columns: Sequence[str]) -> DataFrame:
        requested_columns = [
            CATEGORY if column == ENGLISH_CATEGORY else column for column in columns
        ]
        df = model.stage(self.raw(model.source), requested_columns, self.strict)
        if model is PRODUCTS and (not columns or ENGLISH_CATEGORY in columns):
            return with_english_category(
                df, get_category_translations(self.raw("raw_category_translation"))
            )
        return df

    def _mart(self, name: str, columns: Sequence[str]) -> DataFrame:
        match name:
            case "fct_orders":
                return build_order_facts(self.table, columns or ORDER_FACT_COLUMNS)
            case "dim_customers":
                return self.table("stg_customers", *(columns or CUSTOMER_COLUMNS))
            case "dim_products":
                return self.table("stg_products", *(columns or PRODUCT_COLUMNS))
            case "dim_sellers" | "dim_sellers_exact":
                return build_seller_dimension(
                    self.table, exact=name == "dim_sellers_exact"
                )
        raise ValueError(f"Unknown table: {name}")
