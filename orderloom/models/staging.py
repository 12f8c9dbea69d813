"""Staging models: cast raw strings to typed columns and deduplicate to the latest version per key."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from orderloom.functions.parsing import NUMBER, TIMESTAMP, INTEGER, ParsableType
from orderloom.functions.sql_text import alias_expressions
from orderloom.operators.joins import lookup_join
from orderloom.operators.versions import latest_per_key, latest_per_key_query
from orderloom.sources.registry import LOADED_AT, RAW_TABLES, SOURCE_FILE

LINEAGE_COLUMNS = {LOADED_AT: "ingested_at", SOURCE_FILE: "source_file"}
CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_en"

# Returns a table given its name and the requested columns, like ``ModelGraph.table``.
TableReader = Callable[..., DataFrame]


@dataclass(frozen=True)
class StagingModel:
    """Defines how a raw table is transformed into a staging table.

    Rows with a null in a ``required`` column are dropped. ``types`` and ``renames`` are keyed by raw
    column name. The ``key`` is compared after casting, so ``1`` and ``01`` are the same line number.
    """

    name: str
    source: str
    key: tuple[str, ...]
    required: tuple[str, ...]
    types: Mapping[str, ParsableType] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    def staged_name(self, column: str) -> str:
        """Return the staging name of a raw column."""
        return {**self.renames, **LINEAGE_COLUMNS}.get(column, column)

    @property
    def columns(self) -> list[str]:
        """The staging column names, in schema order."""
        return [
            self.staged_name(column) for column in RAW_TABLES[self.source].schema.names
        ]

    @property
    def is_complete(self) -> Column:
        """A predicate that is true when all required columns are non-null."""
        return expr(" AND ".join(f"{column} IS NOT NULL" for column in self.required))

    def typed(
        self,
        raw_df: DataFrame,
        requested_columns: Collection[str] = (),
        strict: bool = False,
    ) -> DataFrame:
        """Cast and rename raw columns, keeping all rows. With ``strict``, unparsable values fail the job.

        Deduplication breaks ties by comparing columns from left to right, so columns after the last
        of ``requested_columns`` cannot affect the requested values and are pruned.
        """
        raw_columns = RAW_TABLES[self.source].schema.names
        if requested_columns and not strict:
            last_index = max(
                map(self.columns.index, [*requested_columns, *self.key, *self.required])
            )
            raw_columns = list(
                dict.fromkeys([*raw_columns[: last_index + 1], LOADED_AT])
            )
        return raw_df.selectExpr(
            *alias_expressions(
                {
                    self.staged_name(name): self.read(name, strict)
                    for name in raw_columns
                }
            )
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest typed row per key by load time, breaking ties by the greatest values."""
        return latest_per_key(versions, self.key, ["ingested_at"])

    def merged(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Merge existing and incoming typed rows, keeping the latest per key; ``is_new`` flags unstored rows."""
        versions = existing_df.selectExpr("*", "true AS is_stored").unionByName(
            incoming_df.selectExpr("*", "false AS is_stored")
        )
        return self.newest(versions).selectExpr(
            "* EXCEPT (is_stored)", "NOT is_stored AS is_new"
        )

    def stage(
        self,
        raw_df: DataFrame,
        requested_columns: Collection[str] = (),
        strict: bool = False,
    ) -> DataFrame:
        """Build the staging table, with one typed row per key."""
        return self.newest(
            self.typed(raw_df.filter(self.is_complete), requested_columns, strict)
        )

    def read(self, column: str, strict: bool) -> str:
        """Return the SQL expression that parses a raw column into its target type."""
        if column not in self.types:
            return column
        column_type = self.types[column]
        return (
            column_type.read_strictly(column, f"{self.source}.{column}")
            if strict
            else column_type.read(column)
        )


ORDERS = StagingModel(
    "stg_orders",
    source="raw_orders",
    key=("order_id",),
    required=("order_id",),
    types={
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
    renames={
        "order_purchase_timestamp": "purchased_at",
        "order_approved_at": "approved_at",
        "order_delivered_carrier_date": "shipped_at",
        "order_delivered_customer_date": "delivered_at",
        "order_estimated_delivery_date": "estimated_delivery_at",
    },
)

ORDER_ITEMS = StagingModel(
    "stg_order_items",
    source="raw_order_items",
    key=("order_id", "order_item_id"),
    required=("order_id", "product_id"),
    types={
        "order_item_id": INTEGER,
        "shipping_limit_date": TIMESTAMP,
        "price": NUMBER,
        "freight_value": NUMBER,
    },
    renames={"shipping_limit_date": "shipping_limit_at"},
)

ORDER_PAYMENTS = StagingModel(
    "stg_order_payments",
    source="raw_order_payments",
    key=("order_id", "payment_sequential"),
    required=("order_id",),
    types={
        "payment_sequential": INTEGER,
        "payment_installments": INTEGER,
        "payment_value": NUMBER,
    },
)

ORDER_REVIEWS = StagingModel(
    "stg_order_reviews",
    source="raw_order_reviews",
    key=("review_id",),
    required=("review_id", "order_id"),
    types={
        "review_score": INTEGER,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
    renames={
        "review_creation_date": "review_created_at",
        "review_answer_timestamp": "review_answered_at",
    },
)

CUSTOMERS = StagingModel(
    "stg_customers",
    source="raw_customers",
    key=("customer_id",),
    required=("customer_id",),
)

SELLERS = StagingModel(
    "stg_sellers", source="raw_sellers", key=("seller_id",), required=("seller_id",)
)

PRODUCTS = StagingModel(
    "stg_products",
    source="raw_products",
    key=("product_id",),
    required=("product_id",),
    types={
        "product_name_lenght": INTEGER,
        "product_description_lenght": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": NUMBER,
        "product_length_cm": NUMBER,
        "product_height_cm": NUMBER,
        "product_width_cm": NUMBER,
    },
    renames={
        "product_name_lenght": "product_name_length",
        "product_description_lenght": "product_description_length",
    },
)

STAGING_MODELS = {
    model.name: model
    for model in (
        ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
    )
}
STAGING_MODELS_BY_SOURCE = {model.source: model for model in STAGING_MODELS.values()}


def get_category_translations(raw_df: DataFrame) -> DataFrame:
    """Return the most recently loaded ``english_name`` for each category, which may be null."""
    translations = raw_df.selectExpr(
        CATEGORY, LOADED_AT, "product_category_name_english AS english_name"
    )
    return latest_per_key(translations, [CATEGORY], [LOADED_AT]).drop(LOADED_AT)


def with_english_category(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the English category after the original, falling back to the original if untranslated."""
    return lookup_join(products, translations, CATEGORY).selectExpr(
        *_insert_english_category(products.columns, "english_name")
    )


def build_staging_query(
    model: StagingModel, qualify_name: Callable[[str], str], strict: bool = False
) -> str:
    """Build the SQL for a persistent staging view. ``qualify_name`` returns a raw table's qualified name."""
    cast_exprs = {
        model.staged_name(name): model.read(name, strict)
        for name in RAW_TABLES[model.source].schema.names
    }
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in model.required
    )
    versions_query = f"(SELECT {', '.join(alias_expressions(cast_exprs))} FROM {qualify_name(model.source)} WHERE {not_null_condition})"
    staging_query = latest_per_key_query(
        versions_query, model.columns, model.key, ["ingested_at"]
    )
    if model is not PRODUCTS:
        return staging_query
    english_column = "product_category_name_english"
    translations_query = latest_per_key_query(
        qualify_name("raw_category_translation"),
        [CATEGORY, english_column],
        [CATEGORY],
        [LOADED_AT],
    )
    columns = _insert_english_category(model.columns, english_column)
    return f"SELECT {', '.join(columns)} FROM ({staging_query}) LEFT JOIN ({translations_query}) USING ({CATEGORY})"


def _insert_english_category(columns: list[str], english_column: str) -> list[str]:
    insert_index = columns.index(CATEGORY) + 1
    return [
        *columns[:insert_index],
        f"coalesce({english_column}, {CATEGORY}) AS {ENGLISH_CATEGORY}",
        *columns[insert_index:],
    ]
