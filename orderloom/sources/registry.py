"""Registry of the source tables and their columns, in source file order."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"


@dataclass(frozen=True)
class RawTable:
    """A source table. Values are stored as strings so that none are lost to casting."""

    name: str
    columns: tuple[str, ...]

    @property
    def file_word(self) -> str:
        """The file name keyword, such as ``payments``, that identifies this table's files in a shared folder."""
        return self.name.rpartition("_")[2]

    @property
    def bucket_key(self) -> str | None:
        """The key column shared by all versions of a row. ``None`` for geolocation, which is not versioned."""
        return None if self.name == "raw_geolocation" else self.columns[0]

    @property
    def text_schema(self) -> StructType:
        """The all-string schema of a landed file."""
        return StructType(
            [StructField(column, StringType()) for column in self.columns]
        )

    @property
    def schema(self) -> StructType:
        """The stored schema: the source columns, followed by the load timestamp and source file."""
        return self.text_schema.add(LOADED_AT, TimestampNTZType()).add(
            SOURCE_FILE, StringType()
        )


# The columns of the marketplace's export files; the "lenght" misspelling comes from the export.
_EXPORT_COLUMNS = {
    "raw_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "raw_order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "raw_order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "raw_order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "raw_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "raw_sellers": (
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "raw_products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "raw_category_translation": (
        "product_category_name",
        "product_category_name_english",
    ),
    "raw_geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
}

RAW_TABLES = {
    name: RawTable(name, columns) for name, columns in _EXPORT_COLUMNS.items()
}


def select_tables(names: Iterable[str] | None = None) -> list[RawTable]:
    """Return the named tables, or all of them by default. Raises ``ValueError`` for unknown names."""
    requested_names = set(RAW_TABLES if names is None else names)
    if unknown_names := sorted(requested_names - RAW_TABLES.keys()):
        raise ValueError(f"Unknown raw tables: {', '.join(unknown_names)}")
    return [table for table in RAW_TABLES.values() if table.name in requested_names]
