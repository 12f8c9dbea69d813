"""Consistency checks for values that are individually valid but contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sql_text import aggregate, inline_records, literal
from orderloom.models.geography import get_valid_address_points, get_most_frequent_names
from orderloom.models.marts import ABANDONED_STATUSES, DELIVERED, IN_PROGRESS_STATUSES
from orderloom.operators.joins import lookup_join, union_all
from orderloom.sources.registry import LOADED_AT
from orderloom.warehouse import Source, open_latest_models

ZIP_PREFIX_DIGITS = 5

# Order timestamps that must be in chronological order, as (earlier, later) pairs.
_SEQUENCE_RULES = {
    "approved_before_purchase": ("purchased_at", "approved_at"),
    "shipped_before_approval": ("approved_at", "shipped_at"),
    "delivered_before_shipping": ("shipped_at", "delivered_at"),
}
_STATUS_RULES = {
    "delivered_without_date": "is_delivered AND delivered_at IS NULL",
    "date_without_delivered": "NOT is_delivered AND delivered_at IS NOT NULL",
}


def order_timeline_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order and violated timestamp sequence or status rule."""
    rule_exprs = [
        {
            "rule_name": literal(rule),
            "is_broken": f"{later_col} < {earlier_col}",
            "gap_seconds": f"bigint({earlier_col} - {later_col})",
        }
        for rule, (earlier_col, later_col) in _SEQUENCE_RULES.items()
    ]
    rule_exprs += [
        {
            "rule_name": literal(rule),
            "is_broken": violation_expr,
            "gap_seconds": "bigint(NULL)",
        }
        for rule, violation_expr in _STATUS_RULES.items()
    ]
    timestamp_cols = ("purchased_at", "approved_at", "shipped_at", "delivered_at")
    orders_df = open_latest_models(spark, source).table(
        "fct_orders", "order_id", "order_status", "is_delivered", *timestamp_cols
    )
    violations_df = orders_df.selectExpr("*", inline_records(rule_exprs)).filter(
        "is_broken"
    )
    return violations_df.select("order_id", "rule_name", "order_status", "gap_seconds")


def status_regressions(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose current status is earlier in the lifecycle than a previously loaded status.

    Staging keeps the latest load, so a source that resends a stale status reopens the order and
    lowers the delivery rate. ``furthest_loaded_at`` is the last load time of ``furthest_status``.
    """
    models = open_latest_models(spark, source)
    status_ranks = {status: rank for rank, status in enumerate(IN_PROGRESS_STATUSES)}
    status_ranks |= dict.fromkeys(
        (DELIVERED, *ABANDONED_STATUSES), len(IN_PROGRESS_STATUSES)
    )
    rank_expr = f"CASE order_status {' '.join(f'WHEN {literal(status)} THEN {rank}' for status, rank in status_ranks.items())} END"
    furthest_status_df = aggregate(
        models.table("raw_orders"),
        ["order_id"],
        furthest=f"max(struct({rank_expr} AS step, {LOADED_AT} AS loaded_at, order_status AS status))",
    )
    current_status_df = models.table("stg_orders", "order_id", "order_status")
    regressions_df = current_status_df.join(furthest_status_df, "order_id").filter(
        f"{rank_expr} < furthest.step"
    )
    return regressions_df.selectExpr(
        *current_status_df.columns,
        "furthest.status AS furthest_status",
        "furthest.loaded_at AS furthest_loaded_at",
    )


def address_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer and seller addresses that do not match the geolocation data, with likely corrections.

    These rows are grouped incorrectly in state reports and cannot be geocoded for distance reports.
    ``finding`` is the first that applies: ``unknown_prefix``, ``other_state``, ``misspelt_state``
    (only case or spaces differ), or ``lost_zeros`` (the prefix matches after zero-padding).
    """
    models = open_latest_models(spark, source)
    addresses_df = union_all(
        models.table(
            f"stg_{party}s", f"{party}_id", f"{party}_zip_code_prefix", f"{party}_state"
        )
        .toDF("party_id", "zip_code_prefix", "state")
        .selectExpr(f"{literal(party)} AS party", "*")
        for party in ("customer", "seller")
    )
    padded_prefix_expr = (
        f"repeat('0', {ZIP_PREFIX_DIGITS} - length(zip_code_prefix)) || zip_code_prefix"
    )
    state_lookup_df = get_most_frequent_names(
        get_valid_address_points(models.table("raw_geolocation")), ["state"]
    ).selectExpr(
        "zip_code_prefix AS padded",
        "zip_code_prefix AS located_prefix",
        "state AS located_state",
    )
    findings_df = lookup_join(
        addresses_df.selectExpr("*", f"{padded_prefix_expr} AS padded"),
        state_lookup_df,
        "padded",
    ).selectExpr(
        "* EXCEPT (padded)",
        """CASE
            WHEN located_prefix IS NULL THEN 'unknown_prefix'
            WHEN upper(trim(coalesce(state, ''))) != upper(trim(located_state)) THEN 'other_state'
            WHEN state != located_state THEN 'misspelt_state'
            WHEN zip_code_prefix != located_prefix THEN 'lost_zeros'
        END AS finding""",
    )
    return findings_df.dropna(subset="finding")
