"""Maintain a materialized staging model by merging batches of raw rows into it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.models.staging import StagingModel
from orderloom.operators.joins import semi_join
from orderloom.session import materialize
from orderloom.warehouse import Warehouse


def upsert_versions(
    warehouse: Warehouse, model: StagingModel, raw_df: DataFrame
) -> None:
    """Upsert a raw batch, resolving key conflicts with the staging model's deduplication order.

    A scan of the stored keys finds the load-month partitions with matching rows. Only those are read
    in full and atomically rewritten, and only if something changed. The merge is idempotent and
    independent of batch order: the table always equals the staging model applied to all batches.
    """
    table_name = model.name
    incoming_df = model.stage(raw_df)
    affected_partitions = set()
    txn = warehouse.store(table_name).begin()
    if table_name in txn:
        incoming_df = materialize(incoming_df)
        keys_df = incoming_df.select(*model.key)
        affected_partitions = txn.partitions_of(
            table_name, semi_join(txn.read(table_name), keys_df, match_nulls=True)
        )
        existing_df = semi_join(
            txn.read(table_name, affected_partitions), keys_df, match_nulls=True
        )
        incoming_df = (
            model.merged(existing_df, incoming_df).filter("is_new").drop("is_new")
        )
    txn.upsert(table_name, incoming_df, model.key, moved_from=affected_partitions)
    warehouse.commit(table_name, txn, "merged")
