"""Ingest landed files as they arrive, and stream the loaded rows to live tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.joins import semi_join, anti_join, union_all
from orderloom.sources.folders import Folder, literal_path
from orderloom.sources.landing import PART_KEY, LandingZone
from orderloom.sources.parquet import stream_parquet
from orderloom.sources.raw_layer import HISTORY, ROWS, RawLayer
from orderloom.sources.registry import RAW_TABLES
from orderloom.streaming.live_table import start_foreach_batch

FILES_PER_BATCH = 10_000


def start_ingest(
    raw: RawLayer,
    landing: LandingZone,
    table: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream a table's landed files into the raw layer, loading each exactly once.

    Micro-batches use the same reader, table, quarantine and history as the batch load, so either
    can resume from the other. Spark reports each path only once, so the file listing is also
    checked for overwritten files at startup and on every micro-batch.
    """
    raw.create_missing([table])

    def load_batch(*incoming_dfs: DataFrame) -> None:
        loaded_names_df = raw.store(table).current().read(HISTORY).select("file_name")
        reload_candidates_df = semi_join(
            landing.parts(table).filter("NOT contains(path, '/landed_at=')"),
            loaded_names_df,
        )
        new_file_dfs = [
            anti_join(
                df.filter("path IS NOT NULL"), reload_candidates_df.select(*PART_KEY)
            )
            for df in incoming_dfs
        ]
        raw.load_files(table, union_all([reload_candidates_df, *new_file_dfs]))
        if _get_feed_folder(raw, table).exists():
            _append_to_feed(raw, table)

    load_batch()
    files_df = landing.stream_parts(table, files_per_batch)
    if interval:
        # The heartbeat triggers a micro-batch even when no new path has appeared.
        heartbeat_df = (
            landing.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        files_df = union_all([files_df, heartbeat_df.select()])
    return start_foreach_batch(
        files_df,
        raw.store(table),
        lambda batch_df, _: load_batch(batch_df),
        interval=interval,
    )


def stream_landed_rows(
    raw: RawLayer, landing: LandingZone, table: str, interval: str | None = None
) -> DataFrame:
    """Ingest a table's files, once or at an ``interval``, and return all its loaded rows as a stream."""
    _get_feed_folder(raw, table).create()
    ingest_query = start_ingest(raw, landing, table, interval)
    if not interval:
        ingest_query.awaitTermination()
    return stream_parquet(
        raw.spark,
        table,
        literal_path(_get_feed_folder(raw, table).path),
        recursiveFileLookup="true",
    )


def _get_feed_folder(raw: RawLayer, table: str) -> Folder:
    return Folder(raw.spark, f"{raw.store(table).root}/feed")


def _append_to_feed(raw: RawLayer, table: str) -> None:
    """Copy new committed loads to the feed. Streaming the table's own folders would also read failed loads."""
    feed = _get_feed_folder(raw, table)
    snapshot = raw.store(table).current()
    published_loads = set(feed.names())
    for label in snapshot.tables[ROWS].parts:
        if (load_name := label.split("/")[0]) not in published_loads:
            temp_name = f"_{uuid.uuid4().hex}"
            snapshot.read(ROWS, [label]).select(
                *RAW_TABLES[table].schema.names
            ).write.parquet(f"{feed.path}/{temp_name}")
            feed.rename(temp_name, load_name)
