from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from orderloom.session import create_small_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture
def no_broadcasts(settings, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast joins so that joins run as if both sides were large."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("orderloom.llm.tables.MAX_BROADCAST_BYTES", -1)
