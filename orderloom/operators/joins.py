"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.functions.sql_text import aggregate, quoted
from orderloom.session import materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *join_keys: str,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform a skew-safe many-to-one join of ``df`` to ``lookup_df``, which has one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions across tasks. Splitting requires both sides to come directly from a shuffle,
    but a table just grouped by the join key would be joined without a new shuffle. Adding the key's
    hash to the join condition forces one. It also prevents a later ``groupBy`` on the key from
    reusing the join's partitioning, which would disable skew handling too.
    """
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    left_keys = [quoted(name) for name in aliases]
    right_keys = [quoted(alias) for alias in aliases.values()]
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    ]
    conditions += [
        f"{left} {equality_op} {right}"
        for left, right in zip(left_keys, right_keys, strict=True)
    ]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*aliases.values())


def semi_join(
    df: DataFrame, keys_df: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys_df``, joining on all ``keys_df`` columns."""
    return lookup_join(
        df, keys_df, *keys_df.columns, how="left_semi", match_nulls=match_nulls
    )


def anti_join(
    df: DataFrame, keys_df: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``, joining on all ``keys_df`` columns."""
    return lookup_join(
        df, keys_df, *keys_df.columns, how="left_anti", match_nulls=match_nulls
    )


def materialise_keys(df: DataFrame) -> DataFrame:
    """Materialise the distinct rows without nulls, for use as join keys when filtering large tables.

    Spark broadcasts a small key set. Otherwise it can apply a runtime Bloom filter to the large
    table before the shuffle, but it only builds one from a join side that has a filter predicate.
    """
    keys_df = materialize(aggregate(df.dropna(), df.columns, _uses="count(*)"))
    return keys_df.filter("_uses > 0").drop("_uses")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
