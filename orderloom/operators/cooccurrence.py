"""Find item pairs that co-occur in multiple groups, without a full self-join of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.joins import lookup_join
from orderloom.session import materialize

ITEMS_PER_BLOCK = 500


def find_cooccurring_pairs(
    memberships: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the exact set of item pairs that co-occur in at least two groups.

    ``memberships`` holds distinct ``group`` and ``item`` rows. The result has ``item_a`` < ``item_b``,
    their ``shared`` group count, and each item's total group count, ``groups_a`` and ``groups_b``.

    Uses prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Each item's
    largest group is excluded from candidate generation. Two items that share two groups both remain
    in the smaller one, so they still form a candidate pair, and one lookup checks whether they also
    share an excluded group. The largest group therefore yields no candidates, and every other group
    pairs only the items that also belong to a larger group.
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    memberships_with_size = materialize(lookup_join(memberships, group_sizes, "group"))
    item_stats = memberships_with_size.groupBy("item").agg(
        count("*").alias("groups"), F.max(struct("size", "group")).alias("largest")
    )
    prefix_memberships = (
        lookup_join(
            memberships_with_size.filter(col("size") > 1),
            item_stats.filter(col("groups") > 1),
            "item",
            how="inner",
        )
        .filter(col("group") != col("largest.group"))
        .select(
            "group",
            ceil(col("size") / items_per_block).alias("blocks"),
            struct("item", "groups", "largest").alias("member"),
        )
    )
    candidates = (
        _generate_candidate_pairs(prefix_memberships)
        .groupBy("a", "b")
        .agg(count("*").alias("met"))
    )

    # Only the smaller of the two excluded groups can contain both items.
    a_is_smaller = col("a.largest") <= col("b.largest")
    probes = candidates.withColumns(
        {
            "group": least("a.largest", "b.largest")["group"],
            "item": when(a_is_smaller, col("b.item")).otherwise(col("a.item")),
        }
    )
    pairs = lookup_join(probes, memberships_with_size, "group", "item").select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        (col("met") + col("size").isNotNull().cast("int")).alias("shared"),
        col("a.groups").alias("groups_a"),
        col("b.groups").alias("groups_b"),
    )
    return pairs.filter(col("shared") > 1)


def _generate_candidate_pairs(prefix_memberships: DataFrame) -> DataFrame:
    """Generate candidate pairs ``a`` and ``b`` per group, salting large groups to spread them across tasks."""
    salt = pmod(xxhash64("member.item"), "blocks")
    all_salts = explode(sequence(lit(0), col("blocks") - 1))
    left = prefix_memberships.select(
        "group", salt.alias("block"), col("member").alias("a")
    )
    right = prefix_memberships.select(
        "group", all_salts.alias("block"), col("member").alias("b")
    )
    return left.join(right, ["group", "block"]).filter(col("a.item") < col("b.item"))
