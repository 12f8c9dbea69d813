"""Test the generic operators against brute-force reference results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from orderloom.operators.calendars import fill_missing_dates
from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import find_cooccurring_pairs
from orderloom.operators.effects import fit_crossed_effects
from orderloom.operators.joins import lookup_join, semi_join, anti_join
from orderloom.operators.ranking import exact_percentiles, heavy_hitters, with_ranks
from orderloom.operators.running_totals import RunningTotals
from orderloom.operators.versions import latest_per_key, build_validity_periods
from orderloom.session import create_small_df
from tests.comparison import assert_rows_equal


def test_latest_per_key_keeps_whole_row_and_breaks_ties_descending_nulls_last(spark):
    rows = [
        ("a", "z", 1, 9),
        ("a", None, 2, None),
        ("b", None, 1, 9),
        ("b", "～", 1, 5),
        ("b", "😀", 1, None),
        ("b", "😀", 1, None),
        (None, "x", 1, 1),
        (None, "x", 1, 2),
    ]
    versions_df = create_small_df(
        spark, rows, "key string, text string, load int, number int"
    ).repartition(3)
    assert_rows_equal(
        latest_per_key(versions_df, ["key"], ["load"]), [rows[1], rows[4], rows[7]]
    )


def test_reverted_value_starts_new_validity_period(spark):
    rows = [
        ("k", time, value)
        for time, value in enumerate([None, None, "a", "a", "b", "a"])
    ]
    versions_df = create_small_df(spark, rows, "key string, time int, value string")
    periods_df = build_validity_periods(versions_df, ["key"], "time", ["value"])
    expected = [
        (1, None, 0, 2, False),
        (2, "a", 2, 4, False),
        (3, "b", 4, 5, False),
        (4, "a", 5, None, True),
    ]
    assert_rows_equal(periods_df.drop("key"), expected)


def test_null_join_keys_match_only_with_match_nulls(spark):
    df = create_small_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_small_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_rows_equal(
        lookup_join(df, lookup_df, "key"), [("a", 1), ("b", None), (None, None)]
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, "key", how="inner", match_nulls=True),
        [("a", 1), (None, 2)],
    )
    assert_rows_equal(semi_join(df, lookup_df.select("key")), [("a",)])
    assert_rows_equal(
        anti_join(df, lookup_df.select("key"), match_nulls=True), [("b",)]
    )


@pytest.mark.parametrize("bucket_width", [None, 0.3, 7, 1000])
def test_percentiles_are_exact(spark, bucket_width):
    rng = random.Random(1)
    groups = {
        "one": [4],
        "pair": [9, -1],
        "flat": [3] * 10,
        None: [rng.randint(-40, 40) for _ in range(300)],
    }
    df = create_small_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "group string, value int",
    )
    percents = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = []
    for name, values in groups.items():
        percentiles = [
            sorted(values)[-(-len(values) * percent // 100) - 1]
            for percent in percents.values()
        ]
        expected.append((name, len(values), sum(values) / len(values), *percentiles))
    assert_rows_equal(
        exact_percentiles(df, ["group"], "value", percents, bucket_width), expected
    )


def test_ties_share_a_rank_and_leave_a_gap(spark):
    rng = random.Random(2)
    rows = [
        (row_id, rng.choice(["x", "y", None]), rng.randint(0, 6) / 2)
        for row_id in range(60)
    ]
    scores_df = create_small_df(spark, rows, "id int, part string, score double")
    ranked_df = with_ranks(scores_df, "score", {"all": [], "own": ["part"]})
    expected = [
        (
            *row,
            1 + sum(other[2] > row[2] for other in rows),
            1 + sum(o[2] > row[2] and o[1] == row[1] for o in rows),
        )
        for row in rows
    ]
    assert_rows_equal(ranked_df, expected)


def test_heavy_hitters_are_found_among_many_rare_values(spark):
    values = (
        ["hot"] * 3000
        + ["edge"] * 100
        + ["under"] * 99
        + [str(n) for n in range(6801)]
        + [None] * 50_000
    )
    random.Random(3).shuffle(values)
    df = create_small_df(
        spark, [(value,) for value in values], "value string"
    ).repartition(5)
    assert_rows_equal(
        heavy_hitters(df, "value", one_in=100),
        [("hot", 3000, 10_000), ("edge", 100, 10_000)],
    )


def test_missing_dates_are_filled_within_each_series(spark):
    rows = [
        ("a", date(2024, 2, 28), 5),
        ("a", date(2024, 3, 2), 7),
        ("b", date(2024, 3, 9), 1),
    ]
    filled_df = fill_missing_dates(
        create_small_df(spark, rows, "series string, day date, count int"),
        "day",
        ["series"],
    )
    assert_rows_equal(
        filled_df, [*rows, ("a", date(2024, 2, 29), 0), ("a", date(2024, 3, 1), 0)]
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2150, leaf) for leaf in range(2000, 2300)),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(create_small_df(spark, edges, "first int, second int")),
        expected,
    )


@pytest.mark.parametrize("items_per_block", [3, 500])
def test_cooccurring_pairs_match_brute_force(spark, items_per_block):
    rng = random.Random(5)
    groups = [
        rng.sample(range(80), size)
        for size in [70, 40, 40, 12, *[3] * 40, *[2] * 40, *[1] * 10]
    ]
    df = create_small_df(
        spark,
        [(n, item) for n, items in enumerate(groups) for item in items],
        "group int, item int",
    )
    item_counts = Counter(item for items in groups for item in items)
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_rows_equal(find_cooccurring_pairs(df, items_per_block), expected)


def test_large_group_does_not_cause_pair_explosion(spark):
    """Enumerating every pair in the large group would produce 45 billion rows."""
    large_group_df = spark.range(300_000).selectExpr("-1L AS group", "id AS item")
    singletons_df = spark.range(300_000).selectExpr("id AS group", "id AS item")
    pair_df = create_small_df(spark, [(-2, 5), (-2, 6)], "group bigint, item bigint")
    assert_rows_equal(
        find_cooccurring_pairs(large_group_df.union(singletons_df).union(pair_df)),
        [(5, 6, 2, 3, 3)],
    )


def test_crossed_effects_solve_the_penalised_least_squares_problem(spark):
    rng = random.Random(6)
    regions = ["north", "south", None]
    rows = [(0, rng.choice(regions), rng.randint(0, 9)) for _ in range(300)]
    rows += [
        (rng.randint(1, 12), rng.choice(regions), rng.randint(0, 30)) for _ in range(90)
    ]
    rows += [(13, "island", rng.randint(40, 50)) for _ in range(500)]
    design = np.array(
        [
            [level in row[:2] for level in [*range(14), *regions, "island"]]
            for row in rows
        ],
        float,
    )
    values = np.array([value for _, _, value in rows], float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(18), design.T @ (values - values.mean())
    )
    by_subject = defaultdict(list)
    for subject, _, value in rows:
        by_subject[subject].append(value)
    expected = [
        (s, len(v), sum(v) / len(v), float(values.mean() + effects[s]))
        for s, v in by_subject.items()
    ]
    observations_df = create_small_df(spark, rows, "who int, place string, days int")
    assert_rows_equal(
        fit_crossed_effects(observations_df, "who", "place", "days", 10), expected
    )


@pytest.mark.parametrize("mistake", [1e17, 1e300])
def test_retracting_huge_amount_preserves_cent_precision(spark, mistake):
    def make_entries(*rows):
        return create_small_df(spark, rows, "key string, lines int, amount double")

    totals = RunningTotals("key", ("lines",), ("amount",))
    state_df = totals.start(
        make_entries((None, 1, 0.01), (None, 1, mistake), ("other", 1, 2.0))
    )
    assert_rows_equal(
        totals.readable(state_df), [(None, 2, mistake), ("other", 1, 2.0)]
    )
    delta_df = totals.difference(
        make_entries((None, 1, 0.02), ("new", 1, None)),
        make_entries((None, 1, mistake)),
    )
    assert_rows_equal(
        totals.readable(totals.apply(state_df, delta_df)),
        [(None, 2, 0.03), ("new", 1, 0.0)],
    )
