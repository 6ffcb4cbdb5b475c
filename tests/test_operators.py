"""Test the generic operators against brute-force results and under data skew."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from paytally.operators import ordered
from paytally.operators.allocation import allocate
from paytally.operators.components import connected_components, group_linked_members
from paytally.operators.hot_keys import find_hot_keys
from paytally.operators.joins import skew_left_join, join_dimension
from paytally.operators.rows import create_report_df, top_n_per_group
from paytally.operators.sampling import sample_rows
from tests.support.tables import assert_rows, executed_plan, settings, collect_tuples


@pytest.fixture(scope="module")
def groups():
    """Return ordered values by group key. Two of the keys are hot, including the null key."""
    rng = random.Random(0)
    sizes = {"hot": 90, None: 40, "single": 1, "a": 3, "b": 7}
    return {
        key: rng.choices([None, None, None, 1, 1, 5], k=size)
        for key, size in sizes.items()
    }


@pytest.fixture
def grouped_rows(spark, groups):
    rows = [
        (key, time, value)
        for key, values in groups.items()
        for time, value in enumerate(values)
    ]
    return create_report_df(
        spark,
        random.Random(1).sample(rows, len(rows)),
        "key string, time int, value int",
    )


def test_scan_matches_sequential_computation_per_group(
    at_either_scale, groups, grouped_rows
):
    scanned = ordered.build_ordered_groups(grouped_rows, ["key"], ["time"]).scan(
        number=ordered.row_number(),
        so_far=ordered.running_sum("coalesce(value, 0)"),
        in_all=ordered.group_sum("1"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        known=ordered.forward_fill("value"),
    )
    expected = []
    for key, values in groups.items():
        running_sums = accumulate(value or 0 for value in values)
        forward_filled = accumulate(values, lambda previous, value: value or previous)
        columns = zip(
            values, running_sums, [None, *values], [*values[1:], None], forward_filled
        )
        expected += [
            (key, i, value, i + 1, total, len(values), *rest)
            for i, (value, total, *rest) in enumerate(columns)
        ]
    assert_rows(scanned.rows, expected)


def test_hot_keys_are_split_into_slices(as_if_large, grouped_rows):
    sliced_df = ordered.build_ordered_groups(grouped_rows, ["key"], ["time"]).frame
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0] <= 10
    )
    assert_rows(find_hot_keys(grouped_rows, ["key"]).keys, [("hot",), (None,)])


def test_collapsed_runs_cover_each_group(at_either_scale, groups, grouped_rows):
    expected = []
    for key, values in groups.items():
        start = 0
        for version, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            expected.append(
                (
                    key,
                    version,
                    value,
                    start,
                    end if end < len(values) else None,
                    end == len(values),
                    end - start,
                )
            )
            start = end
    assert_rows(
        ordered.collapse_runs(
            ordered.build_ordered_groups(grouped_rows, ["key"], ["time"]),
            ["value"],
            "time",
        ),
        expected,
    )


def test_rank_and_median_with_many_ties(at_either_scale, groups, grouped_rows):
    scores = {
        key: [time * time % 37 for time in range(len(values))]
        for key, values in groups.items()
    }
    all_scores = [score for group in scores.values() for score in group]
    scores_df = grouped_rows.selectExpr("key", "time * time % 37 AS score")
    ranks = [
        (score, 1 + sum(other < score for other in all_scores)) for score in all_scores
    ]
    assert_rows(ordered.with_global_rank(scores_df, "score", "rank").drop("key"), ranks)
    medians = [(key, statistics.median(group)) for key, group in scores.items()]
    assert_rows(ordered.exact_median(scores_df, ["key"], "score", "median"), medians)


def test_allocation_matches_cent_by_cent_reference(spark, at_either_scale):
    rng = random.Random(2)
    entries, expected = [], Counter()
    for pool, sizes in {
        "hot": (40, 50),
        "funds only": (2, 0),
        "claims only": (0, 2),
        "small": (3, 2),
    }.items():
        funds, claims = ([rng.randint(1, 4) for _ in range(size)] for size in sizes)
        entries += [(pool, fund_id, None, cents) for fund_id, cents in enumerate(funds)]
        entries += [
            (pool, None, claim_id, cents) for claim_id, cents in enumerate(claims)
        ]
        sources, targets = (
            dict(enumerate(Counter(dict(enumerate(amounts))).elements()))
            for amounts in (funds, claims)
        )
        expected.update(
            (pool, sources.get(cent), targets.get(cent))
            for cent in sources.keys() | targets.keys()
        )
    allocations_df = allocate(
        create_report_df(
            spark, entries, "pool string, fund int, claim int, cents bigint"
        ),
        ["pool"],
    )
    assert_rows(
        allocations_df, [(*allocation, cents) for allocation, cents in expected.items()]
    )


def collect_component_members(components_df):
    components = defaultdict(set)
    for node, component in components_df.collect():
        components[component].add(node)
    return sorted(map(sorted, components.values()))


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(299)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    cycle_with_duplicates = [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (2002, 2002),
    ]
    components_df = connected_components(
        create_report_df(spark, chain + star + cycle_with_duplicates, "a int, b int")
    )
    assert collect_component_members(components_df) == [
        list(range(300)),
        list(range(1000, 1100)),
        [2000, 2001, 2002],
    ]


def test_hot_link_groups_members_without_pairwise_join(spark):
    memberships_df = spark.range(90_000).selectExpr(
        "id AS member", "if(id % 3 = 0, -1, id) AS link"
    )
    assert collect_component_members(
        group_linked_members(memberships_df, "member", "link")
    ) == [list(range(0, 90_000, 3))]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_dimension_allows_aqe_skew_join(spark, as_if_large, how):
    fact_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "uuid() AS payload"
    )
    dimension_df = spark.range(60_000).groupBy(F.expr("id div 2 AS key")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in executed_plan(
            join_dimension(fact_df, dimension_df, "key", how)
        )


def test_skew_left_join_keeps_hot_key_spread_across_partitions(spark, as_if_large):
    left_df = spark.range(5).selectExpr("id AS key", "id * 10 AS total")
    right_df = spark.range(0, 800, 1, 8).selectExpr(
        "if(id < 2, 1, 0) AS key", "id AS match"
    )
    joined = (
        skew_left_join(left_df, right_df, "key")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter((row.key, row.total) for row in joined) == {
        (0, 0): 798,
        (1, 10): 2,
        (2, 20): 1,
        (3, 30): 1,
        (4, 40): 1,
    }
    assert max(Counter(row.task for row in joined).values()) <= 100


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_returns_first_rows_per_group(spark, count):
    top_df = top_n_per_group(
        spark.range(0, 9000, 1, 4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id"],
        count,
        "place",
    )
    assert_rows(top_df, [(i % 2, i, i // 2 + 1) for i in range(2 * count)])


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 2 = 0, NULL, 'odd') AS label")
    sample = sorted(collect_tuples(sample_rows(df, 100, seed=1)))
    assert len(set(sample)) == 100
    assert sorted(collect_tuples(sample_rows(df.repartition(7), 100, seed=1))) == sample
    assert sorted(collect_tuples(sample_rows(df, 100, seed=2))) != sample
    assert [sample_rows(df, size, seed=1).count() for size in (0, 5000)] == [0, 1000]


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS value")
    sample_df = sample_rows(df, 3000, seed=42)
    assert sample_df.count() == 3000
    assert 900 < sample_df.where("value = -1").count() < 1100
