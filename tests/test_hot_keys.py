"""Test that skew-aware operators match naive implementations and distribute hot keys across partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tests.builders import make_df, order
from tests.compare import assert_same_rows, collect_sorted_rows, run_reference_sql
from tillbook.operators import skew
from tillbook.operators.baskets import generate_candidate_itemsets
from tillbook.operators.changes import find_suspected_duplicates
from tillbook.operators.marketing import multi_touch_attribution
from tillbook.plans import all_queries

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def events():
    """Return (id, key, time, value) rows skewed towards key 0, including tied and negative times."""
    rng = random.Random(5)
    return [
        (
            n,
            rng.choice([0, 0, rng.randrange(40)]),
            rng.randrange(-60, 200),
            rng.randrange(-9, 99),
        )
        for n in range(900)
    ]


@pytest.fixture
def rows(spark, events):
    return make_df(spark, "id bigint, key bigint, at bigint, value bigint", events)


@pytest.fixture
def folds(spark):
    return {
        "total": skew.sum_aggregate(col("value")),
        "least": skew.min_aggregate(col("value")),
    }


def reference_group_aggregates(events, in_frame) -> list[tuple]:
    groups = (
        (
            row[0],
            [
                other[3]
                for other in events
                if other[1] == row[1] and in_frame(row, other)
            ],
        )
        for row in events
    )
    return [(row_id, sum(values), min(values)) for row_id, values in groups]


def test_group_aggregates(events, rows, folds):
    result_df = skew.with_group_aggregates(rows, "key", "id", **folds)
    assert collect_sorted_rows(result_df, "id", *folds) == reference_group_aggregates(
        events, lambda row, other: True
    )


def test_running_aggregates(events, rows, folds):
    result_df = skew.with_running_aggregates(rows, ["key"], ["id"], **folds)
    assert collect_sorted_rows(result_df, "id", *folds) == reference_group_aggregates(
        events, lambda row, other: other[0] <= row[0]
    )


def test_previous_rows(events, rows):
    ids = [row[0] for row in sorted(events, key=lambda row: (row[1], row[0]))]
    result_df = skew.with_previous_row(rows, ["key", "id"]).select(
        "id", col("previous.id").alias("before")
    )
    assert collect_sorted_rows(result_df) == sorted(
        zip(ids, [None, *ids], strict=False)
    )


@pytest.mark.parametrize(("step", "steps"), [(7, 4), (1, 2), (30, 1)])
def test_rolling_aggregates(events, rows, folds, step, steps):
    result_df = skew.with_rolling_aggregates(
        rows, "key", col("at"), step, steps, **folds
    )
    assert collect_sorted_rows(result_df, "id", *folds) == reference_group_aggregates(
        events, lambda row, other: 0 <= row[2] - other[2] <= step * steps
    )


def test_hot_key_is_split_across_blocks(events, rows):
    block_sizes = collect_sorted_rows(
        skew.assign_range_blocks(rows, ["key", "id"]).groupBy(skew.BLOCK_ID).count(),
        "count",
    )
    assert max(block_sizes)[0] < len(events) / 4


def test_dimension_join_lets_aqe_split_skewed_partition(spark, set_conf, capsys):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = spark.range(90_000, numPartitions=6).withColumn(
        "key", expr("if(id % 4 > 0, 0, id % 997)")
    )
    dimension_df = spark.range(2000).groupBy((col("id") % 997).alias("key")).count()
    joined_df = skew.join_dimension(facts_df, dimension_df, "key")
    assert len(joined_df.collect()) == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "order_status_history",
        "customer_rfm_scores",
        "recent_payouts",
        "multi_touch_attribution",
        "order_categories",
    ],
)
def test_queries_match_reference_with_many_partitions(awkward, name):
    assert_same_rows(
        all_queries()[name](awkward.spark, awkward.folder),
        run_reference_sql(name, awkward.folder),
    )


def test_burst_of_identical_orders_loses_no_rows(make_raw):
    orders_df = make_raw(
        store_orders=[order(order_id, customer_id=7) for order_id in range(3000)]
    ).orders()
    duplicates_df = find_suspected_duplicates(orders_df)
    assert collect_sorted_rows(duplicates_df, "previous_order_id", "order_id") == list(
        pairwise(range(3000))
    )
    assert collect_sorted_rows(multi_touch_attribution(orders_df)) == [
        ("direct", 30_000, 30_000, 30_000)
    ]


def test_null_join_keys_are_distributed_across_partitions(spark):
    facts_df = spark.range(4000).withColumn("key", expr("if(id < 10, id, NULL)"))
    joined_df = skew.join_dimension(
        facts_df,
        spark.range(5).selectExpr("id AS key", "id AS found"),
        "key",
        spread_by="id",
    )
    partition_counts = collect_sorted_rows(
        joined_df.groupBy(spark_partition_id()).agg(count("*"), count("found"))
    )
    assert max(n_rows for _, n_rows, _ in partition_counts) < 1000
    assert sum(n_matched for _, _, n_matched in partition_counts) == 5


def test_candidate_itemsets_of_large_basket_are_generated_across_partitions(spark):
    basket_df = spark.range(1).selectExpr(
        "id AS basket", "1 AS copies", "array(-1) AS stem", "sequence(0, 599) AS tail"
    )
    candidates = collect_sorted_rows(
        generate_candidate_itemsets(basket_df).select(
            "members", spark_partition_id().alias("task")
        )
    )
    assert [itemset for itemset, _ in candidates] == [
        (-1, *pair) for pair in combinations(range(600), 2)
    ]
    assert (
        max(Counter(partition_id for _, partition_id in candidates).values())
        < len(candidates) / 2
    )
