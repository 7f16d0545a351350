"""Frequent itemset mining for market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tillbook.operators.products import distinct_product_ids
from tillbook.operators.skew import join_dimension
from tillbook.session import materialize

# For tails longer than this, pairs are generated in square tiles with this many products per side.
_TILE_SIZE = 128


def find_frequent_itemsets(
    orders: DataFrame,
    max_size: int = 4,
    min_orders: int = 3,
    min_support: Fraction = Fraction(1, 5000),
) -> DataFrame:
    """Return all frequent itemsets of 2 to ``max_size`` products, with their order count and lift.

    Itemsets grow one product at a time. The state per basket is a prefix (``stem``) and the products
    that extend it to a frequent itemset (``tail``). Candidates pair only products from the same tail,
    so the cost of a large basket depends mostly on its frequent combinations.
    ``FPGrowth`` has no maximum itemset size and would enumerate every subset of a large basket ordered three times.
    """
    baskets = materialize(
        orders.select("order_id", sort_array(distinct_product_ids()).alias("products"))
        .filter("size(products) > 0")
        .groupBy("products")
        .agg(F.min("order_id").alias("basket"), F.count("*").alias("copies"))
    )
    basket_count = baskets.agg(F.sum("copies")).first()[0] or 0
    min_support_count = max(min_orders, math.ceil(basket_count * min_support))
    is_frequent = col("order_count") >= min_support_count
    order_count = F.sum("copies").alias("order_count")

    basket_items = baskets.withColumn("product_id", explode("products"))
    # Prune on multi-product orders: a product mostly ordered alone can be frequent without being in a frequent pair.
    multi_item_count = F.sum(when(F.size("products") > 1, col("copies"))).alias(
        "accompanied"
    )
    frequent_products = (
        basket_items.groupBy("product_id")
        .agg(order_count, multi_item_count)
        .filter(col("accompanied") >= min_support_count)
    )
    # Items sort by ascending support, which keeps best sellers out of the prefixes and keeps the tails short.
    itemsets = join_dimension(
        basket_items.filter("size(products) > 1"),
        frequent_products,
        "product_id",
        "inner",
    ).select(
        "basket", "copies", array(struct("order_count", "product_id")).alias("members")
    )
    levels = []
    for size in range(2, max_size + 1):
        candidates = generate_candidate_itemsets(
            materialize(_group_by_prefix(itemsets, size - 1))
        )
        levels.append(
            materialize(
                candidates.groupBy("members").agg(order_count).filter(is_frequent)
            )
        )
        itemsets = candidates.join(levels[-1], "members", "left_semi")

    expected_orders = aggregate(
        "members.order_count",
        lit(float(basket_count)),
        lambda acc, count: acc * count / basket_count,
    )
    return reduce(DataFrame.unionByName, levels).select(
        array_join(sort_array("members.product_id").cast("array<string>"), ",").alias(
            "product_set"
        ),
        F.size("members").alias("set_size"),
        "order_count",
        (col("order_count") / expected_orders).alias("lift"),
    )


def _group_by_prefix(itemsets: DataFrame, size: int) -> DataFrame:
    """Group each basket's frequent itemsets of length ``size`` by prefix (all but the last item)."""
    return (
        itemsets.groupBy(
            "basket", "copies", F.slice("members", 1, size - 1).alias("stem")
        )
        .agg(sort_array(collect_list(element_at("members", size))).alias("tail"))
        .filter("size(tail) > 1")
    )


def generate_candidate_itemsets(prefix_groups: DataFrame) -> DataFrame:
    """Generate candidates of the next size by extending each prefix with every pair of products in its tail.

    Long tails are split into strips and then tiles, which are distributed across tasks. The partition count is
    explicit because adaptive query execution would otherwise coalesce the partitions based on their small byte size.
    """
    num_partitions = int(
        prefix_groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    needs_tiling = F.size("tail") > _TILE_SIZE
    tile_starts = explode(sequence(lit(1), F.size("tail"), lit(_TILE_SIZE)))
    tiles = (
        prefix_groups.filter(needs_tiling)
        .withColumn("strip", tile_starts)
        .withColumn("tail", F.slice("tail", col("strip"), F.size("tail")))
        .repartition(num_partitions, "basket", "stem", "strip")
        .withColumn("tile", tile_starts)
        .withColumns(
            {
                "firsts": F.slice("tail", 1, _TILE_SIZE),
                "tail": F.slice("tail", col("tile"), _TILE_SIZE),
            }
        )
        .repartition(num_partitions, "basket", "stem", "strip", "tile")
        .drop("strip")
    )
    small_groups = prefix_groups.filter(~needs_tiling).withColumns(
        {"tile": lit(1), "firsts": col("tail")}
    )
    second_item_start = when(col("tile") == 1, col("place") + 2).otherwise(1)
    return (
        small_groups.unionByName(tiles)
        .select("*", posexplode("firsts").alias("place", "member"))
        .withColumn(
            "follower", explode(F.slice("tail", second_item_start, F.size("tail")))
        )
        .select(
            "basket",
            "copies",
            concat("stem", array("member", "follower")).alias("members"),
        )
    )
