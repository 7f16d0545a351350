"""Recommend products that a customer has not purchased yet but is likely to."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    stack,
)

from tillbook.models.fitting import ModelResult, metric
from tillbook.operators.products import distinct_product_ids
from tillbook.operators.skew import (
    join_dimension,
    sum_aggregate,
    with_previous_row,
    with_running_aggregates,
)
from tillbook.session import materialize

# Pseudo-count added to each product's transition total, so that a one-off transition from a rare product
# does not outrank a best seller.
_SMOOTHING = 20

# Candidate lists are keyed by their source product's popularity rank, which starts at 1, so 0 is unused.
_BEST_SELLERS_LIST_ID = 0

_INITIAL_SEARCH_DEPTH = 16


def recommend_products(orders: DataFrame, cut_off: date, k: int = 5) -> ModelResult:
    """Recommend the top ``k`` products for each customer, based on orders before ``cut_off``.

    The model is a Markov chain over each customer's purchase sequence, with transitions counted in both
    directions, trained on every purchase at linear cost. A product's score is its highest transition probability
    from any product the customer has purchased, or its share of all purchases if that is higher. The evaluation
    metric is the number of customers who later order a recommended product, with best sellers as the baseline.
    """
    order_lines = materialize(
        orders.select(
            "customer_id",
            "created_at",
            (col("business_date") < cut_off).alias("is_past"),
            explode(distinct_product_ids()).alias("product_id"),
        )
    )
    all_purchases = materialize(
        order_lines.filter("is_past")
        .groupBy("customer_id", "product_id")
        .agg(F.min("created_at").alias("discovered_at"))
    )
    purchases = all_purchases.filter("customer_id IS NOT NULL")
    popularity = materialize(_compute_popularity(all_purchases))
    ranked_purchases = materialize(
        join_dimension(purchases, popularity.drop("chance"), "product_id")
    )
    candidate_lists = materialize(
        _compute_transitions(ranked_purchases).unionByName(
            popularity.withColumn("list", lit(_BEST_SELLERS_LIST_ID))
        )
    )
    customer_lists = ranked_purchases.select(
        "customer_id", explode(array("rank", lit(_BEST_SELLERS_LIST_ID))).alias("list")
    ).distinct()
    candidates = _find_unpurchased_candidates(
        customer_lists, candidate_lists, purchases, k
    )
    recommended = materialize(_select_top_k(candidates, k))
    best_sellers = _select_top_k(
        candidates.filter(col("list") == _BEST_SELLERS_LIST_ID), k
    )
    return ModelResult(
        recommended,
        _compute_hits(recommended, best_sellers, order_lines.filter("NOT is_past")),
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each product's share of non-guest purchases (``chance``) and its popularity ``rank``.

    Products ordered only by guests score 0 but remain candidates. They rank last, ordered by product id.
    """
    buyer_counts = purchases.groupBy("product_id").agg(
        count("customer_id").alias("count")
    )
    total = max(purchases.filter("customer_id IS NOT NULL").count(), 1)
    ranked = with_running_aggregates(
        buyer_counts, [], [desc("count"), "product_id"], rank=sum_aggregate(lit(1))
    )
    return ranked.select("product_id", "rank", (col("count") / total).alias("chance"))


def _compute_transitions(ranked_purchases: DataFrame) -> DataFrame:
    """Build each product's candidate ``list`` of adjacent products, ranked by transition probability (``chance``).

    A customer's products are sequenced by first purchase time, then by descending popularity within an order.
    """
    bidirectional_pairs = stack(
        lit(2), "previous.rank", "product_id", "rank", "previous.product_id"
    )
    transitions = materialize(
        with_previous_row(ranked_purchases, ["customer_id", "discovered_at", "rank"])
        .filter("previous.customer_id = customer_id")
        .select(bidirectional_pairs.alias("list", "product_id"))
        .groupBy("list", "product_id")
        .count()
    )
    totals = transitions.groupBy("list").agg(
        (F.sum("count") + _SMOOTHING).alias("total")
    )
    ranked = with_running_aggregates(
        transitions, ["list"], [desc("count"), "product_id"], rank=sum_aggregate(lit(1))
    )
    return join_dimension(ranked, totals, "list").selectExpr(
        "list", "product_id", "rank", "count / total AS chance"
    )


def _find_unpurchased_candidates(
    customer_lists: DataFrame, candidate_lists: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Return at least the first ``k`` unpurchased products from each of a customer's candidate lists, where available.

    Lower-ranked products cannot reach the customer's top ``k``. Lists are scanned in batches of increasing size,
    and a scan continues only if a full batch yields fewer than ``k`` unpurchased products.
    """
    results = []
    start_rank = 1
    end_rank = _INITIAL_SEARCH_DEPTH
    while True:
        lookup_keys = customer_lists.withColumn(
            "rank", explode(sequence(lit(start_rank), lit(end_rank)))
        )
        candidates = join_dimension(
            lookup_keys, candidate_lists, ["list", "rank"], "inner"
        )
        batch = materialize(
            candidates.join(purchases, ["customer_id", "product_id"], "left")
        )
        results.append(batch.filter("discovered_at IS NULL"))
        needs_more = (F.max("rank") == end_rank) & (
            count_if(isnull("discovered_at")) < k
        )
        customer_lists = (
            batch.groupBy("customer_id", "list")
            .agg(needs_more.alias("on"))
            .filter(col("on"))
            .drop("on")
        )
        if customer_lists.isEmpty():
            return reduce(DataFrame.unionByName, results)
        start_rank, end_rank = end_rank + 1, end_rank * 4


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    position = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("chance"), "product_id")
    )
    return (
        candidates.groupBy("customer_id", "product_id")
        .agg(F.max("chance").alias("chance"))
        .select("customer_id", position.alias("position"), "product_id")
        .filter(col("position") <= k)
    )


def _compute_hits(
    recommended: DataFrame, best_sellers: DataFrame, holdout_lines: DataFrame
) -> DataFrame:
    join_keys = ["customer_id", "product_id"]
    predictions = recommended.select(*join_keys, lit(True).alias("is_model")).union(
        best_sellers.select(*join_keys, lit(False))
    )
    holdout_purchases = holdout_lines.select(
        *join_keys, lit(True).alias("is_taken")
    ).distinct()
    is_model = col("is_model")
    is_purchased = col("is_taken")
    return (
        predictions.join(holdout_purchases, join_keys, "left")
        .groupBy("customer_id")
        .agg(
            bool_or(is_purchased & is_model).alias("hit"),
            bool_or(is_purchased & ~is_model).alias("baseline_hit"),
        )
        .agg(*metric("hits", count_if("hit"), count_if("baseline_hit"), count("*")))
    )
