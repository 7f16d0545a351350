"""Identity resolution: group orders into buyers by shared customer ids and email addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    lower,
    when,
)

from tillbook.functions.text import trimmed
from tillbook.operators.components import connected_components
from tillbook.operators.skew import (
    min_aggregate,
    join_dimension,
    sum_aggregate,
    with_group_aggregates,
)
from tillbook.session import materialize


def _identifiers() -> Column:
    """Return the order's customer id and normalized emails. Only emails contain ``@``, so the two cannot collide."""
    email_fields = ("customer.email", "contact_email", "email")
    emails = (
        when(col(name).contains("@"), lower(trimmed(name))) for name in email_fields
    )
    return array_except(
        array(col("customer_id").cast("string"), *emails),
        array(lit(None).cast("string")),
    )


def resolve_buyer_identities(orders: DataFrame) -> DataFrame:
    """Return each order's buyer id (the buyer's lowest order id), buyer order count and returning flag.

    Each identifier is represented by the lowest order id it appears on. An order connects the representatives
    of its identifiers, so a buyer whose details never change adds no edges to the graph.
    """
    order_identifiers = materialize(
        orders.select("order_id", "created_at", _identifiers().alias("identifiers"))
    )
    exploded = order_identifiers.withColumn("identifier", explode_outer("identifiers"))
    order_nodes = materialize(
        with_group_aggregates(
            exploded, "identifier", "order_id", stand_in=min_aggregate(col("order_id"))
        )
        .groupBy("order_id", "created_at")
        .agg(
            coalesce(F.min("stand_in"), "order_id").alias("node"),
            collect_set("stand_in").alias("stand_ins"),
        )
    )
    components = connected_components(
        order_nodes.select("node", explode("stand_ins").alias("other"))
    )
    order_components = join_dimension(order_nodes, components, "node").withColumn(
        "component", coalesce("component", "node")
    )
    buyers = with_group_aggregates(
        order_components,
        "component",
        "order_id",
        buyer_id=min_aggregate(col("order_id")),
        buyer_orders=sum_aggregate(lit(1)),
        first_order_at=min_aggregate(col("created_at")),
    )
    is_returning = col("created_at") > col("first_order_at")
    return buyers.select(
        "order_id", "buyer_id", "buyer_orders", is_returning.alias("is_returning")
    )
