"""Print order aggregations: daily cost of goods sold (COGS), provider scorecards and the production backlog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from tillbook.days import ALL_DAYS, DayRange
from tillbook.functions.money import from_cents, parse_integer, percent, ratio
from tillbook.functions.text import default_if_null
from tillbook.functions.times import to_local_date, month_start, parse_date_prefix
from tillbook.operators.fulfilment import (
    RATINGS,
    cost_cents,
    costs,
    lead_time,
    profit_margin_columns,
    profit_columns,
    shipping_zone,
)
from tillbook.session import materialize

CREATED = "created"
PRODUCTION = "production"


def _cost_date(basis: str) -> Column:
    if basis == CREATED:
        return parse_date_prefix("written_at")
    if basis == PRODUCTION:
        return when(
            isnotnull("produced_at"), parse_date_prefix("sent_to_production_at")
        )
    raise ValueError(
        f"Costs are dated by {CREATED!r} or {PRODUCTION!r}, not {basis!r}."
    )


@dataclass(frozen=True)
class CostRule:
    """Cost components and date basis for daily COGS. Including shipping always includes tax as well."""

    include_shipping: bool = True
    include_tax: bool = False
    basis: str = CREATED

    @property
    def time_field(self) -> str:
        """The raw print order field that determines the cost date."""
        return "created_at" if self.basis == CREATED else "sent_to_production_at"

    @property
    def inputs(self) -> tuple[str, ...]:
        """The typed print order columns required to compute the cost and cost date."""
        date_columns = (
            ("written_at",)
            if self.basis == CREATED
            else ("produced_at", "sent_to_production_at")
        )
        return ("cost_cents", "shipping_cost_cents", "tax_cents", *date_columns)

    def date(self) -> Column:
        return _cost_date(self.basis)

    def daily_costs(self, print_orders: DataFrame) -> DataFrame:
        """Return total ``cogs`` for each ``date`` that has print orders."""
        cogs = from_cents(F.sum(cost_cents(self.include_shipping, self.include_tax)))
        return (
            filter_by_cost_date(print_orders, bases=[self.basis])
            .groupBy("date")
            .agg(cogs.alias("cogs"))
        )


FULL_COST = CostRule()


def filter_by_cost_date(
    print_orders: DataFrame,
    days: DayRange = ALL_DAYS,
    bases: Sequence[str] = (CREATED, PRODUCTION),
) -> DataFrame:
    """Return one row per order and ``date_basis`` whose cost ``date`` falls within ``days``.

    Costs use the date recorded by the fulfilment service, not the store's business date.
    """
    cost_dates = (
        struct(lit(basis).alias("date_basis"), _cost_date(basis).alias("date"))
        for basis in bases
    )
    return print_orders.select("*", inline(array(*cost_dates))).filter(
        isnotnull("date") & days.covers("date")
    )


def compute_daily_cogs(
    print_orders: DataFrame, bases: Sequence[str] = (CREATED, PRODUCTION)
) -> DataFrame:
    """Compute daily COGS per date basis (full, product only, product plus tax) and the min and max order cost."""
    return (
        filter_by_cost_date(print_orders, bases=bases)
        .groupBy("date_basis", "date")
        .agg(
            count("*").alias("order_count"),
            from_cents(F.sum(cost_cents())).alias("cogs"),
            from_cents(F.sum(cost_cents(include_shipping=False))).alias("product_only"),
            from_cents(
                F.sum(cost_cents(include_shipping=False, include_tax=True))
            ).alias("product_and_tax"),
            from_cents(F.min(cost_cents())).alias("min_order_cogs"),
            from_cents(F.max(cost_cents())).alias("max_order_cogs"),
        )
    )


def product_margins(print_orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute units, revenue, cost and margin per month and product. Line items without a product form one group.

    The fulfilment service prices whole orders, so revenue and tax are allocated to line items pro rata by product
    cost, or evenly if no line has a cost. Rounding is applied to cumulative rather than individual allocations so
    that line amounts sum exactly to the order total.
    """
    quantity = parse_integer("item.quantity", 1)
    order_window = Window.partitionBy("order_id")
    cost_weight = greatest("cost_cents", lit(0))
    weight = (
        when(F.max(cost_weight).over(order_window) > 0, cost_weight)
        .otherwise(1)
        .cast("decimal(17,0)")
    )

    def sum_allocated(total: str) -> Column:
        current, previous = (
            col(total).cast("decimal(8,0)") * running_weight
            for running_weight in (col("so_far"), col("before"))
        )
        return F.sum(
            (ratio(current, "whole", 0) - ratio(previous, "whole", 0)).cast("bigint")
        ).alias(total)

    product_totals = (
        print_orders.select("*", posexplode("line_items").alias("line", "item"))
        .withColumn("cost_cents", parse_integer("item.cost") * quantity)
        .withColumn("weight", weight)
        .withColumns(
            {
                "so_far": F.sum("weight").over(order_window.orderBy("line")),
                "whole": F.sum("weight").over(order_window),
            }
        )
        .withColumn("before", col("so_far") - col("weight"))
        .groupBy(
            month_start("business_date").alias("month"),
            default_if_null("item.product_id", "").alias("product_id"),
        )
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum(quantity).alias("units"),
            sum_allocated("price_cents"),
            sum_allocated("tax_cents"),
            F.sum("cost_cents").alias("cost_cents"),
            F.sum(parse_integer("item.shipping_cost") * quantity).alias(
                "shipping_cost_cents"
            ),
        )
    )
    revenue = from_cents("price_cents").alias("total_revenue")
    return product_totals.join(catalogue, "product_id", "left").select(
        "month",
        "product_id",
        "title",
        "order_count",
        "units",
        revenue,
        *costs(),
        *profit_columns(),
        *profit_margin_columns(),
    )


def shipping_recovery(print_orders: DataFrame) -> DataFrame:
    """Compare shipping revenue with shipping cost per month and zone. Margin reports include only the cost."""
    revenue = F.sum("shipping_price_cents")
    cost = F.sum("shipping_cost_cents")
    return print_orders.groupBy(
        month_start("business_date").alias("month"), shipping_zone()
    ).agg(
        count("*").alias("order_count"),
        count_if(col("shipping_price_cents") < col("shipping_cost_cents")).alias(
            "subsidised_orders"
        ),
        from_cents(revenue).alias("shipping_revenue"),
        from_cents(cost).alias("shipping_cogs"),
        percent(from_cents(revenue), from_cents(cost), 1, otherwise=None).alias(
            "recovered_percent"
        ),
    )


def provider_scorecard(print_orders: DataFrame) -> DataFrame:
    """Compute lead time, cost and margin metrics per provider and month.

    Percentiles are exact. They are computed from a histogram with 0.1-hour bins, whose size depends on
    the range of lead times rather than the number of orders.
    """
    group_keys = ["print_provider", "month"]
    histogram = (
        print_orders.select(
            "*", month_start("business_date").alias("month"), *lead_time()
        )
        .groupBy(*group_keys, "lead_time_hours", "provider_performance")
        .agg(
            count("*").alias("orders"),
            count("lead_time_hours").alias("timed"),
            F.sum("price_cents").alias("revenue"),
            F.sum(cost_cents()).alias("cost"),
        )
        .withColumn(
            "timed_so_far",
            F.sum("timed").over(
                Window.partitionBy(*group_keys).orderBy("lead_time_hours")
            ),
        )
        .withColumn(
            "timed_in_all", F.sum("timed").over(Window.partitionBy(*group_keys))
        )
    )

    def count_with_rating(rating: str) -> Column:
        return F.sum(
            when(col("provider_performance") == rating, col("orders")).otherwise(0)
        )

    def percentile(rank: int) -> Column:
        return F.min(
            when(
                col("timed_so_far") * 100 >= col("timed_in_all") * rank,
                col("lead_time_hours"),
            )
        )

    revenue = from_cents(F.sum("revenue"))
    cost = from_cents(F.sum("cost"))
    return histogram.groupBy(*group_keys).agg(
        F.sum("orders").alias("order_count"),
        *(count_with_rating(rating).alias(f"{rating}_orders") for rating in RATINGS),
        percentile(50).alias("median_lead_hours"),
        percentile(90).alias("p90_lead_hours"),
        revenue.alias("total_revenue"),
        cost.alias("total_cogs"),
        percent(revenue - cost, revenue, 1).alias("net_margin"),
    )


def compute_production_backlog(
    print_orders: DataFrame, overdue_days: int = 3
) -> DataFrame:
    """Compute the end-of-day production backlog per provider, through the latest order date.

    To avoid exploding orders into one row per waiting day, each wait interval emits a positive delta on its
    first day and a negative delta after its last. Running sums of the deltas give the daily counts.
    """
    wait_intervals = _count_orders_by_wait_interval(print_orders)
    start = col("start")
    end = col("end")
    order_count = col("orders")

    def make_delta(date: Column, waiting: int, overdue: int) -> Column:
        return struct(
            date.alias("date"),
            (order_count * waiting).alias("waiting"),
            (order_count * overdue).alias("overdue"),
        )

    overdue_date = least(date_add(start, overdue_days), end)
    deltas = wait_intervals.select(
        "print_provider",
        inline(
            array(
                make_delta(start, 1, 0),
                make_delta(overdue_date, 0, 1),
                make_delta(end, -1, -1),
            )
        ),
    )

    # A daily cohort is the oldest in the backlog from when all earlier cohorts clear until its own last order clears.
    preceding_window = (
        Window.partitionBy("print_provider")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_cohorts = (
        wait_intervals.groupBy("print_provider", "start")
        .agg(F.max(end).alias("end"))
        .withColumn("oldest_from", greatest(start, F.max(end).over(preceding_window)))
        .filter(col("oldest_from") < end)
        .select(
            "print_provider",
            "start",
            explode(sequence("oldest_from", date_sub(end, 1))).alias("date"),
        )
    )

    running_window = Window.partitionBy("print_provider").orderBy("date")
    return (
        deltas.unionByName(oldest_cohorts, allowMissingColumns=True)
        .groupBy("print_provider", "date")
        .agg(
            F.sum("waiting").alias("waiting"),
            F.sum("overdue").alias("overdue"),
            F.min(start).alias("start"),
        )
        .select(
            "print_provider",
            "date",
            F.sum("waiting").over(running_window).alias("waiting_orders"),
            F.sum("overdue").over(running_window).alias("overdue_orders"),
            datediff("date", start).alias("oldest_days"),
        )
        .filter("oldest_days IS NOT NULL")
    )


def _count_orders_by_wait_interval(print_orders: DataFrame) -> DataFrame:
    """Count non-canceled ``orders`` per provider and half-open wait interval ``[start, end)``."""
    start = col("business_date").alias("start")
    end = to_local_date("produced_at").alias("end")
    order_count = count_if(~col("status").eqNullSafe("canceled")).alias("orders")
    wait_intervals = materialize(
        print_orders.groupBy("print_provider", start, end).agg(order_count)
    )
    cutoff_date = wait_intervals.agg(date_add(F.max("start"), 1)).first()[0]
    return wait_intervals.withColumn("end", least("end", lit(cutoff_date))).filter(
        "orders > 0 AND start < end"
    )
