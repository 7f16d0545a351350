"""Validation, type conversion and deduplication of fetched records.

A record is fetched again whenever it changes, so one id can have several versions. A version is *usable*
if it passes validation. The *current* version of an id is its latest usable version by arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    flatten,
    get,
    isnotnull,
    lit,
    nullif,
    struct,
    to_json,
    transform,
    try_to_timestamp,
)

from tillbook.days import ALL_DAYS, ONE_DAY, DayRange
from tillbook.functions.money import (
    AMOUNT_PATTERN,
    INTEGER_PATTERN,
    all_match,
    array_sum,
    parse_amount,
    parse_integer,
)
from tillbook.functions.text import (
    first_match,
    null_if_empty,
    is_present,
    default_if_null,
)
from tillbook.functions.times import (
    BUSINESS_TIMEZONE,
    to_local_date,
    is_valid_timestamp,
    parse_timestamp,
)
from tillbook.operators.copies import first_per_key, last_per_key
from tillbook.sources.schemas import PAYOUT_SUMMARY_FIELDS

# A document's index within its response. Only records extracted from responses have this column.
POSITION = "position"

DEFAULT_PAYOUT_CURRENCY = "EUR"

# Maximum difference between the local dates of one timestamp in any two UTC offsets.
MAX_DAY_SHIFT = 2 * ONE_DAY

_ORDER_TOTALS = ("total_price", "subtotal_price", "total_tax", "total_discounts")


def get_arrival_order_columns(records: DataFrame) -> list[str]:
    """Return the columns that sort records by arrival order."""
    return ["fetch_seq", POSITION] if POSITION in records.columns else ["fetch_seq"]


@dataclass(frozen=True)
class RecordKind:
    """Validation, type conversion and deduplication rules for one raw table.

    Typed records keep every raw field. The id is renamed to ``key`` and ``measures`` are added. The time field is
    parsed as a timestamp, with its original string in ``written_at`` and its local date in ``business_date``.
    """

    table: str
    id_field: str
    key: str
    time_field: str | None = None
    zone: str = BUSINESS_TIMEZONE
    required_amounts: tuple[str, ...] = ()
    numbers_are_valid: Callable[[], Column] | None = None
    measures: Callable[[], dict[str, Column]] = dict

    def in_zone(self, timezone: str) -> RecordKind:
        """Return a copy of this record kind that derives dates in the given time zone."""
        return replace(self, zone=timezone)

    @cached_property
    def record_id(self) -> Column:
        """A raw record's id as a string, or null if it is missing."""
        return null_if_empty(col(self.id_field).cast("string"))

    @cached_property
    def _checks(self) -> list[tuple[Column, str]]:
        """Validation rules for raw records, as (condition, reject reason) pairs."""
        # The explicit null check is redundant, but it can be pushed down to the file scan.
        checks = [
            (
                isnotnull(self.id_field)
                & is_present(col(self.id_field).cast("string")),
                "missing_id",
            )
        ]
        if self.time_field:
            checks.append((is_valid_timestamp(self.time_field), "bad_time"))
        checks += [
            (isnotnull(name), "missing_amount") for name in self.required_amounts
        ]
        if self.numbers_are_valid:
            checks.append((self.numbers_are_valid(), "bad_number"))
        return checks

    @cached_property
    def is_usable(self) -> Column:
        return reduce(and_, (check for check, _ in self._checks))

    @cached_property
    def reject_reason(self) -> Column:
        """The reason for the first check that a raw record fails, or null if it is valid."""
        return first_match((~check, reason) for check, reason in self._checks)

    @cached_property
    def business_date(self) -> Column:
        """The business date of a raw record that has passed validation."""
        return to_local_date(try_to_timestamp(self.time_field), self.zone)

    @cached_property
    def reject_date(self) -> Column:
        """The load date an invalid record is attributed to: its own date if parseable, otherwise its fetch date."""
        return to_local_date(
            coalesce(parse_timestamp(self.time_field), "fetched_at"), self.zone
        )

    @cached_property
    def _typed_columns(self) -> dict[str, Column]:
        columns = self.measures()
        if self.time_field:
            columns[self.time_field] = try_to_timestamp(self.time_field)
            columns["written_at"] = col(self.time_field)
            columns["business_date"] = self.business_date
        return columns

    def accepted(self, records: DataFrame) -> DataFrame:
        """Return the valid records in their raw form."""
        return records.filter(self.is_usable)

    def rejects(self, records: DataFrame) -> DataFrame:
        """Return the invalid records with a reject reason and their content as JSON, dropping duplicate deliveries."""
        return (
            records.filter(~self.is_usable)
            .select(
                lit(self.table).alias("source_table"),
                "fetch_seq",
                (col(POSITION) if POSITION in records.columns else lit(0)).alias(
                    POSITION
                ),
                self.record_id.alias("record_id"),
                self.reject_reason.alias("reason"),
                to_json(struct(*records.columns)).alias("content"),
            )
            .distinct()
        )

    def typed(self, records: DataFrame) -> DataFrame:
        """Parse the string fields of validated records into timestamps and exact amounts."""
        return records.withColumns(self._typed_columns).withColumnRenamed(
            self.id_field, self.key
        )

    def usable(self, records: DataFrame) -> DataFrame:
        """Return all valid records with typed columns."""
        return self.typed(self.accepted(records))

    def first(self, records: DataFrame) -> DataFrame:
        """Return the first valid version of each id, with typed columns."""
        return first_per_key(
            self.usable(records), [self.key], get_arrival_order_columns(records)
        )

    def current(self, records: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
        """Return the latest valid version of each id, with typed columns, if that version falls within ``days``."""
        if days.bounded:
            return self.current_among(records, self.written_near(days)).filter(
                days.covers("business_date")
            )
        return last_per_key(
            self.usable(records), [self.key], get_arrival_order_columns(records)
        )

    def current_among(self, records: DataFrame, is_near: Column) -> DataFrame:
        """Return the current versions that match a predicate on their raw fields.

        An update can move a record out of the filter, so deduplication must consider every record that arrived
        after the first match. Only the validated columns of those records are read, and a run
        over recent days skips older files entirely.
        """
        candidates = records.filter(is_near)
        since_first_match = records.filter(
            col("fetch_seq") >= candidates.agg(F.min("fetch_seq")).scalar()
        )
        return self.current(candidates).join(
            self.current(since_first_match),
            [self.key, *get_arrival_order_columns(records)],
            "left_semi",
        )

    def written_near(self, days: DayRange, time_field: str | None = None) -> Column:
        """Build a pushdown predicate on the raw timestamp string that matches at least all records in ``days``."""
        raw_timestamp = col(time_field or self.time_field)
        date_ranges = days.stretches(MAX_DAY_SHIFT)
        return reduce(
            or_,
            (
                (raw_timestamp >= str(start)) & (raw_timestamp < str(end + ONE_DAY))
                for start, end in date_ranges
            ),
        )


def _line_count() -> Column:
    return default_if_null(array_size("line_items"), 0).cast("bigint")


def _order_numbers_are_valid() -> Column:
    # Drop null arrays first, because flatten returns null if any nested array is null.
    refund_lines = flatten(array_except("refunds.refund_line_items", array(lit(None))))
    return all_match(
        AMOUNT_PATTERN, *_ORDER_TOTALS, "shipping_lines.price", refund_lines["subtotal"]
    )


def _order_measures() -> dict[str, Column]:
    def sum_amounts(amounts: Column | str) -> Column:
        return array_sum(transform(amounts, parse_amount))

    return {
        **{name: parse_amount(name) for name in _ORDER_TOTALS},
        "shipping_total": sum_amounts("shipping_lines.price"),
        "refund_total": array_sum(
            transform(
                "refunds.refund_line_items",
                lambda lines: sum_amounts(lines["subtotal"]),
            )
        ),
        "has_refund": default_if_null(array_size("refunds") > 0, False),
        "customer_id": nullif("customer.id", lit(0)),
        "line_count": _line_count(),
    }


def _print_order_numbers_are_valid() -> Column:
    numeric_line_fields = (
        f"line_items.{name}" for name in ("quantity", "cost", "shipping_cost")
    )
    return all_match(
        INTEGER_PATTERN,
        "total_price",
        "total_shipping",
        "total_tax",
        *numeric_line_fields,
    )


def _print_order_measures() -> dict[str, Column]:
    def sum_line_costs(cost_field: str) -> Column:
        costs = transform(
            "line_items",
            lambda line: parse_integer(line[cost_field])
            * parse_integer(line.quantity, 1),
        )
        return array_sum(costs, "bigint")

    first_product_line = get(
        F.filter("line_items", lambda line: is_present(line.product_id)), 0
    )
    return {
        "price_cents": parse_integer("total_price"),
        "shipping_price_cents": parse_integer("total_shipping"),
        "tax_cents": parse_integer("total_tax"),
        "cost_cents": sum_line_costs("cost"),
        "shipping_cost_cents": sum_line_costs("shipping_cost"),
        "line_count": _line_count(),
        "produced_at": parse_timestamp("sent_to_production_at"),
        "print_provider": default_if_null(first_product_line.print_provider_id, ""),
        "store_order_id": col("metadata.shop_order_id"),
    }


def _payout_numbers_are_valid() -> Column:
    return all_match(
        AMOUNT_PATTERN,
        "net.amount",
        *(f"summary.{name}.amount" for name in PAYOUT_SUMMARY_FIELDS),
    )


def _payout_measures() -> dict[str, Column]:
    aliases = {
        "charges_gross": "gross_sales",
        "charges_fee": "processing_fee",
        "refunds_fee_gross": "refunds_gross",
    }
    return {
        **{
            aliases.get(name, name): parse_amount(f"summary.{name}.amount")
            for name in PAYOUT_SUMMARY_FIELDS
        },
        "net_amount": parse_amount("net.amount"),
        "currency": default_if_null(
            "summary.charges_gross.currency_code", DEFAULT_PAYOUT_CURRENCY
        ),
    }


ORDERS = RecordKind(
    table="store_orders",
    id_field="id",
    key="order_id",
    time_field="created_at",
    required_amounts=("total_price", "subtotal_price"),
    numbers_are_valid=_order_numbers_are_valid,
    measures=_order_measures,
)

PRODUCTS = RecordKind(table="store_products", id_field="id", key="product_id")

PRINT_ORDERS = RecordKind(
    table="fulfilment_orders",
    id_field="id",
    key="order_id",
    time_field="created_at",
    numbers_are_valid=_print_order_numbers_are_valid,
    measures=_print_order_measures,
)

PAYOUTS = RecordKind(
    table="store_payouts",
    id_field="legacy_resource_id",
    key="payout_id",
    time_field="issued_at",
    zone="UTC",
    required_amounts=(
        "net.amount",
        "summary.charges_gross.amount",
        "summary.charges_fee.amount",
    ),
    numbers_are_valid=_payout_numbers_are_valid,
    measures=_payout_measures,
)
