"""Tests for payouts, with hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.builders import payout, utc
from tests.compare import collect_sorted_rows, collect_row_strings
from tillbook.operators import payouts


@pytest.fixture(scope="module")
def current(make_raw):
    return make_raw(
        store_payouts=[
            payout("1", "2025-08-05T19:00:00-05:00", "100.00", "5.00"),
            payout("2", "2025-08-07T00:00:00Z", "900.00", "9.00", currency=None),
            payout("3", "2025-08-08T00:00:00Z", "0", "1.00", currency="USD"),
        ]
    ).payouts()


def test_payout_business_date_uses_utc(current):
    facts = payouts.payout_facts(current)
    assert collect_row_strings(
        facts,
        "business_date",
        "settlement_date_formatted",
        "currency",
        "fee_rate_percent",
    ) == [
        "2025-08-06 2025-08-05 EUR 5.00",
        "2025-08-07 2025-08-07 EUR 1.00",
        "2025-08-08 2025-08-08 USD 0.00",
    ]


def test_period_fee_rate_is_ratio_of_sums(current):
    summary = payouts.summarize_payouts_by_period(
        current, [date(2025, 7, 1), date(2025, 8, 1), date(2025, 8, 8)]
    )
    assert collect_row_strings(
        summary, "date_range", "currency", "total_payouts", "average_fee_rate"
    ) == [
        "2025-07-01 to 2025-08-01  0 0.00",
        "2025-08-01 to 2025-08-08 EUR 2 1.40",
    ]


def test_time_range_defaults_to_one_day_and_supports_exclusive_end(current):
    start = utc("2025-08-06")
    assert collect_sorted_rows(
        payouts.filter_payouts_by_time_range(current, start), "payout_id", "at_end"
    ) == [("1", False), ("2", True)]
    assert collect_sorted_rows(
        payouts.filter_payouts_by_time_range(current, start, inclusive_end=False),
        "payout_id",
    ) == [("1",)]
    with pytest.raises(ValueError, match="time zone"):
        payouts.filter_payouts_by_time_range(current, datetime(2025, 8, 6))
