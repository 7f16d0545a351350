"""Order attribution based on campaign tags, then the referrer, then the sales channel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, lower, when

from tillbook.functions.text import (
    contains_any,
    first_match,
    default_if_null,
    default_if_empty,
)
from tillbook.functions.urls import extract_query_string, extract_query_param

CAMPAIGN_TAGS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")

# Facebook's click ID parameter, and the defaults for missing UTM tags when a URL contains it.
CLICK_ID = "fbclid"
CLICK_ID_TAGS = {
    "utm_source": "facebook",
    "utm_medium": "social",
    "utm_campaign": "facebook_organic",
}


class Channel(NamedTuple):
    traffic_source: Column | str
    medium: Column | str
    source_details: Column | str

    def as_column(self) -> Column:
        return array(*(lit(value) for value in self))


@dataclass(frozen=True)
class ReferrerRule:
    """Matches a lower-cased referrer that contains any of ``words`` and, if set, the ``also`` substring."""

    words: tuple[str, ...]
    channel: Channel
    also: str | None = None

    def applies_to(self, referrer: Column) -> Column:
        has_keyword = contains_any(referrer, self.words)
        return has_keyword & referrer.contains(self.also) if self.also else has_keyword


DIRECT = Channel("direct", "direct", "direct")
POINT_OF_SALE = Channel("pos", "offline", "point_of_sale")

# Map referrer substrings to channels. The first matching rule takes precedence.
REFERRER_RULES = (
    ReferrerRule(("shopify.com",), DIRECT),
    ReferrerRule(("google",), Channel("organic", "organic", "google"), also="search"),
    ReferrerRule(("google",), Channel("paid_search", "cpc", "google")),
    ReferrerRule(
        ("facebook", "fb", "meta.com"), Channel("social", "social", "facebook")
    ),
    ReferrerRule(("instagram",), Channel("social", "social", "instagram")),
    ReferrerRule(("youtube",), Channel("social", "social", "youtube")),
    ReferrerRule(("email", "newsletter"), Channel("email", "email", "email")),
)


@cache
def _extract_campaign_tags() -> dict[str, Column]:
    tags = {name: extract_query_param("_query", name) for name in CAMPAIGN_TAGS}
    has_click_id = extract_query_param("_query", CLICK_ID) != ""
    for name, default in CLICK_ID_TAGS.items():
        tags[name] = default_if_empty(
            tags[name], when(has_click_id, default).otherwise("")
        )
    return tags


def with_campaign_tags(df: DataFrame, url_col: str = "landing_site") -> DataFrame:
    """Add the five decoded ``utm_`` tags from a URL column, using an empty string for missing tags."""
    return (
        df.withColumn("_query", extract_query_string(url_col))
        .withColumns(_extract_campaign_tags())
        .drop("_query")
    )


@cache
def _channel(rules: tuple[ReferrerRule, ...]) -> Column:
    referrer = col("_referrer")
    sales_channel = col("_sales_channel")
    utm_source = col("utm_source")
    cases = [
        (sales_channel.contains("pos") & ~sales_channel.contains("web"), POINT_OF_SALE),
        (
            utm_source != "",
            Channel(utm_source, default_if_empty("utm_medium", "unknown"), utm_source),
        ),
        (referrer == "", DIRECT),
        *((rule.applies_to(referrer), rule.channel) for rule in rules),
    ]
    return first_match(
        ((condition, channel.as_column()) for condition, channel in cases),
        otherwise=Channel("referral", "referral", referrer).as_column(),
    )


def with_channel(
    orders: DataFrame, rules: Sequence[ReferrerRule] = REFERRER_RULES
) -> DataFrame:
    """Add the campaign tags, ``traffic_source``, ``medium``, ``source_details`` and ``referral_website``.

    Point-of-sale orders are attributed to ``pos`` regardless of their tags, and direct web shop traffic to ``web``.
    """
    source, medium, details = (get("_channel", index) for index in range(3))
    is_direct_web = (source == DIRECT.traffic_source) & col("_sales_channel").contains(
        "web"
    )
    normalized_cols = {
        "_referrer": lower(default_if_null("referring_site", "")),
        "_sales_channel": lower(default_if_null("source_name", "")),
    }
    attribution_cols = {
        "traffic_source": when(is_direct_web, "web").otherwise(source),
        "medium": medium,
        "source_details": details,
        "referral_website": default_if_null(
            when(source == "referral", col("referring_site")), ""
        ),
    }
    return (
        with_campaign_tags(orders)
        .withColumns(normalized_cols)
        .withColumn("_channel", _channel(tuple(rules)))
        .withColumns(attribution_cols)
        .drop("_channel", *normalized_cols)
    )
