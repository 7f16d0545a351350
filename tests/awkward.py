"""Generate a small synthetic store dataset with deliberately corrupted records.

Values are sampled from small pools, so keys, timestamps and amounts often collide. Any field may be null,
a record's date, customer and shop can change between versions, and fetch times do not follow arrival order.
"""

from __future__ import annotations

import json
import random
import re
from datetime import timedelta, timezone

from tests.builders import make_daily_response, kpi_page, page, response, title, utc
from tillbook.operators.payouts import GLOBAL_ID_PREFIX
from tillbook.sources.pages import KPI_LABELS
from tillbook.sources.schemas import PAYOUT_SUMMARY_FIELDS

START = utc("2025-08-29 22:00")
DAYS = 75

INVALID_TIMESTAMPS = [
    "",
    "soon",
    "2025-09-31T10:00:00Z",
    "2025-09-10 10:00:00",
    "2025-09-10T10:00:00Z\n",
    "2025-09-10",
]
INVALID_NUMBERS = ["", "N/A", "12,50", "1;2", "1.234", "5\n", " 5", "12345678901", "٣"]
TEXTS = ["", " ", "Åsa", " Bo\t", "a, b", "🎁" * 60 + "é" * 60, 'say "hi" \\ |']
COUNTRIES = ["United States", "United States", "US", "Germany", "Germany ", "Japan", ""]
URLS = [
    "",
    "/",
    "/p#x?utm_source=lost",
    "?utm_source=direct",
    "/p?utm_source=a%20b+c&utm_medium=%E2%82%AC&utm_campaign=50%off",
    "/p?utm_source=&utm%5Fsource=referral&utm_term=%ED%A0%80%F0%9F%8E&utm_content=a=b?c",
    "/q?fbclid=1&utm_medium=cpc",
    "/q?fbclid=&UTM_SOURCE=x&utm_campaign",
]
REFERRERS = [
    "",
    "https://Google.example/search",
    "https://google.example",
    "https://surfboards.example",
    "HTTP://Ü.example",
]


class _StoreDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def rarely(self, rare_choices: list, default, probability: float = 0.02):
        return (
            self.pick(*rare_choices) if self.random.random() < probability else default
        )

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def key(self, num_keys: int) -> int:
        """Sample a key from 1 to ``num_keys``, skewed so that a third of the samples are forced to key 1."""
        return self.rarely([1], self.random.randint(1, num_keys), 1 / 3)

    def with_nulls(self, value):
        if isinstance(value, dict):
            return {
                name: self.rarely([None], self.with_nulls(field))
                for name, field in value.items()
            }
        if isinstance(value, list):
            return [self.rarely([None], self.with_nulls(element)) for element in value]
        return value

    def instant(self, key: int):
        """Return a timestamp on or near a day or hour boundary, usually seeded by ``key``."""
        key_rng = random.Random(self.rarely(range(1000), key, 0.15))
        hours = key_rng.choice([0, 0, 2, 8, 12])
        seconds = self.pick(0, 0, 0, -0.000001, 600, 600.5)
        return START + timedelta(
            days=key_rng.choice([0, 30, key_rng.randrange(DAYS)]),
            hours=hours,
            seconds=seconds,
        )

    def written(self, timestamp) -> str:
        zone = timezone(timedelta(hours=self.pick(0, 2, -11, 13.75)))
        text = (
            timestamp.astimezone(zone)
            .isoformat(self.pick("T", " "))
            .replace("+00:00", self.pick("Z", "+00:00"))
        )
        return self.rarely(INVALID_TIMESTAMPS, text)

    def later(self, timestamp):
        return timestamp + timedelta(
            hours=self.pick(-1, 0, 0, 5.05, 24, 24.01, 32, 72, 100)
        )

    def amount(self) -> str:
        valid_amount = self.pick(
            "0", "30", "30.00", "30.0", "80.01", "-4.5", "0.05", "19.99"
        )
        return self.rarely([*INVALID_NUMBERS, "9999999999.99"], valid_amount, 0.01)

    def cents(self) -> str:
        return self.rarely(
            [*INVALID_NUMBERS, "1.5"],
            self.pick("0", "1", "2", "-3", "999", "2500"),
            0.01,
        )

    def email(self) -> str:
        address = f"buyer{self.random.randrange(900)}@mail.example"
        return self.pick(address, f" {address.upper()} ", "", "", "nobody")

    def order(self) -> dict:
        order_id = self.key(420)
        created_at = self.instant(order_id)
        names = {"first_name": self.pick(*TEXTS), "last_name": self.pick(*TEXTS)}
        return self.fetched(
            created_at,
            id=order_id,
            order_number=1000 + order_id,
            created_at=self.written(created_at),
            financial_status=self.pick("paid", "paid", "paid", ""),
            fulfillment_status=self.pick(None, None, None, "fulfilled"),
            **{
                name: self.amount()
                for name in (
                    "total_price",
                    "subtotal_price",
                    "total_tax",
                    "total_discounts",
                )
            },
            email=self.email(),
            contact_email=self.email(),
            tags=", ".join(self.some(lambda: self.pick(*TEXTS), 12)),
            landing_site=self.pick(*URLS),
            referring_site=self.pick(*REFERRERS),
            source_name=self.pick("web", "WEB_pos", "Post", "mobile_app", ""),
            customer={
                "id": self.rarely([0], self.key(90), 0.1),
                "email": self.email(),
                **names,
            },
            shipping_address={
                "country": self.pick(*COUNTRIES),
                **{
                    name: self.pick(*TEXTS)
                    for name in ("name", "first_name", "last_name", "province", "city")
                },
            },
            shipping_lines=self.some(lambda: {"price": self.amount()}, 2),
            line_items=self.some(
                lambda: {"product_id": self.key(14), "title": self.pick(*TEXTS)}, 8
            ),
            fulfillments=self.some(
                lambda: {
                    "status": self.pick("success", "error"),
                    "created_at": self.written(self.later(created_at)),
                },
                2,
            ),
            refunds=self.some(
                lambda: {
                    "refund_line_items": self.some(
                        lambda: {"subtotal": self.amount()}, 2
                    )
                },
                2,
            ),
        )

    def product(self) -> dict:
        tags = ", ".join(
            self.some(lambda: self.pick(*TEXTS, "x,y", "Z", "￮", *"abcdefg"), 6)
        )
        return self.fetched(
            START, id=self.key(12), product_type=self.pick("Mug", "Mug ", ""), tags=tags
        )

    def print_order(self) -> dict:
        shop_order_id = self.key(460)
        created_at = self.later(self.instant(shop_order_id))

        def make_line_item() -> dict:
            return {
                "product_id": self.rarely([""], f"product-{self.key(9)}", 0.2),
                "print_provider_id": self.pick("39", "39", "7", ""),
                **{
                    name: self.cents() for name in ("quantity", "cost", "shipping_cost")
                },
            }

        record = self.fetched(
            created_at,
            id=self.rarely([""], f"p{self.key(400)}"),
            created_at=self.written(created_at),
            sent_to_production_at=self.rarely(
                [None, *INVALID_TIMESTAMPS], self.written(self.later(created_at)), 0.1
            ),
            status=self.pick("fulfilled", "canceled", "Canceled", ""),
            fulfilment_type=self.pick("express", ""),
            shipping_method=self.pick("1", "2"),
            **{
                name: self.cents()
                for name in ("total_price", "total_shipping", "total_tax")
            },
            line_items=self.some(make_line_item, self.pick(2, 2, 12)),
            address_to={
                "country": self.pick(*COUNTRIES),
                **{
                    name: self.pick(*TEXTS)
                    for name in ("first_name", "last_name", "region")
                },
            },
            metadata={
                "shop_order_id": self.rarely(
                    ["", f"0{shop_order_id}", f" {shop_order_id}", "manual"],
                    str(shop_order_id),
                    0.1,
                )
            },
        )
        return {**record, "shop_id": self.pick(1, 2, 2, 2)}

    def payout(self) -> dict:
        payout_id = self.key(80)

        def make_money() -> dict:
            return {
                "amount": self.amount(),
                "currency_code": self.pick("EUR", "USD", "GBP", ""),
            }

        return self.fetched(
            START,
            id=self.rarely(
                [f"{GLOBAL_ID_PREFIX}2", str(payout_id)],
                f"{GLOBAL_ID_PREFIX}{payout_id}",
                0.1,
            ),
            legacy_resource_id=self.rarely([""], str(payout_id)),
            issued_at=self.written(
                self.rarely([utc("2025-10-01")], self.instant(payout_id), 0.1)
            ),
            status=self.pick("PAID", "PAID", "paid"),
            transaction_type=self.pick("DEPOSIT", ""),
            net=make_money(),
            summary={name: make_money() for name in PAYOUT_SUMMARY_FIELDS},
        )

    def fetched(self, base_time, **fields) -> dict:
        return {**self.with_nulls(fields), "fetched_at": self.later(base_time)}

    def body(self, payload: object) -> str | None:
        """Serialise the payload as JSON, sometimes unquoting numeric strings or returning a malformed body."""
        text = json.dumps(payload, default=str, ensure_ascii=self.pick(True, False))
        if self.pick(True, False):
            text = re.sub(
                r'"(-?(?:0|[1-9]\d*)(?:\.\d+)?)"', r"\1", text, flags=re.ASCII
            )
        malformed = [
            None,
            "",
            text[:-1],
            text + "x",
            "<html>",
            '{"id": "p1", "errors": "down"}',
            '{"orders": {}}',
            "7",
        ]
        return self.rarely(malformed, self.pick("", " ") + text, 0.15)

    def response(self) -> dict:
        def to_camel_case(payout: dict) -> object:
            return json.loads(
                re.sub(
                    r"_([a-z])",
                    lambda match: match[1].upper(),
                    json.dumps(payout, default=str),
                )
            )

        print_orders = self.some(self.print_order, 6)
        edges = self.some(lambda: {"node": to_camel_case(self.payout())}, 4)
        payloads = {
            "orders": {
                "orders": self.some(lambda: self.rarely([None], self.order()), 6)
            },
            "products": {"product": self.rarely([None, []], self.product(), 0.2)},
            "fulfilment": self.pick(print_orders, {"data": print_orders}),
            "payouts": {
                "data": {"shopifyPaymentsAccount": {"payouts": {"edges": edges}}},
                "errors": self.pick(None, [], [], [{"message": "throttled"}]),
            },
            "other": {"orders": []},
        }
        endpoint = self.pick(*payloads)
        return response(
            endpoint,
            self.body(payloads[endpoint]),
            shop_id=self.pick(1, 2, 2),
            fetched_at=self.later(START),
        )

    def day(self) -> str:
        return str(START.date() + timedelta(days=self.random.randint(-5, DAYS + 5)))

    def ad_response(self) -> dict:
        def make_metric() -> str:
            return self.rarely(
                ["N/A", "-3"], self.pick("0", "40", "12.345", "100.5"), 0.05
            )

        def make_result() -> dict:
            actions = self.some(
                lambda: {
                    "action_type": self.pick("purchase", "Purchase"),
                    "value": make_metric(),
                },
                3,
            )
            counts = {"impressions": self.rarely(["1.5"], "1200", 0.05), "clicks": "30"}
            return {
                **{name: make_metric() for name in ("spend", "ctr", "cpc")},
                **counts,
                "actions": actions,
            }

        return make_daily_response(
            self.day(), self.body(self.with_nulls({"data": self.some(make_result, 2)}))
        )

    def fx_response(self) -> dict:
        rates = self.rarely(
            [{}, {"EUR": "N/A"}, {"EUR": -1}, []],
            {"EUR": self.pick(0.8, "0.9312345", 3)},
            0.3,
        )
        return make_daily_response(
            max(self.day(), "2025-09-05"), self.body({"rates": rates})
        )

    def kpi_page(self) -> dict:
        metrics = {
            label: self.pick(0, 0, -2, 2.5, 10.005, None, "many")
            for label in KPI_LABELS.values()
        }
        default_page = kpi_page(self.day() + self.pick("", "T23:30:00-05:00"), metrics)
        malformed_pages = [
            page("[1]"),
            page("{"),
            page({"Date": {"date": {"start": "2025-09-31"}}}),
        ]
        return {
            **self.rarely(malformed_pages, default_page, 0.1),
            "created_time": self.later(START),
        }

    def fact_page(self) -> dict:
        report, prefix = self.pick(("orders", ""), ("fulfilment", "p"), ("payouts", ""))
        key = self.rarely(
            [title(""), title("01"), {"title": []}],
            title(f"{prefix}{self.key(100)}"),
            0.1,
        )
        settlement_date = self.pick(
            "2025-12-23",
            "2025-12-24",
            "2025-12-24T01:00:00Z",
            "2026-01-05",
            "2025-12-32",
            "",
        )
        properties = {
            "Payout ID" if report == "payouts" else "Order ID": key,
            "Settlement Date": {"date": {"start": settlement_date}},
            **{
                label: {"select": {"name": self.pick("paid", "")}}
                for label in ("Order Status", "Currency")
            },
            **{
                label: {"number": self.pick(30, 19.985, "many")}
                for label in ("Total Revenue", "Gross Sales")
            },
        }
        return page(
            self.rarely(["", "null"], self.with_nulls(properties)),
            report=report,
            created_time=self.later(START),
        )

    def deliveries(self, factory, count: int) -> list[dict]:
        """Generate ``count`` rows with a ``fetch_seq``, duplicate 5% of them, and return them in random order."""
        rows = [{**factory(), "fetch_seq": 10 * i} for i in range(count)]
        rows += self.random.sample(rows, count // 20)
        return self.random.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _StoreDataGenerator(seed)
    titles = ["Steel Cup", "HOODIE", "", None, "🎁" * 120 + " tote", "Plain"]
    return {
        "store_orders": generator.deliveries(generator.order, 1200),
        "store_products": generator.deliveries(generator.product, 30),
        "store_payouts": generator.deliveries(generator.payout, 200),
        "fulfilment_orders": generator.deliveries(generator.print_order, 900),
        "fulfilment_catalogue": [
            {
                "product_id": f"product-{i}",
                "title": text,
                "blueprint_id": generator.pick("9", "10", "", None),
            }
            for i, text in enumerate(titles, 2)
        ],
        "fulfilment_shops": [
            {"id": 1, "title": "Outlet", "list_position": 4},
            {"id": 3, "title": "Tied", "list_position": 0},
            {"id": 2, "title": None, "list_position": 0},
        ],
        "saved_responses": generator.deliveries(generator.response, 200),
        "ad_responses": generator.deliveries(generator.ad_response, 200),
        "fx_responses": generator.deliveries(generator.fx_response, 40),
        "kpi_pages": [generator.kpi_page() for _ in range(50)],
        "fact_pages": [generator.fact_page() for _ in range(200)],
    }
