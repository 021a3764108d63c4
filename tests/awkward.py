"""A small synthetic e-commerce dataset with a high rate of edge cases.

Each column is sampled from a few values near the jobs' boundary conditions, so ties and duplicates are common.
Keys are skewed: one customer, order and product account for a third of the rows. Every column has nulls, and
some text is deliberately malformed.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import at

CUSTOMERS = (
    ["C1"] * 8 + [f"C{number}" for number in range(2, 14)] + ["c1", "C1 ", "", "C" * 51]
)
ORDERS = ["SO-1"] * 25 + [f"SO-{number}" for number in range(2, 50)] + ["", "S"]
PRODUCTS = ["P1"] * 4 + [f"P{number}" for number in range(2, 10)]
NAMES = ["Zoë O'Neil 李", "Ann", "ann", "", "😀" * 101, "😀" * 100, "～"]
COUNTRIES = ["Germany", "germany", "Brazil", "Japan", ""]
SEGMENTS = ["consumer", "enterprise", "s" * 21]
STATUSES = ["OPEN", "SHIPPED", "CANCELLED", "cancelled"]
CURRENCIES = ["USD", "EUR", "EUR", "JPY", "eur"]
AMOUNTS = [
    Decimal(text) for text in "0 0 0.05 -0.05 19.99 999.99 1000 4000 -5000".split()
]
DAYS = [
    date.fromisoformat(text)
    for text in """1970-01-01 2023-01-01 2023-05-31 2023-06-01 2024-01-30 2024-01-31 2024-02-28 2024-02-29
    2024-03-01 2024-03-02 2024-03-03 2024-03-07 2024-03-08 2024-05-31 2024-06-01 2024-07-01 2031-01-01""".split()
]
RATE_DAYS = [date(2024, 1, 1) + timedelta(days) for days in range(-3, 12)]
ORDER_TIMES = [
    at(f"{day} {time}") for day in RATE_DAYS for time in ("00:00", "23:59:59.999999")
] + [at("1969-12-31")]
LOAD_TIMES = [
    at(f"2024-{day} {time}")
    for day in ("04-28", "04-29", "04-30", "05-01", "05-02", "05-03", "05-04", "05-15")
    for time in ("00:00", "01:59:59.999999", "02:00")
]
CLICK_TIMES = [at("1969-12-31 23:29:59.5"), at("1970-01-01")] + [
    at(start) + timedelta(seconds=seconds)
    for start in ("2024-04-30 23:00", "2024-05-19 23:15", "2024-05-25 10:00")
    for seconds in (0, 59, 1800, 1859.5, 1860, 3600, 3719, 3720, 5500, 7400, 9300)
]
PAYLOADS = [
    '{"device":{"os":"ios","app_version":"1.9"},"page":{"url":"\\/a"},"experiment":{"bucket":"control"}}',
    '{ "experiment": {"bucket": 7}, "device": {"app_version": "1.10", "os": "iOS"} }',
    '{"device":"unknown","commerce":{"value":"12.505"}}',
    '{"Device":{"os":"tv"},"commerce":{"value":-20.00,"items":[{"sku":"P1"}]}}',
    '{"commerce":{"value":7050301020406080.93}}',
    '{"commerce":{"value":88000000000000000000.1}}',
    '{"commerce":{"value":true},"device":{"os":null},"debug":{"a":{"b":{"c":{"d":[],"e":{}}}}}}',
    '{"commerce":{"value":"12,50"}}',
    '{"device":{"os":"web"}} trailing',
    '{"device":{"os":"web"',
    "{}",
    "[]",
    "null",
    "",
]
ORDER_COLUMNS = {
    "order_id": ORDERS,
    "customer_id": CUSTOMERS,
    "order_ts": ORDER_TIMES,
    "order_status": STATUSES,
    "order_amount": AMOUNTS,
    "currency_code": CURRENCIES,
    "country_code": ["DE", "de", "US", ""],
}
COLUMNS = {
    "raw_customers": {
        "customer_id": sorted(set(CUSTOMERS)),
        "name": NAMES,
        "email": ["a@example.com", ""],
        "signup_date": DAYS,
        "country": COUNTRIES,
        "segment": SEGMENTS,
    },
    "raw_events": {
        "event_id": ["E1", "E2", "E10"],
        "customer_id": CUSTOMERS,
        "event_type": ["purchase", "view", "cart_add", "VIEW", "refund"],
        "event_date": DAYS,
        "revenue": AMOUNTS,
        "source": ["email", "", "a|b", "direct", "s" * 50, "s" * 51],
        "device": ["mobile"],
        "location": ["Town"],
    },
    "raw_products": {
        "product_id": PRODUCTS,
        "name": NAMES,
        "category": ["Toys", "toys", None],
        "price": AMOUNTS,
        "inventory": [0, 7, -7, 2147483647],
        "supplier_id": ["S1"],
    },
    "raw_orders": {
        "order_id": ORDERS,
        "customer_id": CUSTOMERS,
        "order_date": DAYS,
        "status": STATUSES,
        "total_amount": AMOUNTS,
        "payment_method": ["card"],
        "shipping_address": ["", '1 "Main"\n\tStreet', "ß" * 201],
    },
    "raw_order_items": {
        "order_id": ORDERS[20:],
        "product_id": PRODUCTS,
        "quantity": [-1, 0, 1, 1, 5, 99, 100],
        "unit_price": AMOUNTS,
        "discount": [Decimal("0"), Decimal("0.15"), Decimal("0.5")],
    },
    "bi_orders": ORDER_COLUMNS,
    "src_orders": ORDER_COLUMNS | {"order_ts": LOAD_TIMES, "updated_at": LOAD_TIMES},
    "bi_fx_rates": {
        "currency_code": CURRENCIES,
        "rate_date": RATE_DAYS[2:],
        "rate_to_usd": [Decimal("1.083333"), Decimal("0.006784")],
    },
    "bi_raw_events": {
        "event_id": ["e1", "e2", "e10"],
        "user_id": CUSTOMERS,
        "event_ts": CLICK_TIMES,
        "event_type": ["PAGE_VIEW", "PAGE_VIEW", "ADD_TO_CART", "CHECKOUT", "checkout"],
        "event_payload": PAYLOADS,
    },
    "migrated_orders": {
        "order_id": ORDERS + ["O" * 51],
        "customer_id": CUSTOMERS,
        "order_date": [
            "2024-02-29",
            " 03/01/2024 ",
            "2024-03-02 10:00:00",
            "2023-02-29",
            "13/01/2024",
            "2024-03",
            " ",
        ],
        "status": STATUSES + ["OPEN" + " " * 17],
        "total_amount": [
            "19.99",
            " 0.045",
            "-0.0500",
            "99999999.994",
            "99999999.995",
            "1e3",
            "$5",
            "5.",
            "NaN",
            "",
        ],
        "payment_method": ["card"],
        "shipping_address": ["", "ß" * 200, "ß" * 201],
        "is_gift": ["TRUE", " f", "1", "yes", ""],
    },
    "customer_referrals": {"customer_id": CUSTOMERS[8:], "referrer_id": CUSTOMERS[5:]},
}
ROW_COUNTS = {
    "raw_customers": 40,
    "raw_products": 15,
    "bi_fx_rates": 50,
    "customer_referrals": 20,
}


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def sample_row(pools):
        return {
            name: None if rng.random() < 0.08 else rng.choice(pool)
            for name, pool in pools.items()
        }

    tables = {
        name: [sample_row(pools) for _ in range(ROW_COUNTS.get(name, 200))]
        for name, pools in COLUMNS.items()
    }
    tables["customer_changes"] = [
        {
            "change_id": change_id,
            "customer_id": rng.choice(CUSTOMERS),
            "change_type": rng.choice("IUUUD"),
            "changed_at": rng.choice([*ORDER_TIMES, at("2023-01-01")]),
            **sample_row(
                {"name": NAMES[:2], "country": COUNTRIES[:1], "segment": SEGMENTS[:2]}
            ),
        }
        for change_id in range(200)
    ]
    return {
        name: rows + rng.choices(rows, k=len(rows) // 10)
        for name, rows in tables.items()
    }
