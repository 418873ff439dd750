"""Builders for small input tables. All customers, orders and text are synthetic test data."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.sources.schemas import SCHEMAS


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows as one Parquet file with the schema of an input table; omitted values are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_source_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a source folder; omitted tables are empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read a table from a source folder as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp string, passing datetimes and None through unchanged."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def to_money(value: object) -> Decimal | None:
    """Convert a value to a Decimal with two decimal places, preserving None."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def order(
    order_id,
    purchased="2017-06-15 12:00",
    status="delivered",
    customer=None,
    approved=None,
    shipped=None,
    delivered=None,
    estimated=None,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        "order_purchase_timestamp": parse_timestamp(purchased),
        "order_approved_at": parse_timestamp(approved),
        "order_delivered_carrier_date": parse_timestamp(shipped),
        "order_delivered_customer_date": parse_timestamp(delivered),
        "order_estimated_delivery_date": parse_timestamp(estimated),
    }


def item(
    order_id, price=10, number=1, freight=1, product=None, seller=None, limit=None
) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": number,
        "product_id": product,
        "seller_id": seller,
        "shipping_limit_date": parse_timestamp(limit),
        "price": to_money(price),
        "freight_value": to_money(freight),
    }


def payment(order_id, value=11, number=1, kind="credit_card", installments=1) -> dict:
    return {
        "order_id": order_id,
        "payment_sequential": number,
        "payment_type": kind,
        "payment_installments": installments,
        "payment_value": to_money(value),
    }


def review(
    review_id, order_id, score=5, created=None, answered=None, message=None
) -> dict:
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_comment_message": message,
        "review_creation_date": parse_timestamp(created),
        "review_answer_timestamp": parse_timestamp(answered),
    }


def customer(
    customer_id, unique_id, state="SP", zip_prefix=1037, city="campinas"
) -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": unique_id,
        "customer_zip_code_prefix": zip_prefix,
        "customer_city": city,
        "customer_state": state,
    }


def seller(seller_id, state="SP", zip_prefix=4101) -> dict:
    return {
        "seller_id": seller_id,
        "seller_state": state,
        "seller_zip_code_prefix": zip_prefix,
    }


def product(product_id, category=None, weight=500) -> dict:
    return {
        "product_id": product_id,
        "product_category_name": category,
        "product_weight_g": weight,
    }


def translations(**english_names: str | None) -> list[dict]:
    return [
        {
            "product_category_name": category,
            "product_category_name_english": english_name,
        }
        for category, english_name in english_names.items()
    ]


def departments(**department_by_category: str) -> list[dict]:
    return [
        {"product_category_name_english": category, "product_department": department}
        for category, department in department_by_category.items()
    ]


def clean_marketplace() -> dict[str, list[dict]]:
    """Build a two-order dataset that passes every data quality check."""
    return {
        "raw_orders": [
            order("o1", customer="c1", delivered="2017-06-20"),
            order("o2", "2018-02-03", "canceled", "c2"),
        ],
        "raw_order_items": [item(o, product="p1", seller="s1") for o in ("o1", "o2")],
        "raw_order_payments": [payment("o1"), payment("o2")],
        "raw_order_reviews": [review("r1", "o1")],
        "raw_customers": [customer("c1", "u1"), customer("c2", "u2")],
        "raw_sellers": [seller("s1")],
        "raw_products": [product("p1", "pipas")],
        "category_translation": translations(pipas="kites"),
        "category_departments": departments(kites="Baby & Toys"),
    }


def messy_marketplace(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small dataset with nulls, orphaned records, duplicates, ties and hot keys."""
    choice = random.Random(seed).choice
    boundary_timestamps = [
        None,
        "2016-12-31 23:00",
        "2017-01-01 01:59:59",
        "2017-01-01 02:00",
        "2017-02-19 02:30",
        "2017-07-01 02:30",
        "2017-10-15 03:00",
        "2017-11-24 12:00",
        "2018-01-01 02:30",
        "2018-09-01 02:59:59.999999",
    ]
    states = [
        "SP",
        "SP",
        "SP",
        "RJ",
        "RS",
        "BA",
        "AM",
        "DF",
        "sp",
        "",
        " SP",
        "XX",
        None,
    ]
    statuses = ["delivered"] * 9 + [
        "shipped",
        "approved",
        "canceled",
        "canceled",
        "created",
    ]
    prices = [10, 10, 10, 25.5, 250, 500, 0, -5, None]

    def sample_key(prefix: str, count: int) -> str:
        """Sample a skewed key: about a third are the same hot key, and a few are orphans."""
        return (
            f"{prefix}{choice([0, choice(range(count + 3)), choice(range(count + 3))])}"
        )

    def sample_timestamp(
        start: datetime | None, hour_offsets: list[int]
    ) -> datetime | None:
        timestamp = (start or parse_timestamp("2017-05-05")) + timedelta(
            hours=choice(hour_offsets)
        )
        return choice([timestamp] * 7 + [None])

    orders = []
    for i in range(240):
        random_timestamp = parse_timestamp("2016-10-01") + timedelta(
            hours=choice(range(17_000))
        )
        purchased_at = parse_timestamp(
            choice([choice(boundary_timestamps), random_timestamp, random_timestamp])
        )
        orders.append(
            order(
                f"o{i}",
                purchased_at,
                (
                    choice([*statuses, "cancelled", "Delivered", None])
                    if i
                    else "delivered"
                ),
                choice([sample_key("c", 150)] * 12 + [None]),
                sample_timestamp(purchased_at, [0, 30]),
                sample_timestamp(purchased_at, [-30, 20, 70]),
                sample_timestamp(purchased_at, [-50, 100, 240, 250, 1440, 1464, 5000]),
                sample_timestamp(purchased_at, [240, 480]),
            )
        )
    items = [
        item(
            sample_key("o", 240),
            choice(prices),
            choice([1, 1, 2, 3]),
            choice([0, 1.5, 7, None]),
            choice([sample_key("p", 20)] * 12 + [None]),
            choice([sample_key("s", 40)] * 12 + [None]),
            choice([None, "2017-03-01", "2018-03-01"]),
        )
        for _ in range(700)
    ]
    payment_types = ["credit_card", "credit_card", "boleto", "voucher", "pix", None]
    payments = [
        payment(
            sample_key("o", 240),
            choice(prices),
            choice([1, 2]),
            choice(payment_types),
            choice([0, 1, 10, None]),
        )
        for _ in range(400)
    ]
    review_dates = [None, "2018-01-01", "2018-01-02"]
    reviews = [
        review(
            sample_key("r", 300),
            sample_key("o", 240),
            choice([0, 1, 2, 3, 4, 5, 5, 5, 6, None]),
            choice(review_dates),
            choice(review_dates),
            choice([None, "", "bom"]),
        )
        for _ in range(600)
    ]
    # Add data type boundary values and sentinel dates.
    max_amount = "9999999999.99"
    min_date = "1900-01-01 00:00"
    max_date = "9999-12-31 23:59:59"
    orders.append(
        order("old", min_date, "delivered", "c1", None, max_date, max_date, min_date)
    )
    orders.append(
        order("new", max_date, "delivered", "c2", max_date, None, min_date, max_date)
    )
    for order_id in ("old", "new"):
        items += [item(order_id, max_amount, 2**31 - 1, max_amount, "heavy", "s1")] * 2
        payments += [payment(order_id, max_amount, installments=2**31 - 1)] * 2
    reviews += [
        review(review_id, "old", 2**31 - 1) for review_id in ("", "é", "🙂", "～")
    ]
    categories = [
        "pipas",
        "pipas_2",
        "sabonetes",
        "radios",
        "selos",
        "novos",
        "Pipas",
        "",
        None,
    ]
    zip_prefixes = [7, None, 10**7]
    weights = [0, 80, None]
    return {
        "raw_orders": orders,
        "raw_order_items": items + items[:30],
        "raw_order_payments": payments + payments[:20],
        "raw_order_reviews": reviews + reviews[:20],
        "raw_customers": [
            customer(
                f"c{n}",
                choice([sample_key("u", 90)] * 9 + [None]),
                choice(states),
                choice(zip_prefixes),
            )
            for n in range(150)
        ],
        "raw_sellers": [
            seller(f"s{n}", choice(states), choice(zip_prefixes)) for n in range(40)
        ],
        "raw_products": [
            *(product(f"p{n}", categories[n % 9], choice(weights)) for n in range(20)),
            product("heavy", "pipas", 2**31 - 1),
        ],
        "category_translation": translations(
            pipas="kites",
            pipas_2="kites",
            sabonetes="soap",
            radios="rádios",
            selos="stamps",
            novos=None,
        ),
        "category_departments": departments(
            kites="Baby & Toys",
            soap="Health & Beauty",
            rádios="Electronics",
            uncategorized="Pet",
        ),
    }
