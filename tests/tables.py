"""Small hand-built marketplace tables for edge-case tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from marketlens.sources import schemas
from marketlens.sources.tables import Tables

SCHEMAS = {
    "orders": schemas.ORDERS,
    "items": schemas.ITEMS,
    "payments": schemas.PAYMENTS,
    "reviews": schemas.REVIEWS,
    "products": schemas.PRODUCTS,
    "sellers": schemas.SELLERS,
    "customers": schemas.CUSTOMERS,
    "geolocations": schemas.GEOLOCATIONS_RAW,
}


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s schema from dicts; missing columns are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def tables(spark, **rows: list[dict]) -> Tables:
    """``Tables`` holding the given rows; tables not given are empty."""
    return Tables.of(spark, **{name: frame(spark, name, r) for name, r in rows.items()})


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def d(text: str) -> date:
    return date.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def order(order_id: int, purchased: str, status: str = "delivered", arrived: str | None = None,
          due: str = "2030-01-01 00:00:00", trx: int | None = None) -> dict:
    return {"order_id": order_id, "customer_trx_id": trx if trx is not None else 1000 + order_id,
            "order_status": status, "order_purchase_timestamp": ts(purchased),
            "order_delivered_customer_date": ts(arrived) if arrived else None,
            "order_estimated_delivery_date": ts(due)}


def item(order_id: int, product_id: str = "p1", seller_id: str = "s1", price: str = "10.00",
         freight: str = "1.00", item_no: int = 1) -> dict:
    return {"order_id": order_id, "order_item_id": item_no, "product_id": product_id, "seller_id": seller_id,
            "price": money(price), "freight_value": money(freight), "shipping_limit_date": ts("2023-01-01 00:00:00")}


def review(review_id: int, order_id: int, score: int, comment: str | None = None,
           created: str = "2023-06-01 00:00:00") -> dict:
    return {"review_id": review_id, "order_id": order_id, "review_score": score,
            "review_comment_message_en": comment, "review_creation_date": ts(created),
            "review_answer_timestamp": ts(created)}


def seller(seller_id: str, name: str | None = None, country: str = "C1") -> dict:
    return {"seller_id": seller_id, "seller_name": name or f"Seller {seller_id}", "seller_postal_code": "00001",
            "seller_city": "CITY", "seller_country": country}
