"""Fixed schemas of the eight raw marketplace tables and of the two cleaned tables.

Tables are always read with these schemas, never inferred, so a job sees the same types on every scale and every
storage format. Identifiers of orders, transactions, subscribers and reviews are ``bigint``; products and sellers are
identified by text. Money is ``decimal(12,2)`` so that sums and means are exact.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
COORDINATE = DecimalType(23, 20)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_trx_id", LongType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", TimestampNTZType()),
    ("order_approved_at", TimestampNTZType()),
    ("order_delivered_carrier_date", TimestampNTZType()),
    ("order_delivered_customer_date", TimestampNTZType()),
    ("order_estimated_delivery_date", TimestampNTZType()),
)

ITEMS = _schema(
    ("order_id", LongType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", TimestampNTZType()),
    ("price", MONEY),
    ("freight_value", MONEY),
)

PAYMENTS = _schema(
    ("order_id", LongType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", MONEY),
)

REVIEWS = _schema(
    ("review_id", LongType()),
    ("order_id", LongType()),
    ("review_score", IntegerType()),
    ("review_comment_message_en", StringType()),
    ("review_creation_date", TimestampNTZType()),
    ("review_answer_timestamp", TimestampNTZType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    ("product_name_length", IntegerType()),
    ("product_description_length", IntegerType()),
    ("product_photos_qty", IntegerType()),
    ("product_weight_g", IntegerType()),
)

SELLERS = _schema(
    ("seller_id", StringType()),
    ("seller_name", StringType()),
    ("seller_postal_code", StringType()),
    ("seller_city", StringType()),
    ("seller_country", StringType()),
)

CUSTOMERS = _schema(
    ("customer_trx_id", LongType()),
    ("subscriber_id", LongType()),
    ("subscribe_date", DateType()),
    ("first_order_date", DateType()),
    ("customer_postal_code", StringType()),
    ("customer_city", StringType()),
    ("customer_country", StringType()),
    ("customer_country_code", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
)

GEOLOCATIONS_RAW = _schema(
    ("geo_postal_code", StringType()),
    ("geo_lat", StringType()),
    ("geo_lon", StringType()),
    ("geolocation_city", StringType()),
    ("geo_country", StringType()),
)

GEOLOCATIONS_CLEAN = _schema(
    ("geo_postal_code", StringType()),
    ("geo_lat", COORDINATE),
    ("geo_lon", COORDINATE),
    ("geolocation_city", StringType()),
    ("geo_country", StringType()),
)

# Stored table name -> schema of the raw export.
RAW_TABLES = {
    "shop_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "products": PRODUCTS,
    "sellers_list": SELLERS,
    "customer_list": CUSTOMERS,
    "geolocations": GEOLOCATIONS_RAW,
}
