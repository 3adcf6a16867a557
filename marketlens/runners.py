"""Every report and check as a function of ``(spark, root)``.

``root`` is a folder holding the raw tables as ``<root>/<table>.parquet``. Each function opens the tables lazily with
their fixed schemas and returns the report's DataFrame with default parameters; reports run when an action asks for them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    customers,
    delivery,
    operations,
    orders,
    payments,
    products,
    quality,
    reviews,
    scorecards,
    sellers,
)
from marketlens.operators import integrity, prepare
from marketlens.plans import prepare_job, report_job, sales_table
from marketlens.session import bounded_tasks, output_folder, shared_folder
from marketlens.sources.tables import Tables
from marketlens.streaming import monthly


def over_tables(report: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``report`` as a function of a session and the folder of its tables."""
    return lambda spark, root: report(Tables(spark, root))


customer_count = over_tables(customers.customer_count)
customer_cities = over_tables(customers.customer_cities)
customers_by_city = over_tables(customers.customers_by_city)
frequent_customers = over_tables(customers.frequent_customers)
frequent_customers_by_transactions = over_tables(customers.frequent_customers_by_transactions)
top_cities_by_orders = over_tables(customers.top_cities_by_orders)
top_transactions_by_spend = over_tables(customers.top_transactions_by_spend)
customers_without_review = over_tables(customers.customers_without_review)
new_customers_by_year_month = over_tables(customers.new_customers_by_year_month)
new_customers_by_month_label = over_tables(customers.new_customers_by_month_label)
customer_types = over_tables(customers.customer_types)
customer_type_counts = over_tables(customers.customer_type_counts)
customer_lifetime_value = over_tables(customers.customer_lifetime_value)
customer_order_span = over_tables(customers.customer_order_span)
customer_profile = over_tables(customers.customer_profile)
order_count = over_tables(orders.order_count)
orders_by_status = over_tables(orders.orders_by_status)
orders_by_year_month = over_tables(orders.orders_by_year_month)
orders_by_month = over_tables(orders.orders_by_month)
multi_seller_orders = over_tables(orders.multi_seller_orders)
mean_order_size = over_tables(orders.mean_order_size)
order_growth_by_month = over_tables(orders.order_growth_by_month)
order_growth_by_year_month = over_tables(orders.order_growth_by_year_month)
top_payment_types = over_tables(payments.top_payment_types)
total_revenue = over_tables(payments.total_revenue)
revenue_by_month = over_tables(payments.revenue_by_month)
revenue_trend = over_tables(payments.revenue_trend)
revenue_by_year_month = over_tables(payments.revenue_by_year_month)
installment_distribution = over_tables(payments.installment_distribution)
installments_by_payment_type = over_tables(payments.installments_by_payment_type)
payments_with_type_mean = over_tables(payments.payments_with_type_mean)
top_countries_by_revenue = over_tables(payments.top_countries_by_revenue)
mean_payment_by_month = over_tables(payments.mean_payment_by_month)
cumulative_revenue = over_tables(payments.cumulative_revenue)
units_by_category = over_tables(products.units_by_category)
top_categories_by_revenue = over_tables(products.top_categories_by_revenue)
mean_price_by_category = over_tables(products.mean_price_by_category)
top_product_margins = over_tables(products.top_product_margins)
top_categories_by_mean_margin = over_tables(products.top_categories_by_mean_margin)
top_categories_by_profit = over_tables(products.top_categories_by_profit)
top_products_by_revenue = over_tables(products.top_products_by_revenue)
product_revenue_rank = over_tables(products.product_revenue_rank)
top_category_by_month = over_tables(products.top_category_by_month)
top_categories_by_revenue_per_product = over_tables(products.top_categories_by_revenue_per_product)
priciest_products_by_category = over_tables(products.priciest_products_by_category)
freight_by_category = over_tables(products.freight_by_category)
top_sellers_by_orders = over_tables(sellers.top_sellers_by_orders)
revenue_by_seller = over_tables(sellers.revenue_by_seller)
seller_mean_monthly_sales = over_tables(sellers.seller_mean_monthly_sales)
seller_revenue_growth = over_tables(sellers.seller_revenue_growth)
mean_review_score = over_tables(reviews.mean_review_score)
review_score_distribution = over_tables(reviews.review_score_distribution)
top_products_by_review = over_tables(reviews.top_products_by_review)
top_categories_by_review = over_tables(reviews.top_categories_by_review)
one_star_reviews_by_seller = over_tables(reviews.one_star_reviews_by_seller)
seller_ratings = over_tables(reviews.seller_ratings)
best_rated_sellers = over_tables(reviews.best_rated_sellers)
worst_rated_sellers = over_tables(reviews.worst_rated_sellers)
sellers_below_rating = over_tables(reviews.sellers_below_rating)
delivery_time_by_category = over_tables(delivery.delivery_time_by_category)
delivery_time_by_seller_country = over_tables(delivery.delivery_time_by_seller_country)
max_delay_by_category = over_tables(delivery.max_delay_by_category)
seller_mean_delay = over_tables(delivery.seller_mean_delay)
seller_mean_delay_when_late = over_tables(delivery.seller_mean_delay_when_late)
late_delivery_rate = over_tables(delivery.late_delivery_rate)
late_rate_by_seller = over_tables(delivery.late_rate_by_seller)
freight_by_seller_country = over_tables(delivery.freight_by_seller_country)
freight_by_customer_country = over_tables(delivery.freight_by_customer_country)
top_orders_by_freight = over_tables(delivery.top_orders_by_freight)
uncategorized_product_count = over_tables(quality.uncategorized_product_count)
uncategorized_product_sellers = over_tables(quality.uncategorized_product_sellers)
reviews_before_purchase = over_tables(quality.reviews_before_purchase)
seller_scorecard = over_tables(scorecards.seller_scorecard)
category_scorecard = over_tables(scorecards.category_scorecard)
monthly_kpis = over_tables(scorecards.monthly_kpis)
clean_geolocations = over_tables(lambda t: prepare.clean_geolocations(t.geolocations))
dedupe_customers = over_tables(lambda t: prepare.dedupe_customers(t.customers))
duplicate_subscribers = over_tables(lambda t: prepare.duplicate_subscribers(t.customers))
key_violations = over_tables(integrity.key_violations)
foreign_key_orphans = over_tables(integrity.foreign_key_orphans)
seller_handling_time = over_tables(operations.seller_handling_time)
payment_mix_by_month = over_tables(operations.payment_mix_by_month)
repeat_purchase_rate_by_cohort = over_tables(operations.repeat_purchase_rate_by_cohort)
review_answer_lag_by_seller = over_tables(operations.review_answer_lag_by_seller)
delivery_estimate_accuracy_by_month = over_tables(operations.delivery_estimate_accuracy_by_month)
freight_ratio_by_category = over_tables(operations.freight_ratio_by_category)
cancellation_rate_by_seller = over_tables(operations.cancellation_rate_by_seller)
review_score_by_delivery_lateness = over_tables(reviews.review_score_by_delivery_lateness)
customer_rfm_scores = over_tables(customers.customer_rfm_scores)
customer_retention = over_tables(customers.customer_retention)
order_conflicts = over_tables(orders.order_conflicts)
payment_mismatches = over_tables(orders.payment_mismatches)
products_bought_together = over_tables(products.products_bought_together)
review_word_scores = over_tables(reviews.review_word_scores)
seller_rating_trend = over_tables(reviews.seller_rating_trend)
delivery_lanes = over_tables(delivery.delivery_lanes)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every key rule. Three rules read the clean customer list, which is built once and stored for them."""
    tables = Tables(spark, root)
    with bounded_tasks(spark, tables.row_count()):
        clean = tables.clean_customers.checkpoint()
    return integrity.integrity_report(tables.with_frames(clean_customers=clean))


repair_customer_cities = over_tables(lambda t: prepare.repair_customer_cities(t.customers, t.geolocations))


def build_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """The sales table of ``root``, written to shared storage in place of that of an earlier run."""
    return sales_table.build_sales_table(Tables(spark, root), output_folder(spark, "sales", root))


def prepare_marketplace(spark: SparkSession, root: str) -> DataFrame:
    """Prepared tables of ``root``, written to shared storage in place of those of an earlier run."""
    return prepare_job.prepare_marketplace(spark, root, output_folder(spark, "prepared", root))


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report over the tables of ``root``, written to shared storage in place of those of an earlier run."""
    return report_job.run_reports(Tables(spark, root), output_folder(spark, "reports", root))


def streaming_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order counts from streaming ``root/shop_orders.parquet`` in a fresh run."""
    return monthly.streaming_orders_by_month(spark, f"{root.rstrip('/')}/shop_orders.parquet",
                                             shared_folder(spark, "streaming/orders_by_month"))


def streaming_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payment revenue from streaming payments and orders of ``root`` in a fresh run."""
    base = root.rstrip("/")
    return monthly.streaming_revenue_by_month(spark, f"{base}/order_payments.parquet", f"{base}/shop_orders.parquet",
                                              shared_folder(spark, "streaming/revenue_by_month"))
