"""Run every business report over one set of tables and store each result in its own folder.

Intermediate tables that many reports read (such as clean customers, customers with their orders, and sales, reviews and
deliveries per seller or product) are computed once, stored in passing storage and reused, so the raw tables are not
joined and aggregated again for every report. Reports are independent jobs, so a few run at a time from separate threads; Spark schedules their tasks side by side on the same executors. If
any report fails, the run fails.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
from marketlens.session import passing_folder
from marketlens.sources.tables import Tables, materialize, new_version, publish

# Intermediate tables read by many reports, computed once per run. Those of a later group are built from earlier ones.
SHARED = [
    {
        "clean_customers": lambda t: t.clean_customers,
        "product_sales": products.product_sales,
        "customer_orders": payments.customer_orders,
        "paid_by_month": payments.paid_by_month,
        "seller_review_sums": reviews.seller_review_sums,
        "product_review_sums": reviews.product_review_sums,
        "category_deliveries": delivery.category_deliveries,
        "seller_months": sellers.seller_months,
        "order_sellers": sellers.order_sellers,
    },
    {"subscriber_totals": customers.subscriber_totals, "seller_deliveries": delivery.seller_deliveries},
]

# Every business report with its default parameters, by name.
REPORTS = {
    "customer_count": customers.customer_count,
    "customer_cities": customers.customer_cities,
    "customers_by_city": customers.customers_by_city,
    "frequent_customers": customers.frequent_customers,
    "frequent_customers_by_transactions": customers.frequent_customers_by_transactions,
    "top_cities_by_orders": customers.top_cities_by_orders,
    "top_transactions_by_spend": customers.top_transactions_by_spend,
    "customers_without_review": customers.customers_without_review,
    "new_customers_by_year_month": customers.new_customers_by_year_month,
    "new_customers_by_month_label": customers.new_customers_by_month_label,
    "customer_types": customers.customer_types,
    "customer_type_counts": customers.customer_type_counts,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "customer_order_span": customers.customer_order_span,
    "order_count": orders.order_count,
    "orders_by_status": orders.orders_by_status,
    "orders_by_year_month": orders.orders_by_year_month,
    "orders_by_month": orders.orders_by_month,
    "multi_seller_orders": orders.multi_seller_orders,
    "mean_order_size": orders.mean_order_size,
    "order_growth_by_month": orders.order_growth_by_month,
    "order_growth_by_year_month": orders.order_growth_by_year_month,
    "top_payment_types": payments.top_payment_types,
    "total_revenue": payments.total_revenue,
    "revenue_by_month": payments.revenue_by_month,
    "revenue_trend": payments.revenue_trend,
    "revenue_by_year_month": payments.revenue_by_year_month,
    "installment_distribution": payments.installment_distribution,
    "installments_by_payment_type": payments.installments_by_payment_type,
    "payments_with_type_mean": payments.payments_with_type_mean,
    "top_countries_by_revenue": payments.top_countries_by_revenue,
    "mean_payment_by_month": payments.mean_payment_by_month,
    "cumulative_revenue": payments.cumulative_revenue,
    "units_by_category": products.units_by_category,
    "top_categories_by_revenue": products.top_categories_by_revenue,
    "mean_price_by_category": products.mean_price_by_category,
    "top_product_margins": products.top_product_margins,
    "top_categories_by_mean_margin": products.top_categories_by_mean_margin,
    "top_categories_by_profit": products.top_categories_by_profit,
    "top_products_by_revenue": products.top_products_by_revenue,
    "product_revenue_rank": products.product_revenue_rank,
    "top_category_by_month": products.top_category_by_month,
    "top_categories_by_revenue_per_product": products.top_categories_by_revenue_per_product,
    "priciest_products_by_category": products.priciest_products_by_category,
    "freight_by_category": products.freight_by_category,
    "top_sellers_by_orders": sellers.top_sellers_by_orders,
    "revenue_by_seller": sellers.revenue_by_seller,
    "seller_mean_monthly_sales": sellers.seller_mean_monthly_sales,
    "seller_revenue_growth": sellers.seller_revenue_growth,
    "mean_review_score": reviews.mean_review_score,
    "review_score_distribution": reviews.review_score_distribution,
    "top_products_by_review": reviews.top_products_by_review,
    "top_categories_by_review": reviews.top_categories_by_review,
    "one_star_reviews_by_seller": reviews.one_star_reviews_by_seller,
    "seller_ratings": reviews.seller_ratings,
    "best_rated_sellers": reviews.best_rated_sellers,
    "worst_rated_sellers": reviews.worst_rated_sellers,
    "sellers_below_rating": reviews.sellers_below_rating,
    "delivery_time_by_category": delivery.delivery_time_by_category,
    "delivery_time_by_seller_country": delivery.delivery_time_by_seller_country,
    "max_delay_by_category": delivery.max_delay_by_category,
    "seller_mean_delay": delivery.seller_mean_delay,
    "seller_mean_delay_when_late": delivery.seller_mean_delay_when_late,
    "late_delivery_rate": delivery.late_delivery_rate,
    "late_rate_by_seller": delivery.late_rate_by_seller,
    "freight_by_seller_country": delivery.freight_by_seller_country,
    "freight_by_customer_country": delivery.freight_by_customer_country,
    "top_orders_by_freight": delivery.top_orders_by_freight,
    "uncategorized_product_count": quality.uncategorized_product_count,
    "uncategorized_product_sellers": quality.uncategorized_product_sellers,
    "reviews_before_purchase": quality.reviews_before_purchase,
}

# Wider views that combine several reports; a run includes them when asked to.
SCORECARDS = {
    "customer_profile": customers.customer_profile,
    "seller_scorecard": scorecards.seller_scorecard,
    "category_scorecard": scorecards.category_scorecard,
    "monthly_kpis": scorecards.monthly_kpis,
}

# Operational reports on lateness, handling times, payment mix, repeat purchases, review answers, delivery estimates, freight
# and cancellations.
OPERATIONS = {
    "review_score_by_delivery_lateness": reviews.review_score_by_delivery_lateness,
    "seller_handling_time": operations.seller_handling_time,
    "payment_mix_by_month": operations.payment_mix_by_month,
    "repeat_purchase_rate_by_cohort": operations.repeat_purchase_rate_by_cohort,
    "review_answer_lag_by_seller": operations.review_answer_lag_by_seller,
    "delivery_estimate_accuracy_by_month": operations.delivery_estimate_accuracy_by_month,
    "freight_ratio_by_category": operations.freight_ratio_by_category,
    "cancellation_rate_by_seller": operations.cancellation_rate_by_seller,
}

ALL_REPORTS = {**REPORTS, **SCORECARDS, **OPERATIONS}


def run_reports(tables: Tables, output_root: str, parallelism: int = 8,
                reports: dict | None = None) -> DataFrame:
    """Write every business report (or the given ``reports``), each to its own folder in a new version under
    ``output_root``. The version replaces earlier results when all reports are complete; ``current_version`` names it.
    Returns one row per report: its name and the number of rows it returned.
    """
    out = new_version(output_root)
    written = write_reports(tables, out, parallelism, reports)
    publish(tables.spark, out)
    return written


def write_reports(tables: Tables, folder: str, parallelism: int = 8, reports: dict | None = None) -> DataFrame:
    """Write the reports to the new ``folder``, each to its own; their names and row counts."""
    reports = REPORTS if reports is None else reports

    with passing_folder(tables.spark, "shared") as passing, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for group in SHARED:
            # Tables of a group are independent of each other, so they are stored concurrently.
            stored = pool.map(lambda name: materialize(group[name](tables), f"{passing}/{name}"), group)
            tables = tables.with_frames(**dict(zip(group, list(stored))))

        def store(name: str) -> DataFrame:
            stored = materialize(reports[name](tables), f"{folder}/{name}")
            return stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")

        return reduce(DataFrame.unionByName, list(pool.map(store, reports)))


def _report_sql() -> dict[str, str]:
    modules = [customers, orders, payments, products, sellers, reviews, delivery, quality, scorecards]
    found = {}
    for name in REPORTS:
        constant = f"{name.upper()}_SQL"
        for module in modules:
            if hasattr(module, constant):
                found[name] = getattr(module, constant)
    return found


# The run's summary stated in plain SQL (DuckDB dialect): each report's row count from its own SQL statement.
RUN_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql}) r" for name, sql in _report_sql().items())
