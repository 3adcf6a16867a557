"""Every report and check against its plain-SQL statement, on sf0.01 and on the copy with odd rows.

The DataFrame plans avoid materializing (review, item) pairs, pre-aggregate before joins and rank in ranges; the
SQL statements state each result directly. Agreement on both folders checks the rewrites.
"""

from __future__ import annotations

import pytest

from marketlens.operators import integrity, prepare
from marketlens.plans import (
    customers,
    delivery,
    operations,
    orders,
    payments,
    products,
    quality,
    reviews,
    sales_table,
    scorecards,
    sellers,
)
from marketlens.sources.tables import Tables
from tests.compare import duckdb_rows, rows_equal
from tests.conftest import data_dir

# (report, function of Tables, SQL statement, whether row order is part of the result)
CASES = [
    ("clean_geolocations", lambda t: prepare.clean_geolocations(t.geolocations), prepare.CLEAN_GEOLOCATIONS_SQL, False),
    ("dedupe_customers", lambda t: prepare.dedupe_customers(t.customers), prepare.DEDUPE_CUSTOMERS_SQL, False),
    ("duplicate_subscribers", lambda t: prepare.duplicate_subscribers(t.customers),
     prepare.DUPLICATE_SUBSCRIBERS_SQL, False),
    ("key_violations", integrity.key_violations, integrity.KEY_VIOLATIONS_SQL, False),
    ("foreign_key_orphans", integrity.foreign_key_orphans, integrity.FOREIGN_KEY_ORPHANS_SQL, False),
    ("integrity_report", integrity.integrity_report, integrity.INTEGRITY_REPORT_SQL, True),
    ("customer_count", customers.customer_count, customers.CUSTOMER_COUNT_SQL, False),
    ("customer_cities", customers.customer_cities, customers.CUSTOMER_CITIES_SQL, True),
    ("customers_by_city", customers.customers_by_city, customers.CUSTOMERS_BY_CITY_SQL, True),
    ("frequent_customers", customers.frequent_customers, customers.FREQUENT_CUSTOMERS_SQL, True),
    ("frequent_customers_by_transactions", customers.frequent_customers_by_transactions,
     customers.FREQUENT_CUSTOMERS_BY_TRANSACTIONS_SQL, True),
    ("top_cities_by_orders", customers.top_cities_by_orders, customers.TOP_CITIES_BY_ORDERS_SQL, True),
    ("top_transactions_by_spend", customers.top_transactions_by_spend, customers.TOP_TRANSACTIONS_BY_SPEND_SQL, True),
    ("customers_without_review", customers.customers_without_review, customers.CUSTOMERS_WITHOUT_REVIEW_SQL, False),
    ("new_customers_by_year_month", customers.new_customers_by_year_month,
     customers.NEW_CUSTOMERS_BY_YEAR_MONTH_SQL, True),
    ("new_customers_by_month_label", customers.new_customers_by_month_label,
     customers.NEW_CUSTOMERS_BY_MONTH_LABEL_SQL, True),
    ("customer_types", customers.customer_types, customers.CUSTOMER_TYPES_SQL, False),
    ("customer_type_counts", customers.customer_type_counts, customers.CUSTOMER_TYPE_COUNTS_SQL, False),
    ("customer_lifetime_value", customers.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL, True),
    ("customer_order_span", customers.customer_order_span, customers.CUSTOMER_ORDER_SPAN_SQL, False),
    ("customer_profile", customers.customer_profile, customers.CUSTOMER_PROFILE_SQL, False),
    ("order_count", orders.order_count, orders.ORDER_COUNT_SQL, False),
    ("orders_by_status", orders.orders_by_status, orders.ORDERS_BY_STATUS_SQL, False),
    ("orders_by_year_month", orders.orders_by_year_month, orders.ORDERS_BY_YEAR_MONTH_SQL, True),
    ("orders_by_month", orders.orders_by_month, orders.ORDERS_BY_MONTH_SQL, True),
    ("multi_seller_orders", orders.multi_seller_orders, orders.MULTI_SELLER_ORDERS_SQL, True),
    ("mean_order_size", orders.mean_order_size, orders.MEAN_ORDER_SIZE_SQL, False),
    ("order_growth_by_month", orders.order_growth_by_month, orders.ORDER_GROWTH_BY_MONTH_SQL, True),
    ("order_growth_by_year_month", orders.order_growth_by_year_month, orders.ORDER_GROWTH_BY_YEAR_MONTH_SQL, True),
    ("top_payment_types", payments.top_payment_types, payments.TOP_PAYMENT_TYPES_SQL, True),
    ("total_revenue", payments.total_revenue, payments.TOTAL_REVENUE_SQL, False),
    ("revenue_by_month", payments.revenue_by_month, payments.REVENUE_BY_MONTH_SQL, True),
    ("revenue_trend", payments.revenue_trend, payments.REVENUE_TREND_SQL, True),
    ("revenue_by_year_month", payments.revenue_by_year_month, payments.REVENUE_BY_YEAR_MONTH_SQL, True),
    ("installment_distribution", payments.installment_distribution, payments.INSTALLMENT_DISTRIBUTION_SQL, True),
    ("installments_by_payment_type", payments.installments_by_payment_type,
     payments.INSTALLMENTS_BY_PAYMENT_TYPE_SQL, False),
    ("payments_with_type_mean", payments.payments_with_type_mean, payments.PAYMENTS_WITH_TYPE_MEAN_SQL, False),
    ("top_countries_by_revenue", payments.top_countries_by_revenue, payments.TOP_COUNTRIES_BY_REVENUE_SQL, True),
    ("mean_payment_by_month", payments.mean_payment_by_month, payments.MEAN_PAYMENT_BY_MONTH_SQL, True),
    ("cumulative_revenue", payments.cumulative_revenue, payments.CUMULATIVE_REVENUE_SQL, True),
    ("units_by_category", products.units_by_category, products.UNITS_BY_CATEGORY_SQL, True),
    ("top_categories_by_revenue", products.top_categories_by_revenue, products.TOP_CATEGORIES_BY_REVENUE_SQL, True),
    ("mean_price_by_category", products.mean_price_by_category, products.MEAN_PRICE_BY_CATEGORY_SQL, True),
    ("top_product_margins", products.top_product_margins, products.TOP_PRODUCT_MARGINS_SQL, True),
    ("top_categories_by_mean_margin", products.top_categories_by_mean_margin,
     products.TOP_CATEGORIES_BY_MEAN_MARGIN_SQL, True),
    ("top_categories_by_profit", products.top_categories_by_profit, products.TOP_CATEGORIES_BY_PROFIT_SQL, True),
    ("top_products_by_revenue", products.top_products_by_revenue, products.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    ("product_revenue_rank", products.product_revenue_rank, products.PRODUCT_REVENUE_RANK_SQL, True),
    ("top_category_by_month", products.top_category_by_month, products.TOP_CATEGORY_BY_MONTH_SQL, True),
    ("top_categories_by_revenue_per_product", products.top_categories_by_revenue_per_product,
     products.TOP_CATEGORIES_BY_REVENUE_PER_PRODUCT_SQL, True),
    ("priciest_products_by_category", products.priciest_products_by_category,
     products.PRICIEST_PRODUCTS_BY_CATEGORY_SQL, False),
    ("freight_by_category", products.freight_by_category, products.FREIGHT_BY_CATEGORY_SQL, True),
    ("top_sellers_by_orders", sellers.top_sellers_by_orders, sellers.TOP_SELLERS_BY_ORDERS_SQL, True),
    ("revenue_by_seller", sellers.revenue_by_seller, sellers.REVENUE_BY_SELLER_SQL, True),
    ("seller_mean_monthly_sales", sellers.seller_mean_monthly_sales, sellers.SELLER_MEAN_MONTHLY_SALES_SQL, True),
    ("seller_revenue_growth", sellers.seller_revenue_growth, sellers.SELLER_REVENUE_GROWTH_SQL, True),
    ("mean_review_score", reviews.mean_review_score, reviews.MEAN_REVIEW_SCORE_SQL, False),
    ("review_score_distribution", reviews.review_score_distribution, reviews.REVIEW_SCORE_DISTRIBUTION_SQL, True),
    ("top_products_by_review", reviews.top_products_by_review, reviews.TOP_PRODUCTS_BY_REVIEW_SQL, True),
    ("top_categories_by_review", reviews.top_categories_by_review, reviews.TOP_CATEGORIES_BY_REVIEW_SQL, True),
    ("one_star_reviews_by_seller", reviews.one_star_reviews_by_seller, reviews.ONE_STAR_REVIEWS_BY_SELLER_SQL, True),
    ("seller_ratings", reviews.seller_ratings, reviews.SELLER_RATINGS_SQL, True),
    ("best_rated_sellers", reviews.best_rated_sellers, reviews.BEST_RATED_SELLERS_SQL, True),
    ("worst_rated_sellers", reviews.worst_rated_sellers, reviews.WORST_RATED_SELLERS_SQL, True),
    ("sellers_below_rating", reviews.sellers_below_rating, reviews.SELLERS_BELOW_RATING_SQL, False),
    ("delivery_time_by_category", delivery.delivery_time_by_category, delivery.DELIVERY_TIME_BY_CATEGORY_SQL, True),
    ("delivery_time_by_seller_country", delivery.delivery_time_by_seller_country,
     delivery.DELIVERY_TIME_BY_SELLER_COUNTRY_SQL, True),
    ("max_delay_by_category", delivery.max_delay_by_category, delivery.MAX_DELAY_BY_CATEGORY_SQL, True),
    ("seller_mean_delay", delivery.seller_mean_delay, delivery.SELLER_MEAN_DELAY_SQL, True),
    ("seller_mean_delay_when_late", delivery.seller_mean_delay_when_late,
     delivery.SELLER_MEAN_DELAY_WHEN_LATE_SQL, True),
    ("late_delivery_rate", delivery.late_delivery_rate, delivery.LATE_DELIVERY_RATE_SQL, False),
    ("late_rate_by_seller", delivery.late_rate_by_seller, delivery.LATE_RATE_BY_SELLER_SQL, True),
    ("freight_by_seller_country", delivery.freight_by_seller_country, delivery.FREIGHT_BY_SELLER_COUNTRY_SQL, True),
    ("freight_by_customer_country", delivery.freight_by_customer_country,
     delivery.FREIGHT_BY_CUSTOMER_COUNTRY_SQL, True),
    ("top_orders_by_freight", delivery.top_orders_by_freight, delivery.TOP_ORDERS_BY_FREIGHT_SQL, True),
    ("uncategorized_product_count", quality.uncategorized_product_count,
     quality.UNCATEGORIZED_PRODUCT_COUNT_SQL, False),
    ("uncategorized_product_sellers", quality.uncategorized_product_sellers,
     quality.UNCATEGORIZED_PRODUCT_SELLERS_SQL, False),
    ("reviews_before_purchase", quality.reviews_before_purchase, quality.REVIEWS_BEFORE_PURCHASE_SQL, False),
    ("seller_scorecard", scorecards.seller_scorecard, scorecards.SELLER_SCORECARD_SQL, False),
    ("category_scorecard", scorecards.category_scorecard, scorecards.CATEGORY_SCORECARD_SQL, False),
    ("monthly_kpis", scorecards.monthly_kpis, scorecards.MONTHLY_KPIS_SQL, True),
    ("seller_handling_time", operations.seller_handling_time, operations.SELLER_HANDLING_TIME_SQL, True),
    ("payment_mix_by_month", operations.payment_mix_by_month, operations.PAYMENT_MIX_BY_MONTH_SQL, True),
    ("repeat_purchase_rate_by_cohort", operations.repeat_purchase_rate_by_cohort,
     operations.REPEAT_PURCHASE_RATE_BY_COHORT_SQL, True),
    ("review_answer_lag_by_seller", operations.review_answer_lag_by_seller,
     operations.REVIEW_ANSWER_LAG_BY_SELLER_SQL, True),
    ("delivery_estimate_accuracy_by_month", operations.delivery_estimate_accuracy_by_month,
     operations.DELIVERY_ESTIMATE_ACCURACY_BY_MONTH_SQL, True),
    ("freight_ratio_by_category", operations.freight_ratio_by_category,
     operations.FREIGHT_RATIO_BY_CATEGORY_SQL, True),
    ("cancellation_rate_by_seller", operations.cancellation_rate_by_seller,
     operations.CANCELLATION_RATE_BY_SELLER_SQL, True),
    ("products_bought_together", products.products_bought_together, products.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("review_word_scores", reviews.review_word_scores, reviews.REVIEW_WORD_SCORES_SQL, False),
    ("customer_rfm_scores", customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL, False),
    ("delivery_lanes", delivery.delivery_lanes, delivery.DELIVERY_LANES_SQL, False),
    ("seller_rating_trend", reviews.seller_rating_trend, reviews.SELLER_RATING_TREND_SQL, True),
    ("payment_mismatches", orders.payment_mismatches, orders.PAYMENT_MISMATCHES_SQL, False),
    ("customer_retention", customers.customer_retention, customers.CUSTOMER_RETENTION_SQL, True),
    ("order_conflicts", orders.order_conflicts, orders.ORDER_CONFLICTS_SQL, False),
    ("sales", sales_table.sales, sales_table.SALES_SQL, False),
    ("repair_customer_cities", lambda t: prepare.repair_customer_cities(t.customers, t.geolocations),
     prepare.REPAIR_CUSTOMER_CITIES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,report,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, folder, name, report, sql, ordered):
    path = data_dir(folder)
    result = report(Tables(spark, path))
    got = result.collect()
    columns, expected = duckdb_rows(path, sql)
    assert result.columns == list(columns)
    ok, why = rows_equal(got, expected, ordered)
    assert ok, why
