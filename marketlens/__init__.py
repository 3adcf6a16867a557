"""Marketplace analytics on Spark.

Loads, cleans and validates the eight tables of an online marketplace (orders, items, payments, reviews, products,
sellers, a per-purchase customer list and a postal location list) and answers business questions about them as
DataFrame plans that Spark's optimizer and adaptive execution run at any scale.
"""

from marketlens.sources.tables import Tables

__all__ = ["Tables"]
