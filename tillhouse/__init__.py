"""Tillhouse: a Spark lakehouse for an online shop.

Transforms daily order, customer, page view and product files into clean Parquet tables, a star
schema with customer history, daily revenue metrics and data-quality reports.
"""

__version__ = "0.1.0"
