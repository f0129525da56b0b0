"""Readers for the landing tables (Parquet) of the feedback warehouse.

Tables live under one folder as ``<folder>/<name>.parquet``.  Readers select
only the columns downstream work needs, so the Parquet scan prunes the rest
(the free-text comment column in particular is never read by the rating jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESPONSES = "survey_responses"
UPLOADS = "csv_uploads"
STORES = "stores"
PRODUCTS = "products"

# Columns of the landing table that typing keeps, raw text columns included.
RESPONSE_COLUMNS = ("response_id", "received_at", "source", "store_id", "customer_id",
                    "product_code", "fecha_enc_vent", "score", "canal_venta")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table."""
    return spark.read.parquet(table_path(folder, name))


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The raw survey-response rows, without the comment column."""
    return read_table(spark, folder, RESPONSES).select(*RESPONSE_COLUMNS)


def read_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The store master (a fixed-size dimension)."""
    return read_table(spark, folder, STORES)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product master (a fixed-size dimension)."""
    return read_table(spark, folder, PRODUCTS)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded CSV files, one row per file with its bytes."""
    return read_table(spark, folder, UPLOADS)
