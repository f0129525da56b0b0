"""Series jobs: single and keyed gap-free rating series at each frequency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingcast.config import SHARE_COLUMNS
from ratingcast.operators import series as S
from ratingcast.plans.inputs import clean_rows
from ratingcast.sources.landing import read_products, read_stores


def runs_for(spark: SparkSession, folder: str, keys: Sequence[str] = (),
             frequency: str = "weekly", received_before: str | None = None) -> DataFrame:
    """Series of the clean ratings per ``keys`` (rows with a null key are left out), with gaps unexpanded."""
    rows = clean_rows(spark, folder, list(dict.fromkeys([*keys, "ts", "score", "channel"])), received_before)
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return S.series_runs(S.period_totals(rows, keys, frequency), keys, frequency)


def series_for(spark: SparkSession, folder: str, keys: Sequence[str] = (),
               frequency: str = "weekly", received_before: str | None = None) -> DataFrame:
    """Series of the clean ratings per ``keys``, one row per period."""
    return S.series_from_runs(runs_for(spark, folder, keys, frequency, received_before), keys, frequency)


def weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    """The single weekly series over all stores."""
    return series_for(spark, folder, (), "weekly")


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """The single daily series over all stores."""
    return series_for(spark, folder, (), "daily")


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """The single monthly series over all stores."""
    return series_for(spark, folder, (), "monthly")


def weekly_series_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """One weekly series per store."""
    return series_for(spark, folder, ["store_id"], "weekly")


def daily_series_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """One daily series per store (many long series)."""
    return series_for(spark, folder, ["store_id"], "daily")


def monthly_series_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """One monthly series per store."""
    return series_for(spark, folder, ["store_id"], "monthly")


def daily_series_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """One daily series per identified customer (many short series)."""
    return series_for(spark, folder, ["customer_id"], "daily")


def weekly_series_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """One weekly series per sales channel; its channel shares would be constant and are left out."""
    return series_for(spark, folder, ["channel"], "weekly").drop(*SHARE_COLUMNS)


def _dimension_series(totals: DataFrame, dim: DataFrame, join_key: str, group_key: str,
                      frequency: str) -> DataFrame:
    """Join per-(join_key, period) totals to a dimension and build series per ``group_key``.

    The totals are tiny next to the rows (one per key and period), so the
    join happens after the big aggregate; the dimension is a fixed-size master
    table and Spark's size check may broadcast it.
    """
    dim = dim.select(join_key, group_key).filter(F.col(group_key).isNotNull())
    joined = totals.join(dim, join_key, "inner")
    return S.series_from_totals(S.regroup_totals(joined, [group_key]), [group_key], frequency)


def zone_weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    """One weekly series per sales zone (ratings joined to the store master)."""
    rows = clean_rows(spark, folder, ["store_id", "ts", "score", "channel"]) \
        .filter(F.col("store_id").isNotNull())
    totals = S.period_totals(rows, ["store_id"], "weekly")
    return _dimension_series(totals, read_stores(spark, folder), "store_id", "zone", "weekly")


def monthly_series_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """One monthly series per product line (ratings joined to the product master)."""
    rows = clean_rows(spark, folder, ["product_code", "ts", "score", "channel"]) \
        .filter(F.col("product_code").isNotNull())
    totals = S.period_totals(rows, ["product_code"], "monthly")
    return _dimension_series(totals, read_products(spark, folder), "product_code",
                             "product_line", "monthly")
