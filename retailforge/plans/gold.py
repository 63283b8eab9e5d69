"""Gold jobs: the dimensional model built from silver tables.

Eight dimensions and three facts. Most are silver with a column added,
dropped or moved; the calendar is generated. Each function returns a
DataFrame in the declared gold column order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge import functions as R
from retailforge.sources.schemas import GOLD_TABLES, conform

# Country written on every store and employee.
HOME_COUNTRY = "España"
# Calendar range of the time dimension, both ends included (28,489 days).
CALENDAR_START = dt.date(1953, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
# Stock strictly below this raises a low-stock alert.
LOW_STOCK_THRESHOLD = 10


def _gold(df: DataFrame, name: str) -> DataFrame:
    return conform(df, GOLD_TABLES[name])


def dim_customers(trf_customers: DataFrame) -> DataFrame:
    """Adds an age group, and a region that is the customer's city."""
    return _gold(trf_customers.select(
        "*", R.age_band("age").alias("age_group"), F.col("city").alias("region"),
    ), "dim_customers")


def dim_employees(trf_employees: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Adds the country; leaves out the social security number and region; salary as money."""
    return _gold(trf_employees.select(
        "*", F.lit(country).alias("country"),
    ), "dim_employees")


def dim_payment_methods(trf_payment_methods: DataFrame) -> DataFrame:
    """Silver payment methods unchanged, unavailable ones included."""
    return _gold(trf_payment_methods, "dim_payment_methods")


def dim_products(trf_products: DataFrame) -> DataFrame:
    """Silver products unchanged."""
    return _gold(trf_products, "dim_products")


def dim_promotions(trf_promotions: DataFrame) -> DataFrame:
    """Silver promotions unchanged, the default promotion included."""
    return _gold(trf_promotions, "dim_promotions")


def dim_providers(trf_providers: DataFrame) -> DataFrame:
    """Silver providers with the columns reordered."""
    return _gold(trf_providers, "dim_providers")


def dim_stores(trf_stores: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Adds the country and reorders the columns."""
    return _gold(trf_stores.select("*", F.lit(country).alias("country")), "dim_stores")


def dim_time(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, with calendar attributes.

    Days come from ``spark.range``, so the rows are generated in parallel
    rather than as one array. ``time_id`` is the number of days since
    ``start``, which does not depend on partitioning.
    """
    n_days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(n_days).select(F.col("id").alias("time_id"), d.alias("date"))
    day = F.col("date")
    return _gold(days.select(
        "time_id", "date",
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        R.semester(day).alias("semester"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        R.week_of_month(day).alias("week_of_month"),
        F.dayofmonth(day).alias("day"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.dayofweek(day).alias("day_of_week"),
        F.dayofyear(day).alias("day_of_year"),
        R.is_weekend(day).alias("is_weekend"),
        R.is_leap_year(day).alias("is_leap_year"),
    ), "dim_time")


def fct_inventory(trf_inventory: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Adds the low-stock alert: stock below ``threshold``; NULL stock gives NULL."""
    return _gold(trf_inventory.select(
        "*", R.low_stock_flag("available_stock", threshold).alias("low_stock_alert"),
    ), "fct_inventory")


def fct_sales(trf_sales: DataFrame) -> DataFrame:
    """Silver sales unchanged: one product per row, repeats and orphans kept."""
    return _gold(trf_sales, "fct_sales")


def fct_shipments(trf_shipments: DataFrame) -> DataFrame:
    """Silver shipments unchanged."""
    return _gold(trf_shipments, "fct_shipments")


# Gold table -> (silver table it reads, job). The calendar reads none.
GOLD_JOBS = {
    "dim_customers": ("trf_customers", dim_customers),
    "dim_employees": ("trf_employees", dim_employees),
    "dim_payment_methods": ("trf_payment_methods", dim_payment_methods),
    "dim_products": ("trf_products", dim_products),
    "dim_promotions": ("trf_promotions", dim_promotions),
    "dim_providers": ("trf_providers", dim_providers),
    "dim_stores": ("trf_stores", dim_stores),
    "fct_inventory": ("trf_inventory", fct_inventory),
    "fct_sales": ("trf_sales", fct_sales),
    "fct_shipments": ("trf_shipments", fct_shipments),
}
