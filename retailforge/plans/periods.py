"""Sales read against periods of time: versions of products and staff, promotions, the calendar and any range of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge import functions as R
from retailforge.operators.intervals import join_periods
from retailforge.plans.analysis import _sales_once, versions
from retailforge.plans.model import Model, read_raw
from retailforge.plans.silver import DEFAULT_PROMOTION, clean_products, clean_promotions, type_employees
from retailforge.plans.sql_equivalents import _TYPED_EMPLOYEES, SILVER, with_model
from retailforge.sources.lake import Lake, new_run_root


def _lake(spark: SparkSession, root: str | None) -> Lake | None:
    return Lake(spark, root) if root else None


def _sale_times(spark: SparkSession, raw_dir: str) -> tuple:
    """The first and last sale time; reads one column."""
    time = R.parse_datetime("sale_date")
    return tuple(read_raw(spark, raw_dir, "raw_sales").agg(F.min(time), F.max(time)).first())


def sales_at_time_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each sale with the list price and the employee's role that were valid when it was made.

    Versions are those of :func:`~retailforge.plans.analysis.dimension_history`.
    Where none was valid yet, or the key or the time is unknown, the version
    and its value are NULL; no later version stands in.
    """
    sales = _sales_once(spark, raw_dir).select("sale_id", "sale_date", "product_id", "employee_id")
    products = versions(clean_products(read_raw(spark, raw_dir, "raw_products")), "product_id")
    staff = versions(type_employees(read_raw(spark, raw_dir, "raw_employees")), "employee_id")
    times = _sale_times(spark, raw_dir)
    for found, key, value, name in ((products, "product_id", "price", "list_price"), (staff, "employee_id", "role", "role")):
        valid = found.select(key, F.col("version").alias(f"{key[:-3]}_version"), F.col(value).alias(name), "valid_from", "valid_to")
        sales = join_periods(sales, valid, "sale_date", on=[key], how="left", within=times)
    return sales.drop("product_id", "employee_id")


def promotion_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales before, during and after each promotion, in periods of equal length.

    All sales of a day count, whatever promotion they carry; ``n_promoted``
    are those that carry this one. Sales are summed per day and promotion
    before they meet the periods.
    """
    promotions = (clean_promotions(read_raw(spark, raw_dir, "raw_promotions"), seed=False)
                  .where((F.col("promotion_id") != DEFAULT_PROMOTION["promotion_id"]) & (F.col("start_date") <= F.col("end_date")))
                  .select(F.col("promotion_id").alias("effect_of"), "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("days")))
    begins = {"before": F.date_sub("start_date", F.col("days")), "during": F.col("start_date"), "after": F.date_add("end_date", 1)}
    periods = promotions.select("effect_of", "days", F.explode(F.array(*(
        F.struct(F.lit(name).alias("period"), first.alias("valid_from"), F.date_add(first, F.col("days")).alias("valid_to"))
        for name, first in begins.items()))).alias("p")).select("effect_of", "days", "p.*")
    daily = (_sales_once(spark, raw_dir).where("day is not null").groupBy("day", "promotion_id")
             .agg(F.count("*").alias("n"), F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")))
    counted = (join_periods(daily, periods, "day", within=_sale_times(spark, raw_dir)).groupBy("effect_of", "period").agg(
        F.sum("n").alias("n_sales"), F.sum(F.when(F.col("promotion_id") == F.col("effect_of"), F.col("n"))).alias("n_promoted"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    count = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_sales", "n_promoted", "units")]
    return periods.join(counted, ["effect_of", "period"], "left").select(
        F.col("effect_of").alias("promotion_id"), "period", "days", *count, F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def sales_by_calendar(spark: SparkSession, raw_dir: str, first_day: dt.date | str, last_day: dt.date | str, root: str | None = None) -> DataFrame:
    """Mean daily sales for each semester, week of the month and weekday between two days, both included.

    ``root`` names a lake whose published tables are read instead of the raw ones.
    """
    model = Model(spark, raw_dir, lake=_lake(spark, root))
    inside = F.col("date").between(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"))
    daily = (model.gold("fct_sales").select(F.to_date("sale_date").alias("date"), "total_price").where(inside)
             .groupBy("date").agg(F.count("*").alias("n"), F.sum("total_price").alias("amount")))
    kinds = ["semester", "week_of_month", "day_of_week", "day_name", "is_weekend"]
    revenue = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)")
    found = model.gold("dim_time").where(inside).select("date", *kinds).join(daily, "date", "left").groupBy(*kinds).agg(
        F.count("*").alias("n_days"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_sales"), revenue.alias("revenue"))
    return found.withColumn("revenue_per_day", F.col("revenue").cast("double") / F.col("n_days"))


LEVELS = ("region", "store_name", "genre", "month")


def sales_subtotals(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Units and revenue for every combination of region, store, genre and month, with all subtotals.

    ``level`` names the columns that a row is for, so an unknown value (NULL)
    differs from "all". Sales are summed per store, product and month before
    the joins, and again before they are repeated for each of the 16 levels.
    """
    model, sums = Model(spark, raw_dir, lake=_lake(spark, root)), [F.sum(c).alias(c) for c in ("units", "revenue")]
    sold = model.gold("fct_sales").select(
        "store_id", "product_id", F.trunc("sale_date", "month").alias("month"), F.col("quantity").alias("units"), F.col("total_price").alias("revenue"))
    joined = (sold.groupBy("store_id", "product_id", "month").agg(*sums)
              .join(model.gold("dim_stores").select("store_id", "region", "store_name"), "store_id")
              .join(model.gold("dim_products").select("product_id", "genre"), "product_id"))
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in LEVELS))
    return joined.groupBy(*LEVELS).agg(*sums).cube(*LEVELS).agg(level.alias("level"), *sums).select(
        "level", *LEVELS, F.col("units").cast("bigint").alias("units"), F.col("revenue").cast("decimal(20,2)").alias("revenue"))


#: Registers of a stored customer summary are 2 to this power, for a standard error of 0.6 %.
SUMMARY_BITS = 15


def store_customer_summaries(spark: SparkSession, raw_dir: str, path: str) -> None:
    """Write one mergeable summary of the customers for each day and sales region."""
    model = Model(spark, raw_dir)
    known = F.col("customer_id").isNotNull() & F.col("day").isNotNull()
    sales = model.gold("fct_sales").select("store_id", "customer_id", F.to_date("sale_date").alias("day")).where(known)
    (sales.join(model.gold("dim_stores").select("store_id", "region"), "store_id").groupBy("region", "day")
     .agg(F.hll_sketch_agg("customer_id", SUMMARY_BITS).alias("customers")).write.parquet(path))


def count_customers(spark: SparkSession, path: str, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Different customers of each region in each period (first and last day), from the summaries at ``path`` alone."""
    asked = spark.createDataFrame(list(periods), "period_start date, period_end date").distinct().select(
        "*", F.col("period_start").alias("valid_from"), F.date_add("period_end", 1).alias("valid_to"))
    return (join_periods(spark.read.parquet(path), asked, "day").groupBy("region", "period_start", "period_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n_customers")))


def months_and_years(first_year: int, last_year: int) -> list[tuple[dt.date, dt.date]]:
    """Every month and every year from the first to the last one, and all years together."""
    years = range(first_year, last_year + 1)
    months = [dt.date(y, m, 1) for y in years for m in range(1, 13)] + [dt.date(last_year + 1, 1, 1)]
    day = dt.timedelta(1)
    return [(a, b - day) for a, b in zip(months, months[1:], strict=False)] + [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in years] + [
        (dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))]


def customer_reach(spark: SparkSession, raw_dir: str, periods: Sequence[tuple[dt.date, dt.date]], root: str | None = None) -> DataFrame:
    """Different customers of each sales region in each period, within about 2 %."""
    path = f"{root or new_run_root(spark, 'customer-reach')}/customers-by-day"
    store_customer_summaries(spark, raw_dir, path)
    return count_customers(spark, path, periods)


def delivery_time_percentiles(spark: SparkSession, raw_dir: str, percentiles: Sequence[int] = (50, 90, 99), root: str | None = None) -> DataFrame:
    """Hours from shipping to estimated delivery that the given shares of each carrier's shipments don't exceed.

    Each task sums up its own shipments, so a carrier with most of them costs
    no more than the others. Ranks are right to about 0.01 points.
    """
    spent = R.clock_micros("estimated_delivery_date") - R.clock_micros("shipping_date")
    hours = Model(spark, raw_dir, lake=_lake(spark, root)).gold("fct_shipments").select("shipping_company", (spent / 3.6e9).alias("hours"))
    asked = sorted(set(percentiles))
    found = hours.where("hours is not null").groupBy("shipping_company").agg(
        F.count("*").alias("n_shipments"), F.percentile_approx("hours", [p / 100 for p in asked], 10_000).alias("hours"))
    each = F.explode(F.arrays_zip(F.array(*map(F.lit, asked)).alias("percentile"), "hours"))
    return found.select("shipping_company", "n_shipments", each.alias("p")).select("shipping_company", "p.percentile", "n_shipments", "p.hours")


# The same in SQL for DuckDB ---------------------------------------------------

_SALES_ONCE = f"""
once AS (SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY load_timestamp DESC NULLS LAST, customer_id NULLS LAST, employee_id NULLS LAST,
    store_id NULLS LAST, sale_date NULLS LAST, product_id NULLS LAST, quantity NULLS LAST, payment_method_id NULLS LAST, promotion_id NULLS LAST,
    comments NULLS LAST, unit_price NULLS LAST, total_price NULLS LAST) AS n FROM raw_sales) WHERE n = 1),
sales AS ({SILVER["trf_sales"].replace("raw_sales", "once")})"""


def _versions_sql(name: str, rows: str, key: str, value: str, columns: str) -> str:
    return f"""
{name}_rows AS (SELECT * FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY {key}, load_timestamp ORDER BY {columns}) = 1),
{name}_opening AS (SELECT * FROM (SELECT *, ROW({columns.replace(" NULLS LAST", "")})::VARCHAR AS own,
  lag(ROW({columns.replace(" NULLS LAST", "")})::VARCHAR) OVER (PARTITION BY {key} ORDER BY load_timestamp) AS earlier FROM {name}_rows)
  WHERE own IS DISTINCT FROM earlier),
{name} AS (SELECT {key}, {value}, load_timestamp AS valid_from, row_number() OVER w AS version, lead(load_timestamp) OVER w AS valid_to
  FROM {name}_opening WINDOW w AS (PARTITION BY {key} ORDER BY load_timestamp))"""


def _sorted(columns: str) -> str:
    return ", ".join(f"{c} NULLS LAST" for c in columns.split())


SALES_AT_TIME_VALUES_SQL = f"""WITH {_SALES_ONCE},
{_versions_sql("products", SILVER["trf_products"], "product_id", "price", _sorted(
    "provider_id product_name genre platform manufacturer recommended_age price rating weight dimensions release_date"))},
{_versions_sql("staff", _TYPED_EMPLOYEES, "employee_id", "role", _sorted(
    "store_id employee_name role email phone salary weekly_hours nationality region city employee_address postal_code social_security_number birth_date hire_date"))}
SELECT s.sale_id, s.sale_date, p.version AS product_version, p.price AS list_price, e.version AS employee_version, e.role
FROM sales s
LEFT JOIN products p ON p.product_id = s.product_id AND s.sale_date >= p.valid_from AND (p.valid_to IS NULL OR s.sale_date < p.valid_to)
LEFT JOIN staff e ON e.employee_id = s.employee_id AND s.sale_date >= e.valid_from AND (e.valid_to IS NULL OR s.sale_date < e.valid_to)"""

PROMOTION_EFFECT_SQL = f"""WITH {_SALES_ONCE},
promotions AS (SELECT promotion_id, start_date AS a, end_date AS b, end_date - start_date + 1 AS days FROM ({SILVER["trf_promotions"]})
  WHERE promotion_id <> '{DEFAULT_PROMOTION["promotion_id"]}' AND start_date <= end_date),
periods AS (SELECT promotion_id, days, unnest(['before', 'during', 'after']) AS period,
  unnest([a - days::INT, a, b + 1]) AS low, unnest([a - 1, b, b + days::INT]) AS high FROM promotions)
SELECT p.promotion_id, p.period, p.days::INT AS days, count(s.sale_id) AS n_sales, count(*) FILTER (s.promotion_id = p.promotion_id) AS n_promoted,
  coalesce(sum(s.quantity), 0)::BIGINT AS units, coalesce(sum(s.total_price), 0)::DECIMAL(20,2) AS revenue
FROM periods p LEFT JOIN sales s ON s.sale_date::DATE BETWEEN p.low AND p.high GROUP BY ALL"""

SALES_SUBTOTALS_SQL = with_model("""
SELECT concat_ws(',', CASE grouping(region) WHEN 0 THEN 'region' END, CASE grouping(store_name) WHEN 0 THEN 'store_name' END,
  CASE grouping(genre) WHEN 0 THEN 'genre' END, CASE grouping(month) WHEN 0 THEN 'month' END) AS level,
  region, store_name, genre, month, sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(20,2) AS revenue
FROM (SELECT t.region, t.store_name, p.genre, date_trunc('month', s.sale_date)::DATE AS month, s.quantity, s.total_price
  FROM fct_sales s JOIN dim_stores t ON t.store_id = s.store_id JOIN dim_products p ON p.product_id = s.product_id)
GROUP BY CUBE (region, store_name, genre, month)""", "fct_sales", "dim_stores", "dim_products")

SALES_BY_CALENDAR_SQL = with_model("""
SELECT CASE WHEN month(day) <= 6 THEN 1 ELSE 2 END AS semester, ((day(day) - 1) // 7 + 1)::INT AS week_of_month, (dayofweek(day) + 1)::INT AS day_of_week,
  dayname(day) AS day_name, dayofweek(day) IN (0, 6) AS is_weekend, count(DISTINCT day) AS n_days, count(s.sale_id) AS n_sales,
  coalesce(sum(s.total_price), 0)::DECIMAL(20,2) AS revenue, coalesce(sum(s.total_price), 0)::DOUBLE / count(DISTINCT day) AS revenue_per_day
FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day) LEFT JOIN fct_sales s ON s.sale_date::DATE = day
GROUP BY 1, 2, 3, 4, 5""", "fct_sales")
