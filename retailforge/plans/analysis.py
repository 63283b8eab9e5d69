"""Analyses for buying, marketing and data repair, straight from the raw tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailforge import functions as R
from retailforge.operators.frames import keep_latest_per_key
from retailforge.plans.gold import fct_inventory
from retailforge.plans.model import read_raw
from retailforge.plans.silver import clean_customers, clean_inventory, clean_products, clean_sales, type_employees
from retailforge.sources.lake import new_run_root


def _day(as_of: dt.date | str | None) -> Column:
    return F.lit(str(as_of)).cast("date") if as_of else F.current_date()


def _sales_once(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned sales, the latest load of each, with the day of the sale."""
    sales = clean_sales(keep_latest_per_key(read_raw(spark, raw_dir, "raw_sales"), "sale_id"))
    return sales.withColumn("day", F.to_date("sale_date"))


def stock_cover(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None, days: int = 90) -> DataFrame:
    """Days that each store's stock of a product lasts at the rate of its last ``days`` days of sales.

    One row per store and product with an inventory record or a recent sale.
    The cover is NULL where the stock is unknown or nothing was sold.
    """
    keys = ["store_id", "product_id"]
    known = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    stock = (fct_inventory(clean_inventory(read_raw(spark, raw_dir, "raw_inventory"))).where(known)
             .groupBy(*keys).agg(F.sum("available_stock").cast("bigint").alias("stock")))
    recent = F.col("day").between(F.date_sub(_day(as_of), days - 1), _day(as_of))
    sold = (_sales_once(spark, raw_dir).where(known & recent)
            .groupBy(*keys).agg(F.sum("quantity").cast("bigint").alias("units_sold")))
    units = F.coalesce("units_sold", F.lit(0).cast("bigint"))
    cover = F.when(units > 0, F.col("stock").cast("double") * days / units)
    return stock.join(sold, keys, "full").select(*keys, "stock", units.alias("units_sold"), cover.alias("days_of_cover"))


def _scores(df: DataFrame, values: dict[str, Column], groups: int = 5) -> DataFrame:
    """Add a score per value: 1 plus how many fifths of all rows are strictly worse.

    A score rises where a value passes one of four order statistics. Values
    are counted per whole unit first, and only the units that hold such a
    statistic are looked at closely, so no task sorts all rows.
    """
    n = df.count()
    ranks = [-(-k * n // groups) for k in range(1, groups)]
    for name, value in values.items():
        units = df.groupBy(F.floor(value).alias("unit")).count()
        upto = Window.orderBy("unit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        units = units.withColumn("upto", F.sum("count").over(upto))
        holds = reduce(lambda a, b: a | b, [(F.col("upto") >= r) & (F.col("upto") - F.col("count") < r) for r in ranks])
        inside = df.join(F.broadcast(units.where(holds)), F.floor(value) == F.col("unit")).groupBy("unit", "upto", "count", value.alias("value")).agg(F.count("*").alias("same"))
        within = Window.partitionBy("unit").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        end = F.col("upto") - F.col("count") + F.sum("same").over(within)
        placed = inside.select("value", "same", end.alias("end"))
        passed = placed.agg(*(F.min(F.when(F.col("end") >= r, F.col("value"))).alias(f"v{i}") for i, r in enumerate(ranks))).first()
        df = df.withColumn(name, reduce(lambda a, b: a + b, [(value > F.lit(v)).cast("int") for v in passed], F.lit(1)) if n else F.lit(1))
    return df


def customer_value(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """How recently, how often and for how much each customer bought, scored from 1 to 5.

    Sales after ``as_of`` (today by default) and those without a readable day
    or a customer are left out. Customers that the customer table lacks, or
    whose age it does not tell, are in age group "Unknown". Sales are read
    once, and the scores come from one written row per customer.
    """
    day, path = _day(as_of), f"{root or new_run_root(spark, 'customer-value')}/buyers"
    (_sales_once(spark, raw_dir).where((F.col("day") <= day) & F.col("customer_id").isNotNull())
     .groupBy("customer_id").agg(
         F.datediff(day, F.max("day")).alias("recency_days"), F.count("*").alias("n_sales"),
         F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
     .write.parquet(path))
    scored = _scores(spark.read.parquet(path), {"recency_score": -F.col("recency_days"), "frequency_score": F.col("n_sales"), "revenue_score": F.col("revenue")})
    people = clean_customers(read_raw(spark, raw_dir, "raw_customers"), as_of)
    latest = people.groupBy("customer_id").agg(F.min_by("age", F.struct(
        -F.unix_micros(F.col("load_timestamp").cast("timestamp")), F.col("birth_date").isNull(), "birth_date")).alias("age"))
    group = R.age_band("age", null_label="Unknown")
    return scored.join(latest, "customer_id", "left").select(
        "customer_id", "recency_days", "n_sales", "revenue", "recency_score", "frequency_score", "revenue_score", group.alias("age_group"))


def versions(rows: DataFrame, key: str) -> DataFrame:
    """The rows that open a new version of their key, with its number and period.

    Rows are taken by load time; of several at one time the first counts, by
    the other columns from left to right, NULLs last. A row that repeats the
    one before it opens nothing.
    """
    rest = [c for c in rows.columns if c not in (key, "load_timestamp")]
    order = Window.partitionBy(key).orderBy("load_timestamp")
    at_once = Window.partitionBy(key, "load_timestamp").orderBy(*(F.col(c).asc_nulls_last() for c in rest))
    first = rows.withColumn("_at", F.row_number().over(at_once)).where("_at = 1").withColumn("_values", F.struct(*rest))
    opens = first.withColumn("_before", F.lag("_values").over(order)).where(~F.col("_values").eqNullSafe(F.col("_before")))
    return opens.select(*rows.columns, F.row_number().over(order).alias("version"), F.col("load_timestamp").alias("valid_from"),
                        F.lead("load_timestamp").over(order).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def dimension_history(spark: SparkSession, raw_dir: str, root: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Write every past version of customers, employees and products, and list their periods.

    Each table goes to ``root/history/<name>`` with all its silver columns.
    :func:`~retailforge.sources.lake.load_table` reads it as it is after erasures.
    """
    root = root or new_run_root(spark, "dimension-history")
    cleaned = {"customers": clean_customers(read_raw(spark, raw_dir, "raw_customers"), as_of),
               "employees": type_employees(read_raw(spark, raw_dir, "raw_employees")),
               "products": clean_products(read_raw(spark, raw_dir, "raw_products"))}
    listed = []
    for name, rows in cleaned.items():
        key, path = f"{name[:-1]}_id", f"{root}/history/{name}"
        versions(rows, key).write.parquet(path)
        listed.append(spark.read.parquet(path).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "version", "valid_from", "valid_to", "is_current"))
    return reduce(DataFrame.union, listed)


def _money(column: str) -> Column:
    return R.parse_decimal_comma(column)


#: Per raw table, the rule that cleaning applies to each typed column.
TYPED_COLUMNS = {
    "raw_customers": {"birth_date": R.parse_date, "registration_date": R.parse_date, "loyalty_points": R.parse_int},
    "raw_employees": {"salary": R.parse_int, "weekly_hours": R.parse_int, "birth_date": R.parse_datetime_as_date,
                      "hire_date": R.parse_datetime_as_date},
    "raw_inventory": {"store_id": R.clamp_stock},
    "raw_payment_methods": {"processing_fee": R.percent_to_fraction},
    "raw_products": {"price": R.parse_float, "rating": R.parse_float, "release_date": R.parse_date},
    "raw_promotions": {"start_date": R.parse_datetime_as_date, "end_date": R.parse_datetime_as_date,
                       "discount_value": R.discount_magnitude},
    "raw_providers": {"start_date": R.parse_date, "payment_terms": R.credit_days},
    "raw_sales": {"sale_date": R.parse_datetime, "quantity": R.parse_int, "unit_price": _money, "total_price": _money},
    "raw_shipments": {"shipping_date": R.parse_datetime, "estimated_delivery_date": R.parse_datetime, "shipping_cost": _money},
    "raw_stores": {"opening_date": R.parse_date, "number_employees": R.parse_int},
}


def unreadable_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw text that cleaning turns into NULL, and how many raw rows carry it."""
    found = []
    for table, rules in TYPED_COLUMNS.items():
        bad = [F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull() & rule(c).isNull(), F.col(c)).alias("raw_value"))
               for c, rule in rules.items()]
        rows = read_raw(spark, raw_dir, table).select(F.explode(F.array(*bad)).alias("v")).select("v.*").where("raw_value is not null")
        found.append(rows.groupBy(F.lit(table).alias("table_name"), "column_name", "raw_value").agg(F.count("*").alias("n_rows")))
    return reduce(DataFrame.union, found)


def bought_together(spark: SparkSession, raw_dir: str, root: str | None = None, top: int = 10) -> DataFrame:
    """Per product, the ``top`` other products that most of its customers bought too.

    ``lift`` compares the common customers with what two unrelated products
    would share. Equal counts are ordered by product id. Each customer's
    distinct products are paired once, so repeated sales cost nothing there.
    """
    path = root or new_run_root(spark, "bought-together")
    (read_raw(spark, raw_dir, "raw_sales").select("customer_id", "product_id")
     .where("customer_id is not null and product_id is not null").distinct().write.parquet(f"{path}/bought"))
    bought = spark.read.parquet(f"{path}/bought")
    customers = bought.agg(F.count_distinct("customer_id")).first()[0]
    # Pairs are counted by numbers in the order of the product ids, which take far less time and room than the texts.
    (bought.groupBy("product_id").agg(F.count("*").cast("double").alias("buyers")).orderBy("product_id")
     .withColumn("product", F.monotonically_increasing_id()).write.parquet(f"{path}/products"))
    products = spark.read.parquet(f"{path}/products")
    numbered = bought.join(products, "product_id").select("customer_id", "product")
    pairs = (numbered.join(numbered.withColumnRenamed("product", "other"), "customer_id").where("product < other")
             .groupBy("product", "other").agg(F.count("*").alias("n_customers")))
    both_ways = pairs.select("n_customers", F.explode(F.array(
        F.struct("product", "other"), F.struct(F.col("other").alias("product"), F.col("product").alias("other")))).alias("p"),
    ).select("p.*", "n_customers")
    order = Window.partitionBy("product").orderBy(F.desc("n_customers"), "other")
    best = both_ways.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    others = products.select(F.col("product").alias("other"), F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    lift = F.col("n_customers") * F.lit(float(customers)) / (F.col("buyers") * F.col("other_buyers"))
    return best.join(products, "product").join(others, "other").select(
        "product_id", "position", "other_product_id", "n_customers", lift.alias("lift"))


#: Days of a forecast, and of the recent sales that it starts from.
FORECAST_DAYS = 28
#: Units added to both sides of a seasonal ratio, so that few sales move it little.
STEADYING_UNITS = 50
#: Recent units that a store needs for them to weigh as much as its share of the past year.
TELLING_UNITS = 200


def _seasonal_ratios(units: dict[int, int]) -> list[float]:
    """How each of the coming days compares with the days before them, in up to three past years.

    ``units`` holds the chain's units by day, counted from the cutoff. Years
    are 52 weeks long, so that weekdays match.
    """
    first = min(units, default=0)
    years = [364 * k for k in (1, 2, 3) if first <= 1 - FORECAST_DAYS - 364 * k]
    before = sum(units.get(day - year, 0) for year in years for day in range(1 - FORECAST_DAYS, 1)) / FORECAST_DAYS
    same_day = [sum(units.get(day - year, 0) for year in years) for day in range(1, FORECAST_DAYS + 1)]
    return [(max(n, 0) + STEADYING_UNITS) / (max(before, 0) + STEADYING_UNITS) for n in same_day]


def demand_forecast(spark: SparkSession, raw_dir: str, cutoff: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """Units that each store will sell on each of the 28 days after ``cutoff`` (today by default).

    A store's usual day comes from its last 28 days and, the less it sells,
    the more from its share of the chain's past year. That is scaled by how
    the chain's sales moved on the same days of past years. Only sales up to
    the cutoff are used; ``units_actual`` is what was sold in the end.
    """
    path = f"{root or new_run_root(spark, 'demand-forecast')}/daily"
    (_sales_once(spark, raw_dir).where("store_id is not null and day is not null and quantity is not null")
     .groupBy("store_id", "day").agg(F.sum("quantity").alias("units"))
     .withColumn("ahead", F.datediff("day", _day(cutoff))).write.parquet(path))
    daily = spark.read.parquet(path)
    past = daily.where("ahead <= 0")
    # One row per day of the calendar.
    chain = {r["ahead"]: r["units"] for r in past.groupBy("ahead").agg(F.sum("units").alias("units")).collect()}
    ratios = _seasonal_ratios(chain)
    month, year = (sum(n for day, n in chain.items() if day > -days) for days in (FORECAST_DAYS, 364))
    own, long_run = (F.sum(F.when(F.col("ahead") > -days, F.col("units")).otherwise(0)) for days in (FORECAST_DAYS, 364))
    expected = F.greatest(long_run * F.lit(month / year), F.lit(0.0)) if month > 0 and year > 0 else own.cast("double")
    weight = F.abs(expected) / (F.abs(expected) + TELLING_UNITS)
    recent = (weight * own + (1 - weight) * expected) / FORECAST_DAYS
    days = past.groupBy("store_id").agg(recent.alias("mean_units")).select(
        "store_id", "mean_units", F.posexplode(F.array(*map(F.lit, ratios))).alias("at", "ratio"))
    sold = daily.where(F.col("ahead").between(1, FORECAST_DAYS)).select("store_id", (F.col("ahead") - 1).alias("at"), "units")
    return days.join(sold, ["store_id", "at"], "left").select(
        "store_id", F.date_add(_day(cutoff), F.col("at") + 1).alias("sale_day"),
        (F.col("mean_units") * F.col("ratio")).alias("units_forecast"), F.coalesce("units", F.lit(0)).cast("bigint").alias("units_actual"))
