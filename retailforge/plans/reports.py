"""The fifteen business reports over the gold model, plus a revenue check.

Joins are inner on exact key equality: a NULL or unknown key drops a fact
row and a key listed n times in a dimension counts the row n times.
Reports group by display name, not by key, so products or stores sharing a
name merge.

Reports that aggregate a fact first aggregate it per dimension key and only
then join the dimensions (eager aggregation). The fact is scanned once and
combined map side, so only one small row per key -- never the fact rows --
crosses the network, and a hot key (the best-selling product, the default
promotion on two thirds of sales) costs no more than any other. Joining the
per-key aggregate to a dimension row listed n times multiplies it n times,
exactly as joining every fact row would. The joins themselves are left to
Spark: adaptive execution broadcasts a side whose measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and sort-merge joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailforge import functions as R

MONEY_SUM = "decimal(20,2)"


def _money(c: Column) -> Column:
    return c.cast(MONEY_SUM)


def _exact_mean(total: Column, count: Column) -> Column:
    """Exact decimal sum over a count, as a double; NULL when there is nothing to average."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def _names(dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    return dim.select(key, *attrs)


# Inventory ---------------------------------------------------------------

def low_stock_items(fct_inventory: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Every inventory record with a low-stock alert, with store and product names."""
    alerts = fct_inventory.where(F.col("low_stock_alert")).select("store_id", "product_id", "available_stock")
    return (
        alerts.join(_names(dim_stores, "store_id", "store_name"), "store_id")
        .join(_names(dim_products, "product_id", "product_name"), "product_id")
        .select("store_name", "product_name", "available_stock")
    )


def stock_by_product(fct_inventory: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Total available stock per product name across all stores."""
    per_product = fct_inventory.groupBy("product_id").agg(F.sum("available_stock").alias("stock"))
    return (
        per_product.join(_names(dim_products, "product_id", "product_name"), "product_id")
        .groupBy("product_name").agg(F.sum("stock").cast("bigint").alias("total_stock"))
    )


def low_stock_by_store(fct_inventory: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Low-stock records (not distinct products) per store name, most first."""
    per_store = (
        fct_inventory.where(F.col("low_stock_alert"))
        .groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_store.join(_names(dim_stores, "store_id", "store_name"), "store_id")
        .groupBy("store_name").agg(F.sum("n").cast("bigint").alias("num_products_low_stock"))
        .orderBy(F.desc("num_products_low_stock"), F.asc_nulls_last("store_name"))
    )


def product_stock_by_store(
    fct_inventory: DataFrame, dim_stores: DataFrame, dim_products: DataFrame, name: str
) -> DataFrame:
    """Stock of the product called exactly ``name`` in each store, one row per record.

    The name filter runs on the product dimension, so only that product's
    keys meet the inventory fact.
    """
    wanted = _names(dim_products, "product_id", "product_name").where(F.col("product_name") == F.lit(name))
    return (
        fct_inventory.select("store_id", "product_id", "available_stock")
        .join(wanted, "product_id")
        .join(_names(dim_stores, "store_id", "store_name"), "store_id")
        .select("store_name", "product_name", "available_stock")
    )


def low_stock_by_genre(fct_inventory: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Low-stock records per whole genre text, most first (the column name's spelling is kept)."""
    per_product = (
        fct_inventory.where(F.col("low_stock_alert"))
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_product.join(_names(dim_products, "product_id", "genre"), "product_id")
        .groupBy("genre").agg(F.sum("n").cast("bigint").alias("frecuency_of_low_stock_alerts"))
        .orderBy(F.desc("frecuency_of_low_stock_alerts"), F.asc_nulls_last("genre"))
    )


# Sales -------------------------------------------------------------------

def sales_by_store(fct_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Total sales amount per store name."""
    per_store = fct_sales.groupBy("store_id").agg(F.sum("total_price").alias("amount"))
    return (
        per_store.join(_names(dim_stores, "store_id", "store_name"), "store_id")
        .groupBy("store_name").agg(_money(F.sum("amount")).alias("total_sales"))
    )


def product_sales_by_region(fct_sales: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units sold per store region and product name, by region then most sold."""
    per_pair = fct_sales.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"))
    return (
        per_pair.join(_names(dim_stores, "store_id", "region"), "store_id")
        .join(_names(dim_products, "product_id", "product_name"), "product_id")
        .groupBy("region", "product_name").agg(F.sum("units").cast("bigint").alias("quantity_sold"))
        .orderBy(F.asc_nulls_last("region"), F.desc_nulls_last("quantity_sold"), F.asc_nulls_last("product_name"))
    )


def payment_method_usage(fct_sales: DataFrame, dim_payment_methods: DataFrame) -> DataFrame:
    """Sale rows per payment method name, most used first."""
    per_method = fct_sales.groupBy("payment_method_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_method.join(_names(dim_payment_methods, "payment_method_id", "method_name"), "payment_method_id")
        .groupBy("method_name").agg(F.sum("n").cast("bigint").alias("usage_count"))
        .orderBy(F.desc("usage_count"), F.asc_nulls_last("method_name"))
    )


def employee_sales_by_store(fct_sales: DataFrame, dim_stores: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Sales amount per store and employee name, using the store recorded on the sale."""
    per_pair = fct_sales.groupBy("store_id", "employee_id").agg(F.sum("total_price").alias("amount"))
    return (
        per_pair.join(_names(dim_stores, "store_id", "store_name"), "store_id")
        .join(_names(dim_employees, "employee_id", "employee_name"), "employee_id")
        .groupBy("store_name", "employee_name").agg(_money(F.sum("amount")).alias("total_sales"))
        .orderBy(F.asc_nulls_last("store_name"), F.desc_nulls_last("total_sales"), F.asc_nulls_last("employee_name"))
    )


def promotion_sales_by_store(fct_sales: DataFrame, dim_stores: DataFrame, dim_promotions: DataFrame) -> DataFrame:
    """Units and sales amount per store and promotion; unpromoted sales fall under the default one.

    Promotion dates are not checked against the sale date.
    """
    per_pair = fct_sales.groupBy("store_id", "promotion_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("amount")
    )
    return (
        per_pair.join(_names(dim_stores, "store_id", "store_name"), "store_id")
        .join(_names(dim_promotions, "promotion_id", "promotion_name"), "promotion_id")
        .groupBy("store_name", "promotion_name")
        .agg(F.sum("units").cast("bigint").alias("quantity_sold"), _money(F.sum("amount")).alias("total_sales"))
        .orderBy(F.asc_nulls_last("store_name"), F.desc_nulls_last("total_sales"), F.asc_nulls_last("promotion_name"))
    )


def revenue_reconciliation(fct_sales: DataFrame, dim_stores: DataFrame, dim_employees: DataFrame,
                           dim_promotions: DataFrame) -> DataFrame:
    """One row comparing total revenue in the fact with the store, employee and promotion reports.

    They disagree when joins drop or multiply sale rows: unknown or
    repeated store, employee or promotion keys. Summing a report's groups
    equals summing its joined rows, and a fact row joined to a key listed n
    times contributes n times. So the fact is read once, summed per
    (store, employee, promotion), and each per-key amount is weighted by how
    many rows its keys have in each dimension; a key with no row drops out.
    All four totals come from one aggregation of that single pass.
    """
    def multiplicity(dim: DataFrame, key: str, alias: str) -> DataFrame:
        return dim.groupBy(key).agg(F.count(F.lit(1)).alias(alias))

    base = (
        fct_sales.groupBy("store_id", "employee_id", "promotion_id").agg(F.sum("total_price").alias("amount"))
        .join(multiplicity(dim_stores, "store_id", "n_store"), "store_id", "left")
        .join(multiplicity(dim_employees, "employee_id", "n_employee"), "employee_id", "left")
        .join(multiplicity(dim_promotions, "promotion_id", "n_promotion"), "promotion_id", "left")
    )

    def weighted(*counts: str) -> Column:
        n = F.lit(1)
        for c in counts:
            n = n * F.coalesce(F.col(c), F.lit(0))
        return F.when(n > 0, F.col("amount") * n)

    out = base.agg(
        _money(F.sum("amount")).alias("fact_total"),
        _money(F.sum(weighted("n_store"))).alias("by_store"),
        _money(F.sum(weighted("n_store", "n_employee"))).alias("by_employee"),
        _money(F.sum(weighted("n_store", "n_promotion"))).alias("by_promotion"),
    )
    names = ["fact_total", "by_store", "by_employee", "by_promotion"]
    consistent = F.lit(True)
    for n in names[1:]:
        consistent = consistent & F.col(names[0]).eqNullSafe(F.col(n))
    return out.select("*", consistent.alias("consistent"))


# Shipments ---------------------------------------------------------------

def delivery_days_by_carrier(fct_shipments: DataFrame) -> DataFrame:
    """Mean calendar days from shipping to estimated delivery per shipping company."""
    days = R.days_between("shipping_date", "estimated_delivery_date")
    return fct_shipments.groupBy("shipping_company").agg(F.avg(days).alias("average_delivery_time"))


def on_time_rate_by_carrier(fct_shipments: DataFrame, status: str = "Entregado") -> DataFrame:
    """Count and share of shipments whose status is exactly ``status`` per shipping company."""
    return (
        fct_shipments.groupBy("shipping_company")
        .agg(F.count(F.lit(1)).alias("total_shipments"),
             F.count_if(F.col("delivery_status") == F.lit(status)).alias("on_time_deliveries"))
        .select("shipping_company", "total_shipments", "on_time_deliveries",
                (F.col("on_time_deliveries") * F.lit(100.0) / F.col("total_shipments"))
                .alias("on_time_delivery_percentage"))
    )


def shipments_by_destination(fct_shipments: DataFrame) -> DataFrame:
    """Shipments per exact shipping address, most first."""
    return (
        fct_shipments.groupBy(F.col("shipping_address").alias("destination"))
        .agg(F.count(F.lit(1)).alias("number_of_shipments"))
        .orderBy(F.desc("number_of_shipments"), F.asc_nulls_last("destination"))
    )


def shipping_cost_by_region(fct_shipments: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Mean shipping cost per customer region, which is the customer's city."""
    per_customer = fct_shipments.groupBy("customer_id").agg(
        F.sum("shipping_cost").alias("cost"), F.count("shipping_cost").alias("n")
    )
    return (
        per_customer.join(_names(dim_customers, "customer_id", "region"), "customer_id")
        .groupBy("region")
        .agg(_exact_mean(F.sum("cost"), F.sum("n")).alias("average_shipping_cost"))
    )


def cost_vs_punctuality(fct_shipments: DataFrame, status: str = "On Time") -> DataFrame:
    """Mean shipping cost beside the share of shipments with status ``status``, per company."""
    return (
        fct_shipments.groupBy("shipping_company")
        .agg(_exact_mean(F.sum("shipping_cost"), F.count("shipping_cost")).alias("average_shipping_cost"),
             (F.count_if(F.col("delivery_status") == F.lit(status)) * F.lit(100.0) / F.count(F.lit(1)))
             .alias("on_time_delivery_percentage"))
    )


# Calendar and load delays ------------------------------------------------------

def monthly_sales_by_store(fct_sales: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Units and sales amount per store name and calendar month of the sale.

    Sales are first summed per store and month. Those with no readable time
    stand under a NULL month.
    """
    per_month = (fct_sales.groupBy("store_id", F.trunc("sale_date", "month").alias("first_day"))
                 .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("amount")))
    return (
        per_month.select("*", F.year("first_day").alias("year"), F.month("first_day").alias("month"),
                         F.date_format("first_day", "MMMM").alias("month_name"))
        .join(_names(dim_stores, "store_id", "store_name"), "store_id")
        .groupBy("store_name", "year", "month", "month_name")
        .agg(F.sum("units").cast("bigint").alias("quantity_sold"), _money(F.sum("amount")).alias("total_sales"))
        .orderBy(F.asc_nulls_last("store_name"), F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def late_sales_by_store(fct_sales: DataFrame, dim_stores: DataFrame, grace_days: int = 1) -> DataFrame:
    """Sale rows per store name loaded more than ``grace_days`` after the sale day.

    Sales are normally loaded the night after; a load on a later day is late.
    Rows whose sale time could not be read are counted in ``total_rows`` but
    are never late. Most late rows first.
    """
    late = F.datediff(F.to_date("load_timestamp"), F.to_date("sale_date")) > F.lit(grace_days)
    per_store = fct_sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"))
    return (
        per_store.join(_names(dim_stores, "store_id", "store_name"), "store_id")
        .groupBy("store_name")
        .agg(F.sum("n").cast("bigint").alias("total_rows"), F.sum("n_late").cast("bigint").alias("late_rows"))
        .select("store_name", "total_rows", "late_rows",
                (F.col("late_rows") * F.lit(100.0) / F.col("total_rows")).alias("late_percentage"))
        .orderBy(F.desc("late_rows"), F.asc_nulls_last("store_name"))
    )
