"""Runnable jobs and reports over a folder of raw tables.

Every function here takes a ``SparkSession`` and the folder holding the raw
tables (``<raw_dir>/raw_sales.parquet`` and so on) and returns a DataFrame.
They are what a scheduler or a notebook calls:

* column-rule views show one raw column beside its repaired value;
* silver and gold jobs publish their table into a lake and return the
  published rows read back from storage;
* reports and audits compose raw -> silver -> gold -> report as one lazy
  plan, so Spark reads only the columns each needs; given the ``root`` of a
  lake that a full refresh has filled, they read its published tables
  instead.

Jobs that write use a fresh lake folder under the session's shared
``spark.checkpoint.dir`` unless a ``root`` is passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge import functions as R
from retailforge.operators import audits, frames
from retailforge.plans import reports
from retailforge.plans.model import Model, read_raw
from retailforge.plans.refresh import full_refresh as _full_refresh
from retailforge.sources.lake import Lake, new_run_root
from retailforge.sources.schemas import GOLD, GOLD_TABLES, RAW_TABLES, SILVER, SILVER_TABLES

# Product looked up by the stock-per-store report unless another is named.
FEATURED_PRODUCT = "Leyendas de Vellmar: Edición Aniversario"


def _lake(spark: SparkSession, root: str | None) -> Lake:
    return Lake(spark, root or new_run_root(spark))


def _model(spark: SparkSession, raw_dir: str, root: str | None, as_of: dt.date | str | None = None) -> Model:
    """The model over ``raw_dir``, or over the tables published under ``root`` when given."""
    return Model(spark, raw_dir, as_of, lake=Lake(spark, root) if root else None)


# Column rules ------------------------------------------------------------

def parse_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer birth and registration dates read day first."""
    return read_raw(spark, raw_dir, "raw_customers").select(
        "customer_id", R.parse_date("birth_date").alias("birth_date"),
        R.parse_date("registration_date").alias("registration_date"))


def parse_datetime_as_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employee hire and birth dates written with a time, date part kept."""
    return read_raw(spark, raw_dir, "raw_employees").select(
        "employee_id", R.parse_datetime_as_date("hire_date").alias("hire_date"),
        R.parse_datetime_as_date("birth_date").alias("birth_date"))


def parse_timestamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sale times read day first with a one- or two-digit hour."""
    return read_raw(spark, raw_dir, "raw_sales").select(
        "sale_id", "sale_date", R.parse_datetime("sale_date").alias("sale_time"))


def age_years(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer age by calendar year only."""
    return read_raw(spark, raw_dir, "raw_customers").select(
        "customer_id", R.age_years(R.parse_date("birth_date"), as_of).alias("age"))


def age_band(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer age with its Young, Adult or Senior label."""
    age = R.age_years(R.parse_date("birth_date"), as_of)
    return read_raw(spark, raw_dir, "raw_customers").select(
        "customer_id", age.alias("age"), R.age_band(age).alias("age_group"))


def dedup_by_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One raw employee row per key, the latest loaded."""
    return frames.keep_latest_per_key(read_raw(spark, raw_dir, "raw_employees"), "employee_id")


def days_between(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar days from shipping to estimated delivery per shipment."""
    return read_raw(spark, raw_dir, "raw_shipments").select(
        "shipping_id",
        R.days_between(R.parse_datetime("shipping_date"), R.parse_datetime("estimated_delivery_date"))
        .alias("days"))


def pad_postal_code(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer postal codes normalised to five characters."""
    return read_raw(spark, raw_dir, "raw_customers").select(
        "customer_id", "postal_code", R.pad_postal_code("postal_code").alias("postal_code_clean"))


def phone_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer phones as +34 ddd ddd ddd."""
    return read_raw(spark, raw_dir, "raw_customers").select(
        "customer_id", "phone", R.phone_customer("phone").alias("phone_clean"))


def phone_employee(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employee phones with the employee rule."""
    return read_raw(spark, raw_dir, "raw_employees").select(
        "employee_id", "phone", R.phone_employee("phone").alias("phone_clean"))


def phone_provider(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Provider phones with 11-digit runs rewritten."""
    return read_raw(spark, raw_dir, "raw_providers").select(
        "provider_id", "phone", R.phone_provider("phone").alias("phone_clean"))


def impute_email(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employee emails, missing ones built from name and store."""
    return read_raw(spark, raw_dir, "raw_employees").select(
        "employee_id", "email", R.impute_email("email", "employee_name", "store_id").alias("email_clean"))


def strip_email_spaces(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store contact emails without spaces."""
    return read_raw(spark, raw_dir, "raw_stores").select(
        "store_id", "email_contact", R.strip_spaces("email_contact").alias("email_clean"))


def format_ssn(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employee social security numbers as ddd-dd-dddd."""
    return read_raw(spark, raw_dir, "raw_employees").select(
        "employee_id", "social_security_number", R.format_ssn("social_security_number").alias("ssn_clean"))


def token_to_boolean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment method availability token as a flag."""
    return read_raw(spark, raw_dir, "raw_payment_methods").select(
        "payment_method_id", "available", R.token_to_boolean("available").alias("available_flag"))


def realign_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw inventory with its rotated values back under the right names, still text."""
    aligned = frames.realign_columns(read_raw(spark, raw_dir, "raw_inventory"), frames.INVENTORY_REALIGNMENT)
    return aligned.select("inventory_id", "store_id", "product_id", "available_stock", "load_timestamp")


def parse_int(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer loyalty points as integers."""
    return read_raw(spark, raw_dir, "raw_customers").select(
        "customer_id", "loyalty_points", R.parse_int("loyalty_points").alias("points"))


def parse_float(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product ratings as numbers."""
    return read_raw(spark, raw_dir, "raw_products").select(
        "product_id", "rating", R.parse_float("rating").alias("rating_value"))


def parse_decimal_comma(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sale amounts written with a decimal comma, as money with their sign."""
    return read_raw(spark, raw_dir, "raw_sales").select(
        "sale_id", R.parse_decimal_comma("unit_price").alias("unit_price"),
        R.parse_decimal_comma("total_price").alias("total_price"))


def repair_sign(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product prices made positive."""
    return read_raw(spark, raw_dir, "raw_products").select(
        "product_id", "price", R.repair_sign(R.parse_float("price")).alias("price_value"))


def clamp_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inventory stock counts with negatives set to zero (raw columns are rotated)."""
    return read_raw(spark, raw_dir, "raw_inventory").select(
        "available_stock", "store_id", R.clamp_stock("store_id").alias("stock"))


def percent_to_fraction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment processing fees as fractions."""
    return read_raw(spark, raw_dir, "raw_payment_methods").select(
        "payment_method_id", "processing_fee", R.percent_to_fraction("processing_fee").alias("fee"))


def discount_magnitude(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Promotion discounts as positive magnitudes."""
    return read_raw(spark, raw_dir, "raw_promotions").select(
        "promotion_id", "discount_value", R.discount_magnitude("discount_value").alias("discount"))


def credit_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Provider payment terms in days."""
    return read_raw(spark, raw_dir, "raw_providers").select(
        "provider_id", "payment_terms", R.credit_days("payment_terms").alias("days"))


# Silver and gold jobs ----------------------------------------------------

def _publish(spark: SparkSession, df: DataFrame, zone: str, name: str, root: str | None) -> DataFrame:
    table = (SILVER_TABLES if zone == SILVER else GOLD_TABLES)[name]
    return spark.read.parquet(_lake(spark, root).publish(df, table))


def _silver_job(name: str):
    def job(spark: SparkSession, raw_dir: str, root: str | None = None,
            as_of: dt.date | str | None = None) -> DataFrame:
        return _publish(spark, Model(spark, raw_dir, as_of).silver(name), SILVER, name, root)

    job.__name__ = f"silver_{name.removeprefix('trf_')}"
    job.__doc__ = f"Build silver ``{name}`` from its raw table, publish it and return the published rows."
    return job


def _gold_job(name: str):
    def job(spark: SparkSession, raw_dir: str, root: str | None = None,
            as_of: dt.date | str | None = None) -> DataFrame:
        return _publish(spark, Model(spark, raw_dir, as_of).gold(name), GOLD, name, root)

    job.__name__ = name
    job.__doc__ = f"Build gold ``{name}`` from raw through silver, publish it and return the published rows."
    return job


silver_customers = _silver_job("trf_customers")
silver_employees = _silver_job("trf_employees")
silver_inventory = _silver_job("trf_inventory")
silver_payment_methods = _silver_job("trf_payment_methods")
silver_products = _silver_job("trf_products")
silver_promotions = _silver_job("trf_promotions")
silver_providers = _silver_job("trf_providers")
silver_sales = _silver_job("trf_sales")
silver_shipments = _silver_job("trf_shipments")
silver_stores = _silver_job("trf_stores")

dim_customers = _gold_job("dim_customers")
dim_employees = _gold_job("dim_employees")
dim_payment_methods = _gold_job("dim_payment_methods")
dim_products = _gold_job("dim_products")
dim_promotions = _gold_job("dim_promotions")
dim_providers = _gold_job("dim_providers")
dim_stores = _gold_job("dim_stores")
fct_inventory = _gold_job("fct_inventory")
fct_sales = _gold_job("fct_sales")
fct_shipments = _gold_job("fct_shipments")


def seed_default_promotion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver promotions with the seeding step applied twice: the default promotion's rows."""
    from retailforge.plans.silver import DEFAULT_PROMOTION
    from retailforge.plans.silver import seed_default_promotion as seed

    twice = seed(seed(Model(spark, raw_dir).silver("trf_promotions", seed=False)))
    return twice.where(F.col("promotion_id") == DEFAULT_PROMOTION["promotion_id"])


def full_refresh(spark: SparkSession, raw_dir: str, root: str | None = None,
                 as_of: dt.date | str | None = None, refresh_id: str | None = None) -> DataFrame:
    """Rebuild every silver and gold table in order; one row count per table."""
    return _full_refresh(spark, raw_dir, _lake(spark, root), as_of, refresh_id)


# Reports -----------------------------------------------------------------

def low_stock_items(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Every inventory record with a low-stock alert, with its store and product names."""
    m = _model(spark, raw_dir, root)
    return reports.low_stock_items(m.gold("fct_inventory"), m.gold("dim_stores"), m.gold("dim_products"))


def stock_by_product(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Total available stock per product name across all stores."""
    m = _model(spark, raw_dir, root)
    return reports.stock_by_product(m.gold("fct_inventory"), m.gold("dim_products"))


def low_stock_by_store(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Low-stock inventory records per store name, most first."""
    m = _model(spark, raw_dir, root)
    return reports.low_stock_by_store(m.gold("fct_inventory"), m.gold("dim_stores"))


def product_stock_by_store(spark: SparkSession, raw_dir: str, name: str = FEATURED_PRODUCT, root: str | None = None) -> DataFrame:
    """Stock of the product called exactly ``name`` in each store, one row per record."""
    m = _model(spark, raw_dir, root)
    return reports.product_stock_by_store(m.gold("fct_inventory"), m.gold("dim_stores"), m.gold("dim_products"), name)


def low_stock_by_genre(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Low-stock inventory records per whole genre text, most first."""
    m = _model(spark, raw_dir, root)
    return reports.low_stock_by_genre(m.gold("fct_inventory"), m.gold("dim_products"))


def sales_by_store(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Total sales amount per store name."""
    m = _model(spark, raw_dir, root)
    return reports.sales_by_store(m.gold("fct_sales"), m.gold("dim_stores"))


def product_sales_by_region(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Units sold per store region and product name, by region then most sold."""
    m = _model(spark, raw_dir, root)
    return reports.product_sales_by_region(m.gold("fct_sales"), m.gold("dim_stores"), m.gold("dim_products"))


def payment_method_usage(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Sale rows per payment method name, most used first."""
    m = _model(spark, raw_dir, root)
    return reports.payment_method_usage(m.gold("fct_sales"), m.gold("dim_payment_methods"))


def employee_sales_by_store(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Sales amount per store and employee name, using the store recorded on the sale."""
    m = _model(spark, raw_dir, root)
    return reports.employee_sales_by_store(m.gold("fct_sales"), m.gold("dim_stores"), m.gold("dim_employees"))


def promotion_sales_by_store(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Units and sales amount per store and promotion, the default promotion included."""
    m = _model(spark, raw_dir, root)
    return reports.promotion_sales_by_store(m.gold("fct_sales"), m.gold("dim_stores"), m.gold("dim_promotions"))


def revenue_reconciliation(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Whether total revenue agrees across the fact and the store, employee and promotion reports."""
    m = _model(spark, raw_dir, root)
    return reports.revenue_reconciliation(
        m.gold("fct_sales"), m.gold("dim_stores"), m.gold("dim_employees"), m.gold("dim_promotions"))


def monthly_sales_by_store(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Units and sales amount per store name and calendar month."""
    m = _model(spark, raw_dir, root)
    return reports.monthly_sales_by_store(m.gold("fct_sales"), m.gold("dim_stores"))


def late_sales_by_store(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Sale rows per store name loaded more than a day after the sale."""
    m = _model(spark, raw_dir, root)
    return reports.late_sales_by_store(m.gold("fct_sales"), m.gold("dim_stores"))


def delivery_days_by_carrier(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Mean calendar days from shipping to estimated delivery per shipping company."""
    return reports.delivery_days_by_carrier(_model(spark, raw_dir, root).gold("fct_shipments"))


def on_time_rate_by_carrier(spark: SparkSession, raw_dir: str, status: str = "Entregado", root: str | None = None) -> DataFrame:
    """Count and share of shipments with status ``status`` per shipping company."""
    return reports.on_time_rate_by_carrier(_model(spark, raw_dir, root).gold("fct_shipments"), status)


def shipments_by_destination(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Shipments per exact shipping address, most first."""
    return reports.shipments_by_destination(_model(spark, raw_dir, root).gold("fct_shipments"))


def shipping_cost_by_region(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None, root: str | None = None) -> DataFrame:
    """Mean shipping cost per customer region (the customer's city)."""
    m = _model(spark, raw_dir, root, as_of)
    return reports.shipping_cost_by_region(m.gold("fct_shipments"), m.gold("dim_customers"))


def cost_vs_punctuality(spark: SparkSession, raw_dir: str, status: str = "On Time", root: str | None = None) -> DataFrame:
    """Mean shipping cost beside the share of shipments with status ``status``, per company."""
    return reports.cost_vs_punctuality(_model(spark, raw_dir, root).gold("fct_shipments"), status)


# Audits ------------------------------------------------------------------

def primary_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL or repeated declared keys (the first column) of each raw table."""
    return audits.primary_key_audit({
        name: (read_raw(spark, raw_dir, name), table.key) for name, table in RAW_TABLES.items()
    })


def repeat_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How the declared key of each raw table repeats: exact copies, unchanged reloads, changed re-sends."""
    return audits.repeat_audit({
        name: (read_raw(spark, raw_dir, name), table.key) for name, table in RAW_TABLES.items()
    })


# The twelve declared foreign keys of the gold model.
GOLD_RELATIONS = [
    (child, column, parent)
    for child, table in GOLD_TABLES.items()
    for column, parent in table.references.items()
]


def foreign_key_audit(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Gold child key values with no parent row."""
    m = _model(spark, raw_dir, root)
    names = {t for rel in GOLD_RELATIONS for t in (rel[0], rel[2])}
    return audits.foreign_key_audit({n: m.gold(n) for n in names}, GOLD_RELATIONS)


def width_audit(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Silver text values longer than their declared width."""
    m = _model(spark, raw_dir, root)
    return audits.width_audit({
        name: (m.silver(name), table.widths) for name, table in SILVER_TABLES.items()
    })


# Zones -------------------------------------------------------------------

def zone_setup(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Create the raw, silver and gold zones with their 31 empty tables.

    Returns one row per declared column as read back from the created
    table: its zone, table, position, name, type, whether it is the key,
    the parent table it references, and its declared text width. Raw
    columns also carry ``source_type``, the type of that column in the raw
    table found in ``raw_dir`` (NULL when the export lacks it), so a setup
    run also checks that the exports match the declarations.
    """
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from retailforge.sources.ingest import create_zone_tables
    from retailforge.sources.schemas import ZONES

    lake = _lake(spark, root)
    rows = []
    for zone, name, location in create_zone_tables(spark, lake):
        table = ZONES[zone][name]
        source = {}
        if zone == "raw":
            source = {f.name: f.dataType.simpleString() for f in read_raw(spark, raw_dir, name).schema.fields}
        for position, f in enumerate(spark.read.parquet(location).schema.fields, start=1):
            rows.append((zone, name, position, f.name, f.dataType.simpleString(), f.name == table.key,
                         table.references.get(f.name), table.widths.get(f.name), source.get(f.name)))
    schema = StructType([
        StructField("zone", StringType()), StructField("table_name", StringType()),
        StructField("position", IntegerType()), StructField("column_name", StringType()),
        StructField("data_type", StringType()), StructField("is_key", StringType()),
        StructField("references", StringType()), StructField("declared_width", IntegerType()),
        StructField("source_type", StringType()),
    ])
    return spark.createDataFrame([(*r[:5], str(r[5]).lower(), *r[6:]) for r in rows], schema)
