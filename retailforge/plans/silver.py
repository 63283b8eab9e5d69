"""Silver jobs: type and repair each raw table.

Each function takes the raw DataFrame and returns the silver one as a single
projection (plus a keyed deduplication for employees, inventory and
promotions), in the declared column order of :mod:`retailforge.sources.schemas`.
No job filters rows; only the keyed deduplications remove any. They run on
the cleaned rows, so among rows of one key loaded at the same time the tie
is broken on the cleaned columns, in declared order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge import functions as R
from retailforge.operators.frames import INVENTORY_REALIGNMENT, add_row_if_absent, keep_latest_per_key, realign_columns
from retailforge.sources.schemas import SILVER_TABLES, conform

# Languages written on every product, whatever the raw list says.
PRODUCT_LANGUAGES = ("English", "Chinese", "Hindi", "Spanish", "Arabic")

# Promotion that unpromoted sales point at: its key, name, type, terms,
# discount, validity and load time.
DEFAULT_PROMOTION = {
    "promotion_id": "PROMO401",
    "promotion_name": "Sin descuento",
    "discount_type": "Fijo",
    "terms_and_conditions": "Esta promoción no tiene ningún descuento.",
    "discount_value": 0.0,
    "start_date": dt.date(2023, 1, 1),
    "end_date": dt.date(2023, 12, 31),
    "load_timestamp": dt.datetime(2024, 1, 4, 19, 31, 46, 480000),
}


def _silver(df: DataFrame, name: str) -> DataFrame:
    return conform(df, SILVER_TABLES[name])


def clean_customers(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Dates, postal code, phone, loyalty points, and age by calendar year."""
    birth = R.parse_date("birth_date")
    return _silver(raw.select(
        "customer_id", "customer_name", "email",
        R.phone_customer("phone").alias("phone"),
        "country", "city", "address",
        R.pad_postal_code("postal_code").alias("postal_code"),
        birth.alias("birth_date"),
        R.age_years(birth, as_of).alias("age"),
        "gender",
        R.parse_date("registration_date").alias("registration_date"),
        "purchase_history",
        R.parse_int("loyalty_points").alias("loyalty_points"),
        "load_timestamp",
    ), "trf_customers")


def type_employees(raw: DataFrame) -> DataFrame:
    """Email, phone, pay, dates and SSN repaired, for every raw row."""
    return _silver(raw.select(
        "employee_id", "store_id", "employee_name", "role",
        R.impute_email("email", "employee_name", "store_id").alias("email"),
        R.phone_employee("phone").alias("phone"),
        R.parse_int("salary").alias("salary"),
        R.parse_int("weekly_hours").alias("weekly_hours"),
        "nationality", "region", "city", "employee_address", "postal_code",
        R.format_ssn("social_security_number").alias("social_security_number"),
        R.parse_datetime_as_date("birth_date").alias("birth_date"),
        R.parse_datetime_as_date("hire_date").alias("hire_date"),
        "load_timestamp",
    ), "trf_employees")


def clean_employees(raw: DataFrame) -> DataFrame:
    """Repaired rows, the latest per employee."""
    return keep_latest_per_key(type_employees(raw), "employee_id")


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Rotated columns put back, stock clamped at zero, latest row per record."""
    aligned = realign_columns(raw, INVENTORY_REALIGNMENT)
    return keep_latest_per_key(_silver(aligned.select(
        "inventory_id", "store_id", "product_id",
        R.clamp_stock("available_stock").alias("available_stock"),
        "load_timestamp",
    ), "trf_inventory"), "inventory_id")


def clean_payment_methods(raw: DataFrame) -> DataFrame:
    """Fee as a fraction and availability as a flag."""
    return _silver(raw.select(
        "payment_method_id", "method_name", "description",
        R.percent_to_fraction("processing_fee").alias("processing_fee"),
        "processing_time",
        R.token_to_boolean("available").alias("available"),
        "load_timestamp",
    ), "trf_payment_methods")


def clean_products(raw: DataFrame, languages=PRODUCT_LANGUAGES) -> DataFrame:
    """Price made positive, rating and release date typed, fixed language list."""
    return _silver(raw.select(
        "product_id", "provider_id", "product_name", "genre", "platform", "manufacturer",
        F.array(*[F.lit(x) for x in languages]).alias("languages"),
        "recommended_age",
        R.repair_sign(R.parse_float("price")).alias("price"),
        R.parse_float("rating").alias("rating"),
        "weight", "dimensions",
        R.parse_date("release_date").alias("release_date"),
        "load_timestamp",
    ), "trf_products")


def default_promotion(spark: SparkSession) -> DataFrame:
    # As text first, so that no time zone moves the load time.
    return spark.range(1).select(*(F.lit(str(DEFAULT_PROMOTION[f.name])).cast(f.dataType).alias(f.name)
                                   for f in SILVER_TABLES["trf_promotions"].schema.fields))


def seed_default_promotion(promotions: DataFrame) -> DataFrame:
    """Add the no-discount promotion unless its key is already there."""
    return add_row_if_absent(promotions, default_promotion(promotions.sparkSession), "promotion_id")


def clean_promotions(raw: DataFrame, seed: bool = True) -> DataFrame:
    """Dates and discount typed, latest row per promotion, default promotion added."""
    typed = _silver(raw.select(
        "promotion_id", "promotion_name", "discount_type", "terms_and_conditions",
        R.discount_magnitude("discount_value").alias("discount_value"),
        R.parse_datetime_as_date("start_date").alias("start_date"),
        R.parse_datetime_as_date("end_date").alias("end_date"),
        "load_timestamp",
    ), "trf_promotions")
    typed = keep_latest_per_key(typed, "promotion_id")
    return seed_default_promotion(typed) if seed else typed


def clean_providers(raw: DataFrame) -> DataFrame:
    """Phone runs rewritten, start date typed, payment terms in days."""
    return _silver(raw.select(
        "provider_id", "provider_name", "contact_name", "email_contact",
        R.phone_provider("phone").alias("phone"),
        "provider_address", "postal_code", "city", "country_of_origin", "product_type",
        R.credit_days("payment_terms").alias("payment_terms"),
        "website",
        R.parse_date("start_date").alias("start_date"),
        "load_timestamp",
    ), "trf_providers")


def clean_sales(raw: DataFrame, default_promotion_id: str = DEFAULT_PROMOTION["promotion_id"]) -> DataFrame:
    """Sale time, money amounts and quantity typed; unpromoted sales get the default promotion.

    Every raw row is kept: copies, re-sent and corrected rows alike. The
    total is not recomputed and the quantity keeps its sign.
    """
    return _silver(raw.select(
        "sale_id", "customer_id", "employee_id", "store_id", "product_id", "payment_method_id",
        F.coalesce(F.col("promotion_id"), F.lit(default_promotion_id)).alias("promotion_id"),
        "comments",
        R.parse_int("quantity").alias("quantity"),
        R.repair_sign(R.parse_decimal_comma("unit_price")).alias("unit_price"),
        R.repair_sign(R.parse_decimal_comma("total_price")).alias("total_price"),
        R.parse_datetime("sale_date").alias("sale_date"),
        "load_timestamp",
    ), "trf_sales")


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Shipping and estimated delivery times and the shipping cost typed."""
    return _silver(raw.select(
        "shipping_id", "sale_id", "customer_id", "shipping_address", "shipping_company",
        "delivery_status", "tracking_number",
        R.repair_sign(R.parse_decimal_comma("shipping_cost")).alias("shipping_cost"),
        R.parse_datetime("shipping_date").alias("shipping_date"),
        R.parse_datetime("estimated_delivery_date").alias("estimated_delivery_date"),
        "load_timestamp",
    ), "trf_shipments")


def clean_stores(raw: DataFrame) -> DataFrame:
    """Opening date, contact email without spaces and staff count typed."""
    return _silver(raw.select(
        "store_id", "store_name", "region", "address", "postal_code", "city", "phone", "schedule",
        R.strip_spaces("email_contact").alias("email_contact"),
        R.parse_date("opening_date").alias("opening_date"),
        R.parse_int("number_employees").alias("number_employees"),
        "load_timestamp",
    ), "trf_stores")


# Silver table -> (raw table it reads, cleaning job). Customers take ``as_of``.
SILVER_JOBS = {
    "trf_customers": ("raw_customers", clean_customers),
    "trf_employees": ("raw_employees", clean_employees),
    "trf_inventory": ("raw_inventory", clean_inventory),
    "trf_payment_methods": ("raw_payment_methods", clean_payment_methods),
    "trf_products": ("raw_products", clean_products),
    "trf_promotions": ("raw_promotions", clean_promotions),
    "trf_providers": ("raw_providers", clean_providers),
    "trf_sales": ("raw_sales", clean_sales),
    "trf_shipments": ("raw_shipments", clean_shipments),
    "trf_stores": ("raw_stores", clean_stores),
}
