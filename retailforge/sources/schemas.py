"""Declared tables of the three zones: columns, types, keys and text widths.

The raw zone keeps every exported column as text plus the load stamp. Silver
holds typed and repaired rows, gold the dimensional model. Keys and foreign
keys are declarations only: Parquet tables cannot enforce them, so
:mod:`retailforge.operators.audits` checks them with queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

RAW, SILVER, GOLD = "raw", "silver", "gold"


@dataclass(frozen=True)
class TableDef:
    zone: str
    name: str
    ddl: str
    key: str | None = None
    # Declared widths of string columns; a column absent here has no limit.
    widths: dict[str, int] = field(default_factory=dict)
    # Foreign keys: column -> parent table (the parent column has the same name).
    references: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return to_struct(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Column types used by the declarations, by their SQL names.
_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DECIMAL(10,2)": DecimalType(10, 2),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def _columns(ddl: str) -> list[tuple[str, str]]:
    """``name TYPE`` pairs of a declaration; types never contain ``", "``."""
    return [tuple(item.strip().split(" ", 1)) for item in ddl.split(", ")]


def to_struct(ddl: str) -> StructType:
    """The Spark schema of a declaration such as ``"id STRING, n INT"``."""
    return StructType([StructField(n, _TYPES[t.strip().upper()]) for n, t in _columns(ddl)])


def _text(*names: str) -> str:
    return ", ".join(f"{n} STRING" for n in names)


def _widths(ddl: str, default: int, special: dict[str, int | None]) -> dict[str, int]:
    out = {}
    for f in to_struct(ddl).fields:
        if f.dataType.simpleString() != "string":
            continue
        w = special.get(f.name, default)
        if w is not None:
            out[f.name] = w
    return out


_RAW_COLUMNS = {
    "raw_customers": ["customer_id", "customer_name", "email", "phone", "country", "city", "address",
                      "postal_code", "birth_date", "gender", "registration_date", "purchase_history",
                      "loyalty_points"],
    "raw_stores": ["store_id", "store_name", "region", "address", "postal_code", "city", "phone",
                   "schedule", "email_contact", "opening_date", "number_employees"],
    "raw_employees": ["employee_id", "employee_name", "role", "store_id", "email", "phone", "hire_date",
                      "salary", "weekly_hours", "birth_date", "employee_address", "social_security_number",
                      "nationality", "region", "postal_code", "city"],
    "raw_payment_methods": ["payment_method_id", "method_name", "description", "processing_fee",
                            "processing_time", "available"],
    "raw_providers": ["provider_id", "provider_name", "contact_name", "phone", "email_contact", "website",
                      "product_type", "country_of_origin", "start_date", "payment_terms", "city",
                      "provider_address", "postal_code"],
    "raw_products": ["product_id", "product_name", "price", "genre", "platform", "recommended_age",
                     "manufacturer", "release_date", "language", "provider_id", "rating", "weight",
                     "dimensions"],
    "raw_promotions": ["promotion_id", "promotion_name", "start_date", "end_date", "discount_type",
                       "discount_value", "terms_and_conditions"],
    # Exported in rotated order: the first column holds the product key.
    "raw_inventory": ["inventario_id", "product_id", "store_id", "available_stock"],
    "raw_sales": ["sale_id", "customer_id", "employee_id", "store_id", "sale_date", "product_id", "quantity",
                  "payment_method_id", "promotion_id", "comments", "unit_price", "total_price"],
    "raw_shipments": ["shipping_id", "sale_id", "customer_id", "shipping_address", "shipping_company",
                      "shipping_cost", "shipping_date", "estimated_delivery_date", "delivery_status",
                      "tracking_number"],
}

RAW_TABLES: dict[str, TableDef] = {
    name: TableDef(RAW, name, _text(*cols) + ", load_timestamp TIMESTAMP_NTZ", key=cols[0])
    for name, cols in _RAW_COLUMNS.items()
}


def raw_csv_schema(name: str) -> StructType:
    """All-text schema of a raw export, in header order, without the load stamp."""
    return to_struct(_text(*_RAW_COLUMNS[name]))


_SILVER_DDL = {
    "trf_customers": (
        _text("customer_id", "customer_name", "email", "phone", "country", "city", "address", "postal_code")
        + ", birth_date DATE, age INT, gender STRING, registration_date DATE, purchase_history STRING,"
        " loyalty_points INT, load_timestamp TIMESTAMP_NTZ",
        None, {}),
    "trf_stores": (
        _text("store_id", "store_name", "region", "address", "postal_code", "city", "phone", "schedule",
              "email_contact")
        + ", opening_date DATE, number_employees INT, load_timestamp TIMESTAMP_NTZ",
        None, {}),
    "trf_employees": (
        _text("employee_id", "store_id", "employee_name", "role", "email", "phone")
        + ", salary INT, weekly_hours INT, "
        + _text("nationality", "region", "city", "employee_address", "postal_code", "social_security_number")
        + ", birth_date DATE, hire_date DATE, load_timestamp TIMESTAMP_NTZ",
        "employee_id", {"store_id": "trf_stores"}),
    "trf_payment_methods": (
        _text("payment_method_id", "method_name", "description")
        + ", processing_fee DOUBLE, processing_time STRING, available BOOLEAN, load_timestamp TIMESTAMP_NTZ",
        None, {}),
    "trf_providers": (
        _text("provider_id", "provider_name", "contact_name", "email_contact", "phone", "provider_address",
              "postal_code", "city", "country_of_origin", "product_type")
        + ", payment_terms INT, website STRING, start_date DATE, load_timestamp TIMESTAMP_NTZ",
        None, {}),
    "trf_products": (
        _text("product_id", "provider_id", "product_name", "genre", "platform", "manufacturer")
        + ", languages ARRAY<STRING>, recommended_age STRING, price DOUBLE, rating DOUBLE, weight STRING,"
        " dimensions STRING, release_date DATE, load_timestamp TIMESTAMP_NTZ",
        None, {"provider_id": "trf_providers"}),
    "trf_promotions": (
        _text("promotion_id", "promotion_name", "discount_type", "terms_and_conditions")
        + ", discount_value DOUBLE, start_date DATE, end_date DATE, load_timestamp TIMESTAMP_NTZ",
        "promotion_id", {}),
    "trf_inventory": (
        _text("inventory_id", "store_id", "product_id") + ", available_stock INT, load_timestamp TIMESTAMP_NTZ",
        "inventory_id", {"store_id": "trf_stores", "product_id": "trf_products"}),
    "trf_sales": (
        _text("sale_id", "customer_id", "employee_id", "store_id", "product_id", "payment_method_id",
              "promotion_id", "comments")
        + ", quantity INT, unit_price DECIMAL(10,2), total_price DECIMAL(10,2), sale_date TIMESTAMP_NTZ,"
        " load_timestamp TIMESTAMP_NTZ",
        None, {"customer_id": "trf_customers", "employee_id": "trf_employees", "store_id": "trf_stores",
               "product_id": "trf_products", "payment_method_id": "trf_payment_methods",
               "promotion_id": "trf_promotions"}),
    "trf_shipments": (
        _text("shipping_id", "sale_id", "customer_id", "shipping_address", "shipping_company",
              "delivery_status", "tracking_number")
        + ", shipping_cost DECIMAL(10,2), shipping_date TIMESTAMP_NTZ, estimated_delivery_date TIMESTAMP_NTZ,"
        " load_timestamp TIMESTAMP_NTZ",
        None, {"sale_id": "trf_sales", "customer_id": "trf_customers"}),
}

# Silver text widths: 5 for postal codes of customers and stores, 50 for gender,
# 11 for the social security number, no limit for the long free-text columns,
# 100 for every other text column.
_UNLIMITED = {"schedule": None, "description": None, "terms_and_conditions": None, "comments": None}


def _silver_widths(name: str, ddl: str) -> dict[str, int]:
    special: dict[str, int | None] = dict(_UNLIMITED, gender=50, social_security_number=11)
    if name in ("trf_customers", "trf_stores"):
        special["postal_code"] = 5
    return _widths(ddl, 100, special)


SILVER_TABLES: dict[str, TableDef] = {
    name: TableDef(SILVER, name, ddl, key=key, widths=_silver_widths(name, ddl), references=refs)
    for name, (ddl, key, refs) in _SILVER_DDL.items()
}

_GOLD_DDL = {
    "dim_customers": (
        _text("customer_id", "customer_name", "email", "phone", "country", "region", "city", "address",
              "postal_code")
        + ", birth_date DATE, age INT, age_group STRING, gender STRING, registration_date DATE,"
        " purchase_history STRING, loyalty_points INT, load_timestamp TIMESTAMP_NTZ",
        "customer_id", {}),
    "dim_stores": (
        _text("store_id", "store_name", "phone", "email_contact")
        + ", number_employees INT, "
        + _text("country", "region", "city", "address", "postal_code")
        + ", opening_date DATE, schedule STRING, load_timestamp TIMESTAMP_NTZ",
        "store_id", {}),
    "dim_employees": (
        _text("employee_id", "store_id", "employee_name", "role", "email", "phone")
        + ", salary DECIMAL(10,2), weekly_hours INT, "
        + _text("nationality", "country", "city", "employee_address", "postal_code")
        + ", birth_date DATE, hire_date DATE, load_timestamp TIMESTAMP_NTZ",
        "employee_id", {"store_id": "dim_stores"}),
    "dim_payment_methods": (SILVER_TABLES["trf_payment_methods"].ddl, "payment_method_id", {}),
    "dim_providers": (
        _text("provider_id", "provider_name", "contact_name", "phone", "email_contact", "product_type",
              "website", "country_of_origin", "city", "provider_address", "postal_code")
        + ", payment_terms INT, start_date DATE, load_timestamp TIMESTAMP_NTZ",
        "provider_id", {}),
    "dim_products": (SILVER_TABLES["trf_products"].ddl, "product_id", {"provider_id": "dim_providers"}),
    "dim_promotions": (SILVER_TABLES["trf_promotions"].ddl, "promotion_id", {}),
    "dim_time": (
        "time_id BIGINT, date DATE, year INT, quarter INT, semester INT, month INT, month_name STRING,"
        " week_of_year INT, week_of_month INT, day INT, day_name STRING, day_of_week INT, day_of_year INT,"
        " is_weekend BOOLEAN, is_leap_year BOOLEAN",
        "time_id", {}),
    "fct_inventory": (
        _text("inventory_id", "store_id", "product_id")
        + ", available_stock INT, low_stock_alert BOOLEAN, load_timestamp TIMESTAMP_NTZ",
        "inventory_id", {"store_id": "dim_stores", "product_id": "dim_products"}),
    "fct_sales": (
        SILVER_TABLES["trf_sales"].ddl, "sale_id",
        {"store_id": "dim_stores", "product_id": "dim_products", "customer_id": "dim_customers",
         "employee_id": "dim_employees", "payment_method_id": "dim_payment_methods",
         "promotion_id": "dim_promotions"}),
    "fct_shipments": (
        SILVER_TABLES["trf_shipments"].ddl, "shipping_id",
        {"customer_id": "dim_customers", "sale_id": "fct_sales"}),
}

GOLD_TABLES: dict[str, TableDef] = {
    name: TableDef(GOLD, name, ddl, key=key, references=refs)
    for name, (ddl, key, refs) in _GOLD_DDL.items()
}

ZONES: dict[str, dict[str, TableDef]] = {RAW: RAW_TABLES, SILVER: SILVER_TABLES, GOLD: GOLD_TABLES}


def conform(df, table: TableDef):
    """Select a frame's columns in the table's declared order and types.

    Columns already of the declared type are passed as they are; others are
    converted with ``try_cast``, so a bad value becomes NULL instead of
    failing the write.
    """
    from pyspark.sql import functions as F

    current = dict(df.dtypes)
    cols = []
    for f in table.schema.fields:
        c = F.col(f.name)
        if current[f.name] != f.dataType.simpleString():
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
