"""The jobs and reports restated as plain SQL for DuckDB.

Each statement reads the raw tables as views named after them (``raw_sales``
and so on) and computes what the Spark function of the same name computes.
The tests run both and compare, so the Spark plans are checked against an
independent engine. Statements are assembled from small expression builders
that restate each column rule in DuckDB's dialect: ``regexp_replace`` needs
the ``'g'`` flag to replace every match, and ``||`` propagates NULL.
"""

from __future__ import annotations

NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
DATE_SHAPE = r"'^[0-9]{2}/[0-9]{2}/[0-9]{4}$'"
DATETIME_SHAPE = r"'^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$'"
REPORTING_DATE = "DATE '2024-06-30'"


# Column rules --------------------------------------------------------------

def parse_float(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {NUMBER}) THEN TRY_CAST({x} AS DOUBLE) END)"


def parse_int(x: str) -> str:
    whole = f"regexp_extract({x}, '^([+-]?[0-9]*)', 1)"
    return (f"(CASE WHEN regexp_matches({x}, {NUMBER}) THEN TRY_CAST("
            f"CASE WHEN regexp_matches({whole}, '[0-9]') THEN {whole} ELSE '0' END AS INTEGER) END)")


def parse_decimal_comma(x: str) -> str:
    t = f"replace({x}, ',', '.')"
    return f"(CASE WHEN regexp_matches({t}, {NUMBER}) THEN TRY_CAST({t} AS DECIMAL(10,2)) END)"


def clamp_stock(x: str) -> str:
    n = parse_int(x)
    return f"(CASE WHEN {n} < 0 THEN 0 ELSE {n} END)"


def percent_to_fraction(x: str) -> str:
    return f"({parse_float(f'replace({x}, {chr(39)}%{chr(39)}, {chr(39)}{chr(39)})')} / 100.0)"


def discount_magnitude(x: str) -> str:
    return f"abs({parse_float(f'replace({x}, {chr(39)}%{chr(39)}, {chr(39)}{chr(39)})')})"


def credit_days(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN {d} <> '' THEN TRY_CAST({d} AS INTEGER) END)"


def phone_customer(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    nine = (f"(CASE WHEN length({d}) < 9 THEN lpad({d}, 9, '0') "
            f"WHEN length({d}) > 9 AND starts_with({d}, '34') THEN substr({d}, 3) ELSE {d} END)")
    return f"('+34 ' || substr({nine}, 1, 3) || ' ' || substr({nine}, 4, 3) || ' ' || substr({nine}, 7, 3))"


def phone_employee(x: str) -> str:
    k = f"regexp_replace(CASE WHEN starts_with({x}, '+34') THEN {x} ELSE '+34' || {x} END, '[^+0-9]', '', 'g')"
    printed = (f"substr({k}, 1, 3) || ' ' || substr({k}, 4, 3) || ' ' || substr({k}, 7, 3) || ' ' "
               f"|| substr({k}, 10, 3)")
    return f"(CASE WHEN {x} IS NULL THEN '+34 000 000 000' ELSE {printed} END)"


def phone_provider(x: str) -> str:
    return (f"regexp_replace(regexp_replace({x}, '[^0-9]', '', 'g'), "
            r"'[0-9]{2}([0-9]{3})([0-9]{3})([0-9]{3})', '+34 \1 \2 \3', 'g')")


def impute_email(email: str, name: str, store: str) -> str:
    number = (f"(CASE WHEN regexp_matches({store}, '^[+-]?[0-9]+$') "
              f"THEN format('{{:03d}}', TRY_CAST({store} AS INTEGER)) END)")
    built = (f"regexp_replace(lower({name}), '[ \\t\\n\\x0B\\f\\r]+', '.', 'g') || '@gamezone' "
             f"|| coalesce({number}, 'null') || '.com'")
    return f"coalesce({email}, {built})"


def format_ssn(x: str) -> str:
    p = f"lpad(regexp_replace({x}, '[^0-9]', '', 'g'), 9, '0')"
    return (f"(CASE WHEN {x} IS NULL THEN '000-00-0000' ELSE "
            f"substr({p}, 1, 3) || '-' || substr({p}, 4, 2) || '-' || substr({p}, 6, 4) END)")


def token_to_boolean(x: str) -> str:
    return f"coalesce({x} = 'Sí', false)"


def parse_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {DATE_SHAPE}) THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"


def parse_datetime(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {DATETIME_SHAPE}) THEN try_strptime({x}, '%d/%m/%Y %H:%M') END)"


def age_years(birth: str) -> str:
    return f"CAST(year({REPORTING_DATE}) - year({birth}) AS INTEGER)"


def age_band(age: str) -> str:
    return f"(CASE WHEN {age} < 30 THEN 'Young' WHEN {age} < 60 THEN 'Adult' ELSE 'Senior' END)"


def days_between(start: str, end: str) -> str:
    return f"CAST(date_diff('day', CAST({start} AS DATE), CAST({end} AS DATE)) AS INTEGER)"


def latest_per_key(source: str, key: str, others: list[str]) -> str:
    order = ", ".join(["load_timestamp DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in others])
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


# Silver ----------------------------------------------------------------------

TRF_CUSTOMERS = f"""
SELECT customer_id, customer_name, email, {phone_customer('phone')} AS phone, country, city, address,
       lpad(postal_code, 5, '0') AS postal_code, {parse_date('birth_date')} AS birth_date,
       {age_years(parse_date('birth_date'))} AS age, gender,
       {parse_date('registration_date')} AS registration_date, purchase_history,
       {parse_int('loyalty_points')} AS loyalty_points, load_timestamp
FROM raw_customers"""

_EMPLOYEE_COLUMNS = ["store_id", "employee_name", "role", "email", "phone", "salary", "weekly_hours", "nationality",
                     "region", "city", "employee_address", "postal_code", "social_security_number", "birth_date",
                     "hire_date"]
_TYPED_EMPLOYEES = f"""
SELECT employee_id, store_id, employee_name, role, {impute_email('email', 'employee_name', 'store_id')} AS email,
       {phone_employee('phone')} AS phone, {parse_int('salary')} AS salary,
       {parse_int('weekly_hours')} AS weekly_hours, nationality, region, city, employee_address, postal_code,
       {format_ssn('social_security_number')} AS social_security_number,
       CAST({parse_datetime('birth_date')} AS DATE) AS birth_date,
       CAST({parse_datetime('hire_date')} AS DATE) AS hire_date, load_timestamp
FROM raw_employees"""
TRF_EMPLOYEES = latest_per_key(f"({_TYPED_EMPLOYEES})", "employee_id", _EMPLOYEE_COLUMNS)

_TYPED_INVENTORY = f"""
SELECT available_stock AS inventory_id, product_id AS store_id, inventario_id AS product_id,
       {clamp_stock('store_id')} AS available_stock, load_timestamp
FROM raw_inventory"""
TRF_INVENTORY = latest_per_key(f"({_TYPED_INVENTORY})", "inventory_id", ["store_id", "product_id", "available_stock"])

TRF_PAYMENT_METHODS = f"""
SELECT payment_method_id, method_name, description, {percent_to_fraction('processing_fee')} AS processing_fee,
       processing_time, {token_to_boolean('available')} AS available, load_timestamp
FROM raw_payment_methods"""

TRF_PRODUCTS = f"""
SELECT product_id, provider_id, product_name, genre, platform, manufacturer,
       ['English', 'Chinese', 'Hindi', 'Spanish', 'Arabic'] AS languages, recommended_age,
       abs({parse_float('price')}) AS price, {parse_float('rating')} AS rating, weight, dimensions,
       {parse_date('release_date')} AS release_date, load_timestamp
FROM raw_products"""

_TYPED_PROMOTIONS = f"""
SELECT promotion_id, promotion_name, discount_type, terms_and_conditions,
       {discount_magnitude('discount_value')} AS discount_value,
       CAST({parse_datetime('start_date')} AS DATE) AS start_date,
       CAST({parse_datetime('end_date')} AS DATE) AS end_date, load_timestamp
FROM raw_promotions"""
_LATEST_PROMOTIONS = latest_per_key(
    f"({_TYPED_PROMOTIONS})", "promotion_id",
    ["promotion_name", "discount_type", "terms_and_conditions", "discount_value", "start_date", "end_date"])
TRF_PROMOTIONS = f"""
SELECT * FROM ({_LATEST_PROMOTIONS})
UNION ALL
SELECT 'PROMO401', 'Sin descuento', 'Fijo', 'Esta promoción no tiene ningún descuento.', 0.0::DOUBLE,
       DATE '2023-01-01', DATE '2023-12-31', TIMESTAMP '2024-01-04 19:31:46.480'
WHERE NOT EXISTS (SELECT 1 FROM raw_promotions WHERE promotion_id = 'PROMO401')"""

TRF_PROVIDERS = f"""
SELECT provider_id, provider_name, contact_name, email_contact, {phone_provider('phone')} AS phone,
       provider_address, postal_code, city, country_of_origin, product_type,
       {credit_days('payment_terms')} AS payment_terms, website, {parse_date('start_date')} AS start_date,
       load_timestamp
FROM raw_providers"""

TRF_SALES = f"""
SELECT sale_id, customer_id, employee_id, store_id, product_id, payment_method_id,
       coalesce(promotion_id, 'PROMO401') AS promotion_id, comments, {parse_int('quantity')} AS quantity,
       abs({parse_decimal_comma('unit_price')}) AS unit_price, abs({parse_decimal_comma('total_price')}) AS total_price,
       {parse_datetime('sale_date')} AS sale_date, load_timestamp
FROM raw_sales"""

TRF_SHIPMENTS = f"""
SELECT shipping_id, sale_id, customer_id, shipping_address, shipping_company, delivery_status, tracking_number,
       abs({parse_decimal_comma('shipping_cost')}) AS shipping_cost, {parse_datetime('shipping_date')} AS shipping_date,
       {parse_datetime('estimated_delivery_date')} AS estimated_delivery_date, load_timestamp
FROM raw_shipments"""

TRF_STORES = f"""
SELECT store_id, store_name, region, address, postal_code, city, phone, schedule,
       replace(email_contact, ' ', '') AS email_contact, {parse_date('opening_date')} AS opening_date,
       {parse_int('number_employees')} AS number_employees, load_timestamp
FROM raw_stores"""

SILVER = {
    "trf_customers": TRF_CUSTOMERS, "trf_employees": TRF_EMPLOYEES, "trf_inventory": TRF_INVENTORY,
    "trf_payment_methods": TRF_PAYMENT_METHODS, "trf_products": TRF_PRODUCTS, "trf_promotions": TRF_PROMOTIONS,
    "trf_providers": TRF_PROVIDERS, "trf_sales": TRF_SALES, "trf_shipments": TRF_SHIPMENTS,
    "trf_stores": TRF_STORES,
}

# Gold --------------------------------------------------------------------------

GOLD = {
    "dim_customers": """
SELECT customer_id, customer_name, email, phone, country, city AS region, city, address, postal_code, birth_date, age,
       CASE WHEN age < 30 THEN 'Young' WHEN age < 60 THEN 'Adult' ELSE 'Senior' END AS age_group, gender,
       registration_date, purchase_history, loyalty_points, load_timestamp
FROM trf_customers""",
    "dim_employees": """
SELECT employee_id, store_id, employee_name, role, email, phone, CAST(salary AS DECIMAL(10,2)) AS salary,
       weekly_hours, nationality, 'España' AS country, city, employee_address, postal_code, birth_date, hire_date,
       load_timestamp
FROM trf_employees""",
    "dim_payment_methods": "SELECT * FROM trf_payment_methods",
    "dim_products": "SELECT * FROM trf_products",
    "dim_promotions": "SELECT * FROM trf_promotions",
    "dim_providers": """
SELECT provider_id, provider_name, contact_name, phone, email_contact, product_type, website, country_of_origin,
       city, provider_address, postal_code, payment_terms, start_date, load_timestamp
FROM trf_providers""",
    "dim_stores": """
SELECT store_id, store_name, phone, email_contact, number_employees, 'España' AS country, region, city, address,
       postal_code, opening_date, schedule, load_timestamp
FROM trf_stores""",
    "fct_inventory": """
SELECT inventory_id, store_id, product_id, available_stock, available_stock < 10 AS low_stock_alert, load_timestamp
FROM trf_inventory""",
    "fct_sales": "SELECT * FROM trf_sales",
    "fct_shipments": "SELECT * FROM trf_shipments",
}

# Gold table -> silver table it reads.
_GOLD_SOURCE = {
    "dim_customers": "trf_customers", "dim_employees": "trf_employees",
    "dim_payment_methods": "trf_payment_methods", "dim_products": "trf_products",
    "dim_promotions": "trf_promotions", "dim_providers": "trf_providers", "dim_stores": "trf_stores",
    "fct_inventory": "trf_inventory", "fct_sales": "trf_sales", "fct_shipments": "trf_shipments",
}


def with_model(select: str, *tables: str) -> str:
    """Prefix ``select`` with the silver and gold tables it names, as CTEs."""
    needed: list[str] = []
    for t in tables:
        if t in GOLD:
            needed += [_GOLD_SOURCE[t], t]
        else:
            needed.append(t)
    seen: list[str] = []
    for t in needed:
        if t not in seen:
            seen.append(t)
    ctes = ",\n".join(f"{t} AS ({SILVER.get(t) or GOLD[t]})" for t in seen)
    return f"WITH {ctes}\n{select}"


# Reports -------------------------------------------------------------------------

LOW_STOCK_ITEMS = with_model("""
SELECT s.store_name, p.product_name, i.available_stock
FROM fct_inventory i JOIN dim_stores s ON i.store_id = s.store_id JOIN dim_products p ON i.product_id = p.product_id
WHERE i.low_stock_alert""", "fct_inventory", "dim_stores", "dim_products")

STOCK_BY_PRODUCT = with_model("""
SELECT p.product_name, CAST(sum(i.available_stock) AS BIGINT) AS total_stock
FROM fct_inventory i JOIN dim_products p ON i.product_id = p.product_id
GROUP BY p.product_name""", "fct_inventory", "dim_products")

LOW_STOCK_BY_STORE = with_model("""
SELECT s.store_name, count(*) AS num_products_low_stock
FROM fct_inventory i JOIN dim_stores s ON i.store_id = s.store_id
WHERE i.low_stock_alert
GROUP BY s.store_name
ORDER BY num_products_low_stock DESC, s.store_name ASC NULLS LAST""", "fct_inventory", "dim_stores")

PRODUCT_STOCK_BY_STORE = with_model("""
SELECT s.store_name, p.product_name, i.available_stock
FROM fct_inventory i JOIN dim_stores s ON i.store_id = s.store_id JOIN dim_products p ON i.product_id = p.product_id
WHERE p.product_name = 'Leyendas de Vellmar: Edición Aniversario'""", "fct_inventory", "dim_stores", "dim_products")

LOW_STOCK_BY_GENRE = with_model("""
SELECT p.genre, count(*) AS frecuency_of_low_stock_alerts
FROM fct_inventory i JOIN dim_products p ON i.product_id = p.product_id
WHERE i.low_stock_alert
GROUP BY p.genre
ORDER BY frecuency_of_low_stock_alerts DESC, p.genre ASC NULLS LAST""", "fct_inventory", "dim_products")

SALES_BY_STORE = with_model("""
SELECT s.store_name, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_sales
FROM fct_sales f JOIN dim_stores s ON f.store_id = s.store_id
GROUP BY s.store_name""", "fct_sales", "dim_stores")

PRODUCT_SALES_BY_REGION = with_model("""
SELECT s.region, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS quantity_sold
FROM fct_sales f JOIN dim_stores s ON f.store_id = s.store_id JOIN dim_products p ON f.product_id = p.product_id
GROUP BY s.region, p.product_name
ORDER BY s.region ASC NULLS LAST, quantity_sold DESC NULLS LAST, p.product_name ASC NULLS LAST""",
    "fct_sales", "dim_stores", "dim_products")

PAYMENT_METHOD_USAGE = with_model("""
SELECT m.method_name, count(*) AS usage_count
FROM fct_sales f JOIN dim_payment_methods m ON f.payment_method_id = m.payment_method_id
GROUP BY m.method_name
ORDER BY usage_count DESC, m.method_name ASC NULLS LAST""", "fct_sales", "dim_payment_methods")

EMPLOYEE_SALES_BY_STORE = with_model("""
SELECT s.store_name, e.employee_name, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_sales
FROM fct_sales f JOIN dim_stores s ON f.store_id = s.store_id JOIN dim_employees e ON f.employee_id = e.employee_id
GROUP BY s.store_name, e.employee_name
ORDER BY s.store_name ASC NULLS LAST, total_sales DESC NULLS LAST, e.employee_name ASC NULLS LAST""",
    "fct_sales", "dim_stores", "dim_employees")

PROMOTION_SALES_BY_STORE = with_model("""
SELECT s.store_name, p.promotion_name, CAST(sum(f.quantity) AS BIGINT) AS quantity_sold,
       CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_sales
FROM fct_sales f JOIN dim_stores s ON f.store_id = s.store_id JOIN dim_promotions p ON f.promotion_id = p.promotion_id
GROUP BY s.store_name, p.promotion_name
ORDER BY s.store_name ASC NULLS LAST, total_sales DESC NULLS LAST, p.promotion_name ASC NULLS LAST""",
    "fct_sales", "dim_stores", "dim_promotions")

REVENUE_RECONCILIATION = with_model("""
, totals AS (
  SELECT (SELECT CAST(sum(total_price) AS DECIMAL(20,2)) FROM fct_sales) AS fact_total,
         (SELECT CAST(sum(f.total_price) AS DECIMAL(20,2))
            FROM fct_sales f JOIN dim_stores s ON f.store_id = s.store_id) AS by_store,
         (SELECT CAST(sum(f.total_price) AS DECIMAL(20,2))
            FROM fct_sales f JOIN dim_stores s ON f.store_id = s.store_id
            JOIN dim_employees e ON f.employee_id = e.employee_id) AS by_employee,
         (SELECT CAST(sum(f.total_price) AS DECIMAL(20,2))
            FROM fct_sales f JOIN dim_stores s ON f.store_id = s.store_id
            JOIN dim_promotions p ON f.promotion_id = p.promotion_id) AS by_promotion)
SELECT fact_total, by_store, by_employee, by_promotion,
       fact_total IS NOT DISTINCT FROM by_store AND fact_total IS NOT DISTINCT FROM by_employee
       AND fact_total IS NOT DISTINCT FROM by_promotion AS consistent
FROM totals""", "fct_sales", "dim_stores", "dim_employees", "dim_promotions").replace("\n\n, totals", "\n, totals")

DELIVERY_DAYS_BY_CARRIER = with_model(f"""
SELECT shipping_company, avg({days_between('shipping_date', 'estimated_delivery_date')}) AS average_delivery_time
FROM fct_shipments GROUP BY shipping_company""", "fct_shipments")

ON_TIME_RATE_BY_CARRIER = with_model("""
SELECT shipping_company, count(*) AS total_shipments,
       count(*) FILTER (WHERE delivery_status = 'Entregado') AS on_time_deliveries,
       CAST(count(*) FILTER (WHERE delivery_status = 'Entregado') AS DOUBLE) * 100.0 / count(*)
         AS on_time_delivery_percentage
FROM fct_shipments GROUP BY shipping_company""", "fct_shipments")

SHIPMENTS_BY_DESTINATION = with_model("""
SELECT shipping_address AS destination, count(*) AS number_of_shipments
FROM fct_shipments GROUP BY shipping_address
ORDER BY number_of_shipments DESC, destination ASC NULLS LAST""", "fct_shipments")

SHIPPING_COST_BY_REGION = with_model("""
SELECT c.region, CAST(sum(f.shipping_cost) AS DOUBLE) / count(f.shipping_cost) AS average_shipping_cost
FROM fct_shipments f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY c.region""", "fct_shipments", "dim_customers")

COST_VS_PUNCTUALITY = with_model("""
SELECT shipping_company, CAST(sum(shipping_cost) AS DOUBLE) / count(shipping_cost) AS average_shipping_cost,
       CAST(count(*) FILTER (WHERE delivery_status = 'On Time') AS DOUBLE) * 100.0 / count(*)
         AS on_time_delivery_percentage
FROM fct_shipments GROUP BY shipping_company""", "fct_shipments")

MONTHLY_SALES_BY_STORE = with_model("""
SELECT s.store_name, CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
       strftime(f.sale_date, '%B') AS month_name, CAST(sum(f.quantity) AS BIGINT) AS quantity_sold,
       CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_sales
FROM fct_sales f JOIN dim_stores s ON f.store_id = s.store_id
GROUP BY s.store_name, year, month, month_name
ORDER BY s.store_name ASC NULLS LAST, year NULLS LAST, month NULLS LAST""", "fct_sales", "dim_stores")

LATE_SALES_BY_STORE = with_model("""
SELECT s.store_name, count(*) AS total_rows,
       count(*) FILTER (WHERE date_diff('day', CAST(f.sale_date AS DATE), CAST(f.load_timestamp AS DATE)) > 1)
         AS late_rows,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(f.sale_date AS DATE), CAST(f.load_timestamp AS DATE)) > 1)
            AS DOUBLE) * 100.0 / count(*) AS late_percentage
FROM fct_sales f JOIN dim_stores s ON f.store_id = s.store_id
GROUP BY s.store_name
ORDER BY late_rows DESC, s.store_name ASC NULLS LAST""", "fct_sales", "dim_stores")


# Audits -----------------------------------------------------------------------------

_RAW_KEYS = {
    "raw_stores": "store_id", "raw_payment_methods": "payment_method_id", "raw_promotions": "promotion_id",
    "raw_providers": "provider_id", "raw_customers": "customer_id", "raw_employees": "employee_id",
    "raw_products": "product_id", "raw_inventory": "inventario_id", "raw_sales": "sale_id",
    "raw_shipments": "shipping_id",
}
PRIMARY_KEY_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS n_rows FROM {t} GROUP BY {k} "
    f"HAVING {k} IS NULL OR count(*) > 1"
    for t, k in _RAW_KEYS.items()
)

def _repeat_audit() -> str:
    from retailforge.sources.schemas import RAW_TABLES

    parts = []
    for t, table in RAW_TABLES.items():
        content = ", ".join(c for c in table.columns if c != "load_timestamp")
        parts.append(f"""
SELECT '{t}' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT {table.key} FROM {t} GROUP BY {table.key})) AS n_keys,
       count(*) - (SELECT count(*) FROM (SELECT * FROM {t} GROUP BY ALL)) AS exact_copies,
       (SELECT count(*) FROM (SELECT * FROM {t} GROUP BY ALL))
         - (SELECT count(*) FROM (SELECT {content} FROM {t} GROUP BY ALL)) AS reloaded_unchanged,
       (SELECT count(*) FROM (SELECT {content} FROM {t} GROUP BY ALL))
         - (SELECT count(*) FROM (SELECT {table.key} FROM {t} GROUP BY {table.key})) AS changed_resends
FROM {t}""")
    return "\nUNION ALL\n".join(parts)


# Per raw table: rows, keys, and how the repeats split into copies, reloads and re-sends.
REPEAT_AUDIT = _repeat_audit()

_RELATIONS = [
    ("dim_employees", "store_id", "dim_stores"), ("fct_inventory", "store_id", "dim_stores"),
    ("fct_sales", "store_id", "dim_stores"), ("dim_products", "provider_id", "dim_providers"),
    ("fct_inventory", "product_id", "dim_products"), ("fct_sales", "product_id", "dim_products"),
    ("fct_sales", "customer_id", "dim_customers"), ("fct_shipments", "customer_id", "dim_customers"),
    ("fct_sales", "employee_id", "dim_employees"), ("fct_sales", "payment_method_id", "dim_payment_methods"),
    ("fct_sales", "promotion_id", "dim_promotions"), ("fct_shipments", "sale_id", "fct_sales"),
]
FOREIGN_KEY_AUDIT = with_model("\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS key_value, count(*) AS n_rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM {p} WHERE {col} IS NOT NULL) GROUP BY {col}"
    for c, col, p in _RELATIONS
), *sorted({t for rel in _RELATIONS for t in (rel[0], rel[2])}))


def _width_audit() -> str:
    from retailforge.sources.schemas import SILVER_TABLES

    parts = []
    for name, table in SILVER_TABLES.items():
        for col, width in table.widths.items():
            parts.append(
                f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS n_rows FROM {name} "
                f"WHERE length({col}) > {width} HAVING count(*) > 0")
    return with_model("\n" + "\nUNION ALL\n".join(parts), *SILVER_TABLES)


WIDTH_AUDIT = _width_audit()


# Column-rule views -------------------------------------------------------------------

COLUMN_RULES = {
    "parse_date": f"SELECT customer_id, {parse_date('birth_date')} AS birth_date, "
                  f"{parse_date('registration_date')} AS registration_date FROM raw_customers",
    "parse_datetime_as_date": f"SELECT employee_id, CAST({parse_datetime('hire_date')} AS DATE) AS hire_date, "
                              f"CAST({parse_datetime('birth_date')} AS DATE) AS birth_date FROM raw_employees",
    "parse_timestamp": f"SELECT sale_id, sale_date, {parse_datetime('sale_date')} AS sale_time FROM raw_sales",
    "age_years": f"SELECT customer_id, {age_years(parse_date('birth_date'))} AS age FROM raw_customers",
    "age_band": f"SELECT customer_id, {age_years(parse_date('birth_date'))} AS age, "
                f"{age_band(age_years(parse_date('birth_date')))} AS age_group FROM raw_customers",
    "dedup_by_key": latest_per_key("raw_employees", "employee_id", [
        "employee_name", "role", "store_id", "email", "phone", "hire_date", "salary", "weekly_hours", "birth_date",
        "employee_address", "social_security_number", "nationality", "region", "postal_code", "city"]),
    "days_between": f"SELECT shipping_id, "
                    f"{days_between(parse_datetime('shipping_date'), parse_datetime('estimated_delivery_date'))} "
                    f"AS days FROM raw_shipments",
    "pad_postal_code": "SELECT customer_id, postal_code, lpad(postal_code, 5, '0') AS postal_code_clean "
                       "FROM raw_customers",
    "phone_customer": f"SELECT customer_id, phone, {phone_customer('phone')} AS phone_clean FROM raw_customers",
    "phone_employee": f"SELECT employee_id, phone, {phone_employee('phone')} AS phone_clean FROM raw_employees",
    "phone_provider": f"SELECT provider_id, phone, {phone_provider('phone')} AS phone_clean FROM raw_providers",
    "impute_email": f"SELECT employee_id, email, {impute_email('email', 'employee_name', 'store_id')} AS email_clean "
                    f"FROM raw_employees",
    "strip_email_spaces": "SELECT store_id, email_contact, replace(email_contact, ' ', '') AS email_clean "
                          "FROM raw_stores",
    "format_ssn": f"SELECT employee_id, social_security_number, {format_ssn('social_security_number')} AS ssn_clean "
                  f"FROM raw_employees",
    "token_to_boolean": f"SELECT payment_method_id, available, {token_to_boolean('available')} AS available_flag "
                        f"FROM raw_payment_methods",
    "realign_columns": "SELECT available_stock AS inventory_id, product_id AS store_id, inventario_id AS product_id, "
                       "store_id AS available_stock, load_timestamp FROM raw_inventory",
    "parse_int": f"SELECT customer_id, loyalty_points, {parse_int('loyalty_points')} AS points FROM raw_customers",
    "parse_float": f"SELECT product_id, rating, {parse_float('rating')} AS rating_value FROM raw_products",
    "parse_decimal_comma": f"SELECT sale_id, {parse_decimal_comma('unit_price')} AS unit_price, "
                           f"{parse_decimal_comma('total_price')} AS total_price FROM raw_sales",
    "repair_sign": f"SELECT product_id, price, abs({parse_float('price')}) AS price_value FROM raw_products",
    "clamp_stock": f"SELECT available_stock, store_id, {clamp_stock('store_id')} AS stock FROM raw_inventory",
    "percent_to_fraction": f"SELECT payment_method_id, processing_fee, {percent_to_fraction('processing_fee')} AS fee "
                           f"FROM raw_payment_methods",
    "discount_magnitude": f"SELECT promotion_id, discount_value, {discount_magnitude('discount_value')} AS discount "
                          f"FROM raw_promotions",
    "credit_days": f"SELECT provider_id, payment_terms, {credit_days('payment_terms')} AS days FROM raw_providers",
}

# Query name -> statement.
SQL_EQUIVALENTS: dict[str, str] = dict(COLUMN_RULES)
SQL_EQUIVALENTS.update({f"silver_{t.removeprefix('trf_')}": with_model(f"SELECT * FROM {t}", t) for t in SILVER})
SQL_EQUIVALENTS.update({t: with_model(f"SELECT * FROM {t}", t) for t in GOLD})
SQL_EQUIVALENTS.update({
    "seed_default_promotion": with_model("SELECT * FROM trf_promotions WHERE promotion_id = 'PROMO401'",
                                         "trf_promotions"),
    "low_stock_items": LOW_STOCK_ITEMS,
    "stock_by_product": STOCK_BY_PRODUCT,
    "low_stock_by_store": LOW_STOCK_BY_STORE,
    "product_stock_by_store": PRODUCT_STOCK_BY_STORE,
    "low_stock_by_genre": LOW_STOCK_BY_GENRE,
    "sales_by_store": SALES_BY_STORE,
    "product_sales_by_region": PRODUCT_SALES_BY_REGION,
    "payment_method_usage": PAYMENT_METHOD_USAGE,
    "employee_sales_by_store": EMPLOYEE_SALES_BY_STORE,
    "promotion_sales_by_store": PROMOTION_SALES_BY_STORE,
    "revenue_reconciliation": REVENUE_RECONCILIATION,
    "delivery_days_by_carrier": DELIVERY_DAYS_BY_CARRIER,
    "on_time_rate_by_carrier": ON_TIME_RATE_BY_CARRIER,
    "shipments_by_destination": SHIPMENTS_BY_DESTINATION,
    "shipping_cost_by_region": SHIPPING_COST_BY_REGION,
    "cost_vs_punctuality": COST_VS_PUNCTUALITY,
    "monthly_sales_by_store": MONTHLY_SALES_BY_STORE,
    "late_sales_by_store": LATE_SALES_BY_STORE,
    "primary_key_audit": PRIMARY_KEY_AUDIT,
    "repeat_audit": REPEAT_AUDIT,
    "foreign_key_audit": FOREIGN_KEY_AUDIT,
    "width_audit": WIDTH_AUDIT,
})


def _full_refresh() -> str:
    parts = [f"SELECT 'silver' AS zone, '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in SILVER]
    parts += [f"SELECT 'gold', '{t}', count(*) FROM {t}" for t in GOLD]
    parts.append("SELECT 'gold', 'dim_time', count(*) "
                 "FROM range(DATE '1953-01-01', DATE '2031-01-01', INTERVAL 1 DAY)")
    return with_model("\n" + "\nUNION ALL\n".join(parts), *SILVER, *GOLD)


# Row count of every silver and gold table after a full refresh.
FULL_REFRESH = _full_refresh()
SQL_EQUIVALENTS["full_refresh"] = FULL_REFRESH
