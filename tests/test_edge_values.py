"""Values at the edge of what the jobs accept, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retailforge.functions import dates, numbers, text
from retailforge.plans.gold import dim_employees
from retailforge.plans.reports import monthly_sales_by_store
from retailforge.plans.silver import clean_customers
from retailforge.sources.ingest import create_zone_tables, ingest_exports
from retailforge.sources.lake import Lake
from retailforge.sources.schemas import GOLD_TABLES, RAW_TABLES, SILVER_TABLES


def _row(spark, table, **values):
    return spark.createDataFrame([tuple(values.get(f.name) for f in table.schema.fields)], table.schema)


def test_a_final_line_feed_is_not_part_of_a_number_or_time(spark):
    df = spark.createDataFrame([("12\n", "1,5\n", "01/02/2024 9:30\n", "01/02/2024\n")], "i string, d string, t string, day string")
    row = df.select(numbers.parse_int("i"), numbers.parse_float("i"), numbers.parse_decimal_comma("d"),
                    dates.parse_datetime("t"), dates.parse_date("day")).first()
    assert tuple(row) == (None,) * 5


def test_a_salary_beyond_the_money_type_is_null(spark):
    employee = _row(spark, SILVER_TABLES["trf_employees"], employee_id="E1", salary=150_000_000)
    assert dim_employees(employee).first()["salary"] is None


def test_months_cover_all_sales(spark):
    fact = GOLD_TABLES["fct_sales"]
    sales = _row(spark, fact, store_id="1", quantity=2, sale_date=dt.datetime(2031, 5, 4)).union(_row(spark, fact, store_id="1", quantity=1))
    store = _row(spark, GOLD_TABLES["dim_stores"], store_id="1", store_name="Uno")
    got = [(r["year"], r["month"], r["quantity_sold"]) for r in monthly_sales_by_store(sales, store).collect()]
    assert got == [(2031, 5, 2), (None, None, 1)]


def test_ages_follow_the_clock(spark):
    born = dt.date.today().year - 30
    customer = _row(spark, RAW_TABLES["raw_customers"], customer_id="C1", birth_date=f"01/01/{born}")
    assert clean_customers(customer).first()["age"] == 30


def test_creating_zones_keeps_published_rows(spark, scratch):
    lake = Lake(spark, scratch)
    table = SILVER_TABLES["trf_stores"]
    lake.publish(_row(spark, table, store_id="1"), table)
    create_zone_tables(spark, lake)
    assert lake.read("silver", "trf_stores").count() == 1


def test_quotes_and_headers_of_exports(spark, scratch, tmp_path):
    # Made-up exports: a doubled quote beside a separator, and two columns in the wrong order.
    names = [f.name for f in RAW_TABLES["raw_payment_methods"].schema.fields if f.name != "load_timestamp"]
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text(";".join(names) + '\nPM01;"Tarjeta ""Oro""; plus";;;;\n', encoding="utf-8")
    bad.write_text(";".join([names[1], names[0], *names[2:]]) + "\nTarjeta;PM02;;;;\n", encoding="utf-8")
    lake, loaded = Lake(spark, scratch), dt.datetime(2024, 1, 4)
    status = [r["status"] for r in ingest_exports(spark, {str(good): "raw_payment_methods", str(bad): "raw_payment_methods"}, lake, loaded).collect()]
    assert status == ["loaded", "failed"]
    row = spark.read.parquet(lake.raw_path("raw_payment_methods")).select("method_name", F.col("load_timestamp").cast("string")).collect()
    assert [tuple(r) for r in row] == [('Tarjeta "Oro"; plus', "2024-01-04 00:00:00")]


def test_rule_options(spark):
    # Made-up phone numbers.
    rows = spark.createDataFrame([("34600111222", None), ("34 600 11 12 22", 20), ("+34600111222", 59), ("346001112", 60), (None, 61)],
                                 "phone string, age int")
    got = rows.select(text.phone_employee("phone", strip_bare_prefix=True), dates.age_band("age", null_label="Unknown")).collect()
    assert [r[0] for r in got] == ["+34 600 111 222"] * 3 + ["+34 346 001 112", "+34 000 000 000"]
    assert [r[1] for r in got] == ["Unknown", "Young", "Adult", "Senior", "Senior"]
