"""Customers who registered more than once, found by their name and a contact they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailforge.operators.graphs import components
from retailforge.plans.model import read_raw
from retailforge.plans.silver import clean_customers
from retailforge.plans.sql_equivalents import with_model

#: What cleaning makes of a phone without digits.
NO_PHONE = "+34 000 000 000"

DUPLICATE_CUSTOMERS_SQL = with_model(f"""
SELECT * FROM (WITH RECURSIVE told AS (SELECT customer_id, nullif(regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g'), '') AS name,
    nullif(regexp_replace(trim(lower(email), ' '), ' +', ' ', 'g'), '') AS email, nullif(nullif(phone, ''), '{NO_PHONE}') AS phone FROM trf_customers),
contacts AS (SELECT DISTINCT customer_id, name, 'e' AS kind, email AS contact FROM told WHERE name IS NOT NULL AND email IS NOT NULL
  UNION SELECT customer_id, name, 'p', phone FROM told WHERE name IS NOT NULL AND phone IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (name, kind, contact)),
reached AS (SELECT DISTINCT customer_id AS id, customer_id AS other FROM trf_customers
  UNION SELECT reached.id, links.b FROM reached JOIN links ON reached.other = links.a),
people AS (SELECT id, min(other) AS person_id FROM reached GROUP BY id)
SELECT id AS customer_id, person_id, count(*) OVER (PARTITION BY person_id) AS n_ids FROM people)""", "trf_customers")


def plain_text(text: str) -> Column:
    """In lower case, without spaces at the ends, and with single ones inside; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.trim(F.lower(text)), " +", " "), F.lit(""))


def duplicate_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per customer id: the smallest id of the same person, and how many ids that person has.

    Ids belong to one person if they share a name and an email, or a name and
    a phone, directly or through other ids. Each contact links its ids to
    the smallest of them only, so one used by a third of all customers
    makes no pairs. A missing id is nobody's but its own.
    """
    rows = clean_customers(read_raw(spark, raw_dir, "raw_customers"))
    phone = F.nullif(F.nullif("phone", F.lit("")), F.lit(NO_PHONE))
    contacts = F.explode(F.array(F.struct(F.lit("email").alias("kind"), plain_text("email").alias("value")),
                                 F.struct(F.lit("phone").alias("kind"), phone.alias("value"))))
    told = (rows.select("customer_id", plain_text("customer_name").alias("name"), contacts.alias("contact"))
            .where("customer_id is not null and name is not null and contact.value is not null").distinct())
    first = told.groupBy("name", "contact").agg(F.min("customer_id").alias("first"))
    links = told.join(first, ["name", "contact"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    people = components(links)
    sizes = people.groupBy("component_id").agg(F.count("*").alias("n"))
    people = people.join(sizes, "component_id").withColumnRenamed("id", "customer_id")
    return rows.select("customer_id").distinct().join(people, "customer_id", "left").select(
        "customer_id", F.coalesce("component_id", "customer_id").alias("person_id"), F.coalesce("n", F.lit(1)).cast("bigint").alias("n_ids"))
