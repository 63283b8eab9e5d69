"""Every report and audit on a few made-up gold rows, with results worked out by hand.

The rows hold a store, a product and a customer listed twice, NULL and unknown
keys, names shared by two keys, and values that cleaning could not read.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from retailforge.operators import audits
from retailforge.plans import reports

D = Decimal
TABLES = {
    "stores": ("store_id string, store_name string, region string", [
        ("S1", "Norte", "Galicia"), ("S2", "Sur", "Andalucía"), ("S2", "Sur", "Andalucía"), ("S3", "Norte", "Asturias"),
        (None, "Nulo", "Galicia")]),
    "products": ("product_id string, product_name string, genre string", [
        ("P1", "Juego", "Rol"), ("P2", "Juego", "Acción"), ("P3", "Mapa", "Rol"), ("P3", "Mapa", "Rol"), (None, "Nada", "Rol")]),
    "employees": ("employee_id string, employee_name string", [("E1", "Ana"), ("E2", "Luis"), ("E3", "Ana")]),
    "methods": ("payment_method_id string, method_name string", [("M1", "Tarjeta"), ("M2", "Efectivo"), ("M2", "Efectivo")]),
    "promotions": ("promotion_id string, promotion_name string", [("R0", "Sin promoción"), ("R1", "Rebajas")]),
    "customers": ("customer_id string, region string", [("C1", "Lugo"), ("C1", "Lugo"), ("C2", "Vigo"), ("C3", "Lugo")]),
    "inventory": ("store_id string, product_id string, available_stock int, low_stock_alert boolean", [
        ("S1", "P1", 5, True), ("S1", "P1", 3, True), ("S2", "P3", 4, True), ("S3", "P2", 20, False), ("S3", "P2", 2, True),
        (None, "P1", 7, True), ("S9", "P1", 8, True), ("S1", "P9", 9, True), ("S1", "P2", None, None)]),
    "sales": ("store_id string, product_id string, employee_id string, payment_method_id string, promotion_id string, "
              "quantity int, total_price decimal(10,2)", [
                  ("S1", "P1", "E1", "M1", "R1", 2, D("10.00")), ("S1", "P1", "E1", "M1", "R0", 1, D("5.50")),
                  ("S2", "P3", "E2", "M2", "R0", 3, D("7.00")), ("S3", "P2", "E3", "M1", "R0", 1, D("1.00")),
                  (None, "P1", "E1", "M1", "R0", 4, D("100.00")), ("S9", "P1", "E9", "M9", "R9", 5, D("1000.00")),
                  ("S1", "P1", "E1", None, "R0", None, None)]),
    "shipments": ("shipping_company string, shipping_date timestamp_ntz, estimated_delivery_date timestamp_ntz, "
                  "delivery_status string, shipping_address string, shipping_cost decimal(10,2), customer_id string", [
                      ("A", dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 3, 1), "Entregado", "Calle 1", D("4.00"), "C1"),
                      ("A", dt.datetime(2024, 1, 1), None, "On Time", "Calle 1", D("6.00"), "C1"),
                      ("A", dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 4), "entregado", "calle 1", None, "C2"),
                      (None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), "Entregado", None, D("5.00"), None),
                      ("B", None, None, None, "Calle 2", D("3.00"), "C9"), ("B", None, None, "On Time", "Calle 2", D("1.00"), "C3")]),
}

#: Report, its tables, its rows, and whether their order counts.
REPORTS = [
    ("low_stock_items", ["inventory", "stores", "products"], [
        ("Norte", "Juego", 5), ("Norte", "Juego", 3), ("Norte", "Juego", 2), *[("Sur", "Mapa", 4)] * 4], False),
    ("stock_by_product", ["inventory", "products"], [("Juego", 5 + 3 + 20 + 2 + 7 + 8), ("Mapa", 2 * 4)], False),
    ("low_stock_by_store", ["inventory", "stores"], [("Norte", 4), ("Sur", 2)], True),
    ("low_stock_by_genre", ["inventory", "products"], [("Rol", 4 + 2), ("Acción", 1)], True),
    ("sales_by_store", ["sales", "stores"], [("Norte", D("16.50")), ("Sur", D("14.00"))], False),
    ("product_sales_by_region", ["sales", "stores", "products"], [
        ("Andalucía", "Mapa", 2 * 2 * 3), ("Asturias", "Juego", 1), ("Galicia", "Juego", 3)], True),
    ("payment_method_usage", ["sales", "methods"], [("Tarjeta", 4), ("Efectivo", 2)], True),
    ("employee_sales_by_store", ["sales", "stores", "employees"], [
        ("Norte", "Ana", D("16.50")), ("Sur", "Luis", D("14.00"))], True),
    ("promotion_sales_by_store", ["sales", "stores", "promotions"], [
        ("Norte", "Rebajas", 2, D("10.00")), ("Norte", "Sin promoción", 2, D("6.50")), ("Sur", "Sin promoción", 6, D("14.00"))], True),
    ("delivery_days_by_carrier", ["shipments"], [("A", 0.5), ("B", None), (None, 1.0)], False),
    ("on_time_rate_by_carrier", ["shipments"], [("A", 3, 1, 33.333333), ("B", 2, 0, 0.0), (None, 1, 1, 100.0)], False),
    ("shipments_by_destination", ["shipments"], [("Calle 1", 2), ("Calle 2", 2), ("calle 1", 1), (None, 1)], True),
    ("shipping_cost_by_region", ["shipments", "customers"], [("Lugo", (2 * 10 + 1) / 5), ("Vigo", None)], False),
    ("cost_vs_punctuality", ["shipments"], [("A", 5.0, 33.333333), ("B", 2.0, 50.0), (None, 5.0, 0.0)], False),
]


@pytest.fixture(scope="module")
def gold(spark):
    return {name: spark.createDataFrame(rows, ddl) for name, (ddl, rows) in TABLES.items()}


def collected(df) -> list[tuple]:
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()]


@pytest.mark.parametrize(("name", "tables", "want", "ordered"), REPORTS, ids=[r[0] for r in REPORTS])
def test_report(gold, name, tables, want, ordered):
    got = collected(getattr(reports, name)(*(gold[t] for t in tables)))
    assert got == want if ordered else sorted(got, key=repr) == sorted(want, key=repr)


def test_product_stock_by_store(gold):
    got = collected(reports.product_stock_by_store(gold["inventory"], gold["stores"], gold["products"], "Juego"))
    assert sorted(got, key=repr) == sorted([("Norte", "Juego", n) for n in (5, 3, 20, 2, None)], key=repr)


def test_revenue_reconciliation(gold):
    got = collected(reports.revenue_reconciliation(gold["sales"], gold["stores"], gold["employees"], gold["promotions"]))
    assert got == [(D("1123.50"), D("30.50"), D("30.50"), D("30.50"), False)]


def test_primary_key_audit(gold):
    got = collected(audits.primary_key_audit({"stores": (gold["stores"], "store_id"), "employees": (gold["employees"], "employee_id")}))
    assert sorted(got, key=repr) == [("stores", "S2", 2), ("stores", None, 1)]


def test_foreign_key_audit(gold):
    relations = [("inventory", "store_id", "stores"), ("inventory", "product_id", "products"), ("sales", "employee_id", "employees")]
    got = collected(audits.foreign_key_audit(gold, relations))
    assert sorted(got) == [("inventory", "product_id", "P9", 1), ("inventory", "store_id", "S9", 1), ("sales", "employee_id", "E9", 1)]


def test_width_audit(gold):
    """Characters count, not bytes: "Andalucía" has nine."""
    got = collected(audits.width_audit({"stores": (gold["stores"], {"region": 9, "store_name": 4}), "sales": (gold["sales"], {})}))
    assert got == [("stores", "store_name", 2)]
