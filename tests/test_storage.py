"""Zone storage, CSV ingestion and resumable refresh on small made-up files."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import same_rows
from retailforge.plans.refresh import SEED_STEP, FullRefresh, refresh_steps
from retailforge.sources.ingest import ingest_exports
from retailforge.sources.lake import Lake
from retailforge.sources.schemas import SILVER_TABLES


def test_publish_replaces_and_ignores_uncommitted(spark, scratch):
    lake = Lake(spark, scratch)
    table = SILVER_TABLES["trf_stores"]
    empty = spark.createDataFrame([], table.schema)
    lake.publish(empty, table)
    one = spark.createDataFrame([("1",) + (None,) * 11], table.schema)
    lake.publish(one, table)
    assert lake.read("silver", "trf_stores").count() == 1
    # A cut-off write: files but no commit marker, named to sort last.
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        one.union(one).write.parquet(f"{lake.table_dir('silver', 'trf_stores')}/version-99999999999999999999-x")
    finally:
        hadoop.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert lake.read("silver", "trf_stores").count() == 1


def test_csv_ingest_keeps_text_and_reports_failures(spark, scratch, tmp_path):
    # A made-up store export: a leading zero, accents, an empty field and a quoted semicolon.
    text = ("store_id;store_name;region;address;postal_code;city;phone;schedule;email_contact;opening_date;"
            "number_employees\n"
            "01;Tienda Ñandú;Norte; Calle 1 ;08001;León;910 00 11 22;\"9:00; 21:00\";a b@x.example;31/02/2020;\n"
            "2;Tienda Sur;Sur;Calle 2;28002;Cádiz;910 00 11 23;9-21;c@x.example;01/01/2020;12.5\n")
    path = tmp_path / "stores.csv"
    path.write_text(text, encoding="utf-8")
    lake = Lake(spark, scratch)
    manifest = {str(path): "raw_stores", str(tmp_path / "missing.csv"): "raw_customers"}
    stamp = dt.datetime(2024, 1, 4)
    report = {tuple(r) for r in ingest_exports(spark, manifest, lake, stamp).collect()}
    assert report == {("raw_stores", "loaded", 2), ("raw_customers", "failed", 0)}
    rows = spark.read.parquet(lake.raw_path("raw_stores")).orderBy("store_id").collect()
    first = rows[0].asDict()
    assert first["store_id"] == "01" and first["address"] == " Calle 1 " and first["schedule"] == "9:00; 21:00"
    assert first["number_employees"] is None and first["load_timestamp"] == stamp
    ingest_exports(spark, manifest, lake, stamp)
    assert spark.read.parquet(lake.raw_path("raw_stores")).count() == 4


@pytest.fixture(scope="module")
def uninterrupted(spark, odd) -> FullRefresh:
    from retailforge.sources.lake import new_run_root

    refresh = FullRefresh(spark, odd, Lake(spark, new_run_root(spark, "retailforge-test-uninterrupted")), "2024-06-30")
    refresh.run()
    return refresh


# In silver, before the default promotion is added, and in gold.
@pytest.mark.parametrize("stop_at", [5, refresh_steps().index(SEED_STEP), 16])
def test_refresh_resumes_after_a_stop(spark, odd, scratch, uninterrupted, stop_at):
    lake = Lake(spark, scratch)
    steps = refresh_steps()
    stopped = FullRefresh(spark, odd, lake, "2024-06-30", refresh_id="r")
    for step in steps[:stop_at]:
        stopped.run_step(*step)
    written = {s: stopped.recorded(*s) for s in steps[:stop_at]}
    finished = FullRefresh(spark, odd, lake, "2024-06-30", refresh_id="r")
    finished.run()
    for zone, table, _ in steps:
        ok, message = same_rows([tuple(r) for r in lake.read(zone, table).collect()],
                                [tuple(r) for r in uninterrupted.lake.read(zone, table).collect()])
        assert ok, f"{table}: {message}"
    # Steps finished before the stop were not redone.
    assert all(finished.recorded(*s) == p for s, p in written.items())


def test_zone_setup_creates_declared_tables(spark, sf0001, scratch):
    from retailforge.plans.entrypoints import zone_setup
    from retailforge.sources.schemas import ZONES

    rows = zone_setup(spark, sf0001, scratch).collect()
    tables = {(r["zone"], r["table_name"]) for r in rows}
    assert len(tables) == 31
    for zone, defs in ZONES.items():
        for name, table in defs.items():
            got = sorted((r["position"], r["column_name"], r["data_type"], r["is_key"]) for r in rows
                         if r["zone"] == zone and r["table_name"] == name)
            want = [(i, f.name, f.dataType.simpleString(), str(f.name == table.key).lower())
                    for i, f in enumerate(table.schema.fields, start=1)]
            assert got == want
    raw_types = {(r["table_name"], r["column_name"]): (r["data_type"], r["source_type"])
                 for r in rows if r["zone"] == "raw"}
    assert all(declared == found for declared, found in raw_types.values())
    lake = Lake(spark, scratch)
    assert lake.read("gold", "fct_sales").count() == 0


def test_csv_exports_to_reports(spark, odd, scratch):
    """CSV exports -> raw zone -> refresh -> reports, against reports over the original tables.

    Ingestion stamps every row with one new load time, so only reports that
    do not depend on load times are compared.
    """
    from retailforge.plans import entrypoints as E
    from retailforge.sources.schemas import RAW_TABLES

    manifest = {}
    for name in RAW_TABLES:
        path = f"{scratch}/exports/{name}.csv"
        (spark.read.parquet(f"{odd}/{name}.parquet").drop("load_timestamp").write
         .option("header", True).option("sep", ";").option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(path))
        manifest[path] = name
    lake = Lake(spark, f"{scratch}/lake")
    report = ingest_exports(spark, manifest, lake, dt.datetime(2024, 1, 4))
    assert {r["status"] for r in report.collect()} == {"loaded"}
    E.full_refresh(spark, lake.raw_dir, lake.root).collect()
    for name in ("sales_by_store", "promotion_sales_by_store",
                 "delivery_days_by_carrier", "cost_vs_punctuality", "shipments_by_destination"):
        want = [tuple(r) for r in getattr(E, name)(spark, odd).collect()]
        got = [tuple(r) for r in getattr(E, name)(spark, lake.raw_dir, root=lake.root).collect()]
        ok, message = same_rows(got, want)
        assert ok, f"{name}: {message}"


def test_two_files_for_one_table_load_together(spark, scratch, tmp_path):
    # Two made-up exports of the same table in one batch, loaded concurrently.
    header = ("payment_method_id;method_name;description;processing_fee;processing_time;available\n")
    first = tmp_path / "pm1.csv"
    first.write_text(header + "PM01;Efectivo;Caja;0%;Inmediato;Sí\n", encoding="utf-8")
    second = tmp_path / "pm2.csv"
    second.write_text(header + "PM02;Tarjeta;Chip;1.8%;1-2 días;Sí\nPM03;Bizum;Móvil;0,5%;Inmediato;No\n",
                      encoding="utf-8")
    lake = Lake(spark, scratch)
    report = sorted(tuple(r) for r in ingest_exports(
        spark, {str(first): "raw_payment_methods", str(second): "raw_payment_methods"}, lake).collect())
    assert report == [("raw_payment_methods", "loaded", 1), ("raw_payment_methods", "loaded", 2)]
    assert spark.read.parquet(lake.raw_path("raw_payment_methods")).select("load_timestamp").distinct().count() == 1
