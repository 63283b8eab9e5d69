"""Raw rows taken in part by part leave the same tables as a full refresh; deliveries stop at a failed file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from retailforge.plans.delivery import load_delivery, table_sizes
from retailforge.plans.refresh import FullRefresh
from retailforge.sources.lake import Lake
from retailforge.sources.schemas import RAW_TABLES, SILVER_TABLES, ZONES
from retailforge.streaming.incremental import incremental_refresh

AS_OF = "2024-06-30"
BUILT = [(zone, name) for zone in ("silver", "gold") for name in ZONES[zone]]


def assert_same_tables(lake: Lake, other: Lake) -> None:
    for zone, name in BUILT:
        ok, message = same_rows([tuple(r) for r in lake.read(zone, name).collect()],
                                [tuple(r) for r in other.read(zone, name).collect()])
        assert ok, f"{name}: {message}"


@pytest.fixture(scope="module")
def rebuilt(spark, odd) -> Lake:
    from retailforge.sources.lake import new_run_root

    lake = Lake(spark, new_run_root(spark, "retailforge-test-rebuilt"))
    FullRefresh(spark, odd, lake, AS_OF).run()
    return lake


@pytest.mark.parametrize("cuts", [["2024-01-01"], ["2022-03-05", "2024-12-01"]])
def test_parts_give_the_tables_of_a_full_refresh(spark, odd, scratch, rebuilt, cuts):
    lake = Lake(spark, scratch)
    part = F.lit(0)
    for cut in cuts:
        part += F.coalesce((F.col("load_timestamp") >= F.lit(cut).cast("timestamp_ntz")).cast("int"), F.lit(1))
    for number in range(len(cuts) + 1):
        for name in RAW_TABLES:
            lake.append_raw(spark.read.parquet(f"{odd}/{name}.parquet").where(part == number), name)
        incremental_refresh(lake, AS_OF)
    assert_same_tables(lake, rebuilt)

    versions = {table: lake.current(*table) for table in BUILT}
    again = incremental_refresh(lake, AS_OF).collect()
    assert {r["n_new"] for r in again} == {0}
    assert versions == {table: lake.current(*table) for table in BUILT}
    assert_same_tables(lake, rebuilt)


def test_full_refresh_between_incremental_ones(spark, odd, scratch, rebuilt):
    """A full refresh replaces appended tables; the next incremental one fills them anew and repeats no row."""
    lake = Lake(spark, scratch)
    for name in RAW_TABLES:
        lake.append_raw(spark.read.parquet(f"{odd}/{name}.parquet"), name)
    incremental_refresh(lake, AS_OF)
    FullRefresh(spark, lake.raw_dir, lake, AS_OF).run()
    incremental_refresh(lake, AS_OF)
    assert_same_tables(lake, rebuilt)


def test_a_merge_writes_only_files_with_newer_rows(spark, scratch):
    """Made-up employees: a raise rewrites one of two files; a repeated or older row rewrites none."""
    lake = Lake(spark, scratch)

    def load(day: int, *salaries: tuple[str, str]) -> set[str]:
        """Take in rows loaded on that day; returns the files of silver employees."""
        for name, table in RAW_TABLES.items():
            rows = []
            if name == "raw_employees":
                given = {"load_timestamp": dt.datetime(2024, 1, day)}
                rows = [tuple({"employee_id": e, "salary": s, **given}.get(c) for c in table.schema.names) for e, s in salaries]
            lake.append_raw(spark.createDataFrame(rows, table.schema).coalesce(1), name)
        incremental_refresh(lake, AS_OF)
        return set(lake.read("silver", "trf_employees").inputFiles())

    first = load(1, ("E1", "1000"), ("E2", "1100"))
    second = load(2, ("E3", "1200"))
    assert first < second
    version = lake.current("silver", "trf_employees")
    third = load(3, ("E3", "1300"), ("E4", "900"))
    assert first < third and not (second - first) & third
    assert load(3, ("E3", "1300")) == third == load(2, ("E4", "7"))
    assert lake.current("silver", "trf_employees") == version
    for zone, name in (("silver", "trf_employees"), ("gold", "dim_employees")):
        rows = {r["employee_id"]: int(r["salary"]) for r in lake.read(zone, name).collect()}
        assert rows.keys() == {"E1", "E2", "E3", "E4"} and (rows["E2"], rows["E3"], rows["E4"]) == (1100, 1300, 900)


def write_exports(folder, payment_methods: str) -> dict[str, str]:
    """Made-up exports: empty tables but for payment methods."""
    manifest = {}
    for name, table in RAW_TABLES.items():
        path = folder / f"{name}.csv"
        header = ";".join(c for c in table.columns if c != "load_timestamp") + "\n"
        path.write_text(header + (payment_methods if name == "raw_payment_methods" else ""), encoding="utf-8")
        manifest[str(path)] = name
    return manifest


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_delivery_stops_before_silver_if_a_file_fails(spark, scratch, tmp_path, file_format):
    lake = Lake(spark, scratch, file_format)
    manifest = write_exports(tmp_path, "PM01;Efectivo;Caja;0%;Inmediato;Sí\n")
    done = load_delivery(spark, manifest, lake, dt.datetime(2024, 1, 4))
    assert {r["status"] for r in done.collect()} == {"loaded"}
    sizes = {(r["zone"], r["table_name"]): r["n_rows"] for r in table_sizes(lake).collect()}
    assert len(sizes) == 31 and sizes["gold", "dim_payment_methods"] == 1 and sizes["silver", "trf_promotions"] == 1

    (tmp_path / "raw_stores.csv").unlink()
    done = load_delivery(spark, manifest, lake, dt.datetime(2024, 1, 5))
    assert {r["table_name"] for r in done.collect() if r["status"] == "failed"} == {"raw_stores"}
    after = {(r["zone"], r["table_name"]): r["n_rows"] for r in table_sizes(lake).collect()}
    assert after == {**sizes, ("raw", "raw_payment_methods"): 2}


def test_streamed_version_without_rows_can_be_read(spark, scratch):
    lake = Lake(spark, scratch)
    for name, table in RAW_TABLES.items():
        lake.append_raw(spark.createDataFrame([], table.schema), name)
    counts = {r["table_name"]: r["n_rows"] for r in incremental_refresh(lake, AS_OF).collect()}
    assert counts.pop("dim_time") == 28_489
    assert counts.pop("trf_promotions") == counts.pop("dim_promotions") == 1
    assert set(counts.values()) == {0} and lake.read("silver", "trf_sales").columns == SILVER_TABLES["trf_sales"].columns
