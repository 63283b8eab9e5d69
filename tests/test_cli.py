"""The command line: listing, running one report, and a refresh."""

from __future__ import annotations

from retailforge.__main__ import main, runnable


def test_list_names_every_report(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert {"sales_by_store", "full_refresh", "silver_sales", "repeat_audit"} <= set(names)
    assert set(names) == set(runnable())


def test_run_and_refresh(spark, sf0001, scratch):
    main(["run", "sales_by_store", sf0001, f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["store_name", "total_sales"] and written.count() > 0
    main(["refresh", sf0001, f"{scratch}/lake"])
    main(["run", "sales_by_store", sf0001, f"{scratch}/out-from-lake", "--root", f"{scratch}/lake"])
    again = spark.read.parquet(f"{scratch}/out-from-lake")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, written.collect()))
