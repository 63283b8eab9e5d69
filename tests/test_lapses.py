"""Customers who stop buying, over made-up sales that arrive late, twice and after restarts."""

from __future__ import annotations

import datetime as dt

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailforge.sources.schemas import RAW_TABLES
from retailforge.streaming.lapses import GROUPS, lapsed_customers, needed_times, stream_lapsed_customers

START = dt.datetime(2023, 1, 1, 10)


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def test_one_alert_per_silence(spark, scratch):
    schema = RAW_TABLES["raw_sales"].schema

    def land(loaded: float, *sales: tuple[str | None, float]) -> None:
        rows = [{"sale_id": "S", "customer_id": who, "sale_date": f"{day(at):%d/%m/%Y} {day(at).hour}:{day(at):%M}", "load_timestamp": day(loaded)}
                for who, at in sales]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/sales")

    def run() -> set[tuple]:
        stream_lapsed_customers(spark, f"{scratch}/sales", f"{scratch}/alerts", f"{scratch}/checkpoint", gap_days=10, max_delay_days=5,
                                max_files_per_trigger=1).awaitTermination()
        rows = [tuple(r) for r in lapsed_customers(spark, f"{scratch}/alerts").collect()]
        assert len(rows) == len(set(rows)) and all(alert - last == dt.timedelta(days=15) for _, last, alert in rows)
        return {(who, (last - START).days) for who, last, _ in rows}

    land(1, ("a", 0), ("a", 0), ("b", 0), ("c", 0), ("late", 0), (None, 0))
    assert run() == set()
    land(12, ("b", 10), ("c", 11), ("a", 3))  # b just in time, c too late, and a row of a's that came after too long
    land(15, ("late", 10))
    assert run() == set()  # a row loaded now could still cancel the alerts
    land(15.5, (None, 15))
    assert run() == {("a", 0), ("c", 0)}
    assert run() == {("a", 0), ("c", 0)}
    land(16, ("a", 15))
    land(60, ("d", 59))
    assert run() == {("a", 0), ("c", 0), ("a", 15), ("b", 10), ("c", 11), ("late", 10)}


@given(st.lists(st.integers(0, 60)), st.lists(st.integers(0, 60)), st.integers(1, 20))
def test_left_out_times_are_never_missed(early, late, gap):
    def lapses(times: list[int]) -> list[int]:
        times = sorted(set(times))
        return [a for a, b in zip(times, [*times[1:], 1_000]) if b - a > gap]

    assert lapses([*needed_times(early, gap), *late]) == lapses([*early, *late])
    kept = needed_times(early, gap)
    assert all(c - a > gap for a, c in zip(kept, kept[2:]))


def test_customers_share_states(spark, scratch):
    sales = spark.range(2 * GROUPS).select(F.col("id").cast("string").alias("customer_id"), F.lit("01/01/2023 10:00").alias("sale_date"))
    for loaded, rows in ((day(1), sales), (day(2), sales), (day(16), sales.limit(1).withColumn("customer_id", F.lit("last")))):
        rows = rows.withColumn("load_timestamp", F.lit(str(loaded)).cast("timestamp_ntz"))
        spark.createDataFrame([], RAW_TABLES["raw_sales"].schema).unionByName(rows, allowMissingColumns=True).write.mode("append").parquet(f"{scratch}/sales")
        query = stream_lapsed_customers(spark, f"{scratch}/sales", f"{scratch}/alerts", f"{scratch}/checkpoint", gap_days=10, max_delay_days=5)
        query.awaitTermination()
        assert all(p["stateOperators"][0]["numRowsTotal"] <= GROUPS for p in query.recentProgress if p["stateOperators"])
    alerts = lapsed_customers(spark, f"{scratch}/alerts")
    assert alerts.count() == alerts.select("customer_id").distinct().count() == 2 * GROUPS
