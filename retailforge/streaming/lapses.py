"""Customers who stopped buying, from a stream of sales.

Customers are dealt over groups, each with one state and one timer, as a call
into Python for every customer would take far longer than the work in it. A
state keeps only the sales that a late row could still make matter: of three
sales within one gap, the middle one is never needed. So even a customer with
most of all sales costs it no more than a few times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from retailforge import functions as R
from retailforge.plans.silver import clean_sales
from retailforge.streaming.deadlines import _instant, _publish
from retailforge.streaming.sales import committed_batches, read_sales_stream

DAY = 86_400_000_000
#: Groups that customers are dealt over. A running stream's checkpoint depends on it.
GROUPS = 1024


def needed_times(times: list[int], gap: int) -> list[int]:
    """The times, in order, without those that lie between two others at most ``gap`` apart."""
    kept: list[int] = []
    for time in sorted(set(times)):
        while len(kept) > 1 and time - kept[-2] <= gap:
            kept.pop()
        kept.append(time)
    return kept


def _follow(gap: int, delay: int) -> Callable:
    def due(time: int) -> int:
        """The millisecond after which no row can change what followed a sale."""
        return -(-(time + gap + delay) // 1000)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times = dict(state.get[0]) if state.exists else {}
        for batch in batches:
            new: dict[str, list[int]] = {}
            for customer, sold in zip(batch["customer_id"].tolist(), batch["sold"].tolist()):
                new.setdefault(customer, []).append(sold)
            for customer, sold in new.items():
                times[customer] = needed_times([*times.get(customer, ()), *sold], gap)
        now, waiting, lapsed = state.getCurrentWatermarkMs(), {}, []
        for customer, sold in times.items():
            first = 0
            while first < len(sold) and due(sold[first]) < now:
                first += 1
                if first == len(sold) or sold[first] - sold[first - 1] > gap:
                    lapsed.append((customer, sold[first - 1]))
            if first < len(sold):
                waiting[customer] = sold[first:]
        if waiting:
            state.update((waiting,))
            state.setTimeoutTimestamp(due(min(sold[0] for sold in waiting.values())))
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"customer_id": [c for c, _ in lapsed], "sold": pd.Series([t for _, t in lapsed], dtype="int64")})

    return follow


def stream_lapsed_customers(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, gap_days: int = 180,
                            max_delay_days: int = 30, max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Raise an alert when a customer has bought nothing for ``gap_days``; :func:`lapsed_customers` reads them.

    Files should arrive in the order of their load times. An alert waits
    ``max_delay_days`` longer, as a sale loaded by then can still cancel it;
    rows loaded later after their sale, and those without a customer, a sale
    date or a load time, are ignored. Customers who come back and stop again get another one.
    """
    sales = clean_sales(read_sales_stream(spark, landing_dir, max_files_per_trigger)).select(
        "customer_id", "sale_date", R.clock_micros(F.col("sale_date")).alias("sold"), _instant(F.col("load_timestamp")).alias("loaded"))
    # The shortest delay that keeps rows loaded at the same time as the last ones.
    sales = sales.withWatermark("loaded", "1 millisecond")
    # One condition on the load time, so that Spark does not filter rows before they move the watermark.
    last_load = F.when(F.col("customer_id").isNotNull(), _instant(F.col("sale_date")) + F.make_dt_interval(F.lit(max_delay_days)))
    alerts = (sales.where(F.col("loaded") <= last_load).select(F.pmod(F.xxhash64("customer_id"), F.lit(GROUPS)).alias("customers"), "customer_id", "sold", "loaded")
              .groupBy("customers")
              .applyInPandasWithState(_follow(gap_days * DAY, max_delay_days * DAY), "customer_id string, sold bigint",
                                      "times map<string,array<bigint>>", "append", "EventTimeTimeout"))
    epoch, seconds = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), (F.col("sold") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    last_sale = epoch + F.make_dt_interval(secs=seconds)
    return _publish(alerts.select("customer_id", last_sale.alias("last_sale"), (last_sale + F.make_dt_interval(F.lit(gap_days + max_delay_days))).alias("alert_at")),
                    "append", out_dir, checkpoint_dir, every)


def lapsed_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert so far: the customer, their last sale before the silence, and when it was certain."""
    return committed_batches(spark, out_dir).select("customer_id", "last_sale", "alert_at")
