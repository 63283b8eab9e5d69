"""Joins facts to the periods that contain their time, without comparing every pair."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(time: Column, days: int) -> Column:
    return F.floor(F.datediff(F.to_date(time), F.lit(dt.date(1970, 1, 1))) / days).cast("int")


def join_periods(facts: DataFrame, periods: DataFrame, at: str, start: str = "valid_from", end: str = "valid_to", on: Sequence[str] = (),
                 how: str = "inner", within: tuple | None = None, bucket_days: int = 64) -> DataFrame:
    """Join each fact to the periods with ``start`` <= ``at`` < ``end``; a NULL end is open.

    Both sides must agree on the columns ``on`` as well, and share no other
    name. With periods of one key that don't overlap, this is an as-of join.
    Time is cut into buckets of ``bucket_days``; a period is copied into every
    bucket that it touches, a fact falls into one, and buckets and keys are
    joined by equality. A popular key is thereby spread over its buckets, and
    Spark splits what is still skewed. Each period is cut to the time of the
    facts: ``within`` gives their first and last time, and if it is left out
    they are read once more to find it. Facts outside it match nothing. The
    result has the columns of the facts and then the other ones of the
    periods, without ``start`` and ``end``.
    """
    first, last = within or facts.agg(F.min(at), F.max(at)).first()
    lowest, highest = (_bucket(F.lit(t).cast("timestamp_ntz"), bucket_days) for t in (first, last))
    begins = F.greatest(_bucket(F.col(start), bucket_days), lowest)
    ends = F.least(F.coalesce(_bucket(F.col(end), bucket_days), highest), highest)
    values = [c for c in periods.columns if c not in (*on, start, end)]
    spread = (periods.where(F.col(start).isNotNull() & (begins <= ends))
              .select(*(F.col(c).alias(f"_on_{c}") for c in on), F.col(start).alias("_start"), F.col(end).alias("_end"), *values,
                      F.explode(F.sequence(begins, ends)).alias("_period_bucket")))
    match = (F.col("_fact_bucket") == F.col("_period_bucket")) & (F.col(at) >= F.col("_start")) & (F.col("_end").isNull() | (F.col(at) < F.col("_end")))
    for c in on:
        match &= F.col(c) == F.col(f"_on_{c}")
    return facts.withColumn("_fact_bucket", _bucket(F.col(at), bucket_days)).join(spread, match, how).select(*facts.columns, *values)
