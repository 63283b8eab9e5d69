"""Samples of labelled rows that models are fitted to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fewer examples are never asked for, so that a sample is not empty by chance.
LEAST = 64


def in_sample(key: Column, wanted: int, total: int, seed: int = 0) -> Column:
    """True for about ``wanted`` of ``total`` rows (``LEAST`` at least), chosen by a hash of their key."""
    share = min(1.0, max(wanted, LEAST) / max(1, total))
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 1) <= F.lit(int(share * ((1 << 63) - 1024)) + 1023)
