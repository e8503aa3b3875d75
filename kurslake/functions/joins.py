"""Joins against key sets whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set that is broadcast: one short key per row, so a few tens of
# megabytes at most. Larger sets are joined with a shuffle.
KEY_SET_BROADCAST_ROWS = 1_000_000


def small_side(keys: DataFrame, max_rows: int = KEY_SET_BROADCAST_ROWS) -> DataFrame:
    """``keys``, marked for broadcast when it has at most ``max_rows`` rows.

    Meant for key sets that were saved just before (counting them is cheap);
    it keeps a large table -- reply bodies, file contents -- from being
    shuffled only to be filtered by a few thousand keys.
    """
    return F.broadcast(keys) if keys.count() <= max_rows else keys
