"""Report formatting of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column) -> Column:
    """Render a double with exactly two decimals, or null for null.

    ``format_number`` rounds the double's exact binary value half-to-even
    (2.675 -> '2.67', 0.125 -> '0.12'), unlike ``format_string('%.2f')``;
    its thousands separators are removed.
    """
    return F.when(x.isNotNull(), F.translate(F.format_number(x, 2), ",", ""))
