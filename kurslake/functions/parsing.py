"""Column expressions that validate and convert the text of stored files.

A line is checked as a whole by one regular expression of the JVM and split once, so that
parsing stays inside whole-stage code generation and a malformed value marks its line as
bad instead of failing the job (ANSI casts raise on bad input).
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optionally signed run of digits.
INTEGER = r"[+-]?[0-9]+"
# A decimal number: digits with an optional fraction, or a bare fraction,
# with an optional exponent. No NaN or infinity.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A whole number, possibly spelled with a zero fraction ("291.0").
WHOLE = r"[+-]?[0-9]+(?:\.0*)?"
# Calendar date as yyyy-MM-dd.
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def optional(pattern: str) -> str:
    """The pattern or nothing; an empty field is a null."""
    return f"(?:{pattern})?"


def _integer(text: Column) -> Column:
    """Integer or whole-number text ("291", "291.0") to bigint, null beyond 64 bits."""
    return F.substring_index(text, ".", 1).try_cast("bigint")


_CONVERT = {
    "bigint": _integer,
    "double": lambda text: text.try_cast("double"),
    "date": lambda text: F.try_to_date(text, "yyyy-MM-dd"),
}


class LineFormat(NamedTuple):
    """Fields of a separated line: name, pattern and type of each."""

    separator: str
    fields: tuple[tuple[str, str, str], ...]

    def good(self) -> Column:
        """Whether the column ``text`` is a line of this format, with numbers that fit into 64 bits and real dates."""
        pattern = re.escape(self.separator).join(pattern for _, pattern, _ in self.fields)
        matches = F.col("text").rlike(rf"\A{pattern}\z")
        parts = F.split("text", self.separator, -1)
        fits = F.lit(True)
        for at, (_, _, kind) in enumerate(self.fields):
            if kind == "bigint":
                fits &= (F.get(parts, at) == "") | _CONVERT[kind](F.get(parts, at)).isNotNull()
        # Only runs of 19 digits and more can be too long.
        good = matches & (~F.col("text").rlike("[0-9]{19}") | fits)
        for at, (_, _, kind) in enumerate(self.fields):
            if kind == "date":
                good &= _CONVERT[kind](F.get(parts, at)).isNotNull()
        return good

    def _typed(self) -> list[Column]:
        return [_CONVERT[kind](F.get("_parts", at)).alias(name) for at, (name, _, kind) in enumerate(self.fields)]

    def parsed(self, lines: DataFrame) -> DataFrame:
        """``symbol`` and the typed fields of all good lines."""
        split = lines.where(self.good()).select("symbol", F.split("text", self.separator, -1).alias("_parts"))
        return split.select("symbol", *self._typed())

    def classified(self, lines: DataFrame) -> DataFrame:
        """Every line (``path``, ``symbol``, ``line_no``, ``text``) with ``good`` and its typed fields, null in bad lines."""
        checked = lines.select("path", "symbol", "line_no", "text", F.coalesce(self.good(), F.lit(False)).alias("good"))
        parts = F.when(F.col("good"), F.split("text", self.separator, -1)).alias("_parts")
        return checked.select("*", parts).select("path", "symbol", "line_no", "text", "good", *self._typed())

    def rejected(self, lines: DataFrame) -> DataFrame:
        """The lines that are not good, with their file and number."""
        return lines.where(~F.coalesce(self.good(), F.lit(False))).select("path", "line_no", "text")


def strip_unicode_space(c: Column) -> Column:
    """Trim Unicode white space (including no-break space) at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
