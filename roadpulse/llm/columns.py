"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\v\f\r"


def ascii_lower(text: Column) -> Column:
    """A-Z to a-z and nothing else: `lower` would also fold letters beyond ASCII.

    Text of ASCII characters alone takes the much faster built-in `lower`.
    """
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(translated)


def wide_hash(text: Column) -> list[Column]:
    """Two 64-bit hashes with different seeds: together wide enough to stand for the text itself."""
    return [F.xxhash64(F.lit(1), text), F.xxhash64(F.lit(2), text)]


def packed(table: DataFrame) -> Column:
    """All columns of a row in one struct `row`, so that helper columns beside it can't clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in table.columns]).alias("row")


def unpacked(table: DataFrame, new: dict[str, Column]) -> list[Column]:
    """The columns of `table` out of `row`, with new ones in the place of those they replace or at the end."""
    own = [new.get(name, F.col("row").getField(name)).alias(name) for name in table.columns]
    return own + [column.alias(name) for name, column in new.items() if name not in table.columns]
