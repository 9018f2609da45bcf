"""Column expressions and constants that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An array used inside a lambda is otherwise computed again for every element,
    which makes work on long texts quadratic.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; NULL and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it was."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
