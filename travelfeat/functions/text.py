"""Text and number cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def int_from_text(text: Column) -> Column:
    """Integer value of numeric text such as ' 1' or '2.0'; anything else null.

    Spaces around the text are trimmed; a fraction is dropped, not rounded.
    """
    t = F.trim(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(_INT_TEXT), whole.try_cast("int"))


def round_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded with halves away from zero, as a double.

    Computed in decimals so exact halves such as 29/200 round up, which
    binary doubles would miss.
    """
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), places).cast("double")


def status_norm(status: Column) -> Column:
    """Booking status trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(status))
