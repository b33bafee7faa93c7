"""Numeric readings of the history's text columns, safe under ANSI mode.

Bad text never raises: ``try_cast`` and ``try_divide`` turn it into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.functions import col_of
from freightlens.functions.text import strip

# Characters deleted from the whole-reais part of a price: dot, comma and the
# modifier circumflex U+02C6, which the original cleanup pattern lists literally.
_PRICE_NOISE = ".,ˆ"


def whole_int(c) -> Column:
    """Text to int when it reads as a whole number that fits an int.

    ``'1234'`` and ``'1234.0'`` give 1234; ``'Não informado'`` gives NULL.
    """
    d = col_of(c).try_cast("double")
    whole = d.try_cast("int")  # NULL for NaN and beyond an int
    return F.when(whole == d, whole)


def int_or_null(c) -> Column:
    """Integer value of the text; NULL when it is not an integer."""
    return col_of(c).try_cast("int")


def price_whole_units(c) -> Column:
    """Whole reais of a Brazilian price text; cents are cut, not rounded.

    The text before the last comma loses its dots, commas and U+02C6, is
    stripped and read as a number. A price without a comma is NULL, as the
    original cleanup erased such text.
    """
    c = col_of(c)
    cents = F.substring_index(c, ",", -1)
    before_last_comma = c.substr(F.lit(1), F.length(c) - F.length(cents) - 1)
    digits = F.translate(before_last_comma, _PRICE_NOISE, "")
    # The cast skips plain spaces itself; only text that it can't read needs the slower strip.
    reais = F.coalesce(digits.try_cast("bigint"), strip(digits).try_cast("bigint"))
    return F.when(c.contains(","), reais)


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL for NULL input or a zero divisor."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def ratio_text(c, decimals: int = 4) -> Column:
    """Half-even rounded text with comma thousands separators (``'1,234.5000'``)."""
    return F.format_number(col_of(c), decimals)
