"""Place labels and state keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.functions import col_of


def city_label(state, city) -> Column:
    """Upper-case ``'UF - CITY'``; accents stay and a NULL part gives NULL."""
    return F.upper(F.concat(col_of(state), F.lit(" - "), col_of(city)))


def state_label(state) -> Column:
    """Upper-case state code, untrimmed."""
    return F.upper(col_of(state))


def normalized_code(c) -> Column:
    """State code trimmed of spaces at both ends and upper-cased."""
    return F.upper(F.trim(col_of(c)))


def md5_key(c) -> Column:
    """Lower-case hex MD5 of the normalized code."""
    return F.md5(normalized_code(c))


def sha256_raw(c) -> Column:
    """Lower-case hex SHA-256 of the code exactly as stored."""
    return F.sha2(col_of(c), 256)
