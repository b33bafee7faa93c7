"""Parsing of the raw ad texts as ``Column -> Column`` expressions.

All of these stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.functions import col_of

# Marker words of the price and per-ton texts, as the ad pages print them.
TOLL_MARKER = "Pedágio"          # "Pedágio", composed a-acute, exact case
PER_TON_MARKER = "tonelada"
NEGOTIABLE_MARKER = "combinar"      # matched in any case
DISTANCE_UNIT = "Km"                # removed with exact case

_VEHICLE_LIST_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}


def strip(c) -> Column:
    """Remove Unicode white space (including NBSP, tabs, newlines) at both ends."""
    return F.regexp_replace(col_of(c), r"(?U)\A\s+|\s+\z", "")


def split_location(c) -> tuple[Column, Column]:
    """Split ``'UF - City'`` at the first hyphen into stripped (state, city).

    Later hyphens stay in the city. Text without a hyphen, or NULL,
    gives NULL for both parts.
    """
    c = col_of(c)
    has_hyphen = c.contains("-")
    state = F.when(has_hyphen, strip(F.substring_index(c, "-", 1)))
    city = F.when(has_hyphen, strip(F.substr(c, F.instr(c, "-") + F.lit(1))))
    return state, city


def parse_distance(c) -> Column:
    """Distance text to whole kilometres: drop every ``Km``, strip, read an int.

    Only an optional sign followed by decimal digits that fit an int is
    accepted; ``'1.234 Km'``, ``'12 km'`` and ``'Não informado'`` give NULL.
    """
    bare = strip(F.replace(col_of(c), F.lit(DISTANCE_UNIT), F.lit("")))
    return F.when(bare.rlike(r"^[+-]?[0-9]+$"), bare.try_cast("int"))


def toll_flag(c) -> Column:
    """1 when the price text mentions the toll marker (exact case and accent), else 0."""
    return F.when(col_of(c).contains(TOLL_MARKER), F.lit(1)).otherwise(F.lit(0))


def ton_text(c) -> Column:
    """The per-ton marker text, with a missing marker read as empty text."""
    return F.coalesce(col_of(c), F.lit(""))


def per_ton_flag(c) -> Column:
    """1 when the per-ton text contains the marker word (exact case), else 0."""
    return F.when(ton_text(c).contains(PER_TON_MARKER), F.lit(1)).otherwise(F.lit(0))


def extract_price(c) -> Column:
    """Amount text between the first ``R$`` and the next ``+`` (or the end), stripped.

    NULL for negotiable prices (``combinar`` in any case), for text
    without ``R$`` and for an empty amount.
    """
    c = col_of(c)
    amount = strip(F.regexp_extract(c, r"R\$([^+]*)", 1))
    negotiable = F.lower(c).contains(NEGOTIABLE_MARKER)
    return F.when(c.isNotNull() & ~negotiable & c.contains("R$"),
                  F.nullif(amount, F.lit("")))


def parse_vehicle_list(c) -> Column:
    """List-literal text such as ``['Truck', 'Toco']`` to ``array<string>``.

    Single or double quotes are accepted and a comma inside quotes stays
    in the name; unparsable text gives NULL.
    """
    return F.from_json(col_of(c), "array<string>", _VEHICLE_LIST_OPTIONS)


def first_two(arr) -> tuple[Column, Column]:
    """Items 0 and 1 of an array, NULL where missing; later items are dropped."""
    arr = col_of(arr)
    return F.get(arr, 0), F.get(arr, 1)


def unquote(c) -> Column:
    """Remove one pair of surrounding single quotes when present."""
    c = col_of(c)
    quoted = c.startswith("'") & c.endswith("'") & (F.length(c) >= 2)
    return F.when(quoted, F.substr(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def scrub(c) -> Column:
    """Keep Unicode letters (with their combining marks), digits, underscore,
    white space and ``$ . , - / ( )``; remove every other character."""
    return F.regexp_replace(col_of(c), r"(?U)[^\p{L}\p{M}\p{N}_\s$.,\-/()]", "")
