"""Staging files between pipeline tasks: gzip, semicolon-separated, with a header.

The options make the text round trip exact: values keep leading and
trailing spaces, quotes are doubled, cells may hold newlines and
semicolons, and NULL (an empty unquoted cell) stays distinct from empty
text (``""``). Lists are written as JSON text. Many part files are
written, not one, so the next task can read them in parallel even though
gzip itself cannot be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

_WRITE = {
    **_COMMON,
    "compression": "gzip",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}

_READ = {
    **_COMMON,
    "multiLine": "true",
    # NULL is an empty unquoted cell; a NUL sentinel keeps "" as empty text.
    "nullValue": "\u0000",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}


def lists_as_text(df: DataFrame) -> DataFrame:
    """Array columns as JSON text, the way a staging file holds them."""
    return df.select([F.to_json(c.name).alias(c.name) if isinstance(c.dataType, T.ArrayType)
                      else F.col(c.name) for c in df.schema.fields])


def write_staging(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a staging file set at ``path``."""
    lists_as_text(df).write.mode(mode).options(**_WRITE).csv(path)


def read_staging(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staging file set with a declared schema (gzip is recognized by suffix)."""
    return spark.read.options(**_READ).schema(schema).csv(path)
