"""Validation of the usage input before any work runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Integral types a usage time may have; text is also accepted and cast.
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class UsageSchemaError(ValueError):
    """The usage input lacks a column the scoring needs or has a wrong type."""


def _accepts(role: str, dtype: T.DataType | None) -> bool:
    if dtype is None:
        return False
    if role == "time":
        return isinstance(dtype, (*_INTEGRAL, T.StringType))
    return isinstance(dtype, T.StringType)


def usage_schema_report(
    schema: T.StructType,
    user: str = "aid",
    item: str = "pkgname",
    time: str = "uptime",
    category: str = "gp",
) -> list[tuple[str, str | None, bool]]:
    """``(column, found_type, ok)`` for each column the scoring reads.

    Names match exactly. ``found_type`` is the SQL type name in lower case,
    or None when the column is missing.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    report = []
    for role, name in (("user", user), ("item", item), ("category", category), ("time", time)):
        dtype = fields.get(name)
        found = dtype.simpleString().lower() if dtype is not None else None
        report.append((name, found, _accepts(role, dtype)))
    return report


def require_usage_schema(df: DataFrame, **columns: str) -> None:
    """Raise :class:`UsageSchemaError` unless every needed column is usable."""
    bad = [(c, t) for c, t, ok in usage_schema_report(df.schema, **columns) if not ok]
    if bad:
        detail = ", ".join(f"{c} ({t or 'missing'})" for c, t in bad)
        raise UsageSchemaError(f"usage input cannot be scored: {detail}")


def usage_schema_check(spark: SparkSession, df: DataFrame, **columns: str) -> DataFrame:
    """The schema report as a DataFrame ``column, found_type, ok``."""
    return spark.createDataFrame(
        usage_schema_report(df.schema, **columns),
        "column string, found_type string, ok boolean",
    )
