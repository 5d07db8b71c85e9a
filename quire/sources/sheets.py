"""Readers of sheets kept by hand and exported as CSV: monthly rates and the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quire.sources.schemas import CATALOG, FX_RATES, REQUIRED
from quire.sources.tables import check_columns


def _sheet(spark: SparkSession, path: str, first: str | None = None) -> DataFrame:
    """All fields as text, under lower-case headers with ``_`` for spaces; ``first`` names the first column."""
    rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    names = [c.strip().lower().replace(" ", "_") for c in rows.columns]
    return rows.toDF(*([first, *names[1:]] if first else names))


def _typed(field: StructField) -> Column:
    """A field in its column's type; empty is null, numbers may have thousands separators.

    A value that can't be read fails the read.
    """
    kind, text = field.dataType, F.col(field.name)
    if kind.typeName() == "string":
        return F.nullif(text, F.lit("")).alias(field.name)
    text = F.nullif(F.trim(text), F.lit(""))
    if kind.typeName() == "date":
        value = F.coalesce(text.try_cast("date"), F.try_to_date(text, "M/d/yyyy"))
    else:
        value = F.replace(text, F.lit(","), F.lit("")).try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit(f"unreadable {field.name}: "), text)).cast(kind)
    return F.when(text.isNotNull() & value.isNull(), wrong).otherwise(value).alias(field.name)


def _select(rows: DataFrame, schema: StructType, name: str) -> DataFrame:
    check_columns(rows.columns, REQUIRED[name], name)
    return rows.select(*[_typed(f) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def read_rate_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The wide monthly rate table; the first column holds the month, whatever its header."""
    return _select(_sheet(spark, path, first="rate_month"), FX_RATES, "fx_rates")


def read_catalog_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The catalog table from one CSV file; ``row_no`` counts its lines from 1.

    Dates are ``yyyy-mm-dd`` or ``m/d/yyyy``.
    """
    rows = _sheet(spark, path).drop("row_no")
    # a file with quoted line breaks is read in order by one task
    return _select(rows.withColumn("row_no", (F.monotonically_increasing_id() + 1).cast("string")), CATALOG, "catalog")
