"""Reading source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quire.sources.schemas import REQUIRED, SCHEMAS


class MissingColumnError(ValueError):
    """A source lacks a column that its ingest step needs."""


def table_path(root: str, name: str) -> str:
    """Location of source ``name`` under an input folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_columns(present: list[str], required: tuple[str, ...], name: str) -> None:
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing required column(s) {missing}")


def read_table(spark: SparkSession, path: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read a Parquet source with its declared schema.

    The file's own schema is checked first (a footer read, no job), so a
    missing required column raises :class:`MissingColumnError` instead of
    silently reading as nulls. The scan itself uses the declared schema, and
    Catalyst prunes it to the columns a report needs.
    """
    schema = schema or SCHEMAS[name]
    check_columns(spark.read.parquet(path).columns, REQUIRED.get(name, ()), name)
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source ``name`` from the input folder ``root``."""
    return read_table(spark, table_path(root, name), name)
