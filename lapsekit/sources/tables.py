"""Schemas of the six source tables and the loader that reads them.

Tables are read with declared schemas, never inferred, so a file written with a
different type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(14, 4)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("company", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("state_province", T.StringType()),
            T.StructField("country_region", T.StringType()),
        ]
    ),
    "purchase_orders": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("employee_id", T.LongType()),
            T.StructField("order_date", T.TimestampNTZType()),
            T.StructField("required_date", T.TimestampNTZType()),
            T.StructField("shipped_date", T.TimestampNTZType()),
            T.StructField("status_id", T.LongType()),
            T.StructField("shipping_fee", MONEY),
            T.StructField("taxes", MONEY),
            T.StructField("ship_city", T.StringType()),
            T.StructField("ship_country_region", T.StringType()),
        ]
    ),
    "order_lines": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("quantity", T.DecimalType(12, 4)),
            T.StructField("unit_price", MONEY),
            T.StructField("discount", T.DecimalType(5, 4)),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("discontinued", T.IntegerType()),
            T.StructField("list_price", MONEY),
        ]
    ),
    "order_statuses": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("status_name", T.StringType()),
        ]
    ),
    "employees": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("territory", T.StringType()),
        ]
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# Column that must be non-null for a row to be usable, per table.
KEY_COLUMNS = {
    "accounts": "id",
    "purchase_orders": "id",
    "order_lines": "order_id",
    "products": "id",
    "order_statuses": "id",
    "employees": "id",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table from ``base/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Tables:
    """The six source tables as lazy DataFrames."""

    accounts: DataFrame
    purchase_orders: DataFrame
    order_lines: DataFrame
    products: DataFrame
    order_statuses: DataFrame
    employees: DataFrame


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Lazily read all six tables found under ``base``."""
    return Tables(**{name: read_table(spark, base, name) for name in TABLE_NAMES})
