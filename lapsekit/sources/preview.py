"""Quick looks at raw tables before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_preview(df: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, all columns unchanged. The sort and limit
    plan as a bounded top-n per partition, never a full sort."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


# Reference SQL (DuckDB dialect) for the accounts preview.
TABLE_PREVIEW_SQL = "SELECT * FROM accounts ORDER BY id LIMIT 5"
SCAN_ACCOUNTS_SQL = "SELECT * FROM accounts"
SCAN_EMPLOYEES_SQL = "SELECT * FROM employees"
ORDERS_PREVIEW_SQL = "SELECT DISTINCT * FROM purchase_orders ORDER BY id LIMIT 3"
