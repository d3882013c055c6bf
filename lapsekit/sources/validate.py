"""Load, check and clean the six source tables.

Each table is read with its declared schema. Rows whose key is NULL go to a quarantine
table with the table name and reason; exact repeats of an order row (double exports)
are dropped; everything else is kept unchanged, including rows that reference unknown
ids, which the analyses handle through their join rules. Text is never trimmed,
case-folded or normalised. Outputs are overwritten, so a rerun writes identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.sources.tables import KEY_COLUMNS, TABLE_NAMES, read_table

# Tables whose exact repeated rows are copies of one record rather than real rows.
DEDUPLICATED_TABLES = ("purchase_orders",)

QUARANTINE_SCHEMA = "table_name string, reason string, row_json string"


def validate_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of one table."""
    key = KEY_COLUMNS[name]
    clean = df.where(F.col(key).isNotNull())
    if name in DEDUPLICATED_TABLES:
        clean = clean.dropDuplicates()
    rejected = df.where(F.col(key).isNull()).select(
        F.lit(name).alias("table_name"),
        F.lit(f"null {key}").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
    )
    return clean, rejected


def source_load_validate(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Validate every table under ``source`` and write ``target/clean/<table>`` and
    ``target/quarantine``; returns per-table counts read back from the written tables."""
    summaries = []
    quarantine = None
    for name in TABLE_NAMES:
        raw = read_table(spark, source, name)
        clean, rejected = validate_table(raw, name)
        clean.write.mode("overwrite").parquet(f"{target}/clean/{name}")
        quarantine = rejected if quarantine is None else quarantine.unionByName(rejected)
        summaries.append((name, raw))
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    written_q = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/quarantine")
    out = None
    for name, raw in summaries:
        kept = spark.read.parquet(f"{target}/clean/{name}").agg(F.count(F.lit(1))).scalar()
        rejected = written_q.where(F.col("table_name") == name).agg(F.count(F.lit(1))).scalar()
        read = raw.agg(F.count(F.lit(1))).scalar()
        row = spark.range(1).select(
            F.lit(name).alias("table_name"),
            read.alias("rows_read"),
            kept.alias("rows_kept"),
            rejected.alias("rows_rejected"),
            (read - kept - rejected).alias("rows_deduplicated"),
        )
        out = row if out is None else out.unionByName(row)
    return out


# Reference SQL (DuckDB dialect): the counts the validation job must report.
SOURCE_LOAD_VALIDATE_SQL = """
SELECT 'accounts' AS table_name, count(*) AS rows_read, count(id) AS rows_kept,
       count(*) - count(id) AS rows_rejected, 0::BIGINT AS rows_deduplicated FROM accounts
UNION ALL
SELECT 'purchase_orders', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders WHERE id IS NOT NULL)),
       count(*) - count(id),
       count(id) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders WHERE id IS NOT NULL))
FROM purchase_orders
UNION ALL
SELECT 'order_lines', count(*), count(order_id), count(*) - count(order_id), 0 FROM order_lines
UNION ALL
SELECT 'products', count(*), count(id), count(*) - count(id), 0 FROM products
UNION ALL
SELECT 'order_statuses', count(*), count(id), count(*) - count(id), 0 FROM order_statuses
UNION ALL
SELECT 'employees', count(*), count(id), count(*) - count(id), 0 FROM employees
"""
