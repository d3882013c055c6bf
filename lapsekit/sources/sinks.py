"""Where and how jobs write their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsekit.session import checkpoint_root


def table_location(spark: SparkSession, name: str) -> str:
    """Stable location of a named output table under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lapsekit/tables/{name}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing the previous run, and return a
    DataFrame that reads the written table.

    With ``partition_by``, the rows of each value of that column lie in a folder of their own, so a
    filter on it reads nothing else.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
