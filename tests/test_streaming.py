"""Incremental jobs: out-of-order arrival, repeated rows, replays and restarts.

Orders are cut from the sf0.001 tables into files that arrive in shuffled order, with
copies of some rows, and the stream is stopped and restarted from its checkpoint part
way through. The final tables must equal a batch computation over all rows.
"""

import datetime as dt
import glob
import os
import time

import pyspark.sql.functions as F
import pytest
from lapsekit.sources.tables import read_table
from lapsekit.streaming import activity, dormancy, last_order, profile_merge
from lapsekit.streaming.customer_figures import add_orders, customer_figures
from lapsekit.streaming.profile_merge import current_profile, merge_profile_batch
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "purchase_orders")


def _drop_files(orders, source, parts, seed):
    """Write orders as ``parts`` files in an order unrelated to the dates, with copies."""
    shuffled = orders.withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)))
    copies = orders.where(F.pmod(F.col("id"), F.lit(17)) == 0).withColumn("part", F.lit(parts - 1))
    rows = shuffled.unionByName(copies)
    for p in range(parts):
        rows.where(F.col("part") == p).drop("part").coalesce(1).write.mode("overwrite").parquet(f"{source}/part={p}")
    return [f"{source}/part={p}" for p in range(parts)]


def _run_in_two_stages(spark, orders, scratch, runner, parts=6):
    """Feed half the files, stop, then add the rest and restart from the checkpoint."""
    staged = f"{scratch}/staged"
    files = _drop_files(orders, staged, parts, seed=3)
    source = f"{scratch}/source"
    folder = f"{scratch}/state"
    for i, f in enumerate(files):
        spark.read.parquet(f).write.mode("overwrite").parquet(f"{source}/file{i}")
        if i == parts // 2:
            runner(spark, source + "/*", folder)
    return runner(spark, source + "/*", folder)


def _ref(data_dir, sql):
    return duck(sql, f"{data_dir}/sf0.001")


def test_daily_activity_stream_with_restart(spark, orders, scratch, data_dir):
    out = _run_in_two_stages(
        spark, orders, scratch, lambda s, src, f: activity.daily_order_activity_stream(s, src, f, max_files_per_trigger=1)
    )
    assert_same_rows(out.toPandas(), _ref(data_dir, activity.DAILY_ORDER_ACTIVITY_STREAM_SQL))


def test_last_order_stream_with_restart(spark, orders, scratch, data_dir):
    out = _run_in_two_stages(
        spark, orders, scratch, lambda s, src, f: last_order.customer_last_order_stream(s, src, f, buckets=8, max_files_per_trigger=1)
    )
    assert_same_rows(out.toPandas(), _ref(data_dir, last_order.CUSTOMER_LAST_ORDER_STREAM_SQL))


def test_replaying_a_batch_changes_nothing(spark, orders, scratch):
    source = f"{scratch}/source"
    orders.write.parquet(f"{source}/all")
    folder = f"{scratch}/state"
    first = activity.daily_order_activity_stream(spark, source + "/*", folder).toPandas()
    assert len(first) > 0 and first["orders"].sum() == orders.select("id").distinct().count()
    # The same rows arriving again in a new file (a replay) are recognised and not counted.
    orders.write.parquet(f"{source}/replay")
    second = activity.daily_order_activity_stream(spark, source + "/*", folder).toPandas()
    assert_same_rows(second, first)


def test_profile_merge_batches_replays_and_early_lines(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    accounts = read_table(spark, base, "accounts")
    orders = read_table(spark, base, "purchase_orders")
    lines = read_table(spark, base, "order_lines")
    year = F.year("order_date")
    folder = f"{scratch}/profile"
    # Lines of 2025 orders arrive one batch before their orders.
    merge_profile_batch(folder, 0, orders.where(year < 2022), lines.join(
        orders.where((year < 2022) | (year == 2025)).select(F.col("id").alias("order_id")), "order_id", "left_semi"), buckets=8)
    merge_profile_batch(folder, 1, orders.where((year >= 2022) & (year < 2025)), lines.join(
        orders.where((year >= 2022) & (year < 2025)).select(F.col("id").alias("order_id")), "order_id", "left_semi"), buckets=8)
    # Batch 1 replayed after a failure, then the last batch with the remaining lines.
    merge_profile_batch(folder, 1, orders.where((year >= 2022) & (year < 2025)), lines.join(
        orders.where((year >= 2022) & (year < 2025)).select(F.col("id").alias("order_id")), "order_id", "left_semi"), buckets=8)
    rest = lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti")
    merge_profile_batch(folder, 2, orders.where(year >= 2025), rest, buckets=8)
    got = current_profile(spark, folder, accounts).toPandas()
    expected = duck(
        """
        WITH o AS (SELECT DISTINCT id, customer_id, order_date FROM purchase_orders),
        l AS (SELECT order_id, count(*) AS n_lines, sum(quantity * unit_price) AS amt FROM order_lines GROUP BY order_id)
        SELECT a.id AS customer_id, count(o.id) AS n_orders, coalesce(sum(l.n_lines), 0)::BIGINT AS n_lines,
               min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
               coalesce(sum(l.amt), 0)::DOUBLE AS spent
        FROM accounts a LEFT JOIN o ON o.customer_id = a.id LEFT JOIN l ON l.order_id = o.id GROUP BY a.id
        """,
        base,
    )
    assert_same_rows(got, expected)


def _batch(spark, *rows):
    """Orders given as (id, customer, time)."""
    dated = [(i, customer, dt.datetime.fromisoformat(at)) for i, customer, at in rows]
    return spark.createDataFrame(dated, "id long, customer_id long, order_date timestamp_ntz")


def _figures(spark, folder):
    found = customer_figures(spark, folder).select("customer_id", "n_orders", "last_order_id", F.date_format("last_order_date", "MM-dd"))
    return {tuple(x) for x in found.collect()}


def test_a_small_batch_reads_no_old_orders(spark, scratch):
    add_orders(_batch(spark, (1, 1, "2020-01-01"), (2, 2, "2020-05-01")), 0, scratch, 4)
    with open(f"{scratch}/order_log/order_year=2020/broken.parquet", "w") as file:  # reading this folder now fails
        file.write("no parquet")
    add_orders(_batch(spark, (3, 1, "2024-01-01")), 1, scratch, 4)
    assert _figures(spark, scratch) == {(1, 2, 3, "01-01"), (2, 1, 2, "05-01")}


def _lines(spark, *rows):
    """Lines given as (order, quantity), each at a price of 0.1."""
    return spark.createDataFrame(rows, "order_id long, quantity int").selectExpr(
        "order_id", "cast(quantity as decimal(12,4)) quantity", "cast(0.1 as decimal(14,4)) unit_price"
    )


def _profile(spark, folder):
    found = current_profile(spark, folder, spark.range(1, 5)).withColumn("last", F.date_format("last_order_date", "MM-dd"))
    return {tuple(x) for x in found.select("customer_id", "n_orders", "n_lines", "last", "spent").collect()}


def test_a_profile_batch_reads_no_old_orders_or_lines(spark, scratch):
    orders = _batch(spark, (1, 1, "2020-01-01"), (2, 2, "2020-05-01"))
    merge_profile_batch(scratch, 0, orders, _lines(spark, (1, 1), (1, 2), (2, 3)), buckets=4)
    # Corrupted for the test: the rows of stored files are wiped, only their footers can still be read.
    for path in glob.glob(f"{scratch}/**/*.parquet", recursive=True):
        if "/profile/" not in path and "/_" not in path.removeprefix(scratch):
            with open(path, "r+b") as file:
                size = file.seek(-8, os.SEEK_END)
                footer = int.from_bytes(file.read(4), "little")
                file.seek(4)
                file.write(b"\xff" * (size - footer - 4))
            os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    merge_profile_batch(scratch, 1, _batch(spark, (3, 1, "2024-01-01"), (4, None, "2024-01-01")), _lines(spark, (3, 4), (4, 1)))
    assert _profile(spark, scratch) == {(1, 2, 3, "01-01", 0.7), (2, 1, 1, "05-01", 0.3), (3, 0, 0, None, 0.0), (4, 0, 0, None, 0.0)}


def test_a_failed_profile_batch_is_made_good(spark, scratch, monkeypatch):
    first = _batch(spark, (1, 1, "2024-01-01"), (1, 1, "2024-01-01"), (2, 2, "2024-02-01")), _lines(spark, (1, 1), (1, 1), (3, 5))
    second = _batch(spark, (1, 1, "2024-01-01"), (3, 3, "2024-01-15")), _lines(spark, (2, 2), (4, 7))
    third = _batch(spark, (2, 2, "2024-02-01"), (4, 1, "2024-03-01")), _lines(spark, (3, 1), (9, 9))
    merge_profile_batch(scratch, 0, *first, buckets=4)
    with monkeypatch.context() as patch:
        patch.setattr(profile_merge, "replace_buckets", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_profile_batch(scratch, 1, *second)
    merge_profile_batch(scratch, 2, *third)
    expected = {(1, 2, 3, "03-01", 0.9), (2, 1, 1, "02-01", 0.2), (3, 1, 2, "01-15", 0.6), (4, 0, 0, None, 0.0)}
    for batch_id, batch in ((1, second), (0, first)):
        merge_profile_batch(scratch, batch_id, *batch)
        assert _profile(spark, scratch) == expected


def test_days_are_counted_alike_in_every_time_zone(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "Pacific/Honolulu")
    time.tzset()
    try:
        _batch(spark, (1, 1, "2024-01-01 23:30"), (2, 2, "2024-01-11 00:30")).withColumn("x", F.lit(1)).write.parquet(f"{scratch}/source/a")
        found = dormancy.dormancy_alert_stream(spark, f"{scratch}/source/*", f"{scratch}/state")
        assert {(x["customer_id"], x["days_dormant"]) for x in found.collect()} == {(1, 10), (2, 0)}
    finally:
        monkeypatch.undo()
        time.tzset()
