"""Publishing side by side, and numbers too large for narrow decimals."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import functions as F

from fundmart.functions.normalize import exact_quotient
from fundmart.sources.publish import TableStore
from fundmart.streaming.keyed import raw_stream
from helpers import feed


def test_tables_published_at_the_same_time_all_become_current(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: store.replace(spark.range(i + 1), f"table_{i}"), range(8)))
    assert [store.read(f"table_{i}").count() for i in range(8)] == list(range(1, 9))


def test_two_publications_of_one_table_leave_one_whole_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.current("t") is None
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda n: store.replace(spark.range(n), "t"), (10, 20)))
    assert store.read("t").count() in (10, 20)


def test_quotient_of_large_numbers(spark):
    rows = [(Decimal("2e16"), Decimal(10)), (Decimal(1), Decimal(3)), (Decimal(5), Decimal(0)), (None, Decimal(1))]
    df = spark.createDataFrame(rows, "a decimal(38,10), b decimal(38,10)")
    found = [r[0] for r in df.select(exact_quotient(F.col("a"), F.col("b"))).collect()]
    assert found == [Decimal("2e15"), Decimal("0.333333333333"), None, None]


def test_stream_reads_a_folder_given_by_uri(spark, tmp_path):
    feed(spark, ["{}", "{}"]).repartition(2).write.parquet(str(tmp_path / "raw_funds.parquet"))
    query = raw_stream(spark, f"file://{tmp_path}", "raw_funds").writeStream.format("memory").queryName("by_uri").trigger(availableNow=True)
    query.option("checkpointLocation", str(tmp_path / "position")).start().awaitTermination()
    assert spark.table("by_uri").count() == 2
