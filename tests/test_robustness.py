"""Constant series, malformed dates and tables stored as folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskloom.functions.ratios import correlation
from riskloom.sources.streams import read_table_stream
from riskloom.sources.tables import read_table


def test_constant_series_has_no_correlation(spark):
    rows = [("flat", 1.0, float(i)) for i in range(5)] + [("line", float(i), 2.0 * i) for i in range(5)] + [("line", None, 1.0)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    found = {r.k: r.c for r in df.groupBy("k").agg(correlation(F.col("x"), F.col("y")).alias("c")).collect()}
    assert found["flat"] is None and abs(found["line"] - 1) < 1e-9


def test_stream_reads_a_file_and_a_folder_of_parts(spark, base_dir, tmp_path):
    batch = read_table(spark, base_dir, "stream_messages")
    batch.repartition(3).write.parquet(os.path.join(tmp_path, "stream_messages.parquet"))
    for place in (base_dir, str(tmp_path)):
        query = (
            read_table_stream(spark, place, "stream_messages")
            .writeStream.format("memory").queryName("stream_copy").outputMode("append")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
        assert spark.table("stream_copy").count() == batch.count()
