"""Queries that sort the whole topic do so in tasks of a bounded size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidepool.plans import readings
from tidepool.session import FIRST_PARTITIONS, PARTITION_BYTES, small_tasks

BYPASS_LIMIT = 200  # Spark's default for spark.shuffle.sort.bypassMergeThreshold


def test_compressible_rows_are_spread_over_more_tasks(spark):
    def tasks():
        return spark.range(6_000_000).repartition("id").select(F.spark_partition_id().alias("task")).distinct().count()

    first = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    spark.conf.set(first, "false")
    try:
        before = tasks()
        with small_tasks(spark):
            assert tasks() > before
        assert tasks() == before
    finally:
        spark.conf.unset(first)
    assert spark.conf.get(FIRST_PARTITIONS, None) is None


def test_tasks_that_read_files_keep_few_rows(spark, tmp_path):
    spark.range(3_000_000).select(F.rand(1).alias("x")).coalesce(1) \
        .write.option("parquet.block.size", 1_000_000).parquet(f"{tmp_path}/rows")

    def parts():
        return spark.read.parquet(f"{tmp_path}/rows").rdd.getNumPartitions()

    fewest = "spark.sql.files.minPartitionNum"
    spark.conf.set(fewest, "1")
    try:
        assert parts() == 1
        with small_tasks(spark):
            assert parts() > 1
            assert int(spark.conf.get(FIRST_PARTITIONS)) <= BYPASS_LIMIT  # above it, a task keeps all it writes
    finally:
        spark.conf.unset(fewest)


def sizes_at_checkpoints(spark, monkeypatch, query, tables):
    frame = type(spark.range(1))
    checkpoint, sizes = frame.checkpoint, []

    def noted(self, *args, **kwargs):
        sizes.append(spark.conf.get(PARTITION_BYTES, None))
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", noted)
    query(spark, tables).collect()
    return sizes


@pytest.mark.parametrize("query", [readings.late_message_report, readings.session_summaries])
def test_topic_is_sorted_in_small_tasks(spark, odd, monkeypatch, query):
    assert "8m" in sizes_at_checkpoints(spark, monkeypatch, query, odd)


@pytest.mark.parametrize("query, steps", [(readings.session_summaries, 2), (readings.reading_outcomes, 2), (readings.co_location_groups, 3)])
def test_sessions_are_put_together_in_small_tasks(spark, odd, monkeypatch, query, steps):
    assert sizes_at_checkpoints(spark, monkeypatch, query, odd).count("8m") == steps
