"""Sensor messages from a topic, in Kafka's record shape.

Columns: ``key binary, value binary, topic string, partition int,
offset long, timestamp timestamp, timestampType int``.  A message is
identified by ``(topic, partition, offset)``; a consumer replay delivers the
same message again, identical in every column.  The value of a reading is
``user,location,intensity`` in UTF-8.

The decode is a chain of column expressions; invalid UTF-8 becomes U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.fields import field, split_fields, strict_long
from tidepool.operators.rows import fail_on_reason, keep_rows

MESSAGE_ID = ["topic", "partition", "offset"]


def message_text(value: Column | None = None) -> Column:
    """The message value as text; bad UTF-8 bytes become U+FFFD, null stays null."""
    value = F.col("value") if value is None else value
    return F.make_valid_utf8(value.cast("string"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: drops consumer replays."""
    return messages.dropDuplicates(MESSAGE_ID)


def merge_landed(landed: DataFrame, incoming: DataFrame) -> DataFrame:
    """The landed topic after adding ``incoming`` messages, each message once.

    Messages already landed (same topic, partition and offset) and replayed
    copies within ``incoming`` are skipped; write the result as the table's
    next version.  One anti join on the message id: adaptive execution
    broadcasts the side that turns out small.
    """
    fresh = distinct_messages(incoming).join(landed.select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
    return landed.unionByName(fresh)


def parse_readings(df: DataFrame, text: Column) -> DataFrame:
    """Add ``user_id``, ``location``, ``intensity`` and ``reason`` parsed from ``text``.

    Fields are split on commas, fields after the third are ignored and trailing
    empty fields vanish.  ``user_id`` and ``intensity`` take a sign and ASCII
    digits within 64 bits; ``location`` is kept verbatim.  ``reason`` is null
    for a good reading, otherwise the first of ``null_value``,
    ``missing_field``, ``bad_user``, ``bad_intensity`` that applies.

    The text, its fields and the two numbers are separate projections, so each
    is computed once per row rather than once per use.
    """
    parsed = df.withColumn("_r_text", text) \
        .withColumn("_r_fields", split_fields(F.col("_r_text"), ",")) \
        .withColumn("_r_user", strict_long(field(F.col("_r_fields"), 0))) \
        .withColumn("_r_intensity", strict_long(field(F.col("_r_fields"), 2)))
    reason = (F.when(F.col("_r_text").isNull(), F.lit("null_value"))
              .when(F.size("_r_fields") < 3, F.lit("missing_field"))
              .when(F.col("_r_user").isNull(), F.lit("bad_user"))
              .when(F.col("_r_intensity").isNull(), F.lit("bad_intensity")))
    ok = F.col("reason").isNull()
    return parsed.withColumn("reason", reason) \
        .withColumn("user_id", F.when(ok, F.col("_r_user"))) \
        .withColumn("location", F.when(ok, field(F.col("_r_fields"), 1))) \
        .withColumn("intensity", F.when(ok, F.col("_r_intensity"))) \
        .drop("_r_text", "_r_fields", "_r_user", "_r_intensity")


def readings(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed readings, one per message copy (no de-duplication here).

    Columns: ``topic, partition, offset, arrival, user_id, location, intensity``.
    ``on_error`` is ``drop`` (skip malformed messages) or ``fail`` (raise on the
    first one).  The check sits in a filter so column pruning cannot skip it.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    parsed = parse_readings(messages.select(*MESSAGE_ID, "timestamp", "value"),
                            message_text(F.col("value")))
    if on_error == "fail":
        parsed = fail_on_reason(parsed, F.col("reason"), F.concat_ws(
            ":", F.col("topic"), F.col("partition"), F.col("offset")))
    else:
        parsed = keep_rows(parsed, F.col("reason").isNull())
    return parsed.select(*MESSAGE_ID, F.col("timestamp").alias("arrival"),
                         "user_id", "location", "intensity")


def malformed_readings(messages: DataFrame) -> DataFrame:
    """Messages that do not parse as readings: ``topic, partition, offset, raw, reason``."""
    parsed = parse_readings(messages.select(*MESSAGE_ID, "value"), message_text(F.col("value")))
    return keep_rows(parsed, F.col("reason").isNotNull()) \
        .select(*MESSAGE_ID, message_text(F.col("value")).alias("raw"), "reason")


def topic_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                  group_id_prefix: str | None = None, **extra: str) -> dict[str, str]:
    """Kafka source options for one topic, values only decoded later by :func:`readings`."""
    if not bootstrap_servers or not topic:
        raise ValueError("bootstrap servers and topic are required")
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
               "startingOffsets": starting_offsets}
    if group_id_prefix:
        options["groupIdPrefix"] = group_id_prefix
    options.update({k: str(v) for k, v in extra.items()})
    return options


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest", group_id_prefix: str | None = None,
               **extra: str) -> DataFrame:
    """Stream a Kafka topic; rows keep Kafka's record shape.

    Offsets are tracked in the query's checkpoint, so a restarted query
    resumes where it stopped.  Needs the Spark Kafka connector on the classpath.
    """
    options = topic_options(bootstrap_servers, topic, starting_offsets, group_id_prefix, **extra)
    return spark.readStream.format("kafka").options(**options).load()
