"""Session alerts and the search index as one job over one read of the sensor topic.

Sessions are kept in a table instead of a stream operator's state, because readings may
come long after their session has closed.  Each micro-batch forms sessions of its own
readings, takes back the stored sessions that these may extend or join, and stores the
merged ones.  A document lives as long as a closed session has its text.  The result is
the same wherever the input is cut into batches and however late readings come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.render import document_body, valid_document_id
from tidepool.functions.time import interval_ms
from tidepool.operators.index import id_rejects
from tidepool.operators.rows import keep_rows
from tidepool.operators.sessions import merge_sessions, sessionize
from tidepool.plans.readings import MIN_READINGS, SESSION_GAP, THRESHOLD, summary_text
from tidepool.session import adaptive, run_folder
from tidepool.sinks.changes import ChangeLog
from tidepool.sinks.once import StoredOnce
from tidepool.sinks.upsert import UpsertSink
from tidepool.sources.messages import MESSAGE_ID, malformed_readings, message_text, readings
from tidepool.sources.tables import read_table
from tidepool.streaming.runner import BatchSink, start
from tidepool.streaming.sources import table_stream

KEYS = ["user_id", "location"]
SESSION = ["first_us", "last_us", "total", "n"]
CLOCK = "batch long, latest_us long"


class AlertIndex:
    """``foreachBatch`` target that keeps alert sessions and their documents under ``folder``.

    Batches hold messages in the topic's record shape, each message once.  A session
    closes once the largest message timestamp so far has passed its end.
    ``index_writer`` gets ``id, body`` of every document that a batch wrote, with a null
    body for those that no session supports any longer.
    """

    def __init__(self, folder: str, gap: str = SESSION_GAP, threshold: int = THRESHOLD,
                 min_readings: int = MIN_READINGS, index_writer: BatchSink | None = None):
        self.gap_us = interval_ms(gap) * 1000
        self.threshold = threshold
        self.min_readings = min_readings
        self.index_writer = index_writer
        self.sessions = ChangeLog(f"{folder}/sessions", "user_id long, location string, first_us long, last_us long, "
                                                        "total decimal(30,0), n long, closed boolean")
        self.documents = ChangeLog(f"{folder}/documents", "id string")
        self.clock = UpsertSink(f"{folder}/clock", ["batch"], unique=True)
        self.query: StreamingQuery | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with adaptive(batch.sparkSession):
            self._take_in(batch, batch_id)

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = self._batches(spark).where(F.col("batch") < batch_id).select("latest_us")
        latest = seen.union(batch.select(F.max(F.unix_micros("timestamp")))).agg(F.max("latest_us")).first()[0]
        self.clock(spark.createDataFrame([(batch_id, latest)], CLOCK), batch_id)

        intense = keep_rows(readings(batch), F.col("intensity") > self.threshold)
        new = sessionize(intense, KEYS, F.unix_micros("arrival"), F.col("intensity"), self.gap_us, bucket_ms=600_000_000) \
            .select(*KEYS, F.col("first_ms").alias("first_us"), F.col("last_ms").alias("last_us"),
                    F.col("total").cast("decimal(30,0)").alias("total"), F.col("n").cast("long").alias("n"))
        self._update(new, batch_id, F.lit(latest))

    def _batches(self, spark: SparkSession) -> DataFrame:
        return self.clock.latest(spark, CLOCK)

    def _update(self, new: DataFrame, batch_id: int, now: Column) -> None:
        """Merge sessions into the stored ones, close those that ended before ``now``, and write their documents."""
        spark = new.sparkSession
        reach = new.groupBy(*KEYS).agg((F.min("first_us") - self.gap_us).alias("low"), (F.max("last_us") + self.gap_us).alias("high"))
        stored = self.sessions.counts(spark, before=batch_id).drop("count", "changed_at").join(reach, KEYS, "left")
        taken = stored.where("NOT closed OR (last_us >= low AND first_us <= high)").drop("low", "high").checkpoint()
        # The new sessions of a key are apart from each other; only stored ones can join them.
        met = taken.select(*KEYS).distinct()
        parts = taken.select(*KEYS, *SESSION).unionByName(new.join(met, KEYS, "left_semi"))
        merged = merge_sessions(parts, KEYS, self.gap_us).unionByName(new.join(met, KEYS, "left_anti")) \
            .withColumn("closed", F.coalesce(F.col("last_us") + self.gap_us < now, F.lit(False)))
        self.sessions(taken.withColumn("change", F.lit(-1)).unionByName(merged.withColumn("change", F.lit(1))), batch_id)

        changed = self.sessions.batch(spark, batch_id).where("closed")
        written = changed.where(F.col("n") >= self.min_readings).select(self._text().alias("id"), "change")
        self.documents(written.where(valid_document_id(F.col("id"))), batch_id)
        if self.index_writer:
            ids = self.documents.batch(spark, batch_id).select("id")
            left = self.documents.counts(spark, before=batch_id + 1).select("id", document_body(F.col("id")).alias("body"))
            self.index_writer(ids.join(left, "id", "left"), batch_id)

    @staticmethod
    def _text() -> Column:
        return summary_text(F.col("user_id"), F.col("location"), F.expr("cast(total div n as bigint)"), F.col("n"))

    def close(self, spark: SparkSession) -> None:
        """Close all open sessions, as at the end of the input.

        This counts as the batch after the last one.  If more input comes after all, its
        first batch takes that place, and sessions are open again.
        """
        last = self._batches(spark).agg(F.max("batch")).first()[0]
        if last is not None:
            none = spark.createDataFrame([], "user_id long, location string, first_us long, last_us long, total decimal(30,0), n long")
            self._update(none, last + 1, F.lit(2**63 - 1))

    def latest(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """The documents that closed sessions support: ``id, body``."""
        return self.documents.counts(spark).select("id", document_body(F.col("id")).alias("body"))

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Summaries of closed sessions that can't be document ids: ``id, id_bytes, reason``."""
        sess = self.sessions.counts(spark).where(F.col("closed") & (F.col("n") >= self.min_readings))
        return id_rejects(sess.select(self._text().alias("id")), F.col("id"))


def split_messages(folder: str, tap: bool, quarantine: bool) -> BatchSink:
    """Copy every message text of a batch, and the malformed ones once more with the reason.

    Both outputs are keyed by message id.  Texts may hold newlines, which a file of lines
    cannot represent.
    """
    lines = UpsertSink(f"{folder}/raw_lines", MESSAGE_ID, unique=True)
    malformed = UpsertSink(f"{folder}/quarantine", MESSAGE_ID, unique=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        if tap:
            lines(batch.where(F.col("value").isNotNull())
                  .select(*MESSAGE_ID, message_text(F.col("value")).alias("line")), batch_id)
        if quarantine:
            malformed(malformed_readings(batch), batch_id)
    return write


def run_session_alerts(spark: SparkSession, messages: DataFrame, folder: str,
                       end_of_input: bool = False, tap: bool = True, quarantine: bool = True,
                       index_writer: BatchSink | None = None, also: BatchSink | None = None,
                       every: str | None = None) -> AlertIndex:
    """Run the session-alert job and its side outputs from one read of the topic.

    Outputs under ``folder``: the documents and sessions of the returned
    :class:`AlertIndex`, ``raw_lines`` (every message text) and ``quarantine`` (malformed
    messages with the reason), both read through an :class:`UpsertSink` keyed by message
    id.  ``also`` gets the same batches of messages.  A message that is delivered again
    counts once, however late: ``messages`` holds each as it first came.

    With ``every`` the job keeps running until ``query`` of the returned index is stopped;
    otherwise it ends with what is available, and ``end_of_input`` then closes all sessions.
    """
    index = AlertIndex(folder, index_writer=index_writer)
    side = split_messages(folder, tap, quarantine) if tap or quarantine else None
    # Offsets first: messages are sorted by them, and most topic names are equal.
    write = StoredOnce(f"{folder}/messages", ["offset", "partition", "topic"], side, also, index)
    index.query = start(messages, folder, write, "append", "messages", every)
    if not every:
        index.query.awaitTermination()
        if end_of_input:
            index.close(spark)
    return index


def session_alerts_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The session-alert job run as a stream over the topic; the final index."""
    folder = folder or run_folder(spark, "session-alerts")
    index = run_session_alerts(spark, table_stream(spark, tables_dir, "reading_messages"), folder, end_of_input=True)
    return index.latest(spark)


class MessageTexts:
    """``foreachBatch`` target that counts how often each message text was written to the index.

    Texts that can't be document ids go to a folder of their own, with the reason.
    """

    def __init__(self, folder: str):
        self.texts = ChangeLog(f"{folder}/texts", "id string")
        self.rejects = UpsertSink(f"{folder}/rejected", MESSAGE_ID, unique=True)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        texts = batch.where(F.col("value").isNotNull()).select(*MESSAGE_ID, message_text(F.col("value")).alias("id"))
        self.texts(texts.where(valid_document_id(F.col("id"))).select("id", F.lit(1).alias("change")), batch_id)
        self.rejects(id_rejects(texts, F.col("id")), batch_id)


def apply_writes(index: DataFrame, writes: DataFrame) -> DataFrame:
    """``index (doc_id, body, version, indexed_at)`` after ``writes (id, count, changed_at)``.

    Every write sets the body to the id's own text and raises the version by one.
    """
    counted = writes.groupBy(F.col("id").alias("doc_id")).agg(F.sum("count").alias("writes"), F.max("changed_at").alias("written_at"))
    merged = index.join(counted, "doc_id", "full_outer")
    written = F.col("writes").isNotNull()
    return merged.select(
        "doc_id", F.when(written, document_body(F.col("doc_id"))).otherwise(F.col("body")).alias("body"),
        (F.coalesce("version", F.lit(0)) + F.coalesce("writes", F.lit(0))).cast("long").alias("version"),
        F.coalesce("written_at", "indexed_at").alias("indexed_at"))


def run_shared_index(spark: SparkSession, messages: DataFrame, folder: str, end_of_input: bool = False,
                     every: str | None = None) -> tuple[AlertIndex, MessageTexts]:
    """Run both indexing jobs, message texts and session summaries, from one read of the topic."""
    texts = MessageTexts(folder)
    return run_session_alerts(spark, messages, folder, end_of_input, tap=False, also=texts, every=every), texts


def shared_search_index(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The search index after both jobs wrote to it: every message text, and every alert session's summary.

    A message writes once, however often it was delivered, and so does a session, as it
    stands at the end.  Versions count these writes on top of the index's own.
    """
    folder = folder or run_folder(spark, "shared-index")
    alerts, texts = run_shared_index(spark, table_stream(spark, tables_dir, "reading_messages"), folder, end_of_input=True)
    writes = texts.texts.counts(spark).unionByName(alerts.documents.counts(spark))
    return apply_writes(read_table(spark, tables_dir, "search_docs"), writes)
