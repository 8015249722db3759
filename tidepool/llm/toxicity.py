"""Score texts for toxicity with boosted trees over a few dense features.

The features are densities of words that toxic texts use far more often than others,
how near such words stand to "you", and rates of capitals, exclamation marks and
disguised words.  Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tidepool.llm import text_arrays as ta
from tidepool.session import checkpoint_root, ensure_on_executors
from tidepool.sources.tables import read_table

LABELLED_ROWS = 20_000
LEXICON_WORDS = 500
SECOND_PERSON = "you your yours yourself du dein deine dich dir euch tu toi ton tes vous votre usted ustedes tus"

_bytes = np.arange(256)
_LETTER = (ta.LOWER >= 97) & (ta.LOWER <= 122) | (_bytes >= 128)
_WORDS = np.where(_LETTER, ta.LOWER, 32).astype(np.uint8)
_CAPITAL = (_bytes >= 65) & (_bytes <= 90)
_SHOUT = np.isin(_bytes, list(b"!?"))
_DISGUISE = np.isin(_bytes, list(b"0123456789@$*#_"))


def _word_table(column: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = ta.flat_bytes(column)
    letters = _WORDS[data]
    starts, ends, first = ta.word_bounds(letters, offsets)
    return ta.span_hash(ta.prefix_hash(ta.BYTE_VALUES[letters]), starts, ends), first, data, offsets


def _word_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a block: texts and toxic texts that hold it."""
    for block in ta.text_blocks(batches):
        words, first, _, _ = _word_table(block.column(1))
        toxic = block.column(0).to_numpy(zero_copy_only=False)
        each = [np.unique(words[a:b]) for a, b in zip(first, first[1:])]
        names, slot = np.unique(np.concatenate(each), return_inverse=True)
        held = np.repeat(toxic, [len(x) for x in each])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ta.as_long(names)), pa.array(np.bincount(slot, held, len(names)).astype(np.int64)),
             pa.array(np.bincount(slot, minlength=len(names)))], ["word", "toxic", "texts"])


def _features(lexicon: tuple[np.ndarray, np.ndarray], keep_text: bool = False):
    """Features of the text in the second column, after the other columns and, if asked for, the text."""
    second_person = np.sort(_word_table(pa.array([SECOND_PERSON]))[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = lexicon
        for block in ta.text_blocks(batches):
            words, first, data, offsets = _word_table(block.column(1))

            def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values, dtype=np.float64))[bounds])

            slot = np.minimum(np.searchsorted(names, words), max(len(names) - 1, 0))
            weight = np.where(names[slot] == words, weights[slot], 0) if len(names) else np.zeros(len(words))
            hit = weight > 0
            # A word is addressed if its own text has a second person at most three words away.
            place, counts = np.arange(len(words)), np.diff(first)
            met = np.append(0, np.cumsum(np.isin(words, second_person)))
            addressed = met[np.minimum(place + 4, np.repeat(first[1:], counts))] > met[np.maximum(place - 3, np.repeat(first[:-1], counts))]
            letter, disguise = _LETTER[data], _DISGUISE[data]
            disguised = np.zeros(len(data), bool)
            disguised[1:-1] = disguise[1:-1] & letter[:-2] & letter[2:]
            filled = np.diff(offsets) > 0
            disguised[offsets[:-1][filled]] = disguised[offsets[1:][filled] - 1] = False
            n_words, n_bytes = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
            hits = per_text(hit, first)
            table = np.stack([
                hits, hits / n_words, per_text(weight, first), per_text(weight, first) / n_words,
                per_text(hit & addressed, first) / n_words, per_text(_CAPITAL[data], offsets) / n_bytes,
                per_text(_SHOUT[data], offsets) / n_bytes, per_text(disguised, offsets) / n_words, np.log1p(np.diff(first))], 1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]), pa.array(table.ravel()))
            kept = block if keep_text else block.drop_columns(block.schema.names[1])
            yield kept.append_column("features", lists)
    return run


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without trees every text scores ``constant``."""

    lexicon: tuple[np.ndarray, np.ndarray]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0


def _tree_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit a model on at most about ``most_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``.  A quarter of the rows calibrates the
    trees that the others grow.  With one class only, that class's share is the score.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ensure_on_executors(spark)
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    share = most_rows / max(labels.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = labels.where(draw < share * 1_000_000)
    # Broadcast: the sample has about most_rows small rows, whatever the size of the input.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel((np.zeros(0, np.uint64), np.zeros(0)), constant=float(max(totals, default=0)))

    # Words that toxic texts hold at least four times as often, and not by chance.
    rate = F.expr(f"((toxic + 0.5) / {totals[1.0] + 1}) / ((texts - toxic + 0.5) / {totals[0.0] + 1})")
    expected = F.col("texts") * (totals[1.0] / (totals[0.0] + totals[1.0]))
    words = sample.select("toxic", "text").mapInArrow(_word_holders, "word long, toxic long, texts long") \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")) \
        .where(F.col("toxic") >= 4).withColumn("weight", F.log(rate)) \
        .withColumn("surprise", (F.col("toxic") - expected) / F.sqrt(expected)) \
        .where("weight > 1.4 AND surprise > 5").orderBy(F.desc("surprise"), "word").limit(LEXICON_WORDS).collect()
    names = np.array([r.word for r in words], np.int64).view(np.uint64)
    order = np.argsort(names)
    lexicon = names[order], np.array([r.weight for r in words])[order]

    rows = sample.select("doc_id", "text", "toxic") \
        .mapInArrow(_features(lexicon), "doc_id long, toxic double, features array<double>").checkpoint()
    calibrates = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) == 0
    grown = rows.where(~calibrates).withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=5, minInstancesPerNode=5).fit(grown)
    held = _tree_score(trees, rows.where(calibrates))
    if held.isEmpty():
        held = _tree_score(trees, rows)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(held)
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row: the probability that the text is toxic.

    A null text scores like an empty one.
    """
    if model.trees is None:
        return docs.select("doc_id", F.lit(model.constant).alias("score"))
    ensure_on_executors(docs.sparkSession)
    rows = docs.select("doc_id", "text").mapInArrow(_features(model.lexicon), "doc_id long, features array<double>")
    scored = model.calibration.transform(_tree_score(model.trees, rows))
    # Calibration makes steps; a trace of the trees' output keeps the order within a step.
    return scored.select("doc_id", (F.col("calibrated") * 0.999 + F.col("raw") * 0.001).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    if model.trees is None:
        return docs if model.constant < threshold else docs.limit(0)
    ensure_on_executors(docs.sparkSession)
    # Texts make up nearly all of a row, so they travel once: to be scored and to be kept.
    others = [field for field in docs.schema if field.name != "text"]
    carried = StructType().add("row", StructType(others)).add("text", docs.schema["text"].dataType).add("features", ArrayType(DoubleType()))
    rows = docs.select(F.struct(*[field.name for field in others]).alias("row"), "text") \
        .mapInArrow(_features(model.lexicon, keep_text=True), carried)
    scored = model.calibration.transform(_tree_score(model.trees, rows))
    return scored.where(F.col("calibrated") * 0.999 + F.col("raw") * 0.001 < threshold) \
        .select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model that the labelled documents give; a fifth of them is held out for tests."""
    labels = read_table(spark, tables_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    return learn_toxicity(read_table(spark, tables_dir, "documents"), labels)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return score_toxicity(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir)) \
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
