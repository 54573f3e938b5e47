"""Document-level toxicity scoring with a recurrent network trained on a sample of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName
from tablewright.functions.chance import random_bits
from tablewright.jobs import DEFAULT_SEED
from tablewright.llm.tasks import Columns, make_batch_udf, map_stream
from tablewright.llm.texts import utf8
from tablewright.llm.window_classifier import WindowClassifier, fit_classifier
from tablewright.session import checkpoint, prepare_session

THRESHOLD = 0.5
SAMPLE_ROWS = 8000
SAMPLE_BYTES = 24 * 2**20
# Cap each text's fraction of the byte budget so that one huge text cannot dominate the sample.
MAX_TEXT_SHARE = 0.1
EPOCHS, EPOCH_STEPS = 3, 150


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample labelled texts up to the row and byte limits into one partition, in a deterministic, seeded order."""
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        F.max(F.col("toxic").cast("int")).alias("label")
    ).join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = (
        valid_labels.withColumn("draw", random_bits(seed, "doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.filter(F.length("text") <= max_bytes * MAX_TEXT_SHARE)
    texts = checkpoint(
        texts.withColumn("draw", F.struct("draw", F.xxhash64("text"))).distinct()
    )
    sizes = (
        texts.select("draw", F.length("text").alias("size"))
        .orderBy("draw")
        .limit(max_rows)
    )
    within_budget = sizes.withColumn(
        "used", F.sum("size").over(Window.orderBy("draw"))
    ).filter(F.col("used") <= max_bytes)
    sample = texts.join(F.broadcast(within_budget), "draw", "semi")
    return sample.repartition(1).sortWithinPartitions("draw").select("text", "label")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    epochs: int = EPOCHS,
    steps_per_epoch: int = EPOCH_STEPS,
    seed: int = DEFAULT_SEED,
) -> WindowClassifier | None:
    """Train a toxicity classifier on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Uses a random sample of at most ``sample_rows`` whole texts and ``sample_bytes`` bytes, skipping texts over a
    tenth of that budget. Text is the only feature. Null ids and other label values are ignored, duplicate rows
    count once, and an id with conflicting labels is toxic. Returns None unless the sample contains both classes.
    """

    def train(batches: Iterator[Columns]) -> Iterator[Columns]:
        examples = [example for columns in batches for example in zip(*columns)]
        if len({label for _, label in examples}) == 2:
            texts, targets = zip(*examples)
            yield [
                [
                    fit_classifier(
                        texts, np.array(targets), epochs, steps_per_epoch, seed
                    ).to_bytes()
                ]
            ]

    model_rows = map_stream(
        _sample_labelled_texts(docs, labels, sample_rows, sample_bytes, seed),
        train,
        "model binary",
    ).collect()
    return WindowClassifier.from_bytes(model_rows[0].model) if model_rows else None


def toxicity_score(
    spark: SparkSession, model: WindowClassifier | None, text: ColumnOrName = "text"
) -> Column:
    """Score a text of any length from 0 to 1, based on its two most toxic sliding windows.

    Text that is null or has no words scores 0. If ``model`` is None, every text scores 0.
    """
    if model is None:
        return F.lit(0.0)
    prepare_session(spark)
    broadcast_params = spark.sparkContext.broadcast((model.weights, model.odds))

    def kernel(texts: Sequence[bytes]) -> Columns:
        return [WindowClassifier(*broadcast_params.value).score(texts)]

    return make_batch_udf(kernel, "score double")(utf8(text)).score


def drop_toxic(
    docs: DataFrame, model: WindowClassifier | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns and duplicate rows."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)
