"""Shared training and evaluation utilities for the supervised models."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

# Default train/test split: train on records before this timestamp and evaluate on the rest.
DEFAULT_CUTOFF = datetime(2025, 6, 23, tzinfo=timezone.utc)


def with_features(df: DataFrame) -> DataFrame:
    """Add a ``features`` vector column built from the numeric ``inputs`` array."""
    return df.withColumn("features", array_to_vector(col("inputs")))


def add_prior_examples(
    examples: DataFrame, neutral_inputs: Column, labels: Sequence[float]
) -> DataFrame:
    """Append one synthetic example with neutral inputs per label, returning ``(inputs, label)``.

    These act as a weak prior: a model can be fitted, and predicts neutrally, even if the training
    data is empty or contains only one label.
    """
    prior_examples = examples.sparkSession.range(1, numPartitions=1).select(
        neutral_inputs.alias("inputs"), explode(lit(list(labels))).alias("label")
    )
    return examples.select("inputs", col("label").cast("double")).unionByName(
        prior_examples
    )


def area_under_roc(df: DataFrame, score: Column, label: Column) -> float | None:
    """Return the exact ROC AUC, with ties counting half, or None if either class is missing."""
    scores_and_labels = df.select(
        score.cast("double").alias("rawPrediction"), label.cast("double").alias("label")
    )
    if scores_and_labels.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(numBins=0).evaluate(scores_and_labels)
