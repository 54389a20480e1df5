"""Classify forbidden messages from context words so that obfuscated spellings can be flagged.

Labels come from the validation results. The forbidden words themselves are masked, so the model
learns only from the words that co-occur with them.
"""

import logging
from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from millrace.functions.strings import words
from millrace.models.training import DEFAULT_CUTOFF, area_under_roc, add_prior_examples
from millrace.operators.messages import DEFAULT_RULES, FORBIDDEN_PREFIX, ValidationRules
from millrace.plans.text.validation import load_verdicts
from millrace.sources.scratch import materialize, create_scratch_folder

logger = logging.getLogger(__name__)

# Feature hashing keeps the model size independent of the vocabulary size.
HASH_BUCKETS = 1 << 17


def mask_forbidden_words(
    validated_df: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Return each message's ``forbidden`` label and allowed words (``inputs``), skipping empty or overlong messages."""
    reason = col("reason")
    context_words = F.filter(
        words(col("clean_text")), lambda word: ~rules.has_forbidden_word(word)
    )
    eligible_df = validated_df.filter(
        reason.isNull() | reason.startswith(FORBIDDEN_PREFIX)
    )
    return eligible_df.select(
        "seq",
        "ts",
        reason.isNotNull().alias("forbidden"),
        context_words.alias("inputs"),
    )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="inputs", outputCol="features", numFeatures=num_features, binary=True
    ).transform(df)


def train(masked_df: DataFrame, model_path: str, before: datetime) -> None:
    """Fit naive Bayes in a single pass over messages earlier than ``before`` and save it to a new path."""
    examples = masked_df.filter(col("ts") < before).withColumnRenamed(
        "forbidden", "label"
    )
    train_df = add_prior_examples(examples, array().cast("array<string>"), [0.0, 1.0])
    # Most hash buckets are empty, so add-one smoothing would overwhelm the minority class's counts.
    NaiveBayes(smoothing=0.05).fit(_hash_features(train_df, HASH_BUCKETS)).save(
        model_path
    )


def score(masked_df: DataFrame, model_path: str) -> DataFrame:
    """Predict the probability that each message is forbidden, using the saved model."""
    model = NaiveBayesModel.load(model_path)
    predictions = model.transform(_hash_features(masked_df, model.numFeatures))
    return predictions.select(
        "seq", "forbidden", vector_to_array(col("probability"))[1].alias("score")
    )


def report_auc(scores: DataFrame) -> float | None:
    """Log and return the area under the ROC curve."""
    auc = area_under_roc(scores, col("score"), col("forbidden"))
    logger.info("Forbidden-message model: area under the ROC curve %s", auc)
    return auc


def learn_forbidden_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and score the last week's messages with their forbidden words masked."""
    masked_df = mask_forbidden_words(load_verdicts(spark, data_dir))
    model_path = f"{create_scratch_folder(spark, 'forbidden-messages')}/model"
    train(masked_df, model_path, before=DEFAULT_CUTOFF)
    scores = materialize(
        score(masked_df.filter(col("ts") >= DEFAULT_CUTOFF), model_path)
    )
    report_auc(scores)
    return scores
