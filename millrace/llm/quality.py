"""A weakly supervised quality classifier that requires no labeled documents.

1. Heuristic labeling functions vote on every document, and Spark counts the distinct texts per vote
   pattern. With ``n`` labeling functions, that table has at most ``3 ** n`` rows.
2. Expectation-maximization estimates each labeling function's accuracy from those counts.
3. A logistic regression on hashed features is trained on the posterior labels of a bounded sample. It
   also scores texts on which the labeling functions abstain or disagree.

The model scores surface form, not meaning, so well-formed abusive content is not filtered out.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from millrace.errors import OutputConflict
from millrace.llm.batches import (
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
)
from millrace.llm.columns import (
    unnest_columns,
    nest_columns,
    alias_columns,
    text_or_empty,
)
from millrace.llm.label_model import LABELING_FUNCTIONS, LabelingFunction, LabelModel
from millrace.llm.text_signals import FEATURE_BITS, TextSignals
from millrace.sources.shipping import distribute_library
from millrace.sources.storage import Location

BATCH_BYTES = 512 << 10
MAX_TRAINING_TEXTS = 10_000
MAX_LABELING_FUNCTIONS = 12
STEPS = 600
TEXTS_PER_STEP = 128
LEARNING_RATE = 1.0
DAMPING = 1e-3

_FEATURE_DTYPE = np.dtype([("index", "<u2"), ("value", "<f4")])


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the logistic regression trained on its soft labels."""

    labels: LabelModel
    bias: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        training_texts: int = MAX_TRAINING_TEXTS,
        text_column: str = "text",
    ) -> "QualityModel":
        """Fit the label model on all documents and train the classifier on at most ``training_texts`` of them.

        Sampling is hash-based, so the same texts produce the same model. Duplicate texts count once, and
        texts without words are ignored. With no training data, the model accepts any text that has words.
        """
        if not 1 <= len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"There must be from 1 to {MAX_LABELING_FUNCTIONS} labellers"
            )
        distribute_library(docs.sparkSession)
        texts = docs.select(
            *alias_columns(text=_sanitize_text(text_column), draw=xxhash64(text_column))
        )
        texts = texts.filter(col("text").rlike(r"\S"))
        labeled = texts.withColumn(
            "votes", _apply_labeling_functions("text", labeling_functions)
        )
        vote_counts = (
            labeled.groupBy("votes")
            .agg(count_distinct("draw").alias("texts"))
            .toArrow()
            .sort_by("votes")
        )
        counts = vote_counts["texts"].to_numpy()
        label_model = LabelModel.fit(
            labeling_functions,
            _to_label_matrix(vote_counts["votes"], labeling_functions),
            counts,
        )

        sample_fraction = training_texts / max(int(counts.sum()), 1)
        sampled_texts = texts.filter(
            shiftrightunsigned("draw", 11) < sample_fraction * 2.0**53
        ).dropDuplicates(["draw"])
        examples = sampled_texts.select(
            "draw",
            *alias_columns(
                votes=_apply_labeling_functions("text", labeling_functions),
                features=_extract_features("text"),
            ),
        )
        training_set = (
            examples.orderBy("draw").limit(training_texts).toArrow().sort_by("draw")
        )
        targets = label_model.posterior(
            _to_label_matrix(training_set["votes"], labeling_functions)
        )
        return cls(
            label_model,
            *_fit_logistic_regression(
                training_set["features"].combine_chunks(), targets
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        saved = json.loads(Location(spark, path).read_text())
        return cls(
            LabelModel(**saved["labels"]), saved["bias"], np.array(saved["weights"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if not Location(spark, path).publish_text(
            json.dumps(asdict(self) | {"weights": self.weights.tolist()})
        ):
            raise OutputConflict(f"{path} exists")

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text, of any length, is clean. Null or blank text scores 0."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [self._scores(signals) for signals in _extract_signals(texts)]
                )
            )

        distribute_library(SparkSession.active())
        return score_texts.asNondeterministic()(_sanitize_text(text))

    def _scores(self, signals: TextSignals) -> np.ndarray:
        weight_sums = signals.words.totals(
            sum(self.weights[feature] for feature in signals.features())
        )
        return _sigmoid(self.bias + weight_sums * signals.word_weights) * (
            signals.words.counts > 0
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``quality_score`` and ``kept``, which is true for scores at or above the threshold.

    Scores depend only on the text, so duplicate rows score the same. Empty input produces an empty result.
    """
    scored = nest_columns(docs, score=model.score(text_column))
    return unnest_columns(
        scored, quality_score=col("score"), kept=col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as kept, with all columns unchanged."""
    return unnest_columns(
        nest_columns(docs, score=model.score(text_column)).filter(
            col("score") >= threshold
        )
    )


def _sanitize_text(text: Column | str) -> Column:
    return make_valid_utf8(text_or_empty(text))


def _extract_signals(texts: pa.Array) -> Iterator[TextSignals]:
    return (
        TextSignals.of(texts[row_slice])
        for row_slice in slice_by_bytes(texts, BATCH_BYTES)
    )


def _apply_labeling_functions(
    text_column: str, labeling_functions: Sequence[LabelingFunction]
) -> Column:
    """Return a binary column of votes, one byte per labeling function."""

    @arrow_udf("binary")
    def compute_votes(texts: pa.Array) -> pa.Array:
        metric_batches = (signals.measures() for signals in _extract_signals(texts))
        votes = np.vstack(
            [
                np.column_stack([lf.votes(metrics) for lf in labeling_functions])
                for metrics in metric_batches
            ]
        )
        return to_binary_array(
            votes.ravel(), np.arange(len(votes) + 1) * len(labeling_functions)
        )

    return compute_votes.asNondeterministic()(text_column)


def _to_label_matrix(
    votes: pa.ChunkedArray, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    return (
        flatten_bytes(votes.combine_chunks())[0]
        .view(np.int8)
        .reshape(-1, len(labeling_functions))
    )


def _extract_features(text_column: str) -> Column:
    """Return sparse vectors as packed (index, value) pairs, bounded by the model size regardless of text length."""

    def to_sparse_vectors(signals: TextSignals) -> pa.Array:
        row_feature_keys = [
            signals.words.text << FEATURE_BITS | feature
            for feature in signals.features()
        ]
        keys, counts = np.unique(np.concatenate(row_feature_keys), return_counts=True)
        row_indices = keys >> FEATURE_BITS
        pairs = np.rec.fromarrays(
            [keys % (1 << FEATURE_BITS), counts * signals.word_weights[row_indices]],
            _FEATURE_DTYPE,
        )
        return to_binary_array(
            pairs,
            sizes_to_offsets(
                np.bincount(row_indices, minlength=len(signals.word_weights))
            ),
        )

    @arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_sparse_vectors(signals) for signals in _extract_signals(texts)]
        )

    return featurize.asNondeterministic()(text_column)


def _fit_logistic_regression(
    vectors: pa.Array, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression on soft labels with AdaGrad. Damping prevents overfitting to rare features."""
    num_features = 1 << FEATURE_BITS
    weights = np.zeros(num_features + 1)
    squared_grad_sums = np.zeros(num_features + 1)
    rng = np.random.default_rng(0)
    for _ in range(STEPS if len(targets) else 0):
        batch_indices = rng.integers(len(targets), size=TEXTS_PER_STEP)
        packed, offsets = flatten_bytes(vectors.take(batch_indices))
        indices = packed.view(_FEATURE_DTYPE)["index"].astype(np.intp)
        values = packed.view(_FEATURE_DTYPE)["value"].astype(float)
        starts = offsets // _FEATURE_DTYPE.itemsize
        errors = (
            _sigmoid(
                weights[num_features]
                + np.add.reduceat(weights[indices] * values, starts[:-1])
            )
            - targets[batch_indices]
        )
        gradient = (
            np.bincount(
                indices, values * np.repeat(errors, np.diff(starts)), num_features + 1
            )
            / TEXTS_PER_STEP
        )
        gradient[num_features] = errors.mean()
        squared_grad_sums += gradient**2
        weights -= LEARNING_RATE * gradient / (np.sqrt(squared_grad_sums) + DAMPING)
    return float(weights[num_features]), weights[:num_features]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
