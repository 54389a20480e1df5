import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from millrace.llm.label_model import ABSTAIN, CLEAN, JUNK, LabelingFunction, LabelModel
from millrace.llm.quality import QualityModel, drop_low_quality, score_quality
from millrace.llm.tables import load
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
    with_colliding_columns,
    words,
)
from tests.support import assert_rows, sample_data_path


def junk(num_words: int, seed: int) -> str:
    """Generate synthetic low-quality text in one of four styles, selected by the seed."""
    tokens = words(num_words, seed)
    variants = [
        "### ".join(tokens),
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        f"{tokens[0]} " * num_words,
    ]
    return variants[seed % len(variants)]


CORPUS = list(
    enumerate(
        [
            *(generate_prose(20 + n, n) for n in range(300)),
            *(junk(40 + n, n) for n in range(60)),
        ]
    )
)


@pytest.fixture(scope="module")
def model(spark):
    return QualityModel.fit(
        with_colliding_columns(documents(spark, [*CORPUS, (None, None), (1, " ")])),
        training_texts=300,
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    true_labels = rng.choice([CLEAN, JUNK], (50_000, 1), p=[0.8, 0.2])
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    labeling_functions = [LabelingFunction("junk", "unused", clean=0, junk=1)] * 5
    fitted = LabelModel.fit(
        labeling_functions, *np.unique(votes, axis=0, return_counts=True)
    )
    assert fitted.shares == pytest.approx([0.8, 0.2], abs=0.01)
    assert np.array(fitted.junk_rates) == pytest.approx(
        np.array([1 - accuracies, accuracies]), abs=0.02
    )


def test_scores_full_text_of_unseen_edge_case_and_long_documents(spark, model):
    clean_rows = [
        (n, generate_prose(size, -n))
        for n, size in enumerate([1, 3, 8, 50, 500, 200_000])
    ]
    clean_rows += [
        (None, generate_prose(30, "twice")),
        (None, generate_prose(30, "twice")),
    ]
    junk_rows = [(100 + n, junk(80, 1000 + n)) for n in range(8)]
    junk_rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (203, generate_prose(3_000, "start") + " " + junk(100_000, 0)),
    ]
    docs = with_colliding_columns(documents(spark, clean_rows + junk_rows))
    scored = score_quality(docs.withColumn("kept", lit("mine")), model).toArrow()
    assert_rows(
        scored.select(["doc_id", "kept"]),
        [(row[0], row in clean_rows) for row in clean_rows + junk_rows],
    )
    filtered = drop_low_quality(docs, model).toArrow()
    assert_rows(filtered.select(["doc_id", "text"]), clean_rows)
    assert_colliding_columns_preserved(scored)
    assert_colliding_columns_preserved(filtered)


def test_model_ignores_duplicates_and_row_order_and_round_trips(spark, model, tmp_path):
    refitted = QualityModel.fit(
        documents(spark, CORPUS[::-1] + CORPUS[-1:] * 200, partitions=5),
        training_texts=300,
    )
    refitted.save(spark, str(tmp_path / "model.json"))
    loaded = QualityModel.load(spark, str(tmp_path / "model.json"))
    assert (loaded.labels, loaded.bias) == (
        model.labels,
        model.bias,
    ) and np.array_equal(loaded.weights, model.weights)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, CORPUS[:300])
    assert drop_low_quality(docs, QualityModel.fit(docs)).count() == 300


def test_held_out_accuracy_on_labeled_documents(spark):
    docs = load(spark, sample_data_path("sf0.1"), "documents")
    scored_df = score_quality(
        docs.filter("doc_id % 2 = 1"), QualityModel.fit(docs.filter("doc_id % 2 = 0"))
    )
    labeled_df = scored_df.join(
        spark.read.parquet(f"{sample_data_path('sf0.1')}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.05
