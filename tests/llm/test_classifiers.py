"""Evaluate the classifiers on held-out rows. The toxic word used in these tests is made up."""

import numpy as np
import pytest

from runaudit.llm import linear, quality, queries, toxicity
from runaudit.llm.linear import SampleBounds
from runaudit.session import staging
from tests.llm.texts import EDGE_CASE_ROWS, generate_unique_text

EDGE_CASE_LABELS = [
    (None, 1),
    (0, None),
    (1, 7),
    (77_777, 1),
    (9001, 0),
    (9004, 0),
    (9004, 0),
]


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, -1, 0])
    thresholds = np.array([-1, 0.5, 2])
    grades = (
        (features @ weights + rng.logistic(size=len(features)))[:, None] > thresholds
    ).sum(axis=1)
    model = linear.fit(
        [(np.arange(3), row) for row in features],
        list(grades),
        n_grades=4,
        dimension=3,
        penalty=0.1,
    )
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)


@pytest.mark.parametrize(
    ("bounds", "size"), [(SampleBounds(10, 1000), 10), (SampleBounds(100, 21), 7)]
)
def test_sampling_respects_bounds(spark, docs_of, bounds, size):
    docs_df = docs_of((doc_id, f"text {doc_id}") for doc_id in range(50))
    labels_df = spark.range(50).selectExpr("id doc_id", "1 label")
    with staging(spark) as stage:
        _, grades = linear.sample_examples(
            docs_df, labels_df, lambda _: (np.arange(3), np.ones(3)), bounds, stage
        )
    assert len(grades) == size


def test_predicts_ordinal_grades_for_held_out_texts(spark, docs_of):
    def make_text(doc_id):
        uppercase_text = generate_unique_text(doc_id, 1).upper() + "!! "
        table_text = generate_unique_text(doc_id, 30).replace(" ", " | ")
        return [uppercase_text, table_text, generate_unique_text(doc_id, 30)][
            doc_id % 3
        ] * 3

    docs_df = docs_of(
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(400)),
            (500, generate_unique_text(500, 50_000)),
            *EDGE_CASE_ROWS,
        ]
    )
    grades = [(doc_id, doc_id % 3) for doc_id in range(300)]
    labels_df = spark.createDataFrame(
        grades + EDGE_CASE_LABELS, "doc_id long, grade int"
    )
    predictions = quality.grade(
        docs_df, quality.train(docs_df, labels_df, n_grades=3), min_grade=2
    ).collect()

    assert len(predictions) == docs_df.count() and {
        row.tails for row in predictions
    } == {"extra"}
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2 for row in predictions
    )
    held_out_rows = [row for row in predictions if row.doc_id in range(300, 400)]
    assert all(
        round(row.expected_grade) == row.doc_id % 3
        and row.keep == (row.doc_id % 3 == 2)
        for row in held_out_rows
    )


def test_detects_single_toxic_word_at_end_of_long_text(spark, docs_of):
    rows = [
        (doc_id, generate_unique_text(doc_id, 40) + " Zworblax" * (doc_id % 8 == 0))
        for doc_id in range(400)
    ]
    rows += [
        (504, generate_unique_text(504, 50_000) + "\nZWORBLAX!"),
        (505, generate_unique_text(505, 50_000)),
        *EDGE_CASE_ROWS,
    ]
    labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)
    ] + EDGE_CASE_LABELS
    model = toxicity.train(
        docs_of(rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scores = (
        docs_of(rows).select("doc_id", toxicity.predict_probability(model)).collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        *range(0, 400, 8),
        504,
    }


def test_ambiguous_word_is_toxic_only_at_high_density(spark, docs_of):
    def make_text(doc_id):
        occurrences = 6 if doc_id % 8 == 0 else int(doc_id % 8 == 1)
        return " ".join(
            generate_unique_text(f"{doc_id} {segment}", 7)
            + " zworblax" * (segment < occurrences)
            for segment in range(7)
        )

    long_clean_text = " ".join(
        make_text(doc_id) for doc_id in range(1000, 1200) if doc_id % 8
    )
    docs_df = docs_of(
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(600)),
            (601, long_clean_text),
        ]
    )
    labels_df = spark.range(480).selectExpr("id doc_id", "int(id % 8 = 0) toxic")
    scores = docs_df.select(
        "doc_id", toxicity.predict_probability(toxicity.train(docs_df, labels_df))
    ).collect()
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(0, 600, 8))


def test_models_trained_without_labels_keep_all_documents(spark, docs_of):
    docs_df = docs_of(EDGE_CASE_ROWS)
    labels_df = spark.createDataFrame([], "doc_id long, toxic int, grade int")
    assert docs_df.select(
        toxicity.predict_probability(toxicity.train(docs_df, labels_df))
    ).distinct().collect() == [(0.0,)]
    graded_df = (
        quality.grade(docs_df, quality.train(docs_df, labels_df, n_grades=3))
        .select("expected_grade", "keep")
        .distinct()
    )
    assert graded_df.collect() == [(pytest.approx(1, abs=0.01), True)]


def test_queries_are_accurate_on_held_out_labels(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels")
    toxicity_rows = (
        queries.score_toxicity(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in toxicity_rows]) >= 0.95
    quality_rows = (
        queries.grade_quality(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.keep == row.quality for row in quality_rows]) >= 0.95
