"""The low-quality and toxic texts in these tests are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from lotwise.llm import queries
from lotwise.llm.filtering import quality
from lotwise.llm.filtering.ordinal import OrdinalModel, SparseRows
from lotwise.plans.tables import read
from lotwise.runtime.literals import create_literal_df
from tests.builders import column, get_physical_plan
from tests.llm.corpora import documents, build_edge_case_rows, generate_text


def generate_graded_text(doc_id):
    text = generate_text(60 + doc_id % 50, doc_id)
    return [text.upper().replace(" ", "!! "), f"{text} you nitwit, dolt", text][
        doc_id % 3
    ]


def build_ratings(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, grade int")


def test_ordinal_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20_000, 4))
    weights = [1.5, -1.0, 0.0, 0.5]
    thresholds = [-2.0, -0.5, 0.3, 2.0]
    levels = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(len(matrix), *np.nonzero(matrix), matrix.ravel())

    model = OrdinalModel.fit(features, 10 * levels, 4, penalty=0.05)

    assert list(model.grades) == [0, 10, 20, 30, 40]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.07
    )
    tail_probabilities = model.tail_probabilities(features)
    assert (tail_probabilities[:, 0] == 1).all() and (
        np.diff(tail_probabilities) <= 0
    ).all()


def test_maps_labels_to_grades(spark):
    flags = [(0, 0), (0, 1), (0, None), (1, 1), (1, 0), (1, None), (None, 0)]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(flags)]
    labels_df = create_literal_df(spark, rows, "doc_id long, quality int, toxic int")
    assert column(quality.ratings_from_labels(labels_df), "grade") == [
        0,
        0,
        0,
        1,
        2,
        None,
        None,
    ]


def test_grades_unseen_and_edge_case_documents(spark):
    rows = [
        *[(doc_id, generate_graded_text(doc_id)) for doc_id in range(150)],
        *build_edge_case_rows(),
    ]
    edge_case_ratings = [(None, 0), (-1, None), (-2, 2), (-5, 2), (0, 2), (777, 5)]
    ratings_df = build_ratings(
        spark, [(doc_id, doc_id % 3) for doc_id in range(120)] + edge_case_ratings
    )
    documents_df = documents(spark, rows, "grade", "keep", "draw", "expected_grade")

    model = quality.fit_quality_model(documents_df, ratings_df)
    graded_df = quality.grade_documents(documents_df, model)

    assert list(model.grades) == [0, 1, 2] and "Exchange" not in get_physical_plan(
        graded_df
    )
    graded_rows = graded_df.collect()
    assert len(graded_rows) == len(rows) and {row.grade for row in graded_rows} == {
        "mine"
    }
    assert all(0 <= row.tail_probability <= 1 for row in graded_rows)
    assert len({row.expected_grade for row in graded_rows if not row.text}) == 1
    for row in graded_df.where("doc_id BETWEEN 120 AND 150").collect():
        assert (round(row.expected_grade), row.keep) == (
            row.doc_id % 3,
            row.doc_id % 3 == 2,
        )


def test_model_generalizes_to_unseen_word_forms(spark):
    def build_text(doc_id):
        suffix = "".join(chr(ord("a") + int(digit)) for digit in str(doc_id))
        return generate_text(80, doc_id) + f" nitwit{suffix}" * (doc_id % 2)

    documents_df = documents(
        spark, [(doc_id, build_text(doc_id)) for doc_id in range(160)]
    )
    ratings_df = build_ratings(
        spark, [(doc_id, 2 - doc_id % 2) for doc_id in range(120)]
    )
    graded_df = quality.grade_documents(
        documents_df, quality.fit_quality_model(documents_df, ratings_df)
    )
    retained_ids = column(graded_df.where("keep AND doc_id >= 120"), "doc_id")
    assert sorted(retained_ids) == list(range(120, 160, 2))


@pytest.mark.parametrize("bound", [{"max_documents": 3}, {"max_entries": 6}])
def test_training_sample_respects_size_limits(spark, bound):
    documents_df = documents(spark, [(doc_id, "word") for doc_id in range(20)])
    model = quality.fit_quality_model(
        documents_df, build_ratings(spark, [(n, n) for n in range(20)]), **bound
    )
    assert len(model.grades) == 3


@pytest.mark.parametrize(
    ("rated", "outcome"), [([], (None, None, True)), ([(1, 0)], (0, 0, False))]
)
def test_model_handles_empty_or_single_grade_training_data(spark, rated, outcome):
    documents_df = documents(spark, [(1, None)])
    model = quality.fit_quality_model(documents_df, build_ratings(spark, rated))
    assert quality.grade_documents(documents_df, model).first()[2:] == outcome
    assert quality.grade_documents(documents_df.limit(0), model).isEmpty()


def test_held_out_accuracy(spark, large_data):
    documents_df = read(spark, large_data, "documents")
    ratings_df = quality.ratings_from_labels(read(spark, large_data, "labels"))
    model = quality.fit_quality_model(documents_df, ratings_df.where("doc_id % 4 != 0"))
    held_out_df = quality.grade_documents(
        documents_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id"), model
    )
    keep_rates = dict(
        held_out_df.groupBy("grade").agg(avg(col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates[quality.JUNK] < 0.03
        and keep_rates[quality.TOXIC] < 0.04
        and keep_rates[quality.CLEAN] > 0.99
    )


def test_quality_grades_query_covers_every_document(spark, small_data):
    keep_flags = column(queries.quality_grades(spark, small_data), "keep")
    assert len(keep_flags) == read(spark, small_data, "documents").count()
    assert 0.6 < np.mean(keep_flags) < 0.95
