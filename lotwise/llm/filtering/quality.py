"""Document quality scoring with an ordinal regression model trained on graded ratings."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
)

from lotwise.llm.filtering.ordinal import OrdinalModel, SparseRows
from lotwise.llm.filtering.text_features import FEATURE_BITS, extract_hashed_features
from lotwise.llm.support.arrays import to_list_array, flatten_list_array
from lotwise.llm.support.kernels import Columns, add_columns
from lotwise.llm.support.tables import deduplicate_by_key, text_column, workspace
from lotwise.llm.support.texts import Texts

JUNK, TOXIC, CLEAN = 0, 1, 2


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``grade`` derived from the ``quality`` and ``toxic`` flags.

    Low-quality text is JUNK; all other text is TOXIC or CLEAN. The grade is null if a flag needed
    to determine it is null.
    """
    toxicity_grade = when(col("toxic") != 0, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") != 0, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_documents: int = 10_000,
    max_entries: int = 4_000_000,
    penalty: float = 0.05,
) -> OrdinalModel:
    """Fit shared feature weights and one threshold per pair of adjacent grades in ``ratings``.

    ``ratings`` has ``doc_id`` and an arbitrary numeric ``grade``. Ratings with nulls or no matching
    document are ignored, and duplicate ratings resolve to the lowest grade. Training runs on the
    driver, using a deterministic sample of rated documents selected by id hash. The sample has at
    most ``max_documents`` untruncated texts and ``max_entries`` non-zero features in total.
    """
    documents = documents.select("doc_id", "text")
    valid_ratings = ratings.select(
        "doc_id", col("grade").cast("double").alias("grade")
    ).dropna()
    sampled_ratings = (
        valid_ratings.groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(col("doc_id").cast("long")))
        .orderBy("draw")
        .limit(max_documents)
    )
    sample = add_columns(
        deduplicate_by_key(documents.join(broadcast(sampled_ratings), "doc_id")),
        _features,
        "columns array<int>, values array<float>",
        text=text_column(),
    )
    with workspace(documents.sparkSession) as materialize_temp:
        sample = materialize_temp(
            sample.drop("text").withColumn("size", array_size("columns"))
        )
        sizes = sample.select("draw", "size").toArrow().sort_by("draw")
        excess_hashes = sizes["draw"].filter(
            np.cumsum(sizes["size"].to_numpy()) > max_entries
        )
        if len(excess_hashes):
            sample = sample.where(col("draw") < excess_hashes[0].as_py())
        table = sample.toArrow().sort_by("draw")
    offsets, columns = flatten_list_array(table["columns"])
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    values = flatten_list_array(table["values"])[1].to_numpy()
    features = SparseRows(len(table), rows, columns.to_numpy().astype(np.intp), values)
    return OrdinalModel.fit(
        features, table["grade"].to_numpy(), 2**FEATURE_BITS, penalty
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each full text and add or replace ``expected_grade``, ``tail_probability`` and ``keep``.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true if it is at least
    ``min_probability``. Null text is treated as empty and scored from the thresholds alone. A model
    trained on a single grade always predicts that grade. A model trained on no data returns null
    scores and keeps every document. Rows are scored independently, so duplicates are preserved and
    empty input produces empty output. No shuffle is needed, and the model size is fixed. Task
    memory is proportional to the longest text.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    graded_df = add_columns(
        documents,
        partial(_grade_batch, model=broadcast_model, min_grade=min_grade),
        "expected_grade double, tail_probability double",
        text=text_column(),
    )
    meets_threshold = col("tail_probability") >= min_probability
    return graded_df.withColumn("keep", coalesce(meets_threshold, lit(True)))


def _features(table: pa.Table) -> Columns:
    features = extract_hashed_features(Texts.of(table["text"]))
    offsets = np.searchsorted(features.rows, np.arange(len(table) + 1))
    return {
        "columns": to_list_array(offsets, features.columns),
        "values": to_list_array(offsets, features.values),
    }


def _grade_batch(table: pa.Table, model: Broadcast, min_grade: float) -> Columns:
    grades = model.value.grades
    if not len(grades):
        return dict.fromkeys(
            ["expected_grade", "tail_probability"], [None] * len(table)
        )
    tail_probs = model.value.tail_probabilities(
        extract_hashed_features(Texts.of(table["text"]))
    )
    probs = -np.diff(tail_probs, append=0)
    return {
        "expected_grade": probs @ grades,
        "tail_probability": probs @ (grades >= min_grade),
    }
