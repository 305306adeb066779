"""The low-quality and toxic texts in these tests are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from lotwise.llm.queries import BYTE_TOKENIZER, END_ID
from lotwise.llm.support.tables import settle
from lotwise.plans.tables import path, read
from lotwise.runtime.literals import create_literal_df
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    encode_with_reference_tokenizer,
    build_edge_case_rows,
    generate_text,
)

PASSAGE = generate_text(60, "passage")
JUNK, TOXIC, COPY, NEAR_COPY, QUOTES_FIRST, QUOTES_AGAIN = range(200, 206)


def shouted(text):
    return text.upper().replace(" ", "!! ")


def insulting(text):
    return f"nitwit {text} you dolt, you nitwit"


def write_tables(spark, data_dir, rows, labels):
    documents_df = documents(
        spark, rows, "keep", "spans", "kept", "row", "component_id", "length"
    )
    documents_df = documents_df.withColumn("n_chars", length("text").cast("long"))
    documents_df.write.parquet(path(data_dir, "documents"))
    labels_df = create_literal_df(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(path(data_dir, "labels"))
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline stages in order and return the input rows followed by each stage's output."""
    styles = [(shouted, 0, 0), (insulting, 1, 1), (str, 1, 0), (str, 1, 0)]
    rows = [
        (doc_id, styles[doc_id % 4][0](generate_text(30 + 2 * doc_id, doc_id)))
        for doc_id in range(100)
    ]
    labels = [(doc_id, *styles[doc_id % 4][1:]) for doc_id in range(100)] + [
        (-1, 1, 0),
        (None, None, None),
    ]
    rows += [
        (JUNK, shouted(generate_text(90, JUNK))),
        (TOXIC, insulting(generate_text(90, TOXIC))),
        (COPY, rows[99][1]),
        (NEAR_COPY, apply_random_edits(rows[98][1], 2, 0)),
        (QUOTES_FIRST, f"{generate_text(90, 'first')}.{PASSAGE}"),
        (QUOTES_AGAIN, f"{generate_text(90, 'again')},{PASSAGE}"),
        *build_edge_case_rows(),
    ]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    stage_dfs = [read(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(settle(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_removes_low_quality_and_toxic_documents(outputs):
    assert {row.doc_id for row in set(outputs[0]) - set(outputs[1])} == {
        *[doc_id for doc_id in range(100) if doc_id % 4 < 2],
        JUNK,
        TOXIC,
    }


def test_keeps_one_document_per_duplicate_group(outputs):
    ids_before, ids_after = ({row.doc_id for row in rows} for rows in outputs[1:3])
    assert ids_before - ids_after == {COPY, NEAR_COPY, None}
    assert len(outputs[2]) == len(ids_after) and set(outputs[2]) <= set(outputs[1])


def test_removes_only_later_occurrence_of_duplicate_passage(outputs):
    (changed_row,) = set(outputs[3]) - set(outputs[2])
    assert (changed_row.doc_id, changed_row.text) == (
        QUOTES_AGAIN,
        f"{generate_text(90, 'again')},",
    )
    assert changed_row.n_chars == len(changed_row.text) and len(outputs[3]) == len(
        outputs[2]
    )


def test_all_remaining_text_is_packed(outputs):
    packed_ids = b"".join(row.ids for row in sorted(outputs[4]))
    texts = [row.text for row in sorted(outputs[3], key=lambda row: row.doc_id)]
    expected = [
        token
        for text in texts
        for token in (*encode_with_reference_tokenizer(BYTE_TOKENIZER, text), END_ID)
    ]
    assert np.frombuffer(packed_ids, "<u4").tolist() == expected


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert result_df.isEmpty() and {"sequence_id", "ids"} < set(result_df.columns)
