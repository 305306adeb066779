import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from lotwise.llm import queries
from lotwise.llm.tokens.grammar import MIN_USES, Grammar
from lotwise.llm.tokens.store import TokenStore
from lotwise.plans.tables import read
from tests.builders import column, session_settings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    encode_with_reference_tokenizer,
    build_edge_case_rows,
    generate_text,
    deduplicate_texts_by_id,
)


def build_expected_rows(rows):
    texts = deduplicate_texts_by_id(rows)
    encoded_docs = [
        np.array(
            [*encode_with_reference_tokenizer(queries.BYTE_TOKENIZER, t), 2], "<u4"
        )
        for t in texts.values()
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for doc_id, offset, ids in zip(texts, offsets, encoded_docs)
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 9))),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(repeats, data):
    ids = np.array(
        [
            70_000,
            *[token_id for pattern, count in repeats for token_id in pattern * count],
        ]
    )
    grammar = Grammar.of(ids)
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    assert list(grammar.expand(0, len(ids))) == list(ids)
    assert list(grammar.expand(start, end)) == list(ids[start:end])
    pair_counts = Counter(zip(grammar.symbols, grammar.symbols[1:]))
    assert all(n < MIN_USES * (1 + (a == b)) for (a, b), n in pair_counts.items())


@pytest.mark.parametrize(
    "ids", [np.zeros(100_000, int), np.tile(np.arange(100), 1_000)]
)
def test_repetitive_input_compresses_to_small_grammar(ids):
    grammar = Grammar.of(ids)
    assert len(grammar.rules) + len(grammar.symbols) < 150
    assert (grammar.expand(0, len(ids)) == ids).all()


def test_store_round_trips_documents_and_token_ranges(spark, tokenizer, tmp_path):
    rows = [
        *[(i * 7 % 50, generate_text(i * 9, i % 6)) for i in range(50)],
        *build_edge_case_rows(),
    ]
    store = TokenStore(spark, str(tmp_path))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            documents(spark, rows, "part", "start"), tokenizer, 2, shard_tokens=3_000
        )

    expected = build_expected_rows(rows)
    assert_same_rows(store.documents(), expected)
    assert_same_rows(
        store.documents(11, 13), [row for row in expected if 11 <= row[0] <= 13]
    )
    token_bytes = b"".join(row[3] for row in expected)
    start, end = 101, len(token_bytes) // 4 - 3
    assert (
        b"".join(column(store.tokens(start, end), "ids"))
        == token_bytes[4 * start : 4 * end]
    )
    files = list(tmp_path.glob("shards/*.parquet"))
    assert (
        len(files) == 3
        and sum(file.stat().st_size for file in files) < len(token_bytes) / 3
    )


def test_empty_store_is_readable_and_rejects_overwrite(spark, tokenizer, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(documents(spark, []), tokenizer, 2)
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "a")]), tokenizer, 2)
    assert store.documents().isEmpty()


def test_stored_tokens_query_matches_reference_tokenizer(spark, small_data):
    rows = build_expected_rows(
        read(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in rows]
    assert_same_rows(queries.stored_tokens(spark, small_data), expected)
