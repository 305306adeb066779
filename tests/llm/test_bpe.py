import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import queries
from lotwise.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lotwise.llm.support.arrays import to_list_array
from lotwise.llm.tokens import bpe
from lotwise.plans.tables import read
from lotwise.runtime.literals import create_literal_df
from tests.builders import column, get_physical_plan
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    encode_with_reference_tokenizer,
    library_tokenizer,
    build_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　aAsé'!.7²×<|>ßİΣ̸́가🙂\x00",
    *[
        "  ",
        "'s",
        "'ll",
        "the",
        "aaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
) | st.text(max_size=12)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def named_codec(request, spark):
    return request.param, bpe.Tokenizer.load(spark, request.param).codec


@settings(max_examples=120, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=10, max_size=20))
def test_encode_matches_reference_tokenizer(named_codec, texts):
    name, codec = named_codec
    encoded = to_list_array(*codec.encode(pa.array(texts)))
    assert encoded.to_pylist() == [
        encode_with_reference_tokenizer(name, text) for text in texts
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(0, 300) | st.integers(49_400, 49_410) | st.integers(50_250, 50_260)
    )
)
def test_decode_matches_reference_tokenizer(named_codec, ids):
    name, codec = named_codec
    expected = library_tokenizer(name).decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([ids, []], pa.list_(pa.int32()))) == [expected, ""]


def test_round_trip_preserves_edge_case_rows(spark, tokenizer):
    rows = [*build_edge_case_rows(), (1, "a" * 50_001), (2, "x\n <|endoftext|> y")]
    encoded_df = bpe.encode(
        documents(spark, rows, "ids", "DECODED", "other"), tokenizer
    )
    result_df = bpe.decode(encoded_df, tokenizer)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [
        (
            doc_id,
            text,
            encode_with_reference_tokenizer(BYTE_TOKENIZER, text),
            text or "",
            "mine",
        )
        for doc_id, text in rows
    ]
    assert_same_rows(result_df, expected)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    df = create_literal_df(
        spark, [(1, None), (2, [None, 64, -1, 10**6])], "key int, ids array<int>"
    )
    assert column(bpe.decode(df, tokenizer), "decoded") == ["", "a"]
    assert bpe.encode(documents(spark, []), tokenizer, decoded=True).isEmpty()


def test_load_rejects_unsupported_tokenizer(spark, tokenizer, tmp_path):
    config = json.loads(tokenizer.content.value) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        bpe.Tokenizer.load(spark, "other.json", tmp_path.as_uri())


def test_token_round_trip_query_matches_reference_tokenizer(spark, small_data):
    def build_expected_row(doc_id, text):
        ids = encode_with_reference_tokenizer(WORD_TOKENIZER, text)
        decoded = library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        hash_inputs = " ".join(map(str, ids)), decoded
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs],
        )

    rows = read(spark, small_data, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        queries.token_round_trip(spark, small_data),
        [build_expected_row(*row) for row in rows],
    )
