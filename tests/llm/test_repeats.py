import hashlib
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm import queries, queries_sql
from lotwise.llm.dedup import repeats
from lotwise.llm.dedup.difference_cover import COVER, PERIOD, iter_sorted_buckets
from lotwise.llm.dedup.substrings import BlockAnchors, remove_repeated_words
from lotwise.llm.dedup.suffixes import SuffixBuckets, remove_repeated_bytes
from lotwise.llm.support.tables import TASK_BYTES_SETTING
from lotwise.llm.support.texts import Texts
from lotwise.plans.tables import read
from tests.builders import column, session_settings
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
    deduplicate_texts_by_id,
)


def brute_force_remove_repeats(sequences, window):
    """Yield the maximal removed spans and the retained items for each sequence, in order."""
    seen = set()
    for items in sequences:
        removed_mask = bytearray(len(items))
        for start in range(len(items) - window + 1):
            if (ngram := items[start : start + window]) in seen:
                removed_mask[start : start + window] = b"x" * window
            seen.add(ngram)
        spans = [match.span() for match in re.finditer(b"x+", removed_mask)]
        yield spans, [
            item for item, is_removed in zip(items, removed_mask) if not is_removed
        ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    source = generate_text(400, "source")
    words = source.split()
    line = generate_text(13, "line")
    texts = [source, source, "z" * 105, "y" * 99, "ab " * 700, "go " * 20, "no " * 21]
    texts += [apply_random_edits(source, i, i) for i in range(12)]
    texts += [
        f"{generate_text(n % 3 * 9, n % 7)}\n{line}\n{generate_text(n % 4 * 4, n % 5)}"
        for n in range(60)
    ]
    for i in range(120):
        word_offset = rng.randrange(350)
        char_offset = rng.randrange(len(source) - 110)
        excerpt = "\t ".join(words[word_offset : word_offset + rng.randint(18, 22)])
        texts.append(
            f"{generate_text(i % 23, f'{i}a')} {excerpt} {generate_text(i % 2, i)}"
        )
        texts.append(f"{i}{source[char_offset : char_offset + rng.randint(85, 95)]}")
    texts += [
        f"{generate_text(30, 'own')} and {generate_text(30, 'own')}",
        "è" * 60 + "é",
        "x" + "è" * 50 + "ê",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *build_edge_case_rows(),
        (999, generate_text(30_000, "long")[1_000:]),
    ]


@pytest.fixture(params=["spread", "crowded"])
def layout(request, spark, monkeypatch):
    """Force multiple shards. The "crowded" case treats anchors occurring over five times as hot keys."""
    if request.param == "crowded":
        monkeypatch.setattr(repeats, "_BYTES_PER_EXCERPT", 40_000)
    size_settings = {
        TASK_BYTES_SETTING: "200000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
    }
    with session_settings(spark, size_settings):
        yield


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"a" * 17, b"ab" * 20, b"\x00", b"\xff", b"a" * 45]),
        max_size=30,
    ),
    st.sampled_from([16, 17, 33, 100]),
    st.sampled_from([7, 100, 2**16]),
)
def test_sorted_buckets_concatenate_to_suffix_array(parts, depth, bucket_size):
    text = b"".join(parts) + b"b" * depth
    starts = np.arange(len(text) - depth + 1)
    buckets = iter_sorted_buckets(
        Texts.of(pa.array([text])), starts, depth, bucket_size
    )
    suffixes, is_group_start = map(np.concatenate, zip(*buckets))
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(starts) and prefixes == sorted(prefixes)
    assert list(is_group_start) == [a != b for a, b in zip(prefixes, [None, *prefixes])]


def test_removed_bytes_equal_brute_force(spark, rows, layout):
    result_df = remove_repeated_bytes(
        documents(spark, rows, "spans", "kept", "key", "start")
    )
    texts = {
        doc_id: text.encode() for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    actual = result_df.orderBy("doc_id").collect()
    assert [(row.doc_id, row.n_bytes) for row in actual] == [
        (k, len(t)) for k, t in texts.items()
    ]
    for row, (spans, retained) in zip(
        actual, brute_force_remove_repeats(texts.values(), 100)
    ):
        assert (row.spans, row.kept, row.key, row.start) == (
            spans,
            bytes(retained),
            "mine",
            "mine",
        )
        assert row.text == (
            None if row.doc_id == -1 else bytes(retained).decode(errors="ignore")
        )


def test_removed_words_equal_brute_force(spark, rows, layout, window=20):
    documents_df = documents(spark, rows, "spans", "n_words", "lead")
    actual = remove_repeated_words(documents_df, window).orderBy("doc_id").collect()
    texts = {
        doc_id: tuple(text.encode().split())
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    assert [(row.doc_id, row.n_words) for row in actual] == [
        (k, len(t)) for k, t in texts.items()
    ]
    for row, (spans, retained) in zip(
        actual, brute_force_remove_repeats(texts.values(), window)
    ):
        assert (row.spans, (row.text or "").encode().split(), row.lead) == (
            spans,
            retained,
            "mine",
        )
        assert row.n_removed == row.n_words - len(retained)
        assert (row.text is None) == (row.doc_id == -1)


def test_word_removal_with_odd_window_size(spark, rows):
    test_removed_words_equal_brute_force(spark, rows, None, window=7)


@pytest.mark.parametrize(
    ("remove", "unit"),
    [(remove_repeated_bytes, "x"), (remove_repeated_words, "again ")],
)
def test_long_repeated_run_keeps_only_first_occurrence(spark, remove, unit):
    result_df = remove(
        documents(spark, [(1, unit * 100_000), (2, unit * 40_000)])
    ).orderBy("doc_id")
    actual = [(row.text, row.spans) for row in result_df.collect()]
    assert actual == [(unit.strip(), [(1, 100_000)]), ("", [(0, 40_000)])]


@pytest.mark.parametrize(
    ("method", "unit"), [(SuffixBuckets(100), "x"), (BlockAnchors(20), "so ")]
)
def test_excerpt_extraction_limits_peak_memory_on_long_runs(
    method, unit, n_units=500_000
):
    table = pa.table({"doc_id": [1], "text": [unit * n_units]})
    anchor_counts = SimpleNamespace(of=lambda keys: np.full(len(keys), n_units))
    tracemalloc.start()
    try:
        n_excerpts = sum(
            map(
                len,
                repeats._extract_excerpts(
                    [table], anchor_counts, method, crowded=n_units
                ),
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_excerpts < 100 and peak_bytes < 200 * n_units


def test_word_removal_preserves_whitespace_in_retained_text(spark):
    texts = ["a b c", "x\n\na  b\tc y\nz", " p\nq a b c \n", "\na b c\n"]
    result_df = remove_repeated_words(documents(spark, enumerate(texts)), window=3)
    assert column(result_df, "text") == ["a b c", "x\n\ny\nz", " p\nq", ""]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_accepts_empty_input_and_rejects_window_below_minimum(spark, remove):
    assert remove(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        remove(documents(spark, []), window=1)


def test_repeated_words_query_matches_sql(spark, small_data):
    result_df = queries.repeated_words(spark, small_data)
    assert_matches_sql(result_df, queries_sql.REPEATED_WORDS, small_data)


def test_repeated_bytes_query_equals_brute_force(spark, small_data):
    texts = deduplicate_texts_by_id(
        read(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    encoded_texts = [text.encode() for text in texts.values()]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, text, (spans, retained) in zip(
            texts, encoded_texts, brute_force_remove_repeats(encoded_texts, 100)
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_data), expected)
