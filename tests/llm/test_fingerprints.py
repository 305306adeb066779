import pytest
import xxhash

from lotwise.llm.dedup.fingerprints import (
    estimate_jaccard_similarity,
    extract_lz_phrases,
    with_fingerprints,
)
from lotwise.runtime.literals import create_literal_df
from tests.builders import column
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, build_edge_case_rows, generate_text


def test_each_lz_phrase_is_shortest_unseen_prefix():
    assert extract_lz_phrases("aaabababé🙂a") == {"a", "aa", "b", "ab", "abé", "🙂"}


def test_fingerprint_is_bottom_k_hashes_of_full_text(spark):
    def compute_bottom_k_hashes(text):
        digests = {
            xxhash.xxh32_digest(phrase.encode())
            for phrase in extract_lz_phrases(text or "")
        }
        return sorted(int.from_bytes(digest, signed=True) for digest in digests)[:128]

    shared_prefix_rows = [
        (n, generate_text(50, 0)[: n % 7 * 30] + generate_text(n % 4, n))
        for n in range(40)
    ]
    rows = build_edge_case_rows() + shared_prefix_rows
    result_df = with_fingerprints(documents(spark, rows, "fingerprint", "other"))
    assert_same_rows(
        result_df,
        [
            (doc_id, text, compute_bottom_k_hashes(text), "mine")
            for doc_id, text in rows
        ],
    )
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_jaccard_estimate_approximates_phrase_set_similarity(spark):
    text = generate_text(800, 0)
    other_texts = [
        text,
        text[:4_000] + generate_text(200, 1),
        generate_text(800, 2),
        text.upper(),
        "",
    ]
    rows = [(key, text, other) for key, other in enumerate(other_texts)]
    rows += [(8, "abc", "abd"), (9, None, "")]
    pairs_df = create_literal_df(spark, rows, "key int, a string, b string")
    fingerprints_df = with_fingerprints(pairs_df, {"of_a": "a", "of_b": "b"})

    *estimates, short_estimate, empty_estimate = column(
        fingerprints_df.withColumn("x", estimate_jaccard_similarity("of_a", "of_b")),
        "x",
    )

    expected = [
        len(extract_lz_phrases(text) & extract_lz_phrases(other))
        / len(extract_lz_phrases(text) | extract_lz_phrases(other))
        for other in other_texts
    ]
    assert estimates == pytest.approx(expected, abs=0.12)
    assert estimates == sorted(estimates, reverse=True)
    assert (estimates[0], estimates[-1], short_estimate, empty_estimate) == (
        1,
        0,
        0.5,
        1,
    )
