import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import queries, queries_sql
from lotwise.llm.dedup import verification
from lotwise.llm.dedup.components import connected_components
from lotwise.llm.dedup.jaccard import JaccardJoin
from lotwise.llm.dedup.prefixes import CombinationPrefixes
from lotwise.llm.support.tables import TASK_BYTES_SETTING
from lotwise.llm.support.texts import mix64
from lotwise.runtime.limits import TASK_ROWS_SETTING
from lotwise.runtime.literals import create_literal_df
from tests.builders import session_settings
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
    deduplicate_texts_by_id,
)


def build_shingles(text):
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 3), Fraction(1)])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (8, 30)])
def test_similar_sets_always_share_an_indexed_signature(threshold, class_limits):
    rng = random.Random(0)
    base_sets = [
        rng.sample(range(90), size) for size in (1, 2, 3, 4, 7, 8, 15, 17, 30, 34, 62)
    ]
    token_sets = [
        {token for token in base if rng.random() > 0.1}
        | {*rng.sample(range(200), n_extra)}
        for base in base_sets
        for n_extra in (0, 0, 0, 0, 1, 1, 2, 5)
    ]
    token_sets = sorted(filter(None, token_sets), key=len)
    counts = Counter(itertools.chain(*token_sets))
    prefixes = CombinationPrefixes(threshold, class_limits)

    def compute_signatures(tokens):
        shared_tokens = np.array(
            sorted((counts[t], t) for t in tokens if counts[t] > 1)
        ).reshape(-1, 2)
        if not prefixes.can_link(len(shared_tokens), len(tokens)):
            return set(), set()
        keys, indexed = prefixes.signatures(
            mix64(shared_tokens[:, 1] + 1), shared_tokens[:, 0], len(tokens)
        )
        return set(keys[indexed]), set(keys)

    sets_with_signatures = [
        (tokens, *compute_signatures(tokens)) for tokens in token_sets
    ]
    shared_signatures = [
        index_keys & probe_keys
        for (small, index_keys, _), (large, _, probe_keys) in itertools.combinations(
            sets_with_signatures, 2
        )
        if len(small & large) >= threshold * len(small | large)
    ]
    assert len(shared_signatures) > 10 and all(shared_signatures)


def test_signature_count_is_linear_for_long_text_of_frequent_tokens():
    tokens = mix64(np.arange(20_000))
    counts = np.full(20_000, 1_000)
    keys, _ = CombinationPrefixes(Fraction(3, 4), (10, 100)).signatures(
        tokens, counts, 20_000
    )
    assert len(keys) < 3 * len(tokens) and not set(keys) & set(tokens)


def test_pairs_and_components_match_brute_force(spark, monkeypatch):
    base_text = generate_text(80, "base")
    shared_prefix = generate_text(25, "line")
    chain_words = generate_text(200, "chain").split()
    texts = [apply_random_edits(base_text, seed % 6, seed) for seed in range(70)]
    texts += [f"{shared_prefix} {generate_text(seed % 9, seed)}" for seed in range(30)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 120, 6)]
    # One pair exactly at the similarity threshold and one just below it.
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += ["One  TWO", "one\ntwo", "two one", "É", "é", base_text.replace(" ", "\t")]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        *build_edge_case_rows(),
        (900, apply_random_edits(generate_text(30_000, "long"), 100, 0)),
    ]

    monkeypatch.setattr(verification, "_MAX_SHARE_WEIGHT", 2_000)
    with session_settings(spark, {TASK_BYTES_SETTING: "200000"}):
        documents_df = documents(
            spark, rows, "n_shingles", "component_id", "shard", "tokens"
        )
        join = JaccardJoin(documents_df, class_limits=(4, 40))
        pairs_df = join.pairs()
        components_df = join.components()

    shingles_by_id = {
        doc_id: build_shingles(text)
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingles_by_id.items())
        if shingles
    }
    expected_pairs = [
        (*sorted((canonical_ids[a], canonical_ids[b])), len(a & b) / len(a | b))
        for a, b in itertools.combinations(canonical_ids, 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert_same_rows(pairs_df, expected_pairs)
    labels = label_connected_components(
        shingles_by_id, [pair[:2] for pair in expected_pairs]
    )
    expected_components = [
        (k, len(s), canonical_ids.get(s, k), labels[canonical_ids.get(s, k)])
        for k, s in shingles_by_id.items()
    ]
    assert_same_rows(components_df, expected_components)


@pytest.mark.parametrize("seed", range(5))
def test_block_verification_returns_spanning_forest(seed):
    rng = random.Random(seed)
    token_sets = [sorted(rng.sample(range(24), 16)) for _ in range(40)]
    rows = [
        {"block": 0, "visitor": is_probe, "component": node, "n_shingles": 16}
        | {"tokens": token_sets[node], "signatures": token_sets[node]}
        for is_probe in (False, True)
        for node in rng.sample(range(40), 40)
    ]
    edge_batches = verification._verify_blocks(
        [pa.Table.from_pylist(rows)], Fraction(2, 3), True
    )
    edges = [edge for batch in edge_batches for edge in zip(batch["a"], batch["b"])]

    pairs = itertools.combinations(range(40), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if len({*token_sets[a], *token_sets[b]}) < 20
    ]
    expected_labels = label_connected_components(range(40), similar_pairs)
    assert label_connected_components(range(40), edges) == expected_labels
    assert len(edges) == 40 - len(set(expected_labels.values())) > 20


def test_contracts_graph_exceeding_task_row_limit(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *[(nodes[200], other) for other in nodes[201:330]],
    ]
    edges += [*zip(nodes[330::2], nodes[331::2]), (nodes[0], nodes[0]), edges[0]]
    edges_df = create_literal_df(spark, edges, "a long, b long").repartition(4)
    with session_settings(spark, {TASK_ROWS_SETTING: "40"}):
        labels = dict(connected_components(edges_df).collect())
    assert {
        node: labels.get(node, node) for node in nodes
    } == label_connected_components(nodes, edges)


def test_empty_input_returns_no_pairs(spark):
    assert JaccardJoin(documents(spark, [])).pairs().isEmpty()


def test_near_duplicate_components_query_matches_sql(spark, data):
    result_df = queries.near_duplicate_components(spark, data)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, data)
