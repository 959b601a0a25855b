import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from ledgerlift.llm import near_duplicates
from ledgerlift.llm.near_duplicates import (
    SimilarityConfig,
    near_duplicate_groups,
    remove_near_duplicates,
)
from ledgerlift.llm.queries import duplicate_groups, read_table
from ledgerlift.llm.ragged import RaggedArray, splitmix64
from ledgerlift.llm.superminhash import compute_signatures
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edit_words,
    split_lowercase_words,
    generate_text,
)


def brute_force_duplicate_groups(rows, threshold_percent):
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_lowercase_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap):
            low, high = sorted([group_ids[id_a], group_ids[id_b]])
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in group_ids.items()
    ]


def reference_signature(elements, size):
    candidates = defaultdict(list)
    for element in elements:
        slots = list(range(size))
        for rank in range(size):
            hash_value = int(splitmix64(np.array([element]), rank)[0])
            swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            candidates[slots[rank]].append(rank << 32 | hash_value & 2**32 - 1)
    return [min(candidates[slot]) for slot in range(size)]


def test_early_termination_does_not_change_signatures():
    lengths = np.array([1, 0, 2, 9, 150])
    sets = RaggedArray.from_lengths(splitmix64(np.arange(lengths.sum())), lengths)
    signatures = compute_signatures(sets, 16)
    for row in np.flatnonzero(lengths):
        assert signatures[row].tolist() == reference_signature(sets[row], 16)


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    elements = splitmix64(np.arange(2000 * 40)).reshape(2000, 40)
    left_signatures, right_signatures = (
        compute_signatures(
            RaggedArray.from_lengths(subset.flatten(), np.full(2000, 30)), 64
        )
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 64)


def test_threshold_is_exact_and_grouping_is_transitive(documents):
    words = generate_text(1, 104).split()
    corpus_df = documents(
        *(" ".join(words[: num_shingles + 4]) for num_shingles in (73, 100, 85, 62))
    )
    assert_same_rows(
        near_duplicate_groups(corpus_df, SimilarityConfig(percent=85)),
        [(0, 73, 0, True), (1, 100, 0, False), (2, 85, 0, False), (3, 62, 3, True)],
    )


@pytest.mark.parametrize(
    "limits", [{}, {"part_documents": 6}, {"part_shingles": 500}], ids=str
)
def test_large_duplicate_and_boilerplate_clusters_match_brute_force(documents, limits):
    rng = random.Random(2)
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 60)
    texts = [
        edit_words(original, *rng.sample(range(120), rng.randint(0, 4)))
        for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {generate_text(n // 2, 12 + n % 2 + n // 20)}"
        for n in range(10, 90)
    ]
    words = generate_text(3, 200).split()
    texts += [" ".join(words[start : start + 80]) for start in range(0, 120, 7)]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(*texts).coalesce(3), SimilarityConfig(**limits)
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(enumerate(texts), 80))


def test_short_texts_form_one_shingle_and_case_folding_is_ascii_only(documents):
    texts = ["a b", "A\tB", "a b c", "b a", "ž", "Ž", "", "", None]
    assert_same_rows(
        near_duplicate_groups(documents(*texts)),
        brute_force_duplicate_groups(enumerate(texts), 80),
    )


def test_handles_edge_case_rows(odd_documents, odd_rows):
    rows_with_id = [row for row in odd_rows if row[0] is not None]
    assert_same_rows(
        near_duplicate_groups(odd_documents),
        brute_force_duplicate_groups(rows_with_id, 80),
    )
    expected_df = odd_documents.where(f"NOT doc_id <=> {2**62}").distinct()
    assert_same_rows(remove_near_duplicates(odd_documents), rows_of(expected_df))


def test_rows_with_same_id_are_treated_as_one_document(table):
    rows = [(1, "first"), (2, "first"), (2, "a b c d e f"), (3, "a b c d e f")]
    groups_df = near_duplicate_groups(
        table(DOCUMENT_SCHEMA, *((*row, None, None) for row in rows))
    )
    assert_same_rows(groups_df, [(1, 1, 1, True), (2, 2, 1, False), (3, 2, 1, False)])


def test_rows_with_skewed_id_are_verified_separately(table, monkeypatch):
    max_group_sizes = []
    original_map_groups = near_duplicates.map_groups

    def spy_map_groups(df, keys, *args):
        max_group_sizes.append(
            df.groupBy(*keys).count().agg({"count": "max"}).first()[0]
        )
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    text_a = generate_text(1, 104)
    text_b = generate_text(2, 204)
    rows = (
        [(5, text_a)] * 300
        + [(5, generate_text(n, 30)) for n in range(10, 200)]
        + [(5, text_b), (5, None)]
    )
    rows += [
        (3, f"{text_a} more"),
        (8, f"{text_b} more"),
        (9, generate_text(3, 54)),
        (11, None),
    ]
    groups_df = near_duplicate_groups(
        table(DOCUMENT_SCHEMA, *((*row, None, None) for row in rows))
    )
    assert_same_rows(
        groups_df,
        [
            (3, 101, 3, True),
            (5, 200, 3, False),
            (8, 201, 3, False),
            (9, 50, 9, True),
            (11, 0, 11, True),
        ],
    )
    assert max(max_group_sizes) == 2


def test_empty_input_returns_no_groups(documents):
    assert near_duplicate_groups(documents()).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    rows = rows_of(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    assert_same_rows(
        duplicate_groups(spark, sample_dir), brute_force_duplicate_groups(rows, 85)
    )
