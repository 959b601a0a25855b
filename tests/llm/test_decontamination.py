import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlift.llm.alignment import find_alignment_start, best_local_alignment
from ledgerlift.llm.decontamination import find_contamination, remove_contaminated
from ledgerlift.llm.queries import benchmark_contamination, read_table
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import edit_words, generate_text

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_TEXT = generate_text(500, 30)
SEQUENCES = st.lists(st.integers(0, 3), max_size=12).map(np.array)


def reference_alignment_score(left, right):
    matrix = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal_score = matrix[i, j] + (2 if left[i] == right[j] else -1)
        matrix[i + 1, j + 1] = max(
            0, diagonal_score, matrix[i, j + 1] - 1, matrix[i + 1, j] - 1
        )
    return matrix.max()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(item=SEQUENCES, passage=SEQUENCES)
def test_alignment_matches_full_matrix_reference(item, passage):
    score, item_end, end = best_local_alignment(item, passage)
    start = find_alignment_start(item, passage, item_end, end)
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_finds_edited_copies_with_offsets_and_ignores_clean_texts(documents, table):
    words = ITEM_TEXT.split()
    scores_by_copy = {
        ITEM_TEXT: 60,
        ", ".join(words).upper(): 60,
        edit_words(ITEM_TEXT, *range(3, 27, 4)): 42,
        " ".join([*words[:10], "as it were", *words[10:20], *words[22:]]): 51,
        " ".join(words[:15]): 30,
        " ".join(words[:13]): 26,
    }
    clean_passages = [
        generate_text(1, 300),
        " ".join(words[:12]),
        " ".join(reversed(words)),
    ]
    texts = [
        f"Žluť 😀 {generate_text(2, 70)}\n{copy} {generate_text(3, 70)}"
        for copy in [*scores_by_copy, *clean_passages]
    ]
    matches_df = find_contamination(
        documents(*texts),
        table(ITEM_SCHEMA, (7, ITEM_TEXT), (8, generate_text(501, 30))),
    )
    assert_same_rows(
        [
            (item_id, score, texts[doc_id][start:end])
            for doc_id, item_id, score, _, start, end in rows_of(matches_df)
        ],
        [(7, score, copy) for copy, score in scores_by_copy.items()],
    )


@pytest.mark.parametrize("block_words", [100, 10**6])
def test_shared_template_does_not_seed_matches(documents, table, block_words):
    template = generate_text(600, 25)
    items = [
        (item_id, f"{template} {generate_text(700 + item_id, 12)}")
        for item_id in range(8)
    ]
    corpus = documents(f"{template} {generate_text(1, 50)}", items[3][1])
    matches_df = find_contamination(
        corpus, table(ITEM_SCHEMA, *items), block_words=block_words
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "similarity"), [(1, 3, 1.0)]
    )


def test_finds_item_containing_only_common_phrases(documents, table):
    items = [
        (0, ITEM_TEXT),
        *(
            (item_id, f"{ITEM_TEXT} {generate_text(item_id, 40)}")
            for item_id in range(1, 9)
        ),
    ]
    matches_df = find_contamination(documents(ITEM_TEXT), table(ITEM_SCHEMA, *items))
    assert_same_rows(matches_df.select("item_id"), [(0,)])


def test_short_items_require_minimum_word_overlap(documents, table):
    items = [generate_text(800 + size, size).split() for size in (20, 10, 4)]
    overlaps = [(0, 10), (0, 9), (1, 8), (1, 7), (2, 4), (2, 3)]
    corpus = documents(
        *(" ".join(items[item_id][:num_words]) for item_id, num_words in overlaps)
    )
    matches_df = find_contamination(
        corpus, table(ITEM_SCHEMA, *enumerate(map(" ".join, items)))
    )
    assert_same_rows(matches_df.select("doc_id", "item_id"), [(0, 0), (2, 1), (4, 2)])


def test_reports_first_of_two_identical_matches(documents, table):
    corpus = documents(f"{ITEM_TEXT} {generate_text(1, 200)} {ITEM_TEXT}")
    assert_same_rows(
        find_contamination(corpus, table(ITEM_SCHEMA, (1, ITEM_TEXT))),
        [(0, 1, 60, 1.0, 0, len(ITEM_TEXT))],
    )


def test_handles_edge_case_documents_and_items(odd_documents, table):
    last_words = " ".join(generate_text(99, 40_000).split()[-20:])
    items = [(1, generate_text(1, 60))] * 2 + [
        (None, generate_text(2, 60)),
        (3, last_words),
        (4, None),
        (5, "one"),
    ]
    benchmark = table(ITEM_SCHEMA, *items).selectExpr("*", "1 AS doc_id", "2 AS words")
    assert_same_rows(
        find_contamination(odd_documents, benchmark).select("doc_id", "item_id"),
        [(-5, 1), (-5, 1), (2**62, 1), (None, None), (8, 3)],
    )
    clean_df = odd_documents.where("doc_id BETWEEN 0 AND 7")
    assert_same_rows(remove_contaminated(odd_documents, benchmark), rows_of(clean_df))


def test_empty_inputs_produce_no_matches(documents, table):
    assert (
        find_contamination(documents(), table(ITEM_SCHEMA, (1, ITEM_TEXT))).collect()
        == []
    )
    assert remove_contaminated(documents(ITEM_TEXT), table(ITEM_SCHEMA)).count() == 1


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    texts = rows_of(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    items = rows_of(read_table(spark, sample_dir, "benchmark"))
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    assert_same_rows(
        benchmark_contamination(spark, sample_dir).select("doc_id", "item_id"), expected
    )
