import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlift.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from ledgerlift.llm.queries import packed_pieces, read_table
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text


def encode_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def expected_pieces(rows, tokenize, window):
    for doc_id, text, *_ in rows:
        token_ids = [*tokenize(text), 1]
        for start in range(0, len(token_ids), window):
            piece = token_ids[start : start + window]
            yield doc_id, start, len(piece), encode_token_ids(piece), len(token_ids)


def get_sequence_lengths(pieces_df):
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows_of(pieces_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(max_examples=200, deadline=None, derandomize=True)
@given(data=st.data(), window=st.integers(1, 33))
def test_best_fit_packing_matches_linear_search(data, window):
    lengths = data.draw(st.lists(st.integers(1, window), max_size=40))
    free_space = []
    for length, (sequence_id, offset) in zip(
        lengths, pack_best_fit(lengths, window), strict=True
    ):
        if not any(free >= length for free in free_space):
            free_space.append(window)
        assert (
            free_space[sequence_id]
            == min(free for free in free_space if free >= length)
            == window - offset
        )
        free_space[sequence_id] -= length


def test_splits_edge_case_rows_into_full_windows_without_token_loss(
    odd_documents, odd_rows, library_ids
):
    pieces_df = pack_documents(odd_documents, window=100, pool_bytes=50_000)
    assert_same_rows(
        pieces_df.drop("sequence_id", "offset"),
        expected_pieces(odd_rows, library_ids, 100),
    )
    assert max(get_sequence_lengths(pieces_df)) == 100


def test_packs_longest_pieces_first_and_breaks_ties_by_id(documents, tokenizer_file):
    pieces_df = pack_documents(
        documents("a a", "a a a a a", "a a a", "a a a", "a " * 6), window=10
    )
    assert_same_rows(
        pieces_df.select("doc_id", "sequence_id", "offset"),
        [(4, 0, 0), (1, 1, 0), (2, 1, 6), (3, 2, 0), (0, 0, 7)],
    )


def test_packing_does_not_depend_on_partitioning(documents, tokenizer_file):
    corpus_df = documents(*(generate_text(seed, seed) for seed in range(60)))
    coalesced_rows, repartitioned_rows = (
        rows_of(pack_documents(df, window=128, pool_bytes=4000))
        for df in (corpus_df.coalesce(1), corpus_df.repartition(5))
    )
    assert_same_rows(coalesced_rows, repartitioned_rows)


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_pools(table, library_ids, doc_id):
    rows = [(doc_id, generate_text(1, 30), "en", "a")] * 600 + [
        (n, generate_text(n, 30), "en", "a") for n in range(10, 99)
    ]
    pieces_df = pack_documents(
        table(DOCUMENT_SCHEMA, *rows), window=512, pool_bytes=8000
    )
    assert_same_rows(
        pieces_df.drop("sequence_id", "offset"), expected_pieces(rows, library_ids, 512)
    )
    assert max(get_sequence_lengths(pieces_df)) <= 512
    pool_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in rows_of(pieces_df.select("sequence_id"))
    )
    assert max(pool_sizes.values()) < 2 * len(rows) / len(pool_sizes)


def test_sequences_are_assembled_and_padded(documents, library_ids):
    pieces_df = pack_documents(documents("a", "b c"), window=8)
    [sequence] = assemble_sequences(pieces_df, window=8, pad_id=7).collect()
    assert sequence.ids == encode_token_ids(
        [*library_ids("b c"), 1, *library_ids("a"), 1, 7, 7, 7]
    )
    assert (sequence.n_tokens, sequence.doc_ids, sequence.offsets) == (
        5,
        [1, 0],
        [0, 3],
    )


def test_empty_input_returns_no_pieces(documents, tokenizer_file):
    assert pack_documents(documents()).collect() == []


def test_packs_entire_sample_corpus_with_little_padding(spark, sample_dir, library_ids):
    rows = rows_of(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    expected = expected_pieces(rows, library_ids, 2048)
    pieces_df = packed_pieces(spark, sample_dir)
    assert_same_rows(
        pieces_df.drop("sequence_id", "offset"),
        [
            (*span, zlib.crc32(token_bytes), total_tokens)
            for *span, token_bytes, total_tokens in expected
        ],
    )
    lengths = get_sequence_lengths(pieces_df)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048
