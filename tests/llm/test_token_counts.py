import json

import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlift.llm import bpe
from ledgerlift.llm.bpe import BytePairEncoder
from ledgerlift.llm.queries import document_token_counts, read_table
from ledgerlift.llm.token_counts import count_tokens
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import generate_text, to_string_array

FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'S",
        "'ll",
        "aaaaa",
        "e\u0301",
        "ΟΣ",
        "İ",
    ]
    + [" ", "\n", "\x1c", "\x85", "\xa0", "\u2003", "2024", "...", "the"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=6), max_size=12).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def assert_same_ids(request, tokenizer_file):
    path = tokenizer_file.with_name(request.param)
    encoder = BytePairEncoder(path)
    reference_tokenizer = Tokenizer.from_file(str(path))

    def compare(texts):
        expected = [
            row.ids
            for row in reference_tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        token_ids = encoder.encode(to_string_array(*texts))
        assert [token_ids[row].tolist() for row in range(len(token_ids))] == expected
        assert encoder.count(to_string_array(*texts)).tolist() == list(
            map(len, expected)
        )

    return compare


@settings(max_examples=200, deadline=None, derandomize=True)
@example(
    texts=["a" * 999, generate_text(1, 2000).replace(" ", ""), "", "x<|endoftext|>y"]
)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_bpe_token_ids_match_reference_tokenizer(assert_same_ids, texts):
    assert_same_ids(texts)


def test_vectorized_pretokenization_matches_reference_for_supported_characters(
    assert_same_ids,
):
    characters = to_string_array(*map(chr, range(0xD000)))
    stable_chars = characters.filter(
        pc.match_substring_regex(characters, bpe._STABLE_WORD_PATTERN)
    ).to_pylist()
    assert_same_ids([f"a{char}'s 1{char}. {char}{char}" for char in stable_chars])


def test_rejects_unsupported_tokenizer(tokenizer_file, tmp_path):
    config = json.loads(tokenizer_file.read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config), encoding="utf-8")
    with pytest.raises(ValueError, match="byte-level BPE"):
        BytePairEncoder(tmp_path / "dropout.json")


def test_counts_tokens_in_edge_case_rows_without_truncation(
    odd_documents, odd_rows, library_ids
):
    expected = [
        (n, len((text or "").encode()), len(library_ids(text)))
        for n, text, *_ in odd_rows
    ]
    assert_same_rows(count_tokens(odd_documents), expected)


def test_invalid_utf8_counts_as_replacement_character(spark, library_ids):
    # Deliberately corrupted for the test.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(x'61FF62') AS text")
    assert count_tokens(invalid_df).first().n_tokens == len(library_ids("a\ufffdb"))


def test_empty_input_returns_no_counts(documents, tokenizer_file):
    assert count_tokens(documents(), tokenizer_file).collect() == []


def test_sample_corpus_counts_match_reference_tokenizer(spark, sample_dir, library_ids):
    rows = rows_of(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    counts = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in rows
    ]
    expected = [(*row, row[2] > 2048) for row in counts]
    assert_same_rows(document_token_counts(spark, sample_dir), expected)
