from itertools import pairwise, product

import numpy as np
import pytest

from ledgerlift.llm import language_id
from ledgerlift.llm.language_id import (
    identify_languages,
    filter_identified_documents,
    train_language_profiles,
    viterbi,
)
from ledgerlift.llm.queries import document_languages, read_table
from ledgerlift.llm.ragged import RaggedArray
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text


@pytest.fixture(scope="module")
def profiles(table):
    word_counts = {"en": 3000, "de": 2000, "ru": 1000}
    training_rows = [
        (generate_text(7, num_words, lang), lang)
        for lang, num_words in word_counts.items()
    ]
    invalid_rows = [(None, "xx"), ("123", "yy"), (generate_text(8, 50), None)]
    return train_language_profiles(
        table(
            "text string, lang string",
            *training_rows,
            ("漢字文本" * 9, "zh"),
            *invalid_rows,
        )
    )


@pytest.fixture
def identify(documents, profiles):
    return lambda text, **options: identify_languages(
        documents(text), profiles, **options
    ).first()


@pytest.mark.parametrize("penalty", [0.0, 1.5, 50.0])
def test_viterbi_matches_brute_force_search(penalty):
    rng = np.random.default_rng(3)
    scores = rng.normal(0, 2, (3, 9))
    lengths = np.array([4, 0, 7, 1, 7, 2, 0])
    texts = RaggedArray.from_lengths(rng.integers(0, 9, lengths.sum()), lengths)
    predicted_labels = texts.with_values(viterbi(scores, texts, penalty))

    def score_path(labels, codes):
        switches = sum(previous != current for previous, current in pairwise(labels))
        return scores[list(labels), codes].sum() - penalty * switches

    for row in np.flatnonzero(lengths):
        best_score = max(
            score_path(labels, texts[row])
            for labels in product(range(3), repeat=lengths[row])
        )
        assert score_path(predicted_labels[row], texts[row]) == pytest.approx(
            best_score
        )


def test_splits_mixed_language_text_into_character_spans(identify):
    parts = [
        ("de", generate_text(1, 20, "de")),
        ("ru", generate_text(2, 10, "ru")),
        ("en", generate_text(3, 60)),
    ]
    text = "  😀 12 ".join(part for _, part in parts)
    prediction = identify(text)
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    english_fraction = len(parts[2][1].replace(" ", "")) / sum(map(str.isalpha, text))
    assert (prediction.lang_pred, prediction.score) == (
        "en",
        pytest.approx(english_fraction),
    )


def test_switch_penalty_prevents_span_for_single_foreign_word(identify):
    text = f"{generate_text(1, 20)} ge {generate_text(2, 20)}"
    assert len(identify(text).spans) == 1
    assert [span.lang for span in identify(text, switch_penalty=1.0).spans] == [
        "en",
        "de",
        "en",
    ]


def test_falls_back_to_script_for_unseen_ngrams(identify):
    assert identify("щщщ ъъъ")[1:3] == ("ru", 1.0)
    assert identify("未知之言")[1:3] == ("zh", 1.0)


def test_unknown_script_defaults_to_most_common_language_with_zero_score(identify):
    assert identify("αβγ δεζ")[1:3] == ("en", 0.0)


def test_edge_case_rows_without_letters_are_undetermined(
    odd_documents, odd_rows, profiles
):
    predictions_df = identify_languages(odd_documents, profiles)
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text, *_ in odd_rows
    ]
    assert_same_rows(predictions_df.selectExpr("doc_id", "lang_pred = 'und'"), expected)
    assert predictions_df.where(
        "score NOT BETWEEN 0 AND 1 OR lang_pred = 'und' AND score > 0"
    ).isEmpty()


def test_filtering_keeps_all_columns_of_identified_rows(odd_documents, profiles):
    filtered_df = filter_identified_documents(odd_documents, profiles)
    assert filtered_df.columns == odd_documents.columns
    ids = [row.doc_id for row in filtered_df.collect()]
    assert ids.count(-5) == 2 and {8, None} <= set(ids) and not {0, 1, 2, 4} & set(ids)


def test_handles_empty_training_data_and_empty_input(documents, profiles):
    predictions_df = identify_languages(
        documents("text"), train_language_profiles(documents())
    )
    assert_same_rows(predictions_df, [(0, "und", 0.0, [])])
    assert identify_languages(documents(), profiles).collect() == []


def test_training_rejects_too_many_languages(table, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        train_language_profiles(
            table("text string, lang string", ("a", "en"), ("b", "de"))
        )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        document_languages(spark, sample_dir).where("held_out").join(labels, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
