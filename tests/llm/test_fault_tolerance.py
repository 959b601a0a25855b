"""Test that results are unchanged when Spark recomputes stages, as it does after losing an executor."""

import pytest

from ledgerlift.llm.language_model import Sampler, score_documents, train_language_model
from ledgerlift.llm.near_duplicates import near_duplicate_groups
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import edit_words, generate_text


def scores(corpus):
    return score_documents(
        corpus, train_language_model(corpus, Sampler(burn_in=0, samples=1))
    )


@pytest.mark.parametrize(
    "job", [scores, near_duplicate_groups], ids=lambda job: job.__name__
)
def test_results_are_unchanged_after_shuffle_output_loss(request, documents, job):
    corpus = documents(
        *(edit_words(generate_text(i % 5, 100), i) for i in range(30))
    ).coalesce(2)
    expected = rows_of(job(corpus))
    request.getfixturevalue("losing_shuffle_output")
    assert_same_rows(job(corpus), expected)
