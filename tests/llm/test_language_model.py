import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ledgerlift.llm.language_model import Sampler, score_documents, train_language_model
from ledgerlift.llm.queries import document_perplexity, read_table
from ledgerlift.llm.ragged import splitmix64
from ledgerlift.llm.seating import sample_gamma, sample_table_counts
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import split_lowercase_words, generate_text

SEEDS = splitmix64(np.arange(20_000))
SHORT_CHAIN = Sampler(burn_in=0, samples=2, strength=1.0, parent_strength=1.0)


def enumerate_seatings(num_customers):
    """Yield every Chinese restaurant process seating arrangement as a list of table sizes."""
    if not num_customers:
        yield []
        return
    for sizes in enumerate_seatings(num_customers - 1):
        yield [*sizes, 1]
        for table_index in range(len(sizes)):
            yield [size + (i == table_index) for i, size in enumerate(sizes)]


def drawn_tables(num_customers, weight, discount):
    return sample_table_counts(
        np.full(len(SEEDS), num_customers), np.full(len(SEEDS), weight), discount, SEEDS
    )


def expected_base_columns(train_texts, scored_rows):
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text, *_ in scored_rows:
        freqs = [counts[token] for token in [*split_lowercase_words(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((c + 1) / total) for c in freqs
        )


def test_sampled_table_counts_match_enumerated_distribution():
    weights = np.zeros(8)
    for sizes in enumerate_seatings(7):
        weights[len(sizes)] += math.prod(
            1.7 * math.prod(np.arange(1, size) - 0.6) for size in sizes
        )
    observed = np.bincount(drawn_tables(7, 1.7, 0.6), minlength=8) / len(SEEDS)
    assert observed == pytest.approx(weights / weights.sum(), abs=0.01)


@pytest.mark.parametrize("weight", [0.01, 5.0, 40.0, 200.0, 5000.0])
def test_asymptotic_table_counts_approximate_exact_mean(weight):
    table_counts = np.arange(1, 2001)
    log_weights = np.append(0.0, np.full(1999, -np.inf))
    for num_seated in range(1, 2000):
        log_existing = log_weights + np.log(
            np.maximum(num_seated - 0.85 * table_counts, 1e-300)
        )
        log_weights = np.logaddexp(
            log_existing, np.append(-np.inf, log_weights[:-1]) + math.log(weight)
        )
    exact_mean = np.average(
        table_counts, weights=np.exp(log_weights - log_weights.max())
    )
    assert drawn_tables(2000, weight, 0.85).mean() == pytest.approx(
        exact_mean, rel=0.03
    )


@pytest.mark.parametrize("shape", [0.3, 4.0, 1e6])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(len(SEEDS), shape), SEEDS)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.08)


def test_scores_match_closed_form_when_seating_is_deterministic(documents):
    config = replace(SHORT_CHAIN, discount=0.5, parent_discount=0.25)
    model = train_language_model(documents("a B"), config)
    p_unknown = (1 + 0.25 * 3) / 4 / (1 + 3)
    p_known = (1 - 0.25) / (1 + 3) + p_unknown
    p_seen_bigram = (0.5 + 1.5 * p_known) / 2
    backoff = 1.5 / 2
    expected = [
        p_seen_bigram**3,
        (backoff * p_known) ** 3,
        backoff * p_unknown * p_known,
        backoff * p_known,
    ]
    scores_df = score_documents(documents("A b", "b a", "new", None), model).select(
        "doc_id", "score"
    )
    assert_same_rows(scores_df, enumerate(map(math.log10, expected)))


def test_averaged_probabilities_sum_to_one(documents):
    model = train_language_model(
        documents("a a a b a a", "b a b a", "a", "a"), SHORT_CHAIN
    )
    words = ["a", "b", "unknown"]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    scores = sorted(
        rows_of(score_documents(documents(*texts), model).select("doc_id", "score"))
    )
    probability = {
        text: 10**score for text, (_, score) in zip(texts, scores, strict=True)
    }

    # Sum the probabilities of all possible texts as a geometric series over text length.
    one_word_probs = np.array([probability[word] for word in words])
    two_word_probs = np.array(
        [[probability[f"{first} {second}"] for second in words] for first in words]
    )
    series_sum = np.linalg.solve(
        np.eye(3) - two_word_probs / one_word_probs[:, None], np.ones(3)
    )
    assert probability[""] + one_word_probs @ series_sum == pytest.approx(1, abs=1e-5)


def test_scores_are_independent_of_sharding_and_partitioning(documents):
    corpus_df = documents(
        *(
            f"{generate_text(seed % 7, 30)} {generate_text(seed, 30)}"
            for seed in range(40)
        )
    )
    coalesced_df = corpus_df.coalesce(1)
    expected = rows_of(
        score_documents(coalesced_df, train_language_model(coalesced_df, SHORT_CHAIN))
    )

    model = train_language_model(
        corpus_df.repartition(3), SHORT_CHAIN, shard_bytes=5000
    )
    assert_same_rows(
        score_documents(corpus_df.repartition(2), model, shard_bytes=1000), expected
    )


def test_sampler_converges_to_analytic_posterior(documents):
    """Each word follows itself twice, so each repeated bigram has a table count of one or two."""
    words = [f"w{i}" for i in range(3000)]
    config = Sampler(
        discount=0.5, strength=2000.0, parent_discount=0.01, burn_in=3, samples=1
    )
    model = train_language_model(
        documents(*(f"{word} {word} {word}" for word in words)).coalesce(1), config
    )
    masses = model.pair_layout.unpack(model.pairs.toArrow())[1]["own_mass"]
    two_table_fraction = np.mean(masses[masses > 0.5] == 2 - 0.5 * 2)

    # Odds of opening a second table versus joining the first under the Chinese restaurant process.
    [parent] = model.parents
    odds = (2000 + 0.5 * 2) * (2 - 0.01 + parent.floor) / parent.total / (1 - 0.5)
    assert two_table_fraction == pytest.approx(odds / (1 + odds), abs=0.03)


def test_trains_on_and_scores_edge_case_rows_without_truncation(
    odd_documents, odd_rows
):
    scores_df = score_documents(
        odd_documents, train_language_model(odd_documents, SHORT_CHAIN)
    )
    expected = expected_base_columns([row[1] for row in odd_rows], odd_rows)
    assert_same_rows(scores_df.drop("score", "perplexity"), expected)
    assert all(
        -math.inf < row.score < 0 < row.perplexity for row in scores_df.collect()
    )


def test_handles_empty_training_and_scoring_input(documents):
    model = train_language_model(documents(), replace(SHORT_CHAIN, samples=1))
    assert_same_rows(
        score_documents(documents("a b"), model), [(0, 3, 0, 0.0, 0.0, 1.0)]
    )
    assert score_documents(documents(), model).collect() == []


def test_sample_corpus_counts_are_exact_and_held_out_scores_beat_baseline(
    spark, sample_dir
):
    rows = rows_of(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scores_df = document_perplexity(spark, sample_dir)
    assert_same_rows(
        scores_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        expected_base_columns(train_texts, rows),
    )
    assert scores_df.first().train_tokens == sum(
        len(split_lowercase_words(text)) + 1 for text in train_texts
    )
    assert (
        scores_df.where("held_out")
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.8
    )
