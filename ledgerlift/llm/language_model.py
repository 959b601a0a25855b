"""Perplexity scoring with a hierarchical Pitman-Yor bigram model (Teh, 2006) of the whole corpus.

In the Chinese restaurant process representation, each context word is a restaurant whose customers
are the words that follow it. Each of its tables adds one customer to a shared parent (unigram)
restaurant with a uniform base distribution. With ``c`` customers at ``t`` tables, the predictive
probability is

    P(w) = (c[w] - discount * t[w] + (strength + discount * sum(t)) * P_parent(w))
           / (strength + sum(c))

A Gibbs sweep first samples, for every word, an auxiliary gamma variable for its restaurant's
new-table weight, and its probability in the parent. Conditioned on these, the table counts of all
bigrams are independent, so the whole corpus is resampled in parallel. A singleton bigram always has
exactly one table, so only repeated bigrams are resampled.

Nothing is pruned or broadcast: the model is two DataFrames that grow with the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from ledgerlift.llm.bigrams import (
    BIGRAM_COLUMNS,
    WORD_COUNT_DTYPES,
    BigramCounts,
    TokenizedTexts,
    count_bigrams,
)
from ledgerlift.llm.blocks import BlockLayout, deserialize_array, serialize_arrays
from ledgerlift.llm.ragged import RaggedArray, run_starts, splitmix64
from ledgerlift.llm.seating import sample_gamma, sample_table_counts
from ledgerlift.llm.tasks import (
    Columns,
    select_id_and_text,
    map_cogroups,
    map_rows,
    map_texts,
    estimate_partition_count,
    sanitize_text,
)
from ledgerlift.operators.joins import union_all
from ledgerlift.scratch import ScratchSpace
from ledgerlift.session import materialize

SHARD_BYTES = 8 * 2**20

# Counting and scoring shuffle several bytes per token. Process the corpus sequentially in this many
# slices so that only one slice's shuffle files exist at a time.
_COUNTING_SLICES = 2
_SCORING_SLICES = 5

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Stored per word and sample: its table count as a context, and its discounted count in the parent.
_SAMPLED_STATISTICS = ("tables", "mass")

# One row per shard of repeated bigrams, with their table counts summed over the samples so far and
# each word's current table counts as a context (held) and as a target (served).
_SEATING_SCHEMA = "asker bigint, " + ", ".join(
    f"{name} binary" for name in (*BIGRAM_COLUMNS, "table_sum", "held", "served")
)


@dataclass(frozen=True)
class Sampler:
    """Pitman-Yor hyperparameters for the context and parent levels, and Gibbs chain settings."""

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if min(self.strength, self.parent_strength, self.samples) <= 0:
            raise ValueError("strengths and the number of samples must be positive")


@dataclass(frozen=True)
class ParentTotals:
    """Smoothing terms for one sample. A word's parent probability is ``(mass + floor) / total``."""

    floor: float
    total: float


@dataclass(frozen=True)
class BigramModel:
    """Word and bigram statistics from the Gibbs samples, stored as sharded blocks."""

    words: DataFrame
    pairs: DataFrame
    word_layout: BlockLayout
    pair_layout: BlockLayout
    parents: list[ParentTotals]
    train_tokens: int
    vocabulary: int
    sampler: Sampler


def train_language_model(
    documents: DataFrame, config: Sampler = Sampler(), shard_bytes: int = SHARD_BYTES
) -> BigramModel:
    """Train a bigram model on the ``text`` column of all rows.

    Each text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Null text is treated as empty and still gets that token. Duplicate rows count each time. For
    empty input, the model contains only the unknown token, which has probability 1.
    """
    texts_df = documents.select(sanitize_text())
    num_shards = estimate_partition_count(texts_df, shard_bytes)
    chain = _SamplerChain(num_shards, config)
    with ScratchSpace(documents.sparkSession) as scratch:
        singletons_df, word_counts_df, seating_df = _count_and_init_seating(
            texts_df, chain, shard_bytes, scratch
        )
        parent, parent_samples, sample_dfs = (
            ParentTotals(config.parent_discount, math.nan),
            [],
            [],
        )
        for sweep in range(1 + config.burn_in + config.samples):
            name = f"words{max(sweep - config.burn_in, 0)}"
            words_df = scratch.store(
                name, chain.seat_parent(word_counts_df, seating_df, parent, sweep)
            )
            train_tokens, vocab_size, parent = chain.totals(words_df)
            if sweep > config.burn_in:
                parent_samples.append(parent)
                sample_dfs.append(words_df.where("asker IS NULL"))
            if len(sample_dfs) < config.samples:
                seating_df = scratch.store(
                    "seated", chain.seat_pairs(seating_df, words_df, parent, sweep)
                )

        word_stats_df, dtypes = word_counts_df.select("shard", "key", "count"), {
            "count": np.int64
        }
        for sample_index, words_df in enumerate(sample_dfs):
            renames = {name: f"{name}{sample_index}" for name in _SAMPLED_STATISTICS}
            word_stats_df = word_stats_df.join(
                words_df.select("shard", *renames).withColumnsRenamed(renames), "shard"
            )
            dtypes |= dict.fromkeys(renames.values(), np.float32)
        return BigramModel(
            materialize(word_stats_df),
            singletons_df.unionByName(materialize(chain.averaged_pairs(seating_df))),
            BlockLayout(num_shards, dtypes),
            chain.pair_masses,
            parent_samples,
            train_tokens,
            vocab_size,
            config,
        )


def score_documents(
    documents: DataFrame, model: BigramModel, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Score (doc_id, text) rows, returning (doc_id, n_tokens, n_known, base_score, score, perplexity).

    ``score`` is the text's log10 probability, with token probabilities averaged over the Gibbs
    samples. ``base_score`` is its log10 probability under an add-one unigram model, and ``n_known``
    counts the tokens seen in training. All out-of-vocabulary words map to one unknown token.

    Each row is scored independently and in full, so duplicate rows and null ids pass through. Null
    or empty text has only the end-of-text token. Other columns are ignored, and empty input yields
    an empty result.
    """
    texts_df = select_id_and_text(documents)
    num_partitions = estimate_partition_count(texts_df, shard_bytes)
    num_slices = min(_SCORING_SLICES, num_partitions)
    num_replicas = math.ceil(num_partitions / num_slices / model.word_layout.shards)
    schema = "doc_ids array<bigint>, words binary, codes binary"
    score_dfs = []
    for slice_index in range(num_slices):
        slice_df = texts_df.where(
            pmod(xxhash64("doc_id"), lit(num_slices)) == slice_index
        )
        batches_df = map_texts(slice_df, _tokenize_batch, schema, shard_bytes)
        with ScratchSpace(documents.sparkSession) as scratch:
            keyed_df = batches_df.withColumn("asker", monotonically_increasing_id())
            score_dfs.append(
                materialize(
                    _score_batches(
                        scratch.store("bundles", keyed_df), model, num_replicas
                    )
                )
            )
    return union_all(score_dfs).withColumn(
        "perplexity", expr("pow(10, -score / n_tokens)")
    )


class _SamplerChain:
    """Distributed Gibbs sampler steps. Bigrams are sharded by bigram key and words by word key."""

    def __init__(self, num_shards: int, config: Sampler):
        self.shards, self._sampler = num_shards, config
        self.word_counts = BlockLayout(num_shards, WORD_COUNT_DTYPES)
        self.pair_masses = BlockLayout(num_shards, {"own_mass": np.float32})
        self._tables = BlockLayout(num_shards, {"held": np.int64, "served": np.int64})
        self._weights = BlockLayout(
            num_shards, {"readiness": np.float32, "share": np.float32}
        )

    def lone_pairs(self, bigram_counts_df: DataFrame) -> DataFrame:
        """Build the model blocks for singleton bigrams, whose table count is always 1."""

        def build_block(row: pa.RecordBatch) -> Columns:
            keys = deserialize_array(row, "lone_keys")
            return self.pair_masses.pack(
                keys, own_mass=np.full(len(keys), 1 - self._sampler.discount)
            )

        return map_rows(
            bigram_counts_df.select("lone_keys"), build_block, self.pair_masses.schema
        )

    def first_seating(self, bigram_counts_df: DataFrame) -> DataFrame:
        """Initialize table counts to ``ceil(count ** discount)``, following their power-law growth."""

        def initialize_shard(row: pa.RecordBatch) -> Columns:
            bigrams = BigramCounts.of_row(row)
            table_counts = np.ceil(bigrams.counts**self._sampler.discount)
            return _build_seating_row(
                row["shard"], bigrams, table_counts, np.zeros_like(bigrams.counts)
            )

        return map_rows(
            bigram_counts_df.select("shard", *BIGRAM_COLUMNS),
            initialize_shard,
            _SEATING_SCHEMA,
        )

    def seat_pairs(
        self,
        seating_df: DataFrame,
        words_df: DataFrame,
        parent: ParentTotals,
        sweep: int,
    ) -> DataFrame:
        """Resample the table counts of all repeated bigrams."""

        def resample_shard(row: pa.Table, responses: pa.Table) -> Columns:
            bigrams = BigramCounts.of_row(row)
            word_weights = self._weights.answers(responses)
            parent_probs = word_weights["share"].astype(float) / parent.total
            weights = (
                word_weights["readiness"][bigrams.firsts]
                * parent_probs[bigrams.seconds]
            )
            seeds = self._seeds(bigrams.keys, sweep)
            table_counts = sample_table_counts(
                bigrams.counts, weights, self._sampler.discount, seeds
            )
            table_sum = deserialize_array(row, "table_sum") + table_counts * (
                sweep >= self._sampler.burn_in
            )
            return _build_seating_row(row["asker"], bigrams, table_counts, table_sum)

        responses_df = words_df.where("asker IS NOT NULL").select(
            "asker", "shard", *self._weights.types
        )
        return map_cogroups(
            seating_df.drop(*self._tables.types),
            responses_df,
            "asker",
            resample_shard,
            _SEATING_SCHEMA,
        )

    def seat_parent(
        self,
        word_counts_df: DataFrame,
        seating_df: DataFrame,
        parent: ParentTotals,
        sweep: int,
    ) -> DataFrame:
        """Aggregate table counts by word, resample the parent and draw weights for the next sweep.

        Each word shard emits one row with its sample and totals, plus responses to the bigram shards.
        """
        config = self._sampler

        def build_requests(row: pa.RecordBatch) -> Columns:
            word_keys, table_counts = self._tables.unpack(row)
            return self._tables.request(
                row["asker"][0].as_py(), word_keys, **table_counts
            )

        def resample_shard(shard: pa.Table, requests: pa.Table) -> pa.Table:
            word_keys, counts = self.word_counts.unpack(shard)
            request_keys, request_values = self._tables.unpack(requests)
            word_indices = np.searchsorted(word_keys, request_keys)
            context_tables = counts["lone_first"] + np.bincount(
                word_indices, request_values["held"], len(word_keys)
            )
            target_tables = counts["lone_second"] + np.bincount(
                word_indices, request_values["served"], len(word_keys)
            )

            seeds = self._seeds(word_keys, sweep)
            customer_counts = target_tables.astype(np.int64)
            floors = np.full(len(word_keys), parent.floor)
            parent_tables = sample_table_counts(
                customer_counts, floors, config.parent_discount, splitmix64(seeds, 0)
            )
            mass = customer_counts - config.parent_discount * parent_tables
            sample = {
                "shard": shard["shard"],
                "totals": [
                    [
                        counts["count"].sum(),
                        len(word_keys),
                        customer_counts.sum(),
                        parent_tables.sum(),
                    ]
                ],
                **serialize_arrays(
                    tables=context_tables.astype(np.float32),
                    mass=mass.astype(np.float32),
                ),
            }

            requested, inverse = np.unique(word_indices, return_inverse=True)
            parent_weights = sample_gamma(
                mass[requested] + parent.floor, splitmix64(seeds[requested], 1)
            )
            gamma_shapes = config.strength / config.discount + context_tables[requested]
            new_table_weights = config.discount * sample_gamma(
                gamma_shapes, splitmix64(seeds[requested], 2)
            )
            responses = self._weights.reply(
                requests,
                {
                    "readiness": new_table_weights[inverse],
                    "share": parent_weights[inverse],
                },
            )
            return pa.concat_tables(
                map(pa.table, (sample, responses)), promote_options="default"
            )

        table_counts_df = seating_df.selectExpr(
            "asker", "words AS key", *self._tables.types
        )
        requests_df = map_rows(
            table_counts_df, build_requests, f"asker bigint, {self._tables.schema}"
        )
        schema = f"{self._weights.reply_schema}, tables binary, mass binary, totals array<bigint>"
        return map_cogroups(
            word_counts_df, requests_df, "shard", resample_shard, schema
        )

    def totals(self, words_df: DataFrame) -> tuple[int, int, ParentTotals]:
        """Return the corpus token count, the vocabulary size and this sample's parent totals."""
        sums = words_df.agg(*(F.sum(col("totals")[i]) for i in range(4))).first()
        num_tokens, vocab_size, num_customers, num_tables = (
            total or 0 for total in sums
        )
        strength = self._sampler.parent_strength
        discount = self._sampler.parent_discount
        floor = (strength + discount * num_tables) / (vocab_size + 1)
        return num_tokens, vocab_size, ParentTotals(floor, strength + num_customers)

    def averaged_pairs(self, seating_df: DataFrame) -> DataFrame:
        """Build the model blocks for repeated bigrams, averaging table counts over the samples."""

        def build_block(row: pa.RecordBatch) -> Columns:
            bigrams = BigramCounts.of_row(row)
            mean_tables = deserialize_array(row, "table_sum") / self._sampler.samples
            discounted_counts = bigrams.counts - self._sampler.discount * mean_tables
            return self.pair_masses.pack(bigrams.keys, own_mass=discounted_counts)

        return map_rows(
            seating_df.select(*BIGRAM_COLUMNS, "table_sum"),
            build_block,
            self.pair_masses.schema,
        )

    def _seeds(self, keys: np.ndarray, sweep: int) -> np.ndarray:
        return splitmix64(splitmix64(keys, self._sampler.seed), sweep)


def _count_and_init_seating(
    texts_df: DataFrame, chain: _SamplerChain, shard_bytes: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the singleton bigram blocks, the word count blocks and the initial seating."""
    num_slices = min(_COUNTING_SLICES, chain.shards)
    with ScratchSpace(texts_df.sparkSession) as count_scratch:
        slice_dfs = [
            count_scratch.store(
                f"counted{i}",
                count_bigrams(texts_df, chain.shards, shard_bytes, i, num_slices),
            )
            for i in range(num_slices)
        ]
        bigram_counts_df = union_all(slice_dfs)
        return (
            materialize(chain.lone_pairs(bigram_counts_df)),
            scratch.store(
                "counts",
                chain.word_counts.summed(chain.word_counts.scatter(bigram_counts_df)),
            ),
            scratch.store("seated", chain.first_seating(bigram_counts_df)),
        )


def _build_seating_row(
    requester_id: pa.Array,
    bigrams: BigramCounts,
    table_counts: np.ndarray,
    table_sum: np.ndarray,
) -> Columns:
    context_tables, target_tables = bigrams.sums_by_word(table_counts)
    return {"asker": requester_id} | serialize_arrays(
        **vars(bigrams), table_sum=table_sum, held=context_tables, served=target_tables
    )


def _tokenize_batch(chunk: pa.RecordBatch) -> Columns:
    doc_ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"])
    return {"doc_ids": doc_ids} | serialize_arrays(
        **vars(TokenizedTexts.of_texts(chunk["text"]))
    )


def _word_keys(row: pa.RecordBatch) -> np.ndarray:
    return deserialize_array(row, "words")


def _distinct_bigram_keys(row: pa.RecordBatch) -> np.ndarray:
    keys = np.sort(TokenizedTexts.of_row(row).pair_keys)
    return keys[run_starts(keys)]


def _score_batches(
    batches_df: DataFrame, model: BigramModel, num_replicas: int
) -> DataFrame:
    """Score each batch of texts by looking up its distinct words and bigrams in the model."""
    word_layout = model.word_layout
    pair_layout = model.pair_layout
    config = model.sampler
    parent_samples = model.parents
    add_one_total = model.train_tokens + model.vocabulary + 1

    def score_batch(row: pa.Table, responses: pa.Table) -> Columns:
        tokens = TokenizedTexts.of_row(row)
        word_stats = word_layout.answers(responses)
        codes, contexts = tokens.codes, tokens.contexts
        bigram_indices = np.unique(tokens.pair_keys, return_inverse=True)[1]
        mass = pair_layout.answers(responses)["own_mass"][bigram_indices].astype(float)
        for sample_index, parent in enumerate(parent_samples):
            table_counts, word_mass = (
                word_stats[f"{name}{sample_index}"].astype(float)
                for name in _SAMPLED_STATISTICS
            )
            backoff_weights = config.strength + config.discount * table_counts
            parent_probs = (word_mass + parent.floor) / parent.total
            mass += (backoff_weights / len(parent_samples))[contexts] * parent_probs[
                codes
            ]
        log_probs = np.log10(mass / (config.strength + word_stats["count"])[contexts])
        doc_log_probs = RaggedArray(
            log_probs, np.append(0, np.flatnonzero(codes == 0) + 1)
        )
        unigram_log_probs = np.log10((word_stats["count"] + 1) / add_one_total)
        return {
            "doc_id": row["doc_ids"][0].values,
            "n_tokens": doc_log_probs.lengths,
            "n_known": doc_log_probs.with_values(
                (word_stats["count"] > 0)[codes]
            ).sums(),
            "base_score": doc_log_probs.with_values(unigram_log_probs[codes]).sums(),
            "score": doc_log_probs.sums(),
        }

    word_requests_df = word_layout.requests(
        batches_df.select("asker", "words"), _word_keys
    )
    bigram_requests_df = pair_layout.requests(
        batches_df.drop("doc_ids"), _distinct_bigram_keys
    )
    response_dfs = [
        word_layout.look_up(model.words, word_requests_df, num_replicas),
        pair_layout.look_up(model.pairs, bigram_requests_df, num_replicas),
    ]
    return map_cogroups(
        batches_df, union_all(response_dfs), "asker", score_batch, _SCORE_SCHEMA
    )
