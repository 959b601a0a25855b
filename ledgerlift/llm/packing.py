"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and one remainder
(Ding et al., "Fewer truncations improve language modeling", 2024). The pieces are hash-partitioned
into fixed-size pools, so each pool reflects the corpus's length distribution and is packed
independently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from ledgerlift.llm.bpe import BytePairEncoder, resolve_tokenizer_path
from ledgerlift.llm.ragged import RaggedArray
from ledgerlift.llm.tasks import (
    Columns,
    select_id_and_text,
    map_groups,
    map_texts,
    estimate_row_bytes,
)
from ledgerlift.llm.token_counts import TOKENIZER_CHUNK_BYTES
from ledgerlift.session import materialize

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
POOL_BYTES = 8 * 2**20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    window: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize (doc_id, text) rows, split them into pieces and assign each piece to a sequence.

    Returns one (doc_id, start, length, ids, doc_tokens, sequence_id, offset) row per piece. A piece
    holds ``length`` little-endian uint32 token ids from position ``start`` of its document and is
    placed at ``offset`` in its sequence. ``eos_id`` is appended to every document, so a null or
    empty text yields one piece containing only that token. Pieces of equal length are placed in
    document id order. Duplicate rows and rows with a null id are packed normally, other columns are
    ignored, and empty input gives empty output.

    Sequence assignment is independent of input partitioning, unless the rows that share an id total
    more than ``pool_bytes``.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    encoder = documents.sparkSession.sparkContext.broadcast(
        BytePairEncoder(resolve_tokenizer_path(tokenizer_file))
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        return _split_into_pieces(
            batch["doc_id"], encoder.value.encode(batch["text"]), window, eos_id
        )

    texts = select_id_and_text(documents)
    pieces = _assign_pools(
        map_texts(texts, tokenize_and_split, _PIECE_SCHEMA, TOKENIZER_CHUNK_BYTES),
        texts,
        pool_bytes,
    )
    schema = f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    return map_groups(pieces, ["pool"], lambda pool: _pack_pool(pool, window), schema)


def assemble_sequences(
    pieces: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one (sequence_id, ids, n_tokens, doc_ids, offsets) row per sequence.

    ``ids`` is padded to the window length. ``offsets`` marks where each document starts, for masking.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        rpad(token_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    A leaf stores its own index if some sequence has exactly that remaining capacity, and 0
    otherwise. An internal node stores the maximum of its children.
    """

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence_id: int, capacity: int) -> None:
        self._sequences[capacity].append(sequence_id)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as (sequence id, remaining capacity), or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._set_leaf(capacity, 0)
        return sequence_id, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def pack_best_fit(lengths: Sequence[int], window: int) -> list[tuple[int, int]]:
    """Pack the lengths by best fit in input order and return (sequence id, offset) for each."""
    open_sequences = OpenSequences(window)
    n_sequences = 0
    placements = []
    for length in lengths:
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            n_sequences,
            window,
        )
        n_sequences += sequence_id == n_sequences
        placements.append((sequence_id, window - capacity))
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
    return placements


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: RaggedArray, window: int, eos_id: int
) -> Columns:
    doc_lengths = token_ids.lengths + 1
    piece_indices = RaggedArray.ranges(
        np.zeros_like(doc_lengths), (doc_lengths + window - 1) // window
    )
    doc_indices = piece_indices.owners
    starts = piece_indices.values * window
    piece_lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    ids_with_eos = np.insert(token_ids.values, token_ids.bounds[1:], eos_id).astype(
        "<u4"
    )
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": piece_lengths,
        "ids": RaggedArray.from_lengths(ids_with_eos, piece_lengths).to_binary(),
        "doc_tokens": doc_lengths[doc_indices],
    }


def _assign_pools(pieces: DataFrame, texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Hash-partition pieces into pools that each hold at most roughly ``pool_bytes`` of text.

    Duplicate rows have the same hash. If they could overflow a pool, pieces are partitioned by a
    surrogate id instead. These ids are materialized first so that task retries are deterministic.
    """
    doc_sizes = texts.groupBy("doc_id").agg(
        F.sum(estimate_row_bytes()).alias("bytes"), count("*").alias("copies")
    )
    total_bytes, max_duplicate_bytes = doc_sizes.selectExpr(
        "sum(bytes)", "max(bytes) FILTER (WHERE copies > 1)"
    ).first()
    key_cols = ["doc_id", "start", "ids"]
    if (max_duplicate_bytes or 0) > pool_bytes:
        pieces = materialize(pieces.withColumn("number", monotonically_increasing_id()))
        key_cols = ["number"]
    return pieces.withColumn(
        "pool", pmod(xxhash64(*key_cols), lit((total_bytes or 0) // pool_bytes + 1))
    )


def _pack_pool(pool: pa.Table, window: int) -> Columns:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = pool.sort_by([("length", "descending"), *tie_breakers])
    sequence_ids, offsets = np.array(
        pack_best_fit(pieces["length"].to_pylist(), window)
    ).T
    return {
        **dict(zip(pieces.column_names, pieces.columns, strict=True)),
        "sequence_id": pieces["pool"].to_numpy() << 32 | sequence_ids,
        "offset": offsets,
    }
