"""Exact per-document token counts, computed without a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlift.llm.bpe import BytePairEncoder, resolve_tokenizer_path
from ledgerlift.llm.tasks import Columns, select_id_and_text, map_texts

# BPE merges run once per distinct word in a chunk, so larger chunks reduce repeated work.
TOKENIZER_CHUNK_BYTES = 6 * 2**20


def count_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each (doc_id, text) input row.

    Null text is treated as empty and has zero tokens. Texts are never truncated. Duplicate rows and
    null ids are preserved, and other columns are ignored.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        BytePairEncoder(resolve_tokenizer_path(tokenizer_file))
    )

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]),
            "n_tokens": encoder.value.count(chunk["text"]),
        }

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_texts(
        select_id_and_text(documents), count_chunk_tokens, schema, TOKENIZER_CHUNK_BYTES
    )
