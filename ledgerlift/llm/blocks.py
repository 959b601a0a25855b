"""Sharded sums and lookups for tables whose key cardinality approaches the corpus word count.

One Spark row per key would cost several times the size of the key. Instead, each task sorts its
distinct keys and emits one row (a block) per shard, with the keys and values serialized as arrays in
binary columns. Keys are hashes and are deduplicated per task, so hot keys do not skew the shards.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from ledgerlift.llm.ragged import RaggedArray, run_starts
from ledgerlift.llm.tasks import Columns, map_cogroups, map_groups, map_rows

Arrays = dict[str, np.ndarray]

REQUEST_SCHEMA = "asker bigint, shard bigint, key binary"


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to 63-bit keys, which sort identically in Spark and numpy."""
    return (hashes >> np.uint64(1)).view(np.int64)


def deserialize_array(
    table: pa.Table | pa.RecordBatch, column: str, dtype: type = np.int64
) -> np.ndarray:
    """Deserialize and concatenate the arrays in a binary column."""
    return RaggedArray.from_binary(table[column], dtype).values


def serialize_arrays(**arrays: np.ndarray) -> dict[str, object]:
    """Serialize the arrays into a single row with one binary column per array."""
    return {name: [values.tobytes()] for name, values in arrays.items()}


def sum_by_key(keys: np.ndarray, values: Arrays) -> tuple[np.ndarray, Arrays]:
    """Return the sorted distinct keys and the sums of their values.

    Blocks are already sorted, and the stable sort merges sorted runs instead of re-sorting them.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    if len(starts) == len(keys):
        return keys, {name: column[order] for name, column in values.items()}
    return keys[starts], {
        name: np.add.reduceat(column[order], starts) for name, column in values.items()
    }


@dataclass(frozen=True)
class BlockLayout:
    """The number of shards that keys are range-partitioned into, and each value column's dtype."""

    shards: int
    types: Mapping[str, type]

    @property
    def schema(self) -> str:
        return f"shard bigint, key binary, {self._value_fields}"

    @property
    def reply_schema(self) -> str:
        return f"asker bigint, shard bigint, {self._value_fields}"

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 31) * self.shards >> 32

    def pack(self, keys: np.ndarray, **values: np.ndarray) -> dict[str, object]:
        """Serialize sorted keys and their values into one block per shard."""
        shard_ids = self.shard_of(keys)
        starts = run_starts(shard_ids)
        blocks = RaggedArray(keys, np.append(starts, len(keys)))
        return {
            "shard": shard_ids[starts],
            "key": blocks.to_binary(),
            **self._binary(blocks, values),
        }

    def unpack(self, blocks: pa.Table) -> tuple[np.ndarray, Arrays]:
        """Deserialize blocks into concatenated keys and values."""
        return deserialize_array(blocks, "key"), self._arrays(blocks)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Split each row's sorted keys and their values into one block per shard."""

        def split_by_shard(row: pa.RecordBatch) -> Columns:
            keys, values = self.unpack(row)
            return self.pack(keys, **values)

        return map_rows(df.select("key", *self.types), split_by_shard, self.schema)

    def summed(self, blocks: DataFrame) -> DataFrame:
        """Sum values by key, returning one block per shard."""

        def sum_shard(shard: pa.Table) -> Columns:
            keys, values = sum_by_key(*self.unpack(shard))
            return self.pack(keys, **values)

        return map_groups(blocks, ["shard"], sum_shard, self.schema)

    def requests(
        self, requesters: DataFrame, get_keys: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Build the lookup requests for each row, identified by the requester id in ``asker``."""
        return map_rows(
            requesters,
            lambda row: self.request(row["asker"][0].as_py(), get_keys(row)),
            REQUEST_SCHEMA,
        )

    def request(self, asker: int, keys: np.ndarray, **values: np.ndarray) -> Columns:
        """Build the ``REQUEST_SCHEMA`` rows that look up sorted keys for requester ``asker``."""
        blocks = self.pack(keys, **values)
        return {"asker": np.full(len(blocks["shard"]), asker), **blocks}

    def look_up(
        self, blocks: DataFrame, requests: DataFrame, num_replicas: int = 1
    ) -> DataFrame:
        """Look up the summed values for each requested key, returning zeros for missing keys.

        When the requests are larger than the table, ``num_replicas`` salts them across that many
        replicas of each shard.
        """

        def look_up_shard(shard: pa.Table, shard_requests: pa.Table) -> Columns:
            keys, values = sum_by_key(*self.unpack(shard))
            requested_keys = deserialize_array(shard_requests, "key")
            indices = np.searchsorted(keys, requested_keys)
            indices[np.append(keys, -1)[indices] != requested_keys] = len(keys)
            return self.reply(
                shard_requests,
                {
                    name: np.append(column, 0)[indices]
                    for name, column in values.items()
                },
            )

        first_replica = col("shard") * num_replicas
        return map_cogroups(
            blocks.withColumn(
                "desk",
                explode(sequence(first_replica, first_replica + num_replicas - 1)),
            ),
            requests.withColumn(
                "desk", first_replica + pmod(xxhash64("asker"), lit(num_replicas))
            ),
            "desk",
            look_up_shard,
            self.reply_schema,
        )

    def reply(self, requests: pa.Table, values: Arrays) -> dict[str, object]:
        """Build reply rows from one value per requested key, given in request order."""
        requested_keys = RaggedArray.from_binary(requests["key"], np.int64)
        return {
            "asker": requests["asker"],
            "shard": requests["shard"],
            **self._binary(requested_keys, values),
        }

    def answers(self, replies: pa.Table) -> Arrays:
        """Return the values from one requester's replies, in key order."""
        value_blocks = replies.select(["shard", *self.types]).drop_null()
        return self._arrays(value_blocks.sort_by("shard"))

    @property
    def _value_fields(self) -> str:
        return ", ".join(f"{name} binary" for name in self.types)

    def _arrays(self, blocks: pa.Table) -> Arrays:
        return {
            name: deserialize_array(blocks, name, dtype)
            for name, dtype in self.types.items()
        }

    def _binary(self, blocks: RaggedArray, values: Arrays) -> dict[str, pa.Array]:
        return {
            name: blocks.with_values(column.astype(self.types[name])).to_binary()
            for name, column in values.items()
        }
