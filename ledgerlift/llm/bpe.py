"""Vectorized byte-pair encoding.

All distinct pre-tokens of a batch are stored in one ragged array. Each pass merges the lowest-ranked
pair of every pre-token simultaneously and removes the pre-tokens that have no mergeable pair left.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from ledgerlift.llm.ragged import RaggedArray
from ledgerlift.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_NO_MERGE = np.iinfo(np.int32).max

# Latin, Cyrillic, punctuation and Han characters that are unchanged by NFC and have the same
# category and lowercase mapping in every Unicode version.
_STABLE_WORD_PATTERN = (
    r"^[\x21-\x7E\x{A1}-\x{17F}\x{400}-\x{45F}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}]+$"
)
_LOWER_CASING_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# This byte never occurs in UTF-8, so it distinguishes special tokens from identical plain text.
_SPECIAL_TOKEN_MARKER = b"\xff"


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """Return the given path, falling back to the default tokenizer file in ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class BytePairEncoder:
    """Gives the ids that the ``tokenizers`` library gives for a byte-level BPE file.

    Nothing is added at either end, and the string of a special token counts as that token.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        _require_plain_byte_level_bpe(config)
        model = config["model"]
        special_tokens = config["added_tokens"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]

        self._splitter = _PreTokenizer(Tokenizer.from_str(config_json), config)
        self._special_ids = np.array(
            [token["id"] for token in special_tokens], np.int32
        )
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in _byte_symbols()], np.int32
        )
        self._end_ids = np.array(
            [vocab[symbol + word_suffix] for symbol in _byte_symbols()], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], "int64"
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        units, unit_token_ids = self._encode_units(texts)
        return units.with_values(unit_token_ids.lengths[units.values]).sums()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        units, unit_token_ids = self._encode_units(texts)
        return unit_token_ids.take(units.values).joined(units.bounds)

    def _encode_units(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return each text as indices into the distinct units, and the token ids of each unit."""
        units, pre_token_indices, pre_tokens = self._splitter.split(texts)
        merged = self._merge(
            RaggedArray.from_binary(pre_tokens[len(self._special_ids) :])
        )
        token_ids = RaggedArray.from_lengths(
            np.concatenate([self._special_ids, merged.values]),
            np.concatenate([np.ones_like(self._special_ids), merged.lengths]),
        )
        return units, token_ids.take(pre_token_indices.values).joined(
            pre_token_indices.bounds
        )

    def _merge(self, pre_tokens: RaggedArray) -> RaggedArray:
        ends = pre_tokens.bounds[1:] - 1
        ids = self._byte_ids[pre_tokens.values]
        ids[ends] = self._end_ids[pre_tokens.values[ends]]
        is_last = np.zeros(len(ids), bool)
        is_last[ends] = True
        positions = np.arange(len(ids), dtype=np.int32)
        ranks = self._pair_ranks(ids, is_last, positions)
        output_ids = np.full(len(ids), -1, np.int32)

        while len(ids):
            bounds = np.concatenate([[0], np.flatnonzero(is_last) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            output_ids[positions[finished]] = ids[finished]

            left = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[left], is_last[left] = self._merged_ids[ranks[left]], is_last[left + 1]
            ranks[left] = ranks[left - 1] = -1
            is_active[left + 1] = False
            active = np.flatnonzero(is_active)
            ids = ids[active]
            is_last = is_last[active]
            positions = positions[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._pair_ranks(ids, is_last, stale)
        return pre_tokens.with_values(output_ids).where(output_ids >= 0)

    def _pair_ranks(
        self, ids: np.ndarray, is_last: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        pairs = ids[left].astype(np.int64) << 32 | ids.take(left + 1, mode="clip")
        ranks = self._pairs.get_indexer(pairs).astype(np.int32)
        ranks[(ranks < 0) | is_last[left]] = _NO_MERGE
        return ranks


class _PreTokenizer:
    """Normalizes texts and splits them into pre-tokens, the spans within which merges apply.

    A tokenizer that drops whitespace encodes a word the same way in any context, so its unit of
    work is the distinct word. For other tokenizers the unit is the whole text.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = [token["content"] for token in config["added_tokens"]]
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._to_bytes = {
            ord(symbol): byte for byte, symbol in enumerate(_byte_symbols())
        }
        pattern = _get_lowercase_word_pattern(config)
        self._piece_or_break = regex.compile(f"\n|{pattern}") if pattern else None

    def split(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray, pa.Array]:
        """Return unit indices per text, pre-token indices per unit, and the distinct pre-tokens.

        Special tokens come first among the distinct pre-tokens.
        """
        if self._piece_or_break:
            words = split_words(texts)
            codes, units, is_stable = (
                words.codes,
                words.vocabulary,
                self._is_stable(words.vocabulary),
            )
        else:
            codes = RaggedArray(np.arange(len(texts)), np.arange(len(texts) + 1))
            units, is_stable = texts, np.zeros(len(texts), bool)

        bulk_pre_tokens, bulk_counts = self._split_stable(
            units.filter(is_stable).to_numpy(False)
        )
        fallback_splits = [
            self._split_any(unit) for unit in units.filter(~is_stable).to_pylist()
        ]
        special_tokens = [
            _SPECIAL_TOKEN_MARKER + token.encode() for token in self._specials
        ]
        pre_tokens = pa.concat_arrays(
            [
                pa.array(special_tokens, pa.large_binary()),
                bulk_pre_tokens,
                pa.array(
                    [pre_token for unit in fallback_splits for pre_token in unit],
                    pa.large_binary(),
                ),
            ]
        ).dictionary_encode()
        counts = np.concatenate(
            [bulk_counts, np.fromiter(map(len, fallback_splits), np.int64)]
        )
        pre_token_indices = RaggedArray.from_lengths(
            pre_tokens.indices.to_numpy()[len(special_tokens) :], counts
        )
        unit_indices = (
            np.where(
                is_stable, is_stable.cumsum(), is_stable.sum() + (~is_stable).cumsum()
            )
            - 1
        )
        return (
            codes.with_values(unit_indices[codes.values]),
            pre_token_indices,
            pre_tokens.dictionary,
        )

    def _is_stable(self, words: pa.Array) -> np.ndarray:
        is_stable = pc.match_substring_regex(words, _STABLE_WORD_PATTERN)
        for token in self._specials:
            is_stable = pc.and_not(is_stable, pc.match_substring(words, token))
        return is_stable.to_numpy(zero_copy_only=False)

    def _split_stable(self, words: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split all words in one regex pass, returning the pre-tokens and their count per word."""
        matches = (
            self._piece_or_break.findall("\n".join(words).lower() + "\n")
            if len(words)
            else []
        )
        pre_tokens = pa.array(matches, pa.large_string())
        is_separator = pc.equal(pre_tokens, "\n").to_numpy(zero_copy_only=False)
        counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pre_tokens.filter(~is_separator).cast(pa.large_binary()), counts

    def _split_any(self, text: str) -> list[bytes]:
        pre_tokens = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                pre_tokens.append(_SPECIAL_TOKEN_MARKER + segment.encode())
            elif segment:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    pre_tokens.append(
                        pre_token.translate(self._to_bytes).encode("latin-1")
                    )
        return pre_tokens


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every second pair in an overlapping run such as ``aaaaa``, starting with the leftmost."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _byte_symbols() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    unprintable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _pre_tokenizer_steps(config: dict) -> list[dict]:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _get_lowercase_word_pattern(config: dict) -> str | None:
    """Return the pre-token regex if the tokenizer lowercases text and keeps only its matches."""
    first, *rest = _pre_tokenizer_steps(config)
    is_eligible = (
        config["model"].get("end_of_word_suffix")
        and (config["normalizer"] or {}).get("normalizers") == _LOWER_CASING_NORMALIZER
        and (first.get("behavior"), first.get("invert")) == ("Removed", True)
        and [(step.get("use_regex"), step.get("add_prefix_space")) for step in rest]
        == [(False, False)]
    )
    return first["pattern"].get("Regex") if is_eligible else None


def _require_plain_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options.append(token["normalized"] and config["normalizer"])
    is_byte_level = _pre_tokenizer_steps(config)[-1].get("type") == "ByteLevel"
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
