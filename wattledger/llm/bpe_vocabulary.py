"""Pre-tokenization, merging and decoding for a ``tokenizers`` BPE vocabulary with end-of-word suffixes."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from wattledger.llm.arrays import lengths_to_offsets
from wattledger.llm.texts import byte_lengths, unpack_binary

# The tokenizer settings that this module implements; any other configuration is rejected.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin characters are already normalised, and their classes are stable across Unicode versions.
_LATIN = r"^[\x{21}-\x{7e}\x{a1}-\x{24f}]*$"
_WORD_OR_BREAK = regex.compile(_WORD_PATTERN + "|\n")
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        _validate_tokenizer_config(config)
        vocab = model["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            "(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        alphabet = _build_byte_alphabet()
        self._bytes_of = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        self._inner_ids = np.array([vocab[character] for character in alphabet])
        self._final_ids = np.array(
            [vocab[character + model["end_of_word_suffix"]] for character in alphabet]
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left_ids, right_ids, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        if (np.maximum(left_ids, right_ids) >= self._merged).any() or (
            np.diff(self._merged) <= 0
        ).any():
            raise ValueError("Each merge must make a new token of earlier ones.")
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._splitter = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks with no ASCII whitespace into normalised UTF-8 words. Each special token is a separate word."""
        is_latin = pc.match_substring_regex(chunks, _LATIN)
        for token in self._special:
            is_latin = pc.and_not(is_latin, pc.match_substring(chunks, token))
        lines = "\n".join([*chunks.filter(is_latin).to_pylist(), ""])
        matches = pa.array(_WORD_OR_BREAK.findall(lines.lower()), pa.string())
        is_word = pc.not_equal(matches, "\n")
        newline_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        offsets = np.append(0, newline_indices - np.arange(len(newline_indices)))
        latin_words = pa.ListArray.from_arrays(
            offsets, matches.filter(is_word).cast(pa.binary())
        )
        fallback_words = [
            self._split_any(chunk)
            for chunk in chunks.filter(pc.invert(is_latin)).to_pylist()
        ]
        return interleave_by_mask(
            is_latin, latin_words, pa.array(fallback_words, latin_words.type)
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by applying its lowest-ranked merge until none remain."""
        special_indices = pc.index_in(
            words, pa.array(self._special, pa.string()).cast(pa.binary())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        merged_ids = self._merge_bytes(words.filter(special_indices.is_null()))
        return interleave_by_mask(
            special_indices.is_null(),
            merged_ids,
            special_ids.take(special_indices.drop_null()),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to space-separated tokens, keeping end-of-word suffixes. Skip null and unknown ids."""
        flat_ids = ids.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_in_range, flat_ids, None))
        offsets = lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), " "
        )

    def _split_any(self, chunk: str) -> list[bytes]:
        """Split a chunk with the tokenizer's own normaliser and pre-tokenizer, so that their Unicode tables apply."""
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                words.append(part.encode())
            else:
                pre_tokens = self._splitter.pre_tokenizer.pre_tokenize_str(
                    self._splitter.normalizer.normalize_str(part)
                )
                words += [
                    word.translate(self._bytes_of).encode("latin-1")
                    for word, _ in pre_tokens
                ]
        return words

    def _merge_bytes(self, words: pa.Array) -> pa.ListArray:
        """Apply vectorised BPE merges, one rank per word per iteration. Tokens stay at their first byte's index."""
        lengths = byte_lengths(words)
        data = unpack_binary(words, np.uint8)
        offsets = lengths_to_offsets(lengths)
        tokens = self._inner_ids[data]
        tokens[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        slots = np.arange(len(tokens))
        ranks = np.empty(len(tokens), np.int32)
        stale_idx = slots
        while len(lengths):
            bounds = lengths_to_offsets(lengths)
            ranks[stale_idx] = self._ranks(
                tokens[slots[stale_idx]], tokens[slots.take(stale_idx + 1, mode="clip")]
            )
            ranks[bounds[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            is_active = np.repeat(min_ranks != _NO_MERGE, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == np.repeat(min_ranks, lengths)))
            )
            tokens[slots[merge_idx]], tokens[slots[merge_idx + 1]] = (
                self._merged[ranks[merge_idx]],
                -1,
            )
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            lengths = np.add.reduceat(is_active, bounds[:-1], dtype=np.int32)[
                min_ranks != _NO_MERGE
            ]
            slots, ranks = slots[is_active], ranks[is_active]
            stale_idx = np.flatnonzero(ranks < 0)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(tokens >= 0)[offsets],
            tokens[tokens >= 0].astype(np.int32),
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids << 32 | right_ids)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def interleave_by_mask(
    mask: pa.Array, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by a boolean mask, restoring the original order."""
    np_mask = mask.to_numpy(zero_copy_only=False)
    indices = (
        np.where(np_mask, np.cumsum(np_mask), len(true_values) + np.cumsum(~np_mask))
        - 1
    )
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on in each run of consecutive positions, since adjacent pairs share a token."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
    ]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    matching_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or config["decoder"]
        or not model.get("end_of_word_suffix")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in matching_options
        )
        or any(len(token["content"].split()) != 1 for token in config["added_tokens"])
    ):
        raise ValueError(
            "Only lower-casing byte-pair tokenizers with word ends are supported."
        )
