"""Encode text as token ids using a public tokenizer from the ``tokenizers`` library."""

import json
import sys
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from depotbooks.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from depotbooks.llm.words import byte_class

_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_CALL = 200


class TextEncoder:
    """Caching encoder that matches the library's output (without special tokens added) and is several times faster.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words, each distinct word is
    encoded once, and its ids are cached per task. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_path: str):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._cuts = _build_safe_split_table(json.loads(self._definition))
        vocabulary = tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character; added tokens are stored verbatim.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        if self._cuts is None:
            return self._encode_each(texts.fill_null(""))
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data[:-1], data[1:])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._remember_ids(self._words[n_cached:])

        word_indices = dict_encoded.indices.to_numpy()[n_cached:]
        starts = self._id_offsets.take(word_indices)
        counts = self._id_offsets[1:].take(word_indices) - starts
        return (
            self._ids.take(concat_ranges(starts, counts)),
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._id_offsets = np.zeros(1, np.int64)

    def _may_cut(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return self._cuts.take(before.astype(np.uint16) << 8 | after)

    def _remember_ids(self, words: pa.Array) -> None:
        """Encode and cache new words, batching those that cannot merge and splitting their ids by byte length."""
        data, offsets = flatten_bytes(words)
        is_batch_boundary = np.ones(len(offsets), bool)
        is_batch_boundary[1:-1] = ~self._may_cut(
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        )
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(
            binary_array(data, offsets[is_batch_boundary]).cast(pa.string())
        )
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._id_offsets = np.concatenate([self._id_offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # The fast batch API skips character offsets, and a batch size of one limits it to the task's single core.
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, encoded), int)
        )


def _build_safe_split_table(config: dict) -> np.ndarray | None:
    """Build a lookup table of byte pairs that can be split without changing token ids, or None if unsupported."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    splits_by_word = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    is_plain_bpe = model["type"] == "BPE" and not (
        model["continuing_subword_prefix"] or model["end_of_word_suffix"]
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not splits_by_word
        or not is_plain_bpe
        or is_context_sensitive
        or config["normalizer"]
        or model["dropout"]
    ):
        return None
    if sum(len(token) == 1 for token in model["vocab"]) < 256:
        return None

    ends_non_whitespace = byte_class(rb"[\x21-\x7E\x80-\xBF]")
    ends_non_whitespace[
        [
            chr(codepoint).encode()[-1]
            for codepoint in range(sys.maxunicode)
            if chr(codepoint).isspace()
        ]
    ] = False
    safe_splits = np.outer(ends_non_whitespace, byte_class(rb"[ \t\r\n]"))
    safe_splits |= np.outer(byte_class(rb"[A-Za-z]"), byte_class(rb"[!-/:-@\[-`{-~]"))
    for token in added_tokens:
        for before, after in pairwise(token["content"].encode()):
            safe_splits[before, after] = False
    return safe_splits
