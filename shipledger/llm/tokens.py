"""Encode batches of texts as token ids from a ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shipledger.llm.arrays import to_binary_array, to_ragged_bytes, sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_PRETOKENS = 300_000
_MAX_CACHED_BYTES = 32
# The tokenizer's output takes about a kilobyte per pre-token.
_PRETOKENS_PER_BATCH = 2048


class TokenEncoder:
    """Caching encoder that produces the same ids as tokenizing whole texts, without adding special tokens.

    A plain byte-level BPE never merges a visible character with the whitespace after it, so texts are split into
    pre-tokens at those boundaries, and each distinct pre-token is encoded once and cached. Any other tokenizer
    receives the texts unsplit.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a ragged array of values and offsets."""
        data, text_offsets = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_visible = (data > 0x20) & (data < 0x7F)
            is_visible[1:] |= (data[:-1] >= 0xC3) & (
                data[:-1] <= 0xDF
            )  # U+00C0 to U+07FF contains no whitespace.
            is_boundary[1:-1] = is_visible[:-1] & (
                (data[1:] == 0x20) | (data[1:] == 0x0A)
            )
        is_boundary[text_offsets] = True
        pretoken_offsets = np.flatnonzero(is_boundary)

        pretokens = to_binary_array(data, pretoken_offsets).dictionary_encode()
        encoded = pa.array(
            self._ids_of(pretokens.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, id_offsets = to_ragged_bytes(encoded.take(pretokens.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(pretoken_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, pretokens: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_PRETOKENS:
            # Frequent pre-tokens are cached early, so evict the newest entries first.
            while len(self._known) > 0.8 * _MAX_CACHED_PRETOKENS:
                self._known.popitem()
        results = list(map(self._known.get, pretokens))
        cache_misses = (index for index, ids in enumerate(results) if ids is None)
        while indices := list(islice(cache_misses, _PRETOKENS_PER_BATCH)):
            encoded = self._encoded([pretokens[index] for index in indices])
            self._known.update(
                (pretoken, ids)
                for pretoken, ids in encoded.items()
                if len(pretoken) <= _MAX_CACHED_BYTES
            )
            for index in indices:
                results[index] = encoded[pretokens[index]]
        return results

    def _encoded(self, pretokens: list[bytes]) -> dict[bytes, bytes]:
        """Map each pre-token to its packed token ids.

        Pre-tokens whose boundaries survive concatenation are tokenized as one text, which takes less than half the time.
        """
        if self._token_bytes is None:
            return {
                pretoken: self._tokenized([pretoken]).tobytes()
                for pretoken in pretokens
            }
        joinable, standalone = [], []
        for pretoken in pretokens:
            (
                joinable
                if pretoken[0] == 0x20 and 0x20 < pretoken[-1] < 0x7F
                else standalone
            ).append(pretoken)
        ids, pretokens = (
            self._tokenized([b"".join(joinable), *standalone]),
            joinable + standalone,
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(list(map(len, pretokens))),
        )
        packed_ids = ids.tobytes()
        byte_ranges = pairwise((id_offsets * TOKEN_ID_DTYPE.itemsize).tolist())
        return {
            pretoken: packed_ids[start:end]
            for pretoken, (start, end) in zip(pretokens, byte_ranges)
        }

    def _tokenized(self, texts: list[bytes]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return this Python worker's shared encoder, so that its cache is reused across tasks."""
    return TokenEncoder(definition)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )
