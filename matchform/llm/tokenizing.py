"""Encode texts with a pretrained tokenizer, tokenizing each distinct chunk of text only once."""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchform.llm import words

# Limits for each Python worker's token ID cache. Frequent chunks tend to appear early, so entries are never evicted.
_MAX_CACHED_CHUNKS = 340_000
_MAX_CACHED_CHUNK_BYTES = 32

_CHUNKS_PER_CALL = 256

# UTF-8 lead bytes of non-ASCII whitespace: U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def make_worker_loader[Tool](
    spark: SparkSession, path: str, factory: Callable[[str], Tool]
) -> Callable[[], Tool]:
    """Return a loader that calls `factory` on a tokenizer file's contents and caches the result per Python worker.

    The file is read on the driver and broadcast; its size depends only on the vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_create() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = factory(state["definition"])
        return state["tool"]

    return get_or_create


class ChunkEncoder(ABC):
    """Base class for encoders that split texts at guaranteed token boundaries and encode the distinct chunks."""

    def __init__(self) -> None:
        self._remembered: dict[bytes, bytes] = {}

    @abstractmethod
    def cut(self, texts: pa.Array) -> words.Words:
        """Split each text into chunks."""

    @abstractmethod
    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Return the token IDs of each chunk as packed int32 bytes."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a ragged array, returned as flat token IDs and per-text offsets."""
        vocabulary, chunk_indices, text_offsets = self.cut(texts)
        chunks = vocabulary.to_numpy(zero_copy_only=False)
        encodings = np.fromiter(map(self._remembered.get, chunks), object, len(chunks))
        is_miss = np.equal(encodings, None)
        misses = chunks[is_miss].tolist()
        encodings[is_miss] = encoded = np.fromiter(
            self.encode_chunks(misses) if misses else (), object, len(misses)
        )
        cacheable = (
            entry
            for entry in zip(misses, encoded)
            if len(entry[0]) <= _MAX_CACHED_CHUNK_BYTES
        )
        self._remembered.update(
            islice(cacheable, _MAX_CACHED_CHUNKS - len(self._remembered))
        )
        data, byte_offsets = words.get_text_bytes(
            pa.array(encodings, pa.large_binary()).take(chunk_indices)
        )
        return data.view(np.int32), byte_offsets[text_offsets] // 4


class ByteLevelEncoder(ChunkEncoder):
    """Byte-level encoder backed by the `tokenizers` library. Does not add special tokens.

    The byte-level pre-tokenizer starts a new word at every space followed by non-whitespace, so texts are split
    into chunks there. Special tokens in the input are mapped to their IDs unless `specials_as_text` is set.
    """

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        super().__init__()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        supported = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
        )
        if (
            config["normalizer"]
            or not supported
            or not all(map(is_plain_special_token, added_tokens))
        ):
            raise ValueError(
                "The tokenizer must be byte-level, without a normaliser or a prefix space"
            )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        token_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        token_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self.n_ids = max(token_lengths) + 1
        self._token_bytes = np.array(
            [token_lengths.get(token_id, 0) for token_id in range(self.n_ids)]
        )
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            _SPACE_LEAD_BYTES + [token["content"].encode()[0] for token in added_tokens]
        ] = False

    def cut(self, texts: pa.Array) -> words.Words:
        data, text_offsets = words.get_text_bytes(texts)
        is_boundary = self._word_starts(data, text_offsets)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = words.to_binary_array(data, chunk_offsets).dictionary_encode()
        return words.Words(
            chunks.dictionary,
            chunks.indices.to_numpy(),
            np.searchsorted(chunk_offsets, text_offsets),
        )

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        # Tokenizer call overhead exceeds the cost of encoding a word, so concatenate chunks at word boundaries.
        data, chunk_offsets = words.get_text_bytes(pa.array(chunks, pa.large_binary()))
        is_batch_boundary = ~self._word_starts(data, chunk_offsets)[chunk_offsets]
        is_batch_boundary[::_CHUNKS_PER_CALL] = True
        batches = (
            words.to_binary_array(data, chunk_offsets[is_batch_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([batch], add_special_tokens=False)[0].ids
            for batch in batches
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = np.searchsorted(
            words.lengths_to_bounds(self._token_bytes[token_ids]), chunk_offsets
        )
        return (
            words.to_binary_array(token_ids, token_offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == 0x20) & self._opens_word[data[1:]]
        is_word_start[offsets - 1] = False
        return is_word_start


def is_plain_special_token(token: dict) -> bool:
    """Return whether an added token contains no whitespace and is matched by its exact content alone."""
    is_one_word = token["content"].split() == [token["content"]]
    return is_one_word and not (
        token["lstrip"] or token["rstrip"] or token["single_word"]
    )
