"""Byte-pair encoding (BPE) by depth-first traversal of a trie of distinct words, and the matching decoder.

Removing the last token from a word's encoding gives the encoding of the remaining prefix. Each prefix therefore
only needs its last token, which is derived from the states of shorter prefixes. The traversal computes it once per
node for all words sharing that prefix. Each task builds tries from the words it has not seen, without a shuffle.
"""

import json
import re
import struct
import sys
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from matchform.llm import words
from matchform.llm.tokenizing import (
    ChunkEncoder,
    is_plain_special_token,
    make_worker_loader,
)

_NEVER = sys.maxsize
_WORD_END = 256
_CHUNKS_PER_CALL = 256
_TEXTS_PER_DECODE = 256

# Limit peak memory: a trie uses about 1 KB per word, and Python workers never release that memory.
_BLOCK_BYTES = 2 * 2**20
_WORDS_PER_TRIE = 4096

# Non-whitespace Latin, Greek and Cyrillic characters, which all regex engines classify consistently.
_COMMON_SCRIPTS = re.compile("[\x21-\x7e\xa1-\u052f]+")


class BytePairCodec:
    """Column functions for encoding and decoding that match the `tokenizers` library for the file at `path`.

    The file must define a byte-level BPE with an end-of-word suffix and a pre-tokenizer that drops whitespace. Texts
    are not truncated and no special tokens are added; special tokens already in a text are mapped to their ids.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        _require_supported(json.loads(Path(path).read_text(encoding="utf-8")))
        self._encoder = make_worker_loader(spark, path, TrieEncoder)
        self._tokens = make_worker_loader(spark, path, _tokens_by_id)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array."""
        load_encoder = self._encoder
        return words.make_text_udf(
            lambda texts: words.to_list_array(*load_encoder().encode(texts)),
            "array<int>",
            _BLOCK_BYTES,
        )(text)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token `ids` and their `decoded` text, using one Python worker instead of two."""
        load_encoder = self._encoder
        load_tokens = self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = words.to_list_array(*load_encoder().encode(texts))
            return pa.StructArray.from_arrays(
                [ids, _decode_ids(ids, load_tokens())], ["ids", "decoded"]
            )

        return words.make_text_udf(
            encode_and_decode, "ids array<int>, decoded string", _BLOCK_BYTES
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens, including special tokens. Nulls are preserved; unknown ids raise."""
        load_tokens = self._tokens

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _TEXTS_PER_DECODE):
                    yield _decode_ids(
                        batch[start : start + _TEXTS_PER_DECODE], load_tokens()
                    )

        return arrow_udf(decode_batches, "string")(ids)


class TrieEncoder(ChunkEncoder):
    """Pre-tokenizes chunks into words with the tokenizer's rules and encodes the words using a trie."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        alphabet = _byte_alphabet()
        vocab = model["vocab"]
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split_any_script = tokenizer.pre_tokenizer[0].pre_tokenize_str
        self._split = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        ).findall
        self._specials = {
            token["content"]: struct.pack("=i", token["id"])
            for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special_names = re.compile(f"({special_pattern or '(?!)'})")

        # A symbol is a byte value, offset by _WORD_END for the last byte of a word.
        self._symbol_tokens = [
            vocab[char + suffix]
            for suffix in ("", model["end_of_word_suffix"])
            for char in alphabet
        ]
        self._lengths = [1] * len(vocab)
        self._merges_after: list[dict[int, int]] = [{} for _ in vocab]
        for left, right in _parse_merges(model):
            self._merges_after[vocab[right]][vocab[left]] = vocab[left + right]
            self._lengths[vocab[left + right]] = (
                self._lengths[vocab[left]] + self._lengths[vocab[right]]
            )
        self._packed = [struct.pack("=i", token_id) for token_id in range(len(vocab))]

    def cut(self, texts: pa.Array) -> words.Words:
        return words.split_words(texts)

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        chunk_pieces = self._pieces([chunk.decode() for chunk in chunks])
        encodings: dict = {
            packed_id: packed_id for packed_id in self._specials.values()
        }
        # Sort so that words sharing a prefix go into the same trie.
        for word_batch in batched(
            sorted(set(chain.from_iterable(chunk_pieces)) - encodings.keys()),
            _WORDS_PER_TRIE,
        ):
            encodings |= self.encode_words(word_batch)
        return [b"".join(map(encodings.get, pieces)) for pieces in chunk_pieces]

    def encode_words(self, distinct_words: Iterable[str]) -> dict[str, bytes]:
        """Map each word to its token ids, packed as 32-bit integers.

        The state of a prefix is the merge history of its last token: every token that ended the prefix as merges
        were applied, paired with the merge that consumed it. Ids follow merge order, so they also act as merge
        ranks. A new symbol merges with the first token in the preceding history for which that merge applies before
        the token is consumed. The process then repeats leftwards with the merged token.
        """
        trie: dict = {}
        for word in distinct_words:
            node, word_bytes = trie, word.encode()
            for byte in word_bytes[:-1]:
                node = node.get(byte) or node.setdefault(byte, {})
            node[word_bytes[-1] + _WORD_END] = word

        symbol_tokens = self._symbol_tokens
        merges_after = self._merges_after
        lengths = self._lengths
        encodings = {}
        histories = [[]]
        stack = [iter(trie.items())]
        while stack:
            for symbol, child in stack[-1]:
                token, history = symbol_tokens[symbol], []
                while token != _NEVER:
                    merges = merges_after[token]
                    for left, consumed_by in histories[-lengths[token]]:
                        if (merged := merges.get(left, _NEVER)) < consumed_by:
                            break
                    else:
                        merged = _NEVER
                    history.append((token, merged))
                    token = merged
                histories.append(history)
                if symbol < _WORD_END:
                    stack.append(iter(child.items()))
                    break
                encodings[child] = self._read_back(histories)
                histories.pop()
            else:
                stack.pop()
                histories.pop()
        return encodings

    def _read_back(self, histories: list[list[tuple[int, int]]]) -> bytes:
        packed_ids, end = [], len(histories) - 1
        while end:
            token = histories[end][-1][0]
            packed_ids.append(self._packed[token])
            end -= self._lengths[token]
        return b"".join(packed_ids[::-1])

    def _pieces(self, chunks: list[str]) -> list[list[str | bytes]]:
        """Split each chunk into normalised words, interleaved with the packed ids of any special tokens."""
        fast_path_chunks = [
            chunk
            for chunk in filter(_COMMON_SCRIPTS.fullmatch, chunks)
            if not self._special_names.search(chunk)
        ]
        batches = (
            fast_path_chunks[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(fast_path_chunks), _CHUNKS_PER_CALL)
        )
        normalised = chain.from_iterable(
            self._normalise(" ".join(batch)).split(" ") for batch in batches
        )
        pieces_by_chunk = dict(
            zip(fast_path_chunks, map(self._split, normalised), strict=True)
        )
        return [
            pieces_by_chunk.get(chunk) or self._pieces_in_any_script(chunk)
            for chunk in chunks
        ]

    def _pieces_in_any_script(self, chunk: str) -> list[str | bytes]:
        pieces: list[str | bytes] = []
        for part in self._special_names.split(chunk):
            if part in self._specials:
                pieces.append(self._specials[part])
            else:
                pieces.extend(
                    word for word, _ in self._split_any_script(self._normalise(part))
                )
        return pieces


def _decode_ids(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    bounds = words.lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        ids.is_valid(),
        pc.binary_join(words.to_list_array(tokens.take(ids.flatten()), bounds), " "),
        None,
    )


def _byte_alphabet() -> list[str]:
    """Return the character for each byte: itself if visible in Latin-1, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _parse_merges(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _tokens_by_id(definition: str) -> pa.Array:
    config = json.loads(definition)
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    return pa.array([id_to_token[token_id] for token_id in range(len(id_to_token))])


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not model.get("end_of_word_suffix") or [
        step["type"] for step in pre_tokenizers
    ] != ["Split", "ByteLevel"]:
        raise ValueError(
            "The tokenizer must be a byte-level BPE with a word-end suffix and a pattern for words"
        )
    if config["decoder"] or any(
        token["normalized"] or not is_plain_special_token(token)
        for token in config["added_tokens"]
    ):
        raise ValueError(
            "The tokenizer must have no decoder, and only added tokens that are matched exactly"
        )
    vocab, last_merged_id = model["vocab"], -1
    for left, right in _parse_merges(model):
        if max(vocab[left], vocab[right], last_merged_id) >= vocab[left + right]:
            raise ValueError("The tokenizer's ids must follow the order of its merges")
        last_merged_id = vocab[left + right]
