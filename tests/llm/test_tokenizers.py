"""Test the trie encoder and the chunked byte-level encoder against the `tokenizers` library."""

import hashlib
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchform.llm import queries
from matchform.llm.bpe_trie import BytePairCodec, TrieEncoder
from matchform.llm.tokenizing import ByteLevelEncoder, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, to_multiset, make_edge_case_rows

FRAGMENTS = [
    *"aaeinrst   \n\t'.!1é́Σİ  　日😀<",
    "'s",
    "ing",
    "the",
    "aa",
    "<|endoftext|>",
    "\r\n",
]


def make_edge_case_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    repeated_texts = [
        unit * count
        for unit in ("a", "o", "ha", ".", "!", "😂")
        for count in range(1, 70)
    ]
    code_points = [
        *range(0x600),
        *rng.sample(range(0x600, 0xD800), 500),
        *rng.sample(range(0xE000, 0x32000), 500),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *repeated_texts,
        *(f"a{chr(cp)}b  {chr(cp)} 1{chr(cp)}!" for cp in code_points),
        "xyz" * 20_000,
    ]


def digests(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    strings = " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)
    return len(ids), *(
        hashlib.sha256(string.encode()).hexdigest() for string in strings
    )


@pytest.mark.parametrize(
    ("kind", "name"),
    [(TrieEncoder, queries.WORD_TOKENIZER), (ByteLevelEncoder, queries.BYTE_TOKENIZER)],
)
def test_token_ids_match_reference_with_cold_and_warm_cache(kind, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = kind(Path(get_tokenizer_path(name)).read_text("utf-8"))
    vocab_tokens = [token.removesuffix("</w>") for token in tokenizer.get_vocab()]
    for texts in (
        make_edge_case_texts(),
        make_edge_case_texts()[:500],
        vocab_tokens,
        [None, ""],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        for text, (start, stop), encoding in zip(
            texts, pairwise(offsets), expected, strict=True
        ):
            assert ids[start:stop].tolist() == encoding.ids, text


def test_codec_matches_reference_on_edge_case_rows(spark, odd_docs, no_docs):
    path = get_tokenizer_path(queries.WORD_TOKENIZER)
    codec = BytePairCodec(spark, path)
    tokenizer = Tokenizer.from_file(path)
    actual = queries.with_token_digests(odd_docs, path).drop("ids").collect()
    assert (
        odd_docs.filter("text = 'one'").select(codec.encode("text")).first()[0]
        == tokenizer.encode("one").ids
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *digests(tokenizer, text)) for doc_id, text in make_edge_case_rows()
    )
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([49406, 0],)], "ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        None,
        "",
        "<|startoftext|> !",
    ]
    assert no_docs.select(codec.decode(codec.encode("text"))).collect() == []


def test_round_trip_query_matches_reference_tokenizer(spark, data_dir, sample_rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    actual = to_multiset(
        queries.bpe_round_trip(spark, data_dir).collect(),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == Counter(
        (doc_id, *digests(tokenizer, text)) for doc_id, text in sample_rows
    )


def test_rejects_unsupported_tokenizer_types(spark):
    with pytest.raises(ValueError):
        BytePairCodec(spark, get_tokenizer_path(queries.BYTE_TOKENIZER))
    with pytest.raises(ValueError):
        ByteLevelEncoder(
            Path(get_tokenizer_path(queries.WORD_TOKENIZER)).read_text("utf-8")
        )
