"""Tests for Elias-Fano encoding, token stores, and the separator scan over flat token files."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchform.llm import queries
from matchform.llm.elias_fano import EliasFano
from matchform.llm.token_counts import count_tokens, list_token_files
from matchform.llm.token_store import TokenShard, read_tokens, write_tokens
from matchform.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import make_edge_case_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    return lambda text, end_id: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


@pytest.mark.parametrize(
    "size,largest",
    [(0, 1), (1, 0), (1, 2**64 - 1), (256, 3), (513, 10**6), (900, 2**64 - 1)],
)
def test_elias_fano_is_compact_and_supports_range_select(size, largest):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, largest, size, np.uint64, endpoint=True))
    data = EliasFano.encode(values).to_bytes()
    encoded, end_offset = EliasFano.from_bytes(b"x" + data, 1)
    assert end_offset == 1 + len(data) and 8 * len(data) <= 128 + size * (
        2.2 + math.log2(max(1, largest / max(size, 1)))
    )
    for start, stop in [
        (0, size),
        (0, min(size, 256)),
        *np.sort(rng.integers(0, size + 1, (50, 2))).tolist(),
    ]:
        assert encoded.select(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        encoded.select(0, size + 1)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_store_round_trips_edge_case_rows(
    spark, odd_docs, tmp_path, encode, end_id
):
    store_dir = tmp_path / "my tokens"
    write_tokens(
        odd_docs, str(store_dir), get_tokenizer_path(queries.BYTE_TOKENIZER), end_id
    )
    actual = read_tokens(spark, str(store_dir)).orderBy("start").collect()
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        (doc_id, encode(text, end_id)) for doc_id, text in make_edge_case_rows()
    )
    assert actual == sorted(
        actual, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual[:-1]]
    ).tolist()
    flat_ids = np.concatenate(
        [
            np.fromfile(path, "<u2" if end_id == 2 else "<u4")
            for path in sorted(store_dir.glob("*.ids"))
        ]
    )
    assert flat_ids.astype("<u4").tobytes() == b"".join(row.ids for row in actual)
    shard = TokenShard.open(str(store_dir / actual[20].shard))
    assert (
        shard.ids(actual[20].ordinal, actual[20].ordinal + 1).astype("<u4").tobytes()
        == actual[20].ids
    )
    with pytest.raises(FileExistsError):
        write_tokens(
            odd_docs, str(store_dir), get_tokenizer_path(queries.BYTE_TOKENIZER), end_id
        )


def test_round_trip_query_matches_reference_tokenizer(
    spark, data_dir, sample_rows, encode
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = encode(text, 2)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, data_dir).collect()))
        == expected
    )


def test_join_does_not_broadcast_token_store(spark, odd_docs, tmp_path):
    write_tokens(
        odd_docs,
        str(tmp_path),
        get_tokenizer_path(queries.BYTE_TOKENIZER),
        2,
        ordered=False,
    )
    lengths_df = read_tokens(spark, str(tmp_path), with_ids=False).select(
        "doc_id", "n_tokens"
    )
    joined_df = spark.range(10**9).toDF("doc_id").join(lengths_df, "doc_id", "left")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_produces_empty_store(spark, no_docs, tmp_path):
    write_tokens(no_docs, str(tmp_path), get_tokenizer_path(queries.BYTE_TOKENIZER), 2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    assert count_tokens(list_token_files(spark, str(tmp_path), "*.ids"), 2).isEmpty()


@pytest.mark.parametrize(("id_bytes", "block_ids"), [(2, 7), (4, 1)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, splitting, tmp_path, id_bytes, block_ids
):
    # The byte pattern of separator 257 also occurs, unaligned, across adjacent IDs 256 and 1.
    random_ids = (
        np.random.default_rng(0)
        .choice([257, 256, 1], 400, p=[0.1, 0.45, 0.45])
        .tolist()
    )
    files = {
        "a": [*random_ids, 257],
        "b": [257, 257, *[9] * 50, 257, 4, 4],
        "c": [5] * 21,
        "d": [],
    }
    file_rows = [(None, 4, 0), (str(tmp_path / "a"), None, 0)]
    expected = set()
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
        file_rows += [(str(tmp_path / name), id_bytes * len(ids), 0)] * 2
        end_offsets = [
            offset for offset, token_id in enumerate(ids) if token_id == 257
        ] + [len(ids)] * (ids[-1:] not in ([], [257]))
        for ordinal, (prev_end, end) in enumerate(zip([-1, *end_offsets], end_offsets)):
            expected.add(
                (
                    str(tmp_path / name),
                    ordinal,
                    prev_end + 1,
                    end - prev_end - 1,
                    end < len(ids),
                )
            )
    files_df = spark.createDataFrame(file_rows, "path string, length long, block int")
    actual = count_tokens(
        files_df, 257, id_bytes=id_bytes, block_ids=block_ids
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_count_tokens_matches_stored_document_lengths(spark, odd_docs, tmp_path):
    path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    write_tokens(
        odd_docs, str(tmp_path), path, 50256, ordered=False, specials_as_text=True
    )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    actual = count_tokens(
        list_token_files(spark, str(tmp_path), "*.ids"), 50256, block_ids=4096
    ).collect()
    assert sorted(row.n_tokens for row in actual) == sorted(
        len(tokenizer.encode(text or "").ids) for _, text in make_edge_case_rows()
    )


def test_count_tokens_rejects_truncated_file(spark):
    with pytest.raises(ValueError, match="torn"):
        count_tokens(
            spark.createDataFrame([("torn", 3)], "path string, length long"), 2
        )
