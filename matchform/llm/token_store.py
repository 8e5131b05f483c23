"""Store token ids in flat binary files with Elias-Fano encoded document boundaries.

A token store is a directory of shards, each written by one task:

- `<shard>.ids` contains the concatenated token ids as little-endian unsigned integers of 2 or 4 bytes;
- `<shard>.index` contains a header and two Elias-Fano encoded sequences: the n + 1 document boundaries, and the
  `doc_id`s as offsets from the first `doc_id`.

The `manifest` Parquet table lists each shard with its global document and token offsets. It is written last.
"""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from matchform.llm import words
from matchform.llm.elias_fano import SELECT_STEP, EliasFano
from matchform.llm.joins import select_texts
from matchform.llm.raw_files import create_file, open_file
from matchform.llm.tokenizing import ByteLevelEncoder, make_worker_loader
from matchform.operators.running import running_totals
from matchform.session import estimate_tasks_for_table
from matchform.sources.files import glob_paths, qualify_path
from matchform.workspace import materialize

# Little-endian header: magic bytes, bytes per token id, first doc_id.
_HEADER_FORMAT = "<8sBq"
_MAGIC = b"EFTOKEN1"

_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, shard string, ordinal long"


@dataclass(frozen=True)
class TokenShard:
    """Reader for one shard, usable inside tasks or without Spark. Only the index is held in memory."""

    location: str
    id_bytes: int
    first_doc_id: int
    boundaries: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def open(cls, location: str) -> "TokenShard":
        """Load a shard's index. `location` is the shard path without a file extension."""
        with open_file(f"{location}.index") as index_file:
            data = index_file.read()
        magic, id_bytes, first_doc_id = struct.unpack_from(_HEADER_FORMAT, data)
        if magic != _MAGIC:
            raise ValueError(f"{location}.index is not the index of a token shard")
        boundaries, offset = EliasFano.from_bytes(data, struct.calcsize(_HEADER_FORMAT))
        return cls(
            location,
            id_bytes,
            first_doc_id,
            boundaries,
            EliasFano.from_bytes(data, offset)[0],
        )

    def __len__(self) -> int:
        return self.boundaries.size - 1

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of documents in `[start, stop)` using a single read."""
        token_start, token_stop = (
            int(self.boundaries.select(index, index + 1)[0]) for index in (start, stop)
        )
        with open_file(f"{self.location}.ids") as ids_file:
            data = ids_file.read_at(
                (token_stop - token_start) * self.id_bytes, token_start * self.id_bytes
            )
        return np.frombuffer(data, f"<u{self.id_bytes}", token_stop - token_start)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the `doc_id`s of documents in `[start, stop)`. Null ids sort last within a shard."""
        offsets = self.doc_id_steps.select(
            *(min(index, self.doc_id_steps.size) for index in (start, stop))
        )
        non_null_ids = pa.array(offsets.view(np.int64) + self.first_doc_id)
        return pa.concat_arrays(
            [non_null_ids, pa.nulls(stop - start - len(non_null_ids), pa.int64())]
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    *,
    ordered: bool = True,
    specials_as_text: bool = False,
) -> None:
    """Encode each text with the byte-level `tokenizer` file, append `end_id`, and write a store to a new `folder`.

    Documents are sorted by ascending `doc_id`, nulls last, with ties broken by text hash. Duplicates are kept.
    If `ordered` is False, the shuffle is skipped and documents are sorted only within each shard. A null or empty
    text is encoded as just `end_id`, and empty input produces a store with no shards.
    Special token strings are encoded as their special ids unless `specials_as_text` is True.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must fit 32 bits")
    make_encoder = partial(ByteLevelEncoder, specials_as_text=specials_as_text)
    id_bytes = (
        2
        if max(
            make_encoder(Path(tokenizer).read_text(encoding="utf-8")).n_ids - 1, end_id
        )
        < 2**16
        else 4
    )

    # Use the input partition id as the last sort key so that many identical rows can still be split across partitions.
    texts = select_texts(docs).withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    if ordered:
        texts = texts.repartitionByRange(estimate_tasks_for_table(docs), *sort_keys)
    write = partial(
        _write_shard,
        folder,
        make_worker_loader(spark, tokenizer, make_encoder),
        end_id,
        id_bytes,
    )
    sorted_texts = texts.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    shards = materialize(
        sorted_texts.mapInArrow(write, "shard string, n_docs long, n_tokens long"),
        "shards",
    )
    totals = running_totals(
        shards, [], ["shard"], {"docs": "n_docs", "tokens": "n_tokens"}
    )
    manifest = totals.selectExpr(
        *shards.columns,
        "docs - n_docs AS docs_before",
        "tokens - n_tokens AS tokens_before",
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_tokens(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Read a token store into a DataFrame with one row per document.

    The columns are `doc_id`, `start` (global token offset), `n_tokens` (including the end token), `shard`,
    `ordinal` (position within the shard), and `ids` as little-endian unsigned 32-bit integers. If `with_ids` is
    False, `ids` is omitted and only the indexes are read.
    """
    folder = qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "tokens_before")
    shards = manifest.repartitionByRange(max(1, manifest.count()), "shard")
    schema = _DOCUMENT_SCHEMA + (", ids binary" if with_ids else "")
    # Hint a sort-merge join: Spark estimates the output size from the manifest and would otherwise broadcast it.
    return shards.mapInArrow(partial(_read_shards, folder, with_ids), schema).hint(
        "merge"
    )


def _write_shard(
    folder: str,
    encoder: Callable[[], ByteLevelEncoder],
    end_id: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = words.iter_text_blocks(batches)
    if (first_block := next(blocks, None)) is None:
        return
    shard_name = f"shard-{TaskContext.get().partitionId():08d}"
    lengths = []
    doc_ids = []
    with create_file(f"{folder}/{shard_name}.ids") as output:
        for block in chain([first_block], blocks):
            token_ids, bounds = encoder().encode(block["text"])
            output.write(
                np.insert(token_ids.astype(f"<u{id_bytes}"), bounds[1:], end_id)
            )
            lengths.append(np.diff(bounds) + 1)
            doc_ids.append(block["doc_id"].drop_null().to_numpy().copy())
    boundaries = words.lengths_to_bounds(np.concatenate(lengths))
    doc_ids = np.concatenate(doc_ids)
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    with create_file(f"{folder}/{shard_name}.index") as output:
        output.write(struct.pack(_HEADER_FORMAT, _MAGIC, id_bytes, first_doc_id))
        output.write(EliasFano.encode(boundaries).to_bytes())
        output.write(
            EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).to_bytes()
        )
    yield pa.record_batch(
        {
            "shard": [shard_name],
            "n_docs": [len(boundaries) - 1],
            "n_tokens": boundaries[-1:],
        }
    )


def _read_shards(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard.open(f"{folder}/{manifest_row['shard']}")
        for start in range(0, len(shard), SELECT_STEP):
            stop = min(start + SELECT_STEP, len(shard))
            offsets = shard.boundaries.select(start, stop + 1).view(np.int64)
            columns = {
                "doc_id": shard.doc_ids(start, stop),
                "start": manifest_row["tokens_before"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "shard": pa.repeat(manifest_row["shard"], stop - start),
                "ordinal": np.arange(start, stop),
            }
            if with_ids:
                columns["ids"] = words.to_binary_array(
                    shard.ids(start, stop).astype("<u4"), offsets - offsets[0]
                )
            yield pa.record_batch(columns)
