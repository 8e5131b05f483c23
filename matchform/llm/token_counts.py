"""Count the tokens of each document in flat, unindexed token files.

The files are split into blocks, which tasks scan independently for the end-of-document id. A prefix scan over one
summary row per block then determines where each block's first document starts and how many documents precede it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchform.functions.sql import to_aliased_columns
from matchform.llm.raw_files import open_file
from matchform.operators.running import running_totals
from matchform.session import get_parallelism
from matchform.workspace import materialize, materialize_with_metrics

_BYTES_PER_TASK = 128 * 2**20


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> DataFrame:
    """List the `path` and `length` in bytes of the files in `directory` that match `pattern`, without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
        .select("path", "length")
    )


def count_tokens(
    files: DataFrame, end_id: int, *, id_bytes: int = 2, block_ids: int = 2**21
) -> DataFrame:
    """Return one row per document: `path`, `ordinal` and `start` within that file, `n_tokens` and `terminated`.

    `files` lists the `path` and `length` of files of little-endian unsigned ids, in which `end_id` follows each
    document. `n_tokens` excludes that separator, so two in a row delimit an empty document. A document may span
    any number of blocks, but not files: ids after a file's last separator form a document that is not `terminated`.

    Duplicate file entries are read once. A file that is empty, or has a null path or length, yields no documents.
    Raises ValueError if a length is not a multiple of `id_bytes`.
    """
    if id_bytes not in (1, 2, 4) or not 0 <= end_id < 256**id_bytes or block_ids < 1:
        raise ValueError(
            "Ids have 1, 2 or 4 bytes, the end id must fit them, and a block holds at least one"
        )
    distinct_files = (
        files.select("path", "length")
        .filter("path IS NOT NULL AND length > 0")
        .distinct()
    )
    metric_exprs = {
        "bytes": "coalesce(sum(length), 0)",
        "torn": f"min(if(length % {id_bytes} != 0, path, NULL))",
    }
    distinct_files, metrics = materialize_with_metrics(
        distinct_files, "token-files", metric_exprs
    )
    if metrics["torn"]:
        raise ValueError(
            f"{metrics['torn']} does not hold a whole number of {id_bytes}-byte ids"
        )
    blocks = (
        distinct_files.selectExpr("path", f"length DIV {id_bytes} AS n_ids")
        .selectExpr("*", f"explode(sequence(0L, n_ids - 1, {block_ids}L)) AS block")
        .repartition(
            get_parallelism(files.sparkSession, metrics["bytes"] // _BYTES_PER_TASK)
        )
    )
    schema = (
        "path string, block long, rank long, start long, end long, terminated boolean"
    )
    doc_ends = materialize(
        blocks.mapInArrow(
            partial(_find_document_ends, end_id, id_bytes, block_ids), schema
        ),
        "document-ends",
    )
    return (
        doc_ends.join(_compute_block_offsets(doc_ends), ["path", "block"])
        .selectExpr("*", "coalesce(start, open_start) AS stitched")
        .selectExpr(
            "path",
            "before + rank AS ordinal",
            "stitched AS start",
            "end - stitched AS n_tokens",
            "terminated",
        )
    )


def _compute_block_offsets(doc_ends: DataFrame) -> DataFrame:
    """For each block with a document end, return the document count `before` it and its first document's start."""
    summaries = materialize(
        doc_ends.groupBy("path", "block").agg(
            *to_aliased_columns({"n": "count(*)", "last": "max(end)"})
        ),
        "blocks",
    )
    prefix_sums = materialize(
        running_totals(summaries, ["path"], ["block"], {"through": "n"}),
        "scanned-blocks",
    )
    next_starts = prefix_sums.selectExpr(
        "path", "through AS before", "last + 1 AS open_start"
    )
    preceding_counts = prefix_sums.selectExpr("path", "block", "through - n AS before")
    return preceding_counts.join(next_starts, ["path", "before"], "left").fillna(
        {"open_start": 0}
    )


def _find_document_ends(
    end_id: int, id_bytes: int, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        offset = row["block"]
        size = min(block_ids, row["n_ids"] - row["block"])
        with open_file(row["path"]) as file:
            ids = np.frombuffer(
                file.read_at(size * id_bytes, offset * id_bytes), f"<u{id_bytes}", size
            )
        ends = offset + np.flatnonzero(ids == end_id)
        if offset + size == row["n_ids"] and ids[-1] != end_id:
            ends = np.append(ends, row["n_ids"])
        ranks = np.arange(len(ends))
        yield pa.record_batch(
            {
                "path": pa.repeat(row["path"], len(ends)),
                "block": np.full(len(ends), offset),
                "rank": ranks,
                "start": pa.array(np.roll(ends, 1) + 1, mask=ranks == 0),
                "end": ends,
                "terminated": ends < row["n_ids"],
            }
        )
