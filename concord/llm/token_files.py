"""Token-id files for training: ORC, in document order, readable stripe by stripe.

A row holds a document's id, its number of token ids and the ids.  ORC stores
the ids run-length encoded, keeps the smallest and largest doc_id of every row
group in its row index, and a Bloom filter of doc_ids beside them, so a reader
that wants some documents skips stripes and row groups by metadata alone, and
training jobs can read stripes in parallel.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concord.llm.running import stored, with_running_total
from concord.llm.token_counts import parts, remembered

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def id_bytes(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def encode(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, n_tokens, ids) for each row of ``docs`` (doc_id, text); ``end_id`` ends each document.

    ``tokenizer_file`` is a BPE file of the tokenizers library whose tokens
    never span white space, read on the driver.  A null text has only the end id.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = remembered(tokenizer_json, id_bytes)
        for batch in batches:
            first = 0
            for part in parts(batch.column("text").fill_null("")):
                found, order, ends = ids_of.of(part)
                starts = np.cumsum([0, *map(len, found)]) // 4
                pieces = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(found), np.int32)))
                ids = pieces.take(pa.array(order)).flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(np.diff(starts)[order])])[ends]
                ids = np.insert(ids, ends[1:], end_id)
                ends += np.arange(len(ends))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.record_batch([batch.column("doc_id").slice(first, len(part)), pa.array(np.diff(ends)), lists], ["doc_id", "n_tokens", "ids"])
                first += len(part)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write them under ``path`` in ascending doc_id order, null ids first."""
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encode(in_order, tokenizer_file, end_id).write.format("orc").options(**ORC_OPTIONS).save(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids) as written; filters on doc_id skip stripes and row groups."""
    return spark.read.format("orc").schema("doc_id long, n_tokens long, ids array<int>").load(path)


def token_manifest(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows (doc_id, ids): where each document starts, and its checksum.

    ``start`` counts the ids of all documents before this one in doc_id order.
    The checksum is the unsigned crc32 of the ids as little-endian unsigned
    32-bit integers.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"])

    # Stored, as dealing rows out by ranges reads them twice.
    rows = stored(tokens.select("doc_id", "ids").mapInArrow(checked, "doc_id long, n_tokens long, ids_crc32 long"), "token-sums")
    return with_running_total(rows, "n_tokens", [F.col("doc_id")]).selectExpr("doc_id", "before AS start", "n_tokens", "ids_crc32")
