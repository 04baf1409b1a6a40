"""Write tokenized documents as compressed binary files, and read them back.

A store is a Parquet folder whose rows are blocks of whole documents, in
ascending order of `doc_id` over all files. Each block is compressed by itself
and carries a checksum, so blocks can be read in any order and damage in one
is found and leaves the others alone.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.common import read_corpus
from hostlens.llm.id_coder import decode_ids, encode_ids
from hostlens.llm.packing import WordTokenizer
from hostlens.sources.tables import scratch_dir

END_ID = 2
# A block closes with the document that brings it to this many ids.
BLOCK_IDS = 1 << 21


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_blocks(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Tokenize each whole text, end it with `end_id`, and compress the ids of neighbouring documents together.

    `part` numbers the range of documents that a task holds, `block` its blocks
    in order, and `start` counts the ids before the block in its range.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = array("I", [end_id]).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(tokenizer_path), TaskContext.get().partitionId()
        block = start = size = 0
        held, doc_ids, lengths, id_type = [], [], [], None

        def close() -> pa.RecordBatch:
            data = encode_ids(np.frombuffer(b"".join(held), np.uint32).astype(np.int64))
            columns = {
                "part": pa.array([part], pa.int32()),
                "block": pa.array([block], pa.int32()),
                "start": pa.array([start], pa.int64()),
                "n_ids": pa.array([size], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(id_type)),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "crc32": pa.array([zlib.crc32(data)], pa.int64()),
                "data": pa.array([data], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append(tokenizer.ids(text.as_py()) + end)
                doc_ids.append(doc_id)
                lengths.append(len(held[-1]) // 4)
                size += lengths[-1]
                if size >= block_ids:
                    yield close()
                    block, start, size = block + 1, start + size, 0
                    held, doc_ids, lengths = [], [], []
        if held:
            yield close()

    # Rows that repeat an id still spread over tasks: their texts, and then their places, order them.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    order = ["doc_id", F.xxhash64("text"), "row"]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    schema = f"part int, block int, start long, n_ids long, doc_ids array<{kind}>, lengths array<long>, crc32 long, data binary"
    return ordered.mapInArrow(encoded, schema)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Store the token ids of all documents in a new folder.

    A null or empty text is its end id alone, and repeated rows are each
    stored. An empty table gives a store without documents.
    """
    # The ids are compressed already.
    token_blocks(docs, tokenizer_path, end_id, block_ids).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document's `doc_id`, `start` (the ids of all documents before it) and `ids`.

    `ids` are unsigned 32-bit numbers, little-endian. A damaged block fails the
    job instead of giving wrong ids.
    """
    blocks = spark.read.parquet(path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                part, start, crc32, data = (row[c][0].as_py() for c in ("part", "start", "crc32", "data"))
                if zlib.crc32(data) != crc32:
                    raise ValueError(f"damaged block in range {part}, at its id {start}")
                ends = np.cumsum(row["lengths"].flatten().to_numpy())
                offsets = np.append(0, ends)
                ids = pa.py_buffer(decode_ids(data).astype("<u4").tobytes())
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer((4 * offsets).tobytes()), ids])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].flatten(),
                    "part": pa.array(np.full(len(ends), part, np.int32)),
                    "start": pa.array(start + offsets[:-1]),
                    "ids": texts.cast(pa.binary()),
                })

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    found = blocks.select("part", "start", "doc_ids", "lengths", "crc32", "data").mapInArrow(
        decoded, f"doc_id {kind}, part int, start long, ids binary"
    )
    # One row for each task that wrote.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def stored_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents, read them back and return a checksum for each document."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_corpus(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
