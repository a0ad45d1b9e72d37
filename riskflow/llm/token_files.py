"""Token-id files: the ids of a corpus in document order, packed with Simple-8b.

A dataset is a folder of Parquet files written by Spark's committer, so a
lost executor or a repeated task never leaves half a file.  Each row is a
block of consecutive documents: ``shard`` and ``block`` give its place,
``doc_ids`` and ``lengths`` its documents, ``n_ids`` their ids in all,
``words`` the Simple-8b words (little-endian) and ``offsets`` the count of ids
before every stride of words.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.llm.pretokens import byte_letters, split_pieces
from riskflow.llm.simple8b import pack, unpack
from riskflow.session import ship_package

#: Ids after which a block ends; a longer document fills a block of its own.
BLOCK_IDS = 1 << 17
#: Pieces whose ids a task remembers; after so many it starts anew.
HELD_PIECES = 800_000

_FILE = "shard int, block long, doc_ids array<long>, lengths array<long>, n_ids long, words binary, offsets binary"


class _PieceIds(dict):
    """Ids of pieces as little-endian unsigned 32-bit integers, each encoded when it is first asked for."""

    def __init__(self, model):
        self._tokenize = model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= HELD_PIECES:
            self.clear()
        ids = self[piece] = b"".join([t.id.to_bytes(4, "little") for t in self._tokenize(byte_letters(piece))])
        return ids


class _Encoder:
    """Ids of whole texts by the ``tokenizers`` library, each distinct piece encoded once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = [t.content for t in self._library.get_added_tokens_decoder().values()]
        # Pieces go straight to the library's merges: its other steps split a text into just these pieces.
        self._ids = _PieceIds(self._library.model)

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(a in text for a in self._added):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self._ids.__getitem__, split_pieces(text)))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` to each, and write the ids in ascending order of the id column.

    ``path`` must not exist yet.  A null text counts as empty and yields the
    end id alone.  Rows with equal ids stand next to each other, rows with a
    null id come first.  Rows are dealt out by ranges of ids; a task holds
    one block at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def block(shard: int, number: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        words, offsets = pack(ids)
        row = [shard, number, doc_ids, [len(p) // 4 for p in parts], len(ids), words.astype("<u8").tobytes(), offsets.astype("<i8").tobytes()]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in _FILE.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(definition.value), TaskContext.get().partitionId()
        number, held, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                parts.append(encoder(text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block(shard, number, doc_ids, parts)
                    number, held, doc_ids, parts = number + 1, 0, [], []
        if parts:
            yield block(shard, number, doc_ids, parts)

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _FILE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens``, and its ids as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before it.  An empty dataset
    gives no rows.
    """
    return _documents(spark, path, "ids binary", pa.binary(), lambda ids: ids.tobytes())


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with the CRC-32 of the ids (``ids_crc32``) in their place."""
    return _documents(spark, path, "ids_crc32 long", pa.int64(), zlib.crc32)


def _documents(spark: SparkSession, path: str, column: str, kind: pa.DataType, shown) -> DataFrame:
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, number, doc_ids, lengths, words in zip(*map(pa.Array.to_pylist, batch.columns)):
                ids = unpack(np.frombuffer(words, "<u8")).astype("<u4")
                ends = np.cumsum(lengths)
                arrays = [
                    pa.array(doc_ids, pa.int64()), pa.array([shard] * len(doc_ids), pa.int32()), pa.array([number] * len(doc_ids), pa.int64()),
                    pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array([shown(ids[e - n : e]) for e, n in zip(ends, lengths)], kind),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "shard", "block", "in_block", "n_tokens", column.split()[0]])

    files = spark.read.schema(_FILE).parquet(path)
    documents = files.select("shard", "block", "doc_ids", "lengths", "words").mapInArrow(
        decode, f"doc_id long, shard int, block long, in_block long, n_tokens long, {column}")
    # Running totals in two steps: over the few shards, and over the blocks of each shard.
    sizes = files.select("shard", "block", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_shard_start"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_block_start")).join(shards, "shard")
    return documents.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("_shard_start") + F.col("_block_start") + F.col("in_block")).alias("start"), "n_tokens", column.split()[0])
