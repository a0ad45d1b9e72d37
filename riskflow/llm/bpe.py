"""Byte-level BPE encoding and decoding from a public vocabulary file.

Encoding runs the merges over a doubly linked list of symbols with a priority
queue of merge ranks: the lowest rank (leftmost on ties) is merged first, and
queue entries whose symbols have changed since they were queued are skipped.
Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from riskflow.llm.pretokens import BYTE_LETTERS, missing_pieces, split_pieces
from riskflow.session import ship_package


class BytePairCodec:
    """Encoder and decoder for one ``tokenizers`` JSON file of byte-level BPE."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(BYTE_LETTERS)}
        self._first_ids = [vocab[c] for c in BYTE_LETTERS]
        self._strings = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self._size = max(vocab.values()) + 1
        self._ranks = {}  # of the merge of ids a and b, under a * size + b
        self._merged = []  # by rank
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocab[a] * self._size + vocab[b]] = rank
            self._merged.append(vocab[a + b])
        self._added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._strings |= {i: s.encode() for s, i in self._added.items()}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        # Strings only: the garbage collector does not walk them, however many there are.
        self._decimals: dict[str, str] = {}
        self._decoded: dict[str, bytes] = {}

    def forget_pieces(self) -> None:
        """Give back the memory of pieces that were encoded before."""
        self._decimals.clear()
        self._decoded.clear()

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of the split text."""
        ids = [self._first_ids[b] for b in piece.encode("utf-8", "replace")]
        n = len(ids)
        if n < 2:
            return ids
        rank_of, size = self._ranks.get, self._size
        shift = n.bit_length()
        place = (1 << shift) - 1
        following = list(range(1, n + 1))
        preceding = list(range(-1, n - 1))
        queue = [m << shift | k for k in range(n - 1) if (m := rank_of(ids[k] * size + ids[k + 1])) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            k = entry & place
            after = following[k]
            if after >= n or ids[k] < 0 or rank_of(ids[k] * size + ids[after]) != entry >> shift:
                continue  # stale: one of the two symbols has been merged meanwhile
            merged = ids[k] = self._merged[entry >> shift]
            ids[after] = -1
            after = following[k] = following[after]
            if after < n:
                preceding[after] = k
                if (m := rank_of(merged * size + ids[after])) is not None:
                    heappush(queue, m << shift | k)
            before = preceding[k]
            if before >= 0 and (m := rank_of(ids[before] * size + merged)) is not None:
                heappush(queue, m << shift | before)
        return [i for i in ids if i >= 0]

    def decode_bytes(self, ids: list[int]) -> bytes:
        """The vocabulary's strings of ``ids``, joined."""
        strings = self._strings
        return b"".join([strings[i] for i in ids])

    def _sections(self, text: str) -> list[str]:
        """Text between added tokens (even places) and added tokens (odd places)."""
        return self._added_pattern.split(text) if self._added_pattern else [text]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        out: list[int] = []
        for place, section in enumerate(self._sections(text)):
            if place % 2:
                out.append(self._added[section])
            else:
                for piece in split_pieces(section):
                    out.extend(self.encode_piece(piece))
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids as decimals joined by commas, and the text decoded from them."""
        decimals, strings = [], []
        for place, section in enumerate(self._sections(text)):
            if place % 2:
                decimals.append(str(self._added[section]))
                strings.append(self._strings[self._added[section]])
            elif section:
                pieces = split_pieces(section)
                for piece in missing_pieces(pieces, self._decimals, self._decoded):
                    ids = self.encode_piece(piece)
                    self._decimals[piece] = ",".join(map(str, ids))
                    self._decoded[piece] = self.decode_bytes(ids)
                decimals.extend(map(self._decimals.__getitem__, pieces))
                strings.extend(map(self._decoded.__getitem__, pieces))
        joined = ",".join(decimals)
        return joined.count(",") + bool(joined), joined, b"".join(strings).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def encode_and_decode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids, and return both per row.

    ``tokenizer_json`` is the content of a ``tokenizers`` file.  Columns:
    the id column, ``n_tokens``, ``ids`` (decimals joined by commas) and
    ``decoded``.  A null text counts as empty: no ids and an empty decoded
    text.  Rows with a null or repeated id keep their own results; other
    input columns are not carried, so their names cannot clash.  One text is
    held in memory at a time.
    """
    return _encoded(docs, tokenizer_json, id_col, text_col, "n_tokens long, ids string, decoded string", lambda n, ids, text: (n, ids, text))


def encoding_digests(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_and_decode``, with the SHA-256 of ids and decoded text in their place."""
    def digests(n: int, ids: str, text: str) -> tuple[int, str, str]:
        return n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _encoded(docs, tokenizer_json, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _encoded(docs, tokenizer_json, id_col, text_col, columns, shown) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(tokenizer_json)
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            # A few texts at a time: ids take more room than the text they stand for.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [shown(*codec.round_trip(t.as_py() or "")) for t in part.column(1)]
                n, ids, text = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(text, pa.string())],
                    names=[id_col, *names])
        codec.forget_pieces()  # the worker may live on for other jobs

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {columns}")
