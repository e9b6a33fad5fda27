"""Byte-level BPE: whole texts to token ids and back.

Each match of the split pattern is encoded by itself. A minimal perfect hash over
the vocabulary resolves matches that are tokens already; the others are merged
from their bytes with a heap of candidate pairs over a linked list, lowest rank
first and leftmost among equals.

Null and empty texts have no ids and decode to empty bytes. Any bytes decode
back exactly. Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import re
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bounds of what a worker remembers, some 60 MB: workers outlive the query that started them.
CACHE_ENTRIES = 500_000
CACHED_CHARS = 40
#: The same split for the faster re module. It sorts some characters into other classes, so texts with
#: characters outside ALIKE (most European, Chinese, Korean and Japanese text) take the pattern above.
FAST_PATTERN = r" ?[^\W\d_]+| ?\d+|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
ALIKE = (r"\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u0300-\u0377\u0391-\u0481\u2010-\u2027\u2030-\u205e"
         r"\u20a0-\u20bf\u3001-\u3003\u3008-\u3011\u3041-\u3096\u30a1-\u30fe\u4e00-\u9fa5\uac00-\ud7a3")
_MASK, _STEP, _SPREAD = (1 << 64) - 1, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class PerfectHash:
    """Minimal perfect hash from the keys to 0..n-1, by hash and displace.

    Keys that share a bucket are moved together until all of them fall on free
    slots; buckets of one key name their slot directly. It is built from this
    process's own string hashes, so it is rebuilt in each worker, not shipped.
    """

    def __init__(self, keys: list[bytes]):
        self.n = n = max(1, len(keys))
        self.buckets = max(1, n // 2)
        groups: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [hash(k) & _MASK for k in keys]
        for k, h in enumerate(hashes):
            groups[h % self.buckets].append(k)
        self.shift = [0] * self.buckets
        self.slots = [-1] * n  # slot -> number of its key
        for b in sorted(range(self.buckets), key=lambda b: -len(groups[b])):
            group = groups[b]
            if len(group) < 2:
                break
            move = 0
            while True:
                taken = {self._slot(hashes[k], move) for k in group}
                if len(taken) == len(group) and all(self.slots[s] < 0 for s in taken):
                    break
                move += 1
            self.shift[b] = move
            for k in group:
                self.slots[self._slot(hashes[k], move)] = k
        free = (s for s, k in enumerate(self.slots) if k < 0)
        for b in range(self.buckets):
            if len(groups[b]) == 1:
                s = next(free)
                self.shift[b], self.slots[s] = ~s, groups[b][0]

    def number(self, key: bytes) -> int:
        """The number of ``key`` if it is one of the keys; else that of some key."""
        h = hash(key) & _MASK
        move = self.shift[h % self.buckets]
        if move < 0:
            return self.slots[~move]
        return self.slots[((h ^ move * _STEP) * _SPREAD >> 32) % self.n]

    def _slot(self, h: int, move: int) -> int:
        return ((h ^ move * _STEP) * _SPREAD >> 32) % self.n


class _Known(dict):
    """Packed ids of the pieces seen so far; encodes a piece when it is first asked for."""

    def __init__(self, ids: Callable[[bytes], list[int]]):
        self.ids = ids

    def __missing__(self, piece: str) -> bytes:
        found = array("I", self.ids(piece.encode())).tobytes()
        if len(piece) <= CACHED_CHARS and len(self) < CACHE_ENTRIES:
            self[piece] = found
        return found


class ByteCodec:
    """Encodes and decodes with one vocabulary, given as the tokens' bytes in rank order."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.index = PerfectHash(tokens)
        self.split, self.fast_split = regex.compile(PATTERN).findall, re.compile(FAST_PATTERN).findall
        self.unlike = re.compile(f"[^{ALIKE}]").search
        self.known = _Known(self._ids)
        self.bytes = [self.rank(bytes((b,))) for b in range(256)]
        numbers = {t: k for k, t in enumerate(tokens)}
        #: (left id, right id) -> id of the token that the two make up
        self.pairs = {left << 32 | right: k for k, t in enumerate(tokens) for cut in range(1, len(t))
                      if (left := numbers.get(t[:cut], -1)) >= 0 and (right := numbers.get(t[cut:], -1)) >= 0}

    def rank(self, piece: bytes) -> int:
        """The id of a token, -1 for other bytes."""
        k = self.index.number(piece)
        return k if self.tokens[k] == piece else -1

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token: merge neighbours by rank until none can be."""
        pair, n = self.pairs.get, len(piece)
        ids = [self.bytes[b] for b in piece]  # of the part that starts here; -1 once it is merged away
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for k in range(n - 1):
            if (r := pair(ids[k] << 32 | ids[k + 1])) is not None:
                heap.append((r, k, ids[k], ids[k + 1]))
        heapify(heap)
        while heap:
            rank, left, a, b = heappop(heap)
            right = after[left]
            if ids[left] != a or right == n or ids[right] != b:
                continue  # one of the two parts has changed since
            ids[left], ids[right] = rank, -1
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if (r := pair(rank << 32 | ids[right])) is not None:
                    heappush(heap, (r, left, rank, ids[right]))
            if (first := before[left]) >= 0 and (r := pair(ids[first] << 32 | rank)) is not None:
                heappush(heap, (r, first, ids[first], rank))
        return [k for k in ids if k >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        pieces = self.split(text) if self.unlike(text) else self.fast_split(text)
        return b"".join(map(self.known.__getitem__, pieces))

    def _ids(self, piece: bytes) -> list[int]:
        r = self.rank(piece)
        return [r] if r >= 0 else self.merge(piece)

    def decode(self, ids: np.ndarray) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[k] for k in ids.tolist()])


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens in rank order, from a file of "base64 rank" lines."""
    with open(path, "rb") as lines:
        ranks = {int(r): base64.b64decode(t) for t, r in map(bytes.split, lines)}
    return [ranks[k] for k in range(len(ranks))]


_codecs: dict[str, ByteCodec] = {}


def _share(vocabulary: list[bytes]) -> tuple[Broadcast, str]:
    """The vocabulary for all workers, and a name that equal vocabularies have in common."""
    return SparkSession.active().sparkContext.broadcast(vocabulary), hashlib.sha256(repr(vocabulary).encode()).hexdigest()


def _codec(shared: Broadcast, name: str) -> ByteCodec:
    """This worker's only codec; encoding and decoding with equal vocabularies use the same one."""
    if name not in _codecs:
        _codecs.clear()
        gc.collect()  # a codec refers to itself, so it would stay in memory beside the next one
        _codecs[name] = ByteCodec(shared.value)
    return _codecs[name]


def _texts(column: pa.Array):
    return (x.as_py() or "" for x in column)


def encode_texts(docs: DataFrame, vocabulary: list[bytes], into: str = "token_ids") -> DataFrame:
    """Add the array column ``into`` with the ids of column ``text``; a column of that name is replaced."""
    shared, name = _share(vocabulary)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(shared, name)
        found = [codec.encode(text) for text in _texts(texts)]
        ends = np.cumsum([0, *(len(x) // 4 for x in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return docs.withColumn(into, ids("text"))


def decode_ids(rows: DataFrame, vocabulary: list[bytes], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the binary column ``into`` with the bytes of the ids; null ids count as none."""
    shared, name = _share(vocabulary)

    @F.arrow_udf(T.BinaryType())
    def decoded(lists: pa.Array) -> pa.Array:
        codec = _codec(shared, name)
        return pa.array([codec.decode(np.array(x.as_py() or [], int)) for x in lists], pa.binary())

    return rows.withColumn(into, decoded(ids))


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document of a folder of tables.

    The vocabulary defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    shared, name = _share(read_vocabulary(path))
    kind = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                         T.StructField("decoded_sha256", T.StringType())])

    @F.arrow_udf(kind)
    def digests(texts: pa.Array) -> pa.Array:
        codec, rows = _codec(shared, name), []
        for text in _texts(texts):
            ids = codec.encode(text)
            back = codec.decode(np.frombuffer(ids, "<u4"))
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest()))
        count, ids, back = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(count, pa.int64()), pa.array(ids, pa.string()), pa.array(back, pa.string())],
                                          names=kind.names)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("_d")).select("doc_id", "_d.*")
