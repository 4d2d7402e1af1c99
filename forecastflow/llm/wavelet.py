"""Token ids in compressed files that can be searched: a wavelet matrix per shard.

A shard holds the ids of consecutive documents as bit planes, from the highest
bit to the lowest. Each plane sorts the ids stably by its bit for the next one.
Planes are compressed in blocks, and the file has the number of ones before each
block. So any id can be read, counted up to a position, or found by its
occurrence from one or two blocks per plane, without unpacking the shard.

Shards follow the order of doc_id, nulls first. A null or empty text has only
its end id. Repeated rows are stored as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from forecastflow.llm.storage import stored
from forecastflow.llm.tokens import default_tokenizer, token_ids

SHARD_TOKENS = 4_000_000
BLOCK_BYTES = 1 << 14     # of a bit plane, compressed on their own


class WaveletMatrix:
    """Ids below 2 ** (number of planes), as bit planes in blocks.

    ``zeros`` has how many bits of each plane are 0, ``ones`` how many are 1
    before each block and at the end, and ``block(plane, i)`` gives packed bits.
    """

    def __init__(self, n: int, zeros: list[int], ones: np.ndarray, block: Callable[[int, int], np.ndarray]):
        self.n, self.zeros, self.ones, self.block = n, zeros, ones, block

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        n_planes = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if n_planes <= 16 else np.uint32)
        planes, zeros = [], []
        for bit in reversed(range(n_planes)):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            low = np.compress(~ones, ids)
            zeros.append(len(low))
            ids = np.concatenate([low, np.compress(ones, ids)])
        starts = np.arange(0, len(planes[0]), BLOCK_BYTES)
        ones = [np.cumsum(np.add.reduceat(np.bitwise_count(plane), starts, dtype=np.int64)) if len(starts) else [] for plane in planes]
        return cls(len(ids), zeros, np.array([[0, *counts] for counts in ones], dtype=np.int64),
                   lambda plane, i: planes[plane][i * BLOCK_BYTES:(i + 1) * BLOCK_BYTES])

    def to_bytes(self) -> bytes:
        """The file: 64-bit numbers (length, planes, blocks of a plane, zeros, ones, where each block ends), then compressed blocks."""
        n_planes, n_blocks = self.ones.shape[0], self.ones.shape[1] - 1
        pack = zstandard.ZstdCompressor(level=1).compress
        blocks = [pack(self.block(plane, i).tobytes()) for plane in range(n_planes) for i in range(n_blocks)]
        header = np.concatenate([[self.n, n_planes, n_blocks], self.zeros, self.ones.ravel(), np.cumsum(list(map(len, blocks)))])
        return header.astype("<i8").tobytes() + b"".join(blocks)

    @classmethod
    def opened(cls, read: Callable[[int, int], bytes]) -> WaveletMatrix:
        """The matrix in a file, where ``read(start, size)`` gives a part. Blocks are read when they are needed."""
        numbers = lambda start, size: np.frombuffer(read(8 * start, 8 * size), dtype="<i8")
        n, n_planes, n_blocks = numbers(0, 3).tolist()
        rest = numbers(3, n_planes * (2 + 2 * n_blocks))
        zeros, ones, ends = np.split(rest, [n_planes, n_planes * (2 + n_blocks)])
        ends, start = [0, *ends.tolist()], 8 * (3 + len(rest))

        @lru_cache(maxsize=256)
        def block(plane: int, i: int) -> np.ndarray:
            at = plane * n_blocks + i
            return np.frombuffer(zstandard.decompress(read(start + ends[at], ends[at + 1] - ends[at])), dtype=np.uint8)

        return cls(n, zeros.tolist(), ones.reshape(n_planes, -1), block)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        return cls.opened(lambda start, size: data[start:start + size])

    def ids(self) -> np.ndarray:
        """All ids in order."""
        n_planes, n_blocks = self.ones.shape[0], self.ones.shape[1] - 1
        below = np.zeros(self.n, dtype=np.uint16 if n_planes <= 16 else np.uint32)
        for bit, plane in enumerate(reversed(range(n_planes if n_blocks else 0))):
            packed, zeros = np.concatenate([self.block(plane, i) for i in range(n_blocks)]), self.zeros[plane]
            ones = np.unpackbits(packed, count=self.n).view(bool)
            ids = np.empty_like(below)
            ids[np.flatnonzero(~ones)] = below[:zeros]
            ids[np.flatnonzero(ones)] = below[zeros:] | below.dtype.type(1 << bit)
            below = ids
        return below

    def _rank(self, plane: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        block, rest = divmod(at, 8 * BLOCK_BYTES)
        count = int(self.ones[plane, block])
        if rest:
            bits = self.block(plane, block)
            count += int(np.bitwise_count(bits[:rest // 8]).sum(dtype=np.int64))
            if rest % 8:
                count += int(bits[rest // 8] >> 8 - rest % 8).bit_count()
        return count

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            before = self._rank(plane, at)
            one = self._rank(plane, at + 1) - before
            value = value << 1 | one
            at = zeros + before if one else at - before
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        start = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._rank(plane, start), self._rank(plane, end)
            one = token >> len(self.zeros) - 1 - plane & 1
            start, end = (zeros + ones[0], zeros + ones[1]) if one else (start - ones[0], end - ones[1])
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        if token >> len(self.zeros):
            return 0
        start, end = self._range(token, end)
        return end - start

    def select(self, token: int, occurrence: int) -> int:
        """The position of an occurrence of ``token``, counted from 0."""
        if not 0 <= occurrence < self.rank(token, self.n):
            raise IndexError(f"token {token} has no occurrence {occurrence}")
        low, high = 0, self.n       # the smallest end with more occurrences before it
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > occurrence else (middle + 1, high)
        return low - 1


def write_shards(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """A table of shards (part, shard, doc_ids, lengths, tokens), where ``tokens`` has the file of a wavelet matrix.

    Parts and the shards in them follow the order of doc_id.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def shards(batches):
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def close():
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "doc_ids": doc_ids, "lengths": [len(ids) for ids in held],
                "tokens": WaveletMatrix.of(np.concatenate(held)).to_bytes()}], schema)

        for batch in batches:
            schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(batch["doc_id"].type)),
                                ("lengths", pa.list_(pa.int64())), ("tokens", pa.binary())])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_ids(tokenizer, batch["text"], end_id)):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
                if size >= SHARD_TOKENS:
                    yield close()
                    doc_ids, held, size, shard = [], [], 0, shard + 1
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(
        shards, f"part int, shard int, doc_ids array<{id_type}>, lengths array<long>, tokens binary"), "token-shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from its shard."""
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = stored(shards.select("part", "shard", size.alias("size")), "shard-sizes")
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    # One row per part is ordered in a single task; the shards of a part stay in it.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(W.orderBy("part")).alias("part_start"))
    starts = sizes.withColumn("inside", before(W.partitionBy("part").orderBy("shard"))).join(parts, "part").select(
        "part", "shard", (F.col("part_start") + F.col("inside")).alias("start"))

    def documents(batches):
        for batch in batches:
            for row in range(len(batch)):
                lengths = batch["lengths"][row].values.to_numpy()
                ids = WaveletMatrix.from_bytes(batch["tokens"][row].as_py()).ids().astype("<u4")
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[end - n:end]) for n, end in zip(lengths.tolist(), ends.tolist())]
                place = [pa.array(np.full(len(lengths), batch[name][row].as_py(), dtype=np.int32)) for name in ("part", "shard")]
                yield pa.RecordBatch.from_arrays(
                    [*place, batch["doc_ids"][row].values, pa.array(ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                    names=["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    read = shards.mapInArrow(documents, f"part int, shard int, doc_id {id_type}, inside long, n_tokens long, ids_crc32 long")
    return read.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the corpus as searchable token files and lists every document as the files give it back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return read_shards(write_shards(docs, tokenizer or default_tokenizer(), end_id=2))
