"""Packing documents into sequences of fixed token length.

Only the number of documents of every length matters for a packing, and there
are no more lengths than tokens in a sequence. So the plan is made from that
histogram, whatever the size of the corpus:

1. Large lengths are put in groups of about equal counts, and each group counts
   as its largest length. With so few sizes the best filled configurations are
   found directly and used as often as the counts allow.
2. Actual documents take the places of the rounded ones, which frees some room.
3. Small documents go, largest first, where they fit best; new sequences are
   opened only when none has room.

Documents are then numbered within their length, and a number leads to a place.

Each document ends with an end token, so a null or empty text has one token.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict, deque

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from forecastflow.llm.storage import stored
from forecastflow.llm.tokens import default_tokenizer, token_ids

SEQUENCE_TOKENS = 2048
GROUPS = 128
ROWS_PER_RANGE = 2000
PIECE = "piece int, start long, length long, ids_crc32 long"


class Plan:
    """Places for documents of every length, as runs of equally filled sequences.

    A run is (first sequence, how many, tokens used). ``places`` has a row
    (length, first number, sequence of that number, offset) for each run of
    documents; numbers count the documents of one length from zero.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.places: list[tuple[int, int, int, int]] = []
        self.n_sequences = 0
        self.taken: dict[int, int] = defaultdict(int)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)   # free tokens -> (first sequence, how many)
        self.free: list[int] = []                                         # the keys of runs, sorted
        small = capacity // 4
        self.place_large({n: c for n, c in counts.items() if n > small})
        for length in sorted((n for n in counts if n <= small), reverse=True):
            self.place_small(length, counts[length])

    def put(self, length: int, first: int, n: int, offset: int) -> None:
        self.places.append((length, self.taken[length], first, offset))
        self.taken[length] += n

    def leave(self, free: int, first: int, n: int) -> None:
        if free and n:
            if free not in self.runs:
                insort(self.free, free)
            self.runs[free].append((first, n))

    def place_large(self, counts: dict[int, int]) -> None:
        lengths = np.array(sorted(counts), dtype=np.int64)
        if not len(lengths):
            return
        n_of = np.array([counts[n] for n in lengths.tolist()], dtype=np.int64)
        group = (np.cumsum(n_of) - n_of // 2 - 1) * GROUPS // n_of.sum()
        members = [deque([int(n), counts[int(n)]] for n in lengths[group == g][::-1]) for g in np.unique(group)]
        # Size 0 stands for a place left empty.
        sizes = np.array([0, *(m[0][0] for m in members)])
        left = np.array([n_of.sum(), *(sum(c for _, c in m) for m in members)])
        while left[1:].any():
            largest = int(np.flatnonzero(left)[-1])
            left[largest] -= 1
            fill = sizes[:, None] + sizes[None, :]
            possible = (left > 0)[:, None] & (left > 0)[None, :] & (fill <= self.capacity - sizes[largest])
            possible[np.arange(1, len(left)), np.arange(1, len(left))] &= left[1:] > 1
            i, j = np.unravel_index(np.argmax(np.where(possible, fill, -1)), fill.shape)
            left[largest] += 1
            chosen = [g for g in (largest, int(i), int(j)) if g]
            n = min(int(left[g]) // chosen.count(g) for g in chosen)
            for g in chosen:
                left[g] -= n
            self.substitute([members[g - 1] for g in chosen], n)

    def substitute(self, groups: list[deque], n: int) -> None:
        """Fill ``n`` sequences with a document of each group, longest first."""
        taken = []
        for group in groups:
            need, parts = n, []
            while need:
                length, have = group[0]
                parts.append([length, min(need, have)])
                need -= parts[-1][1]
                group[0][1] -= parts[-1][1]
                if not group[0][1]:
                    group.popleft()
            taken.append(deque(parts))
        while n:
            same = min(parts[0][1] for parts in taken)
            used = 0
            for parts in taken:
                self.put(parts[0][0], self.n_sequences, same, used)
                used += parts[0][0]
                parts[0][1] -= same
                if not parts[0][1]:
                    parts.popleft()
            self.leave(self.capacity - used, self.n_sequences, same)
            self.n_sequences += same
            n -= same

    def place_small(self, length: int, count: int) -> None:
        while count:
            at = bisect_left(self.free, length)
            if at == len(self.free):
                first, n = self.n_sequences, -(-count // (self.capacity // length))
                self.n_sequences += n
                free = self.capacity
            else:
                free = self.free[at]
                first, n = self.runs[free].pop()
                if not self.runs[free]:
                    del self.runs[free], self.free[at]
            used = min(n, count)
            self.put(length, first, used, self.capacity - free)
            self.leave(free - length, first, used)
            self.leave(free, first + used, n - used)
            count -= used


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents cut to at most ``capacity`` tokens, short piece first."""

    def pieces(batches):
        for batch in batches:
            rows = []
            for row, ids in enumerate(token_ids(tokenizer, batch["text"], end_id)):
                ids, start = ids.astype("<u4", copy=False), 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            row, piece, start, length, crc = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def packed(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """A row per piece of every document, with its ``sequence_id`` and its ``offset`` there."""
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(Plan(counts, capacity).places), dtype=np.int64).reshape(-1, 4)

    # Numbers within a length are counted inside hash ranges of bounded size, then moved by earlier ranges.
    bits = [max(1, (counts.get(n, 0) // ROWS_PER_RANGE).bit_length()) for n in range(capacity + 1)]
    ranged = pieces.withColumn("key", F.xxhash64("doc_id", "piece", "ids_crc32")).withColumn(
        "key_range", F.call_function("shiftrightunsigned", "key", 64 - F.element_at(F.lit(bits), F.col("length").cast("int") + 1)))
    earlier = W.partitionBy("length").orderBy("key_range").rowsBetween(W.unboundedPreceding, -1)
    before = ranged.groupBy("length", "key_range").agg(F.count("*").alias("n")).select(
        "length", "key_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(W.partitionBy("length", "key_range").orderBy("key", "doc_id", "piece")) - 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys = places[:, 0] << 44 | places[:, 1]
        at = places[np.searchsorted(keys, length.to_numpy() << 44 | number.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + number.to_numpy() - at[:, 1], "offset": at[:, 3]})

    numbered = ranged.withColumn("inside", inside).join(before, ["length", "key_range"])
    return numbered.withColumn("at", place("length", F.col("inside") + F.col("before"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def document_packing(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies when the corpus is packed for training at 2048 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return packed(docs, tokenizer or default_tokenizer())
