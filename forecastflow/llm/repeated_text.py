"""Removal of passages that an earlier document already has, by sorting suffixes in parallel.

Two equal strings of ``LENGTH`` bytes hold the same smallest gram (a short
substring, ordered by hash). So the text is cut into stretches of neighbouring
strings that share their smallest gram, and stretches are dealt out by it. All
occurrences of a string meet in one task, wherever they stand.

There, bucket-pointer refinement groups the strings: buckets of equal first
bytes are refined by the buckets of the positions that follow them, and each
pass uses the buckets that the last one refined, so the compared length doubles.
The smallest document of a bucket keeps its string; others lose those bytes.

A stretch that one task finds in several documents is sent on only for the first
of them, so a passage in a third of all documents costs a row per task.

Text is handled as UTF-8 bytes and judged as it was given, not as it is after
removals. Null or empty texts and those shorter than ``LENGTH`` stay as they are.
Repetition within a document is left alone, as are repeated rows of one doc_id.
A document without an id comes after all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 50                  # bytes of a repeated string
GRAM = 16                    # bytes of the grams that strings are dealt out by
WORD = 8                     # bytes of the first buckets
SLICE_BYTES = 4_000_000      # text handled at a time
PART_BYTES = 10_000_000      # text behind the stretches of one part; they overlap, so they take about four times this
WITHOUT_ID = (1 << 63) - 1
STRETCH = pa.schema([("length", pa.uint8()), ("gram", pa.uint8()), ("doc", pa.int64()), ("copy", pa.int32()),
                     ("start", pa.int32()), ("end", pa.int32())])
SPAN = ["doc", "copy", "start", "end"]


def words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number."""
    return np.ndarray((max(len(data) - WORD + 1, 0),), dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)


def gram_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of grams, given by their two words."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) ^ (second + np.uint64(0x7F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def gathered(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The given substrings as an Arrow array."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    at = np.repeat((starts - offsets[:-1]).astype(np.int32), lengths) + np.arange(offsets[-1], dtype=np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def stretches(data: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings, place of the smallest gram and its hash, for each run of strings that share that gram.

    ``whole`` tells at which positions of ``data`` a string starts that doesn't leave its document.
    """
    word = words(np.append(data, np.zeros(LENGTH + WORD, dtype=np.uint8)))
    n = len(data) + LENGTH - GRAM
    hashes = gram_hashes(word[:n], word[GRAM - WORD:GRAM - WORD + n])
    # Word starts lie apart, so preferring them gives fewer and longer stretches.
    hashes = hashes >> np.uint64(1) | (word[:n] >> np.uint64(56) != 0x20).astype(np.uint64) << np.uint64(63)
    # The position in the low bits makes the first of equal grams the smallest.
    least, width = hashes & ~np.uint64(0xFFFFFF) | np.arange(n, dtype=np.uint64), 1
    while width < LENGTH - GRAM + 1:
        step = min(width, LENGTH - GRAM + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    gram = (least[:len(whole)] & np.uint64(0xFFFFFF)).astype(np.int32)
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (gram[1:] != gram[:-1])
    starts = np.flatnonzero(opens)
    counts = np.add.reduceat(whole, starts, dtype=np.int64) if len(starts) else np.zeros(0, dtype=np.int64)
    return starts, counts, gram[starts], hashes[gram[starts]]


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal spans of each document from spans in order of document and start, where touching ones are joined."""
    if not len(doc):
        return doc, start, end
    shift = doc.astype(np.int64) << 32
    reach = np.maximum.accumulate(shift + end)
    opens = np.append(True, shift[1:] + start[1:] > reach[:-1])
    return doc[opens], start[opens], (reach[np.append(np.flatnonzero(opens)[1:] - 1, len(doc) - 1)] & 0xFFFFFFFF).astype(end.dtype)


def dealt(texts: pa.Array, docs: np.ndarray, copies: np.ndarray, n_parts: int):
    """(part, text, stretches) of some documents. Spans already known to be repeated have a length of 0, thus no text."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.zeros(0, dtype=np.uint8)
    for low in range(int(offsets[0]), int(offsets[-1]), SLICE_BYTES):
        high = min(low + SLICE_BYTES, int(offsets[-1]))
        edges = np.zeros(high - low + 1, dtype=np.int32)
        np.add.at(edges, np.clip(np.maximum(offsets[:-1], offsets[1:] - LENGTH + 1) - low, 0, high - low), 1)
        np.add.at(edges, np.clip(offsets[1:] - low, 0, high - low), -1)
        near = data[low:min(high + LENGTH - 1, int(offsets[-1]))]
        starts, counts, grams, hashes = stretches(near, np.cumsum(edges[:-1]) == 0)
        if not len(starts):
            continue
        strings = gathered(near, starts, counts + LENGTH - 1)
        row = np.searchsorted(offsets, starts + low, side="right") - 1
        string = strings.dictionary_encode().indices.to_numpy()
        first = np.full(string.max() + 1, WITHOUT_ID)
        np.minimum.at(first, string, docs[row])
        begin = starts + low - offsets[row]
        known = docs[row] > first[string]
        at, start, end = merged(row[known], begin[known], begin[known] + counts[known] + LENGTH - 1)
        sent = np.flatnonzero(~known)
        part = np.append(hashes[sent], docs[at].view(np.uint64)) % np.uint64(n_parts)
        order = np.argsort(part, kind="stable")
        lengths = np.append(counts[sent] + LENGTH - 1, np.zeros(len(at), dtype=np.int64))[order]
        columns = [lengths, *(np.concatenate(pair)[order] for pair in (
            (grams[sent] - starts[sent], np.zeros(len(at))), (docs[row[sent]], docs[at]), (copies[row[sent]], copies[at]),
            (begin[sent], start), (np.zeros(len(sent)), end)))]
        table = pa.table([pa.array(column.astype(field.type.to_pandas_dtype())) for column, field in zip(columns, STRETCH)], schema=STRETCH)
        text = gathered(near, np.append(starts[sent], np.zeros(len(at), dtype=np.int64))[order], lengths)
        edges = np.append(0, np.cumsum(lengths))
        ends = np.flatnonzero(np.diff(part[order], append=n_parts)) + 1
        for start, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
            yield int(part[order[start]]), text.buffers()[2][int(edges[start]):int(edges[end])], table.slice(start, end - start)


def packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def string_buckets(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Numbers for all positions of ``data``, equal where the next ``length`` bytes are equal.

    Positions with fewer bytes left have a number without meaning.
    """
    bucket = np.unique(words(np.append(data, np.zeros(WORD - 1, dtype=np.uint8))), return_inverse=True)[1].astype(np.int64)
    depth = WORD
    while depth < length:
        step = min(depth, length - depth)
        shared = np.flatnonzero(np.bincount(bucket)[bucket] > 1)      # a bucket of one needs no refinement
        if not len(shared):
            break
        later = bucket[np.minimum(shared + step, len(bucket) - 1)]
        bucket[shared] = np.unique(bucket[shared] << 32 | later, return_inverse=True)[1] + bucket.max() + 1
        depth += step
    return bucket


def repeated_in(text: bytes, part: pa.Table) -> pa.Table:
    """Spans (doc, copy, start, end) of one part's stretches that an earlier document has. ``text`` joins their strings."""
    held = part.to_pandas()
    spans, sent = [held.loc[held["length"] == 0, SPAN]], held[held["length"] > 0].reset_index(drop=True)
    if len(sent):
        offsets = np.append(0, np.cumsum(sent["length"].to_numpy(dtype=np.int32))).astype(np.int32)
        encoded = pa.BinaryArray.from_buffers(pa.binary(), len(sent), [None, pa.py_buffer(offsets), pa.py_buffer(text)]).dictionary_encode()
        strings, string, doc = encoded.dictionary, encoded.indices.to_numpy(), sent["doc"].to_numpy()
        first = np.full(len(strings), WITHOUT_ID)
        np.minimum.at(first, string, doc)
        known = doc > first[string]
        holders = sent.assign(string=string, end=sent["start"] + sent["length"])
        spans.append(holders.loc[known, SPAN])

        # Only strings that share their smallest gram with another one can share more.
        offsets, data = np.frombuffer(strings.buffers()[1], dtype=np.int32), np.frombuffer(strings.buffers()[2], dtype=np.uint8)
        place = np.zeros(len(strings), dtype=np.int64)
        place[string] = sent["gram"].to_numpy()
        word, place = np.ndarray((len(data) - WORD + 1,), dtype=">u8", buffer=data, strides=(1,)), place + offsets[:-1]
        _, gram, counts = np.unique(gram_hashes(*[word[place + at].astype(np.uint64) for at in (0, GRAM - WORD)]),
                                    return_inverse=True, return_counts=True)
        shared = np.flatnonzero(counts[gram] > 1)
        shared = shared[np.argsort(gram[shared], kind="stable")]
        before = np.cumsum(np.diff(offsets)[shared])[np.searchsorted(gram[shared], gram[shared])] // SLICE_BYTES     # strings of one gram stay together
        for chosen in np.split(shared, np.flatnonzero(np.diff(before)) + 1) if len(shared) else []:
            lengths = np.diff(offsets)[chosen]
            bucket = string_buckets(np.frombuffer(gathered(data, offsets[chosen], lengths).buffers()[2], dtype=np.uint8))
            ends = np.cumsum(lengths)
            owner = np.repeat(np.arange(len(chosen)), lengths)
            at = np.flatnonzero(ends[owner] - np.arange(len(owner)) >= LENGTH)
            owner, bucket = owner[at], bucket[at]
            least = np.full(bucket.max() + 1, WITHOUT_ID)
            np.minimum.at(least, bucket, first[chosen[owner]])
            earlier = least[bucket] < first[chosen[owner]]
            inside = (at - (ends - lengths)[owner])[earlier]
            of, start, end = merged(owner[earlier], inside, inside + LENGTH)
            pairs = pd.DataFrame({"string": chosen[of], "from": start, "to": end}).merge(holders[~known], on="string")
            spans.append(pairs.assign(end=pairs["start"] + pairs["to"], start=pairs["start"] + pairs["from"])[SPAN])
    return pa.Table.from_pandas(pd.concat(spans), pa.schema([STRETCH.field(name) for name in SPAN]), preserve_index=False)


def repeated_spans(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Spans (doc, copy, start, end) of bytes that an earlier document has; they may overlap.

    ``docs`` has doc (its place among documents), copy (a hash that tells rows
    of one doc apart) and text.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = int(size // part_bytes) + 1

    def deal(batches):
        for batch in batches:
            texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
            for part, text, table in dealt(texts, batch["doc"].to_numpy(), batch["copy"].to_numpy(), n_parts):
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "text": [zstandard.compress(text, 6)],
                                                  "stretches": [packed(table)]})

    def repeated(group: pa.Table) -> pa.Table:
        return repeated_in(b"".join(zstandard.decompress(data.as_buffer()) for data in group["text"]),
                           pa.concat_tables([pa.ipc.open_stream(data.as_buffer()).read_all() for data in group["stretches"]]))

    return docs.select("doc", "copy", "text").mapInArrow(deal, "part int, text binary, stretches binary").groupBy("part").applyInArrow(
        repeated, "doc long, copy int, start int, end int")


def without_repeats(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Documents (doc_id, text) with the bytes that are left of them.

    Columns: doc_id, n_bytes, spans (array of start and end, the maximal removed runs), kept (binary).
    """
    doc_id = F.col("doc_id").cast("long")
    docs = docs.select("doc_id", F.coalesce(doc_id, F.lit(WITHOUT_ID)).alias("doc"), F.hash("text").alias("copy"), "text")
    spans = repeated_spans(docs, part_bytes).groupBy("doc", "copy").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def small(batches):
        for batch in batches:
            texts = [zstandard.compress(text.as_buffer() or b"", 3) for text in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["doc"], batch["copy"], pa.array(texts, pa.binary())], names=names)

    def cut(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch["text"], batch["spans"]):
                data, runs = memoryview(zstandard.decompress(text.as_buffer())), []
                sizes.append(len(data))
                if found.is_valid:
                    start, end = (found.values.field(name).to_numpy() for name in ("start", "end"))
                    _, start, end = merged(np.zeros(len(start), dtype=np.int64), start, end)
                    runs = list(zip(start.tolist(), end.tolist()))
                edges = [0, *(edge for run in runs for edge in run), len(data)]
                removed.append([{"start": start, "end": end} for start, end in runs])
                kept.append(b"".join(data[start:end] for start, end in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, batch["spans"].type), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "doc", "copy", "text"]
    texts = docs.select(names).mapInArrow(small, f"doc_id {id_type}, doc long, copy int, text binary")      # half as much to shuffle
    return texts.join(spans, ["doc", "copy"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")


def document_remains(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once it has lost the passages of documents before it."""
    left = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
