"""How the tokens of two tokenizers correspond, learned from a whole corpus.

Both tokenizers cut the same bytes. Wherever tokens of both end at the same
byte, a group ends, and tokens that share a group are linked. A pair of token
ids counts once for each document that links it.

Every distinct text is handled once, however many documents hold it: texts are
shuffled whole, and counts of pairs are weighted by the number of copies. The
measures of a text are then joined to its documents.

Neither tokenizer joins text across a space between two visible characters, so
the pieces between such spaces are aligned once per worker and looked up after
that. The most frequent pairs are known to all tasks, as their number is fixed;
the counts of others are joined to the texts that hold them.

A null or empty text has no tokens, nor has one whose tokens don't give back its
bytes (for example, if it holds the mark that the second tokenizer uses for
spaces). Their measures are 0. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecastflow.llm.storage import most_frequent, stored
from forecastflow.llm.tokens import default_tokenizer

SLICE_BYTES = 4_000_000         # text handled at a time
MAX_REMEMBERED = 500_000        # pieces that a worker keeps; beyond this it starts afresh
SHARED_PAIRS = 1 << 20          # pairs whose counts every task holds
HELD_PAIRS = 8_000_000          # counts a task gathers before it adds them up
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_tokens(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes of a byte-level tokenizer's ids. Visible bytes stand for themselves, others for characters from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(byte): byte for byte in visible}
    byte_of |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)).difference(visible)))}
    return {i: bytes(map(byte_of.get, token)) for token, i in tokenizer.get_vocab().items() if all(map(byte_of.__contains__, token))}


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of a sentence-piece model's ids."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of consecutive ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Aligner:
    """Remembers pieces of text by number: their measures, their groups as text and the pairs of ids that they link."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True         # their strings in a text are ordinary text
        self.a_bytes, self.b_bytes = byte_level_tokens(self.a), piece_tokens(self.b)
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, dtype=np.int64)
        self.a_sizes[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.width = max(len(self.a_sizes), len(self.b_sizes))
        self.names = pa.array([f"{i}{after}" for after in ",|;" for i in range(self.width)])
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.measures, self.pairs, self.starts = np.zeros((0, len(MEASURES)), dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a space and the text in both tokenizers, or None where they don't give back its bytes."""
        a, b = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, self.b.encode(text, num_threads=1)
        whole = f" {text}".encode()
        same = text and b"".join(map(self.a_bytes.get, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
        return (np.array(a), np.array(b)) if same else None

    def add(self, pieces: list[str]) -> list[int] | None:
        """Align pieces that a space parts, in one go; their numbers, or None if their text has no tokens."""
        if (tokens := self.tokens(" ".join(pieces))) is None:
            return None
        a, b = tokens
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        n_a, n_b = np.bincount(a_group), np.bincount(b_group)
        edges = np.searchsorted(ends, np.cumsum([len(piece.encode()) + 1 for piece in pieces])) + 1     # groups up to the end of each piece
        of_pieces = lambda counts: np.diff(np.append(0, np.cumsum(counts))[edges], prepend=0)

        b_first = np.cumsum(n_b) - n_b
        linked = a.repeat(n_b[a_group]) * len(self.b_sizes) + b[spread(b_first[a_group], n_b[a_group])]
        # The ids of each group as text, those of the first tokenizer before the others.
        last = lambda group: np.append(group[1:] != group[:-1], True)
        order = np.argsort(np.append(a_group * 2, b_group * 2 + 1), kind="stable")
        names = self.names.take(pa.array(np.append(a + self.width * last(a_group), b + 2 * self.width * last(b_group))[order]))
        text, offsets = names.buffers()[2].to_pybytes(), np.frombuffer(names.buffers()[1], dtype=np.int32)
        text_ends = offsets[np.cumsum(of_pieces(n_a + n_b))].tolist()

        number = len(self.measures)
        self.groups += [text[start:end - 1] for start, end in zip([0, *text_ends], text_ends)]
        self.measures = np.append(self.measures, np.stack([of_pieces(n_a), of_pieces(n_b), np.diff(edges, prepend=0), of_pieces(n_a * n_b)], axis=1), axis=0)
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(of_pieces(n_a * n_b)))
        self.pairs = np.append(self.pairs, linked)
        return list(range(number, len(self.measures)))

    def numbers(self, texts: pa.Array) -> list[np.ndarray]:
        """For every text, the numbers of the pieces that it consists of; none for a text without tokens."""
        if len(self.measures) > MAX_REMEMBERED:
            self.forget()
        split = pc.split_pattern(texts, " ")
        pieces = split.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in self.place]
        # Pieces next to other white space depend on their neighbours: their texts are aligned whole.
        plain = [piece for piece in new if piece and "▁" not in piece and not (piece[0].isspace() or piece[-1].isspace())]
        self.place.update(zip(new, repeat(-1)))
        if plain:
            self.place.update(zip(plain, self.add(plain) or repeat(-1)))
        at = np.fromiter(map(self.place.get, distinct), dtype=np.int64, count=len(distinct))[pieces.indices.to_numpy()]
        found = np.split(at, np.cumsum(pc.list_value_length(split).to_numpy())[:-1])
        for i in np.unique(np.repeat(np.arange(len(found)), list(map(len, found)))[at < 0]).tolist():
            found[i] = np.array(self.add([texts[i].as_py()]) or [], dtype=np.int64)
        return found

    def links(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that some pieces link, and how many each piece has."""
        sizes = self.starts[pieces + 1] - self.starts[pieces]
        return self.pairs[spread(self.starts[pieces], sizes)], sizes


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The two tokenizers with what they remember, kept by a Python worker from task to task."""
    return Aligner(a_path, b_path)


def slices(batches, column: str, limit: int):
    """Record batches cut into slices of about ``limit`` bytes in a column."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // limit
        starts = np.flatnonzero(np.diff(ends, prepend=-1))
        for start, end in zip(starts.tolist(), np.append(starts[1:], len(batch)).tolist()):
            yield batch.slice(start, end - start)


def packed(ordered: np.ndarray) -> bytes:
    """Ascending numbers as compressed bytes: the steps between them, lowest bytes first."""
    return zstandard.compress(np.diff(ordered, prepend=0).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())


def summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order with the sums of their counts."""
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def linked_texts(texts: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align every distinct text (digest, text, copies): its measures, a digest of its groups, and the pairs it links."""

    def aligned(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            known = aligner(a_path, b_path)
            numbers = known.numbers(batch["text"])
            pairs, sizes = known.links(np.concatenate(numbers))
            text = np.repeat(np.repeat(np.arange(len(numbers)), list(map(len, numbers))), sizes)
            ordered = np.sort(text << 40 | pairs)      # a pair of ids takes less than 40 bits
            ends = np.searchsorted(ordered, np.arange(1, len(numbers)) << 40)
            measures = np.array([known.measures[of].sum(axis=0) for of in numbers]).T
            groups = [hashlib.sha256(b";".join(map(known.groups.__getitem__, of.tolist()))).hexdigest() if len(of) else "" for of in numbers]
            yield pa.RecordBatch.from_arrays(
                [batch["digest"], batch["copies"], *map(pa.array, measures), pa.array(groups),
                 pa.array([packed(part) for part in np.split(ordered & (1 << 40) - 1, ends)], pa.binary())],
                names=["digest", "copies", *MEASURES, "groups_sha256", "links"])

    return texts.mapInArrow(aligned, "digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary")


def pair_counts(linked: DataFrame) -> DataFrame:
    """(pair, n): how many documents link each pair of ids."""

    def counted(batches):
        pairs, counts, held = [], [], 0
        for batch in slices(batches, "links", SLICE_BYTES):
            for links, copies in zip(batch["links"].to_pylist(), batch["copies"].to_pylist()):
                linked = unpacked(links)
                pairs.append(linked[np.diff(linked, prepend=-1) > 0])
                counts.append(np.full(len(pairs[-1]), copies))
                held += len(pairs[-1])
            if held > HELD_PAIRS:
                pairs, counts = ([part] for part in summed(np.concatenate(pairs), np.concatenate(counts)))
                if (held := len(pairs[0])) > HELD_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(counts[0])], names=["pair", "n"])
                    pairs, counts, held = [], [], 0
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, summed(np.concatenate(pairs), np.concatenate(counts)))), names=["pair", "n"])

    return linked.select("copies", "links").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def link_sums(linked: DataFrame, counts: DataFrame, n_b: int) -> DataFrame:
    """(digest, n_best, count_sum) of every text from the counts (pair, n) of its links; ``n_b`` is the size of the second vocabulary."""
    best = counts.groupBy(F.expr(f"pair div {n_b}").alias("a")).agg(F.max("n").alias("n")).toPandas()     # a row per id
    most = np.zeros(best["a"].max() + 1 if len(best) else 0, dtype=np.int64)
    most[best["a"]] = best["n"]
    shared = most_frequent(counts, SHARED_PAIRS).toPandas().sort_values("pair")
    values = linked.sparkSession.sparkContext.broadcast(
        (np.append(shared["pair"], np.iinfo(np.int64).max), np.append(shared["n"], 0), most))

    def added(batches):
        known_pairs, known_counts, most = values.value
        for batch in slices(batches, "links", SLICE_BYTES // 8):
            links = [unpacked(data) for data in batch["links"].to_pylist()]
            pairs, ends = np.concatenate(links), np.cumsum(list(map(len, links)))
            at = np.searchsorted(known_pairs, pairs)
            found, highest = known_pairs[at] == pairs, most[pairs // n_b]
            n = np.where(found, known_counts[at], 0)
            of_texts = lambda values: np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)
            others = pa.ListArray.from_arrays(np.append(0, np.cumsum(of_texts(~found))).astype(np.int32), pa.StructArray.from_arrays(
                [pa.array(pairs[~found]), pa.array(highest[~found])], names=["pair", "most"]))
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(of_texts(found & (n == highest))), pa.array(of_texts(n)), others],
                                             names=["digest", "n_best", "count_sum", "others"])

    sums = stored(linked.select("digest", "links").mapInArrow(
        added, "digest string, n_best long, count_sum long, others array<struct<pair: long, most: long>>"), "link-sums")
    rest = sums.select("digest", F.inline("others")).join(counts, "pair").groupBy("digest").agg(
        F.count_if(F.col("n") == F.col("most")).alias("more_best"), F.sum("n").alias("more_sum"))
    add = lambda total, more: (F.col(total) + F.coalesce(more, F.lit(0))).alias(total)
    return sums.join(rest, "digest", "left").select("digest", add("n_best", "more_best"), add("count_sum", "more_sum"))


def aligned_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Measures of the token alignment of every document (doc_id, text).

    Columns: doc_id, n_a and n_b (tokens of either tokenizer), n_groups,
    n_links, n_best (links whose count is the highest of their first id),
    count_sum (counts of all links added up) and groups_sha256 (a digest of the
    ids in their groups).
    """
    digest = F.sha2("text", 256).alias("digest")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.groupBy("text").agg(F.count("*").alias("copies")).select(digest, "text", "copies")
    linked = stored(linked_texts(texts, a_path, b_path), "linked-texts")
    sums = link_sums(linked, stored(pair_counts(linked), "pair-counts"), SentencePieceProcessor(model_file=b_path).vocab_size())
    measures = linked.join(sums, "digest").select("digest", *MEASURES, "n_best", "count_sum", "groups_sha256")
    return docs.select("doc_id", digest).join(measures, "digest").drop("digest")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """The corpus as a byte-level and a sentence-piece tokenizer cut it, side by side."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return aligned_documents(docs, default_tokenizer(), default_tokenizer("piece_bpe_32k.model"))
