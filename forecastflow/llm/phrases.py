"""Phrases of up to four words that occur together more often than their parts suggest, per language.

Words and phrases are counted level by level. A phrase can only be frequent if
both phrases that it has without its first and without its last word are, so a
level looks only at places where these two stand. Frequent phrases stay in
tables. Tasks get only a field of bits, of a fixed size at most, in which every
frequent phrase has set one: a phrase that shares its bit with another is
counted in vain, but none is missed. Words are counted as numbers of 32 bits, so
a phrase is two longs. Each task adds up what it finds before it is shuffled.

Of the frequent words, all tasks get a hash of 8 bytes each. They are counted
first: more than ``max_shared`` stop the job with a message that asks for a
higher ``min_count``.

A null language is ``und``. A null or empty text has no words. Repeated rows
count as often as they occur.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from forecastflow.llm.storage import stored

MAX_WORDS = 4               # words of the longest phrases
SLICE_BYTES = 500_000       # text handled at a time
MAX_SHARED = 20_000_000     # frequent words whose hashes every task may hold
HELD_COUNTS = 500_000       # counts a task gathers before it adds them up
PART_BITS, FIELD_BITS = 23, 30      # log2 of the bits of a field's parts, and of the largest field
MISSING = -1

# The kind of every byte: 0 stands in words, 1 parts words, 2 parts pieces.
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def slices(batches, limit: int = SLICE_BYTES):
    """(language, texts) of record batches with lang and text, cut into slices of about ``limit`` bytes."""
    for batch in batches:
        langs, texts = pc.fill_null(batch["lang"], "und"), pc.fill_null(batch["text"].cast(pa.large_string()), "")
        for lang in pc.unique(langs).to_pylist():
            own = texts.filter(pc.equal(langs, lang))
            ends = np.cumsum(pc.binary_length(own).to_numpy()) // limit
            starts = np.flatnonzero(np.diff(ends, prepend=-1))
            for start, end in zip(starts.tolist(), np.append(starts[1:], len(own)).tolist()):
                yield lang, own.slice(start, end - start)


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in turn, and the number of the piece that each stands in."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return pa.array([], pa.string()).dictionary_encode(), np.zeros(0, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    first = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
    kinds = KINDS[data]
    inside = kinds == 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    parts = kinds == 2
    parts[first] = True
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.py_buffer(LOWER[data[inside]]))
    return words.dictionary_encode(), np.cumsum(parts)[starts]


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over all documents (lang, text)."""

    def counted(batches):
        for lang, texts in slices(batches):
            words, _ = words_of(texts)
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), words.dictionary, pa.array(n)], names=["lang", "word", "n"])

    return docs.select("lang", "text").mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_hashes(lang: str, words: pa.Array, key: str) -> np.ndarray:
    """A number of 64 bits for each word of a language."""
    hashes = pd.util.hash_array(np.array([*words.to_pylist(), lang], dtype=object), hash_key=key, categorize=False)
    return (hashes[:-1] + hashes[-1] * np.uint64(3)).view(np.int64)


def word_numbers(lang: str, words: pa.Array, key: str, known: np.ndarray) -> np.ndarray:
    """The places of the words' hashes in ``known``, which is in order and has one more value at its end; else MISSING."""
    hashes = word_hashes(lang, words, key)
    at = np.searchsorted(known[:-1], hashes)
    return np.where((known[at] == hashes) & (at < len(known) - 1), at, MISSING).astype(np.int32)


def numbered_words(counts: DataFrame, min_count: int, max_shared: int) -> tuple[DataFrame, str, np.ndarray]:
    """Frequent words (id, lang, word, n), and the key and hashes by which :func:`word_numbers` finds their ids.

    No other word of the corpus has the hash of a frequent one: if any has, another key is taken.
    """
    frequent = counts.where(F.col("n") >= min_count)
    if (n := frequent.count()) > max_shared:
        raise ValueError(f"{n} frequent words are more than the {max_shared} that tasks may hold; raise min_count or max_shared")
    for attempt in itertools.count():
        key = f"{attempt:016}"

        def by_language(batches):
            for batch in batches:
                for lang in pc.unique(batch["lang"]).to_pylist():
                    yield lang, batch.filter(pc.equal(batch["lang"], lang))

        def hashed(batches):
            for lang, own in by_language(batches):
                yield pa.RecordBatch.from_arrays([pa.array(word_hashes(lang, own["word"], key))], names=["hash"])

        known = np.unique(frequent.mapInArrow(hashed, "hash long").toArrow()["hash"].to_numpy())
        place = counts.sparkSession.sparkContext.broadcast(np.append(known, 0))

        def numbered(batches):
            for lang, own in by_language(batches):
                ids = word_numbers(lang, own["word"], key, place.value)
                yield pa.RecordBatch.from_arrays([pa.array(ids), own["lang"], own["word"], own["n"]], names=["id", "lang", "word", "n"]).filter(
                    pa.array(ids != MISSING))

        words = stored(counts.select("lang", "word", "n").mapInArrow(numbered, "id int, lang string, word string, n long"), "frequent-words")
        place.unpersist()
        if words.count() == len(known):
            return words, key, np.append(known, 0)


def numbered_texts(docs: DataFrame, key: str, known: np.ndarray) -> DataFrame:
    """The documents as numbers of frequent words, with MISSING where a phrase can't go on."""
    place = docs.sparkSession.sparkContext.broadcast(known)

    def numbered(batches):
        for lang, texts in slices(batches):
            found, piece = words_of(texts)
            ids = word_numbers(lang, found.dictionary, key, place.value)[found.indices.to_numpy()]
            numbers = np.full(len(ids) + 1 + (piece[-1] if len(piece) else 0), MISSING, dtype=np.int32)
            numbers[np.arange(len(ids)) + piece] = ids
            numbers = numbers[np.append(True, (numbers[1:] != MISSING) | (numbers[:-1] != MISSING))]
            yield pa.RecordBatch.from_pydict({"numbers": [numbers.tobytes()]})

    texts = stored(docs.select("lang", "text").mapInArrow(numbered, "numbers binary"), "numbered-texts")
    place.unpersist()
    return texts


def phrases_at(numbers: np.ndarray, at: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``n_words`` words that start at ``at``, each as two longs of up to two words."""
    words = [numbers[at + i].astype(np.int64) for i in range(n_words)] + [np.zeros(len(at), dtype=np.int64)] * (2 - n_words % 2)
    return words[0] << 32 | words[1], words[2] if n_words < 4 else words[2] << 32 | words[3]


def mixed(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """A hash of 64 bits for every phrase."""
    value = head.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + tail.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def bit_of(head: np.ndarray, tail: np.ndarray, bits: int) -> np.ndarray:
    """The place of every phrase in a field of 2 ** ``bits`` bits."""
    return (mixed(head, tail) >> np.uint64(64 - bits)).astype(np.int64)


def bit_field(phrases: DataFrame) -> np.ndarray:
    """A field of bits in which every phrase (head, tail) has set one; tasks build its parts."""
    bits = min(max((32 * phrases.count()).bit_length(), PART_BITS), FIELD_BITS)

    def placed(batches):
        for batch in batches:
            at = bit_of(batch["head"].to_numpy(), batch["tail"].to_numpy(), bits)
            yield pa.RecordBatch.from_arrays([pa.array(at >> PART_BITS), pa.array(at & (1 << PART_BITS) - 1)], names=["part", "at"])

    def packed(key, rows):
        part = np.zeros(1 << PART_BITS, dtype=bool)
        part[rows["at"]] = True
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(part, bitorder="little").tobytes()]})

    field = np.zeros((1 << bits - PART_BITS, 1 << PART_BITS - 3), dtype=np.uint8)
    parts = phrases.select("head", "tail").mapInArrow(placed, "part long, at long").groupBy("part").applyInPandas(packed, "part long, bits binary")
    for batch in parts.toArrow().to_batches():
        for part, data in zip(batch["part"].to_pylist(), batch["bits"]):
            field[part] = np.frombuffer(data.as_buffer(), dtype=np.uint8)
    return field.ravel()


def added_up(head: np.ndarray, tail: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of equal phrases as one. Phrases whose hashes are equal may keep several counts."""
    order = np.argsort(mixed(head, tail))
    head, tail = head[order], tail[order]
    starts = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])))
    return head[starts], tail[starts], np.add.reduceat(n[order], starts)


def frequent_runs(texts: DataFrame, n_words: int, shorter: DataFrame | None, min_count: int) -> DataFrame:
    """(head, tail, n): frequent phrases of ``n_words`` words; ``shorter`` has those with one word less, if these are phrases."""
    field = texts.sparkSession.sparkContext.broadcast(None if shorter is None else bit_field(shorter))

    def starts(numbers: np.ndarray) -> np.ndarray:
        """Where phrases start that may be frequent."""
        size = n_words - (field.value is not None)
        known, n = numbers != MISSING, max(len(numbers) - size + 1, 0)
        whole = np.logical_and.reduce([known[i:i + n] for i in range(size)])
        if field.value is None:
            return np.flatnonzero(whole)
        at = np.flatnonzero(whole)
        bit = bit_of(*phrases_at(numbers, at, size), len(field.value).bit_length() + 2)
        whole[at] = field.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
        return np.flatnonzero(whole[:-1] & whole[1:])

    def counted(batches):
        found, held = [], 0
        for batch in batches:
            for data in batch["numbers"]:
                numbers = np.frombuffer(data.as_buffer(), dtype=np.int32)
                at = starts(numbers)
                found.append((*phrases_at(numbers, at, n_words), np.ones(len(at), dtype=np.int64)))
                held += len(at)
                if held > HELD_COUNTS:
                    found = [added_up(*map(np.concatenate, zip(*found)))]
                    if (held := len(found[0][0])) > HELD_COUNTS // 2:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, found[0])), names=["head", "tail", "n"])
                        found, held = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, added_up(*map(np.concatenate, zip(*found))))), names=["head", "tail", "n"])

    counts = texts.mapInArrow(counted, "head long, tail long, n long").groupBy("head", "tail").agg(F.sum("n").alias("n"))
    runs = stored(counts.where(F.col("n") >= min_count), "frequent-phrases")
    field.unpersist()
    return runs


def frequent_phrases(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """(words, n): all phrases of 1 to MAX_WORDS words that occur at least ``min_count`` times, as arrays of word ids."""
    phrases, runs = words.select(F.array("id").alias("words"), "n"), None
    ids = [part(F.col(name)).cast("int") for name in ("head", "tail") for part in (lambda c: F.shiftright(c, 32), lambda c: c.bitwiseAND(0xFFFFFFFF))]
    for n_words in range(2, MAX_WORDS + 1):
        runs = frequent_runs(texts, n_words, runs, min_count)
        phrases = phrases.unionByName(runs.select(F.array(*(ids[:2] + ids[3:] if n_words == 3 else ids[:n_words])).alias("words"), "n"))
    return phrases


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, max_shared: int = MAX_SHARED) -> DataFrame:
    """The ``top`` phrases of each language, best first, from documents (lang, text).

    A phrase is scored by its count against those of the two parts that the
    least favourable cut leaves (2,000,000 if they never occur apart). One that
    mostly stands in a longer phrase (at 80% of its places or more) is left out.

    Columns: lang, rank, phrase, a, l and r (counts of the phrase and its two
    parts), n (words of the language), score.
    """
    counts = stored(word_counts(docs), "phrase-words")
    words, key, known = numbered_words(counts, min_count, max_shared)
    phrases = frequent_phrases(numbered_texts(docs, key, known), words, min_count)
    size = F.size("words")

    cuts = phrases.where(size > 1).select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    count_of = lambda name, n: phrases.select(F.col("words").alias(name), F.col("n").alias(n))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    cuts = cuts.join(count_of("first", "l"), "first").join(count_of("rest", "r"), "rest")
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    starts = F.explode(F.sequence(F.lit(1), size - F.col("inner") + 1))
    inside = (phrases.where(size > 2).withColumn("inner", F.explode(F.sequence(F.lit(2), size - 1))).withColumn("start", starts)
              .groupBy(F.slice("words", F.col("start"), F.col("inner")).alias("words")).agg(F.max("n").alias("longer")))
    whole = scored.join(inside, "words", "left").where(
        F.coalesce(F.col("longer").cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * 80, F.lit(True)))

    # Only phrases that may be among the first are spelled out, to put equally good ones in order.
    ahead = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    best = (whole.join(words.select(F.col("id").alias("first"), "lang"), F.col("words")[0] == F.col("first"))
            .withColumn("ahead", F.rank().over(ahead)).where(F.col("ahead") <= top))
    spelled = (best.select("lang", "words", "a", "cut", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id")
               .groupBy("lang", "words", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .withColumn("phrase", F.array_join("spelled.word", " ")))
    order = ahead.orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language in the corpus."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
