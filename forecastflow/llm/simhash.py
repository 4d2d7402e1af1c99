"""SimHash near-duplicates, found by hashing balls around fingerprints that meet in the middle.

A document's fingerprint has a bit for each bit position of its shingles' hashes,
set where more than half of the hashes have it. Near copies differ in few bits.

To find all pairs within three bits, every fingerprint emits the variants near
it, and fingerprints that share a variant meet. Two fingerprints three bits
apart differ in parity, so it is enough that those of odd parity flip two bits
and those of even parity flip one. Of any three differing bits, two lie in the
same half of the word, so pairs of flips are only taken within a half. Pairs at
one or two bits meet at variants with one flip.

A group of fingerprints at a variant is never expanded into pairs: all of them
are within the limit of any member that is one flip away, so they are linked to
the smallest such member, and each link is verified. Links are then contracted
to connected components.

Texts that are null or hold no word have fingerprint zero. Repeated rows and
exact copies share a fingerprint and cost one set of variants together.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.llm.components import connected_components
from forecastflow.llm.storage import stored

MAX_DISTANCE = 3
SHINGLE_WORDS = 3
SEED = 42

# Flips that lead from a fingerprint to its variants: none, one bit, two bits of the same half.
ONE_FLIP = [1 << i for i in range(64)]
TWO_FLIPS = [1 << i | 1 << j for half in (range(32), range(32, 64)) for i, j in combinations(half, 2)]
FLIPS = np.array([0, *ONE_FLIP, *TWO_FLIPS], dtype=np.uint64)
NEAR = 1 + len(ONE_FLIP)     # flips below this index change at most one bit
CODE_BITS = 11               # bits that hold an index into FLIPS
VARIANTS_PER_BUCKET = 1 << 20

# Multiplying by an odd number spreads close variants over all buckets, and its inverse brings them back.
SPREAD = 0x9E3779B97F4A7C15
GATHER = pow(SPREAD, -1, 1 << 64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column, as a signed long of the same bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text)


def near_links(distinct: DataFrame) -> DataFrame:
    """Verified links (a, b) that connect all fingerprints within ``MAX_DISTANCE`` bits of each other.

    ``distinct`` has a column fp without repeats. Variants travel as packed
    arrays: a bucket is named by the top bits of a variant's spread form, and
    the bits below leave room for the flip that led to it.
    """
    expected = distinct.count() * (len(FLIPS) + len(ONE_FLIP)) // 2
    bits = np.uint64(max(CODE_BITS, (expected // VARIANTS_PER_BUCKET).bit_length()))
    code, spread, gather = np.uint64(CODE_BITS), np.uint64(SPREAD), np.uint64(GATHER)

    def variants(batches):
        for batch in batches:
            for fps in np.array_split(batch["fp"].to_numpy().view(np.uint64), len(batch) // 5000 + 1):
                odd = np.bitwise_count(fps) % 2 == 1
                packed = []
                for members, first, last in ((fps[odd], 0, len(FLIPS)), (fps[~odd], 1, NEAR)):
                    hashed = (members[:, None] ^ FLIPS[None, first:last]) * spread
                    codes = np.arange(first, last, dtype=np.uint64)[None, :]
                    packed.append(np.stack([(hashed >> (np.uint64(64) - bits)).ravel(), ((hashed << bits) | codes).ravel()]))
                buckets, packed = np.concatenate(packed, axis=1)
                order = np.argsort(buckets.astype(np.uint32 if bits > 16 else np.uint16), kind="stable")
                names, starts = np.unique(buckets[order], return_index=True)
                yield pd.DataFrame({"bucket": names.astype(np.int64),
                                    "variants": [part.tobytes() for part in np.split(packed[order], starts[1:])]})

    def meet(key, group):
        packed = np.sort(np.frombuffer(b"".join(group["variants"]), dtype=np.uint64))
        hashed, codes = packed >> code, (packed & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], hashed[1:] != hashed[:-1]]))
        # Codes are sorted within a variant, so its first entry is nearest.
        sizes = np.diff(np.append(first, len(hashed)))
        met = (sizes > 1) & (codes[first] < NEAR)
        inside = np.repeat(met, sizes)
        low = (packed[inside] >> code << code) >> bits
        fps = (low | np.uint64(key[0]) << (np.uint64(64) - bits)) * gather ^ FLIPS[codes[inside]]
        ends = np.cumsum(sizes[met])
        centres = np.repeat(fps[ends - sizes[met]], sizes[met])
        linked = (fps != centres) & (np.bitwise_count(fps ^ centres) <= MAX_DISTANCE)
        pairs = np.unique(np.stack([fps[linked], centres[linked]], axis=1), axis=0).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    emitted = distinct.select("fp").mapInPandas(variants, "bucket long, variants binary")
    return emitted.groupBy("bucket").applyInPandas(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp, component_id) per row of ``docs``, which needs the columns doc_id and text.

    ``component_id`` is the smallest doc_id that links lead to, its own
    included. Rows without a doc_id take part, but can't name a component.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    groups = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    rooted = groups.join(connected_components(near_links(groups)), F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.select("fp", "root").join(named, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with the row of the smallest doc_id from every group of near copies.

    Repeated rows of that document leave one. Rows without a doc_id are all kept.
    """
    kept = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(docs.where(F.col("doc_id").isNull()))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document, the basis for removing repeats from a corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
