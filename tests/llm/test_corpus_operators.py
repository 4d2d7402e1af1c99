"""Operators over whole corpora next to plain versions that compare everything with everything."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecastflow.llm import alignment, phrases, repeated_text
from forecastflow.llm.storage import most_frequent
from forecastflow.llm.tokens import default_tokenizer

PIECES = "piece_bpe_32k.model"
WORDS = ["the", "The", "of", "éa", "tion", "a", "xyz", "====", "漢字", "🙂"]


def remains(rows, length=50):
    """What each document keeps, by looking up every substring of the given length."""
    first, result = {}, []
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, text in texts:
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(first.get(text[i:i + length], doc_id), doc_id)
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc_id:
                gone[i:i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", bytes(gone))]
        result.append((doc_id, len(text), spans, bytes(byte for byte, removed in zip(text, gone) if not removed)))
    return sorted(result)


@pytest.mark.parametrize("part_bytes", [repeated_text.PART_BYTES, 3000])
def test_repeated_passages_are_removed_from_later_documents(spark, part_bytes):
    draw = random.Random(3)
    passages = [" ".join(draw.choices(WORDS, k=draw.randint(5, 60))) for _ in range(12)]
    rows = [(i, " ".join(draw.choice(passages) if draw.random() < 0.5 else " ".join(draw.choices(WORDS, k=30))
                         for _ in range(draw.randint(0, 5)))[draw.randint(0, 4):] or None) for i in range(100)]
    rows += [(200, "=" * 500), (201, "=" * 300 + "a" + "=" * 60), (202, rows[7][1]), (203, "x" * 49), (204, "x" * 49)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = repeated_text.without_repeats(docs, part_bytes).collect()
    assert sorted((row["doc_id"], row["n_bytes"], [tuple(span) for span in row["spans"]], bytes(row["kept"])) for row in got) == remains(rows)


def test_long_texts_are_cut_without_losing_repeats(monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", 700)
    text = " ".join(random.Random(4).choices(WORDS, k=600)).encode()
    texts = pa.array([text, b"new " + text], pa.large_binary())
    parts = list(repeated_text.dealt(texts, np.array([1, 2]), np.array([0, 0]), 1))
    assert len(parts) == -(-(2 * len(text) + 4) // 700)
    found = repeated_text.repeated_in(b"".join(bytes(part) for _, part, _ in parts), pa.concat_tables([table for *_, table in parts])).to_pandas()
    assert set(found["doc"]) == {2} and found["start"].min() == 4 and found["end"].max() == len(text) + 4
    covered = {at for start, end in zip(found["start"], found["end"]) for at in range(start, end)}
    assert covered == set(range(4, len(text) + 4))


def test_string_buckets_compare_whole_strings():
    data = np.frombuffer(b"abcdefghij" * 9 + b"abcdefghix" * 9, dtype=np.uint8)
    bucket = repeated_text.string_buckets(data, 50)
    for i in range(len(data) - 49):
        for j in range(len(data) - 49):
            assert (bucket[i] == bucket[j]) == (data[i:i + 50].tobytes() == data[j:j + 50].tobytes())


def aligned(rows):
    """Measures by comparing the byte ranges of all tokens of a text."""
    tokenizers = alignment.Aligner(default_tokenizer(), default_tokenizer(PIECES))
    counts, found, most, result = Counter(), [], Counter(), []

    def ranges(ids, tokens):
        end = 0
        for i in ids.tolist():
            end += len(tokens[i])
            yield i, end - len(tokens[i]), end

    for doc_id, text in rows:
        ids = tokenizers.tokens(text or "")
        if ids is None:
            found.append((doc_id, None))
            continue
        a, b = list(ranges(ids[0], tokenizers.a_bytes)), list(ranges(ids[1], tokenizers.b_bytes))
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [[[i for i, start, end in side if low <= start and end <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for of_a, of_b in groups for i in of_a for j in of_b]
        counts.update(set(links))
        found.append((doc_id, (len(a), len(b), groups, links)))
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    for doc_id, measures in found:
        if measures is None:
            result.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = measures
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        result.append((doc_id, n_a, n_b, len(groups), len(links), sum(counts[link] == most[link[0]] for link in links),
                       sum(counts[link] for link in links), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(result)


@pytest.mark.parametrize("shared_pairs", [alignment.SHARED_PAIRS, 30])
def test_alignment_of_two_tokenizers(spark, monkeypatch, shared_pairs):
    monkeypatch.setattr(alignment, "SHARED_PAIRS", shared_pairs)
    draw = random.Random(1)
    words = [*WORDS, "</s>", "<|endoftext|>", "a\nb", "x▁y", "\n", " ", "don't", "\t", "  "]     # made up to look like control marks
    rows = [(i, " ".join(draw.choices(words[:draw.choice([9, 13, 19])], k=draw.randint(0, 9)))) for i in range(100)]
    rows += [(500, None), (501, ""), (502, " "), (503, "\n\n b"), (504, "a\n  b"), (505, "=== " * 40)]
    rows += [(600 + i, rows[i][1]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = alignment.aligned_documents(docs, default_tokenizer(), default_tokenizer(PIECES))
    assert sorted(map(tuple, got.collect())) == aligned(rows)


def strongest(rows, min_count, top):
    """Phrases by counting all runs of up to four words."""
    counts, totals, result = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        chosen = {phrase: a for phrase, a in n.items() if len(phrase) > 1 and a >= min_count}
        ranked = []
        for phrase, a in chosen.items():
            if any(len(other) > len(phrase) and 100 * b >= 80 * a and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))
                   for other, b in chosen.items()):
                continue
            score, k = min((2_000_000 * a // (n[phrase[:k]] + n[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def test_phrases_of_each_language(spark):
    draw = random.Random(1)
    words = [*WORDS, "new york", "a.b", "x,", "big apple pie", "\n", "\t", "  ", "q!", "z\rz", *(f"w{i}" for i in range(30))]
    rows = [(draw.choice(["en", "fr", None]), draw.choice([None, ""]) if i % 17 == 0 else " ".join(
        draw.choices(words[:draw.choice([6, 12, 50])], k=draw.randint(0, 60)))) for i in range(200)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    for min_count, top in ((5, 2000), (3, 50), (1000, 9)):
        assert sorted(map(tuple, phrases.collocations(docs, min_count, top).collect())) == strongest(rows, min_count, top)
    with pytest.raises(ValueError, match="raise min_count"):
        phrases.collocations(docs, 2, 9, max_shared=3)


def test_more_phrases_than_tasks_may_hold_words(spark):
    draw = random.Random(2)
    rows = [("en", " ".join(draw.choices("abcdef", k=60))) for _ in range(100)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, phrases.collocations(docs, 2, 50, max_shared=6).collect())) == strongest(rows, 2, 50)


def test_corpus_operators_take_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("lang", F.col("source")).withColumn("copy", F.lit(1)).withColumn("digest", F.lit("x"))
    remaining = repeated_text.without_repeats(docs).collect()
    assert len(remaining) == docs.count() and all(row["n_bytes"] == len(row["kept"]) for row in remaining)
    measured = alignment.aligned_documents(docs, default_tokenizer(), default_tokenizer(PIECES)).collect()
    assert len(measured) == docs.count() and {row["n_a"] for row in measured if row["doc_id"] in (0, 1)} == {0}
    assert [row["phrase"] for row in phrases.collocations(docs).collect()] == ["word word word word"]
    empty = no_docs.withColumn("lang", F.lit("en"))
    assert repeated_text.without_repeats(empty).count() == 0 == phrases.collocations(empty).count()
    assert alignment.aligned_documents(empty, default_tokenizer(), default_tokenizer(PIECES)).count() == 0


def test_most_frequent_rows_are_cut_at_a_count(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([1000, 900, 50, 50, 50, 1, 1])], "id long, n long")
    kept = lambda limit: sorted(row["id"] for row in most_frequent(counts, limit).collect())
    assert kept(7) == list(range(7)) and kept(4) == [0, 1] and kept(0) == []
