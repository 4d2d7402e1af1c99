import random
import re
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecastflow.llm import mixing, quality, secret_scan


def test_line_rules_keep_prose_and_remove_notices():
    rules = quality.Rules()
    prose = ["There was a sign in the window of the old shop.", "You can read more about the river in chapter four.",
             "The driver is licensed.", "## Introduction", "$5", "He was licensed under an old law."]
    notices = ["All rights reserved.", "Licensed under CC BY-NC 4.0.", "Sign in | Sign up | Help | About",
               "This work is licensed under the GNU General Public License, version 3.",
               "This site uses cookies. Accept cookies to go on.", "*** ### *** ###"]
    assert [line for line in prose if quality.line_fails(line, len(line.split()), rules)] == []
    assert [line for line in notices if not quality.line_fails(line, len(line.split()), rules)] == []


def test_quality_measures_and_line_rules(spark, odd_docs, no_docs):
    prose = "The mill took ten loads of scrap on Monday, and the scale was checked twice. " * 4
    lines = [prose, prose, "Home | Products | News | Contact | About", "All rights reserved.", "a b c d a b c"]
    got = quality.judge("\n".join(lines), quality.Rules())
    n_words = sum(len(line.split()) for line in lines)
    assert got[0] == n_words and got[2] == 4 and got[3] == 1 and got[5] == 12 and got[7] is False and got[6] is True
    assert got[8] == "\n".join([prose, prose, "a b c d a b c"])
    # Windows a b c occur twice: six of seven words.
    assert quality.repeated_words(b"a b c d a b c".split()) == 6
    rows = odd_docs.select(quality.line_quality(F.col("text")).alias("q")).select("q.*").collect()
    assert [row["n_words"] for row in rows] == [0, 0, 0, 0, 1, 3, 3, 30_000, 3] and not any(row["kept"] for row in rows)
    assert quality.clean_documents(odd_docs).columns == odd_docs.columns and quality.clean_documents(no_docs).count() == 0


def test_clean_documents_keeps_good_text(spark):
    good = "\n".join(f"Load{i} of truck{i}, weighed{i} at gate{i} by clerk{i}." for i in range(10))
    row = quality.clean_documents(spark.createDataFrame([(1, good + "\nAll rights reserved.", 5)], "doc_id long, text string, quality int")).first()
    assert row["text"] == good and row["quality"] == 5


# Made-up credentials.
KEY = "AKIA" + "Q7" * 8
SECRETS = [
    ("x password = hunter22; y", [("assign", 2, 21)]),
    ("token=abc secret: s3cret99", [("assign", 10, 26)]),
    ("secret:token:abcdef", []),
    (f"é {KEY} é", [("access", 2, 22)]),
    ("0123456789abcdef01234567", [("hex", 0, 24)]),
    ("internationalisation-of-documentation and a/path/to/some/folder/with/names", []),
]


@pytest.mark.parametrize("text,expected", SECRETS)
def test_known_secret_formats(spark, text, expected):
    row = secret_scan.secret_spans(spark.createDataFrame([(text,)], "text string")).first()
    assert [(secret_scan.KINDS[s["kind"]], s["start"], s["end"]) for s in row["secrets"]] == expected


def test_random_strings_are_found_and_ordinary_ones_are_not(spark):
    draw = random.Random(4)
    symbols = secret_scan.ENCODINGS[2][1]
    keys = ["".join(draw.choices(symbols, k=44)) for _ in range(200)]
    names = ["Version2/" + "".join(draw.choices(["Load", "Truck", "scale", "gate", "order", "mill"], k=8)) for _ in range(200)]
    df = spark.createDataFrame([(f"see {s} there", s in keys) for s in keys + names], "text string, secret boolean")
    found = Counter((row["secret"], len(row["secrets"])) for row in secret_scan.secret_spans(df).collect())
    assert found[True, 1] >= 190 and found[False, 0] == 200
    assert secret_scan.redacted_documents(df.where("secret").limit(1)).first()["text"].startswith("see ")


def test_random_strings_of_every_encoding_are_found(spark):
    draw, letters, digits = random.Random(5), "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = {"HEX": digits + "ABCDEF", "BASE32": letters.upper() + "234567", "base32": letters + "234567", "base36": letters + digits,
                 "base64": letters + letters.upper() + digits + "+/"}
    # Made-up keys, alone or among ten ordinary long runs.
    names = " ".join(f"data/region{i}/monthly-reports/Summary-of-Deliveries-{2010 + i}" for i in range(10))
    rows = [(name, n, long, f"{names if long else ''} key {''.join(draw.choices(symbols, k=n))} end")
            for name, symbols in alphabets.items() for n in (20, 26, 32, 44, 64) for long in (False, True) for _ in range(100)]
    rows += [("uuid", 36, long, f"{names if long else ''} key {uuid.UUID(int=draw.getrandbits(128), version=4)} end")
             for long in (False, True) for _ in range(100)]
    found = Counter()
    for row in secret_scan.secret_spans(spark.createDataFrame(rows, "name string, n int, long boolean, text string")).collect():
        key = row["text"].rindex(" key ") + 5, len(row["text"]) - 4
        found[row["name"], row["n"], row["long"]] += [(s["start"], s["end"]) for s in row["secrets"]] == [key]
    assert len(found) == 52 and all(n >= (60 if length == 20 else 80 if length < 32 else 90) for (_, length, _), n in found.items()), found


def test_redaction_and_odd_rows(spark, odd_docs, no_docs):
    df = spark.createDataFrame([(f"a password=abcdef b {KEY}",)], "text string")
    assert secret_scan.redacted_documents(df).first()["text"] == "a [SECRET] b [SECRET]"
    assert sorted(secret_scan.redacted_documents(odd_docs).collect(), key=str) == sorted(odd_docs.collect(), key=str)
    assert secret_scan.redacted_documents(no_docs).count() == 0


def brute_targets(sizes, weights, limit):
    """Share by weight; whoever is above the limit stops there, and the excess is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        rest = sum(sizes.values()) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s for s in free if share[s] > limit * sizes[s]}
        if not over:
            return target | share
        target |= {s: limit * sizes[s] for s in over}
        free -= over
    return target


def test_mix_meets_every_budget(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 40), s) for i, s in enumerate(["big"] * 300 + ["a"] * 9 + [None] * 30 + ["c"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.with_mix(docs).collect()
    sizes, taken = Counter(), Counter()
    for row in got:
        sizes[row["source"]] += row["mix"]["size"]
        taken[row["source"]] += row["mix"]["taken"]
        assert row["mix"]["taken"] <= 3 * row["mix"]["size"]
    target = brute_targets(sizes, (5, 2, 1), 3)
    assert len(got) == len(rows) and {r["source"]: r["mix"]["target"] for r in got} == pytest.approx(target)
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    mixed = mixing.mixed_documents(docs).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {row["source"]: row["n"] for row in mixed} == {s: n for s, n in taken.items() if n}
    assert sorted(mixing.with_mix(docs).collect(), key=str) == sorted(got, key=str)


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.where("text is null").count() == 0
    assert mixing.mixed_documents(no_docs).count() == 0 and mixing.with_mix(no_docs).count() == 0
