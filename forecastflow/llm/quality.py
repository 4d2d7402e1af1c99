"""Line-first quality rules.

Every line of a document is judged on its own by three rules:

* punctuation: a long line without any sentence punctuation, or one that is
  mostly symbols, is not prose; a heading mark or a price is no such line;
* navigation: a line cut up by menu separators is a site menu or a table row;
* boilerplate: a short line that consists largely of known notices (cookies,
  licences, scripts). A sentence that merely holds such words stays.

Failing lines are removed. A document is rejected when too large a share of
its words went with them, or when it fails the base rules on length and
repetition. A null or empty text has no lines and no words; it fails. Repeated
rows are judged alike, each on its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = re.compile(r"[#*$%&|<>]")
SENTENCE_MARK = re.compile(r"[.!?;:,…。！？،؟।]")
SEPARATOR = re.compile(r"[|»›·•>]")
# Notices that sites repeat on every page, matched without regard to case.
NOTICE = re.compile(
    r"\b(?:all rights reserved|cookie policy|uses cookies|accept cookies|privacy policy|terms of (?:use|service)"
    r"|enable javascript|javascript is (?:disabled|required)|lorem ipsum"
    r"|licensed under (?:\S+ ){0,6}(?:licen[cs]e|cc|mit|gpl|apache)"
    r"|sign in|log in|sign up|click here|read more|share this|subscribe to our|back to top)\b",
    re.IGNORECASE)

VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_removed_words long, base_failed boolean, kept boolean, text string")


@dataclass(frozen=True)
class Rules:
    """Limits of the line rules and of the document verdict."""

    min_words: int = 50                # documents with fewer words fail
    max_repeat_share: float = 0.5      # share of words inside repeated 3-word windows
    unpunctuated_words: int = 25       # a line this long needs sentence punctuation
    max_symbols_per_word: float = 0.5  # more symbols than this is not prose ...
    min_symbols: int = 5               # ... if there are at least so many
    min_separators: int = 3            # menu separators that make a navigation line ...
    separators_per_word: float = 0.2   # ... if there is one for every five words
    notice_words: int = 30             # notices are short lines ...
    notice_share: float = 0.3          # ... with this share of their words in known phrases
    max_removed_share: float = 0.5     # share of words that may go with removed lines


def line_fails(line: str, n_words: int, rules: Rules) -> bool:
    """True if one of the punctuation, navigation and boilerplate rules removes the line."""
    n_symbols = len(SYMBOLS.findall(line))
    if n_symbols >= rules.min_symbols and n_symbols > rules.max_symbols_per_word * n_words:
        return True
    if n_words >= rules.unpunctuated_words and not SENTENCE_MARK.search(line):
        return True
    n_separators = len(SEPARATOR.findall(line))
    if n_separators >= rules.min_separators and n_separators >= rules.separators_per_word * n_words:
        return True
    if n_words > rules.notice_words:
        return False
    in_notices = sum(len(notice.split()) for notice in NOTICE.findall(line))
    return in_notices > 0 and in_notices >= rules.notice_share * n_words


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a 3-word window that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        seen = first.setdefault(window, at)
        if seen != at:
            covered[seen:seen + 3] = covered[at:at + 3] = b"\1\1\1"
    return sum(covered)


def judge(text: str | None, rules: Rules) -> tuple:
    """The measures, verdict and cleaned text of one document, as in ``VERDICT``."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = text.split("\n")
    counts = [len(line.encode("utf-8", "replace").split()) for line in lines]
    with_words = [line for line, n in zip(lines, counts) if n]
    failing = [n > 0 and line_fails(line, n, rules) for line, n in zip(lines, counts)]
    n_words, n_repeat = len(words), repeated_words(words)
    removed = sum(n for n, fails in zip(counts, failing) if fails)
    base_failed = n_words < rules.min_words or n_repeat > rules.max_repeat_share * n_words
    kept = not base_failed and removed <= rules.max_removed_share * n_words
    cleaned = "\n".join(line for line, fails in zip(lines, failing) if not fails) if removed else text
    return (n_words, len(text) - sum(map(text.count, " \t\n\v\f\r")), len(SYMBOLS.findall(text)),
            len(with_words) - len(set(with_words)), n_repeat, removed, base_failed, kept, cleaned)


def line_quality(text: Column, rules: Rules = Rules()) -> Column:
    """A struct with the fields of ``VERDICT`` for a text column."""

    @F.pandas_udf(VERDICT)
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t, rules) for t in texts],
                            columns=[field.split()[0] for field in VERDICT.split(", ")])

    # Marked non-deterministic so that a filter on the verdict doesn't evaluate it a second time.
    return verdicts.asNondeterministic()(text)


def clean_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with failing lines removed from ``text``; other columns unchanged."""
    judged = docs.select(F.struct("*").alias("row"), line_quality(F.col("text"), rules).alias("quality"))
    return judged.where("quality.kept").select(
        *[F.col("quality.text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document, to tune the rules and to audit what a corpus loses."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", line_quality(F.col("text")).alias("quality")).select(
        "doc_id", *[f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                   "n_repeat_words", "n_removed_words", "base_failed", "kept")])
