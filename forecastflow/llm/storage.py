"""Shared helpers: text splitting rules, hold-out folds and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastflow.session import work_dir

# The characters that separate words: space, tab, line feed, vertical tab,
# form feed and carriage return. ``bytes.split()`` splits on the same six.
SPACES = r"\x20\x09-\x0D"
WORD = rf"[^{SPACES}]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Cuts the lineage at a table that every executor can read, so work done
    before it is never repeated when an executor is lost. Each call writes to
    a new path.
    """
    path = f"{work_dir(df.sparkSession)}/forecastflow/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, n_folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``n_folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``limit`` of them.

    Rows are cut off at a value of ``n``, so which ones are returned never
    depends on their order. The value comes from a histogram of a few hundred
    steps, the only thing that reaches the driver.
    """
    step = F.floor(F.log2("n") * 8)
    cut = None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        limit -= row["count"]
        if limit < 0:
            break
        cut = row["step"]
    return counts.where(F.lit(False) if cut is None else step >= cut)
