"""Text canonicalisation for names that come in case and white-space variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def canonical_name_py(value: str | None) -> str | None:
    """NFC, trimmed, inner white-space runs made one blank, lower-cased; '' becomes None."""
    if value is None:
        return None
    text = " ".join(unicodedata.normalize("NFC", value).split()).lower()
    return text or None


@pandas_udf(StringType())
def _canonical_name_udf(values: pd.Series) -> pd.Series:
    return values.map(canonical_name_py, na_action="ignore")


def canonical_name(c: Column) -> Column:
    """Canonical form of a name column (Arrow-batched; Spark has no NFC built-in).

    Apply it to the distinct spellings of a column, not to every row: the
    number of spellings is small and does not grow with the data.
    """
    return _canonical_name_udf(c)
