"""CSV exports without declared types: every column gets the type that all of its values have."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.functions.numbers import KIND_NUMBER, MISSING_TOKENS, prediction_kind, prediction_value, trim_space

_FIELD = r"""(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)"""
RECORD = rf"^(?![\x00-\x20]+$){_FIELD}(?:,{_FIELD})*+\r?$"      # a line that is a whole record
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
REPORT = "table_name string, column_name string, inferred_type string, n_rows bigint, n_missing bigint"


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file or folder with every field as text. Quoted fields may hold line breaks and doubled quotes.

    Spark reads a file in one task if records may span lines. So all lines are
    looked at first: if each is a whole record, large files are split among tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    spanning = lines.agg(F.count_if(~F.col("value").rlike(RECORD))).first()[0] > 0
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", spanning).option("escape", '"')
            .option("mode", "FAILFAST").csv(path))


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _trimmed(texts: DataFrame) -> DataFrame:
    return texts.select(*[trim_space(_column(name)).alias(name) for name in texts.columns])


def _missing(trimmed: Column) -> Column:
    return trimmed.isNull() | trimmed.isin(*MISSING_TOKENS)


def column_facts(texts: DataFrame) -> DataFrame:
    """(column_name, inferred_type, n_rows, n_missing) of every text column, from one aggregate over all values.

    The types are bigint (whole numbers of 64 bits), double (any numbers),
    boolean (true or false) and string. Missing fields have no say; a column
    with nothing else is double. The aggregate is a few counts per column, which
    tasks add up, so neither the order nor the spread of the rows matters.
    """
    facts, kinds = [], []
    for i, name in enumerate(texts.columns):
        text, kind = _column(name), F.col(f"_{i}")
        kinds.append(F.when(_missing(text), 0).when(text.rlike(WHOLE_NUMBER) & text.try_cast("bigint").isNotNull(), 1)
                     .when(prediction_kind(text) == KIND_NUMBER, 2).when(F.lower(text).isin("true", "false"), 3).otherwise(4).alias(f"_{i}"))
        facts.append(F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(kind > 0).alias("n_present"),
                              F.array(F.count_if(kind == 1), F.count_if(kind.isin(1, 2)), F.count_if(kind == 3)).alias("fits")))
    n = F.col("n_present")
    inferred = (F.when(n == 0, "double").when(F.col("fits")[0] == n, "bigint").when(F.col("fits")[1] == n, "double")
                .when(F.col("fits")[2] == n, "boolean").otherwise("string"))
    return _trimmed(texts).select(*kinds).agg(F.array(*facts).alias("facts")).select(F.inline("facts")).select(
        "column_name", inferred.alias("inferred_type"), "n_rows", (F.col("n_rows") - n).alias("n_missing"))


def typed(texts: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """The text columns as ``types``; missing fields are null."""
    columns = []
    for name in texts.columns:
        text = _column(name)
        value = prediction_value(text) if types[name] == "double" else text.cast(types[name])
        columns.append(F.when(~_missing(text), value).alias(name))
    return _trimmed(texts).select(*columns)


def load_exports(spark: SparkSession, exports: Mapping[str, str], target: str) -> DataFrame:
    """Write each CSV export (table name to path) as a typed Parquet table ``target``/name; report the types found.

    A table of an earlier run is replaced. Only the report, a row per column, reaches the driver.
    """
    report = []
    for table, path in exports.items():
        texts = read_texts(spark, path)
        facts = column_facts(texts).collect()
        typed(texts, {row["column_name"]: row["inferred_type"] for row in facts}).write.mode("overwrite").parquet(f"{target}/{table}")
        report += [(table, *row) for row in facts]
    return spark.createDataFrame(report, REPORT)
