"""Headed CSV files: reading with binding by header name, and writing
submission files whose values survive the text round trip exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from forecastflow.functions.numbers import prediction_value

# Field texts that mean "missing" in a CSV export.
CSV_NULL_TOKENS = ("", "NA", "NaN", "null")


# Types tried in turn for a column without a declared type; text that fits none stays text.
INFERRED_TYPES = ("long", "double", "boolean", "timestamp")


def inferred_schema(texts: DataFrame) -> StructType:
    """The first of ``INFERRED_TYPES`` that every value of a text column casts to, for all columns in one pass.

    A column without any value stays text.
    """
    named = [F.col(f"`{name}`") for name in texts.columns]
    fits = [F.array(*[F.count(text.try_cast(t)) == F.count(text) for t in INFERRED_TYPES]) for text in named]
    row = texts.agg(*[F.struct(F.count(text) > 0, fit).alias(f"_{i}") for i, (text, fit) in enumerate(zip(named, fits))]).first()
    schema = StructType()
    for name, (filled, fit) in zip(texts.columns, row):
        schema.add(name, INFERRED_TYPES[fit.index(True)] if filled and any(fit) else "string")
    return schema


def read_csv_table(spark: SparkSession, path: str, declared: StructType | None = None,
                   null_tokens: tuple[str, ...] = CSV_NULL_TOKENS) -> DataFrame:
    """Read a headed CSV file or folder and cast it to ``declared``.

    Every field is read as text, so one odd token cannot turn a numeric column
    into text and an explicit schema cannot bind columns by position. Columns
    are then bound by their exact header name, missing-value tokens become
    null and each column is cast to its declared type. Without ``declared``,
    all columns are read and their types come from the values that are not
    missing (see :func:`inferred_schema`). Quoted fields read as
    their inner text; leading and trailing blanks are kept.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST").csv(path))
    if declared is None:
        declared = inferred_schema(raw.select(*[
            F.when(~F.col(f"`{name}`").isin(*null_tokens), F.col(f"`{name}`")).alias(name) for name in raw.columns]))
    header = raw.columns
    missing = [f.name for f in declared.fields if f.name not in header]
    if missing:
        raise ValueError(f"CSV header lacks declared column(s): {', '.join(missing)}")
    cols = []
    for field in declared.fields:
        text = F.col(f"`{field.name}`")
        value = F.when(~text.isin(*null_tokens), text)
        if field.dataType.typeName() == "string":
            cols.append(value.alias(field.name))
        else:
            cols.append(value.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def double_text(c: Column) -> Column:
    """Text of a double that reads back bit-identical: shortest round-trip
    digits, ``inf`` / ``-inf`` for infinities, null stays null."""
    return (F.when(c == F.lit(float("inf")), F.lit("inf"))
            .when(c == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(c.cast("string")))


def to_csv_text(df: DataFrame) -> DataFrame:
    """Render float columns with :func:`double_text`; other columns are left to the writer."""
    return df.select(*[
        double_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name)
        for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a headed CSV table to ``path`` (``mode`` as for Spark writers; by
    default an existing path is an error rather than replaced).

    ``single_file`` puts all rows in one file (one writer task); use it only
    for outputs of bounded size such as a submission file. With
    ``partition_by`` each partition value gets its own folder holding one file.
    """
    out = to_csv_text(df)
    if single_file:
        out = out.coalesce(1)
    elif partition_by:
        out = out.repartition(*partition_by)
    writer = (out.write.mode(mode).option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("emptyValue", '""'))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_submission_csv(spark: SparkSession, path: str, texts: str | None = None) -> DataFrame:
    """Read forecast files with header ``ID,predicted_weight`` back into typed rows.

    Values use the prediction text rules, so ``inf`` and ``-inf`` come back as
    infinities and empty fields as null. Partition folders (``name=value``)
    become columns as usual. A folder without files needs ``texts``, the stored
    columns as text and the partition columns in DDL form.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "FAILFAST").csv(path, schema=texts))
    extra = [c for c in raw.columns if c not in ("ID", "predicted_weight")]
    return raw.select(*extra, F.col("ID").cast("bigint").alias("ID"),
                      prediction_value(F.col("predicted_weight")).alias("predicted_weight"))
