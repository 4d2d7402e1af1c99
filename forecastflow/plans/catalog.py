"""Data set inventory: which companion tables are present, and their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.sources import schemas
from forecastflow.sources.tables import read_table, try_read_table


def dataset_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per table: present, stored rows and declared column count.

    Required tables must exist and optional ones may be absent; a stored
    column of another type than declared fails the job before any data is read.
    """
    parts = []
    for name in (*schemas.REQUIRED_TABLES, *schemas.OPTIONAL_TABLES):
        declared = schemas.DECLARED[name]
        if name in schemas.REQUIRED_TABLES:
            df = read_table(spark, root, name)
        else:
            df = try_read_table(spark, root, name)
        if df is None:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(False).alias("present"),
                F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).alias("n_columns")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"), "n_rows",
                F.lit(len(declared.fields)).alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
