import pytest
from pyspark.sql import functions as F

from forecastflow.plans import catalog
from forecastflow.sources import schemas
from forecastflow.sources.csv import to_csv_text
from forecastflow.sources.tables import SchemaMismatch, read_table


def _export(df, path):
    # Timestamps as ISO text with offset, doubles as round-trip text.
    cols = [F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(c)
            if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in df.columns]
    to_csv_text(df.select(*cols)).coalesce(1).write.option("header", True).option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def test_type_mismatch_and_missing_required_table_fail(spark, scratch):
    spark.createDataFrame([(1, "x")], "ID bigint, weight string").write.parquet(f"{scratch}/solution.parquet")
    with pytest.raises(SchemaMismatch, match="weight"):
        read_table(spark, scratch, "solution")
    with pytest.raises(Exception):
        catalog.dataset_scan(spark, scratch)
