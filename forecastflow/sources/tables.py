"""Reading the data set's tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecastflow.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data set folder (one parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, declared: StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against ``declared`` by column name and project the declared columns.

    Metadata only: no job runs. A missing column or a different type raises
    :class:`SchemaMismatch`; extra stored columns are ignored.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{table}: column {field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{table}: column {field.name} is stored as "
                            f"{stored[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


# Where a competition data set keeps its CSV exports, relative to its folder,
# and the file names used for each table (one export is spelled "transportaton").
CSV_FOLDERS = ("", "kernel", "extended", "data", "data/kernel", "data/extended")
CSV_NAMES = {"transportation": ("transportation", "transportaton")}


def _missing_path(error: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def _read_csv_export(spark: SparkSession, root: str, name: str, declared: StructType) -> DataFrame | None:
    from forecastflow.sources.csv import read_csv_table
    for folder in CSV_FOLDERS:
        for file_name in CSV_NAMES.get(name, (name,)):
            path = "/".join(p for p in (root.rstrip("/"), folder, f"{file_name}.csv") if p)
            try:
                return read_csv_table(spark, path, declared)
            except AnalysisException as error:
                if not _missing_path(error):
                    raise
    return None


def read_table(spark: SparkSession, root: str, name: str,
               declared: StructType | None = None) -> DataFrame:
    """Read table ``name`` of a data set folder and conform it to its declared schema.

    The table is ``<root>/<name>.parquet``; when that does not exist, a
    headed CSV export ``<name>.csv`` in the folder or its ``kernel`` /
    ``extended`` subfolders is read instead, binding columns by header name.
    """
    declared = declared or schemas.DECLARED[name]
    try:
        return conform(spark.read.parquet(table_path(root, name)), declared, name)
    except AnalysisException as error:
        if not _missing_path(error):
            raise
        df = _read_csv_export(spark, root, name, declared)
        if df is None:
            raise
        return df


def read_dataset(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of a data set folder by name; absent optional tables are left out."""
    tables = {name: read_table(spark, root, name) for name in schemas.REQUIRED_TABLES}
    for name in (*schemas.OPTIONAL_TABLES, "submissions"):
        df = try_read_table(spark, root, name)
        if df is not None:
            tables[name] = df
    return tables


def try_read_table(spark: SparkSession, root: str, name: str,
                   declared: StructType | None = None) -> DataFrame | None:
    """Like :func:`read_table`, but None when the table's path does not exist."""
    try:
        return read_table(spark, root, name, declared)
    except AnalysisException as error:
        if _missing_path(error):
            return None
        raise
