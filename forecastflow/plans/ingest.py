"""Ingest jobs: curated receivals with a quarantine, an incremental load that
resumes after a stop, typed submissions and the submission CSV round trip.

Outputs go to stable paths under the session's work folder (see
:func:`forecastflow.session.job_path`), so a rerun replaces a table instead
of adding a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from forecastflow.functions.numbers import nan_to_null
from forecastflow.functions.timestamps import datetime_text_valid, in_period, parse_utc
from forecastflow.plans.scoring import parse_submissions
from forecastflow.session import job_path
from forecastflow.sources import schemas
from forecastflow.sources.csv import read_submission_csv, write_csv
from forecastflow.sources.tables import read_table

CURATED_COLUMNS = [f.name for f in schemas.RECEIVALS.fields]
CURATED = schemas.columns("rm_id BIGINT, purchase_order_id BIGINT, purchase_order_item_no INT, receival_item_no INT, batch_id BIGINT, "
                          "date_arrival TIMESTAMP_NTZ, receival_status STRING, net_weight DOUBLE, supplier_id BIGINT, "
                          "registered_at TIMESTAMP, arrival_month STRING")
MALFORMED_ARRIVAL = "malformed date_arrival"


def split_receivals(receivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantine) rows of raw receivals.

    Curated: arrival null or valid, ``date_arrival`` as UTC wall time, NaN
    weight as null, other columns unchanged, plus ``arrival_month``
    (``yyyy-MM``, null for null arrival). Quarantine: rows with malformed
    non-null arrival text, unchanged, with a ``reason``.
    """
    valid = datetime_text_valid(F.col("date_arrival"))
    curated = (receivals.where(F.col("date_arrival").isNull() | valid)
               .withColumn("date_arrival", parse_utc(F.col("date_arrival")))
               .withColumn("net_weight", nan_to_null(F.col("net_weight")))
               .withColumn("arrival_month", F.date_format("date_arrival", "yyyy-MM")))
    quarantine = (receivals.where(F.col("date_arrival").isNotNull() & ~valid)
                  .withColumn("reason", F.lit(MALFORMED_ARRIVAL)))
    return curated, quarantine


def write_curated(receivals: DataFrame, table: str, quarantine: str, mode: str = "errorifexists") -> None:
    """Write curated receivals partitioned by arrival month, and the quarantine.

    Rows are first ranged by month, arrival and registration, so a month lies
    in few files with narrow time ranges however many tasks read the input.
    ``mode`` is passed to the writers; the ingest job uses ``overwrite`` on
    its own output paths so that a rerun replaces its table.
    """
    curated, bad = split_receivals(receivals)
    curated.repartitionByRange("arrival_month", "date_arrival", "registered_at").write.mode(mode).partitionBy("arrival_month").parquet(table)
    bad.write.mode(mode).parquet(quarantine)


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    """The curated receivals table, in declared column order."""
    return spark.read.schema(CURATED).parquet(table).select(*CURATED_COLUMNS)


def curated_period(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    """Curated receivals with UTC arrival in ``[start, end)``.

    The month bounds prune the ``arrival_month`` partitions and the exact
    bounds on the stored ``TIMESTAMP_NTZ`` arrival reach the parquet scan,
    so a 150-day period reads five or six monthly partitions, not the whole
    history, and no text is parsed again.
    """
    first_month, last_month = start[:7], end[:7]
    rows = spark.read.schema(CURATED).parquet(table)
    kept = rows.where((F.col("arrival_month") >= first_month) & (F.col("arrival_month") <= last_month)
                      & in_period(F.col("date_arrival"), start, end))
    return kept.select(*CURATED_COLUMNS)


def receivals_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Type and normalise raw receivals into a curated table with a quarantine."""
    base = job_path(spark, "receivals_ingest", root)
    write_curated(read_table(spark, root, "receivals"), f"{base}/curated", f"{base}/quarantine", mode="overwrite")
    return read_curated(spark, f"{base}/curated")


# ---------------------------------------------------------------------------
# Incremental load


PLANNED_BATCHES = 1000     # cut points the driver holds at a time
BATCHES_AT_ONCE = 40       # batches that one job writes and commits
UNREGISTERED = -(1 << 62)  # the batch of rows without a registration time


def batch_bounds(receivals: DataFrame, batch_rows: int, planned: int = PLANNED_BATCHES) -> list[int]:
    """Cut points (epoch microseconds of ``registered_at``) that end batches of about ``batch_rows`` rows.

    Rows sharing a registration time stay in one batch. At most ``planned``
    cut points are returned; rows after the last one are left to the next call.
    """
    n = receivals.count()
    n_bounds = min(planned, -(-n // batch_rows) - 1)
    if n_bounds < 1:
        return []
    micros = receivals.select(F.unix_micros("registered_at").alias("t"))
    probs = [i * batch_rows / n for i in range(1, n_bounds + 1)]
    return sorted({int(b) for b in micros.approxQuantile("t", probs, batch_rows / (4 * n))})


def registered_between(receivals: DataFrame, start: int, end: int | None) -> DataFrame:
    """Rows registered in ``[start, end)``, given in epoch microseconds; the limits reach the parquet scan."""
    rows = receivals.where(F.col("registered_at") >= F.timestamp_micros(F.lit(start)))
    return rows if end is None else rows.where(F.col("registered_at") < F.timestamp_micros(F.lit(end)))


def _batches(spark: SparkSession, read: Callable[[DataFrameReader], DataFrame]) -> DataFrame:
    """The ``batch`` column of what ``read`` finds; no rows before anything is written."""
    schema = "batch long"
    try:
        return read(spark.read.schema(schema))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_incrementally(spark: SparkSession, receivals: DataFrame, base: str, batch_rows: int = 50_000,
                       stop_after: int | None = None) -> DataFrame:
    """Append receivals to ``base``/table in ``registered_at`` order, batch by batch.

    A batch has its own folder, named by the registration time it starts at.
    It is written with overwrite and then committed by a line added to the
    progress. One job writes up to ``BATCHES_AT_ONCE`` batches that follow each
    other, so a stop costs no more than those. A run starts by writing the last
    committed batch again, so rows that the input has gained since then are taken
    in, and a batch that was cut short at any moment is either replaced or never
    read. New rows must not be registered before that batch. ``stop_after`` ends
    the run after so many batches. Rows without a registration time have a batch
    of their own, which every run writes first and doesn't count.

    The rows still to load are put in order once and kept on the executors' disks,
    so a batch reads its own part of them and not the whole input.
    """
    progress, table, quarantine = f"{base}/_progress", f"{base}/table", f"{base}/quarantine"

    def write_batches(rows: DataFrame, starts: list[int]) -> None:
        micros = F.unix_micros("registered_at")
        batch = F.coalesce(*[F.when(micros >= start, F.lit(start)) for start in reversed(starts)], F.lit(starts[0]))
        curated, bad = split_receivals(rows.withColumn("batch", batch))
        for part, path in ((curated.drop("arrival_month"), table), (bad, quarantine)):
            (part.repartition("batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(path))
        spark.createDataFrame([(start,) for start in starts], "batch long").coalesce(1).write.mode("append").json(progress)

    def empty_batches(first: int) -> None:
        """Empties what earlier runs left from ``first`` on; batches that end elsewhere now may have no rows to replace it with."""
        for rows, path in zip(split_receivals(receivals.limit(0)), (table, quarantine)):
            left = _batches(spark, lambda reader: reader.parquet(path)).where(F.col("batch") >= first).distinct()
            for row in left.collect():
                rows.drop("arrival_month").write.mode("overwrite").parquet(f"{path}/batch={row['batch']}")

    write_batches(receivals.where(F.col("registered_at").isNull()), [UNREGISTERED])
    committed = _batches(spark, lambda reader: reader.json(progress))
    start = committed.where(F.col("batch") != UNREGISTERED).agg(F.max("batch")).first()[0]
    if start is None:
        start = receivals.agg(F.min(F.unix_micros("registered_at"))).first()[0] or 0
    empty_batches(start)
    ordered = registered_between(receivals, start, None).repartitionByRange("registered_at").persist(StorageLevel.DISK_ONLY)
    ran = 0
    while start is not None and (stop_after is None or ran < stop_after):
        rest = registered_between(ordered, start, None)
        whole = rest.count() <= PLANNED_BATCHES * batch_rows
        ends = [end for end in batch_bounds(rest, batch_rows) if end > start]
        ends = [*ends, None] if whole or not ends else ends
        if stop_after is not None:
            ends = ends[:stop_after - ran]
        for i in range(0, len(ends), BATCHES_AT_ONCE):
            some = ends[i:i + BATCHES_AT_ONCE]
            write_batches(registered_between(ordered, start, some[-1]), [start, *some[:-1]])
            start, ran = some[-1], ran + len(some)
    ordered.unpersist()
    loaded = spark.read.parquet(table).withColumn("batch", F.col("batch").cast("long"))
    return loaded.join(_batches(spark, lambda reader: reader.json(progress)).distinct(), "batch", "left_semi").select(*CURATED_COLUMNS)


def receivals_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Incremental, resumable load of receivals into the curated table."""
    base = job_path(spark, "receivals_incremental_load", root)
    return load_incrementally(spark, read_table(spark, root, "receivals"), base)


# ---------------------------------------------------------------------------
# Submissions


TYPED_SUBMISSIONS = schemas.columns(
    "team_id BIGINT, submitted_at TIMESTAMP, ID BIGINT, predicted_weight DOUBLE, kind STRING, "
    "submission_id BIGINT")


def submissions_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed upload lines with their parse outcome, written partitioned by upload.

    Lines are ranged by upload and ID first, so an upload lies in few files.
    """
    path = f"{job_path(spark, 'submissions_ingest', root)}/typed"
    typed = parse_submissions(read_table(spark, root, "submissions")).select(
        "submission_id", "team_id", "submitted_at", "ID", "predicted_weight", "kind")
    typed.repartitionByRange("submission_id", "ID").write.mode("overwrite").partitionBy("submission_id").parquet(path)
    return spark.read.schema(TYPED_SUBMISSIONS).parquet(path).select(
        "submission_id", "team_id", "submitted_at", "ID", "predicted_weight", "kind")


def submission_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write every upload's typed lines as one headed CSV file and read them back."""
    path = f"{job_path(spark, 'submission_roundtrip', root)}/files"
    typed = parse_submissions(read_table(spark, root, "submissions")).select(
        "submission_id", "ID", "predicted_weight")
    write_csv(typed, path, partition_by=["submission_id"], mode="overwrite")
    back = read_submission_csv(spark, path, "ID STRING, predicted_weight STRING, submission_id BIGINT")
    return back.select(F.col("submission_id").cast("bigint").alias("submission_id"), "ID", "predicted_weight")
