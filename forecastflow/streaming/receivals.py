"""Structured Streaming jobs over receival exports landing as files.

The running totals are kept in Spark's state store, one row per material, and
written as a whole on every micro-batch (complete mode through ``foreachBatch``
with overwrite). The daily totals are written per micro-batch and added up when
read. Either way, re-running a batch after a failure rewrites the same files.
The checkpoint folder records offsets and state: a restarted query continues
after the last committed batch, without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.functions.numbers import weight_sum
from forecastflow.functions.timestamps import datetime_text_valid, hours_between, parse_utc
from forecastflow.sources import schemas

LATE_HOURS = 48.0


def read_receival_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Receival exports (parquet files in ``source``) as a stream with the declared schema."""
    return (spark.readStream.schema(schemas.RECEIVALS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run(query_df: DataFrame, checkpoint: str, sink, mode: str = "complete") -> None:
    writer = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    query = writer.foreachBatch(sink).start() if callable(sink) else writer.format("parquet").option(
        "path", sink).start()
    query.awaitTermination()


def running_totals_state(stream: DataFrame) -> DataFrame:
    """Per material: rows, weight (null and NaN skipped) and latest registration."""
    return stream.where(F.col("rm_id").isNotNull()).groupBy("rm_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        weight_sum(F.col("net_weight")).alias("total_weight"),
        F.max("registered_at").alias("last_registered_at"))


def run_running_totals(spark: SparkSession, source: str, base: str, files_per_batch: int = 1) -> DataFrame:
    """Maintain per-material running totals from the stream at ``source``; return the table."""
    table = f"{base}/running_totals"
    _run(running_totals_state(read_receival_stream(spark, source, files_per_batch)), f"{base}/_checkpoint/running_totals",
         _overwrite(table))
    return spark.read.parquet(table)


def classify_arrivals(stream: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    """Add UTC ``arrival``, ``malformed`` (non-null unreadable text) and ``late``
    (registered more than ``late_hours`` after arrival)."""
    text = F.col("date_arrival")
    arrival = parse_utc(text)
    return (stream.withColumn("arrival", arrival)
            .withColumn("malformed", text.isNotNull() & ~F.coalesce(datetime_text_valid(text), F.lit(True)))
            .withColumn("late", F.coalesce(hours_between(F.col("registered_at"), F.col("arrival"))
                                           > late_hours, F.lit(False))))


def run_daily_totals(spark: SparkSession, source: str, base: str, late_hours: float = LATE_HOURS,
                     files_per_batch: int = 1) -> DataFrame:
    """Daily weight per material from the stream, late rows set aside.

    Every batch is read and parsed once. It adds a folder of its own to
    ``base``/late, ``base``/quarantine and ``base``/daily, which holds the
    batch's totals; those of all batches add up to the result. A batch that is
    run again after a stop replaces its folders, so nothing is lost or counted twice.
    """
    raw_cols = [f.name for f in schemas.RECEIVALS.fields]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = classify_arrivals(batch, late_hours).persist()
        counted = rows.where(F.col("rm_id").isNotNull() & F.col("arrival").isNotNull() & ~F.col("late"))
        daily = counted.groupBy("rm_id", F.to_date("arrival").alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows"), weight_sum(F.col("net_weight")).alias("total_weight"))
        late, malformed = rows.where(F.col("late")).select(*raw_cols, "arrival"), rows.where(F.col("malformed")).select(*raw_cols)
        for name, part in {"late": late, "quarantine": malformed, "daily": daily}.items():
            part.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")
        rows.unpersist()

    _run(read_receival_stream(spark, source, files_per_batch), f"{base}/_checkpoint/daily", write, mode="append")
    return spark.read.parquet(f"{base}/daily").groupBy("rm_id", "day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_weight").alias("total_weight"))
