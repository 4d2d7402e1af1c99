"""Scoring uploads as they arrive.

Each micro-batch of upload lines is parsed and stored in a staging table
partitioned by a hash bucket of the upload and by batch, written with dynamic
partition overwrite so a replayed batch replaces its own files. The uploads
touched by the batch are then re-validated from all their staged lines, reading
only the buckets they lie in, and their result rows replace the previous ones in a results
table partitioned by upload: an upsert of one row per upload. An upload split
over several batches is rescored as its lines arrive and ends with the same
row as a batch run over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.plans.scoring import parse_submissions, submission_checks
from forecastflow.sources import schemas

STAGED = schemas.columns(
    "submission_id BIGINT, team_id BIGINT, submitted_at TIMESTAMP, ID BIGINT, predicted_text STRING, "
    "predicted_weight DOUBLE, kind STRING, bucket INT, batch BIGINT")
RESULT = schemas.columns("team_id BIGINT, status STRING, score DOUBLE, submission_id BIGINT")
UPLOAD_BUCKETS = 64     # a staging folder keeps the number it was started with


def read_submission_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schemas.SUBMISSIONS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def staged_lines(spark: SparkSession, staging: str, buckets: list[int]) -> DataFrame:
    """All staged upload lines of the given buckets; the others are not read."""
    return spark.read.schema(STAGED).parquet(staging).where(F.col("bucket").isin(buckets))


def score_batch(spark: SparkSession, solution: DataFrame, staging: str, results: str,
                n_buckets: int = UPLOAD_BUCKETS):
    """The ``foreachBatch`` function: stage the lines, rescore touched uploads, upsert results."""
    bucket = F.pmod(F.xxhash64("submission_id"), F.lit(n_buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_submissions(batch).withColumn("bucket", bucket).withColumn("batch", F.lit(batch_id).cast("bigint"))
        (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch").parquet(staging))
        touched = batch.select("submission_id").distinct()
        buckets = [row["bucket"] for row in touched.select(bucket.alias("bucket")).distinct().collect()]
        lines = staged_lines(spark, staging, buckets).join(touched, "submission_id", "left_semi")
        scored = submission_checks(lines.drop("bucket", "batch"), solution).select(
            "team_id", "status", "score", "submission_id")
        (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("submission_id").parquet(results))
    return handle


def run_stream_scoring(spark: SparkSession, source: str, solution: DataFrame, base: str) -> DataFrame:
    """Score the upload stream at ``source`` against ``solution``; return the results table."""
    staging, results = f"{base}/staging", f"{base}/results"
    query = (read_submission_stream(spark, source).writeStream
             .option("checkpointLocation", f"{base}/_checkpoint/scores")
             .trigger(availableNow=True)
             .foreachBatch(score_batch(spark, solution, staging, results)).start())
    query.awaitTermination()
    return spark.read.schema(RESULT).parquet(results).select("submission_id", "team_id", "status", "score")
