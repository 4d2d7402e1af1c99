"""Trucks weighed at the gate whose receival isn't registered in time, from two streams.

Both streams are read by one query. A weighing waits until the stream lagging
behind has passed its deadline. Only then is it looked up among the receivals and
reported if it has none, so the result doesn't depend on which stream runs ahead.
From one batch to the next go only the weighings still waiting and the receivals
that can belong to a later one. They are kept as files and joined like any
table, so large batches need no more memory than small ones.

An export that has ended moves no deadline. Its last file is a heartbeat:
one row with the order number ``HEARTBEAT`` and a time beyond all deadlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.plans.receivals import RECEIVAL_KEY
from forecastflow.sources import schemas

HEARTBEAT = -1
WITHIN = "48 hours"
OUT_OF_ORDER = "1 hour"      # rows may come this much later than newer ones of their stream
REPORTED = schemas.columns("transport_id BIGINT, purchase_order_id BIGINT, purchase_order_item_no INT, receival_item_no INT, "
                           "weighed_at TIMESTAMP, deadline TIMESTAMP")


def unregistered(weighings: DataFrame, receivals: DataFrame, within: str = WITHIN) -> DataFrame:
    """Weighings without a receival of the same key registered ``within`` that time before or after them."""
    registered = receivals.select(*[F.col(name).alias(f"registered_{name}") for name in RECEIVAL_KEY], F.col("registered_at").alias("registered"))
    same = [F.col(name) == F.col(f"registered_{name}") for name in RECEIVAL_KEY]
    limit = F.expr(f"interval {within}")
    missing = weighings.dropna(subset=RECEIVAL_KEY).where(F.col("purchase_order_id") != HEARTBEAT).join(
        registered, [*same, F.col("registered") >= F.col("weighed_at") - limit, F.col("registered") <= F.col("weighed_at") + limit], "left_anti")
    return missing.dropDuplicates(["transport_id"]).select("transport_id", *RECEIVAL_KEY, "weighed_at", (F.col("weighed_at") + limit).alias("deadline"))


def reached(rows: DataFrame) -> Column:
    """The time up to which both streams have arrived; the year 1 as long as one of them has no rows."""
    weighed, registered = F.max("weighed_at"), F.max("registered_at")
    both = F.when(weighed.isNotNull() & registered.isNotNull(), F.least(weighed, registered) - F.expr(f"interval {OUT_OF_ORDER}"))
    return F.timestamp_micros(F.lit(rows.agg(F.unix_micros(F.coalesce(both, F.lit("0001-01-01").cast("timestamp")))).first()[0]))


def run_unregistered_loads(spark: SparkSession, weighings: str, receivals: str, base: str,
                           files_per_batch: tuple[int, int] = (1, 1)) -> DataFrame:
    """Process what has arrived in two folders of Parquet files and return all reports so far.

    Every batch adds a folder to ``base``/reports and one to ``base``/waiting,
    which holds the rows that the next batch needs. A batch that is run again
    after a stop replaces its folders, so no report is lost or repeated.
    """
    trucks, registered = [spark.readStream.schema(schema).option("maxFilesPerTrigger", n).parquet(source) for schema, source, n in zip(
        (schemas.TRANSPORTATION, schemas.RECEIVALS), (weighings, receivals), files_per_batch)]
    arriving = trucks.select("transport_id", *RECEIVAL_KEY, "weighed_at").unionByName(
        registered.select(*RECEIVAL_KEY, "registered_at"), allowMissingColumns=True)
    limit = F.expr(f"interval {WITHIN}")

    def write(batch: DataFrame, batch_id: int) -> None:
        waiting = batch.sparkSession.read.schema(batch.schema).parquet(f"{base}/waiting/batch={batch_id - 1}") if batch_id else batch.limit(0)
        rows = waiting.unionByName(batch)
        before, now = reached(waiting), reached(rows)
        deadline = F.col("weighed_at") + limit
        due = rows.where((deadline >= before) & (deadline < now))
        unregistered(due, rows.where(F.col("registered_at").isNotNull())).write.mode("overwrite").parquet(f"{base}/reports/batch={batch_id}")
        rows.where((deadline >= now) | (F.col("registered_at") + limit + limit >= now)).write.mode("overwrite").parquet(
            f"{base}/waiting/batch={batch_id}")

    query = (arriving.writeStream.option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).foreachBatch(write).start())
    query.awaitTermination()
    return spark.read.parquet(f"{base}/reports").select(*REPORTED.names)


# Reference SQL (DuckDB, tables as views): the reports once both streams have ended.
UNREGISTERED_LOADS_SQL = """
SELECT DISTINCT transport_id, purchase_order_id, purchase_order_item_no, receival_item_no, weighed_at, weighed_at + INTERVAL 48 HOUR AS deadline
FROM transportation t WHERE purchase_order_id IS NOT NULL AND purchase_order_item_no IS NOT NULL AND receival_item_no IS NOT NULL
AND NOT EXISTS (
  SELECT 1 FROM receivals r
  WHERE r.purchase_order_id = t.purchase_order_id AND r.purchase_order_item_no = t.purchase_order_item_no
    AND r.receival_item_no = t.receival_item_no AND r.registered_at BETWEEN t.weighed_at - INTERVAL 48 HOUR AND t.weighed_at + INTERVAL 48 HOUR)
"""
