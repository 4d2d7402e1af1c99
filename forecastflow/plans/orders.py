"""Purchase orders: current order lines, quantities in kilograms, planned
delivery times, fill rates and delivery delays against receivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from forecastflow.functions.numbers import nan_to_null, trim_space, weight_sum
from forecastflow.functions.timestamps import datetime_text_valid, parse_utc
from forecastflow.operators.latest import latest_per_key, merge_latest
from forecastflow.plans.receivals import RECEIVAL_KEY, RECEIVAL_ORDER, latest_receivals
from forecastflow.session import files_version, job_path, work_dir
from forecastflow.sources import schemas
from forecastflow.sources.tables import read_table

LINE_KEY = ["purchase_order_id", "purchase_order_item_no"]
# Version order of an order line: latest modification wins, then the other
# columns in this order, nulls lowest, text by code point.
VERSION_ORDER = ["modified_date_time", "created_date_time", "status", "quantity", "unit",
                 "delivery_date", "product_id", "product_version", "supplier_id", "note"]

# Ordered units and their size in kilograms (unit text is trimmed and upper-cased first).
KG_PER_UNIT = {"KG": 1.0, "LBS": 0.45359237, "T": 1000.0}


def current_lines(purchase_orders: DataFrame) -> DataFrame:
    """One row per order line: its winning version, columns unchanged."""
    return latest_per_key(purchase_orders, LINE_KEY, VERSION_ORDER)


def purchase_orders_current(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines merged from all versions at once (see ``upsert`` for batches)."""
    return current_lines(read_table(spark, root, "purchase_orders"))


LINE_BUCKETS = 16


def _line_bucket(n_buckets: int):
    return F.pmod(F.xxhash64(*LINE_KEY), F.lit(n_buckets)).cast("int")


def read_order_lines(spark: SparkSession, table: str) -> DataFrame | None:
    """The keyed order line table at ``table`` (with its ``bucket`` column), or None if absent."""
    try:
        return spark.read.schema(_LINE_TABLE).parquet(table)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return None
        raise


_LINE_TABLE = StructType(list(schemas.PURCHASE_ORDERS.fields) + [StructField("bucket", IntegerType(), True)])


def upsert_order_lines(spark: SparkSession, table: str, batch: DataFrame, n_buckets: int = LINE_BUCKETS) -> None:
    """Merge a batch of order line versions into the keyed table at ``table``.

    The table is partitioned by a hash bucket of the line key. Only buckets
    the batch touches are read (their numbers, at most ``n_buckets``, become a
    partition filter), merged with :func:`merge_latest` and
    replaced (dynamic partition overwrite); the merged rows are checkpointed
    first, so the write never reads the files it replaces. A stored line is
    replaced only by a version that wins the version order, so merging a
    batch twice, or batches in any order, gives the same table.
    """
    work_dir(spark)
    incoming = current_lines(batch.select(*[f.name for f in schemas.PURCHASE_ORDERS.fields])) \
        .withColumn("bucket", _line_bucket(n_buckets)).checkpoint()
    stored = read_order_lines(spark, table)
    touched = [row["bucket"] for row in incoming.select("bucket").distinct().collect()]
    current = None if stored is None else stored.where(F.col("bucket").isin(touched))
    merged = merge_latest(current, incoming, [*LINE_KEY, "bucket"], VERSION_ORDER).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table))


def purchase_orders_upsert(spark: SparkSession, root: str, n_batches: int = 3) -> DataFrame:
    """Merge all order line versions into the keyed table in ``n_batches`` batches; return the table."""
    po = read_table(spark, root, "purchase_orders")
    table = f"{job_path(spark, 'purchase_orders_upsert', f'{root} {files_version(po)}')}/lines"
    part = F.pmod(F.xxhash64(*po.columns), F.lit(n_batches))
    for i in range(n_batches):
        upsert_order_lines(spark, table, po.where(part == i))
    return read_order_lines(spark, table).drop("bucket")


def with_kilograms(lines: DataFrame) -> DataFrame:
    """Add ``unit_known`` and ``quantity_kg`` (null for unknown units or null quantity)."""
    unit = F.upper(F.trim(F.col("unit")))
    factor = F.lit(None).cast("double")
    for name, kg in KG_PER_UNIT.items():
        factor = F.when(unit == name, F.lit(kg)).otherwise(factor)
    return lines.withColumn("unit_known", F.coalesce(unit.isin(*KG_PER_UNIT), F.lit(False))) \
                .withColumn("quantity_kg", F.col("quantity") * factor)


def po_unit_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines with the ordered quantity in kilograms."""
    lines = with_kilograms(purchase_orders_current(spark, root))
    return lines.select(*LINE_KEY, "product_id", "supplier_id", "quantity", "unit", "unit_known", "quantity_kg")


def delivery_times(purchase_orders: DataFrame) -> DataFrame:
    """Every version with ``delivery_at`` (UTC wall time) and ``valid`` (false for malformed text)."""
    text = F.col("delivery_date")
    return purchase_orders.withColumn("valid", F.coalesce(datetime_text_valid(text), F.lit(True))) \
                          .withColumn("delivery_at", parse_utc(text))


def write_delivery_quarantine(purchase_orders: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write versions with malformed delivery text, unchanged, to ``path``."""
    d = delivery_times(purchase_orders)
    d.where(~F.col("valid")).select(*purchase_orders.columns).write.mode(mode).parquet(path)


def po_delivery_dates(spark: SparkSession, root: str) -> DataFrame:
    """Planned delivery text of every order line version, parsed to UTC; versions with
    malformed text are also written to a quarantine table."""
    po = read_table(spark, root, "purchase_orders")
    write_delivery_quarantine(po, f"{job_path(spark, 'po_delivery_dates', root)}/quarantine", mode="overwrite")
    d = delivery_times(po)
    return d.select(*LINE_KEY, "modified_date_time", "delivery_date", "delivery_at", "valid")


def line_weights(latest: DataFrame, keys: list[str] = LINE_KEY) -> DataFrame:
    """Receivals (one row each) and kilograms received per order line."""
    return latest.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_receivals"), weight_sum(F.col("net_weight")).alias("received_kg"))


def line_receipts(receivals: DataFrame) -> DataFrame:
    """Per order line: receivals (latest version per receival key) and kilograms received."""
    return line_weights(latest_receivals(receivals))


def po_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per current order line: ordered against received kilograms."""
    lines = with_kilograms(purchase_orders_current(spark, root))
    got = line_receipts(read_table(spark, root, "receivals"))
    j = lines.join(got, on=LINE_KEY, how="left")
    qkg = F.col("quantity_kg")
    received = F.coalesce(F.col("received_kg"), F.lit(0.0))
    return j.select(*LINE_KEY, "quantity_kg",
                    F.coalesce(F.col("n_receivals"), F.lit(0)).alias("n_receivals"),
                    received.alias("received_kg"),
                    F.when(qkg.isNotNull() & (qkg != 0), received / qkg).alias("fill_ratio"))


def delivery_delays(purchase_orders: DataFrame, receivals: DataFrame) -> DataFrame:
    """Per receival key with a known order line: days from planned to actual UTC arrival date."""
    planned = delivery_times(current_lines(purchase_orders)).select(
        *LINE_KEY, F.col("delivery_at").alias("planned_delivery"))
    latest = latest_receivals(receivals)
    j = latest.join(planned, on=LINE_KEY, how="inner")
    delay = F.datediff(F.to_date("date_arrival"), F.to_date("planned_delivery"))
    return j.select(*LINE_KEY, "receival_item_no", "supplier_id", "date_arrival", "planned_delivery",
                    delay.cast("int").alias("delay_days"))


def po_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Days between each receival's planned delivery date and its UTC arrival date."""
    return delivery_delays(read_table(spark, root, "purchase_orders"), read_table(spark, root, "receivals"))


def supplier_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: share of receivals on or before the planned date, and mean delay."""
    d = po_delivery_delay(spark, root).where(F.col("supplier_id").isNotNull())
    delay = F.col("delay_days")
    agg = d.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(delay).alias("n_known"),
        F.count_if(delay <= 0).alias("n_on_time"),
        F.avg(delay).alias("mean_delay_days"))
    return agg.select("supplier_id", "n_rows", "n_known",
                      F.when(F.col("n_known") > 0, F.col("n_on_time") / F.col("n_known")).alias("on_time_share"),
                      "mean_delay_days")


FIRST_MONTH, LAST_MONTH = "2010-01-01", "2015-01-01"


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def first_known(instant: Column, first: str = FIRST_MONTH) -> Column:
    """The first month start (UTC) after an instant, but none before ``first``."""
    return F.greatest(F.add_months(F.trunc(utc_day(instant), "month"), 1), F.lit(first).cast("date"))


def receipt_changes(receivals: DataFrame, first: str = FIRST_MONTH) -> DataFrame:
    """(line key, month, received_kg): by how much the weight known to be received on an order line changed for each month start.

    A re-weighing replaces what was known of its receival, so only the difference counts.
    """
    known = latest_per_key(receivals.select(*RECEIVAL_KEY, "registered_at", "net_weight", "batch_id", "rm_id", "supplier_id", "date_arrival",
                                            "receival_status", first_known(F.col("registered_at"), first).alias("month")),
                           [*RECEIVAL_KEY, "month"], RECEIVAL_ORDER)
    weight = F.coalesce(nan_to_null(F.col("net_weight")), F.lit(0.0))
    before = F.lag(weight, 1, 0.0).over(Window.partitionBy(*RECEIVAL_KEY).orderBy("month"))
    return known.select(*LINE_KEY, "month", (weight - before).alias("change")).groupBy(*LINE_KEY, "month").agg(F.sum("change").alias("received_kg"))


def backlog_history(purchase_orders: DataFrame, receivals: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Open order lines per month start and product, as they were known at that time.

    Versions and receipts become changes at the first month start that knows of
    them. One window per order line turns its changes, at most one a month, into
    intervals in which nothing changes, and only these are spread over months. So
    the history is read once, and what is recorded later can't reach an earlier month.
    """
    version = F.struct(*VERSION_ORDER)
    versions = purchase_orders.groupBy(*LINE_KEY, first_known(F.col("modified_date_time"), first).alias("month")).agg(F.max(version).alias("version"))
    changes = versions.withColumn("received_kg", F.lit(0.0)).unionByName(
        receipt_changes(receivals, first).withColumn("version", F.lit(None).cast(versions.schema["version"].dataType)))
    changes = changes.where(F.col("month") <= F.lit(last).cast("date")).groupBy(*LINE_KEY, "month").agg(
        F.max("version").alias("version"), F.sum("received_kg").alias("received_kg"))
    line = Window.partitionBy(*LINE_KEY).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(line), -1), F.lit(last).cast("date"))
    states = changes.select(*LINE_KEY, "month", until.alias("until"), F.last("version", ignorenulls=True).over(line).alias("version"),
                            F.sum("received_kg").over(line).alias("received_kg"))
    is_open = F.lower(trim_space(F.col("version.status"))) == "open"
    lines = with_kilograms(states.where(is_open).select("month", "until", "received_kg", "version.*"))
    lines = lines.select("product_id", parse_utc(F.col("delivery_date")).alias("delivery_at"),
                         F.greatest(nan_to_null(F.col("quantity_kg")) - F.col("received_kg"), F.lit(0.0)).alias("all"),
                         F.col("quantity_kg").isNull() | F.isnan("quantity_kg"),
                         F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("as_of")).toDF(
        "product_id", "delivery_at", "outstanding", "unknown", "as_of")
    known = F.when(~F.col("unknown"), F.col("outstanding"))
    late = F.col("delivery_at") < F.col("as_of").cast("timestamp_ntz")
    return lines.groupBy("as_of", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("unknown").alias("n_unknown"),
        F.coalesce(F.sum(known), F.lit(0.0)).alias("outstanding_kg"), F.coalesce(F.sum(F.when(late, known)), F.lit(0.0)).alias("overdue_kg"))


def order_backlog_history(spark: SparkSession, root: str) -> DataFrame:
    """The order book at every month start: ordered but not yet received weight per product, and what was overdue."""
    return backlog_history(read_table(spark, root, "purchase_orders"), read_table(spark, root, "receivals"))


# Reference SQL (DuckDB, tables as views) for testing the backlog: every month start is worked out on its own.
ORDER_BACKLOG_HISTORY_SQL = r"""
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2010-01-01', DATE '2015-01-01', INTERVAL 1 MONTH)) AS DATE) AS as_of),
versions AS (
  SELECT as_of, o.* FROM months JOIN purchase_orders o ON CAST(o.modified_date_time AS TIMESTAMPTZ) < CAST(as_of AT TIME ZONE 'UTC' AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (
    PARTITION BY as_of, purchase_order_id, purchase_order_item_no
    ORDER BY modified_date_time DESC, created_date_time DESC, status DESC NULLS LAST, quantity DESC NULLS LAST, unit DESC NULLS LAST,
             delivery_date DESC NULLS LAST, product_id DESC NULLS LAST, product_version DESC NULLS LAST) = 1),
weighed AS (
  SELECT as_of, r.* FROM months JOIN receivals r ON CAST(r.registered_at AS TIMESTAMPTZ) < CAST(as_of AT TIME ZONE 'UTC' AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (
    PARTITION BY as_of, purchase_order_id, purchase_order_item_no, receival_item_no
    ORDER BY registered_at DESC, net_weight DESC NULLS LAST) = 1),
received AS (
  SELECT as_of, purchase_order_id, purchase_order_item_no, sum(CASE WHEN isnan(net_weight) THEN 0 ELSE net_weight END) AS kg
  FROM weighed GROUP BY ALL),
lines AS (
  SELECT as_of, product_id,
         quantity * CASE upper(trim(unit)) WHEN 'KG' THEN 1.0 WHEN 'LBS' THEN 0.45359237 WHEN 'T' THEN 1000.0 END AS ordered,
         coalesce(kg, 0) AS kg,
         TRY_CAST(regexp_replace(CASE WHEN regexp_matches(delivery_date, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN delivery_date
                                      ELSE delivery_date || 'Z' END, ' ([+-][0-9]{2}:[0-9]{2})$', '\1') AS TIMESTAMPTZ) AS delivery
  FROM versions LEFT JOIN received USING (as_of, purchase_order_id, purchase_order_item_no) WHERE lower(trim(status)) = 'open')
SELECT as_of, product_id, count(*) AS n_lines, count(*) FILTER (WHERE ordered IS NULL OR isnan(ordered)) AS n_unknown,
       coalesce(sum(greatest(ordered - kg, 0)) FILTER (WHERE NOT isnan(ordered)), 0.0)::DOUBLE AS outstanding_kg,
       coalesce(sum(greatest(ordered - kg, 0)) FILTER (WHERE NOT isnan(ordered) AND delivery < CAST(as_of AT TIME ZONE 'UTC' AS TIMESTAMPTZ)), 0.0)::DOUBLE AS overdue_kg
FROM lines GROUP BY as_of, product_id
"""
