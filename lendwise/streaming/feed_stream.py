"""Continuous ingest of the landing order feed with Structured Streaming.

Feed lines (source_file, line_no, arrived_at, line) land as files in a
landing folder; ``spark.readStream`` picks up new files in landing order and
the query's checkpoint records which files are done, so a restart resumes
where it stopped.

Each micro-batch runs in ``foreachBatch`` and writes everything it produces
into partitions named by the batch (epoch) id, replacing that partition.  A
batch replayed after a failure therefore overwrites its own earlier attempt:
no line is lost or counted twice, and no streaming state grows with the feed.

Per batch:

* accepted lines are typed as orders; copies of a line text already ingested
  in an earlier batch, or landing later within the batch, are dropped;
* rejected lines are quarantined with their reason;
* daily sales per shop and day (on-time vs late lines) and reject counts per
  arrival day are appended as per-batch partial sums;
* repeat-buyer alerts are raised when a (shop, day, customer) reaches its
  third order, using the counts of earlier batches;
* spike alerts are recomputed for the (shop, day) groups the batch touched.

The ``read_*`` functions give the current result of each output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.parse import exact_ratio, money_cents
from lendwise.policy import DOCUMENTED, Policy
from lendwise.schemas import ORDER_COLUMNS
from lendwise.sources.feed import typed_lines

FEED_SCHEMA = "source_file string, line_no bigint, arrived_at timestamp_ntz, line string"
ORDER_TYPES = {"order_date": "date", "order_money": "decimal(18,2)", "place_order_time": "timestamp_ntz"}
STORED_SCHEMA = "source_file string, line_no bigint, arrived_at timestamp_ntz, line_key string, epoch int, " + ", ".join(
    f"{c} {ORDER_TYPES.get(c, 'string')}" for c in ORDER_COLUMNS
)
ON_TIME_HOURS = 48


def line_key(line):
    """Collision-safe key of a line text (SHA-256), compact enough to keep for every line."""
    return F.sha2(line, 256)


def first_landed(accepted: DataFrame) -> DataFrame:
    """The earliest-landed copy of each line, with ``line_key`` in place of its text.

    Copies are ordered as in :func:`lendwise.sources.feed.first_copies`.  The orders move once, to their
    line's key, where the lines of earlier batches can be looked up too.  Spark drops later copies before
    the shuffle, so a line redelivered many times doesn't fill one task.
    """
    landing = ["arrived_at", "source_file", "line_no"]
    keyed = accepted.withColumn("line_key", line_key(F.col("line"))).drop("line")
    ranked = keyed.withColumn("__rank", F.rank().over(Window.partitionBy("line_key").orderBy(*landing)))
    return ranked.where("__rank = 1").drop("__rank").dropna(subset=landing)


def spike_alerts(orders: DataFrame, policy: Policy = DOCUMENTED) -> DataFrame:
    """Orders far above their shop's mean of that day (same-day ratio rule).

    The day means are a partial aggregate joined back on (shop, day).
    """
    rows = orders.withColumn("__cents", money_cents(F.col("order_money")))
    day = rows.groupBy("shop_id", "order_date").agg(F.count(F.lit(1)).alias("__n"), F.sum("__cents").alias("__c"))
    ratio = exact_ratio(F.col("__cents").cast("decimal(20,0)") * F.col("__n"), F.col("__c"))
    limit = F.when(F.hour("place_order_time").isin(*policy.peak_hours), policy.peak_ratio_limit).otherwise(policy.offpeak_ratio_limit)
    return (
        rows.join(day, ["shop_id", "order_date"])
        .withColumn("ratio", ratio)
        .where(F.col("ratio") >= limit)
        .select("source_file", "line_no", "order_id", "shop_id", "order_date", "ratio")
    )


@dataclass
class FeedStream:
    """Outputs of one continuous feed ingest, all under ``root``."""

    spark: SparkSession
    root: str
    policy: Policy = DOCUMENTED

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # ------------------------------------------------------------ running

    def start(self, landing_dir: str, available_now: bool = True, files_per_batch: int | None = None):
        """Start the ingest query over ``landing_dir``; with ``available_now`` it stops when caught up."""
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(landing_dir)
        writer = stream.writeStream.foreachBatch(self._process).option("checkpointLocation", self.path("_checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process every landed file not yet processed, then stop."""
        q = self.start(landing_dir, True, files_per_batch)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    def _orders(self) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.path("orders"))

    def _write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/epoch={epoch}")

    def _process(self, batch: DataFrame, epoch: int) -> None:
        # Parsing costs most, and every output needs it.
        typed = typed_lines(batch).persist()
        try:
            self._process_batch(typed, epoch)
        finally:
            typed.unpersist()

    def _process_batch(self, typed: DataFrame, epoch: int) -> None:
        rejects = typed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "arrived_at", "line", "reason")
        self._write(rejects, "rejects", epoch)
        self._write(
            rejects.groupBy(F.to_date("arrived_at").alias("arrival_date"), "reason").agg(F.count(F.lit(1)).alias("lines")),
            "reject_counts",
            epoch,
        )

        accepted = typed.where(F.col("reason").isNull()).drop("reason")
        # Equal lines have equal order dates, so only the stored orders of these days matter to the batch.
        days = [row.order_date for row in accepted.select("order_date").distinct().collect()]
        new = first_landed(accepted)
        if epoch > 0:
            earlier = self._orders().where((F.col("epoch") < epoch) & F.col("order_date").isin(days))
            new = new.join(earlier.select("line_key"), "line_key", "left_anti")
        new = new.hint("rebalance", "order_date")
        new.write.mode("overwrite").partitionBy("order_date").parquet(f"{self.path('orders')}/epoch={epoch}")
        stored = self._orders().where((F.col("epoch") <= epoch) & F.col("order_date").isin(days))
        fresh = stored.where(F.col("epoch") == epoch)

        due = F.timestamp_add("HOUR", F.lit(24 + ON_TIME_HOURS), F.col("order_date").cast("timestamp_ntz"))
        on_time = F.col("arrived_at") <= due
        self._write(
            fresh.groupBy("shop_id", "order_date").agg(
                F.count_if(on_time).alias("orders"),
                F.coalesce(F.sum(F.when(on_time, F.col("order_money"))), F.lit(0).cast("decimal(28,2)"))
                .cast("decimal(28,2)")
                .alias("sales"),
                F.count_if(~on_time).alias("late_lines"),
            ),
            "daily_sales",
            epoch,
        )

        key = ["shop_id", "order_date", "custom_id"]
        alert_at = self.policy.repeat_buyer_limit + 1
        prior = stored.where(F.col("epoch") < epoch).groupBy(*key).agg(F.count(F.lit(1)).alias("prior"))
        # Spark keeps the first few rows of each key before the shuffle, so no busy key fills one task.
        first = fresh.withColumn(
            "__rn", F.row_number().over(Window.partitionBy(*key).orderBy("arrived_at", "source_file", "line_no"))
        ).where(F.col("__rn") <= alert_at)
        alerts = first.join(prior, key, "left").where(F.coalesce("prior", F.lit(0)) + F.col("__rn") == alert_at).select(
            *key, F.col("arrived_at").alias("alert_at")
        )
        self._write(alerts, "repeat_alerts", epoch)

        touched = fresh.select("shop_id", "order_date").distinct()
        day_rows = stored.join(touched, ["shop_id", "order_date"], "left_semi")
        self._write(spike_alerts(day_rows, self.policy).withColumn("as_of_epoch", F.lit(epoch)), "spike_alerts", epoch)

    # ------------------------------------------------------------ results

    def read_orders(self) -> DataFrame:
        """Accepted, de-duplicated feed orders ingested so far."""
        return self._orders().select("source_file", "line_no", *ORDER_COLUMNS)

    def read_rejects(self) -> DataFrame:
        return self.spark.read.parquet(self.path("rejects")).drop("epoch")

    def read_daily_sales(self) -> DataFrame:
        """Per shop and day: on-time orders and sales, and late lines, summed over batches."""
        return (
            self.spark.read.parquet(self.path("daily_sales"))
            .groupBy("shop_id", "order_date")
            .agg(
                F.sum("orders").cast("bigint").alias("orders"),
                F.sum("sales").cast("decimal(28,2)").alias("sales"),
                F.sum("late_lines").cast("bigint").alias("late_lines"),
            )
        )

    def read_reject_counts(self) -> DataFrame:
        return (
            self.spark.read.parquet(self.path("reject_counts"))
            .groupBy("arrival_date", "reason")
            .agg(F.sum("lines").cast("bigint").alias("lines"))
        )

    def read_repeat_alerts(self) -> DataFrame:
        """Each alert once, with the final order count of its (shop, day, customer)."""
        key = ["shop_id", "order_date", "custom_id"]
        alerts = self.spark.read.parquet(self.path("repeat_alerts")).select(*key, "alert_at")
        counts = (
            self._orders()
            .join(alerts.select(*key), key, "left_semi")
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("orders"))
        )
        return alerts.join(counts, key)

    def read_spike_alerts(self) -> DataFrame:
        """Latest alerts of each (shop, day): those of the last batch that touched the day."""
        alerts = self.spark.read.parquet(self.path("spike_alerts"))
        touched = self._orders().groupBy("shop_id", "order_date").agg(
            F.max("epoch").alias("as_of_epoch")
        )
        return alerts.join(touched, ["shop_id", "order_date", "as_of_epoch"], "left_semi").select(
            "source_file", "line_no", "order_id", "shop_id", "order_date", "ratio"
        )
