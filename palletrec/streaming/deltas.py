"""Invoiced pallets per bill, kept current while invoice files arrive, and what each one changed.

Nothing is recomputed from the start. A delivery adds its pallets and takes back those of the
file's delivery before it; the changes go to a log, whose last entry for a bill is its current
total. Each micro-batch writes its own part of the log and of the deliveries' pallets, and reads
only parts before it, so a batch repeated after a failure replaces what it wrote and
counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palletrec.functions import clean_text, pad_left, plain_number, reference_bill, reference_location
from palletrec.operators.changes import match_flag
from palletrec.operators.legacy import bill_key, clean_legacy
from palletrec.plans.store import Store
from palletrec.sources.invoice_text import DELIVERY, parse_invoice_lines
from palletrec.streaming.invoices import arriving_invoices, run_available

# Pallets of each delivery by bill; a delivery without any has one row without a bill.
DELIVERED = "deltas/delivered"
DELIVERED_SCHEMA = ("file_name string, arrived_at timestamp, bill_of_lading string, pallets double, "
                    "batch long")
LOG = "deltas/log"
LOG_SCHEMA = ("file_name string, arrived_at timestamp, bill_of_lading string, "
              "plt_qty_before double, plt_qty_after double, batch long")


def delivered_pallets(text: DataFrame) -> DataFrame:
    """Readable pallets of every delivery by bill, and one empty row per delivery."""
    reference = clean_text("reference2")
    lines = parse_invoice_lines(text).select(
        *DELIVERY, pad_left(reference_location(reference), 3).alias("location"),
        reference_bill(reference).alias("bill"), plain_number("quantity").alias("pallets"))
    lines = lines.where("pallets IS NOT NULL").select(
        *DELIVERY, bill_key("location", "bill").alias("bill_of_lading"), "pallets")
    every = text.select(*DELIVERY).distinct()
    return lines.unionByName(every, allowMissingColumns=True).groupBy(
        *DELIVERY, "bill_of_lading").agg(F.coalesce(F.sum("pallets"), F.lit(0.0)).alias("pallets"))


def changed_bills(new: DataFrame, known: DataFrame, log: DataFrame) -> DataFrame:
    """Log entries for new deliveries, given the pallets and the log of all earlier ones.

    A delivery that is not later than the file's last known one is left out."""
    files = new.select("file_name").distinct()
    last = known.drop("batch").join(files, "file_name", "left_semi")
    latest = last.groupBy("file_name").agg(F.max("arrived_at").alias("latest"))
    last = last.join(latest, "file_name").where("arrived_at = latest").withColumn("old", F.lit(True))
    fresh = new.join(latest, "file_name", "left").where("latest IS NULL OR arrived_at > latest")
    rows = last.unionByName(fresh.withColumn("old", F.lit(False))).drop("latest")

    order = Window.partitionBy("file_name").orderBy("arrived_at")
    replaced = rows.select(*DELIVERY).distinct().withColumn("next", F.lead("arrived_at").over(order))
    rows = rows.join(replaced, DELIVERY).where("bill_of_lading IS NOT NULL")
    added = rows.where("NOT old").select(*DELIVERY, "bill_of_lading", "pallets")
    taken = rows.where("next IS NOT NULL").select(
        "file_name", F.col("next").alias("arrived_at"), "bill_of_lading", -F.col("pallets"))
    changes = added.union(taken).groupBy(*DELIVERY, "bill_of_lading").agg(
        F.sum("pallets").alias("change")).where("change != 0")

    bills = changes.select("bill_of_lading").distinct()
    current = log.join(bills, "bill_of_lading", "left_semi").groupBy("bill_of_lading").agg(
        F.max_by("plt_qty_after", F.struct("batch", "arrived_at", "file_name")).alias("current"))
    so_far = Window.partitionBy("bill_of_lading").orderBy("arrived_at", "file_name")
    after = F.coalesce("current", F.lit(0.0)) + F.sum("change").over(so_far)
    entries = changes.join(current, "bill_of_lading", "left").withColumn("plt_qty_after", after)
    return entries.select(*DELIVERY, "bill_of_lading",
                          (F.col("plt_qty_after") - F.col("change")).alias("plt_qty_before"),
                          "plt_qty_after")


def reconciliation_deltas(spark: SparkSession, source: str, legacy: DataFrame, store: Store,
                          max_files: int | None = None) -> DataFrame:
    """Take in all arrived invoice files; return every delivery's changes beside the legacy bills."""
    def before(table: str, schema: str, batch: int) -> DataFrame:
        if batch == 0:  # nothing has been written yet, or only by a failed first try
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(store.path(table)).where(F.col("batch") < batch)

    def take_in(text: DataFrame, batch: int) -> None:
        part = store.path(DELIVERED, f"batch={batch}")
        delivered_pallets(text).write.mode("overwrite").parquet(part)
        new = spark.read.schema(DELIVERED_SCHEMA).parquet(part).drop("batch")
        entries = changed_bills(new, before(DELIVERED, DELIVERED_SCHEMA, batch),
                                before(LOG, LOG_SCHEMA, batch))
        entries.write.mode("overwrite").parquet(store.path(LOG, f"batch={batch}"))

    run_available(arriving_invoices(spark, source, max_files), take_in, store.path("_streams/deltas"))
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(store.path(LOG))
    except AnalysisException:  # no file has ever arrived
        log = spark.createDataFrame([], LOG_SCHEMA)
    ordered = clean_legacy(legacy).groupBy("bill_of_lading").agg(F.sum("plt_qty").alias("ordered"))
    rows = log.join(ordered, "bill_of_lading", "left").withColumn(
        "plt_qty_legacy", F.coalesce("ordered", F.lit(0.0)))
    return rows.select(
        *DELIVERY, "bill_of_lading", "plt_qty_before", "plt_qty_after", "plt_qty_legacy",
        match_flag("plt_qty_before", "plt_qty_legacy").alias("match_before"),
        match_flag("plt_qty_after", "plt_qty_legacy").alias("match_after"))
