"""How long pallets stay with each party, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletrec.functions import plain_number
from palletrec.operators.audits import invoice_date
from palletrec.operators.pool import latest_lines

STOCK = ["party_id", "product_code"]


def pallet_dwell_time(movements: DataFrame) -> DataFrame:
    """Pallets of each party and product by the days on which they came and left.

    A departure takes the pallets that came first. What leaves beyond all that has come by then
    is older stock without a received_date; what never leaves has no sent_date. Lines count once,
    as landed last, and only with a positive whole number of pallets and a readable date.

    Lines are first summed by day, so a party's stock is one row per day, however many lines it
    has. Numbering its pallets in the order they came and in the order they left gives every
    day an interval of each, and pallets that share a number stayed between the two days. The
    intervals are cut at each other's ends instead of being compared pair by pair."""
    lines = latest_lines(movements, "sender_global_id", "receiver_global_id", "product_code",
                         "quantity", "movement_date")
    number = plain_number("quantity")
    lines = lines.select("*", number.alias("pallets"),
                         invoice_date(F.col("movement_date")).alias("day"))
    lines = lines.where("pallets > 0 AND pallets = floor(pallets) AND day IS NOT NULL")
    came = lines.select(F.col("receiver_global_id").alias("party_id"), "product_code", "day",
                        F.col("pallets").alias("came"), F.lit(0.0).alias("left"))
    left = lines.select(F.col("sender_global_id").alias("party_id"), "product_code", "day",
                        F.lit(0.0).alias("came"), F.col("pallets").alias("left"))
    moved = came.unionByName(left)
    days = moved.groupBy(*STOCK, "day").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))

    by_day = Window.partitionBy(*STOCK).orderBy("day")
    until = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.select(*STOCK, "day", "came", "left", F.sum("came").over(until).alias("all_came"),
                       F.sum("left").over(until).alias("all_left"))
    # Older stock is the most by which departures ever exceeded arrivals up to that day; each day
    # adds what it raises that by, and this part of its departures takes no received pallet.
    short = F.max(F.greatest(F.col("all_left") - F.col("all_came"), F.lit(0.0))).over(until)
    days = days.withColumn("older", short)
    days = days.withColumn("from_older", F.col("older") - F.coalesce(
        F.lag("older").over(by_day), F.lit(0.0)))
    older = days.where("from_older > 0").select(
        *STOCK, F.lit(None).cast("date").alias("received_date"), F.col("day").alias("sent_date"),
        F.col("from_older").alias("pallets"))

    # Ends of the intervals: where a day's arrivals, or its departures from them, are complete.
    ins = days.where("came > 0").select(
        *STOCK, F.col("all_came").alias("end"), F.col("day").alias("in_day"))
    outs = days.where("left > from_older").select(
        *STOCK, (F.col("all_left") - F.col("older")).alias("end"), F.col("day").alias("out_day"))
    ends = ins.unionByName(outs, allowMissingColumns=True).groupBy(*STOCK, "end").agg(
        F.min("in_day").alias("in_day"), F.min("out_day").alias("out_day"))
    along = Window.partitionBy(*STOCK).orderBy("end")
    from_last = Window.partitionBy(*STOCK).orderBy(F.desc("end"))
    pieces = ends.select(
        *STOCK,
        F.last("in_day", ignorenulls=True).over(from_last).alias("received_date"),
        F.last("out_day", ignorenulls=True).over(from_last).alias("sent_date"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0.0))).alias("pallets"))
    stays = pieces.where("pallets > 0").unionByName(older)
    stays = stays.groupBy(*STOCK, "received_date", "sent_date").agg(F.sum("pallets").alias("pallets"))
    return stays.withColumn("days", F.datediff("sent_date", "received_date"))
