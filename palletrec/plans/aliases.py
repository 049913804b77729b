"""Different spellings of one party on the invoices.

The receipt map knows a party by its exact name, so a name cut short, in capitals or spelt
another way gets no receiving location. Names belong together when they share a global id or
their first characters, also by way of other names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletrec.functions import clean_text, plain_number
from palletrec.plans.store import Store

# Length at which invoices cut names.
NAME_LENGTH = 30


def party_names(movements: DataFrame) -> DataFrame:
    """Names by global id, with the pallets received under them and whether they send."""
    def side(role: str, sends: bool) -> DataFrame:
        pallets = F.lit(0.0) if sends else F.coalesce(plain_number("quantity"), F.lit(0.0))
        return movements.select(
            clean_text(f"{role}_name").alias("party_name"), F.col(f"{role}_global_id").alias("id"),
            pallets.alias("received"), F.lit(sends).alias("sends"))

    both = side("sender", True).unionByName(side("receiver", False)).where("party_name IS NOT NULL")
    return both.groupBy("party_name", "id").agg(
        F.sum("received").alias("received"), F.max("sends").alias("sends"))


def linked_parties(names: DataFrame, store: Store) -> DataFrame:
    """``names`` (party_name, id) with the smallest id that links lead to, as party_id.

    Each round hands the smallest id known so far to all names that share an id or a beginning.
    Rounds are as many as the longest chain of names has links, two or three as a rule; the table
    has a row per spelling and id, not per line."""
    start = F.lower(F.trim(F.substring("party_name", 1, NAME_LENGTH)))
    labelled = names.withColumns({"start": start, "party_id": F.col("id")})
    while True:
        shared = F.least(
            F.when(F.col("id").isNotNull(), F.min("party_id").over(Window.partitionBy("id"))),
            F.min("party_id").over(Window.partitionBy("start")))
        spread = labelled.withColumn("least", shared)
        spread = spread.withColumn("least", F.min("least").over(Window.partitionBy("party_name")))
        spread = store.write(spread, "_aliases/names")
        settled = spread.where("NOT party_id <=> least").isEmpty()
        labelled = spread.withColumn("party_id", F.col("least")).drop("least")
        if settled:
            return labelled.drop("start")


def party_aliases(movements: DataFrame, store: Store) -> DataFrame:
    """Every name with its party, the number of names that party has, and lost pallets.

    Pallets are lost when they were received under a name that never sends while another
    name of the party does: the receipt map has a location for the other name only."""
    spellings = store.write(party_names(movements), "_aliases/spellings")
    names = linked_parties(spellings, store).groupBy("party_name").agg(
        F.min("party_id").alias("party_id"), F.sum("received").alias("received"),
        F.max("sends").alias("sends"))
    party = names.groupBy(F.col("party_id").alias("party")).agg(
        F.count("*").alias("names"), F.max("sends").alias("party_sends"))
    lost = F.when(~F.col("sends") & F.col("party_sends"), F.col("received")).otherwise(0.0)
    return names.join(party, F.col("party_id").eqNullSafe(F.col("party"))).select(
        "party_name", "party_id", "names", lost.alias("lost_pallets"))
