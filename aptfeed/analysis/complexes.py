"""Recognise apartment complexes whose trades are stored under several names or lots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aptfeed.functions.text import UNICODE_SPACE_CLASS
from aptfeed.llm.components import connected_components
from aptfeed.operators.joins import join_with_nulls

PLACE = ["address_1", "address_2", "address_3"]
LISTING = [*PLACE, "address_4", "apt_name"]


def _bare(text: str):
    """Text without any white space and with A-Z as a-z; null if nothing is left."""
    return F.nullif(F.translate(F.regexp_replace(text, UNICODE_SPACE_CLASS, ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def apartment_complexes(trades: DataFrame, folder: str) -> DataFrame:
    """Each listing (neighbourhood, lot and name) with its trades and the first listing of its complex.

    Listings of a neighbourhood are linked if they share a lot, or a name apart from white space
    and the case of A-Z; a complex is all that links join. Blank lots and names link nothing, nor
    does a blank neighbourhood. Names are numbered, and only the numbers of names that meet at a lot
    are searched for what hangs together, so that listings are moved a fixed number of times.
    ``folder`` gets the tables ``names`` and ``listings``.
    """
    spark = trades.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    # Listings without a name go by their lot, marked so that it equals no name.
    lot = F.when(_bare("address_4").isNotNull(), F.col("address_4"))
    name = F.when(_bare("address_3").isNotNull(), F.coalesce(F.concat(F.lit("name "), _bare("apt_name")), F.concat(F.lit("lot "), lot)))
    listings = trades.groupBy(*LISTING).agg(F.count(F.lit(1)).alias("n_trades")).withColumn("_name", name)
    firsts = trades.select(*LISTING, name.alias("_name")).where("_name IS NOT NULL").groupBy(*PLACE, "_name").agg(F.min(F.struct("address_4", "apt_name")).alias("_first"))
    names = stored(firsts.withColumn("_id", F.monotonically_increasing_id()), "names")
    listings = stored(join_with_nulls(listings, names.drop("_first"), [*PLACE, "_name"], "left").drop("_name"), "listings")

    at_lots = listings.where(F.col("_id").isNotNull() & lot.isNotNull())
    met = at_lots.select("_id", F.min("_id").over(Window.partitionBy(*PLACE, "address_4")).alias("_least")).where("_id <> _least")
    joined = connected_components(met.select(F.col("_id").alias("a"), F.col("_least").alias("b"))).withColumnRenamed("id", "_id")
    grouped = names.select("_id", "_first").join(joined, "_id", "left").withColumn("component_id", F.coalesce("component_id", "_id"))
    complexes = grouped.groupBy("component_id").agg(F.min("_first").alias("_first"))
    heads = grouped.drop("_first").join(complexes, "component_id").select("_id", "_first")
    own = F.struct("address_4", "apt_name")
    found = listings.join(heads, "_id", "left").withColumn("_first", F.coalesce("_first", own))
    return found.select(*LISTING, "n_trades", F.col("_first.address_4").alias("complex_lot"), F.col("_first.apt_name").alias("complex_name"))
