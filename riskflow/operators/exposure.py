"""How trouble spreads: bursts of events about a company, and countries that share companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions import utc_date
from riskflow.operators.search import company_country_index


def event_bursts(scored: DataFrame, least_events: int = 3) -> DataFrame:
    """Stretches of days on each of which a company has an event, with ``least_events`` or more in all.

    Events are counted per day first, so a company's window holds at most one
    row per calendar day, however many events it has.
    """
    days = scored.groupBy("company_name", utc_date(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("category").alias("_categories"), F.max("event_risk_score").alias("_score"))
    # Within a stretch, the day moves on as the row number does.
    place = F.row_number().over(Window.partitionBy("company_name").orderBy("day"))
    stretches = days.withColumn("_stretch", F.date_sub("day", place)).groupBy("company_name", "_stretch").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").cast("long").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_categories")))).cast("long").alias("categories"), F.max("_score").alias("max_score"))
    return stretches.filter(F.col("events") >= least_events).drop("_stretch")


def country_links(scored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs of countries with companies in common, how many of these have a high risk, and their share among both countries' companies."""
    places = company_country_index(scored).join(profiles.select("company_name", "risk_level"), "company_name")
    sizes = places.select(F.explode("countries").alias("country")).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    first = places.select("countries", "risk_level", F.explode("countries").alias("country_a"))
    pairs = first.select("country_a", "risk_level", F.explode("countries").alias("country_b")).filter("country_a < country_b").groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("companies"), F.count_if(F.col("risk_level") == "HIGH").alias("high_companies"))
    a = sizes.select(F.col("country").alias("country_a"), F.col("n").alias("_a"))
    b = sizes.select(F.col("country").alias("country_b"), F.col("n").alias("_b"))
    return pairs.join(a, "country_a").join(b, "country_b").select(
        "country_a", "country_b", "companies", "high_companies", (F.col("companies") / (F.col("_a") + F.col("_b") - F.col("companies"))).alias("overlap"))
