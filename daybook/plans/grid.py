"""Reports by grid zone and country, and what sites make of their installed capacity.

Days are summed up per zone, country or site first, so the windows here order at most one row per
calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.calendar import utc_date
from daybook.functions.numeric import safe_divide
from daybook.operators.composition import energy_mix
from daybook.plans.energy import THREE, site_zones

SOURCES = ["wind", "solar"]

# Header of a daily energy file, as the file loads expect it.
FILE_HEADER = ["Date", "Consumption", "Wind", "Solar", "Wind+Solar"]


def capacity_factors(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, month and source: output against what the installed capacity could have given.

    A day counts when the source has a value; sites without a capacity above 0 for a source are left out.
    """
    monthly = current.groupBy("site_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        *[F.count(s).cast("int").alias(f"{s}_days") for s in SOURCES], *[F.sum(s).alias(f"{s}_gwh") for s in SOURCES])
    rows = monthly.join(sites.select("site_id", *[f"{s}_capacity_mw" for s in SOURCES]), "site_id")
    by_source = rows.select("site_id", "year", "month", F.inline(F.array(*[F.struct(
        F.lit(s).alias("source"), F.col(f"{s}_days").alias("days"), F.col(f"{s}_gwh").alias("output_gwh"),
        F.col(f"{s}_capacity_mw").cast("double").alias("capacity")) for s in SOURCES])))
    out = by_source.where("days > 0 AND capacity > 0").withColumn(
        "possible_gwh", F.col("days") * F.col("capacity") * 24 / 1000)
    return out.select("site_id", "year", "month", "source", "days", "output_gwh", "possible_gwh",
                      (F.col("output_gwh") / F.col("possible_gwh")).alias("factor"))


def late_deliveries_local(deliveries: DataFrame, sites: DataFrame, zones: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per site and year: first deliveries, how many came after ``lag_days`` by the local calendar, worst delay.

    A zone's ``time_zone`` reads UTC, a sign and whole hours; sites without a known zone use UTC. Copies of
    a delivery count once.
    """
    hours = F.regexp_extract("time_zone", r"^UTC([+-]\d+)$", 1).try_cast("int")
    offsets = sites.select("site_id", "zone_id").join(
        F.broadcast(zones.select("zone_id", hours.alias("hours"))), "zone_id").select("site_id", "hours")
    first = (deliveries.where(F.col("revision") == 1).select("reading_id", "site_id", "day", "received_at").distinct()
             .join(offsets, "site_id", "left"))
    local = utc_date(F.timestamp_add("HOUR", F.coalesce("hours", F.lit(0)), F.col("received_at")))
    delays = first.select("site_id", F.year("day").alias("year"), F.datediff(local, "day").alias("delay"))
    return delays.groupBy("site_id", "year").agg(
        F.count("*").alias("readings"), F.count_if(F.col("delay") > lag_days).alias("late"), F.max("delay").alias("max_delay"))


def zone_mix_shares(totals: DataFrame) -> DataFrame:
    """Per zone and year: mean daily wind, solar and the rest of consumption, with each slice's share."""
    means = totals.groupBy("zone_id", F.year("day").alias("year")).agg(*[F.avg(m).alias(m) for m in THREE])
    return energy_mix(means, ["zone_id", "year"]).select("zone_id", "year", "label", "value", "share")


def low_renewable_spells(totals: DataFrame, max_share: float = 0.1) -> DataFrame:
    """Runs of consecutive days on which a zone's wind and solar stay below ``max_share`` of its consumption.

    A day without all three totals, or without consumption, ends a run.
    """
    renewables = F.col("wind") + F.col("solar")
    low = totals.where((F.col("consumption") > 0) & (safe_divide(renewables, "consumption") < max_share))
    # Within a run, the day and its rank grow together, so their difference stays the same.
    rank = F.row_number().over(Window.partitionBy("zone_id").orderBy("day"))
    spells = low.withColumn("run", F.date_sub("day", rank)).groupBy("zone_id", "zone_code", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
        F.sum("consumption").alias("consumption"), F.sum(renewables).alias("renewables"))
    return spells.drop("run").withColumn("share", F.col("renewables") / F.col("consumption"))


def storage_need(totals: DataFrame, spikes: DataFrame, least: float = 0.001) -> DataFrame:
    """Per zone: the smallest store that, full at the start, carries it through on wind and solar alone.

    Wind and solar are scaled to cover consumption over all days. The store must hold the largest sum of daily
    shortfalls over any run of days: at each day, the running sum less its lowest value before. Days without all
    three totals, and those on which ``spikes`` lists a reading of the zone, are skipped.
    """
    renewables = F.col("wind") + F.col("solar")
    days = (totals.where(F.col("consumption").isNotNull() & renewables.isNotNull())
            .join(spikes.select("zone_id", "day").distinct(), ["zone_id", "day"], "left_anti")
            .select("zone_id", "zone_code", "day", "consumption", renewables.alias("renewables")))
    scales = (days.groupBy("zone_id").agg(F.count("*").alias("days"), F.sum("consumption").alias("used"), F.sum("renewables").alias("made"))
              .where("used > 0 AND made > 0").select("zone_id", "days", (F.col("used") / F.col("made")).alias("scale"), (F.col("used") / F.col("days")).alias("mean")))
    in_order = Window.partitionBy("zone_id").orderBy("day")
    through = F.sum(F.col("consumption") - F.col("scale") * F.col("renewables")).over(in_order)
    summed = days.join(scales, "zone_id").withColumn("through", through)
    runs = (summed.withColumn("before", F.coalesce(F.lag("through").over(in_order), F.lit(0.0)))
            .withColumn("start", F.min(F.struct("before", F.col("day").alias("first_day"))).over(in_order))
            .withColumn("need", F.col("through") - F.col("start.before")))
    # Of equal needs the run that starts first, then the shortest.
    order = F.struct("need", -F.unix_date("start.first_day"), -F.unix_date("day"))
    worst = runs.groupBy("zone_id", "zone_code", "days", "scale", "mean").agg(
        F.max_by(F.struct("need", "start.first_day", F.col("day").alias("last_day")), order).alias("run"))
    real = F.col("run.need") >= least
    need = F.when(real, F.col("run.need")).otherwise(0.0)
    return worst.select("zone_id", "zone_code", "days", "scale", need.alias("storage_gwh"), (need / F.col("mean")).alias("storage_days"),
                        F.when(real, F.col("run.first_day")).alias("first_day"), F.when(real, F.col("run.last_day")).alias("last_day"))


def _number_text(value: Column) -> Column:
    """Three decimals, no thousands separators, and no sign on zero."""
    return F.regexp_replace(F.regexp_replace(F.format_number(value, 3), ",", ""), r"^-(0\.000)$", "$1")


def country_days(current: DataFrame, sites: DataFrame, zones: DataFrame) -> DataFrame:
    """Per country and day, the cells of an energy file as text; missing values are null."""
    totals = current.join(site_zones(sites, zones), "site_id").groupBy("country_code", "day").agg(
        *[F.sum(m).alias(m) for m in THREE])
    cells = [F.date_format("day", "yyyy-MM-dd"), *[_number_text(F.col(m)) for m in THREE],
             _number_text(F.col("wind") + F.col("solar"))]
    return totals.select("country_code", *[cell.alias(name) for cell, name in zip(cells, FILE_HEADER, strict=True)])


def file_lines(cells: DataFrame) -> DataFrame:
    """The lines of each country's file with their numbers, header first, days ascending."""
    number = F.row_number().over(Window.partitionBy("country_code").orderBy("Date")) + 1
    text = F.concat_ws(",", *[F.coalesce(F.col(f"`{name}`"), F.lit("")) for name in FILE_HEADER])
    head = cells.select("country_code").distinct().select(
        "country_code", F.lit(1).alias("line_no"), F.lit(",".join(FILE_HEADER)).alias("line"))
    return head.unionByName(cells.select("country_code", number.alias("line_no"), text.alias("line")))
