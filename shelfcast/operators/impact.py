"""What campaigns did to sales, measured on the daily panel, and what they would do to stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import norm_text
from shelfcast.operators.campaigns import distinct_posts

#: Days before a post that its effect is measured against, and days that it runs.
BEFORE, RUNS = 7, 4
SEASONS = {"winter": (1, 2), "spring": (3, 4, 5), "summer": (6, 7, 8), "fall": (9, 10), "holiday": (11, 12)}


def season_name(date: Column) -> Column:
    """Retail season of a date; November and December are the holiday season."""
    name = F.lit(None).cast("string")
    for season, months in SEASONS.items():
        name = F.when(F.month(date).isin(*months), season).otherwise(name)
    return name


def brand_posts(posts: DataFrame) -> DataFrame:
    """Posts about the retailer's brand, once each, with their ``day``."""
    return distinct_posts(posts.where("is_brand_post = 1")).withColumn("day", F.to_date("post_timestamp"))


def season_report(posts: DataFrame) -> DataFrame:
    """Mean measured lift and decay of brand posts by season and platform, years pooled."""
    return brand_posts(posts).groupBy(season_name(F.col("day")).alias("season"), norm_text("platform").alias("platform")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("peak_lift_pct").alias("mean_peak_lift"),
        F.avg("lift_96h").alias("mean_lift_96h"), F.avg("decay_lambda").alias("mean_decay"))


def sales_impact(posts: DataFrame, panel: DataFrame) -> DataFrame:
    """Units a product sold while each brand post ran, against the week before it.

    Posts are counted per product and day and added to the panel first, so the other posts nearby
    are one running sum and no two posts are paired.  Posts without all of their days in the panel
    give no row.
    """
    posts = brand_posts(posts).where("product_id is not null")
    per_day = posts.groupBy(F.col("product_id").alias("sku_id"), F.col("day").alias("date")).agg(
        F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("sku_id").orderBy("date")
    before, after = w.rowsBetween(-BEFORE, -1), w.rowsBetween(0, RUNS - 1)
    days = panel.join(per_day, ["sku_id", "date"], "left").select(
        F.col("sku_id").alias("product_id"), F.col("date").alias("day"), F.avg("units_sold").over(before).alias("before_mean"),
        F.sum("units_sold").over(after).alias("after_units"), F.sum("posts").over(w.rowsBetween(-BEFORE, RUNS - 1)).alias("near"),
        F.count("units_sold").over(w.rowsBetween(-BEFORE, RUNS - 1)).alias("known")).where(F.col("known") == BEFORE + RUNS)
    usual = RUNS * F.col("before_mean")
    uplift = F.col("after_units") - usual
    return posts.join(days, ["product_id", "day"]).select(
        "post_id", "product_id", "before_mean", "after_units", uplift.alias("uplift_units"),
        F.when(F.col("before_mean") > 0, 100 * uplift / usual).alias("uplift_pct"), "peak_lift_pct",
        (F.col("near") - 1).alias("overlapping_posts"))


def creator_credit(posts: DataFrame, panel: DataFrame) -> DataFrame:
    """Extra units that products sold while posts ran, credited to the posts' creators.

    A day's extra is what it sold above the mean of the same month's days without a running post.
    The posts running that day share it by their expected lift.  Days of months without such a mean
    do not count.
    """
    lift = F.greatest(F.coalesce("peak_lift_pct", F.lit(0.0)), F.lit(0.0))
    running = brand_posts(posts).where("product_id is not null").select(
        "post_id", "influencer_handle", F.col("product_id").alias("sku_id"), "day", lift.alias("lift"),
        F.coalesce("decay_lambda", F.lit(0.0)).alias("decay"), F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("age")).select(
        "post_id", "influencer_handle", "sku_id", F.date_add("day", F.col("age")).alias("date"),
        (F.col("lift") * F.exp(-F.col("decay") * F.col("age"))).alias("weight"))
    per_day = running.groupBy("sku_id", "date").agg(F.sum("weight").alias("weights"), F.count(F.lit(1)).alias("posts"))
    days = panel.select("sku_id", "date", "units_sold", F.trunc("date", "month").alias("month")).join(
        per_day, ["sku_id", "date"], "left")
    usual = days.where("posts is null").groupBy("sku_id", "month").agg(F.avg("units_sold").alias("usual"))
    extra = days.where("posts is not null").join(usual, ["sku_id", "month"]).select(
        "sku_id", "date", (F.col("units_sold") - F.col("usual")).alias("extra"), "weights", "posts")
    part = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights")).otherwise(1 / F.col("posts"))
    shares = running.join(extra, ["sku_id", "date"]).groupBy("influencer_handle", "post_id").agg(
        F.sum(F.col("extra") * part).alias("share"))
    return shares.groupBy("influencer_handle").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("share").alias("credited_units"), F.avg("share").alias("units_per_post"))


def stock_impact(requests: DataFrame, positions: DataFrame, demand: DataFrame) -> DataFrame:
    """Stock of each request's product day by day, with and without its campaign.

    ``requests`` holds ``request_id, sku_id, lifts`` (a fraction per day from the first), ``demand``
    ``sku_id, day, demand``.  Stock never falls below 0: it is the opening less all demand, raised by
    the deepest shortfall so far.
    """
    opening = positions.groupBy("sku_id").agg(F.sum("available").alias("opening"))
    lift = F.greatest(F.coalesce(F.get("lifts", F.col("day") - 1), F.lit(0.0)), F.lit(0.0))
    rows = requests.join(opening, "sku_id").join(demand.select("sku_id", "day", "demand"), "sku_id").withColumn("lift", lift)
    w = Window.partitionBy("request_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    boosted = F.col("demand") + F.col("lift") * F.greatest("demand", F.lit(0.0))
    rows = rows.withColumn("plain", F.col("opening") - F.sum("demand").over(w)).withColumn(
        "campaign", F.col("opening") - F.sum(boosted).over(w))

    def stock(x: str) -> Column:
        return F.col(x) - F.least(F.min(x).over(w), F.lit(0.0))

    return rows.select("request_id", F.col("day").cast("int"), "opening", "demand", "lift",
                       stock("plain").alias("plain_stock"), stock("campaign").alias("campaign_stock"))
