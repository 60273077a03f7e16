"""Creator posts: cleaning, text relevance, engagement, collaboration history,
timing and the rule-based lift scorecard.

Text scores are array expressions over the caption's tokens and the product's
keywords, evaluated per row inside generated code; no Python runs per post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import norm_text, round_half_up, split_list

# Runs of white space, including the Unicode spaces that text editors and phones insert.
WHITESPACE_RUN = (r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
                  r"\x{202f}\x{205f}\x{3000}]+")
LIFT_LABELS = ["lift_6h", "lift_24h", "lift_48h", "lift_72h", "lift_96h", "peak_lift_pct",
               "decay_lambda"]
LIFT_HOURS = [6, 24, 48, 72, 96]
# Words that mark a price offer in a caption (matched as substrings).
PRICE_TERMS = ["sale", "deal", "off", "%", "discount"]
# Ordinal codes, from 0.
TIER_LEVELS = ["nano", "micro", "mid", "mega", "celebrity"]
PLATFORM_LEVELS = ["instagram", "tiktok", "youtube"]
# Expected decay per day by creator tier, and platform factors.
TIER_DECAY = {"nano": 0.22, "micro": 0.27, "mid": 0.31, "mega": 0.38, "celebrity": 0.45}
PLATFORM_DECAY_FACTOR = {"tiktok": 1.3, "instagram": 1.0, "youtube": 0.7}


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id (double scrapes are identical rows)."""
    return posts.dropDuplicates(["post_id"])


def conflicting_posts(posts: DataFrame) -> DataFrame:
    """Rows whose post_id repeats with different values, for quarantine."""
    h = F.xxhash64(*[F.col(c) for c in posts.columns])
    bad = (posts.groupBy("post_id").agg(F.count_distinct(h).alias("versions"))
           .where(F.col("versions") > 1).select("post_id"))
    return posts.join(bad, "post_id", "left_semi").withColumn(
        "reason", F.lit("post_id repeats with different values"))


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def level_code(c: Column, levels: list[str]) -> Column:
    """Fixed ordinal code of a normalised label; unknown labels give null."""
    return F.try_element_at(literal_map({v: i for i, v in enumerate(levels)}), c)


def tags(hashtags: str = "hashtags") -> Column:
    """Hashtags split on '|', trimmed, empty parts dropped, order kept; [] for null."""
    return F.coalesce(split_list(hashtags, r"\|"), F.array().cast("array<string>"))


def with_catalog(posts: DataFrame, products: DataFrame, cols=("category", "price_usd",
                                                             "keywords")) -> DataFrame:
    """Attach product attributes by product_id (null for null or unknown products)."""
    cat = products.select(F.col("sku_id").alias("product_id"), *cols)
    return posts.join(cat, "product_id", "left")


def normalized(posts: DataFrame) -> DataFrame:
    """Tier and platform trimmed and lower-cased; tags parsed."""
    return (posts.withColumn("influencer_tier", norm_text("influencer_tier"))
            .withColumn("platform", norm_text("platform"))
            .withColumn("tags", tags()))


def keyword_score(caption: Column, keywords: Column) -> Column:
    """Share of listed keywords that equal a whole white-space token of the caption
    (punctuation kept, case ignored); 0 with no keywords."""
    tokens = F.filter(F.split(F.lower(caption), WHITESPACE_RUN), lambda t: t != F.lit(""))
    kws = F.transform(keywords, lambda k: F.lower(k))
    hits = F.size(F.filter(kws, lambda k: F.array_contains(tokens, k)))
    n = F.size(kws)
    return F.when(keywords.isNull() | (n == 0), F.lit(0.0)).otherwise(
        round_half_up(hits / n, 4))


def hashtag_score(tag_list: Column, keywords: Column) -> Column:
    """(tag, keyword) pairs where the lower-cased tag contains the keyword, per tag,
    capped at 1; 0 with no tags or no keywords."""
    low_tags = F.transform(tag_list, lambda t: F.lower(t))
    kws = F.transform(keywords, lambda k: F.lower(k))
    hits = F.aggregate(low_tags, F.lit(0), lambda acc, t: acc + F.size(
        F.filter(kws, lambda k: t.contains(k))))
    n = F.size(low_tags)
    return F.when(keywords.isNull() | (F.size(kws) == 0) | (n == 0), F.lit(0.0)).otherwise(
        round_half_up(F.least(hits / n, F.lit(1.0)), 4))


def has_price_mention(caption: Column) -> Column:
    c = F.lower(caption)
    return F.exists(F.array(*[F.lit(t) for t in PRICE_TERMS]), lambda t: c.contains(t)) \
        .cast("int")


def brand_tag_flag(caption: Column, brand_name: Column) -> Column:
    """Caption, or caption without spaces, contains the brand without spaces."""
    c = F.lower(caption)
    b = F.regexp_replace(F.lower(brand_name), " ", "")
    hit = c.contains(b) | F.regexp_replace(c, " ", "").contains(b)
    return F.coalesce(hit, F.lit(False)).cast("int")


def brand_mention(caption: Column, brand_name: Column) -> Column:
    """Caption contains the brand with its spaces removed, or kept."""
    c = F.lower(caption)
    b = F.lower(brand_name)
    hit = c.contains(F.regexp_replace(b, " ", "")) | c.contains(b)
    return F.coalesce(hit, F.lit(False)).cast("int")


def engagement_columns() -> list[Column]:
    followers = F.col("followers_count")
    log_f = round_half_up(F.log10(followers), 4)
    rate = F.when(followers > 0, round_half_up(
        (F.col("likes") + F.coalesce("comments", F.lit(0))) / followers, 6))
    norm = F.when(rate.isNotNull(), round_half_up(F.least(rate * 10, F.lit(1.0)), 4))
    return [log_f.alias("log_followers"), rate.alias("engagement_rate"),
            norm.alias("norm_engagement_rate"),
            round_half_up(log_f * norm, 4).alias("reach_x_er")]


def running_count_before(df: DataFrame, keys: list[str], order: list[str], flag: Column,
                         bucket: Column, out: str) -> DataFrame:
    """Count of earlier rows with ``flag`` within each group of ``keys``, in ``order``.

    A hot group is split by ``bucket`` (a coarse, order-preserving value such as the
    month of the timestamp): flagged rows are totalled per (group, bucket), prefix sums
    over that small table give each bucket's offset, and the running count inside a
    bucket adds to it.  No task has to hold a whole group.
    """
    rows = df.withColumn("_b", bucket).withColumn("_f", flag.cast("int"))
    per_bucket = rows.groupBy(*keys, "_b").agg(F.sum("_f").alias("_bt"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bt").over(wb), F.lit(0))) \
        .drop("_bt")
    wr = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("_f").over(wr), F.lit(0))
    return (rows.withColumn("_in", inner)
            .join(offsets, [*keys, "_b"], "left")
            .withColumn(out, (F.col("_off") + F.col("_in")).cast("long"))
            .drop("_b", "_f", "_in", "_off"))


def prior_collaborations(posts: DataFrame) -> DataFrame:
    """Earlier brand posts by the same creator for the same product, as of each post;
    null for posts without a product."""
    keyed = posts.where(F.col("product_id").isNotNull())
    counted = running_count_before(
        keyed, ["influencer_handle", "product_id"], ["post_timestamp", "post_id"],
        F.col("is_brand_post") == 1, F.date_trunc("month", "post_timestamp"), "prior_brand_posts")
    nulls = posts.where(F.col("product_id").isNull()).withColumn(
        "prior_brand_posts", F.lit(None).cast("long"))
    return counted.unionByName(nulls)


def collab_maturity(prior: Column, overlap: Column) -> Column:
    return round_half_up(F.log1p(prior) * overlap, 4)


def timing_columns(ts: str = "post_timestamp") -> list[Column]:
    t = F.col(ts)
    hour = F.hour(t)
    d = F.to_date(t)
    dow = F.weekday(d)
    holiday = (F.month(d) >= 10).cast("int")
    days_to = F.pmod(F.datediff(F.make_date(F.year(d), F.lit(12), F.lit(25)), d), F.lit(365))
    score = (F.when(hour.between(17, 21), 1.0).when(hour.between(12, 16), 0.75)
             .when(hour.between(8, 11), 0.55).otherwise(0.2))
    return [hour.alias("hour_of_day"), dow.alias("day_of_week"),
            (dow >= 5).cast("int").alias("is_weekend"), F.month(d).alias("month"),
            holiday.alias("is_holiday_season"), days_to.cast("int").alias("days_to_holiday"),
            score.alias("post_timing_score"),
            round_half_up(holiday * (1 - days_to / 365.0), 4).alias("seasonal_pressure")]


def expected_decay(tier: Column, platform: Column, brand: Column) -> Column:
    rate = F.try_element_at(literal_map(TIER_DECAY), tier)
    factor = F.try_element_at(literal_map(PLATFORM_DECAY_FACTOR), platform)
    value = round_half_up(F.least(F.greatest(rate * factor, F.lit(0.1)), F.lit(0.8)), 4)
    known = rate.isNotNull() & factor.isNotNull()
    return F.when(brand == 1, F.when(known, value)).otherwise(F.lit(0.0))


def simple_score_columns() -> list[Column]:
    days = F.col("days_since_last_brand_post")
    return [
        round_half_up(F.when(days >= 999, F.lit(0.0)).otherwise(F.exp(-days / 60.0)), 4)
        .alias("brand_recency"),
        round_half_up(F.col("price_usd") / 700.0, 4).alias("price_norm"),
        round_half_up((1 - 0.1 * F.col("is_gifted"))
                      * (1 + 0.1 * brand_mention(F.col("caption"), F.col("brand_name")))
                      * (1 + 0.05 * F.col("has_swipe_link")), 4).alias("trust_signal"),
        round_half_up(F.col("search_trend_score") / 100.0 * F.col("platform_trending_score"), 4)
        .alias("trend_amplifier"),
        (F.col("current_inventory") < 100).cast("int").alias("low_inventory"),
        round_half_up(0.6 * F.col("embedding_similarity") + 0.4 * F.col("audience_overlap_score"),
                      4).alias("audience_match")]


def relevance_columns() -> list[Column]:
    kw = keyword_score(F.col("caption"), F.col("keywords"))
    ht = hashtag_score(tags(), F.col("keywords"))
    rel = round_half_up(0.35 * kw + 0.25 * ht + 0.40 * F.col("embedding_similarity"), 4)
    return [kw.alias("keyword_score"), ht.alias("hashtag_score"), rel.alias("content_relevance"),
            round_half_up(F.col("avg_past_lift") * rel, 4).alias("creator_content_fit")]


def lift_scorecard(features: DataFrame) -> DataFrame:
    """Rule-based lift per post with no noise: traffic lift, peak lift (fraction and
    percent) and a five-point lift curve from the expected decay rate.

    Needs the columns of :func:`campaign_feature_table`.  Non-brand posts get 0 peak.
    """
    past = F.col("avg_past_lift")
    traffic = round_half_up(F.least(F.greatest(
        1 + (0.6 * F.col("keyword_score") + 0.3 * F.col("hashtag_score")
             + 0.5 * F.col("embedding_similarity")) * past, F.lit(1.0)), F.lit(5.0)), 3)
    peak = (past * (0.5 + 0.5 * F.coalesce(F.col("norm_engagement_rate"), F.lit(0.0)))
            * (0.6 + 0.4 * F.col("embedding_similarity"))
            * (1 + 0.25 * F.col("is_holiday_season"))
            * (0.85 + 0.3 * (traffic - 1) / 4)
            * (1 + 0.1 * F.col("is_video_post"))
            * (1 + 0.08 * F.coalesce(F.col("search_trend_score"), F.lit(0.0)) / 100)
            * (0.8 + 0.4 * F.col("audience_overlap_score"))
            * (1 + 0.05 * F.least(F.coalesce(F.col("prior_brand_posts"), F.lit(0)), F.lit(5))))
    peak = F.least(F.greatest(F.when(F.col("is_gifted") == 1, peak * 0.9).otherwise(peak),
                              F.lit(0.15)), F.lit(5.0))
    peak = F.when(F.col("is_brand_post") == 1, peak).otherwise(F.lit(0.0))
    lam = F.col("expected_decay")
    curve = F.array(*[F.struct(F.lit(h).alias("hour"), round_half_up(
        F.when(lam.isNotNull(), F.greatest(F.lit(0.0), peak * F.exp(-lam * h / 24.0))), 3).alias("lift"))
        for h in LIFT_HOURS])
    return features.select("post_id", traffic.alias("traffic_lift"),
                           round_half_up(peak, 4).alias("peak_lift"),
                           round_half_up(100 * peak, 2).alias("peak_lift_pct_rule"),
                           lam.alias("decay_rate"), curve.alias("lift_curve"))


def campaign_feature_table(posts: DataFrame, products: DataFrame) -> DataFrame:
    """The campaign feature set per distinct post, with the labels kept alongside.

    Engagement, relevance, collaboration history, timing, season, recency, trust,
    trend, price, inventory and audience scores plus ordinal tier and platform codes.
    """
    base = normalized(distinct_posts(posts))
    cat = products.select(F.col("sku_id").alias("product_id"), "brand_name", "price_usd",
                          "keywords")
    rows = prior_collaborations(base.join(cat, "product_id", "left"))
    return rows.select(
        "*", *engagement_columns(), *relevance_columns(), *timing_columns(),
        *simple_score_columns(),
        F.coalesce(collab_maturity(F.col("prior_brand_posts"), F.col("audience_overlap_score")),
                   F.lit(0.0)).alias("collab_maturity"),
        expected_decay(F.col("influencer_tier"), F.col("platform"), F.col("is_brand_post"))
        .alias("expected_decay"),
        level_code(F.col("influencer_tier"), TIER_LEVELS).alias("tier_code"),
        level_code(F.col("platform"), PLATFORM_LEVELS).alias("platform_code"),
        F.size("tags").alias("tag_count"), F.length("caption").alias("caption_length"),
        has_price_mention(F.col("caption")).alias("has_price_mention"),
        brand_tag_flag(F.col("caption"), F.col("brand_name")).alias("has_brand_tag"))


# Model inputs taken from the feature table, in a fixed order.
CAMPAIGN_FEATURES = [
    "log_followers", "engagement_rate", "norm_engagement_rate", "reach_x_er", "keyword_score",
    "hashtag_score", "content_relevance", "creator_content_fit", "embedding_similarity",
    "audience_overlap_score", "audience_match", "sentiment_score", "avg_past_lift",
    "prior_brand_posts", "collab_maturity", "brand_recency", "post_count_90d", "hour_of_day",
    "day_of_week", "is_weekend", "month", "is_holiday_season", "days_to_holiday",
    "post_timing_score", "seasonal_pressure", "trust_signal", "is_gifted", "is_video_post",
    "has_swipe_link", "has_price_mention", "has_brand_tag", "trend_amplifier",
    "search_trend_score", "platform_trending_score", "competitor_posts_24h", "price_norm",
    "low_inventory", "current_inventory", "days_since_last_promo", "tag_count",
    "caption_length", "tier_code", "platform_code", "expected_decay"]


def global_position(df: DataFrame, order: list[str], bucket: Column, out: str = "position") -> DataFrame:
    """1-based position of every row in the global ``order`` without a one-task sort.

    Rows are counted per ``bucket`` (an order-preserving coarse value, e.g. the day),
    prefix sums over the small per-bucket table give each bucket's offset, and a
    row number inside each bucket completes the position.
    """
    rows = df.withColumn("_b", bucket)
    counts = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    rn = F.row_number().over(Window.partitionBy("_b").orderBy(*order))
    return (rows.withColumn("_rn", rn).join(offsets, "_b", "left")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_b", "_rn", "_off"))


def expanding_folds(positioned: DataFrame, n_rows: Column, k: int = 3,
                    position: str = "position") -> DataFrame:
    """Expanding time-ordered folds: with m = n // (k + 1), fold f validates positions
    (f m, (f + 1) m] and trains on positions <= f m.  One row per (fold, row) taking
    part; rows after (k + 1) m are in no fold."""
    m = F.floor(n_rows / (k + 1))
    p = F.col(position)
    folds = F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold")
    rows = positioned.select("*", folds)
    role = (F.when(p <= F.col("fold") * m, "train")
            .when(p <= (F.col("fold") + 1) * m, "validate"))
    return rows.withColumn("role", role).where(F.col("role").isNotNull())
