"""Campaign jobs over creator posts: cleaning, feature families, the rule-based
scorecard, label summaries and time-ordered folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions import norm_text
from shelfcast.operators import campaigns as C
from shelfcast.plans.common import load, output_path
from shelfcast.sources.tables import read_csv_table, write_metrics, write_new_version, write_table

WS = C.WHITESPACE_RUN

POSTS_CTE = """
dp AS (SELECT DISTINCT * FROM posts),
jp AS (SELECT dp.*, p.brand_name, p.price_usd, p.category AS p_category,
              list_transform(p.keywords, lambda k: lower(k)) AS kws
       FROM dp LEFT JOIN products p ON dp.product_id = p.sku_id),
tp AS (SELECT *, list_filter(regexp_split_to_array(lower(caption), '""" + WS + """'), lambda x: x <> '') AS toks,
              list_transform(list_filter(list_transform(string_split(coalesce(hashtags, ''), '|'), lambda x: trim(x)),
                                         lambda x: x <> ''), lambda x: lower(x)) AS ltags
       FROM jp),
sc AS (SELECT *,
  CASE WHEN kws IS NULL OR len(kws) = 0 THEN 0.0
       ELSE round(len(list_filter(kws, lambda k: list_contains(toks, k))) / len(kws), 4) END AS keyword_score,
  CASE WHEN kws IS NULL OR len(kws) = 0 OR len(ltags) = 0 THEN 0.0
       ELSE round(least(list_sum(list_transform(ltags, lambda t: len(list_filter(kws, lambda k: contains(t, k))))) / len(ltags), 1), 4) END AS hashtag_score
  FROM tp)"""


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_posts(load(spark, data_dir, "posts"))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "products")


def _with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _products(spark, data_dir).select(F.col("sku_id").alias("product_id"), "brand_name",
                                            "price_usd", "keywords")
    return _posts(spark, data_dir).join(cat, "product_id", "left")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.campaign_feature_table(load(spark, data_dir, "posts"), _products(spark, data_dir))


INGEST_POSTS_SQL = """
WITH dp AS (SELECT DISTINCT * FROM posts)
SELECT dp.post_id, lower(trim(dp.influencer_tier)) AS influencer_tier, lower(trim(dp.platform)) AS platform,
  list_filter(list_transform(string_split(coalesce(dp.hashtags, ''), '|'), lambda x: trim(x)), lambda x: x <> '') AS tags,
  CAST(len(list_filter(list_transform(string_split(coalesce(dp.hashtags, ''), '|'), lambda x: trim(x)), lambda x: x <> '')) AS INT) AS tag_count,
  CAST(length(dp.caption) AS INT) AS caption_length, p.category, p.price_usd, p.keywords
FROM dp LEFT JOIN products p ON dp.product_id = p.sku_id"""


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean scraped posts and write the post table.

    Double scrapes collapse to one row; rows whose post_id repeats with different
    values are written to a quarantine table and left out.  Tier and platform are
    normalised, hashtags parsed, and product category, price and keywords attached.
    """
    raw = load(spark, data_dir, "posts")
    job = "ingest_posts"
    bad = write_new_version(spark, C.conflicting_posts(raw),
                            output_path(spark, job, data_dir, "quarantine")).select("post_id")
    posts = C.normalized(C.distinct_posts(raw.join(bad, "post_id", "left_anti")))
    posts = C.with_catalog(posts, _products(spark, data_dir))
    out = posts.select("post_id", "influencer_tier", "platform", "tags",
                       F.size("tags").alias("tag_count"),
                       F.length("caption").alias("caption_length"), "category", "price_usd",
                       "keywords")
    path = output_path(spark, job, data_dir, "posts")
    path = write_table(out, path)
    return spark.read.parquet(path)


def split_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the wide post table (posts with product attributes and labels) into a
    post table, a product catalog (first row per product) and a label table, write
    the three and return their names, paths and row counts."""
    wide = C.with_catalog(C.normalized(_posts(spark, data_dir)), _products(spark, data_dir),
                          ("brand_name", "category", "subcategory", "price_usd", "keywords"))
    label_cols = ["post_id", "product_id", "is_brand_post", *C.LIFT_LABELS]
    catalog_cols = ["product_id", "brand_name", "category", "subcategory", "price_usd",
                    "keywords"]
    post_cols = [c for c in wide.columns if c not in C.LIFT_LABELS and c not in catalog_cols[1:]]
    first = F.min_by(F.struct(*catalog_cols[1:]), F.struct("post_timestamp", "post_id"))
    catalog = (wide.where(F.col("product_id").isNotNull()).groupBy("product_id")
               .agg(first.alias("c"), F.count(F.lit(1)).alias("posts"))
               .select("product_id", "c.*", "posts"))
    job = "split_posts"
    outs = {"posts": wide.select(*post_cols), "catalog": catalog, "labels": wide.select(*label_cols)}
    rows = []
    for name, df in outs.items():
        path = output_path(spark, job, data_dir, name)
        path = write_table(df, path)
        rows.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


KEYWORD_SCORE_SQL = "WITH " + POSTS_CTE + "\nSELECT post_id, keyword_score FROM sc"


def keyword_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the product's keywords found as whole caption words."""
    return _with_product(spark, data_dir).select(
        "post_id", C.keyword_score(F.col("caption"), F.col("keywords")).alias("keyword_score"))


HASHTAG_SCORE_SQL = "WITH " + POSTS_CTE + "\nSELECT post_id, hashtag_score FROM sc"


def hashtag_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword hits per hashtag, capped at one."""
    return _with_product(spark, data_dir).select(
        "post_id", C.hashtag_score(C.tags(), F.col("keywords")).alias("hashtag_score"))


CAPTION_FLAGS_SQL = "WITH " + POSTS_CTE + """
SELECT post_id,
  CAST(contains(lower(caption), 'sale') OR contains(lower(caption), 'deal') OR contains(lower(caption), 'off')
       OR contains(lower(caption), '%') OR contains(lower(caption), 'discount') AS INT) AS has_price_mention,
  CAST(coalesce(contains(lower(caption), replace(lower(brand_name), ' ', ''))
       OR contains(replace(lower(caption), ' ', ''), replace(lower(brand_name), ' ', '')), false) AS INT) AS has_brand_tag
FROM sc"""


def caption_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-offer and brand-mention flags per caption."""
    return _with_product(spark, data_dir).select(
        "post_id", C.has_price_mention(F.col("caption")).alias("has_price_mention"),
        C.brand_tag_flag(F.col("caption"), F.col("brand_name")).alias("has_brand_tag"))


POST_ENGAGEMENT_SQL = """
WITH dp AS (SELECT DISTINCT * FROM posts),
e AS (SELECT post_id, round(log10(followers_count), 4) AS log_followers,
        CASE WHEN followers_count > 0 THEN round((likes + coalesce(comments, 0)) / followers_count, 6) END AS engagement_rate
      FROM dp),
n AS (SELECT *, CASE WHEN engagement_rate IS NOT NULL THEN round(least(engagement_rate * 10, 1), 4) END AS norm_engagement_rate FROM e)
SELECT *, round(log_followers * norm_engagement_rate, 4) AS reach_x_er FROM n"""


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and engagement measures per post."""
    return _posts(spark, data_dir).select("post_id", *C.engagement_columns())


PRIOR_COLLABORATIONS_SQL = """
WITH dp AS (SELECT DISTINCT * FROM posts),
c AS (SELECT post_id, audience_overlap_score, product_id,
        coalesce(sum(CASE WHEN is_brand_post = 1 THEN 1 ELSE 0 END) OVER (
          PARTITION BY influencer_handle, product_id ORDER BY post_timestamp, post_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cnt
      FROM dp)
SELECT post_id, CASE WHEN product_id IS NULL THEN NULL ELSE cnt END AS prior_brand_posts,
       CASE WHEN product_id IS NULL THEN NULL ELSE round(ln(1 + cnt) * audience_overlap_score, 4) END AS collab_maturity
FROM c"""


def prior_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier brand posts per creator and product, and collaboration maturity."""
    rows = C.prior_collaborations(_posts(spark, data_dir))
    return rows.select("post_id", "prior_brand_posts",
                       C.collab_maturity(F.col("prior_brand_posts"),
                                         F.col("audience_overlap_score")).alias("collab_maturity"))


POST_TIMING_FEATURES_SQL = """
WITH dp AS (SELECT DISTINCT * FROM posts),
t AS (SELECT post_id, CAST(hour(post_timestamp) AS INT) AS hour_of_day,
        CAST(isodow(post_timestamp) - 1 AS INT) AS day_of_week,
        CAST(isodow(post_timestamp) >= 6 AS INT) AS is_weekend, CAST(month(post_timestamp) AS INT) AS month,
        CAST(month(post_timestamp) >= 10 AS INT) AS is_holiday_season,
        CAST(((make_date(year(post_timestamp), 12, 25) - CAST(post_timestamp AS DATE)) % 365 + 365) % 365 AS INT) AS days_to_holiday
      FROM dp)
SELECT *, CASE WHEN hour_of_day BETWEEN 17 AND 21 THEN 1.0 WHEN hour_of_day BETWEEN 12 AND 16 THEN 0.75
               WHEN hour_of_day BETWEEN 8 AND 11 THEN 0.55 ELSE 0.2 END AS post_timing_score,
       round(is_holiday_season * (1 - days_to_holiday / 365), 4) AS seasonal_pressure
FROM t"""


def post_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-post and holiday-season attributes per post."""
    return _posts(spark, data_dir).select("post_id", *C.timing_columns())


DECAY_RATE_SQL = """
WITH dp AS (SELECT DISTINCT * FROM posts),
r AS (SELECT post_id, is_brand_post,
        CASE lower(trim(influencer_tier)) WHEN 'nano' THEN 0.22 WHEN 'micro' THEN 0.27 WHEN 'mid' THEN 0.31
             WHEN 'mega' THEN 0.38 WHEN 'celebrity' THEN 0.45 END AS rate,
        CASE lower(trim(platform)) WHEN 'tiktok' THEN 1.3 WHEN 'instagram' THEN 1.0 WHEN 'youtube' THEN 0.7 END AS factor
      FROM dp)
SELECT post_id, CASE WHEN is_brand_post = 1 AND rate * factor IS NULL THEN NULL WHEN is_brand_post = 1 THEN round(least(greatest(rate * factor, 0.1), 0.8), 4) ELSE 0.0 END AS expected_decay
FROM r"""


def decay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected lift decay per post from creator tier and platform."""
    return _posts(spark, data_dir).select("post_id", C.expected_decay(
        norm_text("influencer_tier"), norm_text("platform"), F.col("is_brand_post"))
        .alias("expected_decay"))


POST_SIMPLE_SCORES_SQL = "WITH " + POSTS_CTE + """
SELECT post_id,
  round(CASE WHEN days_since_last_brand_post >= 999 THEN 0 ELSE exp(-days_since_last_brand_post / 60) END, 4) AS brand_recency,
  round(price_usd / 700, 4) AS price_norm,
  round((1 - 0.1 * is_gifted) * (1 + 0.1 * CAST(coalesce(contains(lower(caption), replace(lower(brand_name), ' ', ''))
        OR contains(lower(caption), lower(brand_name)), false) AS INT)) * (1 + 0.05 * has_swipe_link), 4) AS trust_signal,
  round(search_trend_score / 100 * platform_trending_score, 4) AS trend_amplifier,
  CAST(current_inventory < 100 AS INT) AS low_inventory,
  round(0.6 * embedding_similarity + 0.4 * audience_overlap_score, 4) AS audience_match
FROM sc"""


def post_simple_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, price, trust, trend, inventory and audience scores per post."""
    return _with_product(spark, data_dir).select("post_id", *C.simple_score_columns())


CONTENT_RELEVANCE_SQL = "WITH " + POSTS_CTE + """,
r AS (SELECT post_id, avg_past_lift, round(0.35 * keyword_score + 0.25 * hashtag_score + 0.40 * embedding_similarity, 4) AS content_relevance FROM sc)
SELECT post_id, content_relevance, round(avg_past_lift * content_relevance, 4) AS creator_content_fit FROM r"""


def content_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of keyword, hashtag and embedding relevance, and its fit with past lift."""
    return _with_product(spark, data_dir).select("post_id", *C.relevance_columns()).select(
        "post_id", "content_relevance", "creator_content_fit")


def campaign_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full campaign feature set per post, with keys and labels."""
    return feature_table(spark, data_dir).select(
        "post_id", "influencer_handle", "product_id", "post_timestamp", "is_brand_post",
        *C.CAMPAIGN_FEATURES, *C.LIFT_LABELS)


def lift_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based traffic lift, peak lift and five-point lift curve per post."""
    return C.lift_scorecard(feature_table(spark, data_dir))


STANDARDIZE_COLUMNS = ["followers_count", "likes", "avg_past_lift", "audience_overlap_score",
                       "embedding_similarity", "sentiment_score", "search_trend_score",
                       "platform_trending_score"]

STANDARDIZE_POST_FEATURES_SQL = """
WITH dp AS (SELECT DISTINCT * FROM posts),
s AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
    for c in STANDARDIZE_COLUMNS) + """ FROM dp)
SELECT post_id, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}_scaled" for c in STANDARDIZE_COLUMNS) + """
FROM dp, s"""


def standardize_post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of numeric post features with population statistics; the means and
    deviations are saved for reuse at scoring time."""
    posts = _posts(spark, data_dir)
    stats = posts.agg(*[F.struct(
        F.avg(c).alias("mean"),
        F.when(F.coalesce(F.stddev_pop(c), F.lit(0.0)) == 0, F.lit(1.0))
        .otherwise(F.stddev_pop(c)).alias("std")).alias(c) for c in STANDARDIZE_COLUMNS])
    path = output_path(spark, "standardize_post_features", data_dir, "stats")
    path = write_metrics(stats, path)
    saved = spark.read.schema(stats.schema).json(path)
    return posts.select("post_id", *[
        ((F.col(c) - saved.select(f"{c}.mean").scalar()) / saved.select(f"{c}.std").scalar())
        .alias(f"{c}_scaled") for c in STANDARDIZE_COLUMNS])


LIFT_TARGET_SUMMARY_SQL = """
WITH dp AS (SELECT DISTINCT * FROM posts),
u AS (UNPIVOT (SELECT post_id, is_brand_post, """ + ", ".join(C.LIFT_LABELS) + """ FROM dp)
      ON """ + ", ".join(C.LIFT_LABELS) + """ INTO NAME label VALUE v),
s AS (SELECT label, 'all' AS scope, v FROM u UNION ALL SELECT label, 'brand', v FROM u WHERE is_brand_post = 1
      UNION ALL SELECT unnest(""" + str(C.LIFT_LABELS) + """), 'all', NULL UNION ALL SELECT unnest(""" + str(C.LIFT_LABELS) + """), 'brand', NULL)
SELECT label, scope, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, max(v) AS max
FROM s GROUP BY label, scope"""


def lift_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and maximum of each lift label, over all posts and
    over brand posts; one pass over the posts.  Every label and scope has a row, also
    without posts."""
    posts = _posts(spark, data_dir)
    stacked = posts.select(
        "is_brand_post",
        F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("v"))
                            for c in C.LIFT_LABELS])).alias("x"))
    scoped = stacked.select("x.label", "x.v", F.explode(F.array_compact(F.array(
        F.lit("all"), F.when(F.col("is_brand_post") == 1, F.lit("brand"))))).alias("scope"))
    every = spark.createDataFrame([(label, None, scope) for label in C.LIFT_LABELS for scope in ("all", "brand")],
                                  "label string, v double, scope string")
    return scoped.unionByName(every).groupBy("label", "scope").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"), F.max("v").alias("max"))


CREATOR_TIER_BREAKDOWN_SQL = """
WITH dp AS (SELECT DISTINCT * FROM posts)
SELECT lower(trim(influencer_tier)) AS tier, count(*) AS posts, count(*) FILTER (WHERE is_brand_post = 1) AS brand_posts,
  avg(CASE WHEN followers_count > 0 THEN (likes + coalesce(comments, 0)) / followers_count END) AS mean_engagement,
  avg(CASE WHEN is_brand_post = 1 THEN peak_lift_pct END) AS mean_peak_lift
FROM dp GROUP BY 1"""


def creator_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, brand posts, mean engagement and mean brand peak lift per tier."""
    posts = _posts(spark, data_dir)
    brand = F.col("is_brand_post") == 1
    followers = F.col("followers_count")
    return posts.groupBy(norm_text("influencer_tier").alias("tier")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(brand).alias("brand_posts"),
        F.avg(F.when(followers > 0, (F.col("likes") + F.coalesce("comments", F.lit(0)))
                     / followers)).alias("mean_engagement"),
        F.avg(F.when(brand, F.col("peak_lift_pct"))).alias("mean_peak_lift"))


def _numeric_post_columns(posts: DataFrame) -> list[str]:
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)
    return [f.name for f in posts.schema.fields
            if isinstance(f.dataType, numeric) and f.name not in C.LIFT_LABELS
            and f.name != "post_id"]


def _corr_sql() -> str:
    from shelfcast.sources.tables import SCHEMAS
    numeric = (T.IntegerType, T.LongType, T.DoubleType)
    cols = [f.name for f in SCHEMAS["posts"].fields
            if isinstance(f.dataType, numeric) and f.name not in C.LIFT_LABELS]
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, count(*) FILTER (WHERE {c} IS NOT NULL AND peak_lift_pct IS NOT NULL) AS n, "
        f"covar_samp({c}, peak_lift_pct) AS cv, var_samp(CASE WHEN peak_lift_pct IS NOT NULL THEN {c} END) AS vx, "
        f"var_samp(CASE WHEN {c} IS NOT NULL THEN peak_lift_pct END) AS vy FROM b" for c in cols)
    return ("WITH dp AS (SELECT DISTINCT * FROM posts), b AS (SELECT * FROM dp WHERE is_brand_post = 1),\n"
            "c AS (" + parts + "),\n"
            "k AS (SELECT feature, cv / sqrt(vx * vy) AS corr FROM c WHERE n >= 2 AND vx > 0 AND vy > 0),\n"
            "r AS (SELECT *, row_number() OVER (ORDER BY abs(corr) DESC, feature) AS rank FROM k)\n"
            "SELECT CAST(rank AS INT) AS rank, feature, corr FROM r WHERE rank <= 15")


TOP_LIFT_CORRELATES_SQL = _corr_sql()


def top_lift_correlates(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Numeric post features ranked by absolute correlation with peak lift on brand
    posts; features with zero variance are left out.  One aggregate computes every
    correlation; the ranking then runs on one row per feature."""
    posts = _posts(spark, data_dir).where(F.col("is_brand_post") == 1)
    feats = _numeric_post_columns(posts)
    y = F.col("peak_lift_pct").cast("double")
    aggs = []
    for c in feats:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xf, yf = F.when(both, x), F.when(both, y)
        aggs.append(F.struct(F.lit(c).alias("feature"), F.count_if(both).alias("n"),
                             F.covar_samp(xf, yf).alias("cv"), F.var_samp(xf).alias("vx"),
                             F.var_samp(yf).alias("vy")).alias(c))
    wide = posts.agg(*aggs)
    rows = wide.select(F.explode(F.array(*[F.col(c) for c in feats])).alias("s")).select("s.*")
    corr = rows.where((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)).select(
        "feature", (F.col("cv") / F.sqrt(F.col("vx") * F.col("vy"))).alias("corr"))
    top = corr.orderBy(F.abs("corr").desc(), "feature").limit(k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.abs("corr").desc(), "feature"))
                      .cast("int").alias("rank"), "feature", "corr")


EXPANDING_FOLDS_SQL = """
WITH dp AS (SELECT DISTINCT * FROM posts),
b AS (SELECT post_id, row_number() OVER (ORDER BY post_timestamp, post_id) AS p FROM dp WHERE is_brand_post = 1),
m AS (SELECT count(*) // 4 AS m FROM b),
f AS (SELECT CAST(unnest([1, 2, 3]) AS INT) AS fold)
SELECT f.fold, b.post_id, CASE WHEN b.p <= f.fold * m.m THEN 'train' ELSE 'validate' END AS role
FROM b, m, f WHERE b.p <= (f.fold + 1) * m.m"""


def brand_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand posts with their 1-based position in (post_timestamp, post_id) order."""
    brand = _posts(spark, data_dir).where(F.col("is_brand_post") == 1)
    return C.global_position(brand, ["post_timestamp", "post_id"], F.to_date("post_timestamp"))


def expanding_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Brand posts assigned to three expanding time-ordered validation folds."""
    pos = brand_positions(spark, data_dir)
    n = pos.agg(F.count(F.lit(1))).scalar()
    return C.expanding_folds(pos, n, k).select(F.col("fold").cast("int"), "post_id", "role")


DELIVERED_COLUMNS = ["post_id", "influencer_handle", "influencer_tier", "platform", "product_id", "post_timestamp",
                     "followers_count", "comments", "caption", "hashtags", "is_brand_post", "search_trend_score",
                     "peak_lift_pct"]


def import_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Creator posts from a CSV file or a folder of them, found by column name."""
    return read_csv_table(spark, path, "posts", DELIVERED_COLUMNS).select(*DELIVERED_COLUMNS)
