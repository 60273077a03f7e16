"""Retail event calendar: cleaning, rule expansion and date-to-event features.

Interval logic never compares every date with every occurrence.  Each occurrence is
expanded to the days of its impact window (bounded by the window lengths) and joined
to dates on equality; nearest-occurrence distances use an as-of scan over dates and
occurrences ordered together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import event_key, round_half_up, split_list

ALL_TOKEN = "*"


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """One row per (event_key, event_date) with windows and parsed scopes.

    ``brands``/``categories`` are the trimmed comma-separated parts in input order;
    ``ALL`` (any case) gives null, meaning every value.  Conflicting repeats resolve to
    the largest pre window, then post window.
    """
    def scope(c: str) -> Column:
        return F.when(F.upper(F.trim(F.col(c))) == "ALL", F.lit(None).cast("array<string>")) \
            .otherwise(split_list(c, ","))

    rows = calendar.select(
        event_key("event_name").alias("event_key"), "event_date",
        F.col("pre_impact_window").alias("pre_window"),
        F.col("post_impact_window").alias("post_window"),
        scope("affected_brands").alias("brands"), scope("affected_categories").alias("categories"))
    best = F.max(F.struct("pre_window", "post_window", "brands", "categories")).alias("w")
    return rows.groupBy("event_key", "event_date").agg(best).select(
        "event_key", "event_date", "w.pre_window", "w.post_window", "w.brands", "w.categories")


WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


@dataclass(frozen=True)
class EventRule:
    """A yearly event: a fixed month and day, or the nth weekday of a month, plus an
    offset in days; ``year_offset`` moves it to a following year."""
    key: str
    month: int
    day: int | None = None
    weekday: str | None = None
    nth: int | None = None
    offset_days: int = 0
    year_offset: int = 0
    pre_window: int = 0
    post_window: int = 0


# The eleven default retail event rules: date rule and impact windows (days before, after).
DEFAULT_RULES: tuple[EventRule, ...] = (
    EventRule("thanksgiving", 11, weekday="Thu", nth=4, pre_window=28, post_window=3),
    EventRule("blackfriday", 11, weekday="Thu", nth=4, offset_days=1, pre_window=21, post_window=5),
    EventRule("cybermonday", 11, weekday="Thu", nth=4, offset_days=4, pre_window=14, post_window=3),
    EventRule("christmas", 12, day=25, pre_window=35, post_window=10),
    EventRule("newyear", 1, day=1, year_offset=1, pre_window=14, post_window=5),
    EventRule("valentinesday", 2, day=14, pre_window=14, post_window=3),
    EventRule("mothersday", 5, weekday="Sun", nth=2, pre_window=21, post_window=3),
    EventRule("superbowl", 2, weekday="Sun", nth=2, pre_window=14, post_window=2),
    EventRule("weddingseason", 5, day=15, pre_window=45, post_window=14),
    EventRule("backtocollege", 8, day=1, pre_window=35, post_window=7),
    EventRule("laborday", 9, day=7, pre_window=14, post_window=3),
)

def rules_column(rules=DEFAULT_RULES) -> Column:
    """The rules as a literal array of structs, one element per rule."""
    def lit(v, dtype: str) -> Column:
        return F.lit(v).cast(dtype)
    return F.array(*[F.struct(
        lit(r.key, "string").alias("event_key"), lit(r.month, "int").alias("month"),
        lit(r.day, "int").alias("day"),
        lit(WEEKDAYS.index(r.weekday) if r.weekday else None, "int").alias("weekday_index"),
        lit(r.nth, "int").alias("nth"), lit(r.offset_days, "int").alias("offset_days"),
        lit(r.year_offset, "int").alias("year_offset"),
        lit(r.pre_window, "int").alias("pre_window"),
        lit(r.post_window, "int").alias("post_window")) for r in rules])


def expand_rules(years: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Dated occurrences of every rule in every year of ``years`` (column ``year``).

    Nth weekday: days from the 1st to the first such weekday of the month, plus
    7 (n - 1) days, then the rule's offset.
    """
    per_year = years.select("year", F.explode(rules_column(rules)).alias("r")).select("year", "r.*")
    y = F.col("year") + F.col("year_offset")
    first = F.make_date(y, F.col("month"), F.lit(1))
    to_first = F.pmod(F.col("weekday_index") - F.weekday(first), F.lit(7))
    nth_day = F.date_add(first, (to_first + 7 * (F.col("nth") - 1)).cast("int"))
    fixed = F.make_date(y, F.col("month"), F.col("day"))
    base = F.when(F.col("day").isNotNull(), fixed).otherwise(nth_day)
    return per_year.select(
        F.col("year").cast("int"), "event_key",
        F.date_add(base, F.col("offset_days")).alias("event_date"),
        "pre_window", "post_window")


def pre_kernel(delta: Column, pre: Column) -> Column:
    """exp(-delta / max(pre / 4, 1)) for 0 <= delta <= pre, else 0."""
    return F.when((delta >= 0) & (delta <= pre),
                  F.exp(-delta / F.greatest(pre / 4.0, F.lit(1.0)))).otherwise(0.0)


def post_kernel(delta: Column, post: Column) -> Column:
    """exp(delta / max(post / 2, 1)) for -post <= delta < 0, else 0."""
    return F.when((delta < 0) & (delta >= -post),
                  F.exp(delta / F.greatest(post / 2.0, F.lit(1.0)))).otherwise(0.0)


def window_days(occurrences: DataFrame) -> DataFrame:
    """Every (date, occurrence) with the date inside the occurrence's impact window,
    with delta = event_date - date (positive before the event)."""
    expanded = occurrences.select(
        "*", F.explode(F.sequence(F.date_sub("event_date", F.col("pre_window")),
                                  F.date_add("event_date", F.col("post_window")))).alias("date"))
    return expanded.withColumn("delta", F.datediff("event_date", "date"))


def event_windows(dates: DataFrame, occurrences: DataFrame) -> DataFrame:
    """(date, event_key, event_date, delta, phase) for dates inside impact windows."""
    days = window_days(occurrences)
    return (days.join(dates.select("date").distinct(), "date", "inner")
            .select("date", "event_key", "event_date", F.col("delta").cast("int"),
                    F.when(F.col("delta") >= 0, "pre").otherwise("post").alias("phase")))


def _keys_scalar(occurrences: DataFrame) -> Column:
    return occurrences.agg(F.array_sort(F.collect_set("event_key"))).scalar()


def date_key_grid(dates: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Every date with every event key; keys come from a scalar subquery (the key set
    is bounded by the calendar's rules), so no join is needed."""
    return dates.select("date").distinct().select(
        "date", F.explode(_keys_scalar(occurrences)).alias("event_key"))


def event_decays(dates: DataFrame, occurrences: DataFrame, digits: int | None = 4) -> DataFrame:
    """Per date and event key: max pre- and post-event decay over the key's
    occurrences (0 outside every window), scope ignored."""
    days = window_days(occurrences).select(
        "date", "event_key", pre_kernel(F.col("delta"), F.col("pre_window")).alias("pre"),
        post_kernel(F.col("delta"), F.col("post_window")).alias("post"))
    peak = days.groupBy("date", "event_key").agg(F.max("pre").alias("pre"),
                                                 F.max("post").alias("post"))
    out = date_key_grid(dates, occurrences).join(peak, ["date", "event_key"], "left")
    pre = F.coalesce("pre", F.lit(0.0))
    post = F.coalesce("post", F.lit(0.0))
    if digits is not None:
        pre, post = round_half_up(pre, digits), round_half_up(post, digits)
    return out.select("date", "event_key", pre.alias("pre_decay"), post.alias("post_decay"))


def days_to_event(dates: DataFrame, occurrences: DataFrame, cap: int = 999) -> DataFrame:
    """Signed days to the nearest occurrence of each key (positive: ahead).

    Dates and occurrences of a key are scanned in date order: the last occurrence at
    or before a date and the first one after it are the only candidates.  Ties go to
    the earlier occurrence; no occurrence closer than ``cap`` days gives ``cap``.
    """
    grid = date_key_grid(dates, occurrences).select(
        "event_key", F.col("date").alias("d"), F.lit(1).alias("is_date"),
        F.lit(None).cast("date").alias("occ"))
    occ = occurrences.select("event_key", F.col("event_date").alias("d"),
                             F.lit(0).alias("is_date"), F.col("event_date").alias("occ"))
    both = grid.unionByName(occ)
    w = Window.partitionBy("event_key").orderBy("d", "is_date")
    prev = F.last("occ", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    nxt = F.first("occ", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    scanned = both.select("event_key", "d", "is_date", prev.alias("prev"), nxt.alias("next"))
    back = F.datediff("prev", "d")
    ahead = F.datediff("next", "d")
    nearest = F.when(F.col("prev").isNull(), ahead).when(F.col("next").isNull(), back) \
        .when(-back <= ahead, back).otherwise(ahead)
    return (scanned.where(F.col("is_date") == 1)
            .select(F.col("d").alias("date"), "event_key",
                    F.when(F.abs(nearest) < cap, nearest).otherwise(F.lit(cap))
                    .cast("int").alias("days_to")))


def overlap_features(decays: DataFrame) -> DataFrame:
    """Holiday-overlap signals per date from rounded pre-event decays."""
    def pre(key: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("event_key") == key, F.col("pre_decay"))), F.lit(0.0))
    per_date = decays.groupBy("date").agg(
        pre("blackfriday").alias("bf"), pre("cybermonday").alias("cm"),
        pre("thanksgiving").alias("tg"), pre("christmas").alias("xm"),
        pre("mothersday").alias("md"), pre("weddingseason").alias("ws"))
    return per_date.select(
        "date", (F.col("bf") * F.col("cm")).alias("bfcm_overlap"),
        (F.least(F.greatest(F.col("tg") + F.col("xm") + F.col("bf"), F.lit(0.0)), F.lit(3.0)) / 3)
        .alias("holiday_pipeline"),
        (F.col("md") * F.col("ws")).alias("spring_gifting"))


def _scope_tokens(occurrences: DataFrame) -> DataFrame:
    """Occurrence x (brand token, category token); ALL becomes the wildcard token."""
    def toks(c: str) -> Column:
        return F.coalesce(F.transform(F.col(c), lambda x: F.lower(F.trim(x))),
                          F.array(F.lit(ALL_TOKEN)))
    return occurrences.select(
        "*", F.explode(toks("brands")).alias("b_tok")).select(
        "*", F.explode(toks("categories")).alias("c_tok"))


def _match_keys(brand: str, category: str) -> Column:
    """The four (brand, category) tokens a value pair can be matched by."""
    b, c, a = F.lower(F.trim(F.col(brand))), F.lower(F.trim(F.col(category))), F.lit(ALL_TOKEN)
    return F.explode(F.array(F.struct(b.alias("b_tok"), c.alias("c_tok")),
                             F.struct(b.alias("b_tok"), a.alias("c_tok")),
                             F.struct(a.alias("b_tok"), c.alias("c_tok")),
                             F.struct(a.alias("b_tok"), a.alias("c_tok"))))


def in_scope(items: DataFrame, occurrences: DataFrame, brand: str = "brand_id",
             category: str = "category") -> DataFrame:
    """Pairs of item rows and the occurrences whose scope includes them.

    A scope matches whole values ignoring case and blanks, or ALL.  Each item emits
    its four possible match tokens and each occurrence its listed tokens, so the
    match is an equi-join rather than a nested loop.
    """
    tokens = _scope_tokens(occurrences).drop("brands", "categories")
    keyed = items.select("*", _match_keys(brand, category).alias("k")).select(
        "*", F.col("k.b_tok").alias("b_tok"), F.col("k.c_tok").alias("c_tok")).drop("k")
    joined = keyed.join(tokens, ["b_tok", "c_tok"], "inner").drop("b_tok", "c_tok")
    return joined.dropDuplicates([*items.columns, "event_key", "event_date"])


def event_multiplier(pairs: DataFrame, occurrences: DataFrame, start: str, end: str,
                     brand: str = "brand_id", category: str = "category") -> DataFrame:
    """Daily multiplier max(0.1, 1 + 1.5 sum pre - 0.3 sum post) per (brand, category)
    over in-scope occurrences, unrounded, for every date in [start, end]."""
    scoped = in_scope(pairs.select(brand, category).distinct(), occurrences, brand, category)
    days = window_days(scoped.select(brand, category, "event_key", "event_date", "pre_window",
                                     "post_window"))
    sums = days.groupBy(brand, category, "date").agg(
        F.sum(pre_kernel(F.col("delta"), F.col("pre_window"))).alias("pre_sum"),
        F.sum(post_kernel(F.col("delta"), F.col("post_window"))).alias("post_sum"))
    grid = pairs.select(brand, category).distinct().select(
        brand, category, F.explode(F.sequence(F.lit(start).cast("date"),
                                              F.lit(end).cast("date"))).alias("date"))
    out = grid.join(sums, [brand, category, "date"], "left")
    mult = F.greatest(F.lit(0.1), 1 + 1.5 * F.coalesce("pre_sum", F.lit(0.0))
                      - 0.3 * F.coalesce("post_sum", F.lit(0.0)))
    return out.select(brand, category, "date", mult.alias("multiplier"))


# Plan factors: season by month, weekday (Monday first) and yearly growth.
SEASON_BY_MONTH = {10: 1.3, 11: 1.8, 12: 2.5}
CATEGORY_SEASON = {"furniture": ((3, 4, 5), 1.2)}
WEEKDAY_FACTORS = (1.0, 0.9, 0.9, 0.95, 1.1, 1.3, 1.2)
YEARLY_GROWTH = 0.07


def demand_plan(products: DataFrame, occurrences: DataFrame, start: str, end: str,
                base_year: int = 2022) -> DataFrame:
    """Noise-free expected units per SKU and day: base x season x event multiplier x
    weekday factor x yearly growth, rounded half to even, at least 0."""
    mult = event_multiplier(products, occurrences, start, end)
    grid = products.select("sku_id", "brand_id", "category", "base_demand", F.explode(
        F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    m = F.month("date")
    season = F.lit(1.0)
    for month, factor in SEASON_BY_MONTH.items():
        season = F.when(m == month, F.lit(factor)).otherwise(season)
    for cat, (months, factor) in CATEGORY_SEASON.items():
        season = season * F.when((F.lower(F.trim("category")) == cat) & m.isin(*months),
                                 F.lit(factor)).otherwise(1.0)
    weekday = F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_FACTORS]), F.weekday("date") + 1)
    growth = 1 + YEARLY_GROWTH * (F.year("date") - base_year)
    planned = (F.col("base_demand") * season * F.col("multiplier") * weekday * growth)
    return (grid.join(mult, ["brand_id", "category", "date"], "left")
            .select("sku_id", "date",
                    F.greatest(F.bround(planned, 0), F.lit(0.0)).cast("long").alias("planned_units")))


def near_event_dates(occurrences: DataFrame, days: int = 5) -> DataFrame:
    """Distinct dates within ``days`` either side of any occurrence."""
    return occurrences.select(F.explode(F.sequence(
        F.date_sub("event_date", days), F.date_add("event_date", days))).alias("date")).distinct()
