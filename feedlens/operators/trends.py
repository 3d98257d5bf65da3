"""Trend views built on the core analytics: hashtag use by month, brand
share of voice per market, long gaps between an account's posts, audience
figures stated about competitors over time, how a post's counters grow
between the scrapes that see it, and the content gap between what is said
about competitors and what the tracked accounts post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import utc_date
from feedlens.functions.text import CONTENT_FORMAT_RULES, THEME_RULES
from feedlens.functions.time import MICROS_PER_DAY
from feedlens.operators.current import CURRENT_POSTS_SQL, UNIQUE_HITS_SQL
from feedlens.operators.mining import FOLLOWER_COUNT_SQL_EXPR
from feedlens.operators.ranking import previous_row

# A silence longer than this many days is reported as a posting gap.
GAP_DAYS = 14
# A campaign is a run of at least this many consecutive UTC days on which the
# account used the tag, holding at least this share of all its posts with it.
CAMPAIGN_MIN_DAYS = 2
CAMPAIGN_MIN_SHARE = 0.75


def hashtag_trend(cur: DataFrame) -> DataFrame:
    """Per account, hashtag and UTC calendar month of posting: uses (repeats
    count), unrounded mean engagement of those uses, and the change in uses
    against the previous calendar month (0 uses when the tag was not used
    then). Each (account, hashtag) group has one row per month, so the lag
    window stays small."""
    month = F.trunc(utc_date("post_time"), "month")
    occ = cur.filter(F.col("post_time").isNotNull()).select(
        "account", month.alias("month"), "engagement", F.explode("hashtags").alias("hashtag")
    ).filter(F.col("hashtag").isNotNull())
    monthly = occ.groupBy("account", "hashtag", "month").agg(
        F.count(F.lit(1)).alias("uses"), F.avg("engagement").alias("avg_engagement")
    )
    w = Window.partitionBy("account", "hashtag").orderBy("month")
    prev_uses = F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag("uses").over(w)).otherwise(F.lit(0))
    return monthly.withColumn("change_in_uses", F.col("uses") - prev_uses)


def hashtag_lifecycle(cur: DataFrame) -> DataFrame:
    """Per account and hashtag: the first and last UTC month of use, the
    months it was used, the months the span covers, and uses. A tag used
    in most months of its span is a standing tag; one used in a single
    burst is a campaign tag. Two partial aggregations: per month, then per
    tag."""
    month = F.trunc(utc_date("post_time"), "month")
    occ = cur.filter(F.col("post_time").isNotNull()).select(
        "account", month.alias("month"), F.explode("hashtags").alias("hashtag")
    ).filter(F.col("hashtag").isNotNull())
    monthly = occ.groupBy("account", "hashtag", "month").agg(F.count(F.lit(1)).alias("uses"))
    tags = monthly.groupBy("account", "hashtag").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months_used"), F.sum("uses").alias("uses"),
    )
    span = (F.months_between("last_month", "first_month").cast("int") + 1).alias("span_months")
    return tags.select("account", "hashtag", "first_month", "last_month", "months_used", span, "uses")


def campaign_detection(
    cur: DataFrame, min_days: int = CAMPAIGN_MIN_DAYS, min_share: float = CAMPAIGN_MIN_SHARE
) -> DataFrame:
    """Per account and hashtag, each run of at least `min_days` consecutive
    UTC days with a post carrying the tag, when the run holds at least
    `min_share` of the account's posts with that tag (a tag it rarely uses
    otherwise): start and end day, days, posts in the run and outside it,
    the run's share, its mean engagement and the account's mean engagement
    over all its timed posts, and their ratio.

    Runs are gaps and islands over one row per (account, tag, day): days
    minus their rank within the tag are equal inside a run. Every post also
    yields one row with a NULL tag, so the daily aggregate carries the
    account baseline too and the current posts are deduplicated and
    shuffled once. The window and the run grouping share the (account,
    hashtag) partitioning; a hot account is spread over its tags and each
    tag holds at most one row per day."""
    tags = F.array_distinct(F.filter(F.coalesce("hashtags", F.array()), lambda t: t.isNotNull()))
    occ = cur.filter(F.col("post_time").isNotNull()).select(
        "account", utc_date("post_time").alias("date"), "engagement",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), tags)).alias("hashtag"),
    )
    daily = occ.groupBy("account", "hashtag", "date").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("eng_sum"),
        F.count("engagement").alias("eng_n"),
    )
    w = Window.partitionBy("account", "hashtag")
    keyed = daily.filter(F.col("hashtag").isNotNull()).withColumns({
        "run_key": F.date_sub("date", F.row_number().over(w.orderBy("date"))),
        "tag_posts": F.sum("posts").over(w),
    })
    runs = keyed.groupBy("account", "hashtag", "run_key").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"), F.sum("posts").alias("posts"),
        F.max("tag_posts").alias("tag_posts"), F.sum("eng_sum").alias("eng_sum"),
        F.sum("eng_n").alias("eng_n"),
    )
    share = F.col("posts") / F.col("tag_posts")
    campaigns = runs.filter((F.col("days") >= min_days) & (share >= min_share)).select(
        "account", "hashtag", "start_date", "end_date", "days", "posts",
        (F.col("tag_posts") - F.col("posts")).alias("other_posts"),
        (share * 100).alias("run_share_pct"),
        F.when(F.col("eng_n") > 0, F.col("eng_sum") / F.col("eng_n")).alias("avg_engagement"),
    )
    baseline = daily.filter(F.col("hashtag").isNull()).groupBy("account").agg(
        F.when(F.sum("eng_n") > 0, F.sum("eng_sum") / F.sum("eng_n")).alias("account_avg_engagement")
    )
    lift = F.when(F.col("account_avg_engagement") > 0, F.col("avg_engagement") / F.col("account_avg_engagement"))
    return campaigns.join(baseline, "account", "left").withColumn("engagement_lift", lift)


def brand_share_of_voice(facts: DataFrame, brands: DataFrame) -> DataFrame:
    """Per market (brand country; NULL when the brand is not listed), UTC
    month of fetch and brand: hits and the share of the market-month's hits
    in percent; hits stating an audience figure and their share."""
    month = F.trunc(utc_date("fetched_at"), "month")
    per_brand = facts.groupBy("brand", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("followers") > 0).alias("with_followers"),
    )
    with_market = per_brand.join(brands.select("brand", F.col("country").alias("market")), "brand", "left")
    market = Window.partitionBy("market", "month")
    follower_total = F.sum("with_followers").over(market)
    return with_market.select(
        "market",
        "month",
        "brand",
        "hits",
        (F.col("hits") / F.sum("hits").over(market) * 100).alias("share_pct"),
        "with_followers",
        F.when(follower_total > 0, F.col("with_followers") / follower_total * 100).alias("follower_share_pct"),
    )


def competitor_audience_trend(facts: DataFrame) -> DataFrame:
    """Per brand and UTC month of fetch: hits, hits stating an audience
    figure, the largest figure stated and the latest one (from the most
    recently fetched hit stating a figure; a later search, then the higher
    rank, wins ties). Months without any figure keep NULL figures. The
    latest figure is a `max_by`, so the aggregation stays partial however
    many hits a brand has."""
    month = F.trunc(utc_date("fetched_at"), "month")
    stated = F.col("followers") > 0
    recency = F.when(stated, F.struct("fetched_at", "query_id", F.negative("pos").alias("_rank")))
    return facts.groupBy("brand", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(stated).alias("hits_with_figure"),
        F.max(F.when(stated, F.col("followers"))).alias("max_followers"),
        F.max_by("followers", recency).alias("latest_followers"),
    )


def brand_follower_rank(facts: DataFrame, brands: DataFrame) -> DataFrame:
    """Per market (brand country; NULL when the brand is not listed) and
    UTC month of fetch: the brands with an audience figure that month,
    ranked by the largest figure stated (ties go to the brand name). Built
    on the monthly audience trend, so the rank window sees one row per
    brand, not one per hit."""
    trend = competitor_audience_trend(facts).filter(F.col("max_followers").isNotNull())
    with_market = trend.join(brands.select("brand", F.col("country").alias("market")), "brand", "left")
    w = Window.partitionBy("market", "month").orderBy(F.col("max_followers").desc(), F.col("brand").asc())
    return with_market.select(
        "market", "month", F.row_number().over(w).cast("int").alias("rank"), "brand", "max_followers", "latest_followers"
    )


def counter_growth(posts: DataFrame) -> DataFrame:
    """Per account, over posts seen by more than one export: how many there
    are and the mean gain in likes, comments and engagement from the first
    scrape to the latest, with the mean whole-and-fractional days between
    those scrapes. A post belongs to the account of its latest record.
    Copies of a record (same export) do not make a post re-scraped. Two
    partial aggregations: by post id, then by account."""
    order = F.struct("scraped_at", "export_id", "pos")
    counters = F.struct(
        F.col("likesCount").alias("likes"),
        F.col("commentsCount").alias("comments"),
        F.col("scraped_at").alias("at"),
    )
    per_post = posts.groupBy("id").agg(
        F.max_by("ownerUsername", order).alias("account"),
        F.min_by(counters, order).alias("first"),
        F.max_by(counters, order).alias("last"),
        (F.min("export_id") != F.max("export_id")).alias("_rescraped"),
    ).filter(F.col("_rescraped"))
    likes_gain = F.col("last.likes") - F.col("first.likes")
    comments_gain = F.col("last.comments") - F.col("first.comments")
    days = (F.unix_micros("last.at") - F.unix_micros("first.at")) / F.lit(MICROS_PER_DAY)
    return per_post.groupBy("account").agg(
        F.count(F.lit(1)).alias("rescraped_posts"),
        F.avg(likes_gain).alias("avg_likes_gain"),
        F.avg(comments_gain).alias("avg_comments_gain"),
        F.avg(likes_gain + comments_gain).alias("avg_engagement_gain"),
        F.avg(days).alias("avg_days_between_scrapes"),
    )


# The labels compared by the content gap: content formats, then themes.
GAP_RULES = [("content_type", label, kws) for label, kws in CONTENT_FORMAT_RULES] + [
    ("theme", label, kws) for label, kws in THEME_RULES
]


def _label_counts() -> list[F.Column]:
    """How many hits or posts mention each label."""
    found = {"content_type": "content_types", "theme": "key_themes"}
    return [F.count_if(F.array_contains(found[kind], label)).alias(f"n{i}") for i, (kind, label, _) in enumerate(GAP_RULES)]


def _label_rows(count_col: str) -> F.Column:
    return F.array(*[
        F.struct(F.lit(kind).alias("label_kind"), F.lit(label).alias("label"), F.col(f"n{i}").alias(count_col))
        for i, (kind, label, _) in enumerate(GAP_RULES)
    ])


def competitor_content_gap(facts: DataFrame, cur: DataFrame) -> DataFrame:
    """Per brand and content-format or theme label: the brand's hits, how
    many mention the label and their share in percent, beside the share of
    all current posts whose caption carries the same label; `gap_pct` is the
    difference (positive: discussed around the competitor more than posted
    by the tracked accounts). Each side is one aggregation with a column per
    label; the post side is a single row, so the join is one row per label."""
    per_brand = facts.groupBy("brand").agg(F.count(F.lit(1)).alias("brand_hits"), *_label_counts())
    brand_rows = per_brand.select("brand", "brand_hits", F.inline(_label_rows("hits_with_label")))
    overall = cur.agg(F.count(F.lit(1)).alias("posts"), *_label_counts())
    post_rows = overall.select("posts", F.inline(_label_rows("posts_with_label")))
    post_share = F.when(F.col("posts") > 0, F.col("posts_with_label") / F.col("posts") * 100)
    joined = brand_rows.join(post_rows.select("label_kind", "label", post_share.alias("post_share_pct")),
                             ["label_kind", "label"], "left")
    brand_share = F.col("hits_with_label") / F.col("brand_hits") * 100
    return joined.select(
        "brand", "label_kind", "label", "brand_hits", "hits_with_label", brand_share.alias("brand_share_pct"),
        "post_share_pct", (brand_share - F.col("post_share_pct")).alias("gap_pct"),
    )


def format_mix_trend(cur: DataFrame) -> DataFrame:
    """Per account, UTC month of posting and content type: posts and their
    share in percent of the month's posts (posts without a type count in the
    month's total but get no row). The share window runs over the
    aggregated rows: a handful of types per account and month."""
    month = F.trunc(utc_date("post_time"), "month")
    per_type = cur.filter(F.col("post_time").isNotNull()).groupBy("account", month.alias("month"), "type").agg(
        F.count(F.lit(1)).alias("posts")
    )
    total = F.sum("posts").over(Window.partitionBy("account", "month"))
    return per_type.withColumn("share_pct", F.col("posts") / total * 100).filter(F.col("type").isNotNull())


def posting_gaps(cur: DataFrame, min_days: float = GAP_DAYS) -> DataFrame:
    """Per account, every silence between consecutive posts (by post time,
    then id) longer than `min_days`: its start and end and its length in
    days. The previous post is found without sorting an account in one task."""
    timed = cur.filter(F.col("post_time").isNotNull()).select("account", "id", "post_time")
    paired = previous_row(timed, ["account"], ["post_time", "id"], "post_time", "gap_start")
    days = (F.unix_micros("post_time") - F.unix_micros("gap_start")) / F.lit(MICROS_PER_DAY)
    return paired.select(
        "account", "gap_start", F.col("post_time").alias("gap_end"), days.alias("gap_days")
    ).filter(F.col("gap_days") > min_days)


HASHTAG_TREND_SQL = "WITH " + CURRENT_POSTS_SQL + """,
occ AS (SELECT account, date_trunc('month', date) AS month, engagement, hashtags[i] AS hashtag
        FROM cpt, range(1, coalesce(len(hashtags), 0) + 1) r(i)
        WHERE post_time IS NOT NULL AND hashtags[i] IS NOT NULL),
m AS (SELECT account, hashtag, CAST(month AS DATE) AS month, count(*) AS uses, avg(engagement) AS avg_engagement
      FROM occ GROUP BY ALL)
SELECT a.account, a.hashtag, a.month, a.uses, a.avg_engagement, a.uses - coalesce(b.uses, 0) AS change_in_uses
FROM m a LEFT JOIN m b ON a.account = b.account AND a.hashtag = b.hashtag AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

BRAND_SHARE_OF_VOICE_SQL = "WITH " + UNIQUE_HITS_SQL + f""",
f AS (SELECT brand,
             CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER)) AS DATE) AS month,
             {FOLLOWER_COUNT_SQL_EXPR} AS followers
      FROM hits),
b AS (SELECT f.brand, f.month, count(*) AS hits, count(*) FILTER (WHERE followers > 0) AS with_followers
      FROM f GROUP BY ALL),
m AS (SELECT br.country AS market, b.* FROM b LEFT JOIN brands br ON br.brand = b.brand)
SELECT market, month, brand, hits, hits / sum(hits) OVER (PARTITION BY market, month) * 100 AS share_pct,
       with_followers,
       CASE WHEN sum(with_followers) OVER (PARTITION BY market, month) > 0
            THEN with_followers / sum(with_followers) OVER (PARTITION BY market, month) * 100 END AS follower_share_pct
FROM m"""

POSTING_GAPS_SQL = "WITH " + CURRENT_POSTS_SQL + """,
g AS (SELECT account, lag(post_time) OVER (PARTITION BY account ORDER BY post_time, id) AS gap_start,
             post_time AS gap_end
      FROM cp WHERE post_time IS NOT NULL)
SELECT account, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 86400000000 AS gap_days
FROM g WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 86400000000 > 14"""

COMPETITOR_AUDIENCE_TREND_SQL = "WITH " + UNIQUE_HITS_SQL + f""",
f AS (SELECT brand, fetched_at, query_id, pos,
             CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER)) AS DATE) AS month,
             {FOLLOWER_COUNT_SQL_EXPR} AS followers
      FROM hits),
latest AS (SELECT brand, month, followers FROM f WHERE followers > 0
           QUALIFY row_number() OVER (PARTITION BY brand, month ORDER BY fetched_at DESC, query_id DESC, pos ASC) = 1)
SELECT f.brand, f.month, count(*) AS hits, count(*) FILTER (WHERE f.followers > 0) AS hits_with_figure,
       max(f.followers) FILTER (WHERE f.followers > 0) AS max_followers, any_value(l.followers) AS latest_followers
FROM f LEFT JOIN latest l ON l.brand = f.brand AND l.month = f.month
GROUP BY f.brand, f.month"""

COUNTER_GROWTH_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at, export_id, pos) AS first_no,
            row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, export_id DESC, pos DESC) AS last_no,
            min(export_id) OVER (PARTITION BY id) <> max(export_id) OVER (PARTITION BY id) AS rescraped
  FROM posts
),
p AS (
  SELECT l.ownerUsername AS account, l.likesCount - f.likesCount AS likes_gain,
         l.commentsCount - f.commentsCount AS comments_gain,
         (epoch_us(l.scraped_at) - epoch_us(f.scraped_at)) / 86400000000 AS days
  FROM ranked l JOIN ranked f ON f.id = l.id AND f.first_no = 1
  WHERE l.last_no = 1 AND l.rescraped
)
SELECT account, count(*) AS rescraped_posts, avg(likes_gain) AS avg_likes_gain, avg(comments_gain) AS avg_comments_gain,
       avg(likes_gain + comments_gain) AS avg_engagement_gain, avg(days) AS avg_days_between_scrapes
FROM p GROUP BY account"""

_GAP_CASES = ",\n".join(
    "  ({has}) AS g{i}".format(i=i, has=" OR ".join(f"contains(low, '{kw.lower()}')" for kw in kws))
    for i, (_, _, kws) in enumerate(GAP_RULES)
)
_GAP_LABELS = " UNION ALL ".join(f"SELECT {i} AS i, '{kind}' AS label_kind, '{label}' AS label"
                                 for i, (kind, label, _) in enumerate(GAP_RULES))
_GAP_PICK = " ".join(f"WHEN {i} THEN g{i}" for i in range(len(GAP_RULES)))
COMPETITOR_CONTENT_GAP_SQL = "WITH " + UNIQUE_HITS_SQL + ", " + CURRENT_POSTS_SQL + f""",
h AS (SELECT brand,
{_GAP_CASES}
      FROM (SELECT brand, lower(text) AS low FROM hits)),
p AS (SELECT
{_GAP_CASES}
      FROM (SELECT lower(coalesce(caption, '')) AS low FROM cp)),
labels AS ({_GAP_LABELS}),
b AS (SELECT h.brand, l.label_kind, l.label, count(*) AS brand_hits,
             count(*) FILTER (WHERE CASE l.i {_GAP_PICK} END) AS hits_with_label
      FROM h, labels l GROUP BY ALL),
ps AS (SELECT l.label_kind, l.label,
              CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE CASE l.i {_GAP_PICK} END) / count(*) * 100 END
                AS post_share_pct
       FROM p, labels l GROUP BY ALL)
SELECT b.brand, b.label_kind, b.label, b.brand_hits, b.hits_with_label,
       b.hits_with_label / b.brand_hits * 100 AS brand_share_pct, ps.post_share_pct,
       b.hits_with_label / b.brand_hits * 100 - ps.post_share_pct AS gap_pct
FROM b LEFT JOIN ps USING (label_kind, label)"""

FORMAT_MIX_TREND_SQL = "WITH " + CURRENT_POSTS_SQL + """,
t AS (SELECT account, CAST(date_trunc('month', date) AS DATE) AS month, type, count(*) AS posts
      FROM cpt WHERE post_time IS NOT NULL GROUP BY ALL)
SELECT account, month, type, posts, posts / sum(posts) OVER (PARTITION BY account, month) * 100 AS share_pct
FROM t QUALIFY type IS NOT NULL"""

HASHTAG_LIFECYCLE_SQL = "WITH " + CURRENT_POSTS_SQL + """,
occ AS (SELECT account, CAST(date_trunc('month', date) AS DATE) AS month, hashtags[i] AS hashtag
        FROM cpt, range(1, coalesce(len(hashtags), 0) + 1) r(i)
        WHERE post_time IS NOT NULL AND hashtags[i] IS NOT NULL)
SELECT account, hashtag, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months_used,
       CAST(datediff('month', min(month), max(month)) + 1 AS INTEGER) AS span_months, count(*) AS uses
FROM occ GROUP BY account, hashtag"""

BRAND_FOLLOWER_RANK_SQL = "WITH t AS (" + COMPETITOR_AUDIENCE_TREND_SQL + """)
SELECT b.country AS market, t.month,
       CAST(row_number() OVER (PARTITION BY b.country, t.month ORDER BY t.max_followers DESC, t.brand) AS INTEGER) AS rank,
       t.brand, t.max_followers, t.latest_followers
FROM t LEFT JOIN brands b ON b.brand = t.brand
WHERE t.max_followers IS NOT NULL"""

CAMPAIGN_DETECTION_SQL = "WITH " + CURRENT_POSTS_SQL + f""",
occ AS (SELECT DISTINCT id, account, date, engagement, hashtags[i] AS hashtag
        FROM cpt, range(1, coalesce(len(hashtags), 0) + 1) r(i)
        WHERE post_time IS NOT NULL AND hashtags[i] IS NOT NULL),
d AS (SELECT account, hashtag, date, count(*) AS posts, sum(engagement) AS eng_sum, count(engagement) AS eng_n
      FROM occ GROUP BY ALL),
k AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY account, hashtag ORDER BY date) AS INTEGER) AS run_key,
             sum(posts) OVER (PARTITION BY account, hashtag) AS tag_posts
      FROM d),
r AS (SELECT account, hashtag, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
             sum(posts) AS posts, max(tag_posts) AS tag_posts,
             CASE WHEN sum(eng_n) > 0 THEN sum(eng_sum) / sum(eng_n) END AS avg_engagement
      FROM k GROUP BY account, hashtag, run_key),
b AS (SELECT account, avg(engagement) AS account_avg_engagement FROM cpt WHERE post_time IS NOT NULL GROUP BY account)
SELECT r.account, r.hashtag, r.start_date, r.end_date, r.days, r.posts, r.tag_posts - r.posts AS other_posts,
       r.posts / r.tag_posts * 100 AS run_share_pct, r.avg_engagement, b.account_avg_engagement,
       CASE WHEN b.account_avg_engagement > 0 THEN r.avg_engagement / b.account_avg_engagement END AS engagement_lift
FROM r LEFT JOIN b USING (account)
WHERE r.days >= {CAMPAIGN_MIN_DAYS} AND r.posts / r.tag_posts >= {CAMPAIGN_MIN_SHARE}"""
