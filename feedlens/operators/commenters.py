"""Who comments on an account's posts: do they come back, and which posts draw
comments that say something."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import parse_post_time, utc_date
from feedlens.functions.text import CAPTION_TOPIC_RULES
from feedlens.operators.captions import TOPIC_CASES_SQL
from feedlens.operators.current import CURRENT_POSTS_SQL, POST_TIME_SQL, current_post_measures

# Anchored and without backtracking, so long comments take linear time.
THREE_WORDS = r"^\P{L}*+\p{L}++\P{L}++\p{L}++\P{L}++\p{L}"


def commenter_retention(posts: DataFrame) -> DataFrame:
    """Per account and month of first comment: how many of those commenters comment
    again in each later month. The account's own comments and those without an
    author or a readable time are left out.

    What is gathered per commenter is a set of months, so its size is bounded
    however often somebody comments or a post is scraped."""
    comments = posts.select(F.col("ownerUsername").alias("account"), F.explode("latestComments").alias("c")).select(
        "account", F.col("c.ownerUsername").alias("name"), F.trunc(utc_date(parse_post_time("c.timestamp")), "month").alias("month")
    )
    others = comments.filter((F.col("name") != "") & ~F.col("name").eqNullSafe(F.col("account")) & F.col("month").isNotNull())
    months = others.groupBy("account", "name").agg(F.collect_set("month").alias("months"))
    active = months.select("account", F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "first_month").cast("int")
    counts = active.groupBy("account", "first_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active"))
    start = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("account", "first_month"))
    return counts.withColumn("commenters", start).select(
        "account", "first_month", "months_later", "commenters", "active", (F.col("active") / F.col("commenters") * 100).alias("share")
    )


def is_meaningful(text: Column) -> Column:
    """Whether a comment asks something or has at least three words."""
    return F.coalesce(text.contains("?") | text.rlike(THREE_WORDS), F.lit(False))


def meaningful_engagement(posts: DataFrame) -> DataFrame:
    """Per account and format or caption topic: comments on its current posts and the
    share that is meaningful, beside the account's overall share.

    Comments are gathered over all scrapes and count once per post. One is meaningful
    if any stored version is; versions written by the account itself are left out."""
    versions = (
        posts.select("id", F.explode("latestComments").alias("c"))
        .filter(F.col("c.id").isNotNull())
        .groupBy("id", F.col("c.id").alias("comment_id"), F.col("c.ownerUsername").alias("name"))
        .agg(F.max(is_meaningful(F.col("c.text"))).alias("meaningful"))
    )
    current = current_post_measures(posts).select("id", F.struct("account", "type", "topics").alias("post"))
    own = F.coalesce(F.col("name") == F.col("post.account"), F.lit(False))
    comments = current.join(versions, "id", "left").select(
        "id", "post", F.when(~own, F.col("comment_id")).alias("comment_id"), (F.col("meaningful") & ~own).alias("meaningful")
    )
    once = comments.groupBy("id", "comment_id").agg(F.any_value("post").alias("post"), F.max("meaningful").alias("meaningful"))
    per_post = once.groupBy("id").agg(
        F.any_value("post").alias("post"), F.count("comment_id").alias("comments"), F.count_if("meaningful").alias("meaningful")
    )

    def group(kind: str, label: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), label.alias("label"))

    groups = F.concat(
        F.array(group("account", F.lit(None).cast("string")), group("format", F.col("post.type"))),
        F.transform("post.topics", lambda topic: group("topic", topic)),
    )
    sums = (
        per_post.select(F.col("post.account").alias("account"), "comments", "meaningful", F.inline(groups))
        .filter("kind = 'account' OR label IS NOT NULL")
        .groupBy("account", "kind", "label")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("comments").alias("comments"), F.sum("meaningful").alias("meaningful"))
    )
    share = F.when(F.col("comments") > 0, F.col("meaningful") / F.col("comments") * 100)
    overall = F.max(F.when(F.col("kind") == "account", F.col("share"))).over(Window.partitionBy("account"))
    return sums.withColumn("share", share).withColumn("account_share", overall).filter("kind <> 'account'")


def comment_reports(figures: DataFrame) -> DataFrame:
    """A Markdown text per account that names the formats and topics with the largest
    and the smallest share of meaningful comments (ties: by name)."""
    lines = [F.concat(F.lit("# Comments on posts of "), F.coalesce("account", F.lit("unknown accounts"))), F.lit("")]
    overall = F.max("account_share")
    summary = F.format_string("%.1f%% of all comments ask something or have three words or more.", overall)
    lines.append(F.when(overall.isNotNull(), summary).otherwise(F.lit("There are no comments.")))
    for kind, title in (("format", "Formats"), ("topic", "Topics")):
        commented = (F.col("kind") == kind) & F.col("share").isNotNull()
        line = F.when(commented, F.format_string("%s (%.1f%% of %d comments)", "label", "share", "comments"))
        best = F.min_by(line, F.when(commented, F.struct(-F.col("share"), "label")))
        worst = F.min_by(line, F.when(commented, F.struct("share", "label")))
        lines += [F.lit(""), F.lit(f"## {title}"), F.lit("")]
        lines.append(F.coalesce(F.concat(F.lit("- Strongest: "), best), F.lit("- None with comments")))
        lines.append(F.when(F.count_if(commented) > 1, F.concat(F.lit("- Weakest: "), worst)))
    return figures.groupBy("account").agg(F.concat_ws("\n", *lines).alias("report"))


# Reference SQL (DuckDB).

COMMENTER_RETENTION_SQL = f"""
WITH c AS (SELECT ownerUsername AS account, unnest(latestComments) AS c FROM posts),
t AS (SELECT account, c.ownerUsername AS name, c.timestamp AS timestamp FROM c),
m AS (
  SELECT DISTINCT account, name,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us({POST_TIME_SQL}) // 86400000000 AS INTEGER)) AS DATE) AS month
  FROM t WHERE name <> '' AND name IS DISTINCT FROM account AND {POST_TIME_SQL} IS NOT NULL
),
f AS (SELECT *, min(month) OVER (PARTITION BY account, name) AS first_month FROM m),
n AS (SELECT account, first_month, count(DISTINCT name) AS commenters FROM f GROUP BY ALL)
SELECT f.account, f.first_month, CAST(datediff('month', f.first_month, month) AS INTEGER) AS months_later, commenters,
       count(*) AS active, count(*) / commenters * 100 AS share
FROM f JOIN n ON f.account IS NOT DISTINCT FROM n.account AND f.first_month = n.first_month
GROUP BY f.account, f.first_month, months_later, commenters"""

_TOPIC_LIST = ", ".join(f"CASE WHEN t_{label} THEN '{label}' END" for label, _ in CAPTION_TOPIC_RULES)
MEANINGFUL_ENGAGEMENT_SQL = "WITH " + CURRENT_POSTS_SQL + f""",
topics AS (SELECT id, account, type,
{TOPIC_CASES_SQL}
  FROM cp),
c AS (SELECT id, unnest(latestComments) AS c FROM posts),
found AS (
  SELECT c.id, c.c.id AS comment_id,
         bool_or(coalesce(contains(c.c.text, '?') OR len(regexp_extract_all(c.c.text, '\\p{{L}}+')) >= 3, false)) AS meaningful
  FROM c JOIN cp ON c.id = cp.id
  WHERE c.c.id IS NOT NULL AND NOT coalesce(c.c.ownerUsername = cp.account, false) GROUP BY ALL
),
per_post AS (SELECT id, count(*) AS comments, count(*) FILTER (WHERE meaningful) AS meaningful FROM found GROUP BY id),
p AS (SELECT t.*, coalesce(comments, 0) AS comments, coalesce(meaningful, 0) AS meaningful FROM topics t LEFT JOIN per_post USING (id)),
total AS (SELECT account, sum(meaningful) / nullif(sum(comments), 0) * 100 AS account_share FROM p GROUP BY account),
g AS (
  SELECT account, 'format' AS kind, type AS label, comments, meaningful FROM p
  UNION ALL
  SELECT account, 'topic', unnest([{_TOPIC_LIST}]), comments, meaningful FROM p
)
SELECT g.account, kind, label, count(*) AS posts, sum(comments) AS comments, sum(meaningful) AS meaningful,
       sum(meaningful) / nullif(sum(comments), 0) * 100 AS share, any_value(account_share) AS account_share
FROM g JOIN total ON g.account IS NOT DISTINCT FROM total.account
WHERE label IS NOT NULL GROUP BY g.account, kind, label"""
