"""Audience comments: question counts, sample questions and the history of
embedded comments across scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.current import CURRENT_POSTS_SQL
from feedlens.operators.ranking import top_k

SAMPLE_QUESTIONS = 5
TOP_COMMENTERS = 10


def _is_question(c: F.Column) -> F.Column:
    return F.coalesce(c["text"].contains("?"), F.lit(False))


def question_count(cur: DataFrame) -> DataFrame:
    """Questions per account, counted inside each post's comment array
    (no explode); accounts without questions get 0."""
    per_post = F.coalesce(F.size(F.filter("latestComments", _is_question)), F.lit(0))
    return cur.groupBy("account").agg(F.sum(per_post).cast("long").alias("total_questions"))


def sample_questions(cur: DataFrame, k: int = SAMPLE_QUESTIONS) -> DataFrame:
    """The first k questions per account in feed order, then comment position."""
    questions = _questions_with_time(cur)
    order = [F.col("post_time").desc_nulls_last(), F.col("post_id").asc(), F.col("comment_index").asc()]
    ranked = top_k(questions, ["account"], order, k)
    return ranked.select("account", F.col("rank").cast("int").alias("rank"), "post_id", "text")


def _questions_with_time(cur: DataFrame) -> DataFrame:
    exploded = cur.select(
        F.col("id").alias("post_id"), "account", "post_time", F.posexplode("latestComments").alias("comment_index", "c")
    )
    return exploded.filter(F.col("c.text").contains("?")).select(
        "post_id", "account", "post_time", "comment_index", F.col("c.text").alias("text")
    )


def comment_history(posts: DataFrame) -> DataFrame:
    """Distinct embedded comments over all records of each post. Text, author
    and likes come from the latest record carrying the comment; first_seen is
    the earliest such record; seen counts distinct exports carrying it.

    One aggregation shuffles each comment once. Stored copies are reduced
    map-side, and what is gathered per comment is the ids of the exports that
    saw its post."""
    exploded = posts.select(
        "id", "export_id", "pos", "scraped_at", F.posexplode("latestComments").alias("comment_index", "c")
    ).filter(F.col("c.id").isNotNull())
    version = F.struct(F.col("scraped_at"), F.col("export_id"), (-F.col("pos")).alias("p"), (-F.col("comment_index")).alias("i"))
    fields = F.struct(F.col("c.text").alias("text"), F.col("c.ownerUsername").alias("username"), F.col("c.likesCount").alias("likes"))
    per_comment = exploded.groupBy("id", F.col("c.id").alias("comment_id")).agg(
        F.max_by(fields, version).alias("fields"),
        F.min("scraped_at").alias("first_seen"),
        F.size(F.collect_set("export_id")).cast("bigint").alias("seen"),
    )
    return per_comment.select(
        F.col("id").alias("post_id"),
        "comment_id",
        "fields.text",
        "fields.username",
        "fields.likes",
        "first_seen",
        "seen",
    )


def comment_responders(posts: DataFrame, k: int = TOP_COMMENTERS) -> DataFrame:
    """Per account, the `k` commenters found on the most distinct posts over
    all scrapes (a comment seen by several scrapes counts once per post);
    ties go to the name. The account's own replies and comments without an
    author are left out. Two partial aggregations, then a per-account top-k
    that is cut map-side."""
    authors = posts.select(
        F.col("ownerUsername").alias("account"), "id", F.explode("latestComments.ownerUsername").alias("commenter")
    ).filter(F.col("commenter").isNotNull() & (F.col("commenter") != "") & (F.col("commenter") != F.col("account")))
    per_post = authors.distinct()
    counts = per_post.groupBy("account", "commenter").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k(counts, ["account"], [F.col("posts").desc(), F.col("commenter").asc()], k)
    return ranked.select("account", F.col("rank").cast("int").alias("rank"), "commenter", "posts")


_WITH = "WITH " + CURRENT_POSTS_SQL

QUESTION_COUNT_SQL = _WITH + """
SELECT account, CAST(sum(coalesce(len(list_filter(latestComments, lambda c: contains(c.text, '?'))), 0)) AS BIGINT)
       AS total_questions
FROM cp GROUP BY account"""

SAMPLE_QUESTIONS_SQL = _WITH + """,
q AS (SELECT account, id AS post_id, post_time, i AS ci, latestComments[i].text AS text
      FROM cp, range(1, coalesce(len(latestComments), 0) + 1) r(i)
      WHERE contains(latestComments[i].text, '?')),
r AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY post_time DESC NULLS LAST, post_id, ci) AS rank FROM q)
SELECT account, CAST(rank AS INTEGER) AS rank, post_id, text FROM r WHERE rank <= 5"""

COMMENT_HISTORY_SQL = """
WITH ex AS (
  SELECT id, export_id, pos, scraped_at, i, latestComments[i] AS cm
  FROM posts, range(1, coalesce(len(latestComments), 0) + 1) r(i)
  WHERE latestComments[i].id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, cm.id ORDER BY scraped_at DESC, export_id DESC, pos ASC, i ASC) AS rn,
         min(scraped_at) OVER (PARTITION BY id, cm.id) AS first_seen,
         count(DISTINCT export_id) OVER (PARTITION BY id, cm.id) AS seen
  FROM ex
)
SELECT id AS post_id, cm.id AS comment_id, cm.text AS text, cm.ownerUsername AS username, cm.likesCount AS likes,
       first_seen, seen
FROM ranked WHERE rn = 1"""

COMMENT_RESPONDERS_SQL = """
WITH a AS (
  SELECT DISTINCT p.ownerUsername AS account, p.id, c.ownerUsername AS commenter
  FROM posts p, unnest(p.latestComments) t(c)
  WHERE c.ownerUsername IS NOT NULL AND c.ownerUsername <> '' AND c.ownerUsername <> p.ownerUsername
),
n AS (SELECT account, commenter, count(*) AS posts FROM a GROUP BY ALL)
SELECT account, CAST(r AS INTEGER) AS rank, commenter, posts FROM (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY posts DESC, commenter) AS r FROM n
) WHERE r <= 10"""
