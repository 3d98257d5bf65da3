"""Audiences that accounts share, judged by who comments on their posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.ranking import top_k

# Someone who comments on more accounts than this follows everybody and says nothing about an audience.
MOST_ACCOUNTS = 100
TOP_OTHERS = 10


def audience_overlap(posts: DataFrame, most_accounts: int = MOST_ACCOUNTS, k: int = TOP_OTHERS) -> DataFrame:
    """Per account the `k` other accounts sharing most of its commenters, and
    the share of its own commenters they are.

    A commenter's accounts are cut to `most_accounts` + 1 on the map side,
    which is enough to tell who exceeds the limit, so no commenter is gathered
    whole. The rest give at most `most_accounts` accounts each; their pairs
    are counted by partial aggregation, one direction only."""
    met = posts.select(F.col("ownerUsername").alias("account"), F.explode("latestComments.ownerUsername").alias("commenter"))
    met = met.filter((F.col("commenter") != "") & (F.col("commenter") != F.col("account"))).distinct()
    few = top_k(met, ["commenter"], [F.col("account").asc()], most_accounts + 1, "_n")
    followed = few.groupBy("commenter").agg(F.array_sort(F.collect_list("account")).alias("accounts"))
    followed = followed.filter(F.size("accounts") <= most_accounts)
    # An account paired with itself counts its own commenters.
    first = followed.select("accounts", F.posexplode("accounts").alias("_at", "a"))
    pairs = first.select("a", F.explode(F.slice("accounts", F.col("_at") + 1, F.size("accounts"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    both = counts.select(
        "shared",
        F.inline(F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("account"), F.col("b").alias("other_account"))))
                 .otherwise(F.array(F.struct(F.col("a").alias("account"), F.col("b").alias("other_account")),
                                    F.struct(F.col("b").alias("account"), F.col("a").alias("other_account"))))),
    )
    # The account's own count is its largest, so with it first the ranks of the others start at 1.
    own_first = [(F.col("account") == F.col("other_account")).desc(), F.col("shared").desc(), F.col("other_account").asc()]
    ranked = top_k(both, ["account"], own_first, k + 1)
    own = F.first("shared").over(Window.partitionBy("account").orderBy("rank"))
    return ranked.withColumn("_own", own).filter(F.col("rank") > 1).select(
        "account", (F.col("rank") - 1).alias("rank"), "other_account", "shared",
        (F.col("shared") * 100.0 / F.col("_own")).alias("share"),
    )


# Reference SQL (DuckDB).
AUDIENCE_OVERLAP_SQL = """
WITH met AS (
  SELECT DISTINCT p.ownerUsername AS account, c.ownerUsername AS commenter
  FROM posts p, unnest(p.latestComments) t(c)
  WHERE c.ownerUsername <> '' AND c.ownerUsername <> p.ownerUsername
),
kept AS (SELECT * FROM met QUALIFY count(*) OVER (PARTITION BY commenter) <= 100),
own AS (SELECT account, count(*) AS size FROM kept GROUP BY account),
pairs AS (
  SELECT a.account, b.account AS other_account, count(*) AS shared
  FROM kept a JOIN kept b ON a.commenter = b.commenter AND a.account <> b.account GROUP BY ALL
)
SELECT account, CAST(row_number() OVER (PARTITION BY account ORDER BY shared DESC, other_account) AS INTEGER) AS rank,
       other_account, shared, shared * 100.0::DOUBLE / size AS share
FROM pairs JOIN own USING (account) QUALIFY rank <= 10"""
