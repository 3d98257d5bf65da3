"""Account figures that follow raw export files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import engagement
from feedlens.sources.exports import export_posts, quarantined_files, split_export_files
from feedlens.streaming.common import append_to_files, follow_posts


def export_account_stream(stream: DataFrame, folder: str) -> DataFrame:
    """Follow export files and return the account figures so far. Files that
    cannot be read are listed in `folder`/quarantine/data."""
    append_to_files(quarantined_files(split_export_files(stream)), f"{folder}/quarantine")
    records, _ = export_posts(stream)
    return export_accounts(follow_posts(records, folder, ["ownerUsername", "likesCount", "commentsCount", "scraped_at"]))


def export_accounts(posts: DataFrame) -> DataFrame:
    """Per account its posts, likes, comments and mean engagement. Each post
    counts once, for the owner and with the counters of its latest record."""
    zero = F.lit(0).cast("bigint")
    return posts.filter(F.col("ownerUsername").isNotNull()).groupBy(F.col("ownerUsername").alias("account")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("likesCount"), zero).alias("total_likes"),
        F.coalesce(F.sum("commentsCount"), zero).alias("total_comments"),
        F.avg(engagement()).alias("avg_engagement"),
        F.max("scraped_at").alias("last_received_at"),
    )
