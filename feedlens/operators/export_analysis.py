"""One account analysis per raw export file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import engagement, parse_post_time, round_half_even, utc_hour
from feedlens.operators.timing import elapsed_days


def analyze_files(objects: DataFrame) -> DataFrame:
    """Headline figures of every export file with at least one object. All
    objects of a file are posts of the account that its first object names.

    Posts are first summed per file and hour, which gives the best hour and
    everything else in one pass; a file is one input row, so what is gathered
    per file is bounded by that row."""
    questions = F.size(F.filter("latestComments", lambda c: F.coalesce(c["text"].contains("?"), F.lit(False))))
    posts = objects.filter(F.ltrim("raw_json").startswith("{")).select(
        F.col("export_id").alias("file_id"), "pos", "ownerUsername", "ownerFullName", "likesCount", "commentsCount",
        "hashtags", engagement().alias("_eng"), parse_post_time("timestamp").alias("_time"),
        (F.coalesce(F.size("childPosts"), F.lit(0)) > 0).alias("_carousel"),
        F.coalesce(questions, F.lit(0)).alias("_questions"),
    )
    per_hour = posts.groupBy("file_id", utc_hour("_time").alias("_hour")).agg(
        F.min(F.struct("pos", "ownerUsername", "ownerFullName")).alias("_first"),
        F.count(F.lit(1)).alias("_posts"),
        F.sum("likesCount").alias("_likes"),
        F.sum("commentsCount").alias("_comments"),
        F.sum("_eng").alias("_eng"),
        F.count("_eng").alias("_eng_posts"),
        F.count_if("_carousel").alias("_carousels"),
        F.array_distinct(F.flatten(F.collect_list(F.array_compact("hashtags")))).alias("_tags"),
        F.min("_time").alias("_from"),
        F.max("_time").alias("_to"),
        F.sum("_questions").alias("_questions"),
    )
    mean = F.when(F.col("_eng_posts") > 0, F.col("_eng") / F.col("_eng_posts"))
    best = F.min(F.when(F.col("_hour").isNotNull() & mean.isNotNull(), F.struct((-mean).alias("_mean"), "_hour")))
    first = F.min("_first")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    return per_hour.groupBy("file_id").agg(
        first["ownerUsername"].alias("account"),
        first["ownerFullName"].alias("full_name"),
        total("_posts").alias("total_posts"),
        total("_likes").alias("total_likes"),
        total("_comments").alias("total_comments"),
        round_half_even(F.when(F.sum("_eng_posts") > 0, F.sum("_eng") / F.sum("_eng_posts"))).alias("avg_engagement"),
        total("_carousels").alias("carousel_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_tags")))).cast("bigint").alias("unique_hashtags"),
        elapsed_days(F.min("_from"), F.max("_to")).cast("bigint").alias("date_range_days"),
        best["_hour"].alias("best_hour"),
        total("_questions").alias("total_questions"),
    )


def file_reports(analysis: DataFrame) -> DataFrame:
    """The figures of each file as a short Markdown report."""
    def line(label: str, column: str) -> Column:
        return F.concat(F.lit(f"- {label}: "), F.coalesce(F.col(column).cast("string"), F.lit("n/a")))

    lines = [
        F.concat(F.lit("# Account analysis: @"), F.coalesce("account", F.lit("unknown"))),
        line("Name", "full_name"), line("Posts", "total_posts"), line("Days covered", "date_range_days"), F.lit("\n## Engagement"),
        line("Likes", "total_likes"), line("Comments", "total_comments"), line("Mean per post", "avg_engagement"),
        line("Best hour (UTC)", "best_hour"), F.lit("\n## Content"), line("Carousels", "carousel_count"),
        line("Distinct hashtags", "unique_hashtags"), line("Questions from the audience", "total_questions"),
    ]
    return analysis.select("file_id", F.concat(F.concat_ws("\n", *lines), F.lit("\n")).alias("report"))
