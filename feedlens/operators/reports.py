"""Markdown reports as tables.

Account reports: one row per account. Every section is either a per-account
figure or a ranked top-k list, so each report is bounded; lines are
collected per account only after ranking and assembled in (section, line)
order on the executors.

Brand reports grow with the number of search hits, so they are produced as
numbered parts: part 0 is the header, each following part holds up to
`blocks_per_part` hit blocks in source order, and the last part holds the
roll-ups, followed by parts listing the brand's handles. Concatenating the
parts in order gives the whole report.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import caption_language, round_half_even, utc_date
from feedlens.functions.metrics import LENGTH_BUCKETS
from feedlens.operators import comments, engagement, hashtags, mining
from feedlens.operators.accounts import account_identity
from feedlens.operators.breakdowns import breakdowns, post_features
from feedlens.operators.engagement import DEFAULT_FOLLOWERS
from feedlens.operators.ranking import number_rows
from feedlens.operators.timing import BEST_SLOTS, PEAK_WINDOW_HOURS, elapsed_days

BLOCKS_PER_PART = 50
HANDLES_PER_PART = 200
PREVIEW_CHARS = 100


def _num(c, decimals: int = 1) -> F.Column:
    return F.coalesce(F.format_number(F.col(c) if isinstance(c, str) else c, decimals), F.lit("n/a"))


def _int(c) -> F.Column:
    return F.coalesce(F.format_number(F.col(c) if isinstance(c, str) else c, 0), F.lit("0"))


def _lines(df: DataFrame, section: int, line_no: F.Column, line: F.Column) -> DataFrame:
    return df.select("account", F.lit(section).alias("sec"), line_no.cast("int").alias("ln"), line.alias("line"))


def _fixed_lines(df: DataFrame, sections: dict[int, list[F.Column]]) -> DataFrame:
    """All fixed lines of all sections from one projection of `df`."""
    rows = F.array(*[
        F.struct(F.lit(sec).alias("sec"), F.lit(i).alias("ln"), ln.alias("line"))
        for sec, lines in sections.items() for i, ln in enumerate(lines)
    ])
    return df.select("account", F.inline(rows))


def report_posts(cur: DataFrame) -> DataFrame:
    """The per-post columns the report sections read. The report needs whole
    captions, so the language is found once the latest records are picked."""
    return cur.withColumn("language", caption_language("caption")).select(
        "account", "id", "post_time", "engagement", "likesCount", "commentsCount", "type", "is_carousel",
        "caption", "caption_length", "language", "hashtags", "latestComments",
    )


def ranked_features(cur: DataFrame) -> DataFrame:
    """The posts and mean engagement of every type, language, length bucket,
    weekday and hour of an account, from one aggregation: account, feature,
    value, posts, avg_engagement, with `pct`, the share of the account's posts,
    and `rank` by mean engagement within the feature (earlier hour or weekday
    first among equals)."""
    rows = post_features(cur).drop("month")
    used = F.get("used", F.lit(0))
    groups = breakdowns(rows, rows.columns[2:], most=1).select(
        "account", used["feature"].alias("feature"), used["value"].alias("value"), "posts", "avg_engagement"
    )
    total = F.max(F.when(F.col("feature").isNull(), F.col("posts"))).over(Window.partitionBy("account"))
    weekday = F.array_position(F.array(*[F.lit(day) for day in calendar.day_name]), F.col("value"))
    earlier = F.when(F.col("feature") == "hour", F.col("value").try_cast("int")).otherwise(weekday)
    best = Window.partitionBy("account", "feature").orderBy(F.col("avg_engagement").desc_nulls_last(), earlier)
    return groups.withColumns({
        "pct": round_half_even(F.col("posts") / total * 100, 1), "rank": F.row_number().over(best)
    }).filter(F.col("feature").isNotNull())


def feature_lines(features: DataFrame) -> DataFrame:
    """The report lines on types, languages, best hours and best weekdays."""
    feature, value = F.col("feature"), F.col("value")
    best = F.col("avg_engagement").isNotNull() & (F.col("rank") <= BEST_SLOTS)
    kinds = {
        3: (feature == "type", -F.col("posts"),
            F.concat(F.lit("- "), value, F.lit(": "), _int("posts"), F.lit(" posts ("), _num("pct", 1), F.lit("%)"))),
        5: (feature == "language", -F.col("posts"), F.concat(F.lit("- Language "), value, F.lit(": "), _int("posts"), F.lit(" posts"))),
        12: ((feature == "hour") & best, F.col("rank"), F.concat(
            F.lit("- "), F.lpad(value, 2, "0"), F.lit(":00 - "), _num("avg_engagement", 1), F.lit(" average engagement ("),
            _int("posts"), F.lit(" posts)"))),
        14: ((feature == "day_of_week") & best, F.col("rank"),
             F.concat(F.lit("- "), value, F.lit(": "), _num("avg_engagement", 1), F.lit(" average engagement"))),
    }
    line = F.lit(None)
    for section, (applies, number, text) in kinds.items():
        row = F.struct(F.lit(section).alias("sec"), number.cast("int").alias("ln"), text.alias("line"))
        line = F.when(applies, row).otherwise(line)
    return features.select("account", line.alias("_line")).filter(F.col("_line").isNotNull()).select("account", "_line.*")


def account_facts(cur: DataFrame, accounts: DataFrame, posts: DataFrame, tags: DataFrame, features: DataFrame) -> DataFrame:
    """Every per-account figure the report prints. The post-level figures
    come from one aggregation; display name, audience, and what the account's
    `tags` and `features` give are joined on (one row per account each)."""
    eng, likes, cmts = F.col("engagement"), F.col("likesCount"), F.col("commentsCount")
    timed = F.col("post_time")
    n_timed = F.count(timed)
    days = elapsed_days(F.min(timed), F.max(timed))
    with_comments = F.count_if(cmts > 0)
    questions = F.coalesce(F.size(F.filter("latestComments", lambda c: F.coalesce(c["text"].contains("?"), F.lit(False)))), F.lit(0))
    base = cur.groupBy("account").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.coalesce(F.sum(likes), F.lit(0).cast("long")).alias("total_likes"),
        F.coalesce(F.sum(cmts), F.lit(0).cast("long")).alias("total_comments"),
        round_half_even(F.avg(likes)).alias("avg_likes"),
        round_half_even(F.avg(cmts)).alias("avg_comments"),
        round_half_even(F.avg(eng)).alias("avg_engagement"),
        days.alias("date_range_days"),
        F.when(days == 0, F.lit(0.0)).otherwise(round_half_even(n_timed / (days / 7))).alias("posts_per_week"),
        F.min(utc_date(timed)).alias("first_day"),
        F.max(utc_date(timed)).alias("last_day"),
        F.count_if(F.col("is_carousel")).alias("carousel_count"),
        F.coalesce(round_half_even(F.avg(F.when(F.col("is_carousel"), eng))), F.lit(0.0)).alias("carousel_avg_engagement"),
        round_half_even(F.avg("caption_length"), 0).alias("avg_length"),
        F.max("caption_length").alias("max_length"),
        F.min("caption_length").alias("min_length"),
        with_comments.alias("posts_with_comments"),
        round_half_even(with_comments / F.count(F.lit(1)) * 100).alias("comment_rate"),
        F.sum(questions).cast("long").alias("total_questions"),
    )
    audience = accounts.select(F.col("username").alias("account"), "followers")
    followers_used = F.when(F.col("followers") > 0, F.col("followers")).otherwise(F.lit(DEFAULT_FOLLOWERS).cast("long"))
    names = account_identity(posts).select("account", "full_name")
    is_best_hour = (F.col("feature") == "hour") & (F.col("rank") == 1) & F.col("avg_engagement").isNotNull()
    of_features = features.groupBy("account").agg(
        F.max(F.when(is_best_hour, F.col("value").cast("int"))).alias("start_hour"),
        *[F.max(F.when((F.col("feature") == "length_bucket") & (F.col("value") == label), F.col("avg_engagement"))).alias(label)
          for label, _, _ in LENGTH_BUCKETS],
    ).withColumn("end_hour", F.col("start_hour") + PEAK_WINDOW_HOURS)
    tag_facts = tags.groupBy("account").agg(
        F.count(F.lit(1)).alias("total_unique"),
        F.min_by("hashtag", F.struct((-F.col("uses")).alias("u"), "first_seen")).alias("top_tag"),
    )
    facts = base.join(audience, "account", "left").withColumn("followers_used", followers_used).withColumn(
        "engagement_rate", round_half_even(F.col("avg_engagement") / F.col("followers_used") * 100)
    )
    for extra in (tag_facts, names, of_features):
        facts = facts.join(extra, "account", "left")
    return facts


def account_reports(cur: DataFrame, accounts: DataFrame, posts: DataFrame, generated_at: str) -> DataFrame:
    """(account, report) with sections: summary, engagement and top posts,
    content, captions, hashtags, timing, comments and headline figures. Tags
    and the breakdowns by feature serve several sections, so they are aggregated
    once and checkpointed."""
    tags = hashtags.tag_ranking_input(cur).checkpoint()
    features = ranked_features(cur).checkpoint()
    facts = account_facts(cur, accounts, posts, tags, features)
    fixed: dict[int, list[F.Column]] = {}

    fixed[0] = [
        F.concat(F.lit("# Account analysis: @"), F.col("account")),
        F.concat(F.lit("Display name: "), F.coalesce(F.col("full_name"), F.lit("unknown"))),
        F.lit(f"Generated: {generated_at}"),
        F.lit(""),
        F.lit("## Summary"),
        F.concat(F.lit("- Posts analysed: "), _int("total_posts")),
        F.concat(F.lit("- Period: "), F.coalesce(F.col("first_day").cast("string"), F.lit("n/a")), F.lit(" to "),
                 F.coalesce(F.col("last_day").cast("string"), F.lit("n/a")), F.lit(" ("),
                 _int("date_range_days"), F.lit(" days)")),
        F.concat(F.lit("- Posts per week: "), _num("posts_per_week", 2)),
        F.concat(F.lit("- Average engagement per post: "), _num("avg_engagement", 2)),
        F.concat(F.lit("- Engagement rate: "), _num("engagement_rate", 2), F.lit("% of "),
                 _int("followers_used"), F.lit(" followers")),
        F.lit(""),
        F.lit("## Engagement"),
        F.concat(F.lit("- Likes: "), _int("total_likes"), F.lit(" total, "), _num("avg_likes", 2), F.lit(" per post")),
        F.concat(F.lit("- Comments: "), _int("total_comments"), F.lit(" total, "), _num("avg_comments", 2), F.lit(" per post")),
        F.lit(""),
        F.lit("### Top posts"),
    ]
    top = engagement.top_posts(cur)
    caption = F.coalesce(F.col("caption"), F.lit(""))
    preview = F.when(F.length(caption) > PREVIEW_CHARS, F.concat(F.substring(caption, 1, PREVIEW_CHARS), F.lit("..."))) \
        .otherwise(caption)
    top_lines = _lines(top, 1, F.col("rank"), F.concat(
        F.col("rank").cast("string"), F.lit(". "), _int("engagement"), F.lit(" interactions ("),
        _int("likesCount"), F.lit(" likes, "), _int("commentsCount"), F.lit(" comments), "),
        F.coalesce(F.date_format(utc_date("post_time"), "yyyy-MM-dd"), F.lit("N/A")), F.lit(": "), preview,
    ))

    fixed[2] = [
        F.lit(""), F.lit("## Content"), F.lit("### Content types"),
    ]
    fixed[4] = [
        F.concat(F.lit("- Carousels: "), _int("carousel_count"), F.lit(", average engagement "),
                 _num("carousel_avg_engagement", 2)),
        F.lit(""),
        F.lit("### Captions"),
        F.concat(F.lit("- Length: average "), _int("avg_length"), F.lit(", longest "), _int("max_length"),
                 F.lit(", shortest "), _int("min_length")),
    ]
    fixed[6] = [
        F.concat(F.lit(f"- {label} captions: "), _num(label, 1), F.lit(" average engagement")) for label, _, _ in LENGTH_BUCKETS
    ]
    fixed[7] = [
        F.lit(""), F.lit("## Hashtags"), F.concat(F.lit("- Distinct hashtags: "), _int("total_unique")),
        F.lit("### Most used"),
    ]
    used = hashtags.rank_by_use(tags, 10)
    used_lines = _lines(used, 8, F.col("rank"), F.concat(
        F.col("rank").cast("string"), F.lit(". #"), F.col("hashtag"), F.lit(" - used "), _int("uses"), F.lit(" times")))
    fixed[9] = [F.lit("### Best performing")]
    perf = hashtags.rank_by_engagement(tags, 10)
    perf_lines = _lines(perf, 10, F.col("rank"), F.concat(
        F.col("rank").cast("string"), F.lit(". #"), F.col("hashtag"), F.lit(" - "), _num("avg_engagement", 2),
        F.lit(" average engagement")))

    fixed[11] = [F.lit(""), F.lit("## Posting times (UTC)"), F.lit("### Best hours")]
    fixed[13] = [F.lit("### Best weekdays")]

    fixed[15] = [
        F.lit(""), F.lit("## Comments"),
        F.concat(F.lit("- Comments: "), _int("total_comments"), F.lit("; posts with comments: "),
                 _int("posts_with_comments"), F.lit(" ("), _num("comment_rate", 2), F.lit("%)")),
        F.concat(F.lit("- Audience questions: "), _int("total_questions")),
        F.lit("### Sample questions"),
    ]
    sample = comments.sample_questions(cur)
    sample_lines = _lines(sample, 16, F.col("rank"), F.concat(F.col("rank").cast("string"), F.lit(". "), F.col("text")))

    fixed[17] = [
        F.lit(""), F.lit("## Headline figures"),
        F.concat(F.lit("- Engagement rate: "), _num("engagement_rate", 2), F.lit("%")),
        F.concat(F.lit("- Recommended posting window: "),
                 F.coalesce(F.concat(F.lpad(F.col("start_hour").cast("string"), 2, "0"), F.lit(":00-"),
                                     F.lpad(F.col("end_hour").cast("string"), 2, "0"), F.lit(":00 UTC")), F.lit("n/a"))),
        F.concat(F.lit("- Most used hashtag: "), F.coalesce(F.concat(F.lit("#"), F.col("top_tag")), F.lit("none"))),
        F.concat(F.lit("- Posts per week: "), _num("posts_per_week", 2)),
    ]

    parts = [_fixed_lines(facts, fixed), feature_lines(features), top_lines, used_lines, perf_lines, sample_lines]
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    ordered = F.array_sort(F.collect_list(F.struct("sec", "ln", "line")))
    return lines.groupBy("account").agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("report")
    )


def brand_report_parts(hits: DataFrame, brands: DataFrame, generated_at: str,
                       blocks_per_part: int = BLOCKS_PER_PART, handles_per_part: int = HANDLES_PER_PART) -> DataFrame:
    """(brand, part, report) in part order; see the module docstring.

    `hits` holds the mined facts of every hit. They are checkpointed, and the source blocks, roll-ups and handle lists are all
    built from that copy."""
    facts = hits.checkpoint(eager=True)
    profiles = mining.source_profiles(facts)
    block = F.concat_ws(
        "\n",
        F.concat(F.lit("### Source "), F.col("source_no").cast("string")),
        F.concat(F.lit("- URL: "), F.col("url")),
        F.concat(F.lit("- Snippet: "), F.col("snippet")),
        F.when(F.col("instagram") != "", F.concat(F.lit("- Instagram: @"), F.col("instagram"))),
        F.when(F.col("telegram") != "", F.concat(F.lit("- Telegram: @"), F.col("telegram"))),
        F.when(F.col("followers") > 0, F.concat(F.lit("- Followers: "), F.format_number("followers", 0))),
        F.when((F.col("followers") > 0) & (F.size("influencers") > 0),
               F.concat(F.lit("- Influencers: "), F.array_join("influencers", ", "))),
        F.when(F.size("content_types") > 0, F.concat(F.lit("- Content: "), F.array_join("content_types", ", "))),
        F.when(F.size("key_themes") > 0, F.concat(F.lit("- Themes: "), F.array_join("key_themes", ", "))),
        F.when(F.col("ugc_mentions"), F.lit("- Mentions user-generated content")),
        F.when(F.size("promo_mechanics") > 0, F.concat(F.lit("- Promotions: "), F.array_join("promo_mechanics", ", "))),
        F.lit(""),
    )
    part_no = F.floor((F.col("source_no") - 1) / blocks_per_part).cast("int") + 1
    blocks = profiles.select("brand", part_no.alias("part"), "source_no", block.alias("block"))
    block_parts = blocks.groupBy("brand", "part").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("source_no", "block"))), lambda x: F.concat(x["block"], F.lit("\n"))), "")
        .alias("report")
    )

    counts = facts.groupBy("brand").agg(F.count(F.lit(1)).alias("hits"), F.count_if("ugc_mentions").alias("ugc"))
    info = counts.join(brands.select("brand", "parent_company", "country", "category", "instagram_handle"), "brand", "left")
    header = info.select(
        "brand",
        F.lit(0).alias("part"),
        F.concat_ws(
            "\n",
            F.concat(F.lit("# Competitor report: "), F.col("brand")),
            F.lit(f"Generated: {generated_at}"),
            F.concat(F.lit("Owner: "), F.coalesce("parent_company", F.lit("n/a")), F.lit("; market: "),
                     F.coalesce("country", F.lit("n/a")), F.lit("; category: "), F.coalesce("category", F.lit("n/a")),
                     F.lit("; official handle: @"), F.coalesce("instagram_handle", F.lit("n/a"))),
            F.concat(F.lit("Sources analysed: "), F.col("hits").cast("string")),
            F.lit(""),
            F.lit("## Sources"),
            F.lit(""),
        ).alias("report"),
    )

    # Content types and themes have a handful of labels per brand; handles
    # grow with the hits, so they are numbered per brand (distributed) and
    # listed in parts of `handles_per_part` after the summary part.
    def labels(df: DataFrame, col: str, title: str) -> DataFrame:
        return df.groupBy("brand").agg(
            F.concat(F.lit(title), F.array_join(F.array_sort(F.collect_set(col)), ", ")).alias(f"{col}_line")
        )

    summary_part = F.ceil(F.col("hits") / blocks_per_part).cast("int") + 1
    rollup = (
        info.select("brand", "hits", "ugc")
        .join(labels(facts.select("brand", F.explode("content_types").alias("content_type")).distinct(),
                     "content_type", "- Content types: "), "brand", "left")
        .join(labels(facts.select("brand", F.explode("key_themes").alias("theme")).distinct(),
                     "theme", "- Themes: "), "brand", "left")
    )
    last = rollup.select(
        "brand",
        summary_part.alias("part"),
        F.concat_ws(
            "\n",
            F.lit("## Summary"),
            F.coalesce(F.col("content_type_line"), F.lit("- Content types: none found")),
            F.coalesce(F.col("theme_line"), F.lit("- Themes: none found")),
            F.when(F.col("ugc") > 0, F.concat(F.lit("- Sources mentioning user-generated content: "), F.col("ugc").cast("string"))),
            F.lit("- Handles:"),
            F.lit(""),
        ).alias("report"),
    )
    handles = number_rows(
        mining.brand_handles(facts), ["brand"], [F.col("platform").asc(), F.col("handle").asc()], "handle_no"
    )
    handle_part = F.floor((F.col("handle_no") - 1) / handles_per_part).cast("int") + 1
    handle_lines = (
        handles.join(info.select("brand", summary_part.alias("base")), "brand")
        .select("brand", (F.col("base") + handle_part).alias("part"), "handle_no",
                F.concat(F.lit("  - "), F.col("platform"), F.lit(": @"), F.col("handle")).alias("line"))
        .groupBy("brand", "part")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("handle_no", "line"))),
                                      lambda x: F.concat(x["line"], F.lit("\n"))), "")
             .alias("report"))
    )
    return header.unionByName(block_parts).unionByName(last).unionByName(handle_lines)


def report_pieces(reports: DataFrame, key: str, size: int = mining.CHUNK_CHARS) -> DataFrame:
    """Split report text into pieces of at most `size` characters. Pieces
    are named '<part>-<chunk>' (zero-padded), so their names sort in report
    order and concatenating them gives the report back."""
    if "part" not in reports.columns:
        reports = reports.withColumn("part", F.lit(0))
    keyed = reports.withColumn("_rid", F.struct(F.col(key).alias("k"), F.col("part").alias("p")))
    chunks = mining.text_chunks(keyed, "report", size, "_rid")
    return chunks.select(
        F.col("_rid.k").alias(key),
        F.format_string("%09d-%04d", F.col("_rid.p"), F.col("part")).alias("piece"),
        F.col("chunk").alias("text"),
    )
