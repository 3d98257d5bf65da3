"""Boundary and odd-row behaviour of the operators on small built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.functions import caption_language, length_bucket, parse_post_time, round_half_even
from feedlens.operators import captions, comments, engagement, hashtags, mining, posts, timing
from feedlens.operators.current import current_post_measures
from tests.helpers import BASE_TIME, comment, hits_df, post, posts_df


def one_col(df, col):
    """Values of one column in row order; an int picks the column by position."""
    if isinstance(col, int):
        return [r[col] for r in df.collect()]
    return [r[0] for r in df.select(col).collect()]


def test_caption_length_counts_code_points(spark):
    df = current_post_measures(posts_df(spark, [post(1, caption="a😀"), post(2, caption=None)]))
    got = dict(df.select("id", "caption_length").collect())
    assert got == {"p1": 2, "p2": None}


def test_language_labels(spark):
    df = spark.createDataFrame([("",), ("123",), ("ab вг",), ("ёж",), (None,), ("ўқ abc",), ("Привет",)], "c string")
    got = one_col(df.select(caption_language("c")), 0)
    assert got == ["unknown", "mixed", "mixed", "russian/uzbek_cyrillic", "unknown", "uzbek_latin/english",
                   "russian/uzbek_cyrillic"]


def test_length_buckets_are_right_closed(spark):
    df = spark.createDataFrame([(n,) for n in [0, 1, 500, 501, 1000, 2000, 5000, 5001]], "n int")
    got = one_col(df.select(length_bucket("n")), 0)
    assert got == [None, "Short", "Short", "Medium", "Medium", "Long", "Very Long", None]


def test_post_time_parsing(spark):
    df = spark.createDataFrame(
        [("2024-03-05T07:00:30.000Z",), ("2024-03-05T12:00:30+05:00",), ("05.03.2024 07:00",), ("",), (None,),
         ("2024-03-05",)], "t string")
    got = one_col(df.select(parse_post_time("t")), 0)
    utc = dt.datetime(2024, 3, 5, 7, 0, 30)
    assert got[0] == utc and got[1] == utc
    assert got[2:] == [None, None, None, None]


def test_half_even_rounding_of_exact_double(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (435.675,), (1234567.125,), (None,)], "x double")
    assert one_col(df.select(round_half_even("x")), 0) == [2.67, 0.12, 435.68, 1234567.12, None]


def test_sidecar_without_children_is_not_a_carousel(spark):
    cur = current_post_measures(posts_df(spark, [post(1, type="Sidecar", childPosts=[]), post(2, childPosts=None)]))
    row = engagement.carousel_summary(cur).first()
    assert (row["carousel_count"], row["carousel_avg_engagement"]) == (0, 0.0)


def test_preview_cut_and_date_label(spark):
    cur = current_post_measures(posts_df(spark, [
        post(1, caption="x" * 100), post(2, caption="y" * 101, timestamp="bad"), post(3, caption=None)]))
    got = {r["id"]: (r["preview"], r["date_label"]) for r in posts.post_preview(cur).collect()}
    assert got["p1"] == ("x" * 100, "2024-01-05")
    assert got["p2"] == ("y" * 100 + "...", "N/A")
    assert got["p3"] == ("", "2024-01-05")


def test_repeated_tags_weigh_differently_in_stats_and_performance(spark):
    cur = current_post_measures(posts_df(spark, [
        post(1, hashtags=["x", "x"], likesCount=10), post(2, hashtags=["x"], likesCount=40)]))
    stats = hashtags.hashtag_stats(cur).first()
    perf = hashtags.hashtag_performance(cur).first()
    assert (stats["uses"], stats["avg_engagement"]) == (3, 20.0)
    assert (perf["usage_count"], perf["avg_engagement"]) == (2, 20.0)


def test_cadence_counts_whole_elapsed_days(spark):
    cur = current_post_measures(posts_df(spark, [
        post(1, timestamp="2024-01-05T01:00:00.000Z"), post(2, timestamp="2024-01-06T00:00:00.000Z")]))
    row = timing.posting_cadence(cur).first()
    assert (row["date_range_days"], row["posts_per_week"]) == (0, 0.0)


def test_months_pool_years(spark):
    cur = current_post_measures(posts_df(spark, [
        post(1, timestamp="2024-07-05T01:00:00.000Z"), post(2, timestamp="2025-07-06T00:00:00.000Z")]))
    assert [tuple(r) for r in timing.posts_by_month(cur).select("month", "posts").collect()] == [("July", 2)]


def test_all_four_buckets_are_listed(spark):
    cur = current_post_measures(posts_df(spark, [post(1, caption="short"), post(2, caption="")]))
    got = {r["length_bucket"]: r["avg_engagement"] for r in captions.length_bucket_engagement(cur).collect()}
    assert got == {"Short": 10.0, "Medium": None, "Long": None, "Very Long": None}


def test_comment_defaults_and_questions(spark):
    rows = [post(1, latestComments=[comment("c1", "How much?"), comment(None, None, None, None), comment("c3", "ok？")])]
    cur = current_post_measures(posts_df(spark, rows))
    got = posts.comment_rows(cur).orderBy("comment_index").collect()
    assert [tuple(r)[2:] for r in got] == [("c1", "reader", "How much?", "", 1), ("", "", "", "", 0), ("c3", "reader", "ok？", "", 1)]
    assert one_col(posts.question_comments(cur), "text") == ["How much?"]
    assert comments.question_count(cur).first()["total_questions"] == 1


def test_top_posts_ties_follow_feed_order(spark):
    rows = [post(i, timestamp=f"2024-01-{10 + i:02d}T07:00:00.000Z") for i in range(6)]
    cur = current_post_measures(posts_df(spark, rows))
    got = [r["id"] for r in engagement.top_posts(cur).orderBy("rank").collect()]
    assert got == ["p5", "p4", "p3", "p2", "p1"]


def test_peak_window_is_not_wrapped(spark):
    cur = current_post_measures(posts_df(spark, [post(1, timestamp="2024-01-05T23:10:00.000Z")]))
    row = timing.peak_posting_window(cur).first()
    assert (row["start_hour"], row["end_hour"]) == (23, 25)


def test_latest_scrape_wins_and_copies_count_once(spark):
    later = BASE_TIME + dt.timedelta(days=3)
    rows = [post(1, likesCount=5), post(1, likesCount=5), post(1, export_id=2, scraped_at=later, likesCount=50)]
    cur = current_post_measures(posts_df(spark, rows))
    assert [(r["id"], r["likesCount"]) for r in cur.collect()] == [("p1", 50)]


def test_handles(spark):
    # Made-up snippets for the handle patterns.
    texts = ["mail a@b.com", "see @brand.uz.", "@first t.me/second", "instagram.com/Shop_1 now", None]
    hits = mining.mined_hits(hits_df(spark, texts))
    got = [(r["instagram"], r["telegram"]) for r in hits.orderBy("pos").collect()]
    assert got == [("b.com", "b"), ("brand.uz.", "brand"), ("first", "first"), ("Shop_1", ""), ("", "")]


def test_follower_counts(spark):
    texts = ["45K подписчиков", "1.5М подписчиков", "12.7 subscribers", "2M followers", "45 K followers",
             "28,719 followers", "32.3K followers", "2м подписчиков", "no figure"]
    hits = mining.mined_hits(hits_df(spark, texts))
    got = [r["followers"] for r in hits.orderBy("pos").collect()]
    assert got == [45000, 1500000, 12, 0, 0, 719, 32299, 2000000, 0]


def test_influencer_names(spark):
    # The run of letters is greedy: a second role word inside it is swallowed.
    texts = ["блогер Анна Тестова и друзья, ок", "блогер Алёна", "blogger Anna", "АМБАССАДОР Иван и блогер Иван",
             "блогер Иван, блогер Олег; блогер Иван"]
    hits = mining.mined_hits(hits_df(spark, texts))
    got = [r["influencers"] for r in hits.orderBy("pos").collect()]
    assert got == [["Анна Тестова и друзья"], ["Ал"], [], ["Иван и блогер Иван"], ["Иван", "Олег"]]


def test_keyword_tags_are_case_insensitive_substrings(spark):
    hits = mining.mined_hits(hits_df(spark, ["ВИДЕО", "multiple", "Скидка и GIVEAWAY", "отзывы ugc"]))
    got = [(r["content_types"], r["key_themes"], r["promo_mechanics"], r["ugc_mentions"]) for r in hits.orderBy("pos").collect()]
    assert got[0][0] == ["Видео контент"]
    assert got[1][1] == ["Советы по уходу"]
    assert got[2][2] == ["Конкурсы и розыгрыши", "Скидки и промо"]
    assert got[3][3] is True and got[0][3] is False


def test_text_chunks_boundaries(spark):
    df = spark.createDataFrame([(1, ""), (2, "a" * 10000), (3, "b" * 10001), (4, None)], "result_id long, text string")
    counts = {r[0]: r[1] for r in mining.text_chunks(df).groupBy("result_id").count().collect()}
    assert counts == {2: 1, 3: 2}


def test_text_chunks_round_trip_whole_text(spark):
    text = "".join(chr(0x400 + (i % 200)) for i in range(25003)) + "😀"
    df = spark.createDataFrame([(7, text)], "result_id long, text string")
    pieces = mining.text_chunks(df, size=1000).orderBy("part").collect()
    assert "".join(p["chunk"] for p in pieces) == text
    assert [p["part"] for p in pieces] == list(range(1, 27))


def test_duplicate_hits_keep_smaller_result_id(spark):
    df = hits_df(spark, ["@a", "@b"]).union(hits_df(spark, ["@a"]).withColumn("result_id", F.lit(99).cast("long")))
    assert sorted(r["result_id"] for r in mining.mined_hits(df).collect()) == [1, 2]
