"""Trend views on small built tables: counter growth between scrapes, the
competitor audience trend, the best format per posting hour, link domains
per brand, caption topics per month, hashtags by audience band, the most
frequent commenters, reused captions, the competitor content gap, the
format mix by month, peer benchmarks, handles shared between brands,
caption length by month, hashtag lifecycles, brand rank by audience and
hashtag campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import accounts, captions, comments, hashtags, mining, timing, trends
from feedlens.operators.current import current_post_measures
from tests.helpers import BASE_TIME, comment, hits_df, post, posts_df


def test_counter_growth_first_to_latest_scrape(spark):
    later, latest = BASE_TIME + dt.timedelta(days=2), BASE_TIME + dt.timedelta(days=6)
    rows = [
        # p1: three scrapes, the middle one out of order in the table, and one stored copy.
        post(1, likesCount=10, commentsCount=1),
        post(1, export_id=3, scraped_at=latest, likesCount=40, commentsCount=5, ownerUsername="acme_new"),
        post(1, likesCount=10, commentsCount=1),
        post(1, export_id=2, scraped_at=later, likesCount=25, commentsCount=2),
        # p2: stored twice in the same export only, so not re-scraped.
        post(2, likesCount=7),
        post(2, likesCount=7),
        # p3: re-scraped, but the first scrape lost its counters.
        post(3, likesCount=None, commentsCount=None),
        post(3, export_id=2, scraped_at=later, likesCount=9, commentsCount=0),
    ]
    got = {r["account"]: r.asDict() for r in trends.counter_growth(posts_df(spark, rows)).collect()}
    assert set(got) == {"acme_new", "acme"}
    assert got["acme_new"]["rescraped_posts"] == 1
    assert got["acme_new"]["avg_likes_gain"] == 30.0
    assert got["acme_new"]["avg_comments_gain"] == 4.0
    assert got["acme_new"]["avg_engagement_gain"] == 34.0
    assert got["acme_new"]["avg_days_between_scrapes"] == 6.0
    assert got["acme"]["rescraped_posts"] == 1
    assert got["acme"]["avg_likes_gain"] is None
    assert got["acme"]["avg_days_between_scrapes"] == 2.0


def test_competitor_audience_trend_latest_and_largest(spark):
    # Made-up snippets: two searches in one month, one in the next, one hit without a figure.
    hits = hits_df(spark, ["45K подписчиков", "no figure", "2M followers", "1.5М подписчиков", "300 followers", None])
    march = dt.datetime(2024, 3, 5, 9, 0, tzinfo=dt.timezone.utc)
    march_later = dt.datetime(2024, 3, 20, 9, 0, tzinfo=dt.timezone.utc)
    april = dt.datetime(2024, 4, 1, 0, 0, tzinfo=dt.timezone.utc)
    staged = hits.withColumns({
        "query_id": F.when(F.col("pos") < 2, 1).when(F.col("pos") < 4, 2).otherwise(3).cast("long"),
        "fetched_at": F.when(F.col("pos") < 2, F.lit(march)).when(F.col("pos") < 4, F.lit(march_later))
        .otherwise(F.lit(april)),
    })
    got = {str(r["month"]): r.asDict() for r in trends.competitor_audience_trend(mining.mined_hits(staged)).collect()}
    assert got["2024-03-01"]["hits"] == 4
    # "2M followers" is not a figure under the default pattern (Latin M has no multiplier match).
    assert got["2024-03-01"]["hits_with_figure"] == 2
    assert got["2024-03-01"]["max_followers"] == 1500000
    assert got["2024-03-01"]["latest_followers"] == 1500000
    assert got["2024-04-01"]["hits"] == 2
    assert got["2024-04-01"]["latest_followers"] == 300


def test_competitor_audience_trend_month_without_figures(spark):
    got = trends.competitor_audience_trend(mining.mined_hits(hits_df(spark, ["nothing here", ""]))).collect()
    assert [(r["hits"], r["hits_with_figure"], r["max_followers"], r["latest_followers"]) for r in got] == [(2, 0, None, None)]


def test_latest_figure_tie_goes_to_higher_rank(spark):
    got = trends.competitor_audience_trend(mining.mined_hits(hits_df(spark, ["10 followers", "20 followers"]))).collect()
    assert got[0]["latest_followers"] == 10 and got[0]["max_followers"] == 20


def test_format_rank_per_hour(spark):
    rows = [
        post(1, type="Video", likesCount=100),
        post(2, type="Image", likesCount=100),
        post(3, type="Sidecar", likesCount=300),
        post(4, type=None, likesCount=999),
        post(5, type="Video", timestamp="05.01.2024 07:00", likesCount=999),
        post(6, type="Image", timestamp="2024-01-05T08:10:00Z", likesCount=1),
    ]
    got = timing.engagement_by_format_and_hour(current_post_measures(posts_df(spark, rows))).collect()
    ranked = sorted((r["hour"], r["format_rank"], r["type"], r["posts"]) for r in got)
    assert ranked == [(7, 1, "Sidecar", 1), (7, 2, "Image", 1), (7, 3, "Video", 1), (8, 1, "Image", 1)]


def test_url_domains(spark):
    # Made-up links covering scheme case, user part, port, query and missing host.
    urls = ["https://WWW.Shop.example/a", "http://user:pw@blog.example:8080/x", "https://news.example?q=1",
            "ftp://files.example#top", "not a link", "", None, "https://www.example"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(mining.url_domain("url")).collect()]
    assert got == ["shop.example", "blog.example", "news.example", "files.example", "", "", "", "example"]


def test_brand_source_domains_counts_searches_once(spark):
    hits = hits_df(spark, ["a", "b", "c"]).withColumn(
        "url", F.when(F.col("pos") == 2, F.lit(None)).otherwise(F.lit("https://www.shop.example/p"))
    )
    second = hits_df(spark, ["d"]).withColumns({"result_id": F.lit(10).cast("long"), "query_id": F.lit(2).cast("long"),
                                                "url": F.lit("https://shop.example/q")})
    got = mining.brand_source_domains(mining.mined_hits(hits.unionByName(second))).collect()
    assert [(r["domain"], r["hits"], r["searches"]) for r in got] == [("shop.example", 3, 2)]


def test_caption_topic_trend_shares(spark):
    rows = [
        post(1, caption="Новый РЕЦЕПТ каши"),
        post(2, caption=None),
        post(3, caption="video recipe"),
        post(4, caption="recipe", timestamp=None),
        post(5, caption="photo", timestamp="2024-02-01T00:00:00Z"),
    ]
    got = {(str(r["month"]), r["topic"]): (r["posts_with"], r["posts"], r["share_pct"])
           for r in captions.caption_topic_trend(current_post_measures(posts_df(spark, rows))).collect()}
    assert got[("2024-01-01", "recipes")] == (2, 3, 2 / 3 * 100)
    assert got[("2024-01-01", "video")] == (1, 3, 1 / 3 * 100)
    assert got[("2024-02-01", "photo")] == (1, 1, 100.0)
    assert got[("2024-02-01", "promo")] == (0, 1, 0.0)
    assert len(got) == 10


def test_audience_band_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, -5, 1, 9999, 10000, 99999, 100000, 999999, 1000000]], "f long")
    got = [r[0] for r in df.select(hashtags.audience_band("f")).collect()]
    assert got == ["unknown", "unknown", "unknown", "nano", "nano", "micro", "micro", "mid", "mid", "macro"]


def test_hashtag_reach_by_band_without_profile(spark):
    rows = [post(1, hashtags=["a", "a"], likesCount=10), post(2, hashtags=["a"], likesCount=40, ownerUsername="big")]
    profiles = spark.createDataFrame([("big", 2_000_000)], "username string, followers long")
    got = {(r["hashtag"], r["audience_band"]): (r["accounts"], r["uses"], r["avg_engagement"])
           for r in hashtags.hashtag_reach_by_account_size(current_post_measures(posts_df(spark, rows)), profiles).collect()}
    assert got == {("a", "unknown"): (1, 2, 10.0), ("a", "macro"): (1, 1, 40.0)}


def test_comment_responders_count_posts_once(spark):
    later = BASE_TIME + dt.timedelta(days=1)
    rows = [
        post(1, latestComments=[comment("c1", "hi", owner="fan"), comment("c2", "thanks", owner="acme")]),
        # The same comment seen again by a later scrape of the same post.
        post(1, export_id=2, scraped_at=later, latestComments=[comment("c1", "hi", owner="fan")]),
        post(2, latestComments=[comment("c3", "wow", owner="fan"), comment("c4", "ok", owner=""),
                                comment("c5", "?", owner=None), comment("c6", "a", owner="other")]),
    ]
    got = [(r["rank"], r["commenter"], r["posts"]) for r in comments.comment_responders(posts_df(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, "fan", 2), (2, "other", 1)]


def test_repost_detection_folds_case_and_whitespace(spark):
    rows = [
        post(1, caption="  Big\tSale\n today ", ownerUsername="a", timestamp="2024-01-05T09:00:00Z"),
        post(2, caption="big sale today", ownerUsername="b", timestamp="2024-01-04T09:00:00Z"),
        post(3, caption="BIG SALE TODAY", ownerUsername="b", timestamp=None),
        post(4, caption="only mine", ownerUsername="a"),
        post(5, caption="only mine", ownerUsername="a"),
        post(6, caption=" \n", ownerUsername="a"),
        post(7, caption=" \n", ownerUsername="c"),
        post(8, caption=None, ownerUsername="c"),
    ]
    got = [r.asDict() for r in captions.repost_detection(current_post_measures(posts_df(spark, rows))).collect()]
    assert len(got) == 1
    assert got[0]["caption_key"] == "big sale today"
    assert (got[0]["accounts"], got[0]["posts"], got[0]["first_account"], got[0]["first_post_id"]) == (2, 3, "b", "p2")


def test_competitor_content_gap(spark):
    # Made-up snippets: two hits for one brand, one mentions video and a recipe.
    hits = mining.mined_hits(hits_df(spark, ["Новое ВИДЕО с рецептом", "nothing"]))
    posts = current_post_measures(posts_df(spark, [post(1, caption="my reel"), post(2, caption=None),
                                                  post(3, caption="x"), post(4, caption="cook")]))
    got = {r["label"]: r.asDict() for r in trends.competitor_content_gap(hits, posts).collect()}
    assert len(got) == 6
    video = got["Видео контент"]
    assert (video["brand_hits"], video["hits_with_label"], video["brand_share_pct"], video["post_share_pct"]) == (2, 1, 50.0, 25.0)
    assert video["gap_pct"] == 25.0
    assert got["Рецепты"]["gap_pct"] == 25.0
    assert got["Инфографика"]["hits_with_label"] == 0 and got["Инфографика"]["gap_pct"] == 0.0


def test_competitor_content_gap_without_posts(spark):
    hits = mining.mined_hits(hits_df(spark, ["video"]))
    empty = current_post_measures(posts_df(spark, []))
    got = trends.competitor_content_gap(hits, empty).collect()
    assert all(r["post_share_pct"] is None and r["gap_pct"] is None for r in got) and len(got) == 6


def test_format_mix_trend_counts_untyped_posts_in_total(spark):
    rows = [post(1, type="Video"), post(2, type=None), post(3, type="Video"), post(4, type="Image"),
            post(5, type="Image", timestamp="2024-02-02T00:00:00Z"), post(6, type="Video", timestamp="")]
    got = {(str(r["month"]), r["type"]): (r["posts"], r["share_pct"])
           for r in trends.format_mix_trend(current_post_measures(posts_df(spark, rows))).collect()}
    assert got == {("2024-01-01", "Video"): (2, 50.0), ("2024-01-01", "Image"): (1, 25.0), ("2024-02-01", "Image"): (1, 100.0)}


def test_brand_handle_overlap(spark):
    # Made-up snippets: one handle shared by two brands, one used by a single brand.
    a = hits_df(spark, ["see @shared_fan", "@shared_fan again", "@own_a"], brand="BrandA")
    b = hits_df(spark, ["t.me/shared_fan", "@Shared_Fan"], brand="BrandB").withColumns(
        {"query_id": F.lit(2).cast("long"), "result_id": F.col("result_id") + 100})
    got = {(r["platform"], r["handle"]): (r["brands"], r["hits"], r["brand_list"])
           for r in mining.brand_handle_overlap(mining.mined_hits(a.unionByName(b))).collect()}
    # Handles keep their case, so BrandB's @Shared_Fan is another Instagram handle;
    # the Telegram handle shared_fan is found by both brands ("@name" counts for both platforms).
    assert got == {("telegram", "shared_fan"): (2, 3, "BrandA, BrandB")}


def test_caption_length_trend_buckets(spark):
    rows = [post(1, caption="a" * 10), post(2, caption="b" * 600), post(3, caption=""), post(4, caption=None),
            post(5, caption="c" * 6000), post(6, caption="d" * 50, timestamp=None)]
    got = [r.asDict() for r in captions.caption_length_trend(current_post_measures(posts_df(spark, rows))).collect()]
    assert len(got) == 1
    r = got[0]
    assert (r["posts"], r["avg_length"]) == (4, (10 + 600 + 0 + 6000) / 4)
    assert (r["short_pct"], r["medium_pct"], r["long_pct"], r["very_long_pct"]) == (25.0, 25.0, 0.0, 0.0)


def test_hashtag_lifecycle_span_and_months(spark):
    rows = [post(1, hashtags=["run", "run"], timestamp="2024-01-31T23:00:00Z"),
            post(2, hashtags=["run", None], timestamp="2024-04-01T00:00:00Z"),
            post(3, hashtags=["once"], timestamp="2024-04-02T00:00:00+05:00"),
            post(4, hashtags=["run"], timestamp=None)]
    got = {r["hashtag"]: (str(r["first_month"]), str(r["last_month"]), r["months_used"], r["span_months"], r["uses"])
           for r in trends.hashtag_lifecycle(current_post_measures(posts_df(spark, rows))).collect()}
    assert got == {"run": ("2024-01-01", "2024-04-01", 2, 4, 3), "once": ("2024-04-01", "2024-04-01", 1, 1, 1)}


def test_brand_follower_rank_per_market(spark):
    # Made-up snippets: three brands in one market, one without any figure, one unlisted brand.
    a = hits_df(spark, ["500 followers", "2K followers"], brand="A")
    b = hits_df(spark, ["2K followers"], brand="B").withColumns({"query_id": F.lit(2).cast("long"), "result_id": F.lit(20).cast("long")})
    c = hits_df(spark, ["nothing"], brand="C").withColumns({"query_id": F.lit(3).cast("long"), "result_id": F.lit(30).cast("long")})
    d = hits_df(spark, ["9 followers"], brand="D").withColumns({"query_id": F.lit(4).cast("long"), "result_id": F.lit(40).cast("long")})
    brands = spark.createDataFrame([("A", "UZ"), ("B", "UZ"), ("C", "UZ")], "brand string, country string")
    hits = mining.mined_hits(a.unionByName(b).unionByName(c).unionByName(d))
    got = sorted((r["market"] or "", r["rank"], r["brand"], r["max_followers"])
                 for r in trends.brand_follower_rank(hits, brands).collect())
    assert got == [("", 1, "D", 9), ("UZ", 1, "A", 2000), ("UZ", 2, "B", 2000)]


def test_campaign_detection_runs_share_and_lift(spark):
    rows = [
        # "sale": three consecutive UTC days (one post given in +05:00), then one post much later.
        post(1, hashtags=["sale", "sale"], timestamp="2024-03-01T23:30:00Z", likesCount=30),
        post(2, hashtags=["sale", None], timestamp="2024-03-03T02:00:00+05:00", commentsCount=None),
        post(3, hashtags=["sale"], timestamp="2024-03-03T10:00:00Z"),
        post(3, hashtags=["sale"], timestamp="2024-03-03T10:00:00Z"),
        post(4, hashtags=["sale"], timestamp="2024-05-10T00:00:00Z", likesCount=0),
        post(9, hashtags=["sale"], timestamp=None),
        # "daily": a two-day run holding only half of the tag's posts.
        post(5, hashtags=["daily"], timestamp="2024-03-01T00:00:00Z"),
        post(6, hashtags=["daily"], timestamp="2024-03-02T00:00:00Z"),
        post(7, hashtags=["daily"], timestamp="2024-04-01T00:00:00Z"),
        post(8, hashtags=["daily"], timestamp="2024-04-05T00:00:00Z"),
        # "solo": two posts on one day is not a run of days.
        post(10, hashtags=["solo"], timestamp="2024-06-01T08:00:00Z"),
        post(11, hashtags=["solo"], timestamp="2024-06-01T09:00:00Z"),
        # Another account whose posts have no engagement at all.
        post(13, ownerUsername="other", hashtags=["sale"], timestamp="2024-03-05T00:00:00Z", likesCount=0),
        post(14, ownerUsername="other", hashtags=["sale"], timestamp="2024-03-06T00:00:00Z", likesCount=0),
    ]
    got = sorted(
        (r["account"], r["hashtag"], str(r["start_date"]), str(r["end_date"]), r["days"], r["posts"],
         r["other_posts"], r["run_share_pct"], r["avg_engagement"], round(r["account_avg_engagement"], 9),
         None if r["engagement_lift"] is None else round(r["engagement_lift"], 9))
        for r in trends.campaign_detection(current_post_measures(posts_df(spark, rows))).collect()
    )
    assert got == [
        ("acme", "sale", "2024-03-01", "2024-03-03", 3, 3, 1, 75.0, 20.0, round(100 / 9, 9), 1.8),
        ("other", "sale", "2024-03-05", "2024-03-06", 2, 2, 0, 100.0, 0.0, 0.0, None),
    ]
