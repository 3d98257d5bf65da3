"""Brand mentions, audiences at the time, lookalike handles, tag sets, tag
history and closed days against plain Python versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedlens.operators import brand_mentions, lookalikes, tag_history, tag_sets, timing
from feedlens.operators.current import current_post_measures
from feedlens.streaming import closed_days
from feedlens.streaming.common import read_table_stream
from tests.conftest import as_multiset
from tests.helpers import BASE_TIME, hits_df, post, posts_df

DAY = dt.timedelta(days=1)


def brands_df(spark, rows):
    return spark.createDataFrame(rows, "brand string, instagram_handle string")


# -- daily timeline ----------------------------------------------------------


def test_timeline_counts_calendar_days_not_rows(spark):
    times = ["2024-03-01T10:00:00Z", "2024-03-01T11:00:00Z", "2024-03-07T10:00:00Z", "2024-03-08T10:00:00Z", "later"]
    rows = [post(i, timestamp=t, likesCount=likes) for i, (t, likes) in enumerate(zip(times, [10, None, 40, 7, 5]))]
    found = timing.daily_timeline(current_post_measures(posts_df(spark, rows))).collect()
    assert [(str(r["date"]), r["posts"], r["posts_7d"], r["avg_engagement_7d"]) for r in found] == [
        ("None", 1, None, None), ("2024-03-01", 2, 2, 10.0), ("2024-03-07", 1, 3, 25.0), ("2024-03-08", 1, 2, 23.5),
    ]


# -- brand mentions ----------------------------------------------------------


def plain_mentions(caption, name):
    """Occurrences of `name` and whether one stands alone, by str.find."""
    text, name, at, count, alone = caption.lower(), name.lower(), 0, 0, False
    while (at := text.find(name, at)) >= 0:
        end = at + len(name)
        around = text[max(0, at - 1) : at] + text[end : end + 1]
        count, alone, at = count + 1, alone or not any(c.isalnum() for c in around), end
    return (count, alone) if count else None


def test_finder_equals_searching_each_of_ten_thousand_names():
    r = random.Random(1)
    letters = "abАбўё 1.-"
    names = {"".join(r.choice(letters) for _ in range(r.randint(1, 6))) for _ in range(20_000)}
    names = sorted(names)[:10_000]
    finder = brand_mentions.NameFinder(names)
    for _ in range(20):
        text = "".join(r.choice(letters + "ABаБЎЁ") for _ in range(200))
        expected = {n: found for n in names if (found := plain_mentions(text, n))}
        assert {n: (count, whole) for n, count, whole in finder.find(text)} == expected


def test_folding_keeps_places():
    for text in ["Straße ẞ", "İstanbul", "ΟΔΟΣ οδος", "ǅ ŉ", ""]:
        assert len(brand_mentions.fold_case(text)) == len(text)
    assert brand_mentions.fold_case("ΟΔΟΣ") == brand_mentions.fold_case("οδος")


@pytest.mark.parametrize("pass_names", [1, 1000])
def test_mentions_of_current_captions(spark, pass_names):
    older = BASE_TIME - DAY
    rows = [
        post(1, caption="Samolet, SAMO!"),
        post(2, caption="Samo", scraped_at=older), post(2, caption="edited", export_id=2),
        post(3, caption=None), post(4, caption=""), post(5, caption="tiny\nsprout tinysprout"), post(5, caption="tiny\nsprout tinysprout"),
        post(6, caption="ЗДРАЙВЕРЫ драйверы", likesCount=None),
    ]
    names = brands_df(spark, [("Samo", "a"), ("SAMO", "b"), ("", "c"), ("Tiny Sprout", "d"), ("Драйвер", "e")])
    found = brand_mentions.brand_mentions(posts_df(spark, rows), names, pass_names=pass_names).drop("post_time")
    assert as_multiset(found.collect()) == as_multiset([
        ("p1", "Samo", "acme", 2, True, 10), ("p1", "SAMO", "acme", 2, True, 10), ("p6", "Драйвер", "acme", 2, False, None),
    ])


def test_latest_fact_before_equals_looking_at_all(spark):
    r = random.Random(3)
    moment = lambda: BASE_TIME + dt.timedelta(hours=6 * r.randint(0, 60), microseconds=r.randint(0, 1))
    events = [(i, r.choice("abc"), moment()) for i in range(300)]
    facts = [(i, r.choice("ab"), moment(), r.randint(1, 9)) for i in range(60)]
    found = brand_mentions.latest_before(
        spark.createDataFrame(events, "id int, brand string, at timestamp"),
        spark.createDataFrame(facts, "no int, brand string, stated timestamp, size int"),
        "brand", "at", "stated", ["no"], {"size": "size", "no": "fact_no"},
    )
    expected = []
    for i, brand, at in events:
        earlier = [(stated, -no, size) for no, b, stated, size in facts if b == brand and stated < at]
        best = max(earlier, default=(None, None, None))
        expected.append((i, best[2], None if best[1] is None else -best[1]))
    assert sorted(map(tuple, found.select("id", "size", "fact_no").collect())) == expected


def test_audience_is_the_first_figure_stated_before_the_post(spark):
    posts = posts_df(spark, [
        post(1, caption="BrandA", timestamp="2024-01-10T12:00:00Z"), post(2, caption="BrandA", timestamp="2024-01-10T12:00:00.000001Z"),
        post(3, caption="BrandA", timestamp="?"), post(4, caption="other"),
    ])
    hits = hits_df(spark, ["no figure", "28,719 followers, once 5 followers", "2M followers", None])  # all at BASE_TIME
    mentions = brand_mentions.brand_mentions(posts, brands_df(spark, [("BrandA", "a")]))
    found = brand_mentions.audience_at_mention(mentions, hits)
    assert found.columns == ["id", "brand", "post_time", "audience", "stated_at", "result_id"]
    assert sorted((r["id"], r["audience"], r["result_id"]) for r in found.collect()) == [("p1", None, None), ("p2", 28719, 2)]


# -- lookalike handles -------------------------------------------------------


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_lookalikes_equal_comparing_all_pairs(spark):
    r = random.Random(7)
    word = lambda n: "".join(r.choice("ab._1") for _ in range(n)).rstrip(".")
    own = ["ab", "aabb.a", "b1b1b1", "aabb.b"]
    handles = {h for h in (word(r.randint(1, 8)) for _ in range(400)) if h} | {"AABB.A".lower(), "x" * 5000}
    texts = [f"see @{h.upper()}. and instagram.com/{h}, @{h}" for h in sorted(handles)]
    brands = [(f"brand{i}", h.title()) for i, h in enumerate(own)] + [("none", None)]
    hits = hits_df(spark, texts).withColumn("source", F.lit("s"))
    found = lookalikes.lookalike_handles(hits.unionByName(hits.withColumn("result_id", F.col("result_id") + 10_000)), brands_df(spark, brands))
    expected = sorted(
        (f"brand{i}", h, d, 1, h in own) for i, o in enumerate(own) for h in handles if 1 <= (d := edit_distance(h, o)) <= 2
    )
    assert sorted((r["brand"], r["handle"], r["distance"], r["hits"], r["official"]) for r in found.collect()) == expected


def test_handles_that_follow_each_other_are_all_found(spark):
    hits = hits_df(spark, ["@Instagram.com/One. @@two@three @. INSTAGRAM.COM/four/five", None])
    assert hits.select(lookalikes.handles_in("text")).first()[0] == ["instagram.com", "one", "two", "three", "four"]


# -- tag sets and tag history ------------------------------------------------


@pytest.mark.parametrize("least_posts", [5, 1000])
def test_tag_sets_equal_counting_all_sets(spark, least_posts):
    r = random.Random(5)
    groups = [["a", "b", "c"], ["d", "A"], ["e"], ["f", "g", "b"]]
    baskets = [r.choice(groups)[: r.randint(1, 3)] + r.sample("abcdefgh", r.randint(0, 2)) for _ in range(200)]
    rows = [(tags + tags[:1] + [None], None if i % 9 == 0 else i) for i, tags in enumerate(baskets)] + [([], 1), (None, 1), ([None], 1)]
    found = tag_sets.hashtags_used_together(spark.createDataFrame(rows, "hashtags array<string>, engagement bigint"), least_posts=least_posts)
    sets = [set(tags) for tags in baskets]
    n, expected = len(sets), []
    for size in range(2, 9):
        for tags in combinations("Aabcdefgh", size):
            held = [i for i, s in enumerate(sets) if s >= set(tags)]
            chance = 1.0
            for t in tags:
                chance *= sum(t in s for s in sets) / n
            if len(held) >= least_posts and len(held) / n > chance * (1 + 1e-12):
                known = [i for i in held if i % 9]
                expected.append((list(tags), len(held), len(held) / n / chance, sum(known) / len(known) if known else None))
    assert as_multiset(found.collect()) == as_multiset(expected)
    assert bool(expected) == (least_posts == 5)


def test_tag_history_fills_months_without_posts(spark):
    rows = [post(1, timestamp="2023-01-31T23:00:00Z", hashtags=["a", "A", None]), post(2, timestamp="2024-06-01T00:00:00Z", hashtags=None),
            post(3, timestamp="2023-02-01T00:00:00+01:00", hashtags=["b"]), post(4, timestamp="soon", hashtags=["c"])]
    counted = tag_history.distinct_tags(tag_history.monthly_tag_sketches(posts_df(spark, rows))).collect()
    figures = {(str(r["month"])[:7], r["months"]): r["tags"] for r in counted}
    assert len(figures) == len(counted) == 18 * 3
    assert {k: n for k, n in figures.items() if n} == {
        ("2023-01", 1): 3, **{(f"2023-{m:02d}", 3): 3 for m in (1, 2, 3)}, **{(f"2023-{m:02d}", 12): 3 for m in range(1, 13)}
    }


# -- closed days -------------------------------------------------------------


def test_days_close_once_whatever_the_batches(spark, tmp_path):
    scraped = lambda day, **f: {"scraped_at": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + day * DAY, **f}
    on = "2024-01-05T07:00:00Z"  # closes on 16 January
    slices = [
        [post(1, timestamp=on, **scraped(5)), post(2, timestamp=on, **scraped(5)), post(3, timestamp="?", **scraped(5))],
        [post(1, timestamp=on, likesCount=50, **scraped(14)), post(4, timestamp=on, likesCount=None, **scraped(14.99))],
        [post(1, timestamp=on, likesCount=999, **scraped(15)), post(5, timestamp="2024-01-14T00:00:00Z", **scraped(15))],
        [post(2, timestamp=on, likesCount=999, **scraped(20)), post(5, timestamp="2024-01-14T00:00:00Z", **scraped(23))],
    ]
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    seen = []
    for i, rows in enumerate(slices):
        posts_df(spark, rows).coalesce(1).write.parquet(f"{inbox}/slice={i}")
        days = closed_days.closed_days_stream(read_table_stream(spark, inbox, 1), out, open_days=10)
        seen.append([(str(r["date"]), r["posts"], r["avg_likes"], r["avg_engagement"]) for r in days.collect()])
    closed = [("2024-01-05", 3, 30.0, 30.0)]
    assert seen == [[], [], closed, closed]
    late = [(str(r["date"]), r["records"]) for r in closed_days.late_records(spark, out).collect()]
    assert late == [("2024-01-05", 2)]


def test_scrape_times_leave_one_group_per_day_in_the_state(spark, tmp_path):
    start = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
    on = "2024-01-05T07:00:00Z"  # closes on 16 January
    rows = [post(i % 3, pos=i, timestamp=on, scraped_at=start + i * dt.timedelta(minutes=7, microseconds=1)) for i in range(205)]
    rows += [post(9, timestamp=None, scraped_at=start + DAY)]  # moves the clock to the very moment of closing
    inbox = str(tmp_path / "inbox")
    posts_df(spark, rows).write.parquet(inbox)
    figures = closed_days.closed_day_figures(read_table_stream(spark, inbox), open_days=10)
    query = figures.writeStream.format("memory").queryName("closed_once").option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert [(str(r["date"]), r["posts"]) for r in spark.table("closed_once").collect()] == [("2024-01-05", 3)]
    held = max(state["numRowsTotal"] for batch in query.recentProgress for state in batch["stateOperators"])
    assert held == 3 + 2  # the posts and the two days on which records were scraped
