"""Returning commenters, meaningful comments and engagement drivers on made-up posts."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from feedlens.operators import commenters, drivers
from tests.helpers import comment, post, posts_df


def at(name, time):
    return {**comment(f"{name}{time}", "hi", name), "timestamp": time}


def test_commenters_are_followed_from_their_first_month(spark):
    seen = [
        at("ann", "2024-01-31T23:30:00-01:00"),  # February in UTC
        at("ann", "2024-04-30T10:00:00Z"), at("ann", "2024-04-01T00:00:00Z"),
        at("bob", "2024-02-29T10:00:00Z"), at("acme", "2024-02-01T00:00:00Z"),
        at("", "2024-02-01T00:00:00Z"), at(None, "2024-02-01T00:00:00Z"), at("cat", "in March"), at("cat", None),
    ]
    rows = [post(1, latestComments=seen), post(1, latestComments=seen), post(2, latestComments=None)]
    found = commenters.commenter_retention(posts_df(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [
        ("acme", dt.date(2024, 2, 1), 0, 2, 2, 100.0), ("acme", dt.date(2024, 2, 1), 2, 2, 1, 50.0),
    ]


@pytest.mark.parametrize("text, meaningful", [
    ("three short words", True), ("привет как дела", True), ("why?", True), ("so-so ok", True), ("two words", False),
    ("1 2 3 4", False), ("a\nb\nc", True), ("", False), (None, False), ("wow " + "!" * 100_000, False), ("w" * 100_000, False),
])
def test_meaningful_comments(spark, text, meaningful):
    texts = spark.createDataFrame([(text,)], "text string")
    assert texts.select(commenters.is_meaningful(texts["text"])).first()[0] is meaningful


def test_drivers_equal_least_squares_with_a_constant_per_account(spark):
    r = random.Random(5)
    rows = []
    for i in range(300):
        words = [w for w in ("video", "recipe", "tip", "promo", "why?", "x" * 1_001) if r.random() < 0.3]
        rows.append(post(
            i, ownerUsername=r.choice(["a", "b", "c", None]), caption=" ".join(words) or None, type=r.choice(["Video", "Image", None]),
            isSponsored=r.choice([True, False, None]), hashtags=r.choice([None, [], [None], ["t"]]), likesCount=r.choice([None, -5, 3, 50, 7_000]),
        ))
    got = {x["driver"]: x for x in drivers.engagement_drivers(posts_df(spark, rows)).collect()}
    topics = {"topic_video": "video", "topic_recipes": "recipe", "topic_advice": "tip", "topic_promo": "promo", "topic_photo": "photo"}
    names, owners, x, y = list(got), ["a", "b", "c", None], [], []
    for p in rows:
        if p["likesCount"] is None or p["likesCount"] < 0:
            continue
        text = p["caption"] or ""
        has = {
            "carousel": False, "video_post": p["type"] == "Video", "sponsored": p["isSponsored"] is True, "tagged": p["hashtags"] == ["t"],
            "question": "?" in text, "long_text": len(text) > 1_000, **{name: word in text for name, word in topics.items()},
        }
        x.append([float(has[n]) for n in names] + [float(p["ownerUsername"] == o) for o in owners])
        y.append(math.log1p(p["likesCount"]))
    penalty = np.eye(len(names), len(names) + len(owners))
    effects = np.linalg.lstsq(np.vstack([x, penalty]), np.concatenate([y, np.zeros(len(names))]), rcond=None)[0]
    assert len(names) == 11 and got["carousel"]["posts"] == 0 and got["carousel"]["effect"] == 0
    for i, name in enumerate(names):
        assert got[name]["posts"] == sum(row[i] for row in x)
        assert got[name]["effect"] == pytest.approx(effects[i], abs=1e-9)
        assert got[name]["change"] == pytest.approx(100 * (math.exp(effects[i]) - 1), abs=1e-6)


def test_drivers_without_posts(spark):
    assert {tuple(r)[1:] for r in drivers.engagement_drivers(posts_df(spark, [])).collect()} == {(0, 0.0, 0.0)}
