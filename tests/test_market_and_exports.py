"""Jobs without reference SQL against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlens.operators import web_texts
from feedlens.operators.audience import audience_overlap
from feedlens.operators.current import current_post_measures
from feedlens.operators.expected import expected_engagement
from feedlens.plans import mining as mining_jobs
from feedlens.plans import streams as stream_jobs
from feedlens.streaming.common import read_table_stream
from feedlens.streaming.exports import export_account_stream
from tests.conftest import as_multiset
from tests.helpers import BASE_TIME, SEARCH_SCHEMA, comment, post, posts_df

SCALES = ["sf0.001", "odd"]
FIGURE = re.compile(
    r"(?<![0-9.,])([0-9]{1,3}(?:[,\s][0-9]{3})+|[0-9]+(?:\.[0-9]+)?)\s*(k|к|тыс\.?|m|м|млн\.?)?\s*(?:подписчик|follower|subscriber)",
    re.I,
)
POWERS = {"k": 10**3, "к": 10**3, "тыс": 10**3, "m": 10**6, "м": 10**6, "млн": 10**6, "": 1}


def table(data_dir, scale, name):
    return pq.read_table(f"{data_dir}/{scale}/{name}.parquet").to_pylist()


def unique_hits(rows):
    best = {}
    for r in rows:
        key = (r["query_id"], r["pos"])
        if key not in best or r["result_id"] < best[key]["result_id"]:
            best[key] = r
    return list(best.values())


def figures(text):
    found = []
    for m in FIGURE.finditer(text or ""):
        value = int(Decimal(re.sub(r"[,\s]", "", m[1])) * POWERS[(m[2] or "").lower().rstrip(".")])
        found.append(value if value < 2**63 else None)
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_audience_figures(spark, data_dir, scale):
    expected = [
        (source, r["result_id"], i, r["brand"], value)
        for source in ("search_results", "partner_results")
        for r in unique_hits(table(data_dir, scale, source))
        for i, value in enumerate(figures(r["text"]), 1)
    ]
    assert as_multiset(mining_jobs.audience_figures(spark, f"{data_dir}/{scale}").collect()) == as_multiset(expected)


# Invented sentences; the last two test exact fractions and the limit of 64 bits.
@pytest.mark.parametrize("text, values", [
    ("28,719 followers, 10 500 подписчиков", [28719, 10500]),
    ("2M followers 32.3K Followers 1.4 млн. подписчиков 7 ТЫС подписчиков", [2000000, 32300, 1400000, 7000]),
    ("10 5000 followers 1,2,300 followers 5 likes", [5000]),
    ("", []), (None, []),
    ("0.9999999 followers 1.0000019m followers", [0, 1000001]),
    ("99999999999999999999999 followers 9223372036854775807 followers", [None, 2**63 - 1]),
])
def test_audience_examples(spark, text, values):
    assert figures(text) == values
    hits = spark.createDataFrame([(1, 1, "b", 0, None, None, text, BASE_TIME)], SEARCH_SCHEMA)
    found = web_texts.audience_figures(web_texts.web_hits({"s": hits})).orderBy("figure_no").collect()
    assert [r["audience"] for r in found] == values


def contains(text, words):
    return any(w in text.lower() for w in words)


@pytest.mark.parametrize("scale", SCALES)
def test_competitor_presence(spark, data_dir, scale):
    hits = defaultdict(list)
    for r in unique_hits(table(data_dir, scale, "search_results")):
        hits[r["brand"]].append(r | {"text": r["text"] or ""})

    def main(rows, pattern):
        names = Counter(m[1].rstrip(".") for r in rows if (m := re.search(pattern, r["text"], re.I)))
        names.pop("", None)
        return min(names, key=lambda n: (-names[n], n.encode()), default=None)

    expected = []
    for b in table(data_dir, scale, "brands"):
        rows = hits[b["brand"]]
        insta = main(rows, r"(?:@|instagram\.com/)([A-Za-z0-9_.]+)")
        stated = sorted((r for r in rows if figures(r["text"])), key=lambda r: (r["fetched_at"], -r["result_id"]))
        shares = [
            100 * sum(contains(r["text"], words) for r in rows) / len(rows) if rows else None
            for words in (["ugc", "пользовательский контент", "отзыв"], web_texts.PROMOTION_WORDS, web_texts.ROLE_WORDS)
        ]
        official = None if insta is None else insta.lower() == b["instagram_handle"].lower()
        expected.append((b["brand"], b["country"], len(rows), insta, main(rows, r"(?:t\.me/|@)([A-Za-z0-9_]+)"), official,
                         figures(stated[-1]["text"])[0] if stated else None, *shares))
    assert as_multiset(mining_jobs.competitor_presence(spark, f"{data_dir}/{scale}").collect()) == as_multiset(expected)


def audit(text):
    if not (contains(text, ["formula", "смес"]) and contains(text, web_texts.PROMOTION_WORDS)):
        return None
    after = re.findall(r"(?:formula|смес[а-яё]*|stage|ступен[а-яё]*)[\s-]*([1-4])(?![0-9])", text, re.I)
    before = re.findall(r"(?<![0-9])([1-4])(?:-?[а-яё]{1,2})?\s+(?:ступен|stage)", text, re.I)
    stages = sorted({int(d) for d in after + before})
    return stages, "unclear" if not stages else "banned" if stages[0] < 3 else "allowed"


@pytest.mark.parametrize("scale", SCALES)
def test_formula_promotion_audit(spark, data_dir, scale):
    current = {}
    for r in sorted(table(data_dir, scale, "posts"), key=lambda r: (r["scraped_at"], r["export_id"], -r["pos"])):
        current[r["id"]] = r
    texts = [("posts", r["id"], r["ownerUsername"], r["caption"]) for r in current.values()]
    for source in ("search_results", "partner_results"):
        texts += [(source, str(r["result_id"]), r["brand"], r["text"]) for r in table(data_dir, scale, source)]
    expected = [(s, i, o, *found) for s, i, o, t in texts if (found := audit(t or ""))]
    got = mining_jobs.formula_promotion_audit(spark, f"{data_dir}/{scale}").collect()
    assert as_multiset(got) == as_multiset(expected)
    assert audit("Скидка: смесь 2-й ступени") == ([2], "banned")


def parsed_files(data_dir, scale):
    for f in table(data_dir, scale, "export_files"):
        try:
            body = json.loads(f["body"].removeprefix("\ufeff"))
        except ValueError:
            continue
        if isinstance(body, list):
            yield f, body


def typed(value, kind):
    return value if type(value) is kind else None


def post_time(text):
    ok = isinstance(text, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text)
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc) if ok else None


def export_accounts(data_dir, scale):
    latest = {}
    for f, body in parsed_files(data_dir, scale):
        for pos, p in enumerate(body):
            if isinstance(p, dict) and isinstance(p.get("id"), str):
                version = (f["received_at"], f["file_id"], pos)
                latest[p["id"]] = max(latest.get(p["id"], (version, p)), (version, p), key=lambda x: x[0])
    accounts = defaultdict(list)
    for (received, _, _), p in latest.values():
        if isinstance(p.get("ownerUsername"), str):
            accounts[p["ownerUsername"]].append((typed(p.get("likesCount"), int), typed(p.get("commentsCount"), int), received))
    for name, posts in accounts.items():
        both = [a + b for a, b, _ in posts if a is not None and b is not None]
        yield (name, len(posts), sum(a or 0 for a, _, _ in posts), sum(b or 0 for _, b, _ in posts),
               sum(both) / len(both) if both else None, max(r for _, _, r in posts))


@pytest.mark.parametrize("scale", SCALES)
def test_export_account_stream(spark, data_dir, scale):
    got = stream_jobs.stream_export_accounts(spark, f"{data_dir}/{scale}").collect()
    assert as_multiset(got) == as_multiset(export_accounts(data_dir, scale))


def test_export_account_stream_restarts(spark, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/odd/export_files.parquet")
    inbox, out = f"{tmp_path}/inbox", f"{tmp_path}/out"
    for part in (2, 0, 1):  # late files come last, and each part is a run of its own
        files.filter(F.col("file_id") % 3 == part).write.parquet(f"{inbox}/part={part}-data")
        got = export_account_stream(read_table_stream(spark, inbox, 1), out)
    assert as_multiset(got.collect()) == as_multiset(export_accounts(data_dir, "odd"))


def test_audience_overlap_leaves_out_those_who_comment_everywhere(spark):
    def by(account, *names):
        return post(0, id=account, ownerUsername=account, latestComments=[comment("c", "x", n) for n in names])
    rows = [by(f"a{i:03d}", "everywhere", None, "") for i in range(101)]
    rows += [by("x", "u", "v", "x"), by("x", "u"), by("y", "u", "w", "x"), by("z", "v", "u")]
    got = {(r["account"], r["rank"], r["other_account"], r["shared"], r["share"])
           for r in audience_overlap(posts_df(spark, rows)).collect()}
    assert got == {("x", 1, "z", 2, 100.0), ("x", 2, "y", 1, 50.0), ("z", 1, "x", 2, 100.0), ("z", 2, "y", 1, 50.0),
                   ("y", 1, "x", 1, 100 / 3), ("y", 2, "z", 1, 100 / 3)}


def test_expected_engagement_beats_the_median_and_ignores_later_counters(spark, data_dir):
    posts = spark.read.parquet(f"{data_dir}/sf0.1/posts.parquet")
    got = expected_engagement(current_post_measures(posts)).collect()
    cur = current_post_measures(posts).filter("engagement >= 0 and post_time < '2025-01-01T00:00:00Z'")
    median = cur.agg(F.median("engagement")).first()[0]
    assert cur.count() >= 1000

    def error(pairs):
        return sum(abs(math.log1p(a) - math.log1p(b)) for a, b in pairs) / len(got)

    assert error((r["expected"], r["engagement"]) for r in got) < 0.9 * error((median, r["engagement"]) for r in got)
    recent = F.col("timestamp") >= "2025-01-02"
    changed = posts.withColumn("likesCount", F.when(recent, F.lit(7).cast("bigint")).otherwise(F.col("likesCount")))
    before, after = ({r["id"]: r["expected"] for r in rows} for rows in (got, expected_engagement(current_post_measures(changed)).collect()))
    assert all(math.isclose(before[i], after[i], rel_tol=1e-6) for i in before.keys() & after.keys())


def test_expected_engagement_without_earlier_posts(spark):
    rows = posts_df(spark, [post(1, timestamp="2025-03-01T00:00:00Z"), post(2, timestamp=None)])
    got = expected_engagement(current_post_measures(rows)).collect()
    assert [(r["id"], r["expected"], r["lift"]) for r in got] == [("p1", None, None)]
