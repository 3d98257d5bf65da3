"""Posts that name a brand, and how large the brand was then.

Brand names are looked for all at once with an Aho-Corasick automaton: a caption
is read once, however many names the list holds. The search runs on every stored
record and leaves a few values of it, from which the current posts are picked, so
captions are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import utc_date
from feedlens.operators.current import CURRENT_POSTS_SQL, current_posts, latest_per_key, with_post_measures
from feedlens.operators.web_texts import AUDIENCE_PATTERN, audience_value

# Names that one pass over the captions looks for; longer lists take more passes.
PASS_NAMES = 200_000


def fold_case(text: str) -> str:
    """The text without differences of case, every character in its place."""
    folded = text.casefold()
    if len(folded) == len(text):
        return folded
    return "".join(f if len(f := c.casefold()) == 1 else low if len(low := c.lower()) == 1 else c for c in text)


class NameFinder:
    """Finds any of many names as substrings, ignoring case."""

    def __init__(self, names: Sequence[str]):
        self.automaton = ahocorasick.Automaton()
        spellings: dict[str, list[str]] = defaultdict(list)
        for name in names:
            spellings[fold_case(name)].append(name)
        for folded, same in spellings.items():
            self.automaton.add_word(folded, (len(folded), same))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[str, int, bool]]:
        """Each name that occurs, how often (left to right, without overlap),
        and whether once at least no letter or digit touches it."""
        if not len(self.automaton):
            return
        counts: dict[int, list] = {}  # by name: end of the last occurrence, number, whole word, spellings
        for last, (length, same) in self.automaton.iter(fold_case(text)):
            start, end = last + 1 - length, last + 1
            seen = counts.setdefault(id(same), [0, 0, False, same])
            if start >= seen[0]:
                around = text[start - 1 : start] + text[end : end + 1] if start else text[end : end + 1]
                seen[:3] = end, seen[1] + 1, seen[2] or not any(c.isalpha() or c.isdecimal() for c in around)
        for _, number, whole, same in counts.values():
            for name in same:
                yield name, number, whole


MENTIONS = "array<struct<brand: string, mentions: bigint, whole_word: boolean>>"


def _with_mentions(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """`caption` replaced by the `found` names in it."""
    kept = [c for c in records.columns if c != "caption"]
    kind = pa.list_(pa.struct([("brand", pa.string()), ("mentions", pa.int64()), ("whole_word", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NameFinder(names)
        for batch in batches:
            found = [
                [{"brand": b, "mentions": n, "whole_word": w} for b, n, w in finder.find(caption.as_py() or "")]
                for caption in batch["caption"]
            ]
            yield batch.select(kept).append_column("found", pa.array(found, kind))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema if f.name in kept)
    return records.mapInArrow(search, f"{schema}, found {MENTIONS}")


def brand_mentions(posts: DataFrame, brands: DataFrame, pass_names: int = PASS_NAMES) -> DataFrame:
    """One row per current post and brand whose name its caption holds, in any
    case and also within longer words."""
    names = brands.filter(F.col("brand") != "").select("brand").distinct()
    passes = -(-names.count() // pass_names) or 1
    records = with_post_measures(posts).select(
        "id", "scraped_at", "export_id", "pos", "account", "engagement", "post_time", "caption"
    )
    parts = []
    for i in range(passes):
        own = names.filter(F.pmod(F.xxhash64("brand"), F.lit(passes)) == i)
        parts.append(current_posts(_with_mentions(records, [r["brand"] for r in own.collect()])))  # about pass_names rows
    found = reduce(DataFrame.unionByName, parts)
    return found.select("id", "account", "engagement", "post_time", F.inline("found")).select(
        "id", "brand", "account", "mentions", "whole_word", "engagement", "post_time"
    )


def first_figures(hits: DataFrame) -> DataFrame:
    """The first audience figure each search hit states: brand, result_id,
    fetched_at, audience. Hits without one are left out."""
    stated = hits.select(
        "query_id", "pos", "result_id", "brand", "fetched_at",
        F.regexp_extract(F.coalesce("text", F.lit("")), AUDIENCE_PATTERN, 0).alias("_match"),
    )
    once = latest_per_key(stated, ["query_id", "pos"], [F.col("result_id").asc()]).filter(F.col("_match") != "")
    return once.select("brand", "result_id", "fetched_at", audience_value(F.col("_match")).alias("audience")).filter(
        F.col("audience").isNotNull()
    )


def latest_before(
    events: DataFrame, facts: DataFrame, key: str, at: str, stated_at: str, order: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Each row of `events` with the latest of the `facts` of its `key` that was
    stated before its time, not at the same time; of several at one time the
    one with the smallest `order`. `columns` names the fact's columns in the result,
    NULL if there is none.

    A key may hold a third of all rows, so no task gets a whole key: events and
    facts meet day by day, and what a day starts with comes from one row per key
    and day."""
    value = F.struct(*[F.col(c).alias(name) for c, name in columns.items()])
    version = F.struct(F.col(stated_at).alias("at"), *[F.negative(c).alias(f"_{c}") for c in order], value.alias("fact"))
    row = F.struct(*events.columns)
    both = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), row.alias("_row"), F.lit(None).alias("_fact")).unionByName(
        facts.select(F.col(key).alias("_key"), F.col(stated_at).alias("_at"), F.lit(None).alias("_row"), version.alias("_fact"))
    ).withColumn("_day", utc_date("_at"))
    days = both.groupBy("_key", "_day").agg(F.max("_fact").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.max("_last").over(earlier).alias("_carried"))
    # Up to and without the row's own moment; in microseconds, so that the frame is a range of numbers.
    before = Window.partitionBy("_key", "_day").orderBy(F.unix_micros("_at")).rangeBetween(Window.unboundedPreceding, -1)
    placed = both.withColumn("_today", F.max("_fact").over(before)).filter(F.col("_row").isNotNull())
    joined = placed.join(carried, ["_key", "_day"], "left")
    latest = F.coalesce("_today", "_carried")["fact"]
    return joined.select("_row.*", *[latest[name].alias(name) for name in columns.values()])


def audience_at_mention(mentions: DataFrame, hits: DataFrame) -> DataFrame:
    """For each post that names a brand, the audience last stated for the brand
    before the post. Posts without a time are left out."""
    timed = mentions.filter(F.col("post_time").isNotNull()).select("id", "brand", "post_time")
    return latest_before(
        timed, first_figures(hits), "brand", "post_time", "fetched_at", ["result_id"],
        {"audience": "audience", "fetched_at": "stated_at", "result_id": "result_id"},
    )


BRAND_MENTIONS_SQL = "WITH " + CURRENT_POSTS_SQL + r""",
m AS (SELECT id, brand, account, engagement, post_time, lower(caption) AS low, lower(brand) AS name
      FROM cp JOIN brands ON brand <> '' AND contains(lower(caption), lower(brand)))
SELECT id, brand, account, len(string_split(low, name)) - 1 AS mentions,
       regexp_matches(low, '(^|[^\p{L}\p{Nd}])' || regexp_escape(name) || '($|[^\p{L}\p{Nd}])') AS whole_word, engagement
FROM m"""
