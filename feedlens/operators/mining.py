"""Competitor mining over search hits: per-hit facts, numbered source
profiles, brand roll-ups, a monthly mention timeline and text chunks.

`mined_hits` reduces the long texts to short facts with built-in regexp and
string functions; everything else is built on these facts. Roll-ups are keyed
by brand and partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import utc_date
from feedlens.functions.text import (
    CONTENT_FORMAT_RULES,
    PROMO_RULES,
    THEME_RULES,
    UGC_KEYWORDS,
    content_format_tags,
    follower_match,
    followers_from_match,
    influencer_names,
    instagram_handle,
    promo_tags,
    telegram_handle,
    theme_tags,
    ugc_flag,
)
from feedlens.operators.current import UNIQUE_HITS_SQL, latest_per_key
from feedlens.operators.ranking import number_rows

SNIPPET_CHARS = 300
CHUNK_CHARS = 10000


def _staged(hits: DataFrame) -> DataFrame:
    """Lower-cased text and the audience-figure match, computed once per hit
    in their own projection so that the long text is not re-scanned by every
    keyword test (Catalyst keeps this projection separate because its
    expressions are expensive and used several times)."""
    return hits.withColumns({"_low": F.lower("text"), "_fm": follower_match("text")})


def hit_facts(hits: DataFrame) -> DataFrame:
    """Add every mined fact of a hit's text (text must already be non-NULL)."""
    t, low = F.col("text"), F.col("_low")
    return _staged(hits).withColumns(
        {
            "instagram": instagram_handle(t),
            "telegram": telegram_handle(t),
            "followers": followers_from_match("_fm"),
            "influencers": influencer_names(t),
            "content_types": content_format_tags(low, lowered=True),
            "key_themes": theme_tags(low, lowered=True),
            "ugc_mentions": ugc_flag(low, lowered=True),
            "promo_mechanics": promo_tags(low, lowered=True),
        }
    ).drop("_low", "_fm")


FACT_COLUMNS = [
    "brand", "result_id", "query_id", "pos", "fetched_at", "url", "snippet", "instagram", "telegram", "followers",
    "influencers", "content_types", "key_themes", "ugc_mentions", "promo_mechanics",
]


def mined_hits(search_results: DataFrame) -> DataFrame:
    """Every search hit with its mined facts and a snippet of its text. Of a
    (query_id, pos) stored twice the smaller result_id stays. Texts are mined
    before these copies are dropped, so only short facts are shuffled; Catalyst
    leaves out the facts that a job does not use."""
    filled = search_results.withColumns(
        {"text": F.coalesce(F.col("text"), F.lit("")), "url": F.coalesce(F.col("url"), F.lit(""))}
    )
    facts = hit_facts(filled).withColumn("snippet", F.concat(F.substring("text", 1, SNIPPET_CHARS), F.lit("...")))
    return latest_per_key(facts.select(*FACT_COLUMNS), ["query_id", "pos"], [F.col("result_id").asc()])


def source_profiles(facts: DataFrame) -> DataFrame:
    """One profile per hit, numbered within its brand from 1 (by fetch time, search and rank).
    The numbering is distributed, so a dominant brand is not gathered into
    one task."""
    numbered = number_rows(
        facts, ["brand"], [F.col("fetched_at").asc(), F.col("query_id").asc(), F.col("pos").asc()], "source_no"
    )
    return numbered.select(
        "brand", "source_no", "result_id", "url", "snippet", "instagram", "telegram", "followers", "influencers",
        "content_types", "key_themes", "ugc_mentions", "promo_mechanics",
    )


def _handles(facts: DataFrame) -> DataFrame:
    """The handles of every hit: brand, platform, handle (case kept)."""
    handles = facts.select(
        "brand",
        F.inline(F.array(
            F.struct(F.lit("instagram").alias("platform"), F.col("instagram").alias("handle")),
            F.struct(F.lit("telegram").alias("platform"), F.col("telegram").alias("handle")),
        )),
    )
    return handles.filter(F.col("handle") != "")


def brand_handles(facts: DataFrame) -> DataFrame:
    """Distinct non-empty handles per brand and platform (case kept)."""
    return _handles(facts).distinct()


def brand_handle_overlap(facts: DataFrame) -> DataFrame:
    """Handles (per platform, case kept) found in the hits of more than one
    brand: how many brands and hits mention them, and the brands in name
    order. Hits are first reduced per (platform, handle, brand), so the
    brand list of a handle holds at most one entry per listed brand."""
    per_brand = _handles(facts).groupBy("platform", "handle", "brand").agg(F.count(F.lit(1)).alias("_hits"))
    return per_brand.groupBy("platform", "handle").agg(
        F.count(F.lit(1)).alias("brands"),
        F.sum("_hits").alias("hits"),
        F.array_join(F.array_sort(F.collect_list("brand")), ", ").alias("brand_list"),
    ).filter(F.col("brands") > 1)


def brand_content_types(facts: DataFrame) -> DataFrame:
    return facts.select("brand", F.explode("content_types").alias("content_type")).distinct()


def brand_themes(facts: DataFrame) -> DataFrame:
    return facts.select("brand", F.explode("key_themes").alias("theme")).distinct()


def brand_ugc_count(facts: DataFrame) -> DataFrame:
    return facts.groupBy("brand").agg(F.count_if("ugc_mentions").alias("ugc_sources"))


def brand_mention_timeline(facts: DataFrame) -> DataFrame:
    """Hits per brand and UTC calendar month of fetch, and how many mention
    an audience figure, a handle or a promotion."""
    month = F.trunc(utc_date("fetched_at"), "month")
    return facts.groupBy("brand", month.alias("month")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("followers") > 0).alias("with_followers"),
        F.count_if((F.col("instagram") != "") | (F.col("telegram") != "")).alias("with_handle"),
        F.count_if(F.size("promo_mechanics") > 0).alias("with_promo"),
    )


# Host of a link: after the scheme and any user part, up to the first '/', ':', '?' or '#'.
URL_HOST_PATTERN = r"^[a-z][a-z0-9+.-]*://(?:[^@/?#]*@)?([^/:?#]+)"


def url_domain(url: F.Column | str) -> F.Column:
    """Lower-cased host of a link without a leading 'www.'; '' when there is none."""
    host = F.regexp_extract(F.lower(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))), URL_HOST_PATTERN, 1)
    return F.regexp_replace(host, r"^www\.", "")


def brand_source_domains(hits: DataFrame) -> DataFrame:
    """Per brand and web domain of its hits' links: hits, searches listing
    the domain, and the first and last fetch. Hits without a link are left
    out. Searches are counted by a second partial aggregation over
    (brand, domain, query) instead of a grouped distinct."""
    linked = hits.select("brand", url_domain("url").alias("domain"), "query_id", "fetched_at").filter(F.col("domain") != "")
    per_search = linked.groupBy("brand", "domain", "query_id").agg(
        F.count(F.lit(1)).alias("_hits"), F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
    )
    return per_search.groupBy("brand", "domain").agg(
        F.sum("_hits").alias("hits"),
        F.count(F.lit(1)).alias("searches"),
        F.min("_first").alias("first_fetched_at"),
        F.max("_last").alias("last_fetched_at"),
    )


def text_chunks(df: DataFrame, text_col: str = "text", size: int = CHUNK_CHARS, key: str = "result_id") -> DataFrame:
    """Fixed-width, non-overlapping pieces of `size` code points numbered
    from 1; NULL or empty text gives no piece."""
    t = F.col(text_col)
    parts = F.sequence(F.lit(1), F.ceil(F.length(t) / F.lit(size)).cast("int"))
    exploded = df.filter(F.length(t) > 0).select(key, text_col, F.explode(parts).alias("part"))
    return exploded.select(
        key,
        F.col("part").cast("int").alias("part"),
        F.expr(f"substring(`{text_col}`, (part - 1) * {size} + 1, {size})").alias("chunk"),
    )


# Reference SQL (DuckDB, RE2 patterns). RE2 has no Unicode case folding flag,
# so case-insensitive matching of Cyrillic keywords uses lower() instead.
_HITS = "WITH " + UNIQUE_HITS_SQL

INSTAGRAM_HANDLES_SQL = _HITS + r"""
SELECT result_id, brand, coalesce(regexp_extract(text, '(?i)(?:@|instagram\.com/)([A-Za-z0-9_.]+)', 1), '') AS instagram
FROM hits"""

TELEGRAM_HANDLES_SQL = _HITS + r"""
SELECT result_id, brand, coalesce(regexp_extract(text, '(?i)(?:t\.me/|@)([A-Za-z0-9_]+)', 1), '') AS telegram
FROM hits"""

FOLLOWER_COUNT_SQL_EXPR = r"""coalesce(CAST(trunc(
    TRY_CAST(regexp_extract(lower(text), '([0-9]+(?:\.[0-9]+)?)([kм]?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(?:подписчик|follower|subscriber)', 1) AS DOUBLE)
    * CASE regexp_extract(lower(text), '([0-9]+(?:\.[0-9]+)?)([kм]?)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(?:подписчик|follower|subscriber)', 2)
        WHEN 'k' THEN 1000.0 WHEN 'м' THEN 1000000.0 ELSE 1.0 END) AS BIGINT), 0)"""

FOLLOWER_COUNTS_SQL = _HITS + f"""
SELECT result_id, brand, {FOLLOWER_COUNT_SQL_EXPR} AS followers FROM hits"""


def _labels_sql(rules) -> str:
    items = ", ".join(
        "CASE WHEN {cond} THEN '{label}' END".format(
            label=label, cond=" OR ".join(f"contains(lower(text), '{kw.lower()}')" for kw in kws)
        )
        for label, kws in rules
    )
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


CONTENT_LABELS_SQL = _labels_sql(CONTENT_FORMAT_RULES)
THEME_LABELS_SQL = _labels_sql(THEME_RULES)
PROMO_LABELS_SQL = _labels_sql(PROMO_RULES)
UGC_FLAG_SQL = " OR ".join(f"contains(lower(text), '{kw}')" for kw in UGC_KEYWORDS)
_CONTENT, _THEMES, _PROMO, _UGC = CONTENT_LABELS_SQL, THEME_LABELS_SQL, PROMO_LABELS_SQL, UGC_FLAG_SQL

CONTENT_FORMAT_TAGS_SQL = _HITS + f"\nSELECT result_id, brand, {_CONTENT} AS content_types FROM hits"
THEME_TAGS_SQL = _HITS + f"\nSELECT result_id, brand, {_THEMES} AS key_themes FROM hits"
PROMO_TAGS_SQL = _HITS + f"\nSELECT result_id, brand, {_PROMO} AS promo_mechanics FROM hits"
UGC_FLAGS_SQL = _HITS + f"\nSELECT result_id, brand, ({_UGC}) AS ugc_mentions FROM hits"

BRAND_HANDLES_SQL = _HITS + r""",
h AS (
  SELECT brand, 'instagram' AS platform, coalesce(regexp_extract(text, '(?i)(?:@|instagram\.com/)([A-Za-z0-9_.]+)', 1), '') AS handle FROM hits
  UNION ALL
  SELECT brand, 'telegram', coalesce(regexp_extract(text, '(?i)(?:t\.me/|@)([A-Za-z0-9_]+)', 1), '') FROM hits)
SELECT DISTINCT brand, platform, handle FROM h WHERE handle <> ''"""

BRAND_CONTENT_TYPES_SQL = _HITS + f"\nSELECT DISTINCT brand, unnest({_CONTENT}) AS content_type FROM hits"
BRAND_THEMES_SQL = _HITS + f"\nSELECT DISTINCT brand, unnest({_THEMES}) AS theme FROM hits"
BRAND_UGC_COUNT_SQL = _HITS + f"\nSELECT brand, count(*) FILTER (WHERE {_UGC}) AS ugc_sources FROM hits GROUP BY brand"

BRAND_MENTION_TIMELINE_SQL = _HITS + f""",
f AS (
  SELECT brand,
         date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(fetched_at) // 86400000000 AS INTEGER)) AS month,
         {FOLLOWER_COUNT_SQL_EXPR} AS followers,
         coalesce(regexp_extract(text, '(?i)(?:@|instagram\\.com/)([A-Za-z0-9_.]+)', 1), '') <> ''
           OR coalesce(regexp_extract(text, '(?i)(?:t\\.me/|@)([A-Za-z0-9_]+)', 1), '') <> '' AS has_handle,
         len({_PROMO}) > 0 AS has_promo
  FROM hits)
SELECT brand, CAST(month AS DATE) AS month, count(*) AS hits, count(*) FILTER (WHERE followers > 0) AS with_followers,
       count(*) FILTER (WHERE has_handle) AS with_handle, count(*) FILTER (WHERE has_promo) AS with_promo
FROM f GROUP BY ALL"""

TEXT_CHUNKS_SQL = """
SELECT result_id, CAST(p AS INTEGER) AS part, substring(text, (p - 1) * 10000 + 1, 10000) AS chunk
FROM search_results, range(1, CAST(ceil(length(text) / 10000) AS BIGINT) + 1) r(p)
WHERE length(text) > 0"""

# RE2 spelling of Java's Unicode whitespace class (RE2's own \s is ASCII only).
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
INFLUENCERS_SQL_EXPR = (
    r"list_sort(list_distinct(regexp_extract_all(text, '(?i)(?:блогер|blogger|influencer|амбассадор)"
    + _WS + r"+([А-Яа-я" + _WS[1:-1] + r"]+)', 1)))"
)

INFLUENCER_MENTIONS_SQL = _HITS + f"\nSELECT result_id, brand, {INFLUENCERS_SQL_EXPR} AS influencers FROM hits"

SOURCE_PROFILES_SQL = _HITS + f"""
SELECT brand,
       row_number() OVER (PARTITION BY brand ORDER BY fetched_at, query_id, pos) AS source_no,
       result_id, url, substring(text, 1, 300) || '...' AS snippet,
       coalesce(regexp_extract(text, '(?i)(?:@|instagram\\.com/)([A-Za-z0-9_.]+)', 1), '') AS instagram,
       coalesce(regexp_extract(text, '(?i)(?:t\\.me/|@)([A-Za-z0-9_]+)', 1), '') AS telegram,
       {FOLLOWER_COUNT_SQL_EXPR} AS followers,
       {INFLUENCERS_SQL_EXPR} AS influencers,
       {CONTENT_LABELS_SQL} AS content_types, {THEME_LABELS_SQL} AS key_themes,
       ({UGC_FLAG_SQL}) AS ugc_mentions, {PROMO_LABELS_SQL} AS promo_mechanics
FROM hits"""

BRAND_SOURCE_DOMAINS_SQL = _HITS + r""",
d AS (SELECT brand, query_id, fetched_at,
             regexp_replace(regexp_extract(lower(url), '^[a-z][a-z0-9+.-]*://(?:[^@/?#]*@)?([^/:?#]+)', 1), '^www\.', '') AS domain
      FROM hits)
SELECT brand, domain, count(*) AS hits, count(DISTINCT query_id) AS searches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM d WHERE domain <> '' GROUP BY brand, domain"""

BRAND_HANDLE_OVERLAP_SQL = _HITS + r""",
f AS (
  SELECT brand, 'instagram' AS platform, coalesce(regexp_extract(text, '(?i)(?:@|instagram\.com/)([A-Za-z0-9_.]+)', 1), '') AS handle
  FROM hits
  UNION ALL
  SELECT brand, 'telegram', coalesce(regexp_extract(text, '(?i)(?:t\.me/|@)([A-Za-z0-9_]+)', 1), '') FROM hits
),
b AS (SELECT platform, handle, brand, count(*) AS n FROM f WHERE handle <> '' GROUP BY ALL)
SELECT platform, handle, count(*) AS brands, sum(n) AS hits, string_agg(brand, ', ' ORDER BY brand) AS brand_list
FROM b GROUP BY platform, handle HAVING count(*) > 1"""
