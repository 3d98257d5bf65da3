"""Text mining over search-hit text: handles, audience figures, role-word
names and keyword tags.

Patterns are Java regular expressions run by Spark's built-in regexp
functions. The `U` flag makes case folding and the shorthand classes
Unicode-aware, so `(?i)` also folds Cyrillic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# First Instagram handle: '@name' or 'instagram.com/name'; dots allowed, case kept.
INSTAGRAM_PATTERN = r"(?iU)(?:@|instagram\.com/)([A-Za-z0-9_.]+)"
# First Telegram handle: 't.me/name' or '@name'; a dot ends the handle.
TELEGRAM_PATTERN = r"(?iU)(?:t\.me/|@)([A-Za-z0-9_]+)"
# Audience figure: a number, an optional k (thousand) or Cyrillic м (million) suffix, a follower word.
# The rule is (\d+(?:\.\d+)?)([kм]?)\s*(?:подписчик|follower|subscriber); it is written with
# possessive quantifiers, which find exactly the same matches (giving back a digit, the decimal
# part, the suffix or a blank always leaves a character no later part can start with) but never
# backtrack, so long texts full of numbers are scanned in linear time.
FOLLOWERS_PATTERN = r"(?iU)(\d++(?:\.\d++)?+)([kм]?+)\s*+(?:подписчик|follower|subscriber)"
# Names after a role word: a greedy run of Russian letters and blanks (ё is not in the class).
INFLUENCER_PATTERN = r"(?iU)(?:блогер|blogger|influencer|амбассадор)\s+([А-Яа-я\s]+)"

# Keyword rules: (label, keywords). A label applies when the text contains any
# keyword as a case-insensitive substring; labels come out in this order.
CONTENT_FORMAT_RULES = [
    ("Видео контент", ["видео", "video", "reel", "сторис", "stories"]),
    ("Фото контент", ["карусель", "carousel", "фото", "photo"]),
    ("Инфографика", ["инфографик", "infographic"]),
]
THEME_RULES = [
    ("Рецепты", ["рецепт", "recipe", "готов", "cook"]),
    ("Советы по уходу", ["совет", "advice", "tip", "рекоменд"]),
    ("Развитие ребенка", ["развитие", "development", "рост", "growth"]),
]
UGC_KEYWORDS = ["ugc", "пользовательский контент", "отзыв"]
PROMO_RULES = [
    ("Конкурсы и розыгрыши", ["конкурс", "contest", "giveaway", "розыгрыш"]),
    ("Скидки и промо", ["скидк", "discount", "промо", "promo"]),
]

# Caption topic labels for the engagement-lift comparison: (label, keywords),
# matched as case-insensitive substrings.
CAPTION_TOPIC_RULES = [
    ("video", ["видео", "video", "reel", "сторис", "stories"]),
    ("photo", ["карусель", "carousel", "фото", "photo"]),
    ("recipes", ["рецепт", "recipe", "готов", "cook"]),
    ("advice", ["совет", "advice", "tip", "рекоменд"]),
    ("promo", ["конкурс", "contest", "giveaway", "розыгрыш", "скидк", "discount", "промо", "promo"]),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_group(text: Column | str, pattern: str) -> Column:
    """Group 1 of the leftmost match, '' when there is none."""
    return F.coalesce(F.regexp_extract(_col(text), pattern, 1), F.lit(""))


def instagram_handle(text: Column | str) -> Column:
    return first_group(text, INSTAGRAM_PATTERN)


def telegram_handle(text: Column | str) -> Column:
    return first_group(text, TELEGRAM_PATTERN)


def follower_match(text: Column | str) -> Column:
    """The whole leftmost audience-figure match ('' if none)."""
    return F.coalesce(F.regexp_extract(_col(text), FOLLOWERS_PATTERN, 0), F.lit(""))


def followers_from_match(match: Column | str) -> Column:
    """Audience size from a `follower_match`: k/K multiplies by 1,000, м/М by
    1,000,000; the product is a double truncated toward zero; 0 when empty."""
    m = _col(match)
    number = F.regexp_extract(m, FOLLOWERS_PATTERN, 1)
    suffix = F.lower(F.regexp_extract(m, FOLLOWERS_PATTERN, 2))
    factor = F.when(suffix == "k", F.lit(1000.0)).when(suffix == "м", F.lit(1_000_000.0)).otherwise(F.lit(1.0))
    value = number.try_cast("double") * factor
    return F.coalesce(F.when(number != "", value.try_cast("long")), F.lit(0).cast("long"))


def follower_count(text: Column | str) -> Column:
    """Audience size stated in a text (see `followers_from_match`). Jobs over
    long texts should materialise `follower_match` in a projection first, so
    the long text is scanned once."""
    return followers_from_match(follower_match(text))


def influencer_names(text: Column | str) -> Column:
    """Distinct names after a role word, sorted in binary order."""
    found = F.regexp_extract_all(_col(text), F.lit(INFLUENCER_PATTERN), F.lit(1))
    return F.array_sort(F.array_distinct(F.coalesce(found, F.array().cast("array<string>"))))


def contains_any(text: Column | str, keywords: Sequence[str], lowered: bool = False) -> Column:
    """Case-insensitive substring test for any keyword (both scripts). Pass
    an already lower-cased column with `lowered=True` to avoid lower-casing
    a long text once per keyword."""
    low = _col(text) if lowered else F.lower(_col(text))
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | F.contains(low, F.lit(kw.lower()))
    return cond


def keyword_labels(text: Column | str, rules: Sequence[tuple[str, Sequence[str]]], lowered: bool = False) -> Column:
    """Labels of every rule that fires, in rule order; [] when none fires."""
    t = _col(text)
    hits = [F.when(contains_any(t, kws, lowered), F.lit(label)) for label, kws in rules]
    return F.array_compact(F.array(*hits))


def content_format_tags(text: Column | str, lowered: bool = False) -> Column:
    return keyword_labels(text, CONTENT_FORMAT_RULES, lowered)


def theme_tags(text: Column | str, lowered: bool = False) -> Column:
    return keyword_labels(text, THEME_RULES, lowered)


def ugc_flag(text: Column | str, lowered: bool = False) -> Column:
    return contains_any(text, UGC_KEYWORDS, lowered)


def promo_tags(text: Column | str, lowered: bool = False) -> Column:
    return keyword_labels(text, PROMO_RULES, lowered)


def caption_topics(text: Column | str) -> Column:
    """Topic labels of an already lower-cased caption."""
    return keyword_labels(text, CAPTION_TOPIC_RULES, lowered=True)
