"""Per-post measures: engagement, caption length and script, tag and child counts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Caption script classes: Russian Cyrillic letters (А-Я, а-я, with Ё and ё) and
# basic Latin letters (A-Z, a-z). Other letters such as Uzbek ў or қ count in
# neither class.
CYRILLIC_LETTERS = "".join(chr(c) for c in range(ord("А"), ord("я") + 1)) + "Ёё"
LATIN_LETTERS = string.ascii_uppercase + string.ascii_lowercase

# Caption language labels.
LANGUAGE_UNKNOWN = "unknown"
LANGUAGE_CYRILLIC = "russian/uzbek_cyrillic"
LANGUAGE_LATIN = "uzbek_latin/english"
LANGUAGE_MIXED = "mixed"

# Caption length buckets, right-closed: (0,500], (500,1000], (1000,2000], (2000,5000].
LENGTH_BUCKETS = [("Short", 0, 500), ("Medium", 500, 1000), ("Long", 1000, 2000), ("Very Long", 2000, 5000)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engagement(likes: Column | str = "likesCount", comments: Column | str = "commentsCount") -> Column:
    """Likes plus comments, unweighted; NULL if either counter is NULL."""
    return _col(likes) + _col(comments)


def caption_length(caption: Column | str = "caption") -> Column:
    """Length in Unicode code points (an emoji with a selector counts 2)."""
    return F.length(_col(caption))


def hashtag_count(hashtags: Column | str = "hashtags") -> Column:
    """Number of tag elements, repeats included; 0 for NULL."""
    return F.coalesce(F.size(_col(hashtags)), F.lit(0))


def is_carousel(child_posts: Column | str = "childPosts") -> Column:
    """A post is a carousel when it has at least one child, whatever its type."""
    return F.coalesce(F.size(_col(child_posts)) > 0, F.lit(False))


def _letters_in(caption: Column, letters: str) -> Column:
    """How many characters of `caption` are in `letters`: the drop in length
    when they are deleted. `translate` is one pass over the text with a
    character map, where a regex count would materialise every match."""
    return F.coalesce(F.length(caption) - F.length(F.translate(caption, letters, "")), F.lit(0)).cast("int")


def cyrillic_letters(caption: Column | str = "caption") -> Column:
    return _letters_in(_col(caption), CYRILLIC_LETTERS)


def latin_letters(caption: Column | str = "caption") -> Column:
    return _letters_in(_col(caption), LATIN_LETTERS)


def caption_language(caption: Column | str = "caption") -> Column:
    """Script label: whether the caption has more Cyrillic or more Latin letters.
    The label is looked up by the sign of the difference, so that each count is
    made once."""
    c = _col(caption)
    more_cyrillic = F.signum(cyrillic_letters(c) - latin_letters(c)).cast("int")
    labels = F.array(F.lit(LANGUAGE_LATIN), F.lit(LANGUAGE_MIXED), F.lit(LANGUAGE_CYRILLIC))
    return F.when(c.isNull() | (c == ""), F.lit(LANGUAGE_UNKNOWN)).otherwise(F.get(labels, more_cyrillic + 1))


def length_bucket(length: Column | str) -> Column:
    """Bucket label of a caption length; 0, NULL and over 5000 get NULL."""
    n = _col(length)
    expr = None
    for label, low, high in LENGTH_BUCKETS:
        cond = (n > low) & (n <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
