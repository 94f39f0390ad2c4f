"""Text expressions: word splitting, the two tokenisers and query words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators for chunking: space, tab, LF, VT, FF and CR (not the no-break space).
WORD_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"
ALL_SEPARATORS = "^[ \\t\\n\\x0B\\f\\r]+$"

# Statistics tokens: maximal runs of ASCII letters and digits, 2 to 25 characters long.
STAT_TOKEN_PATTERN = "[a-z0-9]+"
STAT_TOKEN_MIN_LEN = 2
STAT_TOKEN_MAX_LEN = 25

# Search terms: Unicode words in the lower-cased text (letters with inner apostrophes,
# dots and colons; numbers with inner separators; marks and underscores).  No repetition
# gives characters back, so runs of any length need no stack.
SEARCH_TERM_PATTERN = r"(?:\p{L}++(?:[.:'’]\p{L}++)*+|\p{Nd}++(?:[.,;'’]\p{Nd}++)*+|[\p{M}_]++)++"

# Upper-case words that act as query operators rather than terms.
QUERY_OPERATORS = ("AND", "OR", "NOT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: Column | str) -> Column:
    """Words of ``text``: split at white space, keeping a leading empty word.

    Text that starts with white space yields an empty first word (it takes
    a slot in the first window); every other empty piece is dropped.
    """
    parts = F.split(_col(text), WORD_SEPARATORS)
    return F.filter(parts, lambda w, i: (i == 0) | (w != ""))


def is_blank(text: Column | str) -> Column:
    """True for text made only of word separators (not for the empty string)."""
    return _col(text).rlike(ALL_SEPARATORS)


def has_content(text: Column | str) -> Column:
    """True when ``text`` holds at least one non-white-space character."""
    return _col(text).isNotNull() & _col(text).rlike("[^ \\t\\n\\x0B\\f\\r]")


def stat_tokens(text: Column | str) -> Column:
    """Lower-cased ASCII letter/digit runs of 2 to 25 characters, in text order."""
    runs = F.regexp_extract_all(F.lower(_col(text)), F.lit(STAT_TOKEN_PATTERN), F.lit(0))
    return F.filter(runs, lambda t: F.length(t).between(STAT_TOKEN_MIN_LEN, STAT_TOKEN_MAX_LEN))


def search_terms(text: Column | str) -> Column:
    """Unicode-aware lower-case search terms, in text order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(SEARCH_TERM_PATTERN), F.lit(0))


def query_words(query: Column | str) -> Column:
    """White-space separated words of a question (null text gives no words)."""
    q = _col(query)
    words = F.split(q, WORD_SEPARATORS)
    return F.when(q.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(words, lambda w: w != "")
    )


def is_operator(word: Column) -> Column:
    return word.isin(*QUERY_OPERATORS)


def query_terms(query: Column | str) -> Column:
    """Search terms of a question, leaving out standalone AND, OR and NOT."""
    kept = F.filter(query_words(query), lambda w: ~is_operator(w))
    return search_terms(F.array_join(kept, " "))
