"""Unicode-aware, locale-independent text functions that run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    greatest,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    when,
    zip_with,
)

from subtide.functions.numeric import column
from subtide.functions.patterns import WORD, is_ascii

# Matches any run of Unicode whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"(?U) \s+|[\s&&[^ ]]\s*"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules, regardless of system locale. Null becomes an empty string."""
    return collate(lower(collate(coalesce(text, lit("")), "UNICODE")), "UTF8_BINARY")


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim text, collapsing each run of whitespace to a single space."""
    return trim(regexp_replace(lower_case(text), _IRREGULAR_WHITESPACE_PATTERN, " "))


def strip_accents(text: Column | str) -> Column:
    """Apply NFKD normalization and remove combining marks, with a fast path for ASCII text.

    Spark has no built-in function for this, so call its bundled ICU library.
    """
    text = column(text)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    return when(is_ascii(text), text).otherwise(
        regexp_replace(decomposed, r"\p{M}+", "")
    )


def tokenize_words(text: Column | str) -> Column:
    """Extract tokens of two or more consecutive word characters."""
    return regexp_extract_all(text, lit(WORD + "{2,}"), 0)


def with_bigrams(tokens: Column | str) -> Column:
    """Return the tokens followed by their space-joined bigrams."""
    n_pairs = greatest(size(tokens) - 1, lit(0))
    bigrams = zip_with(
        F.slice(tokens, 1, n_pairs),
        F.slice(tokens, 2, n_pairs),
        lambda a, b: concat(a, lit(" "), b),
    )
    return concat(tokens, bigrams)
