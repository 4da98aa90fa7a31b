"""Rewrite rules that turn a promotion caption into its analytic text.

The five rules run in a fixed order and are case-sensitive. Each is a Column
expression; ``promotion_analytic`` chains them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealloom.functions.text import lit_replace

# One-for-one spellings rewritten to '1-for-1', in order.
ONE_FOR_ONE = ["1 for 1", "1-For-1", "Buy 1 get 1 free"]

# Ordered phrase rewrites: (search, replacement).
PHRASES = [
    ("with no min. spend", ""),
    ("min.", "minimum"),
    ("with min $", "with minimum S$"),
    ("with a min spend of ", "with a minimum spend of "),
    ("regular-priced", "regular price"),
    ("late check-...", "late check-out"),
    ("...", ""),
]

# 'N dines free with M paying ...' phrasings, tried in order.
DINING_PATTERNS = [
    r"(\d+) dines free with (\d+) paying guests",
    r"(\d+) dines free with every (\d+) paying adults",
]


def one_for_one(c: Column) -> Column:
    for phrase in ONE_FOR_ONE:
        c = lit_replace(c, phrase, "1-for-1")
    return c


def currency(c: Column) -> Column:
    """'50SGD' -> 'S$50' for every amount, then any other 'SGD' -> 'S$'."""
    c = F.regexp_replace(c, r"(\d+)SGD", r"S\$$1")
    return lit_replace(c, "SGD", "S$")


def _dining_once(c: Column, pattern: str) -> Column:
    whole = F.regexp_extract(c, pattern, 0)
    n = F.regexp_extract(c, pattern, 1)
    m = F.regexp_extract(c, pattern, 2)
    total = (n.try_cast("decimal(38,0)") + m.try_cast("decimal(38,0)")).cast("string")
    at = F.instr(c, whole)
    rewritten = F.concat(
        c.substr(F.lit(1), at - 1),
        F.lit(" pay "), m, F.lit(" dine "), total,
        c.substr(at + F.length(whole), F.lit(2147483647)),
    )
    return F.when(whole != F.lit(""), rewritten).otherwise(c)


def dining(c: Column) -> Column:
    """Rewrite the first 'N dines free with M paying guests' (else '... every M paying
    adults') as ' pay M dine N+M'."""
    first = DINING_PATTERNS[0]
    has_first = F.regexp_extract(c, first, 0) != F.lit("")
    return F.when(c.isNull(), c).when(has_first, _dining_once(c, first)) \
        .otherwise(_dining_once(c, DINING_PATTERNS[1]))


def phrases(c: Column) -> Column:
    for search, repl in PHRASES:
        c = lit_replace(c, search, repl)
    return c


def thresholds(c: Column) -> Column:
    """' every spend of S$X' -> ' every S$X spend'; 'above S$X' -> 'minimum S$X'."""
    c = F.regexp_replace(c, r" every spend of S\$([0-9.,]+)", r" every S\$$1 spend")
    return F.regexp_replace(c, r"above S\$([0-9.,]+)", r"minimum S\$$1")


def promotion_analytic(caption: Column) -> Column:
    return thresholds(phrases(dining(currency(one_for_one(caption)))))
