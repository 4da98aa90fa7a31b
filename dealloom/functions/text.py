"""Column expressions that mine the free text of deals.

Every function takes and returns a ``Column`` built from Spark's own string
and regex functions, so the work stays in generated JVM code. Regexes follow
Java syntax; ``(?U)`` turns on Unicode classes where white space or letters
beyond ASCII matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address texts that only point to an outlet list elsewhere (case-sensitive).
POINTER_PHRASES = ["www", "website", "participating outlets", "http",
                   "Valid at all", "Click here", "View here"]

# Card networks in tie order, each with the lower-case phrases that count for it.
NETWORK_PHRASES = [
    ("visa", ["visa"]),
    ("master", ["mastercard", "master card"]),
    ("amex", ["americanexpress", "american express"]),
    ("unionpay", ["unionpay", "union pay"]),
]

# Characters removed from a promo code (a full stop stays).
PROMO_CODE_STRIP = ":;\"',()[]{}"

# Tags and entities replaced by a space when terms are cleaned, in order.
CLEAN_TO_SPACE = ["<p>", "</p>", "<span>", "</span>", "<div>", "</div>", "<ul>", "</ul>",
                  "<br>", "&ldquo;", "&rdquo;", "&amp;", "&reg;", "&rsquo;s", "&nbsp;",
                  "*#", "^", "*"]
# Entities and currency marks rewritten after that, in order.
CLEAN_REWRITES = [("&lsaquo;", "<"), ("&lt;", "<"), ("&rsaquo;", ">"), ("&gt;", ">"),
                  ("&percnt;", "%"), ("S&dollar;", "S$"), ("SGD", "S$")]

# Entities decoded in search keywords; '&amp;' last so nothing is decoded twice.
KEYWORD_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                    ("&#39;", "'"), ("&amp;", "&")]

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def with_value(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column -> Column function).

    Spark copies a sub-expression into every place that uses it; binding it as
    the single element of an array keeps costly regex work to one pass per row.
    """
    return F.get(F.transform(F.array(value), body), 0)


def lit_replace(c: Column, search: str, repl: str) -> Column:
    """Replace every literal occurrence of ``search``."""
    return F.replace(c, F.lit(search), F.lit(repl))


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` only drops spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Make each run of Unicode white space one space and trim the ends."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def merchant_key(merchant: Column) -> Column:
    """Lower-case and drop ASCII spaces; other white space and punctuation stay."""
    return lit_replace(F.lower(merchant), " ", "")


def is_online(main: Column, subcategory: Column) -> Column:
    """True when either text holds the lower-case word 'online' (case-sensitive)."""
    return F.coalesce(main.contains("online"), F.lit(False)) | \
        F.coalesce(subcategory.contains("online"), F.lit(False))


def primary_category(main: Column) -> Column:
    """The first pipe-separated token; empty or missing gives NULL."""
    return empty_to_null(F.substring_index(main, "|", 1))


def lookup_triage(address: Column, online: Column) -> tuple[Column, Column]:
    """(google_api, listing_outlet): whether a deal needs a store lookup."""
    empty = address.isNull() | (address == F.lit(""))
    pointer = F.lit(False)
    for phrase in POINTER_PHRASES:
        pointer = pointer | address.contains(phrase)
    google_api = F.when(empty, ~online).when(pointer, F.lit(True)).otherwise(F.lit(False))
    listing_outlet = F.when(~empty & pointer, F.lower(address))
    return google_api, listing_outlet


def promo_codes(text: Column) -> Column:
    """Codes after the last 'PROMO CODE' marker of each line, joined by spaces."""
    lines = F.split(F.upper(text), "\n")
    strip_class = "[" + "".join("\\" + ch for ch in PROMO_CODE_STRIP) + "]"
    extracted = F.transform(lines, lambda l: F.regexp_replace(
        F.regexp_extract(l, r"(?s)^.*PROMO CODE(?: ?:)?\s*(\S*)", 1), strip_class, ""))
    kept = F.filter(extracted, lambda s: F.length(s) > 2)
    return F.when(F.size(kept) > 0, F.array_join(kept, " "))


def pax(terms: Column, word: str) -> Column:
    """Party size after 'min'/'max' (``word``) as in 'Minimum of 2 pax'; else NULL."""
    first, rest = word[0], word[1:]
    pattern = f"[{first}{first.upper()}]{rest}[a-zA-Z ]* (\\d{{1,2}}) p[a-zA-Z]*"
    return empty_to_null(F.regexp_extract(terms, pattern, 1)).try_cast("int")


def postal_extract(address: Column) -> Column:
    """Text after the last 'Singapore', trimmed; NULL when absent or empty."""
    rest = strip_ws(F.substring_index(address, "Singapore", -1))
    return F.when(address.contains("Singapore"), empty_to_null(rest))


def phone_numbers(telephone: Column) -> Column:
    """Every 'dddd?dddd' not touching other digits, joined by '/'."""
    found = F.regexp_extract_all(telephone, F.lit(r"(?<!\d)\d{4}\D\d{4}(?!\d)"), F.lit(0))
    return F.when(F.size(found) > 0, F.array_join(found, "/"))


def network_counts(terms: Column) -> list[Column]:
    low = F.lower(terms)
    counts = []
    for _, phrases in NETWORK_PHRASES:
        total = None
        for phrase in phrases:
            n = F.coalesce(F.regexp_count(low, F.lit(phrase)), F.lit(0))
            total = n if total is None else total + n
        counts.append(total)
    return counts


def issuer_exclusivity(terms: Column, labels: list[str] | None = None) -> Column:
    """The network mentioned most; ties to the earlier network; none gives 'all'."""
    labels = labels or [name for name, _ in NETWORK_PHRASES]
    names = F.array(*[F.lit(x) for x in labels])

    def pick(counts: Column) -> Column:
        best = F.array_max(counts)
        # array_position finds the first maximum, so the earliest tied network wins.
        return F.when(best > 0, F.element_at(names, F.array_position(counts, best).cast("int"))) \
            .otherwise(F.lit("all"))

    return with_value(F.array(*network_counts(terms)), pick)


def card_handler(bank: Column, network: Column) -> Column:
    return F.concat_ws("_", bank, network)


def remove_tags(text: Column) -> Column:
    """Replace each shortest one-line '<...>' span with a space."""
    return F.regexp_replace(text, r"<[^\n]*?>", " ")


def clean_text(text: Column) -> Column:
    """Ordered markup, entity and currency rewrites, then an outer trim."""
    out = text
    for token in CLEAN_TO_SPACE:
        out = lit_replace(out, token, " ")
    for search, repl in CLEAN_REWRITES:
        out = lit_replace(out, search, repl)
    return strip_ws(out)


def search_keyword(merchant: Column) -> Column:
    """The place-search keyword: '%20' for spaces, tags dropped, entities decoded, lower case."""
    out = lit_replace(merchant, " ", "%20")
    out = F.regexp_replace(out, r"<[^\n]*?>", "")
    for search, repl in KEYWORD_ENTITIES:
        out = lit_replace(out, search, repl)
    return F.lower(out)


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0))
