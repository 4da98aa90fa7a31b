"""Date parsing for the mixed text formats of feeds and offer pages.

All parsing uses ``try_to_date`` so that a bad date gives NULL instead of
failing the job under ANSI mode. Two-digit years follow the common pivot:
69-99 are 19xx and 00-68 are 20xx.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealloom.functions.text import strip_ws, with_value

# Formats tried on the trimmed text, in order.
DIRECT_FORMATS = ["yyyy-M-d H:m:s", "M/d/yyyy", "d-MMMM-yy", "d-MMM-yy", "d/M/yy"]
# Formats tried after commas are removed and space runs made one, in order.
WORDY_FORMATS = ["MMMM d yyyy", "d MMM yyyy", "d MMM yy", "d MMMM yyyy"]
# Tried last on the trimmed text.
FINAL_FORMATS = ["yyyy-M-d"]

# A date written out in terms text: '5 Oct 2019', '15 December 2020'.
TERMS_DATE = r"\d{1,2} [ADFJMNOS]\w* \d{4}"
# Terms that announce a booking or stay window keep the feed's own dates.
PERIOD_PHRASES = ["booking period", "stay period"]

# The validity sentence of an offer page: two words, day, month, a word,
# day, month, then the year.
VALIDITY_SENTENCE = (r"(?U)^\s*\S+\s+\S+\s+(\d{1,2})\s+([A-Za-z]{3})\s+\S+\s+"
                     r"(\d{1,2})\s+([A-Za-z]{3})\s*(\d{4})")
# Noise removed from validity sentences before matching.
VALIDITY_NOISE = ["only", "Only", "Â"]


def _two_digit_year(d: Column) -> Column:
    """Spark reads 'yy' as 20yy; move 2069..2099 back a century."""
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)


def _parse(text: Column, fmt: str) -> Column:
    d = F.try_to_date(text, fmt)
    return _two_digit_year(d) if "yyyy" not in fmt and "yy" in fmt else d


def standardize_date(text: Column) -> Column:
    """Parse a mixed-format date text; the first format that parses wins."""
    def parse(s: Column) -> Column:
        trimmed, wordy = s["t"], s["w"]
        attempts = [_parse(trimmed, f) for f in DIRECT_FORMATS]
        attempts += [_parse(wordy, f) for f in WORDY_FORMATS]
        attempts += [_parse(trimmed, f) for f in FINAL_FORMATS]
        return F.coalesce(*attempts)

    def forms(trimmed: Column) -> Column:
        wordy = F.trim(F.regexp_replace(F.replace(trimmed, F.lit(","), F.lit("")), " +", " "))
        return F.struct(trimmed.alias("t"), wordy.alias("w"))

    return with_value(with_value(strip_ws(text), forms), parse)


def validity_texts(start_text: Column, end_text: Column, terms: Column) -> Column:
    """struct(start, end) of date texts: from the terms, else the feed's own texts.

    One date in the terms is the end and clears the start; two are start and end.
    Any other count, or a booking/stay period, keeps the feed's dates.
    """
    period = F.lit(False)
    for phrase in PERIOD_PHRASES:
        period = period | F.coalesce(terms.contains(phrase), F.lit(False))

    def choose(found: Column) -> Column:
        n = F.coalesce(F.size(found), F.lit(0))
        use_feed = period | (n == 0) | (n > 2)
        start_src = F.when(use_feed, start_text).when(n == 1, F.lit(None).cast("string")) \
            .otherwise(F.get(found, 0))
        end_src = F.when(use_feed, end_text).when(n == 1, F.get(found, 0)).otherwise(F.get(found, 1))
        return F.struct(start_src.alias("start"), end_src.alias("end"))

    return with_value(F.regexp_extract_all(terms, F.lit(TERMS_DATE), F.lit(0)), choose)


def validity_dates(start_text: Column, end_text: Column, terms: Column) -> Column:
    """struct(start, end) dates of a feed deal; see ``validity_texts``. Unparseable gives NULL.

    Stage it as one column and read both fields from it, so the terms are
    scanned once per row.
    """
    return with_value(validity_texts(start_text, end_text, terms), lambda s: F.struct(
        standardize_date(s["start"]).alias("start"), standardize_date(s["end"]).alias("end")))


def validity_window(start_text: Column, end_text: Column, terms: Column) -> tuple[Column, Column]:
    """(start, end) as two columns; prefer ``validity_dates`` staged once in big jobs."""
    both = validity_dates(start_text, end_text, terms)
    return both["start"], both["end"]


def validity_sentence(dates: Column) -> tuple[Column, Column]:
    """(start, end) from 'Valid from 1 Oct to 31 Dec 2019'; a start after the end
    moves back one year; no match or a bad date gives two NULLs."""
    text = dates
    for noise in VALIDITY_NOISE:
        text = F.replace(text, F.lit(noise), F.lit(""))

    def group(i: int) -> Column:
        return F.regexp_extract(text, VALIDITY_SENTENCE, i)

    year = group(5)
    end = F.try_to_date(F.concat_ws(" ", group(3), group(4), year), "d MMM yyyy")
    start = F.try_to_date(F.concat_ws(" ", group(1), group(2), year), "d MMM yyyy")
    start = F.when(start > end, F.add_months(start, -12)).otherwise(start)
    ok = end.isNotNull() & start.isNotNull()
    return F.when(ok, start), F.when(ok, end)
