"""Deal classification: online flag, rule keys, rule lookup and keyword scoring.

Two category schemes exist side by side ('std' and 'cc'). A deal takes the
category of its bank's rule unless the rule defers to keywords or no rule
matches; then the category with most keyword hits wins, ties going to the
lowest category rank.

Keyword scoring runs without a shuffle. The keyword map of every scheme
(keyword -> category ranks) is computed once as a scalar subquery over the
fixed ``categories`` dimension and reaches every task as a literal; each deal's
tokens are then looked up in that map inside generated code.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealloom.functions import text as T

SINGLE_TOKEN = r"^[\p{L}\p{N}_]{2,}$"
# Banks whose rule key also carries the subcategory.
COMPOSITE_KEY_BANKS = ["citi", "scb"]


def normalize_key(c: Column) -> Column:
    return F.lower(T.strip_ws(c))


def rule_keys(card_name: Column, category: Column, subcategory: Column) -> tuple[Column, Column]:
    """(rule_bank, rule_key) of a deal, with 'nan' standing for a missing part."""
    bank = F.when(card_name.contains("_"), F.substring_index(card_name, "_", 1)).otherwise(F.lit("dbs"))
    cat = F.lower(F.coalesce(category, F.lit("nan")))
    sub = F.lower(F.coalesce(subcategory, F.lit("nan")))
    key = F.when(bank.isin(*COMPOSITE_KEY_BANKS), F.concat(cat, F.lit("#"), sub)).otherwise(cat)
    return bank, key


def rule_table(rules: DataFrame, scheme: str | None = None) -> DataFrame:
    """One rule per (rule_bank, rule_key) of a scheme (of every scheme when ``scheme``
    is None, with a ``scheme`` column), keys trimmed and lower-cased.

    Keys that only become equal after trimming are resolved in favour of the
    rule whose key was already clean, then by the raw key text.
    """
    if scheme is not None:
        per_scheme = _derived.setdefault(rules, {})
        if ("rules", scheme) not in per_scheme:
            per_scheme[("rules", scheme)] = rule_table(rules.where(F.col("scheme") == scheme)).drop("scheme")
        return per_scheme[("rules", scheme)]
    r = rules.select(
        "scheme", F.col("bank").alias("rule_bank"),
        normalize_key(F.col("rule_key")).alias("rule_key"),
        F.col("rule_key").alias("raw_key"), "category", "use_keywords")
    pick = F.min_by(F.struct("category", "use_keywords"),
                    F.struct((F.col("raw_key") != F.col("rule_key")).alias("dirty"), "raw_key"))
    return (r.groupBy("scheme", "rule_bank", "rule_key").agg(pick.alias("r"))
            .select("scheme", "rule_bank", "rule_key", F.col("r.category").alias("rule_category"),
                    F.col("r.use_keywords").alias("use_keywords"),
                    F.lit(True).alias("rule_matched")))


def join_rules(deals: DataFrame, rules: DataFrame, scheme: str,
               bank_col: str = "rule_bank", key_col: str = "rule_key") -> DataFrame:
    """Left-join each deal to its rule; adds rule_matched, rule_category, use_keywords."""
    table = rule_table(rules, scheme).withColumnRenamed("rule_bank", "_rb") \
        .withColumnRenamed("rule_key", "_rk")
    joined = deals.join(table, (F.col(bank_col) == F.col("_rb")) & (F.col(key_col) == F.col("_rk")), "left")
    return joined.drop("_rb", "_rk").withColumn("rule_matched", F.coalesce("rule_matched", F.lit(False)))


def keyword_table(categories: DataFrame) -> DataFrame:
    """One row per distinct (scheme, category, keyword), keywords trimmed and lower-cased."""
    exploded = categories.select("scheme", "category", "category_rank",
                                 F.explode("keywords").alias("raw"))
    return (exploded.select("scheme", "category", "category_rank",
                            normalize_key(F.col("raw")).alias("keyword"))
            .where(F.col("keyword").isNotNull())
            .dropDuplicates(["scheme", "category", "keyword"])
            .withColumn("single_token", F.col("keyword").rlike(SINGLE_TOKEN)))


def lexicon(categories: DataFrame) -> Column:
    """Scalar subquery: for every scheme, its keyword map, category list and keyword regex.

    One small job over the fixed ``categories`` dimension yields a map from
    scheme to struct(kw, cats, pattern):

    * ``kw`` maps each matchable keyword to the sorted ranks of its categories;
    * ``cats`` holds the scheme's (rank, category) pairs in rank order;
    * ``pattern`` matches exactly the tokens that are keywords. Keywords are
      single runs of letters, digits or underscores, so they need no escaping;
      the look-arounds make a match a whole token, as tokenising would.

    The same subquery serves both schemes, so a plan that scores both (or two
    sources) evaluates it once.
    """
    cached = _lexicons.get(categories)
    if cached is not None:
        return cached
    kw = keyword_table(categories).where("single_token")
    pairs = kw.select("scheme", F.struct("keyword", F.col("category_rank").alias("rank")).alias("p"))
    per_scheme_kw = pairs.groupBy("scheme").agg(F.collect_set("p").alias("pairs"))
    per_scheme_cats = categories.groupBy("scheme").agg(F.array_sort(F.collect_set(
        F.struct(F.col("category_rank").alias("rank"), "category"))).alias("cats"))
    keys = F.array_sort(F.array_distinct(F.transform(F.col("pairs"), lambda p: p["keyword"])))
    kw_map = F.map_from_arrays(keys, F.transform(keys, lambda k: F.array_sort(F.transform(
        F.filter(F.col("pairs"), lambda p: p["keyword"] == k), lambda p: p["rank"]))))
    pattern = F.when(F.size(keys) > 0, F.concat(
        F.lit("(?<![\\p{L}\\p{N}_])("), F.array_join(keys, "|"), F.lit(")(?![\\p{L}\\p{N}_])")
    )).otherwise(F.lit("(?!)"))
    per_scheme = per_scheme_cats.join(per_scheme_kw, "scheme", "left").select(
        "scheme", F.struct(F.coalesce(kw_map, F.create_map().cast("map<string,array<int>>")).alias("kw"),
                           F.col("cats"), F.coalesce(pattern, F.lit("(?!)")).alias("pattern")).alias("lex"))
    lex = per_scheme.agg(F.map_from_entries(F.collect_list(F.struct("scheme", "lex"))).alias("m")) \
        .select("m").scalar()
    _lexicons[categories] = lex
    return lex


# The lexicon subquery built for a categories DataFrame, reused while that
# DataFrame is alive (both schemes, both sources of one plan).
_lexicons: "weakref.WeakKeyDictionary[DataFrame, Column]" = weakref.WeakKeyDictionary()
# Rule and place-type tables derived from a dimension DataFrame, by kind and scheme.
_derived: "weakref.WeakKeyDictionary[DataFrame, dict]" = weakref.WeakKeyDictionary()


def deal_text(merchant: Column, promotion: Column, terms: Column) -> Column:
    """The text scored for keywords: merchant, promotion and terms, NULL parts skipped."""
    return F.concat_ws(" ", merchant, promotion, terms)


def with_keyword_scores(df: DataFrame, text: Column, categories: DataFrame, scheme: str,
                        out: str) -> DataFrame:
    """Add ``out``: array<struct<rank, category, hits>> in rank order for the scheme.

    Tokens are looked up in the keyword map once; each category then counts
    the hit ranks equal to its own.
    """
    lex_col = f"_{out}_lex"
    kw, cats = F.col(lex_col)["kw"], F.col(lex_col)["cats"]
    # Only tokens that are keywords come out of the regex; the rest never reach a lambda.
    hits = F.regexp_extract_all(F.lower(text), F.col(lex_col)["pattern"], F.lit(1))
    hit_ranks = F.flatten(F.transform(
        F.coalesce(hits, F.array().cast("array<string>")),
        lambda t: F.coalesce(F.try_element_at(kw, t), F.array().cast("array<int>"))))
    scores = T.with_value(hit_ranks, lambda ranks: F.transform(cats, lambda c: F.struct(
        c["rank"].alias("rank"), c["category"].alias("category"),
        F.size(F.filter(ranks, lambda r: r == c["rank"])).cast("long").alias("hits"))))
    # Subquery results must sit in columns before lambdas can read them.
    return (df.withColumn(lex_col, lexicon(categories)[F.lit(scheme)])
            .withColumn(out, scores).drop(lex_col))


def best_category(scores: Column) -> Column:
    """struct(category, score): most hits, ties and all-zero to the lowest rank."""
    best = F.array_max(F.transform(scores, lambda s: F.struct(
        s["hits"].alias("hits"), (-s["rank"]).alias("neg_rank"), s["category"].alias("category"))))
    return F.struct(best["category"].alias("category"), best["hits"].alias("score"))


def classify(df: DataFrame, rules: DataFrame, categories: DataFrame, scheme: str,
             out: str, text: Column) -> DataFrame:
    """Add ``out`` (the scheme's category) and ``<out>_by_rule``.

    Needs rule_bank and rule_key columns. The rule's label wins when a rule
    matched, does not defer to keywords and names a category.
    """
    scored = with_keyword_scores(df, text, categories, scheme, "_scores")
    joined = join_rules(scored, rules, scheme)
    by_rule = F.col("rule_matched") & ~F.coalesce(F.col("use_keywords"), F.lit(False)) & \
        F.col("rule_category").isNotNull()
    kw_best = best_category(F.col("_scores"))
    return (joined.withColumn(f"{out}_by_rule", by_rule)
            .withColumn(out, F.when(by_rule, F.col("rule_category")).otherwise(kw_best["category"]))
            .drop("_scores", "rule_matched", "rule_category", "use_keywords"))


def place_type_table(categories: DataFrame, scheme: str = "std") -> DataFrame:
    """(category key, place types) of a scheme; the key is the lower-cased label."""
    derived = _derived.setdefault(categories, {})
    if ("place_types", scheme) not in derived:
        derived[("place_types", scheme)] = (
            categories.where(F.col("scheme") == scheme)
            .select(F.lower("category").alias("_pt_key"), F.col("place_types").alias("google_type"))
            .dropDuplicates(["_pt_key"]))
    return derived[("place_types", scheme)]


def join_place_types(df: DataFrame, categories: DataFrame, category_col: str) -> DataFrame:
    """Add google_type: the accepted place types of the deal's std category."""
    table = place_type_table(categories)
    return df.join(table, F.lower(F.col(category_col)) == F.col("_pt_key"), "left").drop("_pt_key")


def lookup_tables(rules: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    """The lookups of every scheme as tables: rules (one per scheme, bank and key),
    keywords (one per scheme, category and keyword) and place types (one per
    scheme and lower-cased category)."""
    return {
        "rules": rule_table(rules).select("scheme", "rule_bank", "rule_key", "rule_category", "use_keywords"),
        "keywords": keyword_table(categories).select("scheme", "category", "category_rank", "keyword",
                                                     "single_token"),
        "place_types": categories.select("scheme", F.lower("category").alias("category_key"), "place_types")
        .dropDuplicates(["scheme", "category_key"]),
    }
