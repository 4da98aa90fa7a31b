"""Personal data replaced by surrogates of the same kind, in DataFrame functions only.

Matches of one pattern are cut into text that stays (a title, ``password=``)
and units that are replaced. A unit's surrogate follows from a key, the unit and
an attempt number: digits, letters and punctuation keep their places, card
numbers keep a valid check digit, addresses stay addresses, and names are drawn
from lists of the same gender and script. The same unit always gets the same
surrogate, so mentions that belong together still do; names found after a title
are also replaced where they stand alone in the same text.

Two units could meet in one surrogate, or a surrogate could be somebody's real
data. Such units are found by grouping and try again; only texts that hold one
of them are joined with the attempt numbers. The tables written for this hold
keyed hashes, never a unit or its surrogate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealloom.llm.shared import stored_table

MALE_TITLES = r"Mr|MR|Dr|DR|Prof|Herr|Monsieur|Señor|Sr|Господин"
FEMALE_TITLES = r"Mrs|MRS|Ms|MS|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
# Blanks and hyphens may join numbers to a run, but not a phone or social security number to what stands before it.
NUMBER_END = r"(?!\w|-(?!\d))"
NUMBERS = (rf"\d++{NUMBER_END}(?:(?:-| (?!\d{{3}}-\d{{2,3}}-\d{{4}}(?![\w-])))\d++{NUMBER_END})*+")
# Layouts of card numbers within a run; group 1 is the number.
CARD = r"(?<!\d)(?=(\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{1,7}|\d{4}([ -])\d{6}\3\d{4,5})(?!\d))"
# A name may hold hyphens and apostrophes, but not the ending of a possessive.
NAME = r"\p{Lu}(?:\p{L}|-(?=\p{L})|['’](?!s(?!\p{L}))(?=\p{L}))+"
# Addresses in use begin with these four digits; times and ratios don't.
HEX_ADDRESS = (r"(?i:[23][0-9a-f]{3}|f[cde][0-9a-f]{2})(?i:(?::[0-9a-f]{1,4}){7}|(?::[0-9a-f]{1,4}){0,5}:(?::[0-9a-f]{1,4}){1,6}"
               r"|(?::[0-9a-f]{1,4}){2,6}::)(?![\w:])")
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# One alternative per kind; the first that matches at a place is taken.
PATTERNS = {
    "secret": r"(?i:(?:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\"']?)[^\s\"'<>]{8,}+",
    "access_key": r"AKIA[0-9A-Z]{16}\b",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "hex_address": rf"(?<![\w:.]){HEX_ADDRESS}",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\w+(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w.-])\d{3}([.-])\d{3}\1\d{4}(?![\w-])"
             # With blanks only, where no other number stands beside it.
             r"|(?<![\w.-])(?<!\d[ -])(?:[2-9]\d\d [2-9]\d\d|[3689]\d{3}) \d{4}(?![\w-]| \d)",
    "social": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){NUMBERS}",
    "address": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
               # In small letters all groups but the bank's hold digits, as words would fit otherwise.
               r"|(?=[a-z]{2}\d\d(?: ?[a-z0-9]){11})[a-z]{2}\d{2}(?: ?[a-z]{4})?(?: ?(?=[a-z]*\d)[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?\b",
    "name": rf"(?:{MALE_TITLES}|{FEMALE_TITLES})\.? {NAME}(?: {NAME})?",
}
# All kinds begin where no letter or digit stands before them.
PATTERN = r"(?<![\p{L}\p{N}_])(?:" + "|".join(PATTERNS.values()) + ")"
# Every match holds one of these; most texts hold none and are not searched further.
SIGNS = rf"[0-9@=:]|(?=[MHFSDPГ])(?:{MALE_TITLES}|{FEMALE_TITLES})\.? "

GIVEN = {
    "male": "James Robert Thomas Daniel Martin Lukas Paul Felix Antoine Julien Hugo Carlos Diego Pablo Andrés Oliver",
    "female": "Mary Laura Emma Alice Julia Hannah Clara Sophie Camille Louise Elena Lucía Carmen Marta Olivia Nora",
    "male_cyrillic": "Иван Пётр Алексей Дмитрий Николай Сергей Андрей Михаил",
    "female_cyrillic": "Анна Мария Елена Ольга Наталья Ирина Татьяна Вера",
}
# Family names are put together from two parts.
FAMILY = {
    "latin": ("Ash Bern Cald Dorn Elm Farn Gran Hol Ker Lind Mar Nor Oster Pel Ros Sand Tal Ul Ver Wal",
              "berg bury croft dale den ford hart low man mont ner rick sen son stein ton vale well wick wood"),
    "cyrillic": ("Бел Вол Гор Дуб Зим Кал Лес Мор Нов Сад", "аев енко ин иков ов овский ский унов ченко як"),
}
# Names that the lists cannot serve are built from syllables, with an ending of their kind.
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we li du", "cyrillic": "ба де ви го ка ле ми но па ре си то ва зе ли ду"}
# Attempts whose outcomes are hashed at once.
TRIES = 6
ENDINGS = {"given_male": "n", "given_female": "na", "given_male_cyrillic": "н", "given_female_cyrillic": "на",
           "family_latin": "ner", "family_cyrillic": "ков"}


def _stream(seed: Column, letters: str) -> Column:
    """64 keyed characters from an alphabet of 16."""
    return F.translate(F.sha2(seed, 256), "0123456789abcdef", letters)


def _masked(unit: Column, seed: Column, hexadecimal: bool = False) -> Column:
    """The unit with every digit and letter replaced by another of its class, those beyond ASCII by small letters."""
    digits = _stream(seed, "0123456789246813")
    small = _stream(F.concat(seed, F.lit("/a")), "abcdefabcdefabcd" if hexadecimal else "abcdefghkmnprstw")

    def one(c: Column, i: Column) -> Column:
        at = (i % 64 + 1).cast("int")
        return (F.when(c.between("0", "9"), F.substr(digits, at, F.lit(1)))
                .when(c.between("a", "z"), F.substr(small, at, F.lit(1)))
                .when(c.between("A", "Z"), F.upper(F.substr(small, at, F.lit(1))))
                .when(c > "\x7f", F.substr(small, at, F.lit(1))).otherwise(c))

    return F.array_join(F.transform(F.split(unit, ""), one), "")


def _luhn(number: Column) -> Column:
    """The Luhn sum of a text's digits; a multiple of 10 for valid card numbers."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))

    def value(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.transform(digits, value), F.lit(0), lambda total, x: total + x)


def _card(unit: Column, seed: Column) -> Column:
    """Another card number of the same issuer digit and layout with a valid check digit."""
    body = F.concat(F.left(unit, F.lit(1)), F.substr(_masked(unit, seed), F.lit(2), F.length(unit) - 2))
    return F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))


def _address(seed: Column) -> Column:
    parts = [F.conv(F.substring(F.sha2(seed, 256), 1 + 2 * i, 2), 16, 10) for i in range(4)]
    return F.concat_ws(".", *parts)


def _pick(words: str, seed: Column) -> Column:
    names = words.split()
    return F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.xxhash64(seed), F.lit(len(names))) + 1).cast("int"))


def _name(kind: Column, seed: Column, attempt: Column) -> Column:
    """A given or family name; from the third attempt on of ever more syllables, so names never run out."""
    own = F.concat(seed, F.lit("1"))
    chosen = F.lit(None).cast("string")
    for group, words in GIVEN.items():
        chosen = F.when(kind == f"given_{group}", _pick(words, own)).otherwise(chosen)
    for script, (first, last) in FAMILY.items():
        whole = F.concat(_pick(first, own), _pick(last, F.concat(own, F.lit("+"))))
        chosen = F.when(kind == f"family_{script}", whole).otherwise(chosen)

    latin, cyrillic = (F.array(*map(F.lit, SYLLABLES[script].split())) for script in ("latin", "cyrillic"))
    syllables = F.when(kind.endswith("cyrillic"), cyrillic).otherwise(latin)
    ending = reduce(lambda rest, item: F.when(kind == item[0], item[1]).otherwise(rest), ENDINGS.items(), F.lit(""))
    drawn = F.split(F.substr(F.sha2(own, 256), F.lit(1), 2 * attempt - 1), "")
    built = F.initcap(F.concat(F.array_join(F.transform(
        drawn, lambda c: F.element_at(syllables, F.conv(c, 16, 10).cast("int") + 1)), ""), ending))
    return F.when(attempt < 2, chosen).otherwise(built)


def _more(attempt: Column, seed: Column, letters: str) -> Column:
    """Keyed characters to add from the third attempt on, ever more, for units too short to have many surrogates."""
    return F.when(attempt < 2, "").otherwise(F.substr(_stream(F.concat(seed, F.lit("/m")), letters), F.lit(1), attempt))


def surrogate(kind: Column, unit: Column, attempt: Column, key: str) -> Column:
    """The keyed replacement of one unit."""
    seed = F.concat_ws("\x1f", F.lit(key), kind, unit, attempt.cast("string"))
    at = F.instr(unit, "@")
    return (F.when(kind == "secret", F.concat(_masked(unit, seed, hexadecimal=True), _more(attempt, seed, "0123456789abcdef")))
            .when(kind == "access_key", F.concat(F.lit("AKIA"), F.substring(_masked(unit, seed), 5, 16)))
            .when(kind == "email", F.concat(_masked(F.substr(unit, F.lit(1), at - 1), seed), F.lit("@"),
                                            F.lower(F.substring(_stream(F.concat(seed, F.lit("@")), "bcdfghjklmnpqrst"), 1, 8)),
                                            F.lit(".example.org")))
            .when(kind == "card", _card(unit, seed))
            .when(kind == "address", _address(seed))
            .when(kind == "hex_address", F.concat(F.left(unit, F.lit(1)), F.substr(_masked(unit, seed, hexadecimal=True), F.lit(2))))
            .when(kind.startswith("given") | kind.startswith("family"), _name(kind, seed, attempt))
            .when(kind == "phone", F.concat(F.regexp_replace(F.concat(F.regexp_extract(unit, r"^(\+\d{1,3}(?=[ .(-]))?", 0), _masked(
                F.regexp_replace(unit, r"^\+\d{1,3}(?=[ .(-])", ""), seed)), r"^(\+?[ (]*)0", "$12"),
                _more(attempt, seed, "0123456789246813")))
            .otherwise(_masked(unit, seed)))


def _part(before: Column | str, kind: Column | str | None, unit: Column | None) -> Column:
    """A unit with its kind and the text before it that stays; without a unit, only text that stays."""
    text = [c if isinstance(c, Column) else F.lit(c).cast("string") for c in (before, kind, unit)]
    return F.struct(text[0].alias("before"), text[1].alias("kind"), text[2].alias("unit"))


def _cards(run: Column) -> Column:
    """A run of numbers in parts: those with a valid check digit are cards, other numbers stay.

    Tried are the whole run, numbers laid out like cards anywhere in it, and its
    beginning up to each gap, as dates and security codes may stand beside a card.
    """
    starts = [F.regexp_extract(run, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in range(19, 12, -1)]
    tried = F.concat(F.array(F.regexp_extract(run, r"^\d(?:[ -]?\d){12,18}$", 0)), F.regexp_extract_all(run, F.lit(CARD), F.lit(1)),
                     F.filter(F.array(*starts), lambda c: ~c.rlike(r"(?<!\d)\d{1,2}(?!\d)")))
    valid = F.filter(tried, lambda c: (c != "") & (_luhn(c) % 10 == 0))
    # Without any card the pattern matches nowhere.
    pattern = F.concat(F.lit(r"(?<!\d)(?:"), F.array_join(F.concat(valid, F.array(F.lit("(?!)"))), "|"), F.lit(r")(?!\d)"))
    return F.zip_with(F.split(run, pattern, -1), F.regexp_extract_all(run, pattern, F.lit(0)),
                      lambda gap, card: _part(gap, F.when(card.isNotNull(), "card"), card))


def _found(match: Column) -> Column:
    """A match as units with their kinds and the text around them; only text if it is no personal data after all."""
    head = r"^(?i:(?:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\"']?)"
    title = r"^\p{L}+\.? "
    script = F.when(match.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.when(match.rlike(rf"^(?:{FEMALE_TITLES})\b"), "female").otherwise("male")
    given = F.concat(F.lit("given_"), gender, F.when(script == "cyrillic", "_cyrillic").otherwise(""))
    family = F.concat(F.lit("family_"), script)
    words = F.split(F.regexp_replace(match, title, ""), " ")
    shapes = {
        "access_key": match.rlike(r"^AKIA[0-9A-Z]{16}$"), "email": match.contains("@"),
        "address": match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), "social": match.rlike(r"^\d{3}-\d{2}-\d{4}$"),
        "hex_address": match.rlike(rf"^{HEX_ADDRESS}$"),
        "phone": match.rlike(r"^[+(]|^\d{3}([ .-])\d{3}\1\d{4}$|^\d{4} \d{4}$"), "card": match.rlike(r"^[\d -]+$"),
        "account": match.rlike(r"^[A-Za-z]{2}\d\d"),
    }
    kind = reduce(lambda rest, item: F.when(item[1], item[0]).otherwise(rest), reversed(shapes.items()), F.lit("name"))
    secret, value = match.rlike(head), F.regexp_replace(match, head, "")
    titled = F.regexp_extract(match, title, 0)
    # Secrets already masked, such as a row of stars, hold nothing to replace.
    return (F.when(secret & ~value.rlike(r"[\p{L}\p{N}]"), F.array(_part(match, None, None)))
            .when(secret, F.array(_part(F.regexp_extract(match, head, 0), "secret", value)))
            .when(kind == "card", _cards(match))
            .when(kind != "name", F.array(_part("", kind, match)))
            .when(F.size(words) == 1, F.array(_part(titled, family, words[0])))
            .otherwise(F.array(_part(titled, given, words[0]), _part(" ", family, words[1]))))


def _matches(text: Column) -> Column:
    return F.when(text.rlike(SIGNS), F.transform(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), _found))


def _hidden(key: str, *values: Column) -> Column:
    """A keyed hash that stands for some values in stored tables."""
    return F.left(F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit("hidden"), *values), 256), F.lit(32))


def _retries(units: DataFrame, key: str) -> DataFrame | None:
    """Attempt numbers of the units whose first surrogates are not theirs alone; None if there are none.

    ``units`` holds kinds and units, repeated or not. Returned and stored are
    only keyed hashes. Of units that meet in a surrogate, that with the smallest
    hash keeps it.
    """
    kind, unit = F.col("kind"), F.col("unit")
    units = units.distinct().withColumn("id", _hidden(key, kind, unit))
    real, settled, left, attempt = None, None, None, 0
    while True:
        if attempt % TRIES == 0:
            again = units if left is None else units.join(left.select("id"), "id", "left_semi")
            # Hashing costs far more than the units' few bytes suggest, so they are spread by number, not by size.
            again = again.repartition(int(units.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
            left = stored_table(again.select("id", _hidden(key, unit).alias("real"), F.transform(
                F.sequence(F.lit(attempt), F.lit(attempt + TRIES - 1)),
                lambda n: _hidden(key, surrogate(kind, unit, n, key))).alias("tries")), "hashed-units")
            real = left.select(F.col("real").alias("hash")).distinct() if real is None else real
        # One unit for each surrogate goes on to the joins, however many meet in it.
        won = left.groupBy(F.col("tries")[attempt % TRIES].alias("hash")).agg(F.min("id").alias("id")).join(real, "hash", "left_anti")
        if settled is not None:
            won = won.join(settled.select("hash"), "hash", "left_anti")
        won = stored_table(won.select("id", F.lit(attempt).alias("attempt"), "hash"), "hashed-surrogates")
        left = stored_table(left.join(won, "id", "left_anti"), "hashed-collisions")
        settled = won if settled is None else settled.union(won)
        if left.isEmpty():
            return settled.where("attempt > 0").drop("hash") if attempt else None
        attempt += 1


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by surrogates; all columns stay, and ``n_replaced`` is added.

    Found are e-mail and IP addresses, phone, card, account and social security
    numbers, credentials, and names after a title with their other mentions. Card
    numbers count only with a valid check digit. A name has one surrogate within a
    text, also where it is one person's given and another's family name; only a
    given name after titles of both genders has one for each. ``key`` should be
    secret: whoever knows it can test guesses. Texts without such data, null and
    empty texts come out unchanged. Repeated rows are replaced alike, and an
    ``n_replaced`` column of the input is overwritten. An empty table gives an
    empty result.
    """
    # Working columns begin with more underscores than any column of the input.
    mark = "_" * (1 + max(len(c) - len(c.lstrip("_")) for c in docs.columns))
    text_id, tried, found, names, mention, between = (mark + c for c in ("text", "tried", "found", "names", "mention", "between"))
    matches = _matches(F.col("text"))
    each = docs.select(F.explode(F.flatten(matches)).alias("u")).where("u.kind is not null").select("u.kind", "u.unit")
    retries = _retries(each, key)

    attempts = F.lit(None).cast("map<string,int>")
    if retries is not None:
        # Texts are named by their hash: equal texts hold the same units.
        held = docs.select(F.xxhash64("text").alias(text_id), F.explode(F.flatten(matches)).alias("u")).where(
            "u.kind is not null").select(text_id, _hidden(key, F.col("u.kind"), F.col("u.unit")).alias("id")).distinct()
        by_text = stored_table(held.join(retries, "id").groupBy(text_id).agg(F.map_from_entries(F.collect_list(
            F.struct("id", "attempt"))).alias(tried)), "hashed-retries")
        docs = docs.withColumn(text_id, F.xxhash64("text")).join(by_text, text_id, "left").drop(text_id)
        attempts = F.col(tried)

    def new(kind: Column, unit: Column) -> Column:
        return surrogate(kind, unit, F.coalesce(attempts[_hidden(key, kind, unit)], F.lit(0)), key)

    def name_of(unit: Column) -> Column:
        """The surrogate of a name that stands alone or as a family name; as a given name it comes first."""
        return F.array_max(F.filter(F.col(names), lambda n: n["unit"] == unit))["new"]

    def replaced(match: Column) -> Column:
        return F.array_join(F.transform(match, lambda u: F.concat(u["before"], F.when(u["kind"].isNull(), "").when(
            u["kind"].startswith("family"), name_of(u["unit"])).otherwise(new(u["kind"], u["unit"])))), "")

    def renamed(gap: Column) -> Column:
        """Text between matches, with the names found anywhere in the document replaced."""
        parts = F.zip_with(F.split(gap, F.col(mention), -1), F.transform(F.regexp_extract_all(gap, F.col(mention), F.lit(0)), name_of),
                           lambda text, name: F.concat(text, F.coalesce(name, F.lit(""))))
        return F.when(F.col(mention).isNull(), gap).otherwise(F.array_join(parts, ""))

    units = F.filter(F.flatten(found), lambda u: u["kind"].isNotNull())
    own = F.array_distinct(F.transform(F.filter(units, lambda u: u["kind"].rlike("^(given|family)_")),
                                       lambda u: F.struct(u["unit"].alias("unit"), u["kind"].alias("kind"))))
    # In falling order a double name comes before its first part.
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?:"), F.array_join(F.sort_array(F.col(names)["unit"], asc=False), "|"),
                       F.lit(r")(?![\p{L}\p{N}_])"))
    joined = F.array_join(F.zip_with(F.transform(between, renamed), F.transform(found, replaced),
                                     lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    mentions = F.when(F.col(mention).isNull(), 0).otherwise(
        F.aggregate(between, F.lit(0), lambda n, gap: n + F.regexp_count(gap, F.col(mention))))
    return (docs.withColumn(found, matches)
            .withColumn(names, F.transform(own, lambda u: F.struct(
                # "given" sorts after "family".
                u["unit"].alias("unit"), u["kind"].alias("kind"), new(u["kind"], u["unit"]).alias("new"))))
            .withColumn(mention, F.when(F.size(names) > 0, pattern))
            .withColumn(between, F.when(F.size(found) > 0, F.split(F.col("text"), PATTERN, -1)))
            .withColumn("text", F.when(F.size(found) > 0, joined).otherwise(F.col("text")))
            .withColumn("n_replaced", F.coalesce(F.size(units) + mentions, F.lit(0)))
            .drop(found, tried, names, mention, between))
