"""Replacing personal data by surrogates of the same kind and form.

Every detected entity gets a made-up one: an e-mail address of the same shape, a phone
number with the same country code and punctuation, a card number with a valid check digit,
a name of the same gender and script.  A secret key decides which.  One entity has the same
surrogate wherever it stands and however it is punctuated, and two entities never share
one: all surrogates of a table are compared, and those that collide, or that equal a real
entity, are drawn again.

A number counts as a card's only if its check digit is right.

A name is found by its title.  The same text's other mentions of the full name or of the
family name alone are replaced too.  A family name has one surrogate, with or without a
given name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.textarrays import fresh_name
from agora.runtime import materialize
from agora.sources import read_table

_LATIN_NAME = r"\p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+){0,2}"

#: A pattern that fits nowhere.
_NOTHING = "(?!)"


@dataclass(frozen=True)
class Kind:
    """A kind of entity: how it is found, and which parts at its ends stay as they are."""

    pattern: str
    head: str = "^"
    tail: str = "$"


KINDS = {
    "email": Kind(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", tail=r"\.[A-Za-z]+$"),
    "ip": Kind(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
    # 19 digits only in one piece: three digits after a spaced number are often its security code
    "card": Kind(
        r"(?<!\d)(?=\d{4}([ -]?))(?:3[47]\d\d\1(?:\d{6}\1\d{5}|\d{4}\1\d{4}\1\d{3})|3(?:0[0-5]|[689]\d)\d\1\d{6}\1\d{4}"
        r"|(?:[3-6]\d{3}|2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720))\1\d{4}\1\d{4}\1\d{4}|4\d{12}|[4-6]\d{18})(?!\d)",
        head=r"^(?:2\d{3}|3\d\d|\d)",
    ),
    "phone": Kind(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
        head=r"^\+\d{1,3}(?=\D)[ .-]?",
    ),
    "access_key": Kind(r"\bAKIA[0-9A-Z]{16}\b", head="^AKIA"),
    "secret": Kind(
        r"(?i:\b(?:password|passwd|secret|token|api_?key)\s{0,2}[=:]\s{0,2}[\"']?)[A-Za-z0-9_/+-]{8,}",
        head=r"(?i)^\w+\s{0,2}[=:]\s{0,2}[\"']?",
    ),
    "man": Kind(rf"\b(?:Mr\.?|Herr|Monsieur|Señor) {_LATIN_NAME}|господин {_LATIN_NAME}", head=r"^\S+ "),
    "woman": Kind(rf"\b(?:Mrs\.?|Ms\.?|Miss|Frau|Madame|Señora) {_LATIN_NAME}|госпожа {_LATIN_NAME}", head=r"^\S+ "),
}

#: Given names by kind and script.
GIVEN_NAMES = {
    ("man", "latin"): ("Adam", "Bruno", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon"),
    ("woman", "latin"): ("Alice", "Clara", "Emma", "Helen", "Julia", "Laura", "Nina", "Sara"),
    ("man", "cyrillic"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"),
    ("woman", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"),
}
#: Syllables that family names are made of, by script.
SYLLABLES = {
    "latin": ("ba", "den", "fer", "gol", "hart", "kin", "lo", "mar", "nes", "rin", "sol", "ter", "vel", "win", "zan", "mer"),
    "cyrillic": ("бе", "вол", "гор", "дан", "зор", "кал", "лим", "мар", "нов", "рат", "сол", "тем", "фад", "чер", "шал", "яр"),
}


def _numbered(pattern: str, groups: int) -> str:
    """A pattern whose back-references count ``groups`` groups before it."""
    return pattern.replace(r"\1", rf"\{groups + 1}")


def entity_pattern(card: str = KINDS["card"].pattern) -> str:
    """One pattern for all kinds; where several fit, the first of `KINDS` counts.

    ``card`` is what to take for a card number: by default all that look like one."""
    parts, groups = [], 0
    for name, kind in KINDS.items():
        pattern = card if name == "card" else kind.pattern
        parts.append(_numbered(pattern, groups))
        groups += r"\1" in pattern
    # letters inside a word begin nothing, which most places of a text fail at once
    return rf"(?:(?=[0-9+(])|(?<![A-Za-z0-9]))(?:{'|'.join(parts)})"


def _check_digit(front: Column) -> Column:
    """The last digit of a card number, given all before it: it makes the sum of all, every
    other one doubled, a multiple of 10."""
    digits = F.regexp_extract_all(F.reverse(front), F.lit(r"\d"), F.lit(0))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.try_cast("int") * 2 - F.when(d.try_cast("int") > 4, 9).otherwise(0)).otherwise(d.try_cast("int")))
    return F.pmod(-F.aggregate(weighed, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string")


def _cards(text: Column) -> Column:
    """The card numbers of a text, also those that begin inside what only looks like one."""
    alike = F.regexp_extract_all(text, F.lit(f"(?=({_numbered(KINDS['card'].pattern, 1)}))"), F.lit(1))
    return F.filter(F.array_distinct(alike), lambda c: _check_digit(F.substring(c, F.lit(1), F.length(c) - 1)) == F.right(c, F.lit(1)))


def _title_pattern() -> str:
    return f"^(?:{KINDS['man'].pattern}|{KINDS['woman'].pattern})$"


def _names(found: Column) -> Column:
    """The full and family names of the titled names among a text's entities, each with the
    titled name that it stands for."""
    titled = F.array_distinct(F.filter(found, lambda e: e.rlike(_title_pattern())))

    def mentions(entity: Column) -> Column:
        title, name = F.regexp_extract(entity, r"^\S+ ", 0), F.regexp_replace(entity, r"^\S+ ", "")
        family = F.substring_index(name, " ", -1)
        return F.array(*(F.struct(n.alias("name"), F.concat(title, n).alias("titled")) for n in (name, family)))

    return F.flatten(F.transform(titled, mentions))


def _pattern_with(cards: Column, names: Column) -> Column:
    """The pattern of all entities, with these card numbers and names as whole words."""
    before, after = entity_pattern("CARDS").split("CARDS")
    # of names that begin alike, the longest comes first
    known = F.array_join(F.sort_array(F.array_distinct(names["name"]), asc=False), "|")
    numbers = F.when(F.size(cards) > 0, F.concat(F.lit(r"(?<!\d)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d)"))).otherwise(_NOTHING)
    words = F.when(F.size(names) > 0, F.concat(F.lit(r"|(?<![\p{L}\p{N}])(?:"), known, F.lit(r")(?![\p{L}\p{N}])"))).otherwise("")
    return F.concat(F.lit(before), numbers, F.lit(after), words)


def _by_kind(kind: Column, values: dict[str, Column], default: Column) -> Column:
    out = default
    for name, value in values.items():
        out = F.when(kind == name, value).otherwise(out)
    return out


def _may_hold_entity(text: Column) -> Column:
    """A quick look for what every entity has: a digit, an at sign, a title or a label."""
    signs = ("AKIA", "Mr", "Ms", "Miss", "Herr ", "Frau ", "Monsieur ", "Madame ", "Señor", "господин ", "госпожа ", "=")
    out = text.rlike("[0-9@]")
    for sign in signs:
        out |= text.contains(sign)
    return out | text.contains(":") & text.rlike(r"(?i)\b(?:password|passwd|secret|token|api_?key)\s{0,2}:")


def _core(kind: Column, body: Column, scope: Column) -> Column:
    """What an entity is, without case and punctuation."""
    separators = F.when(kind.isin("ip", "email"), r"\s").otherwise(r"[\s.()-]")
    return F.concat_ws(":", kind, F.lower(F.regexp_replace(body, separators, F.lit(""))), F.lower(scope))


def _described(entities: DataFrame) -> DataFrame:
    """Split ``entity`` into ``head``, ``body`` and ``tail``, of which only the body is
    replaced, with its ``kind`` and its ``core``.

    A name has a row for its given names, if any, and one for its family name, in the order
    of ``part``.  Given names are told apart within a family name, their ``scope``."""
    entity, kind = F.col("entity"), F.lit(None).cast("string")
    for name, k in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{k.pattern})$"), name).otherwise(kind)
    # look-arounds of a pattern can fail on the entity alone, which then counts as a secret
    named = entities.withColumn("kind", F.coalesce(kind, F.lit("secret")))
    end = lambda side: _by_kind(F.col("kind"), {n: F.regexp_extract("entity", getattr(k, side), 0) for n, k in KINDS.items()}, F.lit(""))
    ends = named.withColumn("head", end("head")).withColumn("tail", end("tail"))
    size = F.length("entity") - F.length("head") - F.length("tail")
    body = ends.withColumn("body", F.substring("entity", F.length("head") + 1, size))
    family = F.substring_index("body", " ", -1)
    given = F.regexp_extract("body", "^(.*) ", 1)
    part = lambda kind, head, body, scope: F.struct(kind.alias("kind"), head.alias("head"), body.alias("body"), scope.alias("scope"))
    kind, head, none = F.col("kind"), F.col("head"), F.lit("")
    is_name = kind.isin("man", "woman")
    parts = (
        F.when(is_name & (given != ""), F.array(part(kind, head, given, family), part(F.lit("family"), none, family, none)))
        .when(is_name, F.array(part(F.lit("family"), head, family, none)))
        .otherwise(F.array(part(kind, head, F.col("body"), F.col("tail"))))
    )
    split = body.select("entity", "tail", F.posexplode(parts).alias("part", "p")).select("entity", "tail", "part", "p.*")
    return split.withColumn("core", _core(F.col("kind"), F.col("body"), F.col("scope")))


def _surrogate(key: str) -> Column:
    """The new body of a described entity in its draw number ``draw``."""
    number = lambda place, below: F.pmod(F.xxhash64(F.lit(key), "core", "draw", place), F.lit(below)).cast("int")
    pick = lambda values, place: F.element_at(F.array(*map(F.lit, values)), number(place, len(values)) + 1)
    body = F.col("body")
    is_hex = body.rlike("^[0-9a-f]+$")

    def drawn(char: Column, index: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(body, F.lit(1), index), r"[\s.()-]", ""))
        return (
            F.when(char.rlike("[0-9]"), number(place, 10).cast("string"))
            .when(char.rlike("[a-z]"), F.char(97 + F.when(is_hex, number(place, 6)).otherwise(number(place, 26))))
            .when(char.rlike("[A-Z]"), F.char(65 + number(place, 26)))
            .otherwise(char)
        )

    shaped = F.array_join(F.transform(F.split(body, "(?!^)"), drawn), "")
    # where a form has no free value left, it grows by a character with each further draw
    more = F.greatest(F.col("draw") - 2, F.lit(0))
    is_number = body.rlike("^[^A-Za-z]*[0-9][^A-Za-z]*$")
    extra = lambda i: F.when(is_number, number(-i, 10).cast("string")).otherwise(F.char(97 + number(-i, 6)))
    grown = F.when(more > 0, F.concat(shaped, F.array_join(F.transform(F.sequence(F.lit(1), more), extra), ""))).otherwise(shaped)
    address = F.array_join(F.transform(F.split(body, r"\."), lambda _, i: (number(i, 254) + 1).cast("string")), ".")

    front = F.substring(shaped, F.lit(1), F.length(shaped) - 1)
    card = F.concat(front, _check_digit(F.concat("head", front)))

    def by_script(of) -> Column:
        return F.when(body.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))

    def syllables(script: str, count: Column) -> Column:
        places = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
        return F.array_join(F.transform(places, lambda i: pick(SYLLABLES[script], i)), "")

    # given names that collide grow by a syllable with each draw
    given = lambda kind: by_script(lambda script: F.concat(pick(GIVEN_NAMES[kind, script], F.lit(0)), syllables(script, F.col("draw"))))
    family = by_script(lambda script: F.initcap(syllables(script, 3 + F.col("draw"))))
    new = {"ip": address, "card": card, "man": given("man"), "woman": given("woman"), "family": family}
    return _by_kind(F.col("kind"), new, grown)


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate`` for all entities of a table, each once.

    Entities with one core draw together.  Where surrogates of several cores agree in their
    own cores, all but the first core draw again, as do those that hit a real entity.
    """
    drawn = materialize(_described(entities.distinct()).withColumn("draw", F.lit(0)), "entities")
    real = drawn.select("core").distinct()
    while True:
        made = materialize(drawn.withColumn("new", _surrogate(key)), "surrogates")
        cores = made.select(F.col("core").alias("from"), _core(F.col("kind"), F.col("new"), F.col("scope")).alias("core")).distinct()
        shared = cores.groupBy("core").agg(F.min("from").alias("first"), F.max("from").alias("last")).where("first < last")
        losers = cores.join(shared, "core").where(F.col("from") != F.col("first")).select("from")
        losers = materialize(losers.union(cores.join(real, "core", "left_semi").select("from")).distinct(), "losers")
        if losers.isEmpty():
            parts = F.array_sort(F.collect_list(F.struct("part", F.concat("head", "new", "tail").alias("text"))))
            return made.groupBy("entity").agg(F.array_join(parts["text"], " ").alias("surrogate"))
        lost = losers.select(F.col("from").alias("core"), F.lit(1).alias("lost"))
        drawn = made.drop("new").join(lost, "core", "left")
        drawn = drawn.withColumn("draw", F.col("draw") + F.coalesce("lost", F.lit(0))).drop("lost")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with surrogates in ``text``, and the name of an added column that counts the
    entities of each row.

    All rows and other columns stay, and texts without an entity are unchanged, null ones
    too.  Only rows with what looks like an entity are shuffled.
    """
    found, row, made, names, cards = (fresh_name(docs, n) for n in ("entities", "row_key", "replacements", "names", "cards"))
    pattern = entity_pattern(_NOTHING)
    has_entity = F.coalesce(_may_hold_entity(F.col(text)) & F.col(text).rlike(entity_pattern()), F.lit(False))
    clean = docs.where(~has_entity)
    dirty = docs.where(has_entity).withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).withColumn(row, F.xxhash64(text))
    dirty = dirty.withColumn(names, _names(F.col(found))).withColumn(cards, _cards(F.col(text)))
    # texts with names or cards have a pattern of their own
    special, own = F.size(names) + F.size(cards) > 0, _pattern_with(F.col(cards), F.col(names))
    dirty = dirty.withColumn(found, F.when(special, F.regexp_extract_all(text, own, F.lit(0))).otherwise(F.col(found)))
    dirty = materialize(dirty, "texts-with-entities")
    held = dirty.select(F.col(row).alias("row"), F.col(names).alias("names"), F.explode(F.array_distinct(found)).alias("mention"))
    titled = F.get(F.filter("names", lambda n: n["name"] == F.col("mention")), F.lit(0))["titled"]
    held = held.select("row", "mention", F.coalesce(titled, "mention").alias("entity")).distinct()
    table = surrogates(held.select("entity"), key)
    # a mention without its title gets the surrogate without it
    title = F.length("entity") - F.length("mention")
    new = F.substring("surrogate", title + 1, F.length("surrogate"))
    maps = held.join(table, "entity").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("mention", new))).alias(made))
    joined = dirty.join(maps.withColumnRenamed("row", row), row, "left")
    gaps = F.when(special, F.split(text, own, -1)).otherwise(F.split(text, pattern, -1))
    new = F.transform(F.col(found), lambda e: F.element_at(F.col(made), e))
    pieces = F.zip_with(gaps, new, lambda gap, entity: F.concat(gap, F.coalesce(entity, F.lit(""))))
    replaced = joined.withColumn(text, F.array_join(pieces, ""))
    counted = replaced.select(*docs.columns, F.size(found).alias(found))
    return counted.unionByName(clean.withColumn(found, F.lit(0))), found


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "change me") -> DataFrame:
    """All ``documents`` with surrogates for personal data: ``doc_id``, ``text`` and
    ``n_entities``.  Use a secret ``key`` of your own."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced, count = replace_personal_data(docs, key)
    return replaced.withColumnRenamed(count, "n_entities")
