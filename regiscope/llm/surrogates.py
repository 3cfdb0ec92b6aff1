"""Replace personal data in texts by keyed surrogates of the same kind.

Found are e-mail addresses, phone and card numbers, national numbers, IPv4
addresses, access keys and names that follow a form of address. Where such a name
stands alone elsewhere in the document, it is replaced too. A surrogate
depends only on the secret key and on what it replaces, so one person or number
stays one throughout the corpus (also when written in capitals or with other
separators). It keeps the format: digits stay digits in the same places, a card
number that passed its checksum still does, and a name keeps gender and script.

Two different originals must not share a surrogate, and no surrogate may equal
an original found anywhere. All distinct originals are therefore checked
together, and those that collide are drawn again until none is left.

All of it is DataFrame expressions; documents are joined with the surrogates
of their own entities only.

Defined results: null texts stay null, texts without personal data stay as they
are, every other column is kept. Repeated and null ids are allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.sources.sinks import materialise

_FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|Госпожа|г-жа"
_MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Господин|г-н"
_OTHER_TITLES = "Dr|Doctor|Prof|Professor|Доктор|Профессор"
_TITLE = rf"(?:{_FEMALE_TITLES}|{_MALE_TITLES}|{_OTHER_TITLES})\.? "
# Every part has a greatest length, so no text takes the matcher more than linear time or a deep stack. An
# address has 64 characters before the @ at most, and behind it up to 127 parts of up to 63.
_EMAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,126}+"
_IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.{0,9}\d)"
_SECRET = (
    r"(?:[0-9a-f]{32,999}+|[0-9A-F]{32,999}+|AKIA[0-9A-Z]{16}|(?:sk|pk|ghp|gho|xoxb|xoxp)[-_][A-Za-z0-9_-]{16,999})(?![\p{L}\d])"
)
_NAME = rf"{_TITLE}\p{{Lu}}[\p{{L}}'-]+(?: (?!{_TITLE}|{_EMAIL}|{_SECRET})\p{{Lu}}[\p{{L}}'-]+)?"
# National numbers and phone numbers without a prefix.
_HYPHENATED = r"\d{3}-\d{2,3}-\d{4}(?!\d)"
_FOURS = r"\d{4}(?:[ -]\d{4}){3}"
_OTHER_CARD = r"(?:\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\p{L}\d])"
# Phone and card numbers may hold blanks, but do not go on where something else to replace begins.
# In a row of groups of four digits, the last sixteen digits are the card.
_GOES_ON = rf"(?! (?:{_EMAIL}|{_IPV4}|{_SECRET}|{_HYPHENATED}|{_OTHER_CARD}|{_FOURS}(?: {_FOURS}){{0,9}}(?![ -]?\d{{4}}(?!\d))(?!\d)))"
_CARD = rf"(?:{_FOURS}(?:{_GOES_ON}[ -]\d{{1,3}})?(?![\p{{L}}\d])|{_OTHER_CARD}|\d(?:{_GOES_ON}[ -]?\d){{12,18}}(?![\p{{L}}\d]))"
_GROUP = rf"{_GOES_ON}[ .-]?\d{{2,4}}"
_PHONE = (
    r"(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\(\d{3}\) ?\d{3}-\d{4}"
    rf"|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?\d{{2,4}}{_GROUP}|\d{{2,4}}[ .-]?\d{{2,4}})(?:{_GROUP}){{0,3}})(?!\d)"
)
#: Everything that is replaced. It may not start inside a word or number.
ENTITY = rf"(?<![\p{{L}}\p{{N}}_])(?:{_EMAIL}|{_IPV4}|{_SECRET}|{_HYPHENATED}(?!-\d)|{_CARD}|{_PHONE}|{_HYPHENATED}|{_NAME})"

# Names to draw from, by script and gender; more distinct originals get hyphenated names.
_GIVEN = {
    ("latin", "female"): "Anna Clara Elena Julia Laura Maria Nora Sofia".split(),
    ("latin", "male"): "Adrian Daniel Felix Julian Leon Martin Oscar Victor".split(),
    ("latin", "any"): "Alex Andrea Dominique Jamie Kim Noa Robin Sascha".split(),
    ("cyrillic", "female"): "Анна Вера Елена Ирина Мария Нина Ольга София".split(),
    ("cyrillic", "male"): "Андрей Борис Виктор Иван Лев Максим Олег Павел".split(),
    ("cyrillic", "any"): "Валя Женя Паша Саша Слава Шура".split(),
}
_FAMILY = {
    "latin": "Arden Barlow Castell Dorn Elster Falk Gerard Hollis Ibarra Keller Linden Moreau Norden Palmer Rivas Winter".split(),
    "cyrillic": "Белых Гринько Долгих Зимних Коваль Лысенко Мельник Седых Ткач Черных Шевчук Юрченко".split(),
}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _passes_luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def _kind(mention: Column) -> Column:
    """The kind of a mention; numbers are told apart by their separators and length."""
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(rf"^(?:{_NAME})$"), "name")
        .when(mention.rlike(r"^\d+(\.\d+){3}$"), "ipv4")
        .when(mention.rlike(r"^[\d ()+.-]+$"), "number")
        .otherwise("secret")
    )


def _script(word: Column) -> Column:
    return F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")


def _parts(mention: Column) -> Column:
    """The originals in a mention, as (kind, value): a name has a family name and perhaps a given name."""
    kind = _kind(mention)
    value = (
        F.when(kind == "email", F.lower(mention)).when(kind == "number", _digits(mention)).otherwise(mention)
    )
    words = F.split(mention, " ")
    titled = lambda titles: mention.rlike(rf"^(?:{titles})\b")
    gender = F.when(titled(_FEMALE_TITLES), "female").when(titled(_OTHER_TITLES), "any").otherwise("male")
    part = lambda k, v: F.struct(k.alias("kind"), v.alias("value"))
    family = part(F.concat(F.lit("family "), _script(mention)), F.initcap(F.element_at(words, -1)))
    given = part(F.concat(F.lit("given "), _script(mention), F.lit(" "), gender), F.initcap(F.get(words, F.lit(1))))
    return F.when(kind != "name", F.array(part(kind, value))).when(F.size(words) > 2, F.array(family, given)).otherwise(F.array(family))


def _stream(key: str, size: Column) -> Column:
    """Keyed pseudo-random hexadecimal digits, two for each of ``size`` characters."""
    blocks = F.sequence(F.lit(0), F.floor(size / 32).cast("int"))
    seed = lambda b: F.concat_ws("\x1f", F.lit(key), "kind", "value", F.col("attempt").cast("string"), b.cast("string"))
    return F.array_join(F.transform(blocks, lambda b: F.sha2(seed(b), 256)), "")


def _number_at(stream: Column, place: Column | int, digits: int = 2) -> Column:
    place = F.lit(place) if isinstance(place, int) else place
    return F.conv(F.substr(stream, place * 2 + 1, F.lit(digits)), 16, 10).cast("long")


def _pick(choices: str, number: Column) -> Column:
    return F.substr(F.lit(choices), (number % len(choices)).cast("int") + 1, F.lit(1))


def _same_classes(text: Column, stream: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """``text`` with each letter and digit replaced by one of the same class."""

    def swap(i: Column) -> Column:
        char, number = F.substr(text, i + 1, F.lit(1)), _number_at(stream, i)
        return (
            F.when(char.rlike(r"\d"), _pick("0123456789", number))
            .when(char.rlike(r"\p{Lu}"), _pick(letters.upper(), number))
            .when(char.rlike(r"\p{L}"), _pick(letters, number))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.sequence(F.lit(0), F.length(text) - 1), swap), "")


def _surrogate(key: str) -> Column:
    """The surrogate for columns ``kind``, ``value`` and ``attempt``."""
    kind, value = F.col("kind"), F.col("value")
    stream = _stream(key, F.length(value))
    local, ending = F.substring_index(value, "@", 1), F.substring_index(value, ".", -1)
    email = F.concat(
        _same_classes(local, stream),
        F.lit("@mail"),
        (_number_at(stream, 24, 8) % 10_000).cast("string"),
        F.lit(".example."),
        F.when(ending.isin("com", "org", "net"), ending).otherwise("com"),
    )
    drawn = F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(_same_classes(value, stream), F.lit(2), F.length(value) - 1))
    body = F.substr(drawn, F.lit(1), F.length(value) - 1)
    checked = F.filter(F.array(*(F.lit(str(d)) for d in range(10))), lambda d: _passes_luhn(F.concat(body, d)))
    number = F.when((F.length(value) >= 13) & _passes_luhn(value), F.concat(body, F.get(checked, F.lit(0)))).otherwise(drawn)
    ipv4 = F.concat_ws(".", *((_number_at(stream, i, 4) % (223 if i == 0 else 254) + 1).cast("string") for i in range(4)))
    fixed = F.regexp_extract(value, "^(AKIA|[a-z]+[-_])", 1)
    rest = F.substr(value, F.length(fixed) + 1, F.length(value))
    secret = F.concat(
        fixed, F.when(value.rlike("^[0-9a-fA-F]+$"), _same_classes(rest, stream, "abcdef")).otherwise(_same_classes(rest, stream))
    )
    parts = F.sequence(F.lit(0), F.col("attempt"))

    def name(choices: list[str]) -> Column:
        options = F.array(*map(F.lit, choices))
        return F.array_join(F.transform(parts, lambda i: F.get(options, (_number_at(stream, i % 16, 8) % len(choices)).cast("int"))), "-")

    names = [(f"family {s}", some) for s, some in _FAMILY.items()] + [(f"given {s} {g}", some) for (s, g), some in _GIVEN.items()]
    known = F.when(kind == "email", email).when(kind == "number", number).when(kind == "ipv4", ipv4).when(kind == "secret", secret)
    return reduce(lambda chain, named: chain.when(kind == named[0], name(named[1])), names, known)


def assign_surrogates(originals: DataFrame, key: str) -> DataFrame:
    """Rows (kind, value, surrogate) for distinct rows (kind, value), without collisions."""
    now = originals.select("kind", "value", F.lit(0).alias("attempt"))
    while True:
        drawn = materialise(now.withColumn("surrogate", _surrogate(key)))
        owners = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"))
        taken = drawn.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        judged = (
            drawn.join(owners, ["kind", "surrogate"])
            .join(taken, ["kind", "surrogate"], "left")
            .withColumn("again", F.col("taken").isNotNull() | (F.col("owner") != F.col("value")))
        )
        if judged.filter("again").isEmpty():
            return drawn.select("kind", "value", "surrogate")
        now = judged.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _rendered(mention: Column, known: Column) -> Column:
    """A mention with its parts replaced by the surrogates in the map ``known``, in the mention's own format."""
    parts, kind = _parts(mention), _kind(mention)
    find = lambda i: F.element_at(known, F.concat(F.get(parts, F.lit(i))["kind"], F.lit(":"), F.get(parts, F.lit(i))["value"]))
    digits_before = lambda i: F.length(_digits(F.substr(mention, F.lit(1), i)))
    number = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(mention)),
            lambda i: F.when(F.substr(mention, i, F.lit(1)).rlike(r"\d"), F.substr(find(0), digits_before(i), F.lit(1))).otherwise(
                F.substr(mention, i, F.lit(1))
            ),
        ),
        "",
    )
    name = F.concat_ws(" ", F.substring_index(mention, " ", 1), F.when(F.size(parts) > 1, find(1)), find(0))
    plain = F.when(kind == "name", name).otherwise(find(0))
    # Only e-mail addresses are found regardless of case, so only they need to be put back in capitals.
    shouted = (kind == "email") & (mention == F.upper(mention)) & (mention != F.lower(mention))
    return F.when(kind == "number", number).when(shouted, F.upper(plain)).otherwise(plain)


def _without_bare_names(text: Column, names: Column, pattern: Column) -> Column:
    """``text`` with all that ``pattern`` finds replaced by the surrogates in ``names``."""
    swapped = F.transform(
        F.regexp_extract_all(text, pattern, F.lit(0)), lambda word: F.get(F.filter(names, lambda n: n["value"] == F.initcap(word)), F.lit(0))["surrogate"]
    )
    return F.array_join(F.zip_with(F.split(text, pattern, -1), swapped, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _free_name(table: DataFrame, name: str) -> str:
    """``name`` with underscores until no column of ``table`` has it."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; columns and rows stay as they are."""
    text = F.col(text_col)
    row_key = F.coalesce(F.col(id_col).cast("string"), F.md5(text))
    mentions = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    found = materialise(
        docs.select(row_key.alias("row_key"), F.explode(mentions).alias("mention"))
        .select("row_key", F.explode(_parts(F.col("mention"))).alias("part"))
        .select("row_key", "part.kind", "part.value")
        .distinct()
    )
    surrogates = assign_surrogates(found.select("kind", "value").distinct(), key)
    entry = F.struct(F.concat("kind", F.lit(":"), "value"), "surrogate")
    own, owner, names, pattern = (_free_name(docs, name) for name in ("known", "owner", "names", "pattern"))
    is_name = F.col("kind").rlike("^(family|given) ")
    known = (
        found.join(surrogates, ["kind", "value"])
        .groupBy(F.col("row_key").alias(owner))
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias(own),
            F.array_sort(F.collect_list(F.when(is_name, F.struct("value", "surrogate")))).alias(names),
        )
    )
    bare = F.concat(F.lit(r"(?<![\p{L}\p{N}_-])(?:"), F.array_join(F.col(names)["value"], "|"), F.lit(r")(?![\p{L}\p{N}_-])"))
    known = known.withColumn(pattern, F.when(F.size(names) > 0, bare))
    parts = F.split(text, ENTITY, -1)
    between = F.when(F.col(pattern).isNull(), parts).otherwise(
        F.transform(parts, lambda part: _without_bare_names(part, F.col(names), F.col(pattern)))
    )
    swapped = F.transform(mentions, lambda m: _rendered(m, F.col(own)))
    joined = F.array_join(F.zip_with(between, swapped, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return (
        docs.join(known, row_key == F.col(owner), "left")
        .withColumn(text_col, F.when(F.col(own).isNull(), text).otherwise(joined))
        .select(*docs.columns)
    )
