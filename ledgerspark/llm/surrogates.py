"""Personal data replaced by keyed surrogates of the same kind.

E-mail addresses, telephone numbers, payment card numbers, IPv4 addresses and
personal names are found by one pattern. Every distinct entity of the corpus
draws a surrogate from a secret key: digits stay digits, letters become
letters of the same script, punctuation and case stay, and a first name
becomes another of the same gender and script. All mentions of an entity get
the same surrogate. An entity whose surrogate is already taken, or occurs in
the corpus as a real entity, draws again, so distinct entities stay distinct.
Where short entities run out of surrogates of their own length, later draws are
longer, so that every entity gets one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.skew import attach_by_key
from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import table_path

# First names by gender and script; each finds names and replaces others of its list.
FIRST_NAMES = {
    "female Latin": ["Anna", "Maria", "Laura", "Emma", "Julia", "Sophie", "Claire", "Lucia", "Carmen", "Helen", "Alice", "Ingrid"],
    "male Latin": ["John", "Peter", "Thomas", "Michael", "Hans", "Pierre", "Carlos", "Pablo", "David", "James", "Robert", "Lukas"],
    "female Cyrillic": ["Анна", "Мария", "Ольга", "Елена", "Наталья", "Ирина", "Светлана", "Татьяна"],
    "male Cyrillic": ["Иван", "Сергей", "Дмитрий", "Алексей", "Андрей", "Михаил", "Николай", "Павел"],
}
VOWELS = {"Latin": "aeiou", "Cyrillic": "аеиоу"}
CONSONANTS = {"Latin": "bcdfghklmnprstvz", "Cyrillic": "бвгдзклмнпрст"}

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
# International numbers, also in pairs of digits, and national ones with the area code in brackets.
PHONE = (r"\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3,4}[ -]?\d{3,4}(?!\d)|\+\d{1,3} \d(?: \d\d){4}(?!\d)"
         r"|(?<![\p{L}\d])\(\d{2,5}\) ?\d{3,4}[ -]?\d{3,5}(?!\d)")
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
CARD = r"(?<![\p{L}\d])(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?![\p{L}\d])"
NAME = rf"(?<!\p{{L}})(?:{'|'.join(n for names in FIRST_NAMES.values() for n in names)}) \p{{Lu}}\p{{Ll}}+"
ENTITY = "|".join((EMAIL, PHONE, ADDRESS, CARD, NAME))
SEPARATED = r"^[+(\d][\d ()-]+$"
# Draws of an entity's own length before longer ones.
SHORT_DRAWS = 3


def kind_of(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.rlike(r"^[+(]"), "phone")
            .when(entity.rlike(r"^\d+\."), "address").when(entity.rlike(r"^\d"), "card").otherwise("name"))


def canonical(entity: Column) -> Column:
    """One spelling for all mentions: lower case, and numbers without separators."""
    return F.when(entity.rlike(SEPARATED), F.regexp_replace(entity, "[ ()-]", "")).otherwise(F.lower(entity))


def _pick(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), (F.pmod(number, F.lit(len(letters))) + 1).cast("int"), F.lit(1))


def _letters(seed: Column, text: Column, keep_from: Column, keep_to: Column) -> Column:
    """``text`` with drawn digits and letters, but for the places before keep_from and after keep_to."""

    def drawn(i: Column) -> Column:
        old, number = F.substring(text, i, F.lit(1)), F.xxhash64(seed, i)

        def letter(script: str) -> Column:
            return F.when(i % 2 == 0, _pick(VOWELS[script], number)).otherwise(_pick(CONSONANTS[script], number))

        return (F.when((i < keep_from) | (i > keep_to), old).when(old.rlike(r"\d"), _pick("0123456789", number))
                .when(old.rlike(r"\p{IsCyrillic}"), letter("Cyrillic")).when(old.rlike(r"\p{L}"), letter("Latin"))
                .otherwise(old))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), drawn), "")


def _with_check_digit(card: Column) -> Column:
    """``card`` with its last digit set so that the card check (Luhn) holds."""
    body = F.substring(card, F.lit(1), F.length(card) - 1)

    def value(digit: Column, i: Column) -> Column:
        # Every second digit counts twice, the one beside the check digit first; of two-digit results the digits are added.
        n = digit.cast("int")
        return F.when((F.length(card) - i) % 2 == 0, n * 2 - F.when(n > 4, 9).otherwise(0)).otherwise(n)

    digits = F.regexp_extract_all(body, F.lit(r"\d"), F.lit(0))
    total = F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def draw(entity: Column, kind: Column, key: str, attempt: int) -> Column:
    """The surrogate of a canonical entity at the given attempt."""
    surplus = max(0, attempt + 1 - SHORT_DRAWS)
    entity = (F.when(kind == "email", F.concat(F.lit("a" * surplus), entity))
              .when(kind == "phone", F.concat(entity, F.lit("0" * surplus)))
              .when(kind == "name", F.concat(entity, F.repeat(F.right(entity, F.lit(1)), F.lit(surplus)))).otherwise(entity))
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, F.lit(str(attempt))), 256)
    end = F.length(entity)
    domain = F.length(F.regexp_extract(entity, r"\.[^.]+$", 0))
    # An octet of three digits starts with 1, one of two digits not with 0, so that the address stays valid.
    address = F.regexp_replace(F.regexp_replace(_letters(seed, entity, F.lit(1), end), r"\b\d(\d\d)\b", "1$1"),
                               r"\b0(\d)\b", "1$1")
    if surplus:
        # Few addresses have as few digits as 1.2.3.4; later draws are from all of them.
        address = F.concat_ws(".", *[F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1 for i in range(4)])
    first, last = F.split_part(entity, F.lit(" "), F.lit(1)), F.split_part(entity, F.lit(" "), F.lit(2))
    other = None
    for names in FIRST_NAMES.values():
        known = [n.lower() for n in names]
        choice = F.element_at(F.array(*map(F.lit, known)), (F.pmod(F.xxhash64(seed), F.lit(len(known))) + 1).cast("int"))
        other = F.when(first.isin(known), choice) if other is None else other.when(first.isin(known), choice)
    return (F.when(kind == "email", _letters(seed, entity, F.lit(1), end - domain))
            .when(kind == "phone", _letters(seed, entity, F.lit(3), end)).when(kind == "address", address)
            .when(kind == "card", _with_check_digit(_letters(seed, entity, F.lit(1), end)))
            .otherwise(F.concat_ws(" ", other, _letters(seed, last, F.lit(1), F.length(last)))))


def fit(mention: Column, surrogate: Column) -> Column:
    """``surrogate`` with the separators and the case of one mention."""
    separated = mention.rlike(SEPARATED)

    def place(i: Column) -> Column:
        old = F.substring(mention, i, F.lit(1))
        at = F.when(separated, F.length(F.regexp_replace(F.substring(mention, F.lit(1), i), "[ ()-]", ""))).otherwise(i)
        new = F.substring(surrogate, at, F.lit(1))
        return F.when(separated & old.rlike("[ ()-]"), old).when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    surplus = F.substring(surrogate, F.length(canonical(mention)) + 1, F.length(surrogate))
    return (F.when(kind_of(mention) == "name", F.initcap(surrogate))
            .otherwise(F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.length(mention)), place), ""), surplus)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for distinct canonical ``entities`` (entity, kind), one to one."""
    real = entities.select(F.col("entity").alias("surrogate"))
    pending, settled, attempt = entities, None, 0
    while settled is None or not pending.isEmpty():
        drawn = pending.withColumn("surrogate", draw(F.col("entity"), F.col("kind"), key, attempt)).checkpoint()
        # Of entities that drew the same surrogate the first one has it.
        winners = drawn.groupBy("surrogate").agg(F.min("entity").alias("entity")).join(real, "surrogate", "left_anti")
        if settled is not None:
            winners = winners.join(settled.select("surrogate"), "surrogate", "left_anti")
        new = winners.select("entity", "surrogate").checkpoint()
        settled = new if settled is None else settled.unionByName(new)
        pending, attempt = drawn.join(new, "entity", "left_anti").select("entity", "kind"), attempt + 1
    return settled


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Rows (doc_id, text, entities) of ``docs`` (doc_id, text, ...) with surrogates for personal data.

    ``entities`` counts the mentions that were replaced. The same ``key`` gives
    the same surrogates wherever the same corpus is used. NULL and empty texts
    stay as they are; repeated rows stay and read alike; other columns are left
    out.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "personal-data")
    rows = docs.select("doc_id", "text")
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    (rows.select("doc_id", "text", found.alias("mentions")).where(F.size("mentions") > 0)
     .withColumn("key", F.xxhash64("text")).write.parquet(path))
    holding = spark.read.parquet(path)

    mentions = holding.select("key", F.posexplode("mentions").alias("place", "mention")).distinct()
    mentions = mentions.withColumn("entity", canonical(F.col("mention")))
    entities = mentions.select("entity", kind_of(F.col("mention")).alias("kind")).groupBy("entity").agg(F.first("kind").alias("kind"))
    replaced = (attach_by_key(mentions, surrogate_table(entities, key), ["entity"], ["key", "place"])
                .select("key", F.struct("place", fit(F.col("mention"), F.col("surrogate")).alias("new")).alias("new"))
                .groupBy("key").agg(F.sort_array(F.collect_list("new")).alias("new")))
    # Between n mentions stand n + 1 stretches of text.
    woven = F.array_join(F.zip_with(F.split("text", ENTITY), F.transform("new", lambda n: n["new"]),
                                    lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    changed = (attach_by_key(holding.drop("mentions"), replaced, ["key"], ["doc_id"])
               .select("doc_id", woven.alias("text"), F.size("new").alias("entities")))
    others = rows.where(F.coalesce(F.size(found) == 0, F.lit(True))).withColumn("entities", F.lit(0))
    return changed.unionByName(others)


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with keyed surrogates in place of personal data.

    The key is the session setting spark.ledgerspark.surrogateKey; without one,
    the run draws a key that nobody keeps.
    """
    key = spark.conf.get("spark.ledgerspark.surrogateKey", None) or uuid.uuid4().hex
    return replace_personal_data(spark.read.parquet(table_path(root, "documents")), key)
