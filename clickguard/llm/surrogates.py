"""Replacement of personal data by surrogates of the same kind and look.

Found are e-mail addresses, phone numbers, IPv4 addresses, payment-card numbers
and names after a title. Each distinct entity gets one surrogate, derived from a
secret key, so mentions of one person stay together and mentions of two stay
apart. A surrogate that another entity has, or that is itself an entity of the
texts, is drawn again. Where few surrogates look like an entity, further draws
are longer, so all entities get one in the end. Numbers keep the layout of each mention; names keep their
script, and first names the gender that the title tells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.sources.files import materialize

MALE_TITLES = ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Г-н", "Господин", "Κύριος"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа", "Госпожа", "Κυρία"]
OTHER_TITLES = ["Dr", "Prof", "Doctor", "Professor", "Доктор"]
# The first character is tested first, as it rules out most places of a text.
TITLE = r"(?=\p{Lu})(?<![\p{L}\p{N}])(?:" + "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES) + r")\.? "
#: Capitals may follow an apostrophe or hyphen within a name; the s of a possessive is not part of it.
NAME_WORD = r"\p{Lu}(?:\p{L}|['’-](?=\p{Lu}))+"
NAME = f"{TITLE}{NAME_WORD}(?: {NAME_WORD})?"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}"
ADDRESS = r"(?=[0-9])(?<![0-9.vV])(?<![Vv]ersion )(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])"
CARD = r"(?=[0-9])(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])"
ENTITY = "|".join([EMAIL, PHONE, ADDRESS, CARD, NAME])

#: Letters from which names are built, per script: consonants and vowels, and a female ending.
LETTERS = {
    "Latin": ("bdfgklmnprstvz", "aeiou", "a"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", "а"),
    "Greek": ("βγδζκλμνπρστ", "αειου", "α"),
}


PLAIN_DRAWS = 3  # draws that keep an entity's length; each further one is a character longer


def _draw(seed: Column, place, choices: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(choices)).cast("int")


def _alike(text: Column, seed: Column) -> Column:
    """Letters for letters and digits for digits, by place."""
    def one(c, i):
        return F.when(c.rlike("[0-9]"), _draw(seed, i, 10).cast("string")) \
            .when(c.rlike("[A-Z]"), F.char(65 + _draw(seed, i, 26))) \
            .when(c.rlike("[a-z]"), F.char(97 + _draw(seed, i, 26))).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _name(seed: Column, kind: Column, entity: Column, longer: Column) -> Column:
    def built(script):
        consonants, vowels, female = LETTERS[script]
        pick = lambda letters, i: F.substring(F.lit(letters), _draw(seed, i, len(letters)) + 1, F.lit(1))
        more = F.transform(F.sequence(F.lit(1), longer), lambda i: F.substring(F.lit(vowels + consonants), _draw(seed, i + 100, len(vowels + consonants)) + 1, F.lit(1)))
        body = F.concat(*[pick(vowels if i % 2 else consonants, i) for i in range(7)], F.when(longer > 0, F.array_join(more, "")).otherwise(""))
        return F.initcap(F.when(kind == "female", F.concat(body, F.lit(female))).otherwise(body))

    return F.when(entity.rlike(r"\p{IsCyrillic}"), built("Cyrillic")).when(entity.rlike(r"\p{IsGreek}"), built("Greek")) \
        .otherwise(built("Latin"))


def _with_check_digit(digits: Column) -> Column:
    """Replace the last digit so that the number passes the Luhn test."""
    body = F.split(F.reverse(F.expr("left(__d, length(__d) - 1)")), "")
    doubled = F.transform(body, lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x))
    return F.concat(F.expr("left(__d, length(__d) - 1)"), F.pmod(-total, F.lit(10)).cast("string"))


def _surrogate(entities: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to rows of ``kind``, ``entity`` and ``attempt``."""
    kind, entity = F.col("kind"), F.col("entity")
    seed = F.sha2(F.concat_ws("\0", F.lit(key), kind, entity, F.col("attempt")).cast("binary"), 256)
    longer = F.greatest(F.col("attempt") - PLAIN_DRAWS + 1, F.lit(0))
    extra = F.expr("left(cast(conv(left(__seed, 15), 16, 10) as string), __longer)")
    rows = entities.withColumn("__seed", seed).withColumn("__longer", longer).withColumn("__d", _alike(entity, F.col("__seed"))) \
        .withColumn("__d", F.when(kind == "email", F.concat(extra, "__d")).when(kind.isin("phone", "card"), F.concat("__d", extra))
                    .otherwise(F.col("__d")))
    seed = F.col("__seed")
    rows = rows.withColumn("__d", F.when(kind.isin("phone", "card"), F.expr("concat(left(entity, 1), substring(__d, 2))"))
                           .otherwise(F.col("__d")))  # the first digit tells the country or the card network
    host = F.regexp_replace("__d", r"\.[^.]*$", ".example")
    octets = F.concat_ws(".", 240 + _draw(seed, 0, 15), *[_draw(seed, i, 256) for i in (1, 2, 3)], F.nullif(extra, F.lit("")))
    return rows.withColumn("surrogate", F.when(kind == "email", host).when(kind == "address", octets)
                           .when(kind == "phone", F.col("__d")).when(kind == "card", _with_check_digit(F.col("__d")))
                           .otherwise(_name(seed, kind, entity, F.col("__longer")))).drop("__seed", "__d", "__longer")


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``kind`` and ``entity``; no two of a kind are equal, and none is an entity."""
    spark = entities.sparkSession
    rows = materialize(spark, _surrogate(entities.distinct().withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        owners = rows.groupBy("kind", "surrogate").agg(F.min("entity").alias("owner"))
        real = rows.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        checked = rows.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left") \
            .withColumn("clash", (F.col("owner") != F.col("entity")) | F.col("real").isNotNull())
        checked = materialize(spark, checked.select("kind", "entity", "attempt", "surrogate", "clash"), "surrogates")
        clashes = checked.filter("clash")
        if clashes.isEmpty():
            return checked.select("kind", "entity", "surrogate")
        again = _surrogate(clashes.select("kind", "entity", (F.col("attempt") + 1).alias("attempt")), key)
        rows = materialize(spark, checked.filter("not clash").drop("clash").unionByName(again), "surrogates")


def _digits_in_layout(mention: Column, digits: Column) -> Column:
    """Put the digits in the places of the mention's digits, and further ones behind."""
    before = lambda i: F.char_length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), "[^0-9]", ""))
    placed = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")
    return F.concat(placed, F.substring(digits, before(F.char_length(mention)) + 1, F.char_length(digits)))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in the texts of ``docs`` (``doc_id``, ``text`` and others).

    Returns the columns of ``docs`` with the new text, plus ``n_replaced``. The
    same ``key`` gives the same surrogates for the same entities of a corpus. A
    null text stays null. Repeated rows are changed alike.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.xxhash64("text").alias("h1"),
                       F.xxhash64(F.lit(1), "text").alias("h2"), F.col("text").alias("body"))
    touched = rows.filter(F.col("body").rlike(ENTITY))
    mention = F.col("mention")
    title = F.regexp_extract(mention, "^" + TITLE, 0)
    male = reduce(lambda a, b: a | b, [title.startswith(t + end) for t in MALE_TITLES for end in (" ", ". ")])
    kind = F.when(mention.contains("@"), "email").when(title != "", "name").when(mention.startswith("+"), "phone") \
        .when(mention.rlike(r"^[0-9]+\."), "address").otherwise("card")
    found = touched.select("h1", "h2", F.array_distinct(F.regexp_extract_all("body", F.lit(ENTITY), F.lit(0))).alias("m")) \
        .select(F.explode("m").alias("mention")).distinct().withColumn("kind", kind).withColumn("title", title)
    words = F.split(F.expr("substring(mention, length(title) + 1)"), " ")
    parts = F.when(F.col("kind") == "name", words).otherwise(F.array(mention))
    other = reduce(lambda a, b: a | b, [title.startswith(t + end) for t in OTHER_TITLES for end in (" ", ". ")])
    found = found.select("mention", "title", F.when(male, "male").when(other, "person").otherwise("female").alias("gender"), "kind",
                         F.size(parts).alias("n"), F.posexplode(parts).alias("pos", "part"))
    number = F.col("kind").isin("phone", "card")
    # A word that follows a title alone is a surname, also where another capitalised word comes after it.
    alone = materialize(docs.sparkSession, found.filter("kind = 'name' and n = 1").select("part", F.lit(True).alias("alone")).distinct(), "surnames")
    found = found.join(alone, "part", "left")
    found = found.select("mention", "title", "pos", "part", F.when(F.col("kind") != "name", F.col("kind")).when(
        (F.col("n") > 1) & (F.col("pos") == 0) & F.col("alone").isNull(), F.col("gender")).otherwise("surname").alias("kind"), F.when(
        number, F.regexp_replace("part", "[^0-9]", "")).when(F.col("kind") == "email", F.lower("part")).otherwise(
        F.col("part")).alias("entity"))
    found = materialize(docs.sparkSession, found, "mentions")
    new = F.when(F.col("kind").isin("phone", "card"), _digits_in_layout(F.col("part"), F.col("surrogate"))) \
        .otherwise(F.col("surrogate"))
    mapping = found.join(surrogates(found.select("kind", "entity"), key), ["kind", "entity"]) \
        .groupBy("mention", "title").agg(F.array_sort(F.collect_list(F.struct("pos", new.alias("new")))).alias("parts")) \
        .select("mention", F.concat("title", F.array_join("parts.new", " ")).alias("new"))
    mapping = materialize(docs.sparkSession, mapping, "replacements")

    places = touched.select("h1", "h2", F.regexp_extract_all("body", F.lit(ENTITY), F.lit(0)).alias("m")) \
        .dropDuplicates(["h1", "h2"]).select("h1", "h2", F.posexplode("m").alias("pos", "mention"))
    filled = places.join(mapping, "mention").groupBy("h1", "h2") \
        .agg(F.array_sort(F.collect_list(F.struct("pos", "new"))).alias("found"))
    between = F.split("body", ENTITY, -1)
    text = F.array_join(F.transform(F.arrays_zip(between.alias("a"), F.col("found.new").alias("b")),
                                    lambda x: F.concat(x["a"], F.coalesce(x["b"], F.lit("")))), "")
    changed = touched.join(filled, ["h1", "h2"]).select("row", text.alias("new"), F.size("found").cast("long").alias("n_replaced"))
    same = rows.filter(~F.coalesce(F.col("body").rlike(ENTITY), F.lit(False))) \
        .select("row", F.col("body").alias("new"), F.lit(0).cast("long").alias("n_replaced"))
    return changed.unionByName(same).select(
        *[F.col("new").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns], "n_replaced")
