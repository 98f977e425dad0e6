"""Credentials in texts: known shapes, and long strings that look random.

Three patterns find assignments to secret-like names, access keys and long hex
strings. Other long strings of mixed characters are tested for randomness in
the encoding that their characters suggest: a chi-squared test of uniform
letters, a runs test and a serial-correlation test. A string is given up when
it is shown not to be random, and reported only when its letters are also shown
to be too unlike those of words and names. Both are decided for all strings of
one encoding and length class together, by the Benjamini-Hochberg rule. So the
share of harmless strings among those reported stays bounded for short and long
ones alike, and so does the share of random strings given up.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.sources.files import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with one start are listed.
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}", "random": "[A-Za-z0-9+/_-]{20,}"}
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 6

#: Encodings by the characters that they may hold, the narrowest first.
ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base32_lower": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base36_lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
SHAPES = {"hex": "^[0-9A-F]+$", "base32": "^[A-Z2-7]+$", "base32_lower": "^[a-z2-7]+$", "base36": "^[A-Z0-9]+$",
          "base36_lower": "^[a-z0-9]+$", "base64": "^[A-Za-z0-9+/]+$", "base64url": "^[A-Za-z0-9_-]+$"}
#: Encodings whose letters have both cases.
BOTH_CASES = ("base64", "base64url")

#: How often the letters a to z occur in English text, in percent.
LETTERS = (8.17, 1.49, 2.78, 4.25, 12.70, 2.23, 2.02, 6.09, 6.97, 0.15, 0.77, 4.03, 2.41,
           6.75, 7.51, 1.93, 0.10, 5.99, 6.33, 9.06, 2.76, 0.98, 2.36, 0.15, 1.97, 0.07)
#: In long names: the share of digits and signs, and of the letters in the rarer case.
NAME_DIGITS, NAME_RARE_CASE = 0.2, 0.15
#: Letters of words depend on each other, so their sums vary more than those of single letters.
NAME_SPREAD = 2.0


def _name_scores(alphabet: str, capitals: float) -> list[float]:
    """For each character, the logarithm of how much more frequent it is in names than in random strings.

    ``capitals`` is the share of capitals among the letters. Two more values
    follow: the mean and the variance of the scores in names.
    """
    cases = {c.isupper() for c in alphabet if c.isalpha()}
    case = {True: capitals, False: 1 - capitals} if len(cases) > 1 else {True: 1.0, False: 1.0}
    letters = [LETTERS[ord(c.lower()) - ord("a")] * case[c.isupper()] if c.isalpha() else 0.0 for c in alphabet]
    others = letters.count(0.0)
    shares = [(1 - NAME_DIGITS) * x / sum(letters) if x else NAME_DIGITS / others for x in letters]
    scores = [log(share * len(alphabet)) for share in shares]
    mean = sum(p * s for p, s in zip(shares, scores))
    return [*scores, mean, sum(p * s * s for p, s in zip(shares, scores)) - mean * mean]


def _spans(texts: DataFrame, kind: str) -> DataFrame:
    """Matches of one kind with their places: the lengths of matches and of the text between, added up."""
    pattern = F.lit(PATTERNS[kind])
    found = texts.filter(F.col("text").rlike(PATTERNS[kind])) \
        .select("doc_id", "version", F.split("text", PATTERNS[kind], -1).alias("between"),
                F.regexp_extract_all("text", pattern, F.lit(0)).alias("found")) \
        .select("doc_id", "version", F.transform("between", lambda x: F.char_length(x)).alias("between"), "found") \
        .dropDuplicates(["doc_id", "version"]) \
        .select("doc_id", "version", F.posexplode(F.arrays_zip("between", "found")).alias("pos", "m"))
    before = Window.partitionBy("doc_id", "version").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    size = F.coalesce(F.char_length("m.found"), F.lit(0))
    rows = found.select("doc_id", "version", F.col("m.found").alias("value"), size.alias("size"),
                        F.sum(F.col("m.between") + size).over(before).cast("long").alias("end")) \
        .filter("value is not null")
    if kind == "assign":
        rows = rows.filter(F.char_length(F.regexp_extract("value", ASSIGN, 2)) >= MIN_ASSIGNED)
    order = list(PATTERNS).index(kind)
    return rows.select("doc_id", "version", F.lit(order).alias("kind"), (F.col("end") - F.col("size")).alias("start"), "end", "value")


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to three digits near the middle."""
    x = F.least(F.abs(z), F.lit(15.0))
    tail = 1 / (1 + F.exp(1.5976 * x + 0.07056 * x * x * x))
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(strings: DataFrame, value: str = "value") -> DataFrame:
    """Add ``encoding``, ``p`` and ``p_name``.

    ``p`` says how probable a random string of that encoding is to look as
    uneven, ``p_name`` how probable a name of words and numbers is to have as
    unusual letters. ``encoding`` is null for strings that no encoding fits or that
    lack digits or letters.
    """
    text = F.col(value)
    hex_like = text.rlike("^[0-9a-f]+$")
    text = F.when(hex_like, F.upper(text)).otherwise(text)
    encoding = F.coalesce(*[F.when(text.rlike(shape), name) for name, shape in SHAPES.items()])
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]") & (~encoding.isin(*BOTH_CASES) | (text.rlike("[a-z]") & text.rlike("[A-Z]")))
    alphabet = F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair])
    rows = strings.withColumn("encoding", F.when(mixed, encoding)) \
        .withColumn("letters", F.split(text, "")) \
        .withColumn("v", F.when(F.col("encoding").isNotNull(), F.transform(
            "letters", lambda c: F.call_function("instr", alphabet[F.col("encoding")], c).cast("double")))) \
        .withColumn("n", F.size("v").cast("double")).withColumn("k", F.char_length(alphabet[F.col("encoding")]).cast("double"))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    squares = total(F.transform(F.array_distinct("v"), lambda x: F.pow(F.size(F.filter("v", lambda y: y == x)).cast("double"), 2.0)))
    chi, df = squares * F.col("k") / F.col("n") - F.col("n"), F.col("k") - 1
    spread = 2 / (9 * df)
    uniform = upper_tail((F.pow(F.greatest(chi, F.lit(0.0)) / df, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))

    high = F.size(F.filter("v", lambda x: x > F.col("k") / 2)).cast("double")
    low = F.col("n") - high
    neighbours = F.arrays_zip(F.slice("v", F.lit(1), F.size("v") - 1).alias("a"), F.slice("v", F.lit(2), F.size("v") - 1).alias("b"))
    runs = 1 + F.size(F.filter(neighbours, lambda p: (p["a"] > F.col("k") / 2) != (p["b"] > F.col("k") / 2)))
    expected = 1 + 2 * high * low / F.col("n")
    deviation = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (F.col("n") - 1), F.lit(0.01)))
    switching = 2 * upper_tail(F.abs(runs - expected) / deviation)

    mean = (F.col("k") + 1) / 2
    products = total(F.transform(neighbours, lambda p: (p["a"] - mean) * (p["b"] - mean)))
    serial = 2 * upper_tail(F.abs(products) / (F.sqrt(F.col("n") - 1) * (F.col("k") * F.col("k") - 1) / 12))
    p = F.least(F.lit(1.0), 3 * F.least(uniform, switching, serial))

    def as_name(capitals: float) -> Column:
        tables = F.create_map(*[x for name, letters in ALPHABETS.items()
                                for x in (F.lit(name), F.array(*map(F.lit, _name_scores(letters, capitals))))])
        scores = tables[F.col("encoding")]
        score = total(F.transform("v", lambda x: F.element_at(scores, x.cast("int"))))
        return upper_tail((F.col("n") * F.element_at(scores, -2) - score) / F.sqrt(NAME_SPREAD * F.col("n") * F.element_at(scores, -1)))

    p_name = F.greatest(as_name(NAME_RARE_CASE), as_name(1 - NAME_RARE_CASE))
    known = F.col("encoding").isNotNull()
    return rows.withColumns({"p": F.when(known, p), "p_name": F.when(known, p_name)}).drop("letters", "v", "n", "k")


def _cuts(tested: DataFrame, p_class: str, rate: float) -> DataFrame:
    """Per encoding and length class, the lowest class of p-values that the Benjamini-Hochberg rule rejects."""
    stratum = Window.partitionBy("encoding", "length_class")
    return tested.groupBy("encoding", "length_class", p_class).count() \
        .withColumn("rank", F.sum("count").over(stratum.orderBy(F.desc(p_class)))) \
        .withColumn("all", F.sum("count").over(stratum)) \
        .filter(F.pow(F.lit(10.0), -F.col(p_class) / 20) <= rate * F.col("rank") / F.col("all")) \
        .groupBy("encoding", "length_class").agg(F.min(p_class).alias("cut"))


def random_strings(strings: DataFrame, false_discovery: float = 0.05, missed: float = 0.05) -> DataFrame:
    """The rows whose ``value`` passes for random and not for a name, decided per encoding and length class (a power of two).

    ``false_discovery`` bounds the expected share of harmless strings among
    those returned, ``missed`` that of random ones among those given up as not
    random. P-values are counted in classes of a twentieth of a decade, so the
    tables that the rules are read from have a bounded size.
    """
    def p_class(p: str) -> Column:
        return F.floor(-20 * F.log10(F.greatest(p, F.lit(1e-100)))).cast("int")

    tested = randomness(strings).filter("encoding is not null") \
        .withColumn("length_class", F.floor(F.log2(F.char_length("value"))).cast("int")) \
        .withColumns({"p_class": p_class("p"), "name_class": p_class("p_name")})
    tested = materialize(strings.sparkSession, tested, "random_strings")
    stratum = ["encoding", "length_class"]
    # A string that is given up counts as a name in the second decision.
    judged = tested.join(F.broadcast(_cuts(tested, "p_class", missed)), stratum, "left") \
        .withColumn("name_class", F.when(F.col("p_class") >= F.col("cut"), 0).otherwise(F.col("name_class"))).drop("cut")
    return judged.join(F.broadcast(_cuts(judged, "name_class", false_discovery)), stratum).filter("name_class >= cut")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in the texts of ``docs`` (``doc_id``, ``text``); a null text counts as empty.

    Returns per row ``doc_id`` and ``secrets``: structs of kind, start, end
    (code points, end exclusive) and value, by start and then by kind as listed
    in ``PATTERNS``. Random strings are only listed where no other kind matches.
    Repeated rows get the same secrets.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    base = None
    for kind in BASE_KINDS:
        spans = _spans(texts, kind)
        base = spans if base is None else base.unionByName(spans)
    candidates = random_strings(_spans(texts, "random")).select("doc_id", "version", "kind", "start", "end", "value")
    document = Window.partitionBy("doc_id", "version")
    known = F.col("kind") < len(BASE_KINDS)
    ended = F.max(F.when(known, F.col("end"))).over(document.orderBy("start", "kind"))
    follows = F.min(F.when(known, F.col("start"))).over(
        document.orderBy("start", "kind").rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(ended, F.lit(0)) <= F.col("start")) & (F.coalesce(follows, F.col("end")) >= F.col("end"))
    names = F.array(*[F.lit(k) for k in PATTERNS])
    secrets = base.unionByName(candidates).withColumn("free", known | free).filter("free") \
        .groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value"))).alias("found")) \
        .select(F.col("doc_id").alias("id"), F.col("version").alias("of_version"), F.transform("found", lambda s: F.struct(
            F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["value"].alias("value"))).alias("secrets"))
    return texts.select("doc_id", "version").join(
        secrets, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of_version")), "left") \
        .select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))
