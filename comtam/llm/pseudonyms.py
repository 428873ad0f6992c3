"""Pseudonyms that keep the format of what they replace.

Payment card numbers, phone numbers, IP addresses and dates are found in a
text, validated, and replaced by another valid value of the same format: a
keyed Feistel network permutes the values of each format among themselves. So
equal values get equal pseudonyms in every document, different ones different
pseudonyms, and whoever has the key can undo them. Names in e-mail addresses
and passwords, tokens and keys are replaced by keyed hashes.

All of it is column expressions; without the key the pseudonyms tell nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_SETTING = "spark.comtam.pseudonym.key"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# In this order; a match belongs to the first kind that it fits.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)",
    "date": r"(?<![\d/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]?\d{3,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "secret": r"""(?<=\b(?:password|passwd|secret|token|api_key) ?[=:] ?["']?)[^\s"']{8,}+|\bAKIA[0-9A-Z]{16}\b""",
}
PATTERN = "|".join(KINDS.values())
# 400 years of the calendar have 146,097 days, which is 189 times 773.
_FIRST_DAY, _DAY_PARTS = "1800-01-01", (189, 773)


def _number(key: str, *parts: Column) -> Column:
    """A keyed hash as a number of 60 bits."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def feistel(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (left, right) with left < lefts and
    right < rights: each round moves one half by a hash of the other."""

    def turn(pair: Column, number: Column) -> Column:
        even = number % 2 == 0
        return F.struct(
            F.when(even, F.pmod(pair["l"] + _number(key, F.lit(kind), number, pair["r"]) % lefts, lefts)).otherwise(pair["l"]).alias("l"),
            F.when(even, pair["r"]).otherwise(F.pmod(pair["r"] + _number(key, F.lit(kind), number, pair["l"]) % rights, rights)).alias("r"),
        )

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.array(*(F.lit(k) for k in range(ROUNDS))), start, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the strings of as many digits (2 to 36)."""
    length = F.length(digits)
    half = (length / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    made = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, length), power(half), power(length - half), key, kind)
    return F.transform(F.array(made), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), length - half, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that is a multiple of 10 in valid card numbers."""

    def weigh(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh)


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, in order."""

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(is_digit, F.substring(digits, state["next"], F.lit(1))).otherwise(char)).alias("out"),
            (state["next"] + is_digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")), put, lambda s: s["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    made = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    whole = F.transform(F.array(made), lambda d: F.concat(d, F.pmod(10 - luhn_sum(F.concat(d, F.lit("0"))) % 10, F.lit(10)).cast("string")))[0]
    return F.when(luhn_sum(digits) % 10 == 0, _refill(value, whole)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^(\+\d{1,3})(?=\D)", 1)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _refill(rest, permute_digits(_digits(rest), key, "phone")))


def _address(value: Column, key: str) -> Column:
    part = lambda k: F.split(value, r"\.")[k].cast("bigint")
    size = F.lit(1 << 16).cast("bigint")
    made = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), size, size, key, "address")
    octets = lambda p: F.concat_ws(".", *(x.cast("string") for half in (p["l"], p["r"]) for x in (F.shiftright(half, 8), half % 256)))
    return F.transform(F.array(made), octets)[0]


def _date(value: Column, key: str) -> Column:
    """The year stands where it did; where it is last, the day comes first
    unless only the other order is a date."""

    def moved(form: str, order: str) -> Column:
        day = F.regexp_replace(value, form, order).try_cast("date")
        number = F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
        lefts, rights = (F.lit(x).cast("bigint") for x in _DAY_PARTS)
        made = feistel(F.floor(number / rights), number % rights, lefts, rights, key, "date")
        there = F.transform(F.array(made), lambda p: F.date_add(F.lit(_FIRST_DAY).cast("date"), (p["l"] * rights + p["r"]).cast("int")))[0]
        return F.when(number.between(0, _DAY_PARTS[0] * _DAY_PARTS[1] - 1), there)

    mark = F.substring(value, 3, 1)
    iso = F.date_format(moved("^(.*)$", "$1"), "yyyy-MM-dd")
    day_first, month_first = (moved(r"^(..).(..).(....)$", order) for order in ("$3-$2-$1", "$3-$1-$2"))
    parts = lambda day, *forms: F.concat_ws("", *(x for form in forms[:-1] for x in (F.date_format(day, form), mark)), F.date_format(day, forms[-1]))
    last = F.when(day_first.isNotNull(), parts(day_first, "dd", "MM", "yyyy")).when(month_first.isNotNull(), parts(month_first, "MM", "dd", "yyyy"))
    return F.coalesce(F.when(value.rlike(r"^\d{4}-"), iso).otherwise(last), value)


def _hashed(value: Column, key: str, kind: str) -> Column:
    """A keyed hash in hexadecimal, as long as the value but of 8 to 64 digits."""
    length = F.greatest(F.lit(8), F.least(F.lit(64), F.length(value)))
    return F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), value), 256), F.lit(1), length)


def pseudonym(value: Column, key: str) -> Column:
    """What replaces one match of PATTERN; a value that isn't valid stays."""
    name = F.substring_index(value, "@", 1)
    made = {
        "email": F.concat(_hashed(name, key, "email"), F.substring(value, F.length(name) + 1, F.length(value))),
        "address": _address(value, key), "date": _date(value, key), "phone": _phone(value, key), "card": _card(value, key),
    }
    cases = [(value.rlike(rf"^(?:{KINDS[kind]})$"), column) for kind, column in made.items()]
    secret = F.when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(_hashed(value, key, "secret"), 1, 16)))).otherwise(_hashed(value, key, "secret"))
    first, *rest = cases
    return reduce(lambda chain, case: chain.when(*case), rest, F.when(*first)).otherwise(secret)


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by pseudonyms, and
    ``n_replaced``, the number of values found, in place of a column of that name.

    Whole texts are searched. A null text stays null with 0 found; card numbers
    that fail their check digit and dates that don't exist stay as they are.
    """
    text = F.col("text")
    found = F.when(text.rlike(r"\d|@|AKIA|[=:]"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))
    documents = documents.drop("n_replaced").withColumn("n_replaced", found)
    between = F.split(text, PATTERN, -1)
    replaced = F.zip_with(F.transform("n_replaced", lambda v: pseudonym(v, key)), F.slice(between, F.lit(2), F.size("n_replaced")), lambda a, b: F.concat(a, b))
    return documents.withColumn(
        "text", F.when(F.size("n_replaced") > 0, F.concat(between[0], F.array_join(replaced, ""))).otherwise(text)
    ).withColumn("n_replaced", F.greatest(F.size("n_replaced"), F.lit(0)))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in the setting spark.comtam.pseudonym.key. Without one the
    pseudonyms are made with a public key, which suits trials only."""
    return spark.conf.get(KEY_SETTING, "public trial key")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``pseudonymize`` for the documents in ``folder``."""
    return pseudonymize(spark.read.parquet(f"{folder}/documents.parquet"), pseudonym_key(spark))
