"""Format-preserving pseudonyms for personal data in text.

Card numbers, account numbers (IBAN), identity numbers, phone numbers, network
addresses, mail addresses, access tokens and dates are found by pattern, validated (check digits, ranges, calendar) and
replaced by a keyed permutation of themselves within their own format: digits
stay digits, separators stay where they were, a card number keeps a valid
check digit and a date stays a date. The permutation is a Feistel network, so
different values never meet, and equal values become equal pseudonyms in every
document: records stay linked without showing who they are about. Text that
fails validation is left as it is.

The round function is SHA-256 over key, round and the other half. Whoever holds
the key can undo the permutation; keep it out of the data's reach.

Everything runs as Spark SQL functions inside the row; nothing is shuffled. The key reaches
the rows through a subquery, so that query plans and event logs don't show it.
Missing texts stay missing, texts of any length are processed whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions import compute_once

ROUNDS = 8
HEX, DIGITS, LETTERS = "0123456789abcdef", "0123456789", "0123456789abcdefghijklmnopqrstuvwxyz"
#: First and last day that dates are permuted in: 73,049 days, 17 times 4,297.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)
#: Most steps until a date is one of its kind again; each step ends the search in three of five cases.
WALK = 64
#: Length of account numbers by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC"}
_ACCOUNTS = "|".join(f"(?:{'|'.join(names.split())})[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{{n // 4 - 1}}}" + (
    f" ?[0-9A-Z]{{{n % 4}}}" if n % 4 else "") for n, names in ACCOUNT_LENGTHS.items())

#: Country calling codes: those of one and two digits; all others have three.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

#: What is looked for, in this order where patterns could overlap.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+\-]{0,63}@[A-Za-z0-9\-]{1,63}(?:\.[A-Za-z0-9\-]{1,63}){1,8}",
    "token": r"(?<![0-9A-Za-z])(?=[a-fA-F]{0,64}[0-9])(?=[0-9]{0,64}[a-fA-F])[0-9a-fA-F]{32,128}(?![0-9A-Za-z])",
    "address": r"(?<![0-9.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?!\.?[0-9])",
    "date": r"(?<![0-9\-/.])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[/.][0-9]{2}[/.][0-9]{4})(?![0-9]|[\-/.][0-9])",
    "account": rf"(?<![0-9A-Za-z])(?:{_ACCOUNTS})(?![0-9A-Za-z])",
    "identity": r"(?<![0-9]|[0-9]-)[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])",
    # With country code; ten digits, also after a 1; nine or more that begin with 0.
    "phone": r"\+(?=(?:[ .\-()]{0,2}[0-9]){7})[0-9]{1,3}[ .\-]?(?:\([0-9]{1,4}\)[ .\-]?)?[0-9]{1,4}(?:[ .\-]?[0-9]{2,4}){1,5}(?![0-9])"
             r"|(?<![0-9+(\-])(?:1[ .\-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .\-])[0-9]{3}[ .\-][0-9]{4}(?![0-9])"
             r"|(?<![0-9+(\-./:])(?=\(?0(?:[ .\-/)]{0,2}[0-9]){8})(?:\(0[0-9]{1,4}\) ?|0[0-9]{1,4}[ .\-/])"
             r"(?:[0-9]{5,8}|[0-9]{2,4}(?:[ .\-][0-9]{2,4}){1,3})(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ \-][0-9]{4}){3}|[0-9]{4}[ \-][0-9]{6}[ \-][0-9]{5})(?![0-9])",
}
ANY_PATTERN = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _digest(key: str, number: Column, half: Column) -> Column:
    """The round function: hex digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), half.cast("string")), 256)


def _noise(digest: Column, position: Column) -> Column:
    """A number below 65,536 from four hex digits of ``digest``."""
    return F.conv(F.substring(digest, F.pmod(position, F.lit(16)) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _shifted(half: Column, alphabet: str, digest: Column) -> Column:
    """Each character of ``half`` moved along ``alphabet`` by its share of ``digest``."""
    size = F.lit(len(alphabet))
    return _let(digest, lambda d: F.array_join(F.transform(F.split(half, ""), lambda c, k: F.substring(
        F.lit(alphabet), F.pmod(F.position(c, F.lit(alphabet)) - 1 + _noise(d, k), size) + 1, F.lit(1))), ""))


def permute_string(value: Column, alphabet: str, key: str | Column) -> Column:
    """Keyed permutation of the strings over ``alphabet`` that are as long as ``value``."""
    cut = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), cut).alias("a"),
                     F.substring(value, cut + 1, F.length(value)).alias("b"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda acc, n: F.struct(
        acc["b"].alias("a"), _shifted(acc["a"], alphabet, _digest(key, n, acc["b"])).alias("b")),
        lambda acc: F.concat(acc["a"], acc["b"]))
    return F.when(F.length(value) > 1, mixed).otherwise(_shifted(value, alphabet, _digest(key, F.lit(0), F.lit(""))))


def _only(value: Column, characters: str) -> Column:
    return F.regexp_replace(value, f"[^{characters}]", "")


def _refilled(value: Column, characters: str, new: Column) -> Column:
    """``value`` with its characters of the class ``characters`` replaced by those of ``new``, in order."""
    return _let(new, lambda n: F.array_join(F.transform(F.split(value, ""), lambda c, k: F.when(
        c.rlike(f"[{characters}]"), F.substring(n, F.length(_only(F.substring(value, F.lit(1), k + 1), characters)),
                                                F.lit(1))).otherwise(c)), ""))


def _same_case(value: Column, new: Column) -> Column:
    return F.when(value == F.upper(value), F.upper(new)).otherwise(new)


def _card(value: Column, key: str | Column) -> Column:
    """Digits but the last are permuted; the last becomes the check digit."""
    digits = _only(value, "0-9")
    body = permute_string(F.substring(digits, F.lit(1), F.length(digits) - 1), DIGITS, key)
    checked = _let(body, lambda b: F.concat(b, F.filter(
        F.array(*map(F.lit, DIGITS)), lambda c: F.call_function("luhn_check", F.concat(b, c)))[0]))
    return F.when(F.call_function("luhn_check", digits), _refilled(value, "0-9", checked))


def _phone(value: Column, key: str | Column) -> Column:
    """A country code after a plus sign, a 1 of its own and a first 0 stay; the number is permuted, however it is spaced."""
    digits = _only(value, "0-9")
    code = F.when(F.startswith(value, F.lit("+")), F.regexp_extract(digits, COUNTRY_CODE, 0)).otherwise(
        F.regexp_extract(value, r"^\(?(1(?=[ .\-])|0|)", 1))
    number = F.substring(digits, F.length(code) + 1, F.length(digits))
    return _refilled(value, "0-9", F.concat(code, permute_string(number, DIGITS, key)))


def _remainder(characters: Column) -> Column:
    """Remainder by 97 of the number that digits and letters (A is 10) write one after the other."""
    return F.aggregate(F.split(characters, ""), F.lit(0), lambda acc, c: F.pmod(
        acc * F.when(c.rlike("[A-Z]"), 100).otherwise(10) + F.position(c, F.lit(LETTERS.upper())) - 1, F.lit(97)).cast("int"))


def _account(value: Column, key: str | Column) -> Column:
    """Country and letters stay, digits are permuted, and the check digits are those of the new number."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, body = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
    new = _refilled(body, "0-9", permute_string(_only(body, "0-9"), DIGITS, key))
    whole = _let(new, lambda b: F.concat(country, F.lpad((F.lit(98) - _remainder(F.concat(b, country, F.lit(
        "00")))).cast("string"), 2, "0"), b))
    return F.when(_remainder(F.concat(body, F.substring(plain, 1, 4))) == 1, _refilled(value, "0-9A-Z", whole))


def _address(value: Column, key: str | Column) -> Column:
    """Four numbers up to 255, permuted as one of 32 bits."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    packed = F.lower(F.array_join(F.transform(parts, lambda p: F.lpad(F.hex(p), 2, "0")), ""))
    dotted = _let(permute_string(packed, HEX, key), lambda h: F.array_join(F.transform(
        F.array(*map(F.lit, (1, 3, 5, 7))), lambda k: F.conv(F.substring(h, k, F.lit(2)), 16, 10)), "."))
    return F.when(F.forall(parts, lambda p: p <= 255), dotted)


def _date(value: Column, key: str | Column) -> Column:
    """A day of the calendar from ``FIRST_DAY`` on, moved within the same span."""
    first, (high, low) = F.lit(FIRST_DAY).cast("date"), DAY_RADICES

    def step(acc: Column, n: Column) -> Column:
        a = F.pmod(acc["a"] + _noise(_digest(key, n, acc["b"]), F.lit(0)), F.lit(high)).cast("int")
        return _let(a, lambda x: F.struct(x.alias("a"), F.pmod(acc["b"] + _noise(_digest(key, -n, x), F.lit(0)), F.lit(
            low)).cast("int").alias("b")))

    def permuted(day: Column) -> Column:
        start = F.struct(F.floor(day / low).cast("int").alias("a"), F.pmod(day, F.lit(low)).cast("int").alias("b"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda acc: acc["a"] * low + acc["b"])

    def late(day: Column) -> Column:
        return F.dayofmonth(F.date_add(first, day)) > 12

    moved = []
    for shape, layout in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d/", "dd/MM/yyyy"), (r"^\d\d\.", "dd.MM.yyyy"),
                          (r"^\d\d/(1[3-9]|[23])", "MM/dd/yyyy")):
        day = F.when(value.rlike(shape), F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), first))
        new = permuted(day)
        if layout == "MM/dd/yyyy":  # moved on until it can't be read as dd/MM/yyyy, so that it meets no date of that layout
            new = F.aggregate(F.sequence(F.lit(2), F.lit(WALK)), new, lambda at, _: F.when(late(at), at).otherwise(permuted(at)))
        moved.append(F.when(day.between(0, high * low - 1), F.date_format(F.date_add(first, new), layout)))
    return F.coalesce(*moved)


def _mail(value: Column, key: str | Column) -> Column:
    """Letters and digits before the @ are permuted, without regard to case; the domain stays."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    new = _refilled(F.lower(name), "0-9a-z", permute_string(_only(F.lower(name), "0-9a-z"), LETTERS, key))
    return F.concat(_same_case(name, new), F.lit("@"), domain)


def pseudonym(value: Column, key: str | Column) -> Column:
    """The pseudonym of one match of ``ANY_PATTERN``, or NULL if it fails validation."""
    whole = {name: value.rlike(f"^(?:{pattern})$") for name, pattern in PATTERNS.items()}
    return (F.when(whole["email"], _mail(value, key))
            .when(whole["token"], _same_case(value, permute_string(F.lower(value), HEX, key)))
            .when(whole["address"], _address(value, key))
            .when(whole["date"], _date(value, key))
            .when(whole["account"], _account(value, key))
            .when(whole["identity"], _refilled(value, "0-9", permute_string(_only(value, "0-9"), DIGITS, key)))
            .when(whole["phone"], _phone(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``n_replaced``, the number of replacements.

    A column of that name is replaced. A missing text stays missing, with 0 replacements.
    """
    text = F.col(text_col)
    secret = docs.sparkSession.sql("SELECT * FROM VALUES (:key) AS secrets(secret)", args={"key": key})
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY_PATTERN), F.lit(0)))
    rows = compute_once(docs.drop("n_replaced"), "_found", found).withColumn("_secret", secret.scalar())
    rows = compute_once(rows, "_new", F.transform("_found", lambda m: pseudonym(m, F.col("_secret"))))
    filled = F.zip_with("_found", "_new", lambda old, new: F.coalesce(new, old))
    pieces = F.zip_with(F.split(text, ANY_PATTERN, -1), filled, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    count = F.coalesce(F.size(F.filter("_new", lambda m: m.isNotNull())), F.lit(0))
    replaced = F.when(count > 0, F.array_join(pieces, "")).otherwise(text)
    return rows.select(*[replaced.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "n_replaced"],
                       F.greatest(count, F.lit(0)).cast("bigint").alias("n_replaced"))
