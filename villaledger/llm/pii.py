"""Format-preserving pseudonyms for personal data in texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DATE_SIDE = 270  # dates are permuted within spans of 270 x 270 days, counted from 1900
# A character is replaced by one of its own group; hexadecimal secrets stay hexadecimal.
GROUPS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
SECRET_GROUPS = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ"]


SECRET_NAME = r"\b(?i:token|secret|password|api_?key)\"?\s?[=:]\s?"
PIECE = 256  # characters of a secret that are permuted together, so that long ones take time in proportion
DAY_FIRST = r"\A(\d\d)[./](\d\d)[./](\d{4})\z"

PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,256}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": rf"{SECRET_NAME}(?:\"[A-Za-z0-9_+/=.~-]{{16,}}+\"|(?=[A-Za-z_+/=.~-]*+[0-9])[A-Za-z0-9_+/=.~-]{{8,}}+(?![(\[]))",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-]|\.\d)",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\w./-])(?:\d\d\.\d\d\.|\d\d/\d\d/)\d{4}(?![\w/-]|\.\d)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
PATTERN = "|".join(PATTERNS.values())
# Numbers written as cards are, wherever a group of digits starts: other short numbers may stand next to them.
CARD_START, CARD_END = r"(?<!\w)(?<!(?<!\d)-)", r"(?!\w)(?!-(?!\d))"
GROUPED_CARD = (rf"{CARD_START}(?=(\d{{13,19}}{CARD_END}|\d{{4}}(?:[ -]\d{{4}}){{3}}(?:[ -]\d{{3}})?{CARD_END}"
                rf"|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}{CARD_END}))")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _permuted(symbols: Column, bases: Column, key: str, kind: str) -> Column:
    """Feistel rounds over an array of numbers, each below its own base.

    In turn, each half is shifted by a keyed digest of the other one, so the
    step can be undone and different values stay different.
    """
    def turn(state: Column, n: Column, bases: Column) -> Column:
        half = F.floor(F.size(state) / 2).cast("int")
        left = n % 2 == 0
        other = F.when(left, F.slice(state, half + 1, F.size(state) - half)).otherwise(F.slice(state, F.lit(1), half))
        salt = F.concat_ws("|", F.lit(key), F.lit(kind), n.cast("string"), F.size(state).cast("string"),
                           F.concat_ws(",", other.cast("array<string>")))

        def shifted(x: Column, i: Column, salt: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", salt, i.cast("string")), 256)
            by = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            return F.when((i < half) == left, F.pmod(x + by, F.element_at(bases, i + 1))).otherwise(x)

        return _let(salt, lambda s: F.transform(state, lambda x, i: shifted(x, i, s)))

    return _let(bases, lambda b: F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols,
                                             lambda state, n: turn(state, n, b)))


def _permuted_text(value: Column, key: str, kind: str, groups: list[str] = GROUPS) -> Column:
    """Letters and digits become others of their group; everything else stays."""
    def group(c: Column) -> Column:
        return F.coalesce(*[F.when(F.instr(F.lit(g), c) > 0, F.lit(g)) for g in groups])

    def moved(movable: Column) -> Column:
        symbols = F.transform(movable, lambda c: (F.instr(group(c), c) - 1).cast("long"))
        bases = F.transform(movable, lambda c: F.length(group(c)).cast("long"))
        return F.zip_with(_permuted(symbols, bases, key, kind), movable,
                          lambda x, c: F.substring(group(c), x.cast("int") + 1, F.lit(1)))

    chars = _characters(value)
    return _refilled(chars, _let(F.filter(chars, lambda c: c.rlike("[A-Za-z0-9]")), moved), "[A-Za-z0-9]")


def _refilled(chars: Column, moved: Column, slots: str) -> Column:
    """``chars`` joined, with those that match ``slots`` replaced by ``moved``, in order."""
    def fill(moved: Column) -> Column:
        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
        return F.aggregate(chars, start, lambda s, c: F.when(c.rlike(slots), F.struct(
            F.concat(s["text"], F.element_at(moved, s["used"] + 1)).alias("text"), (s["used"] + 1).alias("used")))
            .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["used"].alias("used"))), lambda s: s["text"])

    return _let(moved, fill)


def _digits(value: Column) -> Column:
    return F.transform(_characters(F.regexp_replace(value, "[^0-9]", "")), lambda c: c.cast("long"))


def _luhn(digits: Column, offset: int) -> Column:
    """The Luhn sum of ``digits``; every second one from the right counts double, the last one if ``offset`` is 1."""
    doubled = lambda x: F.when(x > 4, x * 2 - 9).otherwise(x * 2)
    terms = F.transform(F.reverse(digits), lambda x, i: F.when((i + offset) % 2 == 1, doubled(x)).otherwise(x))
    return F.aggregate(terms, F.lit(0).cast("long"), lambda a, x: a + x)


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted, and the last one makes the number valid again."""
    digits = _digits(value)
    payload = F.slice(digits, F.lit(1), F.size(digits) - 1)
    moved = _permuted(payload, F.transform(payload, lambda x: F.lit(10).cast("long")), key, "card")
    whole = _let(moved, lambda m: F.concat(m, F.array(F.pmod(-_luhn(m, 1), F.lit(10)))))
    return _refilled(_characters(value), whole.cast("array<string>"), "[0-9]")


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    moved = _permuted(parts, F.transform(parts, lambda x: F.lit(256).cast("long")), key, "address")
    return F.array_join(moved.cast("array<string>"), ".")


def _date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit("1900-01-01").cast("date"))
    span, side = DATE_SIDE * DATE_SIDE, F.lit(DATE_SIDE).cast("long")
    within = F.pmod(day, F.lit(span)).cast("long")
    moved = _permuted(F.array(F.floor(within / DATE_SIDE), within % DATE_SIDE), F.array(side, side), key, "date")
    new = _let(moved, lambda m: m[0] * DATE_SIDE + m[1]) + day - within
    return F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), new.cast("int")), "yyyy-MM-dd")


def pseudonym(value: Column, key: str) -> Column:
    """What replaces a found value; null where it fails its kind's check and must stay."""
    whole = lambda kind: value.rlike(rf"\A(?:{PATTERNS[kind]})\z")
    name = F.regexp_extract(value, rf"\A{SECRET_NAME}", 0)
    pieces = F.regexp_extract_all(value.substr(F.length(name) + 1, F.length(value)), F.lit(f".{{1,{PIECE}}}"), F.lit(0))
    iso = F.regexp_replace(value, DAY_FIRST, "$3-$2-$1")
    local = F.substring_index(value, "@", 1)
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    code = F.regexp_extract(value, r"\A\+\d{1,3}(?=[ .(-])", 0)
    return (F.when(whole("email"), F.concat(_permuted_text(local, key, "email"), value.substr(
                F.length(local) + 1, F.length(value))))
            .when(whole("secret"), F.concat(name, F.array_join(F.transform(
                pieces, lambda piece: _permuted_text(piece, key, "secret", SECRET_GROUPS)), "")))
            .when(whole("phone"), F.concat(code, _permuted_text(
                value.substr(F.length(code) + 1, F.length(value)), key, "phone")))
            .when(whole("address"), F.when(F.array_max(octets) < 256, _address(value, key)))
            .when(whole("date"), F.when(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).isNotNull(), _let(
                _date(iso, key), lambda new: F.when(value.rlike(DAY_FIRST), F.concat(
                    new.substr(9, 2), value.substr(3, 1), new.substr(6, 2), value.substr(3, 1), new.substr(1, 4))).otherwise(new))))
            .when(_luhn(_digits(value), 0) % 10 == 0, _card(value, key)))


def _pattern(text: Column) -> Column:
    """The pattern of what to replace in ``text``, with the valid card numbers in it by value.

    A pattern can't tell whether a number is valid, so it could end a card number
    at the wrong group of digits.
    """
    grouped = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(GROUPED_CARD), F.lit(1)), lambda v: F.array(
        F.regexp_replace(v, r"\A(\d{4}(?:[ -]\d{4}){3})[ -]\d{3}\z", "$1"), v)))  # the last three may be a security code
    others = F.filter(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)),
                      lambda v: v.rlike(rf"\A(?:{PATTERNS['card']})\z"))
    valid = F.filter(F.array_distinct(F.concat(grouped, others)), lambda v: _luhn(_digits(v), 0) % 10 == 0)
    rest = "|".join(p for kind, p in PATTERNS.items() if kind != "card")
    return _let(valid, lambda v: F.when(F.size(v) > 0, F.concat(
        F.lit(f"{rest}|{CARD_START}(?:"), F.array_join(v, "|"), F.lit(f"){CARD_END}"))).otherwise(F.lit(rest)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced`` added.

    Found are e-mail addresses (the part before @ is replaced), secrets after a
    word such as token (of 16 characters in quotes, or 8 with a digit without),
    phone numbers with a country code or as 3-3-4 digits, IPv4 addresses, dates
    as yyyy-MM-dd, dd.MM.yyyy and dd/MM/yyyy, and card numbers.  Addresses, dates and card numbers
    must be valid, or they stay; a card number is also found next to other
    numbers, such as its expiry date.  A pseudonym has its value's format, is valid
    like it, and under one ``key`` is the same in all documents, so equal
    values stay linked.  Different values of a kind and format never meet.
    Dates stay within their 72,900-day span, which first ends in August 2099.

    Only the found values are touched.  A null text stays null with a count of
    0; every row gives one row, and a column ``n_replaced`` is replaced.
    """
    text = F.col("text")
    parts = _let(_pattern(text), lambda pattern: F.struct(
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)),
                    lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new"))).alias("values"),
        F.split(text, pattern, -1).alias("between")))
    found = docs.withColumn("n_replaced", F.when(text.rlike("[0-9@\"]"), parts))
    values = F.col("n_replaced.values")
    pairs = F.zip_with(F.col("n_replaced.between"), values,
                       lambda gap, v: F.concat(gap, F.coalesce(v["new"], v["old"], F.lit(""))))
    changed = F.size(F.filter(values, lambda v: v["new"].isNotNull()))
    return found.withColumns({
        "text": F.when(changed > 0, F.array_join(pairs, "")).otherwise(text),
        "n_replaced": F.greatest(changed, F.lit(0)).cast("long")})
