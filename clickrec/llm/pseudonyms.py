"""Format-preserving pseudonyms for personal data in texts, in DataFrame functions only.

Each recognised value is replaced by another of the same format through a keyed
Feistel network: a permutation of the format's values. Equal values get equal
pseudonyms in every document, so records stay linked, distinct values stay
distinct, and without the key no pseudonym leads back to its value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
ALONE_BEFORE, ALONE_AFTER = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Lengths are those that mail addresses have at most; without them, one long run of
# letters or of domain parts would take the regex engine too long or too deep.
EMAIL = (r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@"
         r"(?:[A-Za-z0-9-]{1,63}+\.){1,126}[A-Za-z]{2,63}")
IP_ADDRESS = rf"(?<![\p{{L}}\p{{N}}.]){OCTET}(?:\.{OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)"
ISO_DATE = rf"{ALONE_BEFORE}\d{{4}}-\d\d-\d\d{ALONE_AFTER}"
DAY_FIRST_DATE = rf"{ALONE_BEFORE}\d\d(?:/\d\d/|\.\d\d\.)\d{{4}}{ALONE_AFTER}"
SOCIAL_SECURITY = rf"{ALONE_BEFORE}(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}{ALONE_AFTER}"
LOCAL_PHONE = rf"{ALONE_BEFORE}(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}{ALONE_AFTER}"
FIXED_FORMS = "|".join((IP_ADDRESS, ISO_DATE, DAY_FIRST_DATE, SOCIAL_SECURITY, LOCAL_PHONE))
# Cards and phones may hold spaces, but do not go on into a value of another form.
SAME_VALUE = rf"(?! (?:{FIXED_FORMS}))"
# The usual groupings come first, so that a card ends where its last group does.
CARD = (rf"{ALONE_BEFORE}(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}(?:{SAME_VALUE}[ -]\d{{3}})?"
        rf"|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}|\d(?:{SAME_VALUE}[ -]?\d){{12,18}}){ALONE_AFTER}")
PHONE_GROUP = rf"{SAME_VALUE}[ .-]?\d{{2,4}}"
PHONE = (rf"\+(?:1[ .-]?\(?\d{{3}}\)?[ .-]?\d{{3}}[ .-]?\d{{4}}|\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?"
         rf"(?:{PHONE_GROUP}){{2}}(?:(?! {CARD}){PHONE_GROUP})?){ALONE_AFTER}")
NUMBERS = "|".join((FIXED_FORMS, CARD, PHONE))
PERSONAL = rf"{EMAIL}|(?=[\d+(])(?:{NUMBERS})"
# Every recognised value holds one of these; most texts need no further look.
TELLTALE = "[0-9@]"

# Dates from 1900-01-01 on are permuted within 250 x 292 days (to 2099-11-13).
FIRST_DAY, DATE_HALVES = "1900-01-01", (250, 292)


def _digest(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 256)


def _shifted(text: Column, digest: Column) -> Column:
    """Move each digit or letter within its own alphabet by the digest's bytes."""

    def one(char: Column, at: Column) -> Column:
        step = F.conv(F.substring(digest, 2 * (at % 32) + 1, F.lit(2)), 16, 10).cast("int")

        def within(first: str, size: int) -> Column:
            base = ord(first)
            return F.char(base + (F.ascii(char) - base + step) % size)

        return (F.when(char.between("0", "9"), within("0", 10))
                .when(char.between("a", "z"), within("a", 26))
                .when(char.between("A", "Z"), within("A", 26)).otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), one), "")


def permuted(text: Column, key: str) -> Column:
    """Permute a string of ASCII digits and letters; every place keeps its kind."""
    half = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), half).alias("a"),
                      F.substring(text, half + 1, F.length(text)).alias("b"))
    mixed = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), halves,
        lambda s, turn: F.struct(s["b"].alias("a"),
                                 _shifted(s["a"], _digest(key, turn, s["b"])).alias("b")))
    return F.concat(mixed["a"], mixed["b"])


def _permuted_number(number: Column, left: int, right: int, key: str) -> Column:
    """Permute the whole numbers below ``left`` * ``right``."""
    halves = F.struct(F.floor(number / right).cast("long").alias("a"),
                      (number % right).cast("long").alias("b"))

    def step(digest: Column) -> Column:
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")

    def turned(s: Column, turn: Column) -> Column:
        a = (s["a"] + step(_digest(key, turn, s["b"]))) % left
        return F.struct(a.alias("a"),
                        ((s["b"] + step(_digest(key, -turn, a))) % right).alias("b"))

    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), halves, turned)
    return mixed["a"] * right + mixed["b"]


def _in_places_of(text: Column, characters: Column) -> Column:
    """Write ``characters`` over the ASCII digits and letters of ``text``, in order."""

    def one(char: Column, at: Column) -> Column:
        used = F.length(F.regexp_replace(F.substring(text, F.lit(1), at + 1), "[^0-9A-Za-z]", ""))
        return F.when(char.rlike("[0-9A-Za-z]"), F.substring(characters, used, F.lit(1))
                      ).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9A-Za-z]", "")


def _luhn_sum(digits: Column) -> Column:
    def worth(char: Column, at: Column) -> Column:
        digit = char.cast("int")
        return F.when(at % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0),
                       lambda total, x: total + x)


def _card(text: Column, key: str) -> Column:
    """Card numbers keep their length and a valid check digit; other numbers stay.

    Three digits after four groups of four belong to the card only if it is not
    valid without them.
    """
    four_groups = F.regexp_extract(text, r"^\d{4}(?:[ -]\d{4}){3}(?=[ -]\d{3}$)", 0)
    card = F.coalesce(F.when(four_groups != "", F.when(
        _luhn_sum(_plain(four_groups)) % 10 == 0, four_groups)), text)
    digits = _plain(card)
    body = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    new = F.concat(_in_places_of(card, F.concat(body, check.cast("string"))),
                   F.substring(text, F.length(card) + 1, F.length(text)))
    return F.when(_luhn_sum(digits) % 10 == 0, new).otherwise(text)


def _ip_address(text: Column, key: str) -> Column:
    number = F.aggregate(F.split(text, r"\."), F.lit(0).cast("long"),
                         lambda total, octet: total * 256 + octet.cast("long"))
    new = _permuted_number(number, 1 << 16, 1 << 16, key)
    return F.concat_ws(".", *[F.shiftright(new, shift).bitwiseAND(F.lit(255)).cast("string")
                              for shift in (24, 16, 8, 0)])


def _date(text: Column, pattern: str, key: str) -> Column:
    """Real dates in the permuted range become other dates; anything else stays."""
    day = F.datediff(F.try_to_timestamp(text, F.lit(pattern)), F.lit(FIRST_DAY).cast("date"))
    new = F.date_add(F.lit(FIRST_DAY).cast("date"),
                     _permuted_number(day, *DATE_HALVES, key).cast("int"))
    inside = day.between(0, DATE_HALVES[0] * DATE_HALVES[1] - 1)
    return F.when(inside, F.date_format(new, pattern)).otherwise(text)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one recognised value."""
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    country = F.regexp_extract(value, r"^(?:\+(?:1|\d\d))?", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))

    def changed(text: Column) -> Column:
        return _in_places_of(text, permuted(_plain(text), key))

    return (F.when(value.contains("@"), F.concat(changed(local), F.lit("@"), domain))
            .when(value.rlike(f"^(?:{IP_ADDRESS})$"), _ip_address(value, key))
            .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), _date(value, "yyyy-MM-dd", key))
            .when(value.rlike(r"^\d\d\.\d\d\.\d{4}$"), _date(value, "dd.MM.yyyy", key))
            .when(value.rlike(r"^\d\d/\d\d/\d{4}$"), _date(value, "dd/MM/yyyy", key))
            .when(value.rlike(rf"^(?:{CARD})$"), _card(value, key))
            .otherwise(F.concat(country, changed(number))))


def pseudonymise(docs: DataFrame, key: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Replace personal values in whole texts by pseudonyms of the same format.

    Recognised are email addresses (the domain stays), IPv4 addresses, ISO and
    day-first dates, US social security numbers, card numbers with a valid check
    digit, and phone numbers (the country code stays). Returns one row per input
    row: the id, ``text``, ``n_found`` (values recognised) and the input row as
    struct ``row``. Null stays null with ``n_found`` 0; empty texts and texts
    without personal data are unchanged. Each row is treated by itself, so
    nothing is shuffled, and repeated rows, null ids and empty tables need no care.
    """
    text = F.col(text_column)
    found = F.when(text.rlike(TELLTALE),
                   F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    rebuilt = F.array_join(F.zip_with(
        F.split(text, PERSONAL, -1), F.transform(found, lambda v: pseudonym(v, key)),
        lambda between, new: F.concat(between, F.coalesce(new, F.lit("")))), "")
    return docs.select(
        F.col(id_column), F.when(F.size(found) > 0, rebuilt).otherwise(text).alias("text"),
        F.greatest(F.size(found), F.lit(0)).alias("n_found"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
