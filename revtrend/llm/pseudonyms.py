"""Replace personal data by keyed pseudonyms of the same format.

Phone, card, account (IBAN) and social security numbers, IPv4 and IPv6 addresses, dates in digits and the
names in e-mail addresses are found, validated, and permuted among all values of their format by a
Feistel network: each half of the value is shifted, in turn, by a keyed hash of the other half. A
permutation gives equal values equal pseudonyms in every document and different values different
ones. All of it is column expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.llm.corpus import load_documents

ROUNDS = 8
FIRST_DAY = "1800-01-01"
#: Days in 400 years, the span after which the calendar repeats, as a product of two factors.
DAY_FACTORS = (189, 773)

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"(?<![\d.])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
#: Year first or last, with the same separator twice.
DATE = r"(?<!\d)(?<!\d[./-])(?:\d{4}(?<d>[./-])\d{1,2}\k<d>\d{1,2}|\d{1,2}(?<e>[./-])\d{1,2}\k<e>\d{4})(?![./-]?\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}(?<s>[ -])(?!00)\d{2}\k<s>(?!0000)\d{4}(?![\d-])"
#: Country codes whose numbers have at most 9 or 10 digits; others have up to 12.
NINE_DIGITS, TEN_DIGITS = "3[1-4]|41|48|351", "1|7|44|52|57|9[01]"
COUNTRY_CODE = r"1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d"
_MORE = r"(?:(?:\(0\)|[ .()/-]){0,3}\d)"
ABROAD = rf"(?<![\w+])(?:\+|00(?=[1-9]\d{{0,2}}[ ./(-]))(?:(?:{NINE_DIGITS}){_MORE}{{6,9}}|(?:{TEN_DIGITS}){_MORE}{{6,10}}|(?!{NINE_DIGITS}|{TEN_DIGITS})(?:{COUNTRY_CODE}){_MORE}{{6,12}})(?!\d)"
#: Countries by the characters that follow the check digits of their account numbers.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK|FK|FI|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK", 17: "CH|HR|LI|LV",
    18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "LY|PT|ST",
    22: "IS|TR", 23: "BI|DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 25: "BR|EG|PS|QA|UA",
    26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU",
}
ACCOUNT = r"(?<![A-Za-z0-9])(?=[A-Z]{2}\d{2})(?:" + "|".join(rf"(?:{c})\d\d(?:[ -]?[A-Z0-9]){{{n}}}" for n, c in ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])"
CARD = r"(?<![\d-])(?:\d{13,19}|\d{4}(?<c>[ -])(?:\d{4}\k<c>\d{4}\k<c>\d{4}|\d{6}\k<c>\d{5}))(?![\d-])"
#: Numbers dialled within a country: a zero and 9 or 10 more digits in groups, or ten digits in a
#: row that can be a North American number.
NATIONAL = r"(?<![\w+.,/-])(?:\(?0(?=(?:[ .()/-]{0,2}\d){9,10}(?![ .-]?\d))\d{1,4}\)?(?:[ ./-]\d{2,8}){1,4}|[2-9]\d\d[2-9]\d{6})(?![\w-]|[.,]\d)"
#: IPv6 addresses in public, private or local use; "::" stands for the groups left out.
ADDRESS_6 = (
    r"(?<![\w:.])(?=[23Ff][0-9A-Fa-f]{3}:)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=[0-9A-Fa-f:]*::)(?![0-9A-Fa-f:]*::[0-9A-Fa-f:]*::)(?:[0-9A-Fa-f]{1,4}:{1,2}){1,6}(?:[0-9A-Fa-f]{1,4}|(?<=::)))(?![\w:]|\.\d)"
)
PERSONAL = "|".join([EMAIL, ACCOUNT, ADDRESS, ADDRESS_6, DATE, SOCIAL, PHONE, ABROAD, NATIONAL, CARD])
#: Every match of PERSONAL holds one of these; most texts hold none and are not searched further.
HINT = r"@|\d{2}|\d\.\d|[0-9A-Fa-f]{4}:[0-9A-Fa-f:]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def keyed(key: str, kind: str, turn: Column, half: Column) -> Column:
    """A number below 2**60 that depends on all arguments."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Permute the pairs of ``left`` below ``left_size`` and ``right`` below ``right_size``; a struct of
    ``a`` and ``b``."""

    def turn(state: Column, n: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(n % 2 == 0, F.struct(((a + keyed(key, kind, n, b)) % left_size).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + keyed(key, kind, n, a)) % right_size).alias("b"))
        )

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute a string of 2 to 18 digits among all of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half

    def power(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("long")

    moved = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), power(half), power(rest), key, kind)
    return let(moved, lambda m: F.concat(F.lpad(m["a"].cast("string"), half, "0"), F.lpad(m["b"].cast("string"), rest, "0")))


def with_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, from the left, by ``digits``."""
    slots = F.split(F.regexp_replace(shape, r"\d", "\u0000"), "\u0000", -1)
    return F.array_join(F.zip_with(slots, F.split(digits, ""), lambda text, digit: F.concat(text, F.coalesce(digit, F.lit("")))), "")


def check_digit(digits: Column) -> Column:
    """The digit that completes a number by the Luhn rule."""
    reverse = F.split(F.reverse(digits), "")

    def weighed(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    total = F.aggregate(F.transform(reverse, weighed), F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0)))
    return ((10 - total % 10) % 10).cast("string")


def pseudonym_of_card(found: Column, key: str) -> Column:
    """Issuer digit and a right check digit stay; a number that fails the check is no card."""
    digits = F.regexp_replace(found, r"\D", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    inner = F.concat(F.substring(body, 1, 1), permuted_digits(F.substring(body, F.lit(2), F.length(body) - 1), key, "card"))
    moved = let(inner, lambda i: F.concat(i, check_digit(i)))
    return F.when(check_digit(body) == F.right(digits, F.lit(1)), with_digits(found, moved)).otherwise(found)


def pseudonym_of_phone(found: Column, key: str) -> Column:
    """The ten digits after the country code are permuted, however they are written."""
    digits = F.regexp_replace(found, r"\D", "")
    code = F.substring(digits, F.lit(1), F.length(digits) - 10)
    return with_digits(found, F.concat(code, permuted_digits(F.right(digits, F.lit(10)), key, "phone")))


def pseudonym_of_address(found: Column, key: str) -> Column:
    """An IPv4 address, if no part exceeds 255."""
    part = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    moved = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(1 << 16), F.lit(1 << 16), key, "address")
    written = let(moved, lambda m: F.concat_ws(".", *[n.cast("string") for h in (m["a"], m["b"]) for n in (F.floor(h / 256), h % 256)]))
    return F.when(F.forall(part, lambda p: p < 256), written).otherwise(found)


def pseudonym_of_address_6(found: Column, key: str) -> Column:
    """The first group, which tells the kind of address, stays. All spellings of an address get the
    same pseudonym, written with eight groups."""
    sides = F.split(found, "::")
    groups = [F.filter(F.split(F.coalesce(F.get(sides, F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in (0, 1)]
    zeros = F.array_repeat(F.lit("0"), 8 - F.size(groups[0]) - F.size(groups[1]))
    digits = F.array_join(F.transform(F.concat(groups[0], zeros, groups[1]), lambda g: F.lpad(F.lower(g), 4, "0")), "")

    def written(d: Column) -> Column:
        left, right = [F.conv(F.substring(d, start, 14), 16, 10).cast("long") for start in (5, 19)]
        moved = feistel(left, right, F.lit(1 << 56), F.lit(1 << 56), key, "address 6")
        whole = let(moved, lambda m: F.concat(F.substring(d, 1, 4), *[F.lpad(F.lower(F.hex(m[half])), 14, "0") for half in "ab"]))
        return let(whole, lambda w: F.concat_ws(":", *[F.regexp_replace(F.substring(w, 4 * i + 1, 4), "^0{1,3}", "") for i in range(8)]))

    return let(digits, written)


def pseudonym_of_phone_at_home(found: Column, key: str) -> Column:
    """A leading zero stays; the other digits are permuted as they are after a country code."""
    digits = F.regexp_replace(found, r"\D", "")
    zero = F.regexp_extract(digits, "^0?", 0)
    return with_digits(found, F.concat(zero, permuted_digits(F.substring(digits, F.length(zero) + 1, F.length(digits)), key, "phone")))


def pseudonym_of_phone_abroad(found: Column, key: str) -> Column:
    """The digits after the country code are permuted; a bracketed trunk zero is not one of them."""
    shape = F.replace(found, F.lit("(0)"), F.lit("(\u0001)"))
    digits = F.regexp_replace(shape, r"\D", "")
    code = F.regexp_extract(digits, f"^(?:00)?(?:{COUNTRY_CODE})", 0)
    moved = with_digits(shape, F.concat(code, permuted_digits(F.substring(digits, F.length(code) + 1, F.length(digits)), key, "phone")))
    return F.replace(moved, F.lit("\u0001"), F.lit("0"))


def pseudonym_of_social(found: Column, key: str) -> Column:
    """A social security number becomes another that can be issued: no part is zero, and the first
    is neither 666 nor above 899."""
    digits = F.regexp_replace(found, r"\D", "").cast("long")
    area, group, serial = F.floor(digits / 1_000_000), F.floor(digits / 10_000) % 100, digits % 10_000
    moved = feistel(area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999), key, "social")

    def written(m: Column) -> Column:
        parts = [(m["a"] + 1 + (m["a"] >= 665).cast("int"), 3), (F.floor(m["b"] / 9999) + 1, 2), (m["b"] % 9999 + 1, 4)]
        return F.concat(*[F.lpad(part.cast("string"), size, "0") for part, size in parts])

    return with_digits(found, let(moved, written))


def day_number(year: Column, month: Column, day: Column) -> Column:
    """Days since ``FIRST_DAY``; null if there is no such date in the span of the permutation."""
    written = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    days = F.datediff(F.try_to_timestamp(written, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    return F.when((days >= 0) & (days < DAY_FACTORS[0] * DAY_FACTORS[1]), days)


def pseudonym_of_date(found: Column, key: str) -> Column:
    """A real date from 1800 to 2199 becomes another one, the same in every layout.

    With the year last, slashes mean month first and other separators day first, unless only the
    other order gives a date.
    """
    outer, inner = DAY_FACTORS
    mark = F.regexp_extract(found, r"[./-]", 0)

    def moved(days: Column) -> Column:
        new = let(feistel(F.floor(days / inner), days % inner, F.lit(outer), F.lit(inner), key, "date"), lambda m: m["a"] * inner + m["b"])
        return F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int"))

    def written(part: Column) -> Column:
        one_digit = found.rlike(r"(?<!\d)\d(?!\d)")
        year_first = F.length(part[0]) == 4
        by_month = day_number(part[2], part[0], part[1])
        by_day = day_number(part[2], part[1], part[0])
        month_first = F.when(mark == "/", by_month.isNotNull()).otherwise(by_day.isNull())
        days = F.when(year_first, day_number(part[0], part[1], part[2])).when(month_first, by_month).otherwise(by_day)

        def layout(date: Column) -> Column:
            year = F.lpad(F.year(date).cast("string"), 4, "0")
            month, day = [F.when(one_digit, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0")) for n in (F.month(date), F.day(date))]
            year_last = F.when(month_first, F.concat(month, mark, day)).otherwise(F.concat(day, mark, month))
            return F.when(year_first, F.concat(year, mark, month, mark, day)).otherwise(F.concat(year_last, mark, year))

        return let(days, lambda d: F.when(d.isNotNull(), let(moved(d), layout)))

    return F.coalesce(let(F.split(found, "[./-]"), written), found)


def shifted_characters(text: Column, key: str, kind: Column) -> Column:
    """Permute letters and digits of ``text`` within their kind."""
    half = F.floor(F.length(text) / 2).cast("int")

    def shifted(part: Column, n: Column, other: Column) -> Column:
        secret = F.sha2(F.concat_ws("|", F.lit(key), kind, n.cast("string"), other), 256)

        def move(c: Column, i: Column, digest: Column) -> Column:
            step = F.conv(F.substring(digest, 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int")

            def within(first: str, size: int) -> Column:
                return F.char(F.lit(ord(first)) + (F.ascii(c) - ord(first) + step) % size)

            letter = F.when(c.between("a", "z"), within("a", 26)).when(c.between("A", "Z"), within("A", 26))
            return letter.when(c.between("0", "9"), within("0", 10)).otherwise(c)

        return let(secret, lambda digest: F.array_join(F.transform(F.split(part, ""), lambda c, i: move(c, i, digest)), ""))

    def turn(state: Column, n: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(n % 2 == 0, F.struct(a.alias("a"), shifted(b, n, a).alias("b"))).otherwise(F.struct(shifted(a, n, b).alias("a"), b.alias("b")))

    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    moved = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)
    return let(moved, lambda m: F.concat(m["a"], m["b"]))


def pseudonym_of_email(found: Column, key: str) -> Column:
    """Letters and digits of the name before the ``@`` are shifted within their kind."""
    name, host = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    return F.concat(shifted_characters(name, key, F.lower(host)), F.lit("@"), host)


def remainder_97(account: Column) -> Column:
    """Of an account number with country and check digits moved to its end; letters count from 10."""

    def add(rest: Column, c: Column) -> Column:
        return F.when(c == "", rest).when(c.between("0", "9"), (rest * 10 + F.ascii(c) - ord("0")) % 97).otherwise((rest * 100 + F.ascii(c) - ord("A") + 10) % 97)

    return F.aggregate(F.split(account, ""), F.lit(0), add)


def pseudonym_of_account(found: Column, key: str) -> Column:
    """Country and right check digits stay; a number that fails the check is no account."""
    plain = F.regexp_replace(found, "[ -]", "")
    country, inner = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))

    def written(new: Column) -> Column:
        check = F.lpad((98 - remainder_97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
        slots = F.split(F.regexp_replace(found, "[A-Z0-9]", "\u0000"), "\u0000", -1)
        return F.array_join(F.zip_with(slots, F.split(F.concat(country, check, new), ""), lambda gap, c: F.concat(gap, F.coalesce(c, F.lit("")))), "")

    valid = remainder_97(F.concat(inner, F.substring(plain, 1, 4))) == 1
    return F.when(valid, let(shifted_characters(inner, key, F.concat(F.lit("account "), country)), written)).otherwise(found)


def pseudonym(key: str) -> Callable[[Column], Column]:
    """The replacement of one match of ``PERSONAL``; values that fail validation stay."""
    return lambda found: (
        F.when(F.contains(found, F.lit("@")), pseudonym_of_email(found, key))
        .when(found.rlike(f"^{ACCOUNT}$"), pseudonym_of_account(found, key))
        .when(found.rlike(f"^{ADDRESS}$"), pseudonym_of_address(found, key))
        .when(found.rlike(f"^{ADDRESS_6}$"), pseudonym_of_address_6(found, key))
        .when(found.rlike(f"^{DATE}$"), pseudonym_of_date(found, key))
        .when(found.rlike(f"^{SOCIAL}$"), pseudonym_of_social(found, key))
        .when(found.rlike(f"^{PHONE}$"), pseudonym_of_phone(found, key))
        .when(found.rlike(f"^{ABROAD}$"), pseudonym_of_phone_abroad(found, key))
        .when(found.rlike(f"^{NATIONAL}$"), pseudonym_of_phone_at_home(found, key))
        .otherwise(pseudonym_of_card(found, key))
    )


def pseudonymized(text: Column, key: str) -> Column:
    """``text`` with all personal data replaced; null stays null."""
    new = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), pseudonym(key))
    between = F.split(text, PERSONAL, -1)
    joined = F.array_join(F.zip_with(between, new, lambda t, value: F.concat(t, F.coalesce(value, F.lit("")))), "")
    return F.when(text.rlike(HINT) & text.rlike(PERSONAL), joined).otherwise(text)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs``, all rows and columns, with pseudonyms in ``text_col``.

    ``key`` is the secret: with the same key, equal values get equal pseudonyms in every run.
    Null and empty texts stay as they are.
    """
    return docs.withColumn(text_col, pseudonymized(F.col(text_col), key))


KEY_SETTING = "spark.revtrend.pseudonym.key"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret from the session setting ``spark.revtrend.pseudonym.key``. Without one, a random
    secret is drawn and kept in the setting: pseudonyms then agree within the session only."""
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def run_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return pseudonymize(load_documents(spark, data_dir).select("doc_id", "text"), pseudonym_key(spark))
