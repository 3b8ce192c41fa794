"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, US social security numbers, IPv4 addresses and
dates are validated, then permuted within their own format by a keyed Feistel
network: equal values get equal pseudonyms in every document, different values
different ones, and a pseudonym still passes the checks of its format.  E-mail
addresses get a name made from their keyed digest.

Everything is a column expression, evaluated inside the scan's own stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"[\p{L}\p{N}._%+-]{1,64}@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
ADDRESS = rf"{OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])"
DATE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"
SECURITY = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
#: Between the groups of a phone number; French texts use the two spaces that do not break.
GAP = r"[ \xA0\x{202F}.-]"
#: Numbers without country code that begin with a zero, as in France and in Germany.
NATIONAL = rf"0[0-9](?:{GAP}[0-9]{{2}}){{4}}|0[1-9][0-9]{{1,3}}[ \xA0\x{{202F}}/][0-9]{{6,8}}"
#: Groups after a country code.  Usual ones come first, so that a number that follows is not taken in.
GROUPS = (
    rf"[0-9]{{3}}{GAP}[0-9]{{3}}{GAP}[0-9]{{3,4}}|[0-9]{{1,3}}{GAP}[0-9]{{4,5}}{GAP}[0-9]{{4}}"
    rf"|[0-9](?:{GAP}[0-9]{{2}}){{4}}|[0-9]{{2}}{GAP}[0-9]{{3}}(?:{GAP}[0-9]{{2}}){{2}}"
    rf"|(?:[0-9]{{2,5}}{GAP})?[0-9]{{5,12}}(?:-[0-9]{{1,4}})?|[0-9]{{1,5}}(?:{GAP}[0-9]{{2,4}}){{1,4}}"
)
PHONE = (
    r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}"
    rf"|(?:\+[0-9]{{1,3}}{GAP})?[0-9]{{3}}{GAP}[0-9]{{3}}{GAP}[0-9]{{4}}"
    rf"|\+(?=(?:[ \xA0\x{{202F}}.()-]{{0,3}}[0-9]){{8}})[0-9]{{1,3}}(?:{GAP}|{GAP}?\(0\){GAP}?)(?:{GROUPS})"
    rf"|\+[0-9]{{1,3}}(?:[.-][0-9]{{2,4}}){{2,4}}|\+[0-9]{{8,15}}|{NATIONAL}"
)
#: The country code of a number, up to its first gap or else by the numbering plan.
COUNTRY = (
    r"^\+(?:[0-9]{1,3}(?![0-9])"
    r"|1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
)
CARD = r"[0-9]{13,19}|[0-9]{4}(?:-[0-9]{4}){3}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
#: A value neither begins nor ends inside a longer word or number, but a time may follow a date.
ANY = (
    rf"(?<![\p{{L}}\p{{N}}_])(?<![0-9][.])(?:(?:{DATE})(?=[Tt][0-9])"
    rf"|(?:{EMAIL}|{ADDRESS}|{DATE}|{SECURITY}|{PHONE}|{CARD})(?![\p{{L}}\p{{N}}_]))"
)

#: 400 years, 1800 to 2199, have 189 * 773 days.
FIRST_DATE, DATE_ROWS, DATE_COLUMNS = "1800-01-01", 189, 773


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _scramble(key: str, kind: str, turn: Column, value: Column) -> Column:
    """Keyed pseudo-random number below 2 ** 60."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn, value), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_pair(left: Column, right: Column, rows: Column, columns: Column, key: str, kind: str) -> Column:
    """Permute the pairs (left below ``rows``, right below ``columns``) among themselves."""

    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.struct(
            F.when(i % 2 == 1, F.pmod(a + _scramble(key, kind, i, b), rows)).otherwise(a).alias("a"),
            F.when(i % 2 == 0, F.pmod(b + _scramble(key, kind, i, a), columns)).otherwise(b).alias("b"),
        )

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute all digit strings of the same length, of 2 to 19 digits."""
    size = F.length(digits)
    head = F.floor(size / 2).cast("int")
    tail = size - head
    pair = permute_pair(
        F.substring(digits, F.lit(1), head),
        F.substring(digits, head + 1, tail),
        F.pow(F.lit(10), head).cast("long"),
        F.pow(F.lit(10), tail).cast("long"),
        key,
        kind,
    )
    return _with(
        pair,
        lambda p: F.concat(F.lpad(p["a"].cast("string"), head, "0"), F.lpad(p["b"].cast("string"), tail, "0")),
    )


def luhn_sum(digits: Column) -> Column:
    """Check sum of a card number; a valid one is divisible by ten."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _lay_out(shape: Column, digits: Column) -> Column:
    """Write ``digits`` in place of those of ``shape``, which has as many."""

    def put(done: Column, i: Column) -> Column:
        sign = F.substring(shape, i, F.lit(1))
        digit = sign.rlike("[0-9]")
        return F.struct(
            F.concat(done["out"], F.when(digit, F.substring(digits, done["at"], F.lit(1))).otherwise(sign)).alias("out"),
            (done["at"] + digit.cast("int")).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(F.sequence(F.lit(1), F.length(shape)), start, put, lambda done: done["out"])


def _card(value: Column, digits: Column, key: str) -> Column:
    """Keep the first digit, permute the rest and set the check digit anew."""
    body = F.concat(
        F.substring(digits, 1, 1),
        _with(F.substring(digits, F.lit(2), F.length(digits) - 2), lambda rest: permute_digits(rest, key, "card")),
    )
    checked = _with(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return _with(checked, lambda number: _lay_out(value, number))


def _phone(value: Column, digits: Column, key: str) -> Column:
    """Permute the number, however it is written; a country code and a zero for calls within the country stay."""
    code = (
        F.when(value.startswith("+"), F.length(F.regexp_extract(value, COUNTRY, 0)) - 1 + value.contains("(0)").cast("int"))
        .when(value.rlike(f"^(?:{NATIONAL})$"), 1)
        .otherwise(0)
    )
    number = F.substring(digits, code + 1, F.length(digits) - code)
    moved = F.concat(F.substring(digits, F.lit(1), code), _with(number, lambda n: permute_digits(n, key, "phone")))
    return _with(moved, lambda m: _lay_out(value, m))


def _security(value: Column, digits: Column, key: str) -> Column:
    """Permute the numbers that can be issued among themselves; null for another.

    Areas run from 001 to 899 without 666, groups from 01 to 99 and serials from
    0001 to 9999.
    """
    area, group, serial = (F.substring(digits, a, n).cast("int") for a, n in ((1, 3), (4, 2), (6, 4)))
    issued = ~area.isin(0, 666) & (area < 900) & (group > 0) & (serial > 0)
    place = area - 1 - (area > 666).cast("int")
    pair = permute_pair(place * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999), key, "security")

    def write(p: Column) -> Column:
        place = F.floor(p["a"] / 99)
        area = place + 1 + (place >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, p["a"] % 99 + 1, p["b"] + 1)

    return F.when(issued, _with(pair, write))


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    half = F.lit(65536)
    pair = permute_pair(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], half, half, key, "address")

    def write(p: Column) -> Column:
        octets = [F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256]
        return F.concat_ws(".", *[octet.cast("string") for octet in octets])

    return _with(pair, write)


def _date(value: Column, key: str) -> Column:
    """Another date in the same layout; null where the value is no date of 1800 to 2199."""
    first = F.lit(FIRST_DATE).cast("date")

    def move(day: Column) -> Column:
        rows, columns = F.lit(DATE_ROWS), F.lit(DATE_COLUMNS)
        pair = permute_pair(F.floor(day / columns), day % columns, rows, columns, key, "date")
        moved = _with(pair, lambda p: F.date_add(first, (p["a"] * columns + p["b"]).cast("int")))
        return F.when((day >= 0) & (day < rows * columns), moved)

    def in_layout(layout: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), first)
        return F.date_format(_with(day, move), layout)

    def first_of(*layouts: str) -> Column:
        return F.coalesce(*map(in_layout, layouts))

    return (
        F.when(value.contains("-"), first_of("yyyy-MM-dd", "yyyy-M-d"))
        .when(value.contains("."), first_of("dd.MM.yyyy", "d.M.yyyy"))
        .otherwise(first_of("dd/MM/yyyy", "MM/dd/yyyy", "d/M/yyyy", "M/d/yyyy"))
    )


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one value; null if it fails the checks of its format."""
    name = F.concat(F.lit("user"), F.substring(F.sha2(F.concat(F.lit(f"{key}:email:"), F.lower(value)), 256), 1, 16))

    def number(digits: Column) -> Column:
        return (
            F.when(value.rlike(f"^(?:{SECURITY})$"), _security(value, digits, key))
            .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, digits, key))
            .when(luhn_sum(digits) % 10 == 0, _card(value, digits, key))
        )

    return (
        F.when(value.contains("@"), F.concat(name, F.lit("@example.org")))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .otherwise(_with(F.regexp_replace(value, "[^0-9]", ""), number))
    )


def replace_personal_data(text: Column, key: str) -> Column:
    """The text with a pseudonym in place of each valid personal value.

    Numbers that fail their format's checks stay as they are, and so does a text
    without any value.  A null stays null.
    """
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    replaced = F.transform(values, lambda value: F.coalesce(pseudonym(value, key), value))
    between = F.split(text, ANY, -1)
    joined = F.zip_with(between, F.concat(replaced, F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    return F.when(text.rlike("[0-9@]"), F.array_join(joined, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Return every row of ``docs`` with personal data in ``text`` replaced; other columns stay.

    ``key`` decides the pseudonyms: keep it secret, and the same for all tables
    whose values should stay linked.
    """
    return docs.withColumn("text", replace_personal_data(F.col("text"), key))
