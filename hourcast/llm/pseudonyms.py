"""Replace personal data by pseudonyms of the same format.

E-mail addresses, payment cards with a valid check digit, North American phone numbers, IPv4 addresses and ISO dates
are permuted by a keyed Feistel network within their own format: a card becomes a card with a valid check digit, a date
another date.  The permutation is one to one and depends on the value and the key alone, so equal values stay equal
in all documents, however a number is spaced.  Only built-in functions are used.

Null texts stay null, texts without personal data stay as they are.  Spark's plans and event logs show a digest of the
key; whoever can read that digest can undo the pseudonyms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PHONE = (r"(?<![\w+])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
         r"|(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4})(?!\w)")
CARD = r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"
ADDRESS = rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\w)"
#: A time may follow the date; it stays.
DATE = r"(?<![\w-])(?:19|20)\d\d-[01]\d-[0-3]\d(?:(?=[Tt]\d\d)|(?![\w-]))"
ANY = "|".join((EMAIL, DATE, ADDRESS, PHONE, CARD))

FIRST_DAY = "1900-01-01"
#: Days from 1900 to 2099 are 17 times 4297, so a day is two symbols without a rest.
DAY_RADICES = (17, 4297)


def characters(text: Column) -> Column:
    """The code points of a text that isn't empty."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.substring(text, k, F.lit(1)))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once and written once in the plan."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def permute(symbols: Column, radices: Column, kind: Column, key: str, rounds: int = 10) -> Column:
    """One-to-one keyed map of symbol lists; symbol k is from 0 to before radix k.

    Each round shifts one half by a digest of the other half, then the halves change places.
    """
    def one_round(now: Column, turn: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), kind, turn.cast("string"), F.array_join(now["by"].cast("array<string>"), ","))
        shift = lambda digest, k: F.conv(F.substring(digest, 8 * (k % 16) + 1, F.lit(8)), 16, 10).cast("long")
        shifted = let(F.sha2(seed, 512), lambda digest: F.transform(now["half"], lambda x, k: (x + shift(digest, k)) % F.get(now["radices"], k)))
        return F.struct(now["by"].alias("half"), shifted.alias("by"), now["by_radices"].alias("radices"), now["radices"].alias("by_radices"))

    middle = F.floor(F.size(symbols) / 2).cast("int")
    left = lambda values: F.slice(values, F.lit(1), middle)
    right = lambda values: F.slice(values, middle + 1, F.size(values) - middle)
    start = F.struct(right(symbols).alias("half"), left(symbols).alias("by"), right(radices).alias("radices"), left(radices).alias("by_radices"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * (rounds // 2))), start, one_round, lambda now: F.concat(now["by"], now["half"]))


def _longs(*values: int) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _joined(symbols: Column, by: str = "") -> Column:
    return F.array_join(symbols.cast("array<string>"), by)


def _refill(written: Column, digits: Column) -> Column:
    """The written form with its digits replaced in order."""
    at = lambda k: F.length(_digits(F.substring(written, F.lit(1), k + 1)))
    put = lambda c, k: F.when(c.rlike(r"\d"), F.substring(digits, at(k), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(characters(written), put), "")


def luhn(digits: Column) -> Column:
    """Luhn sum modulo 10; 0 for valid card numbers."""
    doubled = lambda c, k: c.cast("int") * (1 + k % 2)
    crossed = F.transform(F.transform(characters(F.reverse(digits)), doubled), lambda x: x - F.when(x > 9, 9).otherwise(0))
    return F.aggregate(crossed, F.lit(0), lambda a, x: a + x) % 10


class Format(NamedTuple):
    """How values of one kind become lists of symbols and back.

    ``valid`` and ``radices`` take the value, ``symbols`` too; ``restore`` takes the value and its new symbols.
    """

    valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    restore: Callable[[Column, Column], Column]


def _lowest(c: Column) -> Column:
    """Code of the first character of the class of ``c``; of ``c`` itself if it is neither letter nor digit."""
    return F.when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65).when(c.rlike("[0-9]"), 48).otherwise(F.ascii(c))


def _name(email: Column) -> Column:
    return characters(F.substring_index(email, "@", 1))


def _email(value: Column, new: Column) -> Column:
    """Letters stay letters of their case and digits stay digits; the domain stays."""
    name = F.array_join(F.zip_with(new, _name(value), lambda x, c: F.char(x + _lowest(c))), "")
    return F.concat(name, F.lit("@"), F.substring_index(value, "@", -1))


def _day(date: Column) -> Column:
    return F.date_diff(F.try_to_date(date, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")


def _card(value: Column, new: Column) -> Column:
    """The first digit stays and the check digit is made valid again."""
    body = F.concat(F.substring(_digits(value), 1, 1), _joined(new))
    whole = let(body, lambda body: F.concat(body, ((10 - luhn(F.concat(body, F.lit("0")))) % 10).cast("string")))
    return let(whole, lambda whole: _refill(value, whole))


def _phone_digits(value: Column) -> Column:
    """Digit and place, as 10 * place + digit, of the ten digits after the country code."""
    digits = characters(F.substring(_digits(value), -10, 10))
    return F.transform(digits, lambda c, k: c.cast("long") + 10 * k)


def _leads(digit: Column) -> Column:
    return F.floor(digit / 10).isin(0, 3)


def _lowest_phone_digit(digit: Column) -> Column:
    return F.when(_leads(digit) & (digit % 10 >= 2), 2).otherwise(0)


def _phone_radix(digit: Column) -> Column:
    return F.when(~_leads(digit), 10).when(digit % 10 >= 2, 8).otherwise(2).cast("long")


def _phone(value: Column, new: Column) -> Column:
    """A country code stays; where area or exchange begin with 2 to 9, they still do."""
    country = F.substring(_digits(value), F.lit(1), F.length(_digits(value)) - 10)
    number = F.zip_with(new, _phone_digits(value), lambda x, d: x + _lowest_phone_digit(d))
    return let(F.concat(country, _joined(number)), lambda digits: _refill(value, digits))


FORMATS = {
    "email": Format(lambda v: v.contains("@"), lambda v: F.transform(_name(v), lambda c: (F.ascii(c) - _lowest(c)).cast("long")),
                    lambda v: F.transform(_name(v), lambda c: F.when(c.rlike("[A-Za-z]"), 26).when(c.rlike("[0-9]"), 10).otherwise(1).cast("long")),
                    _email),
    "date": Format(lambda v: v.rlike(f"^{DATE}$") & (_day(v) >= 0),
                   lambda v: let(_day(v), lambda n: F.array(F.floor(n / DAY_RADICES[1]), n % DAY_RADICES[1])),
                   lambda v: _longs(*DAY_RADICES),
                   lambda v, new: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(new, F.lit(0)) * DAY_RADICES[1] + F.get(new, F.lit(1))).cast("int")), "yyyy-MM-dd")),
    "address": Format(lambda v: v.rlike(f"^{ADDRESS}$"), lambda v: F.split(v, r"\.").cast("array<long>"),
                      lambda v: _longs(256, 256, 256, 256), lambda v, new: _joined(new, ".")),
    "phone": Format(lambda v: v.rlike(f"^(?:{PHONE})$"),
                    lambda v: F.transform(_phone_digits(v), lambda d: d % 10 - _lowest_phone_digit(d)),
                    lambda v: F.transform(_phone_digits(v), _phone_radix), _phone),
    "card": Format(lambda v: v.rlike(f"^{CARD}$") & (luhn(_digits(v)) == 0),
                   lambda v: let(_digits(v), lambda d: characters(F.substring(d, F.lit(2), F.length(d) - 2)).cast("array<long>")),
                   lambda v: F.array_repeat(F.lit(10).cast("long"), F.length(_digits(v)) - 2), _card),
}


def _by_kind(kind: Column, results: dict[str, Column]) -> Column:
    first, *others = results.items()
    out = F.when(kind == first[0], first[1])
    for name, result in others:
        out = out.when(kind == name, result)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The value's pseudonym; a value that is valid in none of the formats stays."""
    kind = F.coalesce(*[F.when(f.valid(value), F.lit(name)) for name, f in FORMATS.items()])

    def of_kind(kind: Column) -> Column:
        symbols = _by_kind(kind, {name: f.symbols(value) for name, f in FORMATS.items()})
        radices = _by_kind(kind, {name: f.radices(value) for name, f in FORMATS.items()})
        new = let(F.struct(symbols.alias("s"), radices.alias("r")), lambda x: permute(x["s"], x["r"], kind, key))
        return let(new, lambda new: _by_kind(kind, {name: f.restore(value, new) for name, f in FORMATS.items()}))

    return F.coalesce(let(kind, of_kind), value)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced; all other columns stay."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    given = F.col(text)
    found = F.transform(F.regexp_extract_all(given, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, secret))
    joined = F.zip_with(F.split(given, ANY, -1), found, lambda before, new: F.concat(before, F.coalesce(new, F.lit(""))))
    return docs.withColumn(text, F.when(given.rlike(ANY), F.array_join(joined, "")).otherwise(given))
