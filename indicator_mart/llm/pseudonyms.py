"""Personal data replaced by pseudonyms of the same format.

Numbers and dates are recognised by their form and then validated: check
digits, octets, calendar.  A valid value becomes a whole number, which a keyed
Feistel network permutes within the values of its form; it is applied again
until the result is valid too.  So a card number stays a valid card number,
different values stay different, and equal values stay linked across
documents, while only the key leads back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from indicator_mart.session import ensure_importable

_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
_SMALL = "abcdefghijklmnopqrstuvwxyz"


def permute(value: int, size: int, key: bytes, rounds: int = 8) -> int:
    """A keyed permutation of the whole numbers below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(rounds):
            digest = hashlib.blake2b(bytes([i]) + right.to_bytes(width, "big"), key=key, digest_size=min(64, width + 8)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _key(key: bytes, fixed: str) -> bytes:
    """A key of its own for values that share a part which stays."""
    return hashlib.blake2b(fixed.encode(), key=key, digest_size=32).digest()


def _recode(text: str, key: bytes, valid: Callable[[str], bool]) -> str:
    """Permute the digits and letters of a text, each within its kind, until the result is valid."""
    kinds = ["0123456789" if c.isdigit() else _SMALL if c.islower() else _SMALL.upper() for c in text]
    size = 1
    for kind in kinds:
        size *= len(kind)
    value = 0
    for c, kind in zip(text, kinds, strict=True):
        value = value * len(kind) + kind.index(c)
    while True:
        value = permute(value, size, key)
        rest, out = value, []
        for kind in reversed(kinds):
            rest, at = divmod(rest, len(kind))
            out.append(kind[at])
        if valid(result := "".join(reversed(out))):
            return result


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return digits[0] != "0" and (sum(map(int, digits[-1::-2])) + sum(d * 2 - 9 * (d > 4) for d in doubled)) % 10 == 0


_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _iban(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _social(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _refill(form: str, characters: str) -> str:
    """``form`` with its letters and digits replaced in turn."""
    following = iter(characters)
    return "".join(next(following) if c.isalnum() else c for c in form)


def _checked(valid: Callable[[str], bool], fixed: int = 0) -> Callable[[str, bytes], str | None]:
    """Handles a number of which the first ``fixed`` characters stay."""

    def change(found: str, key: bytes) -> str | None:
        bare = "".join(filter(str.isalnum, found))
        if not valid(bare):
            return None
        head = bare[:fixed]
        return _refill(found, head + _recode(bare[fixed:], _key(key, head), lambda rest: valid(head + rest)))

    return change


def _change_iban(found: str, key: bytes) -> str | None:
    bare = found.replace(" ", "")
    if not _iban(bare):
        return None
    account = _recode(bare[4:], _key(key, bare[:2]), lambda _: True)
    check = 98 - int("".join(str(int(c, 36)) for c in account + bare[:2] + "00")) % 97
    return _refill(found, f"{bare[:2]}{check:02d}{account}")


def _change_phone(found: str, key: bytes) -> str | None:
    """The country code stays; so do the places of blanks, dashes and brackets."""
    code = re.match(r"\+\d{1,3}(?=[ ./(-])", found)
    head, rest = (code[0], found[code.end() :]) if code else ("", found)
    digits = "".join(filter(str.isdigit, rest))
    if not (7 if code else 9) <= len(digits) <= 14:
        return None
    return head + _refill(rest, _recode(digits, _key(key, head), lambda _: True))


def _change_address(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255 or not parts[0]:
        return None
    value = int.from_bytes(bytes(parts), "big")
    while True:
        value = permute(value, 1 << 32, key)
        if value >> 24:
            return ".".join(map(str, value.to_bytes(4, "big")))


def _change_date(found: str, key: bytes) -> str | None:
    sign = next(c for c in found if not c.isdigit())
    forms = ("%Y-%m-%d",) if found[4] == "-" else (f"%d{sign}%m{sign}%Y", f"%m{sign}%d{sign}%Y")
    for form in forms:
        try:
            day = dt.datetime.strptime(found, form).date().toordinal()
        except ValueError:
            continue
        if _FIRST_DAY <= day <= _LAST_DAY:
            other = permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key) + _FIRST_DAY
            return dt.date.fromordinal(other).strftime(form)
    return None


def _change_email(found: str, key: bytes) -> str | None:
    name, _, host = found.partition("@")
    bare = "".join(c for c in name if c.isalnum())
    return f"{_refill(name, _recode(bare, _key(key, host.lower()), lambda _: True))}@{host}" if bare else None


_FREE, _END = r"(?<![A-Za-z0-9_])", r"(?![A-Za-z0-9_]|\.\d)"
# After a country or area code, groups of digits may have any length; other numbers need three short groups.
_LONG_PHONE = (
    r"(?:\+\d{1,3}[ ./-]?(?:\(\d{1,5}\)[ ./-]?)?|\(\d{2,5}\)[ ./-]?|0\d{1,4}[ .-]|0\d{2,4}/)"
    r"\d{1,12}(?:[ ./-]\d{2,12}){0,5}"
)
_SHORT_PHONE = r"\d{2,4}[ .-]\d{2,4}(?:[ .-]\d{2,4}){1,4}"
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _change_email),
    "iban": (rf"{_FREE}[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{_END}", _change_iban),
    "card": (rf"{_FREE}\d(?:[ -]?\d){{12,18}}{_END}", _checked(_luhn, fixed=1)),
    "address": (rf"(?<![\w.])\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?!\.?\w)", _change_address),
    "date": (rf"{_FREE}(?:\d{{4}}-\d\d-\d\d|\d{{1,2}}([./])\d{{1,2}}\1\d{{4}}){_END}", _change_date),
    "social": (rf"{_FREE}\d{{3}}-\d\d-\d{{4}}{_END}", _checked(_social)),
    "phone": (rf"(?<![\w+])(?:{_LONG_PHONE}|{_SHORT_PHONE}|\+\d{{8,15}}){_END}", _change_phone),
}
_PATTERNS = {kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in KINDS.items()}
_CARD_GROUPS = re.compile(r"\d{4,}(?:[ -]\d{4,})*(?:[ -]\d+)?", re.ASCII)
# What a part of a match must look like to be tried alone; without that, lists of small numbers would nearly always hold a "card".
_PARTS: dict[str, Callable[[str], bool]] = {
    "iban": lambda part: _IBAN_LENGTHS.get(part[:2], len(bare := part.replace(" ", ""))) == len(bare),
    "card": lambda part: bool(_CARD_GROUPS.fullmatch(part)),
    "phone": lambda part: part[0] in "+(0",
}
_DIGITS = re.compile(r"\d[\d .()/-]{4,}\d|[A-Z]{2}\d\d", re.ASCII)


@lru_cache(maxsize=100_000)
def _pseudonym(kind: str, found: str, key: bytes) -> str | None:
    return KINDS[kind][1](found, hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest())


def _values(kind: str, text: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and pseudonym of every value of a kind.

    A match may hold a neighbouring number or code as well.  Where it is not
    valid, its parts are tried: first those with the same start, the longest
    first, then those that start later.
    """
    pattern, is_part = _PATTERNS[kind], _PARTS.get(kind)
    at = tried = 0
    while m := pattern.search(text, at):
        start, end = m.span()
        new = _pseudonym(kind, m[0], key) if start >= tried or (is_part and is_part(m[0])) else None
        if new is None and is_part:
            tried = max(tried, end)
            for stop in range(end - 1, start, -1):
                if text[stop] in " -" and pattern.fullmatch(text, start, stop) and is_part(text[start:stop]):
                    new = _pseudonym(kind, text[start:stop], key)
                    if new is not None:
                        end = stop
                        break
        if new is not None:
            yield start, end, new
        at = end if new is not None or not is_part else start + 1


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with personal data replaced, and the kinds of what was found in order."""
    numbers = bool(_DIGITS.search(text))
    spans: list[tuple[int, int, str, str]] = []
    rest = text  # what was found is blotted out, so that later kinds look only beside it
    for kind in KINDS:
        if numbers if kind != "email" else "@" in text:
            found = list(_values(kind, rest, key))
            spans += [(start, end, kind, new) for start, end, new in found]
            if found:
                parts, at = [], 0
                for start, end, _ in found:
                    parts += [rest[at:start], "\0" * (end - start)]
                    at = end
                rest = "".join([*parts, rest[at:]])
    parts, at = [], 0
    for start, end, _, new in sorted(spans):
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), [kind for _, _, kind, _ in sorted(spans)]


def pseudonymised(spark: SparkSession, text: Column, secret: str) -> Column:
    """A struct of ``text`` with pseudonyms and ``kinds``, an array naming what was replaced.

    NULL stays NULL with no kinds.  A text without personal data stays as it is.
    The same secret gives the same pseudonyms in every run.
    """
    ensure_importable(spark)
    key = hashlib.blake2b(secret.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, kinds array<string>")
    def change(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if t is None else pseudonymise(t, key) for t in texts]
        return pd.DataFrame(rows, columns=["text", "kinds"])

    return change(text.cast("string"))
