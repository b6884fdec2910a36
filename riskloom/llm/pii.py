"""Personal data replaced by format-preserving pseudonyms.

Card numbers, bank account numbers, phone numbers, social security numbers,
network addresses and dates are found by pattern, and kept only if they are
valid: check digits hold, dates exist. Their digits are permuted under a key
by a Feistel network over the values of the same format. A pseudonym looks like
the original, equal values get equal pseudonyms in every document, and only
holders of the key can turn them back. Where more digits or capitals follow a
number, it takes the list of finds to do so with certainty. The user part of an e-mail address is
permuted letter by letter within its alphabet.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, functions as F

ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # to 2099-12-31


@lru_cache(maxsize=200_000)
def permute(key: bytes, purpose: str, value: int, size: int, backwards: bool = False) -> int:
    """Keyed permutation of the whole numbers below ``size``.

    A Feistel network over a * b >= size values; results outside the range are
    permuted again until they fall inside, so it stays one to one.
    """
    a = max(1, int(size**0.5))
    b = -(-size // a)

    def mask(turn: int, half: int, modulus: int) -> int:
        text = f"{purpose}:{size}:{turn}:{half}".encode()
        return int.from_bytes(hmac.digest(key, text, "sha256")[:16], "big") % modulus

    while True:
        left, right = divmod(value, b)
        for turn in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
            sign = -1 if backwards else 1
            if turn % 2 == 0:
                left = (left + sign * mask(turn, right, a)) % a
            else:
                right = (right + sign * mask(turn, left, b)) % b
        value = left * b + right
        if value < size:
            return value


def _luhn(digits: str) -> int:
    """The digit that completes a card number."""
    total = sum(sum(divmod(int(d) * 2, 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
    return -total % 10


def _refill(shape: str, digits: str) -> str:
    """Put new digits where ``shape`` has digits."""
    fresh = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(fresh), shape)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _number(key: bytes, purpose: str, digits: str, backwards: bool) -> str:
    return str(permute(key, purpose, int(digits), 10 ** len(digits), backwards)).zfill(len(digits))


def _card(key: bytes, found: str, backwards: bool) -> str | None:
    digits = _digits(found)
    if not 13 <= len(digits) <= 19 or _luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    body = digits[0] + _number(key, "card", digits[1:-1], backwards)
    return _refill(found, body + str(_luhn(body)))


def _iban(key: bytes, found: str, backwards: bool) -> str | None:
    plain = found.replace(" ", "")
    check = lambda country, rest: 98 - int("".join(str(int(c, 36)) for c in rest + country + "00")) % 97
    if not 15 <= len(plain) <= 34 or check(plain[:2], plain[4:]) != int(plain[2:4]):
        return None
    rest = _refill(plain[4:], _number(key, "iban", _digits(plain[4:]), backwards)) if _digits(plain[4:]) else plain[4:]
    fresh = iter(f"{plain[:2]}{check(plain[:2], rest):02d}{rest}")
    return re.sub(r"[^ ]", lambda _: next(fresh), found)


def _phone(key: bytes, found: str, backwards: bool) -> str | None:
    country = re.match(r"\+[0-9]{1,3}(?=[ .(-])|\+[0-9]{2}|", found)[0]
    digits = _digits(found[len(country) :])
    if not 7 <= len(digits) <= 13:
        return None
    return country + _refill(found[len(country) :], _number(key, "phone", digits, backwards))


def _social(key: bytes, found: str, backwards: bool) -> str | None:
    """Areas 000, 666 and from 900, group 00 and serial 0000 are never issued."""
    area, group, serial = map(int, found.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    at = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(key, "social", at, 898 * 99 * 9999, backwards), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _address(key: bytes, found: str, backwards: bool) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    value = permute(key, "address", int.from_bytes(bytes(parts), "big"), 2**32, backwards)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(key: bytes, found: str, backwards: bool) -> str | None:
    for pattern in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"):
        try:
            day = datetime.datetime.strptime(found, pattern).date().toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < DAYS and datetime.date.fromordinal(day + FIRST_DAY).strftime(pattern) == found:
            # dates with slashes keep to days that read the same way round
            if "/" in found:
                day_of = lambda k: datetime.date.fromordinal(k + FIRST_DAY)
                ambiguous = day_of(day).day <= 12
                while True:
                    day = permute(key, "date", day, DAYS, backwards)
                    if (day_of(day).day <= 12) == ambiguous:
                        break
            else:
                day = permute(key, "date", day, DAYS, backwards)
            return datetime.date.fromordinal(day + FIRST_DAY).strftime(pattern)
    return None


_ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")


def _email(key: bytes, found: str, backwards: bool) -> str | None:
    user, domain = found.split("@")
    kinds = [next((a for a in _ALPHABETS if c in a), None) for c in user]
    value, size = 0, 1
    for c, kind in zip(user, kinds):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    value = permute(key, f"email:{domain.lower()}:{''.join(str(_ALPHABETS.index(k)) if k else c for c, k in zip(user, kinds))}", value, size, backwards)
    out = []
    for c, kind in zip(reversed(user), reversed(kinds)):
        if kind:
            value, at = divmod(value, len(kind))
            c = kind[at]
        out.append(c)
    return "".join(reversed(out)) + "@" + domain


#: Patterns in order of trust; the first valid kind at a place wins.
KINDS: dict[str, tuple[str, Callable[[bytes, str, bool], str | None]]] = {
    "email": (r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}\b", _email),
    "iban": (r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    "date": (r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![\w/-])", _date),
    "address": (r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?\w)", _address),
    "social": (r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _social),
    "card": (r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}(?!\w)", _card),
    "phone": (r"(?<![\w.])(?:\+[0-9]{1,3}[ .-]?)(?:\([0-9]{1,5}\)[ .-]?)?[0-9]{1,5}(?:[ .-]?[0-9]{2,5}){1,4}(?!\w)|(?<!\w)\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?!\w)|(?<![\w.-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![\w-])", _phone),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
#: Kinds that may run on into digits or capitals that aren't theirs, such as an expiry date.
_RUN_ON = ("iban", "card")
_HINT = re.compile(r"@|[0-9][^A-Za-z]{0,3}[0-9]")


def _beginnings(kind: str, found: str) -> list[str]:
    """What a match may really be, longest first: all of it, or less up to a blank or hyphen."""
    cuts = [m.start() for m in re.finditer("[ -]", found)] if kind in _RUN_ON else []
    return [found, *(found[:cut] for cut in reversed(cuts))]


def pseudonymise(text: str, key: bytes, backwards: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with its personal data permuted, and (kind, start, length) of each find in the new text."""
    out, finds, at, size = [], [], 0, 0
    place = 0
    while found := _ANY.search(text, place):
        start = found.start()
        matches = ((kind, change, m[0]) for kind, (pattern, change) in KINDS.items() if (m := re.compile(pattern).match(text, start)))
        tries = ((kind, change(key, part, backwards), len(part)) for kind, change, whole in matches for part in _beginnings(kind, whole))
        kind, fresh, length = next((t for t in tries if t[1] is not None), ("", None, 0))
        if fresh is None:
            place = start + 1
            continue
        out += [text[at:start], fresh]
        size += start - at
        finds.append((kind, size, len(fresh)))
        size += len(fresh)
        at = place = start + length
    return "".join(out) + text[at:], finds


def restore(text: str, finds: list[tuple[str, int, int]], key: bytes) -> str:
    """Turn back the pseudonyms that ``finds`` lists, last first, since an address may change its length."""
    for kind, start, length in reversed(finds):
        text = text[:start] + KINDS[kind][1](key, text[start : start + length], True) + text[start + length :]
    return text


FIND = "array<struct<kind:string,start:int,length:int>>"


def pseudonymise_column(df: DataFrame, key: str, text_col: str = "text", finds_col: str = "pii") -> DataFrame:
    """Replace personal data in ``text_col``; list kind, start (from 0) and length of every find in ``finds_col``.

    Texts are read whole and change only where something valid was found. Null
    and empty texts stay as they are, with no finds. All rows and other columns
    stay; a column named ``finds_col`` is replaced. Keep ``key`` secret.
    """
    secret = hashlib.sha256(key.encode()).digest()

    @F.pandas_udf(f"text string, finds {FIND}")
    def change(texts: pd.Series) -> pd.DataFrame:
        rows = [(t, []) if not t or not _HINT.search(t) else pseudonymise(t, secret) for t in texts]
        finds = [[{"kind": k, "start": s, "length": n} for k, s, n in f] for _, f in rows]
        return pd.DataFrame({"text": pd.Series([t for t, _ in rows], dtype=object), "finds": pd.Series(finds, dtype=object)})

    others = [c for c in df.columns if c != finds_col]
    changed = df.select(*others, change(F.col(text_col)).alias("_changed"))
    return changed.select(
        *[F.col("_changed.text").alias(c) if c == text_col else F.col(c) for c in others], F.col("_changed.finds").alias(finds_col)
    )
