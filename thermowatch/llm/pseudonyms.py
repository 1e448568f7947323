"""Format-preserving pseudonyms for personal data, by a keyed Feistel permutation.

Each value is read as a number among all values of its format, the number is
permuted under a secret key, and the result is written in the same format.  So
a card number becomes another valid card number and a date another date, equal
values stay equal across documents, and without the key nothing leads back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache, partial
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame

from thermowatch.llm.batches import add_text_columns

ROUNDS = 10
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)
HEX = digits + "abcdef"


#: Finds digits of other scripts than ASCII.
OTHER_DIGITS = re.compile(r"[^\D0-9]")


@lru_cache(100_000)
def letters_like(letter: str) -> str:
    """Letters near this one in Unicode with the same case: the alphabet of its script, or a part of it."""
    kind, width, found = unicodedata.category(letter), 64, ""
    while len(found) < 20 and width < 1 << 20:
        width *= 2
        first = ord(letter) // width * width
        found = "".join(chr(c) for c in range(first, min(first + width, 0x110000)) if unicodedata.category(chr(c)) == kind)
    return found


def ascii_digits(text: str) -> str:
    """The text with the digits of every script written as 0-9."""
    return OTHER_DIGITS.sub(lambda m: str(unicodedata.decimal(m[0])), text)


def digits_as_in(text: str, model: str) -> str:
    """Write the digits 0-9 of a text in the scripts of the model's digits, place by place; the last one goes on."""
    zeros = [ord(c) - unicodedata.decimal(c) for c in model if c.isdecimal()]
    if set(zeros) <= {ord("0")}:
        return text
    rest = iter(zeros)
    return "".join(chr(next(rest, zeros[-1]) + int(c)) if c in digits else c for c in text)


class Feistel:
    """Permutations of the numbers below any size, one per secret key and format name."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def permute(self, value: int, size: int, name: str) -> int:
        """Image of ``value`` among 0 .. size-1: permutes a square grid and walks on while outside."""
        side = max(2, int((size - 1).bit_length() + 1) // 2)
        mask = (1 << side) - 1
        while True:
            left, right = value >> side, value & mask
            for i in range(ROUNDS):
                data = f"{name}:{size}:{i}:{right}".encode()
                mixed = int.from_bytes(hashlib.blake2b(data, key=self.key).digest(), "big")
                left, right = right, left ^ mixed & mask
            value = left << side | right
            if value < size:
                return value

    def characters(self, text: str, name: str, alphabets: tuple[str, ...] = (digits, ascii_lowercase, ascii_uppercase),
                   ) -> str:
        """Permute the characters of a text, each within its alphabet and 64 at a time.

        Letters in none of the alphabets have that of their script; signs stay.
        """
        own = [next((a for a in alphabets if c in a), letters_like(c) if c.isalpha() else "") for c in text]
        places, out = [(i, a) for i, a in enumerate(own) if a], list(text)
        for first in range(0, len(places), 64):
            part = places[first:first + 64]
            value, size = 0, 1
            for i, alphabet in part:
                value, size = value * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
            shape = "".join(a[0] for _, a in part)
            value = self.permute(value, size, f"{name}{first or ''}:{shape}")
            for i, alphabet in reversed(part):
                value, rest = divmod(value, len(alphabet))
                out[i] = alphabet[rest]
        return "".join(out)


def luhn_digit(number: str) -> str:
    """Check digit that makes ``number`` a valid card number."""
    total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(number)))
    return str(-total % 10)


def _refill(shape: str, number: str) -> str:
    """Write digits into the digit places of a text."""
    rest = iter(number)
    return "".join(next(rest) if c in digits else c for c in shape)


def card(feistel: Feistel, text: str) -> str | None:
    """A card number with valid check digit; the first digit, its network, stays."""
    number = "".join(c for c in text if c in digits)
    if luhn_digit(number[:-1]) != number[-1]:
        return None
    body = number[0] + feistel.characters(number[1:-1], "card" + number[0])
    return _refill(text, body + luhn_digit(body))


def iban(feistel: Feistel, text: str) -> str | None:
    """An account number whose check digits are valid; the country stays."""
    plain = text.replace(" ", "")

    def remainder(country: str, check: str, body: str) -> int:
        return int("".join(str(int(c, 36)) for c in body + country + check)) % 97

    if not 15 <= len(plain) <= 34 or remainder(plain[:2], plain[2:4], plain[4:]) != 1:
        return None
    body = feistel.characters(plain[4:], "iban" + plain[:2])
    made = iter(plain[:2] + f"{98 - remainder(plain[:2], '00', body):02d}" + body)
    return "".join(c if c == " " else next(made) for c in text)


def ip_address(feistel: Feistel, text: str) -> str | None:
    """An IPv4 address."""
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, feistel.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip").to_bytes(4, "big")))


def date(feistel: Feistel, text: str) -> str | None:
    """A calendar date from 1900 to 2099: year first, or day.month.year, or month/day/year.

    With slashes it is day/month/year if month/day/year is no valid date.  The
    order of the parts stays, and so does whether small numbers begin with 0.
    """
    parts = re.split(r"[-./]", text)
    orders = ["ymd"] if len(parts[0]) == 4 else ["mdy", "dmy"] if "/" in text else ["dmy"]
    for order in orders:
        y, m, d = (int(parts[order.index(c)]) for c in "ymd")
        try:
            day = dt.date(y, m, d)
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        span = (LAST_DAY - FIRST_DAY).days + 1
        day = FIRST_DAY + dt.timedelta(feistel.permute((day - FIRST_DAY).days, span, "date"))
        made = {"y": day.year, "m": day.month, "d": day.day}
        return re.search(r"[-./]", text)[0].join(f"{made[c]:0{len(p)}d}" for c, p in zip(order, parts))
    return None


def social_security(feistel: Feistel, text: str) -> str | None:
    """A US social security number; areas 000, 666 and from 900, group 00 and serial 0000 don't exist."""
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return None
    return feistel.characters(text, "ssn")


def phone(feistel: Feistel, text: str) -> str | None:
    """A phone number of 9 to 15 digits; its country code stays."""
    if not 9 <= sum(c in digits for c in text) <= 15:
        return None
    code = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
    return code + feistel.characters(text[len(code):], "phone" + code)


def email(feistel: Feistel, text: str) -> str | None:
    """An e-mail address; only the top-level domain stays."""
    name, _, host = text.rpartition("@")
    host, _, top = host.rpartition(".")
    return f"{feistel.characters(name, 'mail')}@{feistel.characters(host, 'host')}.{top}"


def secret(feistel: Feistel, text: str) -> str | None:
    """A password, token or access key; what names it stays."""
    begin = re.match(r"AKIA|(?:[^=:]*[=:]\s*[\"']?)?", text).end()
    value = text[begin:]
    alphabets = (HEX,) if set(value) <= set(HEX) else (digits, ascii_lowercase, ascii_uppercase)
    parts = [feistel.characters(value[i:i + 48], f"secret{i}", alphabets) for i in range(0, len(value), 48)]
    return text[:begin] + "".join(parts)


#: What a text must hold to be searched for a kind, how the kind looks, and how its pseudonym is made.
KINDS: list[tuple[re.Pattern, re.Pattern, Callable[[Feistel, str], str | None]]] = [
    (re.compile(hint), re.compile(pattern), make) for hint, pattern, make in [
        ("@", r"(?<![\w.+%-])[\w.+%-]+@(?:[\w-]{1,63}\.)+[^\W\d_]{2,24}\b", email),
        ("AKIA", r"\bAKIA[0-9A-Z]{16}\b", secret),
        # After a colon, short values without a digit are mostly prose.
        ("[=:]", r"\b(?i:password|passwd|pwd|secret|token|api_?key)[\"']?\s{0,3}(?:=\s{0,3}[\"']?[^\s\"',;<>]+"
                 r"|:\s{0,3}[\"']?(?:[^\s\"',;<>]{8,}|(?=[^\s\"',;<>]*\d)[^\s\"',;<>]{4,}))", secret),
        ("[0-9]", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", iban),
        ("[0-9]", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", ip_address),
        ("[0-9]", r"(?<![\d./-])(?:\d{4}([-./])\d\d?\1\d\d?|\d\d?([-./])\d\d?\2\d{4})(?![-./]?\d)", date),
        ("[0-9]", r"(?<![\d-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!-?\d)", card),
        ("[0-9]", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", social_security),
        ("[0-9]", r"(?<![\w+])(?:\+\d{1,3}[ .-]?\(?|\()\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{9,15}(?!\d)"
                  r"|(?<![\w+])(?<!\d[ .-])\d{2,4}[ .-]\d{3,4}[ .-]\d{3,4}(?!\d|[ .-]\d{1,4}\b)", phone),
    ]]


def pseudonymise_text(feistel: Feistel, text: str | None) -> tuple[str | None, int]:
    """The text with pseudonyms, and how many values were replaced."""
    found: list[tuple[int, int, str]] = []
    hints: dict[re.Pattern, bool] = {}
    plain = ascii_digits(text) if text else ""
    for hint, pattern, make in KINDS:
        if hint not in hints:
            hints[hint] = bool(hint.search(plain))
        for match in pattern.finditer(plain) if hints[hint] else ():
            start, end = match.span()
            if all(end <= a or start >= b for a, b, _ in found):
                made = make(feistel, match[0])
                if made is not None:
                    found.append((start, end, digits_as_in(made, text[start:end])))
    parts, at = [], 0
    for a, b, made in sorted(found):
        parts += [text[at:a], made]
        at = b
    changed = sum(text[a:b] != made for a, b, made in found)
    return ("".join([*parts, text[at:]]) if found else text), changed


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in a text column and add ``n_replaced`` (long).

    Covers e-mail and IPv4 addresses, card, account, phone and social security
    numbers, dates, passwords, tokens and access keys, in letters and digits of any
    script.  Numbers that fail their check (digit sums, ranges, calendar) are left
    alone.  Equal values get
    equal pseudonyms wherever the same ``key`` is used; keep it secret.  Null
    texts stay null.  An input column ``n_replaced`` is replaced.
    """
    def start():
        replace = partial(pseudonymise_text, Feistel(key.encode()))

        def compute(texts: pa.Array) -> list[pa.Array]:
            made = [replace(t) for t in texts.to_pylist()]
            return [pa.array([t for t, _ in made], pa.string()), pa.array([n for _, n in made], pa.int64())]
        return compute

    columns = docs.columns
    result = add_text_columns(docs, text_col, f"`{text_col}` string, n_replaced long", start)
    return result.select(*[c for c in columns if c != "n_replaced"], "n_replaced")
