"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value that its check digit, range or calendar proves to be one is turned into an integer below the number of values its
format has.  A keyed Feistel network permutes these integers, walking on until the result is valid again, and the result is
written in the same format.  So equal values get equal pseudonyms in all documents, different ones stay different, and
only a holder of the key can undo it.

Replaced are payment card numbers (valid check digit; the first digit stays), IBANs (valid check digits; country and
letters stay), social security numbers, phone numbers (country code and layout stay), IPv4 addresses, calendar dates and
the letters and digits before the @ of an e-mail address.  Numbers that fail their check stay as they are.

Other digits or capitals can stand right before or after a number, like a card's expiry date.  So where a run fails its check,
its beginnings that end at a separator are tried from the longest to the shortest, then the other formats, and then what
begins at its next separator.

Defined results: a null text stays null and an empty one empty; both have 0 replacements.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from hashlib import blake2b
from secrets import token_hex

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_SETTING = "spark.cardwatch.pseudonymKey"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
DATE_FORMATS = ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y")
PATTERNS = {
    "email": r"[\w.+-]+(?=@[\w-]+(?:\.[\w-]+)+)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "date": r"(?<![\w-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,12}"
             r"|(?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w)",
}
PRIVATE = re.compile("|".join(PATTERNS.values()))
SEPARATOR = re.compile("[ -]")
WORD = re.compile(r"\w+")
MAY_HOLD = re.compile(r"[@\d]")


def permuted(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid integers below size."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            mixed = blake2b(b"%d,%d,%d" % (size, turn, right), key=key, digest_size=(half + 7) // 8).digest()
            left, right = right, left ^ int.from_bytes(mixed, "big") & mask
        value = left << half | right
        if value < size and valid(value):
            return value


def check_digit(digits: str) -> str:
    """The digit that completes a payment card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def refilled(layout: str, digits: str) -> str:
    """layout with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), layout)


def permuted_digits(digits: str, key: bytes, valid: Callable[[str], bool] = lambda _: True) -> str:
    n = len(digits)
    return str(permuted(int(digits), 10 ** n, key, lambda v: valid(str(v).zfill(n)))).zfill(n)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    new = digits[0] + permuted_digits(digits[1:-1], key)
    return refilled(text, new + check_digit(new))


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def _iban(text: str, key: bytes) -> str | None:
    country, check, account = text[:2], text[2:4], text[4:].replace(" ", "")
    digits = re.sub(r"\D", "", account)
    if not digits or int(check) != _iban_check(country, account):
        return None
    new = refilled(text[4:], permuted_digits(digits, key))
    return f"{country}{_iban_check(country, new.replace(' ', '')):02d}{new}"


def _is_ssn(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _ssn(text: str, key: bytes) -> str | None:
    digits = text.replace("-", "")
    return refilled(text, permuted_digits(digits, key, _is_ssn)) if _is_ssn(digits) else None


def _phone(text: str, key: bytes) -> str:
    code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text).group()
    rest = text[len(code):]
    return code + refilled(rest, permuted_digits(re.sub(r"\D", "", rest), key))


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    for form in DATE_FORMATS:
        try:
            day = dt.datetime.strptime(text, form).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day <= LAST_DAY - FIRST_DAY:
            return dt.date.fromordinal(FIRST_DAY + permuted(day, LAST_DAY - FIRST_DAY + 1, key)).strftime(form)
    return None


def _email(text: str, key: bytes) -> str:
    """Letters become letters of the same case and digits digits; other characters stay."""
    ranges = [next((r for r in ("az", "AZ", "09") if r[0] <= c <= r[1]), c + c) for c in text]
    value, size = 0, 1
    for c, (low, high) in zip(text, ranges):
        width = ord(high) - ord(low) + 1
        value, size = value * width + ord(c) - ord(low), size * width
    value, out = permuted(value, size, key) if size > 1 else 0, []
    for low, high in reversed(ranges):
        value, at = divmod(value, ord(high) - ord(low) + 1)
        out.append(chr(ord(low) + at))
    return "".join(reversed(out))


FORMATS = {kind: (re.compile(PATTERNS[kind]), replace) for kind, replace in {
    "email": _email, "ip": _ip, "date": _date, "ssn": _ssn, "iban": _iban, "card": _card, "phone": _phone}.items()}


def _replacement(text: str, begin: int, key: bytes) -> tuple[int, str] | None:
    """Where the private value that begins at begin ends, and its pseudonym; None if no format's check holds."""
    for pattern, replace in FORMATS.values():
        longest = pattern.match(text, begin)
        if not longest:
            continue
        separators = [found.start() for found in SEPARATOR.finditer(text, begin, longest.end())]
        for end in (longest.end(), *reversed(separators)):
            if pattern.fullmatch(text, begin, end) or end == longest.end():
                new = replace(text[begin:end], key)
                if new is not None:
                    return end, new
    return None


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with its private values replaced, and their number."""
    if not text or not MAY_HOLD.search(text):
        return text, 0
    parts, done, at, replaced = [], 0, 0, 0
    while match := PRIVATE.search(text, at):
        begin = match.start()
        found = _replacement(text, begin, key)
        if not found:
            at = WORD.match(text, begin).end()
            continue
        at, new = found
        replaced += new != text[begin:at]
        parts += text[done:begin], new
        done = at
    return "".join([*parts, text[done:]]), replaced


def pseudonymise(text: Column, key: str) -> Column:
    """(text, replaced) of a text column."""
    secret = blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, replaced int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymised(t, secret) for t in texts], columns=["text", "replaced"])

    return replace(text)


def session_key(spark: SparkSession) -> str:
    """The key in the setting KEY_SETTING; where it is unset, a random one that the session keeps until it ends."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with pseudonyms for its private values, under the session's key."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    new = pseudonymise(F.col("text"), session_key(spark))
    return docs.select("doc_id", new.alias("new")).select("doc_id", "new.text", "new.replaced")
