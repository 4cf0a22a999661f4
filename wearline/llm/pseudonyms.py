"""Replace PII (personal numbers, dates and email local parts) with format-preserving pseudonyms.

Each validated value is encoded as an integer within its format, then permuted by a keyed Feistel
network with cycle walking (Black and Rogaway 2002). A pseudonym has the length, separators and check
digits of a real value. Equal values map to the same pseudonym in every document, regardless of
punctuation, and distinct values never collide. No lookup table or shuffle is needed.

Pseudonymization is not anonymization: it is reversible with the key, and equal values remain linkable.
"""

import hashlib
import logging
import math
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    make_valid_utf8,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

log = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.wearline.pseudonyms.secret"
DEMO_KEY = "public trial key"
FEISTEL_ROUNDS = 10

# Letters matched in email addresses: Latin (including accents), Greek and Cyrillic.
LETTERS = r"A-Za-zÀ-ÖØ-öø-ɏ̀-ԯḀ-ỿ"
MONTHS = "January February March April May June July August September October November December".split()
# Date formats in order of precedence, and their field patterns. N is the month name.
DATE_FORMATS = [
    "Y-M-D",
    "Y/M/D",
    "M/D/Y",
    "D/M/Y",
    r"D\.M\.Y",
    r"D\.? N\.?,? Y",
    r"N\.? D,? Y",
]
MONTH_NAME = "(?i:" + "|".join(f"{month[:3]}(?:{month[3:]})?" for month in MONTHS) + ")"
DATE_FIELDS = {"Y": r"\d{4}", "M": r"\d\d?", "D": r"\d\d?", "N": MONTH_NAME}
DATE_REGEXES = [
    re.compile(re.sub("[YMDN]", lambda f: f"(?P<{f[0]}>{DATE_FIELDS[f[0]]})", fmt))
    for fmt in DATE_FORMATS
]

# Regex for each PII type. Each key names the `Pseudonymizer` method that validates and pseudonymizes it.
PII_PATTERNS = {
    "email": rf"[{LETTERS}\d][{LETTERS}\d._%+-]{{0,63}}+@(?:[{LETTERS}\d-]{{1,63}}\.)+[{LETTERS}]{{2,63}}+(?!\w)",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30}\b",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})\b",
    "ssn": r"\d{3}-\d\d-\d{4}\b",
    "date": "(?:"
    + re.sub("[YMDN]", lambda field: DATE_FIELDS[field[0]], "|".join(DATE_FORMATS))
    + r")(?!\d)",
    "ip": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}\b(?!\.\d)",
    "phone": r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:\)?[ .-]?\(?\d){7,15})\b",
}
PII_REGEXES = {
    kind: re.compile(pattern, re.A) for kind, pattern in PII_PATTERNS.items()
}
PII_CANDIDATE_REGEX = re.compile(
    r"(?<!\w)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PII_PATTERNS.items())
    + ")",
    re.A,
)

# Assignable North American (NANP) phone numbers and US Social Security numbers.
NANP_PHONE_REGEX = re.compile(r"[2-9]\d\d[2-9]\d{6}")
SSN_REGEX = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")
# Country codes grouped by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
IBAN_LENGTHS = {
    country: length
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}
# Calling codes grouped by maximum national number length, where that is also the typical length.
CALLING_CODES = {
    8: "45 47 65",
    9: "27 31 32 33 34 40 41 48 56 61",
    10: "7 30 44 52 57 81 90 91",
    11: "55 86",
}
PHONE_LENGTHS = {
    code: len(code) + length
    for length, codes in CALLING_CODES.items()
    for code in codes.split()
}
# Minimum number of digits in an international phone number.
PHONE_STEM = 8
# Domain of the date permutation.
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid IPv4 octet values by digit count.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
RESULT_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(SPAN_TYPE))])


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, digits: str) -> str:
    """Replace the digits of `value` with `digits` in order, preserving all other characters."""
    replacements = iter(digits)
    return "".join(
        next(replacements) if character.isdigit() else character for character in value
    )


def _luhn_check_digit(payload: str) -> str:
    products = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(product // 10 + product % 10 for product in products) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36))
        for character in account.replace(" ", "") + country + "00"
    )
    return f"{98 - int(number) % 97:02d}"


def _replacement_alphabet(character: str) -> Sequence[str]:
    """Return substitutes for an email local-part character: digits, or nearby letters of the same Unicode category."""
    if character.isascii():
        return (
            string.digits
            if character.isdigit()
            else string.ascii_lowercase if character.isalpha() else character
        )
    block = "".join(
        map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    )
    category = unicodedata.category(character)
    return [
        letter
        for letter in re.findall(f"[{LETTERS}]", block)
        if unicodedata.category(letter) == category
    ]


def _candidate_values(kind: str, match: str) -> list[str]:
    """Return candidate values, most likely first, for a greedy match that may include trailing numbers."""
    if kind not in ("iban", "phone"):
        return [match]
    prefixes = [match[: group.end()] for group in re.finditer(r"\w+", match)]
    if kind == "iban":
        return prefixes[::-1]
    length = (
        PHONE_LENGTHS.get(match[1], PHONE_LENGTHS.get(match[1:3], math.inf))
        if match[0] == "+"
        else math.inf
    )
    return [
        prefix
        for prefix in prefixes
        if len(_extract_digits(prefix.replace("(0)", ""))) >= length
    ] or [match]


class Pseudonymizer:
    """Apply a keyed, format-preserving permutation per PII type. A type's method returns None for invalid values."""

    def __init__(self, key: str, reverse: bool = False):
        self.key = hashlib.sha256(key.encode()).digest()
        self.reverse = reverse

    def feistel(self, number: int, side: int, tweak: str) -> int:
        """Apply the Feistel permutation to an integer in `range(side**2)`."""

        def hash_round(round_index: int, half: int) -> int:
            return int.from_bytes(
                hashlib.blake2b(
                    f"{tweak}|{side}|{round_index}|{half}".encode(), key=self.key
                ).digest()
            )

        left, right = divmod(number, side)
        for round_index in range(FEISTEL_ROUNDS):
            if self.reverse:
                left, right = (
                    right - hash_round(FEISTEL_ROUNDS - 1 - round_index, left)
                ) % side, left
            else:
                left, right = right, (left + hash_round(round_index, right)) % side
        return left * side + right

    def permute(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Map `symbols` through a keyed permutation of the Cartesian product of `alphabets`."""
        rank = 0
        domain_size = math.prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        side = math.isqrt(domain_size - 1) + 1
        rank = self.feistel(rank, side, tweak)
        while rank >= domain_size:
            rank = self.feistel(rank, side, tweak)

        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def permute_digits(
        self, digits: str, tweak: str, is_valid: Callable[[str], object] = str.isdigit
    ) -> str | None:
        """Map a valid digit string to a valid one of the same length using cycle walking."""
        if not is_valid(digits):
            return None
        while True:
            digits = "".join(self.permute(digits, [string.digits] * len(digits), tweak))
            if is_valid(digits):
                return digits

    def card(self, value: str) -> str | None:
        """Pseudonymize a card number, preserving the first digit, which identifies the network."""
        digits = _extract_digits(value)
        if _luhn_check_digit(digits[:-1]) != digits[-1]:
            return None
        payload = digits[0] + self.permute_digits(digits[1:-1], f"card {digits[0]}")
        return _replace_digits(value, payload + _luhn_check_digit(payload))

    def iban(self, value: str) -> str | None:
        """Pseudonymize an IBAN, preserving the country code and any letters."""
        country = value[:2]
        check_digits = value[2:4]
        account = value[4:]
        length = len(value.replace(" ", ""))
        if length != IBAN_LENGTHS.get(
            country, max(length, min(IBAN_COUNTRIES_BY_LENGTH))
        ):
            return None
        if _iban_check_digits(country, account) != check_digits or not _extract_digits(
            account
        ):
            return None
        account = _replace_digits(
            account, self.permute_digits(_extract_digits(account), f"iban {country}")
        )
        return country + _iban_check_digits(country, account) + account

    def ssn(self, value: str) -> str | None:
        digits = self.permute_digits(_extract_digits(value), "ssn", SSN_REGEX.fullmatch)
        return digits and _replace_digits(value, digits)

    def phone(self, value: str) -> str | None:
        """Pseudonymize a phone number, preserving +1 and NANP validity, or the first two digits for other countries.

        Many countries have variable-length numbers, so each digit after the first `PHONE_STEM` is permuted with
        the preceding digits as its tweak. This keeps the pseudonym stable if the match includes trailing digits.
        """
        if "(0)" in value:
            escaped = self.phone(value.replace("(0)", "(o)"))
            return escaped and escaped.replace("(o)", "(0)")
        digits = _extract_digits(value)
        if len(digits) < PHONE_STEM:
            return None
        if value.startswith("+") and digits[0] != "1":
            result = digits[:2] + self.permute_digits(
                digits[2:PHONE_STEM], f"phone {digits[:2]}"
            )
            for position in range(PHONE_STEM, len(digits)):
                result += self.permute_digits(
                    digits[position],
                    f"phone {result if self.reverse else digits[:position]}",
                )
            return _replace_digits(value, result)
        is_valid_nanp = bool(NANP_PHONE_REGEX.fullmatch(digits[-10:]))
        national_number = self.permute_digits(
            digits[-10:],
            "phone 1",
            lambda number: bool(NANP_PHONE_REGEX.fullmatch(number)) == is_valid_nanp,
        )
        return _replace_digits(value, digits[:-10] + national_number)

    def ip(self, value: str) -> str | None:
        """Pseudonymize an IPv4 address, preserving each octet's digit count."""
        octets, alphabets = zip(
            *((int(part), OCTET_RANGES[len(part)]) for part in value.split("."))
        )
        if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
            return None
        return ".".join(map(str, self.permute(octets, alphabets, "ip")))

    def date(self, value: str) -> str | None:
        """Pseudonymize a date consistently across all formats.

        Days after the 12th are permuted among themselves, so a day-first date cannot turn into a month-first one.
        Single-digit days and months stay single-digit. Month names keep their case and full or abbreviated form.
        """
        for match in filter(
            None, (pattern.fullmatch(value) for pattern in DATE_REGEXES)
        ):
            month_name = match.groupdict().get("N", "")
            month = (
                [month[:3] for month in MONTHS].index(month_name[:3].title()) + 1
                if month_name
                else int(match["M"])
            )
            try:
                original = permuted = date(int(match["Y"]), month, int(match["D"]))
            except ValueError:
                continue
            if permuted.toordinal() not in DATE_ORDINALS:
                return None
            while True:
                permuted = date.fromordinal(
                    self.permute([permuted.toordinal()], [DATE_ORDINALS], "date")[0]
                )
                if (
                    len(
                        {
                            (d.day > 9, d.day > 12, d.month > 9)
                            for d in (permuted, original)
                        }
                    )
                    == 1
                ):
                    break
            apply_case = (
                str.upper
                if month_name.isupper()
                else str.lower if month_name.islower() else str
            )
            new_month_name = apply_case(
                MONTHS[permuted.month - 1][
                    : None if month_name.title() in MONTHS else 3
                ]
            )
            date_parts = {"Y": permuted.year, "M": permuted.month, "D": permuted.day}
            for field in sorted(match.groupdict(), key=match.start, reverse=True):
                replacement = (
                    new_month_name
                    if field == "N"
                    else str(date_parts[field]).zfill(len(match[field]))
                )
                value = (
                    value[: match.start(field)]
                    + replacement
                    + value[match.end(field) :]
                )
            return value
        return None

    def email(self, value: str) -> str:
        """Pseudonymize the local part only, preserving the positions of capitals, digits, accents and punctuation."""
        local_part, domain = value.split("@")
        normalized = local_part.encode().lower().decode()
        permuted = self.permute(
            normalized,
            list(map(_replacement_alphabet, normalized)),
            f"email {domain.lower()}",
        )
        return (
            "".join(
                new if old in normalized else new.upper()
                for old, new in zip(local_part, permuted)
            )
            + "@"
            + domain
        )

    def replacement(self, text: str, start: int) -> tuple[str, str, str] | None:
        """Return (kind, value, pseudonym) for the first valid PII match at offset `start`, or None."""
        for kind, pattern in PII_REGEXES.items():
            if match := pattern.match(text, start):
                for value in _candidate_values(kind, match[0]):
                    if pseudonym := getattr(self, kind)(value):
                        return kind, value, pseudonym
        return None

    def rewrite(self, text: str) -> dict:
        """Return the pseudonymized text and the replacement spans in it. If matches overlap, the leftmost is used."""
        segments = []
        spans = []
        last_end = 0
        search_pos = 0
        offset_shift = 0
        while match := PII_CANDIDATE_REGEX.search(text, search_pos):
            start = match.start()
            search_pos = match.start() + 1
            if replacement := self.replacement(text, start):
                kind, value, pseudonym = replacement
                segments += [text[last_end:start], pseudonym]
                spans.append(
                    {
                        "kind": kind,
                        "start": start + offset_shift,
                        "end": start + offset_shift + len(pseudonym),
                    }
                )
                offset_shift += len(pseudonym) - len(value)
                last_end = search_pos = start + len(value)
        return {"text": "".join(segments) + text[last_end:], "spans": spans}


def pseudonymize(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Pseudonymize the `text` column and add `pii_spans`, the kind and code point range of each replacement.

    `reverse` restores the originals with the same key, provided no value was adjacent to other digits.
    Null text stays null, and null or empty text has no spans. Text is never truncated. All rows and other
    columns are preserved, but an existing `pii_spans` column is overwritten. Empty input produces empty output.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    pseudonymizer = Pseudonymizer(key, reverse)

    @arrow_udf(from_arrow_type(RESULT_TYPE))
    def pseudonymize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and pseudonymizer.rewrite(text) for text in texts.to_pylist()],
            RESULT_TYPE,
        )

    # Every PII type contains a digit or an @, so text with neither never leaves the JVM.
    result = pseudonymize_texts(
        when(col("text").rlike("[0-9@]"), make_valid_utf8("text"))
    )
    spans = coalesce(result["spans"], array())
    return docs.withColumns(
        {"text": coalesce(result["text"], "text"), "pii_spans": spans}
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pseudonymize PII in all documents using the key in `spark.wearline.pseudonyms.secret`.

    If `output_dir` is set, the key is required and the result is written to the `pseudonymized` subdirectory.
    Otherwise a missing key falls back to a public demo key, which provides no protection.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        if output_dir:
            raise ValueError(
                f"set {KEY_SETTING} before writing pseudonymized documents"
            )
        log.warning("%s is not set: anyone can reverse these pseudonyms", KEY_SETTING)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pseudonymized_docs = pseudonymize(docs, key or DEMO_KEY).withColumn(
        "n_replaced", size("pii_spans")
    )
    if output_dir:
        pseudonymized_docs.write.mode("overwrite").parquet(
            f"{output_dir}/pseudonymized"
        )
        pseudonymized_docs = spark.read.parquet(f"{output_dir}/pseudonymized")
    return pseudonymized_docs
