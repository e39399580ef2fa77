"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is matched by regex, validated, and permuted among the valid values of the same format. For a given key,
equal values map to the same pseudonym in every document regardless of punctuation, and distinct values map to distinct
pseudonyms. No lookup table or shuffle is therefore needed.
"""

import calendar
import re
import string
from collections.abc import Callable, Iterable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from barrilake.llm.arrays import make_text_udf
from barrilake.llm.documents import wrap_rows, unwrap_rows, sanitize_text
from barrilake.llm.feistel import FeistelCipher

# Returns the pseudonym for a regex match, or None if the match fails validation.
Replacer = Callable[[str, FeistelCipher], str | None]

_YEARS = range(1900, 2100)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SECRET_BLOCK_SIZE = 128


def _normalize_alphanumeric(value: str) -> str:
    return re.sub("[^0-9A-Za-z]", "", value).lower()


def _restore_format(value: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits in ``value`` with ``characters``, preserving punctuation and capitalization."""
    replacements = iter(characters)
    return re.sub(
        "[0-9A-Za-z]",
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        value,
    )


def _permute_alphanumeric(value: str, cipher: FeistelCipher, tweak: str) -> str:
    """Encrypt ``value``, mapping digits to digits and letters to letters."""
    characters = _normalize_alphanumeric(value)
    alphabets = [
        string.digits if character.isdigit() else string.ascii_lowercase
        for character in characters
    ]
    return _restore_format(value, cipher.permute(characters, alphabets, tweak))


def _replace_numbers(value: str, numbers: Iterable[int]) -> str:
    replacements = iter(numbers)
    return re.sub(
        "[0-9]+", lambda match: str(next(replacements)).zfill(len(match[0])), value
    )


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _permute_preserving_luhn(value: str, cipher: FeistelCipher) -> str:
    digits = _normalize_alphanumeric(value)
    payload = digits[0] + _permute_alphanumeric(
        digits[1:-1], cipher, f"card {digits[0]}"
    )
    return _restore_format(
        value,
        payload + str((_luhn_remainder(digits) - _luhn_remainder(payload + "0")) % 10),
    )


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    digits = _normalize_alphanumeric(value)
    is_card = _luhn_remainder(digits) == 0 and (
        len(digits) == 16 or digits[0] in "23456"
    )
    return _permute_preserving_luhn(value, cipher) if is_card else None


def _pseudonymize_mistyped_card(value: str, cipher: FeistelCipher) -> str | None:
    digits = _normalize_alphanumeric(value)
    return (
        _permute_preserving_luhn(value, cipher)
        if len(digits) == 16 and _luhn_remainder(digits)
        else None
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    iban = _normalize_alphanumeric(value)
    country, account = iban[:2], iban[4:]
    if len(iban) < 15 or iban[2:4] != _iban_check_digits(country, account):
        return None
    account = _permute_alphanumeric(account, cipher, f"iban {country}")
    return _restore_format(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    numbers = [int(part) for part in value.split("-")]
    domains = range(1, 900), range(1, 100), range(1, 10_000)

    def is_valid_ssn(parts: list[int]) -> bool:
        return parts[0] != 666 and all(
            part in domain for part, domain in zip(parts, domains)
        )

    return (
        _replace_numbers(value, cipher.permute(numbers, domains, "ssn", is_valid_ssn))
        if is_valid_ssn(numbers)
        else None
    )


def _pseudonymize_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    octets, domains = zip(
        *((int(part), _OCTETS_BY_WIDTH[len(part)]) for part in value.split("."))
    )
    is_valid = all(octet in domain for octet, domain in zip(octets, domains))
    return (
        _replace_numbers(value, cipher.permute(octets, domains, "ip"))
        if is_valid
        else None
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    digits = _normalize_alphanumeric(value)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = 2 if re.match(r"\+[2-9]", value) else len(digits) - 10
    return _restore_format(
        value,
        digits[:prefix_length]
        + _permute_alphanumeric(digits[prefix_length:], cipher, "phone"),
    )


def _date_format_signature(year: int, month: int, day: int) -> tuple | None:
    """Return a date's field widths and day/month ambiguity, which affect formatting and parsing, or None if invalid."""
    is_valid = (
        year in _YEARS
        and 1 <= month <= 12
        and 1 <= day <= calendar.monthrange(year, month)[1]
    )
    return (month > 9, day > 9, day > 12) if is_valid else None


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    numbers = [int(part) for part in re.findall("[0-9]+", value)]
    for field_order in ("ymd", "dmy", "mdy"):
        date = [numbers[field_order.index(field)] for field in "ymd"]
        if signature := _date_format_signature(*date):
            domains = _YEARS, range(1, 13), range(1, 32)
            new_date = cipher.permute(
                date,
                domains,
                "date",
                lambda parts: _date_format_signature(*parts) == signature,
            )
            return _replace_numbers(
                value, (new_date["ymd".index(field)] for field in field_order)
            )
    return None


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str | None:
    local_part, domain = value.split("@")
    return (
        f"{_permute_alphanumeric(local_part, cipher, f'email {domain.lower()}')}@{domain}"
        if _normalize_alphanumeric(local_part)
        else None
    )


def _pseudonymize_access_key(value: str, cipher: FeistelCipher) -> str:
    return _permute_alphanumeric(value, cipher, "access key")


def _pseudonymize_secret(value: str, cipher: FeistelCipher) -> str | None:
    if not re.search("[0-9]", value):
        return None
    starts = range(0, len(value), _SECRET_BLOCK_SIZE)
    return "".join(
        _permute_alphanumeric(
            value[start : start + _SECRET_BLOCK_SIZE], cipher, f"secret {start}"
        )
        for start in starts
    )


_CARD_PATTERN = r"\b(\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5}))(?!\d)"

# Regex and replacer per PII type. Group 1 captures the value. If matches overlap, the type listed first takes precedence.
_PII_FORMATS: Mapping[str, tuple[str, Replacer]] = {
    "email": (
        r"(?<![\w.%+-])([\w.%+-]{1,254}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63})",
        _pseudonymize_email,
    ),
    "access_key": (r"\bA[KS]IA([0-9A-Z]{16})(?![0-9A-Z])", _pseudonymize_access_key),
    "secret": (
        r"(?i)(?:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:] ?[\"']?([\w+/-]{8,})",
        _pseudonymize_secret,
    ),
    "iban": (
        r"\b([A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d[0-9A-Z]{0,2})?))\b",
        _pseudonymize_iban,
    ),
    "card": (_CARD_PATTERN, _pseudonymize_card),
    "mistyped_card": (_CARD_PATTERN, _pseudonymize_mistyped_card),
    "ssn": (r"\b(?<!\d-)(\d{3}-\d\d-\d{4})(?!-?\d)", _pseudonymize_ssn),
    "ip_address": (
        r"\b(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)",
        _pseudonymize_ip_address,
    ),
    "date": (
        r"\b(?<!\d[./-])(\d{4}([./-])\d\d?\2\d\d?|\d\d?([./-])\d\d?\3\d{4})(?!\d)",
        _pseudonymize_date,
    ),
    "phone": (
        r"(?<![\w+])((?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+1 ?\d{3} ?\d{3}[ -]?\d{4}|\+[2-9]\d{7,14}|\+[2-9]\d{0,2}(?:[ -]\d{1,8}){2,5})(?!\d)",
        _pseudonymize_phone,
    ),
}
ALL_PII_TYPES = tuple(_PII_FORMATS)
# A 16-digit number with an invalid check digit could be an order number rather than a mistyped card.
VALIDATED_PII_TYPES = tuple(kind for kind in ALL_PII_TYPES if kind != "mistyped_card")

# Every supported PII value contains a match for this pattern, so texts without one can be skipped.
_PII_PREFILTER_PATTERN = "[0-9@]|A[KS]IA"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})
)


def pseudonymize_text(
    text: str, cipher: FeistelCipher, kinds: Iterable[str] = VALIDATED_PII_TYPES
) -> tuple[str, list[tuple]]:
    """Return the pseudonymized text and the (kind, start, stop) span of each replacement, ordered by position."""
    replaced_mask = bytearray(len(text))
    replacements = []
    for kind in kinds:
        pattern, replacer = _PII_FORMATS[kind]
        for match in re.finditer(pattern, text, re.ASCII):
            start, stop = match.span(1)
            if not any(replaced_mask[start:stop]) and (
                pseudonym := replacer(match[1], cipher)
            ):
                replaced_mask[start:stop] = b"\1" * (stop - start)
                replacements.append((start, stop, kind, pseudonym))
    parts, spans, cursor = [], [], 0
    for start, stop, kind, pseudonym in sorted(replacements):
        parts += text[cursor:start], pseudonym
        spans.append((kind, start, stop))
        cursor = stop
    return "".join(parts) + text[cursor:], spans


def _pseudonymize_batch(
    cipher: FeistelCipher, kinds: list[str], texts: pa.Array
) -> pa.Array:
    """Return one struct per text with the pseudonymized text (null if unchanged) and the replaced spans."""
    new_texts = [None] * len(texts)
    spans = [[]] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN)):
        text, spans[row] = pseudonymize_text(texts[row].as_py(), cipher, kinds)
        new_texts[row] = text if spans[row] else None
    return pa.StructArray.from_arrays(
        [pa.array(new_texts, pa.string()), pa.array(spans, _SPANS_TYPE)],
        ["text", "spans"],
    )


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Iterable[str] = VALIDATED_PII_TYPES,
    reverse: bool = False,
) -> DataFrame:
    """Replace the PII in ``text`` and record each replacement's kind, start and stop (in code points) in ``spans``.

    Text length is preserved, and ``reverse`` restores the original given the same key. Card numbers keep their first
    digit, IBANs and phone numbers their country code, and email addresses their domain. Ambiguous dates are parsed
    day-first.

    Each row is processed independently and in full, so null ids and duplicate rows need no special handling. Null or
    empty texts are unchanged and have no spans. Other columns pass through, but an existing ``spans`` is overwritten.
    """
    ordered_kinds = sorted(kinds, key=ALL_PII_TYPES.index)
    pseudonymize_udf = make_text_udf(
        partial(_pseudonymize_batch, FeistelCipher(key, reverse), ordered_kinds),
        "struct<text: string, spans: array<struct<kind: string, start: int, stop: int>>>",
    )
    changes_df = wrap_rows(docs).withColumn(
        "changes", pseudonymize_udf(sanitize_text("row.text"))
    )
    return unwrap_rows(
        changes_df,
        text=coalesce("changes.text", "row.text"),
        spans=col("changes.spans"),
    )
