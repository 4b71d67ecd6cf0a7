"""Replace PII with keyed, format-preserving pseudonyms, so that equal values remain linkable."""

import datetime as dt
import re
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.columns import expand_struct
from tallyhouse.llm.feistel import FeistelCipher
from tallyhouse.llm.workers import apply_text_udf

FIRST_DAY = dt.date(1900, 1, 1)
LAST_DAY = dt.date(2099, 12, 31)
# Valid IPv4 octet values, keyed by digit count.
OCTET_RANGES = {1: range(0, 10), 2: range(10, 100), 3: range(100, 256)}
RESULT_SCHEMA = (
    "pseudonymised string, pii array<struct<start: bigint, end: bigint, kind: string>>"
)


def pseudonymise(docs: DataFrame, key: bytes, inverse: bool = False) -> DataFrame:
    """Add `pseudonymised`, the text with its PII encrypted under `key`, and `pii`, the replaced spans.

    | Kind | Must | Preserves |
    |---|---|---|
    | `email` | | the domain, punctuation and case |
    | `iban` | pass its checksum | the country and a valid checksum |
    | `ipv4` | have octets up to 255 | the length of each octet |
    | `date` | be a valid date from 1900 to 2099, formatted as 2001-12-31, 31.12.2001 or 12/31/2001 | the format |
    | `ssn` | be a number that can be issued | validity |
    | `phone` | have a country code or the North American grouping | the country code |
    | `card` | have 13 to 19 digits and pass the Luhn check | the first digit and a valid check digit |
    | `account` | look like a 16-digit card but fail the Luhn check, as a mistyped card does | the Luhn remainder |

    Length and separators are preserved, so spans (code point offsets, end-exclusive) apply to both texts.
    The mapping is one-to-one and consistent across documents and formats. With `inverse`, the same key restores
    the original values. Matches that fail validation are left unchanged.

    Null texts are treated as empty and have no spans. Texts are never truncated, and duplicate rows get identical
    results. Other columns pass through unless they share a name with an output column. Empty input returns no rows.
    """
    if not key:
        raise ValueError("The key must not be empty")
    return expand_struct(
        docs,
        apply_text_udf(
            docs.sparkSession,
            partial(_pseudonymise_batch, FeistelCipher(key, inverse)),
            RESULT_SCHEMA,
        ),
    )


def pseudonymise_text(
    cipher: FeistelCipher, text: str
) -> tuple[str, list[tuple[int, int, str]]]:
    """Return the pseudonymised text and the `(start, end, kind)` span of each replacement."""
    spans = []

    def replace_match(match: re.Match) -> str:
        pseudonym = PII_FORMATS[match.lastgroup][1](cipher, match[0])
        if pseudonym is None:
            return match[0]
        kind = (
            "account"
            if match.lastgroup == "card" and _luhn_checksum(_extract_digits(match[0]))
            else match.lastgroup
        )
        spans.append((*match.span(), kind))
        return pseudonym

    return PII_CANDIDATE_REGEX.sub(replace_match, text), spans


def _pseudonymise_batch(cipher: FeistelCipher, texts: pa.Array) -> list:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_numpy(
        zero_copy_only=False
    )
    strings = texts.to_numpy(zero_copy_only=False)
    return list(
        zip(
            *(
                pseudonymise_text(cipher, text) if is_candidate else (text, [])
                for text, is_candidate in zip(strings, candidate_mask)
            )
        )
    )


def _pseudonymise_email(cipher: FeistelCipher, value: str) -> str:
    local_part, domain = value.split("@")
    permuted = cipher.characters(local_part.lower(), f"email {domain.lower()}")
    return (
        "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(local_part, permuted)
        )
        + f"@{domain}"
    )


def _pseudonymise_iban(cipher: FeistelCipher, value: str) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = int("".join(str(int(char, 36)) for char in f"{account}{value[:2]}00"))
        return f"{98 - number % 97:02}"

    account = value[4:].replace(" ", "")
    if value[2:4] != compute_check_digits(account):
        return None
    account = cipher.characters(account.lower(), f"iban {value[:2]}").upper()
    return _replace_characters(
        value, value[:2] + compute_check_digits(account) + account, "[0-9A-Z]"
    )


def _pseudonymise_ipv4(cipher: FeistelCipher, value: str) -> str | None:
    octets = [(int(octet), OCTET_RANGES[len(octet)]) for octet in value.split(".")]
    if any(octet not in valid_range for octet, valid_range in octets):
        return None
    number, domain_size = 0, 1
    for octet, valid_range in reversed(octets):
        number = number * len(valid_range) + valid_range.index(octet)
        domain_size = domain_size * len(valid_range)
    number = cipher.number(number, domain_size, "ipv4")
    permuted = []
    for _, valid_range in octets:
        number, index = divmod(number, len(valid_range))
        permuted.append(str(valid_range[index]))
    return ".".join(permuted)


def _pseudonymise_date(cipher: FeistelCipher, value: str) -> str | None:
    date_format = {".": "%d.%m.%Y", "/": "%m/%d/%Y"}.get(
        value[2], f"%Y{value[4]}%m{value[4]}%d"
    )
    try:
        parsed_date = dt.datetime.strptime(value, date_format).date()
    except ValueError:
        return None
    if not FIRST_DAY <= parsed_date <= LAST_DAY:
        return None
    day_offset = cipher.number(
        (parsed_date - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
    )
    return (FIRST_DAY + dt.timedelta(day_offset)).strftime(date_format)


def _pseudonymise_ssn(cipher: FeistelCipher, value: str) -> str | None:
    def is_valid_ssn(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_extract_digits(value))
    return (
        _replace_characters(
            value, f"{cipher.number(number, 10**9, 'ssn', is_valid_ssn):09}"
        )
        if is_valid_ssn(number)
        else None
    )


def _pseudonymise_phone(cipher: FeistelCipher, value: str) -> str | None:
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    # Country codes 1 and 7 have one digit. All others have at most three.
    prefix_length = (
        0 if len(digits) == 10 and value[0] != "+" else 1 if digits[0] in "17" else 3
    )
    return _replace_characters(
        value,
        digits[:prefix_length] + cipher.characters(digits[prefix_length:], "phone"),
    )


def _pseudonymise_card(cipher: FeistelCipher, value: str) -> str | None:
    digits = _extract_digits(value)
    if _luhn_checksum(digits) and len(digits) != 16:
        return None
    payload = digits[0] + cipher.characters(
        digits[1:-1], f"card {digits[0]} {_luhn_checksum(digits)}"
    )
    return _replace_characters(
        value,
        payload + str((_luhn_checksum(digits) - _luhn_checksum(payload + "0")) % 10),
    )


def _luhn_checksum(digits: str) -> int:
    """Return the Luhn remainder, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_characters(value: str, replacements: str, pattern: str = "[0-9]") -> str:
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: next(replacement_iter), value)


# Maps each PII kind to its regex and a function that returns the pseudonym, or None if the match is invalid.
PII_FORMATS: dict[str, tuple[str, Callable[[FeistelCipher, str], str | None]]] = {
    "email": (
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _pseudonymise_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymise_ipv4),
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}",
        _pseudonymise_date,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "phone": (
        r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d{8,15}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]\d{5,8}|(?:[ .-]\d{3,4}){2}|(?:[ .-]\d\d){3,4})",
        _pseudonymise_phone,
    ),
    "card": (
        r"(?<!\d\.)\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymise_card,
    ),
}
PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items()
)
# A match must not be adjacent to a letter or digit, except that a date may be followed by a time.
PII_CANDIDATE_REGEX = re.compile(
    rf"(?<![A-Za-z0-9])(?:{PII_PATTERN})(?:(?![A-Za-z0-9])|(?=T\d\d:))", re.ASCII
)
