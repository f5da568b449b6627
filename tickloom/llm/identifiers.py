"""PII identifier types, with their detection patterns, validation and format-preserving pseudonymisation."""

import re
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, digits, hexdigits
from typing import NamedTuple

from tickloom.llm.feistel import Cipher

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()

# Valid IPv4 octet values, keyed by number of digits.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Valid area, group and serial numbers of a US social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

_MONTHS = "January February March April May June July August September October November December".split()


class IdentifierType(NamedTuple):
    """A PII type. ``pattern`` finds candidates; ``replace`` returns a same-format pseudonym, or None for invalid input."""

    pattern: str
    replace: Callable[[Cipher, str], str | None]
    lead: str = ""
    """Regex for a prefix that must precede a candidate. The prefix is left unchanged."""


def _normalise_identifier(value: str) -> str:
    """Return the letters and digits of ``value`` in lower case, so the result is independent of punctuation."""
    return re.sub("[^0-9A-Za-z]", "", value).lower()


def _apply_format(value: str, characters: Iterable[str]) -> str:
    """Format ``characters`` with the punctuation and capitalisation of ``value``."""
    replacements = iter(characters)
    return re.sub(
        "[0-9A-Za-z]",
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        value,
    )


def _permute_characters(
    cipher: Cipher, domain: str, characters: str, letters: str = ascii_lowercase
) -> str:
    """Encrypt ``characters``, mapping digits to digits and letters to the ``letters`` alphabet."""
    alphabets = [digits if character in digits else letters for character in characters]
    return "".join(cipher.choices(domain, characters, alphabets))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(number // 10 + number % 10 for number in weighted) % 10)


def _pseudonymise_card(cipher: Cipher, value: str) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the card scheme."""
    number = _normalise_identifier(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_characters(cipher, f"card {number[0]}", number[1:-1])
    return _apply_format(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _pseudonymise_iban(cipher: Cipher, value: str) -> str | None:
    """Pseudonymise an IBAN, preserving the country code."""
    iban = _normalise_identifier(value)
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if (
        not 15 <= len(iban) <= 34
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute_characters(cipher, f"iban {country}", account)
    return _apply_format(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(cipher: Cipher, value: str) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*cipher.choices("ssn", parts, _SSN_PARTS))


def _pseudonymise_phone(cipher: Cipher, value: str) -> str | None:
    """Pseudonymise a phone number, preserving the world zone (the first digit of the country code).

    Only the last ten digits change, so a number maps consistently with or without its country code.
    """
    number = _normalise_identifier(value)
    if not 8 <= len(number) <= 15:
        return None
    prefix_length = max(len(number) - 10, int(value.startswith("+")))
    return _apply_format(
        value,
        number[:prefix_length]
        + _permute_characters(cipher, "phone", number[prefix_length:]),
    )


def _pseudonymise_ipv4(cipher: Cipher, value: str) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS[len(part)] for part in parts]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.choices("ipv4", octets, alphabets)))


def _pseudonymise_date(cipher: Cipher, value: str) -> str | None:
    """Pseudonymise a date from 1900 to 2099 consistently across formats. Ambiguous slash dates are month-first."""
    date_format = {".": "%d.%m.%Y", "-": "%d-%m-%Y", "/": "%m/%d/%Y"}.get(
        value[2], f"%Y{value[4]}%m{value[4]}%d"
    )
    first, second, third = map(int, re.split("[-./]", value))
    if date_format == "%m/%d/%Y" and first > 12:
        return _pseudonymise_day_first_date(
            cipher, _to_date_ordinal(third, second, first)
        )
    fields = dict(zip(date_format[1::3], (first, second, third)))
    ordinal = _to_date_ordinal(fields["Y"], fields["m"], fields["d"])
    return (
        None if ordinal is None else _permute_day(cipher, ordinal).strftime(date_format)
    )


def _pseudonymise_day_first_date(cipher: Cipher, ordinal: int | None) -> str | None:
    """Pseudonymise a date like 25/12/2020, cycle-walking until the day cannot be mistaken for a month."""
    if ordinal is None:
        return None
    while (permuted_date := _permute_day(cipher, ordinal)).day <= 12:
        ordinal = permuted_date.toordinal()
    return permuted_date.strftime("%d/%m/%Y")


def _pseudonymise_written_date(cipher: Cipher, value: str) -> str | None:
    """Pseudonymise a date like 5 March 2020 or March 5, 2020 to the same date as its numeric equivalent."""
    (day_of_month, year), month = (
        re.findall("[0-9]+", value),
        re.search("[A-Za-z]+", value)[0],
    )
    ordinal = _to_date_ordinal(int(year), _MONTHS.index(month) + 1, int(day_of_month))
    if ordinal is None:
        return None
    permuted_date = _permute_day(cipher, ordinal)
    replacements = {
        day_of_month: str(permuted_date.day),
        month: _MONTHS[permuted_date.month - 1],
        year: str(permuted_date.year),
    }
    return re.sub("[0-9A-Za-z]+", lambda match: replacements[match[0]], value)


def _to_date_ordinal(year: int, month: int, day: int) -> int | None:
    try:
        ordinal = date(year, month, day).toordinal()
    except ValueError:
        return None
    return ordinal if _FIRST_DAY <= ordinal <= _LAST_DAY else None


def _permute_day(cipher: Cipher, ordinal: int) -> date:
    return date.fromordinal(
        _FIRST_DAY
        + cipher.number("date", ordinal - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1)
    )


def _pseudonymise_email(cipher: Cipher, value: str) -> str | None:
    """Pseudonymise an email address, preserving the top-level domain and any non-ASCII letters."""
    if len(value) > 254:
        return None
    address, _, tld = value.rpartition(".")
    permuted = _permute_characters(
        cipher, f"email {tld.lower()}", _normalise_identifier(address)
    )
    return f"{_apply_format(address, permuted)}.{tld}"


def _pseudonymise_credential(cipher: Cipher, value: str) -> str | None:
    """Pseudonymise a credential that has both letters and digits. The result is hex if and only if the input is."""
    characters = _normalise_identifier(value)
    is_hexadecimal = set(hexdigits).issuperset
    if not characters or characters.isdigit() or characters.isalpha():
        return None
    if is_hexadecimal(characters):
        return _apply_format(
            value,
            _permute_characters(cipher, "hexadecimal credential", characters, "abcdef"),
        )
    while is_hexadecimal(
        permuted := _permute_characters(cipher, "credential", characters)
    ):
        characters = permuted
    return _apply_format(value, permuted)


def _with_token_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that it does not match inside a word or a longer number."""
    return rf"(?<![0-9A-Za-z_])(?<![0-9][.-])(?:{pattern})(?![0-9A-Za-z_]|[.-][0-9])"


# If several patterns match at the same position, the first one listed takes precedence.
IDENTIFIER_TYPES = {
    "email": IdentifierType(
        r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z])",
        _pseudonymise_email,
    ),
    "iban": IdentifierType(
        _with_token_boundaries(
            r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})"
        ),
        _pseudonymise_iban,
    ),
    "ipv4": IdentifierType(
        r"(?<![0-9A-Za-z_])(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z_]|\.[0-9])",
        _pseudonymise_ipv4,
    ),
    "date": IdentifierType(
        r"(?<![0-9A-Za-z_])(?:[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
        r"|[0-9]{2}(?:-[0-9]{2}-|/[0-9]{2}/|\.[0-9]{2}\.)[0-9]{4})(?![0-9])",
        _pseudonymise_date,
    ),
    "written_date": IdentifierType(
        _with_token_boundaries(
            "(?:[0-9][0-9]? (?:{0})|(?:{0}) [0-9][0-9]?),? [0-9]{{4}}".format(
                "|".join(_MONTHS)
            )
        ),
        _pseudonymise_written_date,
    ),
    "ssn": IdentifierType(
        _with_token_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"), _pseudonymise_ssn
    ),
    "card": IdentifierType(
        _with_token_boundaries(
            r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
        ),
        _pseudonymise_card,
    ),
    "phone": IdentifierType(
        _with_token_boundaries(
            r"(?:\+1[ .-]?|1-)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
            r"|\+1 [0-9]{3} [0-9]{3}[ -][0-9]{4}"
            r"|\+[1-9](?:(?:[ .-]| ?\(|\) ?)?[0-9]){7,14}"
        ),
        _pseudonymise_phone,
    ),
    "credential": IdentifierType(
        r"[0-9A-Za-z_+/-]{16,256}(?![\w+/@-])",
        _pseudonymise_credential,
        lead=r"""(?i:token|secret|password|(?:api|access|secret|private)[_-]?key)["']? ?[=:] ?["']?""",
    ),
}
