"""Detect PII and credentials in text, and normalise each entity to a canonical value."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

from tillcast.llm.names import GENDERS, TITLES, UNKNOWN

EMAIL = "email"
PHONE = "phone"
CARD = "card"
IBAN = "iban"
NATIONAL_ID = "national_id"
IPV4 = "ipv4"
IPV6 = "ipv6"
SECRET = "secret"
GIVEN_NAME = "given_name"
SURNAME = "surname"

# Identify phone numbers by their trailing digits, so they match with or without a country code.
PHONE_DIGITS = 10
# Access key prefixes used by well-known services.
KEY_PREFIX = r"A[KS]IA|AIza|gh[oprsu]_|github_pat_|[ps]k_(?:live|test)_|sk-|xox[abprs]-"

_NUMBERS = re.compile(
    r"""(?<![\w+])(?<!\d[.,-])(?:
      (?P<ipv4>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))
    | (?P<iban>[A-Z]{2}\d\d(?:[ ]?[A-Z\d]{4}){2,7}(?:[ ]?[A-Z\d]{1,3})?)
    | (?P<card>\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{5})|\d{13,19})
    | (?P<national_id>\d{3}-\d\d-\d{4})
    | (?P<phone>\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}
      | \+[2-9](?:[ .-]?\(?\d\)?){7,13}(?<=\d)
      | (?:1-)?(?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[.-]\d{4}
      | 0\d(?:[ .]\d\d){4})
    )(?![A-Za-z_]*+\d|[.,-]\d)""",
    re.VERBOSE | re.ASCII,
)
_IPV6 = re.compile(
    r"(?<![\w:])(?P<ipv6>(?:[\da-f]{0,4}:){2,7}[\da-f]{1,4})(?![\w:])", re.I
)
_EMAIL = re.compile(
    r"(?<![\w%+-])(?P<email>\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})"
)
_KEY = re.compile(
    rf"(?a)(?<![\w-])(?P<secret>(?:{KEY_PREFIX})(?![a-z-]*+(?!\w))[\w-]{{16,}})"
)
_CREDENTIAL_WORDS = ("key", "passw", "pwd", "secret", "token")
_CREDENTIAL_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?[ \t]*
    (?:=[ \t]*["']?|:[ \t]*(?:["']|(?=[a-z]{0,64}\d)))
    (?P<secret>\w[^\s"',;]{4,}[\w=])""",
    re.VERBOSE | re.IGNORECASE,
)
_KEY_HINT = re.compile(KEY_PREFIX)
_DIGIT = re.compile("[0-9]")

_CAPITAL = "A-ZÀ-ÖØ-ÞĆČŁŘŚŠŹŻŽΆ-ΩЁА-Я"
_SMALL = "a-zß-öø-žά-ώа-яё"
_NAME = rf"(?:O'|Mc)?[{_CAPITAL}][{_SMALL}]++(?:-[{_CAPITAL}][{_SMALL}]++)?(?!\w)"
_WORD_OF_NAME = re.compile(rf"(?<!\w){_NAME}")
_NEXT_NAME = re.compile(rf" (?:[{_CAPITAL}]\. )?({_NAME})")
_CAPITALISED = re.compile(rf"[{_CAPITAL}][{_SMALL}]+")
_NAME_START_WORDS = frozenset([*TITLES, *map(str.title, GENDERS)])


class Mention(NamedTuple):
    """A text span that refers to an entity. Mentions of the same entity share a kind and value."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = UNKNOWN


def find_mentions(text: str) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    mentions = []
    for mention in sorted(
        [*_find_pattern_mentions(text), *_find_person_mentions(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    """Yield regex-based mentions. Cheap prechecks let most texts skip the full patterns."""
    lower_text = text.lower()
    may_match = {
        _EMAIL: "@" in text,
        _NUMBERS: _DIGIT.search(text),
        _IPV6: text.count(":") > 1,
        _KEY: _KEY_HINT.search(text),
        _CREDENTIAL_ASSIGNMENT: any(word in lower_text for word in _CREDENTIAL_WORDS),
    }
    for pattern in filter(may_match.get, may_match):
        for match in pattern.finditer(text):
            kind = match.lastgroup
            if value := _canonicalise(kind, match[kind]):
                yield Mention(*match.span(kind), kind, value)


def _canonicalise(kind: str, raw_value: str) -> str | None:
    """Return the canonical value of an entity, or None if it fails validation."""
    if kind in (SECRET, IPV4):
        return raw_value
    if kind == EMAIL:
        return raw_value.lower()
    if kind == IPV6:
        try:
            address = ipaddress.IPv6Address(raw_value)
        except ValueError:
            return None
        return address.compressed if len(re.findall(r"\w+", raw_value)) > 2 else None
    value = "".join(filter(str.isalnum, raw_value))
    if kind == IBAN and iban_remainder(value) != 1:
        return None
    # Treat 16 digits as a card even if the Luhn check fails: a mistyped number is still sensitive.
    if kind == CARD and len(value) != 16 and luhn_remainder(value):
        return None
    return value[-PHONE_DIGITS:] if kind == PHONE else value


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Find names starting with a title or known given name; yield every occurrence of each part."""
    if _NAME_START_WORDS.isdisjoint(_CAPITALISED.findall(text)):
        return
    words = list(_WORD_OF_NAME.finditer(text))
    name_parts = {}
    for word in (word for word in words if word[0] in _NAME_START_WORDS):
        is_title = word[0] in TITLES
        names = [] if is_title else [word[0]]
        position = word.end() + (is_title and text.startswith(".", word.end()))
        while len(names) < 3 and (next_match := _NEXT_NAME.match(text, position)):
            names.append(next_match[1])
            position = next_match.end()
        names = [name for name in dict.fromkeys(names) if name not in TITLES]
        if len(names) >= (1 if is_title else 2):
            gender = TITLES[word[0]] if is_title else GENDERS[word[0].lower()]
            for name in names[:-1]:
                name_parts.setdefault(
                    name, (GIVEN_NAME, GENDERS.get(name.lower(), gender))
                )
            name_parts.setdefault(names[-1], (SURNAME, UNKNOWN))
    for word in (word for word in words if word[0] in name_parts):
        kind, gender = name_parts[word[0]]
        yield Mention(*word.span(), kind, word[0].lower(), gender)
