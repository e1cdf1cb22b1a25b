"""Generate format-preserving surrogates for PII entities, deterministically from a secret key."""

import hashlib
import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import count

from tillcast.llm import entities
from tillcast.llm.names import (
    ALPHABETS,
    GIVEN_NAME_ENDINGS,
    GIVEN_NAMES,
    SURNAME_ENDINGS,
)

# After this many collisions, treat the format as saturated and allow slightly longer surrogates.
ATTEMPTS_PER_SIZE = 8

_PHONE_PREFIX_DIGITS = 1
_KEY_PREFIX = re.compile(f"(?:{entities.KEY_PREFIX})?")


class _KeyedRandom:
    """HMAC-seeded generator whose output cannot be predicted or traced back without the key."""

    def __init__(self, key: bytes, *context: object) -> None:
        self._numbers = self._stream(hmac.digest(key, repr(context).encode(), "sha256"))

    @staticmethod
    def _stream(seed: bytes) -> Iterator[int]:
        for counter in count():
            digest = hashlib.sha512(seed + str(counter).encode()).digest()
            yield from (
                int.from_bytes(digest[i : i + 4]) for i in range(0, len(digest), 4)
            )

    def pick(self, choices: Sequence):
        return choices[next(self._numbers) % len(choices)]


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str, attempt: int
) -> str:
    """Generate a surrogate in the same canonical form as ``value``, reseeding for each attempt."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_SIZE
    match kind:
        case entities.GIVEN_NAME:
            listed_name = (
                _pick_surrogate_name(key, value, gender) if attempt == 0 else None
            )
            suffix = GIVEN_NAME_ENDINGS.get((_get_unicode_script(value[0]), gender), "")
            return listed_name or _generate_pronounceable_word(
                rng, value, suffix, extra_length
            )
        case entities.SURNAME:
            suffix = max(filter(value.endswith, SURNAME_ENDINGS), key=len, default="")
            *leading_parts, last_part = value.split("-")
            parts = [
                _generate_pronounceable_word(rng, part, "", 0) for part in leading_parts
            ]
            return "-".join(
                [
                    *parts,
                    _generate_pronounceable_word(rng, last_part, suffix, extra_length),
                ]
            )
        case entities.EMAIL:
            local_part, _, domain = value.rpartition("@")
            domain_name, _, tld = domain.rpartition(".")
            domain_name = _randomize_characters(
                _KeyedRandom(key, "domain", domain), domain_name
            )
            return f"{_randomize_characters(rng, local_part + '0' * extra_length)}@{domain_name}.{tld}"
        case entities.IPV4:
            return ".".join(
                str(rng.pick(_octet_range(octet, extra_length)))
                for octet in value.split(".")
            )
        case entities.IPV6:
            address = re.sub(r"\w", lambda _: rng.pick("123456789abcdef"), value)
            return ipaddress.IPv6Address(address).compressed
        case entities.CARD:
            payload = value[0] + _randomize_characters(rng, value[1:-1])
            checksum_delta = entities.luhn_remainder(value) - entities.luhn_remainder(
                payload + "0"
            )
            return payload + str(checksum_delta % 10)
        case entities.IBAN:
            country = value[:2]
            account = _randomize_characters(rng, value[4:])
            return f"{country}{98 - entities.iban_remainder(f'{country}00{account}'):02}{account}"
        case entities.SECRET:
            prefix = _KEY_PREFIX.match(value)[0]
            is_hex = set(value) <= set(string.hexdigits)
            return prefix + _randomize_characters(
                rng, value[len(prefix) :] + "0" * extra_length, is_hex
            )
        case entities.PHONE:
            return value[:_PHONE_PREFIX_DIGITS] + _randomize_characters(
                rng, value[_PHONE_PREFIX_DIGITS:]
            )
        case _:
            return _randomize_characters(rng, value)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format a canonical surrogate to match the separators and case of ``mention``."""
    if kind in (entities.GIVEN_NAME, entities.SURNAME):
        return surrogate.title()
    if kind in (entities.EMAIL, entities.IPV6):
        return surrogate.upper() if mention.isupper() else surrogate
    if kind in (entities.SECRET, entities.IPV4):
        return surrogate
    remaining = list(surrogate)
    reversed_chars = [
        remaining.pop() if remaining and char.isalnum() else char
        for char in reversed(mention)
    ]
    return "".join(reversed(reversed_chars))


def _get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "LATIN").split()[0]


def _get_script_letters(letter: str) -> Sequence[str]:
    """Return letters in the same script, from ``ALPHABETS`` or else the letter's code page."""
    script = _get_unicode_script(letter)
    if script in ALPHABETS:
        return "".join(ALPHABETS[script])
    code_page = map(chr, range(ord(letter) & ~0xFF, (ord(letter) | 0xFF) + 1))
    return [
        char
        for char in code_page
        if char.isalpha() and _get_unicode_script(char) == script
    ]


def _randomize_characters(rng: _KeyedRandom, text: str, is_hex: bool = False) -> str:
    """Randomize digits and letters, keeping character class, script, case and other characters."""

    def replace_char(char: str) -> str:
        if not char.isalpha():
            return rng.pick(string.digits) if char.isdigit() else char
        letter = rng.pick("abcdef" if is_hex else _get_script_letters(char))
        return letter.upper() if char.isupper() else letter.lower()

    return "".join(map(replace_char, text))


def _generate_pronounceable_word(
    rng: _KeyedRandom, original: str, suffix: str, extra_syllables: int
) -> str:
    """Generate a pronounceable word with the script and approximate length of ``original``."""
    consonants, vowels = ALPHABETS.get(
        _get_unicode_script(original[0]), ALPHABETS["LATIN"]
    )
    n_syllables = max(2, (len(original) - len(suffix)) // 2) + extra_syllables
    stem = "".join(rng.pick(consonants) + rng.pick(vowels) for _ in range(n_syllables))
    return stem + (rng.pick(consonants) if suffix[:1] in vowels else "") + suffix


def _pick_surrogate_name(key: bytes, name: str, gender: str) -> str | None:
    """Map a listed name one-to-one within its script and gender, by a keyed cyclic permutation."""
    candidates = [
        candidate.lower()
        for candidate in GIVEN_NAMES.get((_get_unicode_script(name[0]), gender), [])
    ]
    if name not in candidates:
        return None
    shuffled = sorted(
        candidates, key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256")
    )
    return shuffled[shuffled.index(name) - 1]


def _octet_range(octet: str, extra_length: int) -> range:
    return (
        range(256)
        if extra_length
        else (range(10), range(10, 100), range(100, 256))[len(octet) - 1]
    )
