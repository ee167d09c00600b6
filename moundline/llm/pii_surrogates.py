"""Generate keyed surrogates for PII entities, and format them to match the original mention."""

import hmac
import ipaddress
import random
import re
import string
import unicodedata

from moundline.llm.pii_entities import (
    ADDRESS_WORD,
    GIVEN_NAMES,
    iban_check_digits,
    luhn_check_digit,
)

# Number of attempts that sample from the given name list before falling back to synthetic names.
NAME_LIST_ATTEMPTS = 2
# After this many collisions a format is considered exhausted, and surrogates get longer.
FORMAT_PRESERVING_ATTEMPTS = 8

# Per-script consonants and vowels for synthetic words, and name suffixes by kind.
_LETTERS_BY_SCRIPT = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφ", "αειο"),
}
_NAME_SUFFIXES = {
    "LATIN": {
        "female_name": ("na", "lia", "ra", "sine"),
        "male_name": ("ro", "nus", "mir", "dan"),
    },
    "CYRILLIC": {
        "female_name": ("на", "лия", "ра"),
        "male_name": ("мир", "слав", "дим"),
    },
    "GREEK": {"female_name": ("νία", "ρίνα"), "male_name": ("ρίος", "νάκης")},
}


def script_of(letter: str) -> str:
    """Return the script of a letter from its Unicode name, such as ``LATIN``."""
    return unicodedata.name(letter, "").partition(" ")[0]


def _randomize_char(char: str, rng: random.Random) -> str:
    """Randomize a digit or letter, preserving script and case; leave punctuation unchanged."""
    if char.isdigit():
        return rng.choice(string.digits)
    if not char.isalpha():
        return char
    script = script_of(char)
    if script in _LETTERS_BY_SCRIPT:
        consonants, vowels = _LETTERS_BY_SCRIPT[script]
        letter = rng.choice(vowels if char.lower() in vowels else consonants)
        return letter.upper() if char.isupper() else letter
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return rng.choice([c for c in block if c.isalpha() and script_of(c) == script])


def _randomize_value(value: str, rng: random.Random) -> str:
    if value.isdigit() or not set(value) <= set("0123456789abcdef:"):
        return "".join(_randomize_char(char, rng) for char in value)
    return "".join(
        char if char == ":" else rng.choice("0123456789abcdef") for char in value
    )


def _generate_name(kind: str, value: str, attempt: int, rng: random.Random) -> str:
    script = script_of(value[0])
    if kind in GIVEN_NAMES and attempt < NAME_LIST_ATTEMPTS:
        return rng.choice(
            [name for name in GIVEN_NAMES[kind] if script_of(name[0]) == script]
        )
    consonants, vowels = _LETTERS_BY_SCRIPT[script]
    n_syllables = max(2, len(value) // 2 - 1) + attempt // 3
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(n_syllables)
    )
    return stem + rng.choice(_NAME_SUFFIXES[script].get(kind, consonants))


def _generate_octet(octet: str, rng: random.Random) -> str:
    return str(rng.randrange(10 ** (len(octet) - 1), min(10 ** len(octet), 255)))


def _generate_address_word(word: str, padding: str, rng: random.Random) -> str:
    if not word[0].isdigit():
        return "".join(_randomize_char(letter, rng) for letter in word)
    rest = "".join(_randomize_char(char, rng) for char in padding + word[1:])
    return rng.choice(string.digits[1:]) + rest


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a canonical surrogate of the same kind, gender, script and format, seeded by HMAC.

    Card and account numbers have valid check digits. Card networks, account and phone country
    codes, and top-level domains are preserved.
    """
    rng = random.Random(
        hmac.digest(key, f"{attempt}:{kind}:{value}".encode(), "sha256")
    )
    padding = "0" * max(0, attempt - FORMAT_PRESERVING_ATTEMPTS + 1)
    if kind.endswith("name"):
        return _generate_name(kind, value, attempt, rng)
    if kind == "address":
        return " ".join(
            _generate_address_word(word, padding, rng) for word in value.split()
        )
    if kind in ("ipv4", "ipv6") and padding:
        return str(ipaddress.IPv6Address("2001:db8::") + rng.getrandbits(96))
    if kind == "ipv4":
        return ".".join(_generate_octet(octet, rng) for octet in value.split("."))
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(value[:4] + _randomize_value(value[4:], rng)))
    if kind == "email":
        address, dot, tld = value.rpartition(".")
        return _randomize_value(address.replace("@", padding + "@"), rng) + dot + tld
    if kind == "card":
        digits = value[0] + _randomize_value(value[1:-1] + padding, rng)
        return digits + luhn_check_digit(digits)
    if kind == "iban":
        account = _randomize_value(value[4:] + padding, rng)
        return value[:2] + iban_check_digits(value[:2], account) + account
    prefix_length = 2 if kind == "international_phone" else 0
    return value[:prefix_length] + _randomize_value(
        value[prefix_length:] + padding, rng
    )


def _format_address(surrogate: str, original: str) -> str:
    new_words = iter(surrogate.split())

    def replace_word(match: re.Match) -> str:
        if not (old := match["own"]):
            return match[0]
        apply_case = (
            str.upper
            if old.isupper()
            else str.capitalize if old[0].isupper() else str.lower
        )
        return apply_case(next(new_words)) + match["ending"]

    return ADDRESS_WORD.sub(replace_word, original)


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Format a canonical surrogate with the case and separators of the mention it replaces."""
    if kind.endswith("name"):
        return surrogate.upper() if original.isupper() else surrogate.capitalize()
    if kind == "address":
        return _format_address(surrogate, original)
    alnum_chars = [char for char in surrogate if char.isalnum()]
    if kind in ("secret", "ipv4", "ipv6") or len(alnum_chars) != sum(
        map(str.isalnum, original)
    ):
        return surrogate
    new_chars = iter(alnum_chars)
    return "".join(
        (
            old
            if not old.isalnum()
            else next(new_chars).upper() if old.isupper() else next(new_chars)
        )
        for old in original
    )
