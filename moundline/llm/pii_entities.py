"""Detect PII in text.

Each mention has a ``kind`` and a canonical ``value`` that is independent of its formatting. Given
names and surnames are separate entities, so "Mary Smith" and "Mrs. Smith" share the surname
entity.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Common given names by gender, in Latin, Cyrillic and Greek script.
GIVEN_NAMES = {
    "female_name": (
        "alice anna barbara camille carmen claire claudia elena elizabeth emily emma fatima hannah"
        " isabel jane jennifer jessica julia karen laura linda lisa lucia margaret maria marie mary"
        " monika nathalie olivia patricia priya sabine sarah sofia sophie susan ursula"
        " анна екатерина елена ирина мария наталья ольга светлана татьяна"
        " αικατερίνη γεωργία ελένη μαρία σοφία"
    ).split(),
    "male_name": (
        "ahmed andreas andrew antonio carlos charles daniel david francisco george hans jacques"
        " james javier john jose josé joseph juan klaus luis manuel matthew michael michel miguel"
        " mohammed nicolas paul peter philippe pierre richard robert stefan thomas william wolfgang"
        " александр алексей андрей владимир дмитрий иван михаил николай сергей"
        " γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος"
    ).split(),
}
# Honorifics, mapped to the kind of given name that each implies.
TITLES = {
    **dict.fromkeys(
        ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"), "female_name"
    ),
    **dict.fromkeys(("Mr", "Herr", "Monsieur", "Señor", "Sr"), "male_name"),
    **dict.fromkeys(("Dr", "Prof"), "given_name"),
}
# Russian and Greek surname suffixes. They indicate gender, so they are preserved in the text.
_SURNAME_ENDING = re.compile(r"(?<=\w\w)(?:[оеё]ва?|ина?|ский|ская|ος|ου|ης|ας|η)$")
_GENDER_BY_NAME = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}

_CAPITAL = "[A-ZÀ-ÖØ-ÞА-ЯЁΑ-ΡΣ-ΩΆΈΉΊΌΎΏ]"
_SMALL = "[a-zß-öø-ÿа-яёά-ώ]"
_NAME = rf"(?:O['’]|Ma?c)?{_CAPITAL}{_SMALL}+(?:-{_CAPITAL}{_SMALL}+)?\b"
_TITLED_NAME = re.compile(
    rf"\b({'|'.join(TITLES)})\.? (?:(?:Dr|Prof)\.? )*(?:({_NAME}) )?({_NAME})"
)
_FULL_NAME = re.compile(rf"\b({_NAME}) (?={_CAPITAL}\. ({_NAME})|({_NAME}))")
_WORD = re.compile(rf"\b(?:{_NAME}|{_CAPITAL}{{2,}}\b)")

# Street types by language, and particles that occur within addresses.
_STREET_TYPES = {
    "en": "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Terrace",
    "fr": "rue|avenue|boulevard|allée|impasse|chemin|quai",
    "es": "Calle|Avenida|Paseo|Plaza",
    "ru": "улица|ул|проспект|переулок",
    "de": "straße|strasse|str|weg|gasse|allee",
}
_PARTICLES = "de|del|des|du|la|las|los|d|l|bis|д"
_STREET_NAME = rf"(?:(?:{_PARTICLES})[ '’]){{0,2}}{_NAME}(?: {_NAME})?"
# At most three digits: a four-digit number after a street name is more likely a year.
_HOUSE_NUMBER = r"\d{1,3}[a-z]?(?![.,:/-]\d)"
_ADDRESS = re.compile(
    rf"\b(?:\d{{1,5}}[A-Za-z]? (?:{_NAME} ){{1,3}}(?:{_STREET_TYPES['en']})"
    rf"|\d{{1,4}}(?: bis)?,? (?i:{_STREET_TYPES['fr']}) {_STREET_NAME}"
    rf"|(?:{_STREET_TYPES['es']}|{_STREET_TYPES['ru']})\.? {_STREET_NAME},? (?:д\. )?{_HOUSE_NUMBER}"
    rf"|{_CAPITAL}{_SMALL}{{2,}}(?:{_STREET_TYPES['de']}|str\.) {_HOUSE_NUMBER})\b"
)
# Matches one word of an address. The ``own`` group captures the identifying part, if any.
ADDRESS_WORD = re.compile(
    rf"(?:{'|'.join(_STREET_TYPES.values())}|{_PARTICLES}"
    rf"|(?P<own>\w+?)(?P<ending>{_STREET_TYPES['de']}|))\b",
    re.IGNORECASE,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"
_WORD_WITH_DIGIT = r"""(?=[^\s"'\d]{0,200}\d)[^\s"']{7,}\w"""
_SECRET_PREFIX = r"AKIA|gh[pousr]_|sk[-_](?:live_|test_)?|xox[abp]-"
# Tried in order. The named group is the span to replace; its name, up to any "__", is the kind.
_STRUCTURED_PII_PATTERNS = (
    r"(?<![.%+-])(?P<email>[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,})",
    rf"""\w{{0,30}}?{_SECRET_LABEL}["']? ?[:=] ?["']?(?P<secret>{_WORD_WITH_DIGIT})""",
    rf"(?:{_SECRET_PREFIX})(?P<secret__prefixed>[A-Za-z0-9][\w-]{{15,}})",
    rf"(?<!\d\.)(?P<ipv4>(?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)",
    r"(?<!:)(?P<ipv6>[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){1,6}:[0-9a-fA-F]{1,4})(?!\w)",
    r"(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)\b",
    r"(?P<ssn>\d{3}-\d\d-\d{4})\b",
    r"(?<!\+)(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
    r"(?:\+?1[ .-]?)?(?P<phone>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?<=\+1)\d{10})\b",
    r"\+(?P<international_phone>\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12})\b",
)
_STRUCTURED_PII = re.compile(rf"(?<!\w)(?:{'|'.join(_STRUCTURED_PII_PATTERNS)})")
_STRUCTURED_LINE = re.compile(r"^[^\n\d@:_-]*(?:[\d@:_-]|AKIA).*", re.MULTILINE)
# Cheap prefilters in Arrow regex syntax. Every text that contains a mention passes its prefilter.
_STRUCTURED_PREFILTER = r"[\p{Nd}@:_-]|AKIA"
_NAME_PREFILTER = (
    rf"(?:{'|'.join([*TITLES, *map(str.capitalize, _GENDER_BY_NAME)])})\.? \p{{Lu}}"
)
_ADDRESS_PREFILTER = (
    rf"\p{{Nd}}.* (?:{_STREET_TYPES['en']}|(?i:{_STREET_TYPES['fr']}))\b"
    rf"|(?:{_STREET_TYPES['es']}|{_STREET_TYPES['ru']}|{_STREET_TYPES['de']})\.? .*\p{{Nd}}"
)

_MENTION_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string(), "value": pa.string()}
)
MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"


class Mention(NamedTuple):
    """An occurrence of an entity, with zero-based, end-exclusive code point offsets."""

    start: int
    end: int
    kind: str
    value: str


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a card number."""
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical value of a match, or ``None`` if it fails validation for its kind."""
    if kind == "secret":
        return raw_value
    if kind in ("email", "ipv4"):
        return raw_value.lower()
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(raw_value))
        except ValueError:
            return None
    compact = "".join(filter(str.isalnum, raw_value))
    if kind == "iban" and compact[2:4] != iban_check_digits(compact[:2], compact[4:]):
        return None
    # Accept 16 digits even if the Luhn check fails: a mistyped card number is still sensitive.
    if (
        kind == "card"
        and len(compact) != 16
        and compact[-1] != luhn_check_digit(compact[:-1])
    ):
        return None
    return compact


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for line in _STRUCTURED_LINE.finditer(text):
        for match in _STRUCTURED_PII.finditer(text, *line.span()):
            kind = match.lastgroup.partition("__")[0]
            if value := _canonicalize(kind, match[match.lastgroup]):
                yield Mention(*match.span(match.lastgroup), kind, value)


def _find_address_mentions(text: str) -> Iterator[Mention]:
    """Yield street addresses, normalized to number and name so that "Street" and "St" match."""
    for match in _ADDRESS.finditer(text):
        words = (word["own"] for word in ADDRESS_WORD.finditer(match[0]))
        yield Mention(*match.span(), "address", " ".join(filter(None, words)).lower())


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names by a title or known given name, then yield all their occurrences in the text."""
    kind_by_name = {}
    for given, after_initial, after_given in _FULL_NAME.findall(text):
        surname = after_initial or after_given
        if (
            given.lower() in _GENDER_BY_NAME
            and surname != given
            and surname not in TITLES
        ):
            kind_by_name[given.lower()] = _GENDER_BY_NAME[given.lower()]
            kind_by_name.setdefault(surname.lower(), "surname")
    for title, given, surname in _TITLED_NAME.findall(text):
        kind_by_name.setdefault(given.lower(), TITLES[title])
        kind_by_name.setdefault(surname.lower(), "surname")
    for match in _WORD.finditer(text) if kind_by_name else ():
        word = match[0].lower()
        if kind := kind_by_name.get(word):
            value = _SURNAME_ENDING.sub("", word) if kind == "surname" else word
            yield Mention(match.start(), match.start() + len(value), kind, value)


def find_mentions(texts: pa.Array) -> pa.Array:
    """Return each text's mentions in order, resolving overlaps by earliest start, then longest."""
    candidates = [[] for _ in range(len(texts))]
    for prefilter, detector in (
        (_STRUCTURED_PREFILTER, _find_structured_mentions),
        (_ADDRESS_PREFILTER, _find_address_mentions),
        (_NAME_PREFILTER, _find_name_mentions),
    ):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            candidates[row].extend(detector(texts[row].as_py()))
    results = [[] for _ in candidates]
    for mentions, row_candidates in zip(results, candidates):
        for mention in sorted(row_candidates, key=lambda m: (m.start, -m.end)):
            if not mentions or mentions[-1].end <= mention.start:
                mentions.append(mention)
    return pa.array(results, pa.list_(_MENTION_ARROW_TYPE))
