"""Licence sentence patterns and the rules that map sentence sequences to licences.

Sentence patterns are matched against normalised text: lower case, American spelling, and runs of
non-alphanumeric characters replaced with a single space.
"""

from dataclasses import dataclass

# Prefilter: every known sentence contains one of these keywords, so other text can be skipped.
LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|right|permi[st]|warrant|liab|distribut|public domain|software|under|©"
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "unknown",
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

_GRANT_VERB_PATTERN = (
    "(?:licensed|released|distributed|available|provided|published|offered)"
)
_GRANT_PATTERN = (
    rf"(?:\b{_GRANT_VERB_PATTERN} (?:\w+ ){{0,3}}under|\bunder the terms|\b(?:covered|governed) by"
    r"|\bsubject to the terms|\bspdx license identifier|^license)"
)
NEGATED_GRANT_PATTERN = (
    rf"\b(?:not|never|no longer|isn t|cannot) (?:\w+ )?{_GRANT_VERB_PATTERN} under"
)
UNKNOWN_GRANT_PATTERN = rf"\blicensed under\b|\bspdx license identifier\b|{_GRANT_PATTERN}.{{0,80}}\blicense\b"


def _build_grant_pattern(name_pattern: str) -> str:
    return rf"{_GRANT_PATTERN}.{{0,120}}\b(?:{name_pattern})\b"


# Maps each GNU licence family to its name pattern and versions.
_GNU_LICENSES = {
    "AGPL": (r"affero general public license|affero gpl|agpl", ("3.0",)),
    "LGPL": (
        r"(?:lesser|library) (?:general public license|gpl)|lgpl",
        ("2.0", "2.1", "3.0"),
    ),
    "GPL": (
        r"(?<!lesser |library |affero )(?:general public license|gpl)",
        ("2.0", "3.0"),
    ),
}
_VERSION_PATTERNS = {"2.0": r"2(?! [1-9]\b)", "2.1": "2 1", "3.0": "3", "4.0": "4"}

# Maps each Creative Commons licence to the pattern that follows "attribution" and its category.
_NC = "(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w+)"
_SA = "(?:sa|share ?alike)"
_CREATIVE_COMMONS = {
    "CC-BY-NC-ND": (f" {_NC} {_ND}", "non-commercial"),
    "CC-BY-NC-SA": (f" {_NC} {_SA}", "non-commercial"),
    "CC-BY-NC": (f" {_NC}", "non-commercial"),
    "CC-BY-ND": (f" {_ND}", "no-derivatives"),
    "CC-BY-SA": (f" {_SA}", "copyleft"),
    "CC-BY": ("", "permissive"),
}
_ATTRIBUTION = "(?:cc by|creative commons attribution)"
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# Maps sentence IDs to patterns. A sentence that matches several gets their IDs in this order.
SENTENCE_PATTERNS = {
    "Copyright": r"\bcopyright (?:c |\d{4}\b)",
    "Reserved": r"\ball rights reserved\b",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"this permission notice (?:including the next paragraph )?shall be included",
    "BoostGrant": r"permission is hereby granted free of charge to any person or organization",
    "BoostNotice": r"the copyright notices in the software and this entire statement",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "IscNotice": r"above copyright notice and this permission notice appear in all copies",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification",
    "BsdSource": r"redistributions? of source code must retain the (?:above )?copyright",
    "BsdBinary": r"redistributions? in binary form must reproduce the (?:above )?copyright",
    "BsdAdverts": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": r"the origin of this software must not be misrepresented",
    "ZlibAltered": r"altered source versions must be plainly marked",
    "Unencumbered": r"free and unencumbered software released into the public domain",
    "PublicDomain": r"\b(?:released|placed|dedicated|is) (?:into|in|to) the public domain\b",
    "AsIs": r"\bsoftware is provided\b.{0,120}\bas is\b",
    "NoLiability": r"\bin no event (?:shall|will)\b.{0,160}\bliable\b",
    "Mit": _build_grant_pattern("mit|expat"),
    "Isc": _build_grant_pattern("isc"),
    "Bsd2": _build_grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "Bsd3": _build_grant_pattern(
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd"
    ),
    "Apache2": _build_grant_pattern(
        "apache (?:software )?(?:license )?(?:version |v ?)?2"
    ),
    "Mpl2": _build_grant_pattern("(?:mozilla public license|mpl) (?:version |v ?)?2"),
    "Epl2": _build_grant_pattern("(?:eclipse public license|epl) (?:version |v ?)?2"),
    "Unlicense": _build_grant_pattern("unlicense"),
    "Cc0": _build_grant_pattern("cc0|creative commons zero"),
    **{
        family: _build_grant_pattern(rf"(?:{name})(?:v\d)?")
        for family, (name, _) in _GNU_LICENSES.items()
    },
    **{
        variant: _build_grant_pattern(
            rf"{_ATTRIBUTION}{pattern}(?! (?:{_NC}|{_ND}|{_SA})\b)"
        )
        for variant, (pattern, _) in _CREATIVE_COMMONS.items()
    },
    **{
        f"Version{version}": (
            rf"(?:(?:general public license|gpl)(?:.{{0,80}}\bversion | ?v ?| )"
            rf"|{_ATTRIBUTION}[a-z ]{{0,60}} ){pattern}\b|\bversion {pattern}(?: 0)? of the gnu\b"
        )
        for version, pattern in _VERSION_PATTERNS.items()
    },
    "OrLater": r"(?:general public license|gpl).{0,160}\b(?:any later version|or later)\b",
}


@dataclass(frozen=True)
class LicenseRule:
    """Maps a sequence of consecutive sentence IDs to an SPDX licence identifier and category."""

    license: str
    category: str
    sequence: str


# Applied in order. Each rule consumes its match, so longer sequences precede their subsequences.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdverts BsdEndorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    LicenseRule("MIT", "permissive", "MitGrant MitNotice"),
    LicenseRule("MIT-0", "permissive", "MitGrant AsIs"),
    LicenseRule("BSL-1.0", "permissive", "BoostGrant BoostNotice"),
    LicenseRule("ISC", "permissive", "IscGrant IscNotice"),
    LicenseRule("0BSD", "permissive", "IscGrant AsIs"),
    LicenseRule("Zlib", "permissive", "ZlibGrant ZlibOrigin ZlibAltered"),
    LicenseRule("Unlicense", "public-domain", "Unencumbered PublicDomain"),
    LicenseRule("Unlicense", "public-domain", "Unlicense"),
    LicenseRule("CC0-1.0", "public-domain", "Cc0"),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "PublicDomain"),
    LicenseRule("MIT", "permissive", "Mit"),
    LicenseRule("ISC", "permissive", "Isc"),
    LicenseRule("BSD-2-Clause", "permissive", "Bsd2"),
    LicenseRule("BSD-3-Clause", "permissive", "Bsd3"),
    LicenseRule("Apache-2.0", "permissive", "Apache2"),
    LicenseRule("MPL-2.0", "copyleft", "Mpl2"),
    LicenseRule("EPL-2.0", "copyleft", "Epl2"),
    *(
        LicenseRule(
            f"{family}-{version}-{scope}",
            "copyleft",
            f"{family} Version{version}{suffix}",
        )
        for family, (_, versions) in _GNU_LICENSES.items()
        for version in versions
        for scope, suffix in (("or-later", " OrLater"), ("only", ""))
    ),
    *(
        LicenseRule(f"LicenseRef-{family}", "copyleft", family)
        for family in _GNU_LICENSES
    ),
    *(
        LicenseRule(f"{variant}-{version}", category, f"{variant} Version{version}")
        for variant, (_, category) in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    *(
        LicenseRule(f"LicenseRef-{variant}", category, variant)
        for variant, (_, category) in _CREATIVE_COMMONS.items()
    ),
    *(
        LicenseRule("LicenseRef-Unknown", "unknown", grant)
        for grant in (
            "UnknownGrant",
            "MitGrant",
            "BoostGrant",
            "IscGrant",
            "BsdGrant",
            "ZlibGrant",
        )
    ),
)

# Applied last, and skipped for the boilerplate "All rights reserved" directly before a licence.
ALL_RIGHTS_RESERVED_RULE = LicenseRule(
    "LicenseRef-All-Rights-Reserved", "proprietary", "Reserved"
)
