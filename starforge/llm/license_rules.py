"""Licence sentence patterns, and the rules that map sequences of matches to licences.

Patterns are Java regular expressions applied to a normalised sentence: lowercase, "license"
spelled with an s, words separated by single spaces, and periods only inside numbers. Licences are
named by their SPDX identifiers.
"""

from typing import NamedTuple

# Prefilter keywords. Every known sentence contains one, so text without any can be skipped.
CUES = (
    "licen",
    "right",
    "under",
    "permi",
    "redistribut",
    "software",
    "domain",
    "©",
    "governed",
    "subject",
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Clauses of licence texts and notices, in the order they usually appear.
CLAUSE_PATTERNS = {
    "Copyright": r"\bcopyright (?:c |copyright )?\d{4}\b",
    "RightsReserved": r"\ball rights reserved\b",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"above copyright notice and this permission notice .{0,40}shall be included",
    "BoostGrant": r"permission is hereby granted free of charge to any person or organization",
    "BsdGrant": r"redistribution and use in source and binary forms .{0,40}are permitted",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdAdvertising": r"advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "IscNotice": r"above copyright notice and this permission notice appear in all copies",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": r"origin of this software must not be misrepresented",
    "Unencumbered": r"this is free and unencumbered software",
    "PublicDomain": (
        r"(?<!not )\b(?:released|placed|dedicated|work is) (?:in|to|into) the public domain"
    ),
    "AsIs": r"\bsoftware is provided (?:by .{0,80})?as is\b",
}

# Matches a licence grant phrase. The text after it is searched for the licence names below.
GRANT_PATTERN = (
    r"(?<!not )(?<!never )(?<!no longer )\b(?:"
    r"(?:licensed|released|distributed|published|available|provided|modify it)(?: to you)? under"
    r"|licenses this file to you under|subject to the terms of|governed by)"
)

_GNU_FAMILIES = {
    "AGPL": (r"affero general public license|agpl", ("3.0",), "copyleft"),
    "LGPL": (
        r"(?:lesser|library) general public license|lgpl",
        ("2.0", "2.1", "3.0"),
        "weak-copyleft",
    ),
    "GPL": (
        r"(?<!lesser |library |affero )general public license|gpl",
        ("2.0", "3.0"),
        "copyleft",
    ),
    "GFDL": (r"free documentation license|gfdl", ("1.2", "1.3"), "copyleft"),
}

_CC_TERMS = {
    "BY": r"(?:by|attribution)",
    "NC": r"(?:nc|non ?commercial)",
    "SA": r"(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv\w*(?: works)?)",
}
_CC_FAMILIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


class NamedLicense(NamedTuple):
    """A licence and the pattern that matches its name in a grant sentence."""

    license: str
    category: str
    pattern: str


class LicenseRule(NamedTuple):
    """A rule that maps consecutive sentence identifiers to a licence."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    digits = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    prefix = (
        r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
    )
    return rf"{prefix} ?(?:version |v ?)?{digits}(?![\d.])"


def _build_gnu_licenses() -> list[NamedLicense]:
    return [
        NamedLicense(
            f"{family}-{version}",
            category,
            rf"\b(?:{name_pattern}){_version_pattern(version)}",
        )
        for family, (name_pattern, versions, category) in _GNU_FAMILIES.items()
        for version in versions
    ]


def _build_cc_licenses() -> list[NamedLicense]:
    licenses = []
    for family, category in _CC_FAMILIES.items():
        terms = " ".join(_CC_TERMS[term] for term in family.split("-"))
        name = rf"\b(?:cc|creative commons) {terms}"
        for version in _CC_VERSIONS:
            licenses.append(
                NamedLicense(
                    f"CC-{family}-{version}", category, name + _version_pattern(version)
                )
            )
        suffixes = "|".join([*_CC_TERMS.values(), r"(?:license )?(?:version |v ?)?\d"])
        licenses.append(
            NamedLicense(
                f"LicenseRef-CC-{family}", category, rf"{name}\b(?! (?:{suffixes})\b)"
            )
        )
    return licenses


NAMED_LICENSES = (
    NamedLicense(
        "MIT", "permissive", r"\bmit license|(?:^|\bor|\bthe) mit(?:$| or\b| and\b)"
    ),
    NamedLicense(
        "Apache-2.0", "permissive", r"\bapache(?: software)?" + _version_pattern("2.0")
    ),
    NamedLicense(
        "BSD-2-Clause",
        "permissive",
        r"\b(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    ),
    NamedLicense(
        "BSD-3-Clause",
        "permissive",
        r"\b(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
    ),
    NamedLicense("ISC", "permissive", r"\bisc(?: license|$)"),
    NamedLicense(
        "BSL-1.0", "permissive", r"\b(?:boost software|bsl)" + _version_pattern("1.0")
    ),
    NamedLicense(
        "MPL-2.0",
        "weak-copyleft",
        r"\b(?:mozilla public|mpl)" + _version_pattern("2.0"),
    ),
    NamedLicense(
        "EPL-2.0",
        "weak-copyleft",
        r"\b(?:eclipse public|epl)" + _version_pattern("2.0"),
    ),
    NamedLicense("CC0-1.0", "public-domain", r"\b(?:cc0|creative commons zero)\b"),
    NamedLicense("Unlicense", "public-domain", r"\bunlicense\b"),
    *_build_cc_licenses(),
)

# Each GNU licence has an "-only" and an "-or-later" variant.
GNU_LICENSES = tuple(_build_gnu_licenses())
OR_LATER_PATTERN = r"\bor (?:at your option )?(?:any )?later\b|\d\+"

_BSD_CLAUSES = ("BsdGrant", "BsdSource", "BsdBinary")

# Applied in order. A rule consumes the sentences it matches, so longer rules come first.
RULES = (
    LicenseRule("BSD-4-Clause", "permissive", (*_BSD_CLAUSES, "BsdAdvertising")),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "BsdEndorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("MitGrant", "MitNotice")),
    LicenseRule("MIT-0", "permissive", ("MitGrant", "AsIs")),
    LicenseRule("BSL-1.0", "permissive", ("BoostGrant",)),
    LicenseRule("ISC", "permissive", ("IscGrant", "IscNotice")),
    LicenseRule("0BSD", "permissive", ("IscGrant", "AsIs")),
    LicenseRule("Zlib", "permissive", ("ZlibGrant", "ZlibOrigin")),
    LicenseRule("Unlicense", "public-domain", ("Unencumbered", "PublicDomain")),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", ("PublicDomain",)),
    *(
        LicenseRule(f"{name}-or-later", category, (f"Under:{name}", "OrLater"))
        for name, category, _ in GNU_LICENSES
    ),
    *(
        LicenseRule(f"{name}-only", category, (f"Under:{name}",))
        for name, category, _ in GNU_LICENSES
    ),
    *(
        LicenseRule(name, category, (f"Under:{name}",))
        for name, category, _ in NAMED_LICENSES
    ),
    *(
        LicenseRule("NOASSERTION", "unknown", (unmatched_grant,))
        for unmatched_grant in (
            "Under:Other",
            "BsdGrant",
            "MitGrant",
            "IscGrant",
            "ZlibGrant",
        )
    ),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", ("RightsReserved",)),
)

# This sequence is ignored when it immediately precedes a licence.
PREAMBLE_CLAUSES = ("Copyright", "RightsReserved")
