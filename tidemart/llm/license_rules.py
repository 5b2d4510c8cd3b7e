"""Sentence patterns for common licences, and the rules that map sentence sequences to a licence.

Sentence patterns are matched against normalised text: lower case, American spelling, and all punctuation
replaced by single spaces, except for the dot in a version number.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence matching rule. ``sequence`` lists consecutive sentence ids; a ``?`` suffix marks one as optional."""

    license: str
    terms: str
    sequence: str


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)

# Keywords that mark a sentence as legal text. Every sentence matched by ``SENTENCE_PATTERNS`` must contain one.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "acknowledg",
    "public domain",
    "under the terms",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "modify it under",
    "advertising materials",
    "endorse or promote",
    "copy of the gnu",
)

# A trailing initial or abbreviation in a name, whose full stop does not necessarily end the sentence.
ABBREVIATION_PATTERN = r"\b(?:[a-z]|inc|ltd|co|corp|llc|jr|dr)$"

# Text that can appear between licence sentences without adding a clause: list labels, markup, and the
# parts of the BSD clauses that name the copyright holder.
FILLER_PATTERNS = (
    r"(?:(?:[0-9.]+|[a-z]|[ivx]+|rem|dnl|br|li|ol|ul)\b ?)*+$",
    f"(?:(?:[0-9]+|[a-z]) )?(?:neither )?the names? of .*{ABBREVIATION_PATTERN}",
    "this product includes software (?:developed|written) ",
)

# Words that begin a new sentence at the start of a line, even if the previous line has no full stop.
OPENING_WORDS = (
    "Copyright",
    "Licen[sc]ed",
    "Released",
    "Distributed",
    "Permission",
    "This",
    "All rights",
    "SPDX",
)

_LICENSED_UNDER = (
    "(?:(?<!not |never |no longer )(?:licensed|released|distributed|published|available|modify it) under "
    "(?:the terms of )?(?:the |an? )?|spdx license identifier |^license )"
)
_VERSION = " ?(?:license )?(?:version |v ?)?"
_GNU_VERSION = (
    f"(?: as published by the free software foundation)?(?: either)?{_VERSION}"
)
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?later"

# Each entry is (short name, name pattern, versions).
_GNU_LICENSES = (
    ("AGPL", "(?:affero general public license|agpl)", ("3.0",)),
    (
        "LGPL",
        "(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    ("GPL", "(?:general public license|gpl)", ("2.0", "3.0")),
)

_CC_ELEMENTS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def _number(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"


def _build_notice_patterns() -> dict[str, tuple[str, str]]:
    """Map each licence id to the category and pattern of its notice. The licence id is also the sentence id."""
    notices = {
        "MIT": ("permissive", "mit(?! 0)"),
        "ISC": ("permissive", "isc"),
        "Apache-2.0": ("permissive", f"apache(?: software)?{_VERSION}{_number('2.0')}"),
        "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
        "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
        "MPL-2.0": ("copyleft", f"(?:mozilla public|mpl){_VERSION}{_number('2.0')}"),
        "CC0-1.0": ("public-domain", "(?:cc0|creative commons (?:zero|cc0))"),
        "Unlicense": ("public-domain", "unlicense"),
    }
    for name, name_pattern, versions in _GNU_LICENSES:
        for version in versions:
            pattern = f"(?:gnu )?{name_pattern}{_GNU_VERSION}{_number(version)}"
            notices[f"{name}-{version}-or-later"] = ("copyleft", pattern + _OR_LATER)
            notices[f"{name}-{version}-only"] = ("copyleft", pattern)
    for variant, category in _CC_CATEGORIES.items():
        elements = " ".join(_CC_ELEMENTS[element] for element in variant.split("-"))
        for version in ("2.0", "3.0", "4.0"):
            pattern = f"(?:cc|creative commons) {elements}{_VERSION}{_number(version)}"
            notices[f"CC-{variant}-{version}"] = (category, pattern)
    return notices


# Order matters: a sentence gets the id of the first pattern that matches on word boundaries.
SENTENCE_PATTERNS = {
    **{
        name: _LICENSED_UNDER + pattern
        for name, (_, pattern) in _build_notice_patterns().items()
    },
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "software distributed under the license is distributed on an as is basis",
    "apache-see": "see the license for the specific language governing permissions",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "mit-as-is": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "isc-as-is": "the software is provided as is and .{1,60} disclaims? all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-as-is": "this software is provided by .{1,120} as is and any express(?:ed)? or implied warranties",
    "no-liability": "in no event shall .{1,120} be liable for any",
    "gnu-as-is": "is distributed in the hope that it will be useful but without any warranty",
    "gnu-see": "see the gnu (?:lesser |library |affero )?general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu",
    "mpl-grant": r"this source code form is subject to the terms of the mozilla public license v 2\.0",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:is in|(?:placed|released) in(?:to)?|dedicated to) the public domain",
    "rights-reserved": "all rights reserved",
    "copyright": "^copyright (?:c|[0-9]{4})",
}

# Order matters: at each sentence, the first matching rule consumes the sentences in its sequence.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement bsd-as-is",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorsement bsd-as-is",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary bsd-as-is"
    ),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice mit-as-is? no-liability?"),
    LicenseRule("MIT-0", "permissive", "mit-grant mit-as-is no-liability?"),
    LicenseRule("ISC", "permissive", "isc-grant isc-as-is no-liability?"),
    LicenseRule("MPL-2.0", "copyleft", "mpl-grant"),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant"),
    *(
        LicenseRule(name, category, name)
        for name, (category, _) in _build_notice_patterns().items()
    ),
    LicenseRule("Public-Domain", "public-domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "reserved", "copyright? rights-reserved"),
)
