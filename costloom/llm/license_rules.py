"""Licence sentence patterns, and the rules that map sequences of them to licences.

Sentence patterns are Java regular expressions over normalised text: lower case, American spelling, and
one space for every run of non-alphanumeric characters, so that "GPL-2.0" becomes "gpl 2 0".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Licence categories, from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class Rule:
    """Matches a licence by any of its `sequences` of sentence identifiers.

    A `last_resort` rule is a fallback that applies only if no earlier rule matched.
    """

    license: str
    category: str
    sequences: Sequence[str]
    last_resort: bool = False


@dataclass(frozen=True)
class Rulebook:
    """Sentence patterns and rules for licence detection.

    Only sentences containing a keyword from `cues` are matched against `sentences`. `rules` are in priority order.
    """

    cues: Sequence[str]
    sentences: Mapping[str, str]
    rules: Sequence[Rule]


def _word_gap_pattern(max_words: int) -> str:
    return rf" (?:\w+ ){{0,{max_words}}}?"


# Phrases that introduce the licence name in a notice, unless negated.
_LICENSED_UNDER = (
    r"(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|governed by|subject to the terms of|spdx license identifier)"
    + _word_gap_pattern(8)
)


def _version_pattern(version: str) -> str:
    """Build a regex for a licence version: "2 0" also matches "v2" and "version 2", but not "2 1"."""
    digits = (
        rf"{version.removesuffix(' 0')}(?: 0|(?! \d\b))"
        if version.endswith(" 0")
        else version
    )
    return rf" ?(?:version |v ?)?{digits}"


# The GNU licences: their name patterns, versions and categories.
_GNU = {
    "AGPL": ("(?:affero general public license|agpl)", ("3.0",), "copyleft"),
    "LGPL": (
        "(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
        "weak_copyleft",
    ),
    "GPL": (
        "(?:(?<!affero )(?<!lesser )(?<!library )general public license|gpl)",
        ("2.0", "3.0"),
        "copyleft",
    ),
}
_PUBLISHED = r"(?: [al]?gpl)?(?: license)?(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = r"(?: of the license)? or (?:at your option )?(?:any )?later"

# The Creative Commons licences: the conditions that follow "attribution", and their categories.
_NC = " (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = " (?:sa|share ?alike)"
_CREATIVE_COMMONS = {
    "CC-BY-NC-ND": (_NC + _ND, "restricted"),
    "CC-BY-NC-SA": (_NC + _SA, "restricted"),
    "CC-BY-NC": (_NC, "restricted"),
    "CC-BY-ND": (_ND, "restricted"),
    "CC-BY-SA": (_SA, "copyleft"),
    "CC-BY": ("", "permissive"),
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _license_family_notices() -> dict[str, tuple[str, str]]:
    """Return the name pattern and category of each GNU and Creative Commons licence.

    A notice without a version maps to the unversioned family name.
    """
    notices = {}
    for family, (name_pattern, versions, category) in _GNU.items():
        version_patterns = {
            version: _PUBLISHED + _version_pattern(version.replace(".", " "))
            for version in versions
        }
        for version, version_pattern in version_patterns.items():
            notices[f"{family}-{version}-or-later"] = (
                name_pattern + version_pattern + _OR_LATER,
                category,
            )
            notices[f"{family}-{version}-only"] = (
                f"{name_pattern}{version_pattern}(?!{_OR_LATER})",
                category,
            )
        notices[family] = (
            rf"{name_pattern}(?!(?:{'|'.join(version_patterns.values())})\b)",
            category,
        )
    for family, (conditions, category) in _CREATIVE_COMMONS.items():
        name_pattern = rf"(?:cc by|creative commons (?:attribution|by)){conditions}(?!(?:{_NC}|{_ND}|{_SA})\b)"
        for version in _CREATIVE_COMMONS_VERSIONS:
            notices[f"{family}-{version}"] = (
                f"{name_pattern}(?: license)?{_version_pattern(version.replace('.', ' '))}",
                category,
            )
        notices[family] = (
            rf"{name_pattern}(?!(?: license)? (?:version |v ?)?[234]\b)",
            category,
        )
    return notices


# Licences that a one-sentence notice can declare: their name patterns and categories.
_NOTICES = _license_family_notices() | {
    "MPL-2.0": (
        "(?:mozilla public license|mpl)" + _version_pattern("2 0"),
        "weak_copyleft",
    ),
    "EPL-2.0": (
        "(?:eclipse public license|epl)" + _version_pattern("2 0"),
        "weak_copyleft",
    ),
    "EPL-1.0": (
        "(?:eclipse public license|epl)" + _version_pattern("1 0"),
        "weak_copyleft",
    ),
    "Apache-2.0": (
        "apache(?: software)?(?: license)?" + _version_pattern("2 0"),
        "permissive",
    ),
    "BSD-3-Clause": (
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
        "permissive",
    ),
    "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "MIT": (
        r"(?:(?<=identifier )mit(?! 0\b)|(?:mit|expat)(?= (?:style )?license| or | and | ?$))",
        "permissive",
    ),
    "ISC": ("isc", "permissive"),
    "Zlib": ("zlib", "permissive"),
    "BSL-1.0": ("(?:boost software license|bsl 1 0)", "permissive"),
    "CC0-1.0": ("(?:cc0|creative commons zero)", "public_domain"),
    "Unlicense": ("unlicense", "public_domain"),
}

# Clause patterns for licences that are quoted in full.
_CLAUSES = {
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_CONDITION": "the above copyright notice and this permission notice"
    + _word_gap_pattern(4)
    + "shall be included in all",
    "ISC_GRANT": "distribute this software for any purpose with or without fee is hereby granted provided that",
    "FREE_GRANT": "distribute this software for any purpose with or without fee is hereby granted(?! provided)",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE_GRANT": "this is free and unencumbered software released into the public domain",
    "AS_IS": "software is provided" + _word_gap_pattern(8) + "as is",
    "RIGHTS_RESERVED": "all rights reserved",
}

# Longer sequences must come before their prefixes.
_FULL_TEXTS = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        ["BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT"],
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ["BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"],
    ),
    Rule("BSD-2-Clause", "permissive", ["BSD_GRANT BSD_SOURCE BSD_BINARY"]),
    Rule("MIT", "permissive", ["MIT_GRANT MIT_CONDITION"]),
    Rule("MIT-0", "permissive", ["MIT_GRANT AS_IS"]),
    Rule("ISC", "permissive", ["ISC_GRANT AS_IS", "ISC_GRANT"]),
    Rule("0BSD", "permissive", ["FREE_GRANT AS_IS"]),
    Rule("Zlib", "permissive", ["ZLIB_GRANT ZLIB_ORIGIN"]),
    Rule("Unlicense", "public_domain", ["UNLICENSE_GRANT"]),
)

COMMON_LICENSES = Rulebook(
    cues=(
        *(
            "licens",
            "copyright",
            "software",
            "permission",
            "redistribution",
            "rights reserved",
            "governed by",
        ),
        *(
            "released under",
            "distributed under",
            "published under",
            "available under",
            "provided under",
        ),
        *("modify it under", "the terms of"),
    ),
    sentences=_CLAUSES
    | {
        f"UNDER_{name}": _LICENSED_UNDER + pattern
        for name, (pattern, _) in _NOTICES.items()
    },
    rules=(
        *_FULL_TEXTS,
        *(
            Rule(name, category, [f"UNDER_{name}"])
            for name, (_, category) in _NOTICES.items()
        ),
        Rule(
            "All-Rights-Reserved", "proprietary", ["RIGHTS_RESERVED"], last_resort=True
        ),
    ),
)
