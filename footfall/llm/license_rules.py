"""Sentence patterns for licence notices, and the rules that map sequences of them to licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """Matches a licence when its sentence patterns occur in order, at most `max_gap` other sentences apart."""

    license: str
    category: str
    sentences: tuple[str, ...]
    max_gap: int = 2


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_GRANT_PATTERN = (
    "(?<!not )(?<!never )(?<!longer )(?<!n t )(?<!not be )"
    "(?:licensed|released|distributed|published|available|redistribute it and or modify it)"
    " under (?:the terms of )?(?:the |an? )?"
)
_VERSION_PATTERN = "(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"


def _versioned_pattern(name: str, version: str) -> str:
    major, minor = version.split(".")
    return f"(?:{name}){_VERSION_PATTERN}{major}" + (
        "(?: 0|(?! [1-9]\\b))" if minor == "0" else f" {minor}"
    )


# Creative Commons licence terms -> (category, regex for the short and long names).
_CREATIVE_COMMONS = {
    "BY": ("permissive", "by|attribution"),
    "BY-SA": ("copyleft", "by sa|attribution share ?alike"),
    "BY-ND": ("restricted", "by nd|attribution no ?deriv\\w*"),
    "BY-NC": ("restricted", "by nc|attribution non ?commercial"),
    "BY-NC-SA": ("restricted", "by nc sa|attribution non ?commercial share ?alike"),
    "BY-NC-ND": ("restricted", "by nc nd|attribution non ?commercial no ?deriv\\w*"),
}

# Versioned licence families: (SPDX identifier prefix, category, name regex, versions).
_FAMILIES = (
    ("Apache", "permissive", "apache(?: software)?", ("1.1", "2.0")),
    ("GPL", "copyleft", "(?:gnu )?(?:general public|gpl)", ("2.0", "3.0")),
    (
        "LGPL",
        "copyleft",
        "(?:gnu )?(?:(?:lesser|library) general public|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    ("AGPL", "copyleft", "(?:gnu )?(?:affero general public|agpl)", ("3.0",)),
    ("GFDL", "copyleft", "(?:gnu )?(?:free documentation|gfdl)", ("1.2", "1.3")),
    ("MPL", "copyleft", "mozilla public|mpl", ("1.1", "2.0")),
    ("EPL", "copyleft", "eclipse public|epl", ("1.0", "2.0")),
    *(
        (
            f"CC-{terms}",
            category,
            f"(?:cc|creative commons) (?:{name_pattern})",
            ("2.0", "3.0", "4.0"),
        )
        for terms, (category, name_pattern) in _CREATIVE_COMMONS.items()
    ),
)

# Licences detectable by name in a single sentence: SPDX identifier -> (category, name regex).
_NAMED_LICENSES = {
    "CC0-1.0": ("public_domain", "cc0|creative commons zero"),
    "Unlicense": ("public_domain", "unlicense"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    **{
        f"{prefix}-{version}": (category, _versioned_pattern(name_pattern, version))
        for prefix, category, name_pattern, versions in _FAMILIES
        for version in versions
    },
}

# Sentence regexes by identifier. They match normalised sentences: lowercase alphanumeric words separated by single
# spaces, with the American spelling of "license".
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc-disclaimer": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-definition": "license shall mean the terms and conditions for use reproduction and distribution",
    "gpl-2-title": "gnu general public license version 2 june 1991",
    "gpl-3-title": "gnu general public license version 3 29 june 2007",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "public-domain": "this (?:work|file|code) (?:is|has been) (?:(?:placed|released) )?in(?:to)? the public domain",
    "rights-reserved": "all rights reserved",
    **{
        f"names-{spdx_id}": f"(?:{_GRANT_PATTERN}|spdx license identifier )(?:{name_pattern})"
        for spdx_id, (_, name_pattern) in _NAMED_LICENSES.items()
    },
}

# Prefilter: every matching sentence contains one of these keywords, so other sentences can skip normalisation.
KEYWORDS = (
    "licen",
    "under",
    "software",
    "copyright",
    "redistribution",
    "reserved",
    "domain",
)

# Order matters: rules consume the sentences they match, so a licence with more clauses must precede one with fewer.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")
    ),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("ISC", "permissive", ("isc-grant", "isc-disclaimer")),
    LicenseRule("Zlib", "permissive", ("zlib-grant", "zlib-origin")),
    LicenseRule(
        "Apache-2.0", "permissive", ("apache-title", "apache-definition"), max_gap=5
    ),
    LicenseRule("GPL-2.0", "copyleft", ("gpl-2-title", "gnu-verbatim")),
    LicenseRule("GPL-3.0", "copyleft", ("gpl-3-title", "gnu-verbatim")),
    LicenseRule("MPL-2.0", "copyleft", ("mpl-notice",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense-grant",)),
    *(
        LicenseRule(spdx_id, category, (f"names-{spdx_id}",))
        for spdx_id, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("public-domain",)),
)

# Open licences often follow an "all rights reserved" notice, so this rule applies only when no other rule matches.
FALLBACK_RULE = LicenseRule(
    "LicenseRef-All-Rights-Reserved", "proprietary", ("rights-reserved",)
)
