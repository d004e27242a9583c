"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised text: lowercase alphanumeric words separated by single spaces. The
wording comes from the published licence texts and their standard notices.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)
RESERVED = "reserved"

_LICENSED_UNDER = (
    "(?:(?<!not )(?<!never )(?<!no longer )"
    "(?:licensed|released|distributed|published|provided|available|modify it)(?: to you)? under "
    "(?:the terms (?:and conditions )?of )?(?:the |an? )?|spdx license identifier |^license )"
)
_VERSION = "(?: license)? ?(?:version |v ?)?"
_AS_PUBLISHED = "(?: as published by the free software foundation)?(?: either)?"


class Rule(NamedTuple):
    """A sequence of sentence identifiers that indicates a licence. A ``?`` suffix means optional."""

    licence: str
    category: str
    sentences: str


# If several patterns match at the same position, the first takes precedence.
SENTENCES = {
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "rights_reserved": "all rights reserved",
    "mit_grant": "hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "as_is": "the software is provided as is",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_as_is": "this software is provided by [a-z0-9 ]{1,120}? as is",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "mpl_subject": "source code form is subject to the terms of the mozilla public license v 2",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "gnu_free": "is free software you can redistribute it",
    "or_later": "or (?:at your option )?any later version|(?<=[0-9] )or later",
    "gnu_no_warranty": "is distributed in the hope that it will be useful",
    "gnu_copy": "you should have received a copy of the gnu",
    "public_domain": "(?<!not )(?:released|dedicated|placed) (?:in|to|into) the public domain",
    "under_mit": f"{_LICENSED_UNDER}mit",
    "under_isc": f"{_LICENSED_UNDER}isc",
    "under_bsd_2": f"{_LICENSED_UNDER}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "under_bsd_3": f"{_LICENSED_UNDER}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "under_apache_2": f"{_LICENSED_UNDER}apache(?: software)?{_VERSION}2",
    "under_mpl_2": f"{_LICENSED_UNDER}(?:mozilla public|mpl){_VERSION}2",
    "under_unlicense": f"{_LICENSED_UNDER}unlicense",
    "under_cc0": f"{_LICENSED_UNDER}(?:creative commons )?(?:cc0|cc zero)",
}

_BSD_CLAUSES = "bsd_grant bsd_source bsd_binary"

# If several rules match at the same sentence, the first takes precedence.
RULES = [
    Rule("BSD-4-Clause", "permissive", f"{_BSD_CLAUSES} bsd_advertising"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} bsd_endorsement bsd_as_is?"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD_CLAUSES} bsd_as_is?"),
    Rule("BSD-3-Clause", "permissive", "under_bsd_3"),
    Rule("BSD-2-Clause", "permissive", "under_bsd_2"),
    Rule("MIT", "permissive", "mit_grant mit_notice as_is?"),
    Rule("MIT", "permissive", "under_mit"),
    Rule("ISC", "permissive", "isc_grant as_is?"),
    Rule("ISC", "permissive", "under_isc"),
    Rule("Apache-2.0", "permissive", "under_apache_2 apache_compliance? apache_copy?"),
    Rule("MPL-2.0", "weak_copyleft", "mpl_subject"),
    Rule("MPL-2.0", "weak_copyleft", "under_mpl_2"),
    Rule("Unlicense", "public_domain", "unlicense_grant"),
    Rule("Unlicense", "public_domain", "under_unlicense"),
    Rule("CC0-1.0", "public_domain", "under_cc0"),
    Rule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    Rule("LicenseRef-All-Rights-Reserved", RESERVED, "copyright? rights_reserved"),
]

# GNU licence families: short name, long name pattern, category and versions.
_GNU = (
    ("AGPL", "affero general public", "copyleft", ("3.0",)),
    (
        "LGPL",
        "(?:lesser|library) general public",
        "weak_copyleft",
        ("2.1", "2.0", "3.0"),
    ),
    ("GPL", "general public", "copyleft", ("2.0", "3.0")),
)
# Creative Commons variants, longest name first, and long-form patterns for their elements.
_CREATIVE_COMMONS = {
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_PARTS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative)?s",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _add_notice(licence: str, category: str, pattern: str) -> None:
    SENTENCES[f"under_{licence}"] = _LICENSED_UNDER + pattern
    RULES.append(Rule(licence, category, f"under_{licence}"))


def _add_gnu(
    short_name: str, long_name: str, category: str, versions: tuple[str, ...]
) -> None:
    pattern = f"(?:gnu )?(?:{long_name} license|{short_name.lower()})"
    suffix = "gnu_no_warranty? gnu_copy?"
    for version in versions:
        licence = f"{short_name}-{version}"
        notice_id = f"under_{short_name}-{version}"
        version_pattern = version.removesuffix(".0").replace(".", " ")
        SENTENCES[notice_id] = (
            f"{_LICENSED_UNDER}{pattern}{_AS_PUBLISHED}{_VERSION}{version_pattern}"
        )
        prefix = f"gnu_free? {notice_id}"
        RULES.append(
            Rule(f"{licence}-or-later", category, f"{prefix} or_later {suffix}")
        )
        RULES.append(Rule(f"{licence}-only", category, f"{prefix} {suffix}"))
    _add_notice(short_name, category, pattern)


def _add_creative_commons(variant: str, category: str) -> None:
    variant_pattern = " ".join(
        f"(?:{part.lower()}|{_CC_PARTS[part]})" for part in variant.split("-")
    )
    pattern = f"(?:cc|creative commons) {variant_pattern}"
    for version in _CC_VERSIONS:
        _add_notice(
            f"CC-{variant}-{version}",
            category,
            pattern + _VERSION + version.replace(".", " "),
        )
    _add_notice(f"CC-{variant}", category, pattern)


for _family in _GNU:
    _add_gnu(*_family)
for _variant in _CREATIVE_COMMONS.items():
    _add_creative_commons(*_variant)
