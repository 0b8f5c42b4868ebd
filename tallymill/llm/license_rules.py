"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lower case, the US spelling ``license``, versions written
as ``version 2.0``, and single spaces in place of all punctuation and comment markers.
"""

import re
from typing import NamedTuple

# Prefilter: every known sentence contains one of these keywords, so other text can be skipped.
LICENSE_KEYWORD_PATTERN = (
    "licen[cs]|copyright|©|rights|permission|redistribut|warrant|public domain|gpl|endorse"
    "|acknowledg|creative commons|cc[- ]by|cc0|misrepresent"
)

_GRANT_PREFIX = (
    r"(?:licensed|released|distributed|published|available|provided|modify it) under "
    r"(?:the terms of )?(?:(?:the|an?) )?"
)
_GNU_NAME_PATTERNS = {
    "GPL": "(?:gnu general public license|(?:gnu )?gpl)",
    "LGPL": "(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)",
    "AGPL": "(?:gnu affero general public license|(?:gnu )?agpl)",
}
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_FSF_CLAUSE = (
    "(?:license )?(?:as published by the free software foundation )?(?:either )?"
)

# Creative Commons variants, and patterns for the long form of each term.
_CC_TERMS = {
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative)?s",
}
_CC_VARIANTS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    minor_pattern = r"(?:\.0)?" if minor == "0" else rf"\.{minor}"
    return rf"(?:version )?{major}{minor_pattern}(?!\.\d)"


def _creative_commons_pattern(terms: tuple[str, ...], version: str) -> str:
    short_form = " ".join(["cc by", *terms]).lower()
    long_form = " ".join(["creative commons attribution", *map(_CC_TERMS.get, terms)])
    return f"{_GRANT_PREFIX}(?:{short_form}|{long_form}) (?:license )?{_version_pattern(version)}"


def tag_wording(identifier: str) -> str:
    """Normalise an SPDX tag identifier, collapsing it to one word to prevent partial matches."""
    return "spdx " + identifier.lower().replace("+", "-or-later").replace("-", "")


def _spdx_tag_pattern(identifier: str) -> str:
    """Build the pattern for an SPDX tag, also accepting the legacy form without ``-only``."""
    spellings = sorted({identifier, identifier.removesuffix("-only")})
    return "|".join(re.escape(tag_wording(spelling)) for spelling in spellings)


_GNU_GRANTS = {
    f"{family}-{version}": f"{_GRANT_PREFIX}{_GNU_NAME_PATTERNS[family]} {_FSF_CLAUSE}{_version_pattern(version)}"
    for family, versions in _GNU_VERSIONS.items()
    for version in versions
}

# Patterns for single-sentence licence grants, keyed by SPDX identifier.
_GRANTS = {
    "Apache-2.0": (
        f"(?:{_GRANT_PREFIX}|licenses this file to you under the )apache (?:license )?{_version_pattern('2.0')}"
    ),
    "MIT": f"{_GRANT_PREFIX}mit license",
    "ISC": f"{_GRANT_PREFIX}isc license",
    "BSD-2-Clause": f"{_GRANT_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": f"{_GRANT_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "MPL-2.0": f"(?:{_GRANT_PREFIX}|subject to the terms of the )mozilla public license {_version_pattern('2.0')}",
    "EPL-1.0": f"{_GRANT_PREFIX}eclipse public license {_version_pattern('1.0')}",
    "EPL-2.0": f"{_GRANT_PREFIX}eclipse public license {_version_pattern('2.0')}",
    "BSL-1.0": f"{_GRANT_PREFIX}boost software license {_version_pattern('1.0')}",
    "CC0-1.0": f"{_GRANT_PREFIX}(?:creative commons )?cc0",
    "Unlicense": "free and unencumbered software released into the public domain",
    **{
        "-".join(["CC-BY", *terms, version]): _creative_commons_pattern(terms, version)
        for terms in _CC_VARIANTS
        for version in _CC_VERSIONS
    },
}

# Licence identifiers recognised in SPDX tags.
_SPDX_IDENTIFIERS = (
    *("BSD-4-Clause", "MIT-0", "Zlib", *_GRANTS),
    *(f"{name}-{scope}" for name in _GNU_GRANTS for scope in ("only", "or-later")),
)

# Maps each sentence identifier to the pattern that detects it.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "all-rights-reserved": "all rights reserved",
    "or-later": r"(?:or (?:at your option )?any later version|(?<=\d )or later)",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-keep-notice": "copyright notice and this permission notice shall be included in all",
    "isc-permission": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose with "
        "or without fee"
    ),
    "as-is": "software is provided (?:by [a-z0-9 ]{1,80} )?as is",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "apache-compliance": "may not use this file except in compliance with the license",
    **{f"grant-{name}": pattern for name, pattern in (_GNU_GRANTS | _GRANTS).items()},
    **{f"tag-{name}": _spdx_tag_pattern(name) for name in _SPDX_IDENTIFIERS},
}


class LicenseRule(NamedTuple):
    """A licence and the sequence of consecutive sentence identifiers that matches it.

    An identifier that ends in ``?`` is optional.
    """

    license: str
    sentences: tuple[str, ...]


_HEADER = ("copyright?", "all-rights-reserved?")
_BSD = (*_HEADER, "bsd-permission", "bsd-source", "bsd-binary")

# Rules apply in order and consume the sentences they match, so more specific ones come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause", (*_BSD, "bsd-advertising", "bsd-endorsement", "as-is?")
    ),
    LicenseRule("BSD-3-Clause", (*_BSD, "bsd-endorsement", "as-is?")),
    LicenseRule("BSD-2-Clause", (*_BSD, "as-is")),
    LicenseRule("MIT", (*_HEADER, "mit-permission", "mit-keep-notice", "as-is?")),
    LicenseRule("MIT-0", (*_HEADER, "mit-permission", "as-is")),
    LicenseRule("ISC", (*_HEADER, "isc-permission", "as-is?")),
    LicenseRule("Zlib", ("zlib-permission", "zlib-origin")),
    LicenseRule("Apache-2.0", (*_HEADER, "grant-Apache-2.0", "apache-compliance")),
    *(
        LicenseRule(f"{name}-or-later", (f"grant-{name}", "or-later"))
        for name in _GNU_GRANTS
    ),
    *(LicenseRule(f"{name}-only", (f"grant-{name}",)) for name in _GNU_GRANTS),
    *(LicenseRule(name, (f"grant-{name}",)) for name in _GRANTS),
    *(
        LicenseRule(name, (*_HEADER, f"tag-{name}", *_HEADER))
        for name in _SPDX_IDENTIFIERS
    ),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved", ("copyright?", "all-rights-reserved")
    ),
)
