"""Sentence patterns from common licence notices, and the rules that map sentence sequences to licences."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Ordered from most to least restrictive.
CATEGORIES = ("restricted", "copyleft", "permissive", "public_domain")


@dataclass(frozen=True)
class LicenseRule:
    """A sentence sequence that identifies a licence. A ``fallback`` rule applies only if no earlier rule matched."""

    license: str
    category: str
    sentences: tuple[str, ...]
    fallback: bool = False


@dataclass(frozen=True)
class LicenseCatalogue:
    """Known ``sentences`` keyed by id, the ordered ``rules`` that reference them, and prefilter ``cues``.

    Each known sentence is a Java regex matched against normalised text: lower-case letters and digits with
    single spaces, where "licence" becomes "license" and "v2.0" or "Version 2.0" becomes "2 0". Cues are
    lower-case substrings. Every known sentence must contain one, because sentences without a cue are skipped.
    """

    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]
    cues: Sequence[str]


_GRANT = (
    "(?:(?<!not )(?<!never )(?<!longer )(?:licensed|released|distributed|published|provided|available|it) under"
    "|license(?: identifier)?) (?:the terms of )?(?:the |an? )?"
)
_GPL = "(?:general public license|gpl)"
_VERSION = "(?: license)?(?: as published by the free software foundation)?(?: either)?"
_CC_PREFIX = "(?:cc by|creative commons attribution)"
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv[a-z]*)",
    "SA": "(?:sa|share ?alike)",
}

# Licence category for each combination of Creative Commons terms other than attribution.
_CC_CATEGORIES = {
    (): "permissive",
    ("NC",): "restricted",
    ("NC", "ND"): "restricted",
    ("NC", "SA"): "restricted",
    ("ND",): "restricted",
    ("SA",): "copyleft",
}

# Licences granted by name in a single sentence, as (SPDX identifier, category, name regex).
_NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", f"(?:gnu )?(?:affero {_GPL}|agpl){_VERSION} 3"),
    ("Apache-2.0", "permissive", "apache(?: software)?(?: license)? 2"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl) 1 0"),
    *(
        (
            "-".join(["CC-BY", *terms, f"{version}.0"]),
            category,
            " ".join([_CC_PREFIX, *map(_CC_TERMS.get, terms), version]),
        )
        for terms, category in _CC_CATEGORIES.items()
        for version in ("3", "4")
    ),
    ("CC0-1.0", "public_domain", "(?:creative commons zero|cc0)"),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) 2"),
    ("GPL-2.0", "copyleft", f"(?:gnu )?{_GPL}{_VERSION} 2"),
    ("GPL-3.0", "copyleft", f"(?:gnu )?{_GPL}{_VERSION} 3"),
    ("ISC", "permissive", "isc"),
    ("LGPL-2.1", "copyleft", f"(?:gnu )?(?:lesser {_GPL}|lgpl){_VERSION} 2 1"),
    ("LGPL-3.0", "copyleft", f"(?:gnu )?(?:lesser {_GPL}|lgpl){_VERSION} 3"),
    ("MIT", "permissive", "mit"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) 2"),
)

SENTENCES = {
    **{f"grant:{name}": _GRANT + pattern for name, _, pattern in _NAMED_LICENSES},
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": "all rights reserved",
    "as_is": "software is provided (?:by [a-z0-9 ]{1,80} )?as is",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain the above copyright",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "mpl_terms": "source code form is subject to the terms of the mozilla public license 2",
    "unlicense": "free and unencumbered software released into the public domain",
}

CUES = (
    "copyright",
    "licen",
    "permission",
    "redistribution",
    "reserved",
    "software",
    "under",
)

_BSD = ("bsd_permission", "bsd_source", "bsd_binary")

# Order matters: a rule consumes the sentences it matches, so longer sequences must precede their prefixes.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", (*_BSD, "bsd_advertising", "bsd_endorsement")
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_permission", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_permission", "as_is")),
    LicenseRule("Zlib", "permissive", ("zlib_permission", "zlib_origin")),
    LicenseRule("MPL-2.0", "copyleft", ("mpl_terms",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense",)),
    *(
        LicenseRule(name, category, (f"grant:{name}",))
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule(
        "All-Rights-Reserved", "restricted", ("rights_reserved",), fallback=True
    ),
)

COMMON_LICENSES = LicenseCatalogue(SENTENCES, RULES, CUES)
