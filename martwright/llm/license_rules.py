"""Sentence patterns for common licenses and notices, and the detection rules that combine them.

Patterns are Java regular expressions over normalized sentences: lowercase words and numbers joined by single spaces.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES

# Prefilter: a license-related sentence must contain the copyright sign or a word starting with one of these stems.
LEGAL_STEMS_PATTERN = (
    "©|(?<![a-z])(?:(?:un|re|sub)?licen[cs]|copyright|rights?\\W+reserved|permission|redistribut|warrant|liable"
    "|public\\W+domain|creative\\W*commons|cc[ -]?(?:by|0)|[al]?gpl|gfdl|free\\W+software|acknowledg|misrepresent"
    "|(?:released|distributed|published|provided)\\W+under"
    "|rechte\\W+vorbehalten|tous\\W+droits|derechos\\W+reservados)"
)

# Normalization replaces "License:" at the start of a line with this marker.
LICENSE_FIELD_MARKER = "license field"

# Excludes sentences about what a work may be combined with, since they name the licenses of other works.
_GRANT_PHRASE_PATTERN = (
    "(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )(?<!previously )(?<!formerly )"
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    "|governed by|subject to the terms of|spdx license identifier)"
    "(?<!combine .{0,80})(?: \\S+){0,12}? "
)
_GRANT_PATTERN = f"(?:{_GRANT_PHRASE_PATTERN}|{LICENSE_FIELD_MARKER} (?:gnu )?)"
_CC_PATTERN = f"(?:{_GRANT_PATTERN}(?:cc by|creative commons attribution)|creativecommons org licenses by)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv\\w*(?: works)?)"
_DEDICATION_PATTERN = "(?:is|are|been|hereby) (?:dedicated|released|placed)|hereby dedicates?(?: \\S+){0,20}?"
_GFDL_PATTERN = "(?:free documentation license|gfdl)"
_VERSION_PREFIX_PATTERN = "(?: public)?(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version)? ?v? ?"
_VERSION_NUMBER_PATTERN = f"(?:{_VERSION_PREFIX_PATTERN}(\\d(?:\\.\\d)?))?"
_DATED_VERSION_PATTERN = " version (\\d(?:\\.\\d)?)(?: \\d\\d?)? [a-z]+ \\d{4}"

# Patterns keyed by sentence ID. A pattern has at most one capture group, which captures the license version.
SENTENCE_PATTERNS = {
    "COPYRIGHT": "copyright(?: c| copyright)? \\d{4}",
    "RESERVED": "all rights reserved|alle rechte vorbehalten|tous droits reserves|todos los derechos reservados",
    "MIT_NOTICE": f"{_GRANT_PATTERN}(?:mit|expat)(?: style)?(?= license|$| or | and )|(?:spdx license identifier|{LICENSE_FIELD_MARKER}) mit",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_CONDITION": "the above copyright notice and this permission notice (?:\\S+ ){0,4}shall be included",
    "AS_IS": "the software is provided as is without warranty of any kind",
    "ISC_NOTICE": f"{_GRANT_PATTERN}isc",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "ISC_CONDITION": "provided that the above copyright notice and this permission notice appear in all copies",
    "ISC_AS_IS": "the software is provided as is and the authors? disclaims? all warranties",
    "BOOST_NOTICE": f"{_GRANT_PATTERN}(?:boost software license|bsl 1\\.0)",
    "BSD_NOTICE": f"{_GRANT_PATTERN}(?=bsd \\d|\\d clause bsd)(?:bsd )?([234]) clause",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software without specific prior",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "APACHE_NOTICE": f"(?:{_GRANT_PATTERN}|licenses this file to you under the )apache(?: software)?{_VERSION_PREFIX_PATTERN}(\\d(?:\\.\\d)?)",
    "APACHE_COMPLIANCE": "you may not use this file except in compliance with the license",
    "APACHE_COPY": "you may obtain a copy of the license at",
    "APACHE_CREDIT": "the end user documentation included with the redistribution if any must include the following",
    "APACHE_TERMS": "license shall mean the terms and conditions for use reproduction and distribution as defined by",
    "APACHE_LICENSOR": "licensor shall mean the copyright owner or entity authorized by the copyright owner",
    "PSF_PARTIES": "this license agreement is between the python software foundation",
    "PSF_GRANT": "psf hereby grants licensee a nonexclusive royalty free world wide license",
    "ARTISTIC_NOTICE": f"{_GRANT_PATTERN}artistic(?= license| \\d|$){_VERSION_NUMBER_PATTERN}",
    "ARTISTIC_INTENT": "the intent of this document is to state the conditions under which a package may be copied",
    "MPL_NOTICE": f"(?:{_GRANT_PATTERN}|are subject to the )(?:mozilla public license|mpl){_VERSION_NUMBER_PATTERN}",
    "CDDL_NOTICE": f"{_GRANT_PATTERN}(?:common development and distribution license|cddl){_VERSION_NUMBER_PATTERN}",
    "EPL_NOTICE": f"{_GRANT_PATTERN}(?:eclipse public license|epl){_VERSION_NUMBER_PATTERN}",
    "AGPL_NOTICE": f"{_GRANT_PATTERN}(?:affero general public license|affero gpl|agpl){_VERSION_NUMBER_PATTERN}",
    "LGPL_NOTICE": f"{_GRANT_PATTERN}(?:(?:lesser|library) (?:general public license|gpl)|lgpl){_VERSION_NUMBER_PATTERN}",
    "GPL_NOTICE": f"{_GRANT_PATTERN}(?<!affero )(?<!lesser )(?<!library )(?:general public license|gpl){_VERSION_NUMBER_PATTERN}",
    "GFDL_NOTICE": f"(?:{_GRANT_PATTERN}|modify this document under the terms of the gnu ){_GFDL_PATTERN}{_VERSION_NUMBER_PATTERN}",
    "OR_LATER": "(?<=\\d |license )or (?:at your option )?(?:any )?later",
    "GNU_AS_IS": "is distributed in the hope that it will be useful but without any warranty",
    "AGPL_TITLE": f"gnu affero general public license{_DATED_VERSION_PATTERN}",
    "LGPL_TITLE": f"gnu (?:lesser|library) general public license{_DATED_VERSION_PATTERN}",
    "GPL_TITLE": f"gnu general public license(?: gpl)?{_DATED_VERSION_PATTERN}",
    "GFDL_TITLE": f"gnu free documentation license{_DATED_VERSION_PATTERN}",
    "GNU_VERBATIM": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "CC_BY_NC_SA": f"{_CC_PATTERN}{_NC}{_SA}{_VERSION_NUMBER_PATTERN}",
    "CC_BY_NC_ND": f"{_CC_PATTERN}{_NC}{_ND}{_VERSION_NUMBER_PATTERN}",
    "CC_BY_NC": f"{_CC_PATTERN}{_NC}(?!(?:{_SA}|{_ND})\\b){_VERSION_NUMBER_PATTERN}",
    "CC_BY_SA": f"{_CC_PATTERN}{_SA}{_VERSION_NUMBER_PATTERN}",
    "CC_BY_ND": f"{_CC_PATTERN}{_ND}{_VERSION_NUMBER_PATTERN}",
    "CC_BY": f"{_CC_PATTERN}(?!(?:{_NC}|{_SA}|{_ND})\\b){_VERSION_NUMBER_PATTERN}",
    "CC_ZERO": f"{_GRANT_PATTERN}(?:cc ?0|creative commons zero)|creativecommons org publicdomain zero",
    "UNLICENSE": f"free and unencumbered software released into the public domain|{_GRANT_PATTERN}unlicense",
    "DEDICATION": f"(?:{_DEDICATION_PATTERN}) (?:in|into|to) the public domain",
}


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of consecutive sentence IDs to an SPDX license name.

    A {} placeholder in the name is replaced by a hyphen and the version captured from the first sentence, if any.
    """

    license: str
    category: str
    sentences: tuple[str, ...]


# Order matters: a rule consumes the sentences it matches, so a license must precede any whose text it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "BSD_ADVERTISING", "BSD_ENDORSEMENT"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "BSD_ENDORSEMENT"),
    ),
    LicenseRule(
        "Apache-1.1",
        PERMISSIVE,
        ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "APACHE_CREDIT"),
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY")),
    LicenseRule("BSD{}-Clause", PERMISSIVE, ("BSD_NOTICE",)),
    LicenseRule("MIT", PERMISSIVE, ("MIT_GRANT", "MIT_CONDITION")),
    LicenseRule("MIT-0", PERMISSIVE, ("MIT_GRANT", "AS_IS")),
    LicenseRule("MIT", PERMISSIVE, ("MIT_NOTICE",)),
    LicenseRule("ISC", PERMISSIVE, ("ISC_GRANT", "ISC_CONDITION")),
    LicenseRule("0BSD", PERMISSIVE, ("ISC_GRANT", "ISC_AS_IS")),
    LicenseRule("ISC", PERMISSIVE, ("ISC_NOTICE",)),
    LicenseRule("Zlib", PERMISSIVE, ("ZLIB_GRANT", "ZLIB_ORIGIN")),
    LicenseRule("BSL-1.0", PERMISSIVE, ("BOOST_NOTICE",)),
    LicenseRule("Apache{}", PERMISSIVE, ("APACHE_NOTICE",)),
    LicenseRule("Apache-2.0", PERMISSIVE, ("APACHE_TERMS", "APACHE_LICENSOR")),
    LicenseRule("PSF-2.0", PERMISSIVE, ("PSF_PARTIES", "PSF_GRANT")),
    LicenseRule("Artistic{}", WEAK_COPYLEFT, ("ARTISTIC_NOTICE",)),
    LicenseRule("Artistic-1.0", WEAK_COPYLEFT, ("ARTISTIC_INTENT",)),
    LicenseRule("CDDL{}", WEAK_COPYLEFT, ("CDDL_NOTICE",)),
    LicenseRule("MPL{}", WEAK_COPYLEFT, ("MPL_NOTICE",)),
    LicenseRule("EPL{}", WEAK_COPYLEFT, ("EPL_NOTICE",)),
    LicenseRule("AGPL{}", COPYLEFT, ("AGPL_TITLE", "COPYRIGHT", "GNU_VERBATIM")),
    LicenseRule("AGPL{}-or-later", COPYLEFT, ("AGPL_NOTICE", "OR_LATER")),
    LicenseRule("AGPL{}", COPYLEFT, ("AGPL_NOTICE",)),
    LicenseRule("LGPL{}", WEAK_COPYLEFT, ("LGPL_TITLE", "COPYRIGHT", "GNU_VERBATIM")),
    LicenseRule("LGPL{}-or-later", WEAK_COPYLEFT, ("LGPL_NOTICE", "OR_LATER")),
    LicenseRule("LGPL{}", WEAK_COPYLEFT, ("LGPL_NOTICE",)),
    LicenseRule("GPL{}", COPYLEFT, ("GPL_TITLE", "COPYRIGHT", "GNU_VERBATIM")),
    LicenseRule("GPL{}-or-later", COPYLEFT, ("GPL_NOTICE", "OR_LATER")),
    LicenseRule("GPL{}", COPYLEFT, ("GPL_NOTICE",)),
    LicenseRule("GFDL{}", COPYLEFT, ("GFDL_TITLE", "COPYRIGHT", "GNU_VERBATIM")),
    LicenseRule("GFDL{}-or-later", COPYLEFT, ("GFDL_NOTICE", "OR_LATER")),
    LicenseRule("GFDL{}", COPYLEFT, ("GFDL_NOTICE",)),
    LicenseRule("CC-BY-NC-SA{}", RESTRICTED, ("CC_BY_NC_SA",)),
    LicenseRule("CC-BY-NC-ND{}", RESTRICTED, ("CC_BY_NC_ND",)),
    LicenseRule("CC-BY-NC{}", RESTRICTED, ("CC_BY_NC",)),
    LicenseRule("CC-BY-ND{}", RESTRICTED, ("CC_BY_ND",)),
    LicenseRule("CC-BY-SA{}", COPYLEFT, ("CC_BY_SA",)),
    LicenseRule("CC-BY{}", PERMISSIVE, ("CC_BY",)),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, ("CC_ZERO",)),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("UNLICENSE",)),
    LicenseRule("LicenseRef-Public-Domain", PUBLIC_DOMAIN, ("DEDICATION",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", PROPRIETARY, ("RESERVED",)),
)
