"""Tests for license detection by ordered sentence matching. The authors and years are fictional."""

import pytest

from martwright.llm.license_rules import RULES, SENTENCE_PATTERNS
from martwright.llm.licenses import scan_licenses
from tests.llm.plain import EDGE_CASE_TEXTS, generate_text
from tests.support import final_plan, frame

BSD_PREAMBLE = """/* Copyright (c) 2019 Ann Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING = (
    " * 3. All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement: This product includes software developed by Ann.\n"
)
BSD_NO_ENDORSEMENT = (
    " * 4. Neither the name of Ann nor those of contributors may be used to endorse or promote products derived"
    " from this software without specific prior written permission.\n"
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software:\n\n"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
GNU = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU
# {}General Public License as published by the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""
GNU_TEXT = """        GNU {} LICENSE
           Version {}

 Copyright (C) 2007 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""
GPL_TERMS = """It may be distributed under the terms of this General Public License. You have permission to link or
combine any covered work with a work licensed under version 3 of the GNU Affero General Public License."""
APACHE_TERMS = '"License" shall mean the terms and conditions for use, reproduction,\nand distribution as defined by. '
APACHE_LICENSOR = '"Licensor" shall mean the copyright owner or entity authorized by\nthe copyright owner. '
PSF_TEXT = """They make it possible to combine Python with other software that is released under the GPL.

1. This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and the Licensee.

2. PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce Python."""

DECLARATIONS = {
    BSD_PREAMBLE + BSD_SOURCE + BSD_BINARY: "BSD-2-Clause",
    BSD_PREAMBLE + BSD_SOURCE + BSD_BINARY + BSD_NO_ENDORSEMENT: "BSD-3-Clause",
    BSD_PREAMBLE
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ADVERTISING
    + BSD_NO_ENDORSEMENT: "BSD-4-Clause",
    f"{BSD_PREAMBLE}{BSD_SOURCE}{BSD_BINARY} * 3. The end-user documentation included with the redistribution, if any,"
    " must include the following acknowledgment": "Apache-1.1",
    "Ann hereby dedicates whatever copyright is held in this work to the public domain.": "LicenseRef-Public-Domain",
    MIT_GRANT + MIT_CONDITION + AS_IS: "MIT",
    MIT_GRANT + AS_IS: "MIT-0",
    f"{ISC_GRANT} is granted, provided that the above copyright notice and this permission notice appear in all"
    " copies.": "ISC",
    f'{ISC_GRANT} is granted.\n\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.': "0BSD",
    GNU.format("", 2): "GPL-2.0-or-later",
    GNU.format("Lesser ", 2.1): "LGPL-2.1-or-later",
    GNU.format("Affero ", 3): "AGPL-3.0-or-later",
    GNU_TEXT.format("GENERAL PUBLIC", "3, 29 June 2007") + GPL_TERMS: "GPL-3.0",
    GNU_TEXT.format("LESSER GENERAL PUBLIC", "2.1, February 1999"): "LGPL-2.1",
    GNU_TEXT.format("AFFERO GENERAL PUBLIC", "3, 19 November 2007"): "AGPL-3.0",
    GNU_TEXT.format("Free Documentation", "1.3, 3 November 2008"): "GFDL-1.3",
    APACHE_TERMS + APACHE_LICENSOR: "Apache-2.0",
    PSF_TEXT: "PSF-2.0",
    "The contents of this file are subject to the Mozilla Public License Version 1.1. All Rights Reserved.": "MPL-1.1",
    "# SPDX-License-Identifier: CDDL-1.0": "CDDL-1.0",
    "Released under the Artistic License 2.0": "Artistic-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under GPLv2+": "GPL-2.0-or-later",
    "Published under the GNU GPL.": "GPL",
    "junk | without | an | end\nLicensed under the Apache Licence, Version 2.0.": "Apache-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
    "Released under the MIT License.": "MIT",
    "// SPDX-License-Identifier: MIT\nint main() {}": "MIT",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 license.": "CC-BY-NC-SA-3.0",
    "Text is available under CC BY 4.0": "CC-BY-4.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "title: Notes\nlicense: mit\ntags: none": "MIT",
    '{\n  "license": "Apache-2.0",\n  "private": false\n}': "Apache-2.0",
    "Photo by Ann, https://creativecommons.org/licenses/by-nc-nd/2.0/": "CC-BY-NC-ND-2.0",
    "See http://creativecommons.org/publicdomain/zero/1.0/": "CC0-1.0",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
    " Documentation License, Version 1.3 or any later version.": "GFDL-1.3-or-later",
    "Alle Rechte vorbehalten.": "LicenseRef-All-Rights-Reserved",
    "TOUS DROITS RÉSERVÉS": "LicenseRef-All-Rights-Reserved",
    "Todos los derechos reservados.": "LicenseRef-All-Rights-Reserved",
    "© 2021 Example Press. All rights\nreserved.": "LicenseRef-All-Rights-Reserved",
}
NO_DECLARATIONS = [
    BSD_BINARY + BSD_SOURCE,
    MIT_CONDITION + MIT_GRANT,
    APACHE_LICENSOR + APACHE_TERMS,
    "The GNU General Public License, version 3, 29 June 2007, was long debated.",
    "You may combine this with code that is licensed under the GPL.",
    "The album was released under an artistic name.",
    "It holds material that was previously distributed under the GPL.",
    f"{MIT_GRANT}This licence ends after a year. {MIT_CONDITION}",
    "This file is not licensed under the MIT License.",
    "License: our own, unlike the GPL",
    "We compared the MIT License with the GPL.",
]
MULTI_LICENSE_TEXT = "Released under the MIT License. Licensed under CC BY-NC 4.0. Released under the MIT License."
NON_LICENSE_TEXT = "A reliable crew worked under the eggplant trellis."
LONG_TEXT = f"{generate_text(1, 100_000)} Released under the MIT License"


@pytest.fixture(scope="module")
def found(spark):
    texts = [
        *DECLARATIONS,
        *NO_DECLARATIONS,
        *EDGE_CASE_TEXTS,
        MULTI_LICENSE_TEXT,
        LONG_TEXT,
        NON_LICENSE_TEXT,
    ]
    return {
        row.text: row
        for row in scan_licenses(frame(spark, zip(texts), "text string")).collect()
    }


@pytest.mark.parametrize("text", DECLARATIONS, ids=DECLARATIONS.values())
def test_detects_declared_license(found, text):
    assert found[text].licenses == [found[text].license] == [DECLARATIONS[text]]


def test_reordered_modified_negated_and_mentioned_licenses_are_unknown(found):
    assert {
        (found[text].license, found[text].license_category) for text in NO_DECLARATIONS
    } == {(None, "unknown")}


def test_selects_most_restrictive_license(found):
    assert found[MULTI_LICENSE_TEXT][1:] == (
        ["MIT_NOTICE", "CC_BY_NC-4.0", "MIT_NOTICE"],
        ["MIT", "CC-BY-NC-4.0"],
        "CC-BY-NC-4.0",
        "restricted",
    )


def test_ignores_license_keywords_inside_unrelated_words(found):
    assert found[NON_LICENSE_TEXT].license_category == "none"


def test_edge_case_and_very_long_texts(found):
    assert all(found[text][1:] == ([], [], None, "none") for text in EDGE_CASE_TEXTS)
    assert found[LONG_TEXT].license == "MIT"


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name for rule in RULES for name in rule.sentences
    } <= SENTENCE_PATTERNS.keys()


def test_duplicate_rows_conflicting_columns_and_empty_input(spark):
    documents = frame(
        spark,
        [("mine", MULTI_LICENSE_TEXT, 1)] * 2,
        "license string, text string, fields int",
    )
    assert (
        scan_licenses(documents).select("license", "fields").collect()
        == [("CC-BY-NC-4.0", 1)] * 2
    )
    assert scan_licenses(documents.limit(0)).collect() == []
    assert not any(
        node in final_plan(scan_licenses(documents)) for node in ("Python", "Exchange")
    )
