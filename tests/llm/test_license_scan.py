"""The notices here are abridged from the public license texts; the copyright holders are fictional."""

from hirehouse.llm.license_rules import COMMON_LICENSES, LicenseCatalogue, LicenseRule
from hirehouse.llm.license_scan import find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows

BSD_CLAUSES = [
    "Copyright (c) 2020 Nobody. All rights reserved.",
    "Redistribution and use in source and binary forms, with or\n * without modification, are permitted if:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n * copyright notice.",
    "3. Neither the name of Nobody Inc. nor others may be used to endorse or promote products"
    " derived from this software.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
NOTICES = {
    "\n * ".join(BSD_CLAUSES): ["BSD-3-Clause"],
    "\n# ".join(BSD_CLAUSES[:4]): ["BSD-2-Clause"],
    " ".join([BSD_CLAUSES[1], BSD_CLAUSES[3], BSD_CLAUSES[2]]): [],
    "\n\n".join(MIT): ["MIT"],
    " ".join(MIT[::2]): ["MIT-0"],
    " ".join([MIT[0], prose(1, 30), MIT[1]]): ["MIT"],
    " ".join([MIT[0], prose(1, 40), MIT[1]]): [],
    "Released under the MIT License.": ["MIT"],
    "RELEASED!! UNDER!! THE!! MIT!! LICENCE": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "You can modify it under the terms of the GNU Lesser General Public License as published by\n"
    "// the Free Software Foundation; either version 2.1 of the License.": ["LGPL-2.1"],
    "Distributed under GPLv2": ["GPL-2.0"],
    "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 licence.": [
        "CC-BY-SA-4.0"
    ],
    "Text is available under CC BY-NC-ND 3.0.": ["CC-BY-NC-ND-3.0"],
    "All rights reserved. All rights reserved.": ["All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "They studied at MIT, hold a driving licence and published under Mitchell.": [],
}


def test_detects_standalone_and_embedded_notices(spark):
    texts = [*NOTICES, *(f"{prose(2)}\n{notice}\n{prose(3)}" for notice in NOTICES)]
    assert [
        row.licenses
        for row in collect_sorted_by_id(find_licenses(make_documents(spark, texts)))
    ] == [*NOTICES.values()] * 2


def test_ranks_strictest_license_first_and_preserves_sentence_order(spark):
    text = f"Released under the MIT License. {prose(1, 150_000)} Licensed under GPL-3.0. Licensed under EPL 2.0."
    scanned = find_licenses(make_documents(spark, [text])).drop("doc_id", "text")
    grants = ["grant:MIT", "grant:GPL-3.0", "grant:EPL-2.0"]
    assert_rows(
        scanned, [("EPL-2.0", "copyleft", ["EPL-2.0", "GPL-3.0", "MIT"], grants)]
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(spark):
    docs = with_extra_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "license", "_identifiers", "_found"
    )
    scanned = find_licenses(docs.union(docs)).select(
        "license", "license_category", "licenses", "_found"
    )
    assert_rows(scanned, [(None, None, [], "extra")] * (2 * len(EDGE_CASE_TEXTS)))
    assert_rows(find_licenses(make_documents(spark, [])), [])


def test_supports_custom_catalogue(spark):
    rule = LicenseRule("Staff", "restricted", ("staff", "copies"))
    catalogue = LicenseCatalogue(
        {"staff": "for staff only", "copies": "make no copies"},
        [rule],
        ["staff", "copies"],
    )
    docs = make_documents(
        spark, ["For staff only! Make no copies.", "Make no copies. For staff only!"]
    )
    assert_rows(
        find_licenses(docs, catalogue).select("doc_id", "license"),
        [(0, "Staff"), (1, None)],
    )


def test_common_catalogue_is_consistent():
    sentences = COMMON_LICENSES.sentences
    cues = COMMON_LICENSES.cues
    assert {
        name for rule in COMMON_LICENSES.rules for name in rule.sentences
    } <= sentences.keys()
    assert all(any(cue in pattern for cue in cues) for pattern in sentences.values())
