from costloom.llm.license_rules import Rule, Rulebook
from costloom.llm.licenses import scan_licenses
from tests.llm.support import index_by_id, sorted_tuples, get_executed_plan

# The copyright holders in these headers are fictional.
BSD_HEADER = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = " * 3. The name of the author may not be used to endorse or promote products derived from this software."
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software:\n"
MIT_CONDITION = "# The above copyright notice and this permission notice shall be included in all copies.\n"
AS_IS = '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_HEADER_TEMPLATE = """you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published
by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""

CASES = {
    BSD_HEADER: ["BSD-2-Clause"],
    BSD_HEADER + NON_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_HEADER.replace(" * 2.", " * You need our permission to sell it. 2."): [
        "All-Rights-Reserved"
    ],
    MIT_GRANT + MIT_CONDITION + AS_IS: ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    MIT_CONDITION + MIT_GRANT: [],
    GNU_HEADER_TEMPLATE.format("", "2"): ["GPL-2.0-or-later"],
    GNU_HEADER_TEMPLATE.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under the GPL.": ["GPL"],
    "Released under AGPLv3": ["AGPL-3.0-only"],
    "Prose before\nLicensed under CC BY-NC 4.0.\nProse after.": ["CC-BY-NC-4.0"],
    "Available under the Creative Commons Attribution-ShareAlike Licence": ["CC-BY-SA"],
    "LICENCED UNDER CC-BY-NC-SA-3.0": ["CC-BY-NC-SA-3.0"],
    "Licensed under the Apache License, Version 2.0. All rights reserved.": [
        "Apache-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main();": ["Apache-2.0", "MIT"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. See there.": [
        "MPL-2.0"
    ],
    "Released under the MIT License.": ["MIT"],
    "All rights reserved.": ["All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "She studied at MIT and got her driving licence.": [],
}


def test_detects_known_licenses(documents):
    result_df = scan_licenses(documents(list(enumerate(CASES))))
    assert {row.text: row.licenses for row in result_df.collect()} == CASES
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_reports_most_restrictive_license_and_matched_sentences(documents):
    text = "Code is released under the MIT License. Ask for permission. Hello. Text is licensed under CC BY-NC 4.0."
    assert index_by_id(
        scan_licenses(documents([(1, text)])),
        "sentence_ids",
        "license",
        "license_category",
    ) == {
        1: (
            ["UNDER_MIT", "UNKNOWN", "UNDER_CC-BY-NC-4.0"],
            "CC-BY-NC-4.0",
            "restricted",
        )
    }


def test_custom_rulebook(documents):
    sentences = {"A": "staff only", "B": "ask staff"}
    rulebook = Rulebook(
        ["staff"], sentences, [Rule("Staff-1.0", "proprietary", ["A B"])]
    )
    docs_df = documents([(1, "Staff only. Ask staff."), (2, "Ask staff. Staff only.")])
    assert index_by_id(scan_licenses(docs_df, rulebook), "license") == {
        1: "Staff-1.0",
        2: None,
    }


def test_edge_case_rows(documents):
    long_text = (
        "Word. " * 200_000 + "under " * 100_000 + "Released under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "All rights reserved"),
        (3, long_text),
        (3, long_text),
    ]
    result_df = scan_licenses(
        documents([(*row, 1, 2) for row in rows], "found int, license int")
    )
    assert sorted_tuples(
        result_df.select("doc_id", "found", "license", "licenses")
    ) == sorted_tuples(
        [
            (1, 1, None, []),
            (2, 1, None, []),
            (None, 1, "All-Rights-Reserved", ["All-Rights-Reserved"]),
        ]
        + [(3, 1, "MIT", ["MIT"])] * 2
    )


def test_empty_table(documents):
    assert scan_licenses(documents([])).isEmpty()
