"""Tests for license detection in prose and file headers. Copyright holders are fictional."""

from tallymill.llm.license_rules import RULES, SENTENCE_PATTERNS, LicenseRule
from tallymill.llm.licenses import UNKNOWN, LicenseScanner, detect_licenses
from tallymill.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_rows

BSD_HEADER = """/*
 * Copyright (c) 1999 Example Widgets. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above\n *    notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must\n *    reproduce the above notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor others may be used to endorse
 *    or promote products derived from this software without permission.
"""
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" AND WARRANTIES ARE DISCLAIMED.\n'
ADDED_CLAUSE = " * Redistribution on Sundays is forbidden.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in it subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""

ONE_LINE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
ALL_RIGHTS_RESERVED = ["LicenseRef-All-Rights-Reserved"]
EXPECTED_LICENSES_BY_TEXT = {
    **{text: [name] for text, name in ONE_LINE_NOTICES.items()},
    MIT: ["MIT"],
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_DISCLAIMER: ["BSD-2-Clause"],
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: ["BSD-3-Clause"],
    BSD_HEADER
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE
    + BSD_DISCLAIMER: ALL_RIGHTS_RESERVED,
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + ADDED_CLAUSE
    + BSD_DISCLAIMER: ALL_RIGHTS_RESERVED,
    "You can redistribute it and/or modify\n; it under the terms of the GNU General Public "
    "License as published by\n; the Free Software Foundation; either version 2 of the License, "
    "or\n; (at your option) any later version.": ["GPL-2.0-or-later"],
    "RELEASED   UNDER THE\nMIT LICENCE | and available under LGPLv2.1": [
        "LGPL-2.1-only",
        "MIT",
    ],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "// SPDX-License-Identifier: MIT\nint zlib or isc;": ["MIT"],
    "<!-- SPDX-License-Identifier: MIT-0 -->": ["MIT-0"],
    "# Copyright 2020 Example Widgets. All rights reserved.\n"
    "# SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["Apache-2.0"],
    "/* SPDX-License-Identifier: (GPL-2.0+ OR CC0-1.0) */": [
        "CC0-1.0",
        "GPL-2.0-or-later",
    ],
    "SPDX-License-Identifier: LGPL-2.1 AND GPL-3.0-only.": [
        "GPL-3.0-only",
        "LGPL-2.1-only",
    ],
    "SPDX-License-Identifier: BSD-3-Clause-Clear": [],
    "This is not released under the MIT License. It isn't licensed under GPLv3.": [],
    "Licensed under the Apache License, Version 2.1.": [],
    "She went to MIT with a driving licence.": [],
}


def scan_texts(spark, texts, scanner=None):
    docs = with_conflicting_columns(documents(spark, texts))
    rows = collect_tuples(
        docs.select("doc_id", detect_licenses(spark, scanner=scanner))
    )
    return [scan for _, scan in sorted(rows, key=lambda row: row[0])]


def test_identifies_licenses_by_sentence_sequence(spark):
    scans = scan_texts(spark, list(EXPECTED_LICENSES_BY_TEXT))
    assert {
        text: scan["licenses"] for text, scan in zip(EXPECTED_LICENSES_BY_TEXT, scans)
    } == EXPECTED_LICENSES_BY_TEXT
    assert scans[-1]["sentence_ids"] == [UNKNOWN]


def test_spans_locate_each_notice_in_long_text(spark):
    notice = "Released under the MIT License."
    text = f"Überall 🙂.\n{notice}\n{generate_text(1, 50_000)}.\n{notice}"
    (scan,) = scan_texts(spark, [text])
    assert [text[span["start"] : span["end"]] for span in scan["spans"]] == [
        notice,
        notice,
    ]
    assert scan["licenses"] == ["MIT"] and scan["sentence_ids"] == ["grant-MIT"] * 2


def test_detects_no_licenses_in_edge_case_and_duplicate_rows(spark):
    empty_scan = {"licenses": [], "sentence_ids": [], "spans": []}
    assert scan_texts(spark, [(0, text) for text in EDGE_CASE_TEXTS * 2]) == [
        empty_scan
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert scan_texts(spark, []) == []


def test_supports_custom_sentence_patterns_and_rules(spark):
    patterns = {"ask": "ask us first", "pay": "pay us"}
    rule = LicenseRule("House", ("ask", "pay?"))
    scans = scan_texts(
        spark, ["Ask us first!", "Pay us."], LicenseScanner(patterns, [rule], "us")
    )
    assert [scan["licenses"] for scan in scans] == [["House"], []]


def test_rules_use_known_sentences_only():
    assert {name.removesuffix("?") for rule in RULES for name in rule.sentences} == set(
        SENTENCE_PATTERNS
    )


def test_detects_every_notice_in_sample_corpus(spark, sample_folder):
    expected = [
        (
            row["doc_id"],
            sorted(
                name
                for notice, name in ONE_LINE_NOTICES.items()
                if notice in row["text"]
            ),
        )
        for row in read_rows(sample_folder, "documents")
    ]
    assert any(names for _, names in expected)
    assert_same_rows(
        document_licenses(spark, sample_folder).select("doc_id", "licenses"), expected
    )
