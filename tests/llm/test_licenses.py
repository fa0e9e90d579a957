from __future__ import annotations

import textwrap

import pytest

from footfall.llm.license_rules import KEYWORDS, SENTENCE_PATTERNS, LicenseRule
from footfall.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EXTRA_COLUMN_VALUE,
    create_corpus_df,
    make_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows

# These notices quote public licenses; the copyright holders are fictitious.
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.",
    "The above copyright notice and this permission notice shall be included in all copies of the Software.",
]
BSD_SENTENCES = [
    "Copyright (c) 2020 Example Org. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Its name may not be used to endorse or promote products derived from this software without specific prior"
    " written permission.",
]
GNU_NOTICE_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General"
    " Public License as published by the Free Software Foundation, either version {} of the License, or any later one."
)


def format_block_comment(sentences: list[str]) -> str:
    return "\n".join(
        f" * {line}" for sentence in sentences for line in textwrap.wrap(sentence, 30)
    )


CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "LICENCED UNDER CC BY-NC 4.0": (["CC-BY-NC-4.0"], "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: LGPL-2.1\nDistributed under the GPLv2": (
        ["LGPL-2.1", "GPL-2.0"],
        "copyleft",
    ),
    format_block_comment([GNU_NOTICE_TEMPLATE.format("", 3)]): (
        ["GPL-3.0"],
        "copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1): (["LGPL-2.1"], "copyleft"),
    "All rights reserved.": (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    format_block_comment(MIT): (["MIT"], "permissive"),
    format_block_comment(BSD_SENTENCES): (["BSD-3-Clause"], "permissive"),
    format_block_comment(BSD_SENTENCES[:-1]): (["BSD-2-Clause"], "permissive"),
    format_block_comment([*BSD_SENTENCES[:-1], *MIT, *BSD_SENTENCES, *MIT]): (
        ["BSD-2-Clause", "MIT", "BSD-3-Clause"],
        "permissive",
    ),
    f"{MIT[0]} One. Licensed under the MPL 2.0. {MIT[1]}": (
        ["MIT", "MPL-2.0"],
        "copyleft",
    ),
    f"{MIT[0]} One. Two. Three. {MIT[1]}": ([], None),
    f"{MIT[1]} {MIT[0]}": ([], None),
    "This is not licensed under the MIT License. It isn't released under the GPL v3.": (
        [],
        None,
    ),
    "We compared the MIT License with the Apache License, Version 2.0, under the microscope.": (
        [],
        None,
    ),
    "Released under the mitigation plan.": ([], None),
    f"{generate_text(0, 50_000).replace(chr(10), '. ')}\nReleased under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
}


def test_detects_license_notices_and_ignores_mentions(spark):
    result_df = scan_licenses(create_corpus_df(spark, make_docs(CASES))).select(
        "doc_id", "licenses", "license_category"
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == list(CASES.values())


def test_edge_case_rows_pass_through_without_licenses(spark):
    result_df = scan_licenses(
        create_corpus_df(spark, make_edge_case_docs(), "licenses", "sequence")
    )
    assert_rows(
        result_df,
        [
            (*doc, [], EXTRA_COLUMN_VALUE, EXTRA_COLUMN_VALUE, None, [])
            for doc in make_edge_case_docs()
        ],
    )


def test_custom_rules_report_licenses_and_matched_sentences(spark):
    patterns = {"staff": "for staff only", "secret": "do not forward"}
    rules = [
        LicenseRule(
            "LicenseRef-Internal", "proprietary", ("staff", "secret"), max_gap=0
        )
    ]
    docs_df = create_corpus_df(
        spark,
        make_docs(
            [
                "For staff only! Do not forward.",
                "For staff only. Hello. Do not forward.",
            ]
        ),
    )
    result_df = scan_licenses(
        docs_df, rules, patterns, ["staff", "forward"], fallback=None
    )
    expected = [
        (0, ["LicenseRef-Internal"], ["staff", "secret"]),
        (1, [], ["staff", "secret"]),
    ]
    assert_rows(result_df.select("doc_id", "licenses", "license_sentences"), expected)
    with pytest.raises(ValueError, match="secret"):
        scan_licenses(docs_df, rules)


def test_every_sentence_pattern_contains_a_keyword():
    assert all(
        any(keyword in pattern for keyword in KEYWORDS)
        for pattern in SENTENCE_PATTERNS.values()
    )
