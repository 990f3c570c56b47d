"""Tests for licence detection by ordered sentence matching. Copyright holders are fictional."""

import re
from random import Random

from tailgauge.llm.licenses import scan_licenses
from tailgauge.llm.queries import license_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    make_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples

MIT = """Copyright (c) 2020 Example Ltd

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
{}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""

BSD_OPENING = """/* Copyright 1999 Example University
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
BSD_DISCLAIMER = (
    ' * THIS SOFTWARE IS PROVIDED BY US "AS IS" AND ANY EXPRESS WARRANTIES END. */'
)

APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0"""

LESSER_GPL = """// This library is free software; you can redistribute it and/or
// modify it under the terms of the GNU Lesser General Public
// License as published by the Free Software Foundation; either
// version 2.1 of the License, or (at your option) any later version."""

CASES = {
    MIT.format(""): (["MIT"], "permissive"),
    MIT.format("\nThe Software shall be used on Sundays only.\n"): ([], None),
    BSD_OPENING
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_OPENING
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: (
        ["BSD-3-Clause"],
        "permissive",
    ),
    BSD_OPENING
    + BSD_BINARY
    + BSD_SOURCE
    + BSD_DISCLAIMER: (
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    APACHE: (["Apache-2.0"], "permissive"),
    LESSER_GPL: (["LGPL-2.1-or-later"], "copyleft"),
    "Distributed under GPLv2.": (["GPL-2.0-only"], "copyleft"),
    "SPDX-License-Identifier: AGPL-3.0-or-later": (["AGPL-3.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: MIT\nint main() {}": (["MIT"], "permissive"),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Available under the 3-clause BSD licence": (["BSD-3-Clause"], "permissive"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "Published under CC0": (["CC0-1.0"], "public domain"),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public domain",
    ),
    "Released under the MIT License. Text. Released under CC BY-SA 3.0! Released under MIT.": (
        ["MIT", "CC-BY-SA-3.0"],
        "copyleft",
    ),
    "© 2021 Example\nALL RIGHTS RESERVED": (
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    "This is not released under the MIT License.": ([], None),
    "She studied at MIT and lost her driving license. The GPL is a long text.": (
        [],
        None,
    ),
}


def test_distinguishes_known_licenses_from_modified_ones_and_mentions(spark):
    result = scan_licenses(make_documents(spark, CASES)).orderBy("doc_id")

    assert dict(zip(CASES, collect_tuples(result, "licenses", "terms"))) == CASES


def test_labels_sentences_in_order_at_end_of_very_long_text(spark):
    text = f"{generate_text(Random(1), 200_000)}. No warranty here.\n{APACHE}"

    assert collect_column_by_id(
        scan_licenses(make_documents(spark, [text])), "sentence_ids"
    ) == [
        ["UNKNOWN", "APACHE-NOTICE:2.0", "APACHE-COMPLIANCE", "APACHE-COPY", "UNKNOWN"]
    ]


def test_supports_custom_rules(spark):
    docs = make_documents(
        spark, ["Share it. Then share alike.", "Share alike. Share it."]
    )
    sentences = [("IT", "share it"), ("ALIKE", "sa")]

    result = scan_licenses(
        docs, "text", ["share"], sentences, rules=[("Own", "IT ALIKE")]
    )

    assert collect_column_by_id(result, "licenses") == [["Own"], []]


def test_edge_case_rows_have_no_license_and_keep_other_columns(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    docs = with_conflicting_columns(documents(spark, rows), "licenses", "Terms", "name")

    result = scan_licenses(docs)

    assert collect_tuples(result, "sentence_ids", "licenses", "terms", "name") == [
        ([], [], None, "extra")
    ] * len(rows)
    assert scan_licenses(docs.limit(0)).isEmpty()


def test_detects_all_license_notices_without_python_udfs_or_shuffle(
    spark, medium_tables
):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }

    result = license_scan(spark, medium_tables)

    assert [
        set(names.split(",")) - {""}
        for names in collect_column_by_id(result, "licenses")
    ] == [
        {name for notice, name in license_by_notice.items() if notice in text}
        for text in read_texts(medium_tables)
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
