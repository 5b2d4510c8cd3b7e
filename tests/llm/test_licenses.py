from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemart.llm.license_rules import LicenseRule
from tidemart.llm.licenses import scan_licenses

BSD_OPENING = """/*
 * Copyright (c) 1999 A. Person. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
BSD_CLOSING = " * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY EXPRESS OR\n * IMPLIED WARRANTIES ..."
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software.\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all copies.\n"
MIT_AS_IS = '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
GPL_NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by the Free Software Foundation,
either version 2 of the License, or (at your option) any later version."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "junk | menu\nLicensed under the Apache License, Version 2.0.\nMore prose",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("LICENCED  UNDER  CC BY-NC 4.0", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("All rights reserved.", ["All-Rights-Reserved"], "reserved"),
    (
        "Licensed under CC BY-ND 4.0. Released under the MIT License.",
        ["CC-BY-ND-4.0", "MIT"],
        "restricted",
    ),
    (GPL_NOTICE, ["GPL-2.0-or-later"], "copyleft"),
    (BSD_OPENING + BSD_CLOSING, ["BSD-2-Clause"], "permissive"),
    (BSD_OPENING + BSD_ENDORSEMENT + BSD_CLOSING, ["BSD-3-Clause"], "permissive"),
    (
        BSD_OPENING + " * 3. Selling it needs our permission.\n" + BSD_CLOSING,
        ["All-Rights-Reserved"],
        "reserved",
    ),
    (MIT_GRANT + MIT_NOTICE + MIT_AS_IS, ["MIT"], "permissive"),
    (MIT_GRANT + MIT_AS_IS, ["MIT-0"], "permissive"),
    (MIT_AS_IS + MIT_NOTICE + MIT_GRANT, [], None),
    ("This file is not licensed under the MIT License.", [], None),
    ("Sie kam mit dem Zug. A driving licence from MIT.", [], None),
]


def test_detects_license_from_sentence_sequence(spark):
    docs_df = documents(spark, [(n, text) for n, (text, _, _) in enumerate(CASES)])
    expected = [(n, licenses, terms) for n, (_, licenses, terms) in enumerate(CASES)]
    assert (
        collect_sorted_rows(scan_licenses(docs_df), "doc_id", "licenses", "terms")
        == expected
    )


def test_returns_legal_sentence_ids_in_order(spark):
    text = f"Copyright 2020 Someone\n{MIT_GRANT}{generate_text(1)}. Ask for a licence. {MIT_NOTICE}"
    actual = scan_licenses(documents(spark, [(1, text)])).first()
    assert (actual.sentence_ids, actual.licenses) == (
        ["copyright", "mit-grant", "unknown", "mit-notice"],
        [],
    )


def assert_licenses(spark, cases: list[tuple[str, list[str]]]) -> None:
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    assert collect_sorted_rows(scan_licenses(docs_df), "doc_id", "licenses") == [
        (n, expected) for n, (_, expected) in enumerate(cases)
    ]


def test_detects_notice_regardless_of_line_wrapping(spark):
    # These notices are synthetic.
    cases = [
        ("This work is available\nunder CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("This code is released\n# under GPLv3.", ["GPL-3.0-only"]),
        ("/* Distributed\r\n * under MPL 2.0. */", ["MPL-2.0"]),
        ("Published\u00a0\tunder CC0.", ["CC0-1.0"]),
        ("You may modify it under GPLv2.", ["GPL-2.0-only"]),
        ("This code is not released\n# under GPLv3.", []),
    ]
    assert_licenses(spark, cases)


def test_inserted_clause_without_legal_keywords_prevents_license_match(spark):
    # These modified licenses are synthetic.
    clause = "# The Software shall be used for Good, not Evil.\n"
    cases = [
        (MIT_GRANT + clause + MIT_NOTICE + MIT_AS_IS, []),
        (MIT_GRANT + MIT_NOTICE + clause + MIT_AS_IS, []),
        (MIT_GRANT + MIT_NOTICE + clause * 3000 + MIT_AS_IS, []),
        (
            MIT_GRANT + MIT_NOTICE + "# Selling it needs our permission.\n" + MIT_AS_IS,
            [],
        ),
        (MIT_GRANT + clause + MIT_AS_IS, []),
        (
            BSD_OPENING + " * 3. Do not sell it.\n" + BSD_CLOSING,
            ["All-Rights-Reserved"],
        ),
        (
            f"{generate_text(1)}.\n{MIT_GRANT}#\n{MIT_NOTICE}#\n{MIT_AS_IS}{generate_text(2)}.",
            ["MIT"],
        ),
    ]
    assert_licenses(spark, cases)


def test_copyright_holder_name_is_not_treated_as_extra_clause(spark):
    # These copyright holders are fictional.
    endorsement_clause = " * 3. Neither the name of Example Inc. nor any other may be used to endorse or promote products\n"
    endorsement_clause += " *    derived from this software without permission.\n"
    advertising_clause = " * 3. All advertising materials mentioning features or use of this software must display this\n"
    advertising_clause += " *    acknowledgement: This product includes software developed by Ann B. Person and others.\n"
    cases = [
        (BSD_OPENING + endorsement_clause + BSD_CLOSING, ["BSD-3-Clause"]),
        (
            BSD_OPENING + advertising_clause + BSD_ENDORSEMENT + BSD_CLOSING,
            ["BSD-4-Clause"],
        ),
    ]
    assert_licenses(spark, cases)


def test_custom_sentence_pattern_matches_without_legal_keywords(spark):
    docs_df = documents(spark, [(1, "Hello there. Buy me a\ntea. Bye now.")])
    actual = scan_licenses(
        docs_df, {"tea": "buy me a tea"}, [LicenseRule("Teaware", "permissive", "tea")]
    ).first()
    assert (actual.sentence_ids, actual.licenses) == (["tea"], ["Teaware"])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    notice = "\nReleased under the MIT License."
    rows = make_edge_case_rows() + [
        (9, generate_text(1, 50_000) + notice),
        (None, notice * 3000),
    ]
    actual = collect_sorted_rows(
        scan_licenses(with_conflicting_columns(documents(spark, rows))),
        "doc_id",
        "licenses",
        "terms",
    )
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1:] != ([], None)] == [
        (n, ["MIT"], "permissive") for n in (9, None)
    ]


def test_handles_empty_corpus(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
