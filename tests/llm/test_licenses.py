import time

from starforge.llm import queries
from starforge.llm.license_rules import CLAUSE_PATTERNS
from starforge.llm.licenses import scan_licenses
from tests.llm.support import (
    make_documents,
    odd_rows,
    generate_text,
    read_texts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan

# Abridged license notices with fictional copyright holders.
BSD = """/* Copyright (c) 2020 Example Org.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice.
 *
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. Neither the name of Example Inc. nor the names of its contributors may
 * be used to endorse or promote products derived from this software without permission.
"""
ADVERTISING = (
    " * 3. All advertising materials mentioning features or use of this software."
)
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS". '
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose is granted"
GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (BSD + ADVERTISING, ["BSD-4-Clause"], "permissive"),
    (MIT_GRANT + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    (MIT_GRANT + AS_IS, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, ["NOASSERTION"], "unknown"),
    (f"{MIT_GRANT}Only on Sundays. {MIT_NOTICE}", ["NOASSERTION"], "unknown"),
    (f"{ISC}. {AS_IS}", ["0BSD"], "permissive"),
    (
        f"{ISC} if the above copyright notice and this permission notice appear in all copies.",
        ["ISC"],
        "permissive",
    ),
    (GNU.format("", 3), ["GPL-3.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak-copyleft"),
    ("Distributed under GPLv2.", ["GPL-2.0-only"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0+\nint x;",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"], "permissive"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"], "permissive"),
    (
        "Subject to the terms of the Mozilla Public Licence, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    (
        "Text is available under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0.",
        ["CC-BY-NC-SA-3.0"],
        "non-commercial",
    ),
    ("Published under CC BY-ND, mostly.", ["LicenseRef-CC-BY-ND"], "no-derivatives"),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public-domain",
    ),
    (
        "© 2021 Someone. All rights reserved. Hello. Icons are released under CC0.",
        ["LicenseRef-All-Rights-Reserved", "CC0-1.0"],
        "proprietary",
    ),
    ("Licensed under the Frobnicator License.", ["NOASSERTION"], "unknown"),
    ("This is not licensed under the MIT License.", [], "none"),
    (
        "The MIT License is short. Tickets are available under the counter mit Rabatt.",
        [],
        "none",
    ),
]


def test_classifies_license_notices_by_clause(spark):
    scanned_df = scan_licenses(make_documents(spark, [text for text, *_ in CASES]))
    assert_rows_equal(scanned_df.select("text", "licenses", "license_category"), CASES)


def test_keyword_prefilter_keeps_all_known_clauses(spark, monkeypatch):
    verbs = (
        "licensed|released|distributed|published|available|provided|modify it".split(
            "|"
        )
    )
    grants = [f"{verb}{suffix} under" for verb in verbs for suffix in ("", " to you")]
    grants += [
        "licenses this file to you under",
        "subject to the terms of",
        "governed by",
    ]
    # Synthetic sentences whose license names contain no prefilter keyword, so the grant phrase must match.
    spdx_ids = {"the MPL 2.0": "MPL-2.0", "CC BY-NC 4.0": "CC-BY-NC-4.0"}
    expected_ids = {
        f"It is {grant} {name}.": spdx_ids[name]
        for grant in grants
        for name in spdx_ids
    }
    clauses = [
        "Copyright 2020",
        "© 2020",
        "All rights reserved",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "Above copyright notice and this permission notice shall be included",
        "Permission is hereby granted, free of charge, to any person or organization",
        "Redistribution and use in source and binary forms are permitted",
        "Redistributions of source code must retain",
        "Redistributions in binary form must reproduce",
        "Advertising materials mentioning features or use of this software",
        "Be used to endorse or promote products derived from this software",
        "Permission to use, copy, modify, and distribute this software for any",
        "Above copyright notice and this permission notice appear in all copies",
        "Permission is granted to anyone to use this software for any purpose",
        "Origin of this software must not be misrepresented",
        "This is free and unencumbered software",
        *(
            f"{prefix} in the public domain"
            for prefix in ("Released", "Placed", "Dedicated", "Work is")
        ),
        "Software is provided as is",
    ]
    docs_df = make_documents(spark, [*expected_ids, *clauses])
    rows_by_text = {row.text: row for row in scan_licenses(docs_df).collect()}
    monkeypatch.setattr("starforge.llm.licenses.CUES", ("",))
    assert rows_by_text == {row.text: row for row in scan_licenses(docs_df).collect()}
    assert all(
        rows_by_text[text].licenses == [spdx_id]
        for text, spdx_id in expected_ids.items()
    )
    assert {
        name for text in clauses for name in rows_by_text[text].license_sentences
    } == set(CLAUSE_PATTERNS)


def test_detects_sample_licenses_without_python_udfs_or_shuffle(spark, medium_data):
    notices = {
        "licensed under cc by-nc 4.0": "CC-BY-NC-4.0",
        "licensed under the gnu general public license, version 3": "GPL-3.0-only",
        "licensed under the apache license, version 2.0": "Apache-2.0",
        "released under the mit license": "MIT",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        (
            doc_id,
            [
                spdx_id
                for notice, spdx_id in notices.items()
                if notice in " ".join(text.lower().split())
            ],
        )
        for doc_id, text in read_texts(medium_data).items()
    ]
    scanned_df = queries.license_scan(spark, medium_data)
    assert_rows_equal(scanned_df.select("doc_id", "licenses"), expected)
    plan = get_final_plan(scanned_df)
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_edge_case_rows(spark):
    rows = [
        *odd_rows(),
        (30, f"{generate_text(1, 50_000).replace(' ', '. ')}\nLicense: MIT"),
    ]
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    scanned_df = scan_licenses(docs_df)
    assert scanned_df.columns == [
        *docs_df.columns,
        "license_category",
        "license_sentences",
    ]
    expected = [
        (doc_id, ["MIT"] * (doc_id == 30), ["Under:MIT"] * (doc_id == 30))
        for doc_id, _ in rows
    ]
    assert_rows_equal(
        scanned_df.select("doc_id", "licenses", "license_sentences"), expected
    )


def test_empty_table(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_scans_punctuation_only_lines_in_linear_time_for_any_line_ending(spark):
    texts = [
        f"-{line_ending}" * 100_000 + "License: MIT"
        for line_ending in ("\n", "\r", "\u2028")
    ]
    start_time = time.monotonic()
    rows = scan_licenses(make_documents(spark, texts)).select("licenses").collect()
    assert [row.licenses for row in rows] == [["MIT"]] * len(texts)
    # Rescanning from every line start to the next word is quadratic and would take minutes.
    assert time.monotonic() - start_time < 60
