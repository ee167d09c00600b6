"""Tests for license detection on standard license texts. Copyright holders are fictitious."""

from moundline.llm.licenses import scan_licenses
from tests.llm.support import (
    make_documents,
    executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BSD = """ * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software
 *    must display an acknowledgement.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 4. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software without permission.
"""
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, to deal in the Software without restriction.
"""
MIT_NOTICE = """# The above copyright notice and this permission notice shall be included in
# all copies or substantial portions of the Software.
"""
WARRANTY_DISCLAIMER = (
    '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
)
GNU = """This program is free software; you can redistribute it and/or modify it under the terms
of the GNU {} Public License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version."""

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + BSD_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (
        BSD + BSD_ADVERTISING_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, ["LicenseRef-Unknown"], "unknown"),
    (MIT_GRANT + "Only on Sundays.\n" + MIT_NOTICE, ["LicenseRef-Unknown"], "unknown"),
    (GNU.format("General", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser General", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (GNU.format("Affero General", "3"), ["AGPL-3.0-or-later"], "copyleft"),
    (
        "Licenced under the GNU General Public Licence, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Released under GPLv2.", ["GPL-2.0-only"], "copyleft"),
    ("Released under the GPL.", ["LicenseRef-GPL"], "copyleft"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"], "non-commercial"),
    (
        "Available under a Creative Commons Attribution 3.0 licence.",
        ["CC-BY-3.0"],
        "permissive",
    ),
    (
        "License: CC0. License: CC BY-ND.",
        ["CC0-1.0", "LicenseRef-CC-BY-ND"],
        "no-derivatives",
    ),
    (
        "© 2021 Example. ALL RIGHTS RESERVED",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "Licensed under the Example Community License.",
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    ("This file is not licensed under the MIT License.", [], "none"),
    (
        "She compared the MIT License with the GPL. Cats hide under the mitten.",
        [],
        "none",
    ),
    (
        generate_prose("long", 200_000) + "\nReleased under the MIT License." * 2,
        ["MIT"],
        "permissive",
    ),
    ("under " * 100_000, [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licenses_from_sentence_sequences(spark):
    scanned_df = scan_licenses(
        make_documents(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    )
    expected = [(n, *case[1:]) for n, case in enumerate(CASES)]
    assert (
        collect_sorted_rows(scanned_df, "doc_id", "licenses", "license_category")
        == expected
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    corpus = with_conflicting_columns(
        make_documents(spark, [(None, MIT_GRANT + MIT_NOTICE)] * 2)
    )
    actual = collect_sorted_rows(
        scan_licenses(corpus), "sequence", "licenses", "license_sentences"
    )
    assert actual == [("extra", ["MIT"], ["MitGrant", "MitNotice"])] * 2
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = executed_plan(
        scan_licenses(spark.range(3).selectExpr("CAST(id AS STRING) AS text"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
