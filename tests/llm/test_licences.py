"""Tests for licence detection, using realistic notices embedded in synthetic text."""

import pytest

from starline.llm.licence_rules import RULES, SENTENCES
from starline.llm.licences import identify_sentences, match_rules, scan_licences
from tests.llm.samples import documents, edge_case_rows, prose, with_clashing_columns
from tests.support.data import assert_same_rows, tuples

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Example Ltd. nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission.",
]
NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under GPLv2.": ["GPL-2.0-only"],
    "Available under the GNU Affero General Public License.": ["AGPL"],
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms "
    "of the GNU General Public License as published by\n# the Free Software Foundation; either "
    "version 2 of the License, or\n# (at your option) any later version.": [
        "GPL-2.0-or-later"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software, subject to the following conditions:\n\nThe above copyright notice and this "
    "permission notice shall be included in all copies.": ["MIT"],
    "\n * ".join(BSD): ["BSD-3-Clause"],
    "\n *\n * ".join(BSD[:3]): ["BSD-2-Clause"],
    "\n\n".join(reversed(BSD)): [],
    "\n\n".join([*BSD[:2], "This license ends on Sundays.", BSD[2]]): [],
    "© 2020 Ana. All rights reserved. Licence: MIT.": [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ],
    "It is not licensed under the MIT License.": [],
    "She lost her licence at MIT. Er kam mit. The Apache lived under the sky.": [],
    "It was released under Mitterrand.": [],
}


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_detects_licences_in_notice(notice):
    sentences = list(identify_sentences(f"{prose(0)}\n{notice}\n\n{prose(1)}"))
    assert [statement.licence for statement in match_rules(sentences)] == NOTICES[
        notice
    ]


def test_rules_use_exactly_the_known_sentences():
    referenced = {
        step.removesuffix("?") for rule in RULES for step in rule.sentences.split()
    }
    assert referenced == set(SENTENCES)


def test_categories_and_spans(spark):
    mit = "Released under the MIT License."
    gpl = "Licensed under the GPL v3."
    texts = [
        f"🙂 Hi. {mit} {prose(0, 60_000)} {gpl}\n{mit}",
        f"All rights reserved. {mit}",
        "All rights reserved.",
        "See the Example Community License.",
        prose(0),
    ]
    rows = sorted(tuples(scan_licences(documents(spark, texts))))
    assert [(row.licences, row.category, row.n_unknown) for row in rows] == [
        (["GPL-3.0-only", "MIT"], "copyleft", 0),
        (["LicenseRef-All-Rights-Reserved", "MIT"], "permissive", 0),
        (["LicenseRef-All-Rights-Reserved"], "reserved", 0),
        ([], "unknown", 1),
        ([], "none", 0),
    ]
    assert [texts[0][s["start"] : s["end"]] for s in rows[0].statements] == [
        mit,
        gpl,
        mit,
    ]


def test_edge_case_rows(spark):
    scanned_df = scan_licences(
        with_clashing_columns(documents(spark, edge_case_rows()))
    )
    rows = tuples(
        scanned_df.selectExpr("doc_id", "size(licences)", "category", "`a.b`")
    )
    assert_same_rows(rows, [(row[0], 0, "none", "extra") for row in edge_case_rows()])


def test_empty_input(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
