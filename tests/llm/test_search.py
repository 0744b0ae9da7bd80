import re

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import licenses, topk_search


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-3, 4, 6) / 4 for i in range(300)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), rows[0], rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    table = table.select("vec_id", topk_search.whole_weights(F.col("embedding")).alias("weights"))
    got = topk_search.top_k(table, F.col("vec_id") % 50 == 0).collect()
    whole = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ w), i) for i, w in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert topk_search.top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_license_notices_are_told_apart(make_docs):
    texts = [
        None,
        "",
        "Some text.\nLicensed under CC BY-NC 4.0.\nMore text.",
        "Licensed under CC BY-NC 9.0.",
        "This code is released under the MIT license. Enjoy.",
        "This work is licensed under the GNU General Public License, version 2.",
        "He lost his driving license in the woods.",
    ]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(make_docs(texts)).collect()}
    assert got == {(2, "CC-BY-NC-4.0"), (4, "MIT"), (5, "GPL-2.0")}
    place = licenses.find_licenses(make_docs(texts[2:3])).first()
    assert texts[2][place.start : place.end] == "Licensed under CC BY-NC 4.0."
    assert licenses.find_licenses(make_docs([])).count() == 0


def test_common_license_statements_are_found():
    """The openings are those of other notices, which save more bytes than the right one."""
    statements = {
        "This work is licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "This work is licensed under the MIT license.": "MIT",
        "This project is licensed under the MIT License.": "MIT",
    }
    assert {text: [found[0] for found in licenses.notices_in(text)] for text in statements} == {
        text: [name] for text, name in statements.items()
    }


def test_notices_wrapped_over_lines_are_found():
    wrapped = {
        "MIT": """
/*
 * Copyright (c) 2020 Some One
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 */""",
        "BSD-3-Clause": """
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are
# met:
#
# 1. Redistributions of source code must retain the above copyright notice,
#    this list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
# 3. Neither the name of the copyright holder nor the names of its
#    contributors may be used to endorse or promote products derived from
#    this software without specific prior written permission.""",
        "ISC": """
// Permission to use, copy, modify, and/or distribute this software for any
// purpose with or without fee is hereby granted, provided that the above""",
    }
    for name, text in wrapped.items():
        assert [found[0] for found in licenses.notices_in(text)] == [name]
    together = "word " * 500 + "".join(wrapped.values()) + "\nLicensed under CC BY 4.0\nReleased under the MIT License"
    assert sorted(found[0] for found in licenses.notices_in(together)) == sorted([*wrapped, "CC-BY-4.0", "MIT"])


def test_standard_headers_are_told_apart():
    gnu = """
 * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} Public
 * License as published by the Free Software Foundation; either
 * version {} of the License, or (at your option) any later version.
 *
 * This {} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {} Public License for more details."""
    headers = [
        ("GPL-2.0", gnu.format("program", "General", "2", "program", "General")),
        ("GPL-3.0", gnu.format("program", "General", "3", "program", "General")),
        ("LGPL-2.1", gnu.format("library", "Lesser General", "2.1", "library", "Lesser General")),
        ("LGPL-3.0", gnu.format("library", "Lesser General", "3", "library", "Lesser General")),
        ("AGPL-3.0", gnu.format("program", "Affero General", "3", "program", "Affero General")),
        (
            "GPL-2.0",
            "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General "
            "Public License version 2 as\npublished by the Free Software Foundation.",
        ),
        (
            "MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public\n"
            "License, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one",
        ),
        (
            "Apache-2.0",
            'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in '
            "compliance with the License.\nYou may obtain a copy of the License at",
        ),
        (
            "CC-BY-NC-SA-4.0",
            "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
            "License. To view a copy of this license, visit",
        ),
        ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"),
    ]
    assert [[found[0] for found in licenses.notices_in(text)] for _, text in headers] == [[name] for name, _ in headers]
    assert all(re.search(licenses.LICENSE_WORDS, notice) for _, notice in licenses.NOTICES)


def test_every_notice_is_found_at_every_place():
    """All notices in one text, in two orders, with few or many words between them that hold license words."""
    for between in (". ", ". He lost his driving license. ", ". " + "A word of the story. " * 30):
        for notices in (licenses.NOTICES, licenses.NOTICES[::-1]):
            text, planted = "The copyright is old" + between, []
            for name, notice in notices:
                planted.append((name, len(text)))
                text += notice.rstrip(".") + between
            assert [found[:2] for found in licenses.notices_in(text)] == planted


def test_fifty_equal_notices_are_fifty_results():
    mit = next(notice for name, notice in licenses.NOTICES if name == "MIT" and "Permission" in notice)
    text = (mit + " And so on." * 13 + "\n") * 50
    assert [found[1] for found in licenses.notices_in(text)] == [i * len(text) // 50 for i in range(50)]


def test_two_clauses_and_denials():
    opening, conditions = licenses._BSD_OPENING, licenses._BSD_CONDITIONS
    told = {
        f"{opening}:\n1. {conditions[0]}\n2. {conditions[1]}\nTHIS SOFTWARE IS PROVIDED AS IS": ["BSD-2-Clause"],
        f"{opening}:\n* {conditions[0]}\n* {conditions[1]}\n* {conditions[2]}": ["BSD-3-Clause"],
        "This program is not licensed under the MIT license.": [],
        "It isn't yet licensed under the MIT license.": [],
        "It is not. Licensed under the MIT license.": ["MIT"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
    }
    assert {text: [found[0] for found in licenses.notices_in(text)] for text in told} == told
