"""Licence rules over sequences of known sentences."""

import textwrap

from text_rows import documents, odd_documents

from ledgerflow.llm import licenses as lic

S = lic.SENTENCES


def _wrapped(sentence: str, width: int) -> list[str]:
    return textwrap.wrap(sentence, width, break_long_words=False, break_on_hyphens=False)


def test_rules_match_ordered_sentences(spark):
    texts = [
        f"Copyright someone.\n\n{S['mit_grant']}\n\n{S['mit_notice'].upper()}\n\n{S['mit_warranty']}",
        "\n".join(S[k].replace(" the ", "\n the ") for k in ("bsd_grant", "bsd_source", "bsd_binary")),
        f"{S['apache_named']} Some words between. {S['mit_named']}",
        "This text speaks of a licence and of the rights of others, but states none.",
        f"{S['bsd_binary']} {S['bsd_source']}",
    ]
    got = [(r.licenses, r.sentences) for r in lic.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [x for x, _ in got] == [["MIT"], ["BSD-2-Clause"], ["Apache-2.0", "MIT"], [], []]
    assert got[4][1] == ["bsd_binary", "bsd_source"]


def test_every_sentence_is_found_alone_wrapped_and_in_comments(spark):
    names, texts = [], []
    for name, sentence in S.items():
        comment = "\n".join(f" * {line}" for line in _wrapped(sentence, 60))
        forms = [sentence, f"Some words before. {sentence}\n\nMore words.", sentence.replace(" ", "\n"), sentence.replace(" ", "\r\n"),
                 f"/*\n * Copyright 2024 Someone\n{comment}\n *\n * More words\n */",
                 *("\n".join(f"{mark} {line}" for line in ["Copyright 2024 Someone", *_wrapped(sentence, width), "", "More"])
                   for mark in ("#", "//", "--", ";;") for width in (20, 33, 47, 72))]
        texts += forms
        names += [name] * len(forms)
    rows = lic.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(n, t) for n, t, r in zip(names, texts, rows, strict=True) if r.sentences != [n]] == []


def test_standard_notices(spark):
    apache = """# Copyright 2024 Someone
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law"""
    rows = lic.scan_licenses(documents(spark, [apache, f"{S['gpl_grant_3']}\n\n{S['gpl_warranty']}"])).orderBy("doc_id").collect()
    assert [(r.licenses, r.sentences) for r in rows] == [
        (["Apache-2.0"], ["apache_grant", "apache_copy"]), (["GPL-3.0-or-later"], ["gpl_grant_3", "gpl_warranty"])]


def test_odd_rows(spark):
    rows = lic.scan_licenses(odd_documents(spark)).collect()
    assert len(rows) == 9 and all(r.licenses == [] and r.sentences == [] for r in rows)
    assert lic.scan_licenses(odd_documents(spark).where("false")).count() == 0


def test_names_and_versions_vary(spark):
    bsd = "\n".join(S[k] for k in ("bsd_grant", "bsd_source", "bsd_binary"))
    used = "may be used to endorse or promote products derived from this software without specific prior written permission."
    free = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    published = "as published by the Free Software Foundation"
    cases = {
        f"{bsd}\n    * Neither the name of Google Inc. nor the names of its\n contributors {used}": ["BSD-3-Clause"],
        f"{bsd}\nNeither the name of the University of Somewhere nor the names of its contributors {used}": ["BSD-3-Clause"],
        f"This library {free} Lesser General Public License {published}; either version 2.1 of the License, or (at your option) any later version.":
            ["LGPL-2.1-or-later"],
        f"Tool X {free} Affero General Public License {published}, either version 3 of the License, or (at your option) any later version.":
            ["AGPL-3.0-or-later"],
        f"# Copyright Someone\n# This program {free} General Public License version 2 {published}.\n": ["GPL-2.0-only"],
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */": ["GPL-2.0-only", "MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": ["GPL-2.0-or-later"],
        "The line SPDX-License-Identifier: MIT. is a tag": ["MIT"],
        "This file is licensed under the MIT license.": ["MIT"],
        "This file is not licensed under the MIT license.": [],
        S["mit_grant"].replace(" ", "\n" + " " * 100) + "\n\n" + S["mit_notice"]: ["MIT"],
    }
    rows = lic.scan_licenses(documents(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == list(cases.values())
