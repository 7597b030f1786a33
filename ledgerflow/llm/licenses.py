"""Licence recognition by known sentences.

Texts are cut into sentences, and each sentence is reduced to its lower-case
letters and digits.  Sentences that licences are known to use have an identifier.
The identifiers of a text, in order, are then matched against rules, each an
ordered sequence of identifiers.  Rules are tried from the most specific on, and
what a rule has matched is not matched again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence sentences by identifier, as published; compared without case, punctuation and line breaks.
SENTENCES = {
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 'documentation files (the "Software"), to deal in the Software without restriction, including without '
                 "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                 "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit_notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                  "of the Software.",
    "mit_warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
                    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc_grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd_author": "The name of the author may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission.",
    "bsd_names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission.",
    "apache_grant": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                    "with the License.",
    "apache_copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache_named": "Licensed under the Apache License, Version 2.0.",
    "gpl_warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl_grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mit_named": "Released under the MIT License.",
    "bsd_named_2": "Licensed under the BSD 2-Clause License.",
    "bsd_named_3": "Licensed under the BSD 3-Clause License.",
    "isc_named": "Licensed under the ISC License.",
    "mpl_named": "Licensed under the Mozilla Public License, version 2.0.",
    "cc_by": "Licensed under CC BY 4.0.",
    "cc_by_sa": "Licensed under CC BY-SA 4.0.",
    "cc_by_nc": "Licensed under CC BY-NC 4.0.",
    "cc_by_long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
}
# Licences of the GNU family: prefix of the identifiers, short and full name, versions.
GNU_LICENSES = (
    ("gpl", "GPL", "GNU General Public License", ("2", "3")),
    ("lgpl", "LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("lgpl_library", "LGPL", "GNU Library General Public License", ("2",)),
    ("agpl", "AGPL", "GNU Affero General Public License", ("3",)),
)


def _gnu_sentences() -> tuple[dict[str, str], list[tuple[str, tuple[str, ...]]]]:
    """The notices of these licences, which differ only in name and version, and the rules for them."""
    sentences, rules = {}, []
    for prefix, short, full, versions in GNU_LICENSES:
        for v in versions:
            free = "This program is free software: you can redistribute it and/or modify it under the terms of the"
            published = "as published by the Free Software Foundation"
            later = {f"{prefix}_grant_{v}": f"{free} {full} {published}, either version {v} of the License, or (at your option) any later version."}
            only = {
                f"{prefix}_only_{v}": f"{free} {full} {published}; version {v} of the License.",
                f"{prefix}_version_{v}": f"{free} {full} version {v} {published}.",
                f"{prefix}_named_{v}": f"This work is licensed under the {full}, version {v}.",
            }
            if prefix != "lgpl_library":
                only |= {f"{prefix}_short_{v}": f"Licensed under the {short} version {v}.", f"{prefix}_joined_{v}": f"Licensed under the {short}v{v}."}
            name = f"{short}-{v if '.' in v else f'{v}.0'}"
            for sentence in later:
                rules += [(f"{name}-or-later", (sentence, "gpl_warranty")), (f"{name}-or-later", (sentence,))]
            rules += [rule for sentence in only for rule in ((f"{name}-only", (sentence, "gpl_warranty")), (f"{name}-only", (sentence,)))]
            sentences |= later | only
    return sentences, rules


_GNU, _GNU_RULES = _gnu_sentences()
SENTENCES |= _GNU
# Ordered rules: a licence, and the sentences that together state it.
RULES = (
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_author")),
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("MIT", ("mit_grant", "mit_notice", "mit_warranty")),
    ("MIT", ("mit_grant", "mit_notice")),
    *_GNU_RULES,
    ("Apache-2.0", ("apache_grant", "apache_copy")),
    ("Apache-2.0", ("apache_grant",)),
    ("ISC", ("isc_grant",)),
    ("Apache-2.0", ("apache_named",)),
    ("MPL-2.0", ("mpl_grant",)),
    ("MIT", ("mit_named",)),
    ("BSD-2-Clause", ("bsd_named_2",)),
    ("BSD-3-Clause", ("bsd_named_3",)),
    ("ISC", ("isc_named",)),
    ("MPL-2.0", ("mpl_named",)),
    ("CC-BY-SA-4.0", ("cc_by_sa",)),
    ("CC-BY-NC-4.0", ("cc_by_nc",)),
    ("CC-BY-4.0", ("cc_by",)),
    ("CC-BY-4.0", ("cc_by_long",)),
    ("Unlicense", ("unlicense",)),
    ("all-rights-reserved", ("reserved",)),
)
# Signs, line breaks and comment marks that may stand between two words of a sentence.
GAP = r"[^\p{L}\p{N}]++"
# Parts of sentences that vary: who or what is named before these words does not matter.
VARYING = (
    (r"^.*nor the names of (its|the|any) contributors", "nor the names of its contributors"),
    (r"^.*is free software you can redistribute", "is free software you can redistribute"),
    (r"^((?!.*\b(not|never|unless)\b).*\b)?(licensed|released|distributed|available|published) under (the terms of )?(the )?(?!the )",
     "licensed under "),
)
# A tag for tools, which names licences by their identifiers.
NAME = r"[A-Za-z0-9.+-]*[A-Za-z0-9+]"
TAG = rf"SPDX-License-Identifier:[ \t(]*({NAME}(?:[ )]+(?:OR|AND|WITH)[ (]+{NAME})*)"


def _loosely(words: str) -> str:
    return GAP.join(re.findall(r"\w+", words))


# Stops within known sentences, as in "free software: you can", do not end them.
WITHIN = "|".join(sorted({
    f"(?<={re.escape(s[:stop.start()].split()[-1])}[.!?:]){GAP}{_loosely(s[stop.end():][:20])}"
    for s in SENTENCES.values() for stop in re.finditer(r"[.!?:]\s+", s)}))
STARTS = "|".join(sorted({_loosely(s[:14]) for s in SENTENCES.values()}))
# A sentence ends at a full stop, colon or the like before white space, at a line without letters and digits unless an
# address follows, and before a line that begins like a known sentence, whatever comment marks stand in front of it.
# Other line breaks may lie within a wrapped sentence.
SENTENCE_END = (rf"(?<=[.!?:])(?!{WITHIN})\s+"
                rf"|\n[^\p{{L}}\p{{N}}\n]*+(?:\n(?!{GAP}http|http)|(?={STARTS}))")


def _reduced(sentence: str) -> str:
    words = re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()
    for varying, fixed in VARYING:
        words = re.sub(varying, fixed, words)
    return words


def _reduced_column(sentence: Column) -> Column:
    """The same reduction as ``_reduced``."""
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    for varying, fixed in VARYING:
        words = F.regexp_replace(words, varying, fixed)
    return words


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences in a text, in order."""
    known = {_reduced(s): name for name, s in SENTENCES.items()}
    names = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    # Most sentences have none of these words and are dropped before they are reduced.
    candidates = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(
        r"(?i)licen[sc]e|permi|redistribut|warranty|copyright|endorse|gpl|cc\W+by|rights\W+reserved|public\W+domain"))
    reduced = F.transform(candidates, _reduced_column)
    return F.filter(F.transform(reduced, lambda s: F.try_element_at(names, s)), lambda name: name.isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, licenses, sentences)`` of every row.

    ``sentences`` are the identifiers of the known licence sentences in the whole
    text, in order, and ``licenses`` the licences whose rules they fulfil, each
    once, in rule order.  Other sentences may stand between those of a rule.
    Licences that ``SPDX-License-Identifier`` tags name follow after those of the rules, by the name in the tag.
    NULL texts and texts without a known sentence have empty arrays.
    """
    # A tag may join several licences, as in "MIT OR Apache-2.0"; what follows WITH is an exception to one.
    tagged = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(TAG), F.lit(1)), lambda names: F.split(
        F.regexp_replace(names, rf"[ )]+WITH[ (]+{NAME}", ""), "[ )]+(?:OR|AND)[ (]+")))
    none = F.array().cast("array<string>")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.when(F.contains("text", F.lit("SPDX-")), tagged), none).alias("tagged"),
                        F.coalesce(_identifiers(F.col("text")), none).alias("sentences"))
    # Rules work on the identifiers joined by spaces; a match is cut out, what stood between its sentences stays.
    state = F.struct(F.concat(F.lit(" "), F.concat_ws("  ", "sentences"), F.lit(" ")).alias("rest"),
                     F.array().cast("array<string>").alias("licenses"))
    rules = F.array(*(
        F.struct(F.lit(name).alias("name"), F.lit("(.*?)".join(f" {s} " for s in parts)).alias("pattern"),
                 F.lit("".join(f"${i}" for i in range(1, len(parts))) or " ").alias("between"))
        for name, parts in RULES))
    matched = F.aggregate(rules, state, lambda at, rule: F.when(
        F.regexp_like(at["rest"], rule["pattern"]),
        F.struct(F.regexp_replace(at["rest"], rule["pattern"], rule["between"]).alias("rest"),
                 F.array_union(at["licenses"], F.array(rule["name"])).alias("licenses"))).otherwise(at))
    return found.select(
        "doc_id", F.array_union(F.when(F.size("sentences") > 0, matched["licenses"]).otherwise(none), "tagged").alias("licenses"),
        "sentences")
