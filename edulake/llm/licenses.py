"""Licences named or quoted in documents, found by their sentences.

A text is normalised (lower case, letters and digits, single spaces), and known licence
sentences are searched in it. One counts if it begins and ends where a sentence or a line does,
so a notice on its own line is found beside lines without a full stop, and a sentence may also
run over lines. The identifiers found, in order, are matched
against rules: a rule is the sequence of sentences that makes a notice or a whole licence.
Longer rules go first and use up their sentences, so the two-clause form of a licence is
not also reported for a text with three clauses. Other text may stand in between.

All steps are built-in column functions.
"""

from __future__ import annotations

import re

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.batches import read_documents

_ISC = (
    "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies"
)


def _gnu(name: str) -> str:
    return f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation"


#: Stands for any name in the sentences.
HOLDER = "the copyright holder"

#: Known sentences by identifier, as published licence texts and notices have them.
SENTENCES = {
    "mit-line": "Released under the MIT License",
    "mit-line-2": "Licensed under the MIT License",
    "mit-title": "MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"
    ),
    "mit-as-is": (
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the "
        "warranties of merchantability, fitness for a particular purpose and noninfringement"
    ),
    "apache-line": "Licensed under the Apache License, Version 2.0",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-as-is": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission"
    ),
    "gpl3-line": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version"
    ),
    "library-free": "This library is free software",
    "gpl2-only": _gnu("General Public License version 2"),
    "gpl-terms": _gnu("General Public License"),
    "lgpl-terms": _gnu("Lesser General Public License"),
    "gnu-2": "either version 2 of the License, or (at your option) any later version",
    "gnu-2.1": "either version 2.1 of the License, or (at your option) any later version",
    "gnu-3": "either version 3 of the License, or (at your option) any later version",
    "gpl2-terms": _gnu("General Public License") + ", either version 2 of the License, or (at your option) any later version",
    "lgpl2.1-terms": _gnu("Lesser General Public License") + ", either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-terms": _gnu("Lesser General Public License") + ", either version 3 of the License, or (at your option) any later version",
    "agpl3-terms": _gnu("Affero General Public License") + ", either version 3 of the License, or (at your option) any later version",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "isc-grant": _ISC.format("and/or"),
    "isc-grant-2": _ISC.format("and"),
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by-line": "Licensed under CC BY 4.0",
    "cc-by-sa-line": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-line": "Licensed under CC BY-NC 4.0",
    "reserved": "All rights reserved",
}

#: Titles by which projects name their licence.
TITLES = {
    "MIT License": "MIT",
    "Apache License 2.0": "Apache-2.0",
    "Apache License, Version 2.0": "Apache-2.0",
    "Apache 2.0 License": "Apache-2.0",
    "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause",
    "GNU General Public License v2.0": "GPL-2.0-only",
    "GNU General Public License v3.0": "GPL-3.0-only",
    "GNU Lesser General Public License v3.0": "LGPL-3.0-only",
    "GNU Affero General Public License v3.0": "AGPL-3.0-only",
    "Mozilla Public License 2.0": "MPL-2.0",
    "ISC License": "ISC",
}
#: How a project's description may go on after the title; the file may be a link.
_SEE_FILE = ["", *(f" - see the {file} file for details" for file in ("LICENSE", "LICENSE.md", "[LICENSE](LICENSE)", "[LICENSE.md](LICENSE.md)"))]

#: First lines of full licence texts.
HEADINGS = {
    "Apache License Version 2.0, January 2004": "Apache-2.0",
    "GNU General Public License Version 2, June 1991": "GPL-2.0-only",
    "GNU General Public License Version 3, 29 June 2007": "GPL-3.0-only",
    "GNU Lesser General Public License Version 2.1, February 1999": "LGPL-2.1-only",
    "GNU Lesser General Public License Version 3, 29 June 2007": "LGPL-3.0-only",
    "GNU Affero General Public License Version 3, 19 November 2007": "AGPL-3.0-only",
    "Mozilla Public License Version 2.0": "MPL-2.0",
}

#: Names that a tag in a source file may give.
TAGS = (
    "0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-NC-4.0 CC-BY-SA-4.0 CC0-1.0 "
    "EPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only "
    "LGPL-3.0-or-later MIT MPL-2.0 Unlicense Zlib"
).split()

#: Sentences that name a licence by themselves, and the licence.
_NAMING = (
    {f"This project is licensed under the {title}{rest}": name for title, name in TITLES.items() for rest in _SEE_FILE}
    | HEADINGS
    | {f"SPDX-License-Identifier: {name}": name for name in TAGS}
)
SENTENCES |= {sentence: sentence for sentence in _NAMING}

#: Licence by sequence of sentences.
RULES = {(sentence,): name for sentence, name in _NAMING.items()} | {
    ("mit-grant", "mit-notice", "mit-as-is"): "MIT",
    ("mit-grant", "mit-notice"): "MIT",
    ("mit-line",): "MIT",
    ("mit-line-2",): "MIT",
    ("mit-title",): "MIT",
    ("apache-notice", "apache-comply", "apache-as-is"): "Apache-2.0",
    ("apache-notice", "apache-comply"): "Apache-2.0",
    ("apache-line",): "Apache-2.0",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("gpl-free", "gpl3-terms"): "GPL-3.0-or-later",
    ("gpl-free", "gpl-terms", "gnu-3"): "GPL-3.0-or-later",
    ("gpl-free", "gpl-terms", "gnu-2"): "GPL-2.0-or-later",
    ("gpl-free", "gpl2-terms"): "GPL-2.0-or-later",
    ("gpl-free", "gpl2-only"): "GPL-2.0-only",
    ("lgpl-terms", "gnu-2.1"): "LGPL-2.1-or-later",
    ("lgpl-terms", "gnu-3"): "LGPL-3.0-or-later",
    ("lgpl2.1-terms",): "LGPL-2.1-or-later",
    ("lgpl3-terms",): "LGPL-3.0-or-later",
    ("agpl3-terms",): "AGPL-3.0-or-later",
    ("mpl2-notice",): "MPL-2.0",
    ("isc-grant",): "ISC",
    ("isc-grant-2",): "ISC",
    ("unlicense",): "Unlicense",
    ("gpl3-line",): "GPL-3.0-only",
    ("cc-by-line",): "CC-BY-4.0",
    ("cc-by-sa-line",): "CC-BY-SA-4.0",
    ("cc-by-nc-line",): "CC-BY-NC-4.0",
    ("reserved",): "all rights reserved",
}

#: Marks before white space, list numbers, and blank lines end a sentence, but not the mark after a tag's key. A
#: single line break may end one.
_SENTENCE_END = r"(?<!spdx-license-identifier)[.:;!?]+(?=\s|$)|\n\s*\n"
_END, _LINE = "\x01", "\x02"


def normalised(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _sentence_pattern() -> str:
    """Finds any known sentence between two ends, the longest first; its words may stand on several lines.

    Sentences with the same first word are tried together, as most texts hold none of these words.
    """
    name, gap = f"[a-z0-9 {_END}{_LINE}]{{1,200}}?", f"[ {_LINE}]+"
    written = sorted((normalised(s).split(" ", 1) for s in SENTENCES.values()), key=lambda s: (s[0], -len(s[1])))
    rest = lambda text: name.join(part.replace(" ", gap) for part in text.split(HOLDER))
    patterns = (f"{first}{gap}(?:{'|'.join(rest(s) for _, s in group)})" for first, group in groupby(written, lambda s: s[0]))
    return f"[{_END}{_LINE}] ?({'|'.join(patterns)})(?= ?[{_END}{_LINE}])"


def known_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    ended = F.translate(F.regexp_replace(F.lower(text), _SENTENCE_END, _END), "\r\n", _LINE * 2)
    marked = F.concat(F.lit(_END), F.regexp_replace(ended, f"[^a-z0-9{_END}{_LINE}]+", " "), F.lit(_END))
    known = F.create_map(*(F.lit(v) for name, sentence in SENTENCES.items() for v in (normalised(sentence), name)))
    found = F.regexp_extract_all(marked, F.lit(_sentence_pattern()), F.lit(1))
    spaced = lambda s: F.regexp_replace(s, f"[ {_END}{_LINE}]+", " ")
    unnamed = lambda s: F.regexp_replace(s, "(?<=^neither the name of ).*(?= nor the names of )", HOLDER)
    return F.transform(found, lambda s: F.try_element_at(known, unnamed(spaced(s))))


def matched_licences(sentences: Column) -> Column:
    """Licences whose rules match an array of sentence identifiers, each once, in the order of their names."""
    written = lambda ids: "".join(f"<{i}>" for i in ids)
    rules = sorted(RULES.items(), key=lambda rule: (-len(rule[0]), rule))
    known = F.array(*(F.struct(F.lit(written(ids)).alias("ids"), F.lit(name).alias("name")) for ids, name in rules))
    start = F.struct(F.concat(F.lit("<"), F.array_join(sentences, "><"), F.lit(">")).alias("rest"), F.array().cast("array<string>").alias("found"))
    step = lambda state, rule: F.when(
        F.contains(state["rest"], rule["ids"]),
        F.struct(F.replace(state["rest"], rule["ids"], F.lit("|")).alias("rest"), F.array_append(state["found"], rule["name"]).alias("found")),
    ).otherwise(state)
    return F.array_sort(F.array_distinct(F.aggregate(known, start, step, lambda state: state["found"])))


def licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` (identifiers, in order) and ``licences`` of every row of ``docs``.

    A text without known sentences, and a null text, has two empty arrays.
    """
    found = docs.select("doc_id", known_sentences(F.coalesce("text", F.lit(""))).alias("sentences"))
    none = F.array().cast("array<string>")
    return found.select("doc_id", "sentences", F.when(F.size("sentences") > 0, matched_licences(F.col("sentences"))).otherwise(none).alias("licences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return licences(read_documents(spark, data_dir))
