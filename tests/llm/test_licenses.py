from edulake.llm import licenses

S = licenses.SENTENCES


def test_sentences_and_rules(spark):
    """Short made-up texts around published licence sentences."""
    mit = f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{S['mit-grant']}:\n\n{S['mit-notice']}.\n\n{S['mit-as-is'].upper()}."
    bsd = f"{S['bsd-grant']}:\n\n1. {S['bsd-source']}.\n\n2. {S['bsd-binary']}.\n"
    rows = {
        1: (mit.replace("free of charge", "free\n   of charge"), ["MIT"]),
        2: (bsd, ["BSD-2-Clause"]),
        3: (f"{bsd}\n3. {S['bsd-names']}.", ["BSD-3-Clause"]),
        4: ("Prose first. Licensed under CC BY-NC 4.0. Then more. All rights reserved.", ["CC-BY-NC-4.0", "all rights reserved"]),
        5: ("The MIT License is short. Nobody released it under the Apache License.", []),
        6: (f"{S['bsd-binary']}. {S['bsd-grant']}.", []),
        7: (f"{S['apache-notice']};\nyou may not use this file except in compliance with the License.\n", ["Apache-2.0"]),
        8: (None, []),
        9: ("", []),
        10: ("Released under the MIT License.\n" * 5000, ["MIT"]),
        11: (f"{S['gpl-free']}: {S['gpl3-terms']}.", ["GPL-3.0-or-later"]),
    }
    docs = spark.createDataFrame([(i, t, 1, "x") for i, (t, _) in rows.items()], "doc_id long, text string, sentences int, licences string")
    found = licenses.licences(docs.union(docs.where("doc_id = 4"))).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: r.licences for r in found} == {i: want for i, (_, want) in rows.items()}
    assert next(r.sentences for r in found if r.doc_id == 3) == ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]
    assert licenses.licences(docs.limit(0)).count() == 0


def test_notices_on_their_own_lines(spark):
    """Made-up lines without a full stop around notices."""
    rows = {
        1: ("Some words***\nLicensed under CC BY 4.0.\nMore words", ["CC-BY-4.0"]),
        2: ("| a | b |\r\nReleased under the MIT License\r\nand then prose", ["MIT"]),
        3: (f"Copyright 2020 Somebody\n# {S['apache-notice']};\n# {S['apache-comply'].replace('except ', 'except' + chr(10) + '# ')}.", ["Apache-2.0"]),
        4: ("It is not\nlicensed under CC BY 4.0 but otherwise.", []),
        5: ("All rights reserved\nAll rights reserved", ["all rights reserved"]),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in rows.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.licences(docs).collect()}
    assert {i: r.licences for i, r in found.items()} == {i: want for i, (_, want) in rows.items()}
    assert found[5].sentences == ["reserved", "reserved"]


def test_other_licences_and_named_holders(spark):
    """Published notices; the holder is made up."""
    gnu = "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    bsd = f"{S['bsd-grant']}:\n\n1. {S['bsd-source']}.\n2. {S['bsd-binary']}.\n3. {S['bsd-names']}."
    rows = {
        "BSD-3-Clause": bsd.replace("the copyright holder", "Example Inc."),
        "GPL-2.0-or-later": gnu.format("program", "General Public License", "2"),
        "LGPL-2.1-or-later": gnu.format("library", "Lesser General Public License", "2.1"),
        "AGPL-3.0-or-later": gnu.format("program", "Affero General Public License", "3").replace("Foundation;", "Foundation,"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy was not distributed",
        "ISC": S["isc-grant"] + ".",
        "Unlicense": S["unlicense"] + ".",
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows.values())], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licenses.licences(docs).collect()}
    assert [found[i] for i in range(len(rows))] == [[name] for name in rows]


def test_tags_titles_and_headings(spark):
    """Made-up files and descriptions around the usual ways to name a licence."""
    rows = [
        ("// SPDX-License-Identifier: MIT\nint main();", ["MIT"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */\n#include <a.h>", ["GPL-2.0-or-later"]),
        ("# SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("## License\n\nThis project is licensed under the Apache License 2.0 - see the [LICENSE.md](LICENSE.md) file for details\n", ["Apache-2.0"]),
        ("   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n   TERMS", ["Apache-2.0"]),
        ("  GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0-only"]),
        ("An SPDX-License-Identifier: tag names a licence.\nMIT\n", []),
        ("It has an Apache License Version 2.0, January 2004 being its date.", []),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licenses.licences(docs).collect()}
    assert [found[i] for i in range(len(rows))] == [want for _, want in rows]


def test_every_rule_uses_known_sentences():
    assert {i for ids in licenses.RULES for i in ids} <= set(S)
    assert len({licenses.normalised(s) for s in S.values()}) == len(S)
