import textwrap
from collections import Counter
from pathlib import Path

import pytest

from casecost.llm import license_texts
from casecost.llm.license_scan import find_licenses, licensed_documents
from casecost.llm.license_texts import KNOWN_LICENSES

MIT = KNOWN_LICENSES[0][1]
LICENSES = Path(license_texts.__file__).parent / "licenses"


def test_whole_texts_in_other_wording(spark):
    """Documents made up for the test."""
    rows = [
        (1, "MIT LICENCE\nCopyright (c) 2031 Nobody\n\n" + MIT.partition("\n")[2].upper().replace(",", "")),
        (2, "A title\nreleased under the MIT licence\nand more"),
        (3, MIT + "\nwith one more condition"),
        (4, "Released under the MIT License"),
        (5, None), (6, ""), (7, "\n\n"), (7, "text\n\nLicensed under CC BY-NC 4.0."), (7, "text\n\nLicensed under CC BY-NC 4.0."),
        (None, "Licensed under CC-BY 4.0"),
    ]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, license_id string, line int")
    got = Counter(tuple(r) for r in find_licenses(docs).collect())
    assert got == Counter({(1, "MIT", 0): 1, (2, "MIT", 2): 1, (3, "MIT", 0): 0, (4, "MIT", 0): 1, (7, "CC-BY-NC-4.0", 2): 2, (None, "CC-BY-4.0", 0): 1}) - Counter()


def _found(spark, texts):
    """The licence each whole text is found to be."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.license_id for r in find_licenses(docs).filter("line = 0").collect()}
    return [found.get(i) for i in range(len(texts))]


def _without_title(text, lines):
    return "\n".join([line for line in text.splitlines() if line.strip()][lines:])


def test_long_licences_with_and_without_title(spark):
    titles = {
        "Apache-2.0": 3, "GPL-2.0-only": 2, "GPL-3.0-only": 2, "LGPL-2.1-only": 2, "LGPL-3.0-only": 2, "MPL-2.0": 1, "CC0-1.0": 2,
        "Artistic-1.0-Perl": 1,
    }
    whole = {name: (LICENSES / f"{name}.txt").read_text() for name in titles}
    assert _found(spark, whole.values()) == list(titles)
    assert _found(spark, [_without_title(text, titles[name]) for name, text in whole.items()]) == list(titles)
    assert _found(spark, [whole["GPL-3.0-only"].partition("How to Apply")[0], whole["Apache-2.0"].partition("APPENDIX")[0]]) == ["GPL-3.0-only", "Apache-2.0"]


def test_short_licences_and_notices(spark):
    untitled = MIT.partition("\n")[2]
    bsd = (LICENSES / "BSD-3-Clause.txt").read_text()
    two = bsd.partition("3. Neither")[0] + "THIS SOFTWARE" + bsd.partition("THIS SOFTWARE")[2]
    texts = {
        untitled: "MIT", "The MIT License (MIT)\n" + untitled: "MIT", bsd: "BSD-3-Clause", "BSD 3-Clause License\n" + bsd: "BSD-3-Clause",
        two: "BSD-2-Clause", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "This project is licensed under the MIT License": "MIT",
        "Distributed under the terms of the GNU General Public License v3.0 or later.": "GPL-3.0-or-later",
        "This person is licensed under the MIT License": None,
    }
    assert _found(spark, texts) == list(texts.values())


@pytest.mark.parametrize("width", [24, 47, 72])
def test_lines_broken_anywhere(spark, width):
    """Licence sentences stay whole where a line happens to begin with "copyright" or "(c)"."""
    known = [(name, text) for name, text in KNOWN_LICENSES if len(text) > 600][::40]
    # Paragraphs with a copyright statement can't be told from it once they are one line.
    known = [(n, t) for n, t in known if "copyright (c)" not in t.lower() and "copyright [" not in t.lower()]
    wrapped = ["\n\n".join(textwrap.fill(p, width, break_long_words=False, break_on_hyphens=False) for p in t.split("\n\n")) for _, t in known]
    assert len(known) > 5
    assert _found(spark, wrapped) == [name for name, _ in known]


def test_copyright_lines(spark):
    """People and years made up for the test."""
    lines = [
        "Copyright Jane Doe", "Copyright OpenJS Foundation and other contributors", "(c) 2031 Jane Doe", "© 2031 Jane Doe", "© Jane Doe",
        "Portions copyright 2020 X", "Portions Copyright (c) Jane Doe", "Copyright (C) Jane Doe", "COPYRIGHT 2031 JANE DOE",
        "Copyright The Example Authors", "Copyright © 2031, Jane Doe", "# Copyright [yyyy] [name of copyright owner]", "(c) Copyright Jane Doe",
    ]
    body = MIT.partition("\n")[2]
    assert _found(spark, [f"MIT License\n\n{line}\n{body}" for line in lines]) == ["MIT"] * len(lines)
    kept = ["copyright notice", "copyright holders be liable", "(c) You must retain", "copyright", "Copyrighted work"]
    assert _found(spark, [f"MIT License\n\n{line}\n{body}" for line in kept]) == [None] * len(kept)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    known = spark.createDataFrame([], "license_id string, text string")
    assert find_licenses(docs).count() == 0
    assert find_licenses(spark.createDataFrame([(1, "Released under the MIT License")], docs.schema), known).count() == 0


def test_notices_in_the_documents_table(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    notices = {text: name for name, text in KNOWN_LICENSES if "\n" not in text}
    expected = Counter(
        (r.doc_id, notices[line.strip()])
        for r in spark.read.parquet(f"{source}/documents.parquet").collect()
        for line in (r.text or "").split("\n")
        if line.strip() in notices
    )
    got = Counter((r.doc_id, r.license_id) for r in licensed_documents(spark, source).collect())
    assert expected and got == expected
