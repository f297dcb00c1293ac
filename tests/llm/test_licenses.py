"""Licence texts in altered but equivalent form."""

import re
import textwrap

from logtally.llm.license_texts import FULL_TEXTS, MIT
from logtally.llm.licenses import document_licenses, find_licenses

ROWS = [
    (1, "The MIT License (MIT)\n\nCopyright (c) 2001 Some Person\nAll rights reserved.\n\n" + MIT.replace(" ", "\n", 40).upper(), "MIT", ["MIT"]),
    (2, "Prose before.\n* This work is licenced under the GNU general public licence — Version 3!\nMore", None, ["GPL-3.0-only"]),
    (3, "Released under the MIT License.", "MIT", ["MIT"]),
    (4, "Licensed under CC BY-NC 4.0.\r\n\n\nLicensed under the Apache License, Version 2.0", None, ["Apache-2.0", "CC-BY-NC-4.0"]),
    (5, MIT + " But not on Sundays.", None, []),
    (6, None, None, []), (7, "", None, []), (7, "", None, []), (None, "Licensed under the MIT License", "MIT", ["MIT"]),
    (8, "word " * 100_000 + "\nLicensed under the MIT License", None, ["MIT"]),
]


def test_equivalent_texts_are_recognised(spark):
    docs = spark.createDataFrame([(*r[:2], "x") for r in ROWS], "doc_id bigint, text string, licenses string")
    got = sorted(((r.doc_id, r.whole, list(r.licenses)) for r in find_licenses(docs).collect()), key=repr)
    assert got == sorted(((i, whole, found) for i, _, whole, found in ROWS), key=repr)
    assert find_licenses(docs.limit(0)).count() == 0


def wrapped(text, width):
    return "\n".join(textwrap.fill(line, width) for line in text.split("\n"))


def test_full_texts_are_recognised_at_every_width(spark):
    # The holders are made up.
    notices = ["Copyright (c) 2001 Some Person\nAll rights reserved.\n\n", "Copyright 2001-2004 Some Person\n", "Copyright Some Company and contributors\n\n", ""]
    rows = [(name, notices[width % 4] + wrapped(text, width)) for name, text in FULL_TEXTS for width in range(60, 101)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and [r for r in found if r.whole != r.doc_id] == []


def test_long_texts_are_recognised_at_every_width(spark):
    files = {
        "Apache-2.0": "Apache-2.0", "CC0-1.0": "CC0-1.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "BSD": "BSD-3-Clause",
        "GPL-1": "GPL-1.0-only", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "GFDL-1.2": "GFDL-1.2-only", "GFDL-1.3": "GFDL-1.3-only",
        "LGPL-2": "LGPL-2.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only",
    }
    rows = []
    for file, name in files.items():
        with open(f"/usr/share/common-licenses/{file}", encoding="utf-8") as f:
            text = f.read()
        rows.append((name, text))
        # Notices keep their lines; all other lines of a paragraph are wrapped anew.
        parts = re.split(r"(\n\s*\n|^ *Copyright (?:\(c\)|\[).*\n|^All rights reserved.*\n)", text, flags=re.M | re.I)
        for width in range(60, 101):
            rows.append((name, "".join(part if i % 2 else textwrap.fill(part, width) + "\n" * bool(part.strip()) for i, part in enumerate(parts))))
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and {r.doc_id for r in found if r.whole != r.doc_id} == set()


def test_list_items_may_have_bullets(spark):
    rows = [(name, re.sub(r"(?m)^\d\. ", mark, text)) for name, text in FULL_TEXTS if "BSD-" in name for mark in ("* ", "- ", "  1) ")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == 12 and all(r.whole == r.doc_id for r in found)


def test_holders_and_older_addresses_do_not_matter(spark):
    # The organisation is made up.
    bsd = dict(FULL_TEXTS)["BSD-3-Clause"].replace("the copyright holder nor", "Example Labs, Inc. nor")
    bsd = bsd.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE LABS").replace("THE COPYRIGHT HOLDER OR CONTRIBUTORS BE", "EXAMPLE LABS BE")
    rows = [("BSD-3-Clause", bsd)]
    for file, name in (("GPL-2", "GPL-2.0-only"), ("LGPL-2.1", "LGPL-2.1-only")):
        with open(f"/usr/share/common-licenses/{file}", encoding="utf-8") as f:
            text, found = re.subn(r"51 Franklin Street,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307", f.read())
        assert found
        rows.append((name, text))
    assert "EXAMPLE LABS BE" in bsd
    assert [r.whole for r in find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).orderBy("doc_id").collect()] == sorted(r[0] for r in rows)


def test_every_document_gets_a_row(spark, data_root):
    rows = document_licenses(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 1000 and any(r.licenses for r in rows)
