from __future__ import annotations

from hourglass.llm import licenses
from tests.llm.conftest import documents


def test_whole_texts_and_notices(spark, odd_docs, no_docs):
    text = "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + licenses.MIT_TERMS
    rows = [(1, text.upper(), "s"), (2, text.replace("sublicense", "sub-license").replace("\n", "\n\n  "), "s"), (3, text + " And more.", "s"),
            (4, "Some prose.\nlicensed under the apache licence, version 2.0\nReleased under the MIT license", "s"), (5, None, "s"), (5, "", "s"),
            (6, text.replace("without restriction", "with restriction"), "s")]
    found = sorted((r["id"], r["license"], r["notices"]) for r in licenses.scan(documents(spark, rows)).fillna("").collect())
    assert found == [(1, "MIT", []), (2, "MIT", []), (3, "", []), (4, "", ["Apache-2.0", "MIT"]), (5, "", []), (5, "", []), (6, "", [])]
    assert licenses.scan(odd_docs).count() == odd_docs.count() and licenses.scan(no_docs).count() == 0


MIT = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC = """ISC License

Copyright 2004-2010 Somebody, Inc.
All rights reserved.

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""


def licenses_of(spark, texts):
    found = licenses.scan(documents(spark, [(i, text, "s") for i, text in enumerate(texts)]))
    return [r["license"] for r in found.orderBy("id").collect()]


def test_line_breaks_and_holders_do_not_matter(spark):
    for text, license in ((MIT, "MIT"), (ISC, "ISC")):
        holder = text.split("\n")[2]
        title, terms = text.split(holder)
        texts = [text, " ".join(text.split()), title + holder + "\n" + "\n".join(terms.split()), text.replace(holder, "Copyright The Authors of Something\n"),
                 text.replace(holder, "© Somebody"), text.replace(holder, "(c) 2020 Somebody"), text.replace("copyright notice", "notice")]
        assert licenses_of(spark, texts) == [license] * 6 + [None]


def test_common_licenses_are_known(spark):
    files = sorted(licenses.TEXTS.glob("*.txt"))
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense",
            "CC0-1.0"} <= {file.stem for file in files}
    assert licenses_of(spark, [file.read_text() for file in files]) == [file.stem for file in files]
    assert licenses_of(spark, [" ".join(file.read_text().split()) for file in files]) == [file.stem for file in files]
    bsd = (licenses.TEXTS / "BSD-3-Clause.txt").read_text()
    named = "Copyright (c) 2011, Somebody\n\n" + bsd.replace("the copyright holder nor", "Somebody nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    gpl = (licenses.TEXTS / "GPL-2.0-only.txt").read_text()
    assert licenses_of(spark, ["BSD 3-Clause License\n\n" + named, gpl[:gpl.index("How to Apply")], bsd.replace("must retain", "may drop")]) == ["BSD-3-Clause", "GPL-2.0-only", None]


def test_standard_notices(spark):
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    texts = [f"#!/bin/sh\n#\n{header}\n#\necho", 'x\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not', "This project is licensed under the GNU General Public License, version 2.",
             "// SPDX-License-Identifier: BSD-3-Clause\nint x;", "Released under CC BY 4.0.\nmore", "No license at all."]
    found = licenses.scan(documents(spark, [(i, text, "s") for i, text in enumerate(texts)])).orderBy("id").collect()
    assert [r["notices"] for r in found] == [["GPL-3.0-or-later"], ["Apache-2.0"], ["GPL-2.0-only"], ["BSD-3-Clause"], ["CC-BY-4.0"], []]
