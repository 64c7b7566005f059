"""Licences recognised in short notices and in full texts."""

from itertools import product
from re import _parser

from sitecost.llm.licences import HINT, KNOWN, find_licences, scan_licences

MIT = """Copyright (c) 2020 A. Person. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.
"""

APACHE = """Copyright 2020 A. Person

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""

BSD_2 = """Copyright (c) 2020, A. Person
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_3 = BSD_2.replace(
    "THIS SOFTWARE IS",
    """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS""",
)


def names(text):
    return [f["licence"] for f in find_licences(text)]


def test_full_text_is_one_finding():
    found = find_licences("Some words before.\n" + MIT + "\nAnd after.")
    assert [f["licence"] for f in found] == ["MIT"]
    assert found[0]["sentences"] == ["copyright-line", "all-rights-reserved", "mit-grant", "mit-condition", "mit-warranty"]
    assert found[0]["start"] == len("Some words before.\n")


def test_standard_texts_are_found_whole():
    for licence, text in [("Apache-2.0", APACHE.split("\n\n", 1)[1]), ("BSD-2-Clause", BSD_2), ("BSD-3-Clause", BSD_3)]:
        for mark in ("", "# ", " * ", "// "):
            marked = "".join(f"{mark}{line}".rstrip() + "\n" for line in text.splitlines())
            found = find_licences(marked)
            assert [f["licence"] for f in found] == [licence], mark
            assert marked[found[0]["end"] :].strip() == "" and found[0]["start"] == 0
    assert names("# " + APACHE.replace("\n", "\n# ")) == ["Apache-2.0"]
    assert names(APACHE.replace(";\n", "; ")) == ["Apache-2.0"]
    assert names("Apache License\n    Version 2.0, January 2004\n") == ["Apache-2.0"]
    assert names("Released under the GNU General Public License, version 2. More text.") == ["GPL-2.0"]


def examples(parsed):
    """Texts that a parsed pattern matches, with each alternative and each optional part present and absent."""
    found = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            choices = [chr(value)]
        elif kind == "BRANCH":
            choices = [text for part in value[1] for text in examples(part)]
        elif kind == "SUBPATTERN":
            choices = examples(value[3])
        elif kind == "MAX_REPEAT":
            least, most, part = value
            choices = [text * n for n in {least, min(most, least + 1)} for text in (examples(part) if n else [""])]
        elif kind == "IN":
            choices = [chr(v) if str(k) == "LITERAL" else "1" if str(k) == "CATEGORY" else chr(v[0]) for k, v in value]
        else:
            assert kind == "ANY"
            choices = ["x"]
        found = [a + b for a, b in product(found, dict.fromkeys(choices))]
    return found


def test_every_known_sentence_passes_the_quick_look():
    for name, pattern in KNOWN.items():
        for text in examples(_parser.parse(pattern.pattern)):
            assert pattern.fullmatch(text), (name, text)
            assert HINT.search(text), (name, text)


def test_short_names_are_found():
    assert names("Released under the GPL v3.") == ["GPL-3.0"]
    assert names("Distributed under the GNU GPL, version 2.") == ["GPL-2.0"]
    assert names("Available under CC BY 4.0.") == ["CC-BY"]
    assert names("Available under Creative\nCommons Attribution 4.0.") == ["CC-BY"]


def test_notices():
    assert names("Text.\nReleased under the MIT License.") == ["MIT"]
    assert names("Licensed under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert names("This work is licensed under the GNU General Public License, version 3.\nX") == ["GPL-3.0"]
    assert names("Licensed under CC BY-NC 4.0.") == ["CC-BY-NC"]
    assert names("A line.\nAll rights reserved.\nB line.") == ["all rights reserved"]
    assert names("// SPDX-License-Identifier: BSD-2-Clause\ncode") == ["BSD-2-Clause"]


def test_other_texts_have_none():
    for text in (None, "", "She has a driving license.", "Copyright is a right.", "word " * 100_000, "license " * 50_000, "license\n" + " " * 100_000 + "x", "License A\n" * 20_000):
        assert names(text) == []


def test_rows(spark):
    docs = spark.createDataFrame([(1, MIT, "x"), (1, MIT, "y"), (None, None, None)], "doc_id bigint, text string, licences string")
    got = scan_licences(docs).collect()
    assert sorted((r.doc_id or 0, r.licences) for r in got) == [(0, []), (1, ["MIT"]), (1, ["MIT"])]
    assert scan_licences(docs.limit(0)).collect() == []
