"""Whole licence texts, and how small changes to them are refused."""

from __future__ import annotations

import re

import pytest

from ledgerflow.llm import jobs, licences

# The MIT and the three-clause BSD licence as they are printed.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""
NAMES = BSD[BSD.index("3. Neither"):BSD.index("THIS SOFTWARE")]
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the Example Project. 4."""


@pytest.mark.parametrize("text,label", [
    (MIT, "mit"), ("(c) 2024 Somebody\n" + MIT.upper() + "\nmore text", "mit"), (MIT.replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "EXAMPLE LTD"), "mit"),
    (BSD, "bsd-3-clause"), (BSD.replace(NAMES, ""), "bsd-2-clause"), (BSD.replace("3. Neither", ADVERTISING + " Neither"), "bsd-4-clause"),
    # a restriction is added, a clause or the disclaimer changed, or the end is missing
    (MIT.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED"), None),
    (MIT.replace("WITHOUT WARRANTY OF ANY KIND", "WITH A WARRANTY OF ONE YEAR"), None), (MIT.replace("free of charge", "for a fee"), None),
    (MIT[:-30], None), (BSD.replace("must retain", "may drop"), None), (BSD.replace("ARE DISCLAIMED", "ARE GIVEN"), None)])
def test_whole_texts_only(table, text, label):
    found = licences.find_licences(table([(1, text)]), licences.TEMPLATES).first()
    assert [match.label for match in found.matches] == ([label] if label else [])


def test_columns_of_the_job(spark, table, odd, scratch):
    rows = [(100, "x CC BY 4.0, all rights reserved. cc-by"), (101, MIT), (102, "cc by nc 4.0")]
    table(rows).union(odd).write.parquet(scratch + "/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.licence_labels(spark, scratch).where("doc_id >= 100 or doc_id <= 3").collect()}
    words = len(re.findall(r"\w+", MIT))
    assert found == {
        1: (0, 0, None, None, "", "", 0.0), 2: (0, 0, None, None, "", "", 0.0), 3: (0, 0, None, None, "", "", 0.0),
        100: (10, 3, 1, 8, "cc-by,reserved", "cc-by,reserved", 0.3), 101: (words, 0, None, None, "", "mit", 1.0),
        102: (5, 1, 0, 0, "cc-by", "cc-by,cc-by-nc", 1.0)}
    table([]).write.parquet(scratch + "/empty/documents.parquet")
    assert jobs.licence_labels(spark, scratch + "/empty").count() == 0
