"""Licence wording, found with templates that allow for optional and replaceable parts.

A template is text with markup: ``[[ ... ]]`` may be missing, ``<<name 0-8>>``
stands for so many words of any kind.  All other words must stand in the
scanned text exactly and in order; case, punctuation and white space don't
count.  Each template is compiled into an automaton over words whose states
are the bits of one number, so a step is a few operations on it.  An automaton
starts only where the first two words of its template stand.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.text_arrays import find_words, mix, slices, utf8

# Short phrases that name a licence.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# What the BSD licences have in common: two conditions and the disclaimer.
_BSD_CONDITIONS = """redistribution and use in source and binary forms with or without modification are permitted provided that
    the following conditions are met [[1]] redistributions of source code must retain the above copyright notice
    this list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the
    above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials
    provided with the distribution"""
_BSD_ADVERTISING = """[[3]] all advertising materials mentioning features or use of this software must display the
    following acknowledgement this product includes software developed by <<holder 1-20>>"""
_BSD_NAMES = """[[3]] [[4]] neither the name of <<holder 1-12>> nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission"""
_BSD_DISCLAIMER = """this software is provided by <<holder 1-12>> as is and any express or implied warranties including but not
    limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall
    <<holder 1-12>> be liable for any direct indirect incidental special exemplary or consequential damages including but not
    limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused
    and on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in
    any way out of the use of this software even if advised of the possibility of such damage"""

# Notices that name a licence, and whole licence texts from the first word of the grant to the last of the disclaimer.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "cc-by-nc": "cc by nc [[<<version 1-2>>]]",
    "cc-by-sa": "cc by sa [[<<version 1-2>>]]",
    "gpl-3.0": "gnu general public license [[as published by the free software foundation either]] version 3",
    "gpl-2.0": "gnu general public license [[as published by the free software foundation either]] version 2",
    "bsd-2-clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}",
    "bsd-4-clause": f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_NAMES} {_BSD_DISCLAIMER}",
    "isc": """permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies the software is
        provided as is and <<holder 1-12>> disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness in no event shall <<holder 1-12>> be liable for any special direct indirect
        or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of
        contract negligence or other tortious action arising out of or in connection with the use or performance of this
        software""",
    "mit": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the rights
        to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to
        whom the software is furnished to do so subject to the following conditions the above copyright notice and this
        permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of the
        software the software is provided as is without warranty of any kind express or implied including but not limited to
        the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall
        <<holder 1-12>> be liable for any claim damages or other liability whether in an action of contract tort or otherwise
        arising from out of or in connection with the software or the use or other dealings in the software""",
    "zlib": """this software is provided as is without any express or implied warranty in no event will <<holder 1-12>> be held
        liable for any damages arising from the use of this software permission is granted to anyone to use this software for
        any purpose including commercial applications and to alter it and redistribute it freely subject to the following
        restrictions [[1]] the origin of this software must not be misrepresented you must not claim that you wrote the
        original software if you use this software in a product an acknowledgment in the product documentation would be
        appreciated but is not required [[2]] altered source versions must be plainly marked as such and must not be
        misrepresented as being the original software [[3]] this notice may not be removed or altered from any source
        distribution""",
}

_MARKUP = re.compile(r"\[\[|\]\]|<<\w+ (\d+)-(\d+)>>|[^\s\[\]<>]+")


class TokenAutomaton:
    """Bit ``k`` of a state says that the next word may be the template's ``k``-th."""

    def __init__(self, template: str) -> None:
        self.words: dict[bytes, int] = {}
        self.any, self.skips, opened, size = 0, [], [], 0
        first: list[bytes] = []
        for part in _MARKUP.finditer(template.lower()):
            if part[0] == "[[":
                opened.append(size)
            elif part[0] == "]]":
                self.skips.append((opened.pop(), size))
            elif part[1]:
                least, most = int(part[1]), int(part[2])
                self.any |= ((1 << most) - 1) << size
                self.skips += [(size + k, size + most) for k in range(least, most)]
                size += most
            else:
                word = part[0].encode()
                self.words[word] = self.words.get(word, 0) | 1 << size
                if size == len(first) < 2 and not opened:
                    first.append(word)
                size += 1
        if len(first) < 2:
            raise ValueError(f"a template must begin with two fixed words: {template!r}")
        self.first, self.last = (first[0], first[1]), 1 << size
        self.skips.sort()

    def _skipped(self, state: int) -> int:
        for start, end in self.skips:
            if state >> start & 1:
                state |= 1 << end
        return state

    def match(self, words: Callable[[int], bytes | None], start: int) -> int | None:
        """The word after the longest match that begins at ``start``."""
        state, at, found = self._skipped(1), start, None
        while state:
            if state & self.last:
                found = at
            word = words(at)
            if word is None:
                break
            state = self._skipped((state & (self.words.get(word, 0) | self.any)) << 1)
            at += 1
        return found


def _scan(templates: Mapping[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, TokenAutomaton(text)) for label, text in templates.items()]
        starts: dict[int, list[tuple[str, TokenAutomaton]]] = {}
        for label, automaton in automata:
            sample = find_words(*utf8(pa.array([b" ".join(automaton.first).decode()])))
            starts.setdefault(int(_pairs(sample.hash)[0]), []).append((label, automaton))
        known = np.array(list(starts), np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = utf8(part.column("text"))
                words = find_words(data, offsets)
                pairs, row = _pairs(words.hash), words.row
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for at in np.flatnonzero(np.isin(pairs, known)).tolist():
                    begin, end = words.first[row[at]], words.first[row[at] + 1]
                    word = lambda k: data[words.start[k]:words.end[k]].tobytes().lower() if k < end else None
                    for label, automaton in starts[int(pairs[at])]:
                        after = automaton.match(word, at)
                        if after is not None:
                            found[row[at]].append({"label": label, "first_word": at - begin, "n_words": after - at})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)), pa.array(found, _MATCHES)],
                    ["doc_id", "n_words", "matches"])

    return scan


def _pairs(codes: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one."""
    return mix(codes[:-1] * np.uint64(3) + codes[1:])


_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))


def find_licences(docs: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words`` and ``matches``.

    A match has the template's ``label``, its ``first_word`` (from 0) and its
    number of words, the longest that the template allows there; matches may
    overlap.  Null texts count as empty.  Repeated rows get a result each;
    other columns are ignored; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scan(templates), (
        f"doc_id {id_type}, n_words long, matches array<struct<label: string, first_word: long, n_words: long>>"))
