"""Find license wording with templates that allow what licenses allow to vary.

A template is plain wording with two kinds of markup: ``[words]`` may be left out and ``<n>`` stands
for up to n words of any kind (names, years).  It is compiled into an automaton over words; a text
matches where the automaton accepts, so every mandatory word must stand there exactly, in order.

Documents are judged one by one.  Most have none of a template's fixed wording and are done after a
substring search; the automaton runs on the rest.  Null texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose mere presence names a license.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: How sure a label is: the whole license stands there, a notice places the text under it, or it is merely named or begun.
WHOLE, NOTICE, HINT = 1.0, 0.75, 0.5

MIT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
       "documentation files [the software] to deal in the software without restriction including without limitation the "
       "rights to use copy modify merge publish distribute sublicense and or sell copies of the software")
BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
ISC = "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted"

#: Label, wording and score; several templates may share a label.  The long licenses are in ``license_texts``.
TEMPLATES = (
    ("mit", MIT + " and to permit persons to whom the software is furnished to do so subject to the following conditions the above "
            "copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial "
            "portions of the software the software is provided as is without warranty of any kind express or implied including but not "
            "limited to the warranties of merchantability fitness for a particular purpose and [noninfringement] [non infringement] in no "
            "event shall <12> be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising "
            "from out of or in connection with the software or the use or other dealings in the software", WHOLE),
    ("bsd", BSD + " [1] [a] redistributions of source code must retain the above copyright notice this list of conditions and the following "
            "disclaimer [2] [b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
            "following disclaimer in the documentation and or other materials provided with the distribution [[3] [c] all advertising "
            "materials mentioning features or use of this software must display the following acknowledgement <30>] [[3] [4] [c] [d] neither "
            "the <12> nor the names of <8> may be used to endorse or promote products derived from this software without specific prior "
            "written permission] [[3] [4] [c] [d] the name <12> may not be used to endorse or promote products derived from this software "
            "without specific prior written permission] this software is provided by <12> as is and any express or implied warranties "
            "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in "
            "no event shall <12> be liable for any direct indirect incidental special exemplary or consequential damages including but not "
            "limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and "
            "on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way "
            "out of the use of this software even if advised of the possibility of such damage", WHOLE),
    ("isc", ISC + " provided that the above copyright notice and this permission notice appear in all copies the software is provided as is "
            "and <12> all warranties with regard to this software including all implied warranties of merchantability and fitness in no event "
            "shall <12> be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of "
            "use data or profits whether in an action of contract negligence or other tortious action arising out of or in connection with "
            "the use or performance of this software", WHOLE),
    ("mit", MIT, HINT),
    ("bsd", BSD, HINT),
    ("isc", ISC, HINT),
    ("mit", "[this <3> is] released under the [terms of the] mit license", NOTICE),
    ("apache-2", "licensed under the apache license version 2 [0] [the license you may not use this file except in compliance with the license]", NOTICE),
    *((label, f"under [the terms of] the gnu {name} [as published by the free software foundation] [either] version {version}", NOTICE)
      for label, name, version in (
          ("gpl-2", "general public license", "2"), ("gpl-3", "general public license", "3"), ("lgpl-2.1", "lesser general public license", "2 1"),
          ("lgpl-3", "lesser general public license", "3"), ("agpl-3", "affero general public license", "3"))),
    ("mpl-2", "[subject to] the terms of the mozilla public license [version] [v] 2 [0]", NOTICE),
    ("mpl-2", "licensed under the mozilla public license [version] [v] 2 [0]", NOTICE),
    ("cc-by-nc", "licensed under [a] cc by nc [4 0]", NOTICE),
    ("cc-by-nc", "licensed under [a] creative commons attribution noncommercial [<2>] [4 0] [international] license", NOTICE),
    ("cc-by-sa", "licensed under [a] [the] cc by sa [4 0]", NOTICE),
    ("cc-by-sa", "licensed under [a] [the] creative commons attribution sharealike [<2>] [international] license", NOTICE),
    ("cc-by-sa", "licensed under [a] [the] creative commons attribution share alike [<2>] [international] license", NOTICE),
    ("cc-by", "licensed under [a] creative commons attribution [4 0] [international] license", NOTICE),
    ("cc0", "under [the] [creative commons] cc0 [1 0] [universal]", NOTICE),
)

#: ASCII letters in lower case, digits and all bytes beyond ASCII make words; the rest separates them.
SEPARATE = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
ANY = None
#: Quotes, dashes and signs that typeset copies of a license have between its words.
TYPESET = re.compile("[\u00a0\u00a9\u00ab\u00ae\u00b7\u00bb\u2010-\u2015\u2018-\u201f\u2022\u2026]")
#: Numbers and letters in front of clauses, which copies change or leave out.
CLAUSE = re.compile(r"(?m)^\s*\(?(\d+(?:\.\d+)*|[a-z]|[ivx]+)[.)]+\s")


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(SEPARATE).split()


def all_templates() -> list[tuple[str, str, float]]:
    """``TEMPLATES`` and the whole terms of the long licenses, with optional clause numbers."""
    found = list(TEMPLATES)
    for file in sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda f: f.name):
        parts = [b" ".join(words_of(p)).decode() for p in CLAUSE.split(TYPESET.sub(" ", file.read_text("utf-8")))]
        found.append((file.name.removesuffix(".txt"), " ".join(f"[{p}]" if i % 2 else p for i, p in enumerate(parts)), WHOLE))
    return found


class Automaton:
    """States 0..n over words; ``arcs[state]`` are (word or ANY, next state), ``free[state]`` are moves without a word."""

    def __init__(self, template: str):
        self.arcs, self.free, opened = [[]], [[]], []
        for part in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", template):
            here = len(self.arcs) - 1
            if part == "[":
                opened.append(here)
            elif part == "]":
                self.free[opened.pop()].append(here)
            elif part[0] == "<":
                for i in range(int(part[1:-1])):
                    self._step(ANY)
                for i in range(int(part[1:-1])):
                    self.free[here + i].append(len(self.arcs) - 1)
            else:
                self._step(part.encode())
        # The beginning of the longest run of wording outside all markup: a text without it cannot match.
        flat = template
        while "[" in flat:
            flat = re.sub(r"\[[^\[\]]*\]", "|", flat)
        runs = [" ".join(r.split()) for r in re.split(r"\||<\d+>", flat)]
        self.fixed = b" " + " ".join(max(runs, key=len).split()[:12]).encode() + b" "
        self.start = self._closure({0})
        self.first = {word for s in self.start for word, _ in self.arcs[s]}

    def _step(self, word) -> None:
        self.arcs[-1].append((word, len(self.arcs)))
        self.arcs.append([])
        self.free.append([])

    def _closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def matches(self, words: list[bytes]) -> bool:
        for i, word in enumerate(words):
            if word in self.first or ANY in self.first:
                states, at = self.start, i
                while states:
                    if len(self.arcs) - 1 in states:
                        return True
                    if at == len(words):
                        break
                    states = self._closure({n for s in states for w, n in self.arcs[s] if w is ANY or w == words[at]})
                    at += 1
        return False


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Starts (in words) of a phrase in words joined, led and followed by single spaces."""
    at, words, counted = joined.find(phrase), 0, 0
    while at >= 0:
        words, counted = words + joined.count(b" ", counted, at), at
        yield words
        at = joined.find(phrase, at + 1)


def scan_text(text: str | None, automata) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = words_of(text or "")
    joined = b" " + b" ".join(words) + b" "
    found = {phrase: list(places(joined, b" " + phrase.encode() + b" ")) for phrase in PHRASES}
    starts = sorted(i for at in found.values() for i in at)
    base = {PHRASES[p] for p, at in found.items() if at}
    plain = words
    if text and TYPESET.search(text):
        plain = words_of(TYPESET.sub(" ", text))
        joined = b" " + b" ".join(plain) + b" "
    full = {(label, score) for label, a, score in automata if a.fixed in joined and a.matches(plain)}
    score = max([s for _, s in full] + [HINT if base else 0.0])
    ends = (starts[0], starts[-1]) if starts else (None, None)
    return len(words), len(starts), *ends, ",".join(sorted(base)), ",".join(sorted(base | {label for label, _ in full})), score


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=None) -> DataFrame:
    """One row per document: places of the phrases, their labels, all labels, and how sure they are.

    ``score`` is 1 when all terms of a license stand there, 0.75 when a notice places the text under
    one, 0.5 when a phrase merely names one or only its opening stands there, else 0.
    """
    templates = templates or all_templates()
    kinds = [("doc_id", "long"), ("n_words", "long"), ("n_base", "long"), ("first_word", "long"), ("last_word", "long"),
             ("base_labels", "string"), ("labels", "string"), ("score", "double")]
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, Automaton(t), score) for label, t, score in templates]
        for batch in batches:
            found = list(zip(*(scan_text(x.as_py(), automata) for x in batch.column(1)))) or [()] * 7
            columns = [pa.array(c, types[k]) for c, (_, k) in zip(found, kinds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [n for n, _ in kinds])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, ", ".join(f"{n} {k}" for n, k in kinds))
