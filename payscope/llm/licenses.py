"""Licence notices found by matching templates with optional and replaceable regions.

A template is written as plain wording with markup::

    <<beginOptional>>text that may be missing<<endOptional>>
    <<var;words=1-4>>            one to four words of any kind

It is compiled into an automaton over words, so punctuation, case and line
breaks do not matter while every mandatory word must be there, in order.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame

from payscope.llm.common import ALNUM_LOWER, text_columns

#: Label by phrase. Each phrase counts wherever its words stand one after another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

MIT_GRANT = (
    "permission is hereby granted, free of charge, to any person obtaining a copy of this <<var;words=1-4>> and "
    "associated documentation files <<beginOptional>>(the <<var;words=1-4>>)<<endOptional>>, to deal in the "
    "<<var;words=1-4>> without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the <<var;words=1-4>>, and to permit persons to whom the "
    "<<var;words=1-4>> is furnished to do so, subject to the following conditions: the above copyright notice and "
    "this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all "
    "copies or substantial portions of the <<var;words=1-4>>. ")
MIT_WARRANTY = (
    "the <<var;words=1-4>> is provided as is, without warranty of any kind, express or implied, including but not "
    "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. in no event "
    "shall <<var;words=1-12>> be liable for any claim, damages or other liability, whether in an action of contract, "
    "tort or otherwise, arising from, out of or in connection with the <<var;words=1-4>> or the use or other dealings "
    "in the <<var;words=1-4>>")
BSD_GRANT = (
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: <<beginOptional>>1<<endOptional>> redistributions of source code must retain the "
    "above copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2<<endOptional>> "
    "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_NAMES = (
    "<<beginOptional>>3<<endOptional>> neither the name of <<var;words=1-20>> may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")
BSD_WARRANTY = (
    "this software is provided by <<var;words=1-20>> as is and any express or implied warranties, including, but not "
    "limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. in no "
    "event shall <<var;words=1-20>> be liable for any direct, indirect, incidental, special, exemplary, or "
    "consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, "
    "data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, "
    "strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, "
    "even if advised of the possibility of such damage")
ISC = (
    "permission to use, copy, modify, <<beginOptional>>and<<endOptional>><<beginOptional>>/or<<endOptional>> distribute "
    "this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and "
    "this permission notice appear in all copies. the software is provided as is and <<var;words=1-12>> disclaims all "
    "warranties with regard to this software including all implied warranties of merchantability and fitness. in no "
    "event shall <<var;words=1-12>> be liable for any special, direct, indirect, or consequential damages or any damages "
    "whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other "
    "tortious action, arising out of or in connection with the use or performance of this software")


def gnu_notices() -> list[tuple[str, str]]:
    """Short and standard notices of the GNU licences, by version."""
    found = []
    for label, kind, versions in (("gpl", "", "23"), ("lgpl", "Lesser ", ("2.1", "3")), ("lgpl", "Library ", "2"),
                                  ("agpl", "Affero ", "3")):
        for version in versions:
            name = f"{label}-{version if '.' in version else version + '.0'}"
            zero = "" if "." in version else "<<beginOptional>>.0<<endOptional>>"
            for number in (f"<<beginOptional>>version<<endOptional>> {version}{zero}", f"v{version}{zero}"):
                full = f"the GNU {kind}General Public License"
                if name != "gpl-3.0" or number[0] == "v":
                    found.append((name, f"licensed under {full} {number}"))
                found.append((name, f"under the terms of {full} {number}"))
            found.append((name, f"under the terms of {full} as published by the Free Software Foundation; "
                                f"<<beginOptional>>either<<endOptional>> version {version}{zero} of the License"))
    return found


def creative_commons_notices() -> list[tuple[str, str]]:
    """Short notices of the Creative Commons licences, by version."""
    kinds = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
             "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
             "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
    found = [("cc0-1.0", f"{start} CC0{version}") for start in ("licensed under", "released under", "dedicated under")
             for version in (" <<beginOptional>>1.0<<endOptional>>",)]
    for kind, name in kinds.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            if (kind, version) != ("by-nc", "4.0"):
                found.append((f"cc-{kind}-{version}", f"licensed under <<beginOptional>>a<<endOptional>> CC {kind} {version}"
                                                      "<<beginOptional>> license<<endOptional>>"))
            found.append((f"cc-{kind}-{version}", "licensed under a Creative Commons "
                          f"{name} {version} <<beginOptional>>International<<endOptional>>"
                          "<<beginOptional>>Unported<<endOptional>><<beginOptional>>Generic<<endOptional>> License"))
    return found


#: Label and notice wording: the short notices that point to a licence, and the whole text of short licences.
TEMPLATES = [
    ("apache-2.0", "licensed under <<beginOptional>>the<<endOptional>> Apache License"
                   "<<beginOptional>>, Version<<endOptional>> 2.0"),
    ("cc-by-nc-4.0", "licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0"
                     "<<beginOptional>> license<<endOptional>>"),
    ("gpl-3.0", "licensed under the GNU General Public License<<beginOptional>>, version"
                "<<endOptional>> 3<<beginOptional>>.0<<endOptional>>"),
    ("mit", "released under the MIT License"),
    ("mit", "licensed under the MIT License"),
    ("mit", MIT_GRANT + MIT_WARRANTY),
    ("json", MIT_GRANT + "the software shall be used for good, not evil. " + MIT_WARRANTY),
    ("bsd-2-clause", BSD_GRANT + BSD_WARRANTY),
    ("bsd-3-clause", BSD_GRANT + BSD_NAMES + BSD_WARRANTY),
    ("isc", ISC),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2.0", "licensed under the Mozilla Public License<<beginOptional>>, version<<endOptional>> 2.0"),
    *gnu_notices(),
    *creative_commons_notices(),
    ("copyright-notice", "copyright <<beginOptional>>(c)<<endOptional>> <<var;words=1-8>> "
                         "all rights reserved"),
]

MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+)-(\d+))>>")
ANY = None  # the transition that takes every word


def to_words(text: bytes) -> list[bytes]:
    """Words in lower case: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(ALNUM_LOWER).split()


class Automaton:
    """States and transitions of a template; state 0 is the start."""

    def __init__(self, template: str):
        self.next: dict[int, dict] = defaultdict(lambda: defaultdict(set))  # state, word: states
        self.skip: dict[int, set[int]] = defaultdict(set)  # transitions that take no word
        state, opened, at = 0, [], 0
        self.size = 1
        for mark in [*MARKUP.finditer(template), None]:
            for word in to_words(template[at:mark.start() if mark else None].encode()):
                state = self._step(state, word)
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(state)
            elif mark[1] == "endOptional":
                self.skip[opened.pop()].add(state)
            else:
                least, most, before = int(mark[2]), int(mark[3]), []
                for n in range(most):
                    if n >= least:
                        before.append(state)
                    state = self._step(state, ANY)
                for earlier in before:
                    self.skip[earlier].add(state)
        if opened:
            raise ValueError("an optional region is not closed")
        self.end = state
        self.first = {w for s in self._reach({0}) for w in self.next[s]}
        if ANY in self.first or self.end in self._reach({0}):
            raise ValueError("a template must start with a fixed word")

    def _step(self, state: int, word: bytes | None) -> int:
        self.next[state][word].add(self.size)
        self.size += 1
        return self.size - 1

    def _reach(self, states: set[int]) -> set[int]:
        """The states and all that follow from them without a word."""
        found, todo = set(states), list(states)
        while todo:
            more = self.skip[todo.pop()] - found
            found |= more
            todo += more
        return found

    def match(self, words: list[bytes], at: int) -> int:
        """The end of the longest match that starts at ``at``, or -1."""
        states, end = self._reach({0}), -1
        while states and at < len(words):
            word = words[at]
            states = self._reach({t for s in states for key in (word, ANY)
                                  for t in self.next[s].get(key, ())})
            at += 1
            if self.end in states:
                end = at
        return end


def places(words: list[bytes], joined: bytes, phrase: bytes) -> list[int]:
    """Word positions at which ``phrase`` starts; ``joined`` is b' a b c ' for those words."""
    found, at, seen, word = [], joined.find(phrase), 0, 0
    while at >= 0:
        word += joined.count(b" ", seen, at)
        seen = at
        found.append(word)
        at = joined.find(phrase, at + 1)
    return found


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence phrases and notices of every whole text, one row per document.

    Returns ``doc_id, n_words, n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest start of a phrase, else null),
    ``base_labels``, ``labels`` (phrases and templates), ``score`` (1 where a
    whole notice matches, 0.5 for phrases alone, else 0) and ``notices``, the
    matched templates with the word positions they cover. A null or empty
    text has no words and no labels.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates

    def make():
        fixed = [(b" " + b" ".join(to_words(p.encode())) + b" ", label) for p, label in phrases.items()]
        automata = defaultdict(list)  # by the words they may start with
        for label, template in templates:
            automaton = Automaton(template)
            for first in automaton.first:
                automata[first].append((automaton, label))

        def one(text: bytes):
            words = to_words(text)
            joined = b" " + b" ".join(words) + b" "
            starts, base, notices = [], set(), []
            for phrase, label in fixed:
                if at := places(words, joined, phrase):
                    starts += at
                    base.add(label)
            for first, starting in automata.items():
                for at in places(words, joined, b" " + first + b" "):
                    for automaton, label in starting:
                        if (end := automaton.match(words, at)) > 0:
                            notices.append({"label": label, "start": at, "end": end})
            notices.sort(key=lambda n: (n["start"], n["end"], n["label"]))
            labels = base | {n["label"] for n in notices}
            return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(labels)),
                    1.0 if notices else 0.5 if base else 0.0, notices)

        return lambda texts: list(zip(*map(one, texts), strict=True))

    return text_columns(docs, ["doc_id"], (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, notices array<struct<label: string, start: long, end: long>>"),
        make)
