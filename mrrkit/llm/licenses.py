"""Finding licence notices in documents.

All licence templates go into one generalised suffix automaton over words.  A
document's words are streamed through it, which gives at each word the longest
run of words ending there that is in some template (matching statistics).  Long
runs that follow one another in both the document and a template are chained
into spans; a template is found where its spans cover enough of it and hold the words
that decide, such as the version.  Phrases that name a licence by themselves are read off the same automaton, wherever they stand.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.texts import map_texts
from mrrkit.llm.words import words_of

#: Phrases that name a licence or a claim by themselves, with its label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


class Notice(NamedTuple):
    """A template, and what tells its licence from others that use nearly the same words."""

    text: str
    #: Phrases that must stand in the found span, such as the version.
    needs: tuple[str, ...] = ()
    #: Words that make it another licence.
    never: tuple[str, ...] = ()


def _gnu(name: str, version: str, never: tuple[str, ...] = ()) -> list[Notice]:
    """The short and the long notice of a GNU licence."""
    return [
        Notice(f"licensed under the GNU {name}, version {version}", (f"version {version}",), never),
        Notice("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               f"{name} as published by the Free Software Foundation, either version {version} of the License, "
               "or (at your option) any later version", (f"version {version}",), never),
    ]


def _creative_commons(terms: str, never: tuple[str, ...]) -> list[Notice]:
    return [Notice(f"This work is licensed under a Creative Commons {terms} 4.0 International License", (terms, "4.0"), never)]


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met")

#: Customary notices of common licences, by label.
TEMPLATES = {
    "agpl-3.0": _gnu("Affero General Public License", "3"),
    "apache-2.0": [
        Notice("Licensed under the Apache License, Version 2.0", ("version 2.0",)),
        Notice("you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ],
    "bsd": [Notice(_BSD)],
    "cc": [
        Notice("Licensed under CC BY 4.0"),
        *_creative_commons("Attribution", ("noncommercial", "sharealike", "noderivatives", "noderivs")),
    ],
    "cc-by-nc-4.0": _creative_commons("Attribution-NonCommercial", ("sharealike", "noderivatives", "noderivs")),
    "cc-by-nc-nd-4.0": _creative_commons("Attribution-NonCommercial-NoDerivatives", ()),
    "cc-by-nc-sa-4.0": _creative_commons("Attribution-NonCommercial-ShareAlike", ()),
    "cc-by-nd-4.0": _creative_commons("Attribution-NoDerivatives", ()),
    "cc-by-sa-4.0": _creative_commons("Attribution-ShareAlike", ()),
    "gpl-2.0": _gnu("General Public License", "2", ("lesser", "library", "affero")),
    "gpl-3.0": _gnu("General Public License", "3", ("lesser", "library", "affero")),
    "isc": [
        Notice("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
               "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ],
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1"),
    "lgpl-3.0": _gnu("Lesser General Public License", "3"),
    "mit": [
        Notice("Licensed under the MIT License", ("mit",)),
        Notice("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
               "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ],
    "mpl-2.0": [
        Notice("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("v. 2.0",)),
    ],
}

#: Words that a run must have to be chained, and that may lie between chained runs.
RUN_WORDS, GAP_WORDS = 3, 4
#: The share of a template's words that its spans must cover.
COVERAGE = 0.7

SPANS = "array<struct<label:string,first_word:long,last_word:long,coverage:double>>"


class SuffixAutomaton:
    """All runs of words of several texts; a state's ``ends`` are where its runs end, as (text, word)."""

    def __init__(self, texts: list[list[bytes]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(texts):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _add(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.step) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached by ``word``, parted from longer runs that do not end alike."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new


class NoticeFinder:
    def __init__(self, phrases: dict[str, str], templates: dict[str, list[Notice]]):
        named = [(label, notice) for label, notices in templates.items() for notice in notices]
        self.labels = [label for label, _ in named]
        self.templates = [words_of(notice.text.encode()) for _, notice in named]
        self.needs = [[words_of(p.encode()) for p in notice.needs] for _, notice in named]
        self.never = [{w.encode() for w in notice.never} for _, notice in named]
        keys = [(words_of(p.encode()), label) for p, label in phrases.items()]
        self.automaton = a = SuffixAutomaton([*self.templates, *(words for words, _ in keys)])
        self.vocabulary = set(a.step[0])
        own = defaultdict(list)
        for words, label in keys:
            state = 0
            for word in words:
                state = a.step[state][word]
            own[state].append((len(words), label))
        # A run in a state ends with every phrase of the states it links to.
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in a.step]
        for state in sorted(range(1, len(a.step)), key=a.length.__getitem__):
            self.phrases[state] = own[state] + self.phrases[a.link[state]]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[dict]]:
        """Phrases as (label, first word), and the spans of templates."""
        step, link, length, vocabulary = self.automaton.step, self.automaton.link, self.automaton.length, self.vocabulary
        found, runs = [], []
        state = size = 0
        before = -2
        for at in [i for i, w in enumerate(words) if w in vocabulary]:
            if at != before + 1 and size:
                if size >= RUN_WORDS:
                    runs.append((before, size, state))
                state = size = 0
            word = words[at]
            if word not in step[state]:
                if size >= RUN_WORDS:
                    runs.append((before, size, state))
                while word not in step[state]:
                    state = link[state]
                size = length[state]
            state, size, before = step[state][word], size + 1, at
            for n, label in self.phrases[state]:
                if n <= size:
                    found.append((label, at - n + 1))
        if size >= RUN_WORDS:
            runs.append((before, size, state))
        return found, [
            {"label": self.labels[number], "first_word": a, "last_word": b, "coverage": coverage}
            for number, a, b, coverage in self._chained(runs) if self._decided(number, words, a, b)
        ]

    def _decided(self, number: int, words: list[bytes], first: int, last: int) -> bool:
        """Whether a span, with the few words after it, names this template's licence and no other."""
        span = words[first : last + 1 + GAP_WORDS]
        return self.never[number].isdisjoint(words[first : last + 1]) and all(
            any(span[i : i + len(phrase)] == phrase for i in range(len(span))) for phrase in self.needs[number]
        )

    def _chained(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Chain runs, given by their last word, that keep a template's order with small gaps.

        Returns template, first and last word, and the share of the template that is covered.

        A run may stand in many places of a template.  In each it continues the chain with which it covers
        most, and leaves that chain open for its other places and for later runs.
        """
        chains: dict[int, list[list[int]]] = defaultdict(list)  # first and last word, words covered
        # By template and last template word: last word, words covered and chain.
        reached: dict[tuple[int, int], list[tuple[int, int, list[int]]]] = defaultdict(list)
        for last, size, state in runs:
            # Runs start one after another, so no later run goes on from before this word either.
            since = last - size - GAP_WORDS
            for number, end in sorted(self.automaton.ends[state]):
                if number >= len(self.templates):
                    continue
                covered, chain = size, None
                for before in range(max(0, end - size - GAP_WORDS), end):
                    for at, had, earlier in reached.get((number, before), ()):
                        having = had + min(size, end - before, last - at)
                        if since <= at < last and having > covered:
                            covered, chain = having, earlier
                if chain is None:
                    chain = [last - size + 1, last, size]
                    chains[number].append(chain)
                elif covered > chain[2]:
                    chain[1:] = last, covered
                reached[number, end] = [r for r in reached[number, end] if r[0] >= since] + [(last, covered, chain)]
        return [
            (number, a, b, covered / len(self.templates[number]))
            for number, found in sorted(chains.items())
            for a, b, covered in found
            if covered >= COVERAGE * len(self.templates[number])
        ]


def find_notices(
    docs: DataFrame, text: str = "text",
    phrases: dict[str, str] = PHRASES, templates: dict[str, list[Notice]] = TEMPLATES,
) -> DataFrame:
    """Replace each text by ``n_words``, ``phrases`` (label, first_word) and ``notices`` (covered template spans).

    Null and empty texts have no words and no notices.  Overlapping places all count.
    """

    def make():
        finder = NoticeFinder(phrases, templates)

        def work(texts: list[bytes]) -> list[list]:
            words = [words_of(t) for t in texts]
            found = [finder.scan(w) for w in words]
            named = [[{"label": label, "first_word": at} for label, at in f[0]] for f in found]
            return [[len(w) for w in words], named, [f[1] for f in found]]

        return work

    fields = f"n_words long, phrases array<struct<label:string,first_word:long>>, notices {SPANS}"
    return map_texts(docs, text, make, fields)


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents name a licence, and which licences' notices they hold.

    The score is the best coverage of a template, and 1 where a phrase names a licence.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")

    def listed(*labels):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")

    base, more = (F.transform(c, lambda p: p.label) for c in ("phrases", "notices"))
    places = F.transform("phrases", lambda p: p.first_word)
    best = F.array_max(F.transform("notices", lambda n: n.coverage))
    return find_notices(docs).select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(base, more).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(F.coalesce(best, F.lit(0.0)), F.lit(1.0))).alias("score"),
    )
