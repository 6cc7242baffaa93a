"""Licence wording in documents, found with templates.

A template is licence text with marked regions: ``<<beginOptional>>`` to
``<<endOptional>>`` may be missing, and ``<<var;words=N>>`` stands for up to N
words of anyone's choice, such as a name or a year. Everything else is mandatory
and has to stand in the document word for word. Case, punctuation and line
breaks do not count.

There are templates of notices and grants, which name a licence, and of whole
licence texts, so that a text with a changed condition only counts as a grant.

Each template is compiled into an automaton over words, which is started
wherever a document has a word that the template can begin with.

Defined cases: null and empty texts hold no licence; a document may match
several templates; of several matches from one start the longest counts;
repeated rows are judged alike; all input columns pass through.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from shopledger.llm.licence_texts import LICENCES
from shopledger.llm.texts import annotate, letter_words

# Names of licences that count wherever they stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Grants and notices as they stand in files and pages, with their labels.
NOTICES = {
    "mit-notice": "Released under the <<beginOptional>>terms of the <<endOptional>>MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;words=20>> "
                 "to deal in <<var;words=4>> without restriction",
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0",
    "gpl-notice": "licensed under the <<beginOptional>>terms of the <<endOptional>>GNU General Public License"
                  "<<beginOptional>>, version <<var;words=2>><<endOptional>>",
    "gpl-grant": "redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                 "the Free Software Foundation",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "cc-by-nc-4.0-notice": "Licensed under <<beginOptional>>a Creative Commons <<endOptional>>CC BY-NC 4.0",
    "cc-notice": "licensed under a Creative Commons <<var;words=6>> License",
}
TEMPLATES = NOTICES | LICENCES

MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+))>>")


class Automaton:
    """The states of one template. From each state a word, or any word, leads on; optional regions can be jumped."""

    def __init__(self, template: str):
        self.word: list[bytes | None] = []  # the word that leads from state i to i + 1; None: any word
        jumps: dict[int, list[int]] = {}
        opened, at = [], 0
        for mark in [*MARKUP.finditer(template), None]:
            self.word += letter_words(template[at : mark.start() if mark else None].encode())
            if mark:
                at = mark.end()
                if mark[1] == "beginOptional":
                    opened.append(len(self.word))
                elif mark[1] == "endOptional":
                    jumps.setdefault(opened.pop(), []).append(len(self.word))
                else:
                    end = len(self.word) + int(mark[2])
                    for state in range(len(self.word), end):
                        jumps.setdefault(state, []).append(end)
                    self.word += [None] * int(mark[2])
        self.reach: list[frozenset[int]] = []  # states reached from i without a word
        for state in range(len(self.word) + 1):
            seen, todo = set(), [state]
            while todo:
                if (x := todo.pop()) not in seen:
                    seen.add(x)
                    todo += jumps.get(x, [])
            self.reach.append(frozenset(seen))
        self.end = len(self.word)
        self.first = {self.word[i] for i in self.reach[0] if i < self.end}

    def match(self, words: list[bytes], start: int) -> int:
        """Length of the longest accepted run of words from ``start``, or 0."""
        states, longest = self.reach[0], 0
        for i in range(start, len(words)):
            states = frozenset().union(*(
                self.reach[s + 1] for s in states if s < self.end and self.word[s] in (None, words[i])))
            if not states:
                break
            if self.end in states:
                longest = i + 1 - start
        return longest


def scan(words: list[bytes], phrases: dict[tuple[bytes, ...], str], templates: dict[str, Automaton],
         first: frozenset[bytes]) -> dict:
    """What stands in one document; places are counted in words from 0."""
    found = {"n_words": len(words), "places": [], "labels": [], "templates": [], "covered": 0.0}
    if first.isdisjoint(words):
        return found
    covered = set()
    for i, word in enumerate(words):
        if word not in first:
            continue
        for phrase, label in phrases.items():
            if word == phrase[0] and tuple(words[i : i + len(phrase)]) == phrase:
                found["places"].append(i)
                found["labels"].append(label)
                covered.update(range(i, i + len(phrase)))
        for label, automaton in templates.items():
            if word in automaton.first and (n := automaton.match(words, i)):
                found["templates"].append(label)
                covered.update(range(i, i + n))
    return found | {"labels": sorted({*found["labels"]}), "templates": sorted({*found["templates"]}),
                    "covered": len(covered) / len(words)}


FOUND = {"n_words": pa.int64(), "places": pa.list_(pa.int32()), "labels": pa.list_(pa.string()),
         "templates": pa.list_(pa.string()), "covered": pa.float64()}


def add_licences(docs: DataFrame, column: str = "licences", text: str = "text", phrases: dict[str, str] = PHRASES,
                 templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Add ``column``: the words at which phrases start, labels of phrases and templates, and the share of words they cover.

    A template has to begin with a mandatory word or an optional region; one that
    begins with free words would start everywhere and is refused.
    """
    for label, template in templates.items():
        if None in Automaton(template).first:
            raise ValueError(f"template {label!r} begins with free words")

    def start():
        named = {tuple(letter_words(p.encode())): label for p, label in phrases.items()}
        compiled = {label: Automaton(t) for label, t in templates.items()}
        first = frozenset(p[0] for p in named).union(*(a.first for a in compiled.values()))

        def kernel(texts: list[bytes]):
            found = [scan(letter_words(t), named, compiled, first) for t in texts]
            return [pa.array([f[name] for f in found], kind) for name, kind in FOUND.items()]
        return kernel
    fields = "n_words long, places array<int>, labels array<string>, templates array<string>, covered double"
    return annotate(docs, column, fields, start, text)
