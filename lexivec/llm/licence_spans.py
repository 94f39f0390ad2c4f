"""License scans: which public licences a document names or quotes, even with changed or missing words.

All licence notices are held in one generalised suffix automaton over their
words.  Streaming a document through it gives, at every word, the longest
stretch ending there that some notice contains.  Long stretches that follow
each other in the same notice are chained into a covered span, and a notice
counts as present when enough of its words are covered.  Related licences share
most of their words, so the label follows the name and version that the
document itself gives there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .blocks import LOWER, Block, blocks, byte_class
from .frames import map_batches

#: Phrases that name a licence outright, and the label of each.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Public licence notices, and the label of each.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0-1", "has waived all copyright and related or neighboring rights to this work worldwide under copyright law"),
    ("cc0-1", "This work is released under the CC0 1.0 Universal Public Domain Dedication"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]

_VERSION = r"(?:(?: as published by the free software foundation)?(?: either| only)?(?: \S+)?? v?(\d+)\b)?"
#: Names of licences that have versions, by the first part of their labels: the kind, if any, and the version.
VERSIONED = {
    "gpl": re.compile(r"\b(?:(lesser|library|affero) )?general public license\b" + _VERSION),
    "apache": re.compile(r"\b()apache (?:software )?license\b" + _VERSION),
    "mpl": re.compile(r"\b()mozilla public license\b" + _VERSION),
}
KINDS = {"lesser": "l", "library": "l", "affero": "a"}
#: The name of a Creative Commons licence with its terms, and what each term adds to the label.
COMMONS = re.compile(r"\b(?:commons attribution|cc by)((?: (?:non ?commercial|nc|no ?deriv\w*|nd|share ?alike|sa)\b)*)")
TERMS = {"-nc": re.compile("commercial|nc"), "-nd": re.compile("deriv|nd"), "-sa": re.compile("alike|sa")}
NAME_WORDS = 4  # words after a span that can still belong to the name

WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))  # after lower-casing A-Z
MIN_MATCH = 4  # words in a stretch that counts
MAX_GAP = 8  # words skipped between chained stretches, in the document or the notice
MIN_COVER = 0.6  # share of a notice's words that must be covered


def split_words(text: str) -> list[str]:
    """The words of a text as this module sees them."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def exact_label(label: str, words: str) -> str:
    """The label of the related licence that ``words`` name, or ``label`` if they name none."""
    if label.startswith("cc-by"):
        name = COMMONS.search(words)
        return "cc-by" + "".join(short for short, term in TERMS.items() if term.search(name[1])) if name else label
    family = label.split("-")[0]
    name = VERSIONED[family].search(words) if family in VERSIONED else None
    return KINDS.get(name[1], "") + family + (f"-{name[2]}" if name[2] else "") if name else label


@dataclass
class State:
    length: int
    link: int = -1
    moves: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # notice -> where in it this state's longest string ends


class SuffixAutomaton:
    """All stretches of some word sequences, as a graph with one state per set of shared endings."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [State(0)]
        for words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for notice, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = self.states[state].moves[word]
                above = state
                while above > 0 and notice not in self.states[above].ends:
                    self.states[above].ends[notice] = end
                    above = self.states[above].link

    def _split(self, source: int, word: int, target: int) -> int:
        old = self.states[target]
        self.states.append(State(self.states[source].length + 1, old.link, dict(old.moves)))
        clone = len(self.states) - 1
        old.link = clone
        while source >= 0 and self.states[source].moves.get(word) == target:
            self.states[source].moves[word] = clone
            source = self.states[source].link
        return clone

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        target = states[last].moves.get(word)
        if target is not None:  # an earlier sequence has this stretch too
            return target if states[target].length == states[last].length + 1 else self._split(last, word, target)
        states.append(State(states[last].length + 1))
        new, source = len(states) - 1, last
        while source >= 0 and word not in states[source].moves:
            states[source].moves[word] = new
            source = states[source].link
        if source < 0:
            states[new].link = 0
        else:
            target = states[source].moves[word]
            fits = states[target].length == states[source].length + 1
            states[new].link = target if fits else self._split(source, word, target)
        return new

    def stretches(self, words: list[int]) -> list[tuple[int, int, int]]:
        """(state, end, length) of each longest shared stretch that cannot be continued by the next word."""
        state, length, found = 0, 0, []
        for end, word in enumerate(words):
            if word not in self.states[state].moves and length >= MIN_MATCH:
                found.append((state, end, length))
            while state and word not in self.states[state].moves:
                state = self.states[state].link
                length = self.states[state].length
            if word in self.states[state].moves:
                state, length = self.states[state].moves[word], length + 1
        if length >= MIN_MATCH:
            found.append((state, len(words), length))
        return found


class Licences:
    """The phrases and notices to look for, indexed once per process."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        self.notices = [(label, split_words(text)) for label, text in notices]
        self.phrases = [(phrase.split(" "), label) for phrase, label in phrases.items()]
        words = sorted({w for _, text in self.notices for w in text} | {w for text, _ in self.phrases for w in text})
        data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
        offsets = np.cumsum([0, *(len(w.encode()) for w in words)])
        hashes = Block(data, offsets).hashes(offsets[:-1], offsets[1:])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        number = {word: i for i, word in enumerate(words)}
        self.phrase_words = [([number[w] for w in text], label) for text, label in self.phrases]
        self.automaton = SuffixAutomaton([[number[w] for w in text] for _, text in self.notices])

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each known word, -1 for others."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1)

    def covers(self, words: list[int]) -> list[tuple[int, float, int, int]]:
        """Each place of a notice in ``words``: the notice, the share of its words covered, start and end."""
        chains: dict[int, list[tuple[int, int, int, int]]] = {}  # notice -> (end there, end here, words covered, start here)
        full: dict[int, list[tuple[int, int, int, int]]] = {}
        for state, end, length in self.automaton.stretches(words):
            for notice, there in self.automaton.states[state].ends.items():
                best = (there, end, length, end - length)
                near = [chain for chain in chains.get(notice, []) if end - length - chain[1] <= MAX_GAP]
                for other_there, other_end, cover, start in near:
                    new = min(there - other_there, end - other_end, length)
                    if there - length - other_there <= MAX_GAP and new > 0 and cover + new > best[2]:
                        best = (there, end, cover + new, start)
                chains[notice] = [*near, best]
                if best[2] >= MIN_COVER * len(self.notices[notice][1]):
                    full.setdefault(notice, []).append(best)
        found = []
        for notice, own in full.items():
            taken = np.zeros(len(words), dtype=bool)
            for _, end, cover, start in sorted(own, key=lambda chain: -chain[2]):
                if not taken[start:end].any():
                    taken[start:end] = True
                    found.append((notice, min(1.0, cover / len(self.notices[notice][1])), start, end))
        return found


def _scan(block: Block, licences: Licences) -> list[tuple]:
    """Per document: words, phrase places, and per notice found its label, cover, start and end."""
    lower = LOWER[block.data]
    starts, ends = block.runs(WORD, lower)
    document = block.document_of(starts)
    n_words = np.bincount(document, minlength=block.size)
    first_word = np.searchsorted(starts, block.offsets[:-1])
    numbers = licences.numbers(block.hashes(starts, ends, lower))
    places: list[list[tuple[int, str]]] = [[] for _ in range(block.size)]
    for words, label in licences.phrase_words:
        at = np.flatnonzero(numbers[: max(0, len(numbers) - len(words) + 1)] == words[0])
        for k, word in enumerate(words):
            at = at[(numbers[at + k] == word) & (document[at + k] == document[at])]
        for k in at:
            places[document[k]].append((int(k - first_word[document[k]]), label))
    spans: list[list[tuple[str, float, int, int]]] = [[] for _ in range(block.size)]
    known = numbers >= 0
    edge = np.zeros(len(known) + 1, dtype=bool)
    edge[first_word] = edge[-1] = True  # runs end with their document
    before, after = np.concatenate([[False], known[:-1]]), np.concatenate([known[1:], [False]])
    run_starts, run_ends = np.flatnonzero(known & (~before | edge[:-1])), np.flatnonzero(known & (~after | edge[1:])) + 1
    long = run_ends - run_starts >= MIN_MATCH
    run_starts, run_ends = run_starts[long], run_ends[long]
    holders, firsts = np.unique(document[run_starts], return_index=True)
    lasts = np.searchsorted(document[run_starts], holders, side="right") - 1
    for i, low, high in zip(holders, run_starts[firsts], run_ends[lasts]):
        for notice, cover, start, end in licences.covers(numbers[low:high].tolist()):
            name = slice(low + start, min(low + end + NAME_WORDS, first_word[i] + n_words[i]))
            words = b" ".join(lower[a:b].tobytes() for a, b in zip(starts[name], ends[name])).decode()
            shift = int(low - first_word[i])
            spans[i].append((exact_label(licences.notices[notice][0], words), cover, start + shift, end + shift))
    return [(int(n), p, s) for n, p, s in zip(n_words, places, spans)]


def find_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document with the words counted, the phrases' places and the notices' spans.

    ``phrases`` holds (word, label) for every place where a phrase starts;
    ``notices`` holds (label, cover, start, end), in words.  A null text has
    no words.
    """
    known = Licences(phrases, notices)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [row for _, block in blocks(batch["text"]) for row in _scan(block, known)]
        places = [[{"word": w, "label": x} for w, x in sorted(row[1])] for row in rows]
        spans = [[dict(zip(("label", "cover", "start", "end"), span)) for span in row[2]] for row in rows]
        place = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
        span = pa.list_(pa.struct([("label", pa.string()), ("cover", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch["doc_id"], pa.array([row[0] for row in rows], pa.int64()), pa.array(places, place), pa.array(spans, span)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "notices"])

    schema = (f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, phrases array<struct<word:long,label:string>>, "
              "notices array<struct<label:string,cover:double,start:long,end:long>>")
    return map_batches(documents.select("doc_id", "text"), find, schema)
