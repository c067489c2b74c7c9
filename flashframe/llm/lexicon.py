"""A lexicon of frequent words and their token ids as a minimal acyclic transducer.

Words with equal endings share the states for them. The numbers on the arcs of a word's path
add up to its place in the list of ids. All of it is one array of 32-bit numbers, so the
lexicon is a file that the processes of a machine map into memory together.
"""

from __future__ import annotations

import mmap

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The lexicon file of ``entries``, words with their ids."""
    known: dict[tuple, int] = {}  # a state's arcs and whether a word ends there -> its number
    states: list[tuple] = []
    sizes: list[int] = []  # words that begin at a state

    def settled(arcs: dict[int, int], final: bool) -> int:
        state = (final, *arcs.items())
        if state not in known:
            known[state] = len(states)
            states.append(state)
            sizes.append(final + sum(sizes[s] for s in arcs.values()))
        return known[state]

    words = sorted(entries)
    path: list[tuple[dict[int, int], bool]] = [({}, False)]  # of the last word, not yet settled
    last = b""
    for word in [*words, None]:
        shared = 0
        while word and shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(path) > shared + 1:
            arcs, final = path.pop()
            path[-1][0][last[len(path) - 1]] = settled(arcs, final)
        if word is not None:
            path += [({}, False) for _ in word[shared:]]
            path[-1] = (path[-1][0], True)
            last = word
    root = settled(*path[0])

    arcs = [(byte, target) for s in states for byte, target in s[1:]]
    numbers = []
    for final, *own in states:
        before = int(final)
        for _, target in own:
            numbers.append(before)
            before += sizes[target]
    first = np.cumsum([0, *(len(s) - 1 for s in states)])
    ids = [entries[w] for w in words]
    parts = [
        first,
        [s[0] for s in states],
        [target for _, target in arcs],
        numbers,
        np.cumsum([0, *map(len, ids)]),
        [i for own in ids for i in own],
    ]
    header = np.array([root, *map(len, parts)], "<i4")
    return b"".join(np.asarray(part, "<i4").tobytes() for part in (header, *parts)) + bytes(byte for byte, _ in arcs)


class Lexicon:
    """A lexicon file, mapped into memory. ``find`` gives a word's ids as packed 32-bit numbers."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        header, parts = np.frombuffer(self.file, "<i4", 7).tolist(), []
        self.root, at = header[0], 28
        for size in header[1:]:
            parts.append(memoryview(self.file)[at : at + 4 * size].cast("i"))
            at += 4 * size
        self.first, self.final, self.target, self.number, self.ends, self.ids = parts
        self.labels = at  # where the bytes on the arcs begin

    def find(self, word: bytes) -> bytes | None:
        state, place, labels = self.root, 0, self.labels
        first, find, target, number = self.first, self.file.find, self.target, self.number
        for i in range(len(word)):
            arc = find(word[i : i + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            place += number[arc]
            state = target[arc]
        return self.ids[self.ends[place] : self.ends[place + 1]].tobytes() if self.final[state] else None
