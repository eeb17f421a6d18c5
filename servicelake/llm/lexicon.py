"""A lexicon of terms matched with misspellings: a trie intersected with Levenshtein automata.

The product of both is made into one table of states once, for all terms. Words then run
through it side by side, a letter at a time.
"""

from __future__ import annotations

import numpy as np

EXACT, MISSPELT = 1, 2
MIN_MISSPELT = 5   # letters a term needs to match with an edit
MIN_MASKED = 4     # letters it needs when the edit puts a sign in place of a letter, as in w*rd
MIN_BEGINNING = 7  # letters that a beginning needs to match with an edit, as anything may follow it
MASKS = "0123456789*@$#!"


class Lexicon:
    """``terms``: whole words, or beginnings of words marked by a final ``*``.

    Words in ``ordinary`` match only exactly, however close they are to a term."""

    def __init__(self, terms: list[str]):
        self.ordinary: frozenset[str] = frozenset()
        self.letters = {c: i + 1 for i, c in enumerate(sorted(set("".join(terms)) - {"*"}))}
        masked = len(self.letters) + 1  # stands for all signs that can hide a letter
        children: list[dict[int, int]] = [{}]
        words: dict[int, int] = {}       # letters of the terms that end at a node
        beginnings: dict[int, int] = {}
        for term in terms:
            node = 0
            for c in term.rstrip("*"):
                node = children[node].setdefault(self.letters[c], len(children))
                if node == len(children):
                    children.append({})
            (beginnings if term.endswith("*") else words)[node] = len(term.rstrip("*"))

        # a state is the set of (trie node, edit so far), or a beginning that has been read in full
        none, mask, other = range(3)
        least = {mask: MIN_MASKED, other: MIN_MISSPELT}
        full, nearly = frozenset({(-1, none)}), (-1, other)

        def close(pairs: set[tuple[int, int]]) -> frozenset:
            if any(e == none and n in beginnings for n, e in pairs):
                return full
            exact = {(n, e) for n, e in pairs if e == none}
            pairs = pairs | {(m, other) for n, _ in exact for m in children[n].values()}  # a letter is missing
            if nearly in pairs or any(beginnings.get(n, 0) >= MIN_BEGINNING for n, _ in pairs):
                return frozenset(exact | {nearly})
            return frozenset((n, e) for n, e in pairs if not any((n, fewer) in pairs for fewer in range(e)))

        def step(state: frozenset, letter: int) -> frozenset:
            if state == full:
                return full
            after = set()
            for node, edit in state:
                if node < 0:
                    after.add(nearly)
                    continue
                if letter in children[node]:
                    after.add((children[node][letter], edit))
                if edit == none:
                    after.add((node, other))                                                           # a letter too many
                    after.update((m, mask if letter == masked else other) for m in children[node].values())  # another letter
            return close(after)

        def verdict(state: frozenset) -> int:
            if state == full or any(e == none and n in words for n, e in state):
                return EXACT
            return MISSPELT if nearly in state or any(e != none and words.get(n, 0) >= least[e] for n, e in state) else 0

        states = {close({(0, 0)}): 0}
        order, table = list(states), []
        for state in order:
            row = []
            for letter in range(masked + 1):
                after = step(state, letter)
                if after not in states:
                    states[after] = len(states)
                    order.append(after)
                row.append(states[after])
            table.append(row)
        self.table = np.array(table, np.int32)
        self.verdicts = np.array([verdict(s) for s in order], np.int8)

    def match(self, words: list[str]) -> np.ndarray:
        """``EXACT``, ``MISSPELT`` or 0 for each word."""
        if not words:
            return np.zeros(0, np.int8)
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes = np.zeros(max(int(points.max(initial=0)), *map(ord, self.letters), *map(ord, MASKS)) + 1, np.int32)
        codes[list(map(ord, MASKS))] = len(self.letters) + 1
        for letter, code in self.letters.items():
            codes[ord(letter)] = code
        symbols = codes[points]
        lengths = np.array(list(map(len, words)))
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        state, sizes = np.zeros(len(words), np.int32), -lengths[order]
        for i in range(int(lengths.max())):
            n = int(np.searchsorted(sizes, -i))  # words that have a letter here
            state[:n] = self.table[state[:n], symbols[starts[:n] + i]]
        out = np.zeros(len(words), np.int8)
        out[order] = self.verdicts[state]
        if self.ordinary:
            out[[i for i in np.flatnonzero(out == MISSPELT).tolist() if words[i] in self.ordinary]] = 0
        return out
