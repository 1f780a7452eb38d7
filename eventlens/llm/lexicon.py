"""Frequent words and their token ids as a minimal acyclic transducer.

Words share both their beginnings and their ends: two states with the same
continuations are one state. Every transition carries a number, and the sum
along a word's path is the word's place in sorted order, which finds its ids.
The automaton is a handful of flat arrays, so it can be memory-mapped, and
walks many words at the same time.
"""

from __future__ import annotations

import numpy as np


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """Arrays of the smallest automaton that accepts the given distinct, sorted, non-empty words."""
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    below: list[int] = []

    def close(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, *edges)
        if key not in known:
            known[key] = len(states)
            states.append(key)
            below.append(final + sum(below[to] for _, to in edges))
        return known[key]

    path: list[list] = [[False, []]]
    last = b""
    for word in [*words, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path) > shared + 1:
            state = close(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = bool(word)
        last = word
    start = close(False, path[0][1])
    keys, targets, skips = [], [], []
    for state, (final, *edges) in enumerate(states):
        skip = int(final)
        for byte, to in edges:
            keys.append(state << 8 | byte)
            targets.append(to)
            skips.append(skip)
            skip += below[to]
    return {
        "keys": np.array(keys, np.int64), "targets": np.array(targets, np.int32), "skips": np.array(skips, np.int32),
        "final": np.array([s[0] for s in states], np.uint8), "start": np.array([start], np.int32),
    }


def places(lexicon: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Each word's place in the sorted list of the automaton's words, or -1."""
    keys = lexicon["keys"]
    lengths = np.array([len(w) for w in words], np.int64)
    if not len(keys) or not len(words):
        return np.full(len(words), -1)
    text = np.frombuffer(b"".join(words), np.uint8)
    begin = np.cumsum(lengths) - lengths
    state, place = np.full(len(words), lexicon["start"][0], np.int64), np.zeros(len(words), np.int64)
    live, step = np.flatnonzero(lengths > 0), 0
    while len(live):
        wanted = state[live] << 8 | text[begin[live] + step]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = keys[at] == wanted
        state[live[~found]] = -1
        live, at = live[found], at[found]
        state[live], place[live] = lexicon["targets"][at], place[live] + lexicon["skips"][at]
        step += 1
        live = live[lengths[live] > step]
    accepted = (state >= 0) & (lexicon["final"][np.maximum(state, 0)] == 1)
    return np.where(accepted, place, -1)
