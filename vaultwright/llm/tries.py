"""Double-array tries that count many sequences of 64-bit words at once.

A trie numbers the words of its phrases and spells each number in bytes. State s goes by byte
b to place ``base[s] + b``, which is its own if ``check`` has s there. So a step is two
look-ups, and numpy takes it for all positions of a text together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CROWDED = 16  # children from which a state gets 256 places to itself
_TRIES = 64


@dataclass(frozen=True)
class DoubleArray:
    words: np.ndarray  # ascending
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray  # which phrase ends in a state, else -1

    @property
    def root(self) -> int:
        return len(self.base) - 1

    @property
    def n_bytes(self) -> int:
        return _bytes_for(len(self.words))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The numbers of some words; -1 for those in no phrase."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def step(self, states: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the states can go on with the word of that number, and where they then are."""
        going = np.flatnonzero(numbers >= 0)
        states, numbers = states[going], numbers[going]
        for i in reversed(range(self.n_bytes)):
            places = self.base[states] + (numbers >> 8 * i & 255)
            fits = self.check[places] == states
            states, numbers, going = places[fits], numbers[fits], going[fits]
        return going, states


def _bytes_for(n_words: int) -> int:
    return max(1, (max(n_words - 1, 1).bit_length() + 7) // 8)


def _placed(parents: np.ndarray, symbols: np.ndarray, n_nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node such that no two children share a place, and the places in use.
    ``parents`` is ascending; each child has a parent and a byte."""
    counts = np.bincount(parents, minlength=n_nodes)
    base = np.zeros(n_nodes, np.int64)
    crowded = np.flatnonzero(counts >= _CROWDED)
    base[crowded] = 256 * np.arange(len(crowded))
    size = 256 * len(crowded) + 2 * len(parents) + 512
    taken = np.zeros(size, bool)
    own = counts[parents] >= _CROWDED
    taken[base[parents[own]] + symbols[own]] = True
    parents, symbols = parents[~own], symbols[~own]
    draw, owner, tries = np.random.default_rng(0), np.zeros(size, np.int64), 0
    while len(parents):
        if tries == _TRIES:  # too full
            taken, owner, tries = np.append(taken, np.zeros(size, bool)), np.zeros(2 * size, np.int64), 0
            size *= 2
        tries += 1
        waiting = np.unique(parents)
        base[waiting] = draw.integers(0, size - 256, len(waiting))
        places = base[parents] + symbols
        owner[places] = parents
        clash = np.zeros(n_nodes, bool)
        clash[parents[taken[places] | (owner[places] != parents)]] = True
        left = clash[parents]
        taken[places[~left]] = True
        parents, symbols = parents[left], symbols[left]
    return base, size


def double_array(phrases: np.ndarray, lengths: np.ndarray) -> DoubleArray:
    """A trie of different phrases: the first ``lengths`` words (one or more) of each row."""
    inside = np.arange(phrases.shape[1]) < lengths[:, None]
    words = np.unique(phrases[inside])
    numbers, n_bytes = np.searchsorted(words, phrases), _bytes_for(len(words))
    node, n_nodes = np.zeros(len(phrases), np.int64), 1
    parents, symbols = [], []
    for column in range(phrases.shape[1]):
        rows = np.flatnonzero(inside[:, column])
        for i in reversed(range(n_bytes)):
            keys, at = np.unique(node[rows] << 8 | numbers[rows, column] >> 8 * i & 255, return_inverse=True)
            parents.append(keys >> 8)
            symbols.append(keys & 255)
            node[rows] = n_nodes + at
            n_nodes += len(keys)
    parents, symbols = np.concatenate(parents), np.concatenate(symbols)
    base, size = _placed(parents, symbols, n_nodes)
    place = np.append(size, base[parents] + symbols)  # of every node, the root first
    check = np.full(size + 1, -1, np.int32)
    check[place[1:]] = place[parents]
    bases = np.zeros(size + 1, np.int32)
    bases[place] = base
    phrase = np.full(size + 1, -1, np.int32)
    phrase[place[node]] = np.arange(len(phrases))
    return DoubleArray(words, bases, check, phrase)
