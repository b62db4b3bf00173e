"""Probabilistic automata learned from examples by merging the states of their prefix tree.

The tree of all prefixes has a state per prefix, with how often it was passed, left by each
symbol, and was the end. Two states are compatible if these shares differ by no more than
chance allows (Hoeffding's bound), and so do those of the states that follow. Merging them
leaves a small automaton that generalises: it gives unseen strings of the same format a
likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """``moves`` and ``logs`` have a row per state and a column per symbol: the next state,
    and the log probability; ``stops`` has the log probability to end in each state."""

    moves: np.ndarray
    logs: np.ndarray
    stops: np.ndarray

    def log_likelihoods(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of the strings that lie in ``symbols`` from ``starts`` to ``ends``, all at once."""
        state, total = np.zeros(len(starts), np.int32), np.zeros(len(starts))
        at, place = np.flatnonzero(starts < ends), starts.copy()
        while len(at):
            symbol, now = symbols[place[at]], state[at]
            total[at] += self.logs[now, symbol]
            state[at] = self.moves[now, symbol]
            place[at] += 1
            at = at[place[at] < ends[at]]
        return total + self.stops[state]


class _States:
    """States as lists: passes, ends, and per symbol the next state and how often it was taken."""

    def __init__(self, examples: list[bytes]) -> None:
        self.passes, self.ends, self.moves = [0], [0], [{}]
        for example in examples:
            state = 0
            self.passes[0] += 1
            for symbol in example:
                move = self.moves[state].get(symbol)
                if move is None:
                    move = self.moves[state][symbol] = [len(self.passes), 0]
                    self.passes.append(0)
                    self.ends.append(0)
                    self.moves.append({})
                move[1] += 1
                state = move[0]
                self.passes[state] += 1
            self.ends[state] += 1

    def compatible(self, a: int, b: int, bound: float) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passes[a], self.passes[b]
            allowed = bound * (n**-0.5 + m**-0.5)
            if allowed >= 1:  # so few passes prove nothing, here or further on
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > allowed:
                return False
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                to_a, to_b = self.moves[a].get(symbol), self.moves[b].get(symbol)
                if abs((to_a[1] if to_a else 0) / n - (to_b[1] if to_b else 0) / m) > allowed:
                    return False
                if to_a and to_b:
                    pairs.append((to_a[0], to_b[0]))
        return True

    def merge(self, a: int, b: int) -> None:
        """Adds state b, the root of a tree, and its tree to state a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.passes[a] += self.passes[b]
            self.ends[a] += self.ends[b]
            for symbol, (target, taken) in self.moves[b].items():
                move = self.moves[a].get(symbol)
                if move is None:
                    self.moves[a][symbol] = [target, taken]
                else:
                    move[1] += taken
                    pairs.append((move[0], target))


def inferred(examples: list[bytes], n_symbols: int, unseen: float = 1.0, doubt: float = 0.05) -> Automaton:
    """The automaton of one or more ``examples``, strings of symbols below ``n_symbols``.
    States merge unless a test at level ``doubt`` tells them apart. All moves out of a state
    that no example took have the weight of ``unseen`` examples together."""
    states, bound = _States(examples), (0.5 * np.log(2 / doubt)) ** 0.5
    settled = [0]
    while True:
        known = set(settled)
        open_moves = [move for state in settled for move in states.moves[state].values() if move[0] not in known]
        if not open_moves:
            break
        move = max(open_moves, key=lambda x: (x[1], -x[0]))
        twin = next((state for state in settled if states.compatible(state, move[0], bound)), None)
        if twin is None:
            settled.append(move[0])
        else:
            merged, move[0] = move[0], twin
            states.merge(twin, merged)
    number = {state: i for i, state in enumerate(settled)}
    moves, counts = np.zeros((len(settled), n_symbols), np.int32), np.zeros((len(settled), n_symbols))
    for state, i in number.items():
        for symbol, (target, taken) in states.moves[state].items():
            moves[i, symbol], counts[i, symbol] = number[target], taken
    passes = np.array([states.passes[state] for state in settled]) + unseen
    ends = np.array([states.ends[state] for state in settled])
    share = unseen / (n_symbols + 1)
    return Automaton(moves, np.log((counts + share) / passes[:, None]), np.log((ends + share) / passes))
