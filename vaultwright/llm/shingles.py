"""Sets of hashed word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vaultwright.llm.hashing import window_hashes, word_hashes


@dataclass
class ShingleSets:
    """Distinct shingle hashes of some texts, ascending within each text; ``offsets`` has
    each text's first shingle and the total at the end."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """The distinct ``width``-word shingles of each text, A-Z folded to a-z. A text of fewer
    words has all of them as its one shingle; a text without words has none."""
    words = word_hashes(texts, fold_case=True)
    starts = words.window_starts(width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    hashes = [window_hashes(words, starts, width)]
    hashes += [window_hashes(words, words.offsets[short], words.counts[short])] if len(short) else []
    hashes = np.concatenate(hashes)
    owner = np.concatenate([words.text_of_word()[starts], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return ShingleSets(hashes[new], np.searchsorted(owner[new], np.arange(len(words.counts) + 1)))
