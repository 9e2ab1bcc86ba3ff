"""Flat code point arrays for vectorized operations on a batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from reelfeed.llm.batches import lengths_to_offsets

SPACE = ord(" ")


@dataclass(frozen=True)
class Characters:
    """Concatenated code points of a batch; text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Characters:
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls(codes, lengths_to_offsets([len(text) for text in texts]))

    def joined(self) -> str:
        return self.codes.tobytes().decode("utf-32-le")

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per character in that text."""
        return np.repeat(values, np.diff(self.bounds))

    def mapped(self, func: Callable[[str], int]) -> Characters:
        """Map each character to an integer code, calling ``func`` once per distinct character."""
        distinct_codes = [
            *range(128),
            *np.unique(self.codes[self.codes >= 128]).tolist(),
        ]
        lookup = np.zeros(distinct_codes[-1] + 1, "<u4")
        lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
        return Characters(lookup.take(self.codes), self.bounds)

    def folded(
        self, should_keep: Callable[[str], bool]
    ) -> tuple[Characters, np.ndarray]:
        """Case-fold characters that pass ``should_keep`` and collapse runs of others to one space.

        Return the normalized characters and their indices in the original array.
        """
        codes = self.mapped(
            lambda char: _casefold_code_point(char) if should_keep(char) else SPACE
        ).codes
        keep_mask = codes != SPACE
        keep_mask[1:] |= codes[:-1] != SPACE
        keep_mask[self.bounds[self.bounds < len(codes)]] = True
        indices = np.flatnonzero(keep_mask)
        return (
            Characters(codes[indices], np.searchsorted(indices, self.bounds)),
            indices,
        )


def _casefold_code_point(char: str) -> int:
    casefolded = char.casefold()
    return ord(casefolded if len(casefolded) == 1 else char.lower()[0])
