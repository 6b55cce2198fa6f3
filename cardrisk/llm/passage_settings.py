"""Configuration for passage deduplication."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds that define a duplicate passage. A candidate must match on at least `votes` of `hashes` min-hashes.

    If `screen_pairs` is False, windows are matched even when `least_share` or `break_tokens` rule out a similar passage.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    votes: int = 2
    seed: int = 0
    screen_pairs: bool = True

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words < 2**15
            and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "need 1 <= shingle_words <= min_words < 32768 and 1 <= votes <= hashes"
            )

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def break_tokens(self) -> int:
        """Number of source-only tokens at each edit in a copy, unless the edit only doubles words."""
        return self.shingle_words - 1 if self.screen_pairs else 0

    def least_share(self, segment_lengths: np.ndarray) -> np.ndarray:
        """Return a lower bound on the token overlap ratio of a similar passage's best minimum-length subrange.

        In the worst case, the passage fills its segment or is nearly twice the minimum length, and differs from the
        source only in the middle.
        """
        return self.screen_pairs * (
            1 - (1 - self.similarity) * np.minimum(segment_lengths / self.min_tokens, 2)
        )
