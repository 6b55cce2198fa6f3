"""Covering codes whose codewords serve as anchor points for Hamming distance joins on 64-bit fingerprints.

Every bit string is within the covering radius of some codeword, its *home* anchor. A string at distance d from it is
within radius + d of the same codeword. Replicating each string to all codewords within radius + d therefore brings
every close pair together at a home anchor (Afrati et al., "Anchor-points algorithms for Hamming and edit distances
using MapReduce", ICDT 2014).

A single code over all 64 bits would need thousands of replicas per fingerprint. Instead, the bits are split into
blocks, each with its own perfect code and a share of the distance budget. By the pigeonhole principle, a close pair is
within the budget of at least one block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb


@dataclass(frozen=True)
class CoveringCode:
    """A perfect cyclic code whose codewords are the multiples of a GF(2) generator polynomial, stored as a bitmask."""

    length: int
    generator: int
    radius: int

    @property
    def check_bits(self) -> int:
        return self.generator.bit_length() - 1

    def syndrome(self, word: int) -> int:
        """Return `word` modulo the generator. Two strings differ by a codeword if and only if their syndromes match."""
        while word.bit_length() > self.check_bits:
            word ^= self.generator << (word.bit_length() - self.generator.bit_length())
        return word

    def parity_masks(self) -> list[int]:
        """Return the rows of the parity-check matrix as bitmasks, one per syndrome bit."""
        columns = [self.syndrome(1 << position) for position in range(self.length)]
        return [
            sum((column >> bit & 1) << i for i, column in enumerate(columns))
            for bit in range(self.check_bits)
        ]


# The binary Golay code, the Hamming code of length 31, and the trivial code in which every 18-bit string is a codeword.
GOLAY = CoveringCode(length=23, generator=0b1010_1110_0011, radius=3)
HAMMING = CoveringCode(length=31, generator=0b10_0101, radius=1)
IDENTITY_CODE = CoveringCode(length=18, generator=0b1, radius=0)

# At distance 4, the first layout emits about 12 replicas per fingerprint. The second emits 172, over far more anchors.
FEW_ANCHOR_CODES = (GOLAY, GOLAY, IDENTITY_CODE)
MANY_ANCHOR_CODES = (HAMMING, HAMMING)

# Approximate cost of shuffling one fingerprint, measured in fingerprint comparisons.
_COMPARISONS_PER_VISIT = 200


@dataclass(frozen=True)
class CodeBlock:
    """A range of fingerprint bits starting at bit `shift`, with its covering code and distance budget."""

    code: CoveringCode
    shift: int
    distance: int

    @property
    def visits(self) -> float:
        """The replication factor: the mean number of anchors that a fingerprint is sent to."""
        search_radius = self.code.radius + self.distance
        return (
            sum(
                comb(self.code.length, flip_count)
                for flip_count in range(search_radius + 1)
            )
            / 2**self.code.check_bits
        )

    def moves(self) -> Iterator[tuple[int, int, bool]]:
        """Yield (syndrome, flip mask, is home anchor) for each error pattern within the search radius."""
        for flip_count in range(self.code.radius + self.distance + 1):
            for positions in combinations(range(self.code.length), flip_count):
                flip_mask = sum(1 << position for position in positions)
                yield self.code.syndrome(
                    flip_mask
                ), flip_mask, flip_count <= self.code.radius


def build_blocks(codes: Sequence[CoveringCode], max_distance: int) -> list[CodeBlock]:
    """Assign the codes to consecutive bit ranges and split the distance budget between them.

    A pair must differ in at least `max_distance + 1` bits to exceed the budget of every block.
    """
    if sum(code.length for code in codes) > 64:
        raise ValueError("the codes cover more than 64 bits")
    blocks, shift = [], 0
    for i, code in enumerate(codes[: max_distance + 1]):
        blocks.append(CodeBlock(code, shift, (max_distance - i) // len(codes)))
        shift += code.length
    return blocks


def select_cheapest_blocks(
    fingerprint_count: int, max_distance: int
) -> list[CodeBlock]:
    """Select the cheapest block layout for the given number of distinct fingerprints. All layouts find the same pairs."""

    def estimate_cost(blocks: list[CodeBlock]) -> float:
        comparison_counts = [
            fingerprint_count / 2 ** (block.code.length - block.code.check_bits + 1)
            for block in blocks
        ]
        return sum(
            block.visits * (_COMPARISONS_PER_VISIT + count)
            for block, count in zip(blocks, comparison_counts)
        )

    return min(
        (
            build_blocks(codes, max_distance)
            for codes in (FEW_ANCHOR_CODES, MANY_ANCHOR_CODES)
        ),
        key=estimate_cost,
    )
