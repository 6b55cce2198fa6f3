"""Toxicity labeling functions: lexicons and regex patterns, and their hit counts per text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardrisk.llm.arrays import iter_chunk_slices, release_memory
from cardrisk.llm.label_model import ABSTAIN, CLEAN, TOXIC

# A lexicon term is either a lowercase word or a prefix of one of these lengths followed by a "*" wildcard.
STEM_LENGTHS = (3, 4, 5, 6)

# Small general-purpose lexicons of abusive words. Lexicons for a corpus's languages are induced from its labelled data.
LEXICONS = {
    "insults": "cretin dimwit dumb fool halfwit idiot* imbecile moron* nitwit stupid*".split(),
    "mockery": "clown clowns coward freak jerk loser losers pathetic weirdo".split(),
    "contempt": "disgusting filth garbage parasite repulsive scum* trash vermin vile worthless".split(),
    "profanity": "asshole bastard bitch* bullshit crap dickhead fuck* shit shitty".split(),
    "foreign_insults": "abruti arschloch cabrón connard crétin dummkopf estúpido gilipollas imbécil trottel".split(),
}

# RE2 patterns for phrases and writing styles that often indicate abuse.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an? |so |an? )?(?:dumb|idiot|joke|stupid|ugly|useless)",
    "threat": r"(?i)\b(?:will|gonna|going to|i'll) (?:beat|destroy|hurt|kill) you\b",
    "dismissal": r"(?i)\b(?:drop dead|go to hell|kill yourself|nobody likes you|shut up)\b",
    "masked_word": r"[A-Za-z][*#$]{1,4}[a-z]",
    "shouting": r"[A-Z]{3,}[,.!]* [A-Z]{3,}[,.!]* [A-Z]{3,}",
    "exclamations": r"[!?]{3}",
}

# A lexicon votes clean at or below _MIN_HIT_RATE. Above that rate, it votes toxic given at least _MIN_HITS hits.
_MIN_HITS = 2
_MIN_HIT_RATE = 0.008
# Each lexicon's hit rate yields one classifier feature per knot, saturating at that knot.
_HIT_RATE_KNOTS = (0.005, 0.01, 0.02)
TEXT_BYTES_PER_BATCH = 2**22


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into alphanumeric words. Return each word's row index and id, and the lowercase vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    # Normalize case and punctuation only once per distinct token.
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", " "
    )
    parts = pc.ascii_split_whitespace(normalized)
    words = parts.flatten().dictionary_encode()
    ids_by_token = pa.ListArray.from_arrays(parts.offsets, words.indices).take(
        encoded.indices
    )
    rows = tokens.value_parent_indices().to_numpy()[
        ids_by_token.value_parent_indices().to_numpy()
    ]
    word_ids = ids_by_token.flatten().to_numpy()
    is_nonempty = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    return rows[is_nonempty], word_ids[is_nonempty], words.dictionary.cast(pa.string())


@dataclass(frozen=True)
class LabelingFunctions:
    """An ordered set of labeling functions: up to 64 lexicons, followed by any number of regex patterns."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return each non-null text's word count, then its hits per labeling function (at most 1 per pattern)."""
        batch_counts = [
            self._count(texts[batch])
            for batch in iter_chunk_slices(texts, TEXT_BYTES_PER_BATCH)
        ]
        release_memory()
        return np.concatenate(
            [np.empty((0, 1 + len(self.names)), np.int32), *batch_counts],
            dtype=np.int32,
        )

    def votes(self, counts: np.ndarray) -> np.ndarray:
        """Return each labeling function's vote for each row of `counts`. A pattern that does not match abstains."""
        word_counts, hits, matches = np.split(
            counts, [1, 1 + len(self.lexicons)], axis=1
        )
        low_rate = hits <= _MIN_HIT_RATE * word_counts
        min_met = hits >= np.minimum(_MIN_HITS, word_counts)
        return np.hstack(
            [
                np.select([low_rate, min_met], [CLEAN, TOXIC], ABSTAIN),
                np.where(matches, TOXIC, ABSTAIN),
            ]
        )

    def features(self, counts: np.ndarray) -> np.ndarray:
        """Build the classifier's feature matrix from `counts`, with the intercept in the first column."""
        word_counts, hits, matches = np.split(
            counts, [1, 1 + len(self.lexicons)], axis=1
        )
        extra_hit_rate = np.maximum(hits - (word_counts > 1), 0) / np.maximum(
            word_counts, 1
        )
        clipped_rates = [
            np.minimum(extra_hit_rate / knot, 1) for knot in _HIT_RATE_KNOTS
        ]
        return np.hstack([np.ones_like(word_counts), hits > 0, *clipped_rates, matches])

    @cached_property
    def _terms(self) -> tuple[pa.Array, np.ndarray]:
        """All terms and their lexicon membership bitmasks, plus a trailing zero mask for unmatched words."""
        masks = {}
        for lexicon_index, terms in enumerate(self.lexicons.values()):
            for term in terms:
                masks[term] = masks.get(term, 0) | 1 << lexicon_index
        return pa.array(list(masks), pa.string()), np.array(
            [*masks.values(), 0], dtype=np.uint64
        )

    def _count(self, texts: pa.Array) -> np.ndarray:
        rows, word_ids, words = split_words(texts)
        terms, term_masks = self._terms
        stems = [
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, size), "*", ""
            )
            for size in STEM_LENGTHS
        ]
        term_indices = (
            pc.index_in(pa.concat_arrays([words, *stems]), terms)
            .fill_null(len(terms))
            .to_numpy()
        )
        masks = np.bitwise_or.reduce(
            term_masks[term_indices].reshape(1 + len(stems), len(words))
        )[word_ids]
        hit_rows, masks = rows[masks > 0], masks[masks > 0]
        hits = [
            np.bincount(hit_rows[masks >> bit & 1 > 0], minlength=len(texts))
            for bit in range(len(self.lexicons))
        ]
        matches = [
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(
            [np.bincount(rows, minlength=len(texts)), *hits, *matches]
        )
