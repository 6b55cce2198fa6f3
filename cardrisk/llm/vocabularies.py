"""A common interface for lossless tokenizers, whose tokens reproduce the input text byte for byte.

Every text is encoded with a leading space, which SentencePiece adds automatically. Special token strings are treated
as plain text, and no special tokens are added.
"""

import json
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardrisk.llm.arrays import flatten_bytes, counts_to_offsets, iter_chunk_slices

_BYTES_PER_CALL = 2**13


class Vocabulary(ABC):
    """A tokenizer that is loaded lazily from the contents of its definition file."""

    def __init__(self, definition: bytes):
        self.definition = definition

    @property
    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    @property
    @abstractmethod
    def splits_at_spaces(self) -> bool:
        """Whether a single space before a word always starts a token, so that words can be encoded independently."""

    @abstractmethod
    def _encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode space-prefixed texts as token ids."""

    @cached_property
    def token_lengths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy().astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[pa.LargeListArray, np.ndarray]:
        """Return the token ids of one or more space-prefixed texts, and whether each text round-trips exactly."""
        ids = pa.concat_arrays(
            [
                self._encode(texts[batch])
                for batch in iter_chunk_slices(texts, _BYTES_PER_CALL)
            ]
        )
        decoded = pc.binary_join(
            pa.LargeListArray.from_arrays(
                ids.offsets, self.token_bytes.take(ids.values)
            ),
            b"",
        )
        return ids, pc.equal(decoded, texts.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE tokenizer in the `tokenizers` library's file format."""

    @cached_property
    def token_bytes(self) -> pa.Array:
        # Visible Latin-1 characters map to their own byte. The remaining bytes use code points from U+0100 upwards.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(0x100)) - set(visible)), start=0x100)
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [
                (token or "").translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    @cached_property
    def splits_at_spaces(self) -> bool:
        config = json.loads(self.definition)
        splitter = config["pre_tokenizer"] or {}
        return (
            not config["normalizer"]
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
        )

    def _encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode all texts in one call, then split the ids by token byte offsets.

        A single call stays on one core and is much faster than one call per text, which is the fallback when the
        tokens do not round-trip.
        """

        def encode_parts(parts: list[str]) -> list[int]:
            return self._tokenizer.encode_batch_fast(
                [parts], is_pretokenized=True, add_special_tokens=False
            )[0].ids

        ids, (data, offsets) = np.array(
            encode_parts(_to_strings(texts)), dtype=np.int32
        ), flatten_bytes(texts)
        decoded, token_offsets = flatten_bytes(self.token_bytes.take(ids))
        if np.array_equal(decoded, data):
            return pa.LargeListArray.from_arrays(
                np.searchsorted(token_offsets, offsets), ids
            )
        return _to_id_lists([encode_parts([text]) for text in _to_strings(texts)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model that prepends a space to every text."""

    @cached_property
    def token_bytes(self) -> pa.Array:
        def decode_token(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

        return pa.array(
            map(decode_token, range(self._processor.get_piece_size())), pa.binary()
        )

    @cached_property
    def splits_at_spaces(self) -> bool:
        return not any(
            b" " in token.lstrip(b" ") for token in self.token_bytes.to_pylist()
        )

    def _encode(self, texts: pa.Array) -> pa.LargeListArray:
        return _to_id_lists(
            self._processor.encode(
                [text[1:] for text in _to_strings(texts)], num_threads=1
            )
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)


def vocabulary_of(definition: bytes) -> Vocabulary:
    """Create a vocabulary from the contents of a `tokenizers` JSON file or, otherwise, a SentencePiece model."""
    return (
        ByteLevelVocabulary(definition)
        if definition.startswith(b"{")
        else SentencePieceVocabulary(definition)
    )


def _to_strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _to_id_lists(id_lists: list[list[int]]) -> pa.LargeListArray:
    ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
    return pa.LargeListArray.from_arrays(
        counts_to_offsets(np.fromiter(map(len, id_lists), np.int64)), ids
    )
