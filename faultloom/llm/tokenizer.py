"""Compile a byte-level BPE tokenizer file for batch token counting and encoding."""

import json
import math
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from faultloom.llm.splitter import END_OF_TEXT, PreTokenizer
from faultloom.llm.words import as_bytes, slice_by_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Duplicate pieces within a batch of this size are tokenized only once.
BATCH_BYTES = 3 * 2**20

# Vocabulary files store a byte as its Latin-1 character if visible, otherwise as the next free code point from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
}


def read_tokenizer_definition(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, by default ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.

    The file is read only by the application, not by workers. Raises ``ValueError`` unless it is plain byte-level BPE.
    """
    text = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    definition = json.loads(text)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled.")
    return text


class MergeTransducer:
    """BPE as a deterministic transducer whose transitions emit the change in token count for each byte.

    The encoding of a text ends in the only token that can follow the encoding of the preceding text (Berglund and van
    der Merwe, "Formalizing BPE Tokenization", 2023). A state therefore lists each suffix of the text that is a token
    prefix, along with the previous token and the token count up to that suffix minus the count for the whole text. The
    state space is large, so transitions are compiled lazily and the cache is cleared once it exceeds ``max_transitions``.
    """

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_transitions: int = 750_000
    ):
        self._max_transitions = max_transitions
        # A single byte's token id is its value; merge i produces token id 256 + i.
        self._tokens = {bytes([byte]): byte for byte in range(256)}
        self._parts, self._merged = [None] * 256, {}
        for left, right in merges:
            if left in self._tokens and right in self._tokens:
                pair = self._tokens[left], self._tokens[right]
                if self._stay_apart(*pair):
                    self._tokens[left + right] = self._merged[pair] = len(self._parts)
                    self._parts.append(pair)
        self._beginnings = {
            token[:end]: token[:end]
            for token in self._tokens
            for end in range(1, len(token))
        }
        self._reset()

    def count(self, pieces: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each piece."""
        counts = []
        for piece in pieces:
            if len(self._transitions) > self._max_transitions:
                self._reset()
            get_transition = self._transitions.get
            state = 0
            total = 0
            for byte in piece:
                state, count_delta = get_transition(state | byte) or self._compile(
                    state, byte
                )
                total += count_delta
            counts.append(total)
        return np.array(counts, np.int64)

    def _reset(self) -> None:
        self._states, self._numbers, self._transitions = [(b"", None, 0)], {}, {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        state_items, next_byte, candidates = (
            iter(self._states[state >> 8]),
            bytes([byte]),
            [],
        )
        for suffix, prev_token, relative_count in zip(
            state_items, state_items, state_items, strict=True
        ):
            token = self._tokens.get(suffix + next_byte)
            if token is not None and (
                prev_token is None or self._stay_apart(prev_token, token)
            ):
                last_token, count_delta = token, relative_count + 1
            if extended_suffix := self._beginnings.get(suffix + next_byte):
                candidates += extended_suffix, prev_token, relative_count
        candidates[2::3] = [
            relative_count - count_delta for relative_count in candidates[2::3]
        ]
        next_state = (*candidates, b"", last_token, 0)
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states) << 8
            self._states.append(next_state)
        transition = self._transitions[state | byte] = (
            self._numbers[next_state],
            count_delta,
        )
        return transition

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens, checked by undoing their merges in reverse."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


def _special_ids(definition: dict) -> dict[bytes, int]:
    return {
        token["content"].encode(): token["id"] for token in definition["added_tokens"]
    }


def _splitter(special_tokens: Sequence[bytes]) -> PreTokenizer:
    return PreTokenizer(
        ByteLevel(add_prefix_space=False).pre_tokenize_str, special_tokens
    )


class TokenCounter:
    """Counts tokens by chaining the pre-tokenizer and merge transducers, without materializing the tokens."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = MergeTransducer(
            [
                [part.translate(_CODE_POINT_TO_BYTE).encode("latin-1") for part in pair]
                for pair in pairs
            ]
        )
        self._special = list(_special_ids(config))
        self._splitter = _splitter(self._special)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. A special token counts as one token."""
        counts = np.zeros(len(texts), np.int64)
        for row_slice in slice_by_bytes(texts, BATCH_BYTES):
            pieces = self._splitter.split(texts[row_slice])
            tokens_per_piece = self._merges.count(as_bytes(pieces.vocabulary))
            tokens_per_piece[
                np.asarray(
                    pc.is_in(pieces.vocabulary, pa.array(self._special, pa.binary()))
                )
            ] = 1
            counts[row_slice] = pieces.sum_by_text(
                tokens_per_piece[pieces.codes]
            ) - len(END_OF_TEXT)
        return counts


class TokenEncoder:
    """Encodes texts to the same token ids as the ``tokenizers`` library, calling it only for uncached pieces."""

    def __init__(self, definition: str, end_id: int, max_known_pieces: int = 600_000):
        self._model = Tokenizer.from_str(definition).model
        self._max_known_pieces = max_known_pieces
        special_ids = _special_ids(json.loads(definition))
        self._splitter = _splitter(list(special_ids))
        self._known = pa.array([END_OF_TEXT, *special_ids], pa.binary())
        self._known_ids = pa.array(
            [[token_id] for token_id in (end_id, *special_ids.values())],
            pa.list_(pa.uint32()),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the number of ids per text."""
        pieces = self._splitter.split(texts)
        ids_by_piece = self._look_up(pieces.vocabulary)
        lengths = pieces.sum_by_text(
            ids_by_piece.value_lengths().to_numpy()[pieces.codes]
        ).astype(np.int64)
        return (
            ids_by_piece.take(pieces.codes)
            .flatten()
            .to_numpy()
            .astype(ID_TYPE, copy=False),
            lengths,
        )

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_pieces))
        byte_level_pieces = (
            piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            for piece in as_bytes(new_pieces)
        )
        new_ids = (
            [token.id for token in self._model.tokenize(piece)]
            for piece in byte_level_pieces
        )
        ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, self._known_ids.type)]
        )
        self._known = pa.concat_arrays([self._known, new_pieces])[
            : self._max_known_pieces
        ]
        self._known_ids = ids[: self._max_known_pieces]
        return ids.take(cache_indices)
