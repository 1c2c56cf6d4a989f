"""Byte-level BPE pre-tokenizer, implemented as a deterministic transducer evaluated with a parallel prefix scan.

It splits text into contractions ('s, 't, 'm, 'd, 're, 've, 'll), runs of letters, digits or other characters with at
most one leading space, and runs of whitespace. Each substring defines a map from entry states to exit states. There
are few distinct maps, so each gets a small integer id and composition is a table lookup. The scan composes them
pairwise over chunks of doubling length, which gives the state at every byte without looping over the bytes.
"""

import re
from collections.abc import Callable, Iterable
from enum import IntEnum

import numpy as np
import pyarrow as pa

from faultloom.llm.words import Words, as_bytes, slice_by_bytes

# Text terminator: a byte that never occurs in valid UTF-8.
END_OF_TEXT = b"\xff"

# Character classes. STMD, RV, E and L are the letters used in contractions. BREAK marks the start of a special token
# or the end of a text. INSIDE is a continuation byte of a character or special token.
Sign = IntEnum(
    "Sign",
    "STMD RV E L LETTER DIGIT APOSTROPHE OTHER SPACE BLANK BREAK INSIDE",
    start=0,
)
State = IntEnum(
    "State",
    "START LETTERS DIGITS OTHERS APOSTROPHE AWAITS_E AWAITS_L SPACE BLANK",
    start=0,
)

_CUT_HERE, _CUT_BEFORE_LAST = 1, 2
_UNKNOWN = 255
_SCAN_BYTES = 2**19
_NAMED_CHAR_CLASSES = {
    "stmd": Sign.STMD,
    "rv": Sign.RV,
    "e": Sign.E,
    "l": Sign.L,
    "'": Sign.APOSTROPHE,
    " ": Sign.SPACE,
}


def _run_state(char_class: Sign) -> State:
    """Return the state inside a run of the given character class."""
    run_states = {
        Sign.DIGIT: State.DIGITS,
        Sign.SPACE: State.SPACE,
        Sign.BLANK: State.BLANK,
        Sign.BREAK: State.START,
    }
    return (
        State.LETTERS
        if char_class <= Sign.LETTER
        else run_states.get(char_class, State.OTHERS)
    )


def _transition(state: State, char_class: Sign) -> tuple[State, int]:
    """Return the next state and the cut flags to emit. A cut that needs lookahead is emitted one character late."""
    if char_class == Sign.INSIDE:
        return state, 0
    run_state = _run_state(char_class)
    new_piece_state = State.APOSTROPHE if char_class == Sign.APOSTROPHE else run_state
    match state, char_class:
        case (
            (State.APOSTROPHE, Sign.STMD)
            | (State.AWAITS_E, Sign.E)
            | (State.AWAITS_L, Sign.L)
        ):
            return State.START, 0
        case State.APOSTROPHE, Sign.RV:
            return State.AWAITS_E, 0
        case State.APOSTROPHE, Sign.L:
            return State.AWAITS_L, 0
        case State.APOSTROPHE, _:
            return _transition(State.OTHERS, char_class)
        case State.AWAITS_E | State.AWAITS_L, _:
            next_state, cut_flags = _transition(State.LETTERS, char_class)
            return next_state, cut_flags | _CUT_BEFORE_LAST
        case (State.START, _) | (_, Sign.BREAK):
            return new_piece_state, _CUT_HERE
        case State.SPACE | State.BLANK, Sign.SPACE | Sign.BLANK:
            return run_state, 0
        case State.SPACE, _:
            return run_state, _CUT_BEFORE_LAST
        case State.BLANK, _:
            return new_piece_state, _CUT_BEFORE_LAST | _CUT_HERE
    return (state, 0) if run_state == state else (new_piece_state, _CUT_HERE)


def _transition_closure(
    generators: list[tuple[int, ...]],
) -> dict[tuple[int, ...], int]:
    """Assign an id to every state map reachable by composing the generators. The identity map has id 0."""
    state_maps = [tuple(range(len(State)))]
    map_ids = {state_maps[0]: 0}
    for state_map in state_maps:
        for generator in generators:
            composed = tuple(generator[state] for state in state_map)
            if map_ids.setdefault(composed, len(state_maps)) == len(state_maps):
                state_maps.append(composed)
    return map_ids


class PreTokenizer:
    """Splits texts into pieces (pre-tokens) that BPE encodes independently.

    ``pre_tokenize`` is the reference tokenizer's pre-tokenization function. It is used to classify each new character
    once, so both implementations agree on what counts as a letter even if their Unicode versions differ.
    """

    def __init__(
        self, pre_tokenize: Callable[[str], list], special_tokens: Iterable[bytes]
    ):
        self._pre_tokenize = pre_tokenize
        self._breaks = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        self._signs_of_characters = np.full(2**21, _UNKNOWN, np.uint8)
        self._signs_of_bytes = bytes(
            [*map(self._classify, range(128)), *[Sign.INSIDE] * 127, Sign.BREAK]
        )

        transitions = np.array(
            [
                [_transition(state, char_class) for char_class in Sign]
                for state in State
            ],
            np.uint8,
        )
        class_maps = [tuple(column) for column in transitions[:, :, 0].T.tolist()]
        map_ids = _transition_closure(class_maps)
        self._maps_of_signs = np.array(
            [map_ids[class_map] for class_map in class_maps], np.uint8
        )
        # Both tables use a two-byte index: the first map id (low), then the second map id or next character class (high).
        self._composed, self._cuts = np.zeros((2, 2**16), np.uint8)
        for first_map, first_id in map_ids.items():
            self._cuts[first_id + 256 * np.arange(len(Sign))] = transitions[
                first_map[State.START], :, 1
            ]
            for second_map, second_id in map_ids.items():
                self._composed[first_id + 256 * second_id] = map_ids[
                    tuple(second_map[state] for state in first_map)
                ]

    def split(self, texts: pa.Array) -> Words:
        """Split valid UTF-8 texts into pieces. The last piece of each text is ``END_OF_TEXT``."""
        buffers = (
            END_OF_TEXT.join([*as_bytes(texts[row_slice]), b""])
            for row_slice in slice_by_bytes(texts, _SCAN_BYTES)
        )
        chunks = pa.chunked_array(map(self._pieces, buffers)).dictionary_encode().chunks
        vocabulary = chunks[0].dictionary
        codes = np.concatenate([chunk.indices for chunk in chunks])
        text_ends = np.flatnonzero(codes == vocabulary.index(END_OF_TEXT).as_py())
        return Words(vocabulary, codes, np.append(0, text_ends + 1))

    def _pieces(self, buffer: bytes) -> pa.Array:
        data = np.frombuffer(buffer, np.uint8)
        char_classes = self._signs(buffer, data)
        prefix_map_ids = self._scan(self._maps_of_signs.take(char_classes))
        cut_flags = self._cuts.take(
            char_classes.astype(np.uint16) << 8 | prefix_map_ids
        )

        is_piece_start = (cut_flags & _CUT_HERE).view(bool)
        delayed_cuts = np.flatnonzero(cut_flags >= _CUT_BEFORE_LAST) - 1
        while (is_continuation := char_classes[delayed_cuts] == Sign.INSIDE).any():
            delayed_cuts -= is_continuation
        is_piece_start[delayed_cuts] = True
        offsets = np.append(np.flatnonzero(is_piece_start), len(data)).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(buffer)],
        )

    def _scan(self, map_ids: np.ndarray) -> np.ndarray:
        """Compose the maps with an exclusive prefix scan (Blelloch, "Prefix Sums and Their Applications", 1990)."""
        if len(map_ids) <= 1:
            return np.zeros_like(map_ids)
        pairs = np.pad(map_ids, (0, len(map_ids) % 2))
        pair_prefixes = self._scan(self._composed.take(pairs.view("<u2")))
        pairs[1::2] = pairs[::2]
        pairs[::2] = pair_prefixes
        pairs[1::2] = self._composed.take(pairs.view("<u2"))
        return pairs[: len(map_ids)]

    def _signs(self, buffer: bytes, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            buffer.translate(self._signs_of_bytes), np.uint8
        ).copy()
        lead_offsets = np.flatnonzero((data >= 0xC0) & (data < 0xF8))
        code_points = _decode_code_points(data, lead_offsets)
        for code_point in np.unique(
            code_points[self._signs_of_characters[code_points] == _UNKNOWN]
        ).tolist():
            self._signs_of_characters[code_point] = self._classify(code_point)
        char_classes[lead_offsets] = self._signs_of_characters[code_points]
        for special_match in (
            self._breaks.finditer(buffer) if self._breaks.pattern else ()
        ):
            char_classes[special_match.start() : special_match.end()] = Sign.INSIDE
            char_classes[special_match.start()] = Sign.BREAK
        return char_classes

    def _classify(self, code_point: int) -> Sign:
        for members, char_class in _NAMED_CHAR_CLASSES.items():
            if chr(code_point) in members:
                return char_class
        for sample, char_class in (
            ("a", Sign.LETTER),
            ("1", Sign.DIGIT),
            ("!", Sign.OTHER),
        ):
            if len(self._pre_tokenize(sample + chr(code_point))) == 1:
                return char_class
        return Sign.BLANK


def _decode_code_points(data: np.ndarray, lead_offsets: np.ndarray) -> np.ndarray:
    """Decode the two- to four-byte UTF-8 sequences that start at ``lead_offsets`` into code points."""
    lead_bytes = data[lead_offsets].astype(np.int64)
    lengths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> lengths)
    for byte_index in range(1, 4):
        has_byte = lengths > byte_index
        code_points[has_byte] = (
            code_points[has_byte] << 6
            | data[lead_offsets[has_byte] + byte_index] & 0x3F
        )
    return code_points
