r"""Pre-tokenise text for byte-level BPE without a regular expression.

BPE merges are applied within each piece. The pieces are the matches of
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
That pattern is equivalent to a small finite-state machine over character classes. Each character
defines a state transition function, and function composition is associative, so the state at every
position can be computed with a vectorised prefix scan instead of a per-character loop.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linekeeper.llm.batches import code_points, from_bytes_and_offsets

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
# Suffixes that follow the apostrophe in a contraction.
_SHORT_SUFFIXES = "stmd"
_LONG_SUFFIXES = ("re", "ve", "ll")


class _CharClass(IntEnum):
    """Character classes. The last three also depend on the next character."""

    OTHER, LETTER, NUMBER, SPACE, APOSTROPHE, SHORT_SUFFIX = range(6)
    LONG_SUFFIX, BLANK_BEFORE_TEXT, SPACE_BEFORE_TEXT = range(6, 9)


class _State(IntEnum):
    """Scanner states, named for the current piece's contents. CLOSED means the piece is complete."""

    CLOSED, BLANK, LETTERS, NUMBERS, OTHERS, SPACES, APOSTROPHE, HALF_SUFFIX = range(8)


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if char_class is _CharClass.SPACE:
        return _State.SPACES, state is not _State.SPACES
    if char_class is _CharClass.BLANK_BEFORE_TEXT:
        return _State.BLANK, True
    if char_class is _CharClass.SPACE_BEFORE_TEXT:
        return _State.CLOSED, True
    if char_class is _CharClass.NUMBER:
        return _State.NUMBERS, state not in (_State.BLANK, _State.NUMBERS)
    if char_class in (_CharClass.OTHER, _CharClass.APOSTROPHE):
        is_start = state not in (_State.BLANK, _State.OTHERS, _State.APOSTROPHE)
        return (
            _State.APOSTROPHE
            if is_start and char_class is _CharClass.APOSTROPHE
            else _State.OTHERS
        ), is_start
    if state is _State.HALF_SUFFIX or (state, char_class) == (
        _State.APOSTROPHE,
        _CharClass.SHORT_SUFFIX,
    ):
        return _State.CLOSED, False
    if (state, char_class) == (_State.APOSTROPHE, _CharClass.LONG_SUFFIX):
        return _State.HALF_SUFFIX, False
    return _State.LETTERS, state not in (_State.BLANK, _State.LETTERS)


def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build all reachable transition functions and their composition table.

    The function for each character class comes first, followed by the reset that starts a new text.
    """
    functions = [
        tuple(_transition(state, char_class)[0] for state in _State)
        for char_class in _CharClass
    ]
    functions.append((_State.CLOSED,) * len(_State))
    base_functions = list(functions)

    def get_or_add_composition(first: tuple, second: tuple) -> int:
        composition = tuple(second[state] for state in first)
        if composition not in functions:
            functions.append(composition)
        return functions.index(composition)

    for first in functions:
        for second in base_functions:
            get_or_add_composition(first, second)
    composed = [
        [get_or_add_composition(first, second) for second in functions]
        for first in functions
    ]
    return np.array(functions, np.uint8), np.array(composed, np.uint8)


_FUNCTIONS, _COMPOSED = _build_transition_tables()
_NEW_TEXT = len(_CharClass)
_IS_CONSTANT = (_FUNCTIONS == _FUNCTIONS[:, :1]).all(axis=1)
_STARTS_PIECE = np.array(
    [
        [_transition(state, char_class)[1] for char_class in _CharClass]
        for state in _State
    ]
)


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, ignoring lookahead."""
    codepoints = np.arange(0x110000, dtype="<u4")
    codepoints[0xD800:0xE000] = 0
    data = np.frombuffer(codepoints.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = from_bytes_and_offsets(
        data, np.append(_character_starts(data), len(data))
    ).cast(pa.string())
    class_table = np.full(len(codepoints), _CharClass.OTHER, np.uint8)
    class_table[np.asarray(pc.utf8_is_alpha(characters))] = _CharClass.LETTER
    class_table[np.asarray(pc.utf8_is_numeric(characters))] = _CharClass.NUMBER
    class_table[_WHITE_SPACE] = _CharClass.SPACE
    class_table[code_points(_SHORT_SUFFIXES)] = _CharClass.SHORT_SUFFIX
    class_table[ord("'")] = _CharClass.APOSTROPHE
    return class_table


def find_piece_starts(
    data: np.ndarray, offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each piece in ``data``, whose UTF-8 texts are split at ``offsets``."""
    char_starts = _character_starts(data)
    text_starts = np.searchsorted(char_starts, np.unique(offsets)[:-1])
    classes = _classify_characters(
        code_points(data.tobytes().decode()), text_starts, class_table
    )

    # Each step doubles the window of characters ending at i that entry i composes. Once that
    # function is constant, earlier characters cannot change it.
    prefix_functions = classes.copy()
    prefix_functions[text_starts] = _COMPOSED[_NEW_TEXT, classes[text_starts]]
    stride = 1
    while not _IS_CONSTANT.take(prefix_functions).all():
        prefix_functions[stride:] = _look_up(
            _COMPOSED, prefix_functions[:-stride], prefix_functions[stride:]
        )
        stride *= 2

    previous_states = np.roll(_FUNCTIONS[:, 0].take(prefix_functions), 1)
    previous_states[text_starts] = _State.CLOSED
    return char_starts.compress(_look_up(_STARTS_PIECE, previous_states, classes))


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _classify_characters(
    codepoints: np.ndarray, text_starts: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    # The pattern's lookahead treats the end of a text the same as whitespace.
    lookahead = np.roll(codepoints, -1)
    lookahead[text_starts - 1] = ord(" ")
    classes = class_table.take(codepoints)
    spaces = np.flatnonzero(classes == _CharClass.SPACE.value)
    last_spaces = spaces[
        class_table.take(lookahead.take(spaces)) != _CharClass.SPACE.value
    ]
    is_blank = codepoints.take(last_spaces) == ord(" ")
    classes[last_spaces] = np.where(
        is_blank, _CharClass.BLANK_BEFORE_TEXT, _CharClass.SPACE_BEFORE_TEXT
    )
    for first, second in _LONG_SUFFIXES:
        classes[(codepoints == ord(first)) & (lookahead == ord(second))] = (
            _CharClass.LONG_SUFFIX
        )
    return classes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)
