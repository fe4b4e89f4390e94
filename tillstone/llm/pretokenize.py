r"""Pre-tokenization for byte-level BPE, using vectorized array operations instead of a regular expression.

The pre-tokens ("pieces") are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is first assigned a class, which encodes the limited lookahead that the pattern needs.
Each class defines a transition function of a small finite automaton. Function composition is
associative, so a parallel prefix scan computes the states at all positions at once.
"""

import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. LAST_* is whitespace right before non-whitespace; QUOTE_* starts a one- or two-letter contraction.
LETTER, DIGIT, SYMBOL, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_OF_ONE, QUOTE_OF_TWO = (
    _CLASSES
) = range(8)
# Automaton states. Each determines which character classes can extend the current piece.
CLOSED, AFTER_SPACE, IN_WORD, IN_NUMBER, IN_SYMBOLS, IN_BLANKS, ONE_TO_GO, TWO_TO_GO = (
    _STATES
) = range(8)

# Maps (state, character class) to the next state when the character continues the current piece.
_CONTINUE_TRANSITIONS = {
    (AFTER_SPACE, LETTER): IN_WORD,
    (AFTER_SPACE, DIGIT): IN_NUMBER,
    (IN_WORD, LETTER): IN_WORD,
    (IN_NUMBER, DIGIT): IN_NUMBER,
    (IN_BLANKS, BLANK): IN_BLANKS,
    (TWO_TO_GO, LETTER): ONE_TO_GO,
    (ONE_TO_GO, LETTER): CLOSED,
    **dict.fromkeys(
        product((AFTER_SPACE, IN_SYMBOLS), (SYMBOL, QUOTE_OF_ONE, QUOTE_OF_TWO)),
        IN_SYMBOLS,
    ),
}
# Any other character starts a new piece, in the state given by its class.
_START_TRANSITIONS = {
    LETTER: IN_WORD,
    DIGIT: IN_NUMBER,
    SYMBOL: IN_SYMBOLS,
    BLANK: IN_BLANKS,
    LAST_SPACE: AFTER_SPACE,
    LAST_BLANK: CLOSED,
    QUOTE_OF_ONE: ONE_TO_GO,
    QUOTE_OF_TWO: TWO_TO_GO,
}

# English contraction suffixes that are split off together with their apostrophe.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats these four separator controls as whitespace, but Unicode's White_Space property does not.
_SEPARATOR_CONTROLS = slice(0x1C, 0x20)


class PieceSplitter:
    """Finds piece boundaries using lookup tables of code point classes and composed transition functions."""

    def __init__(self):
        self._class_of = _character_classes()
        transitions = [
            tuple(
                _CONTINUE_TRANSITIONS.get(
                    (state, char_class), _START_TRANSITIONS[char_class]
                )
                for state in _STATES
            )
            for char_class in _CLASSES
        ]
        # Constant functions come first, so the id of each one equals the state it returns.
        functions = _composition_closure(
            [(state,) * len(_STATES) for state in _STATES] + transitions
        )
        function_ids = {function: index for index, function in enumerate(functions)}
        self._step_of = np.array(
            [function_ids[transition] for transition in transitions], np.uint8
        )
        self._first_step_of = np.array(
            [transition[CLOSED] for transition in transitions], np.uint8
        )
        self._then = np.array(
            [[function_ids[_compose(f, g)] for g in functions] for f in functions],
            np.uint8,
        )
        self._begins = np.array(
            [
                [
                    (state, char_class) not in _CONTINUE_TRANSITIONS
                    for char_class in _CLASSES
                ]
                for state in _STATES
            ]
        )

    def starts(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters that start a piece in a batch of texts."""
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[offsets] = True
        classes = self._classes(codes, is_boundary)
        text_starts = np.flatnonzero(is_boundary[:-1])
        transitions = self._step_of[classes]
        transitions[text_starts] = self._first_step_of[classes[text_starts]]
        previous_states = np.roll(self._scan(transitions), 1)
        previous_states[text_starts] = CLOSED
        return self._begins[previous_states, classes]

    def _classes(self, codes: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        classes = self._class_of[codes]
        is_blank = classes == BLANK
        last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & ~is_boundary[1:-1])
        classes[last_blanks] = np.where(
            codes[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        quotes = np.flatnonzero(codes == ord("'"))
        for suffix in _CONTRACTION_SUFFIXES:
            matches = quotes
            for lookahead, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + lookahead]]
                matches = matches[codes[matches + lookahead] == ord(letter)]
            classes[matches] = QUOTE_OF_ONE if len(suffix) == 1 else QUOTE_OF_TWO
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Run an in-place prefix scan, doubling the stride each pass until every composed transition is constant.

        The first transition of each text is constant, so state never leaks in from the previous text.
        """
        unresolved = np.flatnonzero(transitions >= len(_STATES))
        stride = 1
        while len(unresolved):
            transitions[unresolved] = composed = self._then[
                transitions[unresolved - stride], transitions[unresolved]
            ]
            unresolved = unresolved[composed >= len(_STATES)]
            stride = 2 * stride
        return transitions


def _character_classes() -> np.ndarray:
    codes = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(list(map(chr, codes.tolist())), pa.string())
    classes = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (DIGIT, pc.utf8_is_numeric),
        (BLANK, pc.utf8_is_space),
    ):
        classes[codes[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    classes[_SEPARATOR_CONTROLS] = SYMBOL
    return classes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of the given functions under composition."""
    functions = list(dict.fromkeys(generators))
    for function in functions:
        functions += sorted(
            {_compose(function, generator) for generator in generators} - set(functions)
        )
    return functions
