"""Where byte-pair vocabularies cut texts, found for all characters at once.

The rule: contractions ('s 't 're 've 'm 'll 'd) stand alone; letters, numbers and other signs
each form pieces, with one space before them if there is one; white space in front of that
space, or that cannot join, forms pieces of its own.

A small automaton reads characters by class.  What a stretch of text does to its state is
a function, and functions compose in any grouping, so that a prefix scan over
arrays gives the state at every character without reading them one by one.
"""

from __future__ import annotations

import numpy as np
import tiktoken

OTHER, LETTER, NUMBER, SPACE = range(4)  # classes of characters
#: What a character means for the cuts: the classes, with spaces told apart by what follows them.
_SIGN, _LETTER, _NUMBER, _SHORT, _LONG, _JOINING, _LONE, _BLANK, _TEXT_START = range(9)
#: What the piece so far can take on; the last two are contractions that lack one or two letters.
_SIGNS, _LETTERS, _NUMBERS, _ANY, _BLANKS, _NOTHING, _ONE, _TWO = range(8)
#: Per meaning: the state after a new piece begins, and what each state that goes on turns into.
_RULES = {
    _SIGN: (_SIGNS, {_SIGNS: _SIGNS, _ANY: _SIGNS}),
    _LETTER: (_LETTERS, {_LETTERS: _LETTERS, _ANY: _LETTERS, _TWO: _ONE, _ONE: _NOTHING}),
    _NUMBER: (_NUMBERS, {_NUMBERS: _NUMBERS, _ANY: _NUMBERS}),
    _SHORT: (_ONE, {_SIGNS: _SIGNS, _ANY: _SIGNS}),
    _LONG: (_TWO, {_SIGNS: _SIGNS, _ANY: _SIGNS}),
    _JOINING: (_ANY, {}),
    _LONE: (_NOTHING, {}),
    _BLANK: (_BLANKS, {_BLANKS: _BLANKS}),
    _TEXT_START: (_NOTHING, {}),
}
_STATES = 8


def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables: the function that follows two others, what each makes of the first state, and where pieces begin.

    Functions are numbered; the first ones belong to single characters, by meaning.
    """
    functions = [tuple(goes_on.get(state, begun) for state in range(_STATES)) for begun, goes_on in _RULES.values()]
    steps = functions[:]
    numbers = {f: n for n, f in enumerate(functions)}
    for f in functions:  # grows while it is read, until nothing new comes up
        for step in steps:
            both = tuple(step[state] for state in f)
            if both not in numbers:
                numbers[both] = len(functions)
                functions.append(both)
    then = [[numbers[tuple(g[state] for state in f)] for g in functions] for f in functions]
    begins = [[state not in goes_on for state in range(_STATES)] for _, goes_on in _RULES.values()]
    return np.array(then, np.uint8), np.array([f[_NOTHING] for f in functions], np.uint8), np.array(begins)


_THEN, _REACHED, _BEGINS = _automaton()
_WIDTH = np.uint16(len(_THEN))


def _after(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _THEN.ravel().take(first * _WIDTH + second)


def _prefixes(functions: np.ndarray) -> np.ndarray:
    """What each prefix of ``functions`` does as a whole: a scan over pairs, then pairs of pairs and so on."""
    if len(functions) < 2:
        return functions
    odd = _prefixes(_after(functions[:-1:2], functions[1::2]))
    out = np.empty_like(functions)
    out[0], out[1::2] = functions[0], odd
    out[2::2] = _after(odd[:len(out[2::2])], functions[2::2])
    return out


def character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizer library's own patterns see it."""
    points = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        # What a pattern does not match is left out of the ids.
        found = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(points)
        classes[np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)] = kind
    return classes


def piece_starts(points: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces begin in code ``points``; those at ``text_starts`` are marks before each text, and pieces themselves."""
    kinds = classes[points]
    meaning = kinds.copy()  # other signs, letters and numbers have the same numbers as meanings
    marks = np.zeros(len(points) + 1, bool)
    marks[text_starts] = marks[-1] = True

    blank = np.flatnonzero(kinds == SPACE)
    followed = ~marks[blank + 1]
    followed[followed] = kinds[blank[followed] + 1] != SPACE
    meaning[blank] = np.where(followed, np.where(points[blank] == ord(" "), _JOINING, _LONE), _BLANK)

    quote = np.flatnonzero(points == ord("'"))
    after = np.concatenate([points, np.zeros(2, points.dtype)])
    one, two = after[quote + 1], after[quote + 2]
    meaning[quote[np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    meaning[quote[np.logical_or.reduce(pairs)]] = _LONG

    meaning[text_starts] = _TEXT_START
    before = np.empty(len(points), np.uint8)
    before[:1] = _NOTHING
    before[1:] = _REACHED[_prefixes(meaning)[:-1]]
    return np.flatnonzero(_BEGINS.ravel().take(meaning * np.uint8(_STATES) + before))
