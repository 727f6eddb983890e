"""Cheapest repairs of turn sequences, computed once for every sequence that a grammar names.

A turn is a letter: ``s``, ``u``, ``a`` for its role or ``o`` for another one, in upper
case if its text is cut off, or ``x`` if it has to go. A repaired conversation is
empty, or an optional system turn followed by pairs of a user and an assistant turn.
While it is written, it is in one of four states: empty, or ended by one of the roles.

For a letter or sequence, a transfer matrix has, for each state before and after it,
the cheapest edits between them: their cost and the edits as a rope. Matrices
multiply, with a sum for the product and the smaller for the sum. At equal cost the
smaller edit letters in ASCII order count: D (delete), I (insert), K (keep), R (set the role).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

DELETE, INSERT, REROLE, CUT = 4, 3, 3, 3
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {
    "s": {EMPTY: SYSTEM},
    "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
LETTERS = "suaoSUAOx"

Rope = str | tuple["Rope", "Rope"]
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def edits(rope: Rope) -> str:
    """The letters of a rope."""
    return rope if isinstance(rope, str) else edits(rope[0]) + edits(rope[1])


def _cheapest(found: Iterable[tuple[tuple[int, int], tuple[int, Rope]]]) -> Matrix:
    best: Matrix = {}
    for way, (cost, rope) in found:
        old = best.get(way)
        if old is None or cost < old[0] or (cost == old[0] and edits(rope) < edits(old[1])):
            best[way] = (cost, rope)
    return best


def times(left: Matrix, right: Matrix) -> Matrix:
    """The matrix of two sequences, one after the other."""
    return _cheapest(
        ((p, q), (cost + more, (rope, rest)))
        for (p, m), (cost, rope) in left.items()
        for (n, q), (more, rest) in right.items()
        if m == n
    )


def _inserts() -> Matrix:
    """Any number of inserted turns, none included."""
    stay: Matrix = {(p, p): (0, "") for p in range(4)}
    one = {(p, q): (INSERT, "I") for role in "ua" for p, q in _FOLLOWS[role].items()}
    step = _cheapest([*stay.items(), *one.items()])
    return times(times(step, step), step)


INSERTS = _inserts()


def letter_matrix(letter: str) -> Matrix:
    """The edits of one turn, after any inserted ones."""
    ways: list = [((p, p), (DELETE, "D")) for p in range(4)]
    if letter != "x":
        cut = CUT if letter.isupper() else 0
        ways += [(way, (cut, "K")) for way in _FOLLOWS.get(letter.lower(), {}).items()]
        ways += [(way, (REROLE + cut, "R")) for role in "ua" for way in _FOLLOWS[role].items()]
    return times(INSERTS, _cheapest(ways))


def grammar_matrices(rules: Sequence[tuple[str, str]]) -> dict[str, Matrix]:
    """The matrix of every letter and of every rule, a (symbol, pair of earlier symbols)."""
    known = {letter: letter_matrix(letter) for letter in LETTERS}
    for symbol, (left, right) in rules:
        known[symbol] = times(known[left], known[right])
    return known


def cheapest_edits(sequence: str, known: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that repair a sequence of symbols."""
    parts = [known[symbol] for symbol in sequence]
    while len(parts) > 1:  # by halves, so that equal costs are compared over short stretches
        parts = [times(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    whole = times(parts[0], INSERTS) if parts else INSERTS
    ends = [(cost, edits(rope)) for (p, q), (cost, rope) in whole.items() if p == EMPTY and q in (EMPTY, ASSISTANT)]
    return min(ends)
