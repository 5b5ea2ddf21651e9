"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns must be ASCII and are parsed by Python's ``re`` parser. Literals, character classes, groups, alternation,
quantifiers and the ``i`` flag are supported. Anchors, lookarounds and backreferences are rejected.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

import numpy as np

ANY_BYTE = frozenset(range(256))
CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}
MAX_STATES = 50_000


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA.

    Attributes:
        symbols: The equivalence class of each byte. Bytes that no pattern distinguishes share a class.
        transitions: The next state, indexed by current state and symbol.
        accepted: The indices of the patterns accepted in each state.
        start: The initial state.
        dead: The state from which no match is reachable, if there is one.
    """

    symbols: bytes
    transitions: list[list[int]]
    accepted: list[tuple[int, ...]]
    start: int
    dead: int | None

    def matches(self, data: bytes) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Scan ``data`` once, yielding the end offset and pattern indices wherever patterns match."""
        transitions = self.transitions
        accepted = self.accepted
        state = self.start
        for end, symbol in enumerate(data.translate(self.symbols), 1):
            state = transitions[state][symbol]
            if accepted[state]:
                yield end, accepted[state]

    def longest(self, data: bytes, start: int, stop: int) -> int:
        """Return the end offset of the longest match from ``start`` up to ``stop``, or ``start`` if there is none."""
        state, end = self.start, start
        for offset in range(start, stop):
            state = self.transitions[state][self.symbols[data[offset]]]
            if state == self.dead:
                break
            if self.accepted[state]:
                end = offset + 1
        return end


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile ``patterns`` into a single minimal DFA.

    With ``anywhere`` a match may begin at any byte, and with ``backwards`` the automaton reads reversed data.
    """
    nfa = _NFA(len(patterns), backwards)
    entry_states = []
    for pattern_id, pattern in enumerate(patterns):
        parsed = _parser.parse(pattern.encode("ascii"))
        entry_states.append(nfa.sequence(parsed, pattern_id, parsed.state.flags))
    start = nfa.state(None, entry_states)
    if anywhere:
        entry_states.append(nfa.state(ANY_BYTE, [start]))
    return _minimize_dfa(*_determinize(nfa, start, len(patterns)))


class _NFA:
    """A nondeterministic finite automaton built with Thompson's construction. State n accepts pattern n."""

    def __init__(self, num_patterns: int, backwards: bool):
        self.reads: list[frozenset[int] | None] = [frozenset()] * num_patterns
        self.targets: list[list[int]] = [[] for _ in range(num_patterns)]
        self._backwards = backwards

    def state(self, byte_set: frozenset[int] | None, targets: list[int]) -> int:
        """Add a state that transitions to ``targets`` on any byte in ``byte_set``, or on epsilon if it is None."""
        self.reads.append(byte_set)
        self.targets.append(targets)
        return len(self.reads) - 1

    def sequence(self, nodes: Sequence, next_state: int, flags: int) -> int:
        """Build an NFA fragment that matches ``nodes`` and leads to ``next_state``. Return its entry state."""
        for opcode, value in nodes if self._backwards else reversed(nodes):
            if opcode is syntax.BRANCH:
                next_state = self.state(
                    None,
                    [self.sequence(branch, next_state, flags) for branch in value[1]],
                )
            elif opcode is syntax.SUBPATTERN:
                _, added_flags, removed_flags, subpattern = value
                next_state = self.sequence(
                    subpattern, next_state, (flags | added_flags) & ~removed_flags
                )
            elif opcode is syntax.MAX_REPEAT:
                next_state = self._repeat(*value, next_state, flags)
            else:
                next_state = self.state(_byte_set(opcode, value, flags), [next_state])
        return next_state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the byte-consuming and accepting states in the epsilon closure of ``states``."""
        stack, visited = list(states), set()
        while stack:
            state = stack.pop()
            if state not in visited and self.reads[state] is None:
                stack += self.targets[state]
            visited.add(state)
        return frozenset(state for state in visited if self.reads[state] is not None)

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: Sequence,
        next_state: int,
        flags: int,
    ) -> int:
        entry = next_state
        if max_count is syntax.MAXREPEAT:
            entry = self.state(None, [next_state])
            self.targets[entry].append(self.sequence(subpattern, entry, flags))
        else:
            for _ in range(max_count - min_count):
                entry = self.state(
                    None, [next_state, self.sequence(subpattern, entry, flags)]
                )
        for _ in range(min_count):
            entry = self.sequence(subpattern, entry, flags)
        return entry


def _byte_set(opcode, value, flags: int) -> frozenset[int]:
    if opcode in (syntax.LITERAL, syntax.RANGE):
        low, high = (value, value) if opcode is syntax.LITERAL else value
        byte_range = bytes(range(low, high + 1))
        return frozenset(
            byte_range + byte_range.swapcase() if flags & re.IGNORECASE else byte_range
        )
    if opcode is syntax.NOT_LITERAL:
        return ANY_BYTE - _byte_set(syntax.LITERAL, value, flags)
    if opcode is syntax.ANY:
        return ANY_BYTE if flags & re.DOTALL else ANY_BYTE - {ord("\n")}
    if opcode is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(CATEGORIES[value], bytes(ANY_BYTE))))
    if opcode is syntax.IN:
        negated = value[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_byte_set(*member, flags) for member in value[negated:])
        )
        return ANY_BYTE - members if negated else members
    raise ValueError(f"a finite automaton cannot express {opcode}")


def _determinize(
    nfa: _NFA, start: int, num_patterns: int
) -> tuple[bytes, np.ndarray, list[tuple[int, ...]]]:
    """Run subset construction and return the DFA's symbols, transitions and accepted patterns. State 0 is the start."""
    byte_sets = list({byte_set for byte_set in nfa.reads if byte_set is not None})
    membership = np.array(
        [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    )
    _, representatives, symbols = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure([start])]
    state_ids = {subsets[0]: 0}
    transitions = []
    for subset in subsets:
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; replace counted repeats by open ones"
            )
        transitions.append([])
        for byte in representatives.tolist():
            next_subset = nfa.closure(
                target
                for state in subset
                if byte in nfa.reads[state]
                for target in nfa.targets[state]
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions[-1].append(state_ids[next_subset])
    accepted = [
        tuple(sorted(state for state in subset if state < num_patterns))
        for subset in subsets
    ]
    return bytes(symbols.ravel().tolist()), np.array(transitions), accepted


def _minimize_dfa(
    symbols: bytes, transitions: np.ndarray, accepted: list[tuple[int, ...]]
) -> Automaton:
    """Minimize the DFA with Moore's algorithm: partition states by accepted patterns, then refine until stable."""
    group_ids = {
        pattern_ids: group_id
        for group_id, pattern_ids in enumerate(dict.fromkeys(accepted))
    }
    groups = np.array([group_ids[pattern_ids] for pattern_ids in accepted])
    num_groups = 0
    while num_groups <= groups.max():
        num_groups = groups.max() + 1
        signatures = np.column_stack([groups, groups[transitions]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    minimized = groups[transitions[representatives]].tolist()
    accepted = [accepted[representative] for representative in representatives]
    dead = next(
        (
            state
            for state, row in enumerate(minimized)
            if set(row) == {state} and not accepted[state]
        ),
        None,
    )
    return Automaton(symbols, minimized, accepted, int(groups[0]), dead)
