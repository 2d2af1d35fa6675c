"""Many regular expressions in one deterministic automaton over bytes.

Supported syntax: literals, ``\\xNN`` and escaped punctuation, ``[...]``,
``(...)``, ``|``, ``?``, ``*``, ``+`` and ``{m}``. Each expression becomes a
nondeterministic automaton; the subset construction joins them all, and equal
states are merged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

TOKEN = re.compile(rb"\\x(?P<hex>[0-9a-fA-F]{2})|\\(?P<escaped>.)|(?P<set>\[[^\]]+\])|\{(?P<times>\d+)\}|(?P<mark>[()|?*+])|(?P<plain>.)", re.S)


def syntax_tree(pattern: str, any_case: bool = False) -> tuple:
    """("set", bytes) | ("cat", a, b) | ("or", a, b) | ("many", a) | ("none",)."""
    tokens = [(m.lastgroup, m[m.lastgroup]) for m in TOKEN.finditer(pattern.encode("ascii"))]

    def letters(members: set[int]) -> tuple:
        text = bytes(members)
        return "set", frozenset(text + (text.upper() + text.lower() if any_case else b""))

    def unit() -> tuple:
        kind, value = tokens.pop(0)
        if value == b"(" and kind == "mark":
            inner = either()
            tokens.pop(0)
            return inner
        if kind == "set":
            inside = re.sub(rb"\\x(..)", lambda m: bytes([int(m[1], 16)]), value[1:-1])
            spans = re.findall(rb"(.)-(.)|(.)", inside, re.S)
            return letters({b for lo, hi, one in spans for b in (range(lo[0], hi[0] + 1) if lo else one)})
        return letters({int(value, 16) if kind == "hex" else value[0]})

    def sequence() -> tuple:
        whole = ("none",)
        while tokens and tokens[0] not in (("mark", b"|"), ("mark", b")")):
            part = unit()
            while tokens and (tokens[0][0] == "times" or tokens[0] in (("mark", b"?"), ("mark", b"*"), ("mark", b"+"))):
                kind, value = tokens.pop(0)
                if kind == "times":
                    once, part = part, ("none",)
                    for _ in range(int(value)):
                        part = ("cat", part, once)
                else:
                    part = {b"?": ("or", part, ("none",)), b"*": ("many", part), b"+": ("cat", part, ("many", part))}[value]
            whole = ("cat", whole, part)
        return whole

    def either() -> tuple:
        choice = sequence()
        while tokens and tokens[0] == ("mark", b"|"):
            tokens.pop(0)
            choice = ("or", choice, sequence())
        return choice

    return either()


def backwards(tree: tuple) -> tuple:
    """The expression that matches the same strings read from their ends."""
    if tree[0] == "cat":
        return "cat", backwards(tree[2]), backwards(tree[1])
    return (tree[0], *map(backwards, tree[1:])) if tree[0] in ("or", "many") else tree


@dataclass(frozen=True)
class Automaton:
    """``steps[state + byte]`` is the next state; states are multiples of 256,
    0 is the first, and those from ``accepting`` on accept the expressions in
    ``accepts``."""

    steps: list[int]
    accepting: int
    accepts: dict[int, tuple[int, ...]]
    dead: int | None

    def longest(self, data: bytes, start: int) -> int:
        """The end of the longest match at ``start``, or -1."""
        state, end = 0, -1
        for i in range(start, len(data)):
            state = self.steps[state + data[i]]
            if state >= self.accepting:
                end = i + 1
            elif state == self.dead:
                break
        return end


def compile_automaton(trees: list[tuple], anywhere: bool) -> Automaton:
    """One automaton for all expressions, anchored at the first byte unless
    they may begin ``anywhere``."""
    free: list[list[int]] = []  # moves without a byte
    moves: list[tuple[frozenset[int], int] | None] = []

    def state() -> int:
        free.append([])
        moves.append(None)
        return len(free) - 1

    def build(tree: tuple, start: int) -> int:
        if tree[0] == "cat":
            return build(tree[2], build(tree[1], start))
        begin, end = state(), state()
        free[start].append(begin)
        if tree[0] == "set":
            moves[begin] = (tree[1], end)
        elif tree[0] == "or":
            for branch in tree[1:]:
                free[build(branch, begin)].append(end)
        else:
            free[begin].append(end)
            if tree[0] == "many":
                free[build(tree[1], begin)].append(begin)
        return end

    start = state()
    ends = {build(tree, start): i for i, tree in enumerate(trees)}

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for after in free[todo.pop()]:
                if after not in seen:
                    seen.add(after)
                    todo.append(after)
        return frozenset(x for x in seen if moves[x] or x in ends)

    # Bytes that no set tells apart share a column.
    sets = list({m[0] for m in moves if m})
    column_of = [tuple(b in s for s in sets) for b in range(256)]
    columns = {kind: i for i, kind in enumerate(dict.fromkeys(column_of))}
    byte_of = {i: column_of.index(kind) for kind, i in columns.items()}
    first = closed({start})
    names, todo, table = {first: 0}, [first], []
    for subset in todo:
        row = []
        for i in range(len(columns)):
            after = {m[1] for x in subset if (m := moves[x]) and byte_of[i] in m[0]}
            target = closed(after | {start}) if anywhere else closed(after)
            if target not in names:
                names[target] = len(names)
                todo.append(target)
            row.append(names[target])
        table.append(row)
    accepts = [tuple(sorted({ends[x] for x in subset if x in ends})) for subset in todo]

    # Merge states until all members of a block move to the same blocks.
    table = np.array(table)
    kinds = {kind: i for i, kind in enumerate(sorted(set(accepts)))}
    block = np.array([kinds[a] for a in accepts])
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        if finer.max() == block.max():
            break
        block = finer.ravel()
    _, one_of = np.unique(block, return_index=True)
    order = sorted(range(len(one_of)), key=lambda b: (bool(accepts[one_of[b]]), b != block[0]))
    rank = np.empty(len(order), int)
    rank[order] = np.arange(len(order))
    by_byte = table[one_of[order]][:, [columns[k] for k in column_of]]
    steps = 256 * rank[block[by_byte]]
    found = {256 * i: accepts[one_of[b]] for i, b in enumerate(order) if accepts[one_of[b]]}
    dead = next((256 * i for i in range(len(order)) if 256 * i not in found and (steps[i] == 256 * i).all()), None)
    return Automaton(steps.ravel().tolist(), min(found, default=steps.size), found, dead)
