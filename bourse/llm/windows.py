"""Names of all fixed-length windows of a sequence, and runs of windows that
are found through the same place.

Names are built by prefix doubling: two neighbouring stretches of equal length
give the name of the stretch of twice that length, so equal stretches have
equal names whatever stands around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from bourse.llm.words import joined

PART = 1 << 22  # windows taken at a time; positions below fit in 24 bits
PLACE = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows. A window's anchor is the stretch of
    ``gram`` units in it with the least name, so equal windows have equal
    anchors at equal places, and a run shares one anchor.

    first, last: the windows at both ends; anchor: its name; name: of all that
    the run's windows cover, and where in it the anchor lies.
    """

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    name: np.ndarray


def stretch_names(units: np.ndarray, lengths: tuple[int, ...]) -> Iterator[np.ndarray]:
    """The names of all stretches of each of the rising ``lengths``."""
    names, size = units, 1
    for length in lengths:
        while 2 * size <= length:
            names, size = joined(names[:-size], names[size:]), 2 * size
        rest = length - size
        yield joined(names[:-rest], names[rest:]) if rest else names


def runs(units: np.ndarray, window: int, gram: int) -> Iterator[Runs]:
    """The runs of all windows of a sequence, part by part."""
    for base in range(0, max(0, len(units) - window + 1), PART):
        part = units[base : base + PART + window - 1]
        grams, windows = stretch_names(part, (gram, window))
        least = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64)
        size, wide = 1, window - gram + 1
        while 2 * size <= wide:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < wide:
            least = np.minimum(least[: size - wide], least[wide - size :])
        at = (least & PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        place = at[first]
        offsets = ((place - first) << 24 | place - last).astype(np.uint64)
        yield Runs(first + base, last + base, grams[place], joined(joined(windows[first], windows[last]), offsets))
