"""Stretches of a text that say the same words over and over.

A run is a stretch of words with a smallest period: words that far apart are
equal, at least four periods long, and neither neighbour continues it. A run of
period p covers four multiples of p in a row, so words that are equal at four
such places are a candidate. Whether a candidate is a run depends on how far the
text stays equal to itself shifted by p, in both directions.

Those extensions are read from a grammar of the words, made by recompression:
blocks of one repeated symbol become one symbol, then pairs of neighbours do, in
turns, until all symbols differ. Equal stretches are compressed alike but for
their edges, so two places are compared by climbing the grammar while their
symbols agree and descending to the first word that differs. That takes a few
steps per level, and all candidates of a batch take them together.

Defined cases: null and empty texts have no words and no runs; repeated rows get
equal results; a text without runs keeps all its words; texts of any length are
read whole; all input columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopledger.llm.texts import annotate

MIN_WORDS, MIN_PERIODS = 6, 4  # the shortest run

# Candidate places tested at once; it bounds the memory of a task, not the result.
PLACES_AT_ONCE = 1 << 20

FIELDS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


@dataclass
class Level:
    """Symbols of one level and how the next level groups them: blocks of one symbol, or pairs."""

    symbols: np.ndarray
    group: np.ndarray  # by symbol: the place of its group on the next level
    first: np.ndarray  # by group: the place of its first symbol, and the end behind the last group
    blocks: bool

    def size(self, group: np.ndarray) -> np.ndarray:
        return self.first[group + 1] - self.first[group]

    def edge(self, group: np.ndarray, step: int) -> np.ndarray:
        """The symbol at which a group is entered, going forward or back."""
        return self.first[group] if step > 0 else self.first[group + 1] - 1


def _grouped(symbols: np.ndarray, heads: np.ndarray, second: np.ndarray, used: int, blocks: bool) -> tuple[Level, np.ndarray]:
    """A level, and the symbols of the next. Groups of several symbols get new ones, told apart by first symbol and ``second``."""
    first = np.flatnonzero(heads)
    level = Level(symbols, np.cumsum(heads) - 1, np.append(first, len(symbols)), blocks)
    above, many = symbols[first], np.diff(level.first) > 1
    names = above[many] * (max(used, len(symbols)) + 1) + second[many]
    above[many] = used + np.unique(names, return_inverse=True)[1]
    return level, above


def grammar(words: np.ndarray) -> list[Level]:
    """Levels from the words up; the symbols of the last all differ. ``words`` are numbers from 0."""
    levels, symbols, turn = [], words.astype("i8"), 0
    while len(np.unique(symbols)) < len(symbols):
        used = int(symbols.max()) + 1
        heads = np.append(True, symbols[1:] != symbols[:-1])
        if not heads.all():
            level, symbols = _grouped(symbols, heads, np.diff(np.append(np.flatnonzero(heads), len(symbols))), used, True)
            levels.append(level)
            used = int(symbols.max()) + 1
        # A bit of each symbol's scrambled number says on which side of a pair it may stand.
        turn += 1
        right = ((symbols + turn) * 0x9E3779B1 >> 15 + turn % 16) & 1 == 1
        joined = np.append(False, right[1:] & ~right[:-1])
        if joined.any():
            first = np.flatnonzero(~joined)
            level, symbols = _grouped(symbols, ~joined, symbols[np.minimum(first + 1, len(symbols) - 1)], used, False)
            levels.append(level)
    return [*levels, Level(symbols, symbols[:0], symbols[:0], False)]


def equal_words(levels: list[Level], i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places ``i`` and ``j`` on, going forward (step 1) or back (-1).

    ``i`` and ``j`` differ, and a word that stops the comparison stands at either end of the text.
    """
    x, y = i.copy(), j.copy()
    stopped = np.full(len(i), len(levels) - 1)
    going = np.arange(len(i))
    for t, level in enumerate(levels[:-1]):
        same = level.symbols[x[going]] == level.symbols[y[going]]
        stopped[going[~same]] = t
        going = going[same]
        a, b = x[going], y[going]
        over, under = level.group[a], level.group[b]
        # Symbols from here to the far end of their groups. Two groups entered at their edges are compared as a whole above.
        rest_a, rest_b = (abs(level.edge(g, -step) - at) + 1 for g, at in ((over, a), (under, b)))
        taken = np.where((rest_a == level.size(over)) & (rest_b == level.size(under)), 0, np.minimum(rest_a, rest_b))
        a, b = a + step * taken, b + step * taken
        apart = (taken > 0) & (rest_a != rest_b)
        x[going], y[going] = np.where(apart, a, level.group[a]), np.where(apart, b, level.group[b])
        stopped[going[apart]] = t
        going = going[~apart]
    for t in range(len(levels) - 2, -1, -1):
        level, down = levels[t], np.flatnonzero(stopped > t)
        a, b = level.edge(x[down], step), level.edge(y[down], step)
        shared = np.minimum(level.size(x[down]), level.size(y[down])) if level.blocks else 1
        taken = step * np.where(level.symbols[a] == level.symbols[b], shared, 0)
        x[down], y[down] = a + taken, b + taken
    return abs(x - i)


def _candidates(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                done: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period of equal words at four multiples of a period in a row.

    The periods of a text only grow. Texts that the caller marks in ``done`` meanwhile are left out from then on.
    """
    low = 1
    while len(sizes) and MIN_PERIODS * low <= sizes.max():
        texts = np.flatnonzero((sizes >= MIN_PERIODS * low) & ~done)
        n_periods = np.minimum(2 * low - 1, sizes[texts] // MIN_PERIODS) - low + 1
        if not len(texts):
            break
        text = np.repeat(texts, n_periods)
        period = low + np.arange(len(text)) - np.repeat(np.cumsum(n_periods) - n_periods, n_periods)
        ends = np.cumsum((sizes[text] - 1) // period - MIN_PERIODS + 2)
        for at in range(0, int(ends[-1]), PLACES_AT_ONCE):
            last = min(at + PLACES_AT_ONCE, int(ends[-1]))
            some = np.arange(np.searchsorted(ends, at, "right"), np.searchsorted(ends, last, "left") + 1)
            before = np.append(0, ends)[some]
            which = np.repeat(some, np.minimum(ends[some], last) - np.maximum(before, at))
            p = period[which]
            place = starts[text[which]] + p * (np.arange(at, last) - np.append(0, ends)[which])
            # A run repeats the words next to its multiples and half a period on as well, which rules out most chance hits.
            for k, near, half in ((0, 0, 0), (1, 0, 0), (2, 0, 0), (0, 1, 0), (1, 1, 0), (0, 0, 1), (1, 0, 1)):
                a = place + k * p + near + half * (p // 2)
                good = words[a] == words[a + p]
                which, p, place = which[good], p[good], place[good]
            yield text[which], place, p
        low *= 2


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs of texts that stand one behind another in ``words``, ordered by start, then period."""
    starts = np.cumsum(sizes) - sizes
    suspects = np.zeros(len(sizes), bool)
    for text, _, _ in _candidates(words, starts, sizes, suspects):
        suspects[text] = True
    texts = np.flatnonzero(suspects)
    if not len(texts):
        return np.zeros((0, 3), "i8")
    # Only texts with a candidate need a grammar. Number 0 stands between them and stops every comparison.
    inner = np.repeat(suspects, sizes)
    own = sizes[texts]
    begins = np.cumsum(own + 1) - own
    marked = np.zeros(int(own.sum()) + len(own) + 1, "i8")
    marked[np.repeat(begins - (np.cumsum(own) - own), own) + np.arange(own.sum())] = words[inner] + 1
    levels = grammar(marked)
    found, reach = [np.zeros((0, 3), "i8")], np.zeros(len(marked), "i8")
    for _, place, p in _candidates(marked, begins, own, np.zeros(len(own), bool)):
        # Inside a run that is known already, a longer period only repeats the shorter one.
        new = reach[place] <= place + (MIN_PERIODS - 1) * p
        place, p = place[new], p[new]
        if not len(place):
            continue
        start = place - equal_words(levels, place - 1, place + p - 1, -1)
        end = place + p + equal_words(levels, place, place + p, 1)
        good = (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * p)) & (reach[start] < end)
        runs = np.stack([start, end, p], axis=1)[good]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
        found.append(runs)
        np.maximum.at(reach, runs[:, 0], runs[:, 1])
        reach = np.maximum.accumulate(reach)
    runs = np.concatenate(found)
    back = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, :2] += (starts[texts] - begins)[back][:, None]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kernel(texts: list[bytes]) -> list[pa.Array]:
    trimmed = pc.ascii_trim_whitespace(pa.array(texts, pa.binary()).cast(pa.string(), safe=False))
    words = pc.ascii_split_whitespace(trimmed).flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0))
    sizes = pc.list_value_length(pc.ascii_split_whitespace(trimmed)).to_numpy().astype("i8") * (pc.binary_length(trimmed).to_numpy() > 0)
    runs = find_runs(words.dictionary_encode().indices.to_numpy(), sizes)
    starts = np.append(0, np.cumsum(sizes))
    repeated = np.zeros(len(words) + 1, "i8")
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    kept = np.cumsum(repeated)[:-1] == 0
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[starts], pa.int32()), words.filter(pa.array(kept)))
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    fields = [runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    structs = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
    of_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], starts), pa.int32()), structs)
    return [pa.array(sizes, pa.int64()), of_text, pc.binary_join(lists, " ")]


def add_runs(docs: DataFrame, column: str = "repeats", text: str = "text") -> DataFrame:
    """Add ``column``: the number of words, all runs (in words from 0), and the text with each run cut to its first period."""
    return annotate(docs, column, FIELDS, lambda: _kernel, text)
