"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of words that occurs in some test item. Reading
a document's words through it gives, at each word, the longest run ending there
that a test item contains. Runs of at least ``WINDOW`` words count as leaked,
and so does a whole item that is shorter. Before the automaton reads anything,
array operations skip words that no item has beside each other, which leaves
little of a clean document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motorlot.executors import ship_by_value
from motorlot.llm.textblocks import byte_table, find_words, mix, span_hashes, text_blocks, utf8, widened
from motorlot.session import materialize

ship_by_value(__name__)

WINDOW = 10
# Words of test items in one automaton (under 100 MB); more items are matched in further passes.
AUTOMATON_WORDS = 100_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = byte_table(r"[0-9a-z]")


@dataclass
class Automaton:
    """States with their transitions by word, longest run, suffix link and the items they tell of."""

    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    longest: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    # Items by the state that holds one of their windows, with the window's length.
    windows: dict[int, set[tuple[int, str | None]]] = field(default_factory=dict)
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    shortest: int = WINDOW

    def _state(self, step: dict[int, int], longest: int, link: int) -> int:
        self.step.append(step)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the shorter runs of ``target``, which now occur in more places than its longer ones."""
        copy = self._state(dict(self.step[target]), self.longest[state] + 1, self.link[target])
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        self.link[target] = copy
        return copy

    def extend(self, last: int, word: int) -> int:
        """Add one more word of an item; ``last`` is the state of the item so far."""
        known = self.step[last].get(word)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.longest[last] + 1, 0)
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            fits = self.longest[target] == self.longest[state] + 1
            self.link[new] = target if fits else self._split(state, word, target)
        return new

    def read(self, words: list[int]):
        """For each word, the state and length of the longest run of an item that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            yield state, length

    def holder(self, state: int, length: int) -> int:
        """The state that stands for the last ``length`` words of a run in ``state``."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state


def _pair_keys(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(3) + words[1:])


def _words(data: np.ndarray, offsets: np.ndarray):
    data = _LOWER[data]
    starts, ends, first = find_words(data, offsets, _WORD)
    return starts, ends, first, span_hashes(data, starts, ends)


def build_automaton(items: list[tuple[str | None, str | None]]) -> Automaton:
    """The automaton of test items (id, text)."""
    automaton = Automaton()
    _, _, first, hashes = _words(*utf8(pa.array([text for _, text in items], pa.string())))
    sequences = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    automaton.words = np.unique(hashes)
    automaton.pairs = np.unique(np.concatenate([np.zeros(0, np.uint64), *(_pair_keys(s) for s in sequences if len(s) > 1)]))
    for words in sequences:
        state = 0
        for word in words.tolist():
            state = automaton.extend(state, word)
    for (item, _), words in zip(items, sequences):
        size = min(WINDOW, len(words))
        if not size:
            continue
        automaton.shortest = min(automaton.shortest, size)
        for state, length in automaton.read(words.tolist()):
            if length >= size:
                automaton.windows.setdefault(automaton.holder(state, size), set()).add((size, item))
    return automaton


def _among(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def find_leaks(automaton: Automaton, first: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, dict[int, set[str | None]]]:
    """Which words stand in a leaked run, and the leaked items of each text that has any."""
    hit = np.zeros(len(hashes), bool)
    items: dict[int, set] = {}
    if not len(hashes) or not automaton.windows:
        return hit, items
    # A run continues where a pair of neighbouring words also stands in an item.
    known = _among(automaton.words, hashes)
    joined = np.zeros(len(hashes), bool)
    both = np.flatnonzero(known[1:] & known[:-1])
    joined[both + 1] = _among(automaton.pairs, mix(hashes[both] * np.uint64(3) + hashes[both + 1]))
    joined[first[:-1][first[:-1] < len(hashes)]] = False
    begins = np.flatnonzero(~joined)
    ends = np.append(begins[1:], len(hashes))
    long_enough = (ends - begins >= automaton.shortest) & known[begins]
    for begin, end in zip(begins[long_enough].tolist(), ends[long_enough].tolist()):
        text = int(np.searchsorted(first, begin, side="right")) - 1
        for at, (state, length) in enumerate(automaton.read(hashes[begin:end].tolist()), begin):
            # Each suffix link leads to shorter runs that end at the same word.
            while state > 0:
                for size, item in automaton.windows.get(state, ()):
                    if size <= length:
                        hit[at - size + 1 : at + 1] = True
                        items.setdefault(text, set()).add(item)
                state = automaton.link[state]
    return hit, items


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[tuple[str | None, str]], bool]]:
    """Test items (id, text) in blocks for one automaton each, and whether a block is the last; only one is in memory at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if size >= AUTOMATON_WORDS:
            yield block, False
            block, size = [], 0
        block.append((None if row.item_id is None else str(row.item_id), row.text))
        size += len(row.text.split())
    yield block, True


def remove_leaks(docs: DataFrame, items: DataFrame, with_text: bool = True) -> DataFrame:
    """``docs`` with n_words, n_hit and leaked_items; its text loses every leaked run of words.

    ``items`` has item_id and text. Words are runs of letters and digits,
    compared without regard to the case of A to Z. A run is leaked if it has
    ``WINDOW`` words that follow each other in one item, or all words of a
    shorter item. Null texts have no words and stay null; items without words
    match nothing, and a null item_id is not listed. Each row is handled by
    itself. With ``with_text`` false the text column is left out. Columns of
    ``docs`` named like a result, or ``hits``, are replaced.
    """
    docs = docs.drop(*_FOUND)
    for k, (block, last) in enumerate(_item_blocks(items)):
        docs = _read_texts(materialize(docs, "leaks") if k else docs, build_automaton(block), cut=last and with_text)
    return docs.drop("hits") if with_text else docs.drop("hits", "text")


# What a reading finds: counts, items, and the leaked words as pairs of first and last word number.
_FOUND = ("n_words", "n_hit", "leaked_items", "hits")


def _without(data: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, hits: np.ndarray) -> str:
    """A text, given by its bounds in ``data``, without the bytes from the first to the last word of every hit."""
    edges = np.concatenate([text[:1], np.stack([starts[hits[::2]], ends[hits[1::2]]], axis=1).ravel(), text[1:]])
    return b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()


def _read_texts(docs: DataFrame, automaton: Automaton, cut: bool) -> DataFrame:
    """Read the documents through one automaton, adding to what earlier readings found.

    With ``cut`` the texts lose all hits in the same pass, since a second one would
    need further Python workers beside these.
    """
    # Plain collections, since executors may not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(vars(automaton))
    later = "hits" in docs.columns

    def read(batches):
        automaton = Automaton(**shared.value)
        for batch in text_blocks(batches):
            columns = dict(zip(batch.schema.names, batch.columns))
            data, offsets = utf8(columns["text"])
            starts, ends, first, hashes = _words(data, offsets)
            hit, items = find_leaks(automaton, first, hashes)
            leaked = [items.get(k, set()) for k in range(batch.num_rows)]
            if later:
                for k, (pairs, found) in enumerate(zip(columns["hits"].to_pylist(), columns["leaked_items"].to_pylist())):
                    leaked[k] = leaked[k] | set(found)
                    for begin, last in zip(pairs[::2], pairs[1::2]):
                        hit[first[k] + begin : first[k] + last + 1] = True
            sums = np.concatenate([[0], np.cumsum(hit)])
            n_hit = sums[first[1:]] - sums[first[:-1]]
            hits = [[] for _ in leaked]
            for k in np.flatnonzero(n_hit).tolist():
                edge = np.diff(np.concatenate([[0], hit[first[k] : first[k + 1]].view(np.int8), [0]]))
                hits[k] = np.stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1], axis=1).ravel()
            if cut and n_hit.any():
                texts = columns["text"].to_pylist()
                for k in np.flatnonzero(n_hit).tolist():
                    texts[k] = _without(data, offsets[k : k + 2], starts[first[k] :], ends[first[k] :], hits[k])
                columns["text"] = pa.array(texts, pa.string())
            columns |= {
                "n_words": pa.array(np.diff(first), pa.int64()),
                "n_hit": pa.array(n_hit, pa.int64()),
                "leaked_items": pa.array([sorted(x for x in found if x is not None) for found in leaked], pa.list_(pa.string())),
                "hits": pa.array(hits, pa.list_(pa.int32())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    found = {"n_words": "long", "n_hit": "long", "leaked_items": "array<string>", "hits": "array<int>"}
    return docs.mapInArrow(read, docs.schema if later else widened(docs.schema, **found))
