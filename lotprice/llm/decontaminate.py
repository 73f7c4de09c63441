"""Find benchmark items inside documents, also with a few words changed.

By the pigeonhole principle an item with at most k edits, split into k + 1
pieces, has one piece left exactly as it was. Documents are searched for exact
pieces, and each hit is verified with Myers' bit-parallel edit distance between
the item and the text around the hit. Edits are inserted, removed or replaced
words; words are runs of letters and digits, A-Z lower-cased.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotprice.llm.text import CASELESS, Texts, mix, slices

PROBE_WORDS = 6  # a piece is looked up by its first words
BLOCK_CHARS = 32_000_000
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = texts.runs(_IN_WORD[texts.data])
    return texts.spans(texts.prefix(CASELESS), starts, ends), firsts


def _windows(words: np.ndarray, width: int) -> np.ndarray:
    joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + words[k: k + len(joined)] + np.uint64(1))
    return joined


def best_match(pattern: dict[int, int], length: int, text: list[int]) -> int:
    """Smallest edit distance between a pattern and any stretch of ``text``
    (Myers 1999). ``pattern`` maps each symbol to the bits of its places."""
    full, last = (1 << length) - 1, 1 << (length - 1)
    plus, minus, distance = full, 0, length
    best = length
    for symbol in text:
        equal = pattern.get(symbol, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | (full & ~(horizontal | plus))
        down = plus & horizontal
        distance += 1 if up & last else -1 if down & last else 0
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (full & ~(vertical | up))
        minus = up & vertical
        best = min(best, distance)
    return best


class Items:
    """Benchmark items prepared for search."""

    def __init__(self, ids: list[int], texts: list[str], edit_percent: int):
        self.ids, self.patterns, self.budget = [], [], []
        probes = defaultdict(list)
        rows = [words[a:b] for part in slices(pa.array(texts, pa.string()))
                for words, firsts in [_words(part)] for a, b in zip(firsts, firsts[1:])]
        for item_id, words in zip(ids, rows):
            if not len(words):
                continue
            budget = len(words) * edit_percent // 100
            pattern: dict[int, int] = {}
            for place, word in enumerate(words.tolist()):
                pattern[word] = pattern.get(word, 0) | 1 << place
            bounds = np.linspace(0, len(words), budget + 2).astype(int)
            width = min(PROBE_WORDS, int(np.diff(bounds).min()))
            for offset in bounds[:-1]:
                probes[width].append((int(_windows(words[offset: offset + width], width)[0]), len(self.ids), int(offset)))
            self.ids.append(item_id)
            self.patterns.append((pattern, len(words)))
            self.budget.append(budget)
        self.probes = {}
        for width, found in probes.items():
            found.sort()
            self.probes[width] = (np.array([f[0] for f in found], np.uint64), [f[1:] for f in found])

    def search(self, texts: Texts) -> list[dict[int, int]]:
        """For each text the items it holds, with their edit distance."""
        words, firsts = _words(texts)
        hits: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for width, (keys, places) in self.probes.items():
            windows = _windows(words, width)
            at = np.minimum(np.searchsorted(keys, windows), len(keys) - 1)
            for place in np.flatnonzero(keys[at] == windows).tolist():
                row = int(np.searchsorted(firsts, place, "right")) - 1
                if place + width > firsts[row + 1]:
                    continue
                entry = int(at[place])
                while entry < len(keys) and keys[entry] == windows[place]:
                    item, offset = places[entry]
                    entry += 1
                    if hits[row].get(item) == 0:
                        continue
                    pattern, length = self.patterns[item]
                    budget = self.budget[item]
                    around = words[max(firsts[row], place - offset - budget):
                                   min(firsts[row + 1], place - offset + length + budget)]
                    distance = best_match(pattern, length, around.tolist())
                    if distance <= budget:
                        hits[row][item] = min(distance, hits[row].get(item, distance))
        return hits


def benchmark_matches(benchmark: DataFrame, edit_percent: int = 10):
    """A column function from a text to the benchmark items in it:
    ``array<struct<item_id, distance>>``, empty if there is none.

    ``benchmark`` has ``item_id`` and ``text``. An item of n words is found with
    up to ``edit_percent`` % of n edits. Items are the query set: they are sent
    to the executors in blocks of bounded size, and every text is searched for
    each block. Null texts and items without words match nothing.
    """
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = chars // BLOCK_CHARS + 1
    id_kind = pa.string() if isinstance(benchmark.schema["item_id"].dataType, StringType) else pa.int64()
    kind = f"array<struct<item_id:{benchmark.schema['item_id'].dataType.simpleString()},distance:int>>"

    def search(block: int):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        prepared = spark.sparkContext.broadcast(
            Items([r["item_id"] for r in rows], [r["text"] for r in rows], edit_percent))

        @F.arrow_udf(kind)
        def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = prepared.value
            for column in columns:
                yield pa.array([[{"item_id": known.ids[i], "distance": d} for i, d in sorted(hits.items())]
                                for texts in slices(column) for hits in known.search(texts)],
                               pa.list_(pa.struct([("item_id", id_kind), ("distance", pa.int32())])))

        return found

    searches = [search(block) for block in range(n_blocks)]

    def matches(text: Column | str) -> Column:
        return F.concat(*(one(text) for one in searches)) if n_blocks > 1 else searches[0](text)

    return matches
