"""Count the tokens of texts under a byte-pair vocabulary with word ends.

Pre-tokens that were not seen before are held together as one ragged array of
symbols. In each step every pre-token applies its lowest-ranked pair, all of
them at the same time, until none has a pair left; the symbols that survive
are its tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lotprice.llm.text import slices

REMEMBERED_WORDS = 400_000
_NO_PAIR = np.iinfo(np.int64).max


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next free one from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class WordTokens(dict):
    """Number of tokens of each white-space separated word (UTF-8 bytes)."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        vocab = model["vocab"]
        end = model["end_of_word_suffix"]
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + end] for s in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def learn(self, words: set[bytes]) -> None:
        """Count and remember the tokens of words."""
        words = list(words)
        pieces: list[bytes] = []
        owner: list[int] = []
        counts = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            text = word.decode("utf-8", "replace")
            parts = [text]
            if self.special is not None and "<" in text:
                parts = self.special.split(text)
                counts[i] = len(parts) - 1
            for part in parts:
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found = self.pieces(part.lower())
                pieces += [p.encode() for p in found]
                owner += [i] * len(found)
        if pieces:
            counts += np.bincount(owner, self.surviving(pieces), len(words)).astype(np.int64)
        self.update(zip(words, counts.tolist()))

    def surviving(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each piece once no pair can be merged."""
        lengths = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        piece = np.repeat(np.arange(len(pieces)), lengths)
        result = lengths.copy()
        while len(symbols) > 1:
            pair = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
            known = (self.pair_keys[at] == pair) & (piece[:-1] == piece[1:])
            rank = np.append(np.where(known, self.ranks[at], _NO_PAIR), _NO_PAIR)
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(piece)))
            chosen = (rank == np.repeat(lowest, sizes)) & (rank != _NO_PAIR)
            # In a run such as "aaaa" neighbouring pairs overlap: take every second one.
            hits = np.flatnonzero(chosen)
            run = np.cumsum(np.append(True, np.diff(hits) > 1)[: len(hits)]) - 1
            first = hits[np.searchsorted(run, run)] if len(hits) else hits
            hits = hits[(hits - first) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = np.repeat(lowest != _NO_PAIR, sizes)  # the others are finished
            keep[hits + 1] = False
            np.subtract.at(result, piece[hits], 1)
            symbols, piece = symbols[keep], piece[keep]
        return result


@lru_cache(maxsize=2)
def _loaded(definition: str) -> WordTokens:
    return WordTokens(definition)


def token_counter(spark: SparkSession, tokenizer_file: str):
    """A column function from a text to ``struct<n_bytes, n_tokens>``.

    Counts equal those of the vocabulary's own library without added begin or
    end tokens; the strings of special tokens inside a text count as one token
    each. Null and empty texts have 0 bytes and 0 tokens. The vocabulary file
    (a few MB) is read where this is called and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())

    @F.arrow_udf("n_bytes long, n_tokens long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _loaded(definition.value)
        for column in columns:
            n_bytes, n_tokens = [], []
            for texts in slices(column, 1 << 22):
                raw = texts.data.tobytes()
                bounds = texts.bounds.tolist()
                rows = [raw[a:b].split() for a, b in zip(bounds, bounds[1:])]
                new = set().union(*rows)
                fresh = {word for word in new if word not in known}
                if len(known) + len(fresh) > REMEMBERED_WORDS:
                    known.clear()
                    fresh = new
                known.learn(fresh)
                n_tokens += [sum(map(known.__getitem__, row)) for row in rows]
                n_bytes += np.diff(texts.bounds).tolist()
            yield pa.StructArray.from_arrays(
                [pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())], ["n_bytes", "n_tokens"])

    def counted(text: Column | str) -> Column:
        return count(text)

    return counted
