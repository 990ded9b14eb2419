"""Token counts of texts under a byte-level BPE tokenizer file (JSON).

Pre-tokens that a worker has not met before lie in one ragged array of symbols,
end to end.  In each round every pre-token merges all places of its pair of
lowest rank at once, the array closes up, and finished pre-tokens leave it.
What survives of a pre-token are its tokens; no ids are built.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelens.llm.bpe import NONE, SPLIT_PATTERN, WORDS, PairTable

KNOWN_WORDS = 200_000      # bound on the words a worker remembers
ROUND_SYMBOLS = 1 << 20    # symbols merged together; one longer pre-token is merged on its own


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself
    if printable, else the next free one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of the given file makes them."""

    def __init__(self, tokenizer_file: bytes):
        spec = json.loads(tokenizer_file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (spec["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout")
                or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        # Symbols below 256 are bytes; the merge of rank r makes symbol 256 + r.
        symbols = {letter: byte for byte, letter in enumerate(byte_letters())}
        merges = np.empty((len(model["merges"]), 3), np.int32)
        for made, merge in enumerate(model["merges"], 256):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merges[made - 256] = symbols[left], symbols[right], made
            if symbols.setdefault(left + right, made) != made:
                raise ValueError(f"two merges make the token {left + right!r}")
        self.table = PairTable(*merges.T)
        self.pieces = regex.compile(SPLIT_PATTERN)
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of every text.  A string of an added token is one token."""
        added = [len(self.added.findall(t)) if t else 0 for t in texts]
        words = [[w for part in self.added.split(t) for w in WORDS.findall(part)] if n else WORDS.findall(t or "")
                 for t, n in zip(texts, added)]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        fresh = {word: self.pieces.findall(word) for word in set().union(*words).difference(self.known)}
        pieces = list(set().union(*fresh.values()))
        sizes = dict(zip(pieces, self.count_pieces([p.encode() for p in pieces]).tolist()))
        self.known.update((word, sum(map(sizes.__getitem__, parts))) for word, parts in fresh.items())
        return [n + sum(map(self.known.__getitem__, found)) for n, found in zip(added, words)]

    def count_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of every pre-token."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, start = np.zeros(len(pieces), np.int64), 0
        ends = np.cumsum(sizes)
        while start < len(pieces):
            stop = max(start + 1, np.searchsorted(ends, ends[start] - sizes[start] + ROUND_SYMBOLS, "right"))
            symbols = np.frombuffer(b"".join(pieces[start:stop]), np.uint8).astype(np.int32)
            counts[start:stop] = self._merge(symbols, sizes[start:stop])
            start = stop
        return counts

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        counts = sizes.copy()
        owners = np.flatnonzero(sizes)       # pre-tokens still in the array
        sizes = sizes[owners]
        # ranks[i] belongs to the pair of symbols i and i + 1 of one pre-token.
        ranks = np.full(len(symbols), NONE, np.int32)
        ranks[:-1] = self.table.rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(sizes) - 1] = NONE
        while len(owners):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            open_ = lowest != NONE
            if not open_.all():
                counts[owners[~open_]] = sizes[~open_]
                stays = np.repeat(open_, sizes)
                symbols, ranks = symbols[stays], ranks[stays]
                owners, sizes, lowest = owners[open_], sizes[open_], lowest[open_]
                if not len(owners):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Of overlapping places, as in "aaa", every second one merges, from the left.
            opens = np.diff(at, prepend=-2) > 1
            at = at[(at - np.maximum.accumulate(np.where(opens, at, 0))) % 2 == 0]
            symbols[at] = ranks[at]
            ranks[at] = ranks[at + 1]        # NONE where the pre-token ends
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            sizes = sizes - np.add.reduceat(~keep, np.cumsum(sizes) - sizes, dtype=np.int64)
            symbols, ranks = symbols[keep], ranks[keep]
            at = at - np.arange(len(at))
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[~last[near]]
            ranks[near] = self.table.rank(symbols[near], symbols[near + 1])
        return counts


@lru_cache(maxsize=2)
def counter(tokenizer_file: bytes) -> TokenCounter:
    """One counter per Python worker and tokenizer."""
    return TokenCounter(tokenizer_file)


def count_tokens(text: Column, tokenizer_file: bytes) -> Column:
    """Number of tokens of a text column, without special tokens at its ends.

    Null and empty texts have none.  ``tokenizer_file`` is the content of the
    JSON file; it travels to the tasks with the function (under 2 MB).
    """

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = counter(tokenizer_file)
        for batch in batches:
            yield pa.array([n for i in range(0, len(batch), 200) for n in own.count(batch[i:i + 200].to_pylist())], pa.int64())

    return counted(text)
