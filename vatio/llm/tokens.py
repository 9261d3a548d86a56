"""Token ids of whole texts, with each distinct word encoded once for many texts.

A byte-pair encoder never joins a word with the white space or the sentence
mark that follows it, so texts are cut there and equal pieces share one encoding.  Pieces are
told apart by 64-bit hashes.  The cache is bounded and starts anew when full.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from pyspark import Broadcast, SparkContext
from tokenizers import Tokenizer

from vatio.llm import text as T

#: Common words are learned again soon after the cache starts anew, and rare ones seldom return.
MAX_CACHED = 500_000
BATCH = 2048
#: Texts are encoded in smaller slices than elsewhere, as each byte takes some dozens while its text is cut up.
SLICE_BYTES = 500_000
SLOT_BITS = 21
_LOADED: dict[tuple, TextEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(sc: SparkContext, path: str) -> Broadcast:
    """The vocabulary file's content for all executors; a vocabulary has a fixed size."""
    with open(path, encoding="utf-8") as f:
        return sc.broadcast(f.read())


def encoder(vocabulary: Broadcast) -> TextEncoder:
    """This worker's encoder for the vocabulary, kept with its cache from task to task."""
    key = (os.getpid(), vocabulary._jbroadcast.id() if vocabulary._jbroadcast else hash(vocabulary.value))
    if key not in _LOADED:
        _LOADED[key] = TextEncoder(vocabulary.value)
    return _LOADED[key]


_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), [*b".,;:!?"])


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: at each text, at white space after another character, at a mark after a Latin letter."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 3:
        white = T.WHITE[data]
        back = lambda k: np.concatenate([np.zeros(k, np.uint8), data[:-k]])
        one, two, three = back(1), back(2), back(3)
        # Wide spaces such as no-break, en or ideographic ones end in these bytes; no cut follows them.
        wide = (two == 0xC2) & (one < 0xA1) | (three == 0xE1) & (two == 0x9A) | (three == 0xE2) & (two < 0x82) \
            | (three == 0xE3) & (two == 0x80)
        letter = _LETTER[one] | (two == 0xC3) & (one != 0x97) & (one != 0xB7)
        cut[:-1] = white & (one > 0x20) & ~wide | _MARK[data] & letter
    cut[offsets] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes slices of texts with a ``tokenizers`` vocabulary, without special tokens."""

    def __init__(self, vocabulary: str, max_cached: int = MAX_CACHED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.max_cached = max_cached
        self._forget()

    def _forget(self) -> None:
        """An empty cache: a slot for each leading part of a hash, and the encodings that slots point to."""
        self.keys, self.entry = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        self.at, self.size, self.known = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32), 0
        self.ids, self.used = np.zeros(1 << 18, np.int32), 0

    def _learn(self, pieces: list[str]) -> None:
        # An encoding takes far more memory than its ids, so only a few exist at a time.
        found = [e.ids for at in range(0, len(pieces), BATCH)
                 for e in self.tokenizer.encode_batch_fast(pieces[at:at + BATCH], add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(size.sum()))
        grown = lambda x, used, more: x if used + more <= len(x) else np.concatenate([x, np.zeros(len(x) + more, x.dtype)])
        self.ids = grown(self.ids, self.used, len(flat))
        self.at, self.size = (grown(x, self.known, len(found)) for x in (self.at, self.size))
        self.ids[self.used:self.used + len(flat)] = flat
        self.at[self.known:self.known + len(found)] = self.used + np.cumsum(size) - size
        self.size[self.known:self.known + len(found)] = size
        self.used, self.known = self.used + len(flat), self.known + len(found)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets of each text's ids)."""
        if self.known > self.max_cached:
            self._forget()
        cuts = _cuts(data, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = T.span_hashes(T.prefix_hashes(data), starts, ends)
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        entry = self.entry[slot]
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            distinct, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            entry[new] = self.known + which
            raw, first = data.tobytes(), new[first]
            self.keys[slot[first]], self.entry[slot[first]] = distinct, entry[first]
            self._learn([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        size = self.size[entry]
        ends_at = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self.ids[np.repeat(self.at[entry] - ends_at[:-1], size) + np.arange(ends_at[-1])]
        return ids, ends_at[np.searchsorted(starts, offsets)]


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
