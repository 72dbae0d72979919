"""Token ids of many texts at once, by the ranks of a public byte-level BPE vocabulary.

No token of such a vocabulary reaches from a letter into the white space after
it. A text can therefore be cut before each space that follows a visible
character, each distinct cut piece encoded once in a Python worker, and the ids
put together again: the result is that of encoding the whole text.
"""

from __future__ import annotations

import base64
import json
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from bazaar.llm.text_arrays import gather, span_hashes, utf8

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """What is sent to the tasks: a rank file's contents (one base64 token and its rank on a line), and special tokens with their ids."""

    ranks: bytes
    special: tuple[tuple[str, int], ...]


def read_vocabulary(path: str) -> Vocabulary:
    """Read ``path``.tiktoken for the ranks and ``path``.json for the special tokens, which are also found inside texts."""
    added = json.loads(Path(f"{path}.json").read_text())["added_tokens"]
    return Vocabulary(Path(f"{path}.tiktoken").read_bytes(), tuple((token["content"], token["id"]) for token in added))


MOST_KNOWN = 2_000_000  # pieces whose ids are kept for later texts; beyond that, the collection starts anew


@lru_cache(maxsize=2)
def encoder(vocabulary: Vocabulary) -> "Encoder":
    """The vocabulary's encoder, made once in each Python worker."""
    return Encoder(vocabulary)


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        special = dict(vocabulary.special)
        if any(" " in token for token in special):
            raise ValueError("texts are cut at spaces, so special tokens can't hold any")
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens=special)
        tokens |= {token.encode(): rank for token, rank in special.items()}
        self._lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        self._lengths[list(tokens.values())] = [len(token) for token in tokens]
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the offsets of the texts in them; a null is an empty text."""
        data, offsets = utf8(column)
        starts, lengths, first = self._pieces(data, offsets)
        found, kept, piece = np.unique(span_hashes(data, starts, starts + lengths), return_index=True, return_inverse=True)
        place = self._remember(data, starts[kept], lengths[kept], found)[piece]
        ends = np.concatenate([[0], np.cumsum(self._sizes[place])])
        return gather(self._ids, self._at[place], self._sizes[place]), ends[first]

    def _forget(self) -> None:
        self._known, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._at = self._sizes = np.zeros(0, np.int64)

    def _remember(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Encode the pieces not met before (by their hashes, sorted), and return where each one is noted."""
        if len(self._known) > MOST_KNOWN:
            self._forget()
        place = np.searchsorted(self._known, found)
        new = np.ones(len(found), bool)
        inside = place < len(self._known)
        new[inside] = self._known[place[inside]] != found[inside]
        ids, at, sizes = self._encode_pieces(data, starts[new], lengths[new])
        self._known = np.insert(self._known, place[new], found[new])
        self._at = np.insert(self._at, place[new], at + len(self._ids))
        self._sizes = np.insert(self._sizes, place[new], sizes)
        self._ids = np.concatenate([self._ids, ids])
        return place + np.cumsum(new) - new

    @staticmethod
    def _visible(data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether the character that ends at each position is surely no white space."""
        last, before = data[at], data[np.maximum(at - 1, 0)]
        return ((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (before >= 0xC3) & (before < 0xE0))

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spaces = np.flatnonzero(data[1:] == 0x20) + 1
        opens = np.zeros(len(data), bool)
        opens[spaces[self._visible(data, spaces - 1)]] = True
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(opens)
        return starts, np.diff(np.append(starts, len(data))), np.searchsorted(starts, offsets)

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces, and where each one's ids start and how many they are."""
        if not len(starts):
            return np.zeros(0, np.uint32), starts, lengths
        joins = (data[starts] == 0x20) & self._visible(data, starts + lengths - 1)
        joined = np.flatnonzero(joins)
        ids = self._encoding.encode_to_numpy(gather(data, starts[joined], lengths[joined]).tobytes().decode(), allowed_special="all")
        edges = np.searchsorted(np.cumsum(self._lengths[ids]), np.concatenate([[0], np.cumsum(lengths[joined])]), side="right")
        at, sizes = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        at[joined], sizes[joined] = edges[:-1], np.diff(edges)
        parts, end = [ids], len(ids)
        for k in np.flatnonzero(~joins):
            own = self._encoding.encode_to_numpy(data[starts[k] : starts[k] + lengths[k]].tobytes().decode(), allowed_special="all")
            parts.append(own)
            at[k], sizes[k] = end, len(own)
            end += len(own)
        return np.concatenate(parts), at, sizes
