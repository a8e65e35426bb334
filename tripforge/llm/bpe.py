"""Byte-pair encoding of text in linear time, and decoding.

A sequence of tokens is what merging pairs by rank gives if and only if every
two neighbours in it are compatible, that is, if merging the text of just
these two gives them back.  So instead of merging, the encoder walks through
the text from longest match to longest match, takes a shorter match where the
neighbours aren't compatible, and steps back where no match is left.  A place
at which it had to step back is never tried again, which bounds the work by
the length of the text.
"""

from __future__ import annotations

import base64
import gc
import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tripforge.llm.shared import computed, once_each

#: Contractions, words, numbers and other signs, each with a space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two signs that aren't white space: it always belongs to what comes after it.
BORDER = re.compile(r"(?<=\S) (?=\S)")
#: A space that is no such border.
OTHER_SPACE = re.compile(r"\s | \s|^ | $")
#: Entries of each cache in a task's process.
CACHE = 1 << 18
#: Longest text that is kept in a cache; longer ones hardly come twice and would fill the memory.
KEPT = 64
NEVER = 1 << 62


class Cache(dict):
    """A dictionary that works out missing entries, and forgets those not used since it last was half full."""

    def __init__(self, work_out: Callable, limit: int = CACHE):
        super().__init__()
        self.work_out, self.limit, self.older = work_out, limit, {}

    def __missing__(self, key):
        if len(key) > KEPT:
            return self.work_out(key)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        value = self[key] = self.work_out(key) if value is None else value
        return value


class Merges:
    """What merging does at the border of two tokens.

    ``rank`` gives the rank at which two neighbours merge, or None.  Tokens are
    strings with one character for each symbol that merging starts from.
    """

    def __init__(self, rank: Callable[[str, str], int | None]):
        self.rank = rank
        self.known = Cache(lambda pair: self.compatible(*pair))
        self.last = {}
        self.edges = Cache(lambda key: self._edge(*key))

    def last_merge(self, token: str) -> tuple[str, str, int] | None:
        """The two parts that are merged last to form a token, and the rank; None if merging doesn't form it."""
        if token not in self.last:
            symbols, rank = list(token), -1
            while len(symbols) > 2 and rank < NEVER:
                rank, place = min((self._rank(a, b), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if rank < NEVER:
                    symbols[place:place + 2] = [symbols[place] + symbols[place + 1]]
            rank = self._rank(*symbols) if len(symbols) == 2 else NEVER
            self.last[token] = (*symbols, rank) if rank < NEVER else None
        return self.last[token]

    def _rank(self, a: str, b: str) -> int:
        rank = self.rank(a, b)
        return NEVER if rank is None else rank

    def _edge(self, token: str, side: int) -> list[tuple[str, int, int]]:
        """What stands at the left (0) or right (1) edge while a token is formed: text, rank from which, rank until which."""
        found, until = [], NEVER
        while len(token) > 1:
            *parts, since = self.last_merge(token)
            found.append((token, since, until))
            token, until = parts[side], since
        return [*found, (token, -1, until)] if token else []

    def compatible(self, a: str, b: str) -> bool:
        """Whether merging the text of ``a`` and ``b`` gives these two tokens.

        It doesn't if something at the right edge of ``a`` merges with
        something at the left edge of ``b`` before either is merged on its own
        side.  Of equal ranks the leftmost merge comes first.  ``a`` may be
        empty, at the start of a text.  Only what stands at both edges at the
        same time can merge, so the two edges are walked back in time together.
        """
        left, right = self.edges[a, 1], self.edges[b, 0]
        i = j = 0
        while i < len(left) and j < len(right):
            (x, since_x, until_x), (y, since_y, until_y) = left[i], right[j]
            rank = self.rank(x, y)
            if rank is not None and (at := max(rank, since_x, since_y)) < until_x and at <= until_y:
                return False
            if since_x >= since_y:
                i += 1
            else:
                j += 1
        return True


class ByteEncoder:
    """Encoder for a vocabulary given as token bytes and ids, where lower ids merge first."""

    def __init__(self, ids: dict[bytes, int]):
        self.ids = {token.decode("latin-1"): i for token, i in ids.items()}
        self.packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.merges = Merges(lambda a, b: self.ids.get(a + b))
        self.matcher = ahocorasick.Automaton()
        #: The longest token that each start of a token starts with, and the next shorter one for each token.
        self.longest, self.shorter = {}, {}
        for token in sorted(self.ids):  # what a token starts with comes before it
            if len(token) == 1 or self.merges.last_merge(token):  # others can't come out of merging
                self.matcher.add_word(token, True)
                best = ""
                for n in range(1, len(token)):
                    best = self.longest.setdefault(token[:n], best)
                self.longest[token], self.shorter[token] = token, best
        self.matcher.make_automaton()
        self.width = max(map(len, self.longest))
        self.split = regex.compile(PATTERN).findall
        self.pieces = Cache(self._piece)
        self.words = Cache(self._word, 2 * CACHE)

    def tokens(self, text: str) -> list[str]:
        """Tokens of one piece, whose bytes are given as Latin-1 characters."""
        if text in self.ids:
            return [text]
        start, longest, shorter, compatible = self.matcher.longest_prefix, self.longest, self.shorter, self.merges.known
        found, dead, place, before, width, length = [], set(), 0, "", self.width, len(text)
        token = longest[text[:start(text[:width])]]
        while True:
            while token and not (compatible[before, token] and place + len(token) not in dead):
                token = shorter[token]
            if token:
                found.append(token)
                place += len(token)
                if place == length:
                    return found
                before, rest = token, text[place:place + width]
                token = longest[rest[:start(rest)]]
            else:
                dead.add(place)
                place -= len(before)
                token = shorter[found.pop()]
                before = found[-1] if found else ""

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        first, *words = BORDER.split(text) if OTHER_SPACE.search(text) else text.split(" ")
        return self._joined(self.split(first)) + b"".join(map(self.words.__getitem__, words))

    def _word(self, word: str) -> bytes:
        """Ids of what stands between two borders, with the space before it."""
        piece, *others = self.split(" " + word)
        return self.words[piece[1:]] + self._joined(others) if others else self._piece(piece)

    def _joined(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _piece(self, piece: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.tokens(piece.encode("utf-8", "replace").decode("latin-1"))))


class ByteDecoder:
    """Decoder for a vocabulary given as token bytes and ids."""

    def __init__(self, ids: dict[bytes, int]):
        self.content = np.frombuffer(b"".join(ids), np.uint8)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        places = np.fromiter(ids.values(), np.int64, len(ids))
        self.lengths, self.starts = np.zeros((2, places.max() + 1), np.int64)
        self.lengths[places] = lengths
        if not self.lengths.all():
            raise ValueError("the ids of a vocabulary must run from 0 without gaps")
        self.starts[places] = lengths.cumsum() - lengths

    def decode(self, ids: bytes) -> bytes:
        """Bytes of a text from its packed ids, some at a time, as each byte's place takes more memory than the byte."""
        ids = np.frombuffer(ids, "<u4")
        return b"".join(self._bytes(ids[start:start + CACHE]) for start in range(0, len(ids), CACHE))

    def _bytes(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = lengths.cumsum()
        places = np.repeat(self.starts[ids] - ends + lengths, lengths)
        places += np.arange(len(places))
        return self.content[places].tobytes()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ids of a rank file: on each line a token in Base64 and its id."""
    return {base64.b64decode(token): int(i) for token, i in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=1)
def byte_encoder(ranks: bytes) -> ByteEncoder:
    """Encoder for the content of a rank file."""
    encoder = ByteEncoder(read_ranks(ranks))
    gc.freeze()  # the vocabulary stays, so the garbage collector needn't go through it again and again
    return encoder


def encode_texts(docs: DataFrame, rank_file: str, text_column: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of a text without special tokens, for the vocabulary in ``rank_file``.

    The ids are packed as little-endian unsigned 32-bit integers; a null or
    empty text has none.
    """
    ranks = shared_file(docs, rank_file)

    def make() -> Callable:
        encode = byte_encoder(ranks.value).encode
        encoded = once_each(lambda text: encode(text or ""))
        return lambda texts: [encoded(texts)]

    return computed(docs, text_column, make, ids="binary")


def decode_ids(docs: DataFrame, rank_file: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes of the text that packed token ids stand for; null counts as no ids."""
    ranks = shared_file(docs, rank_file)

    def make() -> Callable:
        decode = ByteDecoder(read_ranks(ranks.value)).decode
        decoded = once_each(lambda ids: decode(ids or b""))
        return lambda rows: [decoded(rows)]

    return computed(docs, ids_column, make, decoded="binary")


def shared_file(df: DataFrame, path: str) -> Broadcast[bytes]:
    """Content of a vocabulary file, read once and sent to every executor; such files have a few MB."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
