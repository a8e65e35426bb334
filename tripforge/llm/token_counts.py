"""Token counts of texts by a finite-state transducer that a vocabulary is compiled to.

The transducer reads a word symbol by symbol.  Each transition carries by how
much the number of tokens changes; the sum over a word is its number of
tokens.  A state holds what later symbols can still change: the end of the
word that may be the start of a longer token, and the last token at each place
in it.  Transitions are worked out when they are first needed and kept.

White space never lies within a token, so a long text can be cut anywhere: a
chunk maps to what stands before its first white space, the tokens in its
middle, and what stands after its last.  These maps compose, in any grouping,
to that of the whole text.
"""

from __future__ import annotations

import gc
import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from tripforge.llm.bpe import Cache, Merges, shared_file
from tripforge.llm.shared import computed

#: States of a transducer in a task's process; beyond that it is compiled anew.
STATES = 1 << 17
SEPARATORS = re.compile(r"[\x1c-\x1f]")
NO_SPACE = re.compile(r"[\S\x1c-\x1f]+")
#: Characters of a text that are looked at together.
CHUNK = 1 << 20


class State(dict):
    """Transitions by symbol: the next state and the change in the number of tokens."""

    __slots__ = ("compiler", "end", "tokens")

    def __init__(self, compiler: WordTransducer, end: str, tokens: tuple[tuple[str, int], ...]):
        super().__init__()
        self.compiler, self.end, self.tokens = compiler, end, tokens

    def __missing__(self, symbol: str) -> tuple[State, int]:
        move = self[symbol] = self.compiler.move(self, symbol)
        return move


class WordTransducer:
    """Counts tokens of words whose last symbol differs from the same symbol within a word.

    ``merges`` are pairs of tokens in order of rank, with one character for
    each symbol.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.merges = Merges(lambda a, b: ranks.get((a, b)))
        self.tokens = {a + b for a, b in merges if self.merges.last_merge(a + b)}
        self.starts = {token[:n] for token in self.tokens for n in range(1, len(token))}
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, State] = {}
        #: At the start of a word, no token precedes and none is counted.
        self.start = State(self, "", (("", 0),))

    def move(self, state: State, symbol: str) -> tuple[State, int]:
        """Next state and change in the number of tokens.

        ``state.tokens`` has, for each place from the start of ``state.end`` to
        its end, the last token before it and the number of tokens up to there,
        less that of the whole.
        """
        end = state.end + symbol
        for place, (before, count) in enumerate(state.tokens):
            token = end[place:]
            if (len(token) == 1 or token in self.tokens) and self.merges.known[before, token]:
                break
        change = count + 1
        keep = next((n for n in range(len(end)) if end[n:] in self.starts), len(end))
        tokens = tuple((before, n - change) for before, n in state.tokens[keep:]) + ((token, 0),)
        key = (end[keep:], tokens)
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key], change

    def count(self, word: str) -> int:
        """Number of tokens of a word, given as symbols."""
        if len(self.states) > STATES:
            self.reset()
        state, total = self.start, 0
        for symbol in word:
            state, change = state[symbol]
            total += change
        return total


class Chunk(NamedTuple):
    """What a stretch of text contributes.  Without white space in it, ``tokens`` is None and ``head`` has all of it."""

    head: str
    tokens: int | None = None
    tail: str = ""


class TokenCounter:
    """Counts tokens as a lower-casing word-level tokenizer does, from the content of its JSON file."""

    def __init__(self, content: bytes):
        settings = json.loads(content)
        symbol = {shown: chr(byte) for byte, shown in enumerate(printable_bytes())}
        suffix = settings["model"]["end_of_word_suffix"]

        def symbols(token: str) -> str:
            inner = token.removesuffix(suffix)
            text = "".join(symbol[shown] for shown in inner)
            return text if inner == token else text[:-1] + chr(256 + ord(text[-1]))

        self.transducer = WordTransducer([tuple(map(symbols, pair)) for pair in settings["model"]["merges"]])
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split).findall
        self.special = re.compile("|".join(re.escape(token["content"]) for token in settings["added_tokens"]) or r"(?!)")
        self.words = Cache(self._word)

    def _word(self, word: str) -> int:
        """Tokens of a stretch without white space."""
        total = 0
        for piece in self.split(word):
            text = piece.encode("utf-8", "replace").decode("latin-1")
            total += self.transducer.count(text[:-1] + chr(256 + ord(text[-1])))
        return total

    def chunk(self, text: str) -> Chunk:
        # Python's split also cuts at four separators that aren't white space to the tokenizer.
        words = text.split() if not SEPARATORS.search(text) else NO_SPACE.findall(text)
        if not words:
            return Chunk("", 0) if text else Chunk("")
        head = words.pop(0) if text.startswith(words[0]) else ""
        if head == text:
            return Chunk(head)
        tail = words.pop() if words and text.endswith(words[-1]) else ""
        return Chunk(head, sum(map(self.words.__getitem__, words)), tail)

    def join(self, a: Chunk, b: Chunk) -> Chunk:
        """The map of two neighbouring chunks together."""
        if a.tokens is None:
            return Chunk(a.head + b.head, b.tokens, b.tail)
        if b.tokens is None:
            return Chunk(a.head, a.tokens, a.tail + b.head)
        return Chunk(a.head, a.tokens + self.words[a.tail + b.head] + b.tokens, b.tail)

    def count(self, text: str) -> int:
        """Tokens of a text; special tokens written out in it count as one each."""
        total = 0
        for i, part in enumerate(self.special.split(text)):
            part = unicodedata.normalize("NFC", part).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}").lower()
            maps = [self.chunk(part[start:start + CHUNK]) for start in range(0, len(part), CHUNK)]
            while len(maps) > 1:
                maps = [self.join(*pair) if len(pair) > 1 else pair[0] for pair in (maps[n:n + 2] for n in range(0, len(maps), 2))]
            whole = maps[0] if maps else Chunk("")
            total += (i > 0) + self.words[whole.head] + (whole.tokens or 0) + self.words[whole.tail]
        return total


def printable_bytes() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if it is printable, else one from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = {byte: 256 + n for n, byte in enumerate(byte for byte in range(256) if byte not in plain)}
    return [chr(others.get(byte, byte)) for byte in range(256)]


@lru_cache(maxsize=1)
def token_counter(content: bytes) -> TokenCounter:
    counter = TokenCounter(content)
    gc.freeze()  # the vocabulary stays, so the garbage collector needn't go through it again and again
    return counter


def count_tokens(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of a text by the tokenizer in ``tokenizer_file``.

    No tokens are added at the start or end; a null or empty text has none.
    """
    content = shared_file(docs, tokenizer_file)

    def make() -> Callable:
        count = token_counter(content.value).count
        return lambda texts: [[count(text or "") for text in texts]]

    return computed(docs, text_column, make, n_tokens="long")
