"""Exact tokenization of whole texts with a memo of the pieces that a vocabulary never joins."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' split patterns understand it.
SPACE = (
    "\t-\r \x85\xa0\N{OGHAM SPACE MARK}\N{EN QUAD}-\N{HAIR SPACE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
    "\N{NARROW NO-BREAK SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
#: Pieces of a vocabulary that drops white space, and of one that keeps it with the next word.
WORDS = re.compile(f"[^{SPACE}]+")
SPACED_WORDS = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?=[{SPACE}][^{SPACE}])|[{SPACE}]+")

#: A run of Latin letters that keep their length in lower case, one word to either kind, and stops, which are another.
PLAIN = re.compile("( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]+)([.,:;!?|]*)")

MEMO_PIECES = 600_000
MEMO_CHARS = 48


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class PieceEncoder:
    """Token ids of texts, equal to encoding each text at once.

    Both kinds of vocabulary split a text before they merge anything, and
    never across the cuts made here, so the ids of a text are the ids of its
    pieces in order. Words repeat, so most pieces come from the memo, which
    holds at most ``MEMO_PIECES`` pieces of ``MEMO_CHARS`` characters. New plain words go
    straight to the merge model, all else through the whole tokenizer. Texts with
    the name of a special token, which becomes that token, are encoded at once.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)").search
        self.merge = self.tokenizer.model.tokenize
        self.keeps_space = self._whole("a b") != self._whole("a") + self._whole("b")
        self.pieces = (SPACED_WORDS if self.keeps_space else WORDS).findall
        self.letters = byte_letters()
        self.memo: dict[str, bytes] = {}

    def _whole(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def _new(self, piece: str) -> bytes:
        plain = PLAIN.fullmatch(piece)
        if not plain:
            return self._whole(piece)
        word, stops = plain.groups()
        if stops:
            return (self.memo.get(word) or self._new(word)) + (self.memo.get(stops) or self._whole(stops))
        if not self.keeps_space:
            word = word.lower()
        spelled = word.replace(" ", "\u0120") if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
        return b"".join([t.id.to_bytes(4, "little") for t in self.merge(spelled)])

    def encode(self, texts: Iterable[str | None], end_id: int) -> Iterator[bytes]:
        """Each text's ids and ``end_id`` as little-endian unsigned 32-bit integers; null counts as empty."""
        end, memo = end_id.to_bytes(4, "little"), self.memo
        for text in texts:
            if text and self.special(text):
                yield self._whole(text) + end
                continue
            pieces = self.pieces(text or "")
            found = list(map(memo.get, pieces))
            if None in found:
                if len(memo) > MEMO_PIECES:
                    memo.clear()
                for k, ids in enumerate(found):
                    if ids is None:
                        piece = pieces[k]
                        found[k] = memo.get(piece) or self._new(piece)
                        if len(piece) <= MEMO_CHARS:
                            memo[piece] = found[k]
            found.append(end)
            yield b"".join(found)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file, kept for the next tasks of this Python worker."""
    return PieceEncoder(path)
