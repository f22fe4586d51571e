"""Exact byte-pair tokenization from remembered pieces.

Byte-level BPE tokenizers split a text into pre-tokens and encode each one by
itself. A single space between two visible characters always starts a new
pre-token, so the text between two such spaces (a piece) has the same tokens
wherever it stands. Natural text repeats its pieces, so each Python worker
asks the tokenizer once per distinct piece and looks up the rest.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from powerloom.llm.worker_state import remembered

# Before each single space that stands between two visible characters.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")

# New pieces that a table takes before it forgets those unused since the last such turn. Bounds a worker's memory.
TURN = 250_000


class IrregularPiece(ValueError):
    """A piece touches white space, so its bounds are no safe cuts."""


def byte_alphabet() -> Callable[[str], str]:
    """How byte-level tokenizers write a text without white space inside: ASCII as it is, else a character per byte."""
    mapper = ByteLevel(add_prefix_space=False, use_regex=False)
    return lambda text: text if text.isascii() else mapper.pre_tokenize_str(text)[0][0]


class PieceTable(dict):
    """piece -> value, filled on demand."""

    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make
        self.older: dict = {}

    def __missing__(self, piece: str):
        value = self.older.get(piece)
        if value is None:
            if not piece or piece[0].isspace() or piece[-1].isspace():
                raise IrregularPiece
            value = self.make(piece)
        if len(self) >= TURN:
            self.older = dict(self)
            self.clear()
        self[piece] = value
        return value


class BytePieces:
    """Values of texts under a byte-level BPE tokenizer file, as sums over their pieces.

    `value` turns the token ids of one piece into something that adds up with
    `+`: their number, or their binary form. `first` holds pieces at the start
    of a text or line, `later` those after a space.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        self.value = value
        self.first = PieceTable(lambda piece: self._piece("", "", piece, self.first))
        self.later = PieceTable(lambda piece: self._piece(" ", "Ġ", piece, self.later))
        self.marks = {mark: self.encode(mark) for mark in ",.\n"}

    def encode(self, text: str):
        """Value of `text` straight from the tokenizer."""
        return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, space: str, mapped: str, piece: str, table: PieceTable):
        """Value of `space` + `piece`; the byte-level alphabet writes `space` as `mapped`."""
        if piece.isalpha():  # one pre-token
            return self.value([token.id for token in self.model.tokenize(mapped + self.alphabet(piece))])
        if piece[-1] in ",." and piece[:-1].isalpha():
            return table[piece[:-1]] + self.marks[piece[-1]]
        head, line_end, rest = piece.partition("\n")
        if line_end and head and not head[-1].isspace() and not rest[0].isspace():
            return table[head] + self.marks[line_end] + self.first[rest]
        return self.encode(space + piece)

    def values(self, text: str, inside: bool = False) -> list:
        """Values that add up to that of the whole text. `inside`: it starts with a space and continues another text."""
        body = text.rstrip()
        if not body:
            return [self.encode(text)]
        try:
            if inside:
                found = list(map(self.later.__getitem__, body[1:].split(" ")))
            else:
                start, *rest = body.split(" ")
                found = [self.first[start], *map(self.later.__getitem__, rest)]
        except IrregularPiece:  # other white space beside a space: cut at the safe places only
            return [self.encode(stretch) for stretch in SAFE_CUT.split(text)]
        if len(body) < len(text):
            found.append(self.encode(text[len(body):]))
        return found


def byte_pieces(path: str, kind: str) -> BytePieces:
    """The worker process's table for a tokenizer file; `kind` is "count", or a NumPy type for binary ids."""
    value = len if kind == "count" else lambda ids: np.array(ids, kind).tobytes()
    return remembered((path, kind), lambda: BytePieces(path, value))
