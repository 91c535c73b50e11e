"""Encode text with a byte-pair sentence-piece model, and decode ids.

A byte-pair encoding has a useful property: every prefix of a text has one
encoding, and two neighbouring tokens are part of a valid encoding exactly if
the pair encodes to itself. So one pass from left to right can store, for each
prefix, its unique last token: of the tokens that end there (an automaton
finds them all) it is the one compatible with the last token of what precedes
it. The ids are then recovered from the back. No merge queue is needed, and
the work grows linearly with the text.

No piece holds a space after another character, or a line end, so a text falls
apart into words that encode independently; each task remembers the words it has met, at
most ``REMEMBERED`` of them at a time.

The model file is read by each Python worker, so its path must exist on every
machine. Only byte-pair models with byte fallback, no text normalisation and
a leading space are accepted; others are refused with ValueError.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: Words and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 600_000

SPACE = "▁"
_CUT = "\x1f"
_CHUNKS = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_NEVER = float("inf")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

codecs.register_error("one_mark_per_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces of one model file and the words encoded so far."""

    def __init__(self, path: str):
        proto = model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        spec, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = {p.type for p in proto.pieces}
        if (
            trainer.model_type != trainer.BPE
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces
            or not (spec.add_dummy_prefix and spec.escape_whitespaces)
            or kinds - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            or any(p.type == _NORMAL and re.search(rf"[^{SPACE}]{SPACE}|\n", p.piece) for p in proto.pieces)
        ):
            raise ValueError(f"{path}: not a byte-pair model with byte fallback and unnormalised text")
        self.texts = [p.piece for p in proto.pieces]
        self.rank = {p.piece: (-p.score, i) for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.surfaces = [self._surface(p) for p in proto.pieces]
        self.automaton = ahocorasick.Automaton()
        self.first: dict[int, list] = {}  # per token: what stood at its left edge while it was put together
        self.final: dict[int, list] = {}  # and at its right edge
        for piece, (_, i) in self.rank.items():
            parts, self.first[i], self.final[i] = self._merge(piece)
            if parts == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = _Words(self)

    @staticmethod
    def _surface(piece) -> bytes:
        if piece.type == _BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        if piece.type == _UNKNOWN:
            return " ⁇ ".encode()
        return b"" if piece.type == _CONTROL else piece.piece.replace(SPACE, " ").encode()

    def _merge(self, text: str) -> tuple[list[str], list, list]:
        """The defining procedure: join the best-ranked neighbours until none is left.

        Also returns what stood at the left and at the right edge, as (text,
        made, used): the worst rank that had to be reached before the part
        was there, and before it became part of a longer one.
        """
        parts, reached = list(text), -_NEVER
        first, final = [[parts[0], reached, _NEVER]], [[parts[-1], reached, _NEVER]]
        while len(parts) > 1:
            ranks = [self.rank[ab][0] if (ab := a + b) in self.rank else _NEVER for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == _NEVER:
                break
            at, reached = ranks.index(best), max(reached, best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            for edge, changed, part in ((first, at == 0, parts[0]), (final, at == len(parts) - 1, parts[-1])):
                if changed:
                    edge[-1][2] = reached
                    edge.append([part, reached, _NEVER])
        return parts, first, final

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joint text is encoded.

        They don't if two parts that meet at the border join before either is
        used up on its own side; only a tie needs the whole procedure.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = True
            for a, a_made, a_used in self.final[left]:
                for b, b_made, b_used in self.first[right]:
                    if joined := self.rank.get(a + b):
                        when, used = max(joined[0], a_made, b_made), min(a_used, b_used)
                        if when < used:
                            known = False
                        elif when == used and known:
                            known = self._merge(self.texts[left] + self.texts[right])[0] == [self.texts[left], self.texts[right]]
            self.pairs[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text without white space inside."""
        n = len(word)
        last = [(-1, 1)] * (n + 1)  # each prefix's last token: id and length; -1 for a character that no piece has
        for end, (token, size) in self.automaton.iter(word):
            before = last[end + 1 - size][0]
            if before < 0 or self.compatible(before, token):
                last[end + 1] = (token, size)
        ids: list[int] = []
        while n:
            token, size = last[n]
            if token < 0:
                ids.extend(self.byte_ids[b] for b in reversed(word[n - 1].encode()))
                n -= 1
            else:
                ids.append(token)
                n -= size
        ids.reverse()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for null or an empty text."""
        if not text:
            return np.empty(0, np.int32)
        if text[0] == " " or "  " in text or SPACE in text or _CUT in text:
            chunks = _CHUNKS.findall(SPACE + text.replace(" ", SPACE))
        else:  # the usual text falls apart the same way, but faster
            chunks = (SPACE + text.replace(" ", _CUT + SPACE).replace("\n", f"{_CUT}\n{_CUT}")).split(_CUT)
        return np.frombuffer(b"".join(map(self.words.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; a byte that is not part of valid UTF-8 becomes a replacement mark."""
        listed = ids.tolist()
        joined = b"".join(map(self.surfaces.__getitem__, listed))
        first = next((i for i in listed if self.surfaces[i]), 0)
        if self.texts[first].startswith(SPACE):
            joined = joined[1:]
        return joined.decode("utf-8", "one_mark_per_byte")


class _Words(dict):
    """Encoded words as raw 32-bit ids; a missing one is encoded when asked for."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = np.array(self.model.encode_word(word), np.int32).tobytes() if word else b""
        if len(word) <= 64:
            self[word] = found
        return found


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model of a file, loaded once in each Python worker."""
    return PieceModel(path)


def _id_lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))


def encoder(model_path: str) -> Callable[[Column], Column]:
    """A function from a text column to its ids, array<int>.

    Null and empty texts give an empty array. No begin or end ids are added.
    """

    @F.arrow_udf("array<int>")
    def piece_ids(texts: pa.Array) -> pa.Array:
        model = load_model(model_path)
        return _id_lists([model.encode(t) for t in texts.to_pylist()])

    return piece_ids


def decoder(model_path: str) -> Callable[[Column], Column]:
    """A function from a column of ids to text; null ids give null."""

    @F.arrow_udf("string")
    def piece_text(ids: pa.Array) -> pa.Array:
        model = load_model(model_path)
        return pa.array([None if not row.is_valid else model.decode(row.values.to_numpy(zero_copy_only=False)) for row in ids], pa.string())

    return piece_text


def round_trip(model_path: str) -> Callable[[Column], Column]:
    """A function from a text column to a struct of its ids and the text decoded from them.

    The same as encoder, then decoder, but in one Python worker instead of
    two that would each remember half of the words.
    """

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        model = load_model(model_path)
        parts = [model.encode(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([_id_lists(parts), pa.array(map(model.decode, parts), pa.string())], ["ids", "text"])

    return both
