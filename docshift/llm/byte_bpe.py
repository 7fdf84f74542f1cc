"""Exact byte-level BPE encoding by dynamic programming over byte prefixes.

Every prefix of a byte string has exactly one BPE encoding, so one number per
prefix is enough to describe them all: its last token.  That token is the only
one ending at the prefix's end that fits behind the encoding of the remaining,
shorter prefix.  Two neighbouring tokens fit when plain merging of their joined
bytes gives the same two tokens back.  Storing the last tokens makes an append
cost only the new bytes and lets an edit keep every prefix before it.

``Vocabulary`` holds the ranks, ``PrefixEncoder`` encodes one growing byte
string, ``EditableText`` a text under edits, and ``encode_documents`` whole
tables of texts on the executors.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is cut into pieces before encoding; each piece is encoded on its own.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: The same for texts of ASCII characters only, for which Python's own module is quicker.
ASCII_PATTERN = re.compile(
    r" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)
#: Above every rank of a vocabulary.
NO_RANK = 1 << 31
#: Up to this many bytes, all slices are looked up; longer strings go through an automaton in one pass.
SHORT_BYTES = 24
#: Pairs of neighbours whose fit a worker remembers.
REMEMBERED_PAIRS = 250_000
#: Recently used pieces whose ids a worker remembers, and as many from before them.
REMEMBERED_PIECES = 400_000
#: Longer pieces are encoded each time, so the store's size stays bounded.
REMEMBERED_CHARS = 32
#: Characters of text that are split into pieces before their ids are looked up.
GROUP_CHARS = 1_000_000


def read_ranks(path: str) -> bytes:
    """Bytes of a rank file (one base64 token and its rank a line, about a megabyte)."""
    with open(path, "rb") as f:
        return f.read()


class Vocabulary:
    """Token bytes and ranks, with the question whether two tokens can be neighbours."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._fits: dict[int, bool] = {}
        self._ends = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._ends.add_word(token.decode("latin-1"), (rank, len(token)))
        self._ends.make_automaton()

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte or a token that merging never reaches."""
        if token not in self._halves:
            data, found = self.token_bytes[token], None
            for cut in range(1, len(data)):
                left, right = self.ranks.get(data[:cut], -1), self.ranks.get(data[cut:], -1)
                if left >= 0 and right >= 0 and self._border_stands(left, right, token):
                    found = (left, right)
                    break
            self._halves[token] = found
        return self._halves[token]

    def reachable(self, token: int) -> bool:
        return len(self.token_bytes[token]) == 1 or self.halves(token) is not None

    def _border_stands(self, left: int, right: int, before: int) -> bool:
        """Whether no merge of a rank under ``before`` joins bytes of ``left`` with bytes of ``right``.

        Takes the merges inside both tokens back, the latest first, and asks each
        time whether the parts at the border would have been merged earlier.
        Equal ranks are merged from the left, so at a tie a merge inside ``left``
        comes before one across the border, and that before one inside ``right``.
        """
        if not (self.reachable(left) and self.reachable(right)):
            return False
        while True:
            if self.ranks.get(self.token_bytes[left] + self.token_bytes[right], before) < before:
                return False
            in_left, in_right = self.halves(left), self.halves(right)
            if in_left and (not in_right or left > right):
                before, left = left, in_left[1]
            elif in_right:
                before, right = right + 1, in_right[0]
            else:
                return True

    def fits(self, left: int, token: int) -> bool:
        """Whether ``token`` can follow ``left`` (-1: stand at the start) in an encoding."""
        if left < 0:
            return self.reachable(token)
        key = left << 32 | token
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= REMEMBERED_PAIRS:
                self._fits.clear()
            known = self._fits[key] = self._border_stands(left, token, NO_RANK)
        return known

    def tokens_ending(self, data: bytes, start: int = 0) -> Iterator[tuple[int, tuple[int, int]]]:
        """(position of the last byte, (token, length)) of every token inside ``data[start:]``."""
        return self._ends.iter(data.decode("latin-1"), start)


class PrefixEncoder:
    """The encodings of all prefixes of one byte string, as the last token of each."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the string; stored prefixes stay as they are."""
        old, self.data = len(self.data), self.data + more
        last, fits = self.last, self.vocabulary.fits
        last.extend([-1] * len(more))
        if len(self.data) > SHORT_BYTES:
            seen = max(0, old + 1 - self.vocabulary.longest)
            for end, (token, length) in self.vocabulary.tokens_ending(self.data, seen):
                if end >= old and last[end + 1] < 0 and fits(last[end + 1 - length], token):
                    last[end + 1] = token
            return
        # for a word, looking up every slice is quicker than the automaton
        data, rank_of = self.data, self.vocabulary.ranks.get
        for end in range(old + 1, len(data) + 1):
            for start in range(end):
                token = rank_of(data[start:end])
                if token is not None and fits(last[start], token):
                    last[end] = token
                    break

    def truncate(self, length: int) -> None:
        """Keep the first ``length`` bytes; their encodings are already known."""
        self.data = self.data[:length]
        del self.last[length + 1 :]

    def turn_into(self, data: bytes) -> None:
        """Become the encoder of ``data``, keeping the prefixes that both strings share."""
        shared = 0
        for a, b in zip(self.data, data):
            if a != b:
                break
            shared += 1
        self.truncate(shared)
        self.append(data[shared:])

    def tokens(self, length: int | None = None) -> list[int]:
        """Encoding of the first ``length`` bytes (all by default), read backwards from its last token."""
        at = len(self.data) if length is None else length
        out = []
        while at:
            token = self.last[at]
            out.append(token)
            at -= len(self.vocabulary.token_bytes[token])
        return out[::-1]


class PieceEncoder:
    """Splits texts into pieces, has each new piece encoded once and remembers the ids of short ones."""

    def __init__(self):
        self.pattern = regex.compile(SPLIT_PATTERN)
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        return (ASCII_PATTERN if text.isascii() else self.pattern).findall(text)

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        raise NotImplementedError

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed as little-endian unsigned 32-bit integers."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text, in order; about a megabyte of text is split at a time."""
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            group.append(self.split(text))
            chars += len(text)
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self._known) >= REMEMBERED_PIECES:
            self._before, self._known = self._known, {}
        known = self._known
        wanted = set().union(*group).difference(known)
        again = {p: self._before[p] for p in wanted if p in self._before}
        known |= again
        known |= self.encode_pieces(wanted.difference(again))
        for pieces in group:
            yield b"".join(map(known.__getitem__, pieces))
        for piece in wanted:
            if len(piece) > REMEMBERED_CHARS:
                del known[piece]


class TextEncoder(PieceEncoder):
    """Encodes with a vocabulary of ranks.

    New pieces are taken in byte order, so each continues from the prefixes that
    it shares with the one before.
    """

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.vocabulary = Vocabulary(rank_file)

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers.

        A piece that is a token itself stays whole, also where merging would not reach it.
        """
        found, prefixes, ranks = {}, PrefixEncoder(self.vocabulary), self.vocabulary.ranks
        for data, piece in sorted((p.encode("utf-8"), p) for p in pieces):
            whole = ranks.get(data)
            if whole is None:
                prefixes.turn_into(data)
            ids = prefixes.tokens() if whole is None else [whole]
            found[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the packed ids stand for."""
        return b"".join(map(self.vocabulary.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class EditableText:
    """A text whose encoding follows edits: only pieces near an edit are encoded again."""

    #: A piece depends on at most this many characters behind its end.
    LOOKAHEAD = 3

    def __init__(self, encoder: TextEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.ends: list[int] = []
        self.ids: list[bytes] = []
        self.replace(0, 0, text)

    def append(self, more: str) -> int:
        return self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in place of ``text[start:end]``; returns how many pieces were encoded again."""
        shift = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        first = int(np.searchsorted(self.ends, start - self.LOOKAHEAD, side="right"))
        at = self.ends[first - 1] if first else 0
        later = {e + shift: i for i, e in enumerate(self.ends) if e >= end and i >= first}
        ends, pieces = [], []
        rest = len(self.ends)
        for m in self.encoder.pattern.finditer(self.text, at):
            ends.append(m.end())
            pieces.append(m[0])
            if m.end() in later:
                rest = later[m.end()] + 1
                break
        known = self.encoder.encode_pieces(set(pieces))
        ids = [known[p] for p in pieces]
        self.ends[first:] = ends + [e + shift for e in self.ends[rest:]]
        self.ids[first:] = ids + self.ids[rest:]
        return len(ids)

    def encoded(self) -> bytes:
        return b"".join(self.ids)


@lru_cache(maxsize=2)
def text_encoder(rank_file: bytes) -> TextEncoder:
    """One encoder for each vocabulary and worker process."""
    return TextEncoder(rank_file)


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode each text: the ``keep`` columns, then ``n_tokens`` and ``token_ids`` (packed 32-bit ids).

    A null text counts as empty and gives no ids.  Repeated rows are encoded each
    on their own; other columns are not read.  The rank file is read once on the
    driver and sent to the executors (about a megabyte), so they need no copy.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_encoder(ranks.value).encode_all(t or "" for t in texts)), dtype=object)

    ids = docs.select(*keep, encoded(F.col(text)).alias("token_ids"))
    return ids.select(*keep, (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def decode_documents(encoded: DataFrame, rank_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Turn packed ids back into ``decoded``, the bytes they stand for (null ids: none)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        decode = text_encoder(ranks.value).decode
        return pd.Series([decode(i or b"") for i in ids], dtype=object)

    return encoded.select(*keep, decoded(F.col("token_ids")).alias("decoded"))


def encoding_digests(docs: DataFrame, rank_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode and decode every text and return only digests of both directions.

    One row per input row: the key, ``n_tokens``, ``ids_sha256`` over the packed
    ids and ``decoded_sha256`` over the decoded bytes, both in lower-case hex.
    Ids never leave the task that made them.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        encoder = text_encoder(ranks.value)
        rows = []
        for ids in encoder.encode_all(t or "" for t in texts):
            decoded = encoder.decode(ids)
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(key), digests(F.col(text)).alias("d")).select(key, "d.*")
