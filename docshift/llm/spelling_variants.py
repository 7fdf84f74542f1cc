"""Misspelled words grouped under the spelling that most texts use.

Words that differ by one inserted, deleted or replaced letter are found without comparing
words with each other:

1. The words of all texts are counted; each gets a hash that can be updated letter by letter.
2. The vocabulary goes into Bloom filters, one for each word length (several for a length with
   very many words).  A filter is made of blocks of 64 bits, and a word sets a few bits of one
   block, so a lookup reads a single number.
3. Every word is edited in all ways that lead to a word as long or one letter shorter, and the
   filters are asked for the hash of each result.  Longer words find it in turn.
4. Only results that a filter knows are spelled out and joined with the vocabulary, which
   removes those that it only seemed to know.

Filters are broadcast, at most ``BROADCAST_BYTES`` at a time: a larger vocabulary takes several
passes, each over the words whose lengths it concerns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.words import scrambled
from docshift.session import materialize

#: Letters of words: the Latin alphabet, with the accented letters of western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]"
_CODES = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Shorter words have too many neighbours by chance, and single occurrences are mostly noise.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A spelling is a variant of a neighbour that is this many times as frequent.
RATIO = 10

#: Bits that a word sets in its block, and words for each block on average (half as many at least).
BITS, WORDS_PER_BLOCK = 6, 2
#: Words in one filter, and bytes of filters that are broadcast at once.
FILTER_WORDS, BROADCAST_BYTES = 1 << 20, 1 << 27
#: Edits whose hashes are held in memory at once.
EDITS_AT_ONCE = 1 << 19


def vocabulary(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the runs of letters in all texts with A-Z lower-cased, and how often each occurs."""
    runs = F.regexp_extract_all(F.col(text), F.lit(LETTERS + "{%d,}" % least_letters), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def letter_hashes(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One random number for each letter at its place; a word's hash is their sum."""
    return scrambled((places.astype(np.uint64) << np.uint64(8) | codes.astype(np.uint64)) + np.uint64(1))


def letters_of(words: list[str]) -> np.ndarray:
    """A row of letter codes for each of some equally long words."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def word_hashes(words: pd.Series) -> pd.Series:
    """Hash of each word, as a signed 64-bit number."""
    words, found = words.reset_index(drop=True), np.zeros(len(words), np.int64)
    for length, same in words.groupby(words.str.len()):
        places = np.arange(length)
        for at in range(0, len(same), step := max(1, EDITS_AT_ONCE // length)):
            part = same.iloc[at : at + step]
            found[part.index] = letter_hashes(letters_of(part.tolist()), places).sum(axis=1).view(np.int64)
    return pd.Series(found)


@dataclass
class Filter:
    """Some of the blocks for one word length, from block ``first`` on; there are ``2**power`` in all."""

    power: int
    first: int
    blocks: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, power: int, first: int, size: int) -> Filter:
        found = cls(power, first, np.zeros(size, np.uint64))
        for i in range(BITS):
            np.bitwise_or.at(found.blocks, found.places(hashes), found.bit(hashes, i))
        return found

    def places(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.power)).astype(np.int64) - self.first

    @staticmethod
    def bit(hashes: np.ndarray, i: int) -> np.ndarray:
        return np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of the hashes that may belong to words of this filter; none that do is left out."""
        places = self.places(hashes)
        at = np.arange(len(hashes))
        if len(self.blocks) < 1 << self.power:
            at = np.flatnonzero((places >= 0) & (places < len(self.blocks)))
        for i in range(BITS):  # most are ruled out by the first bits
            at = at[(self.blocks[places[at]] & self.bit(hashes[at], i)) != 0]
        return at


def shorter(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, places, letters, hashes)`` of all words with one letter deleted; of equal neighbours only the first."""
    n, length = letters.shape
    places = np.arange(length)
    before = letter_hashes(letters, places).cumsum(axis=1)
    moved = letter_hashes(letters[:, 1:], places[:-1])
    after = moved[:, ::-1].cumsum(axis=1)[:, ::-1]
    none = np.zeros((n, 1), np.uint64)
    hashes = np.hstack([none, before[:, :-1]]) + np.hstack([after, none])
    new = np.hstack([np.ones((n, 1), bool), letters[:, 1:] != letters[:, :-1]])
    rows, at = np.nonzero(new)
    yield rows, at, np.zeros(len(at), np.uint8), hashes[rows, at]


def replaced(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, places, letters, hashes)`` of all words with one letter replaced by a later one of the alphabet."""
    n, length = letters.shape
    own = letter_hashes(letters, np.arange(length))
    rest = own.sum(axis=1, keepdims=True) - own
    step = max(1, EDITS_AT_ONCE // (n * len(_CODES)))
    for start in range(0, length, step):
        places = np.arange(start, min(length, start + step))
        new = letter_hashes(_CODES[None, :], places[:, None])
        rows, at, code = np.nonzero(_CODES > letters[:, places, None])
        yield rows, places[at], _CODES[code], rest[rows, places[at]] + new[at, code]


def known_edits(words: list[str], filters: dict[int, list[Filter]]) -> Iterator[tuple[int, str]]:
    """``(index, edit)`` of equally long words and their edits that the filters of the edits' length may hold."""
    length = len(words[0])
    for edits, new_length in ((shorter, length - 1), (replaced, length)):
        if new_length not in filters:
            continue
        for rows, places, codes, hashes in edits(letters_of(words)):
            for each in filters[new_length]:
                for i in each.known(hashes):
                    word, place = words[rows[i]], places[i]
                    middle = chr(codes[i]) if new_length == length else ""
                    yield int(rows[i]), word[:place] + middle + word[place + 1 :]


def filter_passes(hashed: DataFrame, filter_words: int, broadcast_bytes: int) -> Iterator[dict[int, list[Filter]]]:
    """Filters of the whole vocabulary by word length, in portions that can be broadcast."""
    shapes = {}  # for each word length, the number of blocks and of filters, as powers of 2
    for length, n in hashed.groupBy("length").agg(F.count(F.lit(1))).collect():
        power = max(6, (n // WORDS_PER_BLOCK).bit_length())
        shapes[length] = power, min(power, ((n - 1) // filter_words).bit_length())
    spark = hashed.sparkSession
    splits = F.broadcast(spark.createDataFrame([(k, split) for k, (_, split) in shapes.items()], "length int, split int"))
    part = F.expr("if(split = 0, 0, shiftrightunsigned(h, 64 - split))").alias("part")

    def build(key: tuple[int, int], words: pd.DataFrame) -> pd.DataFrame:
        length, part = map(int, key)
        power, split = shapes[length]
        size = 1 << (power - split)
        blocks = Filter.of(words.h.to_numpy().view(np.uint64), power, part * size, size).blocks
        return pd.DataFrame({"length": [length], "first": [part * size], "blocks": [blocks.tobytes()]})

    placed = hashed.join(splits, "length").select("length", part, "h")
    filters = materialize(placed.groupBy("length", "part").applyInPandas(build, "length int, first long, blocks binary"), "filters")
    portions, room = [[]], broadcast_bytes
    for length, first, size in filters.select("length", "first", F.octet_length("blocks")).orderBy("length", "first").collect():
        if size > room and portions[-1]:
            portions.append([])
            room = broadcast_bytes
        portions[-1].append((length, first))
        room -= size
    for portion in portions:
        wanted = F.broadcast(spark.createDataFrame(portion, "length int, first long"))
        found: dict[int, list[Filter]] = {}
        for length, first, blocks in filters.join(wanted, ["length", "first"]).select("length", "first", "blocks").collect():
            found.setdefault(length, []).append(Filter(shapes[length][0], first, np.frombuffer(blocks, np.uint64)))
        yield found


def near_words(words: DataFrame, filter_words: int = FILTER_WORDS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``(word, n, near, near_n)`` once for each pair of ``words`` that are one edit apart.

    ``words`` has distinct words ``word`` of the letters above, and ``n``.
    """
    hashed = words.select("word", "n", F.length("word").alias("length"), F.pandas_udf(word_hashes, "long")("word").alias("h"))
    hashed = materialize(hashed, "vocabulary")
    spark, found = words.sparkSession, None
    for filters in filter_passes(hashed, filter_words, broadcast_bytes):
        shared = spark.sparkContext.broadcast(filters)

        def probe(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, same in batch.groupby("length"):
                    listed, counts = same.word.tolist(), same.n.to_numpy()
                    step = max(1, EDITS_AT_ONCE // (length * len(_CODES)))
                    for at in range(0, len(listed), step):
                        edits = pd.DataFrame(known_edits(listed[at : at + step], shared.value), columns=["i", "edit"])
                        i = edits.i.to_numpy(np.int64) + at
                        yield pd.DataFrame({"near": same.word.to_numpy()[i], "near_n": counts[i], "word": edits.edit})

        concerned = hashed.filter(F.col("length").isin(sorted({x + more for x in filters for more in (0, 1)})))
        edits = concerned.select("word", "n", "length").mapInPandas(probe, "near string, near_n long, word string")
        edits = materialize(edits, "edits")
        found = edits if found is None else found.unionByName(edits)
        shared.destroy()
    return found.join(hashed.select("word", "n"), "word").select("word", "n", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``(word, form)`` ends when forms are followed to the last.

    Forms lead to ever more frequent words, so there are no rings and only short ways; each round
    doubles the distance.
    """
    ways = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if further.join(ways, "root", "left_semi").isEmpty():
            return ways
        ways = materialize(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(
    docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO,
    filter_words: int = FILTER_WORDS, broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of letters, A-Z lower-cased, with at least ``least_letters`` letters and
    ``least_count`` occurrences (``n``).  ``n_near`` counts the words that differ by one inserted,
    deleted or replaced letter.  ``form`` is the most frequent of them (ties: the smallest) where it
    occurs at least ``ratio`` times as often as the word, ``form_n`` how often; else both are null.
    ``root`` is the last word that forms lead to, the word itself without a form.  Null and empty
    texts have no words; repeated rows count each time; other columns are not read.
    """
    words = materialize(vocabulary(docs, text, least_letters, least_count), "words")
    pairs = near_words(words, filter_words, broadcast_bytes)
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    alone = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))).alias("best")
    grouped = pairs.unionByName(back).unionByName(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best)
    frequent = -F.col("best.less") >= ratio * F.col("n")
    grouped = grouped.select("word", "n", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"))
    grouped = materialize(grouped, "variants")
    roots = last_forms(grouped.filter("form is not null"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
