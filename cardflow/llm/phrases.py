"""Frequent phrases whose words keep together, counted in HAT-tries and scored by their weakest cut."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.lookup import is_set, look_up, place_filter
from cardflow.session import materialize

MIN_COUNT = 10
# A phrase gives way to a longer one that makes up this percentage of its occurrences.
LONGER_PERCENT = 50
SCORE_SCALE = 1_000_000
MOST_PER_LANGUAGE = 2000

# A container with more phrases than this bursts: its most frequent first words get containers of their own.
BURST = 50_000
BURST_WORDS = 16
# Phrases that one task holds before it spills whole containers, and different words it numbers.
MOST_PHRASES = 250_000
MOST_WORDS = 200_000
# Words that are counted at once.
STRETCH = 50_000
ROWS_AT_ONCE = 50_000

# Word numbers have 21 bits, so a phrase of three words fits a 64-bit key.
BITS = 21
MASK = (1 << BITS) - 1
# Places of the filter for pairs. Pairs that share a place cost time, never a phrase.
FILTER_BITS = 27

# Lines and punctuation end a piece of text. Their bytes never occur within other UTF-8 characters, and 255 in none.
PIECE_END = b"\xff"
_PIECES = bytes(255 if c in b".,;:!?\n\v\f\r" else c for c in range(256))
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("size", pa.int32()), ("n", pa.int64())])


class PhraseTrie:
    """Counts of phrases, given as packed word numbers, under a trie of first words with hash containers as leaves."""

    def __init__(self, words: int) -> None:
        self.containers = [Counter()]
        self.full = BURST
        self.leaf = np.zeros(words, np.int32)  # container of each first word; 0 is shared by all rare ones

    def add(self, keys: np.ndarray, shift: int) -> None:
        """Count each key once. ``shift`` leaves only the first word of a key."""
        leaves = self.leaf[keys >> shift]
        order = np.argsort(leaves, kind="stable")
        ends = np.searchsorted(leaves[order], np.arange(len(self.containers) + 1))
        for i in np.flatnonzero(np.diff(ends)):
            self.containers[i].update(keys[order[ends[i] : ends[i + 1]]].tolist())
        if len(self.containers[0]) > self.full:
            self._burst(shift)

    def _burst(self, shift: int) -> None:
        shared = self.containers[0]
        keys = np.fromiter(shared, np.int64, len(shared))
        words, sizes = np.unique(keys >> shift, return_counts=True)
        heavy = words[np.argsort(-sizes, kind="stable")[:BURST_WORDS]]
        for word in heavy:
            self.leaf[word] = len(self.containers)
            self.containers.append(Counter({k: shared.pop(k) for k in keys[keys >> shift == word].tolist()}))
        self.full = max(BURST, 2 * len(shared))

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def spill(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out whole containers, largest first, until at most ``most`` phrases stay; each is a sorted run."""
        left = len(self)
        for i in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i])):
            container = self.containers[i]
            if left <= most or not container:
                return
            left -= len(container)
            keys = np.fromiter(container.keys(), np.int64, len(container))
            counts = np.fromiter(container.values(), np.int64, len(container))
            container.clear()
            order = np.argsort(keys)
            yield keys[order], counts[order]


class _Words(dict):
    """Numbers the words of one language within the numbering that all languages of a task share."""

    def __init__(self, lang: int, names: list[bytes], lang_of: list[int]) -> None:
        super().__init__({PIECE_END: 0})
        self.lang, self.names, self.lang_of = lang, names, lang_of

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        self.lang_of.append(self.lang)
        return number


class _Counting:
    """One task's count of phrases of ``size`` words, and of single words beside pairs."""

    def __init__(self, size: int, pairs: np.ndarray | None) -> None:
        self.size, self.pairs = size, pairs
        self._restart()

    def _restart(self) -> None:
        self.names, self.lang_of, self.langs = [b""], [0], {}  # word 0 ends a piece
        self.waiting, self.hashes = [0], np.zeros(1, np.uint64)
        self.single = np.zeros(MOST_WORDS + 4 * STRETCH, np.int64)
        self.trie = PhraseTrie(len(self.single))

    def _rows(self, keys: np.ndarray, counts: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
        names, langs = pa.array(self.names, pa.binary()), pa.array(list(self.langs), pa.string())
        lang_of = np.array(self.lang_of)
        for at in range(0, len(keys), ROWS_AT_ONCE):
            some = keys[at : at + ROWS_AT_ONCE]
            words = [names.take(pa.array(some >> BITS * i & MASK)) for i in range(size - 1, -1, -1)]
            phrase = words[0] if size == 1 else pc.binary_join_element_wise(*words, b" ")
            lang = langs.take(pa.array(lang_of[some >> BITS * (size - 1)]))
            yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(np.full(len(some), size, np.int32)), pa.array(counts[at : at + ROWS_AT_ONCE])], schema=_COUNTS)

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Count what is waiting and spill everything."""
        self._take()
        for run in self.trie.spill(0):
            yield from self._rows(*run, self.size)
        seen = np.flatnonzero(self.single)
        yield from self._rows(seen, self.single[seen], 1)
        totals = np.bincount(np.array(self.lang_of)[seen], self.single[seen], len(self.langs)).astype(np.int64)
        for lang, n in zip(self.langs, totals.tolist()):
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([b""]), pa.array([0], pa.int32()), pa.array([n])], schema=_COUNTS)
        self._restart()

    def _likely(self, ids: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbours may be a frequent one."""
        if len(self.hashes) < len(self.names):
            new = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in self.names[len(self.hashes) :]), np.uint64)
            self.hashes = np.concatenate([self.hashes, new])
        place = (self.hashes[ids[:-1]] ^ (self.hashes[ids[1:]] >> np.uint64(1))) & np.uint64((1 << FILTER_BITS) - 1)
        return is_set(self.pairs, place.astype(np.int64))

    def _take(self) -> None:
        """Put the phrases of the waiting words into the trie."""
        ids, self.waiting = np.array(self.waiting, np.int64), [0]
        if self.size == 2:
            self.single[: len(self.names)] += np.bincount(ids, minlength=len(self.names))
            self.single[0] = 0
        whole, keys = (ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] << BITS | ids[1:]
        if self.size == 3:
            whole &= self._likely(ids)
            whole, keys = whole[:-1] & whole[1:], keys[:-1] << BITS | ids[2:]
        self.trie.add(keys[whole], BITS * (self.size - 1))

    def add(self, text: bytes, lang: str) -> Iterator[pa.RecordBatch]:
        """Count the phrases of a text; gives what has to be spilled."""
        # Bytes only lower-case A-Z. Each end of a piece becomes a word of its own.
        words = text.lower().translate(_PIECES).replace(PIECE_END, b" " + PIECE_END + b" ").split()
        for at in range(0, len(words), STRETCH):
            if lang not in self.langs:
                self.langs[lang] = _Words(len(self.langs), self.names, self.lang_of)
            ids = list(map(self.langs[lang].__getitem__, words[max(0, at - self.size + 1) : at + STRETCH]))
            if at:  # the words before the cut are there again, for the phrases across it
                self.single[ids[: self.size - 1]] -= self.size == 2
            self.waiting += ids
            self.waiting.append(0)
            if len(self.waiting) > STRETCH:
                self._take()
                if len(self.names) > MOST_WORDS:
                    yield from self.flush()
                elif len(self.trie) > MOST_PHRASES:
                    for run in self.trie.spill(MOST_PHRASES // 2):
                        yield from self._rows(*run, self.size)


def _count(docs: DataFrame, size: int, pairs: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, size, n) of phrases of ``size`` words; beside pairs also of single words and, with size 0, of all words of a language.

    The sorted runs of all tasks are merged by phrase rather than by its first
    word, since a very common first word would fill one task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counting = _Counting(size, pairs)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                yield from counting.add(text.as_py(), lang.as_py())
        yield from counting.flush()

    texts = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang")).where("text is not null")
    found = texts.mapInArrow(count, "lang string, phrase binary, size int, n bigint")
    return found.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("n").alias("n"))


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each place that some frequent pair falls on; 16 MB however many pairs there are."""
    first, second = F.xxhash64(F.substring_index("phrase", " ", 1)), F.xxhash64(F.substring_index("phrase", " ", -1))
    place = first.bitwiseXOR(F.shiftrightunsigned(second, 1)).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    return place_filter(pairs.select(place.alias("place")), FILTER_BITS)


def _whole(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(38,0)")


def collocations(docs: DataFrame, most: int = MOST_PER_LANGUAGE) -> DataFrame:
    """The ``most`` phrases of two or three words of each language that keep together best.

    A phrase counts if it occurs ``MIN_COUNT`` times within pieces of text that
    no punctuation or line end splits. Its score compares how often it occurs
    (``a``) with how often the two parts of its weakest cut do (``l``, ``r``).
    Phrases that mostly occur within a longer one are left out. ``n`` is the
    number of words in the language. All texts are counted whole, repeated
    rows each time; a null language is ``und``. Null and empty texts and empty
    tables give no phrases.

    Pairs and single words are counted first. A phrase of three words can only
    be frequent if both its pairs are, so the second pass skips all others.
    """
    docs = docs.select("text", "lang")
    small = materialize(_count(docs, 2).where((F.col("n") >= MIN_COUNT) | (F.col("size") == 0)))
    totals = small.where("size = 0").select("lang", F.col("n").alias("total"))
    small = small.where((F.col("n") >= MIN_COUNT) & (F.col("size") > 0))
    threes = _count(docs, 3, _pair_filter(small.where("size = 2"))).where(F.col("n") >= MIN_COUNT)
    frequent = materialize(small.unionByName(threes))
    phrases = frequent.where("size > 1")

    # Both parts of each cut are frequent themselves, so their counts are all at hand.
    part = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), cut)
    left = F.array_join(F.slice(part, F.lit(1), F.col("k")), " ")
    right = F.array_join(F.slice(part, F.col("k") + 1, F.col("size") - F.col("k")), " ")
    sides = cuts.select("*", F.explode(F.array(F.struct(F.lit(0).alias("side"), left.alias("part")), F.struct(F.lit(1).alias("side"), right.alias("part")))).alias("s"))
    sides = materialize(sides.select("lang", "phrase", "a", "k", "s.side", F.struct("lang", "s.part").alias("key")))
    counts = frequent.select(F.struct("lang", F.col("phrase").alias("part")).alias("key"), F.col("n").alias("count"))
    used = materialize(sides.groupBy("key").agg(F.count("*").alias("n")).join(counts, "key"))
    found = look_up(sides, used, "key").groupBy("lang", "phrase", "a", "k")
    scored = found.agg(F.max(F.when(F.col("side") == 0, F.col("count"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("count"))).alias("r"))
    # a * a * scale has up to 38 digits, which decimals hold exactly.
    squared, product = _whole(_whole("a") * _whole("a")), _whole(_whole("l") * _whole("r"))
    scored = scored.withColumn("above", _whole(squared * SCORE_SCALE)).withColumn("below", product).withColumn("score", F.expr("above div below"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c"))

    longer = phrases.where("size = 3").select("lang", F.col("n").alias("longer"), part.alias("w"))
    inner = F.explode(F.array(*[F.array_join(F.slice("w", i, 2), " ") for i in (1, 2)])).alias("phrase")
    longer = longer.select("lang", "longer", inner).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * LONGER_PERCENT, F.lit(True)))
    # The ranking first keeps the best of each task, so a large language doesn't meet in one.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "c.l", "c.r", "c.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
