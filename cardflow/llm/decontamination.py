"""Benchmark passages in training documents: found by word n-grams, and removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import materialize

WINDOW_WORDS = 13
# A document is contaminated when at least this share of its words lies in benchmark passages.
MIN_SHARE_PARTS = 20

# Largest n-gram table that is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_ROWS = 2_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """A text's words in order: runs of letters, digits and non-ASCII characters, A-Z lower-cased; none if null."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), f"{_NOT_WORD}+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _grams(tokens: Column, length: Column | int, step: int = 1) -> Column:
    """Every run of ``length`` words that starts at a multiple of ``step``, as one hash each."""
    length = F.lit(length) if isinstance(length, int) else length
    last = F.floor((F.size(tokens) - length) / step).cast("int")
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i * step + 1, length)))


def _small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcasting if its counted rows allow it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _windows(benchmark: DataFrame, width: int) -> DataFrame:
    """(item_id, n, window): the windows of every benchmark item, each a list of n words."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    items = items.withColumn("n", F.least(F.size("w"), F.lit(width)))
    runs = F.transform(F.sequence(F.lit(1), F.size("w") - F.col("n") + 1), lambda i: F.slice("w", i, F.col("n")))
    return items.select("item_id", "n", F.explode(runs).alias("window")).distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Where benchmark windows occur in documents, and how many words each document has.

    A window is ``width`` consecutive words of a benchmark item (item_id,
    text); an item of fewer words is one window. Returns

    - hits (doc_id, text_hash, item_ids, positions): documents holding at least
      one window, with the items whose windows occur (sorted as strings) and
      the word positions inside any occurrence;
    - sizes (doc_id, text_hash, n_words, n_rows): every distinct document, and
      how many rows of ``docs`` it stands for.

    Any run of 2k-1 words contains k words that start at a multiple of k. So a
    first pass hashes only those aligned k-grams and looks them up in a
    broadcast set of the benchmark's k-grams; only documents with a match are
    read again, and there every window is compared word by word.
    """
    windows = materialize(_windows(benchmark, width))
    lengths = [r[0] for r in windows.select("n").distinct().collect()]  # at most ``width`` numbers
    halves = sorted({(n + 1) // 2 for n in lengths})

    half = F.floor((F.col("n") + 1) / 2).cast("int")
    sieve = windows.select(F.explode(_grams(F.col("window"), half)).alias("gram")).distinct()
    sieve = _small(materialize(sieve.withColumn("known", F.lit(True))))

    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    tokens = docs.select(*key, words(F.col("text")).alias("w"))
    aligned = F.concat(*[_grams(F.col("w"), k, k) for k in halves]) if halves else F.array().cast("array<bigint>")
    probes = tokens.select("doc_id", "text_hash", F.size("w").alias("n_words"), F.posexplode_outer(aligned).alias("at", "gram"))
    sizes = materialize(
        probes.join(sieve, "gram", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.first("n_words").alias("n_words"),
            F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("n_rows"),
            F.coalesce(F.bool_or("known"), F.lit(False)).alias("suspect"),
        )
    )

    suspects = sizes.where("suspect").select(F.col("doc_id").alias("s_id"), F.col("text_hash").alias("s_hash"))
    suspect = F.col("doc_id").eqNullSafe(F.col("s_id")) & (F.col("text_hash") == F.col("s_hash"))
    again = docs.select(*key, "text").join(suspects, suspect, "left_semi").withColumn("w", words(F.col("text")))
    per_length = F.array(*[F.struct(F.lit(n).alias("n"), _grams(F.col("w"), n).alias("grams")) for n in lengths])
    if not lengths:
        per_length = F.array().cast("array<struct<n:int,grams:array<bigint>>>")
    runs = again.select("doc_id", "text_hash", "w", F.explode(per_length).alias("x"))
    runs = runs.select("doc_id", "text_hash", "w", "x.n", F.posexplode("x.grams").alias("at", "gram"))
    known = windows.groupBy("n", "window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    known = _small(materialize(known.withColumn("gram", F.xxhash64("window"))))
    hits = (
        runs.join(known, ["n", "gram"])
        .where(F.slice("w", F.col("at") + 1, F.col("n")) == F.col("window"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
            F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("n") - 1)))).alias("positions"),
        )
    )
    return materialize(hits), sizes.drop("suspect")


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a document's share of words in benchmark passages makes it contaminated."""
    return (n_hit > 0) & (n_hit * MIN_SHARE_PARTS >= n_words)


def measure_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated), one row per row of ``docs`` (doc_id, text, any others).

    Null and wordless texts have no words and are clean. Benchmark rows without
    an item_id count towards n_hit and are not listed in item_ids. With an
    empty benchmark every document is clean.
    """
    hits, sizes = find_passages(docs, benchmark, width)
    hits = hits.select(F.col("doc_id").alias("h_id"), F.col("text_hash").alias("h_hash"), "item_ids", F.size("positions").alias("n_hit"))
    same = F.col("doc_id").eqNullSafe(F.col("h_id")) & (F.col("text_hash") == F.col("h_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    found = sizes.join(hits, same, "left").withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def _judged(docs: DataFrame, benchmark: DataFrame, width: int) -> tuple[DataFrame, Column]:
    """(h_id, h_hash, positions) of the contaminated documents, and the condition that matches ``docs`` to them."""
    hits, sizes = find_passages(docs, benchmark, width)
    sizes = sizes.select(F.col("doc_id").alias("s_id"), F.col("text_hash").alias("s_hash"), "n_words")
    same = F.col("doc_id").eqNullSafe(F.col("s_id")) & (F.col("text_hash") == F.col("s_hash"))
    bad = hits.join(sizes, same).where(contaminated(F.size("positions"), F.col("n_words")))
    bad = materialize(bad.select(F.col("doc_id").alias("h_id"), F.col("text_hash").alias("h_hash"), "positions"))
    return bad, docs["doc_id"].eqNullSafe(bad["h_id"]) & (F.xxhash64(docs["text"]) == bad["h_hash"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without its contaminated documents; all other rows and columns stay as they are."""
    bad, same = _judged(docs, benchmark, width)
    return docs.join(bad, same, "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with benchmark passages cut out of its contaminated documents, which keep the rest of their text.

    Each word goes with the characters before it; what follows the last word stays.
    """
    bad, same = _judged(docs, benchmark, width)
    pieces = F.regexp_extract_all(docs["text"], F.lit(f"{_NOT_WORD}*{_WORD}+"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.array_contains(bad["positions"], i))
    tail = F.regexp_extract(docs["text"], f"{_NOT_WORD}*$", 0)
    text = F.when(bad["positions"].isNull(), docs["text"]).otherwise(F.concat(F.array_join(kept, ""), tail))
    return docs.join(bad, same, "left").select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
