"""Toxic documents by a weighted lexicon, learned from labels and matched with an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import materialize

# Characters that look like Latin letters, and the letters they stand for.
HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһӏԛԝвкмнтαορνικτυχɑɡıⅼ",
    "aeopcyxijsdhlqwbkmhtaopviktuxagil",
)
# Digits and signs written in place of letters.
DIGITS = (("0", "o"), ("1", "i"), ("3", "e"), ("4", "a"), ("5", "s"), ("7", "t"), ("@", "a"), ("$", "s"))
# Marks a stem that only tells something where it occurs more than once in a text.
AGAIN = "+"

STEM_LETTERS = (4, 5, 6)
# A stem must be at least this much likelier in toxic documents than chance allows, in nats over the number of stems tried.
MIN_EVIDENCE = 3.0
# ... and occur in this share of the toxic documents, which bounds the lexicon's size.
MIN_SHARE = 0.002
# A stem gives way to a longer one that covers this share of its toxic documents.
LONGER_SHARE = 0.9
MIN_EXCEPTION_DOCS = 5
# Counts that a task holds before it hands them on, in pieces.
COUNTS_AT_ONCE = 200_000
ROWS_AT_ONCE = 20_000

_LOOKALIKE = re.compile("[" + "".join(map(chr, HOMOGLYPHS)) + "Ａ-ｚ]")
_FULLWIDTH = {0xFF21 + i: chr(97 + i % 32) for i in range(58) if i % 32 < 26}
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Lexicon:
    """Word stems with weights, exception phrases, and the normalised weight at which the score is one half.

    A stem that ends in ``+`` counts only in texts that hold it more than once.
    """

    stems: dict[str, float]
    exceptions: tuple[str, ...] = ()
    half: float = 1.0


def fold(text: str) -> str:
    """Lower-case text with look-alike characters and digit substitutions turned into plain letters."""
    text = text.lower()
    if not text.isascii() and _LOOKALIKE.search(text):
        text = text.translate(HOMOGLYPHS | _FULLWIDTH)
    for sign, letter in DIGITS:
        text = text.replace(sign, letter)
    return text


class Matcher:
    """Finds a lexicon's stems at the start of words, longest first, outside its exception phrases."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase in lexicon.exceptions:
            self.automaton.add_word(fold(phrase), (len(phrase), None, None))
        for stem, weight in lexicon.stems.items():
            plain = stem.removesuffix(AGAIN)
            self.automaton.add_word(plain, (len(plain), weight, stem))
        self.automaton.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Weight by start of each matched word."""
        found: dict[int, tuple[float, str]] = {}
        excused: set[int] = set()
        if not len(self.automaton):
            return found
        for end, (length, weight, stem) in self.automaton.iter(folded):
            start = end - length + 1
            if start and folded[start - 1].isalpha():
                continue
            if weight is None:
                excused.update(range(start, end + 1))
            else:
                found[start] = (weight, stem)  # a longer stem of the same word comes later
        if excused:
            found = {start: hit for start, hit in found.items() if start not in excused}
        times = Counter(stem for _, stem in found.values())
        return {start: weight for start, (weight, stem) in found.items() if times[stem] > 1 or not stem.endswith(AGAIN)}


def normalised(weight: float, folded: str) -> float:
    """Matched weight for a text of this length: a long text needs more matches for the same score."""
    return weight / (1 + math.log1p(folded.count(" ") / 100))


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents of this task that hold each stem; the empty stem stands for all documents."""
    counts = [Counter(), Counter()]

    def flush() -> Iterator[pd.DataFrame]:
        for toxic, counted in enumerate(counts):
            rest = iter(counted.items())
            while some := list(islice(rest, ROWS_AT_ONCE)):
                stems, n = zip(*some)
                yield pd.DataFrame({"stem": stems, "toxic": n if toxic else 0, "clean": 0 if toxic else n})
            counted.clear()

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words, once, again = Counter(_WORD.findall(fold(text))), {""}, set()
            for word, times in words.items():
                for n in STEM_LETTERS:
                    if len(word) >= n:
                        stem = word[:n]
                        if times > 1 or stem in once:
                            again.add(stem + AGAIN)
                        once.add(stem)
            counts[int(toxic)].update(once)
            counts[int(toxic)].update(again)
            if len(counts[0]) + len(counts[1]) > COUNTS_AT_ONCE:
                yield from flush()
    yield from flush()


def learn_lexicon(labelled: DataFrame, exceptions: Iterable[str] = ()) -> Lexicon:
    """Learn stems, weights and exception phrases from all rows of ``labelled`` (text, toxic 0/1).

    A stem's weight is its log likelihood ratio between toxic and clean
    documents. Phrases that hold a stem but keep occurring in clean documents
    only become exceptions. Rows with a null text or label are ignored; without
    toxic rows the lexicon is empty and all documents score 0.
    """
    labelled = labelled.select("text", "toxic").where("text is not null and toxic is not null")
    counts = labelled.mapInPandas(_stem_counts, "stem string, toxic long, clean long").groupBy("stem")
    counts = materialize(counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    total = counts.where("stem = ''").first()
    if not total or not total.toxic or not total.clean:
        return Lexicon({}, tuple(exceptions))
    base, least = total.toxic / (total.toxic + total.clean), math.log(counts.count()) + MIN_EVIDENCE

    def telling(toxic: Column, clean: Column) -> Column:
        """Whether so many documents of each kind are too one-sided for chance."""
        share = toxic / (toxic + clean)
        gain = toxic * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0)
        return (share > max(0.5, base)) & (gain > least)

    weight = F.log((F.col("toxic") + 0.5) / (total.toxic + 1) / ((F.col("clean") + 0.5) / (total.clean + 1)))
    likely = counts.where("stem <> ''").where(F.col("toxic") >= MIN_SHARE * total.toxic).where(telling(F.col("toxic"), F.col("clean")))
    likely = {r.stem: r for r in likely.withColumn("weight", weight).collect()}
    # Where one occurrence is telling, a second one adds nothing.
    likely = {s: r for s, r in likely.items() if not s.endswith(AGAIN) or s.removesuffix(AGAIN) not in likely}
    named = {s.removesuffix(AGAIN): s for s in likely}

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The words around each likely stem."""
        for batch in batches:
            found = set()
            for text in batch["text"]:
                words = ["", *_WORD.findall(fold(text)), ""]
                found.update((named[w[:n]], f"{words[i]} {words[i + 2]}") for i, w in enumerate(words[1:-1]) for n in STEM_LETTERS if w[:n] in named)
            yield pd.DataFrame(sorted(found), columns=["stem", "around"])

    # Copies of one toxic document repeat all its words, but always between the same neighbours: they count once.
    around = labelled.where("toxic = 1").mapInPandas(neighbours, "stem string, around string").distinct().groupBy("stem").count()
    varied = around.join(counts, "stem").where(telling(F.least("count", "toxic"), F.col("clean")))
    likely = {r.stem: likely[r.stem] for r in varied.select("stem").collect()}
    named = {s.removesuffix(AGAIN): s for s in likely}
    longer = {named[s[:n]] for s in named for n in STEM_LETTERS if n < len(s) and s[:n] in named and likely[named[s]].toxic >= LONGER_SHARE * likely[named[s[:n]]].toxic}
    stems = {s: r.weight for s, r in likely.items() if s not in longer}
    lexicon = Lexicon(stems, tuple(exceptions))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher, seen = Matcher(lexicon), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                folded = fold(text)
                hits = matcher.hits(folded)
                x = normalised(sum(hits.values()), folded)
                seen["", round(8 * math.log2(x)) if x > 0 else -100, int(toxic)] += 1
                phrases = set()
                for start in hits:
                    before, after = _WORD.findall(folded[max(0, start - 30) : start]), _WORD.findall(folded[start : start + 60])
                    phrases |= {" ".join(before[-1:] + after[:1]), " ".join(after[:2])}
                seen.update((p, 0, int(toxic)) for p in phrases if " " in p)
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["phrase", "step", "toxic", "n"])

    seen = labelled.mapInPandas(judge, "phrase string, step int, toxic int, n long").groupBy("phrase", "step", "toxic").agg(F.sum("n").alias("n"))
    seen = materialize(seen)
    harmless = seen.where("phrase <> ''").groupBy("phrase").agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("t"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("c"))
    harmless = harmless.where(f"t = 0 and c >= greatest({MIN_EXCEPTION_DOCS}, {MIN_SHARE * total.clean})")
    found = tuple(r.phrase for r in harmless.select("phrase").collect())
    steps = seen.where("phrase = ''").toPandas()
    return Lexicon(stems, tuple(exceptions) + found, _best_cut(steps))


def _best_cut(steps: pd.DataFrame) -> float:
    """The normalised weight that splits toxic from clean documents with the fewest errors; the middle of a range of equals."""
    edges = np.arange(-24, 64)
    errors = [((steps["step"] >= e) != (steps["toxic"] == 1)).mul(steps["n"]).sum() for e in edges]
    best = edges[np.flatnonzero(np.array(errors) == min(errors))]
    return float(2 ** ((best[0] + best[-1]) / 16 - 1 / 16))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a text column, 0.5 or more meaning toxic; null, empty and unmatched texts score 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)

        def one(value: str | None) -> float:
            folded = fold(value or "")
            x = normalised(sum(matcher.hits(folded).values()), folded)
            return x / (x + lexicon.half)

        for batch in batches:
            yield pd.Series([one(t) for t in batch], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without the rows whose text is toxic; all other rows and columns stay as they are."""
    return docs.where(toxicity(F.col("text"), lexicon) < 0.5)
