"""Language of a text: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.session import materialize

UNKNOWN = "und"
GRAM_LETTERS = (5, 4, 3, 2, 1)
# A word or n-gram is known in a language when it makes up this share of its words, or of its n-grams of
# that length. This bounds the model by 1 / share entries each, however large the corpus is.
WORD_SHARE = 2e-5
GRAM_SHARE = 1e-4
COUNTS_AT_ONCE = 300_000
CACHED_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language: a row of ``logs`` for each known word (length 0) and n-gram (its length)."""

    languages: tuple[str, ...]
    entries: dict[tuple[int, str], int]
    logs: np.ndarray


def word_grams(word: str, letters: int) -> list[str]:
    """A word's character n-grams, with a space marking its start and end."""
    marked = f" {word} " if letters > 1 else word
    return [marked[i : i + letters] for i in range(len(marked) - letters + 1)]


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count all words of ``docs`` (text, lang) by language, and the n-grams inside them.

    Rows with a null text or lang are ignored. Words are runs of letters in
    lower case.
    """

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}

        def flush() -> pd.DataFrame:
            rows = [(lang, 0, w, n) for lang, c in counts.items() for w, n in c.items()]
            counts.clear()
            return pd.DataFrame(rows, columns=["lang", "letters", "entry", "n"])

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
            if sum(map(len, counts.values())) > COUNTS_AT_ONCE:
                yield flush()
        yield flush()

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for lang, word, n in zip(batch["lang"], batch["entry"], batch["n"]):
                for letters in GRAM_LETTERS:
                    for gram in word_grams(word, letters):
                        counts[lang, letters, gram] += n
            if len(counts) > COUNTS_AT_ONCE:
                yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "letters", "entry", "n"])
                counts.clear()
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "letters", "entry", "n"])

    schema = "lang string, letters int, entry string, n long"
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    summed = lambda df: df.groupBy("lang", "letters", "entry").agg(F.sum("n").alias("n"))
    words = materialize(summed(labelled.mapInPandas(count_words, schema)))
    counts = materialize(words.unionByName(summed(words.mapInPandas(count_grams, schema))))
    totals = counts.groupBy("lang", "letters").agg(F.sum("n").alias("total"))
    share = F.when(F.col("letters") == 0, WORD_SHARE).otherwise(GRAM_SHARE)
    frequent = counts.join(F.broadcast(totals), ["lang", "letters"]).withColumn("p", F.col("n") / F.col("total")).where(F.col("p") >= share)
    rows = frequent.select("lang", "letters", "entry", "p").toPandas().sort_values(["letters", "entry", "lang"])
    languages = tuple(sorted(rows["lang"].unique()))
    entries = {key: i for i, key in enumerate(dict.fromkeys(zip(rows["letters"], rows["entry"])))}
    # What a language lacks is at most half as frequent as its rarest known entries.
    logs = np.where(np.array([k[0] for k in entries], int)[:, None] == 0, np.log(WORD_SHARE / 2), np.log(GRAM_SHARE / 2))
    logs = np.repeat(logs, len(languages), axis=1).astype(np.float32)
    at = [entries[k] for k in zip(rows["letters"], rows["entry"])]
    logs[at, [languages.index(x) for x in rows["lang"]]] = np.log(rows["p"].to_numpy(float))
    return LanguageModel(languages, entries, logs)


class Scorer:
    """Scores texts with a model; remembers the words it has seen."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.known = {entry: i for (letters, entry), i in model.entries.items() if letters == 0}
        self.forget()

    def forget(self) -> None:
        self.rows = dict(self.known)
        self.fresh: list[np.ndarray] = []

    def word_score(self, word: str) -> np.ndarray:
        """Mean log frequency of an unseen word's longest n-grams of which any is known."""
        for letters in GRAM_LETTERS:
            known = [i for g in word_grams(word, letters) if (i := self.model.entries.get((letters, g))) is not None]
            if known:
                return self.model.logs[known].mean(axis=0)
        return np.zeros(len(self.model.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; ``und`` and 0 without letters or without a model."""
        words = _WORD.findall((text or "").lower())
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        if len(self.rows) > len(self.known) + CACHED_WORDS:
            self.forget()
        at = [self.rows.get(w, -1) for w in words]
        if -1 in at:
            for i, w in enumerate(words):
                if at[i] < 0:
                    if w not in self.rows:
                        self.rows[w] = len(self.model.logs) + len(self.fresh)
                        self.fresh.append(self.word_score(w))
                    at[i] = self.rows[w]
        at = np.array(at)
        old = at < len(self.model.logs)
        total = self.model.logs[at[old]].sum(axis=0, dtype=float)
        if not old.all():
            total += np.sum([self.fresh[i] for i in at[~old] - len(self.model.logs)], axis=0, dtype=float)
        odds = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.model.languages[best], float(odds[best] / odds.sum())


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score) of a text column. Null texts and texts without a letter are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            yield pd.DataFrame([scorer.predict(t) for t in batch], columns=["lang_pred", "score"])

    return predict(text)
