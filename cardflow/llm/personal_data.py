"""Personal data in texts: identifiers by their form, and terms that give an identifier away.

Identifiers are e-mail and IP addresses, card and phone numbers. A term that
hardly occurs without some identifier, such as its owner's name, discloses it
even where the identifier itself is missing. How much it discloses is the
pointwise mutual information of term and identifier, as a share of the
identifier's own information. Terms beyond the threshold are cut to their first
letters if these disclose little enough, and removed otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.lookup import look_up, place_filter
from cardflow.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")

# Words on each side of an identifier that may give it away.
WINDOW = 30
# Different surroundings that a term and an identifier must share. Copies of one text count as about one.
MIN_CONTEXTS = 2.5
# A term discloses an identifier if this share of the texts with the term hold it ...
MIN_SHARE = 0.2
# ... and the term gives this share of the information that the identifier itself holds.
DISCLOSED = 0.8
# First letters that a term may be cut to.
STEM = 3

FILTER_BITS = 27
CACHED_WORDS = 200_000
# Relative error of the number of texts that hold a term.
COUNT_ERROR = 0.02

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"\w\w+")


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ to both sides, which takes linear time on long runs of letters too.
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the identifiers in a text, by kind and start; kinds may overlap."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m.group().split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 12:
            digits = _NO_DIGIT.sub("", m.group())
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m.group())) <= 15]
    return found


def _term_filter(terms: DataFrame) -> np.ndarray:
    return place_filter(terms.select(F.xxhash64("term").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("place")), FILTER_BITS)


def _forms(word: str) -> tuple[str, str]:
    """A word as a term, and its first letters as a more general one."""
    word = word.lower()
    return word, word[:STEM] + "*"


class _Cache(dict):
    """The forms of a word that a filter lets through."""

    def __init__(self, filled: np.ndarray, forms: int = 2) -> None:
        self.filled, self.forms = filled.tobytes(), forms  # single bytes are read faster than array elements

    def __missing__(self, word: str) -> list[str]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = []
        for form in _forms(word)[: self.forms]:
            place = xxhash.xxh64_intdigest(form, 42) & (1 << FILTER_BITS) - 1
            if self.filled[place >> 3] >> (place & 7) & 1:
                found.append(form)
        self[word] = found
        return found


def _outside(words: list[re.Match], spans: list[tuple[str, int, int]]) -> list[re.Match]:
    """The words that overlap no span."""
    starts = np.array(sorted(s for _, s, _ in spans))
    ends = np.array(sorted(e for _, _, e in spans))
    # As many spans end before the word as start before its end, unless one overlaps it.
    begun = np.searchsorted(starts, [w.end() for w in words])
    over = np.searchsorted(ends, [w.start() for w in words], "right")
    return [w for w, alone in zip(words, begun == over) if alone]


def _signature(words: set[str]) -> int:
    """The words that come first in two random orders, as one number: near copies mostly share it."""
    first = [min((xxhash.xxh64_intdigest(w, seed) for w in words), default=0) for seed in (1, 2)]
    return (first[0] ^ first[1] >> 1) - (1 << 63)


def _mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each identifier in each text, with the terms around it and their signature."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            spans = identifiers(text)
            if not spans:
                continue
            key = xxhash.xxh64_intdigest(text) - (1 << 63)
            words = _outside(list(_WORD.finditer(text)), spans)
            starts = [w.start() for w in words]
            for kind, start, end in spans:
                i = int(np.searchsorted(starts, start))
                around = {w.group().lower() for w in words[max(0, i - WINDOW) : i + WINDOW]}
                value = text[start:end].lower() if kind == "email" else _NO_DIGIT.sub("." if kind == "ip" else "", text[start:end])
                rows.append((f"{kind}:{value}", key, _signature(around), sorted({f for w in around for f in _forms(w)})))
        yield pd.DataFrame(rows, columns=["identifier", "text", "signature", "terms"])


def _holders(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """About how many different texts hold each of ``terms``, and perhaps some others."""
    filled = _term_filter(terms)

    def hold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forms = _Cache(filled)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                held = {f for w in set(_WORD.findall(text)) for f in forms[w]}
                if held:
                    key = xxhash.xxh64_intdigest(text) - (1 << 63)
                    rows += [(f, key) for f in held]
            yield pd.DataFrame(rows, columns=["term", "text"])

    return texts.mapInPandas(hold, "term string, text long").groupBy("term").agg(F.approx_count_distinct("text", COUNT_ERROR).alias("held"))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """(term, put, n) of all terms in ``docs`` (text) that give some identifier away.

    ``put`` is what may stand in the term's place: its first letters and an
    asterisk, or nothing if these disclose too much as well. ``n`` is about the
    number of different texts with the term.
    """
    texts = docs.select("text").where("text is not null")
    total = texts.count()
    mentions = materialize(texts.mapInPandas(_mentions, "identifier string, text long, signature long, terms array<string>"))
    contexts = F.pow(F.sum("n"), 2) / F.sum(F.pow("n", 2))  # as many equally frequent ones would vary as much
    known = mentions.groupBy("identifier", "signature").agg(F.count("*").alias("n")).groupBy("identifier").agg(contexts.alias("contexts"), F.sum("n").alias("n"))
    known = materialize(known.where(F.col("contexts") >= MIN_CONTEXTS).select("identifier", "n"))
    near = mentions.select("text", F.explode("terms").alias("term")).groupBy("term").agg(F.approx_count_distinct("text", COUNT_ERROR).alias("near"))
    texts_of = look_up(mentions.select("identifier", "text"), known, "identifier").groupBy("identifier").agg(F.approx_count_distinct("text", COUNT_ERROR).alias("texts"))
    pairs = look_up(mentions, known, "identifier").select("identifier", "text", "signature", F.explode("terms").alias("term"))
    pairs = pairs.groupBy("identifier", "term", "text").agg(F.min("signature").alias("signature"))
    pairs = pairs.groupBy("identifier", "term", "signature").agg(F.count("*").alias("n"))
    pairs = pairs.groupBy("identifier", "term").agg(contexts.alias("contexts"), F.sum("n").alias("both")).where(F.col("contexts") >= MIN_CONTEXTS)
    # Terms near many other identifiers can't be telling; this leaves out nearly all common words.
    likely = pairs.join(near, "term").where(F.col("both") >= MIN_SHARE * (1 - 5 * COUNT_ERROR) * F.col("near"))
    likely = materialize(likely.join(texts_of, "identifier").select("term", "both", "texts"))
    share = F.least(F.col("both") / F.col("held"), F.lit(1.0))
    gain = 1 - F.log(share) / F.log(F.least(F.col("texts") / total, F.lit(0.999)))
    told = likely.join(_holders(texts, likely), "term").where((share >= MIN_SHARE) & (gain >= DISCLOSED))
    told = materialize(told.groupBy("term").agg(F.max("held").alias("n")))
    stem = F.concat(F.substring("term", 1, STEM), F.lit("*"))
    words, stems = told.where("not endswith(term, '*')"), told.where("endswith(term, '*')").select(F.col("term").alias("stem"))
    return words.withColumn("stem", stem).join(stems.withColumn("told", F.lit(True)), "stem", "left").select("term", F.when(F.col("told"), "").otherwise(F.col("stem")).alias("put"), "n")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each row of ``docs`` (doc_id, text): all personal data, whole texts searched.

    Spans have kind, start, end (code points, end exclusive) and ``put``, what
    ``redact`` writes there. They come by kind, in the order of ``KINDS``, and
    start. Identifiers of different kinds may overlap, terms overlap none.
    Repeated rows each give a row. Null and empty texts have no spans. An empty
    table gives no rows.
    """
    terms = materialize(disclosing_terms(docs))
    filled = _term_filter(terms)
    some = bool(filled.any())

    @F.pandas_udf("spans array<struct<kind:string,start:int,end:int>>, terms array<struct<term:string,start:int,end:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forms = _Cache(filled, 1)
        for batch in batches:
            rows = []
            for text in batch:
                spans = identifiers(text or "")
                words = []
                if some and text and any(forms[w] for w in set(_WORD.findall(text))):
                    words = [w for w in _WORD.finditer(text) if forms[w.group()]]
                    words = _outside(words, spans) if spans else words
                rows.append(([dict(zip(("kind", "start", "end"), s)) for s in spans], [{"term": w.group().lower(), "start": w.start(), "end": w.end()} for w in words]))
            yield pd.DataFrame(rows, columns=["spans", "terms"])

    searched = docs.select("doc_id", search("text").alias("s")).select("doc_id", F.monotonically_increasing_id().alias("row"), "s.*")
    rows = materialize(searched)
    own = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), s["kind"], F.lit("]")).alias("put")))
    plain = rows.where(F.size("terms") == 0).select("doc_id", own.alias("spans"))
    hits = look_up(rows.select("row", F.explode("terms").alias("t")).select("row", "t.*"), terms, "term")
    hits = hits.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(F.lit("term").alias("kind"), "start", "end", "put"))).alias("more"))
    rest = rows.where(F.size("terms") > 0).join(hits, "row", "left")
    return plain.unionByName(rest.select("doc_id", F.when(F.col("more").isNull(), own).otherwise(F.concat(own, F.col("more"))).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with ``put`` in place of each span; of overlapping ones the first, and the longest of these, counts."""

    @F.pandas_udf("string")
    def write(texts: pd.Series, found: pd.Series) -> pd.Series:
        written = []
        for text, some in zip(texts, found):
            parts, at = [], 0
            for s in sorted(some if some is not None else (), key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= at:
                    parts += [text[at : s["start"]], s["put"]]
                at = max(at, s["end"])
            written.append(None if text is None else "".join(parts) + text[at:])
        return pd.Series(written, dtype=object)

    return write(text, spans)
