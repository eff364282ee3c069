"""Jobs over the tables documents, labels, embeddings and benchmark: one result row per input row.

Each takes (spark, folder of tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.decontamination import measure_contamination
from cardflow.llm.embedding_dups import near_duplicate_vectors
from cardflow.llm.language import learn_languages, predict_language
from cardflow.llm.line_dedup import drop_repeated_lines
from cardflow.llm.mixing import mix_documents
from cardflow.llm.periodic_runs import periodic_runs
from cardflow.llm.personal_data import KINDS, find_personal_data
from cardflow.llm.phrases import collocations
from cardflow.llm.quality import score_quality
from cardflow.llm.sharding import assign_shards
from cardflow.llm.simhash_dups import near_duplicates
from cardflow.llm.toxicity import Lexicon, learn_lexicon, toxicity
from cardflow.sources.tables import read_table

# Labelled documents that a model learns from at most.
LABELLED_ROWS = 50_000


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts of the corpus, dealt by the CRC-32 of its doc_id's text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def sampled(labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """At most about ``most`` rows of ``labels``, chosen by a hash of doc_id and marked for broadcasting.

    Bounding the labels lets every reader of the documents look them up without
    shuffling any text.
    """
    share = min(1.0, most / max(1, labels.count()))
    return F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon learned from the labelled documents of four in five folds."""
    known = sampled(labels.select("doc_id", "toxic").where("toxic is not null").where(~in_fold(5, 0)))
    return learn_lexicon(docs.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; the labels of held-out documents are not used."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity_lexicon(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", in_fold(5, 0).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes of each document."""
    mixed = mix_documents(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, with a digest of the items found."""
    found = measure_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of near-equal size, and place in it, of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.crc32("text").alias("text_crc32"))
    placed = assign_shards(docs, keep=["doc_id", "text_crc32"])
    return placed.select(
        "document.doc_id",
        "size",
        "document.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that an earlier document holds too, and a digest of the text without them."""
    cut = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from good ones outside the held-out fold and all text."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    good = labels.where("quality = 1").where(~in_fold(3, 1)).select("doc_id", F.lit(True).alias("good")).distinct()
    scored = score_quality(docs.select("doc_id", "text").join(sampled(good), "doc_id", "left"), F.col("good"))
    return scored.select("doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~in_fold(4, 2)))
    return docs.select("doc_id", in_fold(4, 2).alias("held_out"), predict_language(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of each embedding vector."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its most repetitive one, and digests of all runs and of the text without repetitions."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*")
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    # Runs come by start and period, so the first of equally repetitive ones stays.
    most = F.reduce("runs", none, lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("m"), F.array_join(lines, "").alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        "m.*",
        F.expr("1000 * m.length div m.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep together best."""
    return collocations(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: identifiers by kind, and terms that give them away."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS[:-1]]
    base = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
