"""From raw documents to a deduplicated, decontaminated, mixed and sharded training corpus.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all
but the last keep the columns of ``documents``. ``run`` writes every stage's
result as Parquet and reads it back for the next one, so a lost executor or a
later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.llm.decontamination import drop_contaminated
from cardflow.llm.mixing import repeat_documents
from cardflow.llm.queries import toxicity_lexicon
from cardflow.llm.sharding import assign_shards
from cardflow.llm.simhash_dups import drop_near_duplicates
from cardflow.llm.toxicity import drop_toxic
from cardflow.session import job_folder
from cardflow.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon, learned from the labelled ones, does not reject."""
    return drop_toxic(docs, toxicity_lexicon(docs, read_table(spark, folder, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source has its target share of the words."""
    return repeat_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard and the place in it where they are stored."""
    placed = assign_shards(docs)
    own = [f"document.{c}" for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*own, "shard", "slot")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs, out = read_table(spark, folder, "documents"), job_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
