"""Pipeline that turns raw documents into training shards.

Each stage consumes the previous stage's output and is materialized before the next one starts.
All stages except the last preserve the input schema. See each stage's underlying operator for
how it handles nulls, empty text and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from moundline.llm.decontamination import drop_contaminated
from moundline.llm.minhash import SimilarityConfig, drop_near_duplicates
from moundline.llm.mixing import mix_sources
from moundline.llm.quality import drop_low_quality
from moundline.llm.queries import read_table
from moundline.llm.sharding import shuffle_into_shards
from moundline.sources.scratch import ScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality documents, using a classifier trained on the input."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the smallest id."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling; upsampled rows are exact copies, including id."""
    nested_df = docs.selectExpr("doc_id", "source", "text", "struct(*) AS document")
    return mix_sources(nested_df, temperature=2.0).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a position in one of 16 shuffled shards."""
    return shuffle_into_shards(docs, shards=16)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, retaining at most two stage outputs at a time."""
    scratch = ScratchTables(spark)
    previous_outputs = []
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(*previous_outputs)
        previous_outputs = [docs]
    return docs
