"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundline.llm.decontamination import contamination_report
from moundline.llm.embedding_dedup import find_near_duplicate_vectors
from moundline.llm.frames import text_size
from moundline.llm.licenses import scan_licenses
from moundline.llm.main_text import extract_main_text
from moundline.llm.minhash import SimilarityConfig, find_near_duplicate_groups
from moundline.llm.mixing import mix_sources
from moundline.llm.pii import replace_personal_data
from moundline.llm.quality import score_quality
from moundline.llm.sharding import write_shards
from moundline.llm.token_counts import length_histogram
from moundline.sources.scratch import make_scratch_folder
from moundline.sources.tables import table_path

SECRET_CONFIG_KEY = "spark.moundline.surrogates.secret"
# For demos only: this secret is public, and anyone who knows it can test guesses at the original PII.
DEMO_SECRET = "trial"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity >= 0.9, component and ``kept`` flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), temperature=2.0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates, keyed by the secret in ``SECRET_CONFIG_KEY``."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    return replace_personal_data(
        read_table(spark, data_dir, "documents"), secret
    ).select("doc_id", "text", "n_replaced", "replaced")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a model trained on the corpus."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality_score", "kept"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by length in byte-level BPE tokens, with totals for each context limit."""
    return length_histogram(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the benchmark items of which it holds at least half."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shuffled shards balanced by row count, and return a manifest."""
    documents = read_table(spark, data_dir, "documents")
    return write_shards(
        documents, f"{make_scratch_folder(spark)}/shards", shards=16
    ).select(
        "doc_id",
        text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component at Jaccard similarity >= 0.85 over three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity
    ).select("doc_id", "n_shingles", "component_id", "kept")
