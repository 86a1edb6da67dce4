"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last filter documents and preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from gridmix.llm.decontamination import drop_contaminated
from gridmix.llm.exact_duplicates import drop_exact_duplicates
from gridmix.llm.jobs import build_packed_pieces, train_quality_model, read_corpus_table
from gridmix.llm.near_duplicates import drop_near_duplicates
from gridmix.llm.quality import drop_low_quality
from gridmix.storage.workspace import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, including repeated rows and null text."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Documents with no words are retained."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, one row per piece. Null text yields only the EOS token."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
