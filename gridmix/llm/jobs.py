"""Jobs that run each operator on a full table, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm import quality, toxicity
from gridmix.llm.boosting import BoostedTrees
from gridmix.llm.decontamination import flag_contaminated
from gridmix.llm.documents import text_or_empty
from gridmix.llm.exact_duplicates import find_exact_duplicates
from gridmix.llm.labels import in_fold
from gridmix.llm.main_text import extract_main_text
from gridmix.llm.near_duplicates import find_near_duplicates
from gridmix.llm.packing import SequenceLimits, pack_documents
from gridmix.llm.sharding import write_shards
from gridmix.llm.token_counts import count_tokens
from gridmix.llm.tokenizing import resolve_tokenizer_path
from gridmix.sources.tables import table_path
from gridmix.storage.workspace import new_work_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=1024, loss_tokens=4096)

# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (4, 2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(*holdout))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _predict_labels(
    docs: DataFrame, score: Column, threshold: float, holdout: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on stored documents and labels, excluding the holdout fold."""
    labels = _load_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return piece positions, checksums and ``ids``."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, path, END_OF_DOCUMENT_ID, SEQUENCE_LIMITS).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "ids"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return build_packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 1024,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those with more than ``limit`` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality.quality_score(train_quality_model(spark, data_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return _predict_labels(docs, score, quality.THRESHOLD, QUALITY_HOLDOUT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = _load_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    score = toxicity.toxicity_score(spark, toxicity.fit_toxicity_model(docs, labels))
    return _predict_labels(docs, score, toxicity.THRESHOLD, TOXICITY_HOLDOUT)


def shard_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 8,
    seed: int = 0,
    folder: str | None = None
) -> DataFrame:
    """Write the documents to shards with equal row counts and return a manifest of their contents.

    A document's ``size`` is its UTF-8 byte length plus one for a separator. Shards are balanced by
    row count and fully rebuilt when the shard count changes, so ``grown_shard`` is always null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_shards(
        docs, folder or new_work_dir(spark, "shards"), shards, seed
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and flag the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the most fully covered item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)
