"""Queries that run each operator with production settings on a full table from a directory of Parquet tables.

To keep results compact, queries return digests in place of the texts or token ids that an operator produces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.llm import bpe
from histmart.llm.labels import in_fold
from histmart.llm.packing import pack_documents
from histmart.llm.quality_classifier import QualityModel, fit_quality_model
from histmart.llm.quality_rules import fit_language_profiles, evaluate_quality
from histmart.llm.simhash import find_near_duplicate_groups
from histmart.llm.substring_dedup import remove_duplicate_substrings
from histmart.llm.top_k import top_k
from histmart.llm.toxicity import fit_toxicity_model
from histmart.llm.url_filter import evaluate_urls
from histmart.runtime import estimate_size_bytes, create_local_df, small_table_bytes

# Each classifier's held-out fold, as (fold, number of folds), and the minimum score at which it predicts 1.
QUALITY_HELD_OUT, QUALITY_THRESHOLD = (0, 5), 0.3
TOXICITY_HELD_OUT = (1, 3)
TOXICITY_THRESHOLD = 0.7

# URL allowlist and blocklist rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_MIN_REPARTITION_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a medium-sized single-file table that would otherwise run on one core."""
    docs = read_table(spark, data_dir, "documents")
    is_medium_sized = (
        _MIN_REPARTITION_BYTES < estimate_size_bytes(docs) <= small_table_bytes(spark)
    )
    if is_medium_sized and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def build_packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within the packed 1024-token sequences."""
    return with_checksums(pack_documents(read_documents(spark, data_dir))).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 of the token ids to packed ``chunks`` so a loader can verify what it reads."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a digest of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decoded = bpe.decode(bpe.encode(read_documents(spark, data_dir)))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched URLs are allowed."""
    rules = create_local_df(
        spark, URL_RULES, StructType.fromDDL("verdict string, host string, path string")
    )
    return evaluate_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being labelled toxic."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, TOXICITY_HELD_OUT)
    )
    return _select_predictions(model.score(docs), TOXICITY_HELD_OUT, TOXICITY_THRESHOLD)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the minimum id in its component (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents outside the held-out fold."""
    return fit_quality_model(
        read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, QUALITY_HELD_OUT),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being labelled high quality."""
    scored = train_quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    return _select_predictions(scored, QUALITY_HELD_OUT, QUALITY_THRESHOLD)


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and distances, and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def _read_training_labels(
    spark: SparkSession, data_dir: str, held_out: tuple[int, int]
) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold("doc_id", *held_out))


def _select_predictions(
    scored: DataFrame, held_out: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold("doc_id", *held_out).alias("held_out"), "score", predicted
    )
