"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns.
Null text is treated as empty, and empty input produces empty output. See the operators' docstrings
for how null ids, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histmart.llm.packing import pack_documents
from histmart.llm.quality_rules import fit_language_profiles, evaluate_quality
from histmart.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    read_documents,
    with_checksums,
)
from histmart.llm.simhash import drop_near_duplicates
from histmart.llm.substring_dedup import remove_duplicate_substrings
from histmart.sources.scratch import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, too short or repetitive, or that match no language profile."""
    evaluated_df = evaluate_quality(
        _wrap_rows_in_struct(docs),
        fit_language_profiles(docs),
        text_col="row.text",
        language_col="row.lang",
    )
    return evaluated_df.filter("kept").select("row.*")


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose quality score is at or above the threshold.

    The model is trained on the unfiltered labelled documents in ``sf_dir``, because the quality rules
    have already removed most negative examples from ``docs``.
    """
    scored_df = train_quality_model(spark, sf_dir).score(
        _wrap_rows_in_struct(docs), "row.text"
    )
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages of 20 or more words, and update ``n_chars``.

    Documents without duplicate passages are unchanged. Fully duplicated documents are kept with empty text.
    """
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = remove_duplicate_substrings(
        _wrap_rows_in_struct(docs), window=20, id_col="row.doc_id", text_col="row.text"
    )
    return deduped_df.select(
        F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the chunks with their ids and positions."""
    return with_checksums(pack_documents(docs, sequence_length=1024))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet in the shared folder."""
    *cleaning_stages, (_, final_stage_fn) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in cleaning_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so that operator output columns cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("row"))
