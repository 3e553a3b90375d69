"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. Every stage except the last preserves its input columns.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from slotcast.llm.lines import dedup_lines
from slotcast.llm.near_duplicates import drop_near_duplicates
from slotcast.llm.queries import (
    DEFAULT_MIXTURE,
    encode_and_verify,
    mix_by_domain,
    read_table,
    fit_toxicity_model,
)
from slotcast.llm.steps import keep, scratch_tables, apply_preserving_columns
from slotcast.llm.toxicity import score_toxicity

# Limit mixing to one epoch so it does not reintroduce duplicates after deduplication.
SINGLE_EPOCH = replace(DEFAULT_MIXTURE, share=0.8, max_epochs=1)


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Null and empty texts are scored by the bias term alone. Duplicate rows get the same prediction.
    """
    model = fit_toxicity_model(spark, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Documents with no lines removed, including null
    and empty ones, are unchanged. Duplicate rows are treated identically.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        is_modified = col("n_exact") + col("n_near") > 0
        deduped_df = dedup_lines(df).filter(~is_modified | col("text").rlike(r"\S"))
        if "n_chars" not in df.columns:
            return deduped_df
        n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
        return deduped_df.withColumn("n_chars", n_chars)

    return apply_preserving_columns(docs, deduplicate)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts are never clustered and are kept. Duplicate rows are reduced to one, and
    rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words, matching the mixture weights as closely as one epoch allows.

    Texts with no words are dropped. A null language or source is treated like any other value,
    and duplicate rows are kept or dropped together.
    """
    return apply_preserving_columns(docs, lambda df: mix_by_domain(df, SINGLE_EPOCH))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as sampled piece ids, then decode them to verify a lossless round trip.

    Null text yields null ids and empty text yields no ids. Duplicate rows get identical ids.
    """
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each one.

    Every stage processes texts of any length without truncation, ignores extra columns regardless
    of their names, and returns an empty result for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark, "corpus-stages") as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), "corpus-tokens")
