"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document schema.
The first stage drops null and empty texts, and the third drops duplicate rows. Every stage still
accepts such rows, as well as null ids, extra columns and empty tables; see its operator for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gridprep.llm.corpus import (
    materialize_and_clean_up,
    read_corpus_table,
    anti_join_documents,
)
from gridprep.llm.jaccard_join import drop_near_duplicates
from gridprep.llm.neighbour_votes import filter_by_knn_score
from gridprep.llm.packing import pack_best_fit
from gridprep.llm.quality_rules import evaluate_quality_rules
from gridprep.llm.queries import (
    MIN_QUALITY_SCORE,
    MAX_REPEATED_WORDS,
    SEQUENCE_TOKENS,
    quality_model,
    build_token_chunks,
)
from gridprep.llm.repeated_passages import strip_repeats


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers and documents that fail the base rules, including null and empty texts."""
    return anti_join_documents(docs, evaluate_quality_rules(docs).filter("NOT kept"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose nearest neighbours are mostly labelled as low quality.

    Training examples come from the full corpus, since the rules have already removed most low-quality documents.
    """
    return filter_by_knn_score(docs, quality_model(spark, sf_dir), MIN_QUALITY_SCORE)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes, and recompute ``n_chars``.

    Documents whose text becomes empty are dropped.
    """
    return strip_repeats(docs, most_words=MAX_REPEATED_WORDS).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences; a null text yields only the end token.

    To reconstruct a sequence, concatenate the ``ids`` of the rows with its ``sequence_id``, ordered by ``offset``.
    """
    return pack_best_fit(build_token_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is materialized as Parquet, under the stage's name in ``out_dir`` if given, otherwise in the
    shared folder. Once a stage's output is written, its intermediate tables are cleaned up, along with the
    previous stage's output if that is in the shared folder.
    """

    def run_stages(stages: list, docs: DataFrame) -> DataFrame:
        """Run ``stages`` recursively and materialize the last output, treating upstream outputs as temporary."""
        if not stages:
            return docs
        *upstream, (name, stage) = stages
        return materialize_and_clean_up(
            spark,
            lambda: stage(spark, run_stages(upstream, docs), sf_dir),
            out_dir and f"{out_dir}/{name}",
        )

    return run_stages(STAGES, read_corpus_table(spark, sf_dir, "documents"))
