"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the stored tables.
All but the last return the columns of ``docs``. Every stage treats null text as empty, processes
long texts without truncation, and returns empty output for empty input. Other columns pass through
unchanged, regardless of name or type. Rows with a null id are filtered on content like any other,
but are never treated as duplicates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe
from shelfline.llm.corpus import measured, stored, text
from shelfline.llm.decontamination import find_contamination
from shelfline.llm.line_dedup import remove_duplicate_blocks
from shelfline.llm.near_dedup import group_near_duplicates
from shelfline.llm.queries import load_bpe_vocabulary, read, load_training_examples
from shelfline.llm.toxicity import fit_toxicity, score_toxicity
from shelfline.operators.joins import attach


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the stored labels.

    Duplicate rows get the same result.
    """
    model = fit_toxicity(load_training_examples(spark, sf_dir, "toxic"))
    return _apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("NOT is_toxic")
    )


def delete_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, and drop documents this leaves blank.

    ``n_chars`` is recomputed for shortened texts. Other texts are unchanged, including null and
    empty ones. Duplicate rows get the same result.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_changed = F.col("n_removed") > 0
        kept_text = F.col("kept_text")
        updates = {"text": kept_text}
        if "n_chars" in docs.columns:
            length = F.length(kept_text).cast(docs.schema["n_chars"].dataType)
            updates["row"] = F.col("row").withField("n_chars", length)
        columns = {
            name: F.when(is_changed, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
        return (
            remove_duplicate_blocks(df)
            .filter(~is_changed | kept_text.rlike(r"\S"))
            .withColumns(columns)
        )

    return _apply_preserving_columns(docs, deduplicate_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by id and then text."""

    def deduplicate(df: DataFrame) -> DataFrame:
        canonical_df = group_near_duplicates(df).filter("kept")
        id_counts = df.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
        duplicate_ids = measured(
            stored(id_counts.filter("count > 1").select("doc_id"), "repeated")
        )
        unique_df = attach(canonical_df, duplicate_ids, ["doc_id"], "left_anti").select(
            "text", "row"
        )
        duplicate_groups = attach(
            canonical_df, duplicate_ids, ["doc_id"], "left_semi"
        ).groupBy("doc_id")
        first_row = F.min_by(F.struct("text", "row"), text()).alias("first")
        return unique_df.union(duplicate_groups.agg(first_row).select("first.*"))

    return _apply_preserving_columns(docs, deduplicate)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark.

    Duplicate rows get the same result.
    """
    benchmark = read(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row into ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the token ids decode back to the original text.
    """
    encoded_df = bpe.encode(docs, load_bpe_vocabulary(), verify=True)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with pass-through columns nested in ``row`` to avoid name collisions."""
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    result_df = transform(docs.select("doc_id", "text", passthrough))
    return result_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
