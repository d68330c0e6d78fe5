"""Named queries that apply the text operators to a directory of Parquet tables.

The tables are ``documents`` (``doc_id``, ``text``), ``benchmark`` (``item_id``, ``text``) and
``labels`` (``doc_id``, ``quality``, ``toxic``). Each query returns a row per document, with SHA-256
digests in place of large outputs, so that two runs are cheap to compare. Where a query can be
expressed in SQL, the ``*_SQL`` constant next to it holds the DuckDB equivalent.
"""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe
from shelfline.llm.arrays import sizes_to_bounds
from shelfline.llm.corpus import compute_arrow_columns
from shelfline.llm.decontamination import find_contamination
from shelfline.llm.exact_dedup import mark_duplicates
from shelfline.llm.labels import join_labels
from shelfline.llm.line_dedup import remove_duplicate_blocks
from shelfline.llm.near_dedup import group_near_duplicates
from shelfline.llm.quality import fit_quality, score_quality
from shelfline.llm.substring_dedup import remove_repeated_passages
from shelfline.llm.suffix_dedup import remove_repeated_bytes
from shelfline.llm.toxicity import fit_toxicity, score_toxicity


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load the labelled documents that are not held out.

    Both join sides are filtered, so held-out texts are not shuffled when the labels are too large
    to broadcast.
    """
    labels_df = read(spark, data_dir, "labels").filter(~is_held_out())
    return join_labels(
        read(spark, data_dir).filter(~is_held_out()), labels_df, label_col
    )


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> list[bytes]:
    """Load the 50,256-token vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.read_vocabulary(os.path.join(vocabulary_dir, "byte_bpe_50k.tiktoken"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again."""

    def hash_token_ids(token_ids: pa.Array) -> tuple:
        bounds = sizes_to_bounds(pc.list_value_length(token_ids).to_numpy())
        packed = token_ids.flatten().to_numpy().astype("<u4")
        return (
            [
                hashlib.sha256(packed[start:end]).hexdigest()
                for start, end in pairwise(bounds)
            ],
        )

    vocabulary = load_bpe_vocabulary()
    digest = compute_arrow_columns(hash_token_ids, "digest string", F.col("token_ids"))[
        "digest"
    ]
    return bpe.decode(bpe.encode(read(spark, data_dir), vocabulary), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        digest.alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with benchmark items, in runs of ten or more words."""
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
phrases AS (
    SELECT item_id, size, array_to_string(words[i:i + size - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(i) WHERE size > 0
),
windows AS (
    SELECT doc_id, i, size, array_to_string(words[i:i + size - 1], ' ') AS phrase
    FROM docs, (SELECT DISTINCT size FROM phrases),
        unnest(range(1, len(words) - size + 2)) AS starts(i)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM windows JOIN phrases USING (size, phrase), unnest(range(i, i + size)) AS covered(word)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    return remove_duplicate_blocks(read(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_blocks"),
        "kept_text",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences that also appear in an earlier document."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, i, words[i] AS word, i + 49 <= len(words) AS is_window,
        array_to_string(words[i:i + 49], ' ') AS phrase
    FROM docs, unnest(range(1, len(words) + 1)) AS places(i)
),
judged AS (
    SELECT doc_id, i, word, is_window AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats
    FROM placed
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    grouped_df = group_near_duplicates(read(spark, data_dir))
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i:i + 4], ' ') AS shingle
    FROM docs, unnest(range(1, greatest(len(words) - 3, 2))) AS starts(i) WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once in the corpus."""
    return remove_repeated_bytes(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with identical text after whitespace normalization."""
    marked_df = mark_duplicates(read(spark, data_dir))
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DEDUP_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    min(doc_id) OVER same = doc_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
WINDOW same AS (PARTITION BY content)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with boosted trees trained on two thirds of the labels."""
    model = fit_quality(load_training_examples(spark, data_dir, "quality"))
    score = F.col("quality_score")
    return _select_predictions(
        score_quality(read(spark, data_dir), model), score, score >= 0.5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with language models trained on two thirds of the labels."""
    model = fit_toxicity(load_training_examples(spark, data_dir, "toxic"))
    scored_df = score_toxicity(read(spark, data_dir), model)
    return _select_predictions(scored_df, F.col("toxicity_score"), F.col("is_toxic"))


def _select_predictions(
    scored_df: DataFrame, score: Column, predicted: Column
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.cast("int").alias("predicted"),
    )
