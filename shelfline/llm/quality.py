"""A quality classifier: gradient-boosted trees over document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import arrays
from shelfline.llm.boosting import BoostingConfig, BoostedTrees, fit_boosted_trees
from shelfline.llm.corpus import compute_arrow_columns, stored, text

# Each class's byte fraction is a feature. All other bytes, mostly non-ASCII, form one more class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ]
)
_SHORT_WORD_LENGTH = 3


def fit_quality(
    examples: DataFrame,
    max_rows: int = 50_000,
    settings: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train the classifier on rows with ``text`` and a ``label`` of 0 or 1, ignoring other rows.

    The trees are fitted to the features of at most ``max_rows`` distinct examples, sampled by hash.
    With no training examples, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> tuple:
        features = statistics(texts)
        return (
            arrays.to_list_array(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            ),
        )

    features_df = examples.filter(F.col("label").isin(0, 1)).select(
        "label",
        compute_arrow_columns(extract_features, "values array<double>", text())[
            "values"
        ].alias("values"),
    )
    distinct_df = stored(features_df.distinct(), "statistics")
    # Downsample to about 2 * max_rows first to keep the top-k small regardless of the task count.
    row_hash = F.xxhash64("values", "label")
    downsampled_df = distinct_df.filter(
        row_hash % max(distinct_df.count() // (2 * max_rows), 1) == 0
    )
    sample = downsampled_df.orderBy(row_hash, "label").limit(max_rows).toArrow()
    n_features = statistics(pa.array([""])).shape[1]
    features = (
        sample["values"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return fit_boosted_trees(features, sample["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace ``quality_score``, the predicted probability of label 1, without a shuffle.

    The score depends only on the full text, so identical texts get the same score regardless of
    other columns. A null text is scored as an empty string, whose features are all zero.
    """

    def score(texts: pa.Array) -> tuple:
        return (model.probabilities(statistics(texts)),)

    return docs.withColumns(
        compute_arrow_columns(score, "quality_score double", text())
    )


def statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: size, character class ratios, word length and repetition."""
    data, bounds = arrays.flatten_bytes(texts)
    words, hashes = arrays.tokenize_on_whitespace(data, bounds)
    lines = arrays.find_words(data != ord("\n"), bounds)
    n_bytes = np.diff(bounds)
    n_words = np.diff(words.bounds)
    n_lines = np.diff(lines.bounds)

    n_classes = len(_CHAR_CLASSES) + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_classes, n_bytes
    ) + _BYTE_TO_CHAR_CLASS.take(data)
    class_counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            np.diff(arrays.sizes_to_bounds(values)[words.bounds]), n_words
        )

    word_lengths = words.ends - words.starts
    trigram_starts, trigram_bounds = arrays.ngram_starts(words.bounds, 3)
    return np.column_stack(
        [
            *np.log1p(
                [
                    n_bytes,
                    n_words,
                    n_lines,
                    _safe_ratio(n_words, n_lines),
                    mean_over_words(word_lengths),
                ]
            ),
            *_safe_ratio(class_counts.T, n_bytes),
            mean_over_words(word_lengths <= _SHORT_WORD_LENGTH),
            *_repetition_ratios(hashes, words.bounds),
            *_repetition_ratios(
                arrays.hash_ngrams(hashes, 3)[trigram_starts], trigram_bounds
            ),
            *_repetition_ratios(arrays.hash_words(data, lines), lines.bounds),
        ]
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that repeat any earlier item and the most frequent item."""
    sorted_hashes, run_starts, run_bounds = arrays.sort_and_find_runs(hashes, bounds)
    max_repeats = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(
        max_repeats,
        arrays.owners(run_bounds),
        np.diff(run_starts, append=len(sorted_hashes)) - 1,
    )
    totals = np.diff(bounds)
    return _safe_ratio(totals - np.diff(run_bounds), totals), _safe_ratio(
        max_repeats, totals
    )
