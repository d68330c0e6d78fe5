"""Toxicity scoring with two language models, trained on toxic and on ordinary text.

Spark counts the tokens and bigrams of all examples. The models (:mod:`shelfline.llm.kneser_ney`)
are compared by their log-likelihood per token, and isotonic regression turns the difference into a
probability. A token is up to six bytes of a lower-cased word, so inflections share their stem.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm import arrays, corpus, kneser_ney
from shelfline.llm.corpus import (
    KEY_COLUMNS,
    compute_arrow_columns,
    flat_map_texts,
    select_keyed_texts,
    measured,
    stored,
    text,
)
from shelfline.llm.kneser_ney import BIGRAM, CLASSES, END, UNSEEN, ClassModels
from shelfline.operators.joins import attach

_TOKEN_BYTES = 6
_IN_WORD = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_SHINGLE_TOKENS = 12
_COPY_SHINGLE_TOKENS, _COPY_SIMILARITY = 5, 0.75
_TELLING_RATIO = 3
_COUNTS = [*CLASSES, "ordinary_docs", "toxic_docs"]
_BROADCAST_BIGRAMS = 500_000


class ToxicityModel(NamedTuple):
    """Per-class language models and a calibration curve from log-likelihood ratio to probability."""

    models: ClassModels
    ratios: np.ndarray
    probabilities: np.ndarray


def fit_toxicity(examples: DataFrame, discount: float = 0.75) -> ToxicityModel:
    """Train on all rows with ``text`` and a ``label`` of 1 (toxic) or 0; others are ignored.

    Exact duplicates count as one example, as do near-duplicates confirmed at a Jaccard similarity
    of at least 0.75. All tokens and discriminative bigrams, however rare, are stored in tables in
    the shared folder. With no examples, every text scores 0.5.
    """
    examples = stored(_deduplicate_examples(examples), "examples")
    n_docs = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    association = _class_association(*n_docs)

    tokens = _counted(examples, ["token"]).withColumn("is_telling", association > 0)
    unseen = examples.sparkSession.range(1).select(*map(F.lit, (UNSEEN, 0, 0, False)))
    tokens = stored(
        tokens.select("token", *CLASSES, "is_telling").union(unseen), "tokens"
    )
    bigrams = _count_candidate_bigrams(examples, tokens, association).where(
        "leaning != 0"
    )
    bigrams = stored(bigrams.select(*BIGRAM, *CLASSES), "bigrams")

    models = kneser_ney.fit_class_models(tokens, bigrams, discount)
    return _calibrate_model(
        ToxicityModel(models, np.zeros(1), np.full(1, 0.5)), examples
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Score each document's full text by joining its tokens with the model. Adds or replaces:

    * ``ordinary_log_likelihood`` and ``toxic_log_likelihood``, per token;
    * ``toxicity_score``, from 0 to 1, and ``is_toxic``: whether it reaches ``threshold``.

    The score depends only on the text, so identical texts get identical scores. A null text,
    or one without words, has log-likelihoods of 0 and the lowest score.
    """
    if "doc_id" not in docs.columns:
        docs_with_id = docs.withColumn("doc_id", F.crc32(text()))
        return score_toxicity(docs_with_id, model, threshold).drop("doc_id")
    models, ratios, probabilities = model

    @F.arrow_udf("double")
    def probability(ratio: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(ratio.to_numpy(zero_copy_only=False), ratios, probabilities)
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        score = F.coalesce(result["score"], F.lit(float(probabilities[0])))
        log_likelihoods = {
            f"{name}_log_likelihood": F.zeroifnull(result[name]) for name in CLASSES
        }
        return {
            **log_likelihoods,
            "toxicity_score": score,
            "is_toxic": score >= threshold,
        }

    doc_scores = _compute_doc_log_likelihoods(docs, models).withColumn(
        "score", probability(_log_likelihood_ratio())
    )
    return corpus.join_doc_results(docs, doc_scores, build_output_columns)


def _compute_doc_log_likelihoods(docs: DataFrame, models: ClassModels) -> DataFrame:
    """Return the key and each class's per-token log-likelihood for every document with words."""

    def extract_bigrams(texts: pa.Array) -> tuple:
        tokens, bounds = _tokens(texts)
        next_tokens = np.append(tokens, END)
        next_tokens[bounds] = END
        return arrays.owners(bounds), tokens, next_tokens[1:]

    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return kneser_ney.compute_log_likelihoods(
        flat_map_texts(texts, extract_bigrams, "token long, next long"),
        KEY_COLUMNS,
        models,
    )


def _log_likelihood_ratio() -> Column:
    return F.col("toxic") - F.col("ordinary")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return tokens and per-text bounds. Each token packs its bytes and a word-start bit."""
    data, bounds = arrays.flatten_bytes(pc.utf8_lower(texts))
    words = arrays.find_words(_IN_WORD.take(data), bounds)
    tokens_per_word = (words.ends - words.starts + _TOKEN_BYTES - 1) // _TOKEN_BYTES
    starts = arrays.concat_ranges(words.starts, tokens_per_word, _TOKEN_BYTES)
    word_bounds = arrays.sizes_to_bounds(tokens_per_word)
    sizes = np.minimum(np.repeat(words.ends, tokens_per_word) - starts, _TOKEN_BYTES)
    tokens = arrays.keep_leading_bytes(arrays.sliding_uint64(data)[starts], sizes).view(
        np.int64
    )
    tokens[word_bounds[:-1]] |= 256**_TOKEN_BYTES
    return tokens, word_bounds[words.bounds]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop exact and near-duplicates, so a repeated text's words do not appear discriminative.

    Texts are bucketed by label and minimum shingle hash, which only identifies candidates. A text
    is dropped if it is a confirmed near-duplicate of its bucket's lexicographically smallest text;
    all other distinct texts are kept.
    """

    def compute_min_hash(texts: pa.Array) -> tuple:
        tokens, bounds = _tokens(texts)
        starts, shingle_bounds = arrays.ngram_starts(bounds, _SHINGLE_TOKENS)
        hashes = arrays.hash_ngrams(
            arrays.mix64(tokens.view(np.uint64)), _SHINGLE_TOKENS
        )
        min_hashes = arrays.digests(tokens, bounds[:-1], bounds[1:])
        np.minimum.at(min_hashes, arrays.owners(shingle_bounds), hashes[starts])
        return (min_hashes.view(np.int64),)

    bucket_keys = ["label", "family"]

    def split_singletons(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        duplicate_keys = (
            df.groupBy(*bucket_keys).count().where("count > 1").select(*bucket_keys)
        )
        duplicate_keys = measured(stored(duplicate_keys, "shared"))
        return attach(df, duplicate_keys, bucket_keys, "left_anti"), attach(
            df, duplicate_keys, bucket_keys, "left_semi"
        )

    texts = examples.where(F.col("label").isin(0, 1)).select(
        F.col("label").cast("int"), F.make_valid_utf8(text()).alias("text")
    )
    texts = stored(
        texts.withColumns(
            compute_arrow_columns(compute_min_hash, "family long", F.col("text"))
        ),
        "families",
    )
    # Identical texts share a bucket, so singleton buckets need no comparison.
    singletons, candidates = split_singletons(texts)
    deduped_singletons, near_candidates = split_singletons(
        stored(candidates.distinct(), "related")
    )
    representatives = near_candidates.groupBy(*bucket_keys).agg(
        F.min("text").alias("head")
    )
    similarity_columns = compute_arrow_columns(
        _jaccard_similarities, "similarity double", F.col("text"), F.col("head")
    )
    should_keep = (F.col("text") == F.col("head")) | (
        similarity_columns["similarity"] < _COPY_SIMILARITY
    )
    deduped_candidates = (
        attach(near_candidates, representatives, bucket_keys)
        .where(should_keep)
        .drop("head")
    )
    return (
        singletons.unionByName(deduped_singletons)
        .unionByName(deduped_candidates)
        .drop("family")
    )


def _jaccard_similarities(texts: pa.Array, others: pa.Array) -> tuple:
    """Compute the shingle Jaccard similarity of each text pair. A short text is one shingle."""

    def iter_shingle_sets(text_array: pa.Array) -> Iterator[set]:
        tokens, bounds = _tokens(text_array)
        hashes = arrays.hash_ngrams(
            arrays.mix64(tokens.view(np.uint64)), _COPY_SHINGLE_TOKENS
        )
        for start, end in pairwise(bounds.tolist()):
            stop = end - _COPY_SHINGLE_TOKENS + 1
            yield (
                set(hashes[start:stop].tolist())
                if start < stop
                else {tokens[start:end].tobytes()}
            )

    pairs = zip(iter_shingle_sets(texts), iter_shingle_sets(others))
    return ([len(left & right) / len(left | right) for left, right in pairs],)


def _counted(
    examples: DataFrame,
    gram: list[str],
    before_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Count each n-gram's occurrences and documents per class. ``gram`` names the token columns.

    ``before_shuffle`` may drop or add partial counts before the final aggregation.
    """
    column_names = [*gram, *_COUNTS]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_slices(
                pc.binary_length(batch["text"]).to_numpy()
            ):
                tokens, bounds = _tokens(batch["text"][chunk])
                starts, bounds = arrays.ngram_starts(bounds, len(gram))
                token_ids, vocabulary = pd.factorize(tokens)
                shape = [max(len(vocabulary), 1)] * len(gram)
                keys = np.ravel_multi_index(
                    [token_ids[starts + i] for i in range(len(gram))], shape
                )
                keys, run_starts, bounds = arrays.sort_and_find_runs(keys, bounds)
                codes, unique_keys = pd.factorize(keys[run_starts])
                is_toxic = np.repeat(batch["label"][chunk].to_numpy(), np.diff(bounds))
                counts = np.diff(run_starts, append=len(keys))
                weights = (
                    counts * (1 - is_toxic),
                    counts * is_toxic,
                    1 - is_toxic,
                    is_toxic,
                )
                totals = (
                    np.bincount(codes, weight).astype(np.int64) for weight in weights
                )
                token_columns = (
                    vocabulary[ids] for ids in np.unravel_index(unique_keys, shape)
                )
                yield pa.record_batch([*token_columns, *totals], names=column_names)

    partial_counts = examples.mapInArrow(
        count_ngrams, ", ".join(f"{name} long" for name in column_names)
    )
    sums = (F.sum(name).alias(name) for name in _COUNTS)
    return before_shuffle(partial_counts).groupBy(*gram).agg(*sums)


def _class_association(n_ordinary_docs: int, n_toxic_docs: int) -> Column:
    """Return 1 (toxic) or -1 (ordinary) if an n-gram is several times more frequent in that class.

    The difference must also be significant under a G-test. Otherwise the result is 0.
    """
    if not n_ordinary_docs or not n_toxic_docs:
        return F.lit(0)
    n_docs = n_ordinary_docs + n_toxic_docs
    doc_counts = [F.col("ordinary_docs"), F.col("toxic_docs")]
    rates = [doc_counts[0] / n_ordinary_docs, doc_counts[1] / n_toxic_docs]
    pooled_rate = sum(doc_counts) / n_docs
    test_statistic = sum(
        F.zeroifnull(n * F.log(rate / pooled_rate))
        for n, rate in zip(doc_counts, rates)
    )
    is_discriminative = (test_statistic > math.log(n_docs)) & (
        F.greatest(*rates) > _TELLING_RATIO * F.least(*rates)
    )
    return F.when(is_discriminative, F.sign(rates[1] - rates[0])).otherwise(0)


def _count_candidate_bigrams(
    examples: DataFrame, tokens: DataFrame, association: Column
) -> DataFrame:
    """Return full counts and ``leaning`` for toxic-associated bigrams and those with a toxic token.

    Ordinary examples can only weaken a toxic association, so after the toxic examples are counted
    no new candidates can appear and other bigrams need not be shuffled. Ordinary examples are
    counted in two halves: if there are too many candidates to broadcast, the first prunes them.
    """
    toxic_tokens = measured(tokens.where("is_telling").select("token", "is_telling"))

    def select_candidates(counts: DataFrame) -> DataFrame:
        counts = counts.withColumn("leaning", association)
        return stored(
            _select_discriminative_bigrams(counts, toxic_tokens), "candidates"
        )

    def update_candidates(
        candidates: DataFrame, ordinary_examples: DataFrame
    ) -> DataFrame:
        toxic_bigrams = candidates.where("leaning > 0").select(*BIGRAM, "leaning")

        def before_shuffle(partial_counts: DataFrame) -> DataFrame:
            if toxic_bigrams.count() + toxic_tokens.count() <= _BROADCAST_BIGRAMS:
                flagged = partial_counts.join(
                    F.broadcast(toxic_bigrams), BIGRAM, "left"
                )
                partial_counts = _select_discriminative_bigrams(
                    flagged, toxic_tokens
                ).drop("leaning")
            return partial_counts.unionByName(candidates.drop("leaning"))

        return select_candidates(_counted(ordinary_examples, BIGRAM, before_shuffle))

    candidates = select_candidates(_counted(examples.where("label = 1"), BIGRAM))
    in_first_half = F.xxhash64("text") < 0
    for in_half in (in_first_half, ~in_first_half):
        candidates = update_candidates(
            candidates, examples.where("label = 0").where(in_half)
        )
    return candidates


def _select_discriminative_bigrams(
    bigrams: DataFrame, toxic_tokens: DataFrame
) -> DataFrame:
    """Keep toxic-associated bigrams and those containing a toxic token, even in ordinary usage.

    Other bigrams from ordinary text carry no toxicity signal.
    """
    flagged = bigrams
    for name in BIGRAM:
        flagged = attach(
            flagged, toxic_tokens.toDF(name, f"{name}_tells"), [name], "left"
        )
    return flagged.where("leaning > 0 OR token_tells OR next_tells").select(
        *bigrams.columns
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Calibrate the model by isotonic regression of the label on the log-likelihood ratio."""
    # Examples have no ids, so the label and text together serve as the key.
    docs = examples.withColumnRenamed("label", "doc_id")
    scored = (
        select_keyed_texts(docs)
        .drop("text")
        .join(_compute_doc_log_likelihoods(docs, model.models), KEY_COLUMNS, "left")
    )
    # The bins widen geometrically, so there are only a few hundred of them.
    histogram = (
        scored.select(
            F.col("doc_id").alias("label"),
            F.zeroifnull(_log_likelihood_ratio()).alias("ratio"),
        )
        .groupBy(F.round(8 * F.asinh(1e4 * F.col("ratio"))))
        .agg(F.min("ratio"), F.max("ratio"), F.sum("label"), F.count("*"))
    )
    blocks: list[tuple] = []
    for _, low, high, positives, size in sorted(histogram.collect()):
        while blocks and blocks[-1][2] * size >= positives * blocks[-1][3]:
            low, _, prev_positives, prev_size = blocks.pop()
            positives = positives + prev_positives
            size = size + prev_size
        blocks.append((low, high, positives, size))
    if not blocks:
        return model
    low, high, positives, size = np.array(blocks, float).T
    # A pseudocount of 0.5 per class keeps the scores away from 0 and 1.
    smoothed_rates = (positives / size * size.sum() + 0.5) / (size.sum() + 1)
    return model._replace(
        ratios=np.column_stack([low, high]).ravel(),
        probabilities=np.repeat(smoothed_rates, 2),
    )
