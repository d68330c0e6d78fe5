"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson, Aiken 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window
of words. Identical windows have the same fingerprint, so joining on it has no false negatives. Each
match is expanded to the full windows around it, which are then compared word for word.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    let,
    measured,
    stored,
    text,
    join_doc_results,
)
from shelfline.llm.spans import total_span_length, spans_or_empty, span, merge_spans
from shelfline.operators.joins import attach

_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Flag runs of ``window`` consecutive words that a document shares with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; shorter items must match in full. Words are runs of
    ASCII alphanumerics and non-ASCII characters, with only A-Z lowercased. Adds or replaces:

    * ``n_words`` and ``n_hit``: the document's total and matched word counts;
    * ``hit_spans``: the maximal runs of matched words, as zero-based word offsets;
    * ``item_ids``: the sorted, distinct ids of the matched items;
    * ``contaminated``: whether any item matched.

    Null and empty texts have no words, on either side. An item with a null id still matches but is
    not listed. Each document is checked in full and independently, even if its id is null or
    duplicated. An empty benchmark flags no documents.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    items = stored(_prepare_benchmark_items(benchmark, window), "items")
    span_sizes = sorted(
        {window, *(row.span for row in items.select("span").distinct().collect())}
    )
    texts = select_keyed_texts(docs)

    hits = attach(
        _compute_fingerprints(
            texts.select(*KEY_COLUMNS, _tokenize().alias("words")), span_sizes
        ),
        measured(stored(_compute_item_fingerprints(items, span_sizes), "fingerprints")),
        ["span", "fingerprint"],
    )
    phrases = _map_sliding_windows(
        F.col("words"),
        F.col("length"),
        lambda pos: _extract_phrase("words", pos, "length"),
    )
    item_windows = items.select(
        "item_id", "length", F.explode(phrases).alias("phrase")
    ).distinct()
    matches = attach(
        _expand_candidate_windows(hits, texts),
        measured(stored(item_windows, "windows")),
        ["length", "phrase"],
    )
    start = F.col("start")
    results = matches.groupBy(*KEY_COLUMNS).agg(
        merge_spans(F.collect_set(span(start, start + F.col("length")))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return join_doc_results(
        docs,
        results,
        lambda result: {
            "n_words": F.regexp_count(text(), F.lit(_WORD_PATTERN)).cast("long"),
            "n_hit": total_span_length(spans_or_empty(result["spans"])),
            "hit_spans": spans_or_empty(result["spans"]),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "contaminated": result["spans"].isNotNull(),
        },
    )


def _tokenize() -> Column:
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    lowered = F.when(
        F.length(text()) == F.octet_length(text()), F.lower(text())
    ).otherwise(F.translate(text(), string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Tokenize each item and add its window ``length`` and winnowing ``span``.

    Short items use a power-of-two span to limit how many span sizes documents are winnowed at.
    """
    word_count = F.size("words")
    span_sizes = [window, *(2**power for power in range(window.bit_length()))]
    valid_sizes = F.filter(F.lit(span_sizes), lambda candidate: candidate <= word_count)
    return (
        benchmark.select("item_id", _tokenize().alias("words"))
        .filter(word_count > 0)
        .withColumns(
            {
                "length": F.least(word_count, F.lit(window)),
                "span": F.array_max(valid_sizes),
            }
        )
    )


def _map_sliding_windows(
    values: Column, size: Column | int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the start position of each full sliding window of ``size`` values."""
    num_windows = F.greatest(F.size(values) - size + 1, F.lit(0))
    return F.transform(F.slice(values, 1, num_windows), lambda _, pos: func(pos))


def _combine_sliding_windows(
    values: Column, size: int, combine: Callable[..., Column]
) -> Column:
    return _map_sliding_windows(
        values, size, lambda pos: combine(*(values[pos + i] for i in range(size)))
    )


def _extract_phrase(words: Column | str, start: Column, length: Column | str) -> Column:
    offsets = F.sequence(F.lit(1), length)
    return F.array_join(
        F.transform(offsets, lambda offset: F.get(words, start + offset - 1)), " "
    )


def _winnow(words: Column, span_size: int) -> Column:
    """Return the minimum k-gram hash per ``span_size``-word window, or null if carried over."""
    grams_per_window = span_size // 2 + 1

    def select_fingerprints(hashes: Column) -> Column:
        def mask_repeats(minima: Column) -> Column:
            def keep_if_new(min_hash: Column, pos: Column) -> Column:
                is_new = (
                    (pos == 0)
                    | (min_hash != minima[pos - 1])
                    | (min_hash == hashes[pos - 1])
                )
                return F.when(is_new, min_hash)

            return F.transform(minima, keep_if_new)

        return (
            let(
                _combine_sliding_windows(hashes, grams_per_window, F.least),
                mask_repeats,
            )
            if grams_per_window > 1
            else hashes
        )

    return let(
        _combine_sliding_windows(words, span_size - grams_per_window + 1, F.xxhash64),
        select_fingerprints,
    )


def _compute_fingerprints(df: DataFrame, span_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into ``span``, ``fingerprint`` and the ``first`` window that selects it."""
    other_columns = [name for name in df.columns if name != "words"]

    def winnow_by_span(words: Column) -> Column:
        return F.map_from_arrays(
            F.lit(span_sizes), F.array(*(_winnow(words, size) for size in span_sizes))
        )

    return (
        df.select(
            *other_columns,
            F.explode(let(F.col("words"), winnow_by_span)).alias("span", "selected")
        )
        .select(
            *other_columns,
            "span",
            F.posexplode("selected").alias("first", "fingerprint")
        )
        .filter(F.col("fingerprint").isNotNull())
    )


def _compute_item_fingerprints(
    items: DataFrame, span_sizes: Sequence[int]
) -> DataFrame:
    """Return the distinct fingerprints selected at the start of each benchmark item window."""
    last_start = (F.size("words") - F.col("length")).alias("last")
    item_words = items.select(
        "words", "length", last_start, F.col("span").alias("own_span")
    )
    return (
        _compute_fingerprints(item_words, span_sizes)
        .filter(
            (F.col("span") == F.col("own_span")) & (F.col("first") <= F.col("last"))
        )
        .select("span", "fingerprint", "length")
        .distinct()
    )


def _expand_candidate_windows(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the phrase of every document window that may have selected a matched fingerprint."""
    starts = F.sequence("first", F.col("first") + F.shiftright("span", 1))
    windows = (
        hits.select(*KEY_COLUMNS, "length", F.explode(starts).alias("start"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "length")).alias("windows"))
    )

    def add_phrases(words: Column) -> Column:
        return F.transform(
            "windows",
            lambda w: w.withField(
                "phrase", _extract_phrase(words, w["start"], w["length"])
            ),
        )

    candidates = attach(texts, measured(stored(windows, "suspects")), KEY_COLUMNS)
    return candidates.select(*KEY_COLUMNS, F.inline(let(_tokenize(), add_phrases)))
