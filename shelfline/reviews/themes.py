"""Aspect-based sentiment analysis of reviews, with each theme's impact on department ratings.

A review sentence such as "The lid leaks" is split into themes (aspects) and the remaining opinion
words. Themes are not predefined: they are the words that mostly appear in subject position across
all reviews, and they are then matched in any position. The sentiment of most words is also learned,
from the ratings of the products whose reviews contain them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfline.functions.cells import parse_displayed
from shelfline.functions.text import department, words
from shelfline.operators.joins import attach
from shelfline.workspace import checkpoint_dataframe

# English cue words: determiners that introduce a subject, stop words that cannot be one, negations,
# and a small seed sentiment lexicon.
_DETERMINERS = ("its", "the", "their", "these", "this")
_STOP_WORDS = tuple(
    "a after all also an and are as at be been did do does for from had has have i if in is it my "
    "of on or our really so that they to too very was we were when will with would you".split()
)
_NEGATIONS = ("hardly", "never", "no", "not")
_POSITIVE_WORDS = (
    "best",
    "excellent",
    "good",
    "great",
    "love",
    "nice",
    "perfect",
    "reliable",
    "sturdy",
)
_NEGATIVE_WORDS = (
    "awful",
    "bad",
    "broke",
    "broken",
    "faulty",
    "poor",
    "terrible",
    "useless",
    "worst",
)

_SEED_SENTIMENT_WEIGHT = 0.3
_PRIOR_MENTIONS = 20
_SUBJECT_SHARE_THRESHOLD = 0.5


def extract_department_themes(listings: DataFrame) -> DataFrame:
    """Aggregate review sentiment by department and theme for products with a rating in (0, 5].

    ``praised_products`` and ``criticised_products`` count the products with a positive or negative
    sentence, and ``typical_praise`` and ``typical_complaint`` are the most frequent such sentences.
    ``rating_drag`` is how much higher ``department_rating`` would be without the products
    criticised for the theme.
    """
    rating = parse_displayed(F.col("rating"), DoubleType())
    valid_listings = (
        listings.select(
            "product_id", department().alias("department"), "review_text", "rating"
        )
        .withColumn("rating", rating)
        .filter(F.col("product_id").isNotNull() & (F.col("department") != ""))
        .filter((F.col("rating") > 0) & (F.col("rating") <= 5))
    )
    product_keys = ["department", "product_id"]
    ratings = checkpoint_dataframe(
        valid_listings.groupBy(*product_keys).agg(F.max("rating").alias("rating"))
    )
    mentions = checkpoint_dataframe(
        attach(_extract_sentences(valid_listings), ratings, product_keys)
    )
    scored = attach(mentions, _score_sentences(mentions), ["sentence"])
    scored = checkpoint_dataframe(
        scored.withColumn("theme", F.explode("themes")).drop("themes")
    )

    theme_keys = ["department", "theme"]
    is_positive = F.col("tone") > 0
    is_negative = F.col("tone") < 0
    theme_stats = (
        scored.groupBy(*theme_keys, "product_id", "rating")
        .agg(
            F.bool_or(is_positive).alias("praised"),
            F.bool_or(is_negative).alias("criticised"),
        )
        .groupBy(*theme_keys)
        .agg(
            F.count("*").alias("mentioned_products"),
            F.count_if("praised").alias("praised_products"),
            F.count_if("criticised").alias("criticised_products"),
            F.avg(F.when(F.col("praised"), F.col("rating"))).alias(
                "rating_when_praised"
            ),
            F.avg(F.when(F.col("criticised"), F.col("rating"))).alias(
                "rating_when_criticised"
            ),
        )
    )
    frequency_key = F.struct(-F.col("count"), "sentence")
    typical_sentences = (
        scored.groupBy(*theme_keys, "sentence", "tone")
        .count()
        .groupBy(*theme_keys)
        .agg(
            F.min(F.when(is_positive, frequency_key))["sentence"].alias(
                "typical_praise"
            ),
            F.min(F.when(is_negative, frequency_key))["sentence"].alias(
                "typical_complaint"
            ),
        )
    )
    department_stats = ratings.groupBy("department").agg(
        F.count("*").alias("department_products"),
        F.avg("rating").alias("department_rating"),
    )
    criticised_count = F.col("criticised_products")
    rating_gap = F.zeroifnull(
        F.col("department_rating") - F.col("rating_when_criticised")
    )
    return attach(
        theme_stats.join(typical_sentences, theme_keys),
        department_stats,
        ["department"],
    ).withColumn(
        "rating_drag",
        F.try_divide(
            criticised_count * rating_gap,
            F.col("department_products") - criticised_count,
        ),
    )


def _extract_sentences(listings: DataFrame) -> DataFrame:
    """Split review text into distinct sentences per product, treating "but" as a boundary."""
    sentences = F.split("review_text", r"(?i)[.!?;]+(?:\s+|$)|[\r\n]+|,?\s+but\s+")
    return (
        listings.withColumn("sentence", F.explode(sentences))
        .select("department", "product_id", F.trim("sentence").alias("sentence"))
        .filter(F.col("sentence") != "")
        .distinct()
    )


def _tokenize_sentences(mentions: DataFrame) -> DataFrame:
    """Tokenize each distinct sentence and flag the words in subject position.

    A subject is a non-cue word that follows a determiner or is the sentence's first non-cue word.
    """
    mean_rating = mentions.agg(F.avg("rating")).first()[0] or 0.0
    tokens = F.col("spoken")
    cue_words = (
        *_DETERMINERS,
        *_STOP_WORDS,
        *_NEGATIONS,
        *_POSITIVE_WORDS,
        *_NEGATIVE_WORDS,
    )

    def tag_subject(word: Column, index: Column) -> Column:
        in_subject_position = F.get(tokens, index - 1).isin(*_DETERMINERS) | (
            word == F.col("opening")
        )
        return F.struct(
            word.alias("word"),
            (in_subject_position & ~word.isin(*cue_words)).alias("is_subject"),
        )

    return (
        mentions.groupBy("sentence")
        .agg(
            F.count("*").alias("mentions"),
            F.sum(F.col("rating") - mean_rating).alias("surplus"),
        )
        .withColumn(
            "spoken", words(F.regexp_replace("sentence", r"(?i)n['’]t\b", " not"))
        )
        .withColumn("opening", F.get(F.array_except(tokens, F.lit(list(cue_words))), 0))
        .withColumn("negated", F.arrays_overlap(tokens, F.lit(list(_NEGATIONS))))
        .select("*", F.inline(F.transform(tokens, tag_subject)))
        .groupBy("sentence", "mentions", "surplus", "negated", "word")
        .agg(F.bool_or("is_subject").alias("is_subject"))
    )


def _score_sentences(mentions: DataFrame) -> DataFrame:
    """Return each sentence's ``themes`` and ``tone``, the summed sentiment of its other words.

    A ``tone`` above 0 is positive. A word's sentiment is how far above the mean the products whose
    reviews contain it are rated. Smoothing keeps rare words near their seed value. Occurrences in
    negated sentences are scored separately.
    """
    tokens = checkpoint_dataframe(_tokenize_sentences(mentions))
    word = F.col("word")
    subject_count = F.sum(F.when(F.col("is_subject"), F.col("mentions")).otherwise(0))
    is_theme = subject_count >= _SUBJECT_SHARE_THRESHOLD * F.sum("mentions")
    tokens = attach(
        tokens, tokens.groupBy("word").agg(is_theme.alias("is_theme")), ["word"]
    )

    smoothed_sum = F.sum("surplus") + _PRIOR_MENTIONS * _seed_sentiment(
        word, F.col("negated")
    )
    word_sentiments = (
        tokens.filter(~F.col("is_theme") & ~word.isin(*_DETERMINERS))
        .groupBy("word", "negated")
        .agg((smoothed_sum / (F.sum("mentions") + _PRIOR_MENTIONS)).alias("tone"))
    )
    themes = F.collect_list(F.when(F.col("is_theme"), word))
    return (
        attach(tokens, word_sentiments, ["word", "negated"], "left")
        .groupBy("sentence")
        .agg(themes.alias("themes"), F.round(F.sum("tone"), 9).alias("tone"))
    )


def _seed_sentiment(word: Column, negated: Column) -> Column:
    sentiment = F.when(word.isin(*_POSITIVE_WORDS), _SEED_SENTIMENT_WEIGHT).when(
        word.isin(*_NEGATIVE_WORDS), -_SEED_SENTIMENT_WEIGHT
    )
    return F.zeroifnull(F.when(negated, -sentiment).otherwise(sentiment))
