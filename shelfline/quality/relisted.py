"""Entity resolution for articles relisted under a new id and a reworded name.

Names are compared as bags of words, ignoring case, accents, punctuation and order. A decimal number
is one token, as is each character of a script written without spaces. Two listings match if they
have the same tokens and the same category or list price, or if one name has a single extra token
and brand, category and list price all match. Very short names also require all three. Names with
a substituted token do not match, because substitutions distinguish colour and size variants, which
are separate products.

Each rule is an exact match on a key, so listings are grouped without pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import descending_sort_key, is_finite
from shelfline.functions.text import empty_as_null, without_accents
from shelfline.ingest.products import deduplicate_products
from shelfline.operators.cleaning import all_of, is_clean
from shelfline.operators.components import group_by_shared_values
from shelfline.operators.evaluation import evaluated_once
from shelfline.operators.joins import attach
from shelfline.quality.labels import normalize_label
from shelfline.reports.categories import report_metrics
from shelfline.schema import PRODUCT_COLUMNS
from shelfline.workspace import checkpoint_dataframe

_MIN_DISTINCTIVE_WORDS = 3
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD_PATTERN = rf"[{_UNSPACED_SCRIPTS}]|(?:[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]|(?<=\d)[.,](?=\d))++"
# Placeholder values that indicate a missing product name.
_PLACEHOLDERS = ("", "n a", "na", "nan", "none", "null", "unknown", "untitled")
_HASH_MODULUS = 2**61


def match_listings(products: DataFrame) -> DataFrame:
    """Deduplicate products and add their ``article_id`` and the article's ``listings`` count.

    The article id is the product id of the main listing, chosen by preferring clean rows and then
    the highest rating count. Filter on ``is_main`` to count each article once.
    """
    listings = checkpoint_dataframe(
        deduplicate_products(products).select(*PRODUCT_COLUMNS)
    )
    groups = group_by_shared_values(
        checkpoint_dataframe(_build_match_keys(listings)), "product_id", "key"
    )
    grouped = checkpoint_dataframe(
        listings.join(groups, "product_id", "left").withColumn(
            "group_id", F.coalesce("group_id", "product_id")
        )
    )
    main_listing = F.min(
        F.struct(
            ~is_clean(), descending_sort_key(F.zeroifnull("rating_count")), "product_id"
        )
    )
    articles = grouped.groupBy("group_id").agg(
        main_listing["product_id"].alias("article_id"), F.count("*").alias("listings")
    )
    is_main = (F.col("product_id") == F.col("article_id")).alias("is_main")
    return attach(grouped, articles, ["group_id"]).select(
        "product_id", "article_id", "listings", is_main, *PRODUCT_COLUMNS[1:]
    )


def build_article_report(matched: DataFrame) -> DataFrame:
    """Build the category report from :func:`match_listings` output, using only main listings.

    ``relistings`` is the number of additional product ids that belong to those articles.
    """
    return (
        matched.filter(F.col("is_main") & is_clean())
        .groupBy("category")
        .agg(*report_metrics(), F.sum(F.col("listings") - 1).alias("relistings"))
    )


def _update_name_hash(name_hash: Column, word: Column, sign: int = 1) -> Column:
    """Add a word to a bag-of-words hash, or remove it when ``sign`` is -1."""
    return F.pmod(
        name_hash + sign * F.pmod(F.xxhash64(word), _HASH_MODULUS), _HASH_MODULUS
    )


def _blocking_key(rule: str, *fields: Column) -> Column:
    """Hash the fields that must match in addition to the name. Return null if any is null."""
    all_non_null = all_of(field.isNotNull() for field in fields)
    return F.when(all_non_null, F.xxhash64(F.lit(rule), *fields)).alias(rule)


def _key(name_hash: Column | str, blocking_key: str) -> Column:
    return F.array(name_hash, blocking_key).alias("key")


def _build_match_keys(listings: DataFrame) -> DataFrame:
    """Return ``product_id`` and ``key`` pairs. Listings match if they share a key."""
    list_price = F.col("actual_price")
    category = F.col("shelf")
    valid_price = F.when((list_price > 0) & is_finite(list_price), list_price)
    normalized_name = F.lower(without_accents(F.col("product_name")))
    word_count = F.size("words")
    initial_hash = F.lit(0).cast("bigint")
    # Words containing digits identify models and sizes, so they are never optional.
    optional_words = F.filter(
        "words", lambda word: ~word.rlike(r"\d") & (word_count > _MIN_DISTINCTIVE_WORDS)
    )
    tokenized = listings.select(
        "product_id",
        list_price,
        empty_as_null(normalize_label(F.col("category"))).alias("shelf"),
        F.regexp_extract_all(normalized_name, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    hashed = checkpoint_dataframe(
        evaluated_once(tokenized)
        .filter(~F.array_join("words", " ").isin(*_PLACEHOLDERS))
        .select(
            "product_id",
            F.aggregate(
                "words", initial_hash, lambda acc, word: _update_name_hash(acc, word)
            ).alias("name"),
            F.array_distinct(optional_words).alias("optional_words"),
            _blocking_key(
                "same_shelf", F.when(word_count >= _MIN_DISTINCTIVE_WORDS, category)
            ),
            _blocking_key(
                "same_price", F.when(word_count >= _MIN_DISTINCTIVE_WORDS, valid_price)
            ),
            _blocking_key("same_offer", F.get("words", 0), category, valid_price),
        )
    )
    exact_keys = (
        hashed.withColumn(
            "context", F.explode(F.array("same_shelf", "same_price", "same_offer"))
        )
        .filter(F.col("context").isNotNull())
        .select("product_id", _key("name", "context"))
    )
    offers = hashed.filter(F.col("same_offer").isNotNull())
    shortened_names = offers.withColumn("word", F.explode("optional_words")).withColumn(
        "short_name", _update_name_hash(F.col("name"), F.col("word"), -1)
    )
    existing_names = offers.select(
        "same_offer", F.col("name").alias("short_name")
    ).distinct()
    # Distinct names that reduce to the same short name are variants and must not be linked by it.
    extra_word_matches = (
        attach(shortened_names, existing_names, existing_names.columns, "left_semi")
        .groupBy(*existing_names.columns)
        .agg(
            F.when(F.min("name") == F.max("name"), F.min("product_id")).alias(
                "product_id"
            )
        )
        .filter(F.isnotnull("product_id"))
    )
    return exact_keys.union(
        extra_word_matches.select("product_id", _key("short_name", "same_offer"))
    )
