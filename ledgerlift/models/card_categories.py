"""Predict each stock card's category from its name using a bag-of-words naive Bayes classifier.

The model is two count-based DataFrames, so training and scoring are aggregations and joins, and
neither the vocabulary nor the categories have to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    exp,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    struct,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
)

from ledgerlift.operators.enrich import look_up
from ledgerlift.operators.joins import join_summary
from ledgerlift.session import materialize
from ledgerlift.sources.registry import read_databases, join_database_metadata
from ledgerlift.sources.tables import Source

SMOOTHING = 1.0

# Target maximum number of joined (name, evidence) rows per salt bucket of a token.
PAIRS_PER_SHARE = 1_000_000

# Sentinel token added to every name, so its count is the number of examples in each category.
_ALL_NAMES_TOKEN = " "

_FIXED_POINT_SCALE = 10**9


def normalize_name(name: str) -> Column:
    """Trim and case-fold a name column."""
    return lower(upper(trim(name)))


def _distinct_name_tokens() -> Column:
    return array_distinct(regexp_extract_all("name", lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _baseline_score() -> Column:
    return col("log_prior") + col("known_words") * col("log_unseen")


def _deterministic_sum(column: str) -> Column:
    """Sum in fixed point (nine decimal places) so that row order cannot change a prediction."""
    return F.sum(floor(col(column) * _FIXED_POINT_SCALE)) / _FIXED_POINT_SCALE


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier that predicts a category from a name.

    ``evidence`` has one row per observed (word, category) pair, and ``categories`` one per category.
    ``commonest`` is the most frequent category, used for names with no known token, and
    ``commonest_share`` is its fraction of the examples. Both are ``None`` if there were no examples.
    """

    evidence: DataFrame
    categories: DataFrame
    commonest: str | None
    commonest_share: float | None

    @classmethod
    def train(cls, examples: DataFrame) -> CategoryModel:
        """Fit the model on rows with a non-null normalized name and category."""
        name_counts = examples.groupBy("name", "category").agg(count("*").alias("seen"))
        token_counts = materialize(
            name_counts.withColumn(
                "word", explode(array_append(_distinct_name_tokens(), _ALL_NAMES_TOKEN))
            )
            .groupBy("word", "category")
            .agg(F.sum("seen").alias("seen"))
        )
        is_word = col("word") != _ALL_NAMES_TOKEN
        example_count = when(~is_word, col("seen"))
        stats = token_counts.agg(
            count_distinct(when(is_word, col("word"))).alias("vocabulary"),
            max_by("category", struct(example_count, "category")).alias("commonest"),
            (F.max(example_count) / F.sum(example_count)).alias("share"),
        ).first()

        smoothed_total = (
            F.sum(when(is_word, col("seen"))) + SMOOTHING * stats.vocabulary
        )
        categories = token_counts.groupBy("category").agg(
            log(F.sum(example_count)).alias("log_prior"),
            log(try_divide(lit(SMOOTHING), smoothed_total)).alias("log_unseen"),
        )
        token_weights = token_counts.where(is_word).withColumn(
            "weight", log1p(col("seen") / SMOOTHING)
        )
        evidence = join_summary(token_weights, categories, ["category"])
        return cls(evidence, categories, stats.commonest, stats.share)

    def suggest(self, rows: DataFrame) -> DataFrame:
        """Add ``suggested`` and ``confidence`` to rows with a normalized name, scoring each name once."""
        predictions = self._best_categories(rows.select("name").distinct())
        has_name = isnotnull("name")
        return join_summary(rows, predictions, ["name"], "left").withColumns(
            {
                "suggested": when(has_name, coalesce("suggested", lit(self.commonest))),
                "confidence": when(
                    has_name, coalesce("confidence", lit(self.commonest_share))
                ),
            }
        )

    def _best_categories(self, names: DataFrame) -> DataFrame:
        """Return the most probable category and its posterior for each name with a known token.

        A category that shares no token with a name gets its baseline score, which depends only on
        the name's number of known tokens, so only categories with evidence need to be joined.
        """
        tokens = names.select("name", explode(_distinct_name_tokens()).alias("word"))
        vocabulary = self.evidence.groupBy("word").agg(
            count("*").alias("word_categories")
        )
        name_window = Window.partitionBy("name")
        matched_tokens = join_summary(tokens, vocabulary, ["word"])
        known_tokens = materialize(
            matched_tokens.withColumn("known_words", count("*").over(name_window))
        )
        scores = (
            self._with_evidence(known_tokens)
            .groupBy("name", "known_words", "category")
            .agg(
                F.max(_baseline_score()).alias("baseline"),
                _deterministic_sum("weight").alias("weight"),
            )
            .withColumn("score", expr("baseline + weight"))
            .withColumn("top", F.max("score").over(name_window))
            .withColumn("gain", expr("exp(score - top) - exp(baseline - top)"))
            .groupBy("name", "known_words", "top")
            .agg(
                F.max(struct("score", "category")).alias("best"),
                _deterministic_sum("gain").alias("gain"),
            )
        )
        return (
            join_summary(scores, self._baselines(known_tokens), ["known_words"])
            .selectExpr(
                "name",
                "greatest(best, best_baseline) AS winner",
                "winner.category AS suggested",
                """least(1, 1 / (gain * exp(top - winner.score)
                             + baseline_odds * exp(best_baseline.score - winner.score))) AS confidence""",
            )
            .drop("winner")
        )

    def _with_evidence(self, known_tokens: DataFrame) -> DataFrame:
        """Join tokens to the evidence, salting frequent ones because Spark sizes tasks by input only."""
        pair_count = count("*") * F.max("word_categories")
        salt_counts = known_tokens.groupBy("word").agg(
            ceil(pair_count / PAIRS_PER_SHARE).alias("shares")
        )
        salt = pmod(xxhash64("name"), "shares")
        all_salts = expr("sequence(0, shares - 1)")
        salted_tokens = join_summary(known_tokens, salt_counts, ["word"]).withColumn(
            "share", salt
        )
        salted_evidence = join_summary(self.evidence, salt_counts, ["word"]).withColumn(
            "share", explode(all_salts)
        )
        num_partitions = int(
            known_tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return salted_tokens.repartition(num_partitions, "word", "share").join(
            salted_evidence, ["word", "share"]
        )

    def _baselines(self, known_tokens: DataFrame) -> DataFrame:
        """Return the best baseline per known-token count, and the summed odds of all relative to it."""
        known_counts = [
            row.known_words
            for row in known_tokens.select("known_words").distinct().collect()
        ]
        scores = self.categories.withColumn(
            "known_words", explode(lit(known_counts).cast("array<bigint>"))
        )
        max_score = F.max("score").over(Window.partitionBy("known_words"))
        return (
            scores.withColumn("score", _baseline_score())
            .withColumn("odds", exp(col("score") - max_score))
            .groupBy("known_words")
            .agg(
                F.max(struct("score", "category")).alias("best_baseline"),
                _deterministic_sum("odds").alias("baseline_odds"),
            )
        )


def card_category_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on stock cards from historical databases and predict a category for each current card."""
    source = Source(spark, source_dir)
    databases = read_databases(source)
    cards = look_up(
        source.cards, source.code_lists, "refvprzaskategor", label="category"
    )
    cards = cards.withColumn("name", normalize_name("nazev"))
    historical_cards = join_database_metadata(
        cards, [db for db in databases if not db.is_current]
    )
    current_cards = join_database_metadata(
        cards, [db for db in databases if db.is_current]
    )
    model = CategoryModel.train(historical_cards.dropna(subset=["nazev", "category"]))
    return model.suggest(current_cards).selectExpr(
        "tenant", "id AS card_id", "nazev", "category", "suggested", "confidence"
    )
