"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The model's features come only from the URL string. Classification is a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from ledgerlift.operators.joins import union_all
from ledgerlift.scratch import ScratchSpace
from ledgerlift.session import materialize

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 200_000

# Suffixes that are target-encoded with their training block rate, as (column, pattern).
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"\.([^.:]{1,63})(?::[0-9]*)?$"),
    "domain": ("host", r"(?:^|[.@])([^.:@]{1,63}\.[^.:]{1,63})(?::[0-9]*)?$"),
    "extension": ("path", r"\.([A-Za-z0-9]{1,8})$"),
}
_NUM_FOLDS = 5
_PRIOR_WEIGHT = 10.0


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and its suffix lookup table, which has at most three small rows per example.

    If the training data lacks either class, ``trees`` is None and every URL scores ``constant``.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame | None = None
    constant: float = 0.0


def train_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train on up to ``max_examples`` distinct (url, blocked) rows, split evenly between classes.

    Examples are sampled by hash and weighted to correct for class imbalance. Rows with a null in
    either column are dropped. With no blocked examples the model allows all URLs, and with only
    blocked examples it blocks all URLs.
    """
    rows = labelled.select(
        "url", col("blocked").cast("boolean").cast("double").alias("label")
    )
    with ScratchSpace(labelled.sparkSession) as scratch:
        deduplicated = scratch.store("labelled", rows.dropna().distinct())
        label_counts = dict(deduplicated.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return UrlModel(None, constant=max(label_counts, default=0.0))
        examples = _sample_examples(
            deduplicated, label_counts, max(max_examples // 2, 1)
        )
        examples = scratch.store("examples", _with_suffixes(_parse_urls(examples)))

        # Use out-of-fold suffix statistics to prevent target leakage.
        fold = pmod(F.hash("url"), lit(_NUM_FOLDS))
        other_folds = array_remove(sequence(lit(0), lit(_NUM_FOLDS - 1)), fold)
        statistics = _suffix_statistics(
            examples.withColumn("fold", explode(other_folds)), "fold"
        )
        features = _with_features(examples.withColumn("fold", fold), statistics, "fold")
        sorted_features = features.orderBy("url", "label").limit(max(max_examples, 2))
        training = scratch.store(
            "training", sorted_features.select("features", "label", "weight")
        )
        gbt = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=0.3, weightCol="weight", seed=0
        )
        return UrlModel(gbt.fit(training), materialize(_suffix_statistics(examples)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, block_score) for each (page_id, url) input row.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when its score exceeds ``threshold``. A URL that is null or has no ``://`` gets an
    empty host and path and is classified by the model. URLs are never truncated. Duplicate rows and
    null ids are preserved, and other columns are ignored.
    """
    urls = _parse_urls(pages.select("page_id", "url"))
    if model.trees is None:
        scored = urls.withColumn("block_score", lit(model.constant))
    else:
        predictions = model.trees.transform(
            _with_features(_with_suffixes(urls), model.suffixes)
        )
        scored = predictions.withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    rule = _best_matching_rule(rules)
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce(rule["verdict"], model_verdict)
    return scored.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "block_score",
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
    return when(text == "", 0.0).otherwise(entropy)


def _parse_urls(rows: DataFrame) -> DataFrame:
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit(""))
    host, path = (
        regexp_extract("url", r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return rows.withColumn("url", url).withColumns({"host": lower_host, "path": path})


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    schema = "struct<name: string, verdict: string>"
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(schema),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast(schema))


def _sample_examples(
    rows: DataFrame, label_counts: dict[float, int], max_per_label: int
) -> DataFrame:
    """Sample the lowest-hash rows per label, prefiltering to reduce input to the single-task limit."""
    hash_fraction = pmod(xxhash64("url"), lit(2**53)) / 2**53
    sample_sizes = {
        label: min(count, max_per_label) for label, count in label_counts.items()
    }
    return union_all(
        [
            rows.where(
                (col("label") == label)
                & (hash_fraction < (2 * max_per_label + 100) / count)
            )
            .orderBy(hash_fraction, "url")
            .limit(max_per_label)
            .withColumn(
                "weight", lit(sum(sample_sizes.values()) / 2 / sample_sizes[label])
            )
            for label, count in label_counts.items()
        ]
    )


def _with_suffixes(urls: DataFrame) -> DataFrame:
    return urls.withColumns(
        {
            name: concat(lit(f"{name}:"), lower(regexp_extract(column, pattern, 1)))
            for name, (column, pattern) in _SUFFIX_PATTERNS.items()
        }
    )


def _suffix_statistics(examples: DataFrame, *keys: str) -> DataFrame:
    """Compute each suffix's smoothed block rate, rounded so that it does not leak the fold."""
    blocked_weight = F.sum(expr("weight * label")) + _PRIOR_WEIGHT / 2
    rate = blocked_weight / (F.sum("weight") + _PRIOR_WEIGHT)
    suffixes = examples.withColumn("suffix", explode(array(*_SUFFIX_PATTERNS)))
    return suffixes.groupBy("suffix", *keys).agg(F.round(rate, 1).alias("rate"))


def _with_features(urls: DataFrame, statistics: DataFrame, *keys: str) -> DataFrame:
    features = list(lexical_features(col("url"), col("host"), col("path")).values())
    for name in _SUFFIX_PATTERNS:
        rates = statistics.withColumnsRenamed({"suffix": name, "rate": f"{name}_rate"})
        urls = urls.join(broadcast(rates), [name, *keys], "left")
        features.append(coalesce(f"{name}_rate", lit(0.5)))
    feature_array = array(*(feature.cast("double") for feature in features))
    return urls.withColumn("features", array_to_vector(feature_array))
