"""Detect each file's license from its header or the nearest license file up the directory tree.

Passages and templates are sparse TF-IDF vectors with one row per term, so cosine similarity is
computed by joining on the term. Inheritance is resolved by joining each directory's ancestors to
the directories that contain a license file. Only native Spark functions are used, and only
candidate license passages are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ledgerlift.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from ledgerlift.llm.text_statistics import bind_once
from ledgerlift.operators.joins import union_all, join_summary
from ledgerlift.scratch import ScratchSpace
from ledgerlift.session import materialize, settings_table

MIN_COSINE = 0.75
UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_CHARACTERS = 8_000_000

LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[sc]e|copying)(-[\w.-]+|\.(md|rst|txt|lesser|lib))?$"
)

# Words that do not distinguish licenses from each other or from ordinary prose.
STOP_WORDS = """a an and any are as at be but by for from if in is it its no not of on or so that the
this to v version was will with you your""".split()

# Maximum gap between sentences of the same header, allowing for blank and copyright lines.
_HEADER_GAP = 4

# Avoid false positives: one rare word, such as an "Apache" heading, can match a short template.
_MIN_SHARED_TERMS = 2


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each (doc_id, repo, path, text) row.

    Returns (doc_id, repo, path, license, cosine, origin, license_path). ``origin`` is 'header' or
    'license_file' when the result comes from the file's own text, otherwise 'inherited' or 'none'.
    For 'none', license, cosine and license_path are null.

    Notices are detected anywhere in a text of any length. When several match, a license grant takes
    precedence over "all rights reserved", with ties broken by the highest evidence score and then
    the alphabetically last license id. Multiple license files in one directory are ranked the same
    way. A license file that matches no template is NOASSERTION and overrides ancestor licenses.

    Each input row produces one output row; rows with the same id, repo and path are evaluated
    together. A null text has no notice, a file with a null path inherits nothing, and files with a
    null repo are treated as one repo. Other columns are ignored, and empty input gives empty output.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError("the templates are too large to broadcast")
    spark = files.sparkSession
    path_segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    parsed_files = files.select(
        struct("doc_id", "repo", "path").alias("file"),
        F.slice(path_segments, 1, greatest(size(path_segments) - 1, lit(0))).alias(
            "folder"
        ),
        try_element_at(path_segments, lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .alias("is_license_file"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    with ScratchSpace(spark) as scratch:
        template_texts = settings_table(spark, templates, "license string, text string")
        weights = scratch.store(
            "weights", _template_weights(template_texts, len(templates))
        )
        vocabulary = [row.term for row in weights.select("term").distinct().collect()]
        passages = scratch.store(
            "passages", _extract_passages(parsed_files, vocabulary)
        )
        best_matches = _find_nearest_templates(passages, weights, len(templates))
        matched = join_summary(
            passages, best_matches.where(col("match.cosine") >= min_cosine), ["id"]
        )
        file_matches = materialize(
            matched.groupBy("file").agg(F.max("match").alias("own"))
        )
    return _with_inherited_licenses(
        parsed_files.drop("text").join(file_matches, "file", "left")
    )


def _extract_terms(text: Column) -> Column:
    """Tokenize into words and version numbers, normalizing variants of "license" and 3.0 to 3."""
    normalized = regexp_replace(lower(text), r"licen[sc](?:e[ds]?|ing)", "license")
    pattern = lit(r"(\p{L}++|[0-9]++(?:\.[1-9][0-9]*+)?)(?:\.0\b)?")
    return F.filter(
        regexp_extract_all(normalized, pattern, 1), lambda term: ~term.isin(STOP_WORDS)
    )


def _term_frequencies(df: DataFrame, *key_cols: str) -> DataFrame:
    terms = df.select(*key_cols, explode("terms").alias("term"))
    return terms.groupBy(*key_cols, "term").agg(
        (1 + log(count("*"))).alias("frequency")
    )


def _inverse_document_frequency(doc_frequency: Column, n_templates: int) -> Column:
    return log((n_templates + 1) / (doc_frequency + 0.5))


def _template_weights(template_texts: DataFrame, n_templates: int) -> DataFrame:
    """Return TF-IDF weights for the templates as (template, license, term, idf, weight, norm)."""
    template_terms = template_texts.select(
        xxhash64("license", "text").alias("template"),
        "license",
        _extract_terms(col("text")).alias("terms"),
    )
    doc_frequency = count("*").over(Window.partitionBy("term"))
    return (
        _term_frequencies(template_terms.distinct(), "template", "license")
        .withColumn("idf", _inverse_document_frequency(doc_frequency, n_templates))
        .withColumn("weight", expr("frequency * idf"))
        .withColumn(
            "norm", expr("sqrt(sum(weight * weight) OVER (PARTITION BY template))")
        )
        .drop("frequency")
    )


def _extract_passages(files: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Extract candidate license passages as (file, terms, id).

    Passages are whole license files, plus candidate sentences taken individually and grouped by
    paragraph and by header. A sentence or line is a candidate if at least half of its terms are in
    the template vocabulary.
    """

    def is_candidate(terms: Column) -> Column:
        n_known_terms = size(F.filter(terms, lambda term: term.isin(vocabulary)))
        return 2 * n_known_terms >= greatest(size(terms), lit(1))

    segments = split("text", r"\n|[.!?] ++(?=\p{Lu})")
    sentences = files.select("file", posexplode(segments).alias("number", "text"))
    terms = _extract_terms(col("text"))
    candidates = sentences.where(bind_once(terms, is_candidate)).select(
        "file", "number", terms.alias("terms")
    )

    file_window = Window.partitionBy("file").orderBy("number")
    gap = col("number") - lag("number").over(file_window)
    with_span_ids = (
        candidates.distinct()
        .withColumn("gap", gap)
        .withColumns(
            {
                name: count_if(col("gap") > max_gap).over(file_window)
                for name, max_gap in (
                    ("sentence", 0),
                    ("paragraph", 1),
                    ("header", _HEADER_GAP),
                )
            }
        )
    )
    spans = with_span_ids.select(
        "file", "terms", posexplode(array("sentence", "paragraph", "header"))
    )
    span_terms = spans.groupBy("file", "pos", "col").agg(
        flatten(collect_list("terms")).alias("terms")
    )
    license_file_terms = files.where("is_license_file").select(
        "file", terms.alias("terms")
    )
    passages = union_all([span_terms.select("file", "terms"), license_file_terms])
    return passages.withColumn("id", xxhash64(sort_array("terms")))


def _find_nearest_templates(
    passages: DataFrame, weights: DataFrame, n_templates: int
) -> DataFrame:
    """Return the best (id, match) per passage, deduplicating first as most license texts repeat."""
    frequencies = _term_frequencies(
        passages.select("id", "terms").dropDuplicates(["id"]), "id"
    )
    idf = coalesce("idf", _inverse_document_frequency(lit(0), n_templates))
    vectors = (
        frequencies.join(
            broadcast(weights.select("term", "idf").distinct()), "term", "left"
        )
        .select("id", "term", (col("frequency") * idf).alias("value"))
        .withColumn(
            "value", expr("value / sqrt(sum(value * value) OVER (PARTITION BY id))")
        )
    )
    similarities = (
        vectors.join(broadcast(weights), "term")
        .groupBy("id", "template", "license", "norm")
        .agg(
            expr("round(sum(value * weight / norm), 9) AS cosine"),
            count("*").alias("shared"),
        )
        .where(col("shared") >= _MIN_SHARED_TERMS)
    )
    match = _match_struct(
        when(col("license") == ALL_RIGHTS_RESERVED, 1).otherwise(2),
        F.round(expr("cosine * norm"), 6),
        col("license"),
        col("cosine"),
    )
    best_match = F.max(struct("cosine", match.alias("match")))["match"]
    return similarities.groupBy("id").agg(best_match.alias("match"))


def _match_struct(
    precedence: Column, evidence: Column, license_id: Column, cosine: Column
) -> Column:
    """Build a match struct. Structs compare field by field, so the maximum is the best match."""
    schema = (
        "struct<precedence: int, evidence: double, license: string, cosine: double>"
    )
    return struct(precedence, evidence, license_id, cosine).cast(schema)


def _with_inherited_licenses(files: DataFrame) -> DataFrame:
    def build_directory_key(path_segments: Column) -> Column:
        return struct(col("repo"), array_join(path_segments, "/").alias("name")).alias(
            "directory"
        )

    fallback_match = _match_struct(lit(0), lit(0), lit(UNRECOGNISED), lit(None))
    file_match = coalesce("own", when(col("is_license_file"), fallback_match))
    files = files.select("file.*", "folder", "is_license_file", file_match.alias("own"))
    directory_licenses = (
        files.where("is_license_file")
        .groupBy(build_directory_key(col("folder")))
        .agg(F.max(struct(col("own").alias("match"), "path")).alias("above"))
    )
    ancestors = (
        files.select("repo", "folder")
        .where("folder IS NOT NULL")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("folder"))))
        .select("*", build_directory_key(F.slice("folder", 1, "depth")))
    )
    inherited = (
        join_summary(ancestors, directory_licenses, ["directory"])
        .groupBy(build_directory_key(col("folder")))
        .agg(max_by("above", "depth").alias("above"))
    )

    joined = join_summary(
        files.select("*", build_directory_key(col("folder"))),
        inherited,
        ["directory"],
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "repo",
        "path",
        "coalesce(own, above.match).license AS license",
        "coalesce(own, above.match).cosine AS cosine",
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        "if(own IS NULL, above.path, path) AS license_path",
    )
