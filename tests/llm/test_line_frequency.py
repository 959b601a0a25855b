import random
import re
from collections import Counter, defaultdict

from ledgerlift.llm.line_frequency import (
    BoilerplateRules,
    evaluate_documents,
    remove_boilerplate,
)
from ledgerlift.llm.queries import document_quality, read_table
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, split_words


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_line_filter(rows, rules=BoilerplateRules()):
    def normalize(line):
        return tuple(split_words(re.sub("[0-9]+", "0", line.lower())))

    rows = [(doc_id, text or "", host) for doc_id, text, _, host in rows]
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(normalize, text.split("\n"))):
            texts_by_host[host].add(text)
            texts_by_host_line[host, line].add(text)
    for doc_id, text, host in rows:
        threshold = max(
            rules.lowest_limit,
            min(rules.host_share * len(texts_by_host[host]), rules.highest_limit),
        )
        lines = text.split("\n")
        clean_lines = [
            line
            for line in lines
            if len(texts_by_host_line[host, normalize(line)]) <= threshold
        ]
        metrics = compute_text_metrics(text)
        num_clean_words = len(split_words("\n".join(clean_lines)))
        failed = metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        depleted = clean_lines != lines and (
            num_clean_words < 10 or 4 * num_clean_words < metrics[0]
        )
        flags = failed, not failed and not depleted, depleted
        yield doc_id, *metrics, *flags, len(lines) - len(
            clean_lines
        ), num_clean_words, "\n".join(clean_lines)


def test_removes_lines_only_above_per_host_threshold(table):
    footers = [
        "Page 1 of  SITE",
        "page 22 of site",
        " PAGE 3 of site\r",
        "page 4 of site",
    ]
    host_footers = [("a", footer) for footer in footers] + [
        ("b", footer) for footer in footers[:3]
    ]
    rows = [
        (n, f"{generate_text(n, 30)}\n\n{footer}", "en", host)
        for n, (host, footer) in enumerate(host_footers)
    ]
    cleaned_df = remove_boilerplate(table(DOCUMENT_SCHEMA, *rows))
    assert_same_rows(
        cleaned_df,
        [(n, f"{generate_text(n, 30)}\n", "en", "a") for n in range(4)] + rows[4:],
    )


def test_flags_depleted_when_under_ten_words_or_25_percent_remain(documents):
    long_menu = generate_text(100, 60)
    short_menu = generate_text(101, 15)
    cases = [(long_menu, n) for n in (19, 20, 21, 22)] + [
        (short_menu, n) for n in (9, 10, 11, 12)
    ]
    result_df = evaluate_documents(
        documents(*(f"{menu}\n{generate_text(count, count)}" for menu, count in cases))
    )
    assert_same_rows(
        result_df.where("NOT kept").select("n_words_left", "depleted"),
        [(19, True), (9, True)],
    )


def test_exact_duplicates_are_not_treated_as_boilerplate(documents):
    assert remove_boilerplate(documents(*[generate_text(1, 30)] * 9)).count() == 9


def test_random_repetitive_texts_match_reference(table):
    rng = random.Random(4)
    lines = [
        "",
        " ",
        "a 1",
        "A 27",
        "#|",
        *(" ".join(rng.choices("ab", k=n)) for n in range(14)),
    ]
    rows = [
        (
            n,
            "\n".join(rng.choices([*lines, generate_text(n, 25)], k=n % 9)),
            "en",
            rng.choice(["a", None]),
        )
        for n in range(200)
    ]
    rules = BoilerplateRules(host_share=0.2, highest_limit=17)
    assert_same_rows(
        evaluate_documents(table(DOCUMENT_SCHEMA, *rows), rules=rules),
        reference_line_filter(rows, rules),
    )


def test_edge_case_rows_match_reference_and_preserve_columns(odd_documents, odd_rows):
    assert_same_rows(evaluate_documents(odd_documents), reference_line_filter(odd_rows))
    expected_df = odd_documents.where("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 7")
    assert_same_rows(remove_boilerplate(odd_documents), rows_of(expected_df))


def test_empty_input_returns_no_rows(documents):
    assert evaluate_documents(documents()).collect() == []


def test_sample_corpus_matches_reference_without_python_udfs(
    spark, sample_dir, executed_plans
):
    rows = rows_of(read_table(spark, sample_dir, "documents").drop("n_chars"))
    expected = [row[:-1] for row in reference_line_filter(rows)]
    assert_same_rows(document_quality(spark, sample_dir), expected)
    assert not re.search("Python|Pandas|InArrow", executed_plans())
