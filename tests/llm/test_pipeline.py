import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from ledgerlift.session import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import CLASHING_NAMES, DOCUMENT_SCHEMA, edit_words, generate_text

FOOTER = generate_text(900, 30)
ITEM = generate_text(901, 30)
TEXTS = {
    **{doc_id: f"{generate_text(doc_id, 150)}\n{FOOTER}" for doc_id in range(4)},
    4: generate_text(4, 20_000),
    10: None,
    11: "1234 " * 40,
    20: "on and on " * 30,
    21: f"{FOOTER}\nthe end",
    30: generate_text(0, 150),
    31: edit_words(generate_text(1, 150), 70),
    40: f"{generate_text(40, 80)} {edit_words(ITEM, 10, 20)} {generate_text(41, 80)}",
}


@pytest.fixture
def write_corpus(table, tmp_path, tokenizer_file):
    def write(rows):
        docs_df = table(DOCUMENT_SCHEMA, *rows).withColumn(
            "n_chars", length("text").cast("bigint")
        )
        extra_columns = dict.fromkeys(CLASHING_NAMES, lit("extra"))
        docs_df.withColumns(extra_columns).coalesce(2).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table("item_id bigint, text string", (1, ITEM)).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_drops_only_its_target_documents(spark, write_corpus, library_ids):
    rows = [
        (doc_id, text, "en" if doc_id else None, None) for doc_id, text in TEXTS.items()
    ]
    data_dir = write_corpus([*rows, rows[2]])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes, expected_ids = docs_df.dtypes, set(TEXTS)
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_ids = {
            doc_id for doc_id in expected_ids if doc_id // 10 != stage_number
        }
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    clean_texts = {
        doc_id: TEXTS[doc_id].removesuffix(f"\n{FOOTER}") for doc_id in range(5)
    }
    assert_same_rows(
        docs_df.select("text", "n_chars"),
        [(text, len(text)) for text in clean_texts.values()],
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length"),
        [(doc_id, len(library_ids(text)) + 1) for doc_id, text in clean_texts.items()],
    )


@pytest.mark.parametrize("extra", [[], ["int(length(text)) AS n_chars"]])
def test_quality_stage_preserves_schema(spark, documents, extra):
    docs_df = documents(generate_text(1, 60)).selectExpr("*", *extra)
    cleaned_df = corpus_pipeline.apply_quality_rules(spark, docs_df, "unused")
    assert (
        cleaned_df.dtypes == docs_df.dtypes
        and cleaned_df.collect() == docs_df.collect()
    )


def test_empty_input_returns_no_pieces(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).collect() == []
