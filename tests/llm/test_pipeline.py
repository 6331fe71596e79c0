import random
from itertools import pairwise
from string import ascii_lowercase

import pytest

import corpus_pipeline
from tabflow.llm.frames import store
from tests.llm.corpora import ZipfTextGenerator, encode_token_bytes, load_tokenizer
from tests.support import read_frame, rows, save_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def planted(table, tmp_path_factory):
    """Write input tables that exercise every stage; return their directory and the expected texts by ID."""
    text_gen = ZipfTextGenerator(12)
    data_dir = tmp_path_factory.mktemp("planted")
    clean = {n: text_gen.text(150) for n in range(20)}
    passage = text_gen.text(60)
    benchmark_item = text_gen.text(30)
    clean[20] = f"{text_gen.text(80)} <{passage}> {text_gen.text(80)}"
    prefix = text_gen.text(80)
    suffix = text_gen.text(80)
    dirty = {
        30: None,
        31: "",
        32: "12 + 34",
        40: clean[0],
        41: text_gen.edited(clean[1], 1),
        50: f"{prefix} [{passage}] {suffix}",
        60: f"{text_gen.text(90)} {benchmark_item} {text_gen.text(9)}",
    }
    records = [
        (n, text, "xx" if n % 5 else None, None, None)
        for n, text in (clean | dirty).items()
    ]
    save_table(
        data_dir,
        "documents",
        table(DOCUMENT_SCHEMA, records + records[:2]).selectExpr(
            "*", "'extra' AS score"
        ),
    )
    save_table(
        data_dir, "benchmark", table(BENCHMARK_SCHEMA, [(1, benchmark_item), (2, None)])
    )
    return str(data_dir), clean | {50: f"{prefix} [] {suffix}"}


def test_each_stage_drops_only_expected_documents(spark, planted):
    data_dir, expected = planted
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{30, 31, 32}, {40, 41}, set(), {60}]
    ):
        result_df = store(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in result_df.collect()
        } == dropped_ids
        docs_df = result_df
    assert rows(docs_df.select("doc_id", "text", "n_chars")) == [
        (n, text, len(text)) for n, text in expected.items()
    ]


def test_language_filter_drops_latin_gibberish_and_keeps_short_clean_documents(
    spark, table, medium
):
    docs_df = spark.read.parquet(f"{medium}/documents.parquet")
    rng = random.Random(0)
    longest_doc = docs_df.orderBy(docs_df.n_chars.desc(), "doc_id").first()
    words = longest_doc.text.split()

    def generate_gibberish(n_words):
        # Synthetic test words built from random letters.
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(n_words)
        )

    clean_texts = [
        *(" ".join(words[:n]) for n in (3, 5, 10, 30)),
        " ".join(words[:3] * 500),
    ]
    texts = clean_texts + [generate_gibberish(n) for n in (30, 100, 300, 2000) * 5]
    new_rows = [
        (-1 - n, text, longest_doc.lang if n % 7 == 0 else None, None, None)
        for n, text in enumerate(texts)
    ]
    df = corpus_pipeline.reject_unknown_languages(
        spark, docs_df.unionByName(table(DOCUMENT_SCHEMA, new_rows)), medium
    )
    ids = [row.doc_id for row in df.select("doc_id").collect()]
    assert sorted(-1 - n for n in ids if n < 0) == list(range(len(clean_texts)))
    assert len(ids) == docs_df.count() + len(clean_texts)


def test_end_to_end_run_packs_cleaned_documents(spark, planted, tmp_path):
    data_dir, expected = planted
    corpus_pipeline.main([data_dir, str(tmp_path)])
    packed = {}
    tokenizer = load_tokenizer("word_bpe_49k.json")
    for sequence in read_frame(tmp_path, "sequences").itertuples():
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, sequence.n_tokens])
        ):
            packed[doc_id] = sequence.ids[4 * start : 4 * end]
    assert packed == {
        doc_id: encode_token_bytes(tokenizer, text, 1)
        for doc_id, text in expected.items()
    }


def test_empty_documents(spark, table, tmp_path):
    save_table(tmp_path, "documents", table(DOCUMENT_SCHEMA, []))
    save_table(
        tmp_path,
        "benchmark",
        table(BENCHMARK_SCHEMA, [(1, ZipfTextGenerator().text(20))]),
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
