"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.made_up import CLASHING_COLUMNS, documents, random_text, words

RNG = random.Random(1)
ITEM, PASSAGE, ARTICLE, OPENING = (
    random_text(RNG, num_words) for num_words in (25, 70, 200, 90)
)
LONG_TEXT = random_text(RNG, 100_000)
CLEAN_DOCS = {doc_id: random_text(RNG, 90) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: " | ".join(words(RNG, 90)).upper() for doc_id in range(60, 90)
}
INJECTED_DOCS = {
    100: ARTICLE,
    101: ARTICLE,
    102: f"{ARTICLE} one more",
    103: f"{random_text(RNG, 90)}:{PASSAGE}",
    104: f"{OPENING};{PASSAGE}",
    105: f"{random_text(RNG, 90)} {ITEM}",
    106: " | ".join(words(RNG, 90)).upper(),
    107: None,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {
            "doc_id": [*CLEAN_DOCS, *LOW_QUALITY_DOCS],
            "quality": [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS),
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def collect_retained_docs(stage, spark, data_dir, rows):
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    docs_df = documents(spark, rows).withColumns(extra_columns)
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    retained_rows = result_df.collect()
    assert all(row[name] == name for row in retained_rows for name in CLASHING_COLUMNS)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in retained_rows
    )
    return Counter((row.doc_id, row.text) for row in retained_rows)


def test_pipeline_removes_injected_defects_and_retains_clean_documents(spark, data_dir):
    expected = CLEAN_DOCS | {
        100: ARTICLE,
        103: INJECTED_DOCS[103],
        104: f"{OPENING};",
        107: "",
    }
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted((row.doc_id, row.decoded_sha256) for row in rows) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    ]
    assert all(row.n_tokens == len(row.token_ids) for row in rows)


def test_quality_stage_handles_edge_cases(spark, data_dir):
    expected = [
        *CLEAN_DOCS.items(),
        (1, CLEAN_DOCS[1]),
        (None, ARTICLE),
        (200, None),
        (201, ""),
        (202, LONG_TEXT),
    ]
    assert collect_retained_docs(
        corpus_pipeline.keep_good_quality,
        spark,
        data_dir,
        [*expected, *LOW_QUALITY_DOCS.items()],
    ) == Counter(expected)


def test_near_duplicate_stage_handles_edge_cases(spark, data_dir):
    originals = [
        (1, ARTICLE),
        (None, PASSAGE),
        (None, OPENING),
        (3, None),
        (4, ""),
        (5, ""),
        (6, LONG_TEXT),
    ]
    duplicates = [
        (1, ARTICLE),
        (2, f"{ARTICLE} more"),
        (2, f"{ARTICLE} more"),
        (None, PASSAGE),
        (7, LONG_TEXT[:-5000]),
    ]
    assert collect_retained_docs(
        corpus_pipeline.drop_near_duplicates, spark, data_dir, originals + duplicates
    ) == Counter(originals)


def test_passage_dedup_stage_handles_edge_cases(spark, data_dir):
    unchanged = [(1, PASSAGE), (1, PASSAGE), (3, None), (4, ""), (5, LONG_TEXT)]
    duplicates = [(2, PASSAGE), (None, f"é{PASSAGE}!")]
    retained = collect_retained_docs(
        corpus_pipeline.cut_repeated_passages, spark, data_dir, unchanged + duplicates
    )
    assert retained == Counter([*unchanged, (None, "é!")])


def test_decontamination_stage_handles_edge_cases(spark, data_dir):
    clean = [(1, ARTICLE), (1, ARTICLE), (None, PASSAGE), (3, None), (4, "")]
    contaminated = [
        (1, ITEM),
        (None, ITEM.upper().replace("É", "é").replace("Ö", "ö")),
        (5, f"{LONG_TEXT} {ITEM}"),
    ]
    assert collect_retained_docs(
        corpus_pipeline.drop_contaminated, spark, data_dir, clean + contaminated
    ) == Counter(clean)


def test_encoding_stage_handles_edge_cases(spark, data_dir):
    docs_df = documents(
        spark, [(None, "a"), (1, None), (2, ""), (2, ""), (3, LONG_TEXT)]
    )
    *short_rows, long_row = corpus_pipeline.encode_tokens(
        spark, docs_df, data_dir
    ).collect()
    assert [(row.doc_id, row.n_tokens) for row in short_rows] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (2, 0),
    ]
    assert long_row.decoded_sha256 == hashlib.sha256(LONG_TEXT.encode()).hexdigest()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []
