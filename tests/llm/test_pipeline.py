import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hitwatch.llm.queries import load
from hitwatch.sources.tables import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    assert_same_rows,
    collect_tuples,
)
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BANNER = "Made-up banner that every site shows"
BENCHMARK_QUESTION = generate_text(500, 15)
TRUSTED_DOC_IDS = [*range(15), *range(200, 207)]


def write_tables(data_dir, rows):
    docs = [
        (doc_id, text, None, f"site{i}", len(text or ""), *CONFLICTING_COLUMNS)
        for i, (doc_id, text) in enumerate(rows)
    ]
    tables = {
        "documents": make_arrow_table(
            docs,
            DOCUMENTS_SCHEMA
            + "".join(f", {name} string" for name in CONFLICTING_COLUMNS),
        ),
        "labels": make_arrow_table(
            [(doc_id, 1, None) for doc_id in TRUSTED_DOC_IDS],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": make_arrow_table(
            [(1, BENCHMARK_QUESTION), (2, None)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 2000) for doc_id in range(20)} | {
        200: generate_text(200, 100)
    }
    expected_drops = {
        "quality_rules": [
            (100, None),
            (101, ""),
            (102, "ka " * 99),
            (103, generate_text(103, 400).replace(" ", "### ")),
        ],
        "line_dedup": [(200 + site, clean_texts[200]) for site in range(1, 10)],
        "simhash_near_dedup": [(300, clean_texts[3]), (301, f"{clean_texts[3]} ka")],
        "decontamination": [(400, f"{generate_text(400, 200)} {BENCHMARK_QUESTION}")],
    }
    banner_rows = [
        (doc_id, f"{BANNER}\n{text}") for doc_id, text in clean_texts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        [
            *banner_rows,
            banner_rows[0],
            *(row for rows in expected_drops.values() for row in rows),
        ],
    )

    docs = load(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert set(collect_tuples(input_docs, "doc_id")) - set(
            collect_tuples(docs, "doc_id")
        ) == {(doc_id,) for doc_id, _ in expected_drops[name]}
    assert_same_rows(
        collect_tuples(docs, "doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in clean_texts.items()],
    )

    segments = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    token_totals = collect_tuples(
        segments.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert sorted(
        doc_id for doc_id, expected, packed in token_totals if expected == packed
    ) == list(clean_texts)


@pytest.mark.parametrize(
    "texts, kept",
    [([], set()), ([(None, generate_text(1, 30_000)), (1, None)], {(None,)})],
)
def test_pipeline_handles_edge_cases_end_to_end(spark, tmp_path, texts, kept):
    assert (
        set(
            collect_tuples(
                corpus_pipeline.run(spark, write_tables(tmp_path, texts)), "doc_id"
            )
        )
        == kept
    )
