"""End-to-end tests for the corpus pipeline: stage chaining, edge-case rows and recovery from executor loss."""

import pytest

import corpus_pipeline
from entrymart.llm.packing import explode_pieces
from entrymart.storage.scratch import ScratchFolder, create_workspace
from tests.faults import simulate_executor_loss
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import table


def test_each_stage_consumes_previous_output_despite_executor_loss(spark, monkeypatch):
    original_keep = ScratchFolder.keep

    def keep_with_executor_loss(*args):
        materialized_df = original_keep(*args)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(ScratchFolder, "keep", keep_with_executor_loss)
    texts = {doc_id: prose(doc_id, 100) for doc_id in range(4)}
    texts |= {10: "12 34", 11: texts[0].upper(), 12: f"{texts[1]} end"}
    rows = [
        (doc_id, text, "xx", "b" if doc_id in (2, 3) else "a")
        for doc_id, text in texts.items()
    ]
    docs_df, workspace = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows)
    ), create_workspace(spark, "stages")
    input_dtypes, (*cleaning_stages, (_, pack)) = docs_df.dtypes, corpus_pipeline.STAGES
    expected = [
        [0, 1, 2, 3, 11, 12],
        [1, 2, 3, 11, 12],
        [1, 2, 3, 11],
        [1, 1, 2, 3, 11, 11],
    ]
    for (_, stage), doc_ids in zip(cleaning_stages, expected, strict=True):
        docs_df = workspace.keep(stage(spark, docs_df, ""))
        assert (
            docs_df.dtypes == input_dtypes
            and sorted(row.doc_id for row in docs_df.collect()) == doc_ids
        )
    first_pieces_df = explode_pieces(pack(spark, docs_df, "")).filter("start = 0")
    assert sorted(row.doc_id for row in first_pieces_df.collect()) == expected[-1]


@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, is_empty):
    edge_case_documents(spark).filter(str(not is_empty)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_ids = {
        row.doc_id
        for row in explode_pieces(corpus_pipeline.run(spark, str(tmp_path)))
        .select("doc_id")
        .collect()
    }
    assert packed_ids == (set() if is_empty else {4, 5, None, -(2**63)})
