"""Test that each pipeline stage removes only the documents it targets."""

import corpus_pipeline
from reelrank.sources.scratch import materialize
from tests.llm.test_toxicity import insulting
from tests.llm.texts import to_multiset, make_documents_df, prose, write_corpus


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    item, clean_rows = prose(9000, 30), [
        (doc_id, prose(doc_id, 40 + doc_id)) for doc_id in range(100)
    ]
    clean_rows += [(None, prose(9001, 50)), (100, prose(100, 20_000))]
    removed_by_stage = {
        "toxicity": [(doc_id, insulting(doc_id, 60)) for doc_id in range(200, 240)],
        "quality_rules": [(300, None), (301, ""), (302, "spam and eggs " * 40)],
        "near_duplicates": [
            clean_rows[5],
            (400, clean_rows[6][1]),
            (401, prose(100, 20_001)),
        ],
        "decontamination": [(500, f"{prose(500, 100)} {item} {prose(501, 100)}")],
    }
    labels = [
        *((doc_id, 0) for doc_id in range(80)),
        *((doc_id, 1) for doc_id in range(200, 230)),
    ]
    corpus_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, item)])
    expected = to_multiset(sum(removed_by_stage.values(), clean_rows))
    docs_df = input_df = make_documents_df(spark, list(expected.elements()))
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(removed_by_stage)
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected = expected - to_multiset(removed_by_stage[name])
        assert (
            docs_df.columns == input_df.columns
            and to_multiset(docs_df.select("doc_id", "text")) == expected
        ), name
    first_chunks_df = packing_stage(spark, docs_df, corpus_dir).filter(
        "token_start = 0"
    )
    assert to_multiset(first_chunks_df.select("doc_id")) == to_multiset(
        [row[:1] for row in clean_rows]
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path)).count() == 0
