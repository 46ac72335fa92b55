"""Tests that each corpus pipeline stage removes exactly the documents it targets."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from crossfoot.llm import queries
from crossfoot.llm.model_files import ModelStore
from crossfoot.sources.stored import StoredTable
from tests.llm.corpus import (
    documents,
    library_ids,
    odd_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    Stopped,
    make_arrow_table,
    collect_sorted_column,
    collect_sorted_rows,
    write_tables,
)

JUNK, TOXIC, COPIED, LEAKED, CLEAN = (range(start, 200, 5) for start in range(5))


@pytest.fixture(scope="module")
def corpus_folder(tmp_path_factory):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(150, 300)) for _ in range(200)]
    benchmark_text = generate_text(rng, 40)
    # Inject synthetic low-quality, toxic, duplicate and contaminated text.
    for n in JUNK:
        texts[n] = texts[n].replace(" ", " | ")
        texts[n + 1] += " you stupid idiot, worthless clown"
        texts[n + 2] = texts[2] + " again" * (n % 2)
        texts[n + 3] += f" {benchmark_text}"
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(120)]
    tables = {
        "documents": documents([*enumerate(texts), (200, None), (201, "")]).toArrow(),
        "labels": make_arrow_table("doc_id bigint, quality int, toxic int", labels),
        "benchmark": make_arrow_table(
            "item_id bigint, text string", [(1, benchmark_text)]
        ),
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


def test_packs_only_clean_deduplicated_documents(spark, corpus_folder):
    packed_df = corpus_pipeline.run(spark, corpus_folder)
    assert collect_sorted_column(packed_df, "doc_id") == [COPIED[0], *CLEAN]


def test_interrupted_build_resumes_and_writes_clean_document_tokens(
    spark, corpus_folder, tmp_path, stop_at_write, monkeypatch, capsys
):
    args = [corpus_folder, str(tmp_path)]
    stop_at_write(2)
    with pytest.raises(Stopped):
        corpus_pipeline.main(args)
    monkeypatch.setattr(
        corpus_pipeline, "drop_low_quality", lambda *_: pytest.fail("ran twice")
    )
    corpus_pipeline.main(args)
    expected_counts = (
        "quality_rules: 160\ntoxicity: 120\nnear_duplicates: 81\ndecontamination: 41\n"
    )
    assert expected_counts in capsys.readouterr().out

    texts = dict(
        collect_sorted_rows(
            StoredTable(spark, f"{tmp_path}/toxicity").read(), "doc_id", "text"
        )
    )
    sequences = collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/sequences").read(), "doc_ids", "ids"
    )
    assert sorted(doc_id for doc_ids, _ in sequences for doc_id in doc_ids) == [
        COPIED[0],
        *CLEAN,
    ]
    for doc_ids, token_ids in sequences:
        assert token_ids == [
            token for doc_id in doc_ids for token in [*library_ids(texts[doc_id]), 0]
        ]

    removed_by_stage = zip(
        corpus_pipeline.STAGES, [[*JUNK, 200, 201], TOXIC, COPIED[1:], LEAKED]
    )
    expected = sorted(
        (doc_id, name, 1)
        for (name, _), doc_ids in removed_by_stage
        for doc_id in doc_ids
    )
    assert (
        collect_sorted_rows(StoredTable(spark, f"{tmp_path}/removed").read())
        == expected
    )


def test_saved_models_filter_unlabeled_corpus(spark, corpus_folder, tmp_path):
    model_store = ModelStore(spark, f"{tmp_path}/models")
    model_store.save(queries.learned_quality_rules(spark, corpus_folder))
    model_store.save(queries.toxicity_model(spark, corpus_folder))
    docs = queries.read_table(spark, corpus_folder, "documents").filter("doc_id >= 190")
    benchmark = queries.read_table(spark, corpus_folder, "benchmark")
    unlabeled_dir = write_tables(
        tmp_path, {"documents": docs.toArrow(), "benchmark": benchmark.toArrow()}
    )

    corpus_pipeline.main(
        [unlabeled_dir, f"{tmp_path}/out", "--models", f"{tmp_path}/models"]
    )
    clean_df = StoredTable(spark, f"{tmp_path}/out/decontamination").read()
    assert collect_sorted_column(clean_df, "doc_id") == [192, 194, 199]


def test_counts_removed_rows_with_duplicate_and_null_ids():
    ids_by_stage = [[1, 1, 1, 2, None, None], [1, 1, 2, None], [1, 2]]
    docs, stage_a_df, stage_b_df = (
        documents((doc_id,) for doc_id in doc_ids) for doc_ids in ids_by_stage
    )
    removed_df = corpus_pipeline.removed_documents(
        docs, {"a": stage_a_df, "b": stage_b_df}
    )
    assert collect_sorted_rows(removed_df) == [
        (None, "a", 1),
        (None, "b", 1),
        (1, "a", 1),
        (1, "b", 1),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_folder, name, stage
):
    docs = with_conflicting_columns(
        documents(odd_rows()), "score kept digest n_words matches ids piece_id"
    )
    result = stage(spark, docs, corpus_folder).toArrow()
    all_ids = {doc_id for doc_id, _ in odd_rows()}
    expected_ids_by_stage = {
        "quality_rules": {-7, None, 2**40},
        "near_duplicates": all_ids - {-4},
    }
    assert set(result["doc_id"].to_pylist()) == expected_ids_by_stage.get(name, all_ids)
    assert name == "sequence_packing" or set(collect_sorted_rows(result)) <= set(
        collect_sorted_rows(docs)
    )
    assert stage(spark, docs.limit(0), corpus_folder).isEmpty()
