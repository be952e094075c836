import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from passerby.llm import queries, stages
from passerby.llm.scratch import keep
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def test_every_stage_takes_effect_and_handles_edge_case_rows(spark, sample_dir):
    sample_df = queries.read_table(spark, sample_dir, "documents")
    original = generate_text(300, 1)
    passage = generate_text(60, 2)
    injected_texts = {
        9001: original,
        9002: original,
        9003: f"{original} and a little more",
        9004: f"{generate_text(200, 3)} {passage}",
        9005: f"{generate_text(200, 4)}#{passage}",
        9006: passage,
        9007: None,
        9008: "",
        9009: generate_text(30_000, 5),
        # Synthetic toxic text, written for this test.
        9010: f"{generate_text(40, 6)} you pathetic idiot, worthless scum",
    }
    null_metadata_df = make_documents_df(
        spark, [(9011, generate_text(50, 7))]
    ).selectExpr("doc_id", "text", "NULL", "NULL", "NULL")
    extra_df = make_documents_df(
        spark, [*injected_texts.items(), (9001, original), (None, "no id")]
    ).union(null_metadata_df)
    docs_df = input_df = with_conflicting_columns(
        sample_df.union(extra_df), "score", "document", "rest", "epoch", "kept_text"
    )

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = keep(stage(spark, docs_df, sample_dir))
        rows_by_stage[name] = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == input_df.dtypes and {
            row.score for row in rows_by_stage[name].values()
        } == {"extra"}
    assert injected_texts.keys() - rows_by_stage["toxicity"].keys() == {9010}
    assert injected_texts.keys() - rows_by_stage["near_duplicates"].keys() == {
        9010,
        9002,
        9003,
    }
    assert injected_texts.keys() - rows_by_stage["repeated_strings"].keys() == {
        9010,
        9002,
        9003,
        9006,
    }
    intact, trimmed = (
        rows_by_stage["repeated_strings"][doc_id] for doc_id in (9004, 9005)
    )
    assert (intact.text, trimmed.text, trimmed.n_chars) == (
        injected_texts[9004],
        f"{generate_text(200, 4)}#",
        len(generate_text(200, 4)) + 1,
    )
    assert (
        rows_by_stage["source_mixing"].keys() < rows_by_stage["repeated_strings"].keys()
    )
    word_counts = {
        name: sum(len((row.text or "").split()) for row in rows.values())
        for name, rows in rows_by_stage.items()
    }
    assert (
        abs(
            word_counts["source_mixing"] / word_counts["repeated_strings"]
            - stages.MIXTURE_SHARE
        )
        < 0.05
    )

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    token_ids_by_doc = {}
    for chunk in sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir).collect()
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == {
        doc_id: row.text or "" for doc_id, row in rows_by_stage["source_mixing"].items()
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(0).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
