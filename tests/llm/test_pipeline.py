"""Test that each pipeline stage feeds the next and that individual operators run from the CLI."""

import corpus_pipeline
from forecourt.llm.__main__ import main
from forecourt.llm.queries import read_table


def test_stages_on_the_sample_corpus(spark, corpus_folder, encode, monkeypatch):
    stage_outputs = []
    original_materialize = corpus_pipeline.materialize

    def materialize_spy(df):
        stage_outputs.append(original_materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    pieces = corpus_pipeline.run(spark, corpus_folder)
    corpus = read_table(spark, corpus_folder, "documents")
    assert all(df.dtypes == corpus.dtypes for df in stage_outputs[:-1])
    raw, non_toxic, high_quality, deduplicated, mixed = (
        dict(df.select("doc_id", "text").collect())
        for df in (corpus, *stage_outputs[:-1])
    )
    assert (
        raw.items()
        > non_toxic.items()
        > high_quality.items()
        > deduplicated.items()
        > mixed.items()
    )

    labels = read_table(spark, corpus_folder, "labels").collect()

    def retention_rate(retained, predicate) -> float:
        ids = {row["doc_id"] for row in labels if predicate(row)}
        return len(ids & retained.keys()) / len(ids)

    assert retention_rate(non_toxic, lambda row: row["toxic"]) < 0.25
    assert retention_rate(high_quality, lambda row: not row["quality"]) < 0.05
    assert (
        retention_rate(high_quality, lambda row: row["quality"] and not row["toxic"])
        > 0.97
    )
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        < len(set(high_quality.values()))
    )
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(encode(text)) + 1 for doc_id, text in mixed.items()
    }


def test_cli_writes_padded_sequences(spark, corpus_folder, tmp_path):
    main(["training_sequences", corpus_folder, str(tmp_path / "sequences")])
    sizes = (
        spark.read.parquet(str(tmp_path / "sequences"))
        .selectExpr("length(ids)")
        .distinct()
    )
    assert sizes.collect() == [(4 * 1024,)]
