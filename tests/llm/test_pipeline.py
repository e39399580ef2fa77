import textwrap
from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    article = generate_text(20, 200)
    footer = generate_text(21, 12)
    texts = {
        20: f"{article}\n{footer}",
        21: f"{generate_text(22, 90)}\n{footer}",
        22: article,
        23: textwrap.fill(article, 300),
    }
    synthetic_docs = documents(
        spark,
        [(doc_id, text, "en", "c") for doc_id, text in {**texts, 24: "12 34"}.items()],
    )
    docs = make_edge_case_documents(spark).unionByName(
        synthetic_docs, allowMissingColumns=True
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, df, sf_dir):
            assert df.dtypes == docs.dtypes
            stage_inputs.append(df.collect())
            return stage(session, df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    identified_ids, cleaned_ids, deduplicated_ids, mixed_ids = (
        [row.doc_id or 0 for row in rows] for rows in stage_inputs[1:]
    )
    assert sorted(identified_ids) == [0, 5, 5, 5, 7, 8, 20, 21, 22, 23]
    assert sorted(cleaned_ids) == [0, 5, 5, 5, 7, 8, 20, 21, 23]
    assert sorted(deduplicated_ids) == [0, 5, 5, 7, 8, 20, 21]
    assert [row.text for row in stage_inputs[-1] if row.doc_id == 21] == [
        generate_text(22, 90)
    ] * 2
    assert all(row.n_chars == len(row.text) for row in stage_inputs[-1])
    assert_columns_preserved([row for row in stage_inputs[-1] if row.source != "c"])
    assert Counter(
        chunk.doc_id or 0 for chunk in chunks if chunk.start == 0
    ) == Counter(mixed_ids)
    assert brute_force.compute_padding_ratio(chunks, 4096) < 0.03
