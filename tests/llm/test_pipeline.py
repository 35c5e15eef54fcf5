import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from clinlake.llm.tokenizer import read_vocabulary
from tests.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, mutate_text, generate_text
from tests.support import create_arrow_table

# The standard schema plus columns whose names collide with those the operators create.
WIDE_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, toxic string, component_id string, n_words string, contaminated string, start string"


def write_corpus(corpus_dir, documents: list, labels: list, benchmark: list) -> str:
    pq.write_table(
        create_arrow_table(WIDE_DOCUMENTS_SCHEMA, documents),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table(LABELS_SCHEMA, labels), corpus_dir / "labels.parquet"
    )
    pq.write_table(
        create_arrow_table("item_id long, text string", benchmark),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_remainder_is_packed(
    spark, tmp_path, monkeypatch
):
    passage = generate_text(900, 60)
    benchmark_text = generate_text(901, 20)
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(60)} | {
        60: None,
        61: "",
        62: f"{generate_text(62, 90)} {passage}",
    }
    # "smeg" is a made-up insult.
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 60)} smeg smeg" for doc_id in range(100, 120)
    }
    near_duplicates = {200: clean_texts[0], 201: mutate_text(clean_texts[1], 0, 1)}
    texts = (
        clean_texts
        | toxic_texts
        | near_duplicates
        | {
            300: f"{passage} {generate_text(300, 90)}",
            301: passage,
            400: f"{generate_text(400, 90)} {benchmark_text}",
        }
    )
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic_texts))
        for doc_id in [*range(50), *range(100, 115)]
    ]
    corpus_dir = write_corpus(
        tmp_path, [*rows, rows[5], (None, "nameless")], labels, [(1, benchmark_text)]
    )
    stage_inputs = []

    def spy_on_stage(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs.toArrow()) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    segments = (
        corpus_pipeline.run(spark, corpus_dir).toArrow().sort_by("start").to_pylist()
    )

    ids_by_stage = [set(table["doc_id"].to_pylist()) for table in stage_inputs]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(toxic_texts), set(near_duplicates), {301}, {400}]
    assert all(
        table.column_names == stage_inputs[0].column_names for table in stage_inputs
    )
    assert all(
        row["n_chars"] == len(row["text"] or "") for row in stage_inputs[-1].to_pylist()
    )
    tokenizer = Tokenizer.from_str(read_vocabulary(None))
    for doc_id, text in (clean_texts | {300: f" {generate_text(300, 90)}"}).items():
        token_ids = np.frombuffer(
            b"".join(
                segment["token_ids"]
                for segment in segments
                if segment["doc_id"] == doc_id
            ),
            "<u4",
        )
        assert (tokenizer.decode(token_ids[:-1].tolist()), token_ids[-1]) == (
            text or "",
            1,
        )
    assert {segment["doc_id"] for segment in segments} == {*clean_texts, 300}


def test_handles_empty_inputs(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).count() == 0
