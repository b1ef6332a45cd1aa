from collections import Counter, defaultdict
from random import Random

import pytest

import corpus_pipeline
from feedscope.llm.secret_scan import REDACTED
from feedscope.llm.subwords import Tokenizer, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Stopped, list_data_files, collect_sorted_tuples


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    rng = Random(1)
    token = "".join(
        rng.choices("0123456789abcdef", k=40)
    )  # Synthetic token, not a real credential.
    valid_rows = [(n, generate_text(rng, 100), "abc"[n % 3]) for n in range(48)]
    valid_rows[0] = (0, f'{generate_text(rng, 97)} token = "{token}"', "a")
    duplicate_rows = [
        (100, valid_rows[3][1], "b"),
        (101, valid_rows[4][1].replace("k", "K"), None),
        valid_rows[5],
        (None, valid_rows[6][1], "a"),
    ]
    low_quality_rows = [
        (200 + n, text, "abc"[n % 3])
        for n, text in enumerate([*EDGE_CASE_TEXTS, "buy it now " * 100_000])
    ]
    docs = with_conflicting_columns(
        documents(spark, valid_rows + duplicate_rows + low_quality_rows)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def failing_stage(*_):
        (tmp_path / "out/packing/attempt-1").mkdir(parents=True)
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:-1], ("packing", failing_stage)],
        )
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    files_before_resume = list_data_files(tmp_path / "out")
    sequences = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert all(
        name.startswith("packing/")
        for name in list_data_files(tmp_path / "out") ^ files_before_resume
    )

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}/attempt-1")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    filtered, deduplicated, redacted, mixed = (
        Counter(collect_sorted_tuples(df, "doc_id", "text", "source"))
        for df in stage_outputs
    )
    assert filtered == Counter(valid_rows + duplicate_rows) and deduplicated == Counter(
        valid_rows
    )
    assert redacted == Counter(
        (doc_id, text.replace(token, REDACTED), source)
        for doc_id, text, source in valid_rows
    )
    assert set(mixed) <= set(redacted)
    assert Counter(source for *_, source in mixed.elements()) == {
        "a": 30,
        "b": 12,
        "c": 6,
    }

    encoding = Tokenizer(read_vocabulary()).encoding
    docs_by_slot = defaultdict(list)
    for doc_id, token_ids, *slot_key in collect_sorted_tuples(
        sequences, "doc_id", "token_ids", "batch_id", "slot"
    ):
        docs_by_slot[tuple(slot_key)].append((doc_id, encoding.decode(token_ids[:-1])))
    assert Counter(doc for (doc,) in docs_by_slot.values()) == Counter(
        row[:2] for row in mixed.elements()
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
