import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coinwake.llm.queries import BPE_FILE
from coinwake.llm.steps import store
from coinwake.sources.files import FileSystem
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_bpe import reference_token_ids
from tests.llm.test_language_id import generate_sentence

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_tables(data_dir, docs, items):
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(items, ITEM_SCHEMA), data_dir / "benchmark.parquet"
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(13)
    texts = {
        doc_id: generate_sentence(rng, "aa" if doc_id % 2 else "bb", 200)
        for doc_id in range(20)
    }
    benchmark_text = generate_sentence(rng, "aa", 15)
    unique_text = generate_sentence(rng, "aa", 150)
    injected_texts = {
        20: None,
        21: "404 ---",
        22: texts[1],
        23: f"{texts[3]} kalo",
        24: f"{unique_text} {texts[5][:700].rpartition(' ')[0]}",
    }
    injected_texts |= {
        25: texts[7][:600].rpartition(" ")[0],
        26: f"{generate_sentence(rng, 'aa', 90)} {benchmark_text.upper()}",
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "aa" if doc_id % 2 else "bb",
            "n_chars": len(text),
        }
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[0],
        *(
            {"doc_id": doc_id, "text": text, "source": "planted"}
            for doc_id, text in injected_texts.items()
        ),
    ]
    write_tables(tmp_path, rows, [{"item_id": 1, "text": benchmark_text}])

    docs_df = with_conflicting_columns(
        spark.read.parquet(str(tmp_path / "documents.parquet"))
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = sorted(row["doc_id"] for row in rows)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [[20, 21], [0, 22, 23], [25], [26], []], strict=True
    ):
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert sorted(row.doc_id for row in docs_df.collect()) == expected_ids, name

    expected = {
        doc_id: reference_token_ids(BPE_FILE, text)
        for doc_id, text in (texts | {24: unique_text}).items()
    }
    assert {row.doc_id: row.token_ids for row in docs_df.collect()} == expected


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_tables(tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
        and result_df.isEmpty()
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    write_tables(tmp_path, [{"doc_id": doc_id} for doc_id in range(6)], [])
    intermediate_files = []
    conditions = ["raise_error('failure made up for the test') IS NULL", "doc_id > 3"]

    def run_first_stage(spark, docs_df, data_dir):
        intermediate_df = store(docs_df.filter("doc_id > 0"))
        intermediate_files.append(intermediate_df.inputFiles()[0])
        return intermediate_df

    def run_second_stage(spark, docs_df, data_dir):
        return docs_df.filter(conditions.pop(0))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    args = ["--data-dir", str(tmp_path), "--target", f"{tmp_path}/out"]
    with pytest.raises(Exception, match="made up for the test"):
        corpus_pipeline.main(args)
    corpus_pipeline.main(args)

    assert capsys.readouterr().out.splitlines()[-2:] == [
        "first: 5 documents",
        "second: 2 documents",
    ]
    assert len(intermediate_files) == 1 and not FileSystem(
        spark, intermediate_files[0]
    ).exists(intermediate_files[0])
    (tmp_path / "other").mkdir()
    write_tables(tmp_path / "other", [], [])
    with pytest.raises(ValueError, match="new target"):
        corpus_pipeline.prepare_corpus(spark, f"{tmp_path}/other", f"{tmp_path}/out")
