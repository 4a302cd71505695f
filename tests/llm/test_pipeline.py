import shutil
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from starforge.llm.queries import read_corpus_table
from starforge.storage import stage
from tests.llm.support import (
    make_documents,
    odd_rows,
    read_texts,
    add_conflicting_columns,
    write_documents,
)


@pytest.fixture
def corpus(folder, medium_data):
    for table in ("labels", "benchmark"):
        shutil.copyfile(f"{medium_data}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder


def test_each_stage_drops_only_its_target_document(spark, medium_data):
    texts = read_texts(medium_data)
    high_quality_rows = (
        read_corpus_table(spark, medium_data, "labels").filter("quality = 1").collect()
    )
    longest_texts = sorted((texts[row.doc_id] for row in high_quality_rows), key=len)[
        -4:
    ]
    # Reuse the sample's vocabulary, reversing the word order to avoid duplicating its documents.
    other_text, *remaining_texts = (
        " ".join(reversed(text.split())) for text in longest_texts
    )
    clean_text = " ".join(remaining_texts)
    rows_to_drop = [
        (9001, "BUY!! NOW!! " * 100),
        (9002, clean_text.replace(" ", "", 1)),
        (9003, f"{clean_text} indeed"),
        (9004, f"{other_text} {read_texts(medium_data, 'benchmark')[0]}"),
    ]
    extra_df = make_documents(
        spark, [(9000, clean_text), *rows_to_drop, *odd_rows(), (9000, clean_text)]
    )
    docs_df = read_corpus_table(spark, medium_data).unionByName(
        extra_df, allowMissingColumns=True
    )
    docs_df = add_conflicting_columns(docs_df)
    columns = docs_df.columns
    for stages_done, (name, filter_fn) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs_df = stage(filter_fn(spark, docs_df, medium_data), name)
        remaining_ids = {
            row.doc_id
            for row in docs_df.filter("doc_id >= 9000").select("doc_id").collect()
        }
        assert docs_df.columns == columns and remaining_ids == {
            9000,
            *dict(rows_to_drop[stages_done:]),
        }, name
    encoded_df = corpus_pipeline.encode(spark, docs_df, medium_data)
    assert (
        encoded_df.filter("round_trips and n_pieces > 0").count()
        == docs_df.count()
        > 0.7 * len(texts)
    )
    assert docs_df.filter("doc_id = 9000").count() == 1


def test_empty_corpus_returns_empty_result(spark, corpus):
    result_df = corpus_pipeline.run(spark, write_documents(corpus, []))
    assert result_df.columns == [
        "doc_id",
        "text",
        "piece_ids",
        "n_pieces",
        "round_trips",
    ]
    assert result_df.collect() == []


def test_script_runs_when_workers_cannot_import_package(spark, small_data, folder):
    command = [
        sys.executable,
        str(Path(corpus_pipeline.__file__)),
        small_data,
        f"{folder}/out",
    ]
    subprocess.run(command, cwd=folder, check=True, capture_output=True, timeout=600)
    assert (
        100 < spark.read.parquet(f"{folder}/out").count() < len(read_texts(small_data))
    )
