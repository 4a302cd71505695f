"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns a subset
of its input rows, unmodified and with all columns. All stages accept an empty table.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from starforge.llm.corpus import sanitize_text
from starforge.llm.decontamination import drop_contaminated
from starforge.llm.exact_dedup import drop_exact_duplicates
from starforge.llm.piece_model import load_piece_model
from starforge.llm.pieces import encode_pieces
from starforge.llm.quality import drop_low_quality, train_quality_model
from starforge.llm.queries import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from starforge.llm.simhash import drop_near_duplicates
from starforge.session import start_session
from starforge.storage import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and documents rejected by a classifier co-trained on ``docs``."""
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and a ``round_trips`` flag. Null text yields no ids."""
    encoded_df = encode_pieces(
        docs, load_piece_model(get_tokenizer_path(PIECE_MODEL_FILE)), decode=True
    )
    summary_columns = {
        "n_pieces": size("piece_ids").cast("long"),
        "round_trips": col("decoded_text") == sanitize_text(),
    }
    return encoded_df.withColumns(summary_columns).drop("decoded_text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for name, apply_filter in filter_stages:
        docs = stage(apply_filter(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus).write.parquet(arguments.output)
