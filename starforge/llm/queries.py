"""Jobs that run each corpus operator over full tables, called as ``job(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<table>.parquet``.
Tokenizer files are loaded from the ``TOKENIZER_DIR`` directory unless an explicit path is given.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, size

from starforge.llm.corpus import sanitize_text
from starforge.llm.decontamination import find_contamination
from starforge.llm.exact_dedup import find_exact_duplicates
from starforge.llm.language_model import score_texts, train_language_model
from starforge.llm.licenses import scan_licenses
from starforge.llm.main_text import extract_main_text
from starforge.llm.piece_model import load_piece_model
from starforge.llm.pieces import encode_pieces
from starforge.llm.quality import score_quality, train_quality_model
from starforge.llm.repeated_passages import remove_repeated_passages
from starforge.llm.simhash import find_near_duplicates
from starforge.llm.token_counts import count_tokens

PIECE_MODEL_FILE = "piece_bpe_32k.model"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or pass its path."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and decode them to check the round trip."""
    model = load_piece_model(model_path or get_tokenizer_path(PIECE_MODEL_FILE))
    return encode_pieces(read_corpus_table(spark, data_dir), model, decode=True).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "decoded_text",
        (col("decoded_text") == sanitize_text()).alias("round_trips"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document all lines and passages that occur earlier in the corpus.

    ``has_repeats`` flags any removal. ``has_repeated_passage`` and ``passage_spans`` cover only
    long repeats, so a boilerplate line does not mark a document as a duplicate.
    """
    docs = read_corpus_table(spark, data_dir)
    return remove_repeated_passages(docs, min_words=1, passage_words=20).select(
        "doc_id",
        (col("removed_chars") > 0).alias("has_repeats"),
        (size("passage_spans") > 0).alias("has_repeated_passage"),
        "removed_chars",
        "removed_spans",
        "passage_spans",
        "clean_text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on labeled and unlabeled documents, then score all of them."""
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored_df = score_quality(docs, model)
    return scored_df.select(
        "doc_id", "quality_score", "keep", "content_score", "metadata_score"
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an n-gram model on about 80% of the documents, then score all of them."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(1)
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document overlaps, and at which positions."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlaps_df = find_contamination(read_corpus_table(spark, data_dir), benchmark)
    return overlaps_df.select(
        "doc_id", (size("overlaps") > 0).alias("contaminated"), "overlaps"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses declared in each document."""
    licenses_df = scan_licenses(read_corpus_table(spark, data_dir))
    return licenses_df.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed ``limit``."""
    path = tokenizer_path or get_tokenizer_path(COUNTING_TOKENIZER_FILE)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    counts_df = count_tokens(read_corpus_table(spark, data_dir), path)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of three-word shingles, with Hamming distance at most 2."""
    groups_df = find_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)
