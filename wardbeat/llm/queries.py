"""Corpus queries that run each operator with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from wardbeat.llm.language import fit_language_model, identify_language
from wardbeat.llm.packing import pack_documents
from wardbeat.llm.quality import apply_cutoffs, calibrate_cutoffs, measure_quality
from wardbeat.llm.sentence_pieces import encode_with_round_trip_check
from wardbeat.llm.simhash import near_duplicate_groups
from wardbeat.llm.tables import read_corpus
from wardbeat.llm.token_counts import count_tokens
from wardbeat.llm.token_files import read_token_store, write_token_store
from wardbeat.llm.tokenizer import tokenizer_file
from wardbeat.llm.toxicity import fit_toxicity_chain, score_toxicity
from wardbeat.storage import materialize, resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the short-context `TOKEN_LIMIT`."""
    counts = count_tokens(read_corpus(spark, data_dir), tokenizer_file(BYTE_TOKENIZER))
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token shards, then read back each document's offset, token count and checksum."""
    store_path = resolve_output_folder(spark, output, "tokens")
    write_token_store(
        read_corpus(spark, data_dir), store_path, tokenizer_file(BYTE_TOKENIZER)
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a classifier chain (spam, then toxic) on `labels`, score `docs` and flag toxic documents as rejected."""
    category_labels = labels.select(
        "doc_id", (col("quality") == 0).alias("spam"), "toxic"
    )
    return score_toxicity(
        docs,
        fit_toxicity_chain(docs, category_labels, ["spam", "toxic"]),
        reject=["toxic"],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its toxicity and spam probabilities."""
    scored = classify_toxicity(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id", col("rejected").alias("toxic"), "toxic_score", "spam_score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    metrics = materialize(
        measure_quality(read_corpus(spark, data_dir)).drop("text", "source", "n_chars")
    )
    results = apply_cutoffs(
        metrics,
        calibrate_cutoffs(metrics, read_corpus(spark, data_dir, "labels"), "lang"),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "reason")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document piece."""
    return pack_documents(
        read_corpus(spark, data_dir), tokenizer_file(BYTE_TOKENIZER)
    ).drop("ids")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_with_round_trip_check(
        read_corpus(spark, data_dir), tokenizer_file(PIECE_TOKENIZER)
    )
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 4 == 2
    )
    predictions = identify_language(
        docs, fit_language_model(docs.where(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")
