"""Corpus preprocessing pipeline: language filtering, toxicity filtering, near-deduplication and sequence packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and processes the full
output of the previous stage. Filter stages preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wardbeat.llm.language import fit_language_model, identify_language
from wardbeat.llm.packing import pack_documents
from wardbeat.llm.queries import BYTE_TOKENIZER, classify_toxicity
from wardbeat.llm.simhash import drop_near_duplicates
from wardbeat.llm.tables import read_corpus
from wardbeat.llm.tokenizer import tokenizer_file
from wardbeat.storage import materialize


def _wrap_classifier_input(docs: DataFrame) -> DataFrame:
    """Select the classifier inputs and nest all columns in a `row` struct so its output can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _filter_accepted(classified_df: DataFrame) -> DataFrame:
    return classified_df.where(~col("rejected")).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop documents without a confident prediction.

    Null texts and texts without letters are dropped, as are all rows if none has a language label. Filtering ignores
    a row's own `lang` and doc_id, null or not, and duplicate rows get the same result.
    """
    return _filter_accepted(
        identify_language(_wrap_classifier_input(docs), fit_language_model(docs))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop documents that are likely toxic.

    Null and empty texts are kept, as are all rows if none is labelled toxic. Duplicate rows get the same result.
    """
    return _filter_accepted(
        classify_toxicity(
            _wrap_classifier_input(docs), read_corpus(spark, sf_dir, "labels")
        )
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster.

    Clusters are connected components of SimHashes (4-word shingles) within Hamming distance 4. Duplicate rows are
    reduced to one row, as are all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids and position in a 2,048-token sequence.

    See `pack_documents`.
    """
    return pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and read again.

    An empty table stays empty through all of them.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
