"""Size-limited sampling of labelled texts for classifiers trained in a single process."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from wardbeat.llm.tasks import sanitize_text
from wardbeat.operators.joins import lookup_join
from wardbeat.storage import materialize


class SampleLimits(NamedTuple):
    """Maximum size of a training sample, regardless of corpus size."""

    rows: int
    text_bytes: int


def sample_texts(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], limits: SampleLimits
) -> pa.Table:
    """Return a deduplicated, stratified sample of full texts, with columns `text` and `label` (a `label_cols` struct).

    `labels` has doc_id and `label_cols`. Each label combination gets a roughly equal share of `limits`, if it has
    enough rows. Sampling is deterministic, based on the hash of doc_id, and only the sampled texts are shuffled.
    """
    labelled = labels.where(col("doc_id").isNotNull()).select(
        "doc_id", struct(*label_cols).alias("label")
    )
    labelled = labelled.withColumn("stratum", to_json("label"))
    # A uniform hash scaled by the stratum size approximates the row's rank in a random permutation of that stratum.
    approx_rank = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double") * col(
        "count"
    )
    with_counts = lookup_join(
        labelled, labelled.groupBy("stratum").count(), ["stratum"]
    )
    sampled_ids = (
        with_counts.select(approx_rank.alias("place"), "doc_id", "label")
        .orderBy("place", "label")
        .limit(limits.rows)
    )

    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .withColumn("text", sanitize_text())
    )
    texts = texts.groupBy("text", "label").agg(F.min("place").alias("place"))
    texts = materialize(
        texts.withColumns(
            {"key": xxhash64("text", "label"), "size": octet_length("text")}
        )
    )
    keys, remaining_bytes = [], limits.text_bytes
    for _, key, size in (
        texts.select("place", "key", "size")
        .orderBy("place", "key")
        .limit(limits.rows)
        .collect()
    ):
        if size <= remaining_bytes:
            keys.append(key)
            remaining_bytes -= size
    selected_keys = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample = texts.join(broadcast(selected_keys), "key", "left_semi").toArrow()
    return sample.sort_by("key").select(["text", "label"])
