"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

The corpus is tokenized once. The histogram of piece lengths determines a plan (`packing_plan`) with one slot per
piece. Pieces and slots are both indexed in order of length, and each piece is assigned to the slot with the same index.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from wardbeat.llm.arrays import lengths_to_offsets, struct_array
from wardbeat.llm.packing_plan import PackingPattern, plan_packing
from wardbeat.llm.tasks import map_text_blocks, shuffle_partitions, with_fields
from wardbeat.llm.tokenizer import ID_TYPE, encode_documents, load_tokenizer
from wardbeat.operators.joins import lookup_join
from wardbeat.storage import materialize

_GROUPS_PER_TASK = 8


def _split_into_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split each document into pieces of `capacity` token ids, with any remainder in a shorter first piece."""
    id_bytes = ID_TYPE.itemsize
    n_tokens = (octet_length("ids") / id_bytes).cast("bigint")
    ends = F.sequence(
        (n_tokens - 1) % capacity + 1, n_tokens, lit(capacity).cast("bigint")
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    ids = col("ids").substr(
        (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    pieces = encoded.select("doc_id", "ids", posexplode(ends).alias("piece", "end"))
    pieces = pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _number_pieces_by_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Number the pieces of each length from 0. Lengths can be heavily skewed, so each is salted by its frequency."""
    salt_counts = 1 + histogram * _GROUPS_PER_TASK * shuffle_partitions(pieces) // max(
        histogram.sum(), 1
    )
    n_salts = expr(f"array({', '.join(map(str, salt_counts))})")[col("length")]
    salted = pieces.withColumn(
        "salt", pmod(xxhash64("doc_id", "piece", "ids_crc32"), n_salts)
    )
    group_sizes = salted.groupBy("length", "salt").count()
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    row_num = row_number().over(
        Window.partitionBy("length", "salt").orderBy(
            "doc_id", "piece", "start", "ids_crc32"
        )
    )
    joined = lookup_join(
        salted,
        group_sizes.select("length", "salt", group_offset.alias("before")),
        ["length", "salt"],
    )
    return joined.select(*pieces.columns, (col("before") + row_num - 1).alias("number"))


def _slot_runs(plan: list[PackingPattern]) -> np.ndarray:
    """Return sorted rows of (length, slots per sequence, repeats, first sequence, offset) per pattern and length."""
    runs, first_sequence = [], 0
    for slots, repeats in plan:
        offset = 0
        for length, count in slots.items():
            runs.append((length, count, repeats, first_sequence, offset))
            offset += length * count
        first_sequence += repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _find_slots(runs: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> pa.Array:
    run_lengths, slots_per_sequence, n_sequences, first_sequence, offset = runs.T
    first_slot = lengths_to_offsets(slots_per_sequence * n_sequences)
    slots = first_slot[np.searchsorted(run_lengths, lengths)] + numbers
    run = np.searchsorted(first_slot, slots, "right") - 1
    sequence, position = np.divmod(slots - first_slot[run], slots_per_sequence[run])
    return struct_array(
        sequence_id=first_sequence[run] + sequence,
        offset=offset[run] + position * lengths,
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row of `docs`, append `end_id`, and assign each piece a position in a sequence of `capacity` ids.

    Only documents longer than `capacity` are split, and only their first piece may be shorter. Returns one row per
    piece: doc_id, piece (0-based), start (within the document), length, ids_crc32, sequence_id (0-based), offset
    (within the sequence, without gaps), and ids as little-endian unsigned 32-bit integers.

    A null or empty text encodes to just the end id. Duplicate rows and null ids are packed normally, and pieces of
    equal length are placed in a deterministic order. Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    ids = map_text_blocks(
        partial(
            encode_documents, load_tokenizer(docs.sparkSession, tokenizer_path), end_id
        ),
        "binary",
    )
    pieces = materialize(
        _split_into_pieces(docs.select("doc_id", ids.alias("ids")), capacity)
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    find_slots = partial(_find_slots, _slot_runs(plan_packing(histogram)))

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        return find_slots(lengths.to_numpy(), numbers.to_numpy())

    assigned = with_fields(
        _number_pieces_by_length(pieces, histogram), assign_slots("length", "number")
    )
    return assigned.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group `pack_documents` output into one row per sequence: ids, plus doc_ids and offsets for the attention mask."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
