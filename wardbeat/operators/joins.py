"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from wardbeat.storage import materialize

BROADCAST_BYTES = 32 << 20

# A key with more rows than this is a hot key, and is salted across as many tasks as needed.
ROWS_PER_SALT = 1_000_000

# Only this many of the hottest keys are salted, to bound the key list. Any other key has under 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000

# A stream can't be counted in advance, so every key gets this many salts.
_STREAM_SALTS = 16

_BYTES_PER_VALUE = 16

# Split-block Bloom filter of at most 32 MB: a key sets one bit in each 64-bit word of one block.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16
_MAX_BLOCKS = 1 << 20


def size_in_bytes(df: DataFrame) -> int:
    """Scan a DataFrame of numeric and string columns to estimate its in-memory size."""
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return (
        df.agg(
            F.sum(sum(string_sizes, lit(_BYTES_PER_VALUE * len(df.columns))))
        ).first()[0]
        or 0
    )


def fits_broadcast(lookup_bytes: int) -> bool:
    """Return whether a lookup table of this size is small enough to broadcast."""
    return lookup_bytes <= BROADCAST_BYTES


def _with_salt_counts(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Add `_salts`, the number of salts for each key, to both sides of the join."""
    if rows.isStreaming:
        return [
            side.withColumn("_salts", lit(_STREAM_SALTS)) for side in (rows, lookup)
        ]
    # Track keys by their fixed-size hash. A collision only salts a key unnecessarily.
    key_hash = xxhash64(*[col(key).cast(rows.schema[key].dataType) for key in keys])
    hashed = [side.withColumn("_hash", key_hash) for side in (rows, lookup)]
    salt_counts = (
        hashed[0].groupBy("_hash").agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
    )
    hot_keys = materialize(
        salt_counts.where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    return [
        side.join(broadcast(hot_keys), "_hash", "left")
        .fillna({"_salts": 1})
        .drop("_hash")
        for side in hashed
    ]


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, lookup_bytes: int
) -> DataFrame:
    """Join a `lookup` table of known size to `rows` without shuffling all rows of a hot key to one task.

    A small table is broadcast. Otherwise a hot key's lookup rows are replicated once per salt, and `rows` is salted by
    partition ID, which distributes even identical rows. `how` is inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup_bytes):
        return rows.join(broadcast(lookup), list(keys), how)
    rows, lookup = _with_salt_counts(rows, lookup, keys)
    salted_rows = rows.withColumn("_salt", spark_partition_id() % col("_salts")).drop(
        "_salts"
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    ).drop("_salts")
    return salted_rows.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches for the keys in `lookup`.

    Only a Bloom filter of the keys is broadcast, so `lookup` can be any size. Possible matches need an exact join.
    """
    num_blocks = min(lookup.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    typed_keys = [col(key).cast(rows.schema[key].dataType) for key in keys]
    hashes = {
        "_block": pmod(F.hash(*typed_keys), lit(num_blocks)),
        "_digest": xxhash64(*typed_keys),
    }
    bits = {
        f"_word{word}": expr(
            f"shiftleft(1L, int(shiftright(_digest, {6 * word}) & 63))"
        )
        for word in range(_WORDS_PER_BLOCK)
    }
    bloom = (
        lookup.withColumns(hashes)
        .groupBy("_block")
        .agg(*[bit_or(bit).alias(word) for word, bit in bits.items()])
    )
    probed = rows.withColumns(hashes).join(
        broadcast(materialize(bloom)), "_block", "left"
    )
    may_match = reduce(
        and_,
        [coalesce(word, lit(0)).bitwiseAND(bit) != 0 for word, bit in bits.items()],
    )
    return probed.where(may_match).select(*rows.columns), probed.where(
        ~may_match
    ).select(*rows.columns)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize `lookup`, estimate its size, and join it to `rows` using `attach`. `rows` may be a stream."""
    lookup = materialize(lookup)
    return attach(rows, lookup, keys, how, size_in_bytes(lookup))
