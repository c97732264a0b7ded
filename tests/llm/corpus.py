"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate deterministic lines of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "12345 67.89 !!!",
    "  Two  blanks,\tand   MORE \n\n\nlines \n",
    "don't, I'll  've it's'S",
    "no\u00a0 break\u3000 wide\u2028\nnext\x85 line\x1c \x00 nul",
    "ÉÀ Straße İ 漢字かな 🫠🫠 e\u0301\u0301",
    "before  <|endoftext|> after<|endoftext|><s> </s> <unk>",
    "line one\nline one\n\n \nline one\r\nline two",
    "spam " * 300,
    "x" * 3000,
    generate_text(0, 12_000),
]

# Covers duplicate rows, duplicate text under another id, one id with two texts, null ids and boundary ids.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, generate_text(1, 60))] * 2,
    (101, generate_text(1, 60)),
    (102, generate_text(2, 30)),
    (102, generate_text(3, 40)),
    (None, generate_text(4, 50)),
    (None, None),
    (-(2**63) + 1, generate_text(5, 25)),
    (2**63 - 1, generate_text(6, 25)),
]

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "result key row label count size place stratum level score rejected lang_pred toxic_score kept reason n_words "
    "n_tokens n_bytes chunk ids decoded fingerprint component_id length start offset salt number state valid segments"
).split()


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b c"]]
    )


def unpack_ids(packed: bytes) -> list[int]:
    """Decode token ids from little-endian unsigned 32-bit integers."""
    return np.frombuffer(packed, "<u4").tolist()
