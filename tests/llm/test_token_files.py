import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import EDGE_CASE_DOCS, unpack_ids
from tests.support.comparing import assert_same_rows, rows_of
from wardbeat.llm import queries
from wardbeat.llm.tables import read_corpus
from wardbeat.llm.token_files import (
    ShardLayout,
    ShardReader,
    ShardWriter,
    read_token_store,
    read_document_index,
    write_token_store,
)


def write_shard(folder, ids, layout):
    writer = ShardWriter(f"file:{folder}", layout)
    for batch in np.array_split(ids.astype("<u4"), 7):
        writer.write(batch)
    writer.close()
    return (folder / writer.name).read_bytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_shard_range_reads_return_written_ids(tmp_path, plane_bits):
    ids = np.concatenate(
        [
            np.random.default_rng(0).integers(2**32, size=1000),
            np.zeros(300, int),
            [2**32 - 1],
        ]
    )
    reader = ShardReader(
        pa.BufferReader(
            write_shard(
                tmp_path, ids, ShardLayout(chunk_ids=100, plane_bits=plane_bits)
            )
        )
    )
    for start, count in [
        (0, len(ids)),
        (0, 0),
        (99, 2),
        (100, 100),
        (950, 351),
        (1300, 1),
    ]:
        assert reader.read(start, count).tolist() == ids[start : start + count].tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_plane_encoding_compresses_better_than_raw_ids(tmp_path, plane_bits):
    ids = np.random.default_rng(0).geometric(0.001, 200_000).astype("<u4")
    assert len(
        write_shard(tmp_path, ids, ShardLayout(plane_bits=plane_bits))
    ) < 0.9 * len(zstandard.compress(ids))


def test_detects_shard_corruption(tmp_path):
    content = write_shard(
        tmp_path, np.random.default_rng(0).integers(50_000, size=1000), ShardLayout()
    )
    # Simulate corruption with a truncated file and a single bit flip.
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-3]))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(
            pa.BufferReader(content[:500] + bytes([content[500] ^ 1]) + content[501:])
        ).read(0, 1)


def test_edge_case_docs_are_stored_in_order_across_shards(
    spark, odd_docs, tmp_path, byte_bpe, library_ids
):
    store_path = str(tmp_path / "a store")
    write_token_store(
        odd_docs,
        store_path,
        byte_bpe,
        end_id=7,
        layout=ShardLayout(shard_ids=150, chunk_ids=64),
    )
    (tmp_path / "a store" / "shards" / "left-by-a-lost-executor.bin").write_bytes(
        b"half a shard"
    )
    rows = read_token_store(spark, store_path).orderBy("start").collect()
    expected = [
        (doc_id, str([*library_ids(text), 7])) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows([(row.doc_id, str(unpack_ids(row.ids))) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_DOCS if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    assert len({row.shard for row in rows}) > 8

    filtered_index = read_document_index(spark, store_path).where("doc_id = 4")
    assert [
        unpack_ids(row.ids)
        for row in read_token_store(spark, store_path, filtered_index).collect()
    ] == [[*library_ids("a"), 7]]
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, store_path, byte_bpe)


def test_empty_input_writes_empty_store(spark, no_docs, output, byte_bpe):
    write_token_store(no_docs, output, byte_bpe)
    assert read_token_store(spark, output).collect() == []


def test_token_shards_query_round_trips_all_corpus_documents(
    spark, corpus_dir, library_ids
):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows_of(read_corpus(spark, corpus_dir))):
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_shards(spark, corpus_dir), expected)
