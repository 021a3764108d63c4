"""Test that token shards preserve the tokenizer's exact IDs in document order."""

from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.tasks import publishing
from martwright.llm.token_format import BitPlaneCodec, ShardReader, ShardWriter
from martwright.llm.token_shards import read_token_shards, write_token_shards
from martwright.llm.tokenizing import encoder_for
from tests.llm.plain import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import to_multiset, frame

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000",
    " ",
    "\n",
    "a",
    "The",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "я",
    "語",
    "😀",
]
tricky_texts = (
    st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join) | st.text()
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, tokenizer_file):
    tokenizer_json = (
        Path(tokenizer_file).with_name(request.param).read_text(encoding="utf-8")
    )
    return encoder_for(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(tricky_texts | st.none(), min_size=1))
@example(
    texts=[
        "".join(parts)
        for parts in product([*" \n\xa0a'.語", "<|endoftext|>"], repeat=5)
    ]
)
@example(texts=["\n\n", "0", "  ", "a", "\n\n<|endoftext|>"])
def test_text_splitting_preserves_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [5, 16, 17, 32])
def test_shard_supports_range_reads_and_isolates_corrupt_blocks(plane_bits, id_bits):
    ids = np.random.default_rng(0).integers(0, 1 << id_bits, 250, np.uint32)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(
        stream, BitPlaneCodec(id_bits, plane_bits, block_tokens=100), level=1
    )
    writer.add(pa.array([7, None]), np.array([30, 220]), ids)
    writer.finish()
    data = bytearray(stream.getvalue().to_pybytes())

    reader = ShardReader(pa.BufferReader(data))
    assert (reader.doc_ids.to_pylist(), reader.starts.tolist()) == (
        [7, None],
        [0, 30, 250],
    )
    for start, end in ((0, 250), (0, 100), (99, 101), (100, 100), (249, 250)):
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()

    data[12] ^= 1
    assert (
        ShardReader(pa.BufferReader(data)).ids(100, 250).tolist() == ids[100:].tolist()
    )
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(data)).ids(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_round_trip_across_multiple_shards(
    spark, tmp_path, setting, tokenizer_file, plane_bits
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 450_000),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    rows = [
        *zip(range(30, -100, -1), texts),
        *[(5, "again")] * 30,
        (None, "no id"),
        (1 << 62, "last"),
    ]
    documents_df = frame(
        spark, [(*row, "mine") for row in rows], f"{DOCUMENTS_SCHEMA}, start string"
    )
    shard_dir = write_token_shards(
        documents_df,
        tokenizer_file,
        2,
        str(tmp_path / "token shards"),
        plane_bits,
        1000,
    )

    actual = sorted(
        read_token_shards(spark, shard_dir).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_multiset(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert len(list(tmp_path.glob("*/*.tokens"))) > 4


def test_empty_input_round_trips_and_existing_target_is_rejected(
    spark, target, tokenizer_file
):
    documents_df = frame(spark, [], DOCUMENTS_SCHEMA)
    assert (
        read_token_shards(
            spark, write_token_shards(documents_df, tokenizer_file, 2, target)
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents_df, tokenizer_file, 2, target)


def test_publishing_is_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/shard"
    with pytest.raises(InterruptedError), publishing(uri) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with publishing(uri) as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]
