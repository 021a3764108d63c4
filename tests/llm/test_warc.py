"""Test WARC round trips and error reporting. All records are synthetic, and some are deliberately corrupted."""

import io
import random
import struct
import tracemalloc
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from martwright.llm.warc import read_warc, resolve_revisits, write_warc
from martwright.llm.warc_format import (
    DICTIONARY_MAGIC,
    SEARCH_BYTES,
    build_dictionary_frame,
    find_splits,
    format_record,
    read_records,
)
from martwright.operators.joins import MAX_BROADCAST_ROWS_CONFIG_KEY
from martwright.sources.inputs import require_landed
from tests.llm.plain import generate_text
from tests.support import to_multiset, column, frame

PAGES_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.com/",
}
RECORD = format_record(HEADERS, b"hello")


def compress(record):
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def outcomes(archive, split_bytes=1 << 30):
    splits = find_splits(io.BytesIO(archive), split_bytes)
    return [
        fault or payload
        for split in splits
        for _, _, payload, fault in read_records(io.BytesIO(archive), split)
    ]


def compress_with_embedded_dictionary(payloads):
    records = [format_record(HEADERS, payload) for payload in payloads]
    dictionary = zstandard.train_dictionary(2000, records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return build_dictionary_frame(dictionary.as_bytes()) + b"".join(
        map(compressor.compress, records)
    )


@pytest.mark.parametrize("max_broadcast_rows", ["0", "100"])
def test_round_trip_deduplicates_payloads(spark, tmp_path, setting, max_broadcast_rows):
    setting(MAX_BROADCAST_ROWS_CONFIG_KEY, max_broadcast_rows)
    edge_case_text = "é😀\r\n\r\nWARC/1.1\r\n\x00"
    long_text = generate_text(1, 900_000)
    rows = [
        (1, "http://a/", "same", 9),
        (9, "http://b/\r\nWARC-Type: x", "same", None),
        (None, "http://c/", "same", None),
        *[(2, None, None, 3), (3, "", "", None)] * 2,
        (-4, "http://é/", edge_case_text, None),
        (5, "http://d/", long_text, None),
    ]
    warc_dir = write_warc(
        frame(spark, rows, f"{PAGES_SCHEMA}, original int"),
        str(tmp_path / "my 100% archives"),
    )
    records_df = resolve_revisits(read_warc(spark, warc_dir))
    expected = [
        (page, (html or "").encode(), ref, "revisit" if ref else "response")
        for page, _, html, ref in rows
    ]
    assert to_multiset(
        records_df.select("page_id", "payload", "refers_to", "record_type")
    ) == to_multiset(expected)
    assert set(
        column(
            read_warc(spark, warc_dir).filter("record_type = 'revisit'"),
            "payload_bytes",
        )
    ) == {0}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages_df = frame(
        spark,
        [(i, None, html) for i, html in enumerate(["a", "a", "é", "é"])],
        PAGES_SCHEMA,
    )
    records_df = read_warc(spark, write_warc(pages_df, min_revisit_bytes=2))
    assert column(records_df.filter("record_type = 'revisit'"), "page_id") == [2]


def test_empty_input_produces_no_records(spark):
    assert (
        resolve_revisits(
            read_warc(spark, write_warc(frame(spark, [], PAGES_SCHEMA)))
        ).collect()
        == []
    )


def test_standard_zstd_reader_decompresses_archive_with_embedded_dictionary(
    spark, data_dir, target
):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_warc(pages_df, target)
    require_landed(spark, target)
    [data] = [file.read_bytes() for file in Path(target).glob("*.warc.zst")]
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    content = (
        zstandard.ZstdDecompressor(dict_data=dictionary)
        .stream_reader(data, read_across_frames=True)
        .read()
    )
    assert (magic, content.count(b"WARC/1.1\r\n")) == (0x184D2A5D, pages_df.count())
    assert (
        zstandard.get_frame_parameters(data[8 + size :]).dict_id
        == dictionary.dict_id()
        != 0
    )


def test_reads_raw_or_compressed_dictionaries_and_ignores_other_skippable_frames():
    dictionary = zstandard.train_dictionary(
        2000,
        [format_record(HEADERS, generate_text(n, 40).encode()) for n in range(200)],
    )
    record = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    raw_dict_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes()
    )
    for dict_frame in (raw_dict_frame, build_dictionary_frame(dictionary.as_bytes())):
        assert (
            outcomes(
                dict_frame + record + struct.pack("<II", 0x184D2A50, 2) + b"xx" + record
            )
            == [b"hello"] * 2
        )
    assert "ictionary" in outcomes(record)[0]


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: 50", "Content-Length"),
        (b"Length: 5", b"Length: 5000000000", "no row can hold"),
        (b"Length: 5", b"Length: -5", "content-length is malformed"),
        (b"WARC-Date", b"Other-Date", "warc-date is missing"),
        (b"WARC-Target-URI", b"WARC-Type", "repeated"),
        (b"WARC-Type:", b"WARC Type", "line is malformed"),
        (b"hello", b"jello", "digest does not match"),
    ],
)
def test_reports_invalid_record_and_continues_reading(old, new, fault):
    first, second = outcomes(compress(RECORD.replace(old, new)) + compress(RECORD))
    assert fault in first and second == b"hello"


def test_handles_rle_corrupt_and_truncated_frames():
    valid_frame = compress(RECORD)
    repeated_bytes = b"x" * 500_000
    assert outcomes(compress(format_record(HEADERS, repeated_bytes)) + valid_frame) == [
        repeated_bytes,
        b"hello",
    ]
    assert outcomes(valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]) + valid_frame)[
        1:
    ] == [b"hello"]
    for length in range(1, len(valid_frame)):
        assert [
            type(outcome) for outcome in outcomes(valid_frame + valid_frame[:length])
        ] == [bytes, str]


def test_truncated_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(compress(RECORD) + compress(RECORD)[:20])
    records_df = read_warc(spark, str(tmp_path), strict=False).select("offset", "fault")
    assert records_df.collect() == [
        (0, None),
        (len(compress(RECORD)), "the archive is cut off"),
    ]
    with pytest.raises(Exception, match="cut off"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("split_bytes", [1, 700, 10_000, 1 << 30])
def test_splits_use_correct_dictionary_and_do_not_parse_nested_archives(split_bytes):
    noise = random.Random(0).randbytes(5000)
    nested = noise + compress(RECORD) + noise[::-1]
    payloads = [generate_text(seed, 40).encode() for seed in range(400)]
    archive = compress(format_record(HEADERS, nested))
    archive += compress_with_embedded_dictionary(
        payloads[:200]
    ) + compress_with_embedded_dictionary(payloads[200:])
    assert zstandard.FRAME_HEADER in archive[4:10_000]
    assert outcomes(archive, split_bytes) == [nested, *payloads]


@pytest.mark.parametrize("split_bytes", [1, 500, 1 << 30])
def test_single_byte_corruption_does_not_affect_other_records(split_bytes):
    payloads = [generate_text(seed, 20).encode() for seed in range(12)]
    first, second, *others = (
        compress(format_record(HEADERS, payload)) for payload in payloads
    )
    for offset in range(len(second)):
        for bit_mask in (0x01, 0x20, 0xFF):
            corrupted = (
                second[:offset]
                + bytes([second[offset] ^ bit_mask])
                + second[offset + 1 :]
            )
            actual = outcomes(first + corrupted + b"".join(others), split_bytes)
            valid_payloads = [
                outcome for outcome in actual if isinstance(outcome, bytes)
            ]
            assert (
                actual == payloads
                or valid_payloads == payloads[:1] + payloads[2:] != actual
            )


@pytest.mark.parametrize("length", range(SEARCH_BYTES - 4, SEARCH_BYTES + 3))
def test_resynchronizes_across_search_buffer_boundary(length):
    assert outcomes(b"x" * length + compress(RECORD)) == [
        "no Zstandard frame begins here",
        b"hello",
    ]


@pytest.mark.parametrize(
    ("beginning", "is_dictionary", "fault"),
    [
        (RECORD, False, "Content-Length"),
        (b"WARC/1.1\r\n", False, "headers do not end"),
        (b"", True, "too large"),
    ],
)
def test_rejects_decompression_bomb_with_bounded_memory(
    beginning, is_dictionary, fault
):
    compressor = zstandard.ZstdCompressor().compressobj()
    bomb_frame = (
        b"".join(map(compressor.compress, [beginning, *[bytes(1 << 20)] * 512]))
        + compressor.flush()
    )
    if is_dictionary:
        bomb_frame = struct.pack("<II", DICTIONARY_MAGIC, len(bomb_frame)) + bomb_frame
    tracemalloc.start()
    first, second = outcomes(bomb_frame + compress(RECORD))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert fault in first and second == b"hello" and peak_bytes < 128 << 20


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    payloads = [generate_text(seed, 40).encode() for seed in range(600)]
    (tmp_path / "large.warc.zst").write_bytes(
        archive := compress_with_embedded_dictionary(payloads)
    )
    records_df = read_warc(spark, str(tmp_path), split_bytes=len(archive) // 6)
    rows = sorted(
        records_df.select(
            "offset", "payload", F.spark_partition_id().alias("task")
        ).collect()
    )
    assert [row.payload for row in rows] == payloads
    assert len({row.task for row in rows}) == 6
