"""Write web pages to Zstandard-compressed WARC archives, one per task, and read archives back in splits."""

import io
import math
import re
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.columns import deterministic_uniform
from martwright.llm.tasks import (
    Batches,
    prepare_output_folder,
    open_file,
    map_arrow_partitions,
    publishing,
    get_task_file_name,
)
from martwright.llm.warc_format import (
    InvalidArchiveError,
    Split,
    build_dictionary_frame,
    find_splits,
    format_record,
    read_records,
    sha1_base32,
)
from martwright.operators.joins import prepare_for_skew_join, broadcast_if_small
from martwright.sources.inputs import mark_landed
from martwright.sources.scratch import materialize

SUFFIX = ".warc.zst"
CAPTURE_TS = datetime(2024, 5, 31)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "Page-ID"

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 << 10
DICTIONARY_SAMPLE_PAGES = 1_000
DICTIONARY_SAMPLE_BYTES = 16 << 10
SPLIT_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
RECORD_OVERHEAD_BYTES = 1 << 10

RECORD_SCHEMA = """
    archive string, offset bigint, record_id string, record_type string, target_uri string, page_id bigint,
    refers_to_record string, headers map<string, string>, payload binary, payload_bytes bigint, payload_digest string,
    fault string
"""


def write_warc(
    pages: DataFrame,
    folder: str | None = None,
    min_revisit_bytes: int = 0,
    capture_ts: datetime = CAPTURE_TS,
    level: int = COMPRESSION_LEVEL,
) -> str:
    """Write one WARC record per (page_id, url, html) row, with the UTF-8 encoded HTML as its payload.

    Returns the output folder, which must be new or empty and defaults to scratch space. It is marked as landed once
    all archives are complete. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the
    highest integer ID is written as a response record, and the others as revisit records that refer to it.

    A null `html` is treated as empty, and a null or empty `url` becomes about:blank. Pages with a null ID are always
    written as responses. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces no archives.
    """
    spark = pages.sparkSession
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    pages = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload
    )
    folder, dictionary = prepare_output_folder(spark, folder), _train_dictionary(pages)
    date = f"{capture_ts:%Y-%m-%dT%H:%M:%SZ}"

    def write_archive(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            level=level, dict_data=compression_dict, write_checksum=True
        )
        with publishing(
            archive_path := f"{folder}/{get_task_file_name(SUFFIX)}"
        ) as stream:
            stream.write(build_dictionary_frame(dictionary) if dictionary else b"")
            for batch in chain([first_batch], batches):
                for page in batch.to_pylist():
                    stream.write(
                        compressor.compress(_format_page_record(**page, date=date))
                    )
        yield pa.record_batch({"archive": [archive_path]})

    archives = map_arrow_partitions(
        _mark_duplicate_payloads(pages, min_revisit_bytes),
        write_archive,
        "archive string",
    )
    archives.write.format("noop").mode("append").save()
    mark_landed(spark, folder)
    return folder


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    with_payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Recursively read the .warc.zst archives at `path` into one `RECORD_SCHEMA` row per record.

    Validates versions, mandatory headers, lengths, checksums and digests. If `strict` is true, an invalid record
    fails the job. Otherwise it produces a row with only `archive`, `offset` and `fault` set, and reading continues.
    `payload_bytes` and `payload_digest` (Base32 SHA-1) describe the payload stored in the record itself, which is
    empty for a revisit; see `resolve_revisits`.

    Each task decodes about `split_bytes` of input: several small archives, or part of a large one.
    """
    if split_bytes < 1:
        raise ValueError("a split needs at least one byte")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            archive_path = split.pop("archive")
            for row in _iter_record_rows(archive_path, Split(**split), strict):
                rows.append(row if with_payloads else row | {"payload": None})
                batch_bytes += row.get("payload_bytes", 0) + RECORD_OVERHEAD_BYTES
                if batch_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    records = map_arrow_partitions(
        _plan_splits(spark, path, split_bytes), read_splits, RECORD_SCHEMA
    )
    return records if with_payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced record, and add that record's page ID as `refers_to`.

    These columns are null if the referenced record is not in `records`. The input is scanned three times, so
    materialize it first.
    """
    payload_cols = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    records = records.drop("refers_to")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select("record_id", "page_id", *payload_cols).toDF(
        "refers_to_record", "refers_to", *payload_cols
    )
    originals = prepare_for_skew_join(originals.dropDuplicates(["refers_to_record"]))
    revisits = (
        records.where(is_revisit)
        .drop(*payload_cols)
        .join(originals, "refers_to_record", "left")
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add an `original` column: for duplicate payloads, the highest page ID with that payload, otherwise null.

    Duplicates are found by shuffling digests rather than payloads. As long as there are few enough duplicates to
    broadcast, the pages themselves are not shuffled.
    """
    hashed_pages = pages.withColumn("key", F.unhex(F.sha2("payload", 256)))
    payload_groups = hashed_pages.where(F.length("payload") >= min_bytes).groupBy("key")
    id_ranges = payload_groups.agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("original")
    )
    duplicates = materialize(
        id_ranges.where(F.col("first") != F.col("original")).drop("first")
    )
    return hashed_pages.join(broadcast_if_small(duplicates), "key", "left").drop("key")


def _train_dictionary(pages: DataFrame) -> bytes | None:
    """Train a Zstandard dictionary on a bounded sample of pages, or return None if there is too little data.

    Only payload prefixes are used, since the dictionary matters most before a frame has built up its own history.
    """
    sample_key = deterministic_uniform("page_id", "url")
    sample = pages.where(sample_key * pages.count() < DICTIONARY_SAMPLE_PAGES)
    prefixes = sample.select(
        sample_key.alias("draw"),
        F.substring("payload", 1, DICTIONARY_SAMPLE_BYTES).alias("payload"),
    )
    rows = prefixes.orderBy("draw", "payload").limit(DICTIONARY_SAMPLE_PAGES).collect()
    records = [
        _format_page_record(index, None, bytes(row.payload), None, "")
        for index, row in enumerate(rows)
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = None not in (page_id, original) and page_id != original

    def build_record_id(page_key: int | str | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{page_key} {digest} {date}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[PAGE_ID_HEADER] = str(page_id)
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _plan_splits(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Return one (archive, `Split`) row per input split, evenly partitioned with a task count based on total size."""

    def split_archives(batches: Batches) -> Batches:
        for archive_path in map(
            unquote, chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        ):
            with _open_archive(archive_path) as stream:
                split_rows = [
                    {"archive": archive_path, **split._asdict()}
                    for split in find_splits(stream, split_bytes)
                ]
            yield pa.RecordBatch.from_pylist(split_rows, schema)

    schema_ddl = "archive string, start bigint, end bigint, dictionary_at bigint"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    file_reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    splits = materialize(
        map_arrow_partitions(
            file_reader.load(path).select("path"), split_archives, schema_ddl
        )
    )
    n_splits, total_bytes = splits.agg(
        F.count("*"), F.sum(F.col("end") - F.col("start"))
    ).first()
    n_tasks = max(
        math.ceil((total_bytes or 0) / split_bytes),
        spark.sparkContext.defaultParallelism,
    )
    return splits.repartitionByRange(max(min(n_tasks, n_splits), 1), "archive", "start")


def _open_archive(archive_path: str) -> BinaryIO:
    return io.BufferedReader(open_file(archive_path), 1 << 20)


def _iter_record_rows(archive_path: str, split: Split, strict: bool) -> Iterator[dict]:
    with _open_archive(archive_path) as stream:
        for offset, headers, payload, error in read_records(stream, split):
            if error and strict:
                raise InvalidArchiveError(f"{archive_path} at byte {offset}: {error}")
            yield {"archive": archive_path, "offset": offset, "fault": error} | (
                {} if error else _extract_record_fields(headers, payload)
            )


def _extract_record_fields(headers: dict[str, str], payload: bytes) -> dict:
    page_id = headers.get(PAGE_ID_HEADER.lower(), "")
    has_page_id = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(1 << 63) <= int(page_id) < 1 << 63
    )
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "target_uri": headers.get("warc-target-uri"),
        "page_id": int(page_id) if has_page_id else None,
        "refers_to_record": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
    }
