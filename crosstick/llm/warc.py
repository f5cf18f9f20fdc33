"""Write WARC archives and read them by index lookup instead of a full scan.

The writer stores each record's file, offset, length, URL and digest in a Parquet index. To read,
filter the index like any other table and pass the result to a reader. The rows are sorted by file
and offset, and nearby records are coalesced into a single range read.

Files are renamed to their final names once complete, and Spark commits the index, so it only
references complete files from successful tasks. Executors access the folder through ``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosstick.files import Files, open_filesystem
from crosstick.llm.batches import Batches, rebatch_by_bytes, sanitize_text
from crosstick.llm.scratch import Stage, scratch
from crosstick.llm.warc_records import Record

_METADATA_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, archive string, offset long, length long"
_RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"
_LOCATION_COLUMNS = ("archive", "offset", "length")
_TASK_BYTES, _BATCH_BYTES = 256 << 20, 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new folder and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes a response record and the others become revisit records. Rows tied for that ID and
    rows with a null ID are also responses. Null HTML is stored as an empty payload, and long HTML
    is not truncated. A missing URL becomes ``about:blank``, and characters not allowed in a header
    are percent-encoded. Empty input produces an empty index.
    """
    spark = pages.sparkSession
    files = Files(spark, folder)
    if files.exists(folder):
        raise FileExistsError(folder)
    output_path = files.absolute(folder)
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))
    warc_date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in rebatch_by_bytes("payload")(batches)
        )
        members = (
            (record, record.member(warc_date, row["original_url"], compression_level))
            for row in rows
            for record in [
                Record.of_page(
                    row["page_id"], row["url"], row["payload"], row["refers_to"]
                )
            ]
        )
        return _to_record_batches(
            _write_files(members, output_path, archive_bytes), schema
        )

    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    with scratch(spark, "warc") as stage:
        revisits = _find_revisits(
            payloads.where(F.length("payload") >= min_revisit_bytes), stage
        )
        records = payloads.join(revisits, ["page_id", "content"], "left").drop(
            "content"
        )
        records.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder created by ``write_archives``, with one row per record."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 8 << 20
) -> DataFrame:
    """Read the records referenced by the given index rows, parsing the ``Record`` fields from the files.

    Records at most ``max_gap`` bytes apart are coalesced into one read. A read exceeds
    ``max_read`` bytes only when it covers a single record.
    """
    spark = index_df.sparkSession
    input_path = Files(spark, folder).absolute(folder)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        locations = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        )
        return _to_record_batches(
            _read_files(locations, input_path, max_gap, max_read), schema
        )

    # Index rows are much smaller than their records, so size partitions by the bytes they will read.
    total_bytes = index_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    locations = index_df.select(*_LOCATION_COLUMNS).repartitionByRange(
        num_partitions, "archive", "offset"
    )
    return locations.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id, url, html`` for the given index rows.

    Each response referenced by a revisit is read once, whether or not it is in ``index_df``.
    """
    requested = index_df.selectExpr(
        "page_id",
        "url",
        "struct(coalesce(refers_to, page_id) AS id, payload_digest) AS of",
    )
    join_key = struct(col("page_id").alias("id"), "payload_digest").alias("of")
    responses = (
        read_index(index_df.sparkSession, folder)
        .where("record_type = 'response'")
        .select(join_key, *_LOCATION_COLUMNS)
    )
    records = read_records(
        responses.join(requested, "of", "left_semi").dropDuplicates(["of"]), folder
    )
    return requested.join(
        records.select(join_key, col("payload").cast("string").alias("html")), "of"
    ).drop("of")


def coalesce_ranges(
    ranges: Iterator[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be fetched in one read."""
    group = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > max_gap
            or offset + length - group[0][0] > max_read
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _find_revisits(payloads: DataFrame, stage: Stage) -> DataFrame:
    """Find pages that duplicate another page's payload.

    Digests are shuffled instead of payloads, and skew join handling splits frequent digests.
    """
    digests = stage(
        payloads.where("page_id IS NOT NULL").select("page_id", "url", "content")
    )
    groups = digests.groupBy("content").agg(
        F.min(struct("page_id", "url")).alias("first"), F.count("*").alias("n")
    )
    originals = groups.where("n > 1").selectExpr(
        "content", "first.page_id AS refers_to", "first.url AS original_url"
    )
    revisits = (
        digests.drop("url")
        .join(stage(originals), "content")
        .where("page_id > refers_to")
    )
    return stage(revisits.distinct())


def _write_files(
    members: Iterator[tuple[Record, bytes]], folder: str, archive_bytes: int
) -> Iterator[tuple]:
    """Stream one task's records to files, rolling over at ``archive_bytes``, and yield their index rows."""
    filesystem, root = open_filesystem(folder)
    for file_number, first_member in zip(count(), members, strict=False):
        attempt_id = uuid.uuid4().hex
        filename = f"pages-{TaskContext.get().partitionId():05}-{file_number:05}-{attempt_id}.warc.gz"
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            f"{root}/.{attempt_id}.open", buffer_size=1 << 20
        ) as file:
            offset = 0
            for record, member in chain([first_member], members):
                file.write(member)
                yield *record[:-1], filename, offset, len(member)
                offset += len(member)
                if offset >= archive_bytes:
                    break
        filesystem.move(f"{root}/.{attempt_id}.open", f"{root}/{filename}")


def _read_files(
    locations: Iterator[tuple], folder: str, max_gap: int, max_read: int
) -> Iterator[Record]:
    filesystem, root = open_filesystem(folder)
    for archive, archive_locations in groupby(locations, itemgetter(0)):
        with filesystem.open_input_file(f"{root}/{archive}") as file:
            for group in coalesce_ranges(
                (location[1:] for location in archive_locations), max_gap, max_read
            ):
                start = group[0][0]
                data = memoryview(file.read_at(sum(group[-1]) - start, start))
                yield from (
                    Record.parse(data[offset - start : offset - start + length])
                    for offset, length in group
                )


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Group rows into Arrow batches, bounded by the payload size of the records they describe."""
    buffer = []
    buffered_bytes = 0
    size_index = schema.get_field_index("payload_bytes")
    for row in chain(rows, [None]):
        if buffer and (row is None or buffered_bytes > _BATCH_BYTES):
            yield pa.record_batch(
                list(map(list, zip(*buffer, strict=True))), schema=schema
            )
            buffer, buffered_bytes = [], 0
        if row:
            buffer.append(row)
            buffered_bytes += row[size_index] + 1024
