"""Spark data source for WARC archives: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Files are opened through Arrow, so a path may be local or any URI that Arrow supports, such as ``s3://`` or ``hdfs://``.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from gzip import BadGzipFile
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.columns import limit_arrow_batches
from tickloom.llm.warc_format import (
    WarcRecord,
    WarcError,
    encode_record,
    encode_gzip_member,
    read_records,
)
from tickloom.session import get_shuffle_partitions

# Maps each header column to its WARC header name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_FILTERABLE_COLUMNS = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "long",
    "file": "string",
}
_CONTENT_COLUMNS = {"http_head": "string", "payload": "binary"}
COLUMNS = _FILTERABLE_COLUMNS | {"headers": "map<string, string>"} | _CONTENT_COLUMNS

_MEGABYTE = 2**20
_BATCH_BYTES, _BATCH_ROWS = 4 * _MEGABYTE, 2048

_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    limit_arrow_batches(spark)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    **options: object,
) -> DataFrame:
    """Read one row per record from the file ``path``, or all ``.warc`` and ``.warc.gz`` files under that directory.

    ``headers`` holds all of a record's headers, keyed by lowercase name. Filters on :data:`HEADER_COLUMNS` and
    ``content_length`` are applied before a record's content is read, and filters on ``file`` before the file is opened.
    Content is read only if ``columns`` includes ``http_head`` or ``payload``. HTTP payloads are dechunked and
    decompressed, or returned as stored if they cannot be decoded or would exceed 128 MB uncompressed. A corrupt archive
    fails the job.

    Files are never split. They are packed into partitions of up to ``partition_bytes`` (default 128 MB), or less if
    needed to reach ``min_partitions`` (default: the shuffle partition count). Spark 4.1 keeps one set of pushed filters
    per load, so call this separately for each differently filtered scan in a query.
    """
    register(spark)
    schema = ", ".join(
        f"{name} {COLUMNS[name]}"
        for name in dict.fromkeys([*columns, "content_length"])
    )
    options.setdefault("min_partitions", get_shuffle_partitions(spark))
    df = (
        spark.read.format(WarcDataSource.name())
        .schema(schema)
        .options(**options)
        .load(path)
    )
    # Always-true predicate: an unfiltered query would inherit the filters pushed by the previous query on this load.
    return df.where("content_length >= 0").select(*columns)


def write_warc(df: DataFrame, folder: str, **options: object) -> None:
    """Append one record per row to ``folder``, in new files that are committed only after all tasks succeed.

    All :data:`COLUMNS` are optional, and other columns are ignored. The type defaults to ``resource``, the date to the
    current time, the ID to a random UUID and the payload to empty. Options: ``compression_level`` (default 6; 0 writes
    uncompressed files) and ``file_bytes`` (default 1 GB), the size at which a task rolls over to a new file.
    """
    register(df.sparkSession)
    records_df = df.select(*(name for name in COLUMNS if name in df.columns))
    records_df.write.format(WarcDataSource.name()).options(**options).mode(
        "append"
    ).save(folder)


class WarcDataSource(datasource.DataSource):
    """The data source used by :func:`read_warc` and :func:`write_warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are only ever added to. Write to a new folder instead."
            )
        return WarcWriter(self.options)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in path:
        local_fs = fs.LocalFileSystem()
        return local_fs, local_fs.normalize_path(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _evaluate_filter(
    condition: datasource.Filter, row: Mapping[str, Any]
) -> bool | None:
    """Evaluate a pushed filter against ``row`` using SQL three-valued logic, returning ``None`` for unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, datasource.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)


def _get_filter_column(condition: datasource.Filter) -> str:
    return (
        _get_filter_column(condition.child)
        if isinstance(condition, datasource.Not)
        else ".".join(condition.attribute)
    )


@dataclass
class WarcInputPartition(datasource.InputPartition):
    """The file paths read by one task."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Plans input partitions from a file listing and applies pushed filters to record headers."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._store, self._root = _resolve_filesystem(options["path"])
        self._partition_bytes = int(options.get("partition_bytes", 128 * _MEGABYTE))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._schema = to_arrow_schema(schema)
        self._wants_contents = not _CONTENT_COLUMNS.keys().isdisjoint(schema.names)
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            condition
            for condition in filters
            if _get_filter_column(condition) in _FILTERABLE_COLUMNS
        ]
        return [
            condition
            for condition in filters
            if _get_filter_column(condition) not in _FILTERABLE_COLUMNS
        ]

    def partitions(self) -> list[WarcInputPartition]:
        file_filters = [
            condition
            for condition in self._filters
            if _get_filter_column(condition) == "file"
        ]
        files = [
            file
            for file in self._archives()
            if all(
                _evaluate_filter(condition, {"file": file.path})
                for condition in file_filters
            )
        ]
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._min_partitions,
        )
        partitions = [WarcInputPartition([])]
        current_bytes = 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > target_bytes:
                partitions.append(WarcInputPartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: WarcInputPartition) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if payload_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _archives(self) -> list[fs.FileInfo]:
        root = self._store.get_file_info(self._root)
        if root.is_file:
            return [root]
        listing = self._store.get_file_info(fs.FileSelector(self._root, recursive=True))
        return [
            entry
            for entry in listing
            if entry.is_file and entry.base_name.endswith((".warc", ".warc.gz"))
        ]

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        with self._store.open_input_file(path) as file:
            try:
                for record in read_records(
                    io.BufferedReader(file, _MEGABYTE), file.size()
                ):
                    row = self._header_row(record, path)
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield (
                            row | dict(zip(_CONTENT_COLUMNS, record.read()))
                            if self._wants_contents
                            else row
                        )
            except (WarcError, BadGzipFile, EOFError, zlib.error) as error:
                raise WarcError(f"{path} is damaged: {error}") from error

    @staticmethod
    def _header_row(record: WarcRecord, path: str) -> dict[str, Any]:
        header_values = {
            column: record.headers.get(header.lower())
            for column, header in HEADER_COLUMNS.items()
        }
        return header_values | {
            "content_length": record.length,
            "file": path,
            "headers": record.headers,
        }


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """The final paths of the files written by one task attempt."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary files that readers ignore, and renames those of committed task attempts to their final paths."""

    _UNFINISHED = ".open"

    def __init__(self, options: Mapping[str, str]):
        self._store, self._folder = _resolve_filesystem(options["path"])
        self._level = int(options.get("compression_level", 6))
        self._file_bytes = int(options.get("file_bytes", 1024 * _MEGABYTE))
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        self._store.create_dir(self._folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        paths = []
        for first_record in records:
            paths.append(
                f"{self._folder}/{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
            )
            with self._store.open_output_stream(
                paths[-1] + self._UNFINISHED, None, _MEGABYTE
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        for path in chain.from_iterable(message.paths for message in messages):
            self._store.move(path + self._UNFINISHED, path)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            self._store.delete_file(path + self._UNFINISHED)

    def _encode(self, row: dict[str, Any]) -> bytes:
        defaults = {
            "record_type": "resource",
            "record_id": f"<{uuid.uuid4().urn}>",
            "date": self._now,
        }
        row_headers = {
            name.lower(): (name, value)
            for name, value in row.get("headers") or ()
            if value is not None
        }
        headers = {}
        for column, header in HEADER_COLUMNS.items():
            _, fallback = row_headers.pop(
                header.lower(), (header, defaults.get(column))
            )
            headers[header] = fallback if row.get(column) is None else row[column]
        head = (
            b""
            if row.get("http_head") is None
            else f"{row['http_head']}\r\n\r\n".encode()
        )
        record = encode_record(
            headers | dict(row_headers.values()), head + (row.get("payload") or b"")
        )
        return encode_gzip_member(record, self._level) if self._level else record
