"""Raw API responses stored as one JSON file per response, containing only the response body.

The file name encodes the request parameters: `2025-06-23_2025-06-29.json` for a feed window, `3542519.json`
for a lookup and `17.json` for a catalog page. Unsafe bytes are escaped as `~` followed by two hex digits.
Files may be nested in any subfolder. The modification time is used as the fetch time, which determines the
latest response, unless the name has the suffix `@<epoch microseconds>@<response_id>`.

Spark's writers append a newline to each record. Its readers skip empty files and collect the status of all
other files on the driver. Files are therefore written, listed and read on executors through Arrow file
systems, and only streaming reads use Spark's reader.
"""

import math
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    get,
    isnull,
    lit,
    pmod,
    regexp_extract,
    replace,
    shiftleft,
    split,
    timestamp_micros,
    translate,
    try_url_decode,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from flybyte.functions.values import utc_date, try_parse_date
from flybyte.operators.responses import DAMAGE, DAMAGED_TEXT, FILE, HTTP_OK
from flybyte.schema import DATE, request_fields
from flybyte.sources.files import Location
from flybyte.sources.scratch import materialize_with_metrics, create_small_df

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_NAME_PATTERN = (
    r"/([^/@]*)(?:@(-?\d{1,18})@(-?\d{1,19}))?\.json(?:\.gz|\.bz2|\.zst)?\z"
)
# An encoded request that is too long for one file name is split across nested folders.
_MAX_REQUEST_CHARACTERS = 180
_CONTINUATION_SEPARATOR = "+/"
# If the file name has no ID, use the modification time in milliseconds followed by this many path hash bits.
_PATH_BITS = 20
_LISTING_SCHEMA = "path string, is_folder boolean, modified long, size long"
# File names that Spark's readers ignore, and characters that they escape in file paths.
_HIDDEN_FILE_PATTERN = re.compile(r"\.|_[^=]*\Z|.*\._COPYING_\Z")
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x20\x7f-\x9f\s"#%<>?\[\\\]^`{|}]')
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
# Target bytes per read task, including a fixed open cost for each file.
_TASK_BYTES = 64 << 20
_FILE_OPEN_COST_BYTES = 4 << 10
_BATCH_BYTES = 4 << 20
_BATCH_ENTRIES = 10_000


def land_documents(responses: DataFrame, folder: str) -> None:
    """Write the raw body of each HTTP 200 response to `folder`, in one subfolder per fetch date.

    Each file is written atomically and never overwritten, so redeliveries and reruns are idempotent.
    """
    request = array(
        *(col(field.name).cast("string") for field in request_fields(responses.schema))
    )
    suffix = format_string("@%d@%d.json", unix_micros("fetched_at"), "response_id")
    successful_df = responses.filter(
        (col("http_status") == HTTP_OK) & col("body").isNotNull()
    )
    day = utc_date("fetched_at").cast("string")
    body = col("body").cast("binary")
    files_df = successful_df.select(day, request, suffix, body).toDF(
        "day", "request", "stamp", "body"
    )
    target = Location(responses.sparkSession, folder)
    target.create_folder()
    files_df.mapInArrow(
        partial(_write_files, folder=target.qualified()), "nothing int"
    ).collect()


def scan_documents(
    reader: DataFrameReader | DataStreamReader, folder: Location, schema: StructType
) -> DataFrame:
    """Read each file as a response with its `file` path, setting `damage` if its name has no valid request.

    Truncated or empty files are treated like any other unusable response. Streaming reads skip empty files.
    """
    files_df = (
        _read_file_stream(reader, folder)
        if isinstance(reader, DataStreamReader)
        else _read_all_files(folder)
    )
    path = replace(FILE, lit(_CONTINUATION_SEPARATOR))
    fields = request_fields(schema)
    parsed_time, parsed_id = (
        regexp_extract(path, _FILE_NAME_PATTERN, group).try_cast("long")
        for group in (2, 3)
    )
    fallback_id = shiftleft(expr("modified div 1000"), _PATH_BITS) + pmod(
        F.hash(FILE), 1 << _PATH_BITS
    )
    values = when(
        path.rlike(_FILE_NAME_PATTERN),
        split(regexp_extract(path, _FILE_NAME_PATTERN, 1), "_", len(fields)),
    )
    responses = files_df.withColumns(
        {
            "response_id": coalesce(parsed_id, fallback_id),
            "fetched_at": timestamp_micros(coalesce(parsed_time, "modified")),
            "http_status": lit(HTTP_OK),
            **{
                field.name: _parse_request_value(get(values, i), field)
                for i, field in enumerate(fields)
            },
        }
    )
    is_misnamed = array_contains(array(*(isnull(field.name) for field in fields)), True)
    error_columns = {
        DAMAGE: when(is_misnamed, "misnamed"),
        DAMAGED_TEXT: when(is_misnamed, col("body")),
    }
    return responses.select(*schema.names, FILE).withColumns(error_columns)


def _parse_request_value(encoded: Column, field: StructField) -> Column:
    decoded = try_url_decode(
        translate(replace(encoded, lit("+"), lit("%2B")), "~", "%")
    )
    return (
        try_parse_date(decoded)
        if field.dataType == DATE
        else decoded.try_cast(field.dataType)
    )


def _read_file_stream(reader: DataStreamReader, folder: Location) -> DataFrame:
    return reader.text(folder.path, wholetext=True, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias(FILE),
        unix_micros("_metadata.file_modification_time").alias("modified"),
        col("value").alias("body"),
    )


def _read_all_files(folder: Location) -> DataFrame:
    """Read all existing files, distributing them evenly across tasks regardless of subfolder."""
    listing_df, n_bytes = _list_files(folder)
    n_tasks = max(
        folder.spark.sparkContext.defaultParallelism, math.ceil(n_bytes / _TASK_BYTES)
    )
    read_files = partial(_read_files, folder=folder.qualified())
    files_df = listing_df.repartition(n_tasks).mapInArrow(
        read_files, f"{FILE} string, modified long, body binary"
    )
    return files_df.withColumn("body", col("body").cast("string"))


def _list_files(folder: Location) -> tuple[DataFrame, int]:
    """List `folder` breadth-first on executors, returning its files and their estimated read cost in bytes."""
    is_folder = col("is_folder")
    parallelism = folder.spark.sparkContext.defaultParallelism
    list_folders = partial(_list_folders, folder=folder.qualified())
    folders_df = create_small_df(folder.spark, [("",)], "path string")
    n_folders = 1
    level_dfs, n_bytes = [], 0
    while n_folders:
        entries_df, metrics = materialize_with_metrics(
            folders_df.repartition(min(n_folders, parallelism)).mapInArrow(
                list_folders, _LISTING_SCHEMA
            ),
            count_if(is_folder).alias("n_folders"),
            zeroifnull(
                F.sum(when(~is_folder, col("size") + _FILE_OPEN_COST_BYTES))
            ).alias("n_bytes"),
        )
        level_dfs.append(entries_df.filter(~is_folder))
        folders_df = entries_df.filter(is_folder)
        n_folders = metrics["n_folders"]
        n_bytes += metrics["n_bytes"]
    return reduce(DataFrame.union, level_dfs).select("path", "modified"), n_bytes


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", location), safe="/:@")
    )


def _list_folders(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the files and subfolders directly under each `path`, which is relative to `folder`."""
    file_system, root = _resolve_file_system(folder)
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        entries = (
            {
                "path": f"{path}/{info.base_name}",
                "is_folder": not info.is_file,
                "modified": (info.mtime_ns or 0) // 1_000_000 * 1_000,
                "size": info.size or 0,
            }
            for info in file_system.get_file_info(fs.FileSelector(root + path))
            if info.type in (fs.FileType.File, fs.FileType.Directory)
            and not _HIDDEN_FILE_PATTERN.match(info.base_name)
        )
        yield from map(pa.RecordBatch.from_pylist, batched(entries, _BATCH_ENTRIES))


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(folder)
    records, n_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_uri = _URI_ESCAPE_PATTERN.sub(
            lambda match: quote(match[0]), folder + entry["path"]
        )
        body = _read_decompressed(file_system, root + entry["path"])
        records.append({FILE: file_uri, "modified": entry["modified"], "body": body})
        n_bytes += len(body) + _FILE_OPEN_COST_BYTES
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records)
            records, n_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _read_decompressed(file_system: fs.FileSystem, path: str) -> bytes:
    """Read and decompress a file. If decompression fails, return the raw bytes, later treated as corrupt."""
    with file_system.open_input_file(path) as file:
        raw_bytes = file.read()
    if not (codec := _CODECS.get(path.rpartition(".")[2])):
        return raw_bytes
    try:
        return pa.CompressedInputStream(pa.BufferReader(raw_bytes), codec).read()
    except OSError:
        return raw_bytes


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(folder)
    for record in (record for batch in batches for record in batch.to_pylist()):
        path = f"{root}/{record['day']}/{_encode_request(record['request'])}{record['stamp']}"
        if not file_system.get_file_info(path).is_file:
            parent = path.rpartition("/")[0]
            temp_path = f"{parent}/_{uuid.uuid4().hex}"
            file_system.create_dir(parent)
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(record["body"])
            file_system.move(temp_path, path)
    return iter(())


def _encode_request(values: list[str]) -> str:
    escape = partial(re.sub, rb"[^A-Za-z0-9-]", lambda match: b"~%02X" % ord(match[0]))
    name = b"_".join(escape(value.encode()) for value in values).decode()
    chunk_size = _MAX_REQUEST_CHARACTERS
    return _CONTINUATION_SEPARATOR.join(
        name[start : start + chunk_size] for start in range(0, len(name), chunk_size)
    )
