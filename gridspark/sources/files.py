"""Folder scans: Parquet, CSV and zipped CSV files whose columns differ.

Spark's CSV reader maps columns by position, so files written with another column order
would be silently misread.  The scans here first read the header line of every file, and of every
member of an archive, which takes only their first bytes.  Then all files of one layout are read
together, typed by their own header.  Nothing is lost without a sign: a value that does not fit its
column's type and a line with too few or too many fields are errors.  Files whose names start with
``.`` or ``_`` are ignored, as Spark ignores hidden files.
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspark.sources.tables import union_by_name

BATCH_ROWS = 10_000


def _schema(schema) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


class _StoredFile(io.RawIOBase):
    """A file of any store Spark can reach, read piece by piece from the driver."""

    def __init__(self, spark: SparkSession, path: str):
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        store = where.getFileSystem(spark._jsc.hadoopConfiguration())
        self._size, self._stream = store.getFileStatus(where).getLen(), store.open(where)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._stream.getPos()

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._stream.seek(offset + (0, self.tell(), self._size)[whence])
        return self.tell()

    def readinto(self, buffer) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


def _lines(data) -> Iterator[list[str]]:
    """Fields of the non-empty lines of an open CSV file."""
    return filter(None, csv.reader(io.TextIOWrapper(data, "utf-8-sig", newline="")))


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    with io.BufferedReader(_StoredFile(spark, path)) as data:
        return tuple(next(_lines(data), ()))


def _member_headers(spark: SparkSession, path: str, suffix: str) -> list[tuple[str, ...]]:
    with io.BufferedReader(_StoredFile(spark, path)) as data, zipfile.ZipFile(data) as archive:
        return [tuple(next(_lines(archive.open(m)), ())) for m in archive.namelist() if m.lower().endswith(suffix)]


def _files(spark: SparkSession, path: str, glob: str) -> list[str]:
    found = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return sorted(unquote(f) for f in found.inputFiles())


def _typed(rows: DataFrame, schema: T.StructType, strict: bool) -> DataFrame:
    """Text columns cast to their declared types; declared columns that the rows lack are null."""
    return rows.select(*(
        (_cast_text(F.col(f"`{f.name}`"), f.dataType, strict) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields))


def scan_csv_folder(spark: SparkSession, path: str, schema, glob: str = "*.csv", multi_line: bool = False,
                    bad_values: str = "fail") -> DataFrame:
    """Read a folder of CSV files with header lines, matching columns by header name.

    Columns may stand in any order.  Columns that are not declared are ignored, declared ones that
    a file lacks are null, and a file whose first line names no declared column is an error.  Values
    are cast to the declared types (instants honour their written offsets, empty fields are null,
    ``NaN`` is NaN); one that cannot be read stops the job, or becomes null with
    ``bad_values="null"``.  ``multi_line`` allows line breaks inside quotes; such files are not split.

    The files are grouped by header and each layout is read once, typed by its own header, so rows
    are never shuffled or joined to find out what they mean.
    """
    if bad_values not in ("fail", "null"):
        raise ValueError("bad_values must be 'fail' or 'null'")
    schema = _schema(schema)
    layouts = _layouts(spark, _files(spark, path, glob))
    for header, paths in layouts.items():
        if not set(header) & set(schema.names):
            raise ValueError(f"{paths[0]} has no header line with a declared column: {', '.join(header)[:200]}")
    tables = [_typed(_csv_text(spark, header, paths, multi_line), schema, bad_values == "fail") for header, paths in layouts.items()]
    return reduce(DataFrame.unionAll, tables) if tables else spark.createDataFrame([], schema)


def _layouts(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Paths of the non-empty CSV files by their header."""
    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for path, header in zip(paths, pool.map(lambda p: _header(spark, p), paths)):
            if header:
                found.setdefault(header, []).append(path)
    return found


def _csv_text(spark: SparkSession, header: tuple[str, ...], paths: list[str], multi_line: bool = False) -> DataFrame:
    """Files of one layout as text columns; of columns with the same name, the first is kept."""
    text = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
    # All columns are parsed, whatever is selected: only then does Spark notice lines of another length.
    reader = spark.read.schema(text).options(header=True, nullValue="", multiLine=multi_line, mode="FAILFAST", columnPruning=False)
    at = {name: i for i, name in reversed(list(enumerate(header)))}
    return reader.csv(paths).select(*(F.col(f"_c{i}").alias(name) for name, i in sorted(at.items(), key=lambda item: item[1])))


def _cast_text(value, dtype: T.DataType, strict: bool = False):
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.TimestampType):
        cast = F.try_to_timestamp(value)
    elif isinstance(dtype, T.DateType):
        cast = F.try_to_date(value)
    else:
        cast = value.try_cast(dtype)
    if not strict:
        return cast
    complaint = F.concat(F.lit(f"not a {dtype.simpleString()}: "), value)
    return F.when(value.isNotNull() & cast.isNull(), F.raise_error(complaint).cast(dtype)).otherwise(cast)


def _zipped_text(spark: SparkSession, paths: list[str], names: list[str], suffix: str) -> DataFrame:
    """The CSV members of archives as text columns, unpacked and handed on in batches of bounded length."""
    batch_rows = BATCH_ROWS

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in ((p, c) for b in batches for p, c in zip(b.column(0), b.column(1))):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                for member in sorted(m for m in archive.namelist() if m.lower().endswith(suffix)):
                    lines = csv.reader(io.TextIOWrapper(archive.open(member), "utf-8-sig", newline=""))
                    lines = filter(None, lines)
                    header = next(lines, [])
                    while rows := list(itertools.islice(lines, batch_rows)):
                        if wrong := next((r for r in rows if len(r) != len(header)), None):
                            raise ValueError(f"{member} in {path}: {len(wrong)} fields instead of {len(header)}: {wrong[:5]}")
                        columns = dict(reversed(list(zip(header, zip(*rows)))))
                        nothing = [None] * len(rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([x or None for x in columns[n]] if n in columns else nothing, pa.string()) for n in names], names)

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInArrow(unpack, T.StructType([T.StructField(n, T.StringType()) for n in names]))


def scan_zip_archives(spark: SparkSession, path: str, schema, member_suffix: str = ".csv", bad_values: str = "fail") -> DataFrame:
    """Read a folder of ZIP archives (and loose CSV files) into one table, matching columns by name.

    Only members whose names end in ``member_suffix`` are read.  Archives cannot be split, so
    each is opened by one task, which holds its packed bytes and a batch of rows at a time;
    parallelism comes from the number of archives.  Values are treated as in ``scan_csv_folder``.
    """
    schema = _schema(schema)
    tables, archives = [], _files(spark, path, "*.{zip,ZIP}")
    if archives:
        tables.append(_typed(_zipped_text(spark, archives, schema.names, member_suffix), schema, bad_values == "fail"))
    if _files(spark, path, "*.{csv,CSV}"):
        tables.append(scan_csv_folder(spark, path, schema, "*.{csv,CSV}", bad_values=bad_values))
    return reduce(DataFrame.unionAll, tables) if tables else spark.createDataFrame([], schema)


def stack_files(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stack all Parquet, CSV and zipped CSV files of a folder into one table by column name.

    The result has every column that any file has, those of ``schema`` first and with its types; others
    are text in CSV files and keep their type in Parquet.  A column that a file lacks is null in its
    rows.  Every row is kept, repeats included, and each file is read once, headers apart.
    """
    schema = _schema(schema)
    parquet, loose, archives = (_files(spark, path, f"*.{{{e},{e.upper()}}}") for e in ("parquet", "csv", "zip"))
    tables = []
    if parquet:
        tables.append(spark.read.option("mergeSchema", True).parquet(*parquet))
    texts = [_csv_text(spark, header, paths) for header, paths in _layouts(spark, loose).items()]
    if archives:
        with ThreadPoolExecutor(16) as pool:
            headers = pool.map(lambda p: _member_headers(spark, p, ".csv"), archives)
        names = list(dict.fromkeys(name for members in headers for header in members for name in header))
        texts.append(_zipped_text(spark, archives, names, ".csv"))
    for text in texts:
        types = T.StructType([schema[n] if n in schema.names else T.StructField(n, T.StringType()) for n in text.columns])
        tables.append(_typed(text, types, True))
    if not tables:
        return spark.createDataFrame([], schema)
    stacked = union_by_name(tables)
    return stacked.select(*(F.col(f"`{n}`") for n in sorted(stacked.columns, key=lambda n: schema.names.index(n) if n in schema.names else len(schema))))


# Report kinds of the market operator's archive service and the schema each is read with.
REPORT_SCHEMAS = {"master_list": "master_list", "resource_node": "resource_nodes"}


def scan_report_archives(spark: SparkSession, path: str, report: str = "master_list", resource_id: str | None = None,
                         agg_type: str | None = None, resource_type: str | None = None) -> DataFrame:
    """Read landed report archives of one kind; the report service's selectors become filters.

    ``resource_id``, ``agg_type`` and ``resource_type`` keep rows with those values; None keeps all.
    """
    from gridspark.sources.tables import RAW_SCHEMAS

    if report not in REPORT_SCHEMAS:
        raise ValueError(f"report must be one of {sorted(REPORT_SCHEMAS)}, got {report!r}")
    df = scan_zip_archives(spark, path, RAW_SCHEMAS[REPORT_SCHEMAS[report]])
    for col, value in (("RESOURCE_ID", resource_id), ("RESOURCE_AGG_TYPE", agg_type), ("RESOURCE_TYPE", resource_type)):
        if value is not None:
            if col not in df.columns:
                raise ValueError(f"{report} reports have no column {col} to select by")
            df = df.where(F.col(col) == F.lit(value))
    return df
