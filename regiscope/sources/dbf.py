"""A Spark data source for dBase (.dbf) tables, read in parallel by record range.

A dBase III file is a header (record count, header length, record length
and field list) followed by fixed-length records, each starting with a
deletion flag. Because records have a fixed length, a file splits into
record ranges without scanning it. Planning reads only the headers and deals
the records out evenly: an input partition has ranges of as many files as it
takes to fill it, so neither long files nor thousands of short ones slow a scan
down. Executors decode the ranges into Arrow batches.

Usage::

    register_dbf_source(spark)
    df = spark.read.format("dbf").option("paths", json.dumps(paths)).load()

Columns are ``fichier`` (the file name without ``.dbf``) followed by the
file's fields under their own names. Text fields lose trailing blanks and a
blank value becomes null; numeric fields (N, F) become double; logical
fields (L) become boolean; date fields (D) stay as 'YYYYMMDD' text. Records
flagged deleted are skipped. All files of one scan must share one field
list (one layout).

Only what a query asks for is decoded. ``columns`` chooses the fields to
return. Where ``spark.sql.python.filterPushdown.enabled`` is on, a filter that
compares a text field with one or several values picks the records by their
bytes, before anything is decoded, and one on ``fichier`` or ``source_file``
leaves the other files unopened.

Options: ``paths`` (JSON list), ``columns`` (JSON list, default all),
``encoding`` (default cp1252), ``records_per_partition`` (default 500000),
``with_path`` (add ``source_file``), ``push_filters`` (default false),
``allow_truncated`` (read the complete records of a file whose header
announces more; by default such a file is an error).
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

DEFAULT_ENCODING = "cp1252"
DEFAULT_RECORDS_PER_PARTITION = 500_000
BATCH_RECORDS = 65_536
# Header reads are small and wait on storage, so planning issues this many at once.
HEADER_READ_THREADS = 32
DELETED = 0x2A  # '*'
PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"


@dataclass(frozen=True)
class DbfField:
    name: str
    kind: str
    offset: int
    width: int
    decimals: int


@dataclass(frozen=True)
class DbfHeader:
    records: int
    header_length: int
    record_length: int
    fields: tuple[DbfField, ...]


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def parse_header(data: bytes) -> DbfHeader:
    """Decode a dBase III header from the first bytes of a file."""
    if len(data) < 32:
        raise ValueError("not a dBase file: header shorter than 32 bytes")
    records, header_length, record_length = struct.unpack("<IHH", data[4:12])
    fields = []
    offset = 1
    pos = 32
    while pos + 32 <= len(data) and data[pos] != 0x0D:
        desc = data[pos : pos + 32]
        name = desc[:11].split(b"\x00", 1)[0].decode("ascii", "replace").strip()
        kind = chr(desc[11])
        width = desc[16]
        decimals = desc[17]
        fields.append(DbfField(name, kind, offset, width, decimals))
        offset += width
        pos += 32
    if pos >= len(data) or data[pos] != 0x0D:
        raise ValueError("not a dBase file: field list is not terminated")
    if offset != record_length:
        raise ValueError(f"dBase header: fields cover {offset} bytes but records have {record_length}")
    return DbfHeader(records, header_length, record_length, tuple(fields))


def read_header(path: str) -> tuple[DbfHeader, int]:
    """The header of one file and the file's size in bytes."""
    filesystem, inner = _open(path)
    with filesystem.open_input_file(inner) as f:
        size = f.size()
        head = f.read_at(32, 0)
        header_length = struct.unpack("<H", head[8:10])[0]
        data = f.read_at(header_length, 0)
    return parse_header(data), size


def read_headers(paths: Sequence[str]) -> list[tuple[DbfHeader, int]]:
    """``read_header`` for every path, in the order given, several reads in flight at once."""
    if len(paths) <= 1:
        return [read_header(p) for p in paths]
    with ThreadPoolExecutor(max_workers=min(HEADER_READ_THREADS, len(paths))) as pool:
        return list(pool.map(read_header, paths))


def spark_type(field: DbfField) -> T.DataType:
    if field.kind in ("N", "F"):
        return T.DoubleType()
    if field.kind == "L":
        return T.BooleanType()
    if field.kind in ("C", "D"):
        return T.StringType()
    raise ValueError(f"dBase field {field.name!r} has unsupported type {field.kind!r}")


def dbf_schema(fields: Sequence[DbfField], with_path: bool = False) -> T.StructType:
    columns = [T.StructField("fichier", T.StringType())]
    columns += [T.StructField(f.name, spark_type(f)) for f in fields]
    if with_path:
        columns.append(T.StructField("source_file", T.StringType()))
    return T.StructType(columns)


def chosen_fields(header: DbfHeader, columns: Sequence[str] | None) -> tuple[DbfField, ...]:
    """The header's fields named in ``columns``, in that order; all fields without ``columns``."""
    if columns is None:
        return header.fields
    by_name = {f.name: f for f in header.fields}
    if missing := [c for c in columns if c not in by_name]:
        raise ValueError(f"dBase files have no field {missing}; found {list(by_name)}")
    return tuple(by_name[c] for c in columns)


def file_stem_of(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name[:-4] if name.endswith(".dbf") else name


@dataclass
class RecordRange:
    path: str
    first: int
    count: int
    header: DbfHeader


@dataclass
class Share(InputPartition):
    """What one task reads: record ranges of one file or several."""

    ranges: list


def shares(ranges: Iterable, size: int) -> list[Share]:
    """Deal ranges with ``first`` and ``count`` out in their order, ``size`` records to a share; a range may be cut."""
    dealt, room = [], 0
    for whole in ranges:
        first, left = whole.first, whole.count
        while left:
            if not room:
                dealt.append(Share([]))
                room = size
            count = min(left, room)
            dealt[-1].ranges.append(replace(whole, first=first, count=count))
            first, left, room = first + count, left - count, room - count
    return dealt


def records_present(path: str, header: DbfHeader, size: int, allow_truncated: bool) -> int:
    """How many records can be read from a file of ``size`` bytes."""
    present = max(0, (size - header.header_length) // header.record_length)
    if present < header.records and not allow_truncated:
        raise ValueError(f"{path}: header announces {header.records} records, file holds {present}")
    return min(present, header.records)


def _raw(block, field: DbfField):
    """One field of an n x record_length uint8 matrix as n byte strings."""
    import numpy as np

    return np.ascontiguousarray(block[:, field.offset : field.offset + field.width]).view(f"S{field.width}").reshape(len(block))


def _text(raw, encoding: str):
    """Byte strings as an Arrow array of text without blanks at the end; blank values are null."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    if len(raw) and raw.view(np.uint8).max() >= 0x80:
        return pa.array([value.rstrip(b" \0").decode(encoding) or None for value in raw.tolist()], pa.string())
    ends = np.arange(len(raw) + 1, dtype=np.int32) * raw.dtype.itemsize
    text = pc.ascii_rtrim(pa.StringArray.from_buffers(len(raw), pa.py_buffer(ends), pa.py_buffer(raw)), " \0")
    return pc.if_else(pc.equal(text, ""), None, text)


def _decode(raw, field: DbfField, encoding: str):
    """The values of one field as an Arrow array."""
    import numpy as np
    import pandas as pd
    import pyarrow as pa
    import pyarrow.compute as pc

    if field.kind in ("N", "F"):
        try:
            values = pc.ascii_trim_whitespace(_text(raw, encoding)).cast(pa.float64())
            return pc.if_else(pc.is_nan(values), None, values)
        except pa.ArrowInvalid:  # something in it isn't a number, and becomes null
            text = np.char.strip(raw).astype("U")
            values = pd.to_numeric(pd.Series(text, dtype=object), errors="coerce").to_numpy(dtype=np.float64)
            return pa.array(values, type=pa.float64(), mask=np.isnan(values))
    if field.kind == "L":
        first = np.char.upper(np.char.strip(raw))
        true = np.isin(first, [b"T", b"Y"])
        return pa.array(true, type=pa.bool_(), mask=~(true | np.isin(first, [b"F", b"N"])))
    return _text(raw, encoding)


def live_blocks(
    path: str, header: DbfHeader, first: int, count: int, wanted: Mapping[str, frozenset[bytes]] | None = None
) -> Iterator:
    """The records of a range that aren't deleted and hold one of the ``wanted`` values in each named field, as uint8 matrices."""
    import numpy as np

    by_name = {f.name: f for f in header.fields}
    filesystem, inner = _open(path)
    with filesystem.open_input_file(inner) as f:
        for done in range(0, count, BATCH_RECORDS):
            n = min(BATCH_RECORDS, count - done)
            buf = f.read_at(n * header.record_length, header.header_length + (first + done) * header.record_length)
            block = np.frombuffer(buf, dtype=np.uint8).reshape(n, header.record_length)
            block = block[block[:, 0] != DELETED]
            for name, values in (wanted or {}).items():
                block = block[np.isin(np.char.rstrip(_raw(block, by_name[name]), b" "), list(values))]
            yield block


@dataclass
class DbfReader(DataSourceReader):
    options: Mapping[str, str]
    schema: T.StructType
    #: Values that a pushed filter allows, by text field (as bytes) and by file column.
    wanted: dict[str, frozenset[bytes]] = field(default_factory=dict)
    wanted_files: dict[str, frozenset[str]] = field(default_factory=dict)

    def _flag(self, name: str) -> bool:
        return self.options.get(name, "false").lower() == "true"

    def _paths(self) -> list[str]:
        of = {"fichier": file_stem_of, "source_file": str}
        return [p for p in json.loads(self.options["paths"]) if all(of[c](p) in values for c, values in self.wanted_files.items())]

    def partitions(self) -> list[Share]:
        per_partition = int(self.options.get("records_per_partition", DEFAULT_RECORDS_PER_PARTITION))
        ranges: list[RecordRange] = []
        layout = None
        for path, (header, size) in zip(paths := self._paths(), read_headers(paths), strict=True):
            names = tuple((f.name, f.kind) for f in header.fields)
            if layout is None:
                layout = names
            elif names != layout:
                raise ValueError(f"{path}: field list {names} differs from the scan's layout {layout}")
            records = records_present(path, header, size, self._flag("allow_truncated"))
            ranges.append(RecordRange(path, 0, records, header))
        return shares(ranges, per_partition)

    def read(self, partition: Share | None) -> Iterator:

        if partition is None:
            # A scan of files without records plans no range; Spark then
            # still runs one task, which has nothing to read.
            return
        for part in partition.ranges:
            yield from self._read_range(part)

    def _read_range(self, part: RecordRange) -> Iterator:
        import pyarrow as pa

        encoding, stem = self.options.get("encoding", DEFAULT_ENCODING), file_stem_of(part.path)
        names = self.schema.names
        fields = chosen_fields(part.header, names[1 : -1 if self._flag("with_path") else None])
        for block in live_blocks(part.path, part.header, part.first, part.count, self.wanted):
            columns = [pa.repeat(stem, len(block)), *(_decode(_raw(block, f), f, encoding) for f in fields)]
            if self._flag("with_path"):
                columns.append(pa.repeat(part.path, len(block)))
            yield pa.RecordBatch.from_arrays(columns, names=names)


class FilteringDbfReader(DbfReader):
    """A reader that takes over filters that compare text with fixed values."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        text = {f.name for f in self.schema.fields if isinstance(f.dataType, T.StringType)}
        for given in filters:
            values = (given.value,) if isinstance(given, EqualTo) else given.value if isinstance(given, In) else None
            name = given.attribute[0] if values is not None else None
            if name not in text:
                yield given
            elif name in ("fichier", "source_file"):
                self.wanted_files[name] = frozenset(values) & self.wanted_files.get(name, frozenset(values))
            else:
                found = _as_stored(values, self.options.get("encoding", DEFAULT_ENCODING))
                self.wanted[name] = found & self.wanted.get(name, found)


def _as_stored(values: Iterable[str | None], encoding: str) -> frozenset[bytes]:
    """The bytes of those values that a text field can have: blanks at the end are never part of one, and none is empty."""
    found = set()
    for value in values:
        if value and value == value.rstrip(" \0"):
            try:
                found.add(value.encode(encoding))
            except UnicodeEncodeError:  # no file in this encoding holds it
                continue
    return frozenset(found)


class DbfDataSource(DataSource):
    """``spark.read.format("dbf")``: dBase files of one layout, split by record range."""

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def schema(self) -> T.StructType:
        paths = json.loads(self.options["paths"])
        if not paths:
            raise ValueError("dbf: no file given")
        header, _ = read_header(paths[0])
        columns = json.loads(self.options.get("columns", "null"))
        return dbf_schema(chosen_fields(header, columns), self.options.get("with_path", "false").lower() == "true")

    def reader(self, schema: T.StructType) -> DbfReader:
        pushes = self.options.get("push_filters", "false").lower() == "true"
        return (FilteringDbfReader if pushes else DbfReader)(dict(self.options), schema)


def register_dbf_source(spark: SparkSession) -> None:
    spark.dataSource.register(DbfDataSource)


def read_dbf(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str = DEFAULT_ENCODING,
    records_per_partition: int = DEFAULT_RECORDS_PER_PARTITION,
    with_path: bool = False,
    allow_truncated: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read dBase files of one layout in one distributed scan (see the module docs)."""
    register_dbf_source(spark)
    return (
        spark.read.format("dbf")
        .option("columns", json.dumps(columns))
        .option("push_filters", spark.conf.get(PUSHDOWN_CONF, "false"))
        .option("paths", json.dumps(list(paths)))
        .option("encoding", encoding)
        .option("records_per_partition", str(records_per_partition))
        .option("with_path", str(with_path).lower())
        .option("allow_truncated", str(allow_truncated).lower())
        .load()
    )


def group_by_layout(paths: Sequence[str]) -> dict[tuple[tuple[str, str], ...], list[str]]:
    """Paths grouped by their field list (name and kind), in the order given.

    Only headers are read. Each group can be read in one scan; field widths
    may differ between the files of a group.
    """
    groups: dict[tuple[tuple[str, str], ...], list[str]] = {}
    for path, (header, _) in zip(paths, read_headers(paths)):
        groups.setdefault(tuple((f.name, f.kind) for f in header.fields), []).append(path)
    return groups
