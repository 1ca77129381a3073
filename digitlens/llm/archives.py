"""Read WARC files into a DataFrame of records without loading whole files into memory.

Spark decompresses each file as a stream and splits it on the record separator. A payload can also
contain that separator, so fragments are reassembled until each record reaches its Content-Length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from digitlens.llm.texts import CHUNK_BYTES, limit_arrow_batch_size

_MAGIC = b"WARC/"
_EMPTY_LINE = b"\r\n\r\n"
_SEPARATOR = _EMPTY_LINE + _MAGIC
# Does not match a length of 0: an empty record is complete even if the writer omitted a line break.
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\ncontent-length:[ \t]*0*([1-9]\d{0,17})")


def _assemble_records(fragments: Iterator[bytes]) -> Iterator[bytearray]:
    """Reassemble WARC records from consecutive fragments of one file."""
    for fragment in fragments:
        record = bytearray(_MAGIC + fragment.removeprefix(_MAGIC))
        header = record.partition(_EMPTY_LINE)[0]
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        expected_length = (
            len(header) + len(_EMPTY_LINE) + int(length_match[1]) if length_match else 0
        )
        while (
            len(record) < expected_length
            and (next_fragment := next(fragments, None)) is not None
        ):
            record += _SEPARATOR + next_fragment
        yield record


def _reassemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, buffered_bytes = [], 0
    for (file_path, _), split_rows in groupby(
        rows, itemgetter("file_path", "file_block_start")
    ):
        for record in _assemble_records(map(itemgetter("piece"), split_rows)):
            buffer.append({"file": file_path, "record": record})
            buffered_bytes += len(record)
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` or ``.warc`` files at ``path`` into ``file`` and ``record`` columns.

    The result can be passed to ``warc.parse_records``. No shuffle is needed. An empty file yields
    no rows, and a truncated file yields a partial last record.

    A compressed file is read by a single task. A large uncompressed file is split across tasks; if
    a record that embeds another record spans a split boundary, it is returned as multiple rows, the
    first of which is truncated.
    """
    limit_arrow_batch_size(spark)
    fragments = spark.read.text(path, lineSep=_SEPARATOR.decode()).selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value) AS piece"
    )
    return fragments.mapInArrow(_reassemble_batches, "file string, record binary")
