"""Write Excel workbooks on the executors.

Rows are repartitioned by workbook, whose size is bounded by the XLSX format, and sorted within each
partition. Each task renders Arrow batches as sheet XML and streams them into the ZIP container.
"""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    least,
    lit,
    octet_length,
    regexp_count,
    struct,
    url_encode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField

from countyloom.operators.layout import quoted
from countyloom.sinks.files import whole_file
from countyloom.workspace import checkpoint, get_shuffle_partitions

Summary = Mapping[str, tuple[str, str]]

# Excel limits: data rows per sheet (excluding the header) and characters per cell.
MAX_SHEET_ROWS = 1_048_575
MAX_CELL_CHARS = 32_767

_FORBIDDEN_IN_XML = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"
# XML parsers would turn a bare carriage return into a line feed.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_TEXT_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"
_RENDER_BATCH_ROWS = 2_048

# Older spreadsheet programs cannot open ZIP64, and it must be enabled before a sheet is written.
# Use it only for sheets whose XML may exceed the standard ZIP size limit.
_PLAIN_ZIP_BYTES = zipfile.ZIP64_LIMIT - 1024 * 1024

# Static parts of a single-sheet XLSX package.
_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMAS = "http://schemas.openxmlformats.org"
_SPREADSHEET = f"{_SCHEMAS}/spreadsheetml/2006/main"
_RELATION = f"{_SCHEMAS}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_SHEET_PART = "xl/worksheets/sheet1.xml"
_CONTENT_TYPES = f"""<Types xmlns="{_SCHEMAS}/package/2006/content-types">
<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml"
 ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>
<Override PartName="/{_SHEET_PART}"
 ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/>
</Types>"""
_RELATIONSHIP = f"""<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELATION}/{{kind}}" Target="{{target}}"/>
</Relationships>"""
_WORKBOOK = f"""<workbook xmlns="{_SPREADSHEET}" xmlns:r="{_RELATION}">
<sheets><sheet name={{name}} sheetId="1" r:id="rId1"/></sheets>
</workbook>"""


def write_workbook(
    uri: str,
    sheet_name: str,
    headings: Iterable[str],
    row_chunks: Iterable[bytes] = (),
    zip64: bool = False,
) -> None:
    """Write a single-sheet workbook from column headings and chunks of row XML."""
    parts = {
        "[Content_Types].xml": _CONTENT_TYPES,
        "_rels/.rels": _RELATIONSHIP.format(
            kind="officeDocument", target="xl/workbook.xml"
        ),
        "xl/workbook.xml": _WORKBOOK.format(name=quoteattr(sheet_name)),
        "xl/_rels/workbook.xml.rels": _RELATIONSHIP.format(
            kind="worksheet", target=_SHEET_PART.removeprefix("xl/")
        ),
    }
    header = "".join(_TEXT_START + escape(text) + _TEXT_END for text in headings)
    prefix = f'{_XML}<worksheet xmlns="{_SPREADSHEET}"><sheetData><row r="1">{header}</row>'.encode()
    with (
        whole_file(uri) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package,
    ):
        for part, content in parts.items():
            package.writestr(part, _XML + content)
        with package.open(_SHEET_PART, "w", force_zip64=zip64) as sheet:
            sheet.writelines(chain([prefix], row_chunks, [b"</sheetData></worksheet>"]))


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _cells(column: pa.Array) -> tuple[pa.Array, int]:
    """Return a column's cell XML and text character count, rendering each distinct value once."""
    encoded = column.dictionary_encode()
    values = encoded.dictionary.cast(pa.string())
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        cells = _concat("<c><v>", values, "</v></c>")
        char_count = 0
    else:
        text = pc.replace_substring_regex(values, _FORBIDDEN_IN_XML, "")
        text = pc.utf8_slice_codeunits(text, 0, MAX_CELL_CHARS)
        char_count = pc.sum(
            pc.utf8_length(text).take(encoded.indices), min_count=0
        ).as_py()
        # Escape the leading underscore so Excel does not decode a literal `_x0041_` as "A".
        text = pc.replace_substring_regex(text, "_(x[0-9A-Fa-f]{4}_)", r"_x005F_\1")
        for character, entity in _ESCAPES.items():
            text = pc.replace_substring(text, character, entity)
        cells = _concat(_TEXT_START, text, _TEXT_END)
    return cells.take(encoded.indices).fill_null("<c/>"), char_count


def _split_by_workbook(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        ends = runs.run_ends.to_pylist()
        for path, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            for offset in range(start, end, _RENDER_BATCH_ROWS):
                yield path, batch.slice(offset, min(_RENDER_BATCH_ROWS, end - offset))


def _render_rows(batch: pa.RecordBatch, summary: Summary) -> tuple[bytes, dict]:
    """Return the sheet XML and partial manifest entry for a batch of one workbook's rows."""
    cells, char_counts = zip(*map(_cells, batch["_cells"].flatten()))
    row_xml = _concat(
        '<row r="', batch["_line"].cast(pa.string()), '">', *cells, "</row>"
    )
    (entry,) = batch.drop_columns("_cells").slice(0, 1).to_pylist()
    entry |= {"data_rows": len(batch), "text_chars": sum(char_counts)}
    for name, (agg_func, column) in summary.items():
        entry[name] = pc.call_function(agg_func, [batch[column]]).as_py()
    return b"".join(row_xml.cast(pa.binary()).to_pylist()), entry


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    sheet_name: str,
    headings: Sequence[str],
    summary: Summary,
    manifest: pa.Schema,
    oversized: Collection[str],
) -> Iterator[pa.RecordBatch]:
    partial_entries = []

    def render_chunks(chunks: Iterator[tuple[str, pa.RecordBatch]]) -> Iterator[bytes]:
        for _, batch in chunks:
            xml, entry = _render_rows(batch, summary)
            partial_entries.append(entry)
            yield xml

    for path, chunks in groupby(
        _split_by_workbook(batches), key=lambda chunk: chunk[0]
    ):
        write_workbook(
            path, sheet_name, headings, render_chunks(chunks), path in oversized
        )
    yield pa.RecordBatch.from_pylist(partial_entries, manifest)


def _find_oversized_workbooks(df: DataFrame, fields: Sequence[StructField]) -> set[str]:
    """Return the paths of workbooks that may need ZIP64 (at most one per 2 GB of XML)."""
    text_cols = [
        coalesce(quoted(f.name), lit("")) for f in fields if f.dataType == StringType()
    ]
    markup_bytes = len('<row r="1048576"></row>') + len(fields) * len(
        _TEXT_START + _TEXT_END
    )

    def find_oversized(size_fn: Callable[[Column], Column]) -> set[str]:
        size = F.sum(
            sum(map(size_fn, text_cols), lit(markup_bytes).cast("long"))
        ).alias("size")
        oversized_df = (
            df.groupBy("file_path").agg(size).where(f"size > {_PLAIN_ZIP_BYTES}")
        )
        return {row.file_path for row in oversized_df.collect()}

    def escaped_size(text: Column) -> Column:
        escape_count = regexp_count(text, lit(f"[{''.join(_ESCAPES)}]|_x"))
        return least(octet_length(text) + 6 * escape_count, lit(5 * MAX_CELL_CHARS))

    # Counting escapes is expensive, so skip it if all sheets fit even with every byte escaped.
    return find_oversized(lambda text: 5 * octet_length(text)) and find_oversized(
        escaped_size
    )


def write_workbooks(
    df: DataFrame,
    folder: str,
    sheet_name: str,
    headers: Mapping[str, str],
    row_number_col: str,
    group_cols: Sequence[str] = (),
    summary: Summary | None = None,
    sheet_rows: int = MAX_SHEET_ROWS,
    widen: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write a sequence of workbooks for each group in `group_cols` and return their manifest.

    `folder` is an absolute path or a URI. `headers` maps the output columns to their headings.
    `row_number_col` is the 1-based row number within a group; each workbook holds up to
    `sheet_rows` rows. Numbers become numeric cells. All other values are written as text, never as
    formulas, with invalid XML characters removed and length truncated to the cell limit. `widen`
    may add columns after the shuffle, but must preserve partitioning and row order, as a broadcast
    join does.

    The manifest contains the group columns, `book_no`, `file_path`, `data_rows`, `text_chars` and
    one column per `summary` entry. Entries have the form `name: (agg_func, column)`, where
    `agg_func` is `min`, `max` or `sum`.
    """
    summary = summary or {}
    labels = [url_encode(col(name).cast("string")) for name in group_cols]
    file_name = concat_ws(
        "-", lit(sheet_name), *labels, format_string("%04d", "book_no")
    )
    assigned_df = df.selectExpr(
        "*",
        f"int(({row_number_col} - 1) DIV {sheet_rows} + 1) AS book_no",
        f"pmod({row_number_col} - 1, {sheet_rows}) + 2 AS _line",
    ).withColumn("file_path", concat(lit(f"{folder}/"), file_name, lit(".xlsx")))

    workbook_keys = [*group_cols, "book_no", "file_path"]
    summary_cols = sorted(
        {column for _, column in summary.values()} - set(workbook_keys)
    )
    partitioned_df = assigned_df.repartition(
        get_shuffle_partitions(df), *group_cols, "book_no"
    )
    partitioned_df = widen(
        checkpoint(partitioned_df.sortWithinPartitions(*group_cols, "book_no", "_line"))
    )
    cells = struct(*map(quoted, headers)).alias("_cells")
    sorted_df = partitioned_df.select(*workbook_keys, *summary_cols, "_line", cells)
    metrics = {"data_rows": ("sum", "0L"), "text_chars": ("sum", "0L"), **summary}
    template_df = sorted_df.selectExpr(
        *workbook_keys, *(f"{expr} AS {name}" for name, (_, expr) in metrics.items())
    )
    write = partial(
        _write_partition,
        sheet_name=sheet_name,
        headings=list(headers.values()),
        summary=summary,
        manifest=to_arrow_schema(template_df.schema),
        oversized=_find_oversized_workbooks(
            partitioned_df, [partitioned_df.schema[name] for name in headers]
        ),
    )
    partial_entries_df = sorted_df.mapInArrow(write, template_df.schema)
    agg_exprs = (
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in metrics.items()
    )
    return checkpoint(partial_entries_df.groupBy(*workbook_keys).agg(*agg_exprs))
