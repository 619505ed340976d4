"""Tests for the per-task cost of decoding a workbook. The decoder runs in-process so that it can be profiled."""

import io
import sys
import zipfile
from collections import Counter
from unittest.mock import MagicMock

import pyarrow as pa

from formloom.sources.workbooks import _decode_workbooks

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def make_workbook_with_archive(rows):
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    row_xmls = (
        "".join(cell_template.format(text) if text else "<c/>" for text in row)
        for row in rows
    )
    sheet_xml = f"<worksheet {MAIN_XMLNS}><sheetData>{''.join(f'<row>{row_xml}</row>' for row_xml in row_xmls)}</sheetData></worksheet>"
    sheet_entries = '<sheet name="Data" r:id="a"/><sheet name="Archive" r:id="b"/>'
    relationships = "".join(
        f'<Relationship Id="{name}" Target="{name}.xml"/>' for name in "ab"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as file:
        file.writestr(
            "xl/workbook.xml",
            f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}><sheets>{sheet_entries}</sheets></workbook>",
        )
        file.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        for name in "ab":
            file.writestr(f"xl/{name}.xml", sheet_xml)
    return pa.record_batch({"path": ["book.xlsx"], "content": [buffer.getvalue()]})


def test_decodes_large_sparse_sheet_without_per_cell_function_calls():
    rows = [
        [f"é{row}" if col % 20 == 0 else None for col in range(60)]
        for row in range(2000)
    ]
    mock_files_df = MagicMock()
    workbook_batch = make_workbook_with_archive(rows)
    event_counts = Counter()
    mock_files_df.sparkSession.sparkContext.defaultParallelism = 1
    _decode_workbooks(mock_files_df, ["Data"], header_row=1)
    decode, _ = mock_files_df.select().repartition().mapInArrow.call_args.args

    sys.setprofile(
        lambda frame, event, _: event_counts.__setitem__(
            event, event_counts.get(event, 0) + 1
        )
    )
    try:
        batches = list(decode([workbook_batch]))
    finally:
        sys.setprofile(None)

    actual = pa.Table.from_batches(batches)
    assert actual["cells"].drop_null().to_pylist() == rows
    assert actual["row_count"].drop_null().to_pylist() == [len(rows) - 1] * 2
    assert event_counts["call"] < sum(map(len, rows)) / 2
