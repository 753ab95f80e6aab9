"""Reading a named sheet from many spreadsheet (.xlsx) exports in parallel.

Files are listed with Spark's ``binaryFile`` source and each workbook is parsed inside a
task (``mapInPandas``) with the standard library's zip and XML readers: shared and
inline strings, booleans, numbers, sparse cells and date serial numbers are handled.
The first row holds the headers, which are normalised to column names and matched to
the target schema; cells are then cast to the schema's types by Spark. One workbook is
one task, so large exports should arrive as many workbooks (or as Parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.sources.headers import normalize_name

SOURCE_FILE = "_arquivo"


# Rows handed to Spark at a time, so that a large sheet is never held whole as rows.
BLOCK_ROWS = 10_000


def _sheet_reader(sheet: str, columns: list[str], temporal: list[str]):
    # Nested functions travel to executors whole, so they need no copy of this library.
    normalize = normalize_name
    block_rows = BLOCK_ROWS

    def read(batches):
        import datetime as dt
        import io
        import re
        import zipfile
        import xml.etree.ElementTree as ET

        import pandas as pd

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel_id = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
        number = re.compile(r"-?\d+(\.\d+)?")
        escaped = re.compile(r"_x([0-9A-Fa-f]{4})_")  # how spreadsheets write control characters

        def text_of(node):
            text = "".join(t.text or "" for t in node.iter(main + "t"))
            return escaped.sub(lambda m: chr(int(m.group(1), 16)), text)

        def column(ref):
            n = 0
            for ch in ref.rstrip("0123456789"):
                n = n * 26 + ord(ch.upper()) - 64
            return n

        def value(cell, shared):
            kind, v = cell.get("t"), cell.find(main + "v")
            if kind == "inlineStr":
                return text_of(cell.find(main + "is")) or None
            if v is None or not v.text:
                return None
            if kind == "s":
                return shared[int(v.text)] or None
            if kind == "b":
                return "true" if v.text == "1" else "false"
            return v.text

        def as_time(text):
            if text is None or not number.fullmatch(text):
                return text
            return (dt.datetime(1899, 12, 30) + dt.timedelta(days=float(text))).isoformat(sep=" ")

        def sheet_part(book, path):
            sheets = ET.fromstring(book.read("xl/workbook.xml")).iter(main + "sheet")
            wanted = [s.get(rel_id) for s in sheets if s.get("name") == sheet]
            if not wanted:
                raise ValueError(f"workbook {path} has no sheet {sheet!r}")
            links = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
            target = next(r.get("Target") for r in links if r.get("Id") == wanted[0]).lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"

        def records(path, content):
            with zipfile.ZipFile(io.BytesIO(content)) as book:
                shared = []
                if "xl/sharedStrings.xml" in book.namelist():
                    shared = [text_of(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(main + "si")]
                names = None
                with book.open(sheet_part(book, path)) as part:
                    for _, row in ET.iterparse(part):
                        if row.tag != main + "row":
                            continue
                        cells = {column(c.get("r")): value(c, shared) for c in row.iter(main + "c")}
                        row.clear()
                        if names is None:
                            names = {i: normalize(h or "") for i, h in cells.items()}
                            if "" in names.values() or len(set(names.values())) < len(names):
                                raise ValueError(f"sheet {sheet!r} of {path} has empty or repeated column names: "
                                                 f"{list(cells.values())}")
                            continue
                        rec = {names[i]: v for i, v in cells.items() if i in names}
                        yield [as_time(rec.get(c)) if c in temporal else rec.get(c) for c in columns] + [path]

        for pdf in batches:
            block = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for rec in records(path, content):
                    block.append(rec)
                    if len(block) == block_rows:
                        yield pd.DataFrame(block, columns=columns + ["_arquivo"], dtype=object)
                        block = []
            yield pd.DataFrame(block, columns=columns + ["_arquivo"], dtype=object)

    return read


def read_sheet(spark: SparkSession, paths: str, sheet: str, schema: T.StructType) -> DataFrame:
    """The rows of sheet ``sheet`` in every workbook matching ``paths``, typed by ``schema``.

    Headers are matched to the schema after normalisation; columns missing from a
    workbook and empty cells are NULL. ``_arquivo`` names the workbook each row came from.
    A workbook without the sheet, or with an empty or repeated column name, stops the job.
    """
    columns = schema.fieldNames()
    temporal = [f.name for f in schema.fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType, T.DateType))]
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in columns + [SOURCE_FILE]])
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    cells = files.mapInPandas(_sheet_reader(sheet, columns, temporal), schema=text_schema)
    return cells.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], SOURCE_FILE)
