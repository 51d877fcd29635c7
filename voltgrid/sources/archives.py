"""Monthly market archives read straight from zip files.

``binaryFile`` lists and loads the archives across the cluster; each task
opens its archives with :mod:`zipfile` inside ``mapInPandas`` and emits the
report lines of every ``.csv``/``.CSV`` member, so the report parsers can
run on them unchanged.  An archive that cannot be opened, or has a member
that cannot be read, gives one reject row and no lines.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.session import ship_package

_UNREADABLE = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, NotImplementedError, RuntimeError)
_ROW = "archive string, file_name string, line_no int, line string, error string"


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            archive = path.rsplit("/", 1)[-1]
            found = []
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in zf.namelist():
                        name = member.rsplit("/", 1)[-1]
                        if not (name.endswith(".csv") or name.endswith(".CSV")):
                            continue
                        text = zf.read(member).decode("utf-8", errors="replace")
                        # Split on LF only, so a CRLF line keeps its carriage return.
                        lines = text.split("\n")
                        if lines and lines[-1] == "":
                            lines = lines[:-1]
                        found += [(archive, name, i + 1, s, None) for i, s in enumerate(lines)]
            except _UNREADABLE as exc:
                found = [(archive, None, None, None, f"{type(exc).__name__}: {exc}")]
            out += found
        yield pd.DataFrame(out, columns=["archive", "file_name", "line_no", "line", "error"])


def read_zipped_reports(spark: SparkSession, folder: str, glob: str = "*.zip") -> tuple[DataFrame, DataFrame]:
    """Report lines of every archive in ``folder``, and the archives that could not be read."""
    ship_package(spark)
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    rows = raw.mapInPandas(_unzip, _ROW)
    lines = rows.filter(F.col("error").isNull()).select("file_name", "line_no", "line")
    rejects = rows.filter(F.col("error").isNotNull()).select("archive", "error")
    return lines, rejects
