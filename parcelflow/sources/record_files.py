"""Loose record files in storage, read into the one-row-per-line layout.

Files are read whole with the ``binaryFile`` source (one row per file, at
any depth below the root), so every line keeps its raw bytes (invalid UTF-8
stays detectable) and its 1-based position in the file.  The result has the
columns of the line table the loads consume: line_id, source_year,
file_path, line_no, line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the binaryFile source (a stream must declare them).
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
# Record files end in .dat in any case.
DATA_FILE_GLOB = "*.[dD][aA][tT]"
# The year folder of a file: the first four-digit folder name in its path.
YEAR_FOLDER = r"/([0-9]{4})/"


def read_record_files(spark: SparkSession, root: str, glob: str = DATA_FILE_GLOB,
                      year_folder: str = YEAR_FOLDER) -> DataFrame:
    """Lines of every record file below ``root`` (CR, LF or CRLF line ends).

    ``file_path`` is the path relative to ``root``; ``source_year`` comes from
    the year folder; ``line_id`` is a 64-bit hash of path and line number.
    A file is split into lines on the executors with column functions only.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    return files_to_lines(files, root, year_folder)


def stream_record_files(spark: SparkSession, root: str, glob: str = DATA_FILE_GLOB,
                        year_folder: str = YEAR_FOLDER,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Record files arriving below ``root``, as a stream of whole files split into lines.

    Each file arrives in one micro-batch with all its lines, which is what the
    streaming loads need to judge a file whole.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return files_to_lines(reader.load(root), root, year_folder)


def files_to_lines(files: DataFrame, root: str, year_folder: str = YEAR_FOLDER) -> DataFrame:
    """Split ``binaryFile`` rows (path, content) into the line layout."""
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split(":", 1)[-1]), "")
    # ISO-8859-1 maps every byte to one character, so splitting the decoded text
    # on CR/LF and encoding each piece back gives the raw bytes of every line
    # (UTF-8 never uses the CR or LF byte inside a multi-byte character).
    text = F.decode(F.col("content"), "ISO-8859-1")
    body = F.regexp_replace(text, r"(\r\n|\r|\n)$", "")
    parts = F.split(body, r"\r\n|\r|\n", -1)
    lines = files.select(rel.alias("file_path"), F.posexplode(parts).alias("pos", "text"))
    return lines.select(
        F.xxhash64(F.col("file_path"), F.col("pos")).alias("line_id"),
        F.regexp_extract(F.concat(F.lit("/"), F.col("file_path")), year_folder, 1)
        .try_cast("int").alias("source_year"),
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.encode(F.col("text"), "ISO-8859-1").alias("line"))


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in text)
