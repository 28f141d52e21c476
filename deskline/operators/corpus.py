"""Loading a source tree into tables: which files are exported, their manifest and lines.

Rules apply in order and the first that matches gives the reason a file is
dropped: a denied folder anywhere in the path (the file name included), a
denied file name, a denied extension, then a size above 512 KiB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskline.operators.ordering import global_position

# Folder names whose whole subtree is skipped.
DENIED_FOLDERS = (
    "node_modules", ".next", ".nest", "__pycache__", ".git", ".venv", "venv", "env", ".env", "dist",
    "build", "coverage", ".turbo", ".cache", ".idea", ".vscode", "out", "target", ".pytest_cache",
    ".mypy_cache",
)
# File names that are skipped.
DENIED_NAMES = (".DS_Store", "package-lock.json", "pnpm-lock.yaml", "yarn.lock", "Thumbs.db", ".gitignore")
# Lower-cased extensions of binary and asset files that are skipped.
DENIED_EXTENSIONS = (
    ".png", ".jpg", ".jpeg", ".gif", ".webp", ".bmp", ".ico", ".svg",
    ".woff", ".woff2", ".ttf", ".eot", ".otf",
    ".mp4", ".mov", ".avi", ".webm", ".mp3", ".wav",
    ".zip", ".tar", ".gz", ".rar", ".7z",
    ".pdf", ".docx", ".xlsx", ".pptx",
    ".exe", ".dll", ".so", ".dylib", ".bin",
    ".pyc", ".class", ".o",
    ".map", ".lock",
    ".db", ".sqlite", ".sqlite3",
)
MAX_FILE_BYTES = 512 * 1024


def corpus_scan(files: DataFrame) -> DataFrame:
    """Relative path, byte size and UTF-8 text of each file.

    Each maximal ill-formed byte sequence becomes one U+FFFD; valid_utf8
    tells whether any was replaced.  Line ends and a byte-order mark are kept.
    """
    return files.select("path", "length", F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
                        F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"))


def file_extension(name) -> F.Column:
    """Lower-cased text from the last dot of a file name; a leading dot does not start one."""
    return F.lower(F.regexp_extract(name, r"^.+(\.[^.]*)$", 1))


def corpus_filter(files: DataFrame) -> DataFrame:
    """Whether each file is kept, and the first rule that drops it."""
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    folders = F.array(*[F.lit(f) for f in DENIED_FOLDERS])
    reason = (F.when(F.arrays_overlap(parts, folders), F.lit("folder"))
              .when(name.isin(*DENIED_NAMES), F.lit("name"))
              .when(file_extension(name).isin(*DENIED_EXTENSIONS), F.lit("extension"))
              .when(F.col("length") > MAX_FILE_BYTES, F.lit("size")))
    return files.withColumn("skip_reason", reason).withColumn("kept", F.col("skip_reason").isNull())


def kept_files(files: DataFrame) -> DataFrame:
    return corpus_filter(files).where("kept").drop("kept", "skip_reason")


def corpus_manifest(files: DataFrame) -> DataFrame:
    """Kept files in case-insensitive path order, each with an 'a > b > c' header."""
    kept = kept_files(files).select("path", F.regexp_replace("path", "/", " > ").alias("header"))
    return global_position(kept, [F.lower(F.translate("path", "Σİ", "σi")).asc(), F.col("path").asc()])


def corpus_lines(files: DataFrame) -> DataFrame:
    """One row per line of every kept file; empty lines kept, numbered from 1."""
    text = corpus_scan(kept_files(files))
    lines = text.select("path", F.posexplode(F.split(F.col("text"), "\r?\n", -1)).alias("pos", "line"))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line",
                        F.concat(F.lit("["), (F.col("pos") + 1).cast("string"), F.lit("] "), F.col("line"))
                        .alias("numbered"))
