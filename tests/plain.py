"""Plain Python helpers for tests that work a job's rules out row by row."""

from __future__ import annotations

import unicodedata


def fold(text):
    """Ignoring case and accents; white space counts."""
    return None if text is None else "".join(c for c in unicodedata.normalize("NFD", str(text).casefold()) if not unicodedata.combining(c))


def tidy(status):
    """A status trimmed and in capitals."""
    return None if status is None else status.strip(" ").upper()


def published_version(spark, job):
    """The newest folder that a job of this session has published in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{spark.sparkContext.getCheckpointDir().rsplit('/', 1)[0]}/staffline/{job}")
    runs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return max((run.getModificationTime(), run.getPath().toString()) for run in runs)[1]
