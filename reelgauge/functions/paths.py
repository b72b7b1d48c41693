"""Column expressions for parsing object paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgauge.functions.integers import parse_formatted_integer

VIDEO_MIME_TYPE = "video/mp4"

# Prefix that file managers add to the name of a duplicated file.
COPY_PREFIX = "Copy of "


def is_video(path: Column) -> Column:
    """Check whether the path ends in ``.mp4`` (case-insensitive)."""
    return path.rlike(r"(?i)\.mp4\z")


def extract_batch(path: Column, prefix: str) -> Column:
    """Extract the batch folder directly under ``prefix``, or null if the path is not in such a folder."""
    return F.nullif(
        F.regexp_extract(path, rf"\A{re.escape(prefix)}([^/]+)/", 1), F.lit("")
    )


def video_id_of(path: Column) -> Column:
    """Parse the integer video id from the filename, ignoring the extension and at most one copy prefix."""
    filename = F.substring_index(path, "/", -1)
    return parse_formatted_integer(
        F.regexp_extract(filename, rf"\A(?:{COPY_PREFIX})?([^.]*)\.[^.]*\z", 1)
    )
