"""How much text Spark hands to Python at a time."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Enough for the hashing steps to be efficient, and little beside an executor's memory.
MOST_BYTES = 8 << 20
#: Spark's units of size; a size without a letter is in bytes.
UNITS = {"": 1, "b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40, "p": 1 << 50}


def size_in_bytes(size: str) -> int:
    """A size as Spark's settings state it, such as ``67108864b`` or ``64m``."""
    number, unit = re.fullmatch(r"\s*([0-9]+)\s*([bkmgtp]?)b?\s*", size.lower()).groups()
    return int(number) * UNITS[unit]


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same table, after limiting its session's Arrow batches to MOST_BYTES.

    By default Spark sends up to 64 MB at once. With several columns of text or several
    tasks in an executor, that takes more memory than Spark sets aside for Python. A
    lower limit that the session already has stays.
    """
    conf = texts.sparkSession.conf
    if size_in_bytes(conf.get(BATCH_SIZE)) > MOST_BYTES:
        conf.set(BATCH_SIZE, f"{MOST_BYTES}b")
    return texts
