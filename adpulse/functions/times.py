"""Event times of the log: text that is exactly 'YYYY-MM-DD HH:MM:SS' and a real time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.parsing import whole

MOMENT_TEXT = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def moment(text: Column) -> Column:
    """The time that ``text`` states, without a time zone; NULL for any other text and for times that do not exist."""
    return F.when(text.rlike(whole(MOMENT_TEXT)), text.try_cast("timestamp_ntz"))


def moment_sql(text: str) -> str:
    """The same as a DuckDB SQL expression."""
    return f"CASE WHEN regexp_full_match({text}, '{MOMENT_TEXT}') THEN TRY_CAST({text} AS TIMESTAMP) END"
