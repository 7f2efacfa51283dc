"""Event-time cleaning and report labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.functions.times import parse_iso_utc, parse_iso_wall_clock

# Report label layouts (UTC, English names), name -> Spark datetime pattern.
LABEL_FORMATS = {
    "day_label": "dd-MM-yyyy",
    "smtp_label": "EEE, dd MMM yyyy HH:mm:ss '+0000'",
    "iso_date": "yyyy-MM-dd",
    "short_label": "MMM dd yy HH:mm",
    "us_label": "MM/dd/yy HH:mm",
}


def normalize_event_times(df: DataFrame, time: str = "time") -> DataFrame:
    """Add ``time_ts`` (UTC instant) and ``epoch_ms``; malformed text gives null."""
    ts = parse_iso_utc(time)
    return df.withColumn("time_ts", ts).withColumn("epoch_ms", F.unix_millis("time_ts"))


def label_event_times(df: DataFrame, time: str = "time",
                      formats: dict[str, str] | None = None) -> DataFrame:
    """Rows with a parsable time, with one UTC label column per format."""
    wall = parse_iso_wall_clock(time)
    parsed = df.withColumn("_wall", wall).where(F.col("_wall").isNotNull())
    for name, pattern in (formats or LABEL_FORMATS).items():
        parsed = parsed.withColumn(name, F.date_format("_wall", pattern))
    return parsed.drop("_wall")
