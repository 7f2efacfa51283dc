"""Time parsing for view logs written as ISO-8601 UTC text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout: date, 'T', time, optional '.mmm', then 'Z'.
_ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z\z"


def parse_iso_utc(c: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.SSS]Z`` text into a timestamp.

    Anything else - other layouts, numeric offsets, impossible calendar
    dates such as 30 February, digits only, null - gives null.  The zone is
    read from the text (``Z``), so the result does not depend on the session
    time zone.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSS]X"))
    return F.when(c.rlike(_ISO_Z), parsed)


def parse_iso_wall_clock(c: Column | str) -> Column:
    """The date and time as written in such text, as ``timestamp_ntz``; anything else gives null.

    Formatting this value gives UTC labels whatever the session zone is, also in
    the hour that a zone repeats when its clocks go back.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_ISO_Z), F.rtrim(c, F.lit("Z")).try_cast("timestamp_ntz"))
