"""Time expressions: strict UTC parsing and calendar parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


def parse_utc(c) -> Column:
    """Parse 'yyyy-MM-dd HH:mm[:ss]' as UTC; NULL for any other shape or an impossible date.

    The shape test comes first because a plain cast accepts '2026' or reads
    '10:30' as today.  The session time zone must be UTC.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_SHAPE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm[:ss]")))


def day_of_week_sunday0(ts) -> Column:
    """Day of week with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(ts) - 1).cast("int")
