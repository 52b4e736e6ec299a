"""Scalar expressions over report values: scores, dates and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed date text accepted as a kick-off time: ISO local date and time.
KICKOFF_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
KICKOFF_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_present(score) -> Column:
    """True when a landed DOUBLE score is neither NULL nor NaN."""
    s = _col(score)
    return s.isNotNull() & ~F.isnan(s)


def clean_score(score) -> Column:
    """Landed DOUBLE score with NaN turned into NULL, still DOUBLE."""
    s = _col(score)
    return F.when(score_present(s), s).cast("double")


def score_int(score) -> Column:
    """Landed DOUBLE score as INT; NULL and NaN both become NULL."""
    s = _col(score)
    return F.when(score_present(s), s.cast("int"))


def kickoff_local(text) -> Column:
    """Date text ``yyyy-MM-ddTHH:mm:ss`` as a local TIMESTAMP_NTZ, else NULL.

    Text of another form, or naming no real calendar time, gives NULL; no
    time zone is applied.
    """
    t = _col(text)
    return F.when(t.rlike(KICKOFF_PATTERN), t.try_cast("timestamp_ntz"))


def kickoff_utc(text) -> Column:
    """Date text ``yyyy-MM-ddTHH:mm:ss`` read as UTC, as an instant (TIMESTAMP).

    The zone is spelled out in the parsed text, so the result does not depend
    on the session time zone.
    """
    t = _col(text)
    return F.when(
        t.rlike(KICKOFF_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(KICKOFF_FORMAT + "X")),
    )


def hours_between(later, earlier) -> Column:
    """Signed hours from instant ``earlier`` to instant ``later`` (DOUBLE)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3.6e9)


def season_label(season) -> Column:
    """Season label: the start year, '-', and the last two digits of the next year."""
    s = _col(season)
    return F.concat(
        s.cast("string"), F.lit("-"), F.lpad(F.pmod(s + 1, F.lit(100)).cast("string"), 2, "0")
    )
