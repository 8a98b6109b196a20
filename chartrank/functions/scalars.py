"""Column expressions shared by the ranking, geography, cleaning and search jobs.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation; nothing here runs
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG), used by every great-circle distance.
EARTH_RADIUS_KM = 6371.0088

# A chart has 200 places; the last place scores 0 in the position signal.
CHART_SIZE = 200

# Scale in km of the exponential distance decay.
DISTANCE_SCALE_KM = 2000.0

# Half the Earth's circumference in km: the farthest two points can be apart.
MAX_SURFACE_KM = 20015.0

# The worldwide chart's region value; its streams repeat the markets' streams.
GLOBAL_REGION = "global"

# Word tokens: runs of letters, marks, digits and underscore, which may be
# joined by an apostrophe, a typographic apostrophe or a full stop. The possessive
# repeat keeps long tokens from exhausting the matcher's stack.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*+"

# A decimal number with optional sign, fraction and exponent ("7.8E-4").
# NaN, infinities, blanks and thousands separators do not match.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# A square-bracketed span holding a comma, taken greedily over the whole line.
BRACKET_COMMA_PATTERN = r"(?s)\[.*,.*\]"
BRACKET_COMMA_REPLACEMENT = "(feat)"

# Leading and trailing characters up to U+0020 (blanks, tabs, CR, LF, NUL...).
# \z is the very end of the text; $ would also match before a last U+0085 or U+2028.
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def song_identity(artist: str | Column = "artist", title: str | Column = "track_name") -> tuple[Column, Column]:
    """Artist and title as a song key: both NULL when either is NULL.

    All chart rows with a missing artist or title therefore form one song,
    which still counts in every normalising sum.
    """
    a, t = col_(artist), col_(title)
    missing = a.isNull() | t.isNull()
    return (F.when(missing, F.lit(None).cast("string")).otherwise(a),
            F.when(missing, F.lit(None).cast("string")).otherwise(t))


def song_key(artist: str | Column = "artist", song: str | Column = "song") -> Column:
    """``artist##song``; NULL when either part is NULL (unlike ``concat_ws``)."""
    return F.concat(col_(artist), F.lit("##"), col_(song))


def parse_decimal(text: str | Column) -> Column:
    """Strict text-to-double: NULL for ``ERROR``, ``NaN``, blanks or any other text."""
    t = col_(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def trim_control(text: str | Column) -> Column:
    """Trims leading and trailing characters up to U+0020, tabs and CR included."""
    return F.regexp_replace(col_(text), EDGE_CONTROL_PATTERN, "")


def position_score(mean_position: Column, total: Column, chart_size: int = CHART_SIZE) -> Column:
    """``(chart_size - mean) / total``."""
    return F.try_divide(F.lit(float(chart_size)) - mean_position, total)


def share_of_total(value: Column, total: Column) -> Column:
    """``value / total``; NULL when the total is 0 or NULL."""
    return F.when(total != 0, value / total)


def exp_decay(distance_km: Column, scale_km: float = DISTANCE_SCALE_KM) -> Column:
    return F.exp(-distance_km / F.lit(float(scale_km)))


def linear_decay(distance_km: Column, max_km: float = MAX_SURFACE_KM) -> Column:
    """``max(0, 1 - d / max_km)``; NULL stays NULL (``greatest`` would skip it)."""
    return F.when(distance_km.isNotNull(), F.greatest(F.lit(0.0), F.lit(1.0) - distance_km / F.lit(float(max_km))))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points in degrees.

    The ``asin`` argument is capped at 1 with ``when``: ``least`` would skip a
    NULL and turn a missing coordinate into half the Earth.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(capped)


def fold_case(text: str | Column) -> Column:
    """Lower-cases text; dotted capital I and capital sigma map to plain i and sigma first."""
    return F.lower(F.translate(col_(text), "İΣ", "iσ"))


def tokens(text: str | Column) -> Column:
    """Lower-case word tokens of a text, in order, repeats kept."""
    return F.regexp_extract_all(fold_case(text), F.lit(TOKEN_PATTERN), 0)


def line_region(value: str | Column) -> Column:
    """Text after a raw CSV line's last comma (the whole line without one)."""
    return F.substring_index(col_(value), ",", -1)


def has_bracket_comma(value: str | Column) -> Column:
    return col_(value).rlike(BRACKET_COMMA_PATTERN)


def collapse_bracket_commas(value: str | Column) -> Column:
    """Replaces a bracketed span holding a comma with ``(feat)``, greedily."""
    return F.regexp_replace(col_(value), BRACKET_COMMA_PATTERN, BRACKET_COMMA_REPLACEMENT)


def strip_quoted_commas(value: str | Column) -> Column:
    """Deletes the commas inside double quotes: every odd segment between quote characters."""
    parts = F.split(col_(value), '"', -1)
    cleaned = F.transform(parts, lambda seg, i: F.when(i % 2 == 1, F.replace(seg, F.lit(","), F.lit(""))).otherwise(seg))
    return F.array_join(cleaned, '"')


def fail_on_unwritable(value: Column, what: str) -> Column:
    """Passes ``value`` through, failing the job if it holds a tab or a line break."""
    return F.when(value.rlike("[\t\n\r]"), F.raise_error(F.lit(f"{what} holds a tab or line break"))).otherwise(value)


def double_text(value: Column) -> Column:
    """A double as text that parses back to the same double (``9.99E-4`` style)."""
    return value.cast("string")
