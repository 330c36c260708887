"""Scalar column expressions of the catalog.

Each function takes and returns ``Column`` objects built only from Spark's
built-in functions, so they run inside whole-stage code generation and behave
the same with ANSI mode on and in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Filter names written by capture programs and their short forms (exact,
# case-sensitive; any other spelling passes through unchanged).
FILTER_ALIASES = [
    ("Red", "R"),
    ("Green", "G"),
    ("Blue", "B"),
    ("Lum", "L"),
    ("Sii", "SII"),
    ("Oiii", "OIII"),
]

# Text that marks an absent FILTER card, a failed equipment lookup and an
# empty part of a library path.
NO_FILTER = "<none>"
UNKNOWN = "<unknown>"
NONE_TOKEN = "_none_"

# The observing night starts at noon: subtract this many hours before taking
# the month of a frame.
NIGHT_SHIFT_HOURS = 12

# Arcminutes of field per (micrometre pixel x pixels / millimetre focal length),
# as the image-scale report has always used it.
FOV_FACTOR = 3.460


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_filter(col) -> Column:
    """Short form of a filter name; other values, and NULL, pass unchanged."""
    c = _c(col)
    expr = None
    for long_name, short in FILTER_ALIASES:
        expr = (F.when(c == long_name, F.lit(short)) if expr is None
                else expr.when(c == long_name, F.lit(short)))
    return expr.otherwise(c)


NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([Ee][+-]?[0-9]+)?$"


def to_double(col) -> Column:
    """Header number text as a double: a Fortran ``D`` exponent reads as ``E``;
    anything unparsable gives NULL."""
    c = F.trim(_c(col))
    fixed = F.regexp_replace(c, r"(?<=[0-9.])[Dd](?=[+-]?[0-9])", "E")
    return F.when(fixed.rlike(NUMBER), fixed).try_cast("double")


def to_long(col) -> Column:
    """Header number text as a whole number, read through double (``4656.0`` works)."""
    d = to_double(col)
    return F.when(d.between(-9.2e18, 9.2e18), d).try_cast("bigint")


def unbinned_width(x, binning) -> Column:
    """Sensor width in unbinned pixels: ``x`` times binning, binning 1 when NULL."""
    return _c(x) * F.coalesce(_c(binning), F.lit(1).cast("bigint"))


ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def parse_obs_date(text) -> Column:
    """ISO-8601 date-time text without zone (optional fraction) as timestamp_ntz; else NULL."""
    t = F.trim(_c(text))
    return F.when(t.rlike(ISO_DATETIME), t.try_cast("timestamp_ntz"))


def whole_seconds_text(ts) -> Column:
    """A timestamp truncated to whole seconds, as ``YYYY-MM-DDTHH:MM:SS``; NULL for none."""
    t = _c(ts)
    return F.when(t.isNotNull(), F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t)))


def session_month(ts) -> Column:
    """Month of the observing night: the timestamp minus 12 hours, as ``YYYY-MM``."""
    shifted = _c(ts) - F.expr(f"INTERVAL {NIGHT_SHIFT_HOURS} HOURS")
    return F.when(_c(ts).isNotNull(),
                  F.format_string("%04d-%02d", F.year(shifted), F.month(shifted)))


def session_night(ts) -> Column:
    """Calendar date of the observing night (timestamp minus 12 hours)."""
    return F.to_date(_c(ts) - F.expr(f"INTERVAL {NIGHT_SHIFT_HOURS} HOURS"))


def obs_day(ts) -> Column:
    """Calendar date of a timestamp_ntz, with no shift and no zone conversion."""
    return F.to_date(_c(ts))


def tel_token(col) -> Column:
    """Telescope as a folder name: NULL, empty and ``<none>`` become ``_none_``."""
    c = _c(col)
    return F.when(c.isNull() | (c == "") | (c == NO_FILTER), F.lit(NONE_TOKEN)).otherwise(c)


def filter_token(col) -> Column:
    """Filter as a folder name: ``<none>`` and NULL become ``_none_``."""
    c = _c(col)
    return F.when(c.isNull() | (c == NO_FILTER), F.lit(NONE_TOKEN)).otherwise(c)


def library_name(id_col, file_col) -> Column:
    """``<id padded to at least six digits>_<name>``; never truncates a longer id.
    NULL when the id or the name is NULL."""
    i, f = _c(id_col), _c(file_col)
    return F.when(i.isNotNull() & f.isNotNull(), F.format_string("%06d_%s", i, f))


def field_of_view(pixel_size, resolution, focal_length) -> Column:
    """Arcminutes across one axis, rounded half away from zero; NULL for a zero
    or NULL focal length or a NULL pixel size."""
    num = _c(pixel_size) * _c(resolution) * F.lit(FOV_FACTOR)
    fl = _c(focal_length)
    return F.round(F.when(fl != 0, num / fl), 0)


def sidecar_name(file_col) -> Column:
    """Solver sidecar name: everything from the last '.' becomes ``.wcs``."""
    c = _c(file_col)
    return F.when(c.contains("."), F.regexp_replace(c, r"\.[^.]*$", ".wcs")).otherwise(
        F.concat(c, F.lit(".wcs")))


def content_hash(content) -> Column:
    """Lowercase hexadecimal MD5 of all bytes."""
    return F.md5(_c(content))


def normalized_frame_type(col) -> Column:
    """Frame type as capture programs mean it: trimmed, upper-cased, a trailing
    ``FRAME``/``FIELD`` word removed, and dark-flat spellings unified."""
    t = F.upper(F.trim(_c(col)))
    t = F.regexp_replace(t, r" (FRAME|FIELD)$", "")
    return F.when(t.isin("DARK FLAT", "DARKFLAT"), F.lit("DARK_FLAT")).otherwise(t)


def like_ignore_case(col, pattern: str) -> Column:
    """SQL ``LIKE`` ignoring ASCII case, where ``_`` matches any one character."""
    return _c(col).ilike(pattern)


def is_calibration_object(col) -> Column:
    """Objects filed under the reserved calibration or masters names."""
    return like_ignore_case(col, "_CALIBRATION_") | like_ignore_case(col, "_MASTERS_")


RA_PATTERN = r"^(\d{1,2}) (\d{1,2}) (\d{1,2}(?:\.\d+)?)$"
DEC_PATTERN = r"^([+-]?)(\d{1,3}) (\d{1,2}) (\d{1,2}(?:\.\d+)?)$"


def sexagesimal_ra_deg(col) -> Column:
    """``HH MM SS[.s]`` right ascension in degrees; NULL when absent or malformed."""
    t = F.trim(_c(col))
    h = F.regexp_extract(t, RA_PATTERN, 1).try_cast("double")
    mi = F.regexp_extract(t, RA_PATTERN, 2).try_cast("double")
    s = F.regexp_extract(t, RA_PATTERN, 3).try_cast("double")
    return F.when(t.rlike(RA_PATTERN), (h + mi / 60 + s / 3600) * 15)


def sexagesimal_dec_deg(col) -> Column:
    """``±DD MM SS[.s]`` declination in degrees; NULL when malformed."""
    pat = DEC_PATTERN
    t = F.trim(_c(col))
    sign = F.when(F.regexp_extract(t, pat, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    d = F.regexp_extract(t, pat, 2).try_cast("double")
    mi = F.regexp_extract(t, pat, 3).try_cast("double")
    s = F.regexp_extract(t, pat, 4).try_cast("double")
    return F.when(t.rlike(pat), sign * (d + mi / 60 + s / 3600))


def great_circle_deg(ra1, dec1, ra2, dec2) -> Column:
    """Angular distance in degrees between two sky positions given in degrees
    (haversine form, accurate for small separations)."""
    r1, d1, r2, d2 = (F.radians(_c(x)) for x in (ra1, dec1, ra2, dec2))
    h = F.pow(F.sin((d2 - d1) / 2), 2) + F.cos(d1) * F.cos(d2) * F.pow(F.sin((r2 - r1) / 2), 2)
    clipped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.degrees(2 * F.asin(F.sqrt(clipped)))


def ntz_epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01T00:00 of a timestamp_ntz, read as UTC.

    Built from calendar fields, so no session time zone (and no daylight-saving
    gap) can shift it.
    """
    t = _c(ts)
    day = F.unix_date(F.to_date(t)).cast("bigint")
    sec = F.date_part(F.lit("SECOND"), t)
    return (day * 86_400_000_000 + F.hour(t).cast("bigint") * 3_600_000_000
            + F.minute(t).cast("bigint") * 60_000_000 + (sec * 1_000_000).cast("bigint"))
