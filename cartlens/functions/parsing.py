"""Column expressions that type and normalise the raw text fields.

Every function takes and returns a ``Column`` built from Spark built-ins, so
it runs inside whole-stage code generation and works on batch and streaming
DataFrames alike.  Trimming removes spaces only (Spark's ``trim``), never tabs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.schemas import EVENT_TIME_FORMAT, PRICE_BAND_EDGES, PRICE_BANDS, PRICE_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Zoned event-time text to a timestamp; NULL when the text does not match.

    The zone is required, so the instant does not depend on the session time
    zone.  Fractional seconds, a ``T`` separator or trailing text give NULL.
    """
    return F.try_to_timestamp(F.trim(_col(c)), F.lit(fmt))


def parse_id(c: Column | str) -> Column:
    """Plain base-10 integer text to a 64-bit integer; NULL otherwise.

    A cast alone would also drop tabs and control characters around the number.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_price(c: Column | str) -> Column:
    """Decimal text to a two-place amount, rounded half-up; NULL otherwise, also with tabs or control characters."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[0-9.eE+-]+\z"), text.try_cast(PRICE_TYPE))


def normalize_event_type(c: Column | str) -> Column:
    """Trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def normalize_label(c: Column | str, default: str = "unknown") -> Column:
    """Trimmed, lower-cased, and ``default`` when blank or NULL (brand, category code)."""
    return F.coalesce(F.nullif(F.lower(F.trim(_col(c))), F.lit("")), F.lit(default))


def normalize_token(c: Column | str) -> Column:
    """Trimmed session token, case kept; NULL when blank."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def session_key(user: Column | str, token: Column | str) -> Column:
    """Hex SHA-256 of the trimmed raw user id text, a bar, and the trimmed token.

    The raw text is hashed, so ``7`` and ``007`` are different sessions.  A NULL
    part is skipped together with its bar.
    """
    return F.sha2(F.concat_ws("|", F.trim(_col(user)), F.trim(_col(token))), 256)


def category_levels(code: Column | str, depth: int = 2) -> tuple[Column, ...]:
    """The first ``depth`` dotted segments of a normalised category code.

    Empty segments stay empty text; a missing segment is NULL.
    """
    parts = F.split(_col(code), r"\.")
    return tuple(F.try_element_at(parts, F.lit(i)) for i in range(1, depth + 1))


def price_band(
    price: Column | str, edges: tuple[float, ...] = PRICE_BAND_EDGES, labels: tuple[str, ...] = PRICE_BANDS
) -> Column:
    """Band label of a parsed price; each lower edge belongs to the higher band.

    ``labels`` has one more entry than ``edges``; NULL prices get NULL.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("need ascending edges and one more label than edges")
    p = _col(price)
    band = F.when(p.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        band = band.when(p < edge, F.lit(label))
    return band.otherwise(F.lit(labels[-1]))
