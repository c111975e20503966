"""General column helpers: casts, defaults, calendar parts, ratios, JSON and
file names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.time import TEXT_TIME_FORMAT, to_ntz


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cast_columns(df: DataFrame, types: dict[str, str], safe: bool = False) -> DataFrame:
    """Cast the named columns; ``safe`` gives null instead of failing on a
    value that does not convert."""
    return df.withColumns({name: (F.col(name).try_cast(t) if safe else F.col(name).cast(t))
                           for name, t in types.items()})


def fill_nulls(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace null (and NaN, for floating columns) by a default per column."""
    out = {}
    for name, value in defaults.items():
        col = F.col(name)
        if dict(df.dtypes)[name] in ("double", "float"):
            col = F.nanvl(col, F.lit(None).cast(dict(df.dtypes)[name]))
        out[name] = F.coalesce(col, F.lit(value))
    return df.withColumns(out)


def calendar_parts(ts: Column | str, prefix: str = "") -> dict[str, Column]:
    """Date, month start, hour start, year and month of a time."""
    c = _c(ts)
    return {f"{prefix}date": F.to_date(c), f"{prefix}month_start": F.trunc(F.to_date(c), "month"),
            f"{prefix}hour_start": to_ntz(F.date_trunc("hour", c)), f"{prefix}year": F.year(c),
            f"{prefix}month": F.month(c)}


def rounded_ratio(a: Column | str, b: Column | str, scale: int = 2, multiplier: float = 1.0) -> Column:
    """``round(multiplier * a / b, scale)``, half away from zero; null when
    ``b`` is zero."""
    return F.round(F.try_divide(_c(a) * F.lit(multiplier), _c(b)), scale)


def encode_json(cols: list[str], time_format: str = TEXT_TIME_FORMAT, keep_nulls: bool = True) -> Column:
    """A row's columns as one UTF-8 JSON object (times as text)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]),
                     {"timestampNTZFormat": time_format, "ignoreNullFields": str(not keep_nulls).lower()})


def decode_json(value: Column | str, schema: str) -> Column:
    """JSON text to a struct of ``schema`` (fields null when missing or of
    the wrong type)."""
    return F.from_json(_c(value), schema)


def period_file_name(service: Column | str, ts: Column | str, ext: str = "csv") -> Column:
    """``<service>_tripdata_<yyyy-MM>.<ext>`` for a service and a time."""
    return F.format_string(f"%s_tripdata_%s.{ext}", _c(service), F.date_format(_c(ts), "yyyy-MM"))


def strip_extension(name: Column | str) -> Column:
    """A file name without its extensions (``a.csv.gz`` gives ``a``)."""
    return F.regexp_replace(F.regexp_extract(_c(name), r"([^/]+)$", 1), r"\..*$", "")
