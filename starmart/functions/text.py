"""Text cleanup applied to every raw field before it is used."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every field: space, tab, CR, LF.
TRIM_CHARACTERS = " \t\r\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_field(c: str | Column) -> Column:
    """Strip spaces, tabs, CR and LF from both ends; inner characters are kept."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def clean_text(c: str | Column) -> Column:
    """Trimmed value, with a value that is empty after trimming turned into NULL."""
    return F.nullif(trim_field(c), F.lit(""))


def pad_zip(c: str | Column, width: int = 5) -> Column:
    """Left-pad a postal prefix with zeros; longer values are cut to ``width``."""
    return F.lpad(_col(c), width, "0")


def missing(c: str | Column) -> Column:
    """True when a value is NULL or empty after trimming."""
    return clean_text(c).isNull()


def map_columns(df, mapping, types=None):
    """Select and rename: ``mapping`` is target name -> source column (or ``None``).

    A target mapped to ``None`` becomes a NULL column of ``types[target]``
    (string by default). Text sources are trimmed, blank as NULL.
    """
    types = types or {}
    source_types = dict(df.dtypes)
    cols = []
    for target, source in mapping.items():
        if source is None:
            cols.append(F.lit(None).cast(types.get(target, "string")).alias(target))
        elif source_types.get(source) == "string":
            cols.append(clean_text(source).alias(target))
        else:
            cols.append(F.col(source).alias(target))
    return df.select(*cols)
