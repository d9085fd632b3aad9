"""Column expressions shared by the operators. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL, the single missing marker used downstream."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def text_or_nan(col: str | Column) -> Column:
    """The column as text; a missing value prints as ``nan``, as the keys of the survey tooling do."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("nan"))


def joined_key(*cols: str | Column, sep: str = "_") -> Column:
    """Several columns joined by ``sep``; a missing part prints as ``nan``."""
    return F.concat_ws(sep, *[text_or_nan(c) for c in cols])


def composite_id(specialty: str | Column, country: str | Column) -> Column:
    """Cohort id ``<specialty>_<country>``."""
    return joined_key(specialty, country)


def group_from_id(cohort_id: str | Column) -> Column:
    """Everything after the first underscore of a cohort id; NULL when there is none."""
    c = F.col(cohort_id) if isinstance(cohort_id, str) else cohort_id
    return F.get(F.split(c, "_", 2), 1)


_NON_WORD = re.compile(r"[^\w]+")
_UNDERSCORES = re.compile(r"_+")


def sanitize_name(name: str) -> str:
    """Runs of characters other than letters, digits and ``_`` become one ``_``; runs of
    ``_`` collapse. Unicode letters and digits count; nothing is trimmed or recased."""
    return _UNDERSCORES.sub("_", _NON_WORD.sub("_", name))


def order_hash(seed: int, purpose: str, key: str | Column) -> Column:
    """Hex md5 of ``seed:purpose:key``: a repeatable row order that depends only on the seed,
    the purpose and the row's key, never on partitioning."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), k.cast("string")))


def hash_bucket(hash_col: str | Column, hex_digits: int) -> Column:
    """Leading ``hex_digits`` of a hex hash as an integer bucket (its order matches the hash order)."""
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.conv(F.substring(h, 1, hex_digits), 16, 10).cast("long")
