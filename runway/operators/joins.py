"""Join operators.

Spark chooses whether to broadcast a side from the sizes it knows, and adaptive execution chooses
again from those it has measured. A side is marked for it only once its rows have been counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.operators.cleaning import require_columns
from runway.session import cut_lineage


def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name, keys included."""
    return df.toDF(*[f"{c}{suffix}" for c in df.columns])


def merge_frames(left: DataFrame, right: DataFrame, *, on: str | list[str] | None = None,
                 left_on: str | list[str] | None = None, right_on: str | list[str] | None = None,
                 how: str = "inner", left_drop: list[str] | None = None,
                 right_drop: list[str] | None = None, suffix: str = "_dep",
                 null_keys_match: bool = True) -> DataFrame:
    """Join two frames the way a data-frame merge does.

    The listed columns are dropped first (an unknown name raises), every right column then gets
    ``suffix``, and both sides' key columns are kept. ``on`` names keys shared by both sides; it
    is resolved before the right side is renamed. With ``null_keys_match`` a NULL key matches a
    NULL key, as in a data-frame merge; SQL equality would drop such rows.
    """
    if how not in ("inner", "left", "right", "outer", "full"):
        raise ValueError(f"how must be inner, left, right or outer, not {how!r}")
    if on is not None:
        left_on = right_on = on
    if left_on is None or right_on is None:
        raise ValueError("give on, or both left_on and right_on")
    lkeys = [left_on] if isinstance(left_on, str) else list(left_on)
    rkeys = [right_on] if isinstance(right_on, str) else list(right_on)
    if len(lkeys) != len(rkeys):
        raise ValueError("left_on and right_on differ in length")
    left = drop_existing(left, left_drop or [])
    right = drop_existing(right, right_drop or [])
    require_columns(left, lkeys)
    require_columns(right, rkeys)
    right = suffix_columns(right, suffix)
    conds: list[Column] = []
    for lk, rk in zip(lkeys, rkeys):
        lcol, rcol = left[lk], right[f"{rk}{suffix}"]
        conds.append(lcol.eqNullSafe(rcol) if null_keys_match else lcol == rcol)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return left.join(right, cond, "full" if how == "outer" else how)


def drop_existing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop columns, raising on a name the frame does not have (``DataFrame.drop`` ignores it)."""
    require_columns(df, columns)
    return df.drop(*columns)


def insert_if_absent(stored: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``candidates`` whose key is not in ``stored``: the rows an upsert appends.

    Stored rows win, so appending the result never changes a stored row; running it again on
    the union returns nothing.
    """
    return candidates.join(stored.select(*keys).distinct(), keys, "left_anti")


def with_size_checked(ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``ids`` written once and marked for sending to every task if at most ``most`` rows.

    Beyond that it is left to be joined by a shuffle.
    """
    ids = cut_lineage(ids)
    return F.broadcast(ids) if ids.count() <= most else ids
