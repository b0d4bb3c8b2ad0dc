"""Joining rows to what was found about their group, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one row in so many of all rows is joined by broadcast.
HOT_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their row in ``groups``, which has one row per ``key`` and the
    number of its rows in ``size``. Rows without a group, or with a null key, are left out.

    Fewer than ``HOT_PART`` groups can hold more than that part of all rows. These are broadcast,
    so that their rows stay where they are; no other group fills a task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_PART > F.lit(total)
    hot = F.broadcast(groups.where(is_hot))
    cold = rows.join(F.broadcast(groups.where(is_hot).select(key)), key, "left_anti").join(groups.where(~is_hot), key)
    return rows.join(hot, key).unionByName(cold)
