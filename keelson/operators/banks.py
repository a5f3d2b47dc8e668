"""Sensor banks: numbered sibling channels (cylinders, turbochargers, coolers)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson import fleet
from keelson.functions.columns import present_max, present_mean, row_mean


def bank_members(columns, prefix: str):
    """Columns whose name starts with ``prefix`` (case-sensitive), in table order."""
    return [c for c in columns if c.startswith(prefix)]


def select_sensor_bank(df: DataFrame, prefix: str, key=fleet.KEY) -> DataFrame:
    """The key and every member of one bank."""
    return df.select(*key, *bank_members(df.columns, prefix))


def collapse_banks(df: DataFrame, prefixes=fleet.BANK_PREFIXES, skip_missing: bool = False,
                   max_banks=fleet.MAX_BANKS) -> DataFrame:
    """Replace each bank by one summary column named after its prefix.

    Members are resolved from the input columns once, before any output exists,
    so a summary column can never be mistaken for a member.  Banks with no
    members are skipped.  By default the summary is the plain mean (null if any
    member is null).  With ``skip_missing`` NaN counts as missing, the mean is
    over present members, banks in ``max_banks`` take their largest present
    member, and a bank with nothing present is null.
    """
    members = {p: bank_members(df.columns, p) for p in prefixes}
    members = {p: m for p, m in members.items() if m}
    taken = {c for m in members.values() for c in m}
    outputs = []
    for p, m in members.items():
        if not skip_missing:
            expr = row_mean(m)
        elif p in max_banks:
            expr = present_max(m)
        else:
            expr = present_mean(m)
        outputs.append(expr.alias(p))
    rest = [F.col(c) for c in df.columns if c not in taken]
    return df.select(*rest, *outputs)
