"""Join building blocks: identifier attachment, real subjects, linking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def semi_join(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with a match in ``keys`` (no duplication, no extra columns)."""
    return df.join(keys, on=on, how="left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with no match in ``keys``."""
    return df.join(keys, on=on, how="left_anti")


def attach_alias(
    df: DataFrame,
    aliases: DataFrame,
    key: str,
    name: str,
    where: Column,
    alias_col: str = "alias",
) -> DataFrame:
    """Attach every alias of ``key`` passing ``where`` as column ``name``.

    Inner join: a row without such an alias drops and a row with several is
    repeated once per alias.
    """
    picked = aliases.filter(where).select(F.col(key), F.col(alias_col).alias(name))
    return df.join(picked, on=key, how="inner")


def real_subjects(people: DataFrame, key: str = "person_id", name: str = "name_last_key",
                  prefix: str = "SYSTEMTEST") -> DataFrame:
    """Keys of people whose surname key exists and does not start with ``prefix``."""
    return people.filter(F.col(name).isNotNull() & ~F.col(name).startswith(prefix)).select(key)


def link_identities(
    staff: DataFrame,
    aliases: DataFrame,
    username: str = "username",
    context: str = "USERNAME",
    issuer: str = "EHR_MAIN",
) -> DataFrame:
    """Link staff rows to directory accounts: alias id equals the username exactly.

    Adds ``personnel_id``; a username on two accounts gives two rows and a
    repeated alias row repeats the staff row.
    """
    picked = aliases.filter(
        (F.col("alias_context") == context) & (F.col("alias_issuer") == issuer)
    ).select(F.col("alias_id").alias("_alias_id"), "personnel_id")
    return staff.join(picked, staff[username] == picked["_alias_id"], "inner").drop("_alias_id")
