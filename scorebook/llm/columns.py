"""Carry a table's own columns through an operator without name clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CARRIED = "carried"


def carried(table: DataFrame, *needed: str | Column) -> DataFrame:
    """All columns of ``table`` packed into one, beside the ``needed`` ones.

    The operator can then name its working columns freely.
    """
    return table.select(F.struct(*(F.col(f"`{name}`") for name in table.columns)).alias(_CARRIED), *needed)


def with_carried(worked: DataFrame, *added: str | Column) -> DataFrame:
    """The carried columns again, followed by the ``added`` ones.

    A carried column with the name of an added one is replaced by it.
    """
    new = worked.select(*added)
    names = {name.lower() for name in new.columns}
    own = [name for name in worked.schema[_CARRIED].dataType.names if name.lower() not in names]
    return worked.select(*(F.col(f"{_CARRIED}.`{name}`") for name in own), *added)
