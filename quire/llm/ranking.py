"""The k best rows by ``score`` in groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of a group are ranked in before the best of them meet.
PARTS = 32


def best_of_frame(found: pd.DataFrame, groups: Sequence[str], tie: str, k: int) -> pd.DataFrame:
    """The ``k`` rows of each group with the highest ``score``, equal ones by ascending ``tie``, in that order."""
    return found.sort_values([*groups, "score", tie], ascending=[*[True] * len(groups), False, True], kind="stable").groupby(list(groups)).head(k)


def best_ranked(found: DataFrame, groups: Sequence[str], tie: str, k: int) -> DataFrame:
    """The same over a distributed table, with their ``rank`` from 1; no task receives all rows of a group."""
    order = (F.desc("score"), F.asc(tie))
    parted = found.withColumn("_part", F.pmod(F.xxhash64(tie), F.lit(PARTS)))
    for keys in ([*groups, "_part"], groups):
        parted = parted.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return parted.drop("_part")
