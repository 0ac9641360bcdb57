"""Round economy classes: did the better-equipped side win?"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CT = "CounterTerrorist"
T = "Terrorist"

# Outcome labels of an economy class.
EQUAL, HIGH, LOW = "winEqualValue", "winHighValue", "winLowValue"


def economy_class(winner: Column, ct_value: Column, t_value: Column, gap: int = 3500) -> Column:
    """'winEqualValue' within ``gap``, else 'winHighValue' if the richer side won, else 'winLowValue'.

    Null when the winner is not a side or a value is missing.
    """
    ct, t = ct_value.cast("bigint"), t_value.cast("bigint")
    richer_won = ((ct > t) & (winner == CT)) | ((t > ct) & (winner == T))
    return (
        F.when(~F.coalesce(winner.isin(CT, T), F.lit(False)) | ct.isNull() | t.isNull(), F.lit(None).cast("string"))
        .when(F.abs(ct - t) <= gap, F.lit(EQUAL))
        .when(richer_won, F.lit(HIGH))
        .otherwise(F.lit(LOW))
    )


def economy_class_legacy(winner: Column, ct_value: Column, t_value: Column, gap: int = 3500) -> Column:
    """The original classification: only a CT side at least as rich can score 'winHighValue'.

    Any winner counts, draws included; null only when a value is missing.
    """
    ct, t = ct_value.cast("bigint"), t_value.cast("bigint")
    return (
        F.when(ct.isNull() | t.isNull(), F.lit(None).cast("string"))
        .when(F.abs(ct - t) <= gap, F.lit(EQUAL))
        .when(F.coalesce(winner == CT, F.lit(False)) & (ct >= t), F.lit(HIGH))
        .otherwise(F.lit(LOW))
    )
