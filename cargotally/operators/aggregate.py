"""Category totals: one ``groupBy().agg()`` for every category column and the total.

Categories are a ``{output column: codes}`` mapping rather than a ``pivot``: lists may
overlap (a code counted in two categories) and a category with no rows must give 0.
All sums run in one aggregate, so Spark does a single partial (map-side) and final
aggregation around one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotally.functions.columns import in_values


def category_sums(
    categories: Mapping[str, Iterable[str]], code: str, quantity: str
) -> list[Column]:
    """One sum per category: the quantity when the code is in the category, else 0.

    NULL quantities are skipped; a group whose terms are all NULL sums to NULL.
    """
    return [
        F.sum(F.when(in_values(code, codes), F.col(quantity)).otherwise(F.lit(0).cast("bigint"))).alias(name)
        for name, codes in categories.items()
    ]


def sum_by_category(
    df: DataFrame,
    keys: Sequence[str],
    categories: Mapping[str, Iterable[str]],
    code: str = "tipo_entrega",
    quantity: str = "cantidad",
    total: str | None = None,
) -> DataFrame:
    """Per group of ``keys``, sum the quantity into one column per category.

    With ``total`` set, also sum every row's quantity once, whatever its category, in the
    same aggregate.
    """
    aggs = category_sums(categories, code, quantity)
    if total is not None:
        aggs.append(F.sum(quantity).alias(total))
    return df.groupBy(*keys).agg(*aggs)


def sum_total(
    df: DataFrame, keys: Sequence[str], quantity: str = "cantidad", total: str = "total_unidades"
) -> DataFrame:
    """Per group of ``keys``, the sum of the quantity (NULLs skipped, NULL when all NULL)."""
    return df.groupBy(*keys).agg(F.sum(quantity).alias(total))
