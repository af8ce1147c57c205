"""Ordered streaming passes for rules that are greedy by definition.

Some rules decide each row from decisions on earlier rows (a shift's vehicle, the last
alert raised). Rows are hash-partitioned by group, sorted inside the partition, and a
pandas function walks them in order while carrying the state of the current group across
Arrow batches, so a long group streams through one task without being collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def ordered_pass(
    df: DataFrame,
    groups: list[str],
    order: list[str],
    step: Callable[[dict, object, dict], dict | None],
    out_schema: T.StructType,
) -> DataFrame:
    """Run ``step(state, group_key, row) -> output row or None`` over each group in order.

    ``state`` is a dict reset to ``{}`` at every new group.
    """
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        current = object()
        for pdf in batches:
            rows_out = []
            for row in pdf.to_dict("records"):
                key = tuple(row[g] for g in groups)
                if key != current:
                    current, state = key, {}
                got = step(state, key, row)
                if got is not None:
                    rows_out.append(got)
            yield pd.DataFrame(rows_out, columns=names)

    laid = df.repartition(*groups).sortWithinPartitions(*groups, *order)
    return laid.mapInPandas(run, out_schema)
