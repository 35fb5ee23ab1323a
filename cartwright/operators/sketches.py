"""Fixed-memory summaries for very large histories.

Heavy hitters use weighted Misra-Gries summaries (Misra and Gries 1982; mergeable form from
Agarwal et al., "Mergeable Summaries", PODS 2012). Each partition keeps at most ``capacity``
counters; when a batch overflows them, every counter is reduced by the (capacity+1)-th largest
value and non-positive ones are dropped. Each estimate undercounts the true weight by at most
W_p / (capacity + 1) within a partition of total weight W_p, so summing the partition summaries
gives every item's weight within W / (capacity + 1) of the truth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(item: str, weight: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        for batch in batches:
            batch = batch[batch[weight].notna() & batch[item].notna()]
            if batch.empty:
                continue
            grouped = batch.groupby(item)[weight].sum().astype("float64")
            counters = counters.add(grouped, fill_value=0.0)
            if len(counters) > capacity:
                cut = np.sort(counters.to_numpy())[::-1][capacity]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({item: counters.index.astype("int64"), "_estimate": counters.to_numpy()})
    return summarize


def heavy_hitters(df: DataFrame, item: str, weight: str, min_share: float,
                  error_share: float = 0.001) -> DataFrame:
    """Items whose estimated total weight is at least ``min_share`` of all weight.

    ``weight`` must be non-negative. Estimates lie within ``error_share`` of the total weight of
    the truth (never above it); each partition keeps ``ceil(1 / error_share)`` counters.
    """
    capacity = int(np.ceil(1.0 / error_share))
    rows = df.select(F.col(item).cast("bigint").alias(item), F.col(weight).cast("double").alias(weight))
    schema = T.StructType([T.StructField(item, T.LongType()), T.StructField("_estimate", T.DoubleType())])
    summaries = rows.mapInPandas(_misra_gries(item, weight, capacity), schema)
    total = rows.agg(F.sum(weight)).scalar()
    merged = summaries.groupBy(item).agg(F.sum("_estimate").alias("estimate"))
    return merged.where(F.col("estimate") >= F.lit(min_share) * total)
