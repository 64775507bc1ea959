"""Mix sources to target weights by Poisson resampling, using only Spark SQL functions.

A source's repetition rate is its target size divided by its actual size. Each document's copy
count is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash
of the document. No ranking within a source is needed, so the per-row cost is independent of source
size, and the draws are deterministic across task retries.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.frames import column, join_lookup, unused_column_name, text_or_empty
from wardcast.session import materialize_as_parquet

MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_RATE = 64


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition of the mixed corpus.

    ``weights`` gives each source's relative weight; unlisted sources get zero. If it is omitted, a
    source's weight is its size to the power ``smoothing``: 1 keeps the original proportions and 0
    makes them uniform. Sizes are measured in ``unit``, either "bytes" of text or "documents". The
    expected output size is ``epochs`` times the input size.
    """

    weights: Mapping[str | None, float] | None = None
    smoothing: float = 0.5
    unit: str = "bytes"
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.unit not in ("bytes", "documents"):
            raise ValueError(f"unit must be 'bytes' or 'documents', not {self.unit!r}")
        values = [self.epochs, *(self.weights or {}).values()]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError("weights and epochs must be finite and not negative")

    def weight(self, source: Column, size: Column) -> Column:
        if self.weights is None:
            return F.pow(size, self.smoothing)
        by_name = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(by_name)).cast("array<string>"),
            F.lit(list(by_name.values())).cast("array<double>"),
        )
        source_weight = F.coalesce(
            F.try_element_at(weight_map, source.cast("string")), F.lit(0.0)
        )
        return F.when(source.isNull(), float(self.weights.get(None, 0))).otherwise(
            source_weight
        )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space to avoid underflow for large means. The sum is truncated where
    the remaining tail probability is negligible at double precision.
    """

    def accumulate(acc: Column, count: Column) -> Column:
        cdf = acc["mass"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(mean / (count + 1))).alias("log_term"),
            cdf.alias("mass"),
            (acc["count"] + (cdf <= probability).cast("long")).alias("count"),
        )

    zero = F.lit(0).cast("long")
    counts = F.sequence(zero, F.ceil(mean + 9 * F.sqrt(mean) + 9))
    initial = F.struct(
        (-mean).alias("log_term"), F.lit(0.0).alias("mass"), zero.alias("count")
    )
    return F.when(
        mean > 0, F.aggregate(counts, initial, accumulate)["count"]
    ).otherwise(zero)


def repetition_rates(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return ``source, rate``: the expected number of copies per document for each source.

    The result has a broadcast hint if its estimated size is within ``MAX_BROADCAST_BYTES``.
    """
    source, size = F.col("source"), F.col("size")
    doc_size = (
        F.octet_length(text_or_empty(text_col)) if mixture.unit == "bytes" else F.lit(1)
    )
    sources = materialize_as_parquet(
        docs.select(column(source_col).alias("source"), doc_size.alias("size"))
        .groupBy(source)
        .agg(F.sum(size).alias("size"))
        .where(size > 0)
        .withColumn("weight", mixture.weight(source, size))
    )
    row_bytes = F.octet_length(text_or_empty("source")) + _BYTES_PER_RATE
    total_size, total_weight, n_bytes = sources.agg(
        *map(F.sum, (size, "weight", row_bytes))
    ).first()
    size_per_weight = (
        mixture.epochs * total_size / total_weight if total_weight else 0.0
    )
    rates = sources.select(
        source, (F.col("weight") * size_per_weight / size).alias("rate")
    )
    return F.broadcast(rates) if (n_bytes or 0) <= MAX_BROADCAST_BYTES else rates


def _resample(
    docs: DataFrame, mixture: MixtureConfig, id_col: str, source_col: str, text_col: str
) -> DataFrame:
    """Resample and shuffle ``docs``, appending two columns: copy number and sort key.

    Duplicate input rows have equal sort keys. The input partition id breaks ties, so the sort can
    spread even heavily duplicated rows across tasks.
    """
    prefixes = "rate", "draw", "count", "copy", "place"
    rate_col, hash_col, count_col, copy_col, sort_col = (
        unused_column_name(docs, prefix) for prefix in prefixes
    )
    rates = repetition_rates(docs, mixture, source_col, text_col)
    uniform = F.shiftrightunsigned(hash_col, 11) / float(1 << 53)
    return (
        join_lookup(docs, column(source_col), rates, rate_col, "inner")
        .withColumn(
            hash_col, F.xxhash64(F.lit(mixture.seed), column(id_col), column(text_col))
        )
        .withColumn(count_col, poisson_quantile(uniform, F.col(rate_col)))
        .withColumn(
            copy_col,
            F.explode(F.when(F.col(count_col) > 0, F.sequence(F.lit(1), count_col))),
        )
        .withColumn(sort_col, F.xxhash64(hash_col, copy_col))
        .drop(rate_col, hash_col, count_col)
        .orderBy(sort_col, F.spark_partition_id())
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    numbered: bool = True,
) -> DataFrame:
    """Return the rows of ``docs``, each repeated zero or more times, in pseudo-random order.

    If ``numbered``, add ``copy`` (the 1-based copy number) and ``shuffle_key`` (the global sort
    key), overwriting any existing columns with those names. Null is treated as a regular source.
    Null text has size 0, and a source of size 0 produces no rows. Rows with the same id and text,
    including nulls, get the same copy count. The result is empty if the input is empty or no source
    has a positive weight.
    """
    mixed = _resample(docs, mixture, id_col, source_col, text_col)
    copy_col, sort_col = mixed.columns[-2:]
    if numbered:
        mixed = mixed.withColumns(
            {"copy": F.col(copy_col), "shuffle_key": F.col(sort_col)}
        )
    return mixed.drop(copy_col, sort_col)
