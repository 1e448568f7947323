"""Mix sources to target weights by Poisson replication, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.tables import saved, small

#: Highest rate drawn at once; a higher one is the sum of several draws, so that tables of probabilities stay short.
MOST_RATE = 32.0
#: Narrow rows that take as much room as one source with its probabilities.
CDF_ROWS = 50


def uniform(*columns: Column) -> Column:
    """Number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def poisson_cdf(rate: Column) -> Column:
    """Array of P(X <= k) for k = 0, 1, ... as far as doubles can tell it from 1."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("cdf"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k)
        return F.struct(log_p.alias("log_p"),
                        F.concat(state["cdf"], F.array(F.element_at(state["cdf"], -1) + F.exp(log_p))).alias("cdf"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, step)["cdf"]).otherwise(F.array())


def source_rates(docs: DataFrame, weights: dict[str, float] | None, flatten: float, epochs: float,
                 source_col: str) -> DataFrame:
    """Rows of each source, its target share and how often each of its documents is repeated on average."""
    counts = docs.groupBy(F.col(source_col).alias("_source")).agg(F.count("*").alias("rows"))
    if weights is None:
        weight = F.pow("rows", F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("_source") == name, F.lit(float(value))).otherwise(weight)
    counts = saved(counts.withColumn("weight", weight), "sources")
    total = counts.agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return counts.withColumn("share", share).withColumn(
        "rate", F.lit((total["rows"] or 0) * float(epochs)) * F.col("share") / F.col("rows"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7, epochs: float = 1.0,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Repeat or leave out documents so that sources reach target shares, in random order.

    ``weights`` gives the share of each source (relative; sources not named
    get none).  Without it a source of n documents weighs n ** ``flatten``:
    1 keeps the natural shares, 0 makes all sources equal.  The result has
    about ``epochs`` times as many rows as the input.

    Each document is repeated as often as a Poisson variable says whose mean is
    the repetition rate of its source.  The variable comes from a hash of the
    id and ``seed``: the same input gives the same mix, lost tasks are redone
    alike, and no source has to meet in one task.  Adds ``copy`` (1, 2, ...),
    replacing a column of that name.  Rows with a null source form a source of
    their own, which only counts when ``weights`` is not given.  Rows that
    repeat an id are repeated equally often.
    """
    rates = source_rates(docs, weights, flatten, epochs, source_col)
    draws = F.greatest(F.ceil(F.col("rate") / MOST_RATE).cast("int"), F.lit(1))
    rates = small(rates.select("_source", draws.alias("_draws"), poisson_cdf(F.col("rate") / draws).alias("_cdf")),
                  rates.count() * CDF_ROWS)

    def add_draw(total: Column, number: Column) -> Column:
        return F.transform(F.array(uniform(F.col(id_col), F.lit(seed), number)), lambda draw: total + F.size(
            F.filter("_cdf", lambda p: p <= draw)))[0]

    repeats = F.aggregate(F.sequence(F.lit(1), "_draws"), F.lit(0), add_draw)
    mixed = (docs.join(rates, F.col(source_col).eqNullSafe(F.col("_source")))
             .withColumn("_repeats", repeats).where("_repeats > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), "_repeats")))
             .drop("_source", "_draws", "_cdf", "_repeats"))
    order = F.xxhash64(F.col(id_col), "copy", F.lit(seed), F.lit("order"))
    return (mixed.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order"))
