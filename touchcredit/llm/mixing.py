"""Mix sources to target weights by repeating documents a Poisson-distributed number of times.

Each document draws its own count: a hash of the document and a seed gives a uniform
number, which is looked up in the cumulative Poisson distribution whose mean is the
repetition rate of its source. So counts need no coordination between tasks, come out the
same when a task runs again, and a source meets its weight in expectation whatever its size.
The copies are then shuffled over the whole output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.sinks import cut_lineage
from touchcredit.sources.tables import read_table

#: Most sources whose rates are sent to every executor; with more, documents are joined by source.
MAX_BROADCAST_SOURCES = 10_000


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... under a Poisson distribution, until nothing is left to tell."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.ln(rate) - F.ln(k)
        return F.struct(log_p.alias("log_p"), F.array_append(state["steps"], F.element_at(state["steps"], -1) + F.exp(log_p)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["steps"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7) -> DataFrame:
    """Mean number of copies for a document of each source.

    Rates keep the expected number of characters of the whole corpus. Without ``weights``,
    a source's target is its number of characters to the power ``flatten``, which lifts small
    sources. With ``weights``, sources that are not named get none. A source without any text
    keeps its documents once on average. Returns source, chars, docs, target_share and rate.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"), F.count("*").alias("docs"))
    if weights is None:
        weight = F.pow("chars", F.lit(flatten))
    elif weights:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
        weight = F.coalesce(F.when(F.col("source").isNotNull() & (F.col("chars") > 0), named[F.col("source")]), F.lit(0.0))
    else:
        weight = F.lit(0.0)
    sizes = cut_lineage(sizes.withColumn("weight", weight))
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    share = F.coalesce(F.try_divide("weight", "all_weight"), F.lit(0.0))
    rate = F.when(F.col("chars") > 0, share * F.col("all_chars") / F.col("chars")).otherwise(1.0)
    return sizes.join(F.broadcast(total)).select("source", "chars", "docs", share.alias("target_share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source) with each row repeated, and ``copy`` counting its copies from 1.

    The order of the result is random over all rows. Documents without a source form a source
    of their own, null texts count as empty, and fully equal rows draw the same count.
    Further columns are passed on, but a column named copy is replaced.
    """
    rates = cut_lineage(repetition_rates(docs, weights, flatten).select(F.col("source").alias("_of"), poisson_steps(F.col("rate")).alias("_steps")))
    if rates.count() <= MAX_BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    names = [c for c in docs.columns if c != "copy"]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    count = F.size(F.filter("_steps", lambda p: p <= F.col("_draw")))
    copies = (
        docs.select(*names, draw.alias("_draw"))
        .join(rates, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("_count", count).where("_count > 0")
        .select(*names, "_draw", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("copy"))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "_draw", "copy"))
    )
    return copies.repartition("_order").sortWithinPartitions("_order").select(*names, "copy")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with large sources toned down (characters to the power 0.7)."""
    return mix_sources(read_table(spark, data_dir, "documents"))
