"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import WORD, fresh, read, settle

#: No document is taken more often than this.
MOST_COPIES = 3
#: So many hashes are tried for each source.
DRAWS = 16
#: With more sources than this, their rates are joined by a shuffle instead of a broadcast.
BROADCAST_SOURCES = 50_000


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row for each source with ``source_size`` and ``weight``.

    The targets share the sum of all sizes by weight. A source stops at ``most_copies``
    times its size and the others share the excess by weight, until none is above its
    limit. With the sources ordered by limit / weight, those at their limit come first;
    the rest get one common amount for each unit of weight, so a running sum gives the
    final state without repeated rounds. There is one row for each source here, never a
    row for each document.
    """
    limit = most_copies * F.col("source_size")
    everyone = Window.partitionBy()
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    shares = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    ranked = sizes.select("*", F.row_number().over(order).alias("place"), (left / shares).alias("level"))
    # The first source that its level does not fill sets the level of all after it.
    common = F.min(F.when(limit >= F.col("level") * F.col("weight"), F.struct("place", "level"))).over(everyone)["level"]
    share = F.coalesce(common * F.col("weight"), limit.cast("double"))
    return ranked.withColumn("target", F.least(limit.cast("double"), share)).drop("place", "level")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, weigh=cycling_weights, doc_id: str = "doc_id", source: str = "source",
        text: str = "text", into: str = "mix", seed: int = 7) -> DataFrame:
    """``docs`` with a struct column ``into``: size, source_size, target and copies.

    A source's rate is its target over its size. Every document is taken floor(rate)
    times, and once more if a hash of the seed, its id and its text, read as a number
    from 0 to 1, falls below the fraction. Reruns therefore agree, and repeated rows are
    taken alike. Of ``DRAWS`` such hashes, each source uses the one whose documents come
    nearest its target; this matters where few long documents make up a source. A null source is a source of its own; a null or blank text has size 0.
    A column named ``into`` is replaced; all others stay.
    """
    size, base, of = (fresh(docs, name) for name in ("size", "base", "of"))
    rows = docs.select("*", word_count(text).alias(size), F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias(base))
    small = settle(rows.select(F.col(source).alias("source"), F.col(size).alias("size"), F.col(base).alias("base")))
    sizes = small.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = _join_plan(small, _checked(settle(targets(weigh(sizes)).select(
        F.struct("source", "source_size", "target", rate.alias("rate")).alias("of")))), "source", "of")
    extra = F.col("of.rate") - F.floor("of.rate")
    misses = [F.struct(F.abs(F.sum(F.when(_draw(F.col("base"), n) < extra, F.col("size")).otherwise(0))
                             - F.sum(F.col("size") * extra)).alias("miss"), F.lit(n).alias("draw")) for n in range(DRAWS)]
    plan = _checked(settle(plan.groupBy("of").agg(F.least(*misses)["draw"].alias("draw"))
                           .select(F.struct("of.*", "draw").alias(of))))
    mixed = _join_plan(rows, plan, source, of)
    whole = F.floor(F.col(of)["rate"])
    copies = whole + F.when(_draw(F.col(base), F.col(of)["draw"]) < F.col(of)["rate"] - whole, 1).otherwise(0)
    return mixed.withColumn(into, F.struct(
        F.col(size).alias("size"), F.col(of)["source_size"].alias("source_size"), F.col(of)["target"].alias("target"),
        copies.cast("long").alias("copies"))).drop(size, base, of)


def _draw(base: Column, number: Column | int) -> Column:
    """A number from 0 to 1 for a row's hash, another one for each ``number``."""
    return F.pmod(F.xxhash64(base, F.lit(number).cast("int")), F.lit(2**53)) / F.lit(float(2**53))


def _checked(plan: DataFrame) -> DataFrame:
    """A plan of one row for each source, marked for broadcast only if it is small."""
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def _join_plan(rows: DataFrame, plan: DataFrame, source: str, of: str) -> DataFrame:
    return rows.join(plan, F.col(source).eqNullSafe(F.col(of)["source"]), "left")


def emit_copies(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """One row for each copy that the mix takes, without the column ``into``."""
    time = fresh(mixed, "time")
    return mixed.withColumn(time, F.explode(F.array_repeat(F.lit(0), F.col(into)["copies"].cast("int")))).drop(time, into)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                            (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
