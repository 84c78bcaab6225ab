"""How far the sources of a language are from each other, and which terms set each apart.

Terms get numbers. Each source of a language stores a bitmap of the terms that it uses
exactly so many times, one 64-bit word a row. Two sources' words that are ANDed give, by
their bits, how many terms the first uses ``a`` times and the second ``b`` times. All such
terms add the same to the divergence, so it is computed once for each cell. Terms that one
source doesn't use have no bits; their cells follow from what is left of the totals.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import read, settle

#: ASCII letters and all bytes of other characters, once A-Z are lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: A task passes its counts on when it holds so many.
HELD_COUNTS = 500_000
SCALE = 1_000_000_000
COUNTS = "lang string, source string, term string, uses long, documents long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term by language and source, and a null term for each source."""
    uses: dict[tuple[str, str], Counter] = {}
    documents: dict[tuple[str, str], Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in uses.items():
            terms = [None, *(t.decode() for t in counts)]
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms, pa.string()), "uses": pa.array([0, *counts.values()], pa.int64()),
                "documents": pa.array([0, *map(documents[lang, source].__getitem__, counts)], pa.int64())})

    for batch in batches:
        for text, lang, source in zip(*(batch.column(c) for c in ("text", "lang", "source"))):
            group = lang.as_py(), source.as_py()
            found = TERM.findall(text.as_py().encode().lower())
            uses.setdefault(group, Counter()).update(found)
            documents.setdefault(group, Counter()).update(set(found))
        if sum(map(len, uses.values())) > HELD_COUNTS:
            yield from rows()
            uses, documents = {}, {}
    yield from rows()


def numbered_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """One row for each language and kept term: its number, uses in all, and uses by source.

    A row with a null term lists all sources of the language.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = (texts.mapInArrow(_counted, COUNTS).repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("uses").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "uses")).alias("by_source"))
    # Terms of like frequency share words, which then have few different counts.
    return settle(terms.where((F.col("documents") >= least_documents) | F.col("term").isNull())
                  .sortWithinPartitions("lang", F.desc("total"), "term")
                  .select("lang", "term", "total", "by_source", F.monotonically_increasing_id().alias("number")))


def share(uses: Column | str, size: str = "size", terms: str = "terms") -> Column:
    """A term's smoothed share of all uses, in parts of ``SCALE`` rounded down, plus one."""
    exact = [F.col(c).cast("decimal(19,0)") if isinstance(c, str) else c.cast("decimal(19,0)") for c in (uses, size, terms)]
    return F.lit(1) + F.call_function("div", (exact[0] + 2) * F.lit(SCALE).cast("decimal(10,0)"), exact[1] + exact[2] * 2)


def distance(p: Column, q: Column) -> Column:
    """What one term adds to the divergence of two sources."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Columns lang, source, part, item, value and rank, for each source of each language.

    Part ``pair`` has a row for each other source of the language and their divergence over
    all kept terms. Part ``term`` has the ``top`` terms that the source uses more than its
    language does. Ranks go by value, largest first, then by item. A language keeps terms
    that occur in at least ``least_documents`` of its documents. Null texts, languages and
    sources read as empty strings; repeated rows count each time; an empty table gives no
    row, and a language without kept terms has divergences of 0. Other columns are ignored.
    """
    found = numbered_terms(docs, least_documents)
    terms = found.where("term is not null")
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    uses = terms.select("lang", "term", "total", "number", F.inline("by_source"))
    sizes = uses.groupBy("lang", "source").agg(F.sum("uses").alias("size"))
    sources = settle(found.where("term is null").select("lang", F.inline("by_source")).drop("uses")
                     .join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
                     .fillna(0, ["size", "terms", "lang_size"])
                     .withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0))).otherwise(1)))

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("number", F.lit(64)).cast("int"))
    bitmaps = (uses.groupBy("lang", F.expr("number div 64").alias("word"), "source", "uses").agg(F.bit_or(bit).alias("bits"))
               .join(sources, ["lang", "source"]).withColumn("share", share("uses")))
    bitmaps = settle(bitmaps.select("lang", "word", "source", "bits", "share", "none"))

    def side(name: str) -> DataFrame:
        return bitmaps.select("lang", "word", *[F.col(c).alias(f"{name}_{c}") for c in ("source", "bits", "share", "none")])

    a, b, a0, b0 = (F.col(c) for c in ("a_share", "b_share", "a_none", "b_none"))
    both = F.col("a_bits").bitwiseAND(F.col("b_bits"))
    cells = (side("a").join(side("b"), ["lang", "word"]).where((F.col("a_source") < F.col("b_source")) & (both != 0))
             .groupBy("lang", "a_source", "b_source", a, b, a0, b0).agg(F.sum(F.bit_count(both)).alias("n")))
    # A term in a joint cell is missing from the cells that the totals below put it in.
    joint = cells.select("lang", "a_source", "b_source",
                         (F.col("n") * (distance(a, b) - distance(a, b0) - distance(a0, b) + distance(a0, b0))).alias("value"))

    used = bitmaps.groupBy("lang", F.col("source").alias("a_source"), F.col("share").alias("a_share"), F.col("none").alias("a_none")).agg(
        F.sum(F.bit_count("bits")).alias("n"))
    others = sources.select("lang", F.col("source").alias("b_source"), F.col("none").alias("b_none"), "terms")
    apart = F.col("a_source") != F.col("b_source")
    one_sided = used.join(others, "lang").where(apart).select(
        "lang", F.least("a_source", "b_source"), F.greatest("a_source", "b_source"),
        (F.col("n") * (distance(a, b0) - distance(a0, b0))).alias("value"))
    neither = (sources.select("lang", F.col("source").alias("a_source"), F.col("none").alias("a_none")).join(others, "lang")
               .where("a_source < b_source").select("lang", "a_source", "b_source", (F.col("terms") * distance(a0, b0)).alias("value")))
    pairs = joint.union(one_sided).union(neither).groupBy("lang", "a_source", "b_source").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct(F.col("a_source").alias("source"), F.col("b_source").alias("item")),
                   F.struct(F.col("b_source").alias("source"), F.col("a_source").alias("item")))

    p, q = F.col("p"), F.col("q")
    marked = (uses.where("uses > 0").join(sources, ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"), share("uses").alias("p"), share("total", "lang_size").alias("q"))
              .where(p > q).select("lang", "source", "item", distance(p, q).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for part, rows in (("pair", pairs.select("lang", F.inline(ways), "value")), ("term", marked))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences and marking terms of all sources of ``documents``."""
    return divergence(read(spark, data_dir, "documents"))
