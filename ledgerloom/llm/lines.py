"""Remove lines that earlier documents already hold, with levelled runs of line hashes.

The hashes of all lines seen so far lie in sorted runs. A batch of documents is merged
against the runs (an anti-join on sorted keys), and its own new hashes become another
run. When a level has ``FANOUT`` runs, they are merged into one run of the next level,
so a batch meets few runs however many batches came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import fresh, read, sortable_id
from ledgerloom.session import new_run_dir

FANOUT = 3
BLANKS = " \t\n\x0b\f\r"
SHORTEST_KEY = 10


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; letters outside ASCII stay as they are."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, letters, letters.lower()))


class LineRuns:
    """Sorted runs of (first, second, owner): two hashes of a line's key and the document that keeps it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder, 0
        self.levels: list[list[str]] = [[]]

    def _write(self, keys: DataFrame) -> str:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        keys.sortWithinPartitions("first", "second").write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("first long, second long, owner long").parquet(*paths)

    def seen(self) -> DataFrame | None:
        paths = [path for level in self.levels for path in level]
        return self._read(paths) if paths else None

    def add(self, keys: DataFrame) -> None:
        """Keep the keys that no run holds yet as a new run; merge runs where a level is full."""
        seen = self.seen()
        new = keys if seen is None else keys.join(seen.hint("merge"), ["first", "second"], "left_anti")
        self.levels[0].append(self._write(new))
        for level, paths in enumerate(self.levels):
            if len(paths) < FANOUT:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            merged = self._read(paths).repartition("first", "second")
            self.levels[level + 1].append(self._write(merged))
            self.levels[level] = []


def drop_seen_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "lines",
                    batches: int = 4, shortest: int = SHORTEST_KEY) -> DataFrame:
    """``docs`` with ``text`` less the lines that a document with a smaller id holds.

    A line's key is the line without white space at its ends and with A-Z in lower case.
    Keys of fewer than ``shortest`` code points are
    never dropped, nor are repeats within the first document. Struct column ``into`` has
    the number of lines before (``n_lines``) and of those dropped (``n_dropped``). A null
    or empty text is one empty line and comes back as an empty text. Rows with a null id
    count as one more document after all others; rows that share an id are one document.
    Other columns stay; a column named ``into`` is replaced.

    The documents go through the runs in ``batches`` of ascending ids, as later
    deliveries would. A pair of 64-bit hashes stands for a key.
    """
    spark = docs.sparkSession
    order, copy, drop = (fresh(docs, name) for name in ("order", "copy", "drop"))
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select("*", sortable_id(doc_id).alias(order), F.xxhash64(whole).alias(copy))

    folder = new_run_dir(spark, "lines")
    edges = rows.agg(F.percentile_approx(order, [i / batches for i in range(1, batches)])).head()[0] or []
    batch = sum((F.when(F.col("owner") > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    (rows.select(F.col(order).alias("owner"), F.col(copy).alias("copy"), F.posexplode(F.split(whole, "\n", -1)))
     .withColumn("col", F.btrim("col", F.lit(BLANKS))).where(F.length("col") >= shortest)
     .withColumn("col", lower_ascii(F.col("col")))
     .select("owner", "copy", "pos", F.xxhash64("col").alias("first"), F.xxhash64(F.lit(1), F.col("col")).alias("second"),
             batch.alias("batch"))
     .write.partitionBy("batch").parquet(f"{folder}/lines"))
    lines = spark.read.schema("owner long, copy long, pos int, first long, second long, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder)
    for number in range(len(edges) + 1):
        runs.add(lines.where(F.col("batch") == number).groupBy("first", "second").agg(F.min("owner").alias("owner")))

    owned = runs.seen().withColumnRenamed("owner", "keeper")
    dropped = (lines.join(owned, ["first", "second"]).where(F.col("owner") > F.col("keeper"))
               .groupBy(F.col("owner").alias(order), F.col("copy").alias(copy))
               .agg(F.array_sort(F.collect_set("pos")).alias(drop)))
    before = F.split(whole, "\n", -1)
    return (rows.join(dropped, [order, copy], "left")
            .withColumn(into, F.struct(F.size(before).cast("long").alias("n_lines"),
                                       F.coalesce(F.size(drop), F.lit(0)).cast("long").alias("n_dropped")))
            .withColumn(text, F.when(F.col(drop).isNull(), whole).otherwise(F.array_join(_kept(before, F.col(drop)), "\n")))
            .select(*[f"`{c}`" for c in docs.columns if c != into], into))


def _kept(lines: Column, drop: Column) -> Column:
    """The lines between the dropped positions, which are in ascending order."""
    stops = F.concat(drop, F.array(F.size(lines)))
    after = lambda i: F.when(i == 0, 0).otherwise(F.get(drop, i - 1) + 1)
    return F.flatten(F.transform(stops, lambda stop, i: F.slice(lines, after(i) + 1, stop - after(i))))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_seen_lines(docs).select("doc_id", "lines.n_lines", "lines.n_dropped",
                                        F.sha2(F.col("text"), 256).alias("kept_sha256"))
