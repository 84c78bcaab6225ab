"""Quality rules: how far a text's characters and common words lie from ordinary text.

Two histograms of a document, of character classes and of common words, are compared
with those of every language by the Jensen-Shannon distance. Ordinary prose is close to
one language; tables, code, keyword lists and noise are far from all. Everything here is
a column expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import WORD, fresh, read, settle

#: Frequent words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in that is was be it as with for on he by at this are or an from not have which"
    " le la les des et en un une du que qui est pour par dans sur au pas plus ce"
    " der die das und ist von zu den mit dem nicht ein eine auf für sich auch es als"
    " el los las y de una con por para se del no al lo su más"
).split()

SYMBOLS = "#*$%&|<>"
#: Character classes, as patterns of runs; the last class is all other characters.
CLASSES = {"upper": r"\p{Lu}+", "digit": r"[0-9]+", "space": r"[\x20\x09-\x0D]+", "mark": r"\p{P}+", "symbol": r"\p{S}+"}

#: The base rules.
FEWEST_WORDS, MOST_REPEATED_PERCENT, REPEAT_WINDOW = 50, 50, 3
#: Shorter texts and texts with fewer common words aren't held against the references.
FEWEST_CHARS, FEWEST_COMMON = 200, 30
#: Distances (0 to 1) above these fail a document.
FARTHEST_CLASSES, FARTHEST_WORDS = 0.155, 0.7


def _hash_part(packed: Column, bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", packed, bits)


def add_repeated_words(docs: DataFrame, words: str, into: str) -> DataFrame:
    """Count the words that lie in a window of three consecutive words found twice or more.

    The windows' hashes are sorted with their positions in the low bits of one number, so
    equal windows become neighbours. The positions of those, sorted again, cover up to
    three words each.
    """
    bits, windows, starts = (fresh(docs, name) for name in ("bits", "windows", "starts"))
    w, b, s, at = F.col(words), F.col(bits), F.col(windows), F.col(starts)
    packed = lambda word, i: F.call_function(
        "shiftleft", F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)), b).bitwiseOR(i.cast("long"))
    same = lambda x, other: _hash_part(x, b) == _hash_part(other, b)
    repeated = lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))
    position = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), b) - 1)
    covered = lambda start, i: F.least(F.lit(REPEAT_WINDOW).cast("long"), F.coalesce(F.get(at, i + 1) - start, F.lit(REPEAT_WINDOW)))
    return (docs.withColumn(bits, F.length(F.bin(F.size(w))))
            .withColumn(windows, F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - REPEAT_WINDOW + 1, F.lit(0))), packed)))
            .withColumn(starts, F.sort_array(F.transform(F.filter(s, repeated), position)))
            .withColumn(into, F.aggregate(F.transform(at, covered), F.lit(0).cast("long"), lambda a, x: a + x))
            .drop(bits, windows, starts))


def measure(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with a struct column ``into`` of counts for the quality rules.

    It holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ``classes`` (an
    array of characters by class) and ``common`` (word and count of the common words). A
    null text counts as empty.
    """
    whole, words, repeats, found = (fresh(docs, name) for name in ("whole", "words", "repeats", "found"))
    t, w, c = F.col(whole), F.col(words), F.col(found)
    without = lambda pattern: F.length(t) - F.length(F.regexp_replace(t, pattern, ""))
    lines = F.filter(F.split(t, "\n", -1), lambda line: line.rlike(WORD))
    # In the sorted list of common words, the last of each value ends a run.
    ends = F.filter(F.transform(c, lambda word, i: F.struct(word.alias("word"), (i + 1).alias("end"))),
                    lambda x: ~x["word"].eqNullSafe(F.get(c, x["end"])))
    rows = (docs.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
            .withColumn(words, F.regexp_extract_all(t, F.lit(WORD), 0))
            .withColumn(found, F.sort_array(F.filter(w, lambda word: word.isin(COMMON_WORDS)))))
    spaces = without(CLASSES["space"])
    return (add_repeated_words(rows, words, repeats)
            .withColumn(into, F.struct(
                F.size(w).cast("long").alias("n_words"), (F.length(t) - spaces).cast("long").alias("word_chars"),
                without(f"[{SYMBOLS}]+").cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                F.col(repeats).alias("n_repeat_words"), F.length(t).alias("n_chars"),
                F.array(*[without(p) for p in CLASSES.values()]).alias("classes"), ends.alias("common")))
            .drop(whole, words, repeats, found))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < FEWEST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])


def language_references(measured: DataFrame, lang: str = "lang", measures: str = "measures") -> list[dict]:
    """Shares of character classes and of common words for each language, over all its documents.

    Documents that fail the base rules or lack a language don't count. One row for each
    language comes to the driver.
    """
    m = F.col(measures)
    good = measured.where(F.col(lang).isNotNull() & ~base_failed(m)).select(F.col(lang).cast("string").alias("lang"), m.alias("m"))
    chars = F.sum("m.n_chars")
    classes = good.groupBy("lang").agg(F.array(*[F.sum(F.get("m.classes", F.lit(i))) / chars for i in range(len(CLASSES))]).alias("classes"))
    start = lambda i: F.when(i == 0, 0).otherwise(F.get("m.common", i - 1)["end"])
    counted = F.transform("m.common", lambda x, i: F.struct(x["word"].alias("word"), (x["end"] - start(i)).alias("n")))
    words = good.select("lang", F.inline(counted)).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = words.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("words"))
    return [{"classes": r["classes"], "words": {w: n / sum(r["words"].values()) for w, n in (r["words"] or {}).items()}}
            for r in classes.join(words, "lang", "left").orderBy("lang").collect()]


def _part(p: Column, q: Column) -> Column:
    """What one bin adds to twice the squared Jensen-Shannon distance, in bits."""
    side = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return side(p) + side(q)


def class_distance(m: Column, shares: list[float]) -> Column:
    own = [F.get(m["classes"], F.lit(i)) / m["n_chars"] for i in range(len(shares))]
    rest = _part(F.greatest(1 - reduce(Column.__add__, own), F.lit(0.0)), F.lit(max(0.0, 1 - sum(shares))))
    return F.sqrt(F.greatest(sum((_part(p, F.lit(q)) for p, q in zip(own, shares, strict=True)), rest), F.lit(0.0)) / 2)


def word_distance(m: Column, shares: dict[str, float]) -> Column:
    """Words that the document lacks add their whole share; the others are compared."""
    common = m["common"]
    table = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    total = F.get(common, F.size(common) - 1)["end"]

    def add(x: Column, i: Column) -> Column:
        q = F.coalesce(F.try_element_at(table, x["word"]), F.lit(0.0))
        return _part((x["end"] - F.when(i == 0, 0).otherwise(F.get(common, i - 1)["end"])) / total, q) - q

    return F.sqrt(F.greatest(F.aggregate(F.transform(common, add), F.lit(1.0), lambda a, x: a + x), F.lit(0.0)) / 2)


def rate(measured: DataFrame, references: list[dict], measures: str = "measures", into: str = "quality") -> DataFrame:
    """``measured`` with a struct column ``into``: base_failed, class_distance, word_distance and kept.

    ``measured`` should be a computed table: the distances refer to its counts many times.
    Each distance is the one to the nearest language. It is null, and not held against
    the document, for a text below the minimum lengths or where no language is known.
    """
    m = F.col(measures)
    nearest = lambda parts: F.least(*parts, F.lit(1.0)) if parts else F.lit(None).cast("double")
    classes = F.when(m["n_chars"] >= FEWEST_CHARS, nearest([class_distance(m, r["classes"]) for r in references]))
    enough = F.get(m["common"], F.size(m["common"]) - 1)["end"] >= FEWEST_COMMON
    words = F.when(enough, nearest([word_distance(m, r["words"]) for r in references if r["words"]]))
    rated = F.struct(base_failed(m).alias("base_failed"), classes.alias("class_distance"), words.alias("word_distance"))
    far = (F.coalesce(F.col(into)["class_distance"], F.lit(0.0)) > FARTHEST_CLASSES) | (
        F.coalesce(F.col(into)["word_distance"], F.lit(0.0)) > FARTHEST_WORDS)
    return measured.withColumn(into, rated).withColumn(into, F.col(into).withField("kept", ~F.col(into)["base_failed"] & ~far))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and the verdict for every document."""
    measured = settle(measure(read(spark, data_dir, "documents").select("doc_id", "lang", "text")).drop("text"))
    m = "measures."
    return rate(measured, language_references(measured)).select(
        "doc_id", m + "n_words", m + "word_chars", m + "n_symbols", m + "n_dup_lines", m + "n_repeat_words",
        "quality.base_failed", "quality.kept", "quality.class_distance", "quality.word_distance")
