"""The stages of the corpus pipeline one after the other, on small tables made up for the tests."""

import tempfile
from collections import Counter

import corpus_pipeline
from corpus_rows import CLASHES, frame
from pyspark.sql import functions as F


def run(spark, docs):
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_a_corpus_without_labels_goes_through_all_stages(spark):
    docs = frame(spark).withColumn("lang", F.lit(None).cast("string")).withColumn("mix", F.lit("kept"))
    result = run(spark, docs).cache()
    assert result.columns == [*docs.columns, "ids"]
    assert result.where(" or ".join(f"`{c}` <> 'kept'" for c in [*CLASHES, "mix"])).isEmpty()
    found = result.select("doc_id", "text", "n_chars", "ids").collect()
    assert len({r.doc_id for r in found}) > 30 and all(r.ids for r in found)
    assert all(r.n_chars == len(r.text) for r in found)
    # The line that many texts share is left in one document, of which the mix takes three copies at most.
    holders = Counter(r.doc_id for r in found if "this line recurs" in r.text.lower())
    assert len(holders) <= 1 and all(n <= 3 for n in holders.values())


def test_an_empty_corpus_stays_empty(spark):
    assert run(spark, frame(spark, [])).isEmpty()


def test_texts_without_a_letter_go_where_languages_are_known(spark):
    docs = frame(spark, [(i, f"ka lo mi tu {i}", "xx", "s", 12) for i in range(40)] + [(99, "12 34", "xx", "s", 5), (98, None, None, None, None)])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
