"""The stages on a few odd documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import PRIVATE, SCHEMA, documents


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    docs = spark.createDataFrame(documents(), SCHEMA)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, "").write.parquet(str(tmp_path / str(number)))
        result = spark.read.parquet(str(tmp_path / str(number)))
        if number == len(corpus_pipeline.STAGES) - 1:
            assert result.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
            break
        assert result.dtypes == docs.dtypes and 0 < result.count() <= before
        docs = result
    texts = [row["text"] for row in docs.collect()]
    assert len(set(texts)) == len(texts)
    assert not any(PRIVATE[9:20] in text for text in texts)


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame(documents(5), SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.identify_languages(spark, docs, "").collect()
    with_letters = [row[1] for row in documents(5) if any(map(str.isalpha, row[1] or ""))]
    assert sorted(row["text"] for row in found) == sorted(with_letters)


def test_missing_languages_are_filled_in(spark):
    rows = documents()
    hidden = F.when(F.col("doc_id") % 5 != 0, F.col("lang"))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lang", hidden)
    found = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert all(row["lang"] for row in found)
    known = {row[0]: row[2] for row in rows if row[2]}
    right = [row["lang"] == known[row["doc_id"]] for row in found if row["doc_id"] in known]
    assert sum(right) > 0.95 * len(right)


def test_only_copies_go_where_ids_repeat_or_are_missing(spark):
    copy, clean, third = ("%s text with enough words to be told apart" % x * 3 for x in "abc")
    rows = [(7, copy), (7, clean), (3, copy), (None, clean), (None, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert sorted((row["text"], row["doc_id"]) for row in found) == [(copy, 3), (clean, 7), (third, None)]
