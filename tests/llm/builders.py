"""Small document tables for the tests; all texts are made up."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in zip(ids, texts)], SCHEMA).repartition(3)
