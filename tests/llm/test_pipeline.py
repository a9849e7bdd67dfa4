"""The pipeline over the smallest tables, and held-out accuracy of the trained models."""

from pyspark.sql import functions as F
from cohortkit.llm import queries
from cohortkit.llm.storage import table


def test_held_out_accuracy(spark, data_dir, sf01):
    larger = f"{data_dir}/sf0.1"  # the smaller tables hold out six toxic documents
    labels = table(spark, larger, "labels").select("doc_id", "toxic")
    toxic = queries.document_toxicity(spark, larger).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share"))
    share = {r.toxic: r.share for r in toxic.collect()}
    assert share[1] >= 0.85 and share[0] <= 0.02

    docs = table(spark, sf01, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, sf01).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert found.first()[0] >= 0.97
