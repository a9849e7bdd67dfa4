"""The corpus operators applied to a folder of tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import archives, cleaning, languages, line_copies, mixing, near_copies, pieces, toxicity, url_filters, vectors
from cohortkit.llm.storage import counted, table

PIECE_MODEL = "piece_bpe_32k.model"
#: Site rules for the crawl: all of net/ is out but for English pages, and so on.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back the text.

    ``tokenizers`` is the folder of vocabulary files, by default the one that the environment
    variable TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    docs = table(spark, root, "documents").select("doc_id", "text", F.sha1(F.col("text").cast("binary")).alias("digest"))
    decoded = pieces.decode_ids(pieces.encode_texts(docs, model).drop("text"), model)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          F.sha1(F.col("decoded").cast("binary")).eqNullSafe(F.col("digest")).alias("restored"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    model = languages.train(docs.where(~_held_out()))
    labelled = languages.label_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", _held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def document_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of line-first cleaning for every document."""
    cleaned = cleaning.clean_lines(table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_clean_words")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and read them back.

    Pages with equal HTML of 1000 bytes or more are stored once, in the record of the largest
    page id; the others are revisits of it.
    """
    pages = table(spark, root, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.where(F.octet_length("html") >= 1000).select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).where("pages > 1")
    revisits = digests.join(shared, "digest").where("page_id < stored").select("page_id", "stored")
    uri = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    records = pages.join(revisits, "page_id", "left").select(
        uri("page_id").alias("record_id"), "url", F.col("html").alias("payload"), uri("stored").alias("refers_to"))
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return archives.read_archives(archives.write_archives(records)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that an earlier line repeats."""
    return line_copies.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source")
    sources = mixing.source_sizes(docs)
    taken = mixing.mix_sources(docs, sources).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    sizes = docs.select("doc_id", F.col("source").alias("of"), mixing.word_count("text").alias("size")).join(taken, "doc_id", "left")
    return (sizes.join(sources, F.col("of").eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the site rules allow each page's URL, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filters.judge_urls(table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of all documents, by sets of four-word shingles."""
    return near_copies.near_copies(table(spark, root, "documents"), width=4, percent=80)


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.9 or more."""
    return vectors.similar_vectors(table(spark, root, "embeddings"), cosine=0.9)


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A toxicity model of the labelled documents not held out.

    Labels are picked before they meet the texts, so that only texts to learn from are read whole."""
    labels = table(spark, root, "labels").select("doc_id", "toxic").where("toxic is not null").where(~_held_out())
    labels = counted(toxicity.bounded_sample(labels, "doc_id"), "toxic_labels")
    return toxicity.train(table(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents not held out."""
    scored = toxicity.score_toxicity(table(spark, root, "documents").select("doc_id", "text"), toxicity_model(spark, root))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
