"""Ready-to-run queries over a folder of tables: documents, pages, labels, benchmark and embeddings as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm import (
    exact_copies,
    language_model,
    licenses,
    mixing,
    packing,
    personal_data,
    quality,
    search,
    toxicity,
    urls,
    warc,
    whitening,
)
from fundflow.llm.shared import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies but for white space, and which of them stay."""
    found = exact_copies.find_copies(_table(spark, folder, "documents"), every_digest=True)
    return found.withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of the sources by weight, and when in training."""
    return mixing.mix(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.scan(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality.score(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives that hold each payload once, and lists the records read back from them."""
    archives = new_folder(spark, "archives")
    warc.write(_table(spark, folder, "pages"), archives)
    return warc.read(spark, archives, payloads=False).drop("url")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """url and bad for each page whose document is labelled.

    The number that ends a page's path is the doc_id of the document that it shows; a document of low quality or with
    toxic text makes a bad page.
    """
    number = F.regexp_extract(urls.path(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    shown = pages.select("url", number.alias("number")).selectExpr("url", "try_cast(number as bigint) as doc_id")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = labels.groupBy("doc_id").agg(F.max(bad).alias("bad"))
    return shown.join(outcomes, "doc_id").select("url", "bad")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages a crawl would allow or block, by rules and by the reputation of their hosts."""
    pages = _table(spark, folder, "pages")
    return urls.judge(pages, page_outcomes(pages, _table(spark, folder, "labels")))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the exact matches."""
    found = personal_data.find(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(f"n_{kind}" for kind in personal_data.KINDS),
        F.sha2(personal_data.as_text(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        personal_data.as_text(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the corpus."""
    return language_model.score(_table(spark, folder, "documents"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a fifth of the documents is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    lexicon = toxicity.learn(docs, labels.where(~held_out))
    return toxicity.score(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading uncorrelated components of all embeddings."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
