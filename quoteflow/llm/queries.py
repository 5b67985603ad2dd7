"""The corpus operators as queries over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import importance, languages, lines, mixing, neighbours, packing, quality, similar, token_files, urls, warc
from quoteflow.session import fresh_dir, read_table


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix of its sources at tempered shares."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_shares(docs)).drop("text")


def token_file_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return per document what the files hold."""
    out = fresh_dir(spark, "token-files")
    docs = read_table(spark, folder, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, out, tokenizer, end_id=2, words_apart=True)
    return token_files.token_digests(spark, out)


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shared_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost by every document to earlier documents, with a digest of the text that stays."""
    cleaned = lines.drop_shared_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2 to 16 KiB."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents: five-word shingles, similarity 0.75."""
    return similar.similar_documents(read_table(spark, folder, "documents"))


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = languages.train(docs.where(~languages.held_out()))
    return languages.identify(docs, model).select("doc_id", languages.held_out().alias("held_out"), "lang_pred", "score")


def url_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    bad_words = ["ads", "adult", "bets", "casino", "pills", "porn", "spam"]
    return urls.filter_urls(read_table(spark, folder, "pages"), rules, bad_words)


def nearest_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def drawn_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that resembles the benchmark texts."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    drawn = importance.draw_documents(docs, target, percent=10, min_words=20, seed=2024, keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def archived_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and return per page what the archives hold."""
    out = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), out, min_bytes=0)
    captures = warc.assemble_captures(warc.read_records(spark, out, payloads=False))
    about = F.col("metadata")[0]["fields"]
    return captures.select(
        about["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), about["refers-to-page"].cast("long").alias("refers_to"))
