"""Corpus jobs of ``(spark, data_dir)``: each reads its tables, applies an operator and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import language, licenses, mixing, quality, toxicity, vector_codes
from cartlens.llm.decontamination import contained_items
from cartlens.llm.repeated_passages import remove_repeats
from cartlens.llm.similarity import similar_groups
from cartlens.llm.tables import read
from cartlens.llm.token_counts import count_tokens
from cartlens.llm.url_filter import judge_urls


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "repetitions", "taken")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of each document: places of the base phrases, labels and the best coverage."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    base = F.col("label").isin(*licenses.BASE_LABELS) & (F.size("exact") > 0)
    other = ~F.col("label").isin(*licenses.BASE_LABELS)
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    found = (licenses.license_spans(docs).groupBy("doc_id", "text_hash")
             .agg(F.sum(F.when(base, F.size("exact"))).cast("long").alias("n_base"),
                  F.min(F.when(base, F.element_at("exact", 1))).alias("first_word"),
                  F.max(F.when(base, F.element_at("exact", -1))).alias("last_word"),
                  joined(F.when(base, F.col("label"))).alias("base_labels"),
                  joined(F.when(base | other, F.col("label"))).alias("labels"),
                  F.max(F.when(base | other, F.col("coverage"))).alias("score"))
             .withColumnRenamed("doc_id", "_doc"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("_hash"), licenses.count_words(F.col("text")).alias("n_words"))
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("text_hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))


def held_out(doc_id: Column) -> Column:
    """Whether a labelled document is kept for measuring: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document under a byte-level vocabulary of 50,000 merges."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item found."""
    return contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that the sample reads like those labelled as good."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.resample(docs, read(spark, data_dir, "labels").where("quality = 1"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: 3-word shingles, similarity 0.9 or more."""
    return similar_groups(read(spark, data_dir, "documents"), n=3, min_similarity=0.9)


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand earlier in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


#: Verdicts on parts of the web, used where no host's pages have to speak for themselves.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(read(spark, data_dir, "embeddings"))
    return vector_codes.error_by_label(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its URL or else its host's reputation."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
