"""The corpus operators applied to the tables of a folder: documents, labels, embeddings and pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.llm import (curve_packing, language, near_duplicates, page_text, permutation_index, personal_data, sharding,
                        source_mixing, token_alignment, token_files, toxicity, vector_approximation)
from kmpost.llm.tokenization import tokenizer_file
from kmpost.session import scratch_dir
from kmpost.sources.tables import table_path

TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(_fold(4) != 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "matched_terms")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs.filter(_fold(3) != 1))
    return language.identify_languages(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    return permutation_index.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the largest inner product for every fiftieth vector."""
    return vector_approximation.largest_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files and returns what is read back, as place, length and checksum."""
    path = f"{scratch_dir(spark, 'token-files')}/tokens"
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    return source_mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "virtual_finish")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates.near_duplicate_classes(spark, _table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    found = personal_data.find_personal_data(spark, _table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as bigint)").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1,024 tokens."""
    return curve_packing.pack_documents(spark, _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of equal row counts."""
    return sharding.shard_documents(spark, _table(spark, folder, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    return page_text.extract_pages(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return token_alignment.align_tokenizers(spark, _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                            tokenizer_file("piece_bpe_32k.model"))
