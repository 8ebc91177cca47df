"""Jobs over the text tables: each applies one operator to a whole table and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from mobility_lake.llm import fuzzy_lines, language_id, line_rules, ngram_join, piece_matching, repeated_passages
from mobility_lake.llm import source_mix, target_resampling, token_alignment, token_counts, token_files, vector_graph, vector_tree
from mobility_lake.llm.tables import scratch_path, stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, by 80% similar five-word shingles."""
    return ngram_join.similar_groups(_table(spark, folder, "documents")).drop("is_first", "text_key")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line-rule counts and the verdict on each document."""
    judged = line_rules.judge_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(F.col(c).alias(c.removeprefix(line_rules.PREFIX)) for c in judged.columns[2:]))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, repeating."""
    plan = source_mix.mix_plan(_table(spark, folder, "documents"))
    rows = plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "finish")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, how many of them repeat an earlier line, and a digest of the rest."""
    cleaned = fuzzy_lines.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", F.col("line_dedup_lines").alias("n_lines"), F.col("line_dedup_removed").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of 35 words that occur again anywhere."""
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into seekable token files, and describe each document as read back."""
    docs = _table(spark, folder, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), scratch_path(docs, "token-ids")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 512; starts with an empty cache."""
    docs = _table(spark, folder, "documents")
    counts = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"), scratch_path(docs, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return vector_tree.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of SentencePiece ids, their checksum, and whether they decode to its text."""
    docs = _table(spark, folder, "documents")
    model = _tokenizer("piece_bpe_32k.model")
    encoded = piece_matching.encode_pieces(docs.select(F.struct("doc_id", F.xxhash64(F.translate(F.coalesce("text", F.lit("")), "\u2581", " ")).alias("text_key")).alias("doc_id"), "text"), model)
    decoded = piece_matching.decode_pieces(stored(encoded, "piece-ids"), model)
    return decoded.select("doc_id.doc_id", "n_pieces", "ids_crc32", (F.xxhash64("text") == F.col("doc_id.text_key")).alias("round_trip"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a third of them is held out of the training."""
    docs = _table(spark, folder, "documents")
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))
    network = language_id.learn_languages(docs.where(part != 1))
    found = language_id.identify_languages(docs, network)
    return found.select("doc_id", (part == 1).alias("held_out"), "lang_pred", "score")


def target_resampling_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the quarter of the documents that reads most like the benchmark texts."""
    return target_resampling.resample_to_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates, by a cosine of 0.95, and the group it belongs to."""
    return vector_graph.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model line up in each document."""
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
