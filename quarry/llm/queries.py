"""The operators with production parameters over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, fingerprints, katz, lines, packing, phrases, ranking, shingles, substrings, token_counts, token_files, top_k, toxicity
from quarry.session import new_work_dir
from quarry.sources.tables import load_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(load_table(spark, tables_dir, "documents"), WORD_VOCABULARY, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and give each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(load_table(spark, tables_dir, "documents"), path, WORD_VOCABULARY, end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    encoded = byte_bpe.encode_documents(load_table(spark, tables_dir, "documents"), BYTE_VOCABULARY)
    return byte_bpe.decode_documents(encoded, BYTE_VOCABULARY).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How like a document's fingerprint is to that of its half-replaced text and to the next document's."""
    found = fingerprints.fingerprint_edits(load_table(spark, tables_dir, "documents"), half_replaced)
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every 50th vector."""
    return top_k.top_k(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels, chosen by document id, is held out of training."""
    docs, labels = (load_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_on_labels(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.score_with(model)("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= toxicity.CUT).cast("int"))


def backoff_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document by a backoff model; a seventh of the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = katz.score_documents(load_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        F.col("add_one").alias("base_score"), "score")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text once each group of repeated lines is left in one place only."""
    found = lines.remove_repeated_lines(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "text", "lines_removed")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return shingles.similar_groups(load_table(spark, tables_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document holds."""
    found = substrings.remove_repeated_strings(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose two or three words belong together most."""
    return phrases.top_phrases(load_table(spark, tables_dir, "documents"))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best, to see where benchmark texts have leaked."""
    return ranking.rank_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"), k=10)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and whether it is too long for a window of 2048."""
    found = token_counts.count_tokens(load_table(spark, tables_dir, "documents"), WORD_VOCABULARY)
    return found.withColumn("over_limit", F.col("n_tokens") > 2048)
