"""Ready-made jobs over the tables of a data folder, one per operator, with production settings.

Each function takes (spark, data folder), applies its operator to the whole
table and returns compact columns: counts, positions and digests that are
derived from the operator's real output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landshift.llm.capfilter import near_vectors
from landshift.llm.chat import chat_digests, format_chats
from landshift.llm.forest import nearest_vectors
from landshift.llm.langid import fit_languages, identify_languages
from landshift.llm.licences import scan_licences
from landshift.llm.linededup import drop_shared_lines
from landshift.llm.manifest import build_manifest, check_documents, proof_digest
from landshift.llm.mixing import mix_sources
from landshift.llm.packing import pack_documents
from landshift.llm.resampling import resample
from landshift.llm.scoring import fit_ngrams, score_documents
from landshift.llm.sharding import shard_documents
from landshift.llm.simhash import simhash_groups
from landshift.sources.tables import read_table


def fold(folds: int):
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def rank_file() -> bytes:
    """The byte-pair ranks in the folder named by TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences; one row per piece, its ids as a checksum."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), rank_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in a mixture of the sources, weighted by the square root of their volume."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "mix_slot", "mix_offset", "mix_block", "mix_share")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen a quarter of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes; one row per document with a text checksum."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    text = F.coalesce(F.col("text"), F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format stored conversations and sum up what reads back; each row is a whole message of its own.

    Rows of a conversation go by turn; rows of the same turn stay apart.
    """
    message = F.struct(F.col("turn"), F.xxhash64("role", "text"), F.monotonically_increasing_id())
    events = conversations.select("conv_id", message.alias("message"), F.lit(0).alias("seq"),
                                  F.lit("delta").alias("kind"), "role", "text")
    return chat_digests(format_chats(events))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings at a cosine of 0.95 or more and group them."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), neighbours=20)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of the documents that read like a known licence notice."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with an n-gram model that has not seen a tenth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(10) == 0, F.lit(False))
    model = fit_ngrams(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, in proportion to how much they read like the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines that five or more documents share; one row per document with a digest of what stays."""
    return drop_shared_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_against_manifest(before: DataFrame, after: DataFrame) -> DataFrame:
    """Make a manifest of the documents ``before`` and hold those ``after`` against it; proofs as a digest."""
    return check_documents(build_manifest(before), after).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", "verified")
