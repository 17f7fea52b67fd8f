"""Queries over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (alignment, curve_packing, fingerprints, jaccard_join, language, licenses, lines, mixing,
                           near_copies, packing, quality, resampling, warc)
from churnwise.session import new_work_dir
from churnwise.sources.inputs import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def word_vocabulary() -> str:
    """Path of the word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def piece_vocabulary() -> str:
    """Path of the vocabulary of word pieces in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)


def byte_vocabulary() -> str:
    """Path of the byte-level BPE vocabulary in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)


def best_fit_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Token id matrices of all documents, packed by best-fit decreasing."""
    return packing.pack_best_fit(read_table(spark, folder, "documents"), word_vocabulary())


def curve_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the sequences packed along the curve, with a checksum of its ids."""
    pieces = curve_packing.pack_along_curve(read_table(spark, folder, "documents"), word_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, likeness to trusted text and a verdict for every document."""
    docs = read_table(spark, folder, "documents")
    ratios = quality.log_ratios(docs, quality.trusted_ids(read_table(spark, folder, "labels")))
    return quality.score_documents(docs, ratios)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to a half-edited copy and to the next document."""
    found = fingerprints.fingerprint_documents(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("signature")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        fingerprints.likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices found in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 1, 2, 3 takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.LanguageModel.fit(docs.where(~held_out), language.read_pieces(piece_vocabulary()))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as it is read back from a newly written archive."""
    path = new_work_dir(spark, "page-archive")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their 4-word shingles."""
    return jaccard_join.near_groups(read_table(spark, folder, "documents"), width=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one, and the numbers of those lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents whose words are distributed like those of the benchmark texts, in order."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary line up in every document."""
    return alignment.align_tokenizers(read_table(spark, folder, "documents"), byte_vocabulary(), piece_vocabulary())


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their 5-word shingles, and the one of each group to keep."""
    return near_copies.group_near_copies(read_table(spark, folder, "documents"))
