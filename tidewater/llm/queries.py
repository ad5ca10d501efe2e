"""Each operator over a folder of tables, with the parameters used in production.

The functions take a session and the folder and return narrow, checkable rows: ids, counts
and digests instead of whole texts and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import alignment, chat, contamination, lsh_forest, merkle, packing, page_text, quality, recurrent_lm, repetition, surrogates, token_shards, toxicity
from tidewater.llm.tokens import vocabulary
from tidewater.session import scratch_path

#: Surrogates differ with the key; a deployment sets its own secret here.
SURROGATE_KEY = os.environ.get("TIDEWATER_SURROGATE_KEY", "surrogates")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_shards_written(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as wavelet-matrix token shards and digest what the files give back."""
    path = scratch_path(spark, "token-shards")
    token_shards.write(_table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)
    return token_shards.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 ids: one row for each piece of a document."""
    pieces = packing.pack(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group"
    )


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of all documents, and whether each is kept."""
    counts = repetition.repetition(_table(spark, folder, "documents"))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that occur in benchmark items, and a digest of the items."""
    found = contamination.overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", contamination.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contamination.contaminated().alias("contaminated"),
    )


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three folds out of four."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = toxicity.fit(docs, labels.filter(_fold(4) != 2))
    return toxicity.score(docs.select("doc_id", "text"), weights).select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for the personal data in them."""
    return surrogates.replace(_table(spark, folder, "documents").select("doc_id", "text"), SURROGATE_KEY)


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what the training text gives back."""
    rendered = chat.render(chat.canonical(chat.gather(rows))).select("conv_id", "segments")
    texts = rendered.select("conv_id", chat.rendered_text(F.col("segments")).alias("formatted"), chat.read_loss(F.col("segments")).alias("loss"))
    read = texts.withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of each document among texts with a Jaccard similarity of 0.8 or more."""
    return lsh_forest.similar_texts(_table(spark, folder, "documents")).select("doc_id", "class_id", "class_text", "n_links")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model that learns from four folds out of five."""
    return recurrent_lm.likelihoods(_table(spark, folder, "documents"), _fold(5) == 1)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Merkle manifest of all documents and check a copy against it, where every other text lost its line ends."""
    docs, path = _table(spark, folder, "documents"), scratch_path(spark, "manifest")
    merkle.write(docs, path)
    changed = docs.filter((_fold(2) == 0) & F.col("text").contains("\n"))
    changed = changed.select(merkle.leaf_digest().alias("leaf"), merkle.leaf_digest(text=F.translate("text", "\n", "")).alias("found")).distinct()
    proofs = merkle.proofs(spark, path).select("doc_id", *(F.lower(F.hex(x)).alias(x) for x in ("leaf", "subroot", "root")), "path")
    root = merkle.folded(F.coalesce("found", "leaf"), F.col("path"))
    read = proofs.join(changed, "leaf", "left").withColumn("folded_root", root)
    return read.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of two folds out of three."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit(docs, labels.filter(_fold(3) != 1), metadata=("n_chars",))
    scores = quality.score(docs.select("doc_id", "text", "n_chars"), model, metadata=("n_chars",))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two vocabularies over all documents, and compare the links with those of the whole corpus."""
    found = alignment.link_scores(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
