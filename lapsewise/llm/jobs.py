"""The corpus jobs over a folder of tables; each takes ``(spark, tables_dir)`` and
returns one summary row per record of its table.

The operators return texts, spans, token ids or files; the jobs reduce those to
counts and digests, so that two runs over a corpus can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.stored import new_folder, written
from lapsewise.llm import (
    bpe, chat_trees, decontamination, manifest, pii, posting_lists, quality_rules, recompression_dedup, sharding, simhash, suffix_dedup, warc,
)
from lapsewise.llm.columns import text_or_empty


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality filter keeps it.

    The rules are learned from the quality labels of the same folder.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = written(quality_rules.measure_texts(docs, "m").select("doc_id", "m"), "text-measures")
    m = F.col("m")
    failed = quality_rules.base_failed(m)
    # Texts that fail the base check are out anyway: no rule has to find them.
    rules = quality_rules.learn_from_labels(measured.where(~failed), table(spark, tables_dir, "labels"), "m")
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.passes(rules, m)).alias("kept"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a passage of a benchmark item, with the item and the overlap."""
    docs, benchmark = (table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontamination.find_overlaps(docs, benchmark)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certain personal data of every document by kind, and all spans with those that the trees choose."""
    docs = table(spark, tables_dir, "documents")
    found = pii.find_spans(docs, pii.train_chooser(docs))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("certain", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary for many languages in a folder of tokenizers, ``TOKENIZER_DIR`` if not given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    ranks = bpe.read_ranks(ranks_path())
    encoded = bpe.encode(table(spark, tables_dir, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and list the records read back from them."""
    records = warc.read_archives(spark, warc.write_archives(table(spark, tables_dir, "pages")))
    return records.select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def place_in_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and place of every document; a document weighs its UTF-8 bytes and 16 more."""
    text = text_or_empty("text")
    crc = F.crc32(text.cast("binary"))
    sized = written(table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), crc.alias("text_crc32"),
        sharding.virtual_slot(F.col("doc_id"), crc).alias("virtual_slot"),
    ), "sized")
    slot_map = sharding.balanced_map(sharding.slot_sizes(sized), shards)
    stored = sharding.store_map(spark, slot_map, new_folder(spark, "slot-map"), version=1)
    return sharding.place(sized, stored, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and summarise what is read back."""
    chats = chat_trees.format_trees(chat_trees.as_chain(turns))
    said, learned = chat_trees.read_turns(F.col("formatted")), chat_trees.read_learned(F.col("formatted"), F.col("loss_spans"))
    lines = F.array_join(F.transform("said", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.withColumns({"said": said, "learned": learned}).select(
        F.col("tree").alias("conv_id"), F.size("said").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def cut_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once 50-byte strings of earlier documents are cut."""
    found = suffix_dedup.cut_repeated_strings(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once 13-word passages of earlier documents are cut."""
    found = recompression_dedup.cut_repeated_passages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return posting_lists.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def prove_documents(docs: DataFrame, received: str) -> DataFrame:
    """Prove for every document that it belongs to the dataset, and show which were changed.

    ``received`` is a column with the text as someone hands it over; a text that differs from
    the one the dataset was hashed with leads to another root.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    claimed = F.when(~F.col(received).eqNullSafe(F.col("text")), manifest.row_hash(*fields, F.col(received)))
    leaf = manifest.row_hash(*fields, F.col("text"))
    proven = manifest.prove_rows(docs, F.col("source"), F.col("doc_id"), leaf, claimed, F.col("doc_id"))
    return proven.select(
        F.col("kept").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
