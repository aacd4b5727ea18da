"""Corpus jobs: each takes ``(spark, source_dir)``, applies one operator to the
whole ``documents`` table there and returns one row per document or piece, with
checksums in place of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import piece_bpe
from ledgerline.llm.byte_bpe import decode_documents, encode_documents
from ledgerline.llm.exact_dedup import duplicate_groups
from ledgerline.llm.near_duplicates import near_duplicate_groups
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.periodic_runs import find_periodic_runs
from ledgerline.llm.personal_data import BASE_KINDS, detect_personal_data, fit_segment_field
from ledgerline.llm.quality import fit_quality_model, judge_documents
from ledgerline.llm.repeated_passages import remove_repeated_passages
from ledgerline.llm.sharding import assign_shards
from ledgerline.llm.training_order import write_training_order
from ledgerline.session import fresh_run_dir
from ledgerline.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document packed into training windows of 4096 tokens."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    groups = duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def corpus_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in one of 8 shards that hold nearly the same number of bytes."""
    text = F.coalesce("text", F.lit(""))
    # Texts stay where they are read; a hash says which are equal.
    digests = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.hex(F.xxhash64(text)).alias("content")
    )
    placed = assign_shards(digests, F.col("size"), F.col("content"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def training_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus written as shards in a shuffled order: the place and documents of every sequence."""
    docs = read_table(spark, source_dir, "documents")
    written = write_training_order(docs, tokenizer_file("word_bpe_49k.json"), fresh_run_dir(spark, "training_order"))
    return written.select("slot", "shard", "byte_offset", "ids_crc32", F.col("documents").alias("doc_ids"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document, and whether the quality rules keep it."""
    docs = read_table(spark, source_dir, "documents")
    return judge_documents(docs, fit_quality_model(docs, read_table(spark, source_dir, "labels")))


def encoded_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_documents(read_table(spark, source_dir, "documents"), ranks)
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    decoded = decode_documents(
        encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), "ids"), ranks
    )
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a checksum of the pattern spans, and all spans."""
    docs = read_table(spark, source_dir, "documents")
    found = detect_personal_data(docs, fit_segment_field(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses when passages that the corpus repeats are removed."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run.end - run.start)
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of shingles and the group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_bpe.encode_documents(read_table(spark, source_dir, "documents"), model)
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), "ids")
    decoded = piece_bpe.decode_documents(digests, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Every document's number of repeating stretches, the one with most periods, and checksums of all and of what is left."""
    found = find_periodic_runs(docs)
    # Quotients of whole numbers below 2**26 are equal as doubles only if they are equal.
    most = F.expr("array_max(transform(runs, r -> struct(r.length / r.period AS periods, -r.start AS place, -r.period AS period, r.length AS length)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.place")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
