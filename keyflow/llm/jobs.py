"""The operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import collocations, contamination, language, near_duplicates, packing, pattern_packing, periodic_runs, quality, repeats, secrets, sharding, url_filter
from keyflow.llm.tables import read


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and place in it; shards hold nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text) + 8
    key = sharding.spread_key(F.col("text"), F.col("doc_id"))
    placed = sharding.histogram_shards(read(spark, folder, "documents"), shards, key, size)
    return placed.select("doc_id", size.cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, share of text lost to line rules and verdict for every document."""
    judged = quality.clean(read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents tokenized and packed into sequences of 2,048 ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def answered_questions(conversations: DataFrame) -> DataFrame:
    """Every answer of a conversation (conv_id, turn, text), with the turn just
    before it as ``question``: null where there is none or it is an answer too.
    Where a turn is stored repeatedly, the question is its smallest text."""
    answer = F.col("role") == "assistant"
    asked = conversations.where(~answer).groupBy("conv_id", (F.col("turn") + 1).alias("turn")).agg(F.min("text").alias("question"))
    return conversations.where(answer).select("conv_id", "turn", "text").join(asked, ["conv_id", "turn"], "left")


def packed_conversations(spark: SparkSession, folder: str, tokenizer: str | None = None, segments: int = 12, loss_tokens: int = 1536) -> DataFrame:
    """All answers with their questions, packed for instruction tuning: a
    sequence holds at most 2,048 ids, ``segments`` answers and ``loss_tokens``
    ids of answers, as questions bear no loss."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(answered_questions(read(spark, folder, "conversations")), tokenizer, keep=("conv_id", "turn"), prompt="question",
                          segments=segments, loss_tokens=loss_tokens)
    return pieces.select("conv_id", "turn", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("doc_tokens").alias("example_tokens"), "sequence_id", "offset")


def pattern_packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents tokenized and packed, whole where they fit, into as few
    sequences of 2,048 ids as their lengths allow."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pattern_packing.pack(read(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def run_report(documents: DataFrame) -> DataFrame:
    """The longest run of repeated words in every document, and digests of all
    its runs and of what stays when each is reduced to its first period."""
    found = periodic_runs.find_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("place"), (-r["period"]).alias("repeat"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.repeat")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.place")).alias("start"), length.alias("length"), period.alias("period"),
                        F.expr("1000 * longest.length div -longest.repeat").alias("exponent_milli"), F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to five words in every language."""
    return collocations.collocations(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest
    of those found by fixed patterns."""
    found = secrets.find(read(spark, folder, "documents").select("doc_id", "text"))
    every = F.col("secrets")
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(every, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(every, lambda s: s["kind"].isin(*secrets.PATTERNS))
    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(every).alias("spans"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, word for word."""
    found = contamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    found = near_duplicates.near_duplicates(read(spark, folder, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language from its text, declared language and source."""
    documents = read(spark, folder, "documents")
    model = language.fit(documents)
    found = language.identify(documents, model, declared=F.col("lang"), host=F.col("source"))
    return found.select("doc_id", "language", "confidence", "kept")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's language from its visible text, the ``lang`` attribute
    of its markup, its address suffix and its host."""
    model = language.fit(read(spark, folder, "documents"))
    host = url_filter.host_of(F.col("url"))
    visible = F.regexp_replace(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->", " "), "<[^>]*>", " ")
    pages = read(spark, folder, "pages").select("page_id", visible.alias("text"), host.alias("host"), F.regexp_extract("html", r"<html[^>]*\blang=[\"']?([A-Za-z-]+)", 1).alias("declared"))
    found = language.identify(pages, model, declared=F.col("declared"), suffix=F.substring_index("host", ".", -1), host=F.col("host"))
    return found.select("page_id", "language", "confidence", "kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of 200 bytes that occur
    more than once, and a digest of what remains."""
    found = repeats.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
