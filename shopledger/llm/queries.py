"""The operators applied to a folder of tables, one function of (spark, location) each.

TOKENIZER_DIR names the folder with the tokenizers' vocabulary files, unless a
path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import byte_bpe, periodic_runs, quality_model, quality_rules, token_files, warc
from shopledger.llm.chat_format import format_conversations, read_loss, read_turns, text_part
from shopledger.llm.conversation_repair import repair_conversations, summarise
from shopledger.llm.decontamination import add_contamination
from shopledger.llm.hilbert_shards import add_shards
from shopledger.llm.language_id import add_text_evidence, fuse, stored
from shopledger.llm.license_scan import add_licences
from shopledger.llm.simhash_dedup import near_duplicates
from shopledger.session import scratch_location

N_SHARDS = 16


def _read(spark: SparkSession, location: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet").select(*columns)


def _tokenizer_file(name: str, folder: str | None) -> str:
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def byte_vocabulary(folder: str | None = None) -> str:
    """The rank file of the byte-level vocabulary for many languages."""
    return _tokenizer_file("byte_bpe_multi_50k.tiktoken", folder)


def rule_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Every document's measurements and failed rules, with the verdicts of the base and the training policy."""
    judged = quality_rules.add_ledger(_read(spark, location, "documents", "doc_id", "text")).select("doc_id", "ledger")
    failed = F.col("ledger.failed")
    kept = quality_rules.passes(failed, quality_rules.BASE) & quality_rules.passes(failed, quality_rules.TRAINING)
    return judged.select("doc_id", "ledger.measures.*", failed.alias("failed"),
                         (~quality_rules.passes(failed, quality_rules.BASE)).alias("base_failed"), kept.alias("kept"))


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document stands verbatim in benchmark texts, and in which."""
    found = add_contamination(_read(spark, location, "documents", "doc_id", "text"), _read(spark, location, "benchmark", "item_id", "text"))
    c = "contamination"
    return found.select(
        "doc_id", f"{c}.n_words", f"{c}.n_hit", F.size(f"{c}.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(f"{c}.items", ",").cast("binary"), 256).alias("items_sha256"), f"{c}.contaminated", f"{c}.longest")


def licence_wording(spark: SparkSession, location: str) -> DataFrame:
    """Licences that each document names or grants."""
    found = add_licences(_read(spark, location, "documents", "doc_id", "text")).select("doc_id", "licences.*")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("labels", "templates")), ",").alias("labels"), F.col("covered").alias("score"))


def stored_tokens(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids in id order, read the files back, and sum up what they hold."""
    folder = scratch_location(spark, "tokens")
    definition = token_files.read_definition(spark, _tokenizer_file("word_bpe_49k.json", tokenizers))
    token_files.write_tokens(_read(spark, location, "documents", "doc_id", "text"), definition, folder)
    return token_files.with_checksum(token_files.read_tokens(spark, folder)).select("doc_id", "start", "n_tokens", "ids_crc32")


def _held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones outside the held-out fifth."""
    folder = scratch_location(spark, "features")
    quality_model.add_features(_read(spark, location, "documents", "doc_id", "text")).drop("text").write.parquet(folder)
    featured = spark.read.parquet(folder)
    labels = _read(spark, location, "labels", "doc_id", "quality").where(~_held_out("doc_id"))
    model = quality_model.fit_on(featured.join(labels, "doc_id"), "doc_id")
    return quality_model.add_score(featured, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def byte_tokens(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    ranks = byte_bpe.read_ranks(spark, byte_vocabulary(tokenizers))
    encoded = byte_bpe.add_tokens(_read(spark, location, "documents", "doc_id", "text"), ranks).select("doc_id", "encoded.ids")
    return byte_bpe.add_bytes(encoded, ranks).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded.bytes", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Sixteen shards of equal row counts, each narrow in source, language, size and id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _read(spark, location, "documents", "doc_id", "text", "source", "lang").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = add_shards(rows.checkpoint(), ["source", "lang", "size", "doc_id"], ["doc_id", "text_crc32"], N_SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "curve")


def languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of all documents and crawled pages. A page declares one in its markup, a document in its metadata."""
    documents = _read(spark, location, "documents", "doc_id", "text", "lang", "source").select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
        F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))
    host = F.lower(F.regexp_extract("url", "^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]*)", 1))
    pages = _read(spark, location, "pages", "page_id", "url", "html").select(
        F.lit(None).cast("long").alias("doc_id"), "page_id",
        F.regexp_replace("html", "(?is)<(script|style)\\b.*?</\\1>|<[^>]*>", " ").alias("text"),
        F.lower(F.regexp_extract("html", "(?i)<html[^>]*\\slang\\s*=\\s*[\"']?([a-z]+)", 1)).alias("declared"),
        host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))
    scored = add_text_evidence(documents.unionByName(pages), "seen").drop("text")
    return fuse(stored(scored, "scored-texts"), "seen").select("doc_id", "page_id", "language.*")


def chat_texts(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts, then read turns and loss mask back from the formatted text."""
    out = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(read_loss(F.col("formatted"), F.col("loss")), "")
    return out.select(
        "conv_id", F.size(said).cast("long").alias("n_turns"), F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by three differing bits or fewer."""
    found = near_duplicates(_read(spark, location, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Each text's periodic runs, the one that repeats most often, and the text without the repetitions."""
    runs = F.col("repeats.runs")
    # Runs come by start, then period, so the first of equal exponents stays. Fractions are compared without rounding.
    most = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.add_runs(docs.select("doc_id", "text"))
    return found.withColumn("most", most).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("repeats.collapsed").cast("binary"), 256).alias("collapsed_sha256"), "repeats.n_words")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of the ``conversations``, the cheapest repair, and the digest of the repaired turns."""
    gaps = turns.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    found = conversations.select("conv_id").distinct().join(gaps, "conv_id", "left").join(summarise(repair_conversations(turns)), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages as web archives, repeated ones as revisits, and tell from the archives what became of each."""
    folder, prefix = scratch_location(spark, "warc"), "urn:page:"
    pages = warc.mark_revisits(_read(spark, location, "pages", "page_id", "url", "html"))
    named = [F.concat(F.lit(prefix), F.col(c).cast("string")).alias(n) for c, n in (("page_id", "id"), ("refers_to", "refers_to"))]
    warc.write_warc(pages.select(*named, F.col("url").alias("uri"), F.col("html").alias("payload")), folder, date="2024-12-31T00:00:00Z")
    records = warc.read_warc(warc.written_files(spark, folder), payloads=False).where("gap IS NULL").drop("payload").checkpoint()
    full = records.where("type = 'response'").select(F.col("id").alias("refers_to"), "digest", F.col("size").alias("full")).distinct()
    page = [F.substr(c, F.lit(len(prefix) + 1)).cast("long") for c in ("id", "refers_to")]
    return records.join(full, ["refers_to", "digest"], "left").select(
        page[0].alias("page_id"), F.coalesce("full", "size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page[1].alias("refers_to"))
