"""Jobs over a folder of crawl tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bruisewatch.llm import (
    alignment,
    decontamination,
    fuzzy_lines,
    language_mixture,
    line_quality,
    near_documents,
    neighbours,
    packing,
    toxicity,
    url_rules,
    vector_graph,
    warc,
)
from bruisewatch.session import run_dir

#: Labelled documents that the driver fits a model to.
TOXICITY_SAMPLE = 16_000
QUALITY_SAMPLE = 4_000

#: Equal payloads of at least so many bytes are archived once.
REVISIT_BYTES = 1000

#: Host, path and verdict of the rules that a crawl of these sites is held to.
CRAWL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
               ("net", "/es/", "block"), ("net", "/fr/", "block")]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def held_out() -> Column:
    """Whether a document is kept from learning: every fourth by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(spark: SparkSession, data_dir: str, label: str, size: int) -> DataFrame:
    """The text and label of up to ``size`` documents to learn from, drawn by a hash of their ids."""
    drawn = (read(spark, data_dir, "labels").where(~held_out() & F.col(label).isNotNull()).select("doc_id", label)
             .orderBy(F.xxhash64("doc_id"), label).limit(size))
    return read(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", label)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the crawled pages, equal payloads once, and reports each page as the archives have it.

    A record is named by its page and the row it was read from, so that repeated rows and pages without an id stay apart.
    """
    work = run_dir(spark, "archive_pages")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    row = F.concat_ws("-", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index")
    record = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), row)
    pages = read(spark, data_dir, "pages").select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), record.alias("record"))
    (pages.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest")
     .agg(F.max(F.struct("page_id", "record")).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
     .select("digest", F.col("kept.record").alias("kept")).write.parquet(f"{work}/copies"))

    copies = spark.read.schema("digest string, kept string").parquet(f"{work}/copies")
    warc.write_archives(
        pages.join(copies, "digest", "left"), f"{work}/archives", F.col("record"), F.col("url"), F.col("payload"),
        F.when(F.col("record") != F.col("kept"), F.col("kept")), F.col("digest"))

    archived = warc.read_pages(spark, f"{work}/archives").select(
        "record_id", "record_type", "refers_to", F.length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest")).checkpoint()
    sources = archived.where("record_type = 'response'").select(F.col("record_id").alias("source"), F.col("own_bytes").alias("source_bytes"))

    def page_of(record: str) -> Column:
        return F.nullif(F.split_part(F.col(record), F.lit(":"), F.lit(3)), F.lit("")).cast("long")

    revisits = archived.where("record_type = 'revisit'").join(sources, F.col("refers_to") == F.col("source"), "left")
    rows = archived.where("record_type = 'response'").withColumn("source_bytes", F.col("own_bytes")).unionByName(revisits.drop("source"))
    return rows.select(page_of("record_id").alias("page_id"), F.col("source_bytes").alias("payload_bytes"), "payload_digest",
                       "record_type", page_of("refers_to").alias("refers_to"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, and the rule that says so."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, data_dir, "pages"), rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document and the share of its text that is in it."""
    documents = read(spark, data_dir, "documents")
    model = language_mixture.learn_languages(documents.where(~held_out()))
    found = language_mixture.detect_languages(documents.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), F.col("detected.language").alias("lang_pred"),
                        F.col("detected.share").alias("score"), "detected.languages", "detected.shares")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in a benchmark, and in which items."""
    benchmark = read(spark, data_dir, "benchmark")
    found = decontamination.find_contamination(
        read(spark, data_dir, "documents").select("doc_id", "text"), benchmark, keep=["doc_id"])
    found = found.select("doc_id", "contamination.n_words", "contamination.contaminated", "contamination.windows",
                         F.size("contamination.hit_words").cast("long").alias("n_hit"),
                         F.monotonically_increasing_id().alias("row")).checkpoint()
    items = decontamination.contaminating_items(found, benchmark, "row", F.col("windows"))
    named = F.coalesce("items", F.array())
    return found.join(items, "row", "left").select(
        "doc_id", "n_words", "n_hit", F.size(named).cast("long").alias("n_items"),
        F.sha2(F.array_join(named, ","), 256).alias("items_sha256"), "contaminated")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels."""
    model = toxicity.learn_toxicity(labelled_sample(spark, data_dir, "toxic", TOXICITY_SAMPLE))
    scored = toxicity.score_toxicity(read(spark, data_dir, "documents").select("doc_id", "text"), model, keep=["doc_id"])
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's lines are, learned from the labels."""
    model = line_quality.learn_quality(labelled_sample(spark, data_dir, "quality", QUALITY_SAMPLE))
    scored = line_quality.score_quality(read(spark, data_dir, "documents").select("doc_id", "text"), model, keep=["doc_id"])
    score = F.col("quality_found.score")
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a vocabulary's file, in the folder that TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    packed = packing.pack_documents(read(spark, data_dir, "documents"), vocabulary())
    return packed.select("doc_id", "packed.piece", "packed.start", (F.length("packed.ids") / 4).cast("long").alias("length"),
                         F.crc32("packed.ids").alias("ids_crc32"), "packed.sequence_id", "packed.offset")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual these matches are in the corpus."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = alignment.align_tokens(documents, vocabulary(), vocabulary(name="piece_bpe_32k.model"))
    groups = F.col("aligned.groups")
    digest = F.when(F.length(groups) > 0, F.sha2(groups, 256)).otherwise("")
    found = found.select("doc_id", F.col("aligned").dropFields("groups").alias("aligned"), digest.alias("groups_sha256"))
    path = f"{run_dir(spark, 'aligned_tokens')}/aligned"
    found.write.parquet(path)
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    written = spark.read.schema(found.schema).parquet(path).select("*", *[F.col("aligned")[c].alias(c) for c in sizes])
    rated = alignment.rate_links(written, ["doc_id", *sizes, "groups_sha256"])
    return rated.select("doc_id", *sizes, "n_best", "count_sum", "groups_sha256")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal vectors of one label that each vector belongs to; the smallest id of a group is kept."""
    found = vector_graph.similar_vectors(read(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_documents.near_duplicates(read(spark, data_dir, "documents"))


def fuzzy_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat other lines of the corpus, exactly or nearly."""
    documents = read(spark, data_dir, "documents")
    repeated = fuzzy_lines.repeated_lines(documents)
    return documents.select("doc_id").join(repeated, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("repeated_lines"))
