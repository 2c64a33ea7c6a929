"""The corpus operators applied to the tables of a folder.

Each function takes the session and the folder that holds the Parquet tables
``documents``, ``pages`` and ``conversations``.  Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow.session import new_work_dir

from . import (
    bpe,
    exact_dedup,
    html_text,
    near_dedup,
    packing,
    periodic,
    prefix_trie,
    quality,
    secrets,
    substring_dedup,
    warc,
)
from .common import text_or_empty, tokenizer_file, words_of, written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, hosts judged as a whole."""
    return quality.judge(_table(spark, folder, "documents"))


def secret_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, live ones told from copied examples."""
    found = secrets.scan(_table(spark, folder, "documents"))

    def count(kind: str):
        k = secrets.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")

    labelled = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("opaque"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.described(labelled), 256).alias("base_sha256"),
        secrets.described(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's token pieces in as few sequences as
    possible, each with a checksum of its ids."""
    pieces = packing.cut(_table(spark, folder, "documents"), tokenizer_file())
    return packing.pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Token pieces of documents with their ids, packed into sequences.

    A sequence is the ids of its pieces, one after another by ``offset``.
    """
    # Only lengths take part in the packing, which moves its rows several times.
    pieces = written(
        packing.cut(docs, tokenizer_file()).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "pieces",
    )
    places = written(packing.pack(pieces.select("row", "length")).drop("length"), "places")
    return pieces.join(places, "row").drop("row")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = _table(spark, folder, "documents").select(
        "doc_id", bpe.encode(F.col("text"), path).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of earlier ones: counts and a digest."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", F.size(words_of(text_or_empty("text"))).cast("long").alias("n_words")
    )
    return (
        substring_dedup.remove_repeats(docs)
        .select("doc_id", "n_words", words_of(text_or_empty("text")).alias("kept"))
        .select(
            "doc_id",
            "n_words",
            (F.col("n_words") - F.size("kept")).alias("n_removed"),
            F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
        )
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_dedup.near_copies(_table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), F.col("root").alias("class_id")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, and what these hold when read back."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "frame_start",
        "frame_bytes",
        "offset",
        "record_bytes",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.main_text(F.col("html")).alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every one, and how many have its text."""
    return exact_dedup.deduplicate(spark, f"{folder}/documents.parquet").select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def run_summary(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and
    of the text that is left without repeats."""
    found = periodic.periodic_runs(docs).withColumnRenamed("id", "doc_id")
    longest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"]))
    )
    line = F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    )
    length = -F.col("longest.shorter")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The openings that conversations share, with a digest of those that end there."""
    nodes = prefix_trie.prefix_trie(turns, conversations)
    return nodes.withColumn("ends", F.sha2("ends", 256)).withColumnRenamed("ends", "ends_sha256")
