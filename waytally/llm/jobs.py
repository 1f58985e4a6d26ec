"""Jobs that run the operators on the full corpus tables with production settings."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
)

from waytally.llm.decontamination import find_leaks, flag_contaminated
from waytally.llm.embedding_dedup import embedding_groups
from waytally.llm.language_id import identify_languages, train_language_model
from waytally.llm.license_scan import scan_licenses
from waytally.llm.mixing import MixPlan, plan_mix, cyclic_weights
from waytally.llm.packing import pack_documents, write_sequences
from waytally.llm.quality import train_quality_classifier, score_quality
from waytally.llm.simhash import simhash_groups
from waytally.llm.suffix_dedup import remove_repeated_passages
from waytally.llm.tables import read_corpus_table
from waytally.llm.url_filter import Rule, classify_urls, url_host, url_path
from waytally.session import work_folder

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Advertising, adult, gambling, pharmacy and spam sites, blocked under each of the three example domains.
BLOCKED_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}" for site in BLOCKED_SITES for tld in ("com", "net", "org")
)

# Matches scripts, styles, comments, tags and character references. Unclosed markup matches to the end of the page.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^>]*+>?|&#?\w++;"
)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict the language of every document, including the `held_out` split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, using `source` as the host and `lang` as the path."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = train_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return score_quality(docs, classifier, host=col("source"), path=col("lang"))


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's quality from its text, URL host and top-level path directory."""
    docs, labels, pages = (
        read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels", "pages")
    )
    text = regexp_replace(regexp_replace("html", _MARKUP_PATTERN, " "), "  +", " ")
    texts = pages.select(col("page_id").alias("doc_id"), "url", text.alias("text"))
    top_dir = regexp_extract(url_path(col("url")), "^/[^/]*/", 0)
    scores = score_quality(
        texts,
        train_quality_classifier(docs, labels),
        host=url_host(col("url")),
        path=top_dir,
    )
    return scores.withColumnRenamed("doc_id", "page_id")


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist_path: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES` and a blocklist text file (default: `BLOCKED_DOMAINS`)."""
    if blocklist_path:
        blocklist = spark.read.text(blocklist_path).toDF("entry")
    else:
        blocklist = spark.tvf.explode(lit(list(BLOCKED_DOMAINS))).toDF("entry")
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), blocklist, URL_RULES
    )


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack all documents into sequences of 2,048 token IDs, write them and return the written data."""
    sequences = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), 2048, vocabulary_path
    )
    return write_sequences(sequences, f"{work_folder(spark, work_dir)}/sequences")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of four-word shingles are within Hamming distance 4."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches, with their coverage and offsets, and its most restrictive family."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return plan_training_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity of at least 0.98, and keep the first of each group."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), volume=1.5, max_passes=2)


def load_reference_sql(job: str) -> str:
    """Load the DuckDB reference query for a job that can be expressed in SQL. The query is not designed to scale."""
    return (files("waytally.llm") / "sql" / f"{job}.sql").read_text()
