"""Queries that run the corpus operators with production settings on full tables at ``<folder>/<name>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.boosting import Forest
from feedwarden.llm.decontamination import find_benchmark_overlap, is_contaminated
from feedwarden.llm.jaccard import similarity_classes
from feedwarden.llm.language import identify_languages, extract_page_features
from feedwarden.llm.language_text import fit_text_model
from feedwarden.llm.lines import remove_boilerplate_lines
from feedwarden.llm.neighbours import build_index, nearest_neighbours
from feedwarden.llm.packing import pack_pieces
from feedwarden.llm.quality import MIN_SCORE, fit_quality_model, quality_score
from feedwarden.llm.secrets import KNOWN_SECRET_PATTERNS, RANDOM_KIND, find_secrets
from feedwarden.llm.segmentation import count_words
from feedwarden.llm.substrings import remove_repeated_substrings
from feedwarden.llm.tokens import token_pieces
from feedwarden.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from feedwarden.llm.web import visible_text
from feedwarden.operators.joins import union_all

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
TOKENIZER_NAME = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
QUERY_ID_MODULUS = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, folder: str) -> Forest:
    """Train the quality model on the labels outside the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def _tokenize_documents(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return token_pieces(documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack the pieces into sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return pack_pieces(_tokenize_documents(documents, tokenizer_dir), SEQUENCE_TOKENS)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of each remaining text."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_score(quality_model(spark, folder)).alias("score")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed. URLs are segmented using word counts from all pages."""
    pages = read_table(spark, folder, "pages")
    return filter_urls(pages, count_words(pages, visible_text("html")), URL_RULES)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return similarity_classes(read_table(spark, folder, "documents"))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned = remove_boilerplate_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_lines_removed", "text")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences, with a checksum in place of its token ids."""
    pieces = _tokenize_documents(read_table(spark, folder, "documents"), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0),
    )


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and page. Each row has either a ``doc_id`` or a ``page_id``.

    The text model is trained on all documents outside the holdout set. Documents use their source as the host and
    have no declared language: ``lang`` is used only as a label.
    """
    documents = read_table(spark, folder, "documents")
    document_features = documents.select(
        "doc_id", "text", F.col("source").alias("host")
    )
    texts = union_all(
        [document_features, extract_page_features(read_table(spark, folder, "pages"))]
    )
    model = fit_text_model(documents.filter(~is_held_out()))
    return identify_languages(texts, model, keys=["doc_id", "page_id"]).withColumn(
        "held_out", is_held_out()
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document secret counts by kind, a hash of known-pattern spans, and all spans as ``kind:start:end``."""

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in KNOWN_SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap counts, a hash of the matching item ids, and a contamination flag."""
    overlaps = find_benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlaps.select(
        *("doc_id", "overlap.n_words", "overlap.n_hit"),
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
