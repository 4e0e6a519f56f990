"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat_ws,
    crc32,
    length,
    regexp_extract,
    sha2,
    size,
    transform,
)

from rollmark.llm import (
    decontamination,
    jaccard_join,
    packing,
    passages,
    quality,
    secret_scan,
    toxicity,
    warc,
)
from rollmark.llm.tables import is_held_out, read_table, training_labels
from rollmark.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListEntry,
    extract_host,
    classify_urls,
    match_url_list,
    mine_rules,
    extract_path,
)
from rollmark.operators.joins import join_lookup
from rollmark.sources.scratch import new_scratch_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_NAME = "byte_bpe_50k.json"

# Curated allow/block list of hosts and paths.
URL_LIST = (
    ListEntry(ALLOW, "com"),
    ListEntry(BLOCK, "example.com", "/en/"),
    ListEntry(ALLOW, "www.example.com", "/en/"),
    ListEntry(BLOCK, "net", "/es/"),
    ListEntry(BLOCK, "net", "/fr/"),
)


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_on_documents(docs, training_labels(spark, sf_dir, "toxic"))
    return _predictions(docs, model.score(col("text")), 0.5)


def quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the training fold of a data directory."""
    return quality.fit_quality(
        read_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "quality"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    score = quality_model(spark, sf_dir).score(col("text"))
    return _predictions(
        read_table(spark, sf_dir, "documents"), score, quality.THRESHOLD
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that also appear in an earlier document, and report their sources."""
    return passages.remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    docs = read_table(spark, sf_dir, "documents")
    return docs.select(
        "doc_id", secret_scan.SecretScanner().spans(col("text")).alias("found")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, sf_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    resolved = warc.resolve_revisits(records.drop("payload", "url"), "payload_bytes")
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 90% Jaccard similarity on three-word shingles."""
    return jaccard_join.similarity_components(
        read_table(spark, sf_dir, "documents"), shingle_words=3, percent=90
    )


def packing_layout(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, replacing its token ids with a checksum."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ[TOKENIZER_FOLDER_VARIABLE], TOKENIZER_NAME
    )
    pieces = packing.tokenize_and_split(docs, tokenizer_file)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence packing layout for all documents."""
    return packing_layout(read_table(spark, sf_dir, "documents"))


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `url` and `blocked` for the pages that can be labelled.

    The curated list takes precedence. Otherwise, a page whose path ends in the id of a labelled document inherits
    that document's labels, and is blocked if it is toxic or low quality.
    """
    path = extract_path(col("url"))
    blocked_by_list = (
        match_url_list(extract_host(col("url")), path, URL_LIST)["verdict"] == BLOCK
    )
    doc_id = regexp_extract(path, r"/(\d+)(/|\.html)?$", 1).try_cast("long")
    urls = pages.select("url", blocked_by_list.alias("blocked"), doc_id.alias("doc_id"))
    verdicts = labels.groupBy("doc_id").agg(
        bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("blocked")
    )
    unlisted_urls = urls.filter(
        col("blocked").isNull() & col("doc_id").isNotNull()
    ).drop("blocked")
    labelled_by_doc = join_lookup(unlisted_urls, verdicts, ["doc_id"], "inner")
    return urls.dropna(subset=["blocked"]).unionByName(labelled_by_doc).drop("doc_id")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the curated list, falling back to rules mined from the labelled pages."""
    pages = read_table(spark, sf_dir, "pages")
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(col("doc_id")))
    return classify_urls(pages, URL_LIST, mine_rules(labelled_urls(pages, labels)))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a digest of the matched benchmark items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    contamination = decontamination.measure_contamination(docs, benchmark)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
