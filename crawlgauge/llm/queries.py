"""Queries that run each operator on a full table of a corpus folder, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, crc32, expr

from crawlgauge.llm.block_search import quantise, top_k
from crawlgauge.llm.clustering import k_means
from crawlgauge.llm.decontamination import find_leaks
from crawlgauge.llm.kd_sharding import DOCUMENT_BYTES, assign_shards, fit_shard_tree
from crawlgauge.llm.line_dedup import dedup_lines
from crawlgauge.llm.lm_scoring import score_documents
from crawlgauge.llm.merkle import build_manifest
from crawlgauge.llm.packing import tokenize_and_split, pack_pieces
from crawlgauge.llm.quality import train_quality
from crawlgauge.llm.simhash import find_near_duplicate_groups
from crawlgauge.llm.token_files import read_token_files, write_token_files
from crawlgauge.llm.tokenizer import get_tokenizer_path
from crawlgauge.llm.toxicity import ToxicityModel, train_toxicity
from crawlgauge.llm.url_filter import Rule, classify_urls, join_labels, label_junk
from crawlgauge.sources.files import FileSystem
from crawlgauge.sources.scratch import Scratch

FILE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SHARDS = 24
MIN_QUALITY = 0.7

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a classifier chain on the two labelled categories: first ``junk``, then ``toxic``."""
    with Scratch(docs.sparkSession) as scratch:
        category_labels = labels.selectExpr("doc_id", "1 - quality AS junk", "toxic")
        return train_toxicity(docs, category_labels, ["junk", "toxic"], scratch)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a recurrent model trained on 80% of the documents."""
    docs = read_table(spark, folder, "documents")
    return score_documents(
        docs, Scratch(spark), held_out="crc32(string(doc_id)) % 5 = 1"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs, Scratch(spark)).selectExpr(
        "document.doc_id AS doc_id",
        "n_lines",
        "n_dropped",
        "sha2(nvl(document.text, ''), 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum containment."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_leaks(
        docs, read_table(spark, folder, "benchmark"), Scratch(spark)
    ).selectExpr(
        "document.doc_id AS doc_id",
        "size(leaks) > 0 AS contaminated",
        "nvl(array_max(leaks.containment), 0) AS containment",
        "leaks",
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read them back to return each document's offset and checksum."""
    output_dir = Scratch(spark).folder("tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        get_tokenizer_path(FILE_TOKENIZER),
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors = quantise(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, Scratch(spark))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each URL by rule, falling back to whether its path template yields junk pages.

    Junk labels come from the ``page_labels`` table if it exists, and otherwise from the pages' HTML.
    """
    pages = read_table(spark, folder, "pages")
    has_labels = FileSystem(spark, folder).exists(f"{folder}/page_labels.parquet")
    labelled_pages = (
        join_labels(pages, read_table(spark, folder, "page_labels"))
        if has_labels
        else label_junk(pages)
    )
    return classify_urls(labelled_pages, Scratch(spark), URL_RULES)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), Scratch(spark)
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of equal byte size, partitioned by language, source and length."""
    scratch = Scratch(spark)
    metadata = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        f"{DOCUMENT_BYTES} AS size",
        "crc32(nvl(text, '')) AS text_crc32",
    )
    metadata = scratch.keep_compact(metadata, "documents")
    tree = fit_shard_tree(
        metadata, scratch, ["lang", "source", "ln(size)"], shards=SHARDS, size="size"
    )
    return assign_shards(metadata, tree).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(
        read_table(spark, folder, "documents"), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), Scratch(spark)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity flag and the probability of each category in the classifier chain."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", model.probabilities().alias("chain")).selectExpr(
        "doc_id",
        f"chain.toxic > {model.threshold('toxic')} AS toxic",
        "chain.toxic AS toxic_probability",
        "chain.junk AS junk_probability",
    )


def audit_digests(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Verify ``candidates`` against the manifest of ``docs``, returning each result with a digest of its proof."""
    siblings_expr = "array_join(transform(proof, step -> step.left || step.right), '')"
    audit_results = build_manifest(docs, Scratch(docs.sparkSession)).audit(candidates)
    return audit_results.selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained on a 75% split."""
    docs = read_table(spark, folder, "documents")
    holdout_expr = "(crc32(string(doc_id)) % 4 <=> 2)"
    model = train_quality(
        docs, read_table(spark, folder, "labels").where(f"NOT {holdout_expr}")
    )
    return docs.select("doc_id", model.score().alias("score")).selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster after ten k-means iterations, with distances and a centroid digest."""
    result = k_means(
        quantise(read_table(spark, folder, "embeddings")),
        Scratch(spark),
        k=8,
        dimensions=64,
        seed=3,
    )
    clusters = result.clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        f"{result.inertia}L AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    members = result.members.join(
        broadcast(clusters), "cluster"
    )  # Broadcasts only eight rows.
    return members.select("vec_id", "cluster", "distance", *clusters.columns[1:])
