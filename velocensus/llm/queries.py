"""Queries that run each operator on a full input table, with equivalent SQL for some of them."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.llm import (
    extraction,
    jaccard,
    mixing,
    neighbours,
    quality,
    sharding,
    token_counts,
    tokenization,
    url_rules,
)
from velocensus.llm.tables import read_table, read_texts, resolve_tokenizer_path

BPE_FILE = "byte_bpe_50k.json"
SCORED_PIECES_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
# URL filtering rules for the pages table, as (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def source_mix(spark: SparkSession, input_dir: str, exponent: float = 0.5) -> DataFrame:
    """Resample into a shuffled corpus of equal size, weighting sources by ``size ** exponent``."""
    docs = read_table(spark, input_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, exponent))


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding."""
    vectors = read_table(spark, input_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity on four-word shingles."""
    docs = read_texts(spark, input_dir)
    return jaccard.similarity_groups(docs, width=4, threshold=0.85)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extraction.extract_main_text(read_texts(spark, input_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched URLs are allowed."""
    rules = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([*map(list, URL_RULES)]))
    )
    rules = rules.selectExpr("col[0] AS host", "col[1] AS path", "col[2] AS verdict")
    verdicts = url_rules.apply_url_rules(read_table(spark, input_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to test the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, input_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, input_dir, "labels").filter(~is_held_out())
    return quality.fit_quality_model(read_table(spark, input_dir, "documents"), labels)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and apply the threshold."""
    score = quality.quality_score(quality_model(spark, input_dir))
    scored = read_texts(spark, input_dir).withColumn("score", score)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BPE_FILE, tokenizers)
    encoded = tokenization.encode(
        read_texts(spark, input_dir), tokenizer_path, round_trip=True
    )
    digests = tokenization.round_trip_digests()
    return encoded.withColumns(digests).select("doc_id", *digests)


def document_shards(spark: SparkSession, input_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling to ``shards + 1``."""
    manifest = read_table(spark, input_dir, "documents").selectExpr(
        "doc_id",
        "bigint(octet_length(nvl(text, ''))) + 1 AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'key' AS law",
    )
    grown_shard = sharding.rendezvous_shard(
        "doc_id", sharding.equal_shard_weights(shards + 1)
    )
    sharded = sharding.assign_shards(manifest, sharding.equal_shard_weights(shards))
    return sharded.withColumn("grown_shard", grown_shard)


def unigram_token_counts(
    spark: SparkSession, input_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    vocabulary = token_counts.read_vocabulary(
        resolve_tokenizer_path(SCORED_PIECES_FILE, tokenizers)
    )
    counts = token_counts.count_tokens(read_texts(spark, input_dir), vocabulary)
    return counts.select("doc_id", "source", "n_tokens")


def equivalent_sql(name: str) -> str:
    """Load the DuckDB SQL that reproduces the named query's result from the input tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
