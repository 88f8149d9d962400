"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from velocensus.llm import jaccard, mixing, quality, tokenization
from velocensus.llm.queries import BPE_FILE, QUALITY_THRESHOLD, quality_model
from velocensus.llm.tables import read_texts, resolve_tokenizer_path
from velocensus.storage.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score, using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(
        quality.quality_score(quality_model(spark, sf_dir)) >= QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Exact duplicates are also removed. Rows with no id or no words are not clustered and are kept.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to weight it by the square root of its size.

    Copies keep their ``doc_id`` and are shuffled. A null source is treated as its own source.
    """
    packed_df = docs.selectExpr("doc_id", "text", "source", "struct(*) AS document")
    return mixing.mix_sources(packed_df, mixing.tempered_weights(docs)).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with BPE token ids and add digests of the ids and the decoded text.

    Null text produces no token ids. Each copy of a document keeps its own row.
    """
    encoded = tokenization.encode(
        docs, resolve_tokenizer_path(BPE_FILE), round_trip=True
    )
    return encoded.withColumns(tokenization.round_trip_digests()).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output to shared storage."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
