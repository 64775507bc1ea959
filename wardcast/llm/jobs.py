"""Jobs that run each corpus operator on a data directory's full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.byte_bpe import ByteBpe
from wardcast.llm.embedding_dedup import EmbeddingDedupConfig, find_embedding_duplicates
from wardcast.llm.exact_dedup import find_exact_duplicates
from wardcast.llm.identifiers import KINDS
from wardcast.llm.inputs import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    prefer_small_batches,
    read_corpus,
    vocabulary_file,
)
from wardcast.llm.language import (
    PAGE_EVIDENCE,
    LanguageConfig,
    identify_languages,
    extract_page_evidence,
)
from wardcast.llm.language_model import LanguageModel
from wardcast.llm.line_dedup import LineDedupConfig, dedupe_lines
from wardcast.llm.mixing import MixtureConfig, mix_sources
from wardcast.llm.near_dedup import NearDedupConfig, find_near_duplicates
from wardcast.llm.sanitise import DisclosureConfig, sanitise
from wardcast.llm.sharding import assign_shards, shard_names, write_shards
from wardcast.llm.token_counts import (
    max_prefix_length,
    prefix_token_counts,
    token_count,
)
from wardcast.session import resolve_output_folder, repartition_small_scan


def _read_texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    prefer_small_batches(spark)
    return repartition_small_scan(
        read_corpus(spark, data_dir).select("doc_id", "text", *more), "doc_id"
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, rules: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    deduplicated = dedupe_lines(_read_texts(spark, data_dir), rules)
    return deduplicated.withColumn("n_removed", F.size("removed_lines"))


def personal_data(
    spark: SparkSession, data_dir: str, rules: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each document's identifiers, the terms that disclose them, and its sanitised text.

    Spans are serialised as comma-separated ``kind:start:end`` entries. ``base_sha256`` hashes
    only the identifier spans.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return sanitise(_read_texts(spark, data_dir), rules).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_term"),
        "text",
    )


def identified_languages(
    spark: SparkSession, data_dir: str, rules: LanguageConfig = LanguageConfig()
) -> DataFrame:
    """Identify the language of every document (``doc_id``) and web page (``page_id``).

    The text model is trained on the documents' labels. Documents are classified by text and
    source, and pages by text, markup and URL.
    """
    docs = _read_texts(spark, data_dir, "lang", "source")
    pages = extract_page_evidence(
        repartition_small_scan(read_corpus(spark, data_dir, "pages"), "page_id")
    )
    model = LanguageModel.train(docs)
    return identify_languages(docs, model, rules).unionByName(
        identify_languages(pages, model, rules, PAGE_EVIDENCE), allowMissingColumns=True
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the id to keep from its group of exact duplicates."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def mixed_corpus(
    spark: SparkSession, data_dir: str, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Resample the documents to match the target source weights and randomise their order."""
    return mix_sources(read_corpus(spark, data_dir), mixture)


def near_duplicates(
    spark: SparkSession, data_dir: str, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(_read_texts(spark, data_dir), rules)


def sharded_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 64,
) -> DataFrame:
    """Write the documents to ``shards``, one subdirectory per shard; return what was written."""
    sharded = assign_shards(read_corpus(spark, data_dir), shard_names(n_shards))
    return write_shards(sharded, f"{resolve_output_folder(spark, output_dir)}/shards")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of both results."""
    tokenizer = ByteBpe(spark, vocabulary_file(BYTE_BPE_FILE, tokenizer_dir))
    results = _read_texts(spark, data_dir).select(
        "doc_id", tokenizer.round_trip(F.col("text")).alias("coded")
    )
    token_ids = F.col("coded.ids")
    return results.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(
    spark: SparkSession,
    data_dir: str,
    rules: EmbeddingDedupConfig = EmbeddingDedupConfig(),
) -> DataFrame:
    """Return each embedding's links in the similarity graph and its connected component."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"), rules)


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's token count, whether it exceeds ``limit``, and how many chars fit."""
    vocab_path = vocabulary_file(WORD_BPE_FILE, tokenizer_dir)
    with_counts = _read_texts(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        prefix_token_counts(spark, vocab_path, F.col("text")).alias("counts"),
    )
    counts = F.col("counts")
    return with_counts.select(
        "doc_id",
        "n_bytes",
        token_count(counts).alias("n_tokens"),
        (token_count(counts) > limit).alias("over_limit"),
        max_prefix_length(counts, limit).cast("long").alias("chars_within_limit"),
    )
