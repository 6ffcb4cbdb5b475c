"""Queries that run each operator on a full corpus with production settings. Each takes a session and a root path."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.byte_bpe import decode_tokens, encode_texts, load_model
from paytally.llm.jaccard_join import jaccard_classes
from paytally.llm.packing import pack_best_fit
from paytally.llm.passage_quality import fit_attention_model, score_passages
from paytally.llm.pieces import tokenize_and_split
from paytally.llm.pseudonyms import pseudonymise
from paytally.llm.quality_rules import apply_quality_rules, fit_ngram_model
from paytally.llm.secret_scan import BASE_KINDS, find_secrets
from paytally.llm.tables import read_table
from paytally.llm.toxicity import fit_severity_model, grade_toxicity
from paytally.llm.vocabularies import read_ranks, get_vocabulary_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TRAINING_RANK_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
QUALITY_SCORE_THRESHOLD = 0.7

# Session config key. Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.paytally.pseudonymSecret"
_DEMO_KEY = "for-trials-only"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key. If unset, log a warning and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or _DEMO_KEY


def build_training_pieces(docs: DataFrame) -> DataFrame:
    return tokenize_and_split(
        docs,
        read_ranks(get_vocabulary_path(TRAINING_RANK_FILE)),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def attention_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score each document's quality. A quarter of the ids are ``held_out`` from training for evaluation."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = _texts(spark, root)
    scored_df = score_passages(
        docs,
        fit_attention_model(
            docs, read_table(spark, root, "labels").where(~is_held_out)
        ),
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
        F.size("attention").alias("n_passages"),
    )


def jaccard_components(spark: SparkSession, root: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_classes(_texts(spark, root), width=4, threshold=0.85)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = load_model(get_vocabulary_path(RANK_FILE))
    return decode_tokens(
        encode_texts(_texts(spark, root), model).drop("text"), model
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's pseudonymised text and the number of PII values replaced."""
    pseudonymised_df = pseudonymise(_texts(spark, root), get_pseudonym_key(spark))
    return pseudonymised_df.select(
        "doc_id", "text", F.size("pii_kinds").cast("long").alias("n_pii")
    )


def toxicity_severity(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's expected severity and whether it is classified as toxic."""
    docs = _texts(spark, root)
    return grade_toxicity(
        docs, fit_severity_model(docs, read_table(spark, root, "labels"))
    ).drop("text")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those detected by pattern alone."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        _texts(spark, root), read_ranks(get_vocabulary_path(RANK_FILE))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    pieces_df = (
        build_training_pieces(_texts(spark, root))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_best_fit(pieces_df, SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    docs = _texts(spark, root)
    return apply_quality_rules(
        docs, fit_ngram_model(docs, read_table(spark, root, "labels"))
    ).drop("text")
