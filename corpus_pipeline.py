"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus root directory. The two filter
stages fit their models on the labelled documents under that root. Every stage except the last returns
documents with the input schema preserved, regardless of column names. Texts are never truncated, duplicate
rows are treated identically until the near-duplicate stage removes them, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.jaccard_join import drop_near_duplicates
from paytally.llm.packing import pack_best_fit
from paytally.llm.pseudonyms import pseudonymise
from paytally.llm.quality_rules import apply_quality_rules, fit_ngram_model
from paytally.llm.queries import (
    SEQUENCE_TOKENS,
    get_pseudonym_key,
    build_training_pieces,
)
from paytally.llm.tables import read_table
from paytally.llm.toxicity import fit_severity_model, grade_toxicity
from paytally.sources.scratch import materialize


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    model = fit_ngram_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return apply_quality_rules(_wrap_rows(docs), model).where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose expected toxicity severity is too high. Null and empty texts are kept."""
    model = fit_severity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return grade_toxicity(_wrap_rows(docs), model).where("NOT toxic").select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to one row with the lowest ``doc_id``. Null and empty texts are kept."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving every row and the length of each text."""
    pseudonymised = pseudonymise(_wrap_rows(docs), get_pseudonym_key(spark))
    return pseudonymised.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids`` and position in a sequence. Null text is treated as empty."""
    return pack_best_fit(build_training_pieces(docs), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
