"""From raw documents to training tokens, in five stages.

1. Language: documents without a recognisable language go.
2. Near duplicates: one document of each group of near copies stays.
3. Benchmarks: documents that hold a benchmark item go.
4. Secrets: passwords, keys and tokens in texts are blanked out.
5. Tokens: texts become token ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but
the last return the columns of `documents`. `run` writes each stage's result
as Parquet in the shared checkpoint folder and reads it for the next, so a
lost executor never repeats an earlier stage. No stage changes rows it keeps,
except that blanked-out secrets change `text` and `n_chars`.

Stages judge rows, not ids: rows without an id or with a repeated one are told
apart. A null text counts as empty. Empty tables give empty results, and further
columns pass through under any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontamination, language_id, piece_codec, secret_scan, simhash
from feedlens.llm.jobs import bounded_batches
from feedlens.llm.staging import saved
from feedlens.session import job, prepare_session
from feedlens.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5
SHINGLE_WORDS, BITS = 3, 3


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, or a longer one if `docs` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy of `docs` whose rows have a number of their own, and the
    name of that column."""
    row = free_name(docs, "_row")
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language is unclear.
    Without any labelled language nothing can be judged and all stay."""
    prepare_session(spark)
    bounded_batches(spark)
    model = language_id.learn(docs)
    if not model.languages:
        return docs
    name = free_name(docs, "_found")
    found = docs.withColumn(name, language_id.language_column(F.col("text"), model))
    return found.filter(F.col(name)["score"] >= LEAST_LANGUAGE_SCORE).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first row of each group of near copies, so also one of a row
    that is stored several times."""
    prepare_session(spark)
    bounded_batches(spark)
    rows, row = numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words=SHINGLE_WORDS, distance=BITS)
    extra = saved(groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(row)), "near-copies")
    return rows.join(extra, row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, exact or edited."""
    prepare_session(spark)
    bounded_batches(spark)
    rows, row = numbered(docs)
    found = decontamination.find_contamination(
        rows.select(F.col(row).alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark")
    )
    leaked = saved(found.select(F.col("doc_id").alias(row)).distinct(), "contaminated-documents")
    return rows.join(leaked, row, "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in texts; every document stays."""
    prepare_session(spark)
    bounded_batches(spark)
    clean = docs.withColumn("text", secret_scan.redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    prepare_session(spark)
    bounded_batches(spark)
    return piece_codec.encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("tokens", encode_texts),
]


@job
def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
