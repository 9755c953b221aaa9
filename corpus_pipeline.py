"""From raw documents to a training mix, in five stages.

``run(spark, data_dir)`` applies the stages to the ``documents`` table of a
folder.  Each stage takes what the one before it kept, and is written as
Parquet to the shared folder before the next one reads it, so a stage never
repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughspark.llm import decontamination, language_id, repeated_spans, simhash, source_mix
from roughspark.session import fresh_output_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a text in some language: null, blank, or without a letter.

    If no document names its language, all others stay.
    """
    trees = language_id.fit(docs)
    found = language_id.identify(F.col("text"), trees)["lang_pred"]
    return docs.where(~found.eqNullSafe(F.lit("und")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies, also where ids repeat; rows without an id stay."""
    return simhash.keep_first_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; drop what is then empty."""
    cut = repeated_spans.remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    changed = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept_text")).otherwise(F.col("n_chars")).cast("long")}
    return cut.withColumns(changed).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    words = F.size(decontamination.words_of(F.col("text")))
    return found.where((F.col("n_hit") == 0) | (20 * F.col("n_hit") < words)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the target of its source asks for."""
    return source_mix.mix(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_output_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
