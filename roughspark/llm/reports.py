"""The text operators applied to a folder of input tables, one report for each.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet``, and uses every row and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughspark.llm import (
    decontamination,
    html_wrappers,
    language_id,
    minhash,
    packing,
    quality,
    ranked_search,
    repeated_spans,
    simhash,
    source_mix,
    toxicity,
    url_rules,
)
from roughspark.llm.samples import held_out

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
TOXIC_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    pages = _table(spark, data_dir, "pages").withColumn("host", url_rules.host_of(F.col("url")))
    return html_wrappers.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = source_mix.with_copies(docs).withColumn("taken", F.col("copies") * F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def url_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed.

    The number in an address names the document that the page shows; pages of
    documents labelled toxic or of low quality are the bad ones to learn from.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    labels = _table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.expr("try_cast(regexp_extract(url, '://[^/?#]*/[^?#]*?([0-9]+)', 1) as bigint)")
    mined = url_rules.mine_rules(pages.withColumn("doc_id", number).join(labels, "doc_id").select("url", "bad"))
    judged = url_rules.judge(pages, mined, SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def _labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """The labels of documents outside the held-out fold."""
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"), 3, 1))
    return labels.select("doc_id", F.col(label).alias("label"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document."""
    docs = _table(spark, data_dir, "documents")
    machine = quality.fit(docs, _labels(spark, data_dir, "quality"))
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        quality.quality_score(F.col("text"), machine).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def edited_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy, and to its neighbour's.

    The edited copy has the second half of the text replaced by the start of
    the next document.  ``component_id`` is the group of near copies among the
    documents themselves.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    groups = minhash.text_groups(docs)
    docs = minhash.with_next(docs)
    text, other = (F.coalesce(c, F.lit("")) for c in ("text", "next_text"))
    cut = F.floor(F.char_length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.char_length(text) - cut), F.substring(other, F.lit(1), cut))
    docs = docs.select(
        "doc_id",
        F.char_length(text).cast("long").alias("n_chars"),
        edited.alias("edited"),
        "fingerprint",
        "next_fingerprint",
        minhash.text_key(F.col("text")).alias("key"),
    ).withColumn("edited_fingerprint", minhash.fingerprint("edited"))
    # Only what the report returns is shuffled to the groups, as bytes.
    docs = docs.select(
        "doc_id",
        "n_chars",
        "key",
        F.unhex(F.sha2("edited", 256)).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        minhash.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        minhash.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
    in_hex = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return docs.join(groups, "key").drop("key").withColumns(in_hex)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs, _labels(spark, data_dir, "toxic"))
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def repeated_spans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat long passages of earlier ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.size(decontamination.words_of(F.col("text"))).cast("long").alias("n_words"),
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    docs = _table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), 4, 2)
    trees = language_id.fit(docs.where(~apart))
    found = docs.select("doc_id", apart.alias("held_out"), language_id.identify(F.col("text"), trees).alias("p"))
    return found.select("doc_id", "held_out", "p.*")


def packed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 1,024 tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def ranked_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each item of the benchmark."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
