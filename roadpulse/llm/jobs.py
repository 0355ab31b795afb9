"""The operators applied to the tables of one folder: job(spark, folder) returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.bpe import with_token_digests
from roadpulse.llm.decontamination import find_items
from roadpulse.llm.line_dedup import drop_shared_lines
from roadpulse.llm.nearest import top_k
from roadpulse.llm.repeats import remove_repeats
from roadpulse.llm.scoring import score_texts
from roadpulse.llm.sharding import shard_by_size
from roadpulse.llm.simhash import near_duplicates
from roadpulse.llm.text_quality import fit_quality, quality_score
from roadpulse.llm.toxicity import fit_toxicity, toxicity_score
from roadpulse.llm.url_filter import judge_urls
from roadpulse.llm.whitening import fit_whitening, grid_vectors, whiten
from roadpulse.sources.tables import read_table

# Which parts of the crawl to keep: hosts with their subdomains, and where their paths begin.
URL_RULES_SQL = """
SELECT * FROM VALUES
  ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules(host, path, verdict)
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path with the URL rule that decides it and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(URL_RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON text of a tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count with digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_digests(docs, tokenizer_definition()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards of near equal bytes, equal texts together."""
    shards = shard_by_size(read_table(spark, folder, "documents"), n_shards=24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand inside passages of the benchmark, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because their passages stand earlier, with a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = remove_repeats(docs, length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one, by exact integer inner product."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def held_out(folds: int) -> Column:
    """Whether a document is in the one fold of so many that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under models that have not seen a tenth of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", held_out(10).alias("held_out"), "text")
    return score_texts(docs, learn=~F.col("held_out"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of a fifth of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(5)))
    scored = docs.select("doc_id", held_out(5).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because an earlier document holds them, with a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, by a model that has not seen the labels of a fifth of them.

    Good documents are common and cheap to lose, so three chances in ten are enough to keep one.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(~held_out(5)))
    scored = docs.select("doc_id", held_out(5).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four strongest components, in units of their standard deviations."""
    vectors = grid_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), scale=256)
    model = fit_whitening(vectors, components=4)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    rows = vectors.select("vec_id", whiten(F.col("grid"), model).alias("new"))
    explained = F.array(*[F.lit(float(e / model.total)) for e in model.eigenvalues])
    return rows.select("vec_id", "new.deviation", F.posexplode("new.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.vectors).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
