"""Raw documents to training tokens: five stages, each written before the next one reads it.

Every stage is a function of (spark, docs, folder), with the tables it needs
beside the documents in `folder`. All but the last return documents as they
came in, fewer or with cleaner texts; the last returns their tokens. Columns
beyond the text pass through unchanged, whatever their names. An empty table
gives an empty result at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.bpe import with_tokens
from roadpulse.llm.decontamination import find_items
from roadpulse.llm.jobs import tokenizer_definition
from roadpulse.llm.line_dedup import drop_shared_lines
from roadpulse.llm.simhash import near_duplicates
from roadpulse.llm.toxicity import fit_toxicity, toxicity_score
from roadpulse.session import run_dir
from roadpulse.sources.tables import read_table


def _text_alone(docs: DataFrame) -> DataFrame:
    """Ids and texts, with each whole row but its text in `document`, where no operator's new columns can replace any."""
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("document"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose whole text is rather not toxic, by a model fitted on the labelled ones.

    Null texts are judged as empty ones. Repeated rows get the same verdict and stay repeated.
    """
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their texts without lines that stand in an earlier document.

    A null text becomes an empty one, and `n_chars` is counted anew. Rows repeated
    under one id are one document and keep the same lines.
    """
    cleaned = drop_shared_lines(_text_alone(docs))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cleaned.select(*[new.get(name, F.col("document").getField(name)).alias(name) for name in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Texts without words, null ones too, are near duplicates of each other. Rows
    repeated under the smallest id all stay, and so do those without an id.
    """
    extra = near_duplicates(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no passage of a benchmark item stands.

    Null and empty texts hold none and stay; so do repeated rows without one.
    """
    marked = find_items(_text_alone(docs), read_table(spark, folder, "benchmark")).where("n_hit = 0")
    return marked.select(*[F.col("text") if name == "text" else F.col("document").getField(name).alias(name) for name in docs.columns])


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each row's token ids, ready for training; null and empty texts have none."""
    return with_tokens(docs, tokenizer_definition()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("BPE encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send a folder's documents through all stages; each result is written to the shared folder and read back."""
    docs, target = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
