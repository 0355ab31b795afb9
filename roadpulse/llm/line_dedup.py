"""Removal of lines that several documents share: menus, notices, boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.columns import SPACES, ascii_lower, packed, unpacked, wide_hash


def line_key(line: Column) -> Column:
    """What makes lines equal: the line without outer white space, A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 2, min_length: int = 10, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` with the shared lines cut from their texts, plus `n_lines` and `n_dropped`.

    A key of at least `min_length` characters found in at least `min_docs`
    documents loses all its lines except in the smallest doc_id that holds it.
    The other lines stay, in order, joined by line feeds.

    A null text counts as one empty line and becomes an empty text. Rows
    repeated under one id are one document and keep the same lines; rows
    without an id count for no document, but lose lines that others share.
    Other columns pass through; ones named n_lines or n_dropped are replaced.

    Only hashes of lines are matched. Each document sends one row per key,
    counts are combined before they are shuffled, and the join that marks a
    line found everywhere can be split, so no key gathers in one task.
    """
    content = F.coalesce(F.col("row").getField(text), F.lit(""))
    rows = docs.select(packed(docs), F.col(doc_id).alias("id")).withColumn("text_hash", F.xxhash64(content))
    lines = F.split(content, "\n", -1)
    first_hash, second_hash = wide_hash(F.col("key"))
    keys = (
        rows.select("id", "text_hash", F.posexplode(lines).alias("at", "line"))
        .select("id", "text_hash", "at", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_length)
        .groupBy(first_hash.alias("h1"), second_hash.alias("h2"), "id", "text_hash")
        .agg(F.collect_list("at").alias("places"))
    )
    shared = (
        keys.groupBy("h1", "h2")
        .agg(F.min("id").alias("keeper"), _in_enough_documents(min_docs).alias("enough"))
        .where("enough")
        .select("h1", "h2", "keeper")
        # Written, it no longer counts as dealt by key, and the join below can split a line found everywhere.
        .checkpoint()
    )
    dropped = (
        keys.join(shared, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "text_hash")
        .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("dropped"))
    )
    same = F.col("d.id").eqNullSafe(F.col("x.id")) & (F.col("d.text_hash") == F.col("x.text_hash"))
    marked = rows.alias("d").join(dropped.alias("x").hint("shuffle_hash"), same, "left").select("row", "dropped")
    everywhere = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(everywhere, "dropped"), lambda at: F.get("lines", at))
    return marked.withColumn("lines", lines).select(
        *unpacked(
            docs,
            {
                text: F.when(F.col("dropped").isNull(), content).otherwise(F.array_join(kept, "\n")),
                "n_lines": F.size("lines").cast("long"),
                "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
            },
        )
    )


def _in_enough_documents(min_docs: int) -> Column:
    """Whether the documents that hold a key reach the threshold; for two, the ends of their ids tell."""
    return F.min("id") != F.max("id") if min_docs == 2 else F.count_distinct("id") >= min_docs
