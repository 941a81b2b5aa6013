"""Dropping copies of documents by what they hold, so that repeated ids and null ids do no harm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def drop_copies(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """``documents`` without the rows that ``copies`` names by ``doc_id`` and ``text_sha256``.

    Where ``one_stays``, the named rows repeat both id and text, and any one of them is left.
    """
    named = copies.select(F.col("doc_id").alias("copy_id"), F.col("text_sha256").alias("copy_text"), "one_stays")
    digest = text_digest(documents["text"])
    same = documents["doc_id"].eqNullSafe(named["copy_id"]) & (digest == named["copy_text"])
    rest = documents.join(named, same, "left_anti")
    repeated = named.where("one_stays")
    if repeated.isEmpty():
        return rest
    row = F.struct(*[documents[name] for name in documents.columns]).alias("row")
    firsts = (documents.join(repeated, same, "left_semi").select(row, digest.alias("text_sha256"))
              .groupBy("row.doc_id", "text_sha256").agg(F.first("row").alias("row")))
    return rest.unionByName(firsts.select("row.*"))
