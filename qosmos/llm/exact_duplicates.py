"""Exact duplicates of whole texts, found in stages that keep groups of copies of any size apart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qosmos.llm.text import if_small, stored

#: White space that doesn't count when texts are compared.
BLANKS = " \t\n\v\f\r"
#: Parts into which the copies of one text are dealt before they are combined.
SALTS = 16


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Groups documents ``(doc_id, text)`` that are equal once ASCII white space is deleted.

    Returns one row per row of the input: ``doc_id``, ``digest`` (of the normalised text),
    ``keep_id`` (the document that stays: most code points in the original text, then the
    smallest doc_id), ``group_size`` and ``kept``. A null text counts as empty. Rows that
    repeat a doc_id share its result and each counts in group_size; a null doc_id comes
    after all others. Other columns are ignored.

    Copies are combined three times: inside each task, then among the copies of a digest
    and salt, then among the winners of the salts. The full text is part of the key at
    every stage, so two texts with the same digest are never taken for one. Rows then find
    their group by the digest and a second, independent hash.
    """
    text = F.coalesce("text", F.lit(""))
    body = F.translate(text, BLANKS, "")
    # One exact number ranks the rows of a group: longer texts first, then smaller ids. A
    # number, unlike a struct, lets Spark combine rows in a hash table without sorting texts.
    id_range, top = F.lit(str(2**64)).cast("decimal(20,0)"), F.lit(str(2**63)).cast("decimal(20,0)")
    place = F.coalesce(top - F.col("doc_id").cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    rank = (F.char_length(text).cast("decimal(10,0)") * id_range + place).cast("decimal(38,0)")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body.alias("body"), rank.alias("rank"))
    rows = rows.withColumn("digest", digest(F.col("body"))).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("byte"))
    rows = rows.withColumn("check", F.xxhash64("body"))
    per_salt = rows.groupBy("digest", "check", "salt", "body").agg(F.max("rank").alias("rank"), F.count("*").alias("n"))
    groups = per_salt.groupBy("digest", "check", "body").agg(F.max("rank").alias("rank"), F.sum("n").alias("group_size"))
    winner = F.col("rank") % id_range
    keep_id = F.when(winner > 0, top - winner).cast("long")
    found = if_small(stored(groups.select("digest", "check", keep_id.alias("keep_id"), "group_size"), "text-groups"))
    return (rows.select("doc_id", "digest", "check").join(found, ["digest", "check"])
            .select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))
