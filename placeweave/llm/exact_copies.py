"""Exact deduplication with the frequent texts split off.

Texts are equal when nothing but white space tells them apart.  Each text is
reduced to a digest once; only digests, ids and lengths move from then on.
A Misra-Gries summary names every digest that holds more than ``support`` of
all rows.  Their winners, at most ``1 / support`` rows, are counted exactly
and broadcast, so the large groups are settled without a shuffle; the other
digests are grouped and joined in the ordinary way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.session import save_table
from placeweave.sources.tables import read_table

#: The characters of ``[\x20\x09-\x0D]``.
WHITE_SPACE = " \t\n\v\f\r"

#: Groups holding a larger share of the rows are settled by broadcast.
SUPPORT = 0.001

#: What DuckDB returns for the same report; hashes are taken over UTF-8.
EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(translate(coalesce(text, ''), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '')) AS digest
    FROM documents
), ranked AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY digest ORDER BY size DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY digest) AS group_size
    FROM digests
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, digest AS text_sha256 FROM ranked
"""


def without_white_space(text: Column) -> Column:
    """``text`` without its white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def exact_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The group of equal texts of every document, and which one stays.

    Returns ``doc_id, keep_id, group_size, kept, digest`` for each row of
    ``docs``.  The longest original text stays, then the smallest ``doc_id``.
    Null and empty texts are one group.  Rows that repeat a ``doc_id`` each
    count and are kept or dropped together; a null id stays only in a group
    without other ids among its longest texts.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    digests = save_table(
        docs.select(
            F.col("doc_id"),
            F.length(F.coalesce("text", F.lit(""))).alias("size"),
            F.unhex(F.sha2(without_white_space(F.col("text")), 256)).alias("digest"),
        ),
        "text-digests",
    )
    named = digests.select(F.hex("digest").alias("name")).freqItems(["name"], support)
    frequent = named.select(F.explode("name_freqItems").alias("name")).select(F.unhex("name").alias("digest"))
    settled = save_table(_winners(digests.join(F.broadcast(frequent), "digest", "left_semi")), "frequent-texts")

    seen = digests.join(F.broadcast(settled), "digest", "left")
    rest = seen.where(F.col("group_size").isNull()).select("digest", "doc_id")
    ordinary = rest.join(_winners(digests.join(F.broadcast(settled), "digest", "left_anti")), "digest")
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"]
    return seen.where(F.col("group_size").isNotNull()).select(columns).unionByName(ordinary.select(columns))


def _winners(digests: DataFrame) -> DataFrame:
    # ~id falls as the id rises, so the greatest pair is the longest text with the smallest id.
    best = F.max(F.struct("size", F.bitwise_not("doc_id").alias("id")))
    return digests.groupBy("digest").agg(F.bitwise_not(best["id"]).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of equal texts."""
    dropped = exact_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(save_table(dropped, "dropped-copies").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``root`` with the one of its equal texts that stays."""
    found = exact_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
