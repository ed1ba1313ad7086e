"""Removing lines that many documents share, such as menus, licences and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import SPACES, ascii_lower, read_corpus

NO_ID = 2**63 - 1  # stands for a null identifier: one document, after all others


def _keep_lines(lines: Column, dropped: Column) -> Column:
    """``lines`` without the 0-based ascending positions in ``dropped``.

    Joins the slices between dropped positions, so the work is linear in the number of lines.
    """
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    between = F.transform(
        F.sequence(F.lit(1), F.size(edges) - 1),
        lambda i: F.slice(lines, F.get(edges, i - 1) + 2, F.get(edges, i) - F.get(edges, i - 1) - 1))
    return F.flatten(between)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_length: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop every line found in at least ``min_docs`` documents, but for one document's lines.

    Texts are cut at line feeds. Lines are compared without white space at their ends and with
    A-Z lower-cased; keys under ``min_length`` code points always stay. A shared line stays, at
    each place, in the document with the smallest identifier that holds it. Lines are exploded
    as 128-bit hashes, documents are counted per hash after a distinct step (so a line that a
    third of the corpus shares is pre-aggregated), and only positions travel back to the text.

    Returns ``id_col``, ``text`` (what is left), ``n_lines`` before dropping and ``n_dropped``,
    one row per input row. A null text counts as empty and has one empty line. Rows that repeat
    an identifier count as one document; rows with a null identifier count together as one
    document after all others. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", "text", F.coalesce("id", F.lit(NO_ID)).alias("owner"),
                       F.xxhash64("text").alias("version"))
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    lines = (rows.select("owner", "version", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
             .select("owner", "version", "at", key.alias("key"))
             .where(F.char_length("key") >= min_length)
             .select("owner", "version", "at", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit("line"), F.col("key")).alias("h2")))
    shared = (lines.select("h1", "h2", "owner").distinct().groupBy("h1", "h2")
              .agg(F.count("*").alias("n"), F.min("owner").alias("first_owner"))
              .where(F.col("n") >= min_docs).drop("n"))
    dropped = (lines.join(shared, ["h1", "h2"]).where(F.col("owner") != F.col("first_owner"))
               .groupBy("owner", "version").agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    split = F.split("text", "\n", -1)
    return (rows.join(dropped, ["owner", "version"], "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(_keep_lines(split, F.col("dropped")), "\n")).alias("text"),
                    F.size(split).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def shared_line_removal_job(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the SHA-256 of what is left of every document."""
    left = drop_shared_lines(read_corpus(spark, root))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


# The same result stated for an SQL engine with list functions and sha256().
SHARED_LINE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), shared AS (
    SELECT key, min(doc_id) AS first_doc FROM keyed WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), judged AS (
    SELECT k.doc_id, k.line_no, k.line, s.key IS NOT NULL AND k.doc_id <> s.first_doc AS dropped
    FROM keyed k LEFT JOIN shared s ON k.key = s.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
