"""Remove boilerplate: lines that many sites share.

A HyperLogLog sketch for each line estimates on how many sites it occurs. Sketches
merge, so each task sends one for every line it holds, however often the line repeats.
Lines whose estimate lies near the threshold are counted exactly. When documents look up their
lines, a line is dealt out over several tasks, so a very common one does not fill a single task.

Lines are compared without white space at their ends. A null site counts as one site,
a null text stays null, and empty lines are never removed. Repeated rows count as the one site
they name. Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A line on this many sites or more is boilerplate.
LEAST_SITES = 10
#: Sketches have 2 to this power registers: a standard error of about 1.6 %.
SKETCH_LOG2 = 12
#: Estimates this close to the threshold (as a share of it) are replaced by exact counts.
MARGIN = 0.2

#: A line's documents are spread over so many tasks.
SALTS = 16

LINES = "split(text, '\\n')"
LINE_HASH = "xxhash64(trim(BOTH ' \\t\\r' FROM line))"


def site_lines(docs: DataFrame, site: str) -> DataFrame:
    """``line`` (a hash) and ``site`` for each line with a word."""
    return (docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.expr(f"explode({LINES}) line"))
            .where("trim(BOTH ' \\t\\r' FROM line) <> ''").select("site", F.expr(LINE_HASH).alias("line")))


def boilerplate(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """The hashes of all lines that occur on ``least_sites`` sites or more."""
    lines = site_lines(docs, site)
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2))).alias("sites"))
    sure = sketched.where(F.col("sites") >= least_sites * (1 + MARGIN)).select("line")
    near = sketched.where(F.col("sites").between(least_sites * (1 - MARGIN), least_sites * (1 + MARGIN) - 1e-9))
    exact = (lines.distinct().join(near.select("line"), "line").groupBy("line").agg(F.count("*").alias("sites"))
             .where(F.col("sites") >= least_sites).select("line"))
    return sure.union(exact).distinct()


def without_boilerplate(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """``doc_id``, the ``text`` without boilerplate lines, ``n_lines`` before and ``n_removed``."""
    own = docs.select("doc_id", "text")
    shared = boilerplate(docs, site, least_sites).select("line", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = (own.select("doc_id", F.expr(f"explode({LINES}) line"))
             .select("doc_id", F.expr(LINE_HASH).alias("line"), F.pmod(F.hash("doc_id"), F.lit(SALTS)).alias("salt"))
             .join(shared, ["line", "salt"])
             .groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set("line").alias("removed")))
    kept = f"filter({LINES}, line -> NOT array_contains(removed, {LINE_HASH}))"
    return (own.join(found, own["doc_id"].eqNullSafe(found["found_in"]), "left")
            .withColumn("kept", F.when(F.col("removed").isNull(), F.expr(LINES)).otherwise(F.expr(kept)))
            .select("doc_id", F.expr("array_join(kept, '\\n')").alias("text"),
                    F.expr(f"CAST(coalesce(size({LINES}), 0) AS BIGINT)").alias("n_lines"),
                    F.expr(f"CAST(coalesce(size({LINES}) - size(kept), 0) AS BIGINT)").alias("n_removed")))


# The same by exact counts: what the sketches must agree with.
WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, coalesce(source, '') AS site, unnest(string_split(text, chr(10))) AS line,
           unnest(range(len(string_split(text, chr(10))))) AS place
    FROM documents
), shared AS (
    SELECT trim(line, ' ' || chr(9) || chr(13)) AS line FROM lines
    WHERE trim(line, ' ' || chr(9) || chr(13)) <> ''
    GROUP BY 1 HAVING count(DISTINCT site) >= {LEAST_SITES}
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS n
    FROM lines WHERE trim(line, ' ' || chr(9) || chr(13)) NOT IN (SELECT line FROM shared) GROUP BY doc_id
)
SELECT doc_id, CASE WHEN d.text IS NOT NULL THEN coalesce(k.text, '') END AS text,
       coalesce(len(string_split(d.text, chr(10))), 0)::BIGINT AS n_lines,
       coalesce(len(string_split(d.text, chr(10))) - coalesce(k.n, 0), 0)::BIGINT AS n_removed
FROM documents d LEFT JOIN kept k USING (doc_id)
"""
