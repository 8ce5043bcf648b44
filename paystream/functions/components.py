"""Connected components of a graph given as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.written import written


def _fold(given: DataFrame) -> DataFrame:
    links = given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct()
    state = None
    while True:
        # larger neighbours of a vertex move to the smallest neighbour of either kind ...
        both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.min("v").alias("least")).filter("least < u")
        links = (links.toDF("larger", "u").join(least, "u", "left")
                 .select(F.col("larger").alias("u"), F.coalesce("least", "u").alias("v")).distinct())
        # ... and then a vertex, with its smaller neighbours, to the smallest of them
        least = links.groupBy("u").agg(F.min("v").alias("least"))
        moved = links.join(least, "u").select(F.inline(F.array(F.struct("v", "least"), F.struct(F.col("u").alias("v"), F.col("least")))))
        links = written(moved.toDF("u", "v").filter("u > v").distinct())
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    vertices = given.select(F.explode(F.array("u", "v")).alias("u")).distinct()
    return (vertices.join(links, "u", "left")
            .select(F.col("u").alias("v"), F.coalesce(F.col("v"), F.col("u")).alias("label")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex (``v``) with the smallest vertex of its component (``label``).

    Edges are replaced, by turns, with links to the smallest known neighbour
    of a vertex, until every component is a star around its smallest vertex.
    Long chains fold up as each turn shortens all of them, so the number of
    turns grows with the logarithm of the vertices.  Each turn is written to the
    checkpoint folder, and only its row count and a checksum reach the driver.
    Edges with a null end are ignored."""
    settings = edges.sparkSession.conf
    setting = "spark.sql.constraintPropagation.enabled"
    before = settings.get(setting)
    settings.set(setting, "false")  # checkpoints keep inferred constraints, which would multiply from turn to turn
    try:
        return _fold(written(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter("u is not null and v is not null")))
    finally:
        settings.set(setting, before)
