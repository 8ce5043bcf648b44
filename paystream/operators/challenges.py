"""Redemption of arithmetic challenges issued to clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.numbers import parse_int32


def redeem_challenges(issued: DataFrame, attempts: DataFrame, ttl_seconds: int = 120) -> DataFrame:
    """Decide each attempt.  An attempt succeeds when its token was issued and
    not yet consumed, it comes no later than issue time + TTL, and its answer
    parses to the expected integer.  The first such attempt per token (by ts,
    then attempt_id) consumes the token; wrong answers consume nothing.

    Because failures never change the state, "the first correct, timely
    attempt per token" is a keyed minimum: one aggregate, no ordered scan."""
    ch = issued.select("token", "answer", "issued_at")
    a = attempts.select("attempt_id", "token", "ts", "answer_raw")
    # Attempts without a token fail; they are kept out of the join so that
    # they do not all land in the one partition that null keys hash to.
    tokenless = a.filter(F.col("token").isNull()).select("attempt_id", "token", "ts", F.lit(False).alias("success"))
    joined = a.filter(F.col("token").isNotNull()).join(ch, "token", "left")
    good = (F.col("issued_at").isNotNull()
            & (F.col("ts") <= F.col("issued_at") + F.expr(f"INTERVAL {ttl_seconds} SECONDS"))
            & (parse_int32(F.col("answer_raw")) == F.col("answer")))
    decided = joined.withColumn("_good", F.coalesce(good, F.lit(False)))
    winners = (decided.filter("_good").groupBy("token")
               .agg(F.min(F.struct("ts", "attempt_id"))["attempt_id"].alias("attempt_id"))
               .withColumn("success", F.lit(True)).drop("token"))
    with_token = (decided.select("attempt_id", "token", "ts").join(winners, "attempt_id", "left")
                  .select("attempt_id", "token", "ts", F.coalesce(F.col("success"), F.lit(False)).alias("success")))
    return with_token.unionByName(tokenless)
