"""Abuse-control jobs: login limiters, failure runs and challenge redemption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.operators import challenges as C
from paystream.operators import ratelimit as R
from paystream.session import prepare
from paystream.sources.tables import read_table


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "login_attempts")


def rate_limit_sliding(spark: SparkSession, root: str) -> DataFrame:
    return R.rate_limit_sliding(_attempts(spark, root), "login_key", 5, 60)


def rate_limit_fixed(spark: SparkSession, root: str) -> DataFrame:
    return R.rate_limit_fixed(_attempts(spark, root), "login_key", 5, 60)


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return R.failure_streaks(_attempts(spark, root), "login_key", 3)


def redeem_challenges(spark: SparkSession, root: str) -> DataFrame:
    return C.redeem_challenges(read_table(prepare(spark), root, "challenges"),
                               read_table(spark, root, "challenge_attempts"), 120)


# Expected-result SQL (DuckDB dialect): runs of consecutive failures (gaps and islands).
FAILURE_STREAKS_SQL = """
WITH a AS (
  SELECT attempt_id, login_key, ts, success,
         row_number() OVER (PARTITION BY login_key ORDER BY ts, attempt_id)
         - row_number() OVER (PARTITION BY login_key, success ORDER BY ts, attempt_id) AS grp
  FROM login_attempts WHERE success IS NOT NULL)
SELECT login_key, arg_min(attempt_id, (ts, attempt_id)) AS first_attempt_id,
       arg_max(attempt_id, (ts, attempt_id)) AS last_attempt_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS failures
FROM a WHERE NOT success GROUP BY login_key, grp HAVING count(*) >= 3
"""
