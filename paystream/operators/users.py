"""User table maintenance from an ordered change log, and lookups on it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.components import connected_components
from paystream.functions.text import strip_control

USER_COLUMNS = ["id", "email", "first_name", "last_name", "role", "hashed_password"]
_OUT_SCHEMA = ("kind string, id string, email string, first_name string, last_name string, role string, "
               "hashed_password string, last_seq long, seq long, reason string")


_COLS = ["kind", "id", "email", "first_name", "last_name", "role", "hashed_password", "last_seq", "seq", "reason"]


class _ChangeLog:
    """Sequential state of one group of users: live users and the ids that hold each e-mail."""

    def __init__(self):
        self.users: dict = {}
        self.holders: dict = {}
        self.rejected: list = []

    def _put(self, uid, **values) -> None:
        self._drop(uid)
        self.users[uid] = values
        self.holders.setdefault(values["email"], set()).add(uid)

    def _drop(self, uid) -> None:
        old = self.users.pop(uid, None)
        if old is not None:
            self.holders[old["email"]].discard(uid)

    def apply(self, r) -> None:
        if getattr(r, "stored", False):  # stored users are taken as they are, shared or missing e-mails included
            self._put(r.id, email=r.email, first_name=r.first_name, last_name=r.last_name, role=r.role,
                      hashed_password=r.hashed_password, last_seq=None if pd.isna(r.last_seq) else int(r.last_seq))
            return
        op = (r.op or "").strip().lower()
        cur = self.users.get(r.id)
        taken = bool(self.holders.get(r.email, set()) - {r.id})
        reason = None
        if op == "create":
            reason = ("id_exists" if cur is not None else "email_missing" if r.email is None else
                      "password_missing" if r.hashed_password is None else "email_taken" if taken else None)
        elif op == "update":
            reason = ("unknown_id" if cur is None else "email_missing" if r.email is None else "email_taken" if taken else None)
        elif op == "delete":
            reason = "unknown_id" if cur is None else None
        else:
            reason = "unknown_op"
        if reason:
            self.rejected.append(dict(kind="rejected", id=r.id, email=r.email, seq=r.seq, reason=reason))
        elif op == "delete":
            self._drop(r.id)
        else:
            password = cur["hashed_password"] if r.hashed_password is None else r.hashed_password
            self._put(r.id, email=r.email, first_name=r.first_name, last_name=r.last_name, role=r.role,
                      hashed_password=password, last_seq=r.seq)

    def rows(self) -> list:
        return [dict(kind="user", id=i, **u) for i, u in self.users.items()] + self.rejected


def _frame(rows: list) -> pd.DataFrame:
    return pd.DataFrame([[r.get(c) for c in _COLS] for r in rows], columns=_COLS, dtype=object)


def _fold_changes(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply changes in seq order to an empty table (all rows one group)."""
    log = _ChangeLog()
    for r in pdf.sort_values("seq", kind="mergesort").itertuples(index=False):
        log.apply(r)
    return _frame(log.rows())


def _fold_partition(batches):
    """Rows sorted by (group, seq); each group is folded in turn and its
    users are emitted when the next group starts."""
    current, log = None, None
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.component != current:
                if log is not None:
                    out.extend(log.rows())
                current, log = r.component, _ChangeLog()
            log.apply(r)
        if out:
            yield _frame(out)
    if log is not None:
        yield _frame(log.rows())


def apply_changes(changes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Users and rejected changes after applying the log in ``seq`` order to
    the stored users (none by default).

    A change depends on its own id's history and on which live users hold its
    e-mail.  Ids and e-mails are linked into connected components (an id with
    every e-mail it ever used); components are independent, so rows are
    partitioned by component, sorted by seq, and each partition folds its
    components one after another in a single pass.  Of the stored users, only
    those whose id or e-mail a change names take part; the others pass through.
    ``stored`` may have the ``last_seq`` that an earlier run left."""
    c = changes.select("seq", "op", "id", "email", "first_name", "last_name", "role", "hashed_password")
    passed = None
    if stored is not None:
        last = F.col("last_seq") if "last_seq" in stored.columns else F.lit(None)
        named = (stored.select(*USER_COLUMNS, last.cast("long").alias("last_seq"))
                 .join(c.select("id", F.lit(True).alias("_by_id")).distinct(), "id", "left")
                 .join(c.filter("email is not null").select("email", F.lit(True).alias("_by_email")).distinct(), "email", "left")
                 .withColumn("_named", F.coalesce("_by_id", "_by_email", F.lit(False))))
        passed = named.filter(~F.col("_named"))
        c = (c.withColumns({"stored": F.lit(False), "last_seq": F.lit(None).cast("long")})
             .unionByName(named.filter("_named").select(*USER_COLUMNS, "last_seq", F.lit(True).alias("stored"),
                                                        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("op"))))
    edges = c.filter(F.col("email").isNotNull()).select(
        F.concat(F.lit("i:"), "id").alias("src"), F.concat(F.lit("e:"), "email").alias("dst")).distinct()
    # Only ids that share an e-mail with another id need the component
    # search; every other id is a component of its own.  Edges of ids touching
    # a shared e-mail hold their whole components (any further link is again
    # a shared e-mail).
    shared = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("_ids")).filter("_ids > 1").select("dst")
    linked = edges.join(shared, "dst", "left_semi").select("src").distinct()
    labels = connected_components(edges.join(linked, "src", "left_semi"))
    comp = c.join(labels.withColumnRenamed("v", "_node"), F.concat(F.lit("i:"), c["id"]) == F.col("_node"), "left")
    comp = comp.withColumn("component", F.coalesce(F.col("label"), F.concat(F.lit("i:"), F.col("id")))).drop("_node", "label")
    n = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = comp.repartition(n, "component").sortWithinPartitions("component", F.col("seq").asc_nulls_first())
    folded = ordered.mapInPandas(_fold_partition, _OUT_SCHEMA)
    if passed is None:
        return folded
    return folded.unionByName(passed.select(F.lit("user").alias("kind"), *USER_COLUMNS, "last_seq"), allowMissingColumns=True)


def apply_user_changes(changes: DataFrame) -> DataFrame:
    return (apply_changes(changes).filter(F.col("kind") == "user")
            .select(*USER_COLUMNS, "last_seq"))


def rejected_changes(changes: DataFrame) -> DataFrame:
    return apply_changes(changes).filter(F.col("kind") == "rejected").select("seq", "id", "email", "reason")


def user_versions(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of each user's public values, with the time from which and until which it held.

    Starts from the stored users, whose first version has no ``valid_from``, and
    follows the changes that ``apply_changes`` accepts.  A change that leaves all
    public values as they are, such as a new password, starts no version.  The
    current version has no ``valid_to``."""
    public = ["email", "first_name", "last_name", "role"]
    refused = apply_changes(changes, stored).filter(F.col("kind") == "rejected").select("seq")
    steps = (changes.join(refused, "seq", "left_anti").select("id", "seq", F.lower(strip_control("op")).alias("op"), *public, "changed_at")
             .unionByName(stored.select("id", F.lit("create").alias("op"), *public), allowMissingColumns=True))
    in_turn = Window.partitionBy("id").orderBy(F.col("seq").asc_nulls_first())
    values = F.struct(*public)
    turns = (steps.withColumn("changed", (F.col("op") != "update") | ~values.eqNullSafe(F.lag(values).over(in_turn)))
             .filter("changed").withColumns({
                 "version": F.count_if(F.col("op") != "delete").over(in_turn).cast("int"),
                 "valid_to": F.lead("changed_at").over(in_turn)}))
    return turns.filter(F.col("op") != "delete").select("id", "version", *public, F.col("changed_at").alias("valid_from"), "valid_to")


def lookup(table: DataFrame, keys: DataFrame, on_key: str, on_table: str, value: str) -> DataFrame:
    """Each key with ``found`` and the matching row's ``value`` (null on a miss)."""
    t = table.select(F.col(on_table).alias("_k"), F.col(value).alias("_val"))
    j = keys.join(t, keys[on_key] == t["_k"], "left")
    return j.select(on_key, F.col("_k").isNotNull().alias("found"), F.col("_val").alias(value))


def public_users(users: DataFrame) -> DataFrame:
    """Users without their password hashes."""
    return users.select("id", "email", "first_name", "last_name", "role")
