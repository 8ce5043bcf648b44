"""Near-duplicate texts: a set similarity join by chosen paths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions.components import connected_components
from paystream.functions.written import written
from paystream.llm.bloom import hash_filter, may_hold
from paystream.llm.textbatches import Polynomial, distinct, groups, mix, text_bytes, words

#: Minwise tokens kept for each text.
TOKENS = 64
#: Pairs whose minwise tokens agree in a smaller share than the wanted similarity less this are not compared in full.
#: It is three standard deviations of that share.
MARGIN = 0.15
_SEEDS = np.random.default_rng(4).integers(1, 1 << 32, (2, TOKENS), np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, length: int, polynomial: Polynomial) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of rows (first, last) with row number and hash of all distinct shingles in them.

    A shingle is ``length`` words in a row, with A-Z in lower case; a text with fewer words has one, of all its words."""
    data, bounds = text_bytes(column)
    for first, last in groups(bounds):
        part = data[bounds[first]:bounds[last]]
        part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint8)
        rows, hashes = words(part, bounds[first:last + 1] - bounds[first], polynomial)
        counts = np.bincount(rows, minlength=last - first)
        begins = np.cumsum(counts) - counts
        joined, used = hashes.copy(), np.minimum(counts, length)[rows]
        for step in range(1, length):
            following = np.append(hashes[step:], np.zeros(min(step, len(hashes)), np.uint64))
            joined = np.where(step < used, mix(joined + np.uint64(step)) + following, joined)
        places = np.arange(len(rows)) - begins[rows]
        yield first, last, *distinct(*(x[places + used <= counts[rows]] for x in (rows, mix(joined))))


def sketch_texts(docs: DataFrame, length: int) -> DataFrame:
    """For each row of ``doc_id``, ``text_hash``, ``text``: the size of its set, a key that equal sets share, and minwise tokens.

    ``sketch`` holds the last byte of each token, eight to a number."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomial = Polynomial()
        for batch in batches:
            sizes = np.zeros(batch.num_rows, np.int64)
            keys = np.zeros((batch.num_rows, 2), np.uint64)
            tokens = np.zeros((batch.num_rows, TOKENS), np.uint32)
            for first, last, rows, found in shingle_sets(batch.column("text"), length, polynomial):
                counts = np.bincount(rows, minlength=last - first)
                sizes[first:last] = counts
                some = np.flatnonzero(counts)
                if not len(some):
                    continue
                starts = (np.cumsum(counts) - counts)[some]
                for i in (0, 1):
                    keys[first + some, i] = np.add.reduceat(mix(found + np.uint64(i + 1)), starts)
                short = (mix(found) >> np.uint64(32)).astype(np.uint32)
                for i, (flip, factor) in enumerate(_SEEDS.T):
                    tokens[first + some, i] = np.minimum.reduceat((short ^ flip) * factor, starts)
            sketch = pa.array(list(tokens.astype(np.uint8).view(np.int64)), pa.list_(pa.int64()))
            key, token = ([row.tobytes() for row in x] for x in (keys, tokens))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes), pa.array(key, pa.binary()), pa.array(token, pa.binary()), sketch],
                                             ["doc_id", "text_hash", "n_shingles", "key", "tokens", "sketch"])

    return docs.mapInArrow(sketch, "doc_id bigint, text_hash bigint, n_shingles bigint, key binary, tokens binary, sketch array<bigint>")


def _token(place: Column) -> Column:
    return F.substring("tokens", place * 4 + 1, F.lit(4))


def small_side(rows: DataFrame, most: int = 100_000) -> DataFrame:
    """The rows written down, and marked for broadcasting if there are few of them."""
    rows = written(rows)
    return F.broadcast(rows) if rows.count() <= most else rows


def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with a column of the table for both keys, ``one`` and ``two``.  Of a large table, only the rows in pairs are shuffled."""
    pairs = small_side(pairs)
    firsts = table.join(small_side(pairs.select(F.col("a").alias("key")).distinct()), "key").select(F.col("key").alias("a"), F.col(column).alias("one"))
    seconds = table.select(F.col("key").alias("b"), F.col(column).alias("two")).join(pairs, "b")
    return seconds.join(firsts, "a").select("a", "b", "one", "two")


def may_be_alike(one: Column, two: Column, similarity: float) -> Column:
    """Whether two sketches don't rule out the wanted similarity.  Where tokens differ, so do four of their eight bits on average."""
    differing = sum((F.bit_count(one[i].bitwiseXOR(two[i])) for i in range(TOKENS // 8)), F.lit(0))
    return differing <= int(4 * TOKENS * (1 - similarity + MARGIN))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have a similarity of at least ``percent`` / 100."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("one"), batch.column("two"), strict=True):
                one, two = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([one, two])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return with_both(pairs, sets, "shingles").mapInArrow(compare, "a binary, b binary")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each combination of numeric keys, which follow one another, as a table."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held else table
        ids = np.stack([held.column(k).to_numpy() for k in keys])
        ends = np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(0)) + 1
        for first, last in zip([0, *ends[:-1]], ends):
            yield held.slice(first, last - first)
        held = held.slice(ends[-1]) if len(ends) else held
    if held:
        yield held


def links_between(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of texts of different groups with a similarity of at least ``percent`` / 100, just enough to join the groups that they link.

    Each text's shingles are counted in all others at once, from lists of the texts that hold a shingle."""
    sizes = np.array([len(s) for s in sets])
    terms = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(terms, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    bounds = np.searchsorted(terms[order], np.arange(terms.max() + 2))
    label, links = np.unique(groups, return_inverse=True)[1], []
    for i, own in enumerate(np.split(terms, np.cumsum(sizes)[:-1])):
        if (label == label[i]).all():
            break
        many = bounds[own + 1] - bounds[own]
        places = np.repeat(bounds[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(holders[places], minlength=len(sets))
        for j in np.flatnonzero((label != label[i]) & (100 * common >= percent * (sizes + sizes[i] - common))).tolist():
            if label[j] != label[i]:
                links.append((i, j))
                label[label == label[j]] = label[i]
    return links


def near_texts(docs: DataFrame, percent: int = 80, length: int = 5, trees: int = 10, small: int = 32, splits: int = 3, block: int = 2048,
               doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose sets of word shingles have a Jaccard similarity of at least ``percent`` / 100.

    Returns for each row ``doc_id``, ``text_hash``, ``n_shingles``,
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether that is its own id).  Texts without words, and null texts,
    link with nothing.  A row with a null id joins its group without naming it; in a group
    without any id, all rows are kept.

    Texts with equal sets are one from the start.  In each of ``trees`` trees,
    texts branch by one of their minwise tokens, which similar texts mostly
    share; nodes with more than ``small`` texts branch up to ``splits`` times more, by one
    or two further tokens.  In each node every text is compared with one of
    them, so that copies are linked without comparing all pairs.  Then the last
    nodes are compared exhaustively, but for pairs that are in one group by now:
    small nodes by a join, and crowded ones inside a task, which holds at most
    two blocks of ``block`` texts and returns no more links than it needs to join
    groups.  All links are confirmed on the full sets.  A pair of just 80 % shares a last
    node of some tree with a chance of over 99 %, and closer pairs more often."""
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    sketched = sketch_texts(rows, length).checkpoint()
    classes = written(
        sketched.filter("n_shingles > 0").groupBy("key")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("at"), F.min("doc_id").alias("first_id"), F.min("tokens").alias("tokens"), F.min("sketch").alias("sketch"))
        .select("key", "at.*", "first_id", "tokens", "sketch"), together=20_000)
    similarity = percent / 100

    def grown(nodes: DataFrame) -> DataFrame:
        """Members (node, key) of nodes with several texts, with the number of texts and one of them."""
        return written(nodes.join(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("texts"), F.min("key").alias("one")).filter("texts > 1"), "node"))

    roots = F.array(*[F.xxhash64(F.lit(t), _token(F.lit(t))) for t in range(trees)])
    second = F.when(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(4)) == 0, F.pmod(F.xxhash64("node", F.lit(2)), F.lit(TOKENS)))
    places = F.array_distinct(F.array_compact(F.array(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(TOKENS)), second)))
    levels = [grown(classes.select("key", F.explode(roots).alias("node")))]
    for _ in range(splits):
        large = levels[-1].filter(F.col("texts") > small)
        if large.isEmpty():
            break
        branching = large.select("node", "key", F.explode(places).alias("place")).join(classes.select("key", "tokens"), "key")
        levels.append(grown(branching.select("key", F.xxhash64("node", "place", _token(F.col("place").cast("int"))).alias("node"))))
    stars = levels[0].select("one", "key")
    last = levels[-1].select("node", "key", "texts")
    for level in levels[1:]:
        stars = stars.union(level.select("one", "key"))
    for level in levels[:-1]:
        last = last.union(level.filter(F.col("texts") <= small).select("node", "key", "texts"))

    def sets_of(pairs: DataFrame) -> DataFrame:
        """The full sets of the texts in the pairs.  Other texts are passed over where they are read, by a filter of
        those wanted; the few that it lets through wrongly are dropped by the join."""
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        wanted = written(classes.select("key", "doc_id", "text_hash").join(keys, "key", "left_semi"))
        mark = F.xxhash64("text_hash", "doc_id")
        passing = rows.sparkSession.sparkContext.broadcast(hash_filter(wanted.select(mark.alias("mark"))))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            polynomial = Polynomial()
            for batch in batches:
                batch = batch.filter(pa.array(may_hold(passing.value, batch.column("mark").to_numpy().view(np.uint64))))
                each = []
                for first, last, own, found in shingle_sets(batch.column("text"), length, polynomial):
                    ends = np.searchsorted(own, np.arange(last - first + 1))
                    each += [found[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(each, pa.binary())], ["doc_id", "text_hash", "shingles"])

        found = rows.withColumn("mark", mark).mapInArrow(read, "doc_id bigint, text_hash bigint, shingles binary")
        return (found.join(wanted, [found.text_hash == wanted.text_hash, found.doc_id.eqNullSafe(wanted.doc_id)])
                .select("key", "shingles").dropDuplicates(["key"]).checkpoint())

    stars = with_both(stars.filter("key <> one").toDF("a", "b").distinct(), classes, "sketch")
    stars = written(stars.filter(may_be_alike(F.col("one"), F.col("two"), similarity)).select("a", "b"))
    links = written(confirm(stars, sets_of(stars), percent))
    grouped = written(connected_components(links, "a", "b").toDF("key", "group"))
    known = last.join(grouped, "key", "left").withColumn("group", F.coalesce("group", "key"))
    mixed = (known.groupBy("node", "group").agg(F.count(F.lit(1)).alias("size"))
             .groupBy("node").agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("size", "group")).alias("main"))
             .filter("groups > 1").select("node", F.col("main.group").alias("main")))
    open_ = written(known.join(mixed, "node").join(classes.select("key", "sketch"), "key"))
    in_small = open_.filter(F.col("texts") <= small)
    apart = written(
        in_small.filter("group <> main").select("node", F.col("key").alias("x"), F.col("group").alias("gx"), F.col("sketch").alias("sx"))
        .join(in_small.select("node", F.col("key").alias("y"), F.col("group").alias("gy"), F.col("sketch").alias("sy")), "node")
        .filter((F.col("gx") != F.col("gy")) & may_be_alike(F.col("sx"), F.col("sy"), similarity))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    crowded = written(open_.filter(F.col("texts") > small).select("node", "key", "group", F.ceil(F.col("texts") / block).alias("blocks")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["node", "first", "second"]):
            keys = table.column("key").to_pylist()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
            found = links_between(np.array(table.column("group").to_pylist(), object), sets, percent)
            yield pa.RecordBatch.from_arrays([pa.array([keys[p[i]] for p in found], pa.binary()) for i in (0, 1)], ["a", "b"])

    own = F.pmod(F.xxhash64("key"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (crowded.withColumns({"own": own, "other": other}).select("node", "key", "group", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
             .join(sets_of(crowded.select(F.col("key").alias("a"), F.col("key").alias("b"))), "key"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inside = (dealt.repartition(n, "node", "first", "second").sortWithinPartitions("node", "first", "second")
              .select("node", "first", "second", "key", "group", "shingles").mapInArrow(compare, "a binary, b binary"))
    links = links.union(confirm(apart, sets_of(apart), percent)).union(inside)
    grouped = connected_components(links, "a", "b").toDF("key", "group")
    named = classes.select("key", "first_id").join(grouped, "key", "left").withColumn("group", F.coalesce("group", "key"))
    lowest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    owner = written(named.join(lowest, "group").select("key", "component_id"))
    return (sketched.drop("tokens", "sketch").join(owner, "key", "left").drop("key")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """All rows and columns of one document from each group of near-duplicates, and of those without words."""
    kept = near_texts(docs, doc_id=doc_id, text=text, **settings).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    keys = [F.col("_own_id").eqNullSafe(F.col("_id")), F.col("_own_hash") == F.col("_hash")]
    return (docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("bigint").alias("_own_id"), F.xxhash64(text).alias("_own_hash"))
            .join(kept, keys, "left_semi").dropDuplicates(["_own_id", "_own_hash"]).select("row.*"))
