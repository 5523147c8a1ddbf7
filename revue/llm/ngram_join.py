"""Exact similarity join of texts under the Jaccard distance of their word shingles.

Jaccard distance is a metric, but nearly all pairs of documents lie at
distance 1, where document pivots tell nothing apart.  The first pivots are
therefore single shingles: two documents within the threshold must share one
of the first few shingles of each in any fixed order, so a document enters
the regions of those few and no others.  Regions that meet around the same
document merge into its cell.  Shingles held by many documents come last in
the order, which moves documents that share no more than a common passage on
to other pivots.  A region too large for one task splits around pivot documents:
the triangle inequality says which documents beyond a pivot's reach have to
visit its neighbours, and what no pivot reaches splits again around new ones.
Inside a region, every overlap that can still join two groups is counted exactly.

Texts with equal shingle sets are one node, so copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.shared import free_name, split_by_keys, stored
from revue.llm.words import shingle_sets
from revue.operators.graph import connected_components

WORDS = 5
#: Least similarity in percent.
PERCENT = 75
#: A shingle is common when more than this share of the documents hold it, and at least COMMON_LEAST.
COMMON_SHARE = 0.001
COMMON_LEAST = 50
#: Shingles that one task compares at a time.
REGION_SHINGLES = 4_000_000
#: Documents that a larger region splits around at a time.
PIVOTS = 4

#: Least number of classes that shingles are counted in, the shingles that a class holds on average before a set
#: gets twice as many, and the largest set that is counted.
CLASSES = 512
CLASS_SHINGLES = 4
COUNTED_SHINGLES = 50_000
#: Members of a region that one task compares by those counts before texts are fetched; larger regions are divided.
THINNED_MEMBERS = 5_000

_NODE = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("classes", pa.binary())])
_COMMON = pa.schema([("shingle", pa.int64()), ("documents", pa.int64()), ("cell", pa.int64())])
_PIVOT = pa.schema([("pivot", pa.int64()), ("node", pa.int64()), ("size", pa.int64()), ("common", pa.bool_())])
_MEMBER = pa.schema([("region", pa.int64()), ("node", pa.int64())])
_PLACE = pa.schema(
    [(n, pa.int64()) for n in ("region", "node", "key", "n_shingles", "total", "pivot")] + [("visits", pa.list_(pa.int64()))]
)
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _signed(values: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(values).view(np.int64) if values else np.empty(0, np.int64)


def _prefix(shingles: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rare, common) shingles of which a document within the threshold must share one."""
    n = len(shingles)
    count = n - (PERCENT * n + 99) // 100 + 1
    if not len(common):
        return shingles[:count], shingles[:0]
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    held = common[at] == shingles
    rare = shingles[~held][:count]
    return rare, shingles[held][: count - len(rare)]


def count_classes(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each class; a set too large to count has the most in all of them.

    Long texts need more classes, or any two of them would look alike.
    """
    n = min(len(shingles), COUNTED_SHINGLES)
    width = CLASSES << max(0, (n - 1) // (CLASS_SHINGLES * CLASSES)).bit_length()
    if len(shingles) <= COUNTED_SHINGLES:
        counts = np.bincount((shingles % np.uint64(width)).astype(np.int64), minlength=width)
        # two classes still fit one byte together
        if counts.max(initial=0) < 128:
            return counts.astype(np.uint8)
    return np.full(width, 255, np.uint8)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # most counts are 0 or 1, and they travel with every member of every region
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        sizes, nodes, classes = [], [], []
        for s in shingle_sets(batch.column(2), WORDS):
            sizes.append(len(s))
            nodes.append(_node(s) if len(s) else None)
            classes.append(packer.compress(count_classes(s).tobytes()))
        yield _batch(_NODE, batch.column(0), batch.column(1), sizes, nodes, classes)


def _distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """(node, shingles) of each different non-empty text of a partition."""
    seen = set()
    for batch in batches:
        for s in shingle_sets(batch.column(0), WORDS):
            if len(s) and (node := _node(s)) not in seen:
                seen.add(node)
                yield node, s


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, prefixes = [], []
    for node, s in _distinct_texts(batches):
        nodes.append(node)
        prefixes.append(_prefix(s, s[:0])[0])
    if not nodes:
        return
    shingles = np.concatenate(prefixes)
    owner = np.repeat(np.array(nodes), [len(p) for p in prefixes])
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    count = np.diff(first, append=len(shingles))
    keep = count >= max(2, COMMON_SHARE * len(nodes) / 2)
    yield _batch(_COMMON, shingles[first][keep].view(np.int64), count[keep], np.minimum.reduceat(owner, first)[keep])


def _enter_regions(common: np.ndarray, cells: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush():
        lengths = [len(p) for p in pivots]
        return _batch(_PIVOT, _signed(pivots), np.repeat(nodes, lengths), np.repeat(sizes, lengths), np.repeat(kinds, lengths))

    pivots, nodes, sizes, kinds = [], [], [], []
    for node, s in _distinct_texts(batches):
        rare, held = _prefix(s, common)
        met = np.unique(cells[np.searchsorted(common, held)]).view(np.uint64) if len(held) else held
        for part, kind in ((rare, False), (met, True)):
            if len(part):
                pivots.append(part)
                nodes.append(node)
                sizes.append(len(s))
                kinds.append(kind)
        if len(pivots) >= 2000:
            yield flush()
            pivots, nodes, sizes, kinds = [], [], [], []
    if pivots:
        yield flush()


def _merge_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (pivot, size, node): members of each region whose sizes can match, under their least node."""

    def members(pivot, node, size):
        fresh = np.concatenate(([True], (pivot[1:] != pivot[:-1]) | (node[1:] != node[:-1])))
        pivot, node, size = pivot[fresh], node[fresh], size[fresh]
        apart = (pivot[1:] != pivot[:-1]) | (100 * size[:-1] < PERCENT * size[1:])
        first = np.flatnonzero(np.concatenate(([True], apart)))
        count = np.diff(first, append=len(pivot))
        region, together = np.repeat(np.minimum.reduceat(node, first), count), np.repeat(count > 1, count)
        pairs = np.unique(np.stack((region[together], node[together])), axis=1)
        return _batch(_MEMBER, pairs[0], pairs[1])

    rest = [np.empty(0, np.int64)] * 3
    for batch in batches:
        rest = [np.concatenate((r, batch.column(k).to_numpy())) for k, r in enumerate(rest)]
        last = np.searchsorted(rest[0], rest[0][-1]) if len(rest[0]) else 0
        if last:
            yield members(*(r[:last] for r in rest))
            rest = [r[last:] for r in rest]
    if len(rest[0]):
        yield members(*rest)


def _similar(shared: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
    return (shared > 0) & (100 * shared >= PERCENT * (n + sizes - shared))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member the first pivot document it is similar to, and the earlier ones whose neighbours it may match.

    Rows are a member's first five columns of the result, its text, and its region's pivots and their texts.
    """
    region, pivots = None, []
    for batch in batches:
        homes, visits = [], []
        for k, s in enumerate(shingle_sets(batch.column(5), WORDS)):
            if batch.column(0)[k].as_py() != region:
                region = batch.column(0)[k].as_py()
                pivots = list(zip(batch.column(6)[k].as_py(), shingle_sets(batch.column(7)[k].values, WORDS)))
            home, near = None, []
            for pivot, p in pivots:
                both = len(np.intersect1d(s, p, assume_unique=True))
                either = len(s) + len(p) - both
                if 100 * both >= PERCENT * either:
                    home = pivot
                    break
                # at most twice the threshold's distance away
                if 100 * both >= (2 * PERCENT - 100) * either:
                    near.append(pivot)
            homes.append(home)
            visits.append(near)
        yield _batch(_PLACE, *batch.columns[:5], homes, visits)


def join_region(nodes: np.ndarray, sets: list[np.ndarray], joined: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (least node, node) of every group that similar sets of one region form.

    ``joined`` marks sets known to be in one group.  A set already in the
    group of the first one is not compared again: a pair in two different
    groups has at most one member there, and the other one is compared.
    """
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable").astype(np.int32)
    every = every[order]
    fresh = np.concatenate(([True], every[1:] != every[:-1]))
    starts = np.append(np.flatnonzero(fresh), len(every)).astype(np.int32)
    ids = np.empty(len(every), np.int32)
    ids[order] = np.cumsum(fresh, dtype=np.int32) - 1
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del every, order, fresh
    ends = np.cumsum(sizes)
    group = np.arange(len(sets))
    if joined.any():
        group[joined] = np.flatnonzero(joined)[0]
    first = int(np.flatnonzero(joined)[0]) if joined.any() else 0
    for k in range(len(sets)):
        if k != first and group[k] == group[first]:
            continue
        own = ids[ends[k] - sizes[k] : ends[k]]
        a, count = starts[own], starts[own + 1] - starts[own]
        own, a, count = own[count > 1], a[count > 1], count[count > 1]
        if not len(own):
            continue
        at = np.repeat(a - np.cumsum(count, dtype=np.int32) + count, count) + np.arange(count.sum(), dtype=np.int32)
        shared = np.bincount(holders[at], minlength=len(sets))
        met = np.unique(group[_similar(shared, sizes[k], sizes)])
        met = met[met != group[k]]
        if len(met):
            group[np.isin(group, met)] = group[k]
    for g in np.unique(group):
        members = nodes[group == g]
        least = members.min()
        yield from ((least, m) for m in members if m != least)


def _groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Rows of each group, from rows sorted by its keys."""
    rest = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        rest = new if rest is None else pa.concat_tables([rest, new])
        key = np.stack([rest[k].to_numpy() for k in keys])
        edges = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        for a, b in zip(np.concatenate(([0], edges)), edges):
            yield rest.slice(a, b - a)
        rest = rest.slice(edges[-1]) if len(edges) else rest
    if rest is not None and len(rest):
        yield rest


def _join_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (region, part): the links inside each part."""
    for rows in _groups(batches, ("region", "part")):
        rows = rows.combine_chunks()
        nodes, at = np.unique(rows["node"].to_numpy(), return_index=True)
        if len(nodes) > 1:
            rows = rows.take(at)
            sets = list(shingle_sets(rows["text"], WORDS))
            if found := list(join_region(nodes, sets, rows["joined"].to_numpy())):
                yield _batch(_LINK, *zip(*found))


def possible_groups(sizes: np.ndarray, classes: list[np.ndarray]) -> np.ndarray:
    """A number for each set of a region, equal for all that a chain of possibly similar sets connects.

    ``sizes`` ascend.  Two sets share at most the sum, over all classes, of
    the smaller count: their distance to fixed pivot sets bounds their own.
    """
    group = np.arange(len(sizes))
    widths = np.array([len(c) for c in classes])
    for width in np.unique(widths).tolist():
        start, stop = np.searchsorted(widths, width), np.searchsorted(widths, width, "right")
        last = np.searchsorted(sizes, 100 * sizes[stop - 1] // PERCENT, "right")
        # larger sets have up to twice as many classes, which fold into these
        folded = [c.reshape(-1, width).sum(axis=0, dtype=np.uint16) for c in classes[start:last]]
        table = np.minimum(folded, 255).astype(np.uint8)
        for k in range(start, stop):
            n = int(sizes[k])
            end = np.searchsorted(sizes, 100 * n // PERCENT, "right")
            if end > k + 1:
                most = np.minimum(table[k - start], table[k + 1 - start : end - start]).sum(axis=1, dtype=np.int32)
                met = np.unique(group[k + 1 : end][_similar(most, n, sizes[k + 1 : end])])
                met = met[met != group[k]]
                if len(met):
                    group[np.isin(group, met)] = group[k]
    return group


def _thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (region, part, n_shingles): members that may match another one, in regions named by their least node.

    The same near copies meet in many regions; under one name they count once.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    waiting, count = [], 0
    for rows in _groups(batches, ("region", "part")):
        if len(rows) > 1:
            classes = [np.frombuffer(unpack(c), np.uint8) for c in rows["classes"].to_pylist()]
            _, group, members = np.unique(possible_groups(rows["n_shingles"].to_numpy(), classes), return_inverse=True, return_counts=True)
            least = np.full(len(members), np.iinfo(np.int64).max)
            np.minimum.at(least, group, rows["node"].to_numpy())
            rows = rows.drop_columns(["part", "classes"]).set_column(0, "region", pa.array(least[group])).filter(pa.array(members[group] > 1))
            waiting.append(rows)
            count += len(rows)
        if count >= 10_000:
            yield from pa.concat_tables(waiting).combine_chunks().to_batches()
            waiting, count = [], 0
    if waiting:
        yield from pa.concat_tables(waiting).combine_chunks().to_batches()


def divided(members: DataFrame, limit: int) -> DataFrame:
    """``members`` of regions over the limit with a ``part``; any two whose sizes can match meet in one.

    Sizes are dealt into bands so wide that similar sets lie in the same or
    in neighbouring ones, and a part holds two of these.  Where that is still over
    the limit, slices of it meet in pairs.
    """
    # a little wider than the largest ratio of two similar sets' sizes, so rounding parts none
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100.5 / PERCENT)))
    banded = members.withColumn("band", F.explode(F.array(band, band - 1)))
    slices = banded.groupBy("region", "band").agg(F.count("*").alias("n")).where("n > 1")
    slices = slices.select("region", "band", F.when(F.col("n") > limit, F.ceil(2 * F.col("n") / limit)).otherwise(1).alias("slices"))
    mine = F.pmod(F.xxhash64("node"), "slices")
    rows = banded.join(slices, ["region", "band"]).withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    return rows.withColumn("part", F.xxhash64("band", F.least(mine, "k"), F.greatest(mine, "k"))).select(*members.columns, "part")


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _parts(rows: DataFrame, copies: Column, first: Column, second: Column, *name: Column) -> DataFrame:
    """``rows`` once for each ``k`` below ``copies``, in the part that ``name``, ``first`` and ``second`` tell."""
    rows = rows.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    return rows.select("region", F.xxhash64(*name, first, second).alias("part"), "node", "key", "joined")


def split_around_pivots(members: DataFrame, texts: DataFrame, region_shingles: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows with the part they are compared in, links to pivots, members that split again) for regions over the limit.

    Members similar to a pivot are one group and are never compared with
    each other, so each stays in one part; members that the triangle
    inequality lets match one of them visit every part.  The rest, out of all
    pivots' reach, is a region of its own.  It splits again as long as the
    pivots took an eighth of it; where they tell nothing apart, its parts meet in a grid.
    """
    least = Window.partitionBy("region").orderBy("node")
    pivots = members.withColumn("rank", F.row_number().over(least)).where(F.col("rank") <= PIVOTS).select("region", "node", "key")
    pivots = pivots.join(texts, "key").groupBy("region").agg(F.sort_array(F.collect_set(F.struct("node", "text"))).alias("pivots"))
    described = members.join(texts, "key").join(pivots, "region").select(
        "region", "node", "key", "n_shingles", "total", "text", F.col("pivots.node").alias("pivots"), F.col("pivots.text").alias("texts")
    )
    placed = stored(described.mapInArrow(_place, _ddl(_PLACE)).distinct(), "ngram-places")

    at = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
    own = placed.where("pivot is not null").withColumn("joined", F.lit(True))
    guests = placed.withColumn("pivot", F.explode("visits")).withColumn("joined", F.lit(False))

    def tasks(rows, name):
        return rows.groupBy("region", "pivot").agg(F.ceil(F.sum("n_shingles") / region_shingles).alias(name))

    # a group that nobody visits needs no comparison
    counts = tasks(own, "homes").join(tasks(guests, "guests"), ["region", "pivot"])
    own, guests = own.join(counts, ["region", "pivot"]), guests.join(counts, ["region", "pivot"])
    home, visit = F.pmod(at, "homes"), F.pmod(at, "guests")
    rows = _parts(own, F.col("guests"), home, F.col("k"), F.col("pivot")).union(
        _parts(guests, F.col("homes"), F.col("k"), visit, F.col("pivot"))
    )

    rest = placed.where("pivot is null").select("region", "node", "key", "n_shingles", F.col("total").alias("before"))
    rest = rest.join(rest.groupBy("region").agg(F.sum("n_shingles").alias("total")), "region")
    again = (F.col("total") > region_shingles) & (8 * F.col("total") <= 7 * F.col("before"))
    parts = F.ceil(F.col("total") / region_shingles)
    mine = F.pmod(at, parts)
    grid = _parts(rest.where(~again).withColumn("joined", F.lit(False)), parts, F.least(mine, "k"), F.greatest(mine, "k"))
    links = placed.where("pivot <> node").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    return rows.union(grid), links, rest.where(again).drop("before")


def row_key(id_column: str, text_column: str) -> Column:
    """A hash that tells documents apart by id and text."""
    return F.xxhash64(F.col(id_column).cast("long"), text_column)


def _rooted(docs: DataFrame, id_column: str, text_column: str, region_shingles: int) -> DataFrame:
    """``id``, ``key``, ``n_shingles`` and ``root`` of each document; documents of a group share a root.

    ``key`` tells documents apart by id and text, so different texts may share an id or have none.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text")
    )
    described = stored(texts.mapInArrow(_describe, _ddl(_NODE)), "ngram-nodes")

    least = max(COMMON_LEAST, int(COMMON_SHARE * described.count()))
    counted = texts.select("text").mapInArrow(_count_common, _ddl(_COMMON)).groupBy("shingle")
    # at most 1 / COMMON_SHARE times a document's mean prefix, however many documents there are
    found = counted.agg(F.sum("documents").alias("n"), F.min("cell").alias("cell")).where(F.col("n") > least).toPandas()
    found["shingle"] = found["shingle"].astype("int64").to_numpy().view(np.uint64)
    found = found.sort_values("shingle")
    common, cells = found["shingle"].to_numpy(), found["cell"].to_numpy("int64")

    entered = texts.select("text").mapInArrow(partial(_enter_regions, common, cells), _ddl(_PIVOT))
    rare = entered.where("not common").select("pivot", "node", "size").repartition("pivot")
    merged = rare.sortWithinPartitions("pivot", "size", "node").mapInArrow(_merge_regions, _ddl(_MEMBER))
    if len(common):
        merged = merged.union(entered.where("common").select("pivot", "node"))
    copies = described.where("node is not null").groupBy("node")
    nodes = copies.agg(F.min_by(F.struct("key", "n_shingles", "classes"), "key").alias("first")).select("node", "first.*")
    cells = stored(merged.distinct(), "ngram-cells")
    cells = cells.join(cells.groupBy("region").agg(F.count("*").alias("n")).where("n > 1"), "region").join(nodes, "node")
    columns = ["region", "node", "key", "n_shingles", "classes"]
    few = cells.where(F.col("n") <= THINNED_MEMBERS).select(*columns, F.lit(0).cast("long").alias("part"))
    described_members = few.union(divided(cells.where(F.col("n") > THINNED_MEMBERS).select(*columns), THINNED_MEMBERS))
    described_members = described_members.select("region", "part", *columns[1:]).repartition("region", "part")
    thinned = described_members.sortWithinPartitions("region", "part", "n_shingles").mapInArrow(
        _thin_out, "region long, node long, key long, n_shingles long"
    )
    members = stored(thinned.distinct(), "ngram-members")
    sizes = members.groupBy("region").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("n > 1")
    members = members.join(sizes, "region")

    rows = members.where(F.col("total") <= region_shingles)
    rows = rows.select("region", F.lit(0).cast("long").alias("part"), "node", "key", F.lit(False).alias("joined"))
    # copies without an id share a key, so one of them is enough
    named, unnamed = (texts.where(c).select("key", "text") for c in ("id is not null", "id is null"))
    texts = named.union(unnamed.distinct())
    links = []
    large = members.where(F.col("total") > region_shingles).drop("n")
    if not large.isEmpty():
        large_texts = stored(split_by_keys(texts, "key", large.select("key"))[0], "ngram-large")
        while not large.isEmpty():
            parts, found, large = split_around_pivots(large, large_texts, region_shingles)
            rows = rows.union(parts)
            links.append(found)
    # most texts are in no region and need not travel; both sides grow with the corpus, so neither is broadcast
    texts, _ = split_by_keys(texts, "key", members.select("key"))
    rows = rows.join(texts.hint("merge"), "key").select("region", "part", "node", "joined", "text")
    joined = rows.repartition("region", "part").sortWithinPartitions("region", "part").mapInArrow(_join_regions, _ddl(_LINK))
    links = reduce(DataFrame.union, links, joined)

    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("via"))
    ends = stored(ends.distinct(), "ngram-links")
    groups = connected_components(ends, ends, "node", "via").withColumnRenamed("component", "root")
    rooted = described.join(groups, "node", "left")
    return rooted.select("id", "key", "n_shingles", F.coalesce("root", "node").alias("root"))


def similar_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", region_shingles: int = REGION_SHINGLES
) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least 0.75 over five-word shingles.

    Returns one row per document: ``id_column``, ``n_shingles`` and
    ``component_id``, the least id that links lead to.  A text of one to four
    words has its whole word sequence as its only shingle; a null text or one
    without words has none and stays alone, as do documents in an empty or
    one-row table.  Copies of one text always share a component.  Other
    columns of ``docs`` are neither read nor returned.
    """
    rooted = _rooted(docs, id_column, text_column, region_shingles)
    first = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return rooted.join(first, "root", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("least", "id").alias("component_id")
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the lowest id of each group of similar texts, and all texts that are in no group.

    Repeated rows of one id and text count once.  Different texts that share an
    id, or have none, are documents of their own; one without an id is kept
    only if no other of its group has one.  All columns are kept.
    """
    key = free_name(docs, "key")
    rooted = _rooted(docs, id_column, text_column, REGION_SHINGLES)
    first = rooted.where("root is not null").groupBy("root")
    first = first.agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "key"))["key"].alias("kept"))
    keys = rooted.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("root")).join(first, "root", "left")
    goes = F.coalesce(F.col("key") != F.col("kept"), F.lit(False))
    # keys of rows that go, or of which one stays; all other rows are never shuffled
    doubtful = stored(keys.where((F.col("n") > 1) | goes).select(F.col("key").alias(key), goes.alias("goes")), "ngram-copies")
    rows = docs.withColumn(key, row_key(id_column, text_column))
    touched, clear = split_by_keys(rows, key, doubtful.select(key))
    touched = touched.join(doubtful.where("goes").select(key), key, "left_anti").dropDuplicates([key])
    return touched.select(*docs.columns).union(clear.select(*docs.columns))
