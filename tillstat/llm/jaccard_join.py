"""Texts whose sets of word n-grams have a Jaccard similarity above a threshold.

The join is exact, up to collisions of 64-bit hashes:

1. Texts with equal sets fall into one class, and only classes go on.
2. The hash range is cut into more slices than two similar sets can differ in elements, so
   similar sets agree on a slice.  Each set emits as many of its slices as that argument needs, and
   those last that very many texts share, such as the words of a site's notice.  Among the sets that agree
   on one, an R-tree over count vectors finds those that can overlap enough; they form neighbourhoods.
3. Inside a neighbourhood the same search yields the pairs whose sets are compared.  Pairs that are
   connected already are not compared again, so a neighbourhood of many copies yields links in
   proportion to its size, not to its pairs.  A large neighbourhood is dealt out in tiles; every
   pair of tiles is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstat.llm.components import components, measured, saved
from tillstat.llm.count_tree import CountTree, count_vector, folded, groups_of, packed_counts, unpacked_counts
from tillstat.llm.words import mix64, shingle_set, word_hashes

#: Distinct n-grams that one tile holds at most, unless a single text has more.
TILE_GRAMS = 2_000_000
#: Sets that agree on a slice and are searched for possible overlaps; more than these form a neighbourhood unsearched.
SEARCHED_SETS = 2_000
#: One class in this many is looked at to find the slices that very many share.
COMMON_SAMPLE = 16
#: Most slices that count as common.  Which do changes the work, not the result.
COMMON_SLICES = 100_000

_SLICES = pa.list_(pa.list_(pa.int64()))
_SIGNATURE_TYPE = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.int64()), ("counts", pa.binary()), ("slices", _SLICES)])


def slice_hashes(grams: np.ndarray, similarity: Fraction) -> list[np.ndarray]:
    """Lists of sorted slice hashes of a sorted set; similar sets agree on enough of them in one list.

    Sets of a and b elements, a <= b, that reach similarity t differ in at most
    a (1 - t) / t elements.  The number of slices depends on the power of two below the
    set's size; a set also has the slices of the smaller power if a smaller partner may have it.
    """
    spare = (1 - similarity) / similarity
    allowed = int(len(grams) * spare)
    if not allowed:
        return []
    found = []
    for power in {len(grams).bit_length(), int(-(-len(grams) * similarity // 1)).bit_length()}:
        most = int((1 << power) * spare)
        slices = most + most // 8 + 3
        # The upper 32 bits place an element, so a slice is a contiguous run of the sorted set.
        place = (grams >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(slices)))
        keys = mix64(np.add.reduceat(mix64(grams), starts))
        if len(keys) <= allowed:  # too many empty slices for the argument above: single elements serve as well
            found.append(np.sort(mix64(grams)))
        found.append(np.sort(keys))
    return found


def chosen_slices(lists: list[np.ndarray], size: int, similarity: Fraction, common: np.ndarray) -> np.ndarray:
    """The slices that a set of `size` elements emits: in each list one more than it may differ in, `common` ones last.

    In whatever order, if all sets follow it, the first slice that two similar sets share is among those of both.
    """
    most = int(size * (1 - similarity) / similarity) + 1
    return np.unique(np.concatenate([keys[np.argsort(np.isin(keys, common), kind="stable")[:most]] if len(common) else keys[:most] for keys in lists]))


def _signatures(width: int, similarity: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(w, width) for w in word_hashes(batch.column("text").to_pylist())]
            lists = [slice_hashes(s, similarity) for s in sets]
            keys = [k for some in lists for k in some]
            slices = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64))
            classes = np.array([mix64(np.add.reduce(s, keepdims=True))[0] if len(s) else 0 for s in sets], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(classes.view(np.int64), mask=np.array([not len(s) for s in sets], dtype=bool)),
                    pa.array([packed_counts(s) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, lists)], dtype=np.int32), slices),
                ],
                schema=_SIGNATURE_TYPE,
            )

    return run


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def _needed(similarity: Fraction):
    """The least overlap of sets of two sizes that reaches the similarity."""
    up, down = similarity.numerator, similarity.numerator + similarity.denominator
    return lambda size, sizes: -(-up * (size + sizes) // down)


def link_points(points: np.ndarray, similarity: Fraction, alike=lambda i, j: True, right_from: int = 0) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by pairs with count vectors that allow the similarity and that are `alike`.

    With `right_from` 0 all pairs count; else one must be before that position and one from it on.
    """
    tree, needed = CountTree(points[right_from:]), _needed(similarity)
    parent, links = list(range(len(points))), []
    for i in range(right_from or len(points)):
        for j in (tree.search(points[i], needed) + right_from).tolist():
            if (right_from or j > i) and (a := _root(parent, i)) != (b := _root(parent, j)) and alike(i, j):
                parent[max(a, b)] = min(a, b)
                links.append((i, j))
    return links


def link_sets(sets: list[np.ndarray], right_from: int, similarity: Fraction) -> list[tuple[int, int]]:
    needed = _needed(similarity)
    alike = lambda i, j: _shared(sets[i], sets[j]) >= needed(len(sets[i]), len(sets[j]))
    groups = groups_of(min(map(len, sets)))
    return link_points(np.stack([count_vector(s, groups) for s in sets]), similarity, alike, right_from)


def link_counts(counts: list[np.ndarray], similarity: Fraction) -> list[tuple[int, int]]:
    """Links between sets whose count vectors, of different lengths, allow the similarity."""
    needed, sizes = _needed(similarity), [int(c.sum()) for c in counts]

    def alike(i: int, j: int) -> bool:
        groups = min(len(counts[i]), len(counts[j]))
        return int(np.minimum(folded(counts[i], groups), folded(counts[j], groups)).sum()) >= needed(sizes[i], sizes[j])

    least, most = min(map(len, counts)), max(map(len, counts))
    return link_points(np.stack([folded(c, least) for c in counts]), similarity, *([alike] if most > least else []))


def _edges(classes: list[int], links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([classes[pair[k]] for pair in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def common_slices(classes: DataFrame) -> np.ndarray:
    """Hashes of slices that more than SEARCHED_SETS classes are likely to have, the most frequent ones first.

    They are estimated from a fixed share of the classes, with half the limit so that few are missed.
    """
    some = classes.where(F.pmod("class", F.lit(COMMON_SAMPLE)) == 0).select(F.explode(F.array_distinct(F.flatten("slices"))).alias("slice"))
    counts = some.groupBy("slice").count().where(F.col("count") > max(1, SEARCHED_SETS // COMMON_SAMPLE // 2))
    return np.array([r["slice"] for r in counts.orderBy(F.desc("count"), "slice").limit(COMMON_SLICES).collect()], dtype=np.int64)


def _emitted(similarity: Fraction, common: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices, classes = [np.empty(0, np.int64)], []
            for name, size, lists in zip(batch.column("class").to_pylist(), batch.column("n_shingles").to_pylist(), batch.column("slices"), strict=True):
                if len(lists):
                    slices.append(chosen_slices([k.values.to_numpy() for k in lists], size, similarity, common))
                    classes.append(np.full(len(slices[-1]), name))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(slices)), pa.array(np.concatenate([np.empty(0, np.int64), *classes]))], names=["slice", "class"])

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (slice, class) in order: (a, b, linked) for slices that several classes share.

    Up to SEARCHED_SETS classes are a group to be searched: a is a hash of the whole group, so that slices
    with the same classes make one group, and b a class.  Of more, each is linked to the least.
    """
    slices = classes = np.empty(0, np.int64)
    large = least = None  # a slice that goes on after its first SEARCHED_SETS classes

    def batch(a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(linked)], names=["a", "b", "linked"])

    def whole(slices: np.ndarray, classes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(slices, prepend=~slices[:1]))
        sizes = np.diff(starts, append=len(slices))
        names = mix64(np.add.reduceat(mix64(classes.view(np.uint64)), starts)).view(np.int64)
        many = sizes > SEARCHED_SETS
        kept = many.copy()
        kept[np.unique(names, return_index=True)[1]] = True
        kept &= sizes > 1
        return batch(np.repeat(np.where(many, classes[starts], names)[kept], sizes[kept]), classes[np.repeat(kept, sizes)], np.repeat(many[kept], sizes[kept]))

    for rows in batches:
        slices = np.concatenate([slices, rows.column("slice").to_numpy()])
        classes = np.concatenate([classes, rows.column("class").to_numpy()])
        if large is not None and len(slices):
            more = int(np.searchsorted(slices, large, "right"))
            yield batch(np.full(more, least), classes[:more], np.full(more, True))
            slices, classes = slices[more:], classes[more:]
        if not len(slices):
            continue
        large, last = None, int(np.searchsorted(slices, slices[-1]))
        if last:
            yield whole(slices[:last], classes[:last])
        slices, classes = slices[last:], classes[last:]
        if len(slices) > SEARCHED_SETS:
            large, least = slices[0], classes[0]
            yield batch(np.full(len(classes), least), classes, np.full(len(classes), True))
            slices = classes = np.empty(0, np.int64)
    if len(slices):
        yield whole(slices, classes)


def shared_slices(slices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) within the slices that many classes share, and groups (slice, class) of those that a few share."""
    found = saved(slices.repartition("slice").sortWithinPartitions("slice", "class").mapInArrow(_groups, "a long, b long, linked boolean"))
    return found.where("linked AND a != b").select("a", "b"), found.where("NOT linked").select(F.col("a").alias("slice"), F.col("b").alias("class")).distinct()


def _neighbours(similarity: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("slice", "class", "counts")), strict=True))
        for _, group in groupby(rows, key=lambda r: r[0]):
            some = list(group)
            if links := link_counts([unpacked_counts(r[2]) for r in some], similarity):
                yield _edges([r[1] for r in some], links)

    return run


def _links(width: int, similarity: Fraction):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            sets = (shingle_set(w, width) for w in word_hashes(batch.column("text").to_pylist()))
            yield from zip(*(batch.column(c).to_pylist() for c in ("area", "left", "right", "tile", "class")), sets, strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, left, right), group in groupby(rows(batches), key=lambda r: r[:3]):
            members = [next(copies) for _, copies in groupby(group, key=lambda r: r[3:5])]
            split = 0 if left == right else sum(r[3] == left for r in members)
            if len(members) > max(split, 1):
                yield _edges([r[4] for r in members], link_sets([r[5] for r in members], split, similarity))

    return run


def _tiled(members: DataFrame) -> DataFrame:
    """One row per member and pair of tiles that its neighbourhood needs it for."""
    sizes = members.groupBy("area").agg(F.ceil(F.sum("n_shingles") / TILE_GRAMS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int")
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    return (
        members.join(sizes, "area")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(every))
        .withColumns({"left": F.least("tile", "other"), "right": F.greatest("tile", "other")})
        .drop("other", "tiles", "n_shingles")
    )


def _text_key(doc_id, text):
    """Tells rows apart that differ in id or text; rows without an id differ by text alone."""
    return F.xxhash64(doc_id.cast("long"), text)


def similar_groups(docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, n_shingles, class (of equal sets) and component_id.

    component_id is the smallest id that a chain of links reaches, the row's own included.
    A null, empty or blank text has no n-grams, a null class and no links; its
    component_id is its own id.  A text of fewer words than `width` is one n-gram.
    Repeated rows stay repeated.  A null id is a component_id only where no other id is reached.
    """
    return _grouped(docs, width, similarity, id_col, text_col).select(F.col("id").alias(id_col), "n_shingles", "class", F.coalesce("component_id", "id").alias("component_id"))


def _grouped(docs: DataFrame, width: int, similarity: Fraction, id_col: str, text_col: str) -> DataFrame:
    """Per row of `docs`: id, key, n_shingles, class, and of its component the smallest id and the first row's key.

    The first row has the smallest id, null last, and of several such rows the smallest key.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("key", _text_key(F.col("id"), F.col("text")))
    signed = saved(texts.mapInArrow(_signatures(width, similarity), "id long, key long, n_shingles long, class long, counts binary, slices array<array<long>>").withColumn("row", F.monotonically_increasing_id()))
    classes = signed.where("class is not null").groupBy("class")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")
    firsts = classes.agg(first, F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.min("row").alias("row"))

    of_class = signed.join(measured(firsts.select("row")), "row")
    near, agreeing = shared_slices(of_class.select("class", "n_shingles", "slices").mapInArrow(_emitted(similarity, common_slices(of_class)), "slice long, class long"))
    counts = of_class.select("class", "counts")
    searched = agreeing.join(counts, "class").repartition("slice").sortWithinPartitions("slice").mapInArrow(_neighbours(similarity), "a long, b long")
    areas = components(near.unionAll(searched))
    area_of = areas.union(areas.select("component", "component").distinct()).toDF("class", "area")
    members = measured(_tiled(firsts.join(area_of, "class").select("class", "area", "key", "n_shingles")))
    together = texts.select("key", "text").join(members, "key").repartition("area", "left", "right").sortWithinPartitions("area", "left", "right", "tile", "class")
    linked = components(together.mapInArrow(_links(width, similarity), "a long, b long")).toDF("class", "component")

    rooted = firsts.join(linked, "class", "left").select("class", "first", F.coalesce("component", "class").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("first"))
    by_class = rooted.drop("first").join(least, "root").select("class", F.col("first.id").alias("component_id"), F.col("first.key").alias("first_key"))
    return signed.join(by_class, "class", "left").select("id", "key", "n_shingles", "class", "component_id", "first_key")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word runs: doc_id, n_shingles, component_id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_groups(docs, width=3, similarity=Fraction(9, 10)).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` with one row of each group of near copies (five-word runs, similarity 0.8): that with the smallest doc_id.

    Rows count one by one: of equal rows one stays, and a row without a doc_id stays only if no copy has one.
    Rows without words are nobody's copies and all stay.
    """
    rows = _grouped(docs, 5, Fraction(4, 5), "doc_id", "text").where("class is not null")
    copies = rows.groupBy("key").agg(F.count("*").alias("rows"), F.min("first_key").alias("first_key")).where("rows > 1 or key != first_key")
    copies = measured(copies.select(F.col("key").alias("__key"), (F.col("key") == F.col("first_key")).alias("__first")))
    keyed = docs.withColumn("__key", _text_key(F.col("doc_id"), F.col("text")))
    repeated = keyed.join(copies.where("__first"), "__key").select("__key", F.struct(*docs.columns).alias("doc"))
    # Equal in id and text, such rows may differ in other columns; a hash of all picks the same one in every run.
    one = repeated.groupBy("__key").agg(F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")).select("doc.*")
    return keyed.join(copies, "__key", "left_anti").select(*docs.columns).unionAll(one)
