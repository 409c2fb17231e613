"""Near-duplicate vectors by NN-descent.

Every vector keeps a list of its nearest neighbours found so far. First lists come
from small blocks of vectors that lie on the same sides of random hyperplanes.
Then, again and again, the neighbours of each vector are compared with each other,
since a neighbour's neighbour is likely a neighbour. A list whose last entry still
passes the threshold is full of duplicates, so it is made longer. Exact
comparisons of an audit sample with all vectors measure the recall.

Links connect vectors into components. The lists of a tight group fill up with its
own members, so the search starts again with lists that hold only vectors outside a
vector's own component, until that connects nothing more. As all links of a vector lie within its
component, the exact number of links is then counted there, in blocks of bounded
size, without writing the pairs out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.components import connected_components
from marketspark.llm.tables import saved

THRESHOLD = 0.9
NEIGHBOURS = 10
LONGEST_LIST = 40
TREES = 4
BLOCK = 512  # vectors compared with each other in one group
AUDIT = 500  # vectors compared with all others to measure recall
RECALL = 0.98
MAX_ROUNDS = 12
MAX_IDLE = 3  # searches in a row that may find nothing while the recall is too low
_EDGE = "u long, v long, cos double"


def unit_bytes(vector) -> bytes | None:
    """The vector scaled to length 1 in double precision; None if null, zero or not finite."""
    if vector is None or not len(vector) or any(x is None for x in vector):
        return None
    x = np.asarray(vector, np.float64)
    largest = np.abs(x).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    x = x / largest
    return (x / np.sqrt(x @ x)).tobytes()


def _matrix(units, width: int | None = None) -> np.ndarray:
    """Rows of unit vectors; shorter vectors are padded with zeros, which changes no cosine."""
    width = width or max(map(len, units)) // 8
    return np.frombuffer(b"".join(u.ljust(8 * width, b"\0") for u in units)).reshape(-1, width)


def _nearest(ids: np.ndarray, component: np.ndarray, x: np.ndarray, keep: np.ndarray) -> pd.DataFrame:
    """For each vector of a small group, as many nearest of other components as its list may hold."""
    cos = x @ x.T
    cos[component[:, None] == component[None, :]] = -2
    most = min(int(keep.max()), len(ids) - 1)
    if most < 1:
        return pd.DataFrame({"u": [], "v": [], "cos": []}).astype({"u": "int64", "v": "int64"})
    at = np.argpartition(-cos, most - 1, axis=1)[:, :most]
    found = np.take_along_axis(cos, at, axis=1)
    out = pd.DataFrame({"u": np.repeat(ids, most), "v": ids[at].ravel(), "cos": found.ravel()})
    return out[out["cos"] > -1.5]


def _first_lists(classes: DataFrame, n: int, search: int) -> DataFrame:
    """Neighbours within blocks of random hyperplane sides, for several sets of hyperplanes that differ by search."""
    bits = max(0, int(np.ceil(np.log2(max(n, 1) / BLOCK))))

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["unit"])
                for tree in range(search * TREES, (search + 1) * TREES):
                    planes = np.random.Generator(np.random.PCG64(tree)).standard_normal((4096, bits))
                    while len(planes) < x.shape[1]:
                        planes = np.concatenate([planes, planes[::-1]])
                    code = (x @ planes[:x.shape[1]] > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    yield batch.assign(tree=tree, code=code.astype(np.int64))

    placed = saved(classes.select("id", "component", "unit").mapInPandas(
        sides, "id long, component long, unit binary, tree int, code long"), "sides")
    # A crowded side is dealt into several blocks; later rounds connect them.
    crowd = placed.groupBy("tree", "code").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = placed.join(crowd, ["tree", "code"]).withColumn("block", F.pmod(F.xxhash64("id", "tree"), "blocks"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["id"].to_numpy()
        return _nearest(ids, block["component"].to_numpy(), _matrix(block["unit"]), np.full(len(ids), NEIGHBOURS))

    return dealt.groupBy("tree", "code", "block").applyInPandas(compare, _EDGE)


def _trimmed(edges: DataFrame, threshold: float) -> DataFrame:
    """The best of each vector's list; lists full of links may be LONGEST_LIST long."""
    place = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("cos"), "v"))
    ranked = edges.groupBy("u", "v").agg(F.max("cos").alias("cos")).withColumn("place", place)
    return ranked.where((F.col("place") <= NEIGHBOURS) | (F.col("cos") >= threshold) & (F.col("place") <= LONGEST_LIST)) \
        .select("u", "v", "cos")


def _joined_neighbours(edges: DataFrame, classes: DataFrame) -> DataFrame:
    """Compare the neighbours of every vector with each other, those it lists and those that list it.

    Of the vectors that list a popular one, a seeded choice takes part in a round.
    """
    turn = F.row_number().over(Window.partitionBy("v").orderBy(F.xxhash64("u", "v")))
    listed_by = edges.withColumn("turn", turn).where(F.col("turn") <= NEIGHBOURS).select(F.col("v").alias("of"), F.col("u").alias("id"))
    around = edges.select(F.col("u").alias("of"), F.col("v").alias("id")).unionByName(listed_by).distinct()
    worst = edges.groupBy("u").agg(F.min("cos").alias("worst"))
    members = classes.select("id", "component", "unit").join(worst, F.col("id") == F.col("u"), "left") \
        .select("id", F.struct("id", "component", F.coalesce("worst", F.lit(-1.0)).alias("worst"), "unit").alias("member"))
    groups = around.join(members, "id").groupBy("of").agg(F.collect_list("member").alias("m")) \
        .select("m.id", "m.component", "m.worst", "m.unit")  # at most LONGEST_LIST + NEIGHBOURS members

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for ids, component, worst, units in zip(batch["id"], batch["component"], batch["worst"], batch["unit"]):
                near = _nearest(np.asarray(ids), np.asarray(component), _matrix(units), np.array([NEIGHBOURS]))
                bar = dict(zip(ids, worst))
                found.append(near[near["cos"].to_numpy() > near["u"].map(bar).to_numpy(float)])
            if found:
                yield pd.concat(found).drop_duplicates(["u", "v"])

    return groups.mapInPandas(compare, _EDGE)


def _link_counts(classes: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """(id, n_near): vectors, itself included, within the threshold of each vector of a component.

    Small components share a bin; a large one is dealt into parts, and each pair of
    parts is one group. A group holds some BLOCK vectors a side.
    """
    members = components.join(classes, "id").select("id", "component", "copies", "unit")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    dealt = members.join(sizes, "component").withColumn("parts", F.ceil(F.col("size") / BLOCK).cast("int")) \
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")) \
        .withColumn("bin", F.when(F.col("parts") > 1, F.col("component"))
                    .otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(total // BLOCK + 1))))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asking = dealt.select("*", others.alias("with"), F.lit(True).alias("asks"))
    asked = dealt.withColumn("with", F.col("part")).select(*(c for c in dealt.columns if c != "part"),
                                                          others.alias("part"), "with", F.lit(False).alias("asks"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, group["unit"])) // 8
        ask, to = group[group["asks"]], group[~group["asks"]]
        if not len(ask) or not len(to):
            return pd.DataFrame({"id": [], "n_near": []}).astype("int64")
        near = _matrix(ask["unit"], width) @ _matrix(to["unit"], width).T >= threshold
        near &= ask["component"].to_numpy()[:, None] == to["component"].to_numpy()
        return pd.DataFrame({"id": ask["id"].to_numpy(), "n_near": near @ to["copies"].to_numpy()})

    return asking.unionByName(asked).groupBy("bin", "part", "with").applyInPandas(count, "id long, n_near long") \
        .groupBy("id").agg(F.sum("n_near").alias("n_near"))


def _audited(classes: DataFrame, threshold: float) -> DataFrame:
    """(id, n_true) of a seeded sample of at most AUDIT vectors, compared with all."""
    sample = classes.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(AUDIT).select("id", "unit").toPandas()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(sample), np.int64)
        for batch in batches:
            if len(batch):
                width = max(map(len, [*batch["unit"], *sample["unit"]])) // 8
                total += (_matrix(sample["unit"], width) @ _matrix(batch["unit"], width).T >= threshold) \
                    @ batch["copies"].to_numpy()
        yield pd.DataFrame({"id": sample["id"], "n_true": total})

    return classes.select("unit", "copies").mapInPandas(compare, "id long, n_true long") \
        .groupBy("id").agg(F.sum("n_true").alias("n_true"))


def _links_between(classes: DataFrame, n: int, search: int, threshold: float) -> DataFrame:
    """(a, b): links found between vectors of different components."""
    edges = saved(_trimmed(_first_lists(classes, n, search), threshold), "neighbour-lists")
    n_links = 0
    for _ in range(MAX_ROUNDS):
        before = n_links
        edges = saved(_trimmed(edges.unionByName(_joined_neighbours(edges, classes)), threshold), "neighbour-lists")
        links = edges.where(F.col("cos") >= threshold).select(F.col("u").alias("a"), F.col("v").alias("b"))
        n_links = links.count()
        if n_links <= 1.001 * before:
            break
    return links


def linked_vectors(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept, audit_recall) per vector row.

    Vectors are linked if their cosine in double precision reaches ``threshold``.
    Equal vectors are searched as one, under a hash of their numbers, and counted
    each. Vectors that are null, empty, zero or hold a null or non-finite number
    link with nothing. Rows that share an id are vectors of their own. Only vec_id
    and embedding are read.
    """
    @F.pandas_udf("binary")
    def unit(column: pd.Series) -> pd.Series:
        return column.map(unit_bytes)

    rows = saved(vectors.select("vec_id", unit("embedding").alias("unit"))
                 .withColumn("id", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))), "unit-vectors")
    classes = saved(rows.where("id IS NOT NULL").groupBy("id").agg(
        F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    truth = saved(_audited(classes, threshold), "vector-audit")

    n, search, idle, components = classes.count(), 0, 0, None
    while True:
        apart = classes.withColumn("component", F.col("id")) if components is None else \
            classes.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        links = _links_between(apart, n, search, threshold)
        idle = 0 if links.take(1) else idle + 1
        if not idle or components is None:
            if components is not None:
                links = links.unionByName(components.select(F.col("id").alias("a"), F.col("component").alias("b")))
            components = saved(connected_components(links), "vector-components")
            counts = saved(_link_counts(classes, components, threshold), "link-counts")
            audited = truth.join(classes.select("id", "copies"), "id").join(counts, "id", "left").agg(
                F.sum(F.coalesce("n_near", "copies") - F.col("copies")).alias("found"),
                F.sum(F.col("n_true") - F.col("copies")).alias("true")).first()
            found_share = audited["found"] / audited["true"] if audited["true"] else 1.0
        if idle and (found_share >= recall or idle == MAX_IDLE):
            break
        search += 1

    placed = rows.join(classes.select("id", "copies"), "id", "left").join(counts, "id", "left") \
        .join(components, "id", "left").withColumn("group", F.coalesce("component", "id"))
    smallest = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    component_id = F.coalesce("smallest", "vec_id")
    return placed.join(smallest, "group", "left").select(
        "vec_id", F.coalesce(F.coalesce("n_near", "copies") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"), F.coalesce(component_id == F.col("vec_id"), F.lit(True)).alias("kept"),
        F.lit(found_share).alias("audit_recall"))
