"""Near duplicates by a chosen-path set similarity join.

A document's set is its distinct ``SHINGLE_WORDS``-word shingles; with fewer
words the whole sequence is one shingle, without words the set is empty and
links with nothing.  Documents are linked when the Jaccard similarity of their
sets reaches ``threshold`` per cent.

Each of several independent trees starts with all documents in one node.  A
node chooses one or two places of the minwise signature and sends each document
to the child named by its minwise token there, so similar documents keep
meeting.  Nodes that are small enough are compared exhaustively; larger ones
branch again.  The trees together find a pair at the threshold with a
probability above 0.999 within eight levels, and above 0.99 within 32.

Documents with equal sets are one class and are compared once.  In a node,
signatures first rule out documents without a possible partner.  Matrix products
of documents and shingles then give the intersections of all other full sets at
once, and a large family of copies yields a tree of links, not all its pairs.

A large node that keeps more than ``threshold`` per cent of its parent is a
family, which branching hardly splits.  It is dealt to blocks that share pivots
and the document nearest to all others, usually the original.  Members that are
then still apart from the bulk of their family are compared with all of it.

Rows without an id, or that share one, are documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.llm.hot_groups import join_groups
from tabtext.llm.text_arrays import ASCII_SPACE, Texts, blocks, mix
from tabtext.runtime import cut_lineage, join_small

SHINGLE_WORDS = 5
SIGNATURE = 96
TREES = 6
NODE_LIMIT = 1500  # documents compared exhaustively in one node
MAX_DEPTH = 32  # nodes still large there are treated as families
PIVOTS = 64
MARGIN = 0.15  # signature estimates this far below the threshold are still confirmed
COLUMNS = 4096  # shingles in one matrix product
SEED = np.random.default_rng(97)
MULTIPLIERS = SEED.integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text."""
    words = texts.words(ASCII_SPACE)
    n, h = len(words.hashes), words.hashes
    joined = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + h[k : k + len(joined)]
    joined = mix(joined)
    out = []
    for a, b in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(joined[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for word in h[a:b]:
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + word)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _key(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a set."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)], "<u8").tobytes()


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minwise tokens, 32 bits each, of non-empty sets."""
    out = np.empty((len(sets), SIGNATURE), np.uint32)
    if not sets:
        return out
    flat = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    for k, m in enumerate(MULTIPLIERS):
        out[:, k] = np.minimum.reduceat(((flat * m) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def _map_sets(docs: DataFrame, emit: Callable[[list[np.ndarray]], list[pa.Array]], schema: str) -> DataFrame:
    """Apply ``emit`` to the shingle sets of blocks of rows (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in blocks(batch.column(1)):
                part = batch.slice(start, stop - start)
                columns = [part.column(0), *emit(shingle_sets(Texts.of(part.column(1))))]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", *[c.split()[0] for c in schema.split(", ")]]
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, {schema}")


def _sketch(sets: list[np.ndarray]) -> list[pa.Array]:
    """Size, name and signature of each set, and the signature's low bytes, which are enough to compare two sets."""
    signatures = _signatures([s for s in sets if len(s)])
    wide, brief = iter(signatures), iter(signatures.astype(np.uint8))
    return [
        pa.array([len(s) for s in sets], pa.int64()),
        pa.array([_key(s) if len(s) else None for s in sets], pa.binary()),
        pa.array([next(wide).tobytes() if len(s) else None for s in sets], pa.binary()),
        pa.array([next(brief).tobytes() if len(s) else None for s in sets], pa.binary()),
    ]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list]]]:
    """Rows with the same first column, from batches sorted by it: its value and the other columns."""
    name, held = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
        columns = [c.to_pylist() for c in batch.columns[1:]]
        for a, b in zip(edges, edges[1:]):
            if held is not None and names[a] != name:
                yield name, held
                held = None
            name = int(names[a])
            rows = [c[a:b] for c in columns]
            held = rows if held is None else [x + y for x, y in zip(held, rows)]
    if held is not None:
        yield name, held


def _by_node(rows: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``run`` over partitions that hold whole nodes, in order of ``node``.

    The number of partitions is fixed: nodes are small but take long to compare.
    """
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, "node").sortWithinPartitions("node").mapInArrow(run, schema)


def _branch(node: int | None, depth: int, tree: int, ratio: float) -> list[int]:
    """The signature places a node chooses: on average 1 / threshold of them.

    Below the root there are more, by a share that shrinks with depth: pairs then
    survive many levels as well as a few, and rows grow only in step with depth.
    """
    draw = np.random.default_rng([node or 0, depth, tree])
    wanted = (1 + 1 / (depth + 1) if depth else 1) / ratio
    count = int(wanted) + (draw.random() < wanted - int(wanted))
    return draw.choice(SIGNATURE, count, replace=False).tolist()


def _child(node: int, place: int, tokens: np.ndarray) -> np.ndarray:
    salt = (node * 0x9E3779B97F4A7C15 + place + 1) & (2**64 - 1)
    return mix(tokens.astype(np.uint64) + mix(np.array([salt], np.uint64))).view(np.int64)


def _first_children(classes: DataFrame, trees: int, ratio: float) -> DataFrame:
    """(node, key) of the root's children in every tree."""
    chosen = [(t + 1, p) for t in range(trees) for p in _branch(None, 0, t, ratio)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signatures = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, SIGNATURE)
                for tree, place in chosen:
                    yield pa.RecordBatch.from_arrays([pa.array(_child(tree, place, signatures[:, place])), batch.column(0)], ["node", "key"])

    return classes.select("key", "signature").mapInArrow(run, "node bigint, key binary")


def _next_children(rows: DataFrame, depth: int, ratio: float) -> DataFrame:
    """(node, key, parent) one level down, from rows (node, key, signature, size); ``parent`` is the parent's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_nodes, out_keys, parents = [], [], []
            chosen: dict[int, list[int]] = {}
            for node, key, signature, size in zip(*[c.to_pylist() for c in batch.columns]):
                if node not in chosen:
                    chosen[node] = _branch(node & (2**63 - 1), depth, 0, ratio)
                tokens = np.frombuffer(signature, np.uint32)
                for place in chosen[node]:
                    out_nodes.append(int(_child(node, place, tokens[place : place + 1])[0]))
                    out_keys.append(key)
                    parents.append(size)
            columns = [pa.array(out_nodes, pa.int64()), pa.array(out_keys, pa.binary()), pa.array(parents, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "key", "parent"])

    return rows.select("node", "key", "signature", "size").mapInArrow(run, "node bigint, key binary, parent bigint")


def _usual_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per node, the most frequent byte at every place of its rows' signatures."""
    for node, (signatures,) in _groups(batches):
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, SIGNATURE)
        usual = np.array([np.bincount(column).argmax() for column in matrix.T], np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([usual.tobytes()], pa.binary())], ["node", "usual"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, key, same): the places at which two signatures are equal, from rows (node, key, brief, usual)."""
    for batch in batches:
        own, usual = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, SIGNATURE) for i in (2, 3))
        same = pa.array((own == usual).sum(axis=1), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), same], ["node", "key", "same"])


def _family_blocks(families: DataFrame, classes: DataFrame, limit: int) -> DataFrame:
    """Deal families (node, key, size) to blocks of ``limit`` documents, each with the family's pivots and its centre."""
    cut = F.lit(float(2**62)) / F.col("size") * (4 * PIVOTS)
    rows = families.withColumn("pivot", (F.xxhash64("key", "node").cast("double") + F.lit(float(2**63))) < cut)
    briefs = classes.select("key", "brief")
    usual = cut_lineage(_by_node(rows.where("pivot").join(briefs, "key").select("node", "brief"), _usual_signatures, "node bigint, usual binary"))
    compared = join_small(families.join(briefs, "key"), usual, "node").select("node", "key", "brief", "usual")
    nearest = compared.mapInArrow(_agreement, "node bigint, key binary, same bigint").groupBy("node").agg(F.max(F.struct("same", "key"))["key"].alias("centre"))
    dealt = join_small(rows, cut_lineage(nearest), "node", "left").withColumn("blocks", F.ceil(F.col("size") / limit).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("key", "node"), F.col("blocks")).cast("int"))
    shared = F.col("pivot") | F.coalesce(F.col("key") == F.col("centre"), F.lit(False))
    return dealt.withColumn("block", F.explode(F.when(shared, everywhere).otherwise(own))).select(F.xxhash64("node", "block").alias("node"), "key")


def _nodes(classes: DataFrame, trees: int, ratio: float, limit: int, max_depth: int) -> tuple[DataFrame, DataFrame | None]:
    """Nodes of two to ``limit`` documents (node, key), and larger families (node, key, size) if there are any."""
    level = cut_lineage(_first_children(classes, trees, ratio).withColumn("parent", F.lit(None).cast("long")))
    tasks = classes.rdd.getNumPartitions()  # without this, unions would add to it at every level
    done = families = None
    for depth in range(1, max_depth + 1):
        family = F.coalesce(F.col("size") > ratio * F.col("parent"), F.lit(False)) | F.lit(depth == max_depth)
        counts = level.groupBy("node").agg(F.count("*").alias("size"), F.max("parent").alias("parent")).where("size > 1")
        sizes = cut_lineage(counts.select("node", "size", (F.col("size") > limit).alias("large"), family.alias("family")))
        shared = cut_lineage(join_groups(level.select("node", "key"), sizes, "node")).coalesce(tasks)
        small = shared.where("NOT large").select("node", "key")
        done = small if done is None else done.union(small)
        any_family, any_other = sizes.where("large").agg(F.max("family"), F.max(~F.col("family"))).first()
        if any_family:
            found = shared.where("large AND family").select("node", "key", "size")
            families = found if families is None else families.union(found)
        if not any_other:
            break
        large = shared.where("large AND NOT family").select("node", "key", "size")
        signed = join_small(classes.select("key", "signature"), large, "key")  # few documents are left in deep nodes
        level = cut_lineage(_next_children(signed, depth, ratio)).coalesce(tasks)
    return done.coalesce(tasks), families if families is None else families.coalesce(tasks)


def _clusters(least: float) -> Callable:
    """Per node, the groups of documents that signatures say may be linked: (node, key, size), a name for each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, members, sizes = [], [], []

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(members, pa.binary()), pa.array(sizes, pa.int64())], ["node", "key", "size"])

        for _, (keys, signatures) in _groups(batches):
            keys, at = np.unique(np.array(keys, object), return_index=True)
            if len(keys) < 2:
                continue
            matrix = np.frombuffer(b"".join([signatures[i] for i in at]), np.uint8).reshape(-1, SIGNATURE)
            left = np.arange(len(keys))
            while len(left) > 1:
                group, left, front = [left[0]], left[1:], [left[0]]
                while front and len(left):
                    near = (matrix[left] == matrix[front.pop()]).mean(axis=1) >= least
                    group += left[near].tolist()
                    front += left[near].tolist()
                    left = left[~near]
                if len(group) > 1:
                    own = sorted(keys[i] for i in group)
                    digest = np.frombuffer(b"".join(own), np.uint64)
                    name = mix(digest * np.uint64(3) + np.arange(len(digest), dtype=np.uint64)).sum(dtype=np.uint64)
                    names += [int(name.astype(np.int64))] * len(own)
                    members += own
                    sizes += [len(own)] * len(own)
            if len(names) > 20_000:
                yield found()
                names, members, sizes = [], [], []
        yield found()

    return run


def _largest_groups(groups: DataFrame) -> DataFrame:
    """(node, key) of the groups (node, key, size) that do not lie whole in a larger one, as trees find parts of the same group."""
    largest = groups.groupBy("key").agg(F.max(F.struct("size", "node"))["node"].alias("largest"))
    inside = groups.join(largest, "key").groupBy("node").agg(F.min("largest").alias("low"), F.max("largest").alias("high"))
    return groups.join(inside.where("low = high AND low <> node"), "node", "left_anti").select("node", "key")


def _similar(a: np.ndarray, b: np.ndarray, threshold: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches ``threshold`` per cent."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < threshold * len(b):
        return False
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= threshold * (len(a) + len(b) - both)


def _all_similar(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """``_similar`` for all pairs of sets, as a square matrix."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    held = (counts > 1)[column]  # a shingle of one set is in no intersection
    row, column = np.repeat(np.arange(n), sizes)[held], (np.cumsum(counts > 1) - 1)[column[held]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((n, min(COLUMNS, int(column[b - 1]) + 1 - start)), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        both += holds @ holds.T
    return 100 * both >= threshold * (sizes[:, None] + sizes - both)


def _rest_links(threshold: int) -> Callable:
    """Links of the documents apart from the bulk of a family with documents of other components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (keys, roots, apart, raw) in _groups(batches):
            linked = _all_similar([np.frombuffer(r, np.uint64) for r in raw], threshold)
            _, root = np.unique(np.array(roots, object), return_inverse=True)
            a_side, b_side = [], []
            for i in np.flatnonzero(apart):
                partners = np.flatnonzero(linked[i] & (root != root[i]))
                for j in partners[np.unique(root[partners], return_index=True)[1]]:
                    a_side.append(keys[i])
                    b_side.append(keys[j])
            yield pa.RecordBatch.from_arrays([pa.array(a_side, pa.binary()), pa.array(b_side, pa.binary())], ["a", "b"])

    return run


def _rest_blocks(families: DataFrame, roots: DataFrame, limit: int) -> DataFrame:
    """(node, key, root, apart): every document apart from the bulk of its family meets all of the family in some node."""
    rows = cut_lineage(families.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    bulk = rows.groupBy("node", "root").agg(F.count("*").alias("n")).groupBy("node").agg(F.max(F.struct("n", "root")).alias("bulk"), F.sum("n").alias("total"))
    rest = cut_lineage(bulk.where("total > bulk.n").select("node", F.col("bulk.root").alias("main"), (F.col("total") - F.col("bulk.n")).alias("n_apart")))
    dealt = join_small(rows, rest, "node").withColumn("apart", F.col("root") != F.col("main"))

    def parts(count: str) -> Column:
        return F.ceil(F.col(count) / limit).cast("int")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("key", "node"), parts(count)).cast("int")

    every = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), parts("n_apart") - 1))).withColumn("block", own("size")).withColumn("apart", F.lit(False))
    lone = dealt.where("apart").withColumn("part", own("n_apart")).withColumn("block", F.explode(F.sequence(F.lit(0), parts("size") - 1)))
    return every.unionByName(lone).select(F.xxhash64("node", "part", "block").alias("node"), "key", "root", "apart")


def _confirmed_links(threshold: int) -> Callable:
    """Each document of a group that reaches others by similar full sets, with the smallest key it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side = [], []
        for _, (keys, raw) in _groups(batches):
            sets = [np.frombuffer(r, np.uint64) for r in raw]
            if len(sets) == 2:
                linked = np.full((2, 2), _similar(*sets, threshold))
            else:
                linked = _all_similar(sets, threshold)
            left = np.ones(len(keys), bool)
            while left.any():
                front = [int(left.argmax())]
                left[front] = False
                reached = list(front)
                while front:
                    found = np.flatnonzero(linked[front.pop()] & left).tolist()
                    left[found] = False
                    front += found
                    reached += found
                least = min(keys[j] for j in reached)
                a_side += [keys[j] for j in reached]
                b_side += [least] * len(reached)
        yield pa.RecordBatch.from_arrays([pa.array(a_side, pa.binary()), pa.array(b_side, pa.binary())], ["a", "b"])

    return run


def _are_stars(edges: DataFrame) -> bool:
    """Whether every key of ``edges`` (a, b) is either an ``a`` once or only ever a ``b``."""

    def end(key: str, up: int) -> Column:
        return F.struct(F.col(key).alias("key"), F.lit(up).alias("up"), F.lit(1 - up).alias("down"))

    ends = edges.select(F.explode(F.array(end("a", 1), end("b", 0))).alias("e"))
    keys = ends.groupBy("e.key").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down"))
    return keys.where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(key, root) of every key in ``links`` (a, b) but the roots; the root is the smallest key it reaches.

    Alternates two rewirings of each key's neighbours to the smallest of them
    until only stars are left; the rounds grow with the logarithm of the longest chain.
    """
    tasks = 4 * links.sparkSession.sparkContext.defaultParallelism
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()).coalesce(tasks)
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = cut_lineage(small.select("e.a", "e.b").where("a <> b").distinct()).coalesce(tasks)
    return edges.select(F.col("a").alias("key"), F.col("b").alias("root"))


def near_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: int = 80,
    trees: int = TREES,
    node_limit: int = NODE_LIMIT,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``kept``, and ``text_hash``.

    ``component_id`` is the smallest id among the documents it is linked with,
    directly or through others; ``kept`` marks one document of each component.
    """
    ratio = threshold / 100
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hashed = source.select(F.struct("id", F.xxhash64("text").alias("text_hash")).alias("id"), "text")
    sketches = cut_lineage(
        _map_sets(hashed, _sketch, "n_shingles bigint, key binary, signature binary, brief binary").withColumn("row", F.monotonically_increasing_id())
    )
    first = F.min(F.struct(F.col("id.id").isNull().alias("no_id"), F.col("id.id").alias("id"), "row")).alias("first")
    # Saved rows are small beside the texts, so no more tasks read them than read the texts.
    tasks = max(sketches.rdd.getNumPartitions(), 4 * docs.sparkSession.sparkContext.defaultParallelism)
    classes = cut_lineage(
        sketches.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.first("signature").alias("signature"), F.first("brief").alias("brief"), F.min("id").alias("id"), first, F.count("*").alias("size"))
    ).coalesce(tasks)
    nodes, families = _nodes(classes, trees, ratio, node_limit, max_depth)
    if families is not None:
        families = cut_lineage(families).coalesce(tasks)
        nodes = nodes.union(_family_blocks(families, classes, node_limit))
    signed = nodes.join(classes.select("key", "brief"), "key").select("node", "key", "brief")
    candidates = cut_lineage(_largest_groups(cut_lineage(_by_node(signed, _clusters(ratio - MARGIN), "node bigint, key binary, size bigint").distinct()).coalesce(tasks))).coalesce(tasks)

    def full_sets(keys: DataFrame) -> DataFrame:
        """(key, shingles) of the given keys alone, built again from their texts."""
        wanted = keys.select("key").distinct().join(classes, "key").select("id.id", "id.text_hash").distinct()
        known = wanted.select(F.xxhash64("id", "text_hash").alias("match")).distinct()
        texts = join_small(source.withColumn("match", F.xxhash64("id", F.xxhash64("text"))), known, "match").select("id", "text")
        named = _map_sets(
            texts, lambda s: [pa.array([_key(x) for x in s], pa.binary()), pa.array([x.tobytes() for x in s], pa.binary())], "key binary, shingles binary"
        )
        return named.dropDuplicates(["key"]).drop("id")

    compared = candidates.join(full_sets(candidates), "key").select("node", "key", "shingles")
    roots = connected_components(_by_node(compared, _confirmed_links(threshold), "a binary, b binary"))
    if families is not None:
        rest = cut_lineage(_rest_blocks(families, roots, node_limit)).coalesce(tasks)
        if not rest.isEmpty():
            whole = rest.join(full_sets(rest), "key").select("node", "key", "root", "apart", "shingles")
            more = cut_lineage(_by_node(whole, _rest_links(threshold), "a binary, b binary"))
            if not more.isEmpty():
                roots = connected_components(roots.toDF("a", "b").union(more))
    groups = cut_lineage(_first_of_component(classes.select("key", "first", "size"), roots))
    rows = sketches.select("id.id", "id.text_hash", "row", "n_shingles", "key")
    empty = rows.where("key IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"), F.lit(True).alias("kept"), "text_hash")
    named = join_groups(rows.where("key IS NOT NULL"), groups, "key").select(
        "id", "n_shingles", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"), "text_hash"
    )
    return named.union(empty).withColumnRenamed("id", id_col)


def _first_of_component(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """``classes`` (key, first, size) with the first row of the whole component in place of the class's own."""
    members = roots.union(roots.select(F.col("root").alias("key"), "root").distinct())
    linked = cut_lineage(classes.select("key", "first").join(members, "key"))
    components = cut_lineage(linked.groupBy("root").agg(F.min("first").alias("component"), F.count("*").alias("size")))
    moved = join_groups(linked.select("key", "root"), components, "root").select("key", "component")
    return classes.join(moved, "key", "left").select("key", F.coalesce("component", "first").alias("first"), "size")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, one of each component, with all their columns.

    Of rows that share id and text, one stays if that document stays.
    """
    columns = docs.columns
    row, stays, copies = (f"{max(columns, key=len)}_{name}" for name in ("row", "stays", "copies"))  # longer than any name of the input
    groups = cut_lineage(near_groups(docs, id_col, text_col, threshold).select(F.xxhash64(id_col, "text_hash").alias(row), F.col("kept").alias(stays)))
    dropped = groups.groupBy(row).agg(F.max(stays).alias(stays), F.count("*").alias(copies)).where(~F.col(stays) | (F.col(copies) > 1))
    marked = docs.withColumn(row, F.xxhash64(id_col, F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))))
    joined = join_small(marked, dropped, row, "left")
    once = joined.where(F.col(stays)).dropDuplicates([row])
    return joined.where(F.col(stays).isNull()).union(once).select(*[F.col(f"`{c}`") for c in columns])
