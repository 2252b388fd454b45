"""A Merkle tree over a dataset, which tells whether a received record is the one that was published.

Every record is a leaf.  The leaves of a tree (one for each language, say), in order of
their keys, are hashed in runs of eight, and so are the results, until
one node remains; the trees' last nodes are joined to one root in the same way.

A parent keeps a copy of its hash state from before each of its children.  To
check a received record, the state at its place goes on with the received
digest and the siblings to its right only, then likewise a level up, until the root.

Spark builds four levels at a time: a task gets at most 4096 neighbouring nodes,
hashes them to one and keeps only that.  On the way down, each such
group gets the siblings of its ancestors, hashes those on the left once, and
folds all of its records from the states that it keeps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from indicator_mart.operators.ranking import global_positions
from indicator_mart.session import ensure_importable, reliable_checkpoint

RUN = 8
_LEVELS = 4
_GROUP = RUN**_LEVELS
_TASK_NODES = 64 * _GROUP  # in a task, where few are left
_PATH = "subroot string, root string, path array<struct<left:string, right:string>>"
_ARROW_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def record_digest(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of the values in turn: byte count, colon and text of each, or a dash for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class HashedGroup:
    """Neighbouring nodes hashed in runs until one remains (or for all levels of a group that is not the tree's first)."""

    def __init__(self, digests: list[str], first: bool):
        self.levels = [[d.encode() for d in digests]]
        self.states = []  # for each level and run, the hash state from before each child
        while len(self.levels[-1]) > 1 or not first and len(self.states) < _LEVELS:
            nodes, parents, states = self.levels[-1], [], []
            for i in range(0, len(nodes), RUN):
                state, before = sha256(), []
                for child in nodes[i : i + RUN]:
                    before.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
                states.append(before)
            self.levels.append(parents)
            self.states.append(states)

    @property
    def top(self) -> str:
        return self.levels[-1][0].decode()

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """What stands left and right of a node and of each of its ancestors, in their runs."""
        found = []
        for nodes in self.levels[:-1]:
            run = place // RUN * RUN
            found.append((b"".join(nodes[run:place]), b"".join(nodes[place + 1 : run + RUN])))
            place //= RUN
        return found

    def fold(self, place: int, digest: bytes, siblings: list[tuple[bytes, bytes]]) -> bytes:
        """The group's top if ``digest`` stood at ``place``."""
        for states, (_, right) in zip(self.states, siblings):
            state = states[place // RUN][place % RUN].copy()
            state.update(digest + right)
            digest, place = state.hexdigest().encode(), place // RUN
        return digest


def _hashed(table: pa.Table) -> tuple[pa.Table, HashedGroup]:
    table = table.sort_by("place")
    return table, HashedGroup(table["digest"].to_pylist(), table["place"][0].as_py() < _GROUP)


def _grouped(nodes: DataFrame, tasks: int | None = None, group: Column | None = None) -> GroupedData:
    """Groups of ``nodes`` that one node stands for, in ``tasks`` tasks or as many as the session's shuffles have."""
    nodes = nodes.withColumn("group", F.floor(F.col("place") / _GROUP) if group is None else group)
    return (nodes.repartition(tasks, "tree", "group") if tasks else nodes).groupBy("tree", "group")


@dataclass
class Level:
    """A table of nodes (tree, place, digest), and in how many tasks to read it (None: the session's choice)."""

    nodes: DataFrame
    tasks: int | None = None

    def tops(self) -> DataFrame:
        """One node for each group."""

        def hash_group(table: pa.Table) -> pa.Table:
            table, group = _hashed(table)
            place = pa.array([table["place"][0].as_py() // _GROUP], pa.int64())
            return pa.table({"tree": table["tree"][:1], "place": place, "digest": [group.top]})

        grouped = _grouped(self.nodes.select("tree", "place", "digest"), self.tasks)
        return reliable_checkpoint(grouped.applyInArrow(hash_group, "tree string, place bigint, digest string"))

    def beneath(self, above: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``task`` over each group and the path of its top."""
        return _grouped(self.nodes, self.tasks).cogroup(_grouped(above, self.tasks, F.col("place"))).applyInArrow(task, schema)


def _climb(level: Level) -> list[Level]:
    """``level`` and the levels of tops above it, up to the one with a single node for each tree."""
    levels = [level]
    while len(levels) == 1 or last > 0:
        tops = levels[-1].tops()
        last, nodes = tops.agg(F.coalesce(F.max("place"), F.lit(0)), F.count(F.lit(1))).first()
        levels.append(Level(tops, 1 + nodes // _TASK_NODES))
    return levels


def _descend(levels: list[Level], paths: DataFrame) -> DataFrame:
    """Carry ``paths`` of the last level's nodes (tree, place, subroot, root, path) down to those of the second."""

    def extend(table: pa.Table, above: pa.Table) -> pa.Table:
        table, group = _hashed(table)
        upper = above.select(["subroot", "root", "path"]).to_pylist()[0]
        own = [[{"left": a.decode(), "right": b.decode()} for a, b in group.siblings(i)] for i in range(len(table))]
        ends = {name: pa.array([upper[name]] * len(table), pa.string()) for name in ("subroot", "root")}
        return pa.table({"tree": table["tree"], "place": table["place"], **ends, "path": pa.array([o + upper["path"] for o in own], _ARROW_PATH)})

    for level in levels[-2:0:-1]:
        paths = level.beneath(paths, extend, f"tree string, place bigint, {_PATH}")
    return paths


def verify_records(
    docs: DataFrame,
    received: Mapping[str, Column],
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    tree: str = "lang",
    key: str = "doc_id",
) -> DataFrame:
    """Build the tree of ``docs`` and check a received copy of every record against its root.

    ``received`` gives, for fields that may differ in the copy, the column
    with the received value.  Returns one row per record: doc_id, leaf,
    subroot (of its tree), root, proof_sha256 (of all siblings from the leaf up,
    left to right), folded_root (from the received record) and verified.

    Trees come in byte order, that of NULL first; records by key, those
    without one first and those with the same key by digest.  Changes are
    found in any field, NULL and the empty text being different.  An empty
    table gives no rows.
    """
    ensure_importable(docs.sparkSession)
    digest = record_digest([F.col(f) for f in fields])
    copy = record_digest([received.get(f, F.col(f)) for f in fields])
    leaves = docs.select(F.col(tree).cast("string").alias("tree"), F.col(key).alias("doc_id"), digest.alias("digest"), copy.alias("copy"))
    leaves = reliable_checkpoint(leaves.withColumn("row", F.monotonically_increasing_id()))  # the records are read once
    placed = lambda rows, order, groups, tasks=None: global_positions(rows, order, groups, "place", tasks).withColumn("place", F.col("place") - 1)
    leaves = reliable_checkpoint(placed(leaves, [F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("row")], ["tree"]))

    levels = _climb(Level(leaves))
    subroots = levels[-1].nodes.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("of"))
    subroots = reliable_checkpoint(placed(subroots, [F.col("of").asc_nulls_first()], [], levels[-1].tasks))
    joined = _climb(Level(subroots, levels[-1].tasks))
    root = joined[-1].nodes.select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PATH.split("path ")[1]).alias("path"))

    def name_subroots(table: pa.Table, above: pa.Table) -> pa.Table:
        table, group = _hashed(table)
        upper = above.select(["root", "path"]).to_pylist()[0]
        own = [[{"left": a.decode(), "right": b.decode()} for a, b in group.siblings(i)] for i in range(len(table))]
        return pa.table({
            "tree": table["of"], "place": pa.array([0] * len(table), pa.int64()), "subroot": table["digest"],
            "root": pa.array([upper["root"]] * len(table), pa.string()), "path": pa.array([o + upper["path"] for o in own], _ARROW_PATH),
        })

    paths = joined[0].beneath(_descend(joined, root), name_subroots, f"tree string, place bigint, {_PATH}")

    def fold_records(table: pa.Table, above: pa.Table) -> pa.Table:
        table, group = _hashed(table)
        upper = above.select(["subroot", "root", "path"]).to_pylist()[0]
        path = [(step["left"].encode(), step["right"].encode()) for step in upper["path"]]
        states = [(sha256(left), right) for left, right in path]
        rest = b"".join(left + right for left, right in path)
        proofs, folded = [], []
        for place, copy in enumerate(table["copy"].to_pylist()):
            siblings = group.siblings(place)
            proofs.append(sha256(b"".join(left + right for left, right in siblings) + rest).hexdigest())
            digest = group.fold(place, copy.encode(), siblings)
            for before, right in states:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
        ends = {name: pa.array([upper[name]] * len(table), pa.string()) for name in ("subroot", "root")}
        return pa.table({"doc_id": table["doc_id"], "leaf": table["digest"], **ends, "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    key_type = leaves.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    rows = levels[0].beneath(_descend(levels, paths), fold_records, schema)
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
