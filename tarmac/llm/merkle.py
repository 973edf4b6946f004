"""A Merkle manifest of a dataset: one digest for the whole, and a proof for every row.

Rows are leaves, ordered within their group; every ``FANOUT`` consecutive nodes
become their digest until one is left, and the groups' roots are joined the
same way. A row's rank is split into digit columns. Grouping one digit away
after the other builds the tree of a block of leaves bottom-up, with the child
structs nested in their parent; a block's rows are dealt to one task once, so
only the first grouping shuffles. The roots of blocks are the leaves of the
next round, so no task ever holds more than one block. On the way back the
nested children tell every leaf its siblings, and ``explode`` emits the proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.expressions import computed_once
from tarmac.llm.tables import documents, saved
from tarmac.operators.ids import dense_ids

FANOUT = 2
#: Digits of a rank that one block covers: 256 leaves.
DIGITS = 8


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts in a row, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def field(value: Column) -> Column:
    """A value so written that no two rows give the same text: its length in bytes, a colon, itself; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """The trees over blocks of consecutive nodes.

    ``nodes``: of, size (nodes in the group ``of``), rank, digest and item. Returns of, size, rank, digest, tree.
    """
    digits = [f"digit{k}" for k in range(DIGITS)]
    split = {name: F.expr(f"rank div {FANOUT**k} % {FANOUT}") for k, name in enumerate(digits)}
    block = ["of", "size", "rank"]
    rows = nodes.withColumns(split | {"rank": F.expr(f"rank div {FANOUT**DIGITS}"), "node": F.struct("digest", "item")})
    rows = rows.select(*block, *digits, "node").repartition(*block)
    for k, digit in enumerate(digits):
        children = rows.groupBy(*block, *digits[k + 1 :]).agg(F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("children"))
        own = F.col("children.node")
        above = digest(_joined(F.col("children.node.digest")))
        # a group of one node is complete: it rises without another digest
        value = F.when(F.col("size") > FANOUT**k, above).otherwise(own[0]["digest"])
        rows = children.select(*block, *digits[k + 1 :], F.struct(value.alias("digest"), own.alias("children")).alias("node"))
    return rows.select("of", F.ceil(F.col("size") / FANOUT**DIGITS).alias("size"), "rank", "node.digest", F.col("node").alias("tree"), F.col("size").alias("leaves"))


def _leaves(node: Column, level: int, steps: Column) -> Column:
    """The leaves under a node: item, digest and the steps from there to the top, each with the siblings before and after."""
    if level == 0:
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), steps.alias("steps")))
    own = node["children"]

    def below(child: Column, place: Column) -> Column:
        before, after = F.slice(own["digest"], 1, place), F.slice(own["digest"], place + 2, FANOUT)
        step = F.struct(_joined(before).alias("before"), _joined(after).alias("after"))
        rises = F.col("leaves") > FANOUT ** (level - 1)
        longer = F.when(rises, F.concat(F.array(step), steps)).otherwise(steps)
        return computed_once(longer, lambda own_steps: _leaves(child, level - 1, own_steps))

    return F.flatten(F.transform(own, below))


def _climbed(nodes: DataFrame, size: int) -> list[DataFrame]:
    """Blocks over the nodes, blocks over those blocks, and so on until each group, of at most ``size`` nodes, is one block."""
    levels = [saved(_blocks(nodes), "blocks")]
    while (size := -(-size // FANOUT**DIGITS)) > 1:
        nodes = levels[-1].select("of", "size", "rank", "digest", F.struct("of", "rank").alias("item"))
        levels.append(saved(_blocks(nodes), "blocks"))
    return levels


_STEPS = "array<struct<before:string,after:string>>"


def _descended(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes under the blocks. ``above`` says for each block, by of and rank: steps, subroot and root."""
    known = ["steps", "subroot", "root"]
    both = blocks.select("of", "rank", "leaves", "tree").unionByName(above.select("of", "rank", *known), allowMissingColumns=True)
    whole = both.groupBy("of", "rank").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("leaves", "tree", *known)])
    return whole.select("subroot", "root", F.inline(_leaves(F.col("tree"), DIGITS, F.col("steps"))))


def proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """All columns of ``rows`` with ``steps`` (from the leaf up), ``subroot`` (its group's root) and ``root``.

    Groups follow one another by ``group``, null first; leaves in a group by ``order`` and then by their digest, so
    that repeated rows are leaves of their own. An empty table has no proofs.
    """
    item = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("item")
    placed = dense_ids(rows.select(F.col(group).alias("of"), F.col(order).alias("by"), F.col(leaf).alias("digest"), item), ["of", "by", "digest"], "place")
    groups = saved(placed.groupBy("of").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")), "groups")
    count, most = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    firsts = groups.select(F.col("of").alias("_of"), "first", "size")
    nodes = placed.join(firsts, F.col("of").eqNullSafe(F.col("_of"))).select("of", "size", (F.col("place") - F.col("first")).alias("rank"), "digest", "item")
    levels = _climbed(nodes, most)
    roots = dense_ids(levels[-1].select(F.col("of").alias("group"), "digest"), ["group"], "rank")
    top = _climbed(roots.select(F.lit(0).alias("of"), F.lit(count).cast("long").alias("size"), "rank", "digest", F.struct("group").alias("item")), count)
    nothing = F.array().cast(_STEPS)
    found = top[-1].select("of", "rank", nothing.alias("steps"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for level, blocks in enumerate(reversed(top)):
        below = _descended(blocks, found)
        found = below.select("item.*", "steps", "subroot", "root") if level < len(top) - 1 else below
    found = found.select(F.col("item.group").alias("of"), F.lit(0).cast("long").alias("rank"), "steps", F.col("digest").alias("subroot"), "root")
    for blocks in reversed(levels[1:]):
        found = _descended(blocks, found).select("item.*", "steps", "subroot", "root")
    return _descended(levels[0], found).select("item.*", "steps", "subroot", "root")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with these steps."""
    return F.aggregate(steps, leaf, lambda own, step: digest(step["before"], own, step["after"]))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the documents by language, checked against copies of which about one in seven was changed."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    own = [field(F.col(c)) for c in columns]
    changed = [field(F.col(c) + 1) if c == "n_chars" else x for c, x in zip(columns, own)]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, digest(*changed))
    leaves = documents(spark, data_dir).select("doc_id", "lang", digest(*own).alias("leaf"), tampered.alias("received"))
    found = proofs(leaves, "lang", "doc_id", "leaf")
    siblings = F.transform("steps", lambda s: F.concat(s["before"], s["after"]))
    back = folded(F.coalesce("received", "leaf"), F.col("steps"))
    return found.select("doc_id", "leaf", "subroot", "root", digest(_joined(siblings)).alias("proof_sha256"), back.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
