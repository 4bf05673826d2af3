"""A prefix trie of rebuilt conversations, from fingerprints that compose.

A conversation's fingerprint is a polynomial over its turns, so the fingerprint
of "head of one conversation, then the rest of another" follows from the two
parts' own fingerprints and lengths. No rebuilt text is ever put together: each
prefix is a reference to its last turn and a fingerprint, and equal fingerprints
make a node of the trie. References prove the groups: two prefixes are equal if
their last turns are, and the prefixes before them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrec.functions import global_row_number
from clickrec.llm.common import stored

# Products of two numbers below these primes fit a long.
PRIMES = (2147483647, 2147483629, 2147483587)
BASE = 1_000_003
HUNDRED = 100
LONGEST_HEAD = 5
SLICE_BITS = 16
LANES = [f"f{k}" for k in range(len(PRIMES))]
PARENT = [f"p{k}" for k in range(len(PRIMES))]


def _power(exponent: Column, prime: int) -> Column:
    """BASE to the given whole number from -``LONGEST_HEAD`` to 2^40, modulo ``prime``."""
    shifted, result = exponent + LONGEST_HEAD, F.lit(pow(BASE, -LONGEST_HEAD, prime)).cast("long")
    for digit in range(0, 40, 8):
        table = F.array(*[F.lit(pow(BASE, value << digit, prime)) for value in range(256)]).cast("array<long>")
        place = F.shiftright(shifted, digit).bitwiseAND(F.lit(255)).cast("int")
        result = result * F.get(table, place) % prime
    return result


def _running_totals(rows: DataFrame, group: str, place: str, values: list[str]) -> DataFrame:
    """Replace ``values`` by their running totals per group, in the order of ``place``.

    Places are whole numbers that no two rows of a group share, so slices of them
    have bounded size, and no task holds a whole group.
    """
    sliced = rows.withColumn("_slice", F.shiftright(place, SLICE_BITS))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "_slice").agg(*[F.sum(v).alias(v) for v in values])
              .select(group, "_slice", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}")
                                         for v in values]))
    within = (Window.partitionBy(group, "_slice").orderBy(place)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (sliced.join(starts, [group, "_slice"])
            .withColumns({v: F.col(f"_{v}") + F.sum(v).over(within) for v in values})
            .drop("_slice", *[f"_{v}" for v in values]))


def _turn_keys(turns: DataFrame) -> DataFrame:
    """Add ``key``: a hash of role and text that no two different turns share.

    The proof compares the turns themselves; should two collide, another seed is taken.
    """
    seed = 0
    while True:
        keyed = turns.withColumn("key", F.xxhash64(F.lit(seed), "role", "text"))
        if keyed.select("key", "role", "text").distinct().groupBy("key").count().where(
                "count > 1").isEmpty():
            return keyed.select("conv", "turn", "key", F.length("text").cast("long").alias("chars"))
        seed += 1


def _prefixes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1 and add the fingerprint up to each."""
    numbered = stored(global_row_number(
        turns, [F.asc("conv"), F.asc_nulls_first("turn"), F.asc("key"), F.asc("chars")], "row"),
        "numbered-turns")
    first = numbered.groupBy("conv").agg(F.min("row").alias("first"))
    placed = numbered.join(first, "conv").select(
        "conv", (F.col("row") - F.col("first") + 1).alias("at"), "key", "chars")
    worth = {lane: _turn_worth(F.col("key"), F.col("at"), p) for lane, p in zip(LANES, PRIMES)}
    summed = _running_totals(placed.withColumns(worth), "conv", "at", LANES)
    return stored(summed.withColumns({lane: F.col(lane) % p for lane, p in zip(LANES, PRIMES)}),
                  "conversation-prefixes")


def _turn_worth(key: Column, at: Column, prime: int) -> Column:
    """What a turn at place ``at`` adds to a fingerprint."""
    return (F.pmod(key, F.lit(prime - 1)) + 1) * _power(at - 1, prime) % prime


def rebuilt_prefixes(prefixes: DataFrame) -> DataFrame:
    """Every prefix of every rebuilt conversation: (conv, depth, fingerprint, key, chars, length)."""
    convs = prefixes.groupBy("conv").agg(F.max("at").alias("n"))
    heads = stored(prefixes.where(F.col("at") <= LONGEST_HEAD).groupBy("conv").agg(F.sort_array(
        F.collect_list(F.struct("at", "key", "chars", *LANES))).alias("head")), "conversation-heads")
    taken = (F.crc32(F.col("conv").cast("string")) % (LONGEST_HEAD + 1)).cast("int")
    base = F.col("conv") - F.pmod("conv", F.lit(HUNDRED))
    plans = (convs.join(heads, "conv").select("conv", "n", "head", base.alias("base"), taken.alias("cut"))
             .join(heads.select(F.col("conv").alias("base"), F.col("head").alias("other")), "base", "left")
             .withColumn("other", F.slice(F.coalesce("other", F.slice("head", 1, 0)), F.lit(1), F.col("cut")))
             .withColumn("borrowed", F.size("other").cast("long"))
             .withColumn("length", F.col("borrowed") + F.greatest(F.col("n") - F.col("cut"), F.lit(0))))
    plans = stored(plans.select(
        "conv", "cut", "borrowed", "length", "other", *[
            F.coalesce(F.get("other", F.size("other") - 1)[lane], F.lit(0)).alias(f"other_{lane}")
            for lane in LANES], *[
            F.coalesce(F.get("head", F.col("cut") - 1)[lane], F.lit(0)).alias(f"own_{lane}")
            for lane in LANES]), "rebuilding-plans")
    borrowed = plans.select("conv", "length", F.explode("other").alias("t")).select(
        "conv", "length", F.col("t.at").alias("depth"), "t.key", "t.chars", *[f"t.{k}" for k in LANES])

    def composed(lane: str, prime: int) -> Column:
        rest = F.pmod(F.col(lane) - F.col(f"own_{lane}"), F.lit(prime))
        moved = rest * _power(F.col("borrowed") - F.col("cut"), prime)
        return (F.col(f"other_{lane}") + moved % prime) % prime

    own = prefixes.join(plans.drop("other"), "conv").where("at > cut").select(
        "conv", "length", (F.col("borrowed") + F.col("at") - F.col("cut")).alias("depth"), "key", "chars",
        *[composed(lane, p).alias(lane) for lane, p in zip(LANES, PRIMES)])
    root = plans.select("conv", "length", F.lit(0).cast("long").alias("depth"),
                        F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("chars"),
                        *[F.lit(0).cast("long").alias(lane) for lane in LANES])
    before = [F.when(F.col("depth") == 0, -1).otherwise(
        F.pmod(F.col(lane) - _turn_worth(F.col("key"), F.col("depth"), p), F.lit(p))).alias(parent)
        for lane, parent, p in zip(LANES, PARENT, PRIMES)]
    return borrowed.unionByName(own).unionByName(root).select("*", *before)


def _trie_nodes(members: DataFrame) -> DataFrame:
    """Group equal prefixes; ``conv`` becomes the smallest member, unique at its depth."""
    same = ["key", "chars", *PARENT]
    nodes = stored(members.groupBy("depth", *LANES).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"),
        F.count_if(F.col("length") == F.col("depth")).alias("n_ends"),
        *[F.min(c).alias(c) for c in same], *[F.max(c).alias(f"max_{c}") for c in same]), "trie-nodes")
    differ = [F.col(c) != F.col(f"max_{c}") for c in same]
    if not nodes.where(F.exists(F.array(*differ), lambda d: d)).isEmpty():
        raise RuntimeError("different prefixes share a fingerprint; change BASE")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("conv").alias("parent_conv"),
                         *[F.col(lane).alias(parent) for lane, parent in zip(LANES, PARENT)])
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), *[
        F.col(parent).alias(lane) for lane, parent in zip(LANES, PARENT)]).agg(
        F.count("*").alias("n_children"))
    return stored(nodes.join(above, ["depth", *PARENT], "left").join(children, ["depth", *LANES], "left")
                  .select("conv", "depth", "parent_conv", "n_convs", "n_ends", "chars", *LANES,
                          F.coalesce("n_children", F.lit(0)).alias("n_children")), "linked-nodes")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """(conv, depth, n_leaves, saved_tokens) of each node's subtree.

    The nodes with one smallest member form a path down the trie; paths hang on
    paths. Path totals are summed over that tree by pointer jumping, which takes
    rounds by the logarithm of its height; then each path is summed from its end.
    """
    sums = ["n_leaves", "saved_tokens"]
    own = nodes.select(
        "conv", "depth", "parent_conv", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    tops = (own.where("parent_conv is null or parent_conv != conv")
            .select("conv", "parent_conv", F.col("depth").alias("top")))
    paths = stored(own.groupBy("conv").agg(*[F.sum(s).alias(s) for s in sums]).join(tops, "conv"),
                   "trie-paths")
    state = paths.select("conv", F.col("parent_conv").alias("up"), *sums)
    while not state.where("up is not null").isEmpty():
        passed = state.where("up is not null").groupBy(F.col("up").alias("conv")).agg(
            *[F.sum(s).alias(f"more_{s}") for s in sums])
        further = state.select(F.col("conv").alias("up"), F.col("up").alias("further"))
        state = stored(state.join(further, "up", "left").join(passed, "conv", "left").select(
            "conv", F.col("further").alias("up"),
            *[(F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in sums]), "path-totals")
    hanging = (paths.select("conv", "parent_conv", "top").join(state.select("conv", *sums), "conv")
               .where("parent_conv is not null")
               .groupBy(F.col("parent_conv").alias("conv"), (F.col("top") - 1).alias("depth"))
               .agg(*[F.sum(s).alias(f"more_{s}") for s in sums]))
    whole = own.join(hanging, ["conv", "depth"], "left").select(
        "conv", "depth", *[(F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in sums])
    up_to = _running_totals(whole.withColumns({f"own_{s}": F.col(s) for s in sums}),
                            "conv", "depth", sums)
    totals = state.select("conv", *[F.col(s).alias(f"all_{s}") for s in sums])
    return up_to.join(totals, "conv").select(
        "conv", "depth", *[(F.col(f"all_{s}") - F.col(s) + F.col(f"own_{s}")).alias(s) for s in sums])


def _end_digests(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """(conv, depth, ends_sha256) of the nodes at which conversations end.

    The ids stream through the hash in order, so a node with very many ends takes
    no more memory than one with few.
    """
    ends = (members.where("length = depth").select("depth", *LANES, F.col("conv").alias("member"))
            .join(nodes.where("n_ends > 0").select("depth", *LANES, "conv"), ["depth", *LANES])
            .select("conv", "depth", "member"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, text = None, None
        for batch in batches:
            done = []
            conv, depth, member = (batch.column(k).to_numpy() for k in range(3))
            cuts = np.flatnonzero((np.diff(conv) != 0) | (np.diff(depth) != 0)) + 1
            for own in np.split(np.arange(len(conv)), cuts):
                if not len(own):
                    continue
                here = (int(conv[own[0]]), int(depth[own[0]]))
                ids = ",".join(map(str, member[own])).encode()
                if here == node:
                    text.update(b"," + ids)
                else:
                    if node is not None:
                        done.append((*node, text.hexdigest()))
                    node, text = here, hashlib.sha256(ids)
            yield _digest_rows(done)
        yield _digest_rows([(*node, text.hexdigest())] if node is not None else [])

    return (ends.repartition("conv", "depth").sortWithinPartitions("conv", "depth", "member")
            .mapInArrow(digest, "conv long, depth long, ends_sha256 string"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    conv, depth, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())],
        names=["conv", "depth", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                      role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Build the prefix trie of all conversations, rebuilt with a head from their hundred's first.

    Conversation c takes the first h turns of conversation c - c % 100, h being the
    CRC-32 of its decimal id modulo 6, and goes on with its own turns after its
    first h. Turns go by ``turn_column``, null first, equal ones by a hash of their
    content. A null role or text is empty; rows without a conversation id are left
    out; repeated rows are repeated turns; an empty table has no trie.

    Returns one row per distinct prefix (the root has depth 0): ``conv_id`` (its
    smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (in its subtree), ``saved_tokens`` (code points that
    sharing saves in its subtree) and ``ends_sha256`` over the ids that end there.
    """
    empty = F.lit("")
    slim = turns.select(F.col(conversation_column).cast("long").alias("conv"),
                        F.col(turn_column).alias("turn"), F.coalesce(role_column, empty).alias("role"),
                        F.coalesce(text_column, empty).alias("text")).where("conv is not null")
    members = stored(rebuilt_prefixes(_prefixes(_turn_keys(slim))), "trie-members")
    nodes = _trie_nodes(members)
    return (nodes.join(_subtree_sums(nodes), ["conv", "depth"])
            .join(_end_digests(members, nodes), ["conv", "depth"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(empty, 256)).alias("ends_sha256")))
