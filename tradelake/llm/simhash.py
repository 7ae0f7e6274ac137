"""SimHash near-duplicate detection with a generalised pigeonhole search.

Bits that agree together are grouped into partitions. Two fingerprints within
``distance`` bits must agree, up to the partition's threshold, in at least one
partition; the thresholds may differ and are chosen for the fewest candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.components import connected_components
from tradelake.llm.text import LOWER, map_texts, save

BITS = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles as a signed number; a text without words has 0."""
    import xxhash

    words = text.translate(LOWER).split()
    if not words:
        return 0
    grams = [words] if len(words) < shingle else zip(*(words[i:] for i in range(shingle)), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(g), 42) for g in grams], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 50_000):
        part = hashes[at:at + 50_000]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and ``fingerprint`` (long) of every document, over its whole text."""

    def start() -> Callable[[list[bytes]], list]:
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]

    return map_texts(docs, [id_column], text, "fingerprint:long", start)


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all fingerprints; the diagonal counts single bits.

    The last row holds the number of fingerprints. Every task sends one row for
    each bit, so the result stays small at any input size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS), np.int64)
        for batch in batches:
            raw = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total[:BITS] += (bits.T @ bits).astype(np.int64)
            total[BITS] += len(bits)
        row, column = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (row, column, total)], names=["i", "j", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    out = np.zeros((BITS + 1, BITS), np.int64)
    for r in sums.collect():
        out[r["i"], r["j"]] = r["n"]
    return out


def plan_partitions(counts: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bits and threshold of each partition to search, at the fewest estimated candidates.

    For every number of partitions up to ``distance + 1``, correlated bits are
    grouped and the thresholds, which must add up to ``distance + 1`` minus the
    number of partitions, are allocated by dynamic programming. A threshold of
    -1 leaves a partition out.
    """
    n = max(int(counts[BITS, 0]), 1)
    p11 = counts[:BITS] / n
    p = np.diag(p11)
    p10 = p[:, None] - p11
    # Chance that two fingerprints agree in both bits of a pair, and in one bit.
    both = p11**2 + p10**2 + p10.T**2 + (1 - p[:, None] - p[None, :] + p11) ** 2
    one = p**2 + (1 - p) ** 2
    tie = both / np.outer(one, one)
    np.fill_diagonal(tie, 0)
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for m in range(1, distance + 2):
        groups, free = [], set(range(BITS))
        for k in range(m):
            group = [min(free, key=lambda b: (-tie[b, list(free)].max(), b))]
            free.remove(group[0])
            while len(group) < BITS * (k + 1) // m - BITS * k // m:
                group.append(min(free, key=lambda b: (-tie[b, group].sum(), b)))
                free.remove(group[-1])
            groups.append(group)
        costs = [_candidates(g, one, both, n, distance) for g in groups]
        # plans[s]: the cheapest thresholds so far whose (threshold + 1) add up to s.
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            reach: dict[int, tuple[float, list[int]]] = {}
            for used, (spent, chosen) in plans.items():
                for t in range(-1, distance - used + 1):
                    option = (spent + cost[t + 1], [*chosen, t])
                    reach[used + t + 1] = min(reach.get(used + t + 1, (np.inf, [])), option)
            plans = reach
        spent, chosen = plans[distance + 1]
        best = min(best, (spent, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0]))
    return best[1]


def _candidates(group: list[int], one: np.ndarray, both: np.ndarray, n: int, distance: int) -> list[float]:
    """Estimated work of a partition at thresholds -1 to ``distance``: candidate pairs plus probed keys."""
    apart = [1 - one[group[0]]]
    for k, bit in enumerate(group[1:], 1):
        parent = max(group[:k], key=lambda b: both[b, bit] / one[b] / one[bit])
        apart.append(1 - min(1.0, both[parent, bit] / one[parent]))
    chance = np.zeros(distance + 1)
    chance[0] = 1.0
    for d in apart:
        chance = chance * (1 - d) + np.append(0, chance[:-1]) * d
    keys = np.cumsum([sum(1 for _ in combinations(group, t)) for t in range(distance + 1)])
    return [0.0, *(n * n / 2 * np.cumsum(chance) + n * keys)]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The signed 64-bit number with these bits set."""
    return int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))


def _flips(bits: list[int] | range, counts: range) -> list[int]:
    return [_mask(c) for k in counts for c in combinations(bits, k)]


def _numbers(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def near_links(prints: DataFrame, distance: int = 2, crowd: int = 16) -> DataFrame:
    """Links ``a, b`` between nodes that connect all fingerprints within ``distance`` bits, over one or more links.

    ``prints`` has a unique ``fingerprint`` and ``node`` in each row. Keys met
    by up to ``crowd`` fingerprints are searched by pairs, each verified over
    all bits. Fingerprints that share a fuller key instead name every point
    halfway to a possible neighbour and are linked to the smallest node at that
    point: this finds the same components with a fixed number of rows for each
    fingerprint, however many are alike.
    """
    plan = plan_partitions(bit_counts(prints), distance)
    keys = F.array(*(
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(bits))).bitwiseXOR(F.lit(flip)).alias("value"),
                 F.lit(not flip).alias("exact"))
        for i, (bits, threshold) in enumerate(plan) for flip in _flips(bits, range(threshold + 1))))
    probes = prints.select("node", "fingerprint", F.explode(keys).alias("key")).select("node", "fingerprint", "key.*")
    full = probes.groupBy("part", "value").agg(F.count("*").alias("met")).filter("met > 1")
    met = save(probes.join(full, ["part", "value"]), "probes")

    few = met.filter(F.col("met") <= crowd)
    left, right = few.alias("l"), few.alias("r")
    near = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= distance
    pairs = left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.value") == F.col("r.value"))
                      & (F.col("l.node") < F.col("r.node")) & (F.col("l.exact") | F.col("r.exact")) & near)

    half = distance // 2
    close = _flips(range(BITS), range(half + 1))
    far = _flips(range(BITS), range(half + 1, half + 2)) if distance % 2 else []
    many = met.filter(F.col("met") > crowd).select("node", "fingerprint").distinct()
    points = many.select("node", "fingerprint", F.posexplode(_numbers(close + far)).alias("k", "flip")).select(
        "node", (F.col("k") < len(close)).alias("close"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    # A point has at most as many close and far fingerprints as there are flips.
    meeting = points.groupBy("point").agg(
        F.min(F.when(F.col("close"), F.col("node"))).alias("a"), F.collect_list("node").alias("nodes")).filter(F.size("nodes") > 1)
    hubs = meeting.select("a", F.explode("nodes").alias("b")).filter("a <> b")
    return pairs.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).unionAll(hubs).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``id, fingerprint`` (long) and ``component_id``, the smallest id linked directly or through others.

    Every row of ``docs`` gives one row. Null and empty texts have fingerprint
    zero and are linked like any other. Rows are linked by their texts alone,
    also where an id repeats or is null; a group without any id has a null
    ``component_id``. Other columns are not read. An empty table gives no rows.
    """
    prints = save(fingerprints(docs, shingle, id_column, text), "fingerprints")
    distinct = save(prints.groupBy("fingerprint").agg(F.min(id_column).alias("least")), "fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), distance))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        id_column, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row of each near-duplicate group, all columns unchanged: that with the smallest id.

    A row without an id stays only if its group has no id at all. Of rows that
    repeat the smallest id, or that all have none, any one stays.
    """
    # Numbers given to rows hold only once they are written.
    key = F.struct(F.col(id_column).isNull().alias("missing"), F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = save(docs.withColumn("__key", key), "documents")
    found = near_duplicates(rows, shingle, distance, "__key", text)
    first = found.filter("__key = component_id").select(F.col("__key.row").alias("__row"))
    return rows.join(first, F.col("__key.row") == F.col("__row"), "left_semi").select(docs.columns)
