"""Mixing overlapping sources to target sizes by min-cost flow.

Documents are summed up by membership pattern (the set of sources that hold them). Each pattern supplies its words
once at no cost and again at rising cost; each source asks for its target. The cheapest flow says how many words
of each pattern the mix takes. Within a pattern, whole documents are then chosen in a seeded order as long as they fit,
so repeated runs agree. What is left of the amount goes to later documents that fit it, round by round.

A round's choice is one limit of size and one place in the order for each pattern; only these reach the driver. The order
is summed up in ``2 ** ORDER_BITS`` ranges, so no task sees all documents of a pattern, however many it has.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_BITS = 12
# Rounds of filling what is left, and the share of a pattern's amount that may stay open.
FILL_ROUNDS, OPEN_SHARE = 12, 0.002
_LAST = (1 << 63) - 1


class FlowNetwork:
    """Min-cost flow by successive cheapest paths; for graphs of patterns and sources."""

    def __init__(self):
        self.edges: list[list] = []  # to, room, cost; edge i ^ 1 runs backwards
        self.out: dict[object, list[int]] = defaultdict(list)

    def add(self, a, b, room: int, cost: int = 0) -> int:
        """Add an edge and return its number."""
        for source, target, has, price in ((a, b, room, cost), (b, a, 0, -cost)):
            self.out[source].append(len(self.edges))
            self.edges.append([target, has, price])
        return len(self.edges) - 2

    def _cheapest(self, source, sink) -> list[int] | None:
        cost, came, queue = {source: 0}, {}, [source]
        for node in queue:  # the queue grows while costs improve
            for i in self.out[node]:
                target, room, price = self.edges[i]
                if room > 0 and cost[node] + price < cost.get(target, float("inf")):
                    cost[target], came[target] = cost[node] + price, i
                    queue.append(target)
        if sink not in came:
            return None
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = self.edges[came[node] ^ 1][0]
        return path

    def run(self, source, sink) -> None:
        """Send as much as fits, at the least cost."""
        while path := self._cheapest(source, sink):
            amount = min(self.edges[i][1] for i in path)
            for i in path:
                self.edges[i][1] -= amount
                self.edges[i ^ 1][1] += amount

    def sent(self, edge: int) -> int:
        """What runs through an edge."""
        return self.edges[edge ^ 1][1]


def pattern_amounts(sizes: dict[tuple, int], targets: dict, repeats: int) -> dict[tuple, int]:
    """Words to take of each pattern, given all patterns' sizes and the sources' targets."""
    flow, supply = FlowNetwork(), defaultdict(list)
    for pattern, size in sizes.items():
        for copy in range(repeats):
            supply[pattern].append(flow.add("supply", ("pattern", pattern), int(size), copy))
        for source in pattern:
            flow.add(("pattern", pattern), ("source", source), int(size) * repeats)
    for source, target in targets.items():
        flow.add(("source", source), "mix", round(target))
    flow.run("supply", "mix")
    return {p: sum(map(flow.sent, edges)) for p, edges in supply.items()}


def _picked() -> Column:
    return F.exists("picks", lambda p: (F.col("size") <= p["size"]) & (F.col("place") <= p["place"]))


def _with_picks(rows: DataFrame, patterns: dict[tuple, dict]) -> DataFrame:
    """Add each pattern's ``whole``, ``left`` and ``picks``; rows of other patterns go."""
    table = [(list(p), v["whole"], v["left"], v["picks"]) for p, v in patterns.items()]
    schema = "pattern ARRAY<STRING>, whole BIGINT, left BIGINT, picks ARRAY<STRUCT<size: BIGINT, place: BIGINT>>"
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(table, schema)), "pattern")


def _fill(rows: DataFrame, patterns: dict[tuple, dict]) -> None:
    """One round: in the order of ``place``, pick documents that fit what is ``left`` until the next one would not."""
    fitting = _with_picks(rows, patterns).where(~_picked() & (F.col("size") <= F.col("left")))
    bucket = F.shiftright("place", 64 - ORDER_BITS).alias("bucket")
    sums = fitting.groupBy("pattern", "left", bucket).agg(F.sum("size").alias("sum"))
    upto = F.sum("sum").over(Window.partitionBy("pattern").orderBy("bucket"))
    full = sums.withColumn("before", upto - F.col("sum")).where(F.col("before") + F.col("sum") > F.col("left"))
    full = full.groupBy(F.col("pattern").alias("p")).agg(F.min(F.struct("bucket", "before")).alias("full"))
    inside = fitting.join(F.broadcast(full), (F.col("pattern") == F.col("p")) & (bucket == F.col("full.bucket")))
    reached = F.col("full.before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("place"))
    last = inside.select("p", "full", "place", "left", reached.alias("reached")).groupBy("p", "full").agg(
        F.max(F.when(F.col("reached") <= F.col("left"), F.struct("reached", "place"))).alias("last"))
    ends = {tuple(r["p"]): r["last"] or (r["full"]["before"], (r["full"]["bucket"] << 64 - ORDER_BITS) - 1) for r in last.collect()}
    for pattern, total in sums.groupBy("pattern").agg(F.sum("sum")).collect():
        value = patterns[tuple(pattern)]
        taken, place = ends.get(tuple(pattern), (total, _LAST))
        value["picks"].append((value["left"], max(place, -_LAST - 1)))
        value["left"] -= taken


def _round_off(rows: DataFrame, patterns: dict[tuple, dict]) -> None:
    """Pick the smallest document left where that ends nearer to the amount."""
    smallest = _with_picks(rows, patterns).where(~_picked()).groupBy("pattern").agg(F.min(F.struct("size", "place")).alias("next"))
    for pattern, following in smallest.collect():
        value = patterns[tuple(pattern)]
        if following["size"] < 2 * value["left"]:
            value["picks"].append(tuple(following))


def mix_sources(docs: DataFrame, targets: dict, repeats: int = 2, seed: int = 0) -> DataFrame:
    """Add ``taken`` (words that the mix takes, repeats counted) to ``(doc_id, sources, size)``.

    ``sources`` is an array of source names, each with a target in words in ``targets``; a source without one
    gets nothing. ``taken`` is a multiple of ``size``, at most ``repeats`` times; documents of size 0 have 0.
    Rows that share a doc_id and size are treated alike. Other columns stay.
    """
    pattern = F.transform(F.array_sort(F.array_distinct("sources")), lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("-")))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.array_sort(pattern), F.array()).alias("pattern"),
                       F.xxhash64(F.lit(seed), "doc_id").alias("place"), F.col("size").cast("bigint").alias("size"))
    sized = rows.where("size > 0").drop("row")
    sizes = {tuple(r[0]): r[1] for r in sized.groupBy("pattern").agg(F.sum("size")).collect()}
    amounts = pattern_amounts(sizes, {"-" if s is None else f"={s}": t for s, t in targets.items()}, repeats)
    patterns = {p: {"whole": amounts[p] // n, "left": amounts[p] % n, "picks": []} for p, n in sizes.items()}
    for _ in range(FILL_ROUNDS):
        before = {p: v["left"] for p, v in patterns.items() if v["left"] > OPEN_SHARE * amounts[p]}
        if before:
            _fill(sized, {p: patterns[p] for p in before})
        if all(patterns[p]["left"] == left for p, left in before.items()):
            break
    _round_off(sized, patterns)
    times = F.col("whole") + _picked().cast("bigint")
    empty = rows.where("size IS NULL OR size <= 0").select("row.*", F.lit(0).cast("bigint").alias("taken"))
    return _with_picks(rows.where("size > 0"), patterns).select("row.*", (F.col("size") * times).alias("taken")).unionByName(empty)


def repeat_taken(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them; ``mixed`` has ``doc_id`` (a key of the rows made by
    :func:`row_key`), ``size`` and ``taken``. Documents without words go."""
    times = mixed.where("taken > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max(F.expr("taken DIV size")).cast("int").alias("times"))
    taken = docs.select(row_key().alias("key"), F.struct("*").alias("row")).join(times.hint("merge"), "key")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def row_key():
    """A number for a document that tells apart rows that share a doc_id."""
    return F.xxhash64("doc_id", "text")


def capped_targets(sizes: dict, weights: dict, total: float, cap: float) -> dict:
    """Share ``total`` by weight, no source above ``cap`` times its size; the excess is shared again."""
    targets: dict = {}
    open_sources = {s for s in sizes}
    while open_sources:
        left = total - sum(targets.values())
        weight = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if left * weights[s] / weight > cap * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: cap * float(sizes[s]) for s in over}
        open_sources -= over
    return targets
