"""Interleaving sources at target weights with a fair schedule."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vindkast.llm.common import in_one, out_of, rank_within
from vindkast.session import materialize


def whole_shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Slots of a period per source: at least one each, in all ``period``, else as close to
    the weights as whole numbers come."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources need a period of as many slots at least")
    total = sum(weights.values())
    free = period - len(weights)
    exact = {s: max(0.0, w / total * period - 1) for s, w in weights.items()}
    scale = free / (sum(exact.values()) or 1)
    exact = {s: x * scale for s, x in exact.items()}
    shares = {s: 1 + int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))
    left = period - sum(shares.values())
    for i in range(left):
        shares[by_rest[i % len(by_rest)]] += 1
    return shares


def fair_slots(shares: dict[str, int]) -> dict[str, list[int]]:
    """The slots of one period that each source gets.

    Block k of a source with ``a`` of ``n`` slots is released at floor(k·n/a) and due by
    ceil((k+1)·n/a). Each slot goes to the released block that is due first, so at any
    time every source is less than one block away from its share.
    """
    n = sum(shares.values())
    slots: dict[str, list[int]] = {s: [] for s in shares}
    waiting = [(0, s) for s in sorted(shares)]
    ready: list[tuple[int, str]] = []
    for slot in range(n):
        while waiting and waiting[0][0] <= slot:
            s = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[s]) + 1) * n // shares[s]), s))
        s = heapq.heappop(ready)[1]
        slots[s].append(slot)
        if len(slots[s]) < shares[s]:
            heapq.heappush(waiting, (len(slots[s]) * n // shares[s], s))
    return slots


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block: int = 16,
    period: int = 10_000,
    damping: float = 0.5,
) -> DataFrame:
    """``docs`` with their place in a training order that mixes sources at target weights.

    ``mix_position`` orders the rows. ``mix_slot`` is the block of ``block`` rows of one
    source that a row belongs to, ``mix_weight`` the source's target weight. As long as
    every source has rows, each prefix of the slots holds each source's weight to less
    than one block. A source that has run out leaves its slots empty and the others keep
    their order; no row is dropped or repeated.

    ``weights`` are relative; sources without one are an error. By default a source weighs
    its row count to the power ``damping``, which lifts small sources. Weights are rounded
    to whole slots of a ``period``. The schedule of one period is computed once and
    repeats, so its size depends on ``period`` alone and not on the rows.

    A null source is a source of its own. Rows of one source come in a fixed order that
    depends on their ids; equal ids may swap. An empty table stays empty. Other columns
    stay; older ``mix_`` columns are replaced.
    """
    # A null source must not meet the source that has an empty name.
    key = F.when(F.col(source_col).isNull(), "null").otherwise(F.concat(F.lit("="), F.col(source_col).cast("string")))
    others = [c for c in docs.columns if c not in ("mix_position", "mix_slot", "mix_weight")]
    rows = materialize(
        docs.select(
            in_one(others).alias("row"), F.col(id_col).alias("id"), key.alias("source_key"), F.monotonically_increasing_id().alias("number")
        )
    )
    sizes = {r["source_key"]: r["count"] for r in rows.groupBy("source_key").count().collect()}
    if weights is None:
        target = {s: n**damping for s, n in sizes.items()}
    else:
        given = {"null" if s is None else f"={s}": w for s, w in weights.items()}
        target = {s: given[s] for s in sizes}
    if target:
        shares = whole_shares(target, max(period, 10 * len(target)))
        slots = fair_slots(shares)
        n = sum(shares.values())
    else:
        slots, n = {}, 1
    schedule = docs.sparkSession.createDataFrame(
        [(s, len(x), x) for s, x in slots.items()], "schedule_key string, share long, slots array<long>"
    )
    # Only numbers and sources are sorted. Equal ids are told apart by the row's number.
    narrow = rows.select("number", "source_key", F.struct(F.xxhash64("id").alias("h"), "id", "number").alias("turn_order"))
    ranked = rank_within(narrow, ["source_key"], "turn_order", max(sizes.values(), default=0), "nth")
    turn = F.floor(F.col("nth") / block)
    slot = F.floor(turn / F.col("share")) * n + F.get(F.col("slots"), (turn % F.col("share")).cast("int"))
    placed = (
        ranked.join(schedule, F.col("source_key") == F.col("schedule_key"))
        .withColumn("slot", slot)
        .select(
            "number",
            (F.col("slot") * block + F.col("nth") % block).alias("mix_position"),
            F.col("slot").alias("mix_slot"),
            (F.col("share") / n).alias("mix_weight"),
        )
    )
    return rows.join(placed, "number").select(*out_of("row", others), "mix_position", "mix_slot", "mix_weight")
