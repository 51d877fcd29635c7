"""Even shards that keep linked documents together, by balanced label propagation.

Documents that share a link are neighbours.  In each pass every document of a
small group asks for the shard where most of its neighbours are, and a shard
admits as many as its quota, twice an even share, has room for.  Passes are
repeated until nothing moves.  Groups of more than a quarter of a shard are
then gathered in as few shards as their even shares allow.  Afterwards
the shards are levelled to sizes that differ by one row at most, by moving
documents without links first.
Only ids and shard numbers are joined and shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.session import materialize

SLACK = 1.0
QUEUE_PARTS = 256
SLOT_PARTS = 64


def _queued(requests: DataFrame, room: DataFrame) -> DataFrame:
    """Admit requests for each ``wish`` up to its ``room``, whole queue parts at a time.

    A part is a hash of the link, so neighbours are admitted together, small
    parts first.  The counts of all parts (shards x ``QUEUE_PARTS`` rows) tell
    who is admitted.
    """
    parts = requests.groupBy("wish", "part").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("wish").orderBy("n", "part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    admitted = (parts.withColumn("upto", F.sum("n").over(ahead)).join(F.broadcast(room), "wish")
                .filter(F.col("upto") <= F.col("room")).select("wish", "part"))
    return requests.join(F.broadcast(admitted), ["wish", "part"])


def _pass(placed: DataFrame, shards: int, quota: float, turn: int) -> DataFrame:
    """One round of label propagation over (key, link, shard, large); ``moved`` tells which rows changed shards."""
    load = placed.groupBy("shard").agg(F.count("*").alias("load"))
    every = placed.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    room = (every.join(F.broadcast(load), "shard", "left")
            .select(F.col("shard").alias("wish"), (F.lit(quota) - F.coalesce("load", F.lit(0))).alias("room")))
    votes = (placed.filter("link is not null and not large").groupBy("link", "shard").agg(F.count("*").alias("votes"))
             .select("link", "shard", F.struct("votes", F.xxhash64("link", "shard").alias("tie")).alias("votes")))
    members = votes.groupBy("link").agg(F.sum("votes.votes").alias("members"))
    open_votes = (votes.join(members, "link").join(F.broadcast(room), votes["shard"] == room["wish"])
                  .filter(F.col("room") >= F.col("members") - F.col("votes.votes")))
    wishes = open_votes.groupBy("link").agg(F.max(F.struct("votes", "wish")).alias("best")).select("link", "best.wish", F.col("best.votes").alias("there"))
    own = votes.select("link", "shard", F.col("votes").alias("here"))
    linked = own.join(wishes, "link").filter("there > here").select("link", "shard", "wish")
    asked = (placed.filter("not large").join(linked, ["link", "shard"])
             .withColumn("part", F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(QUEUE_PARTS))))
    moved = _queued(asked, room).select("key", F.col("wish").alias("to"))
    return placed.drop("moved").join(moved, "key", "left").select(
        "key", "link", F.coalesce("to", "shard").alias("shard"), "large", F.col("to").isNotNull().alias("moved"))


def _plan_large(votes: dict, free: list[int]) -> list[tuple]:
    """Moves (group, shard, first, last, to) that gather each group of ``votes`` {group: {shard: rows}} in few shards.

    ``free`` is what each shard can hold of all these groups.  The largest group
    chooses first: the shard with most of its rows among those that hold all
    that is left of it, or else the emptiest.  A move takes the rows numbered
    from ``first`` up to ``last`` of the group's rows in ``shard``.
    """
    free, moves = list(free), []
    for group, here in sorted(votes.items(), key=lambda x: (-sum(x[1].values()), x[0])):
        left, target = sum(here.values()), {}
        while left:
            whole = [s for s, n in enumerate(free) if n >= left]
            best = max(whole, key=lambda s: here.get(s, 0)) if whole else max(range(len(free)), key=lambda s: (free[s], here.get(s, 0)))
            target[best] = min(left, free[best])
            left -= target[best]
            free[best] -= target[best]
        wanting = [[s, n - here.get(s, 0)] for s, n in target.items() if n > here.get(s, 0)]
        for shard, n in here.items():
            first = min(n, target.get(shard, 0))
            while first < n:
                to, wanted = wanting[-1]
                last = min(n, first + wanted)
                moves.append((group, shard, first, last, to))
                wanting[-1][1] -= last - first
                if not wanting[-1][1]:
                    wanting.pop()
                first = last
    return moves


def _gather_large(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Move the rows of large groups to the shards planned for them.

    At most 4 x ``shards`` groups are large, so their counts by shard fit the driver.
    """
    spark = placed.sparkSession
    free = [total // shards + (s < total % shards) for s in range(shards)]
    for r in placed.filter("link is not null and not large").groupBy("shard").agg(F.count("*").alias("n")).collect():
        free[r["shard"]] = max(0, free[r["shard"]] - r["n"])
    parted = placed.filter("large").withColumn("group", F.xxhash64("link")).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(SLOT_PARTS)))
    counts = materialize(parted.groupBy("group", "shard", "part").agg(F.count("*").alias("n")), spark)
    votes: dict = {}
    for r in counts.groupBy("group", "shard").agg(F.sum("n").alias("n")).collect():
        votes.setdefault(r["group"], {})[r["shard"]] = r["n"]
    moves = _plan_large(votes, free)
    if not moves:
        return placed
    planned = spark.createDataFrame(moves, "group long, shard int, first long, last long, to int")
    before = Window.partitionBy("group", "shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("group", "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    row = F.row_number().over(Window.partitionBy("group", "shard", "part").orderBy("key")) - 1
    moved = (parted.withColumn("row", row).join(starts, ["group", "shard", "part"])
             .withColumn("number", F.col("start") + F.col("row")).join(F.broadcast(planned), ["group", "shard"])
             .filter("number >= first and number < last").select("key", "to"))
    return materialize(placed.join(moved, "key", "left").select("key", "link", F.coalesce("to", "shard").alias("shard")), spark)


def _level(placed: DataFrame, shards: int) -> DataFrame:
    """Shards whose counts differ by one at most, with gapless slots from 0.

    Documents are numbered within their shard, linked ones first.  Those past
    the shard's even share get running numbers of their own and fill the free
    slots of shards below theirs.
    """
    spark = placed.sparkSession
    linked = F.when(F.col("link").isNull(), SLOT_PARTS).otherwise(0)
    parted = placed.withColumn("part", linked + F.pmod(F.xxhash64("key"), F.lit(SLOT_PARTS)))
    counts = materialize(parted.groupBy("shard", "part").agg(F.count("*").alias("n")), spark)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    upto = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0))
    plan = (every.join(counts.groupBy("shard").agg(F.sum("n").alias("n")), "shard", "left").fillna(0, ["n"])
            .withColumn("total", F.sum("n").over(Window.partitionBy(F.lit(0))))
            .withColumn("share", F.expr(f"total div {shards} + if(shard < total % {shards}, 1, 0)"))
            .withColumn("over", F.greatest(F.col("n") - F.col("share"), F.lit(0)))
            .withColumn("under", F.greatest(F.col("share") - F.col("n"), F.lit(0)))
            .select("shard", "n", "share", "under", so_far("over").alias("over_before"), so_far("under").alias("under_before")))
    plan = materialize(plan, spark)
    within = Window.partitionBy("shard", "part").orderBy("key")
    numbered = (parted.withColumn("row", F.row_number().over(within) - 1)
                .join(F.broadcast(starts), ["shard", "part"])
                .join(F.broadcast(plan.select("shard", "share", "over_before")), "shard")
                .withColumn("slot", F.col("first") + F.col("row")))
    staying = numbered.filter("slot < share").select("key", "shard", "slot")
    free = plan.filter("under > 0").select(F.col("shard").alias("to"), F.col("n").alias("taken"), "under", "under_before")
    moving = numbered.filter("slot >= share").withColumn("number", F.col("over_before") + F.col("slot") - F.col("share"))
    moved = (moving.join(F.broadcast(free), (F.col("number") >= F.col("under_before"))
                         & (F.col("number") < F.col("under_before") + F.col("under")))
             .select("key", F.col("to").alias("shard"), (F.col("taken") + F.col("number") - F.col("under_before")).alias("slot")))
    return staying.unionByName(moved)


def assign_shards(docs: DataFrame, shards: int, key_col: str, link_col: str) -> DataFrame:
    """Give every row of ``docs`` a ``shard`` (0 up) and a gapless ``slot`` in it.

    Rows with equal ``link_col`` are neighbours and end in one shard as far as
    the quotas allow; a group larger than a shard fills as few as can hold it.  Shard counts
    differ by one at most.  ``key_col`` identifies a row.  A null link, or one
    that no other row has, links nothing.  Rows that repeat a key are placed
    once and share the place; a null key is a key like any other.  An empty
    table gives no rows.  Returns ``key_col``, ``shard`` and ``slot``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(F.col(key_col).alias("id")).alias("key"), F.col(link_col).alias("link"))
    rows = rows.groupBy("key").agg(F.min("link").alias("link"))
    shared = rows.groupBy("link").agg(F.count("*").alias("n")).filter("link is not null and n > 1")
    total = rows.count()
    quota = total / shards * (1 + SLACK)
    placed = materialize(
        rows.join(shared, "link", "left")
        .select("key", F.when(F.col("n") > 1, F.col("link")).alias("link"), F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"),
                F.coalesce(F.col("n") > quota / 8, F.lit(False)).alias("large")), spark)
    turn, moving = 0, True
    while moving:
        placed = materialize(_pass(placed, shards, quota, turn), spark)
        turn, moving = turn + 1, bool(placed.filter("moved").limit(1).count())
    return _level(_gather_large(placed, shards, total).select("key", "link", "shard"), shards).select(F.col("key.id").alias(key_col), "shard", "slot")
