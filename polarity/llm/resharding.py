"""Moving a table from its files into shards of given capacity with the fewest bytes moved.

A shard may hold any number of the table's data files, which stay where they
are.  Files are first given whole to shards.  What a shard then holds above its
capacity flows to shards with room: in that network a byte costs nothing in its
own shard and one in any other, so the cheapest flow moves just the surplus.
Each shard with a surplus gives it from one file, and only these files, at most
``shards - 1``, are written anew.

Which whole files fit together best is a packing problem without a fast exact
solution.  Here the largest files choose first; then files are exchanged as long
as that lowers the surplus.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.sources.tables import new_output_dir

BLOCKS = 4096
SLACK = 0.001

File = tuple[int, int]  # size and number


def best_exchange(full: list[File], free: list[File], surplus: int, room: int) -> tuple[int, File | None, File | None]:
    """The least surplus after one file of ``full`` goes for a smaller one of ``free``, or for none, with the two files.

    Both lists are sorted.  No file is given back if no exchange lowers the surplus.
    """
    best: tuple[int, File | None, File | None] = (surplus, None, None)
    for file in full:
        # The two sizes in return that come closest to shifting what should go.
        at = bisect_left(free, (file[0] - min(surplus, room) + 1, -1))
        for other in (None, *free[max(0, at - 1):at + 1]):
            shifted = file[0] - (other[0] if other else 0)
            left = max(0, surplus - shifted) + max(0, shifted - room)
            if shifted > 0 and left < best[0]:
                best = (left, file, other)
    return best


def house_files(sizes: Sequence[int], capacities: Sequence[int], slack: float = 0.0) -> list[list[File]]:
    """The whole files of each shard, sorted by size, so that little lies above the capacities.

    Stops when no shard is further than ``slack`` of its capacity from it, or no
    exchange between two shards helps.  A shard's surplus is always smaller than
    one of its files.
    """
    held: list[list[File]] = [[] for _ in capacities]
    room = list(capacities)
    free = [(-c, j) for j, c in enumerate(capacities)]
    heapq.heapify(free)
    for size, i in sorted(((s, i) for i, s in enumerate(sizes)), key=lambda x: (-x[0], x[1])):
        j = free[0][1]
        insort(held[j], (size, i))
        room[j] -= size
        heapq.heapreplace(free, (-room[j], j))

    def exchange() -> bool:
        order = sorted(range(len(room)), key=lambda j: (room[j], j))
        for a in order:
            for b in reversed(order):
                if room[a] >= 0 or room[b] <= 0:
                    break
                _, file, other = best_exchange(held[a], held[b], -room[a], room[b])
                if file:
                    for given, source, target in ((file, a, b), (other, b, a)):
                        if given:
                            held[source].remove(given)
                            insort(held[target], given)
                            room[source] += given[0]
                            room[target] -= given[0]
                    return True
        return False

    while any(abs(r) > slack * c for r, c in zip(room, capacities)) and exchange():
        pass
    return held


def plan_transfers(sizes: Sequence[int], capacities: Sequence[int], slack: float = 0.0) -> list[dict[int, int]]:
    """How many bytes of each file go to which shard; a file with one shard stays whole.

    Capacities must add up to the sizes.  They are met exactly, unless whole
    files alone come within ``slack`` of each.
    """
    held = house_files(sizes, capacities, slack)
    shares: list[dict[int, int]] = [{} for _ in sizes]
    for j, files in enumerate(held):
        for size, i in files:
            shares[i][j] = size
    room = [c - sum(size for size, _ in files) for c, files in zip(capacities, held)]
    if all(abs(r) <= slack * c for r, c in zip(room, capacities)):
        return shares
    gaps = [j for j, r in enumerate(room) if r > 0]
    for j, files in enumerate(held):
        if room[j] < 0:
            _, i = files[bisect_left(files, (1 - room[j], -1))]  # the smallest file that can give it all
        while room[j] < 0:
            moved = min(-room[j], room[gaps[-1]])
            shares[i][gaps[-1]] = moved
            shares[i][j] -= moved
            room[j] += moved
            room[gaps[-1]] -= moved
            if not room[gaps[-1]]:
                gaps.pop()
    return shares


def deal_blocks(sizes: dict[int, int], shares: dict[int, int]) -> dict[int, int]:
    """Give each block, largest first, to the shard that still lacks the most of its share."""
    lacking, dealt = dict(shares), {}
    for block in sorted(sizes, key=lambda b: (-sizes[b], b)):
        shard = max(lacking, key=lambda j: (lacking[j], -j))
        dealt[block] = shard
        lacking[shard] -= sizes[block]
    return dealt


def reshard(spark: SparkSession, path: str, shards: int, folder: str | None = None, slack: float = SLACK) -> DataFrame:
    """Put the Parquet table at ``path``, which has a column ``text``, into shards of nearly equal bytes.

    A row's size is the length of its text in UTF-8, null counting nothing, plus
    one.  Files that have to be cut are written anew under ``folder``, one folder
    for each shard; all others stay where they are, and none is cut if whole files
    give shards within ``slack`` of their even share.  Returns ``row`` (all columns,
    whatever their names), ``size``, ``shard`` from 0 and ``slot``, the gapless
    place in the shard.  Repeated rows are placed each for itself; a table without
    rows gives none.

    The driver gets one row per data file, as when it lists them, and for each
    of the few files to be cut the sizes of up to ``BLOCKS`` ranges of rows.
    """
    folder = folder or new_output_dir(spark, "shards")
    table = spark.read.parquet(path)
    columns = table.columns
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")]
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")
    rows = table.select(F.struct(*columns).alias("row"), size, *place)

    files = rows.groupBy("file").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).orderBy("file").collect()
    total = sum(f.bytes for f in files)
    even = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    shares = plan_transfers([f.bytes for f in files], even, slack)
    kept = [(f.file, j, f.n) for f, share in zip(files, shares) if len(share) == 1 for j in share]
    cut = {f.file: (f.n, share) for f, share in zip(files, shares) if len(share) > 1}

    cuts = F.broadcast(spark.createDataFrame([(file, n) for file, (n, _) in cut.items()], "file string, n long"))
    parts = rows.join(cuts, "file").withColumn("block", F.floor(F.col("at") * BLOCKS / F.col("n")).cast("int"))
    sizes: dict[str, dict[int, int]] = {file: {} for file in cut}
    for file, number, held in parts.groupBy("file", "block").agg(F.sum("size")).collect():
        sizes[file][number] = held
    dealt = [(file, b, j) for file, (_, share) in cut.items() for b, j in deal_blocks(sizes[file], share).items()]

    # At most BLOCKS rows for each of fewer than ``shards`` files.
    goes = F.broadcast(spark.createDataFrame(dealt, "file string, block int, shard int"))
    moving = parts.join(goes, ["file", "block"]).select("row", "size", "shard")
    moving.write.partitionBy("shard").parquet(folder)
    moved = spark.read.schema(moving.schema).parquet(folder).select("row", "size", "shard", *place)

    # Rows are numbered by their place in their file, after those in the shard's earlier files.
    homes = spark.createDataFrame(kept, "file string, shard int, n long")
    before = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    first = moved.groupBy("file", "shard").agg(F.count("*").alias("n")).unionByName(homes).select(
        "file", F.col("shard").alias("home"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # One row per data file.
    return rows.join(cuts, "file", "left_anti").withColumn("shard", F.lit(None).cast("int")).unionByName(moved).join(
        F.broadcast(first), "file").select("row", "size", F.col("home").alias("shard"), (F.col("first") + F.col("at")).alias("slot"))
