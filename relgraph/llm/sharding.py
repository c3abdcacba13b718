"""Deal documents to shards of equal size that keep linked documents together.

Documents with equal texts are linked. They start on shards given by a hash of
their id and then move, in rounds of balanced label propagation, to the shard
where most of their neighbours are, as far as that shard's quota allows. All
copies of a text that share a shard act alike, so the rounds work on one row
for each text and shard. Texts that full shards have turned away, and that are
still split, then meet in shards with room. In the end documents that exceed a shard's quota,
unlinked ones first, fill the places left elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.stages import documents, keep, numbered

SHARDS = 8
ROUNDS = 5
# Rows that one task numbers, on average.
BUCKET_ROWS = 100_000


def _settle(teams: DataFrame, quota: int, shards: int, rounds: int) -> DataFrame:
    """``text1, text2, home, shard``: where the copies that started on ``home`` end up."""
    spots = keep(teams.withColumn("shard", F.col("home")), "shard-teams")
    for turn in range(rounds):
        here = spots.groupBy("text1", "text2", "shard").agg(F.sum("n").alias("n"))
        most = here.groupBy("text1", "text2").agg(
            F.max(F.struct("n", (-F.col("shard")).alias("s"))).alias("most")
        ).select("text1", "text2", (-F.col("most.s")).alias("goal"))
        wishes = spots.join(most, ["text1", "text2"])
        loads = wishes.groupBy("shard", "goal").agg(F.sum("n").alias("n")).collect()  # at most shards x shards
        wanted, load = [0] * shards, [0] * shards
        for r in loads:
            load[r["shard"]] += r["n"]
            if r["goal"] != r["shard"]:
                wanted[r["goal"]] += r["n"]
        if not any(wanted):
            break
        chance = [min(1.0, max(0, quota - have) / w) if w else 0.0 for have, w in zip(load, wanted)]
        if not any(chance):
            break
        draw = F.pmod(F.xxhash64("text1", "text2", "home", F.lit(turn)), F.lit(1_000_000)) / 1e6
        goes = draw < F.array(*map(F.lit, chance))[F.col("goal")]
        spots = keep(wishes.withColumn("shard", F.when(goes, F.col("goal")).otherwise(F.col("shard"))).drop("goal"), "shard-teams")
    return _meet(spots, quota, shards).select("text1", "text2", "home", "shard")


def _meet(spots: DataFrame, quota: int, shards: int) -> DataFrame:
    """``spots`` with each text that is split, but fits a shard, moved whole to one that has room."""
    key = ["text1", "text2"]
    texts = spots.groupBy(*key).agg(F.sum("n").alias("copies"), F.min("shard").alias("low"), F.max("shard").alias("high"))
    split = keep(texts.where((F.col("low") < F.col("high")) & (F.col("copies") <= quota)).select(*key, "copies"), "split-texts")
    found = split.agg(F.count("*").alias("n"), F.sum("copies").alias("copies")).first()
    if not found["n"]:
        return spots
    loads = spots.join(split, key, "left_anti").groupBy("shard").agg(F.sum("n").alias("n")).collect()
    load = {r["shard"]: r["n"] for r in loads}
    room = [max(0, quota - load.get(i, 0)) for i in range(shards)]
    # Texts in a row are dealt to the shards in proportion to their room.
    at = F.col("before") * (sum(room) / found["copies"])
    to, end = F.lit(max(range(shards), key=room.__getitem__)), sum(room)
    for i in reversed(range(shards)):
        if room[i]:
            to = F.when(at < end, F.lit(i)).otherwise(to)
            end -= room[i]
    dealt = numbered(split, [], key, found["n"], "before", weight=F.col("copies")).select(*key, to.alias("to"))
    return spots.join(dealt, key, "left").withColumn("shard", F.coalesce("to", "shard"))


def shard(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    Row counts of any two shards differ by one at most, and each shard's slots
    run from 0 without gaps. ``size`` is the text's UTF-8 bytes plus one. A null
    text has no bytes and is linked with nothing; neither is an empty one.
    Repeated rows get a place each; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = keep(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text1"),
            F.xxhash64(F.lit("again"), text).alias("text2"),
            F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("home"),
        ),
        "shard-documents",
    )
    total = rows.count()
    quotas = [total // shards + (i < total % shards) for i in range(shards)]
    by_home = rows.where(F.col("size") > 1).groupBy("text1", "text2", "home").agg(F.count("*").alias("n"))
    linked = by_home.groupBy("text1", "text2").agg(F.sum("n").alias("copies")).where(F.col("copies") > 1)
    teams = by_home.join(linked.drop("copies"), ["text1", "text2"])
    settled = _settle(teams, min(quotas), shards, rounds).join(by_home, ["text1", "text2", "home"])

    moved = rows.join(settled, ["text1", "text2", "home"], "left")
    alone = F.col("shard").isNull()
    # Copies of a text share a bucket, unless they would fill it. Linked documents come first, so the unlinked ones are the
    # first to give way.
    spread = F.when(F.col("alone") | F.col("many"), F.xxhash64("text1", "doc_id")).otherwise(F.col("text1"))
    bucket = F.col("alone").cast("int") * 1_000_000 + F.pmod(spread, F.lit(max(1, total // BUCKET_ROWS))).cast("int")
    placed = numbered(
        moved.select("doc_id", "size", "text_crc32", "text1", alone.alias("alone"),
                     F.coalesce(F.col("n") > BUCKET_ROWS // 10, F.lit(False)).alias("many"), F.coalesce("shard", "home").alias("shard")),
        ["shard"], ["text1", "doc_id"], total, "slot", bucket=bucket,
    )
    placed = keep(placed, "shard-places")
    have = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    stay = [min(have.get(i, 0), q) for i, q in enumerate(quotas)]
    quota = F.array(*map(F.lit, quotas))[F.col("shard")]
    over = numbered(placed.where(F.col("slot") >= quota), [], ["text1", "doc_id"], total, "free", bucket=bucket)
    to, at, begin = F.lit(None), F.lit(None), 0
    for i, q in enumerate(quotas):
        inside = (F.col("free") >= begin) & (F.col("free") < begin + q - stay[i])
        to = F.when(inside, F.lit(i)).otherwise(to)
        at = F.when(inside, F.col("free") - begin + stay[i]).otherwise(at)
        begin += q - stay[i]
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    filled = over.withColumn("slot", at.cast("long")).withColumn("shard", to.cast("int"))
    return placed.where(F.col("slot") < quota).select(columns).unionByName(filled.select(columns))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, copies of a text together."""
    return shard(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
