"""Influence in a graph of replies: a reply counts for more when it comes from someone influential."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.joins import broadcast_if_bounded
from threadlens.session import ensure_checkpoint_dir

#: Rounds planned together, before one that also measures how much still changes.
ROUNDS = 3


def reply_influence(replies: DataFrame, passed_on: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """``author, influence, replies_received`` for everyone in ``from_author, to_author, replies`` rows, self-replies aside.

    Authors pass on ``passed_on`` of their influence to those they reply to, in proportion to the replies; authors
    who reply to nobody pass theirs to all alike, and the rest is dealt out evenly. All influences sum to 1.

    What is dealt out to all alike only scales the result. So each author gets a value of 1 plus what is passed on by
    replies, and the values are scaled at the end. Each round computes the values that follow from the last ones. A change of
    at most e in one round changes later rounds by at most e times what a value of 1 for each author adds
    there, so each value is then within e of its end, relative to it, and so is their sum; the rounds stop at an e of 0.4
    times ``tolerance``. That takes some 60 rounds where a few authors get most replies.
    """
    ensure_checkpoint_dir(replies.sparkSession)
    edges = replies.where(F.col("from_author") != F.col("to_author"))
    sides = F.array(F.struct(F.col("from_author").alias("author"), F.lit(0).cast("long").alias("received"), F.col("replies").cast("long").alias("sent")),
                    F.struct(F.col("to_author").alias("author"), F.col("replies").cast("long").alias("received"), F.lit(0).cast("long").alias("sent")))
    authors = edges.select(F.inline(sides)).groupBy("author").agg(F.sum("received").alias("replies_received"), F.sum("sent").alias("sent"))
    # Numbers stand for names in the rounds, since each of them hands out the values of all authors.
    authors = authors.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    givers = authors.select(F.col("author").alias("from_author"), F.col("number").alias("giver"), "sent")
    takers = authors.select(F.col("author").alias("to_author"), F.col("number").alias("taker"))
    shares = (edges.join(givers, "from_author").join(takers, "to_author")
              .select("giver", "taker", (passed_on * F.col("replies") / F.col("sent")).alias("share")).checkpoint())
    state = authors.select("number", F.lit(1.0).alias("value"))
    _, small = broadcast_if_bounded(state)

    def values_after(last: DataFrame) -> DataFrame:
        givers = last.select(F.col("number").alias("giver"), "value")
        passed = shares.join(F.broadcast(givers) if small else givers, "giver").select(F.col("taker").alias("number"), (F.col("value") * F.col("share")).alias("value"))
        return passed.unionAll(authors.select("number", F.lit(1.0))).groupBy("number").agg(F.sum("value").alias("value"))

    while True:
        for _ in range(ROUNDS):
            state = values_after(state)
        last = state.checkpoint()
        after = values_after(last).join(last.withColumnRenamed("value", "last"), "number")
        state = after.select("number", "value", F.abs(F.col("value") - F.col("last")).alias("change")).checkpoint()
        most, total = state.agg(F.max("change"), F.sum("value")).first()
        if most is None or most <= 0.4 * tolerance:
            return authors.join(state, "number").select("author", (F.col("value") / F.lit(total or 1.0)).alias("influence"), "replies_received")
