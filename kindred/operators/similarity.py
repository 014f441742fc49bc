"""Item-by-item sums over co-rating users, computed without hot groups.

A self-join of the ratings on the user makes every pair of the user's items. One very
active user would put all of their pairs in one task, so each user's items are split
into chunks of at most ``chunk_size`` items by a hash of the item, and the join key
includes the two chunk numbers: a task then sees at most ``chunk_size^2`` pairs of one
user. Pair sums are aggregated with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.session import checkpoint_root

DEFAULT_CHUNK = 1024

#: Tables of single items are sent to every task up to this many rows; larger ones are joined by a shuffle.
BROADCAST_ITEMS = 100_000


def sent_if_few(items: DataFrame) -> DataFrame:
    """``items``, marked to be sent to every task if they are few, so that joining them doesn't move the other table.

    They are counted, so they should be stored or cached.
    """
    return F.broadcast(items) if items.count() <= BROADCAST_ITEMS else items


def corated_pair_sums(
    entries: DataFrame,
    *,
    value: str = "x",
    item: str = "movie_id",
    user: str = "user_id",
    groups: Sequence[str] = (),
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Per unordered item pair (a < b) sharing at least one user (within ``groups``):

    ``n_shared``, ``dot`` = sum x_a x_b, ``sa`` = sum x_a^2, ``sb`` = sum x_b^2 and
    ``dd`` = sum (x_a - x_b)^2, each over the shared users.
    """
    keys = [user, *groups]
    per_user = entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
    chunked = entries.join(per_user, keys).withColumn(
        "_nch", F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(chunk_size))).cast("int")
    ).withColumn("_ch", F.pmod(F.xxhash64(F.col(item)), F.col("_nch")).cast("int"))
    partners = F.explode(F.sequence(F.lit(0), F.col("_nch") - 1))
    left = chunked.select(*keys, F.col("_ch").alias("_ca"), partners.alias("_cb"),
                          F.col(item).alias("a"), F.col(value).alias("xa"))
    right = chunked.select(*keys, F.col("_ch").alias("_cb"), partners.alias("_ca"),
                           F.col(item).alias("b"), F.col(value).alias("xb"))
    pairs = left.join(right, [*keys, "_ca", "_cb"]).where(F.col("a") < F.col("b"))
    diff = F.col("xa") - F.col("xb")
    return pairs.groupBy(*groups, "a", "b").agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.sum(F.col("xa") * F.col("xb")).alias("dot"),
        F.sum(F.col("xa") * F.col("xa")).alias("sa"),
        F.sum(F.col("xb") * F.col("xb")).alias("sb"),
        F.sum(diff * diff).alias("dd"),
    )


def items_with_near_ones(
    entries: DataFrame, max_distance: float, *, value: str = "x", item: str = "movie_id", user: str = "user_id"
) -> DataFrame:
    """Items that may be closer than ``max_distance`` to another one; no item that is closer is left out.

    All items take their users in the same order, those with the fewest items first, until their
    cells hold ``max_distance^2`` of the item's squared norm. Two items that share none of these
    first users are at least that far apart, and so are two whose norms differ that much. So each
    user's items are put in order of their norms and compared with the next ones only; no pairs
    are formed. Items that share no user are ``sqrt(q_a + q_b)`` apart, which the least norm decides.
    An item that users without other items already hold apart has nobody to be compared with.
    """
    checkpoint_root(entries.sparkSession)
    reach = float(max_distance) * (1 + 1e-9)  # rounding mustn't lose an item
    sized = entries.join(entries.groupBy(user).agg(F.count(F.lit(1)).alias("_k")), user)
    held = sized.groupBy(item, "_k").agg(F.sum(F.col(value) * F.col(value)).alias("_m"))
    running = F.sum("_m").over(Window.partitionBy(item).orderBy("_k"))
    first = held.withColumn("_run", running).groupBy(item).agg(
        F.max("_run").alias("_q"), F.min(F.when(F.col("_run") >= reach * reach, F.col("_k"))).alias("_last")
    ).checkpoint()
    least = first.orderBy("_q", item).select(item, "_q").limit(2).collect()
    if len(least) < 2:
        return first.select(item).limit(0)
    other = F.when(F.col(item) == least[0][0], F.lit(least[1][1])).otherwise(F.lit(least[0][1]))
    apart = first.where(F.col("_q") + other < reach * reach).select(item)
    open_items = sent_if_few(first.where("_last is null or _last > 1"))
    cells = sized.where("_k > 1").join(open_items, item).where("_last is null or _k <= _last").select(user, item, F.sqrt("_q").alias("_norm"))
    by_norm = Window.partitionBy(user).orderBy("_norm")
    gap = F.least(F.col("_norm") - F.lag("_norm").over(by_norm), F.lead("_norm").over(by_norm) - F.col("_norm"))
    return cells.withColumn("_gap", gap).where(F.col("_gap") < reach).select(item).union(apart).distinct()


def movie_norms(ratings: DataFrame) -> DataFrame:
    """(movie_id, n, norm2, norm): count and Euclidean norm of each movie's raw ratings."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating") * F.col("rating")).alias("norm2"),
    ).withColumn("norm", F.sqrt("norm2"))


def pair_dots(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """dot(i, j) = sum over users of r(u, i) r(u, j) for the given pairs ``(i, j)``.

    Work follows the less-rated movie of each pair: its raters are looked up in the
    other movie by the unique (user_id, movie_id) key. A pair with no shared rater gets
    0; a self-pair gets the squared norm.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    wanted = pairs.select("i", "j").distinct()
    sized = (
        wanted.join(counts.select(F.col("movie_id").alias("i"), F.col("n").alias("ni")), "i")
        .join(counts.select(F.col("movie_id").alias("j"), F.col("n").alias("nj")), "j")
    )
    i_leads = (F.col("ni") < F.col("nj")) | ((F.col("ni") == F.col("nj")) & (F.col("i") <= F.col("j")))
    routed = sized.select(
        "i", "j",
        F.when(i_leads, F.col("i")).otherwise(F.col("j")).alias("lead"),
        F.when(i_leads, F.col("j")).otherwise(F.col("i")).alias("other"),
    )
    lead_rows = ratings.select(F.col("movie_id").alias("lead"), "user_id", F.col("rating").alias("r_lead"))
    other_rows = ratings.select(F.col("movie_id").alias("other"), "user_id", F.col("rating").alias("r_other"))
    dots = (
        routed.join(lead_rows, "lead")
        .join(other_rows, ["other", "user_id"])
        .groupBy("i", "j")
        .agg(F.sum(F.col("r_lead") * F.col("r_other")).alias("dot"))
    )
    return wanted.join(dots, ["i", "j"], "left").select("i", "j", F.coalesce("dot", F.lit(0.0)).alias("dot"))
