"""The highest scores of a factor model, without scoring every pair.

A score is the inner product of a customer's and a product's factors. Pairs
that can't be among a customer's best are ruled out by bounds, so the result
is that of scoring all pairs:

1. products are put into blocks by the length of their factors, longest first;
2. each customer is scored with the first block, which gives a score to beat;
3. the factors of every other block lie in a box, and no score in it exceeds
   that of the box's best corner. Only blocks whose corner beats the
   customer's score are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.ranking import running_total
from ordermart.functions.storage import stored

# Customers that are scored with one block in one call.
PACK = 5_000


def _matrix(features: pd.Series) -> np.ndarray:
    return np.stack(features.to_numpy()).astype(np.float64)


def _boxes(products: DataFrame, axes: np.ndarray) -> list:
    """(block, low, high) of all blocks but the first: the range of their factors along ``axes``."""
    def box(block: pd.DataFrame) -> pd.DataFrame:
        turned = _matrix(block["features"]) @ axes
        return pd.DataFrame({"block": block["block"].iloc[:1], "low": [turned.min(0)], "high": [turned.max(0)]})

    others = products.where("block > 0").select("block", "features")
    return others.groupBy("block").applyInPandas(box, "block long, low array<double>, high array<double>").collect()


def best_new_scores(users: DataFrame, items: DataFrame, bought: DataFrame, top_n: int, block: int = 1024) -> DataFrame:
    """(user, item, score, rank) of each user's ``top_n`` best items that
    ``bought`` (user, item) doesn't have; fewer only if fewer remain.

    ``users`` and ``items`` hold ``id`` and ``features``, as ALS gives them.
    The driver gets the first block and one box per further block."""
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    order = [F.desc("length"), F.asc("id")]
    products = running_total(items.withColumn("length", length), order, "length").select(
        F.col("id").alias("item"), "features", F.floor((F.col("position") - 1) / block).alias("block"),
        ((F.col("position") - 1) % block).cast("int").alias("place"))
    products = stored(products)
    first = products.where("block = 0").orderBy("place").toPandas()
    if first.empty:
        return users.select(F.col("id").alias("user"), F.lit(0).alias("item"), F.lit(0.0).alias("score"), F.lit(1).alias("rank")).limit(0)
    ids, head = first["item"].to_numpy(), _matrix(first["features"])
    axes = np.linalg.eigh(head.T @ head)[1]
    boxes = _boxes(products, axes)
    blocks = np.array([b.block for b in boxes], dtype=np.int64)
    low, high = (np.array([b[side] for b in boxes]).reshape(len(boxes), len(axes)) for side in ("low", "high"))

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Scores with the first block, and the blocks that may hold better ones."""
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.iloc[at:at + 2_000]
                factors = _matrix(part["features"])
                scores = factors @ head.T
                for row, places in enumerate(part["owned"]):
                    if places is not None:
                        scores[row, places] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
                found = np.take_along_axis(scores, best, axis=1)
                least = found[:, -1] if len(ids) >= top_n else np.full(len(part), -np.inf)
                further = [[]] * len(part)
                if boxes:
                    turned = factors @ axes
                    most = np.maximum(turned, 0) @ high.T + np.minimum(turned, 0) @ low.T
                    further = [blocks[row] for row in most + 1e-12 * np.abs(most) > least[:, None]]
                yield pd.DataFrame({"user": part["user"], "features": part["features"], "least": least, "items": list(ids[best]),
                                    "scores": list(found), "blocks": further})

    places = F.broadcast(products.where("block = 0").select("item", "place"))
    owned = bought.join(places, "item").groupBy("user").agg(F.collect_list("place").alias("owned"))
    started = stored(users.withColumnRenamed("id", "user").join(owned, "user", "left").mapInPandas(
        start, "user int, features array<float>, least double, items array<int>, scores array<double>, blocks array<long>"))
    scored = started.select("user", F.inline(F.arrays_zip(F.col("items").alias("item"), F.col("scores").alias("score")))).where(
        F.col("score") > F.lit(float("-inf")))
    if boxes:
        scored = scored.unionByName(_better(started, products).join(bought, ["user", "item"], "left_anti"))
    best_first = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_n)


def _better(started: DataFrame, products: DataFrame) -> DataFrame:
    """(user, item, score) of the items in each user's ``blocks`` that score above its ``least``."""
    def score(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        scores = _matrix(users["features"]) @ _matrix(items["features"]).T
        row, column = np.nonzero(scores > users["least"].to_numpy()[:, None])
        return pd.DataFrame({"user": users["user"].to_numpy()[row], "item": items["item"].to_numpy()[column], "score": scores[row, column]})

    wanted = started.select("user", "features", "least", F.explode("blocks").alias("block"))
    packs = stored(wanted.groupBy("block").agg(F.ceil(F.count("*") / PACK).alias("packs")))
    users = wanted.join(F.broadcast(packs), "block").withColumn("pack", F.pmod(F.xxhash64("user"), "packs"))
    numbers = packs.select("block", F.sequence(F.lit(0).cast("long"), F.col("packs") - 1).alias("numbers"))
    items = products.join(F.broadcast(numbers), "block").withColumn("pack", F.explode("numbers"))
    return users.groupBy("block", "pack").cogroup(items.groupBy("block", "pack")).applyInPandas(score, "user int, item int, score double")
