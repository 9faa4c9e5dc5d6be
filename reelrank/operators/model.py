"""ALS matrix factorisation: presets, training, scoring and top-N lists.

Training is MLlib's blocked ALS (explicit feedback, non-negative factors,
cold-start rows dropped). Ratings enter as (user_id int, movie_id, rating);
MLlib needs 32-bit ids, which the cleaning step guarantees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructField, StructType

from reelrank.operators.shortlists import Shortlists
from reelrank.session import ensure_checkpoint_dir
from reelrank.sources.writers import latest_version_path, mark_committed, new_version_path

# Blocks that users and movies are dealt over when a job names no other number.
# The start values depend on it, so it never follows the cores or the data's size;
# a log of billions of ratings wants more, set in the preset.
BLOCKS = 10
# Users and movies in a block. Each block travels once for every block that it meets,
# so large ones keep the traffic small: 10 MB of features at rank 20.
USERS_AT_ONCE, MOVIES_AT_ONCE = 16_384, 131_072
# Blocks of users at least when single pairs are scored, of which a user has many.
LEAST_BLOCKS = 12
# Users and movies of a block whose scores are in memory together: 4 MB.
SCORED_AT_ONCE, OFFERED_AT_ONCE = 256, 4096


@dataclass(frozen=True)
class AlsPreset:
    """Hyper-parameters of one ALS fit."""

    rank: int
    max_iter: int
    reg_param: float
    seed: int = 432
    blocks: int = BLOCKS


# Presets of the recommender: the offline experiment's final model, the
# serving model retrained on feedback, and the onboarding model.
FINAL = AlsPreset(rank=20, max_iter=8, reg_param=0.14)
SERVING = AlsPreset(rank=20, max_iter=8, reg_param=0.14)
ONBOARDING = AlsPreset(rank=10, max_iter=50, reg_param=0.15)

# Tuning grid: 5 ranks x 4 regularisations x 3 iteration counts = 60.
GRID_RANKS = (5, 10, 12, 15, 20)
GRID_REG_PARAMS = (0.10, 0.12, 0.14, 0.16)
GRID_MAX_ITERS = (4, 6, 8)


def als_estimator(preset: AlsPreset) -> ALS:
    """An unfitted MLlib ALS configured from a preset."""
    als = ALS(rank=preset.rank, maxIter=preset.max_iter, regParam=preset.reg_param,
              userCol="user_id", itemCol="movie_id", ratingCol="rating",
              nonnegative=True, implicitPrefs=False, coldStartStrategy="drop",
              checkpointInterval=10, seed=preset.seed)
    return als.setNumUserBlocks(preset.blocks).setNumItemBlocks(preset.blocks)


def als_input(ratings: DataFrame) -> DataFrame:
    """Ratings typed for MLlib: int ids and a float rating."""
    return ratings.select(F.col("user_id").cast("int").alias("user_id"),
                          F.col("movie_id").cast("int").alias("movie_id"),
                          F.col("rating").cast("float").alias("rating"))


def train_als(ratings: DataFrame, preset: AlsPreset) -> ALSModel:
    """Fit ALS on (user_id, movie_id, rating) rows.

    The input is persisted while the iterations read it, and lineage is cut
    by checkpoints in the shared folder every 10 iterations.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    data = als_input(ratings).persist()
    try:
        return als_estimator(preset).fit(data)
    finally:
        data.unpersist()


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score (user_id, movie_id) rows; rows with an unseen user or movie drop.

    Rows and packed features meet in blocks of users and movies, so rows travel once
    and never carry features of their own.
    """
    pairs = pairs.withColumn("movie_id", F.col("movie_id").cast("bigint"))
    user_blocks = max(LEAST_BLOCKS, 1 + model.userFactors.count() // USERS_AT_ONCE)
    movie_blocks = 1 + model.itemFactors.count() // MOVIES_AT_ONCE
    users = _packed(_by_long_id(model.userFactors), user_blocks, "user_block", movie_blocks, "movie_block")
    movies = _packed(_by_long_id(model.itemFactors), movie_blocks, "movie_block", user_blocks, "user_block")
    features = users.withColumn("of_users", F.lit(True)).unionByName(movies.withColumn("of_users", F.lit(False)))
    block = lambda c, n: F.pmod(F.xxhash64(F.col(c).cast("bigint")), F.lit(n))
    dealt = pairs.where("user_id IS NOT NULL AND movie_id IS NOT NULL").select(
        "*", block("user_id", user_blocks).alias("user_block"), block("movie_id", movie_blocks).alias("movie_block"))
    meet, names = ["user_block", "movie_block"], pairs.columns
    schema = StructType([*pairs.schema.fields, StructField("prediction", FloatType())])
    return dealt.groupBy(*meet).cogroup(features.groupBy(*meet)).applyInArrow(lambda p, f: _scored(p.select(names), f), schema)


def _by_long_id(factors: DataFrame) -> DataFrame:
    return factors.select(F.col("id").cast("bigint").alias("id"), "features")


def _scored(pairs: pa.Table, features: pa.Table) -> pa.Table:
    """Those of ``pairs`` whose user and movie have features, with their product."""
    sides = {side: _unpacked(rows) for side, rows in features.to_pandas().groupby("of_users")}
    if len(sides) < 2:
        return pairs.slice(0, 0).append_column("prediction", pa.array([], pa.float32()))
    places, known = [], np.ones(pairs.num_rows, bool)
    for column, (ids, _) in (("user_id", sides[True]), ("movie_id", sides[False])):
        wanted = pairs[column].to_numpy()
        place = np.searchsorted(ids, wanted).clip(max=len(ids) - 1)
        known &= ids[place] == wanted
        places.append(place)
    user, movie = (place[known] for place in places)
    score = np.zeros(len(user), np.float32)
    for mine, theirs in zip(sides[True][1].astype(np.float32).T, sides[False][1].astype(np.float32).T, strict=True):
        score += mine[user] * theirs[movie]
    return pairs.filter(pa.array(known)).append_column("prediction", pa.array(score))


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One-row RMSE over the scored rows (NULL when there are none)."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                           F.count(F.lit(1)).alias("n_scored"))


def top_movies(model: ALSModel, users: DataFrame, k: int, candidates: DataFrame | None = None,
               excluded: DataFrame | None = None) -> DataFrame:
    """Each user's ``k`` best movies: user_id, rank, movie_id and score.

    Ordered by score descending, then movie_id. Only ``candidates`` (movie_id)
    take part, if given, and never a user's own ``excluded`` (user_id, movie_id).
    Users the model doesn't know get no rows. Users and movies are packed into
    blocks, a row each; every pair of blocks is scored in one task and leaves k rows
    for each user, so neither long histories nor tied scores lengthen a list.
    """
    known = model.userFactors.select(F.col("id").cast("bigint").alias("user_id"), "features")
    wanted = known.join(users.select(F.col("user_id").cast("bigint").alias("user_id")).distinct(), "user_id", "left_semi")
    return top_by_factors(model, wanted, 1 + model.userFactors.count() // USERS_AT_ONCE, k, candidates, excluded)


def top_by_factors(model: ALSModel, wanted: DataFrame, user_blocks: int, k: int, candidates: DataFrame | None = None,
                   excluded: DataFrame | None = None) -> DataFrame:
    """``top_movies`` for users with features of their own (user_id, features), which
    are dealt over ``user_blocks`` blocks."""
    movies = model.itemFactors.select(F.col("id").cast("bigint").alias("movie_id"), "features")
    if candidates is not None:
        movies = movies.join(candidates.select("movie_id").distinct(), "movie_id", "left_semi")
    movie_blocks = 1 + model.itemFactors.count() // MOVIES_AT_ONCE
    pair = ["user_block", "movie_block"]
    tasks = _packed(wanted.withColumnRenamed("user_id", "id"), user_blocks, "user_block", movie_blocks, "movie_block")
    offers = _packed(movies.withColumnRenamed("movie_id", "id"), movie_blocks, "movie_block", user_blocks, "user_block")
    if excluded is not None:
        own = F.struct(F.col("user_id").cast("bigint").alias("user_id"), "movie_id")
        barred = (excluded.select(F.col("user_id").cast("bigint").alias("user_id"), "movie_id")
                  .select(F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).alias("user_block"),
                          F.pmod(F.xxhash64("movie_id"), F.lit(movie_blocks)).alias("movie_block"), own.alias("own"))
                  .groupBy(*pair).agg(F.collect_list("own").alias("own")))
        tasks = tasks.join(barred.select(*pair, F.col("own.user_id").alias("by"), F.col("own.movie_id").alias("barred")), pair, "left")
    best = (tasks.groupBy(*pair).cogroup(offers.groupBy(*pair))
            .applyInPandas(lambda u, m: _best_of_blocks(u, m, k), "user_id bigint, movie_id bigint, score float"))
    by_score = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("movie_id"))
    return (best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("user_id", "rank", "movie_id", "score"))


def new_user_features(model: ALSModel, ratings: DataFrame, reg_param: float) -> DataFrame:
    """Features for users whom the model need not know, from their own ratings: user_id,
    features and n_ratings.

    They are the non-negative features that the model's training would give each user
    with all movies held fixed. Ratings of unknown movies don't count, and users
    without others get no row.
    """
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("movie_id"), "features")
    rated = ratings.select("user_id", "movie_id", "rating").distinct().join(items, "movie_id")
    packed = rated.groupBy("user_id").agg(F.collect_list(F.struct("rating", "features")).alias("rows"))
    rank = model.rank

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            square, target = np.zeros((len(batch), rank, rank)), np.zeros((len(batch), rank))
            for i, (values, features) in enumerate(zip(batch["ratings"], batch["features"], strict=True)):
                matrix = np.asarray(features, np.float64).reshape(-1, rank)
                square[i] = matrix.T @ matrix + reg_param * len(matrix) * np.eye(rank)
                target[i] = matrix.T @ np.asarray(values, np.float64)
            found, change = np.zeros_like(target), np.inf
            while change > 1e-12:  # one feature at a time; each step lowers the error
                before = found.copy()
                for j in range(rank):
                    rest = target[:, j] - (square[:, j] * found).sum(axis=1) + square[:, j, j] * found[:, j]
                    found[:, j] = np.maximum(rest / square[:, j, j], 0)
                change = np.abs(found - before).max(initial=0)
            yield pd.DataFrame({"user_id": batch["user_id"], "features": list(found), "n_ratings": [len(v) for v in batch["ratings"]]})

    return packed.select(F.col("user_id").cast("bigint").alias("user_id"), F.col("rows.rating").alias("ratings"), F.flatten("rows.features").alias("features")) \
        .mapInPandas(solve, "user_id bigint, features array<double>, n_ratings bigint")


def _packed(factors: DataFrame, blocks: int, name: str, others: int, other: str) -> DataFrame:
    """Blocks of ``factors`` (id, features) as one row each, once for every block that they meet."""
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(name)
    rows = factors.groupBy(block).agg(F.array_sort(F.collect_list(F.struct("id", "features"))).alias("rows"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other)
    return rows.select(name, F.col("rows.id").alias("ids"), F.flatten("rows.features").alias("features"), every)


def _best_of_blocks(users: pd.DataFrame, movies: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best movies of a block for each user of another.

    Movies come longest features first. No score exceeds the product of both lengths,
    so a user is done once that is below the k-th best score. Quick scores in single
    precision find the few movies that can enter a list, and those are scored exactly.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
    if len(users) and len(movies):
        (user_ids, factors), (movie_ids, offers) = (_unpacked(side) for side in (users, movies))
        lengths = np.linalg.norm(offers, axis=1)
        order = np.argsort(-lengths, kind="stable")
        offers, lengths, offered = offers[order], lengths[order], movie_ids[order]
        quick = offers.astype(np.float32)
        error = (offers.shape[1] + 2) * np.finfo(np.float32).eps  # of quick scores, as a share of both lengths
        barred = _barred_cells(users, user_ids, movie_ids, order)
        for start in range(0, len(user_ids), SCORED_AT_ONCE):
            some = factors[start:start + SCORED_AT_ONCE]
            reach = np.linalg.norm(some, axis=1)
            best = Shortlists(len(some), k)
            for first in range(0, len(offers), OFFERED_AT_ONCE):
                slack = error * reach * lengths[first]
                open_ = np.flatnonzero(reach * lengths[first] + slack >= best.least)
                if not len(open_):
                    break
                part = slice(first, first + OFFERED_AT_ONCE)
                scores = np.full((len(some), len(quick[part])), -np.inf, np.float32)
                scores[open_] = some[open_].astype(np.float32) @ quick[part].T
                out = barred[slice(*np.searchsorted(barred["cell"], [_cell(start, first), _cell(start, first) + 1]))]
                scores[out["user"] - start, out["place"] - first] = -np.inf
                user, movie = best.candidates(scores, 2 * slack)
                # Summed factor by factor, so that equal movies get equal scores.
                exact = np.zeros(len(user))
                for mine, theirs in zip(some.T, offers[part].T, strict=True):
                    exact += mine[user] * theirs[movie]
                best.add(user, offered[part][movie], exact.astype(np.float32))
            found.append((user_ids[start + best.rows], best.ids, best.scores))
    return pd.DataFrame({name: np.concatenate(c) for name, c in zip(["user_id", "movie_id", "score"], zip(*found), strict=True)})


def _unpacked(side: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block and their features, a row each."""
    ids = side["ids"].iloc[0]
    return ids, side["features"].iloc[0].astype(np.float64).reshape(len(ids), -1)


def _cell(user, place):
    """Number of the part of a block's scores that holds a user and a movie's place."""
    return user // SCORED_AT_ONCE * (1 << 32) + place // OFFERED_AT_ONCE


def _barred_cells(users: pd.DataFrame, user_ids: np.ndarray, movie_ids: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Places of the excluded pairs among the scores, sorted by the part that holds them."""
    kinds = [("cell", np.int64), ("user", np.int64), ("place", np.int64)]
    by, barred = (users[c].iloc[0] if c in users else None for c in ("by", "barred"))
    if by is None:
        return np.empty(0, kinds)
    row, column = np.searchsorted(user_ids, by), np.searchsorted(movie_ids, barred)
    met = (user_ids[row.clip(max=len(user_ids) - 1)] == by) & (movie_ids[column.clip(max=len(movie_ids) - 1)] == barred)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    row, column = row[met], place[column[met]]
    cell = _cell(row, column)
    by_cell = np.argsort(cell, kind="stable")
    cells = np.empty(len(cell), kinds)
    cells["cell"], cells["user"], cells["place"] = cell[by_cell], row[by_cell], column[by_cell]
    return cells


def as_lists(ranked: DataFrame) -> DataFrame:
    """One row for each user of ``top_movies``: user_id and its recommendations in order."""
    entry = F.struct("rank", F.col("movie_id").cast("int").alias("movie_id"), "score")
    lists = ranked.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("ranked"))
    return lists.select(F.col("user_id").cast("int").alias("user_id"), F.transform(
        "ranked", lambda r: F.struct(r["movie_id"].alias("movie_id"), r["score"].alias("score"))).alias("recommendations"))


def recommend_all(model: ALSModel, k: int) -> DataFrame:
    """Top-k lists for every trained user: (user_id, recommendations).

    Movies a user has rated may appear and scores are not clipped.
    """
    return recommend_for(model, model.userFactors.select(F.col("id").alias("user_id")), k)


def recommend_for(model: ALSModel, users: DataFrame, k: int) -> DataFrame:
    """Top-k lists for the given users; users the model never saw get none."""
    return as_lists(top_movies(model, users, k))


def recommend_unseen(model: ALSModel, users: DataFrame, candidates: DataFrame, rated: DataFrame,
                     movies: DataFrame, k: int) -> DataFrame:
    """Top k of the ``candidates`` in ``movies`` that each user has not rated."""
    titles = movies.select("movie_id", "title")
    ranked = top_movies(model, users, k, candidates.join(titles, "movie_id", "left_semi"), rated)
    return ranked.join(titles, "movie_id").select(F.col("user_id").cast("int").alias("user_id"), "rank", "movie_id", "title", "score")


def flatten_lists(lists: DataFrame) -> DataFrame:
    """One row per list entry: user_id, rank (1-based), movie_id, score."""
    return lists.select("user_id", F.posexplode("recommendations").alias("pos", "r")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.movie_id").cast("bigint").alias("movie_id"), F.col("r.score").alias("score"))


def newest_lists(published: DataFrame) -> DataFrame:
    """Each user's newest published list: the one with the greatest list_id."""
    newest = published.groupBy("user_id").agg(F.max("list_id").alias("list_id"))
    return published.join(newest, ["user_id", "list_id"], "left_semi")


def titled(flat: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach titles; entries whose movie is not catalogued drop, ranks stay."""
    return flat.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "score")


def factor_table(model: ALSModel) -> DataFrame:
    """User and movie factors as rows (kind, id, features)."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint").alias("id"),
                                     "features")
    items = model.itemFactors.select(F.lit("movie").alias("kind"), F.col("id").cast("bigint").alias("id"),
                                     "features")
    return users.unionByName(items)


def save_model(model: ALSModel, path: str) -> str:
    """Save as the newest version below ``path``, which ``load_model`` reads."""
    spark = model.userFactors.sparkSession
    target = new_version_path(spark, path)
    model.save(target)
    mark_committed(spark, target)
    return path


def load_model(path: str) -> ALSModel:
    """The newest model that ``save_model`` has written below ``path``."""
    found = latest_version_path(SparkSession.active(), path)
    if found is None:
        raise FileNotFoundError(f"no model is saved below {path}")
    return ALSModel.load(found)
