"""The app's feedback loop: rating events, the rating store, users.

The rating store holds one rating per (user_id, movie_id). Events apply in
seq order: ``add`` sets a pair (inserting it), ``update`` sets it only when
present; invalid events change nothing. Because a pair, once present, never
leaves the store, the final store does not depend on the order in which
events arrive:

* a pair is present when it was in the base store or has a valid add;
* its rating is that of its highest-seq valid event (every event after the
  first add applies, and the highest seq is never before it), else the base.

So the store is a keyed aggregate (min add seq, max-seq rating) merged with
the base: partial aggregation, one shuffle on the pair, no ordering needed.
Only the per-event labels (``classify_rating_changes``) need the order, via
a window over each pair's own events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.events import parse_payload, payload_movie_id, payload_rating
from reelrank.operators.ordinal import rank_within_groups, with_ordinal
from reelrank.session import ensure_checkpoint_dir

PAIR = ["user_id", "movie_id"]
MIN_RATINGS = 5


def typed_events(raw: DataFrame) -> DataFrame:
    """Every row of the raw feed typed, with its payload and ``valid`` for applicable events.

    valid = a user, op add or update, and a parsed movie and rating.
    """
    parsed = raw.withColumn("_v", parse_payload("payload"))
    # The typed fields come out of a generator over the parsed payload. A
    # filter on them (``valid``) cannot be pushed below a generator, so it is
    # never rewritten into a condition that re-parses the JSON many times
    # per row; each row is parsed exactly once.
    fields = F.inline(F.array(F.struct(payload_movie_id(F.col("_v")).alias("movie_id"),
                                       payload_rating(F.col("_v")).alias("rating"))))
    typed = parsed.select("seq", "user_id", "op", fields, "event_ts", "payload")
    valid = (F.col("user_id").isNotNull() & F.col("op").isin("add", "update")
             & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_rating_events(raw: DataFrame) -> DataFrame:
    """``typed_events``, one row per distinct seq.

    Redelivered copies share a seq and are identical, so they type
    identically: each row is parsed where it lies and the compact typed rows
    (not the payload text) are deduplicated, a hash aggregate that collapses
    copies map-side before the shuffle.
    """
    return typed_events(raw).drop("payload").distinct()


def valid_events(parsed: DataFrame) -> DataFrame:
    """The applicable events only, with the columns the store needs."""
    return parsed.where("valid").select("seq", "user_id", "op", "movie_id", "rating")


def base_store(app_ratings: DataFrame) -> DataFrame:
    """The stored ratings, one row per pair with its largest stored rating."""
    return (app_ratings.groupBy(*PAIR)
            .agg(F.max("rating").cast("float").alias("rating")))


def pair_event_summary(events: DataFrame) -> DataFrame:
    """Per pair: lowest add seq, highest seq and that event's rating.

    This is the whole per-pair state of the store; two summaries merge by
    min/max, so batches, replays and arrival order do not matter.
    """
    return events.groupBy(*PAIR).agg(
        F.min(F.when(F.col("op") == "add", F.col("seq"))).alias("first_add_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("rating", "seq").alias("last_rating"))


def initial_state(base: DataFrame) -> DataFrame:
    """Pair state before any event: the base store's pairs."""
    return base.select(*PAIR, F.lit(True).alias("in_base"), F.col("rating").alias("base_rating"),
                       F.lit(None).cast("bigint").alias("first_add_seq"),
                       F.lit(None).cast("bigint").alias("last_seq"),
                       F.lit(None).cast("float").alias("last_rating"))


def merge_state(state: DataFrame, summary: DataFrame) -> DataFrame:
    """Fold a pair summary of new events into the pair state.

    min/max merges are idempotent and commutative: replaying a batch or
    receiving events out of order leaves the same state.
    """
    s = summary.select(*PAIR, F.col("first_add_seq").alias("n_add"), F.col("last_seq").alias("n_seq"),
                       F.col("last_rating").alias("n_rating"))
    j = state.join(s, PAIR, "full")
    newer = F.col("n_seq").isNotNull() & (F.col("last_seq").isNull() | (F.col("n_seq") > F.col("last_seq")))
    return j.select(
        *PAIR,
        F.coalesce("in_base", F.lit(False)).alias("in_base"),
        "base_rating",
        F.least("first_add_seq", "n_add").alias("first_add_seq"),
        F.greatest("last_seq", "n_seq").alias("last_seq"),
        F.when(newer, F.col("n_rating")).otherwise(F.col("last_rating")).cast("float").alias("last_rating"))


def merge_batch_into_state(state: DataFrame, summary: DataFrame) -> DataFrame:
    """``merge_state`` for a small batch against a large state.

    Pairs the batch does not touch pass through unchanged; only the touched
    pairs are joined and merged. The batch's pair keys are the small side of
    both splitting joins, so Spark can broadcast them (its size threshold
    decides) and the large state is not reshuffled each micro-batch.
    """
    keys = summary.select(*PAIR)
    untouched = state.join(keys, PAIR, "left_anti")
    touched = state.join(keys, PAIR, "left_semi")
    return untouched.unionByName(merge_state(touched, summary))


def store_from_state(state: DataFrame) -> DataFrame:
    """The rating store a pair state describes: present pairs, current rating."""
    present = F.col("in_base") | F.col("first_add_seq").isNotNull()
    return state.where(present).select(
        *PAIR, F.coalesce("last_rating", "base_rating").cast("float").alias("rating"))


def state_after(app_ratings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Pair state after every valid event of ``parsed``."""
    return merge_state(initial_state(base_store(app_ratings)), pair_event_summary(valid_events(parsed)))


def apply_events(app_ratings: DataFrame, parsed: DataFrame) -> DataFrame:
    """The store after applying every valid event in seq order."""
    return store_from_state(state_after(app_ratings, parsed))


# Width, in seq numbers, of the chunks a pair's events are split into when
# they are ordered. Chunks bound the work of one task even when one pair
# holds a large share of all events.
CHUNK_SEQS = 1 << 20


def classify_rating_changes(app_ratings: DataFrame, parsed: DataFrame,
                            chunk_seqs: int = CHUNK_SEQS) -> DataFrame:
    """Label each valid event against the store left by all earlier seqs.

    insert: absent and add; miss: absent and update; change: present with
    another rating; same: present with an equal rating.

    Before event e, the pair is present when it is in the base store or an
    add came earlier; and once present, every event applies, so the value e
    meets is the rating of the pair's previous event (or the base rating when
    there is none). Both are prefix facts, computed in two levels so no pair
    is ever ordered in a single task: within chunks of ``chunk_seqs``
    consecutive seqs (a window over (pair, chunk)), and across chunks from a
    small per-(pair, chunk) summary carried forward by a window over the
    chunks.
    """
    chunk_keys = [*PAIR, "chunk"]
    ensure_checkpoint_dir(parsed.sparkSession)
    # The typed events feed both levels; checkpointing these compact rows to
    # the shared folder parses and dedupes the raw feed only once.
    ev = (valid_events(parsed).withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_seqs)))
          .checkpoint(eager=True))
    in_chunk = Window.partitionBy(*chunk_keys).orderBy("seq")
    earlier_in_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    ev = (ev.withColumn("prev_local", F.lag("rating").over(in_chunk))
          .withColumn("add_local", F.max((F.col("op") == "add").cast("int")).over(earlier_in_chunk)))
    chunks = ev.groupBy(*chunk_keys).agg(
        F.max_by("rating", "seq").alias("chunk_last"),
        F.max((F.col("op") == "add").cast("int")).alias("chunk_add"))
    by_chunk = Window.partitionBy(*PAIR).orderBy("chunk")
    carry = chunks.select(
        *chunk_keys,
        F.lag("chunk_last").over(by_chunk).alias("prev_carry"),
        F.max("chunk_add").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("add_carry"))
    base = base_store(app_ratings).select(*PAIR, F.lit(True).alias("in_base"),
                                          F.col("rating").alias("base_rating"))
    # Every (pair, chunk) of ``ev`` has its carry row, so an inner join loses nothing.
    joined = ev.join(carry, chunk_keys).join(base, PAIR, "left")
    present_before = (F.coalesce("in_base", F.lit(False))
                      | (F.coalesce("add_local", F.lit(0)) == 1)
                      | (F.coalesce("add_carry", F.lit(0)) == 1))
    prev_rating = F.coalesce("prev_local", "prev_carry", "base_rating")
    kind = (F.when(~present_before & (F.col("op") == "add"), "insert")
            .when(~present_before, "miss")
            .when(prev_rating != F.col("rating"), "change")
            .otherwise("same"))
    return joined.select("seq", "user_id", "movie_id", "rating", kind.alias("kind"))


def _latest_event_per_pair(parsed: DataFrame) -> DataFrame:
    return (valid_events(parsed).groupBy(*PAIR)
            .agg(F.max_by("rating", "seq").alias("event_rating")))


def upsert_ratings(app_ratings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merge a batch: per pair the highest-seq event wins, op ignored.

    New pairs are inserted, existing ones overwritten, others keep their
    value. Applying the same batch twice gives the same store.
    """
    merged = base_store(app_ratings).join(_latest_event_per_pair(parsed), PAIR, "full")
    return merged.select(*PAIR, F.coalesce("event_rating", "rating").cast("float").alias("rating"))


def update_ratings(app_ratings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Overwrite existing pairs only; events for absent pairs do nothing."""
    merged = base_store(app_ratings).join(_latest_event_per_pair(parsed), PAIR, "left")
    return merged.select(*PAIR, F.coalesce("event_rating", "rating").cast("float").alias("rating"))


def append_ratings(ratings: DataFrame, batch: DataFrame) -> DataFrame:
    """UNION ALL of two rating tables by column name (repeats kept)."""
    return ratings.unionByName(batch.select(*ratings.columns))


def user_history(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """The given users' rated movies with titles, best first (rank 1-based).

    Rank orders by rating descending, then movie_id; ratings of movies not in
    ``movies`` are left out. Ranks come from ``rank_within_groups``, so a
    user with a very long history is numbered across many tasks.
    """
    rated = (ratings.join(users.select("user_id").distinct(), "user_id", "left_semi")
             .join(movies.select("movie_id", "title"), "movie_id")
             .select("user_id", "movie_id", "title", F.col("rating").cast("float").alias("rating")))
    ranked = rank_within_groups(rated, ["user_id"], [F.desc("rating"), F.asc("movie_id")])
    return ranked.select("user_id", "rank", "movie_id", "title", "rating")


def registered_ids(app_users: DataFrame) -> DataFrame:
    """Distinct non-null user ids of the accounts."""
    return app_users.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def stale_users(app_users: DataFrame, classified: DataFrame) -> DataFrame:
    """Registered users with an insert or change event since the last refresh."""
    changed = (classified.where(F.col("kind").isin("insert", "change"))
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_changes"),
                                       F.max("seq").alias("last_seq")))
    return changed.join(registered_ids(app_users), "user_id", "left_semi")


def onboarding_status(app_users: DataFrame, app_ratings: DataFrame,
                      minimum: int = MIN_RATINGS) -> DataFrame:
    """Per registered user: distinct rated movies, how many are missing, ready."""
    rated = (app_ratings.select(*PAIR).distinct().groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n_rated")))
    joined = registered_ids(app_users).join(rated, "user_id", "left")
    n = F.coalesce("n_rated", F.lit(0)).cast("bigint")
    return joined.select("user_id", n.alias("n_rated"),
                         F.greatest(F.lit(minimum) - n, F.lit(0)).cast("int").alias("missing"),
                         (n >= minimum).alias("ready"))


def elicit_ratings(answers: DataFrame, n: int = MIN_RATINGS) -> DataFrame:
    """Each new user's first n ratings from their onboarding answers.

    Answers go in order of position, answered_at, movie_id; only a movie's
    first answer counts; an answer is a rating when, trimmed, it is one of
    the digits 1..5 (``n`` for not seen, and junk, are skipped).
    """
    first = (answers.groupBy(*PAIR)
             .agg(F.min(F.struct("position", "answered_at", "answer")).alias("a")))
    answer = F.trim(F.col("a.answer"))
    rated = (first.where(answer.isin("1", "2", "3", "4", "5"))
             .select(*PAIR, answer.cast("float").alias("rating"),
                     F.col("a.position").alias("position"),
                     F.col("a.answered_at").alias("answered_at")))
    w = Window.partitionBy("user_id").orderBy("position", "answered_at", "movie_id")
    kept = rated.withColumn("ordinal", F.row_number().over(w)).where(F.col("ordinal") <= n)
    return kept.select("user_id", F.col("ordinal").cast("int").alias("ordinal"), "movie_id",
                       "rating", "position")


def register_users(app_users: DataFrame, signups: DataFrame, floor: int = 999999) -> DataFrame:
    """Accounts plus new sign-up emails with fresh, collision-free ids.

    Emails compare as exact text. New emails, sorted by their UTF-8 bytes,
    get ids m+1, m+2, ... with m = max(largest existing id, floor); the
    numbering is a distributed global ordinal, not a single-task window.
    """
    existing = app_users.select("email", "user_id", F.lit(False).alias("is_new"),
                                F.col("created_at").alias("registered_at"))
    new = (signups.groupBy("email").agg(F.min("signed_at").alias("registered_at"))
           .join(app_users.select("email"), "email", "left_anti"))
    top = app_users.select(F.greatest(F.max("user_id"), F.lit(floor))).scalar()
    numbered = with_ordinal(new, ["email"], "n")
    fresh = numbered.select("email", (F.lit(top) + F.col("n")).cast("bigint").alias("user_id"),
                            F.lit(True).alias("is_new"), "registered_at")
    return existing.unionByName(fresh)


def colliding_user_ids(app_users: DataFrame) -> DataFrame:
    """User ids held by two or more accounts, with their emails sorted."""
    shared = (app_users.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_accounts"))
              .where(F.col("n_accounts") >= 2))
    emails = (app_users.join(shared.select("user_id"), "user_id", "left_semi")
              .groupBy("user_id").agg(F.sort_array(F.collect_list("email")).alias("emails")))
    return shared.join(emails, "user_id")


def onboarding_gate(state: DataFrame, minimum: int = MIN_RATINGS) -> DataFrame:
    """When each user first held ``minimum`` pairs, from the pair state.

    A user's pair count only grows when a pair is inserted, at its first add
    seq. With b base pairs (b < minimum) the gate opens at the
    (minimum - b)-th smallest insert seq among non-base pairs; NULL when the
    base already held enough or the user never gets there. The per-user
    ``row_number() <= minimum`` limit is applied before the shuffle.
    """
    present = F.col("in_base") | F.col("first_add_seq").isNotNull()
    per_user = state.groupBy("user_id").agg(
        F.sum(present.cast("long")).alias("n_rated"),
        F.sum(F.col("in_base").cast("long")).alias("n_base"))
    w = Window.partitionBy("user_id").orderBy("first_add_seq", "movie_id")
    inserts = (state.where(~F.col("in_base") & F.col("first_add_seq").isNotNull())
               .withColumn("k", F.row_number().over(w)).where(F.col("k") <= minimum))
    gate = (inserts.join(per_user.select("user_id", "n_base"), "user_id")
            .where(F.col("k") == F.lit(minimum) - F.col("n_base"))
            .select("user_id", F.col("first_add_seq").alias("gate_seq")))
    return (per_user.join(gate, "user_id", "left")
            .select("user_id", F.col("n_rated").cast("bigint").alias("n_rated"),
                    (F.col("n_rated") >= minimum).alias("passed"), "gate_seq"))
