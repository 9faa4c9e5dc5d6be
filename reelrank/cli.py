"""Command-line runner: ``python -m reelrank JOB DATA_DIR [--out PATH]``.

Builds a session (the master and settings come from spark-submit or the
environment), runs one job over the tables in DATA_DIR and either writes its
result as Parquet to ``--out`` or prints the first rows.
"""

from __future__ import annotations

import argparse

from reelrank.plans import analysis, catalog, experiment, feedback, harvest, ratings, raw_files, serving, streams
from reelrank.session import build_session

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (ratings, ["clean_ratings", "dedupe_ratings", "latest_rating_per_pair", "rating_matrix_profile",
                   "approx_rating_profile", "ratings_per_user", "ratings_per_movie", "top_rated_per_user",
                   "sample_ratings", "split_ratings", "movie_rating_stats", "genre_rating_stats",
                   "rating_quality_report", "union_ratings_distinct", "ingest_rating_log", "ingest_tags"]),
        (catalog, ["load_movies_with_links", "align_items_links", "latest_title_meta", "build_catalog",
                   "catalog_coverage", "home_shelf", "item_cards", "overlay_user_ratings",
                   "search_titles_normalized", "search_titles_literal", "browse_catalog", "export_catalog_csv", "shared_imdb_links",
                   "rate_movies_page", "catalog_changes"]),
        (harvest, ["genre_quota", "harvest_frontier", "title_urls", "crawl_status_by_title",
                   "extract_title_fields", "extract_summaries", "harvest_metadata", "refresh_catalog"]),
        (raw_files, ["import_raw_files"]),
        (analysis, ["similar_movies", "site_score_at_rating", "movie_rating_trend", "count_raters_by_period",
                    "rating_totals_report", "tags_together", "published_list_uptake"]),
        (feedback, ["parse_rating_events", "classify_rating_changes", "upsert_app_ratings",
                    "apply_rating_updates", "stale_users", "onboarding_status", "elicit_ratings",
                    "register_users", "colliding_user_ids", "append_onboarding_ratings", "find_account"]),
        (streams, ["stream_ratings", "stream_onboarding_gate", "stream_refresh", "stream_clicks_per_hour",
                   "stream_rating_sessions", "stream_reminders"]),
        (experiment, ["run_experiment", "tune_als_grid", "predict_holdout", "mean_baseline_rmse",
                      "recommend_all_users", "unseen_recommendations", "save_and_reload_model", "evaluate_recommendations",
                      "compare_models", "backtest_by_year"]),
        (serving, ["train_serving_model", "refresh_recommendations", "onboard_users", "user_report",
                   "user_history", "onboarding_candidates", "serve_saved_model", "recommend_from_catalog",
                   "refresh_stale_only", "published_recommendations", "serve_new_users"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run one job and write or show its result."""
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs (import_raw_files: the raw files)")
    parser.add_argument("--out", help="write the result here as Parquet (replaced)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session(f"reelrank-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
