"""Every job as a function of ``(spark, folder)`` over a folder of Parquet tables named ``<table>.parquet``.

These are the entry points a scheduler or notebook calls: each reads the tables it needs from the
folder and returns the job's result as a lazy DataFrame. Streaming jobs run one ``availableNow``
pass over the table's file as a stream, write to a fresh run folder under the session's
``spark.checkpoint.dir`` (shared storage on a cluster) and return what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tesserae.plans import books, feed, films, games, market, posts, store, store_models
from tesserae.sources.files import read_table
from tesserae.streaming.runners import read_folder_stream, read_latest_snapshot, run_for, run_to_completion


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the session's ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
    return f"{base.rstrip('/')}/tesserae-runs/{name}-{uuid.uuid4().hex}"


# Books


def top_common_words(spark: SparkSession, folder: str) -> DataFrame:
    return books.top_common_words(read_table(spark, folder, "book_lines"))


def author_counts(spark: SparkSession, folder: str) -> DataFrame:
    return books.author_counts(read_table(spark, folder, "book_lines"))


def author_book_counts(spark: SparkSession, folder: str) -> DataFrame:
    return books.author_book_counts(read_table(spark, folder, "book_lines"))


def word_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    return books.word_inverted_index(read_table(spark, folder, "book_lines"))


def book_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return books.book_word_counts(read_table(spark, folder, "book_lines"))


def book_key_terms(spark: SparkSession, folder: str) -> DataFrame:
    return books.book_key_terms(read_table(spark, folder, "book_lines"))


def approx_distinct_words_per_book(spark: SparkSession, folder: str) -> DataFrame:
    return books.approx_distinct_words_per_book(read_table(spark, folder, "book_lines"))


def book_title_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return books.book_title_mentions(read_table(spark, folder, "book_lines"))


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return books.author_name_variants(read_table(spark, folder, "book_lines"))


# Posts


def hourly_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.hourly_post_counts(read_table(spark, folder, "post_lines"))


def mean_post_length(spark: SparkSession, folder: str) -> DataFrame:
    return posts.mean_post_length(read_table(spark, folder, "post_lines"))


def parse_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    return posts.parse_post_lines(read_table(spark, folder, "post_lines")).valid


def post_length_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return posts.post_length_by_hour(read_table(spark, folder, "post_lines"))


def post_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.post_language_counts(read_table(spark, folder, "post_lines"))


def day_hour_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.day_hour_post_counts(read_table(spark, folder, "post_lines"))


def hourly_post_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "hourly_post_counts_stream")
    query = posts.start_hourly_post_counts_stream(
        spark, folder, f"{run}/out", f"{run}/checkpoint", glob="post_lines.parquet", available_now=True
    )
    run_to_completion(query)
    return read_latest_snapshot(spark, f"{run}/out")


def trending_post_words(spark: SparkSession, folder: str) -> DataFrame:
    return posts.trending_post_words(read_table(spark, folder, "post_lines"))


def user_posting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "user_posting_sessions")
    lines = read_folder_stream(spark, folder, "line string", glob="post_lines.parquet")
    run_to_completion(posts.start_posting_sessions(lines, f"{run}/out", f"{run}/checkpoint", available_now=True))
    return posts.read_posting_sessions(spark, f"{run}/out")


# Feed


def parse_stream_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed.parse_stream_records(read_table(spark, folder, "post_stream"))


def source_window_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    return feed.source_window_counts_batch(read_table(spark, folder, "post_stream"))


def source_share_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return feed.source_share_per_window(read_table(spark, folder, "post_stream"))


def approx_distinct_users_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return feed.approx_distinct_users_per_source(read_table(spark, folder, "post_stream"))


def _window_stream(spark: SparkSession, folder: str, name: str, window: str, slide: str, delay: str) -> DataFrame:
    run = run_folder(spark, name)
    query = feed.start_source_window_counts(
        spark, folder, f"{run}/out", f"{run}/checkpoint", glob="post_stream.parquet",
        window=window, slide=slide, delay=delay, available_now=True,
    )
    run_to_completion(query)
    return feed.read_window_count_lines(spark, f"{run}/out")


def source_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _window_stream(spark, folder, "source_window_counts", "60 seconds", "30 seconds", "30 seconds")


def source_window_counts_half_hour(spark: SparkSession, folder: str) -> DataFrame:
    return _window_stream(spark, folder, "source_window_counts_half_hour", "60 minutes", "30 minutes", "30 minutes")


def stream_record_archive(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_record_archive")
    query = feed.start_stream_record_archive(
        spark, folder, f"{run}/out", f"{run}/checkpoint", glob="post_stream.parquet", available_now=True
    )
    run_to_completion(query)
    return feed.read_record_archive(spark, f"{run}/out")


def feed_post_archive(spark: SparkSession, folder: str, seconds: float = 25 * 60) -> DataFrame:
    """All posts of the table; it is an error if the time is up before they have been read."""
    run = run_folder(spark, "feed_post_archive")
    lines = feed.feed_stream(spark, folder, glob="post_stream.parquet")
    if not run_for(feed.start_post_archive(lines, f"{run}/out", f"{run}/checkpoint", available_now=True), seconds):
        raise TimeoutError(f"the table was not read within {seconds} s; {run}/out holds the posts so far")
    return spark.read.parquet(f"{run}/out")


def feed_posts_without_resends(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "feed_posts_without_resends")
    lines = feed.feed_stream(spark, folder, glob="post_stream.parquet")
    run_to_completion(feed.start_posts_without_resends(lines, f"{run}/out", f"{run}/checkpoint", available_now=True))
    return feed.read_posts_without_resends(spark, f"{run}/out")


def source_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "source_running_totals")
    query = feed.start_source_running_totals(
        spark, folder, f"{run}/out", f"{run}/checkpoint", glob="post_stream.parquet", available_now=True
    )
    run_to_completion(query)
    return read_latest_snapshot(spark, f"{run}/out")


# Market


def _market(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "trades"), read_table(spark, folder, "companies")


def top_sector_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_sector_per_year(*_market(spark, folder))


def trades_with_sector(spark: SparkSession, folder: str) -> DataFrame:
    return market.trades_with_sector(*_market(spark, folder))


def company_sectors(spark: SparkSession, folder: str) -> DataFrame:
    return market.company_sectors(read_table(spark, folder, "companies"))


def sector_year_volume(spark: SparkSession, folder: str) -> DataFrame:
    return market.sector_year_volume(*_market(spark, folder))


def top_sectors_per_year_k(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_sectors_per_year_k(*_market(spark, folder))


def symbol_year_volume(spark: SparkSession, folder: str) -> DataFrame:
    return market.symbol_year_volume(read_table(spark, folder, "trades"))


def unmatched_trade_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return market.unmatched_trade_symbols(*_market(spark, folder))


def parse_trade_records(spark: SparkSession, folder: str) -> DataFrame:
    return market.parse_trade_records(read_table(spark, folder, "trades")).valid


def sector_share_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return market.sector_share_per_year(*_market(spark, folder))


def sector_yearly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return market.sector_yearly_returns(*_market(spark, folder))


def sector_month_end_values(spark: SparkSession, folder: str) -> DataFrame:
    return market.sector_month_end_values(*_market(spark, folder))


def approx_median_volume_per_sector_year(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_median_volume_per_sector_year(*_market(spark, folder))


# Films


def _films(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "ratings"), read_table(spark, folder, "movies")


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return films.genre_rating_summary(*_films(spark, folder))


def film_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return films.film_genre_pairs(read_table(spark, folder, "movies"))


def ratings_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    return films.ratings_with_genres(*_films(spark, folder))


def per_film_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return films.per_film_rating_stats(*_films(spark, folder))


def top_films_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return films.top_films_per_genre(*_films(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return films.orphan_ratings(*_films(spark, folder))


def unrated_films(spark: SparkSession, folder: str) -> DataFrame:
    return films.unrated_films(*_films(spark, folder))


def user_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return films.user_rating_summary(read_table(spark, folder, "ratings"))


def genre_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return films.genre_rating_histogram(*_films(spark, folder))


def approx_rating_quantiles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return films.approx_rating_quantiles_per_genre(*_films(spark, folder))


def similar_films(spark: SparkSession, folder: str) -> DataFrame:
    return films.similar_films(*_films(spark, folder))


# Game catalogue


def parse_game_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return games.parse_game_catalog(read_table(spark, folder, "game_catalog")).valid


def top_title_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return games.top_title_per_genre(read_table(spark, folder, "game_catalog"))


def top_title_per_genre_raw(spark: SparkSession, folder: str) -> DataFrame:
    return games.top_title_per_genre(read_table(spark, folder, "game_catalog"), mode="raw")


def top_title_per_team(spark: SparkSession, folder: str) -> DataFrame:
    return games.top_title_per_team(read_table(spark, folder, "game_catalog"))


def top_title_per_team_raw(spark: SparkSession, folder: str) -> DataFrame:
    return games.top_title_per_team(read_table(spark, folder, "game_catalog"), mode="raw")


def genre_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    return games.genre_review_summary(read_table(spark, folder, "game_catalog"))


def genre_review_summary_raw(spark: SparkSession, folder: str) -> DataFrame:
    return games.genre_review_summary(read_table(spark, folder, "game_catalog"), mode="raw")


def team_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    return games.team_review_summary(read_table(spark, folder, "game_catalog"))


def team_review_summary_raw(spark: SparkSession, folder: str) -> DataFrame:
    return games.team_review_summary(read_table(spark, folder, "game_catalog"), mode="raw")


def top_titles_per_genre_k(spark: SparkSession, folder: str) -> DataFrame:
    return games.top_titles_per_genre_k(read_table(spark, folder, "game_catalog"))


def genre_game_counts(spark: SparkSession, folder: str) -> DataFrame:
    return games.genre_game_counts(read_table(spark, folder, "game_catalog"))


# Game store


def game_tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return store.game_tag_vocabulary(read_table(spark, folder, "game_metadata"))


def game_recommendation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return store.game_recommendation_summary(read_table(spark, folder, "recommendations"), read_table(spark, folder, "store_games"))


def user_recommendation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return store.user_recommendation_summary(read_table(spark, folder, "recommendations"), read_table(spark, folder, "store_users"))


def tag_recommendation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return store.tag_recommendation_rates(read_table(spark, folder, "recommendations"), read_table(spark, folder, "game_metadata"))


def top_games_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    return store.top_games_per_tag(
        read_table(spark, folder, "recommendations"), read_table(spark, folder, "game_metadata"), read_table(spark, folder, "store_games")
    )


def platform_recommendation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return store.platform_recommendation_rates(read_table(spark, folder, "recommendations"), read_table(spark, folder, "store_games"))


def game_review_history(spark: SparkSession, folder: str) -> DataFrame:
    return store.game_review_history(read_table(spark, folder, "recommendations"))


def reviewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return store.reviewer_retention(read_table(spark, folder, "recommendations"))


def catalog_store_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return store.catalog_store_comparison(
        read_table(spark, folder, "game_catalog"), read_table(spark, folder, "store_games"), read_table(spark, folder, "recommendations")
    )


def active_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    summaries = run_folder(spark, "active_reviewers")
    store.daily_reviewers(read_table(spark, folder, "recommendations")).write.parquet(summaries)
    return store.active_reviewers(spark.read.parquet(summaries))


def approx_distinct_reviewers_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return store.approx_distinct_reviewers_per_game(read_table(spark, folder, "recommendations"))


def approx_hours_quantiles_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return store.approx_hours_quantiles_per_game(read_table(spark, folder, "recommendations"))


def recommendation_features(spark: SparkSession, folder: str) -> DataFrame:
    return store.recommendation_features(
        read_table(spark, folder, "recommendations"), read_table(spark, folder, "store_games"),
        read_table(spark, folder, "store_users"), read_table(spark, folder, "game_metadata"),
    )


def recommendation_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return store_models.recommendation_classifier(
        read_table(spark, folder, "recommendations"), read_table(spark, folder, "store_games"),
        read_table(spark, folder, "store_users"), read_table(spark, folder, "game_metadata"),
    )


def recommendation_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return store_models.classifier_metrics(recommendation_classifier(spark, folder))


def game_recommender_factorization(spark: SparkSession, folder: str) -> DataFrame:
    return store_models.game_recommender_factorization(read_table(spark, folder, "recommendations"))


def game_recommender_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    return store_models.recommender_hit_rate(read_table(spark, folder, "recommendations"))
