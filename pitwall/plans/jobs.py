"""Runnable jobs: each takes a session and the folder holding the input tables
and returns the DataFrame of one report, model or check.

These are the entry points a scheduler or a notebook calls.  Run parameters
(the run date, the round shown on the dashboard, the meeting in the header)
default to the values the dashboard is pinned to and can be overridden per
call or, for the run date, with the session setting ``pitwall.as_of``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import approx, archive, championship, coverage, identity, ingest, models, pace, pitstops, quality, racecraft, reports, summaries
from pitwall.operators.ingest import as_date
from pitwall.functions.columns import iso_date_part, iso_time_part
from pitwall.sources import conform, responses
from pitwall.session import shared_root
from pitwall.sources.tables import Feeds
from pitwall.streaming import live

#: The reporting date the dashboard is pinned to when no run date is given.
DEFAULT_AS_OF = dt.date(2026, 7, 15)
#: The round whose classification and best laps the dashboard shows.
DEFAULT_ROUND = 1
#: The meeting whose name selects the dashboard's meeting header.
DEFAULT_HEADER_MEETING_KEY = 1199


def run_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The run date: the argument, else ``pitwall.as_of``, else the pinned date."""
    if as_of is not None:
        return as_date(as_of)
    configured = spark.conf.get("pitwall.as_of", None)
    return as_date(configured) if configured else DEFAULT_AS_OF


class Star:
    """The models built straight from the raw feeds under one root.

    Each property is a lazy DataFrame; nothing runs until an action.  With a season,
    and perhaps a round, the facts hold that part only: events and laps of other
    meetings are dropped before they are reduced.
    """

    def __init__(self, spark: SparkSession, root: str, season: int | None = None, round_number: int | None = None):
        self.spark = spark
        self.feeds = Feeds(spark, root)
        self.season = season
        self.round_number = round_number

    def _asked_for(self, feed: DataFrame) -> DataFrame:
        if self.season is None:
            return feed
        if self.round_number is None:
            meetings = self.season_meetings.filter(F.col("season") == self.season)
        else:
            meetings = self.dim_meeting.filter((F.col("season") == self.season) & (F.col("round") == self.round_number))
        return feed.join(meetings.select("meeting_key").distinct(), "meeting_key", "left_semi").select(feed.columns)

    @cached_property
    def final_positions(self) -> DataFrame:
        return ingest.final_positions(self._asked_for(self.feeds.position_data), self.feeds.session_info)

    @cached_property
    def race_result(self) -> DataFrame:
        return models.race_result(self.final_positions)

    @cached_property
    def season_meetings(self) -> DataFrame:
        return models.season_meetings(self.feeds.meeting_info)

    @cached_property
    def dim_meeting(self) -> DataFrame:
        return models.dim_meeting(self.feeds.meeting_info)

    @cached_property
    def dim_driver(self) -> DataFrame:
        # The history's first load keeps every driver row current.
        return models.dim_driver(self.feeds.drivers_data)

    @cached_property
    def dim_session(self) -> DataFrame:
        return models.dim_session(self.feeds.session_info)

    @cached_property
    def fastest_lap(self) -> DataFrame:
        return models.fastest_lap(self._asked_for(self.feeds.laps_data))

    @cached_property
    def laps_fact(self) -> DataFrame:
        return models.laps_fact(self.feeds.laps_data)

    @cached_property
    def weather_data(self) -> DataFrame:
        return models.weather_data(self.feeds.weather_info)

    def model_tables(self) -> dict[str, DataFrame]:
        """The seven model tables by the names they are stored under."""
        return {
            "dim_driver": self.dim_driver,
            "dim_meeting": self.dim_meeting,
            "dim_session": self.dim_session,
            "race_result": self.race_result,
            "laps_data": self.laps_fact,
            "fastest_lap": self.fastest_lap,
            "weather_data": self.weather_data,
        }

    def points_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.race_result, self.dim_meeting, self.dim_driver

    def standings_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The points inputs without rounds, which standings don't need."""
        return self.race_result, self.season_meetings, self.dim_driver

    def shared_points_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The points inputs checkpointed to the shared folder, for jobs that
        read them several times.

        All three are small next to the feeds they come from (one row per
        meeting and position, per meeting, per driver name), so writing them
        once replaces repeated scans of the position feed with small reads and
        cuts the lineage.
        """
        shared_root(self.spark)
        return tuple(df.checkpoint(eager=True) for df in self.points_inputs())


# -- ingest ----------------------------------------------------------------

def meetings_in_range(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ingest.meetings_in_range(Feeds(spark, root).meeting_info, run_date(spark, as_of))


def race_sessions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ingest.race_sessions(Feeds(spark, root).session_info, run_date(spark, as_of))


def session_keys(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return ingest.session_keys(Feeds(spark, root).session_info, run_date(spark, as_of))


def final_positions(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).final_positions


# -- models ----------------------------------------------------------------

def race_result(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).race_result


def dim_meeting(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).dim_meeting


def dim_driver(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).dim_driver


def dim_session(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).dim_session


def weather_data(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).weather_data


def laps_fact(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).laps_fact


def best_lap_duration(spark: SparkSession, root: str) -> DataFrame:
    return models.best_lap_duration(Feeds(spark, root).laps_data)


def best_lap_rows(spark: SparkSession, root: str) -> DataFrame:
    return models.best_lap_rows(Feeds(spark, root).laps_data)


def fastest_lap(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fastest_lap


def laps_of_known_drivers(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return models.laps_of_known_drivers(feeds.laps_data, feeds.drivers_data)


# -- summaries -------------------------------------------------------------

def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return summaries.driver_standings(*Star(spark, root).standings_inputs())


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    return summaries.constructor_standings(*Star(spark, root).standings_inputs())


def driver_cumulative_pts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.driver_cumulative_pts(*Star(spark, root).points_inputs())


def constructor_cumulative_pts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.constructor_cumulative_pts(*Star(spark, root).points_inputs())


def driver_round_points(spark: SparkSession, root: str) -> DataFrame:
    return summaries.driver_round_points(*Star(spark, root).points_inputs())


def team_round_points(spark: SparkSession, root: str) -> DataFrame:
    return summaries.team_round_points(*Star(spark, root).points_inputs())


def latest_race(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return summaries.latest_race(Star(spark, root).dim_meeting, run_date(spark, as_of))


def meetings_this_season(spark: SparkSession, root: str) -> DataFrame:
    return summaries.meetings_this_season(Star(spark, root).dim_meeting)


def latest_race_result(spark: SparkSession, root: str, as_of=None, round_number: int | None = None) -> DataFrame:
    day = run_date(spark, as_of)
    return summaries.latest_race_result(*Star(spark, root, day.year, round_number).points_inputs(), day)


def latest_fastest_lap(spark: SparkSession, root: str, as_of=None, round_number: int | None = None) -> DataFrame:
    star = Star(spark, root, run_date(spark, as_of).year, round_number)
    return summaries.latest_fastest_lap(
        star.fastest_lap, star.dim_driver, star.dim_meeting, run_date(spark, as_of)
    )


def latest_round_only(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return summaries.latest_round_only(latest_race_result(spark, root, as_of))


# -- reports ---------------------------------------------------------------

def driver_leaderboard(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    year = run_date(spark, as_of).year
    return reports.driver_leaderboard(summaries.driver_standings(*Star(spark, root, year).standings_inputs()), year)


def constructor_leaderboard(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    year = run_date(spark, as_of).year
    return reports.constructor_leaderboard(summaries.constructor_standings(*Star(spark, root, year).standings_inputs()), year)


def round_classification(spark: SparkSession, root: str, as_of=None, round_number: int = DEFAULT_ROUND) -> DataFrame:
    return reports.round_classification(latest_race_result(spark, root, as_of, round_number), round_number)


def round_fastest_laps(spark: SparkSession, root: str, as_of=None, round_number: int = DEFAULT_ROUND) -> DataFrame:
    return reports.round_fastest_laps(latest_fastest_lap(spark, root, as_of, round_number), round_number)


def meeting_by_name(
    spark: SparkSession, root: str, as_of=None, meeting_key: int = DEFAULT_HEADER_MEETING_KEY
) -> DataFrame:
    feeds = Feeds(spark, root)
    names = feeds.meeting_info.filter(F.col("meeting_key") == meeting_key).select("meeting_name")
    return reports.meeting_by_name(latest_race(spark, root, as_of), names)


def team_colour(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_colour(Star(spark, root).dim_driver)


def team_colour_lookup(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_colour_lookup(team_colour(spark, root))


def season_points_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    inputs = Star(spark, root).shared_points_inputs()
    return reports.season_points_reconciliation(
        summaries.driver_standings(*inputs),
        summaries.constructor_standings(*inputs),
        summaries.driver_round_points(*inputs),
        summaries.team_round_points(*inputs),
    )


# -- quality ---------------------------------------------------------------

def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_failures(Star(spark, root).model_tables())


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_failures(Star(spark, root).model_tables())


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    return quality.relationship_failures(Star(spark, root).model_tables())


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.accepted_values_failures(Star(spark, root).model_tables())


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    return quality.non_negative_failures(Star(spark, root).model_tables())


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    tables = star.model_tables()
    race, meetings, drivers = star.shared_points_inputs()
    tables.update(race_result=race, dim_meeting=meetings, dim_driver=drivers)
    return quality.quality_report(tables)


# -- approximate statistics ------------------------------------------------

def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.lap_time_quantiles(Feeds(spark, root).laps_data)


def approx_distinct_drivers(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return approx.distinct_drivers_per_season(feeds.drivers_data, feeds.meeting_info)


# -- archival provider -----------------------------------------------------

def repair_json_text(spark: SparkSession, root: str) -> DataFrame:
    return archive.repair_json_text(Feeds(spark, root).race_results)


def clean_nan(spark: SparkSession, root: str) -> DataFrame:
    return archive.clean_nan(Feeds(spark, root).season_schedule)


def flatten_drivers(spark: SparkSession, root: str) -> DataFrame:
    return archive.flatten_drivers(Feeds(spark, root).race_results)


def flatten_schedule(spark: SparkSession, root: str) -> DataFrame:
    return archive.flatten_schedule(Feeds(spark, root).season_schedule)


def flatten_fastest_laps(spark: SparkSession, root: str) -> DataFrame:
    return archive.flatten_fastest_laps(Feeds(spark, root).race_results)


def flatten_results(spark: SparkSession, root: str) -> DataFrame:
    return archive.flatten_results(Feeds(spark, root).race_results)


def explode_seasons(spark: SparkSession, root: str) -> DataFrame:
    return archive.explode_seasons(Feeds(spark, root).archive_responses)


def explode_results(spark: SparkSession, root: str) -> DataFrame:
    return archive.explode_results(Feeds(spark, root).archive_responses)


def schedule_with_meeting(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return archive.schedule_with_meeting(feeds.season_schedule, feeds.meeting_info)


def race_labels(spark: SparkSession, root: str) -> DataFrame:
    return archive.race_labels(Feeds(spark, root).season_schedule)


def finish_seconds(spark: SparkSession, root: str) -> DataFrame:
    return archive.finish_seconds(Feeds(spark, root).race_results)


def circuit_locations(spark: SparkSession, root: str) -> DataFrame:
    return archive.circuit_locations(Feeds(spark, root).season_schedule)


def last_completed_round(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return archive.last_completed_round(Feeds(spark, root).season_schedule, run_date(spark, as_of))


def provider_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    feeds = star.feeds
    return archive.provider_reconciliation(feeds.season_schedule, feeds.race_results, feeds.meeting_info, star.race_result)


# -- feeds and responses ---------------------------------------------------

def drivers_from_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.drivers_from_responses(Feeds(spark, root).feed_responses)


def weather_from_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.weather_from_responses(Feeds(spark, root).feed_responses)


def session_fetch_status(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    feeds = Feeds(spark, root)
    return responses.fetch_status(feeds.session_info, feeds.feed_responses, run_date(spark, as_of))


def append_batches(spark: SparkSession, root: str) -> DataFrame:
    """The weather feed followed by the weather parsed from raw responses."""
    feeds = Feeds(spark, root)
    return ingest.append_batches(
        feeds.weather_info, responses.weather_from_responses(feeds.feed_responses)
    )


def split_start_time(spark: SparkSession, root: str) -> DataFrame:
    sessions = Feeds(spark, root).session_info
    return sessions.select(
        "session_key",
        iso_date_part("date_start").alias("start_date"),
        iso_time_part("date_start").alias("start_time"),
    )


def lowercase_columns(spark: SparkSession, root: str) -> DataFrame:
    return conform.lowercase_columns(Feeds(spark, root).race_results)


def feed_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    f = Feeds(spark, root)
    return coverage.feed_coverage(f.session_info, f.drivers_data, f.position_data, f.laps_data, f.weather_info, run_date(spark, as_of))


# -- race analysis ---------------------------------------------------------

def race_position_changes(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return racecraft.race_position_changes(feeds.position_data, feeds.session_info)


def theoretical_best_lap(spark: SparkSession, root: str) -> DataFrame:
    return racecraft.theoretical_best_lap(Feeds(spark, root).laps_data)


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    return racecraft.stint_summary(Feeds(spark, root).laps_data)


def laps_with_conditions(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return racecraft.laps_with_conditions(feeds.laps_data, feeds.position_data, feeds.weather_info)


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    finishes = live.live_car_positions(feeds.position_data)
    return racecraft.teammate_head_to_head(feeds.session_info, feeds.drivers_data, finishes, feeds.laps_data)


def driver_careers(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return racecraft.driver_careers(star.feeds.drivers_data, star.race_result)


def pit_stops(spark: SparkSession, root: str) -> DataFrame:
    return pitstops.pit_stops(Feeds(spark, root).laps_data)


def undercuts(spark: SparkSession, root: str) -> DataFrame:
    return pitstops.undercuts(Feeds(spark, root).laps_data)


def stint_pace_breaks(spark: SparkSession, root: str) -> DataFrame:
    return pitstops.stint_pace_breaks(Feeds(spark, root).laps_data)


def slow_phases(spark: SparkSession, root: str) -> DataFrame:
    return pace.slow_phases(Feeds(spark, root).laps_data)


def driver_car_effects(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    shared_root(spark)
    return pace.driver_car_effects(pace.pace_observations(feeds.laps_data, feeds.drivers_data, feeds.session_info))


def points_cube(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return championship.points_cube(star.race_result, star.feeds.session_info, star.feeds.drivers_data)


def title_race(spark: SparkSession, root: str) -> DataFrame:
    """Points are the archival provider's own."""
    feeds = Feeds(spark, root)
    return championship.title_race(archive.flatten_results(feeds.race_results), feeds.season_schedule)


def driver_identity_match(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return identity.driver_identity_match(feeds.race_results, feeds.drivers_data, feeds.session_info)
