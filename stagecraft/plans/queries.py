"""Named jobs over a folder of layer tables.

Each function takes ``(spark, folder)``: the folder holds the stage listing,
archive directories, staged lines, raw tables, load history and run log as
``<name>.parquet`` (see :mod:`stagecraft.sources.tables`). Clocks that the
reports need are taken from the data, so a job is reproducible: "now" is the
newest load time in the history, and a load runs at the next weekly slot after
it (Sunday 03:00).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import feeds as FD
from ..operators import audit, loading
from ..sources import stages
from ..sources.tables import RAW_TABLE_FILES, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- clocks


def history_now(history: DataFrame) -> Column:
    """The newest load time recorded in the history, as a scalar subquery."""
    return history.select(F.max("last_load_time")).scalar()


def next_weekly_run(history: DataFrame) -> Column:
    """Sunday 03:00 after the newest load in the history (the weekly slot)."""
    newest = history.select(
        F.timestamp_add(
            "HOUR",
            F.lit(3),
            F.next_day(F.to_date(F.max("last_load_time")), "Sun").cast("timestamp_ntz"),
        )
    )
    return newest.scalar()


# ---------------------------------------------------------------- stages


def stage_list_tripdata(spark: SparkSession, folder: str) -> DataFrame:
    """Every object in the NY trip source stage."""
    return stages.stage_list(_t(spark, folder, "stage_files"), "tripdata")


def stage_list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every object in the internal landing stage, in any folder."""
    return stages.stage_list(_t(spark, folder, "stage_files"), "landing")


def stage_list_tracked_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station weather files of the two tracked stations."""
    return stages.stage_list(
        _t(spark, folder, "stage_files"), "weather_station", FD.TRACKED_STATION_FILE_PATTERN
    )


def stage_list_weather_years(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly weather files for 2024 to 2026."""
    return stages.stage_list(
        _t(spark, folder, "stage_files"), "weather_year", FD.WEATHER_YEAR_LISTING_PATTERN
    )


def stage_listing_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly and per-station weather listings gathered in a session view."""
    capture = stages.weather_layout_capture(_t(spark, folder, "stage_files"))
    return stages.capture_as_view(capture, "stage_size")


def stage_size_by_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Total source size of each weather layout (bytes), largest first."""
    return stages.stage_size_by_layout(stage_listing_capture(spark, folder))


def feed_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Which load, if any, selects each listed object."""
    return stages.feed_file_selection(_t(spark, folder, "stage_files"))


def files_to_load(spark: SparkSession, folder: str) -> DataFrame:
    """New and changed files each of the three loads must read now."""
    listing = _t(spark, folder, "stage_files")
    history = _t(spark, folder, "load_history")
    frames = [loading.files_to_load(listing, history, feed) for feed in FD.FEEDS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def zip_member_select(spark: SparkSession, folder: str) -> DataFrame:
    """CSV members of each trip archive, first one flagged."""
    return loading.zip_member_select(_t(spark, folder, "zip_members"))


# ---------------------------------------------------------------- history and run log


def _recent_history(spark: SparkSession, folder: str, table_name: str, row_parsed: bool):
    history = _t(spark, folder, "load_history")
    return audit.recent_copy_history(
        history, table_name, history_now(history), days=7, with_row_parsed=row_parsed
    )


def recent_copy_history_ny(spark: SparkSession, folder: str) -> DataFrame:
    """NY load attempts in the week before the newest load."""
    return _recent_history(spark, folder, FD.NY_TRIPS.table_name, True)


def recent_copy_history_jc(spark: SparkSession, folder: str) -> DataFrame:
    """JC load attempts in the week before the newest load."""
    return _recent_history(spark, folder, FD.JC_TRIPS.table_name, False)


def recent_copy_history_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather load attempts in the week before the newest load."""
    return _recent_history(spark, folder, FD.WEATHER_YEAR.table_name, False)


def recent_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty newest run-log entries."""
    return audit.recent_run_log(_t(spark, folder, "run_log"), 20)


def recent_task_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty newest runs of scheduled tasks (name contains ``tsk``)."""
    return audit.recent_task_runs(_t(spark, folder, "run_log"), "%tsk%", 20)


# ---------------------------------------------------------------- raw-table reports


def rows_per_file_ny(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rows_per_file(_t(spark, folder, "trips_ny"))


def rows_per_file_jc(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rows_per_file(_t(spark, folder, "trips_jc"))


def bike_type_distribution_ny(spark: SparkSession, folder: str) -> DataFrame:
    return audit.bike_type_distribution(_t(spark, folder, "trips_ny"))


def bike_type_distribution_jc(spark: SparkSession, folder: str) -> DataFrame:
    return audit.bike_type_distribution(_t(spark, folder, "trips_jc"))


def start_range_by_type_ny(spark: SparkSession, folder: str) -> DataFrame:
    return audit.start_range_by_type(_t(spark, folder, "trips_ny"))


def rows_per_month_ny(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rows_per_month(_t(spark, folder, "trips_ny"), audit.NY_MONTH_OFFSET)


def rows_per_month_jc(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rows_per_month(_t(spark, folder, "trips_jc"), audit.JC_MONTH_OFFSET)


def monthly_city_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.monthly_city_reconciliation(
        _t(spark, folder, "trips_jc"), _t(spark, folder, "trips_ny")
    )


def _labelled_tables(spark: SparkSession, folder: str):
    return [(label, _t(spark, folder, name)) for label, name in FD.ROW_COUNT_LABELS]


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.table_row_counts(_labelled_tables(spark, folder))


def table_row_counts_total(spark: SparkSession, folder: str) -> DataFrame:
    return audit.table_row_counts_total(_labelled_tables(spark, folder))


def element_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.element_counts(_t(spark, folder, "weather_obs"))


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return audit.station_coverage(_t(spark, folder, "weather_obs"))


def tracked_station_obs(spark: SparkSession, folder: str) -> DataFrame:
    return audit.station_filter(_t(spark, folder, "weather_obs"))


def weather_year_window(spark: SparkSession, folder: str) -> DataFrame:
    return audit.year_filter(_t(spark, folder, "weather_obs"), between=("2024", "2026"))


def station_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station files (parsed from staged lines) against the loaded yearly data."""
    station_lines = _t(spark, folder, "weather_lines").where(
        F.col("stage") == F.lit("weather_station")
    )
    parsed = loading.parse_lines(station_lines, FD.WEATHER_YEAR.fields)
    by_station = loading.accepted_rows(parsed, FD.WEATHER_YEAR.fields, F.lit(None))
    return audit.station_year_counts(by_station, _t(spark, folder, "weather_obs"))


# ---------------------------------------------------------------- re-appended files


def reloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Source files appended by more than one load, per raw table (all files listed)."""
    return audit.reloaded_files(_labelled_tables(spark, folder))


def current_trips_ny(spark: SparkSession, folder: str) -> DataFrame:
    """NY trips of the latest load of each source file."""
    return audit.current_version(_t(spark, folder, "trips_ny"))


def current_weather_obs(spark: SparkSession, folder: str) -> DataFrame:
    """Weather observations of the latest load of each yearly file."""
    return audit.current_version(_t(spark, folder, "weather_obs"))


def trip_time_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and source file: rows with unusable, reversed, over-a-day or
    out-of-month trip times."""
    ny = audit.trip_time_checks(_t(spark, folder, "trips_ny"), "NY", audit.NY_MONTH_OFFSET)
    jc = audit.trip_time_checks(_t(spark, folder, "trips_jc"), "JC", audit.JC_MONTH_OFFSET)
    return ny.unionByName(jc)


def load_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each file's loads reported beside the rows found in the raw tables."""
    tables = {name: read_table(spark, folder, file) for name, file in RAW_TABLE_FILES.items()}
    return audit.load_completeness(read_table(spark, folder, "load_history"), tables)
