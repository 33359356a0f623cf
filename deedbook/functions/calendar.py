"""Publication schedule helpers: the archives available on a given date and their object keys."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR = 1990
FULL = "full"
LAST_WEEK = "last_week"
MODES = (FULL, LAST_WEEK)

# An archive key concatenates the feed, this folder and the archive name (e.g. `weekly/20240624.zip`).
DOWNLOAD_FOLDER = "/Download/"


def due_archives(today: Column, mode: Column) -> Column:
    """Return the archives to load as an array of (name, kind, period_start), or null for an unknown `mode`.

    `last_week` selects the archive for the Monday on or before `today`. `full` selects one archive per
    completed year and one per Monday of the year to date.
    """
    latest_monday = F.date_sub(today, F.weekday(today))
    # `sequence` cannot return an empty array, so generate wider ranges and filter them.
    years = F.filter(
        F.sequence(F.lit(FIRST_YEAR), F.year(today)), lambda year: year < F.year(today)
    )
    mondays = F.filter(
        F.transform(
            F.sequence(F.lit(52), F.lit(0)),
            lambda weeks_ago: F.date_sub(latest_monday, weeks_ago * 7),
        ),
        lambda monday: F.year(monday) == F.year(today),
    )
    all_archives = F.concat(
        F.transform(years, _yearly_archive), F.transform(mondays, _weekly_archive)
    )
    return F.when(mode.isin(LAST_WEEK), F.array(_weekly_archive(latest_monday))).when(
        mode.isin(FULL), all_archives
    )


def extract_period(key: Column | str) -> Column:
    """Extract the period (e.g. `weekly-20240624`) from an archive name or key, falling back to `other`."""
    name = F.regexp_extract(
        key, r"(yearly/(19|20)\d\d|weekly/(19|20)\d\d[01]\d[0-3]\d)\.zip\z", 1
    )
    return F.when(name != "", F.translate(name, "/", "-")).otherwise("other")


def utc_clock() -> datetime:
    """Return the current UTC time as a naive datetime. Time-dependent jobs take this clock as an argument."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_utc_timestamp(dt: datetime) -> Column:
    """Return `dt` as a UTC `timestamp_ntz`, regardless of session time zone. A naive `dt` is assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that task retries write the same timestamp."""
    return to_utc_timestamp(utc_clock())


def _yearly_archive(year: Column) -> Column:
    return _archive_struct("yearly", year, F.make_date(year, F.lit(1), F.lit(1)))


def _weekly_archive(monday: Column) -> Column:
    return _archive_struct("weekly", F.date_format(monday, "yyyyMMdd"), monday)


def _archive_struct(kind: str, label: Column, period_start: Column) -> Column:
    name = F.format_string(f"{kind}/%s.zip", label)
    return F.struct(
        name.alias("name"),
        F.lit(kind).alias("kind"),
        period_start.alias("period_start"),
    )
