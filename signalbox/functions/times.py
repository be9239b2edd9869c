"""Expressions for service dates, service times and timestamps, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.functions.numbers import floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000

TIMETABLE_ZONE = "Europe/Brussels"

_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def service_seconds(time: Column | str) -> Column:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` as seconds into the service day, or null if invalid. Hours may exceed 23."""
    hours = F.substring_index(time, ":", 1).try_cast("bigint")
    minutes = F.substring(time, -5, 2).try_cast("bigint")
    seconds = F.substring(time, -2, 2).try_cast("bigint")
    return F.when(
        F.rlike(time, F.lit(_TIME_PATTERN)), hours * HOUR + minutes * MINUTE + seconds
    )


def hour_of_day(time: Column | str) -> Column:
    """Parse the hour leniently from up to two leading digits (0 if there are none), modulo 24."""
    first_digit, second_digit = (
        F.ascii(F.substring(time, pos, 1)) - ord("0") for pos in (1, 2)
    )
    hour = (
        F.when(~first_digit.between(0, 9), 0)
        .when(~second_digit.between(0, 9), first_digit)
        .otherwise(first_digit * 10 + second_digit)
    )
    return hour.cast("bigint") % 24


def service_date(text: Column | str) -> Column:
    """Parse ``YYYYMMDD`` as a date, or return null if it is invalid."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(F.rlike(text, F.lit(_DATE_PATTERN)), iso_date.try_cast("date"))


def service_day_start(date: Column | str, zone: str = TIMETABLE_ZONE) -> Column:
    """Return the start of a service day in epoch seconds: local noon minus 12 hours, even on DST transition days."""
    year = F.year(date)
    month = F.month(date)
    day = F.dayofmonth(date)
    noon = F.make_timestamp(
        year, month, day, F.lit(12), F.lit(0), F.lit(0), F.lit(zone)
    )
    return F.unix_seconds(noon) - 12 * HOUR


def span_days(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of days in an inclusive date range."""
    return (F.datediff(end_date, start_date) + 1).cast("bigint")


def days_per_week(active_days: Column, total_days: Column) -> Column:
    """Return the average number of active days per week. Dividing last keeps integer rates exact."""
    return active_days * 7 / total_days


def time_slot(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of the fixed-length time slot containing a timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), slot_seconds * MICROS)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_seconds(time_slot(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def decode_epoch(json_text: Column) -> Column:
    """Parse epoch seconds from a JSON integer, a quoted integer or the ``low`` half of a split 64-bit integer."""
    digits = F.when(
        json_text.startswith("{"), F.get_json_object(json_text, "$.low")
    ).otherwise(json_text)
    return F.regexp_substr(digits, F.lit(r"\A[+-]?[0-9]+\z")).try_cast("bigint")
