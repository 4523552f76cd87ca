"""Parsing of run names, scheduler timestamps and memory quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run is named <dataset>_<cores>_<MMDD>-10<NN>. The dataset may itself
# contain '_', so the greedy first group makes the name parse from the right.
RUN_NAME_PATTERN = r"^(.*)_([0-9]+)_([0-9]{4})-10([0-9]{2})$"


def parse_run_name(name: Column) -> dict[str, Column]:
    """Split a run name into dataset, cores, day (MMDD text) and repetition.

    Every part is NULL when the name does not have the run-name shape.
    """
    ok = name.rlike(RUN_NAME_PATTERN)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(name, RUN_NAME_PATTERN, i))

    return {
        "dataset": part(1),
        "cores": part(2).try_cast("int"),
        "day": part(3),
        "rep": part(4).cast("int"),
    }


def ctime_to_timestamp(text: Column) -> Column:
    """Parse '<weekday> <Mon> <day> <HH:mm:ss> <year>' into a TIMESTAMP_NTZ.

    Spaces may repeat; the weekday is dropped because Spark cannot parse it
    and it adds nothing. Unparseable text gives NULL.
    """
    squeezed = F.regexp_replace(F.trim(text), r"\s+", " ")
    no_weekday = F.regexp_replace(squeezed, r"^[A-Za-z]+ ", "")
    shape = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [0-9]{4}$"
    part = [F.split_part(no_weekday, F.lit(" "), F.lit(i)) for i in range(1, 5)]
    # put together without a zone: a local time that a clock change skips stays as written
    month = (F.instr(F.lit("janfebmaraprmayjunjulaugsepoctnovdec"), F.lower(part[0])) + 2) / 3
    iso = F.format_string("%s-%02d-%sT%s", part[3], month.cast("int"), F.lpad(part[1], 2, "0"), F.lpad(part[2], 8, "0"))
    return F.when(no_weekday.rlike(shape) & (month == F.floor(month)), iso.try_cast("timestamp_ntz"))


def memory_to_gb(text: Column, units: tuple[str, ...] = ("KB", "MB", "GB", "TB")) -> Column:
    """'<number> <unit>' to gigabytes (powers of 1000), unit case ignored.

    '-', a unit outside ``units`` or a bad number gives NULL.
    """
    squeezed = F.trim(F.regexp_replace(text, r"\s+", " "))
    token = F.split_part(squeezed, F.lit(" "), F.lit(1))
    number = F.when(token.rlike(r"^[0-9]+(\.[0-9]*)?$"), token.try_cast("double"))
    unit = F.upper(F.split_part(squeezed, F.lit(" "), F.lit(2)))
    to_gb = {
        "KB": number / F.lit(1e6),
        "MB": number / F.lit(1e3),
        "GB": number,
        "TB": number * F.lit(1e3),
    }
    out = None
    for name in units:
        out = F.when(unit == name, to_gb[name]) if out is None else out.when(unit == name, to_gb[name])
    return out
