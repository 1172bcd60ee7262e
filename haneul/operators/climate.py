"""Climate statistics of the land stations.

All statistics ignore missing-value codes: a temperature counts when present and above -99.
Where a statistic is per station-day, observations are first reduced to one row per
(stn, tm) with a grouped aggregate (partial aggregation before the shuffle). Per-station windows
run only on those station-day rows, whose number per station is bounded by the calendar, not by
how many times a day was delivered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haneul.functions.values import valid_temperature
from haneul.operators.analytics import temperature_floor, year_over_year


def _day_number(c):
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def daily_temperatures(obs: DataFrame) -> DataFrame:
    """One row per (stn, tm): day_mean (average of valid ta_avg), day_max (greatest valid ta_max),
    day_min (least valid ta_min). Each is null when the day has no valid value."""
    return obs.groupBy("stn", "tm").agg(
        F.avg(valid_temperature("ta_avg")).alias("day_mean"),
        F.max(valid_temperature("ta_max")).alias("day_max"),
        F.min(valid_temperature("ta_min")).alias("day_min"),
    )


def monthly_climatology(obs: DataFrame) -> DataFrame:
    """Long-term mean of daily mean, highest and lowest temperature per station and calendar month."""
    return obs.groupBy(F.col("stn").cast("bigint").alias("stn"), F.month("tm").alias("month")).agg(
        F.avg(valid_temperature("ta_avg")).alias("mean_avg"),
        F.avg(valid_temperature("ta_max")).alias("mean_max"),
        F.avg(valid_temperature("ta_min")).alias("mean_min"),
        F.count(valid_temperature("ta_avg")).alias("rows_avg"),
    )


def temperature_anomaly(obs: DataFrame) -> DataFrame:
    """Departure of each valid daily mean from its station's long-term mean for the calendar month.

    The climatology is a small grouped aggregate joined back on (stn, month); adaptive execution
    broadcasts it when its runtime size is small and otherwise splits skewed join partitions.
    """
    valid = obs.select("stn", "tm", "ta_avg").filter(F.col("ta_avg") > -99.0) \
        .withColumn("month", F.month("tm"))
    clim = valid.groupBy("stn", "month").agg(F.avg("ta_avg").alias("clim"))
    return valid.join(clim, ["stn", "month"]).select(
        F.col("stn").cast("bigint").alias("stn"), "tm", "ta_avg", "clim",
        (F.col("ta_avg") - F.col("clim")).alias("anomaly"),
    )


def rolling_7day_temperature(obs: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of daily mean temperature over ``days`` calendar days (missing days skipped)."""
    daily = obs.groupBy("stn", "tm").agg(F.avg(valid_temperature("ta_avg")).alias("day_mean")) \
        .filter(F.col("day_mean").isNotNull())
    w = Window.partitionBy("stn").orderBy(_day_number("tm")).rangeBetween(-(days - 1), 0)
    return daily.select(
        F.col("stn").cast("bigint").alias("stn"), "tm", "day_mean",
        F.avg("day_mean").over(w).alias("rolling_mean"),
        F.count("day_mean").over(w).cast("int").alias("days_in_window"),
    )


def _spells(days: DataFrame, value: str, qualifies, min_days: int, summary) -> DataFrame:
    """Maximal runs of consecutive qualifying calendar days per station (gaps-and-islands)."""
    hits = days.filter(qualifies(F.col(value)))
    w = Window.partitionBy("stn").orderBy("tm")
    grouped = hits.withColumn("_run", _day_number("tm") - F.row_number().over(w))
    out = grouped.groupBy("stn", "_run").agg(
        F.min("tm").alias("start_day"), F.max("tm").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"), summary(F.col(value)),
    ).filter(F.col("days") >= min_days)
    return out.drop("_run").withColumn("stn", F.col("stn").cast("bigint"))


def heat_wave_spells(obs: DataFrame, threshold: float = 33.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose highest temperature reached ``threshold``."""
    days = obs.groupBy("stn", "tm").agg(F.max(valid_temperature("ta_max")).alias("day_max"))
    out = _spells(days, "day_max", lambda c: c >= threshold, min_days, lambda c: F.max(c).alias("peak"))
    return out.select("stn", "start_day", "end_day", "days", "peak")


def cold_wave_spells(obs: DataFrame, threshold: float = -12.0, min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose lowest temperature fell to ``threshold``."""
    days = obs.groupBy("stn", "tm").agg(F.min(valid_temperature("ta_min")).alias("day_min"))
    out = _spells(days, "day_min", lambda c: c <= threshold, min_days, lambda c: F.min(c).alias("lowest"))
    return out.select("stn", "start_day", "end_day", "days", "lowest")


def frost_days_per_year(obs: DataFrame) -> DataFrame:
    """Frost days (lowest below 0) and ice days (highest below 0) per station and year."""
    days = obs.groupBy("stn", "tm").agg(
        F.min(valid_temperature("ta_min")).alias("day_min"),
        F.max(valid_temperature("ta_max")).alias("day_max"),
    )
    return days.groupBy(F.col("stn").cast("bigint").alias("stn"), F.year("tm").alias("year")).agg(
        F.count(F.when(F.col("day_min") < 0, 1)).cast("int").alias("frost_days"),
        F.count(F.when(F.col("day_max") < 0, 1)).cast("int").alias("ice_days"),
        F.count("day_min").cast("int").alias("days_with_min"),
    )


def growing_degree_days(obs: DataFrame, base: float = 10.0) -> DataFrame:
    """Sum over days of max(0, daily mean - base) per station and year."""
    days = obs.groupBy("stn", "tm").agg(F.avg(valid_temperature("ta_avg")).alias("day_mean")) \
        .filter(F.col("day_mean").isNotNull())
    return days.groupBy(F.col("stn").cast("bigint").alias("stn"), F.year("tm").alias("year")).agg(
        F.sum(F.greatest(F.col("day_mean") - base, F.lit(0.0))).alias("gdd"),
        F.count(F.lit(1)).cast("int").alias("days_used"),
    )


def annual_precipitation(obs: DataFrame, wet_threshold: float = 0.1) -> DataFrame:
    """Yearly 9-to-9 precipitation total, wet days and wettest day per station."""
    rain = F.when(F.col("rn_d99") >= 0, F.col("rn_d99"))
    days = obs.groupBy("stn", "tm").agg(F.max(rain).alias("day_rain")).filter(F.col("day_rain").isNotNull())
    wettest = F.struct(F.col("day_rain"), (-_day_number("tm")).alias("_earlier"))
    return days.groupBy(F.col("stn").cast("bigint").alias("stn"), F.year("tm").alias("year")).agg(
        F.sum("day_rain").alias("total"),
        F.count(F.when(F.col("day_rain") >= wet_threshold, 1)).cast("int").alias("wet_days"),
        F.max("day_rain").alias("max_day"),
        F.max_by("tm", wettest).alias("max_day_date"),
    )


def rainfall_return_levels(obs: DataFrame, least_years: int = 10) -> DataFrame:
    """The daily rainfall that each station exceeds once in 10, 50 and 100 years.

    A Gumbel distribution is fitted to the wettest day of each year by its mean and standard deviation.
    Stations with fewer than ``least_years`` years are left out.
    """
    fitted = annual_precipitation(obs).groupBy("stn").agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.avg("max_day").alias("m"), F.stddev_samp("max_day").alias("s")).filter(F.col("years") >= least_years)
    return fitted.select("stn", "years", *(
        (F.col("m") - F.col("s") * (math.sqrt(6) / math.pi * (0.5772156649 + math.log(-math.log(1 - 1 / period))))).alias(f"level_{period}")
        for period in (10, 50, 100)))


def warm_days_cold_nights(obs: DataFrame, days: int = 2) -> DataFrame:
    """Days warmer than 90% and nights colder than 90% of the station's own record for the season, counted per year.

    A day's season is every day at most ``days`` from its anniversary in any year; that of 29 February is 28 February in common years.
    Each day is sent to the seasons that hold it, so no station's record is ever compared with itself.
    """
    daily = daily_temperatures(obs.filter("tm is not null")).select("stn", F.to_date("tm").alias("day"), "day_max", "day_min").filter("day_max is not null or day_min is not null")
    near = daily.withColumn("near", F.explode(F.sequence(F.date_sub("day", days), F.date_add("day", days))))
    month_day = F.date_format("near", "MMdd")
    last_of_february = (month_day == "0228") & (F.month(F.date_add("near", 1)) == 3)
    seasons = near.select("stn", "day_max", "day_min", F.explode(F.when(last_of_february, F.array(month_day, F.lit("0229"))).otherwise(F.array(month_day))).alias("season"))
    limits = seasons.groupBy(F.col("stn").alias("of"), "season").agg(
        F.expr("percentile_disc(0.9) within group (order by day_max)").alias("warm"), F.expr("percentile_disc(0.1) within group (order by day_min)").alias("cold"))
    judged = daily.join(limits, F.col("stn").eqNullSafe(F.col("of")) & (F.date_format("day", "MMdd") == F.col("season")))
    return judged.groupBy(F.col("stn").cast("bigint").alias("stn"), F.year("day").alias("year")).agg(
        F.count("day_max").cast("int").alias("days_max"), F.count_if(F.col("day_max") > F.col("warm")).cast("int").alias("warm_days"),
        F.count("day_min").cast("int").alias("days_min"), F.count_if(F.col("day_min") < F.col("cold")).cast("int").alias("cold_nights"))


def station_extremes(obs: DataFrame) -> DataFrame:
    """Record highest and lowest temperature of each station and the earliest day of each."""
    hi = valid_temperature("ta_max")
    lo = valid_temperature("ta_min")
    day = _day_number("tm")
    out = obs.groupBy(F.col("stn").cast("bigint").alias("stn")).agg(
        F.max(hi).alias("record_high"),
        F.max_by("tm", F.when(hi.isNotNull(), F.struct(hi, -day))).alias("high_day"),
        F.min(lo).alias("record_low"),
        F.min_by("tm", F.when(lo.isNotNull(), F.struct(lo, day))).alias("low_day"),
    )
    return out.filter(F.col("record_high").isNotNull() | F.col("record_low").isNotNull())


def top_hottest_days(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest station-days by highest temperature (ties: earlier day, smaller station).

    A distributed top-k: each partition keeps its best ``k`` before the final merge.
    """
    days = obs.groupBy("stn", "tm").agg(F.max(valid_temperature("ta_max")).alias("day_max")) \
        .filter(F.col("day_max").isNotNull())
    order = [F.col("day_max").desc(), F.col("tm").asc(), F.col("stn").asc()]
    top = days.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("stn").cast("bigint").alias("stn"), "tm", "day_max",
    )


def daily_network_extremes(obs: DataFrame) -> DataFrame:
    """Per day, the station with the highest temperature (ties to the smaller station id)."""
    days = obs.groupBy("stn", "tm").agg(F.max(valid_temperature("ta_max")).alias("day_max")) \
        .filter(F.col("day_max").isNotNull())
    return days.groupBy("tm").agg(
        F.max_by("stn", F.struct(F.col("day_max"), -F.col("stn"))).cast("bigint").alias("hottest_stn"),
        F.max("day_max").alias("hottest_max"),
        F.count(F.lit(1)).cast("int").alias("stations"),
    )


def annual_temperature_by_station(obs: DataFrame) -> DataFrame:
    """The yearly temperature means and changes of the flagship table, per station."""
    kept = temperature_floor(obs.select("tm", "stn", "ta_max", "ta_avg", "ta_min"))
    yearly = kept.groupBy(F.col("stn").cast("bigint").alias("stn"), F.year("tm").alias("year")).agg(
        F.avg("ta_max").alias("high_temp"), F.avg("ta_avg").alias("avg_temp"), F.avg("ta_min").alias("low_temp"),
    )
    return year_over_year(yearly, {"high_temp": "high_delta", "avg_temp": "avg_delta", "low_temp": "low_delta"},
                          partition=["stn"])


def station_warming_trend(obs: DataFrame, min_years: int = 5) -> DataFrame:
    """Least-squares slope of yearly mean temperature against year, in degrees per decade."""
    yearly = obs.groupBy("stn", F.year("tm").alias("year")).agg(
        F.avg(valid_temperature("ta_avg")).alias("year_mean")).filter(F.col("year_mean").isNotNull())
    out = yearly.groupBy(F.col("stn").cast("bigint").alias("stn")).agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        (F.regr_slope("year_mean", F.col("year").cast("double")) * 10).alias("slope_per_decade"),
        F.avg("year_mean").alias("mean_of_years"),
    )
    return out.filter(F.col("years") >= min_years)


def gap_fill_interpolation(obs: DataFrame, max_span: int = 4) -> DataFrame:
    """Linear interpolation of daily mean temperature across gaps of at most ``max_span`` days."""
    days = obs.groupBy("stn", "tm").agg(F.avg(valid_temperature("ta_avg")).alias("day_mean")) \
        .filter(F.col("day_mean").isNotNull())
    w = Window.partitionBy("stn").orderBy("tm")
    pairs = days.select(
        "stn", F.col("tm").alias("from_day"), F.col("day_mean").alias("v0"),
        F.lead("tm").over(w).alias("to_day"), F.lead("day_mean").over(w).alias("v1"),
    ).withColumn("span", F.datediff("to_day", "from_day"))
    gaps = pairs.filter((F.col("span") > 1) & (F.col("span") <= max_span))
    filled = gaps.withColumn("tm", F.explode(F.sequence(F.date_add("from_day", 1), F.date_sub("to_day", 1))))
    return filled.select(
        F.col("stn").cast("bigint").alias("stn"), "tm",
        (F.col("v0") + (F.col("v1") - F.col("v0")) * F.datediff("tm", "from_day") / F.col("span")).alias("filled"),
        "from_day", "to_day",
    )


# --- DuckDB SQL stating the results above over the table surface_obs -------------------------

MONTHLY_CLIMATOLOGY_SQL = """
SELECT stn, CAST(month(tm) AS INTEGER) AS month,
       avg(CASE WHEN ta_avg > -99 THEN ta_avg END) AS mean_avg,
       avg(CASE WHEN ta_max > -99 THEN ta_max END) AS mean_max,
       avg(CASE WHEN ta_min > -99 THEN ta_min END) AS mean_min,
       count(CASE WHEN ta_avg > -99 THEN ta_avg END) AS rows_avg
FROM surface_obs GROUP BY 1, 2
"""

TEMPERATURE_ANOMALY_SQL = """
WITH v AS (SELECT stn, tm, ta_avg, month(tm) AS m FROM surface_obs WHERE ta_avg > -99),
c AS (SELECT stn, m, avg(ta_avg) AS clim FROM v GROUP BY 1, 2)
SELECT v.stn, v.tm, v.ta_avg, c.clim, v.ta_avg - c.clim AS anomaly FROM v JOIN c USING (stn, m)
"""

ROLLING_7DAY_TEMPERATURE_SQL = """
WITH d AS (SELECT stn, tm, avg(CASE WHEN ta_avg > -99 THEN ta_avg END) AS day_mean
           FROM surface_obs GROUP BY 1, 2)
SELECT a.stn, a.tm, a.day_mean, avg(b.day_mean) AS rolling_mean, CAST(count(*) AS INTEGER) AS days_in_window
FROM d a JOIN d b ON a.stn = b.stn AND b.tm BETWEEN a.tm - INTERVAL 6 DAY AND a.tm
WHERE a.day_mean IS NOT NULL AND b.day_mean IS NOT NULL
GROUP BY 1, 2, 3
"""

HEAT_WAVE_SPELLS_SQL = """
WITH d AS (SELECT stn, tm, max(CASE WHEN ta_max > -99 THEN ta_max END) AS v FROM surface_obs GROUP BY 1, 2),
h AS (SELECT stn, tm, v, date_diff('day', DATE '1970-01-01', tm) - row_number() OVER (PARTITION BY stn ORDER BY tm) AS g
      FROM d WHERE v >= 33)
SELECT stn, min(tm) AS start_day, max(tm) AS end_day, CAST(count(*) AS INTEGER) AS days, max(v) AS peak
FROM h GROUP BY stn, g HAVING count(*) >= 3
"""

COLD_WAVE_SPELLS_SQL = """
WITH d AS (SELECT stn, tm, min(CASE WHEN ta_min > -99 THEN ta_min END) AS v FROM surface_obs GROUP BY 1, 2),
h AS (SELECT stn, tm, v, date_diff('day', DATE '1970-01-01', tm) - row_number() OVER (PARTITION BY stn ORDER BY tm) AS g
      FROM d WHERE v <= -12)
SELECT stn, min(tm) AS start_day, max(tm) AS end_day, CAST(count(*) AS INTEGER) AS days, min(v) AS lowest
FROM h GROUP BY stn, g HAVING count(*) >= 2
"""

FROST_DAYS_PER_YEAR_SQL = """
WITH d AS (SELECT stn, tm, min(CASE WHEN ta_min > -99 THEN ta_min END) AS lo,
                  max(CASE WHEN ta_max > -99 THEN ta_max END) AS hi FROM surface_obs GROUP BY 1, 2)
SELECT stn, CAST(year(tm) AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE lo < 0) AS INTEGER) AS frost_days,
       CAST(count(*) FILTER (WHERE hi < 0) AS INTEGER) AS ice_days,
       CAST(count(lo) AS INTEGER) AS days_with_min
FROM d GROUP BY 1, 2
"""

GROWING_DEGREE_DAYS_SQL = """
WITH d AS (SELECT stn, tm, avg(CASE WHEN ta_avg > -99 THEN ta_avg END) AS m FROM surface_obs GROUP BY 1, 2)
SELECT stn, CAST(year(tm) AS INTEGER) AS year, sum(greatest(m - 10, 0)) AS gdd, CAST(count(*) AS INTEGER) AS days_used
FROM d WHERE m IS NOT NULL GROUP BY 1, 2
"""

ANNUAL_PRECIPITATION_SQL = """
WITH d AS (SELECT stn, tm, max(CASE WHEN rn_d99 >= 0 THEN rn_d99 END) AS r FROM surface_obs GROUP BY 1, 2)
SELECT stn, CAST(year(tm) AS INTEGER) AS year, sum(r) AS total,
       CAST(count(*) FILTER (WHERE r >= 0.1) AS INTEGER) AS wet_days, max(r) AS max_day,
       arg_min(tm, (-r, tm)) AS max_day_date
FROM d WHERE r IS NOT NULL GROUP BY 1, 2
"""

STATION_EXTREMES_SQL = """
WITH v AS (SELECT stn, tm, CASE WHEN ta_max > -99 THEN ta_max END AS hi,
                  CASE WHEN ta_min > -99 THEN ta_min END AS lo FROM surface_obs)
SELECT stn, max(hi) AS record_high, arg_min(tm, (-hi, tm)) FILTER (WHERE hi IS NOT NULL) AS high_day,
       min(lo) AS record_low, arg_min(tm, (lo, tm)) FILTER (WHERE lo IS NOT NULL) AS low_day
FROM v GROUP BY stn HAVING max(hi) IS NOT NULL OR min(lo) IS NOT NULL
"""

TOP_HOTTEST_DAYS_SQL = """
WITH d AS (SELECT stn, tm, max(CASE WHEN ta_max > -99 THEN ta_max END) AS day_max FROM surface_obs GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY day_max DESC, tm, stn) AS INTEGER) AS rank, stn, tm, day_max
FROM d WHERE day_max IS NOT NULL ORDER BY day_max DESC, tm, stn LIMIT 10
"""

DAILY_NETWORK_EXTREMES_SQL = """
WITH d AS (SELECT stn, tm, max(CASE WHEN ta_max > -99 THEN ta_max END) AS day_max FROM surface_obs GROUP BY 1, 2)
SELECT tm, arg_max(stn, (day_max, -stn)) AS hottest_stn, max(day_max) AS hottest_max,
       CAST(count(*) AS INTEGER) AS stations
FROM d WHERE day_max IS NOT NULL GROUP BY tm
"""

ANNUAL_TEMPERATURE_BY_STATION_SQL = """
WITH y AS (SELECT stn, year(tm) AS year, avg(ta_max) AS hi, avg(ta_avg) AS av, avg(ta_min) AS lo
           FROM surface_obs WHERE ta_max >= -20 AND ta_avg >= -20 AND ta_min >= -20 GROUP BY 1, 2)
SELECT stn, CAST(year AS INTEGER) AS year, round(CAST(hi AS DECIMAL(38,9)), 2) AS high_temp, round(CAST(av AS DECIMAL(38,9)), 2) AS avg_temp, round(CAST(lo AS DECIMAL(38,9)), 2) AS low_temp,
       coalesce(round(CAST(hi - lag(hi) OVER w AS DECIMAL(38,9)), 2), 0) AS high_delta,
       coalesce(round(CAST(av - lag(av) OVER w AS DECIMAL(38,9)), 2), 0) AS avg_delta,
       coalesce(round(CAST(lo - lag(lo) OVER w AS DECIMAL(38,9)), 2), 0) AS low_delta
FROM y WINDOW w AS (PARTITION BY stn ORDER BY year)
"""

STATION_WARMING_TREND_SQL = """
WITH y AS (SELECT stn, year(tm) AS year, avg(CASE WHEN ta_avg > -99 THEN ta_avg END) AS m
           FROM surface_obs GROUP BY 1, 2)
SELECT stn, CAST(count(*) AS INTEGER) AS years, regr_slope(m, year) * 10 AS slope_per_decade, avg(m) AS mean_of_years
FROM y WHERE m IS NOT NULL GROUP BY stn HAVING count(*) >= 5
"""

GAP_FILL_INTERPOLATION_SQL = """
WITH d AS (SELECT stn, tm, avg(CASE WHEN ta_avg > -99 THEN ta_avg END) AS m FROM surface_obs GROUP BY 1, 2),
p AS (SELECT stn, tm AS a, m AS v0, lead(tm) OVER w AS b, lead(m) OVER w AS v1
      FROM d WHERE m IS NOT NULL WINDOW w AS (PARTITION BY stn ORDER BY tm)),
g AS (SELECT *, date_diff('day', a, b) AS span FROM p WHERE date_diff('day', a, b) BETWEEN 2 AND 4)
SELECT stn, CAST(a + INTERVAL (k) DAY AS DATE) AS tm, v0 + (v1 - v0) * k / span AS filled, a AS from_day, b AS to_day
FROM g, range(1, 4) r(k) WHERE k < span
"""


def rain_event_spells(obs: DataFrame, wet: float = 0.1, min_days: int = 2) -> DataFrame:
    """Runs of at least ``min_days`` consecutive wet days (9-to-9 rainfall of at least ``wet``
    mm) per station, with the spell's total and wettest day. A day's rainfall is the greatest
    valid value among its rows, so a repeated day counts once."""
    rain = F.when(F.col("rn_d99") >= 0, F.col("rn_d99"))
    days = obs.groupBy("stn", "tm").agg(F.max(rain).alias("day_rain"))
    hits = days.filter(F.col("day_rain") >= wet)
    w = Window.partitionBy("stn").orderBy("tm")
    grouped = hits.withColumn("_run", _day_number("tm") - F.row_number().over(w))
    out = grouped.groupBy("stn", "_run").agg(
        F.min("tm").alias("start_day"), F.max("tm").alias("end_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("day_rain").alias("total"), F.max("day_rain").alias("peak"),
    ).filter(F.col("days") >= min_days)
    return out.select(F.col("stn").cast("bigint").alias("stn"), "start_day", "end_day", "days", "total", "peak")


RAIN_EVENT_SPELLS_SQL = """
WITH d AS (SELECT stn, tm, max(CASE WHEN rn_d99 >= 0 THEN rn_d99 END) AS r FROM surface_obs GROUP BY 1, 2),
h AS (SELECT stn, tm, r, date_diff('day', DATE '1970-01-01', tm) - row_number() OVER (PARTITION BY stn ORDER BY tm) AS g
      FROM d WHERE r >= 0.1)
SELECT stn, min(tm) AS start_day, max(tm) AS end_day, CAST(count(*) AS INTEGER) AS days, sum(r) AS total, max(r) AS peak
FROM h GROUP BY stn, g HAVING count(*) >= 2
"""

# DuckDB SQL stating the rainfall exceeded once in 10, 50 and 100 years over the table surface_obs.
RAINFALL_RETURN_LEVELS_SQL = """
WITH y AS (SELECT stn, year(tm) AS year, max(rn_d99) AS r FROM surface_obs WHERE rn_d99 >= 0 GROUP BY 1, 2),
g AS (SELECT stn, CAST(count(*) AS INTEGER) AS years, avg(r) AS m, stddev_samp(r) * sqrt(6) / pi() AS b FROM y GROUP BY 1 HAVING count(*) >= 10)
SELECT stn, years, m - b * (0.5772156649 + ln(-ln(1 - 1 / 10.0))) AS level_10, m - b * (0.5772156649 + ln(-ln(1 - 1 / 50.0))) AS level_50,
       m - b * (0.5772156649 + ln(-ln(1 - 1 / 100.0))) AS level_100 FROM g
"""

# DuckDB SQL stating the warm days and cold nights, from the dates of every season in every year.
WARM_DAYS_COLD_NIGHTS_SQL = """
WITH d AS (SELECT stn, CAST(tm AS DATE) AS day, max(CASE WHEN ta_max > -99 THEN ta_max END) AS hi, min(CASE WHEN ta_min > -99 THEN ta_min END) AS lo
           FROM surface_obs WHERE tm IS NOT NULL GROUP BY 1, 2),
k AS (SELECT month(x) AS m, day(x) AS n FROM (SELECT DATE '2000-01-01' + CAST(i AS INTEGER) AS x FROM range(366) r(i))),
y AS (SELECT CAST(i AS INTEGER) AS y FROM range((SELECT min(year(day)) - 1 FROM d), (SELECT max(year(day)) + 2 FROM d)) r(i)),
a AS (SELECT m, n, make_date(y, m, least(n, day(last_day(make_date(y, m, 1))))) AS same FROM k, y),
s AS (SELECT m, n, same + CAST(i AS INTEGER) AS day FROM a, range(-2, 3) r(i)),
l AS (SELECT stn, m, n, quantile_disc(hi, 0.9) AS warm, quantile_disc(lo, 0.1) AS cold FROM d JOIN s USING (day) GROUP BY 1, 2, 3)
SELECT d.stn, CAST(year(day) AS INTEGER) AS year, CAST(count(hi) AS INTEGER) AS days_max, CAST(count(*) FILTER (WHERE hi > warm) AS INTEGER) AS warm_days,
       CAST(count(lo) AS INTEGER) AS days_min, CAST(count(*) FILTER (WHERE lo < cold) AS INTEGER) AS cold_nights
FROM d JOIN l ON l.stn IS NOT DISTINCT FROM d.stn AND m = month(day) AND n = day(day) WHERE hi IS NOT NULL OR lo IS NOT NULL GROUP BY 1, 2
"""
