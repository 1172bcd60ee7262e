"""Table layouts: column names, types and display labels of the weather tables.

Loads bind CSV fields by position, so the order of every list here matters.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The 56 fields of the daily land report, in feed order.
SURFACE_COLUMNS = [
    "tm", "stn", "ws_avg", "wr_day", "wd_max", "ws_max", "ws_max_tm", "wd_ins", "ws_ins",
    "ws_ins_tm", "ta_avg", "ta_max", "ta_max_tm", "ta_min", "ta_min_tm", "td_avg", "ts_avg",
    "tg_min", "hm_avg", "hm_min", "hm_min_tm", "pv_avg", "ev_s", "ev_l", "fg_dur", "pa_avg",
    "ps_avg", "ps_max", "ps_max_tm", "ps_min", "ps_min_tm", "ca_tot", "ss_day", "ss_dur",
    "ss_cmb", "si_day", "si_60m_max", "si_60m_max_tm", "rn_day", "rn_d99", "rn_dur",
    "rn_60m_max", "rn_60m_max_tm", "rn_10m_max", "rn_10m_max_tm", "rn_pow_max",
    "rn_pow_max_tm", "sd_new", "sd_new_tm", "sd_max", "sd_max_tm", "te_05", "te_10", "te_15",
    "te_30", "te_50",
]

# Times of day (hhmm text, leading zeros kept) among the surface fields.
SURFACE_TIME_COLUMNS = [c for c in SURFACE_COLUMNS if c.endswith("_tm") and c != "tm"]

# The 45 numeric measures of the land feed.
SURFACE_MEASURES = [c for c in SURFACE_COLUMNS if c not in ("tm", "stn") and c not in SURFACE_TIME_COLUMNS]


def _surface_type(name: str) -> DataType:
    if name == "tm":
        return DateType()
    if name == "stn":
        return IntegerType()
    if name in SURFACE_TIME_COLUMNS:
        return StringType()
    return DoubleType()


# Typed land table (raw_data.surface_kor).
SURFACE_SCHEMA = StructType([StructField(c, _surface_type(c)) for c in SURFACE_COLUMNS])

# Typed land station table (raw_data.station_surface_kor).
STATION_SCHEMA = StructType([
    StructField("stn_id", IntegerType()),
    StructField("lon_degree", DoubleType()),
    StructField("lat_degree", DoubleType()),
    StructField("stn_sp", StringType()),
    StructField("ht_m", DoubleType()),
    StructField("ht_pa_m", DoubleType()),
    StructField("ht_ta_m", DoubleType()),
    StructField("ht_wd_m", DoubleType()),
    StructField("ht_rn_m", DoubleType()),
    StructField("stn_ad", StringType()),
    StructField("stn_ko", StringType()),
    StructField("stn_en", StringType()),
    StructField("fct_id", StringType()),
    StructField("law_id", StringType()),
])

# Typed marine table (raw_data.marine_kor); tm_kst is the observation day.
MARINE_SCHEMA = StructType([
    StructField("tm_kst", DateType()),
    StructField("stn_id", IntegerType()),
    StructField("stn_ko", StringType()),
    StructField("lon_deg", DoubleType()),
    StructField("lat_deg", DoubleType()),
    StructField("wh_m", DoubleType()),
    StructField("wd_deg", DoubleType()),
    StructField("ws_m_s", DoubleType()),
    StructField("ws_gst", DoubleType()),
    StructField("tw_c", DoubleType()),
    StructField("ta_c", DoubleType()),
    StructField("pa_hpa", DoubleType()),
    StructField("hm_percent", DoubleType()),
])

# The saved table of each delivered feed. Lines that a load sets aside go to the table's name with ``_rejects``.
LOADED_TABLES = {"station": "raw_data.station_surface_kor", "surface": "raw_data.surface_kor", "marine": "raw_data.marine_kor"}

# Marine CSV header names and the table column each binds to.
MARINE_HEADER_TO_COLUMN = {
    "TM_KST": "tm_kst", "STN_ID": "stn_id", "STN_KO": "stn_ko", "LON_deg": "lon_deg",
    "LAT_deg": "lat_deg", "WH_m": "wh_m", "WD_deg": "wd_deg", "WS_m/s": "ws_m_s",
    "WS_GST": "ws_gst", "TW_C": "tw_c", "TA_C": "ta_c", "PA_hPa": "pa_hpa", "HM_%": "hm_percent",
}

# Original marine header in file order.
MARINE_HEADER = list(MARINE_HEADER_TO_COLUMN)

# Header names that are not valid column names get a safe spelling in DataFrames.
SAFE_NAMES = {"WS_m/s": "WS_m_s", "HM_%": "HM_pct"}
ORIGINAL_NAMES = {v: k for k, v in SAFE_NAMES.items()}

# Station list header as delivered (the second name is spelled this way in the feed).
STATION_HEADER = [
    "STN_ID", "LON_degee", "LAT_degree", "STN_SP", "HT_m", "HT_PA_m", "HT_TA_m", "HT_WD_m",
    "HT_RN_m", "STN_AD", "STN_KO", "STN_EN", "FCT_ID", "LAW_ID",
]

SURFACE_DAILY_TABLE = "analytics.surface_kor_daily_analytics"
MARINE_DAILY_TABLE = "analytics.marine_kor_daily_analytics"
ANNUAL_TABLE = "analytics.surface_kor_annualy_temperature"

# Korean display labels of the analytics tables, internal name -> label, in output order.
SURFACE_DAILY_LABELS = {
    "obs_date": "관측시각", "station": "Station", "stn_ko": "지역", "lon_degree": "경도",
    "lat_degree": "위도", "ta_avg": "평균기온", "ta_max": "최고기온", "ta_min": "최저기온",
    "hm_avg": "평균습도", "rn_d99": "강수량",
}
MARINE_DAILY_LABELS = {
    "obs_date": "관측시각", "stn_id": "ID", "stn_ko": "지점", "lon_deg": "경도", "lat_deg": "위도",
    "tw_c": "해수면 온도", "ta_c": "기온", "hm_percent": "습도",
}
ANNUAL_LABELS = {
    "year": "year", "ta_max_mean": "최고기온", "ta_avg_mean": "평균기온", "ta_min_mean": "최저기온",
    "ta_max_change": "최고기온 변화량", "ta_avg_change": "평균기온 변화량",
    "ta_min_change": "최저기온 변화량",
}

# Columns of the marine observation table, in table order.
MARINE_OBS_COLUMNS = [
    "tm_kst", "stn_id", "stn_ko", "lon_deg", "lat_deg", "wh_m", "wd_deg", "ws_m_s", "ws_gst",
    "tw_c", "ta_c", "pa_hpa", "hm_percent", "tp", "received_at",
]
