"""Declared schemas of the raw extracts.

Raw feeds arrive as text: every measure is read as a string and typed later,
so a malformed value can be quarantined instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen travel measures of a trip record, in extract order.
TRIP_MEASURES = (
    "pop_stay_at_home",
    "pop_not_stay_at_home",
    "trips",
    "trips_1",
    "trips_1_3",
    "trips_3_5",
    "trips_5_10",
    "trips_10_25",
    "trips_25_50",
    "trips_50_100",
    "trips_100_250",
    "trips_250_500",
    "trips_500",
)

# The ten trip-distance bands, shortest first.
TRIP_BANDS = TRIP_MEASURES[3:]

TRIP_TEXT_COLUMNS = (
    "row_id",
    "level",
    "date",
    "state_fips",
    "state_code",
    "county_fips",
    "county",
)

TRIP_RECORDS = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRIP_TEXT_COLUMNS + TRIP_MEASURES]
    + [T.StructField("published_at", T.TimestampType())]
)

# Vaccination extract columns in extract order; all text but the publication time.
VACCINATION_TEXT_COLUMNS = (
    "date",
    "fips",
    "mmwr_week",
    "recip_county",
    "recip_state",
    "completeness_pct",
    "administered_dose1_recip",
    "administered_dose1_pop_pct",
    "series_complete_yes",
    "series_complete_pop_pct",
    "series_complete_12plus",
    "series_complete_12pluspop_pct",
    "series_complete_18plus",
    "series_complete_18pluspop_pct",
    "series_complete_65plus",
    "series_complete_65pluspop_pct",
    "administered_dose1_recip_18plus",
    "administered_dose1_recip_18pluspop_pct",
    "administered_dose1_recip_65plus",
    "administered_dose1_recip_65pluspop_pct",
    "booster_doses",
    "booster_doses_vax_pct",
    "booster_doses_18plus",
    "booster_doses_65plus",
    "svi_ctgy",
    "metro_status",
    "census2019",
)

VACCINATION_RECORDS = T.StructType(
    [T.StructField(c, T.StringType()) for c in VACCINATION_TEXT_COLUMNS]
    + [T.StructField("published_at", T.TimestampType())]
)

CLIMATE_LINES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line", T.StringType())]
)

CLIMATE_INDEX = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("html", T.StringType())]
)

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()

CENSUS_ESTIMATES = T.StructType(
    [
        T.StructField(n, t)
        for n, t in (
            ("SUMLEV", _S),
            ("STATE", _L),
            ("COUNTY", _L),
            ("STNAME", _S),
            ("CTYNAME", _S),
            ("YEAR", _L),
            ("POPESTIMATE", _L),
            ("POPEST_MALE", _L),
            ("POPEST_FEM", _L),
            ("AGE18PLUS_TOT", _L),
            ("AGE18PLUS_MALE", _L),
            ("AGE18PLUS_FEM", _L),
            ("AGE65PLUS_TOT", _L),
            ("MEDIAN_AGE_TOT", _D),
        )
    ]
)

ELECTION_RETURNS = T.StructType(
    [
        T.StructField(n, t)
        for n, t in (
            ("year", _L),
            ("state", _S),
            ("state_po", _S),
            ("county_name", _S),
            ("county_fips", _L),
            ("office", _S),
            ("candidate", _S),
            ("party", _S),
            ("candidatevotes", _L),
            ("totalvotes", _L),
            ("version", _L),
            ("mode", _S),
        )
    ]
)

URBAN_RURAL_CODES = T.StructType(
    [
        T.StructField(n, t)
        for n, t in (
            ("FIPS_code", _L),
            ("State_Abr", _S),
            ("County_name", _S),
            ("CBSA_title", _S),
            ("CBSA_2012_pop", _L),
            ("County_2012_pop", _L),
            ("_2013_code", _L),
            ("_2006_code", _L),
            ("_1990_based_code", _L),
        )
    ]
)

RAW_SCHEMAS = {
    "trip_records": TRIP_RECORDS,
    "vaccination_records": VACCINATION_RECORDS,
    "climate_lines": CLIMATE_LINES,
    "climate_index": CLIMATE_INDEX,
    "census_estimates": CENSUS_ESTIMATES,
    "election_returns": ELECTION_RETURNS,
    "urban_rural_codes": URBAN_RURAL_CODES,
}
