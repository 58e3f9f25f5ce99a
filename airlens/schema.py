"""Column names and types of the observation tables."""

from __future__ import annotations

# The 21 satellite readings, in the order of the readings table.
READINGS = [
    "sulphurdioxide_so2_column_number_density",
    "sulphurdioxide_so2_column_number_density_amf",
    "sulphurdioxide_so2_slant_column_number_density",
    "sulphurdioxide_so2_column_number_density_15km",
    "carbonmonoxide_co_column_number_density",
    "carbonmonoxide_h2o_column_number_density",
    "nitrogendioxide_no2_column_number_density",
    "nitrogendioxide_tropospheric_no2_column_number_density",
    "nitrogendioxide_stratospheric_no2_column_number_density",
    "nitrogendioxide_no2_slant_column_number_density",
    "nitrogendioxide_tropopause_pressure",
    "formaldehyde_tropospheric_hcho_column_number_density",
    "formaldehyde_tropospheric_hcho_column_number_density_amf",
    "formaldehyde_hcho_slant_column_number_density",
    "ozone_o3_column_number_density",
    "ozone_o3_column_number_density_amf",
    "ozone_o3_slant_column_number_density",
    "ozone_o3_effective_temperature",
    "cloud_cloud_fraction",
    "cloud_surface_albedo",
    "uvaerosolindex_absorbing_aerosol_index",
]

TARGET = "pm2_5"

# Identifying and place columns that precede the readings, with Spark types.
KEY_COLUMNS = [
    ("id", "string"),
    ("site_id", "string"),
    ("site_latitude", "double"),
    ("site_longitude", "double"),
    ("city", "string"),
    ("country", "string"),
    ("date", "date"),
    ("hour", "int"),
    ("month", "int"),
]

SCORING_COLUMNS = KEY_COLUMNS + [(c, "double") for c in READINGS]
READINGS_TABLE_COLUMNS = SCORING_COLUMNS + [(TARGET, "double")]

# Numeric model inputs: the readings plus hour, month and coordinates.
MODEL_FEATURES = READINGS + ["hour", "month", "site_latitude", "site_longitude"]

# The readings and the target: the columns profiled for outliers and correlation.
READINGS_AND_TARGET = READINGS + [TARGET]

PLACE_COLUMNS = ["city", "country"]
