"""Explicit schemas for the input tables. Schemas are never inferred from files."""

# Air and soil temperature in Celsius, relative humidity in %, rain in l/m^2, radiation in MJ/m^2, wind in km/h.
WEATHER_MEASURES = (
    "temp_max",
    "temp_mean",
    "temp_min",
    "soil_max",
    "soil_mean",
    "soil_min",
    "rh_max",
    "rh_mean",
    "rh_min",
    "rain",
    "radiation",
    "wind_max",
    "wind_mean",
)
FORECAST_MEASURES = (
    "temp_max",
    "temp_mean",
    "temp_min",
    "rh_max",
    "rh_mean",
    "rh_min",
    "rain_chance",
    "wind_mean",
)

STATION_DAY_KEY = ("station_id", "obs_date")
MUNICIPALITY_DAY_KEY = ("municipality_id", "obs_date")

TABLE_SCHEMAS = {
    "stations": {
        "station_id": "bigint",
        "place": "string",
        "altitude_m": "int",
        "lat": "double",
        "lon": "double",
    },
    "municipalities": {
        "municipality_id": "bigint",
        "municipality_name": "string",
        "altitude_m": "int",
        "station_id": "bigint",
        "lat": "double",
        "lon": "double",
    },
    "station_distances": {
        "municipality_id": "bigint",
        "station_id": "bigint",
        "distance_km": "double",
        "altitude_diff_m": "int",
    },
    "plots": {"plot_id": "bigint", "plot_name": "string", "municipality_id": "bigint"},
    "captures": {
        "capture_id": "bigint",
        "plot_id": "bigint",
        "capture_date": "date",
        "moths": "int",
    },
    "capture_edits": {
        "edit_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "edit_kind": "string",
        "capture_id": "bigint",
        "plot_id": "bigint",
        "date_text": "string",
        "date_origin": "string",
        "moths_text": "string",
    },
    "weather_daily": {
        "station_id": "bigint",
        "obs_date": "date",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
    },
    "weather_payloads": {
        "payload_id": "bigint",
        "station_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "request_group": "string",
        "body": "string",
    },
    "weather_repairs": {
        "repair_id": "bigint",
        "station_id": "bigint",
        "repair_kind": "string",
        "date_from": "date",
        "date_to": "date",
        "requested_at": "timestamp_ntz",
    },
    "forecasts": {
        "municipality_id": "bigint",
        "forecast_date": "date",
        **dict.fromkeys(FORECAST_MEASURES, "double"),
    },
    "forecast_payloads": {
        "payload_id": "bigint",
        "municipality_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "predictions": {
        "municipality_id": "bigint",
        "risk_date": "date",
        "probability": "double",
        "detected": "int",
        "at_risk": "int",
    },
}


def get_schema_ddl(table_name: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table_name].items()
    )
