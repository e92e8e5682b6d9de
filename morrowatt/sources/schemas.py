"""Explicit schemas for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable fields from ``base``, with ``columns`` adding fields or overriding their types."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ZONES_SCHEMA = build_schema(
    zone_id=LONG, zone_name=STRING, area_id=LONG, min_mw=DOUBLE, max_mw=DOUBLE
)
CITIES_SCHEMA = build_schema(
    city=STRING,
    area_id=LONG,
    request_pos=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    weight=DOUBLE,
)

# Batch reads take measurement schemas from the files, but streaming reads require an explicit schema. The export feed
# declares every column; the history and real-time feeds declare only those needed to compute demand.
_MEASUREMENT_BASE_SCHEMA = build_schema(
    row_id=LONG,
    zone_id=LONG,
    date_heure=TIMESTAMP,
    date=STRING,
    heure=STRING,
    nature=STRING,
)
HISTORY_FEED_SCHEMA = build_schema(
    _MEASUREMENT_BASE_SCHEMA, consommation=INT, prevision_j1=INT
)
REALTIME_FEED_SCHEMA = build_schema(
    _MEASUREMENT_BASE_SCHEMA, consommation=DOUBLE, prevision_j1=LONG
)
EXPORT_FEED_SCHEMA = build_schema(
    _MEASUREMENT_BASE_SCHEMA,
    consommation=STRING,
    prevision_j1=LONG,
    nucleaire=LONG,
    eolien=STRING,
    solaire=LONG,
    hydraulique=LONG,
    gaz=LONG,
    charbon=LONG,
    fioul=LONG,
    bioenergies=LONG,
    ech_physiques=LONG,
    taux_co2=LONG,
    ech_comm_allemagne_belgique=STRING,
    hydraulique_fil_eau_eclusee=STRING,
    eolien_terrestre=LONG,
    eolien_offshore=LONG,
    stockage_batterie=DOUBLE,
    destockage_batterie=STRING,
    fetched_at=TIMESTAMP,
)

PUBLICATIONS_SCHEMA = build_schema(row_id=LONG, published_at=TIMESTAMP)

WEATHER_ARCHIVE_SCHEMA = build_schema(
    time_utc=TIMESTAMP, city=STRING, temperature=DOUBLE
)
WEATHER_FORECASTS_SCHEMA = build_schema(WEATHER_ARCHIVE_SCHEMA, issued=DATE)
WEATHER_PAYLOADS_SCHEMA = build_schema(
    payload_id=LONG, area_id=LONG, kind=STRING, fetched_at=TIMESTAMP, body=STRING
)

FORECAST_SCHEMA = build_schema(
    zone_id=LONG,
    issue_date=DATE,
    target_hour_utc=TIMESTAMP,
    issued_at=TIMESTAMP,
    forecast_mw=DOUBLE,
    benchmark_mw=DOUBLE,
    naive_mw=DOUBLE,
    temperature_c=DOUBLE,
    model_version=STRING,
)
FORECAST_BATCHES_SCHEMA = build_schema(
    FORECAST_SCHEMA, batch_id=LONG, is_repair=BOOLEAN
)
FORECAST_LOG_SCHEMA = build_schema(
    FORECAST_SCHEMA,
    actual_mw=DOUBLE,
    benchmark_published_mw=DOUBLE,
    batch_id=LONG,
    was_repair=BOOLEAN,
    earlier_repair=LONG,
)

SCORES_SCHEMA = build_schema(mape=DOUBLE, mae_mw=DOUBLE, bias_pct=DOUBLE)
MODEL_RUNS_SCHEMA = build_schema(
    run_id=LONG,
    zone_id=LONG,
    version=STRING,
    trained_at=TIMESTAMP,
    data_until=TIMESTAMP,
    train_rows=LONG,
    holdout=build_schema(
        hours=LONG,
        model=SCORES_SCHEMA,
        naive_last_week=SCORES_SCHEMA,
        realtime_hours=LONG,
        benchmark=SCORES_SCHEMA,
        model_on_realtime=SCORES_SCHEMA,
        naive_on_realtime=SCORES_SCHEMA,
    ),
    params=STRING,
    features=ArrayType(STRING),
    library_version=STRING,
    artifact=STRING,
)
