"""Source table schemas, with columns in storage order."""

from __future__ import annotations


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


# Data quality flags set on field observations by the upstream cleaning process.
OBSERVATION_FLAGS = (
    "flag_columna_sin_nombre_no_duplica_lote",
    "flag_fecha_corregida",
    "flag_ninfas_corregida",
    "flag_lote_cero_extra_ambiguo",
    "flag_lote_posible_cero_extra",
    "flag_fecha_faltante",
    "flag_fecha_sospechosa",
    "flag_zafra_faltante",
    "flag_estrato_faltante",
    "flag_codigo_finca_faltante",
    "flag_ingenio_faltante",
    "flag_variedad_faltante",
    "flag_area_cero_o_negativa",
    "flag_area_mayor_100ha",
    "flag_coordenada_faltante",
    "flag_coordenada_invalida",
    "flag_coordenada_fuera_pais",
    "flag_edad_no_interpretable",
    "flag_edad_unidad_inferida",
    "flag_ninfas_outlier",
    "flag_adultos_outlier",
    "flag_ninfas_posible_error_muestreo",
    "flag_ninfas_extremo",
    "flag_adultos_extremo",
    "flag_duplicado_exacto",
)

# One record per spreadsheet row of a field visit: source location, raw values and cleaned values.
FIELD_SAMPLES = {
    **_columns_of_type("string", "record_id", "source_file", "source_sheet"),
    "source_row": "int",
    **_columns_of_type(
        "string",
        "ingenio_raw",
        "fecha_raw",
        "zafra_raw",
        "estrato_raw",
        "codigo_finca_raw",
        "finca_raw",
    ),
    **_columns_of_type(
        "string",
        "lote_raw",
        "coordenadas_raw",
        "area_ha_raw",
        "variedad_raw",
        "ciclo_corte_raw",
    ),
    **_columns_of_type(
        "string",
        "no_muestreo_raw",
        "edad_cana_raw",
        "ninfas_tallo_raw",
        "adultos_tallo_raw",
    ),
    "ingenio": "string",
    "fecha": "date",
    **_columns_of_type(
        "string",
        "zafra",
        "estrato",
        "estrato_grupo",
        "codigo_finca",
        "finca_normalizada",
        "lote",
    ),
    **_columns_of_type(
        "string", "mill_name", "environmental_lot_key", "productivity_lot_key"
    ),
    **_columns_of_type("double", "longitude", "latitude"),
    "coordenada_formato": "string",
    "area_ha": "double",
    **_columns_of_type("string", "variedad_clave", "variedad_canonica"),
    **_columns_of_type("int", "ciclo_corte", "no_muestreo"),
    "edad_cana_valor": "double",
    **_columns_of_type("string", "edad_cana_unidad", "habito_crecimiento"),
    **_columns_of_type("double", "ninfas_tallo", "adultos_tallo"),
    **_columns_of_type(
        "string", "nivel_ninfas", "nivel_adultos", "lote_candidato_sin_cero_extra"
    ),
    "lote_candidato_repeticiones": "int",
    **_columns_of_type(
        "string", "dedupe_fingerprint", "observation_key", "cleaning_version"
    ),
    "ingested_at_utc": "timestamp",
    "qa_flag_count": "int",
    "qa_status": "string",
    **_columns_of_type("boolean", *OBSERVATION_FLAGS),
}

SAMPLE_UPLOADS = {
    **_columns_of_type("bigint", "line_id", "upload_id"),
    **_columns_of_type("string", *FIELD_SAMPLES, "comentario"),
}

LOT_CLIMATE = {
    "cod_cg": "string",
    "fecha_inicio": "date",
    "mes": "int",
    "zafra": "string",
    **_columns_of_type(
        "double",
        "precipitacion_sum",
        "eto_sum",
        "temperatura_mean",
        "temperatura_max",
        "temperatura_min",
    ),
    **_columns_of_type(
        "double",
        "humedad_relativa",
        "radiacion_sum",
        "indice_calor_max",
        "mojadura_mean",
    ),
}

HARVEST_RECORDS = {
    **_columns_of_type("string", "lote", "zafra", "cierre"),
    **_columns_of_type(
        "string", "variedad", "grupo_de_suelo", "familia_de_suelo", "grupo_de_humedad"
    ),
    "area": "double",
    "no_corte": "int",
    **_columns_of_type("string", "codigo_zae", "estrato"),
    "toneladas_ha": "double",
}

# The map extract without the geometry column, which accounts for nearly all of its size.
SLIM_SHAPES = {
    "shape_year": "int",
    **_columns_of_type(
        "string",
        "mill_code",
        "mill_name",
        "environmental_lot_key",
        "productivity_lot_key",
    ),
    **_columns_of_type("double", "centroid_lon", "centroid_lat"),
    **_columns_of_type(
        "double", "area_ha", "area_ha_dissolved", "perimeter_m", "perimeter_m_dissolved"
    ),
    **_columns_of_type("boolean", "geometry_valid", "geometry_empty"),
}

TRAINING_ROWS = {
    "record_id": "string",
    "zafra": "int",
    **_columns_of_type(
        "string", "prediction_date", "lote", "ingenio", "variedad", "grupo_de_suelo"
    ),
    **_columns_of_type(
        "double",
        "rain_30d",
        "ndvi",
        "temp_mean_c",
        "humidity_pct",
        "leaf_wetness_h",
        "wind_kmh",
    ),
    "sensor_height_m": "double",
    **_columns_of_type("int", "crop_age_days", "no_corte"),
    "irrigated": "boolean",
    "treatment_cost": "double",
    "target": "int",
}

TABLES = {
    "field_samples": FIELD_SAMPLES,
    "sample_uploads": SAMPLE_UPLOADS,
    "lot_climate": LOT_CLIMATE,
    "harvest_records": HARVEST_RECORDS,
    "lot_shapes": {**SLIM_SHAPES, "geometry_wkt": "string"},
    "vegetation_indices": {
        "lote": "string",
        "fecha": "date",
        **_columns_of_type("double", "ndvi", "ndwi", "cloud_pct"),
    },
    "radar_readings": {
        "lote": "string",
        "fecha": "date",
        "orbit": "string",
        **_columns_of_type("double", "vv_db", "vh_db"),
    },
    "enso_forecasts": {
        "forecast_year": "int",
        "target_season": "string",
        **_columns_of_type("double", "la_nina_pct", "neutral_pct", "el_nino_pct"),
    },
    "enso_indices": {
        **_columns_of_type("int", "year", "month"),
        **_columns_of_type("double", "oni", "nino34", "soi", "mei", "pdo", "amo"),
    },
    "training_rows": TRAINING_ROWS,
    "risk_scores": {
        "score_id": "bigint",
        **_columns_of_type("string", "model_name", "record_id", "zafra", "lote"),
        "actual_target": "int",
        "predicted_probability": "double",
    },
}

# Placeholder the map export writes for lots that have neither a farm code nor a lot number.
PLACEHOLDER_LOT_KEY = "nan-nan"
