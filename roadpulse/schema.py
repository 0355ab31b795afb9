"""Column names and types of the landed lines, the processed readings,
the topic's wire format and the predictions table."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed lines as received, one row per CSV line.
RAW_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("timestamp_text", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("vehicle_count", T.IntegerType()),
    T.StructField("traffic_speed_kmh", T.DoubleType()),
    T.StructField("road_occupancy_pct", T.DoubleType()),
    T.StructField("traffic_light_state", T.StringType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("accident_report", T.IntegerType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("ride_sharing_demand", T.IntegerType()),
    T.StructField("parking_availability", T.IntegerType()),
    T.StructField("emission_levels_g_km", T.DoubleType()),
    T.StructField("energy_consumption_l_h", T.DoubleType()),
    T.StructField("traffic_condition", T.StringType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The measurement columns every reading carries, in sink order.
MEASUREMENTS = [
    "latitude", "longitude", "vehicle_count", "traffic_speed_kmh", "road_occupancy_percent",
    "traffic_light_state", "weather_condition", "accident_report", "sentiment_score",
    "ride_sharing_demand", "parking_availability", "emission_levels_g_km", "energy_consumption_l_h",
    "traffic_condition",
]
DOUBLE_MEASUREMENTS = [
    "latitude", "longitude", "traffic_speed_kmh", "road_occupancy_percent", "sentiment_score",
    "emission_levels_g_km", "energy_consumption_l_h",
]
TEXT_MEASUREMENTS = ["traffic_light_state", "weather_condition", "traffic_condition"]
DATE_PARTS = ["year", "month", "day"]

# Processed readings: the ingest output, partitioned by the date parts.
PROCESSED_COLUMNS = ["line_no", "reading_ts"] + MEASUREMENTS + DATE_PARTS

_RAW_TYPES = {field.name: field.dataType for field in RAW_SCHEMA.fields}
_OTHER_TYPES = {"reading_ts": T.TimestampType(), "road_occupancy_percent": T.DoubleType(), **dict.fromkeys(DATE_PARTS, T.IntegerType())}
PROCESSED_SCHEMA = T.StructType([T.StructField(name, _OTHER_TYPES.get(name) or _RAW_TYPES[name]) for name in PROCESSED_COLUMNS])

# The predictions table, in the order its DDL declares.
SINK_COLUMNS = MEASUREMENTS + DATE_PARTS + ["hour", "is_weekend", "prediction"]

# Wire field names of one topic message and the sink column each becomes.
WIRE_TO_SINK = {
    "Timestamp": "timestamp_text",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Vehicle_Count": "vehicle_count",
    "Traffic_Speed_kmh": "traffic_speed_kmh",
    "Road_Occupancy_%": "road_occupancy_percent",
    "Traffic_Light_State": "traffic_light_state",
    "Weather_Condition": "weather_condition",
    "Accident_Report": "accident_report",
    "Sentiment_Score": "sentiment_score",
    "Ride_Sharing_Demand": "ride_sharing_demand",
    "Parking_Availability": "parking_availability",
    "Emission_Levels_g_km": "emission_levels_g_km",
    "Energy_Consumption_L_h": "energy_consumption_l_h",
    "Traffic_Condition": "traffic_condition",
    "year": "year",
    "month": "month",
    "day": "day",
}
SINK_TO_WIRE = {v: k for k, v in WIRE_TO_SINK.items()}

_INT_FIELDS = {"Vehicle_Count", "Accident_Report", "Ride_Sharing_Demand", "Parking_Availability", "year", "month", "day"}
_TEXT_FIELDS = {"Timestamp", "Traffic_Light_State", "Weather_Condition", "Traffic_Condition"}

# Fractional wire fields are decoded as double straight from the JSON text,
# so no precision is lost to a 32-bit float on the way in.
WIRE_SCHEMA = T.StructType([
    T.StructField(
        name,
        T.IntegerType() if name in _INT_FIELDS else T.StringType() if name in _TEXT_FIELDS else T.DoubleType(),
    )
    for name in WIRE_TO_SINK
])

# Decoded message columns under sink names, timestamp still as text.
DECODED_COLUMNS = [WIRE_TO_SINK[f.name] for f in WIRE_SCHEMA.fields]

# The columns a topic source hands over, whatever the transport.
TOPIC_COLUMNS = ["kafka_partition", "msg_offset", "topic", "broker_ts", "msg_key", "payload"]

# Class codes the predictions table uses for the observed label.
LABEL_CODES = {"Low": 0.0, "Medium": 1.0, "High": 2.0}

# The three model-comparison candidates, in their declared order.
CANDIDATE_MODELS = ["Random Forest", "Logistic Regression", "Support Vector Machine"]
