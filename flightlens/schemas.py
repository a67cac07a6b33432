"""Fixed schemas of the response log, raw document tables and warehouse."""

from pyspark.sql import types as T

META = T.StructType([
    T.StructField("airport", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("request_code", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FEED_RAW = T.StructType([
    T.StructField("flight_iata", T.StringType()),
    T.StructField("dep_time_utc", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("meta", META),
])

LOOKUP_RAW = T.StructType([
    T.StructField("iata_code", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("meta", META),
])

AIRPORTS = T.StructType([
    T.StructField("airport_id", T.LongType()),
    T.StructField("iata_code", T.StringType()),
    T.StructField("icao_code", T.StringType()),
    T.StructField("name", T.StringType()),
])

AIRLINES = T.StructType([
    T.StructField("airline_id", T.LongType()),
    T.StructField("iata_code", T.StringType()),
    T.StructField("icao_code", T.StringType()),
    T.StructField("name", T.StringType()),
])

FLIGHTS = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("flight_iata", T.StringType()),
    T.StructField("flight_icao", T.StringType()),
    T.StructField("flight_number", T.StringType()),
    T.StructField("airline_id", T.LongType()),
    T.StructField("dep_airport_id", T.LongType()),
    T.StructField("arr_airport_id", T.LongType()),
])

FLIGHT_DELAYS = T.StructType([
    T.StructField("delay_id", T.LongType()),
    T.StructField("flight_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("dep_time_utc", T.TimestampType()),
    T.StructField("dep_estimated_utc", T.TimestampType()),
    T.StructField("arr_time_utc", T.TimestampType()),
    T.StructField("arr_estimated_utc", T.TimestampType()),
    T.StructField("dep_delay", T.IntegerType()),
    T.StructField("arr_delay", T.IntegerType()),
    T.StructField("total_delay", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("collected_at", T.TimestampType()),
])

HUBS = T.StructType([
    T.StructField("hub_code", T.StringType()),
    T.StructField("list_pos", T.IntegerType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("airline", T.StringType()),
    T.StructField("origin_airport", T.StringType()),
    T.StructField("destination_airport", T.StringType()),
    T.StructField("scheduled_dep_hour", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("duration", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("flight_iata", T.StringType()),
    T.StructField("dep_time_utc", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Order of an observation in a raw merge: known time first by time, current
# documents before records at the same time, then response number and position.
OBSERVATION_ORDER = T.StructType([
    T.StructField("has_time", T.BooleanType()),
    T.StructField("t", T.TimestampType()),
    T.StructField("src", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("tb", T.LongType()),
])

# Raw documents as stored: the fixed columns plus, per field, the order of
# the observation that set it, and the order of the latest observation.
# Keeping them makes a merge batch by batch equal one merge of everything.
ORDER_COLUMNS = [
    T.StructField("field_ord", T.MapType(T.StringType(), OBSERVATION_ORDER)),
    T.StructField("doc_ord", OBSERVATION_ORDER),
]
FEED_RAW_STORED = T.StructType(FEED_RAW.fields + ORDER_COLUMNS)
LOOKUP_RAW_STORED = T.StructType(LOOKUP_RAW.fields + ORDER_COLUMNS)

# Order of an observation of an airport or airline: current row, lookup or delay
# record, then known time first by time, then two texts and a place that break ties.
MEMBER_ORDER = T.StructType([
    T.StructField("src", T.IntegerType()),
    T.StructField("a0", T.BooleanType()),
    T.StructField("a", T.TimestampType()),
    T.StructField("b0", T.BooleanType()),
    T.StructField("b", T.StringType()),
    T.StructField("c0", T.BooleanType()),
    T.StructField("c", T.StringType()),
    T.StructField("sub", T.IntegerType()),
])

# Airports and airlines as stored: with the order of the observations that set
# the ICAO code and the name, so that an older one landing later changes neither.
MEMBER_ORDERS = [T.StructField("icao_ord", MEMBER_ORDER), T.StructField("name_ord", MEMBER_ORDER)]

RAW_TABLES = {
    "delays_raw": FEED_RAW,
    "flights_raw": FEED_RAW,
    "airports_raw": LOOKUP_RAW,
    "airlines_raw": LOOKUP_RAW,
}

WAREHOUSE_TABLES = {
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "flights": FLIGHTS,
    "flight_delays": FLIGHT_DELAYS,
}

ALL_TABLES = {
    **RAW_TABLES,
    **WAREHOUSE_TABLES,
    "api_responses": API_RESPONSES,
    "hubs": HUBS,
    "score_requests": SCORE_REQUESTS,
    "quarantine": QUARANTINE,
}

# Running counts of the response log, and which response numbers they cover:
# bit i of a word stands for number 64 * word + i.
COLLECTION_COUNTS = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("request_code", T.StringType()),
    T.StructField("n_responses", T.LongType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("n_empty", T.LongType()),
])
SEEN_RESPONSES = T.StructType([T.StructField("word", T.LongType()), T.StructField("bits", T.LongType())])

# Model features in the order the encoder lays them out.
FEATURES = [
    "airline", "origin_airport", "destination_airport",
    "scheduled_dep_hour", "day_of_week", "month", "duration",
]
CATEGORICAL_FEATURES = FEATURES[:3]
NUMERIC_FEATURES = FEATURES[3:]
TARGET = "dep_delay"

# Schemas the table store writes and reads.
STORED_TABLES = {
    **ALL_TABLES,
    "delays_raw": FEED_RAW_STORED,
    "flights_raw": FEED_RAW_STORED,
    "airports_raw": LOOKUP_RAW_STORED,
    "airlines_raw": LOOKUP_RAW_STORED,
    "airports": T.StructType(AIRPORTS.fields + MEMBER_ORDERS),
    "airlines": T.StructType(AIRLINES.fields + MEMBER_ORDERS),
    "collection_counts": COLLECTION_COUNTS,
    "seen_responses": SEEN_RESPONSES,
}
