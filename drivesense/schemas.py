"""Explicit schemas of the input and output tables."""

from pyspark.sql import types as T

SENSOR_READINGS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("acc_x", T.DoubleType()),
    T.StructField("acc_y", T.DoubleType()),
    T.StructField("pitch", T.DoubleType()),
    T.StructField("roll", T.DoubleType()),
])

TELEMETRY_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DRIVERS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("average_rating", T.FloatType()),
])

DRIVER_COUNTERS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("cnt_ha", T.LongType()),
    T.StructField("cnt_hd", T.LongType()),
    T.StructField("cnt_slt", T.LongType()),
    T.StructField("cnt_srt", T.LongType()),
    T.StructField("cnt_slc", T.LongType()),
    T.StructField("total", T.LongType()),
])

INCIDENT_LOG = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("incident_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

SCORE_LOG = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("score", T.FloatType()),
    T.StructField("ts", T.TimestampType()),
])

ALERTS = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("value", T.StringType()),
])

OCR_RESPONSES = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])

PLATE_IMAGES = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("camera_id", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("png", T.BinaryType()),
])

PLATE_REPORTS = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("car_reg_state", T.StringType()),
    T.StructField("car_reg_num", T.StringType()),
    T.StructField("vehicle_num", T.StringType()),
])

TABLES = {
    "sensor_readings": SENSOR_READINGS,
    "telemetry_lines": TELEMETRY_LINES,
    "drivers": DRIVERS,
    "driver_counters": DRIVER_COUNTERS,
    "incident_log": INCIDENT_LOG,
    "score_log": SCORE_LOG,
    "ocr_responses": OCR_RESPONSES,
    "plate_images": PLATE_IMAGES,
}
