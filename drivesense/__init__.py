"""drivesense: driver-safety analytics on Spark.

Telemetry readings become 5-second window statistics, manoeuvre flags, running
safety scores, incident and score logs, map alerts and smoothed driver ratings.
Reports, a score forecast model and a number-plate pipeline over camera frames
and OCR replies complete the package. Every job is a DataFrame -> DataFrame
function; jobs with side outputs take the folder they write to as an argument.
"""

from drivesense.config import ScoringConfig, DEFAULT_CONFIG

__all__ = ["ScoringConfig", "DEFAULT_CONFIG"]
